"""Text exports give back what was written, whatever the values hold."""

import os

from tests.oracle_compare import same_rows
from touchcredit.operators.journeys import journeys
from touchcredit.sources import read_events, read_journey_export, write_journey_export


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_round_trip_keeps_outer_white_space(spark, data_root, scratch):
    for name in ("sf0.01", "odd"):
        built = journeys(read_events(spark, os.path.join(data_root, name)))
        write_journey_export(built, f"{scratch}/{name}")
        assert same_rows(_rows(read_journey_export(spark, f"{scratch}/{name}")), _rows(built))[0]


def test_round_trip_keeps_quotes_backslashes_and_line_breaks(spark, data_root, scratch):
    from pyspark.sql import functions as F

    # Made-up source names with characters that text files treat specially.
    odd = F.array(*(F.lit(v) for v in (' "a", b ', "c\\", 'x\\"y', "two\nlines", "'")))
    built = journeys(read_events(spark, os.path.join(data_root, "sf0.001")))
    built = built.withColumn("journey_source_path", F.get(odd, F.pmod(F.hash("user_id"), F.lit(5)))).persist()
    write_journey_export(built, f"{scratch}/odd_values")
    assert same_rows(_rows(read_journey_export(spark, f"{scratch}/odd_values")), _rows(built))[0]
    built.unpersist()
