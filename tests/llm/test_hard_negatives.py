"""Hard negatives against a plain computation of all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import hard_negatives as hn


def test_lookups_equal_inner_products():
    rng = np.random.default_rng(1)
    for dims, top in ((1, 2), (8, 200), (13, 1 << 20)):
        rows, anchor = rng.integers(-top, top, (50, dims)), rng.integers(-top, top, dims)
        planes = int(hn.planes_needed(rows).max())
        places = hn.bit_planes(rows, planes).transpose(1, 2, 0).astype(np.intp)
        places += 256 * np.arange(places.shape[1])[:, None]
        assert (hn.scores(hn.subset_sums(anchor), places) == rows @ anchor).all()


def plain(rows, positives=3, negatives=4):
    usable = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in dict.fromkeys(rows)]
    out = []
    for i, v, label in usable:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in usable if len(w) == len(v) and j != i)
        for goal, p, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(j, -s) for s, j, other in scored if other != label and -30 * goal <= -100 * s <= -90 * goal][:negatives]
            out += [(i, p, rank + 1, j, -goal, s) for rank, (j, s) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("components, anchors", [(1 << 20, 512), (300, 3)])
def test_equals_plain_scores(spark, monkeypatch, components, anchors):
    """Made-up vectors of two lengths, with ties, repeated rows and rows that cannot take part."""
    monkeypatch.setattr(hn, "COMPONENTS", components)
    monkeypatch.setattr(hn, "ANCHORS", anchors)
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(12)
    rows = [(i + (1 << 60), tuple(float(x) for x in np.round(centre + rng.standard_normal(12), 1)[: 12 if i % 9 else 5]), int(i % 20 > 12)) for i in range(200)]
    rows += [(2 << 60, rows[3][1], 0), *rows[:15]]
    bad = [(10, None, 1), (20, [], 1), (30, [None] * 12, 1), (40, [float("nan")] * 12, 1), (50, [float("inf")] * 12, 0), (60, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    frame = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<float>, label int")
    clashing = frame.selectExpr("*", "1 AS id", "'x' AS own", "0 AS size", "0 AS rank").repartition(3)
    found = hn.hard_negatives(clashing, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    wanted = plain(rows)
    assert len(wanted) > 100 and sorted(map(tuple, found)) == wanted


def test_empty_tables_and_no_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hn.hard_negatives(frame.where("false"), F.lit(True)).count() == 0
    assert hn.hard_negatives(frame, F.col("vec_id") == 2).count() == 0
    assert hn.hard_negatives(frame, F.lit(True)).count() == 0
