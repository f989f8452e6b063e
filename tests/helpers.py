from pyspark.sql import functions as F

from touchcredit.schemas import JOURNEYS


def journey_rows(spark, rows):
    """Journey table from (user_id, [channels], has_conversion, conversion_value) tuples."""
    full = [
        (
            u,
            " > ".join(chs),
            " > ".join(["src"] * len(chs)),
            conv,
            float(value),
            len(chs),
            "20240101",
            "20240102",
            " > ".join(chs),
            list(chs),
        )
        for u, chs, conv, value in rows
    ]
    return spark.createDataFrame(full, JOURNEYS)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.select(key, value).collect()}


D, O, P, R, E = "direct", "organic_search", "paid_search", "referral", "email"

# Eight small journeys with hand-computed attribution results.
FIXTURE_JOURNEYS = [
    ("u1", [O, P, D], 1, 100),
    ("u2", [O, D], 1, 50),
    ("u3", [P, D], 0, 0),
    ("u4", [O, O], 0, 0),
    ("u5", [D, D], 1, 30),
    ("u6", [O, D], 0, 0),
    ("u7", [P, O, O, R, D, O, D, D, R], 1, 220),
    ("u8", [E, R], 0, 0),
]


def fixture_journeys(spark):
    return journey_rows(spark, FIXTURE_JOURNEYS)


def col_sum(df, col):
    return df.agg(F.sum(col)).first()[0]
