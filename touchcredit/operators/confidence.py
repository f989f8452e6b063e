"""How certain budget advice is: a bootstrap over the journeys behind it.

Both sides of the advice, Markov and last-click shares, depend on a journey only
through its moves between states. Journeys with the same moves are counted first, and
each resample draws new counts for these paths instead of drawing journeys. The draws
are exactly those of as many journeys with replacement: they are split among blocks of
paths, then within each block, always so that they sum to the number of journeys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.constants import BUDGET_THRESHOLD, CONVERSION_STATE, NULL_STATE, START_STATE
from touchcredit.operators.markov import walks

#: Distinct paths and resamples that a task draws at once.
PATHS, DRAWS = 20_000, 100
#: Shares are compared at this many decimals of a percentage point, to keep summation noise out.
DECIMALS = 9


def path_counts(journeys: DataFrame) -> DataFrame:
    """(walk, journeys): how many journeys make each walk between states, staying in a state left out."""
    moves = F.filter("walk", lambda state, i: (i == 0) | (state != F.get(F.col("walk"), i - 1)))
    return walks(journeys).groupBy(moves.alias("walk")).agg(F.count("*").alias("journeys"))


def delta_points(moves: np.ndarray) -> np.ndarray:
    """Markov less last-click share of each channel, in percentage points: (tables, channels).

    ``moves`` is (tables, states, states) with the start first and conversion and drop-off last.
    """
    out = moves.sum(2, keepdims=True)
    chances = np.divide(moves, out, out=np.zeros(moves.shape), where=out > 0)[:, :-2]
    visits = np.linalg.inv(np.eye(chances.shape[1]) - chances[:, :, :-2])
    converts = np.einsum("tij,tj->ti", visits, chances[:, :, -2])
    effects = (visits[:, 0] * converts / np.diagonal(visits, axis1=1, axis2=2))[:, 1:]  # up to a factor per table
    last = moves[:, 1:-2, -2]

    def shares(x: np.ndarray) -> np.ndarray:
        total = x.sum(1, keepdims=True)
        return np.divide(x, total, out=np.zeros(x.shape), where=total > 0)

    return 100 * (shares(effects) - shares(last.astype(np.float64)))


def _resampled(paths: DataFrame, states: list[str], resamples: int, seed: int) -> DataFrame:
    """(draw, moves): transition counts of DRAWS resamples at a time, one row for each block of paths."""
    blocks = -(-paths.count() // PATHS)
    placed = paths.withColumn("block", F.pmod(F.xxhash64("walk"), F.lit(blocks)).cast("int"))
    totals = np.zeros(blocks, np.int64)
    for block, total in placed.groupBy("block").agg(F.sum("journeys")).collect():
        totals[block] = total
    index = {state: i for i, state in enumerate(states)}

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        block, number = key
        group = group.assign(text=group["walk"].map("\n".join)).sort_values("text")
        counts = group["journeys"].to_numpy()
        # All tasks of a draw split the journeys among the blocks alike.
        among = np.random.default_rng([seed, number]).multinomial(totals.sum(), totals / totals.sum(), DRAWS)[:, block]
        drawn = np.random.default_rng([seed, number, block + 1]).multinomial(among, counts / counts.sum())
        moves = np.zeros((DRAWS, len(states) ** 2), np.int64)
        for path, walk in enumerate(group["walk"]):
            at = np.array([index[state] for state in walk])
            steps, times = np.unique(at[:-1] * len(states) + at[1:], return_counts=True)
            moves[:, steps] += drawn[:, path : path + 1] * times
        return pd.DataFrame({"draw": [number], "moves": [moves.ravel()]})

    numbers = F.explode(F.sequence(F.lit(0), F.lit(-(-resamples // DRAWS) - 1))).alias("draw")
    return placed.select("*", numbers).groupBy("block", "draw").applyInPandas(draw, "draw int, moves array<long>")


def budget_confidence(paths: DataFrame, resamples: int = 4_000, threshold: float = BUDGET_THRESHOLD, seed: int = 11) -> DataFrame:
    """Per channel: delta_points and recommendation, the range of 95% of all resamples, and how many of them agree.

    ``paths`` comes from ``path_counts``; it is read several times, so pass a stored table.
    Resamples are rounded up to full hundreds. The result does not depend on the order of
    the journeys. No journeys give no rows.
    """
    steps = F.arrays_zip(F.slice("walk", 1, F.size("walk") - 1).alias("a"), F.slice("walk", 2, F.size("walk") - 1).alias("b"))
    edges = paths.select("journeys", F.explode(steps).alias("s")).groupBy("s.a", "s.b").agg(F.sum("journeys").alias("n")).toPandas()  # grows with the channels only
    channels = sorted({*edges["a"], *edges["b"]} - {START_STATE, CONVERSION_STATE, NULL_STATE})
    schema = "channel string, delta_points double"
    if not channels:
        return paths.sparkSession.createDataFrame([], f"{schema}, recommendation string, low_points double, high_points double, agreement double")
    states = [START_STATE, *channels, CONVERSION_STATE, NULL_STATE]
    seen = np.zeros((1, len(states), len(states)), np.int64)
    seen[0, [states.index(a) for a in edges["a"]], [states.index(b) for b in edges["b"]]] = edges["n"]
    exact = paths.sparkSession.createDataFrame(list(zip(channels, delta_points(seen)[0].tolist())), schema)

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        moves = np.sum(group["moves"].to_list(), axis=0).reshape(DRAWS, len(states), -1)
        return pd.DataFrame({"channel": channels * DRAWS, "delta": delta_points(moves).round(DECIMALS).ravel()})

    def advice(name: str):
        delta = F.round(name, DECIMALS)
        return F.when(delta > threshold, "increase").when(delta < -threshold, "decrease").otherwise("maintain")

    drawn = _resampled(paths, states, resamples, seed).groupBy("draw").applyInPandas(solve, "channel string, delta double")
    joined = drawn.join(F.broadcast(exact), "channel").withColumn("recommendation", advice("delta_points"))
    return joined.groupBy("channel", "delta_points", "recommendation").agg(
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY delta)").alias("low_points"),
        F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY delta)").alias("high_points"),
        F.avg((advice("delta") == F.col("recommendation")).cast("double")).alias("agreement"),
    )
