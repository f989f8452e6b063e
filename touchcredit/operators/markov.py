"""First-order Markov attribution with removal effects.

Every journey becomes the walk ``(start), channels..., (conversion) | (null)``.
Counting adjacent pairs is an ordinary aggregation over all journeys; what
remains is a transition graph whose size depends on the number of channels,
not on the number of journeys. One matrix inverse over that small graph, in
NumPy on an executor, gives the conversion probability with every channel in
place and without each of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.constants import CONVERSION_STATE, KNOWN_CHANNELS, NULL_STATE, START_STATE
from touchcredit.operators.paths import as_parts


def walks(journeys: DataFrame) -> DataFrame:
    """Each journey as its state walk; of a journey in parts, the stretch of each part up to the next one's first state."""
    start = F.when(F.col("before") == 0, F.array(F.lit(START_STATE))).otherwise(F.array().cast("array<string>"))
    end = F.when(F.col("has_conversion") == 1, F.lit(CONVERSION_STATE)).otherwise(F.lit(NULL_STATE))
    following = F.array(F.coalesce("following", end))
    return as_parts(journeys).select(F.concat(start, F.col("channel_list"), following).alias("walk"))


def markov_transitions(journeys: DataFrame) -> DataFrame:
    """Counts and probabilities of moves between states, self-transitions excluded."""
    w = walks(journeys)
    steps = F.size("walk") - F.lit(1)
    pairs = F.arrays_zip(
        F.slice("walk", 1, steps).alias("from_state"), F.slice("walk", 2, steps).alias("to_state")
    )
    moves = w.select(F.explode(pairs).alias("p")).select(
        F.col("p.from_state").alias("from_state"), F.col("p.to_state").alias("to_state")
    ).filter(F.col("from_state") != F.col("to_state"))
    counts = moves.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("transitions"))
    out_total = F.sum("transitions").over(Window.partitionBy("from_state"))
    return counts.withColumn("probability", F.col("transitions") / out_total)


def solve_removal_effects(edges: pd.DataFrame) -> pd.DataFrame:
    """Removal effect of every channel from one transition table (pandas, in a task).

    With N the expected visits to each state from each other one and x the chance to
    convert from there, the walks that pass channel c convert with N[start, c] / N[c, c]
    * x[c]; sending them to drop-off takes just that from the chance at the start.
    """
    if edges.empty:
        return pd.DataFrame({"channel": pd.Series([], dtype=object), "removal_effect": pd.Series([], dtype=float)})
    ends = [CONVERSION_STATE, NULL_STATE]
    states = [START_STATE, *sorted((set(edges["from_state"]) | set(edges["to_state"])) - {START_STATE, *ends}), *ends]
    index = {s: k for k, s in enumerate(states)}
    probs = np.zeros((len(states), len(states)))
    probs[edges["from_state"].map(index).to_numpy(), edges["to_state"].map(index).to_numpy()] = edges["probability"].to_numpy()
    moving = len(states) - len(ends)
    visits = np.linalg.inv(np.eye(moving) - probs[:moving, :moving])
    converts = visits @ probs[:moving, index[CONVERSION_STATE]]
    if converts[0] > 0:
        effects = np.clip(visits[0] * converts / np.diag(visits) / converts[0], 0.0, 1.0)
    else:
        effects = np.zeros(moving)
    return pd.DataFrame({"channel": states[1:moving], "removal_effect": effects[1:]})


def markov_removal_effects(journeys: DataFrame, converting_only: bool = False) -> DataFrame:
    """(channel, removal_effect): relative fall in conversion probability without the channel."""
    if converting_only:
        journeys = journeys.filter(F.col("has_conversion") == 1)
    edges = markov_transitions(journeys).select("from_state", "to_state", "probability")
    # The graph grows with the channels only, so it is gathered into one group; the
    # journeys themselves never leave their tasks.
    return edges.groupBy(F.lit(0).alias("_graph")).applyInPandas(
        lambda key, pdf: solve_removal_effects(pdf), schema="channel string, removal_effect double"
    )


def markov_shares(effects: DataFrame) -> DataFrame:
    """Adds share = effect / sum of effects, or 0 for every channel when that sum is 0."""
    total = F.sum("removal_effect").over(Window.partitionBy())
    return effects.withColumn(
        "share", F.when(total > 0, F.col("removal_effect") / total).otherwise(F.lit(0.0))
    )


def markov_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Transition probabilities with one row per source state and one column per known target."""
    targets = {c: c for c in KNOWN_CHANNELS} | {CONVERSION_STATE: "conversion", NULL_STATE: "drop_off"}
    into = [
        F.coalesce(F.sum(F.when(F.col("to_state") == state, F.col("probability"))), F.lit(0.0)).alias(name)
        for state, name in targets.items()
    ]
    return transitions.groupBy("from_state").agg(*into)


def markov(journeys: DataFrame, converting_only: bool = False) -> DataFrame:
    """Markov-chain attribution: (channel, removal_effect, share)."""
    return markov_shares(markov_removal_effects(journeys, converting_only))
