"""Classify text quality with a sparse set of rules over text statistics.

Statistics such as the share of capitals or of repeated words are computed by
Spark for every whole text. On a bounded sample of labelled rows, boosted
shallow trees propose rules: each path from the root to a node is a
conjunction of thresholds. A lasso-penalized logistic regression gives most of
them weight zero. The rest is compiled into one Spark column expression, so
scoring is plain arithmetic on columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import WORD, held_out, stored


class Condition(NamedTuple):
    """``statistic`` is above the threshold, or not."""

    statistic: str
    above: bool
    threshold: float


Rule = frozenset[Condition]


class RuleModel(NamedTuple):
    intercept: float
    weights: dict[Rule, float]

    def score(self, of: Callable[[str], Column] = F.col) -> Column:
        """Probability of good quality; ``of`` gives the column of a statistic."""

        def holds(rule: Rule) -> Column:
            return reduce(and_, (of(c.statistic) > c.threshold if c.above else of(c.statistic) <= c.threshold for c in sorted(rule)))

        terms = [F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, none of them null; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(WORD))
    chars = F.length(text)
    parts, lines = F.split(text, r"[\x20\n]"), F.split(text, r"\n")

    def per(count: Column, whole: Column) -> Column:
        return count / F.greatest(whole, F.lit(1))

    def share(pattern: str) -> Column:
        return per(F.regexp_count(text, F.lit(pattern)), chars)

    return {
        "n_words": words.cast("double"),
        "word_length": per(chars, words),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"[0-9]"),
        "stops": share(r"[.,;:]"),
        "shouts": share(r"[!?]"),
        "symbols": share(r"[#$%&*+/<=>@\\^_`{|}~\[\]]"),
        "distinct_words": per(F.size(F.array_distinct(parts)), F.size(parts)),
        "distinct_lines": per(F.size(F.array_distinct(lines)), F.size(lines)),
        "line_length": per(chars, F.size(lines)),
    }


def _paths(x: np.ndarray, cuts: list[np.ndarray], names: list[str], target: np.ndarray, depth: int, least: int):
    """Grow one regression tree; yields (path so far, its rows, their mean target) for every node below the root."""
    todo = [(frozenset(), np.arange(len(x)), depth)]
    while todo:
        path, rows, left = todo.pop()
        if path:
            yield path, rows, target[rows].mean(), not left
        if not left:
            continue
        best, t = None, target[rows]
        for f, at in enumerate(cuts):
            if not len(at):
                continue
            bins = np.searchsorted(at, x[rows, f], side="left")  # bin b: above the cuts before b
            n, s = np.cumsum(np.bincount(bins, minlength=len(at) + 1))[:-1], np.cumsum(np.bincount(bins, t, len(at) + 1))[:-1]
            more = len(rows) - n
            fits = (n >= least) & (more >= least)
            gain = np.where(fits, s**2 / np.maximum(n, 1) + (t.sum() - s) ** 2 / np.maximum(more, 1), -np.inf)
            if (k := int(gain.argmax())) >= 0 and gain[k] > (best[0] if best else t.sum() ** 2 / len(rows) + 1e-9):
                best = gain[k], f, at[k]
        if best:
            _, f, cut = best
            above = x[rows, f] > cut
            for side in (False, True):
                todo.append((path | {Condition(names[f], side, float(cut))}, rows[above == side], left - 1))
        elif path:
            yield path, rows, t.mean(), True


def fit_rules(
    x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 30, depth: int = 3, penalty: float = 1e-3, steps: int = 400
) -> RuleModel:
    """Rules from boosted trees, weighted by logistic regression with a lasso penalty.

    Without rows the score is 0.5 everywhere; with one class only, close to that class.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    margin, intercept = np.full(len(y), np.log(rate / (1 - rate))), float(np.log(rate / (1 - rate)))
    found: dict[Rule, np.ndarray] = {}
    if 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 65)[1:-1])) for f in range(x.shape[1])]
        for _ in range(trees):
            residual = y - 1 / (1 + np.exp(-margin))
            for path, rows, mean, leaf in _paths(x, cuts, names, residual, depth, least=max(5, len(y) // 1000)):
                found.setdefault(path, rows)
                if leaf:
                    margin[rows] += 2 * mean
    if not found:
        return RuleModel(intercept, {})
    holds = np.zeros((len(y), len(found)), np.float32)
    for i, rows in enumerate(found.values()):
        holds[rows, i] = 1
    # Accelerated proximal gradient; the intercept carries no penalty.
    weights, ahead, b, b_ahead, momentum = np.zeros(len(found)), np.zeros(len(found)), intercept, intercept, 1.0
    pace = 4 / (1 + np.linalg.norm(holds, 2) ** 2 / len(y))
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-(holds @ ahead + b_ahead))) - y
        moved = ahead - pace * (wrong @ holds) / len(y)
        new, b_new = np.sign(moved) * np.maximum(np.abs(moved) - pace * penalty, 0), b_ahead - pace * wrong.mean()
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, b_ahead = new + (momentum - 1) / grown * (new - weights), b_new + (momentum - 1) / grown * (b_new - b)
        weights, b, momentum = new, b_new, grown
    return RuleModel(float(b), {rule: float(w) for rule, w in zip(found, weights) if w})


def _drawn(labels: DataFrame, sample: int, id_col: str) -> DataFrame:
    """(id, label) of at most ``sample`` rows that may teach, drawn by a hash of the id."""
    usable = labels.select(F.col(id_col).alias("id"), F.col("quality").alias("label")).where(~held_out(F.col("id")) & F.col("label").isNotNull())
    return F.broadcast(usable.orderBy(F.xxhash64("id"), "label").limit(sample))


def _learned(labelled: DataFrame, names: list[str]) -> RuleModel:
    """Rules from (id, label, statistics); of rows that share id and label one teaches, so no more come than were drawn."""
    rows = labelled.groupBy("id", "label").agg(F.min(F.struct(*names)).alias("s")).select("label", "s.*").toPandas().sort_values(["label", *names])
    return fit_rules(rows[names].to_numpy(np.float64), (rows["label"] > 0).to_numpy(np.float64), names)


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, held_out, score, predicted, and the statistics that rules read.

    ``labels`` has ``id_col`` and quality (1 good, 0 poor). The model learns from at most
    ``sample`` labelled rows that are not held out, drawn by a hash of the id; rows with
    a null label teach nothing. Texts decide the score alone. Null and empty texts are
    scored as empty, repeated rows alike; an empty table gives an empty one. Without
    usable labels every score is the base rate.
    """
    statistics = text_statistics(F.col(text_col))
    measured = stored(docs.select(F.col(id_col).alias("id"), *(c.alias(n) for n, c in statistics.items())), "quality")
    model = _learned(measured.join(_drawn(labels, sample, id_col), "id"), list(statistics))
    scored = measured.withColumn("score", model.score())
    return scored.select(
        F.col("id").alias(id_col),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *statistics,
    )


def good_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` does not reject, with all their columns."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(_drawn(labels, sample, id_col), "id")
    statistics = text_statistics(F.col("text"))
    model = _learned(texts.select("id", "label", *(c.alias(n) for n, c in statistics.items())), list(statistics))
    measured = F.struct(*(c.alias(n) for n, c in text_statistics(F.col(text_col)).items()))
    # As the element of an array the statistics are computed once, however many rules read them.
    return docs.where(F.exists(F.array(measured), lambda s: model.score(lambda name: s[name]) >= threshold))
