"""Ranked search against a plain computation of every document's score."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from touchcredit.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = "Alpha beta, gamma-delta été ÉTÉ 42 nul\x00byte x_y straße the The and of 日本 語".split(" ")


def found_terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, queries, k):
    held = [(i, Counter(found_terms(t))) for i, t in docs]
    count = sum(1 for _, c in held if c)
    length = sum(sum(c.values()) for _, c in held)
    out = []
    for q, text in dict.fromkeys(queries):
        scored = []
        for i, c in held:
            m, score = 25 + 75 * sum(c.values()) * count // max(length, 1), 0
            for t in found_terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in d for _, d in held) + 1)))
                    score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            scored += [(-score, i)] if score else []
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_bounds_find_the_best_sums():
    rng = np.random.default_rng(2)
    for size in (1, 5, 3_000):
        ids, sums, lists = rng.permutation(size) + 7, np.zeros(size, np.int64), []
        for _ in range(6):
            docs = rng.permutation(size)[: rng.integers(0, size + 1)]
            impacts = np.sort(rng.integers(1, 30, len(docs)))[::-1]
            sums[docs] += impacts
            lists.append((docs, impacts))
        best, scores = rs.best_of(lists, ids, 10)
        order = [i for i in np.lexsort((ids, -sums)) if sums[i]][:10]
        assert best.tolist() == order and scores.tolist() == sums[order].tolist()


@pytest.mark.parametrize("entries, query_bytes", [(2_000_000, 1 << 20), (40, 60)])
def test_equals_plain_scores(spark, monkeypatch, entries, query_bytes):
    """Made-up texts with odd characters, ties, repeated rows, and one very long text."""
    monkeypatch.setattr(rs, "ENTRIES", entries)
    monkeypatch.setattr(rs, "QUERY_BYTES", query_bytes)
    rng = np.random.default_rng(5)
    docs = [(i, " ".join(rng.choice(WORDS, rng.integers(0, 12)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " \n,"), (203, "the " * 40_000), (204, "a" * 50_000), (1 << 60, docs[3][1]), docs[4]]
    queries = [(i, " ".join(rng.choice(WORDS, rng.integers(1, 6)))) for i in range(12)] + [(20, None), (21, ""), (22, "unheard of")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS n", "3 AS terms", "4 AS score").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id int, text string").selectExpr("*", "'x' AS query", "1 AS rank")
    rows = [tuple(r) for r in rs.ranked_documents(frame, asked, k=10).collect()]
    assert sorted(rows) == plain(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    asked = docs.selectExpr("doc_id AS item_id", "text")
    assert rs.ranked_documents(docs.where("false"), asked).count() == 0
    assert rs.ranked_documents(docs, asked.where("false")).count() == 0
    assert rs.ranked_documents(docs.selectExpr("doc_id", "CAST(NULL AS STRING) AS text"), asked).count() == 0
