"""Classifiers on made-up labelled texts, and vector operators against brute force."""

import random
import zlib

import numpy as np
import pytest

from touchcredit.llm import quality_rules, toxicity, vector_dedup, vector_search
from touchcredit.llm.components import connected_components

WORDS = [a + b for a in ("ber", "lom", "tan", "fi", "so") for b in ("ra", "den", "lu", "mik", "o", "st")]


def labelled(spark, make, n=1_200, seed=1):
    """Made-up texts; ``make`` turns the words of every fourth into one of the rarer class."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 60))]
        rare = i % 4 == 0
        rows.append((i, " ".join(make(rng, words) if rare else words), int(rare)))
    rows += [(n, None, 0), (n + 1, "", 0), (n + 2, "x" * 50_000, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, rare int").repartition(4).persist()


def test_quality_rules_separate_held_out_texts(spark):
    docs = labelled(spark, lambda rng, words: [w.upper() + "!!" for w in words])
    labels = docs.selectExpr("doc_id", "1 - rare AS quality")
    rows = quality_rules.score_quality(docs, labels).join(labels, "doc_id").collect()
    assert len(rows) == 1_203
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1
        assert r["predicted"] == r["quality"] or r["doc_id"] >= 1_200
    good = quality_rules.good_documents(docs, labels)
    assert good.columns == docs.columns and good.where("rare = 1").count() == 0


def test_without_labels_every_score_is_the_same(spark):
    docs = labelled(spark, lambda rng, words: words, n=20)
    none = docs.selectExpr("doc_id", "CAST(NULL AS INT) AS quality", "CAST(NULL AS INT) AS toxic")
    assert {r["score"] for r in quality_rules.score_quality(docs, none).collect()} == {0.5}
    assert len({r["score"] for r in toxicity.score_toxicity(docs, none).collect()}) == 1
    assert toxicity.score_toxicity(docs.where("false"), none).count() == 0


def test_disguised_insults_are_found(spark):
    """Insults here are invented words; they are written plainly where labels teach them."""
    docs = labelled(spark, lambda rng, words: [*words, rng.choice(["grumbol", "snivelard"])])
    labels = docs.selectExpr("doc_id", "rare AS toxic")
    for r in toxicity.score_toxicity(docs, labels).join(labels, "doc_id").collect():
        assert r["predicted"] == r["toxic"]
    tests = [(10_000, "berra gr0mb0l lomden"), (10_001, "tanlu s n i v e l a r d fist"), (10_002, "sora gruuuumbol o"), (10_003, "berra lomden tanlu")]
    hidden = spark.createDataFrame([*tests, (10_004, "5n1vel4rd")], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(hidden)
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(both, labels).where("doc_id >= 10000").collect()}
    assert found[10_001] == found[10_002] == found[10_004] == 1 and found[10_003] == 0


def test_disguises_are_read_wherever_they_stand():
    """Made-up words, some of them disguised as insults are."""
    plain = ["gras", "hate", "kill", "die", "idiót", "злой", "berra", "lomden"]
    counts = np.zeros((64, 64, 64))
    for w in plain:
        c = np.frombuffer(b"\n\n" + w.encode() + b"\n\n", np.uint8)
        c = np.frombuffer(c.tobytes().translate(toxicity.CLASS_OF), np.uint8)
        np.add.at(counts, (c[:-2], c[1:-1], c[2:]), 100)
    restorer = toxicity.Restorer(np.log((counts + 0.5) / (counts.sum(2, keepdims=True) + 32)))
    cases = {"gra$": "gras", "hat3": "hate", "k1l1": "kill", "d i e": "die", "i d i ó t": "idiót", "з л о й": "злой", "berra lomden": "berra lomden"}
    for seen, meant in cases.items():
        for text, wanted in ((seen, meant), (f"berra {seen} lomden", f"berra {meant} lomden")):
            assert restorer.text(text.encode()).decode() == wanted


def vectors(spark, dims=24):
    """Made-up vectors with near copies, exact copies and unusable rows."""
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, dims))
    near = base[rng.integers(0, 40, 160)] + 0.25 * rng.standard_normal((160, dims))
    rows = [(i, [float(x) for x in v], int(i % 3) if i % 17 else None) for i, v in enumerate([*base, *near, *near[:20]])]
    bad = [None, [], [0.0] * dims, [float("nan")] * dims, [None] * dims, [float("inf")] + [1.0] * (dims - 1)]
    rows += [(1_000 + i, v, 1) for i, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    usable = {i: (np.array(v, np.float32).astype(np.float64), label) for i, v, label in rows[:-6]}
    return frame, usable


@pytest.mark.parametrize("block", [4_096, 25])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    frame, usable = vectors(spark)
    links, group = {i: 0 for i in usable}, {i: i for i in usable}
    for i, (a, la) in usable.items():
        for j, (b, lb) in usable.items():
            if i != j and la == lb and la is not None and a @ b >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b):
                links[i] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    out = vector_dedup.near_duplicate_vectors(frame).collect()
    assert len(out) == len(usable) + 6 and sum(links.values()) > 50
    for r in out:
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"], r["kept"]) == (links.get(i, 0), group.get(i, i), group.get(i, i) == i)


def test_neighbours_are_ranked_exactly(spark):
    frame, usable = vectors(spark)
    found = vector_search.nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), k=5).toPandas()
    hits = total = 0
    for i in (i for i in usable if i % 10 == 0):
        distance = {j: float(np.sqrt(((v - usable[i][0]) ** 2).sum())) for j, (v, _) in usable.items() if j != i}
        rows = found[found["query_id"] == i].sort_values("rank")
        assert list(rows["rank"]) == list(range(1, 6))
        order = list(zip(rows["score"], rows["vec_id"]))
        assert order == sorted(order) and all(score == pytest.approx(distance[j], abs=1e-12) for score, j in order)
        hits += len(set(rows["vec_id"]) & set(sorted(distance, key=lambda j: (distance[j], j))[:5]))
        total += 5
    assert hits / total >= 0.9
    assert vector_search.nearest_neighbours(frame.where("false"), frame).count() == 0


def test_few_vectors_are_all_found(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.standard_normal(24 if i < 11 else 7)]) for i in range(15)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(frame, frame).toPandas()
    for i in range(15):
        alike = range(11) if i < 11 else range(11, 15)
        mine = found[found["query_id"] == i].sort_values("rank")
        assert sorted(mine["vec_id"]) == [j for j in alike if j != i] and list(mine["rank"]) == list(range(1, len(alike)))


def test_components_of_paths_stars_and_rings(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 500) for i in range(501, 540)]
    ring = [(i, 700 + (i - 699) % 20) for i in range(700, 720)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(path + star + ring, "x long, y long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 540)} | {i: 700 for i in range(700, 720)}
