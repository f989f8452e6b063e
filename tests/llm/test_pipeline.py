"""The whole corpus pipeline on made-up documents: junk, copies, shared passages, odd and repeated rows."""

import random

import corpus_pipeline

PASSAGE = "this licence text stands in many documents and is long enough to be cut from all but the first of them"


def corpus():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("bdfgklmnrst", k=2)) + rng.choice("aeiou") + rng.choice("lnrs")
    text = lambda n: " ".join(word() for _ in range(n)) + "."
    rows = [(i, text(60), "ab"[i % 2]) for i in range(60)]
    rows += [(100 + i, text(40).upper().replace(" ", "!! "), "a") for i in range(20)]  # junk, labelled below
    rows += [(200 + i, rows[i][1] + " more", "b") for i in range(10)]  # near copies
    rows += [(300 + i, f"{text(30)} {PASSAGE} {text(30)}", None) for i in range(5)]
    return rows + [(400, None, "a"), (401, "", "a"), (402, text(30_000), "b"), rows[7], rows[7]]


def test_every_stage_takes_effect(spark, tmp_path):
    rows = corpus()
    extra = ["'e' AS lang", "length(text) AS n_chars", "1 AS id", "2 AS _id", "3 AS _kept", "4 AS copies", "5 AS _copy", "6 AS row", "7 AS content"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", *extra).repartition(3)
    labels = spark.createDataFrame([(r[0], int(not 100 <= r[0] < 200)) for r in rows if r[1]], "doc_id long, quality int").distinct()
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    ids, stage_docs = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        stage_docs = stage(spark, stage_docs, str(tmp_path)).persist()
        ids[name] = sorted(r["doc_id"] for r in stage_docs.select("doc_id").collect())
        if name != "token ids":
            assert stage_docs.columns == docs.columns
        if name == "repeated passages":
            assert sum(PASSAGE in (r["text"] or "") for r in stage_docs.collect()) == 1
    clean = [r[0] for r in rows if not 100 <= r[0] < 200]
    assert [i for i in ids["quality rules"] if i < 400] == sorted(i for i in clean if i < 400)
    assert [i for i in ids["near-duplicates"] if i < 400] == sorted(i for i in clean if i < 200 or 300 <= i < 400)
    assert ids["repeated passages"] == ids["near-duplicates"]
    assert set(ids["source mix"]) <= set(ids["repeated passages"]) and ids["token ids"] == ids["source mix"]
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == ids["token ids"]


def test_mix_takes_repeated_rows_as_planned(spark):
    from touchcredit.llm import mixing

    docs = spark.createDataFrame(corpus(), "doc_id long, text string, source string")
    planned = {}
    for r in mixing.mix_sources(docs).collect():
        planned[r["doc_id"]] = planned.get(r["doc_id"], 0) + r["copies"]
    taken = {r["doc_id"]: r["count"] for r in mixing.mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert taken == {i: n for i, n in planned.items() if n}
