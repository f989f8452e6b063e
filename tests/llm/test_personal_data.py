"""Personal data by form against plain patterns, and terms that reveal it. All data here are made up for the tests."""

import hashlib
import random
import re

from touchcredit.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if pd.FORMS[k](m[0])]


def test_spans_equal_plain_patterns():
    rng = random.Random(3)
    pieces = ["@", ".", "-", "+", " ", "(", ")", "a", "b.c", "x@y.z", "1", "25", "255", "256", "1.2.3.4", "4111 1111-1111 1111", "+1 (234) 555-0199", "é", "\n", "0" * 9]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert pd.find_spans(text) == plain_spans(text), text
        found += bool(plain_spans(text))
    assert found > 5_000


def test_check_sum_and_very_long_texts():
    assert pd.passes_luhn("4111111111111111") and not pd.passes_luhn("4111111111111112")
    for piece in ("a", "1", "+1 ", "a@", "a.", "@"):
        assert pd.find_spans(piece * 200_000) == []
    assert len(pd.find_spans("1." * 200_000)) == 50_000


def people(spark):
    """Ann Example's phone number stands beside the name in many texts; the other text around it differs."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("bdfgklmnrst", k=3)) + rng.choice("aeiou")
    rows = [(i, f"{' '.join(word() for _ in range(12))} Ann Zylberquist the +1 (234) 555-0199 {' '.join(word() for _ in range(12))}") for i in range(8)]
    rows += [(100 + i, " ".join(["the", *(word() for _ in range(20))])) for i in range(300)]
    rows += [(500 + i, "copied words stand around this number +1 (234) 555-0142 in every copy") for i in range(9)]
    rows += [(600, "Zylberquist without a number"), (601, None), (602, ""), (603, "x" * 100_000), rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "'s' AS spans", "2 AS term").repartition(3)


def test_terms_that_reveal_a_number_go_too(spark):
    docs = people(spark)
    found = [(r["doc_id"], r["spans"]) for r in pd.personal_data(docs).collect()]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(found) == docs.count()
    for doc, spans in found:
        shown = [(s["kind"], texts[doc][s["start"] : s["end"]]) for s in spans]
        if doc < 8:
            assert shown == [("phone", "+1 (234) 555-0199"), ("remove", "Ann"), ("remove", "Zylberquist")]
        else:
            assert shown == ([("phone", "+1 (234) 555-0142")] if 500 <= doc < 600 else [])

    clean = pd.sanitised(docs, generalise=0.5, remove=1.1)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    shown = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert all(" <name> <name> the <phone> " in shown[i] for i in range(8))
    assert all(shown[i] == texts[i] for i in texts if i > 8 and not 500 <= i < 600)


def test_digest_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "é a@b.cd 1.2.3.4"), (2, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pd.span_digest(pd.personal_data(docs)).collect()}
    assert rows[1]["spans"] == "email:2:8,ip:9:16" and (rows[1]["n_email"], rows[1]["n_ip"], rows[1]["n_card"]) == (1, 1, 0)
    assert rows[1]["base_sha256"] == hashlib.sha256(b"email:2:8,ip:9:16").hexdigest()
    assert rows[2]["spans"] == "" and rows[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert pd.span_digest(pd.personal_data(docs.where("false"))).count() == 0
    assert pd.sanitised(docs.where("false")).count() == 0
