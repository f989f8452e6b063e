"""Find personal data, and the terms that give it away.

Addresses, card numbers and phone numbers are found by their form. That alone may
not hide whom they belong to: a name that the corpus keeps showing beside one phone
number reveals the number even where it is blanked. How much a term reveals is
measured in information: the pointwise mutual information of term and entity, as a
share of all there is to know about the entity. It is estimated from the documents
in which both occur close together and from how often each occurs at all. Terms above
one threshold are replaced by what kind of word they are, those above a higher one
are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import slices, stored

#: Patterns of each kind, in the order in which spans are listed. Those for addresses also
#: take what only begins like one, so that no stretch of text is read twice; see ``FORMS``.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: A term is a run of ASCII letters and digits and of characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM = re.compile(TERM)
#: Terms on each side of an entity that count as close to it.
NEAR = 10


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


#: What a match must fulfil beyond its pattern.
FORMS = {
    "email": lambda found: "@" in found,
    "ip": lambda found: "." in found and all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in found.split("."))),
    "card": lambda found: 16 <= len(_digits(found)) <= 19 and passes_luhn(_digits(found)),
    "phone": lambda found: 8 <= len(_digits(found)) <= 15,
}


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data that its form gives away, by kind and start."""
    kinds = [kind for kind in PATTERNS if kind != "email" or "@" in text]
    return [(kind, *m.span()) for kind in kinds for m in PATTERNS[kind].finditer(text) if FORMS[kind](m[0])]


def surroundings(text: str, spans: list[tuple[str, int, int]]) -> tuple[list, list]:
    """What stands close to the entities of a text.

    First, (entity, term, passage) for each entity and each term close to it. An entity
    is a hash of its kind and value; ``passage`` is the least hash among the other terms
    close to it, which copies of a passage mostly share and other passages don't. Second,
    (term, places) for each of these terms, with all places where it starts.
    """
    covered = sorted((start, end) for _, start, end in spans)
    terms, cover = [], 0
    for m in _TERM.finditer(text):
        while cover < len(covered) and covered[cover][1] <= m.start():
            cover += 1
        if cover == len(covered) or m.end() <= covered[cover][0]:
            terms.append((m.start(), m[0]))
    starts = [start for start, _ in terms]
    near = defaultdict(set)
    for kind, start, end in spans:
        value = text[start:end].lower() if kind in ("email", "ip") else _digits(text[start:end])
        entity = int.from_bytes(blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), signed=True)
        before, after = bisect_left(starts, start), bisect_right(starts, end - 1)
        near[entity].update(term for _, term in terms[max(before - NEAR, 0) : before] + terms[after : after + NEAR])
    pairs, places = [], {term: [] for held in near.values() for term in held}
    for entity, held in near.items():
        least = sorted((crc32(term.encode()), term) for term in held)[:2] + [(0, "")] * 2
        pairs += [(entity, term, least[least[0][1] == term][0]) for term in held]
    for start, term in terms:
        if term in places:
            places[term].append(start)
    return pairs, list(places.items())


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_NEAR = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string()), ("passage", pa.int64())]))
_PLACES = pa.list_(pa.struct([("term", pa.string()), ("starts", pa.list_(pa.int32()))]))
_FOUND = """spans array<struct<kind: string, start: int, end: int>>,
    near array<struct<entity: bigint, term: string, passage: bigint>>,
    places array<struct<term: string, starts: array<int>>>"""


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        rows = []
        for value in batch.column("text"):
            text = (value.as_py() or b"").decode(errors="replace")
            spans = find_spans(text)
            rows.append((spans, *(surroundings(text, spans) if spans else ([], []))))
        columns = [_structs([row[i] for row in rows], kind) for i, kind in enumerate((_SPANS, _NEAR, _PLACES))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "spans", "near", "places"])


def _structs(lists: list[list[tuple]], kind: pa.ListType) -> pa.Array:
    names = [field.name for field in kind.value_type]
    return pa.array([[dict(zip(names, item)) for item in items] for items in lists], kind)


def revealing_terms(found: DataFrame, texts: DataFrame, support: int) -> DataFrame:
    """(entity, term, disclosure) for terms that stand near an entity in at least ``support`` documents.

    Documents in which one passage surrounds the entity count as copies if they are more
    than a third of them, and then prove nothing. ``disclosure`` is 1 when the term occurs
    only near the entity, and 0 when it occurs there as often as anywhere.
    """
    near = found.select("id", F.explode("near").alias("n")).select("id", "n.*").distinct()
    passages = near.groupBy("entity", "term", "passage").agg(F.count("*").alias("documents"))
    both = passages.groupBy("entity", "term").agg(F.sum("documents").alias("both"), F.max("documents").alias("copies"))
    both = stored(both.where((F.col("both") >= support) & (3 * F.col("copies") <= F.col("both"))), "personal_data")

    held = F.explode(F.array_distinct(F.split("text", BETWEEN_TERMS))).alias("term")
    with_term = texts.select(held).join(both.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("with_term"))
    with_entity = near.select("id", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    all_texts = texts.agg(F.count("*").alias("texts"))
    counted = both.join(with_term, "term").join(with_entity, "entity").crossJoin(all_texts)  # one row
    information = F.log(F.col("texts") / F.col("with_entity"))
    mutual = F.log(F.col("texts") * F.col("both") / F.col("with_entity") / F.col("with_term"))
    return counted.where("texts > with_entity").select("entity", "term", (mutual / information).alias("disclosure"))


def personal_data(
    docs: DataFrame,
    generalise: float = 0.6,
    remove: float = 0.8,
    support: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col`` and its ``spans`` of (kind, start, end), in characters.

    Spans are listed by kind, then by start: email, ip, card, phone, then the terms that
    reveal one of these in the same document. Their kind is "general" if they disclose at
    least the share ``generalise`` of what there is to know about the entity, and "remove"
    from the share ``remove`` on. Spans of different kinds may overlap.

    Null and empty texts have no spans. Ids should be unique; rows that repeat exactly
    count once as evidence, and each gets its spans. An empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = stored(texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_scan, f"id {kind}, {_FOUND}"), "personal_data")
    strong = revealing_terms(found, texts, support).where(F.col("disclosure") >= generalise)
    near = found.select("id", F.explode("near").alias("n")).select("id", "n.entity", "n.term")
    told = near.join(strong, ["entity", "term"]).groupBy("id", "term").agg(F.max("disclosure").alias("disclosure"))
    places = found.select("id", F.explode("places").alias("p")).select("id", "p.term", F.explode("p.starts").alias("start"))
    span = F.struct(
        F.when(F.col("disclosure") >= remove, "remove").otherwise("general").alias("kind"),
        "start",
        (F.col("start") + F.length("term")).alias("end"),
    )
    more = places.join(told, ["id", "term"]).groupBy("id").agg(F.sort_array(F.collect_set(span)).alias("more"))
    every = F.concat("spans", F.coalesce("more", F.array().cast(found.schema["spans"].dataType)))
    return found.select("id", "spans").join(more, "id", "left").select(F.col("id").alias(id_col), every.alias("spans"))


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents, with all columns, without personal data; ``settings`` as in ``personal_data``.

    Personal data become their kind in angle brackets, terms to generalise become
    ``<number>``, ``<name>`` or ``<word>`` by their form, and terms to remove go. Where
    spans overlap, the one that starts first counts, and the rest of the other goes.
    """

    @F.pandas_udf("string")
    def blank(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if places is None or text is None else _blanked(text, places) for text, places in zip(texts, spans)])

    found = stored(personal_data(docs, id_col=id_col, text_col=text_col, **settings).where("size(spans) > 0").distinct(), "personal_data").toDF("id", "spans")
    joined = docs.join(found, docs[id_col] == found["id"], "left")
    return joined.select(*(blank(docs[c], found["spans"]).alias(c) if c == text_col else docs[c] for c in docs.columns))


def _blanked(text: str, spans: list) -> str:
    out, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            term = text[start:end]
            shape = "<number>" if any(c.isdigit() for c in term) else "<name>" if term[0].isupper() else "<word>"
            out += [text[at:start], {"general": shape, "remove": ""}.get(kind, f"<{kind}>")]
        at = max(at, end)
    return "".join([*out, text[at:]])


def span_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by kind, a digest of the spans that form gives away, and all spans as text ``kind:start:end``."""

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    by_form = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select(id_col, *counts, F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
