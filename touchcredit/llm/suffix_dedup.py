"""Remove passages that repeat an earlier document, keeping the first occurrence.

A byte goes if a stretch of ``length`` bytes that covers it also occurs in a
document with a smaller id. Which stretches do follows from a suffix array:
suffixes that agree in their first ``length`` bytes are neighbours there, in
document order, so the longest previous factor of a suffix reaches ``length``
exactly if its neighbour before it agrees that far and an earlier document is
among them.

One array over a corpus would be neither distributed nor needed. The smallest
hash of the ``SEED``-byte strings inside a stretch is the same wherever the
stretch occurs. Runs of stretches with one smallest hash travel under it as
their key, and only where at least two different texts have that key, so any
task can build the array of its own keys. A key whose runs are too many for one
array is not kept together: its stretches are grouped by their own bytes, each
with the smallest id that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchcredit.llm.common import slices, stored, utf8_bytes
from touchcredit.llm.shingles import mix

#: Length of the strings whose smallest hash is the key of a stretch.
SEED = 16
#: Bytes of which one suffix array is built; the stretches of a key with more are grouped one by one.
ARRAY_BYTES = 4 << 20
#: Bytes of text that a task looks at once; each takes some eighty bytes of memory meanwhile.
SLICE = 1 << 20


def stretch_keys(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of stretches with one key: where each starts, where its last stretch starts, and the key.

    ``text`` holds texts end to end; runs never cross from one into the next.
    """
    n = len(text) - length + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = text.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < SEED:  # SEED is a power of two
        hashes = mix(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])
        width *= 2
    least, span, wanted = hashes, 1, length - SEED + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wanted > span:
        least = np.minimum(least[: span - wanted], least[wanted - span :])
    inside = np.zeros(len(text) + 1, np.int8)  # 1 where a stretch of the text begins, 0 near the end of each text
    long = np.diff(offsets) >= length
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - length + 1] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:n] > 0
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    new[offsets[:-1][offsets[:-1] < n]] = True
    starts = np.flatnonzero(new & inside)
    last = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    return starts, last, least[starts]


def repeats(text: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """True where ``length`` bytes start that are also in a part of the text with a smaller owner.

    Parts lie end to end between ``offsets``, ordered by owner. Suffixes are sorted by prefix
    doubling, up to ``length`` bytes (8 or more): the ranks of a prefix's two halves give the
    rank of the whole.
    """
    if len(text) < length:
        return np.zeros(0, bool)
    rank, width = np.zeros(len(text) - 7, np.uint64), 8
    for i in range(8):
        rank = rank << np.uint64(8) | text[i : i + len(rank)]
    while width < length:
        order = np.argsort(rank, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[True], np.diff(rank[order]) > 0])).astype(np.uint64)
        step = min(width, length - width)
        rank = rank[:-step] << np.uint64(32) | rank[step:]
        width += step
    part = np.repeat(np.arange(len(owners)), np.diff(offsets))
    within = np.flatnonzero(part[: len(rank)] == part[length - 1 :])
    order = within[np.argsort(rank[within], kind="stable")]
    # Stable sorting leaves equal prefixes in text order, so the first of them has the smallest owner.
    new = np.diff(rank[order], prepend=rank[order[:1]]) > 0
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    owner = owners[part[order]]
    found = np.zeros(len(rank), bool)
    found[order] = owner[first] < owner
    return found


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)


def _matches(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Stretches to remove, from runs with the same keys: (id, hash, span), span = start * 2**32 + end."""
    ids, at = batch.column("id").to_numpy(), batch.column("at").to_numpy()
    coded = batch.column("run").dictionary_encode()
    code = coded.indices.to_numpy()
    order = np.lexsort((ids, code))
    leads = order[np.concatenate([[True], code[order][1:] != code[order][:-1]])]  # earliest row of each distinct run
    sizes = np.diff(utf8_bytes(batch.column("run"))[1])
    copied = np.flatnonzero(ids > ids[leads][code])
    rows, starts, ends = [copied], [at[copied]], [at[copied] + sizes[copied]]

    # A document may hold the same run twice, so all rows of the earliest id are searched.
    leads = np.flatnonzero(ids == ids[leads][code])
    leads = leads[np.argsort(ids[leads], kind="stable")]
    text, offsets = utf8_bytes(batch.column("run").take(pa.array(leads)))
    first, end = _runs(repeats(text, offsets, ids[leads], length))
    part = np.searchsorted(offsets, first, side="right") - 1
    row, shift = leads[part], at[leads[part]] - offsets[part]
    rows, starts, ends = rows + [row], starts + [first + shift], ends + [end - 1 + length + shift]
    rows = np.concatenate(rows)
    spans = np.concatenate(starts) << 32 | np.concatenate(ends)
    return pa.RecordBatch.from_arrays([pa.array(ids[rows]), batch.column("hash").take(pa.array(rows)), pa.array(spans)], ["id", "hash", "span"])


def _listed(key: np.ndarray, row: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """True where the row's list has the key."""
    listed = lists.flatten().to_numpy().view(np.uint64)
    of = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()).astype(np.uint64)
    return np.isin(mix(key + mix(row.astype(np.uint64))), mix(listed + mix(of)))


def _repeated_strings(runs: DataFrame, length: int) -> DataFrame:
    """The same stretches as ``_matches`` finds, one by one: rows with equal bytes need not meet in one task."""
    shifts = F.explode(F.sequence(F.lit(0), F.octet_length("run") - length))
    strings = runs.select("id", "hash", "at", "run", shifts.alias("shift"))
    strings = strings.select("id", "hash", (F.col("at") + F.col("shift")).alias("at"), F.expr(f"substring(run, shift + 1, {length})").alias("string"))
    firsts = strings.groupBy("string").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = strings.join(firsts.drop("last"), "string").where("id > first")
    return later.select("id", "hash", F.shiftleft("at", 32).bitwiseOR(F.col("at") + length).alias("span"))


def _merged(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of the spans: starts and ends of what touches."""
    spans = np.sort(spans)
    starts, ends = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row as id, hash of the text, and text in bytes; null is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("hash"), text.cast("binary").alias("text"))


def find_repeats(texts: DataFrame, length: int = 50) -> DataFrame:
    """(id, hash, spans) for the rows of ``_texts`` that lose something; spans are packed and may overlap.

    See ``remove_repeats`` for what counts as a repeat.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            data, offsets = utf8_bytes(batch.column("text"))
            starts, last, key = stretch_keys(data, offsets, length)
            row = np.searchsorted(offsets, starts, side="right") - 1
            order = np.lexsort((key, row))
            total = np.concatenate([[0], np.cumsum((last - starts + length)[order])])
            new = np.ones(len(order), bool)
            new[1:] = (key[order][1:] != key[order][:-1]) | (row[order][1:] != row[order][:-1])
            size = np.diff(total[np.append(np.flatnonzero(new), len(order))])
            order = order[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[order].view(np.int64)), batch.column("hash").take(pa.array(row[order])), pa.array(size)], ["key", "hash", "size"]
            )

    # Texts that occur more than once count once, under their smallest id; the copies go whole.
    identity = [F.xxhash64("text", F.lit(1)).alias("check"), F.octet_length("text").alias("size")]
    whole = stored(texts.select("id", "hash", *identity), "repeats")
    firsts = whole.groupBy("hash", "check").agg(F.min("id").alias("first"), F.first("size").alias("size"))
    copies = whole.join(firsts.drop("size"), ["hash", "check"]).where(F.col("id") > F.col("first")).where(F.col("size") >= length)
    copies = copies.select("id", "hash", F.col("size").cast("long").alias("span"))

    per_key = Window.partitionBy("key")
    keyed = texts.select("hash", "text").mapInArrow(keys, "key long, hash long, size long")
    shared = keyed.select(
        "key",
        "hash",
        (F.min("hash").over(per_key) < F.max("hash").over(per_key)).alias("several"),
        (F.sum("size").over(per_key) > ARRAY_BYTES).alias("large"),
    ).where("several")
    wanted = shared.groupBy("hash").agg(F.collect_set("key").alias("keys"), F.collect_set(F.when(F.col("large"), F.col("key"))).alias("large"))
    wanted = stored(wanted.join(firsts.select("hash", F.col("first").alias("id")), "hash"), "repeats")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            batch = batch.filter(batch.column("keys").is_valid())
            data, offsets = utf8_bytes(batch.column("text"))
            starts, last, key = stretch_keys(data, offsets, length)
            row = np.searchsorted(offsets, starts, side="right") - 1
            chosen, large = (_listed(key, row, batch.column(c)) for c in ("keys", "large"))
            starts, ends, key, row, large = starts[chosen], last[chosen] + length, key[chosen], row[chosen], large[chosen]
            sizes = ends - starts
            places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            pieces = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(data[places])])
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("id").take(take), batch.column("hash").take(take), pa.array(starts - offsets[row]), pieces, pa.array(large)],
                ["key", "id", "hash", "at", "run", "large"],
            )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; arrays are built of whole keys."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.column("run").nbytes for b in held) < SLICE:
                continue
            rows = pa.concat_batches(held)
            key = rows.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            held = [rows.slice(cut)]
            if cut:
                yield _matches(rows.slice(0, cut), length)
        if held and (rows := pa.concat_batches(held)).num_rows:
            yield _matches(rows, length)

    schema = "key long, id long, hash long, at long, run binary, large boolean"
    travelling, found = texts.join(wanted, ["id", "hash"], "left").mapInArrow(runs, schema), copies
    if not wanted.where(F.size("large") > 0).isEmpty():
        travelling = stored(travelling, "repeats")
        found = found.union(_repeated_strings(travelling.where("large"), length))
        travelling = travelling.where("NOT large")
    travelling = travelling.drop("large").repartition("key").sortWithinPartitions("key")
    found = found.union(travelling.mapInArrow(match, "id long, hash long, span long"))
    return found.groupBy("id", "hash").agg(F.collect_list("span").alias("spans"))


def _kept(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int]:
    """What is left of a text, and how many separate stretches went."""
    if spans is None or not len(spans):
        return text, 0
    starts, ends = _merged(np.asarray(spans))
    edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(starts)


def repeat_digest(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_bytes, n_removed, n_spans, kept_sha256.

    What goes is stated in ``remove_repeats``; the digest is of the bytes that stay.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py()
                kept, count = _kept(text, spans.values.to_numpy() if spans.is_valid else None)
                rows.append((len(text), len(text) - len(kept), count, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = _texts(docs, id_col, text_col)
    found = texts.join(find_repeats(texts, length), ["id", "hash"], "left")
    out = found.select("id", "text", "spans").mapInArrow(digest, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return out.withColumnRenamed("id", id_col)


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the passages that repeat an earlier one; all columns stay.

    Every byte of the UTF-8 text goes that is covered by ``length`` bytes which also occur in
    a document with a smaller id, judged on the input texts; repeats within one document
    stay. Characters that lose some of their bytes go whole. Null texts stay null, and
    texts shorter than ``length`` as they are. Ids must be integers; rows that share one
    are no earlier documents to each other.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _kept(t.encode(), s)[0].decode("utf-8", "ignore") for t, s in zip(texts, spans)], dtype=object)

    repeats = find_repeats(_texts(docs, id_col, text_col), length).toDF("id", "hash", "spans")
    same = (docs[id_col] == repeats["id"]) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == repeats["hash"])
    text = cut(docs[text_col], repeats["spans"]).alias(text_col)
    return docs.join(repeats, same, "left").select(*(text if c == text_col else docs[c] for c in docs.columns))
