"""Rank whole documents for query texts by reading impact-sorted lists (no random access).

Documents are indexed once: which of the queries' terms each holds, and how often.
Tasks then search the index part by part. There, every term has a list of its
documents, highest impact first, and all lists of a query are read together from the
top. What was read bounds each document's score from below; the next entries of the
lists that it has not been met in bound it from above. Documents whose upper bound
falls below the k-th best lower bound are closed. Reading goes on until the bounds of
all open documents meet, so scores and ties are exact. The best of all parts together
are the best of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import slices, stored, utf8_bytes

#: Text of the queries that are searched together; each such block takes one pass over the documents.
QUERY_BYTES = 4 << 20
#: List entries that a task holds at once, and how many of each list it reads first.
ENTRIES, FIRST_READ = 2_000_000, 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Terms consist of ASCII digits and letters and of everything beyond ASCII.
_IN_TERM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased terms of UTF-8 texts, and the place of the text that each comes from."""
    data, offsets = utf8_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_binary()), np.zeros(0, np.int64)
    inside = _IN_TERM[data]
    follows = np.zeros(len(data) + 1, bool)  # is this byte in the same term as the one before?
    follows[1:-1] = inside[1:] & inside[:-1]
    follows[offsets] = False
    starts, ends = np.flatnonzero(inside & ~follows[:-1]), np.flatnonzero(inside & ~follows[1:]) + 1
    edges = np.column_stack([starts, ends]).ravel()
    between = pa.Array.from_buffers(pa.large_binary(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges), pa.py_buffer(_LOWER[data])])
    every_second = pa.array(np.arange(0, len(between), 2))  # the others are what separates terms
    return between.take(every_second), np.searchsorted(offsets, starts, side="right") - 1


def index(docs: DataFrame, vocabulary: pa.Array, id_col: str, text_col: str) -> DataFrame:
    """For each document: id, n (terms, with repeats), and which terms of the vocabulary it holds how often."""
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            values, owner = terms(batch.column("text"))
            found = pa.compute.index_in(values, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
            held, times = np.unique((owner * len(vocabulary) + found)[found >= 0], return_counts=True)
            ends = np.searchsorted(held, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (held % max(len(vocabulary), 1), times)]
            n = np.bincount(owner, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), *lists], ["id", "n", "terms", "times"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(count, f"id {kind}, n long, terms array<int>, times array<int>")


def best_of(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents with the highest sums above zero, and the sums; equal ones by ascending id.

    Each list holds (documents, impacts) with the impacts descending and no document twice;
    documents, also those returned, are places in ``ids``.
    """
    lower = np.zeros(len(ids), np.int64)
    met = np.zeros((len(lists), len(ids)), bool)
    is_open = np.ones(len(ids), bool)
    start, stop = 0, FIRST_READ
    while True:
        for (docs, impacts), seen in zip(lists, met):
            wanted = is_open[docs[start:stop]]
            read = docs[start:stop][wanted]
            lower[read] += impacts[start:stop][wanted]
            seen[read] = True
        ahead = np.array([impacts[stop] if stop < len(impacts) else 0 for _, impacts in lists], np.int64)
        left = np.flatnonzero(is_open)
        to_come = ahead.sum() - ahead @ met[:, left]
        enough = np.partition(lower[left], len(left) - k)[len(left) - k] if len(left) > k else 0
        stays = lower[left] + to_come >= max(enough, 1)
        is_open[left[~stays]] = False
        if not to_come[stays].any():
            left = left[stays]
            order = np.lexsort((ids[left], -lower[left]))[:k]
            return left[order], lower[left[order]]
        start, stop = stop, 4 * stop


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Documents with about ENTRIES list entries: ids, lengths, and each entry's document, term and frequency."""
    for batch in batches:
        sizes = pa.compute.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // ENTRIES)) + 1
        for rows in np.split(np.arange(batch.num_rows), cuts):
            if len(rows):
                part = batch.slice(rows[0], len(rows))
                flat = [part.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for name in ("terms", "times")]
                yield part.column("id"), part.column("n").to_numpy(), np.repeat(np.arange(len(rows)), sizes[rows]), *flat


def _search(indexed: DataFrame, queries: pa.Table, vocabulary: pa.Array, k: int, schema: str) -> DataFrame:
    """The k best documents of each part of the index for each query: query, id, score."""
    held = indexed.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    documents, length = held[0], held[1] or 1
    counts = indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # a row for each term asked for
    weights = np.zeros(len(vocabulary), np.int64)
    for term, count in counts:
        weights[term] = math.floor(1_000 * math.log((2 * documents + 2) / (2 * count + 1)))

    values, owner = terms(queries.column("text").combine_chunks())
    places = pa.compute.index_in(values, value_set=vocabulary).to_numpy(zero_copy_only=False)
    asked = [(row, *np.unique(places[owner == row].astype(np.int64), return_counts=True)) for row in range(queries.num_rows)]
    names = queries.column("query").combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, n, doc, term, times in _parts(batches):
            keys = ids.to_numpy(zero_copy_only=False)
            m = 25 + 75 * n * documents // length
            impact = weights[term] * (1_000_000_000 * times // (1_000 * times + 8 * m[doc]))
            order = np.lexsort((-impact, term))
            order = order[impact[order] > 0]
            doc, impact, ends = doc[order], impact[order], np.searchsorted(term[order], np.arange(len(weights) + 1))
            none = np.zeros(0, np.int64)
            found = [(none, none, none)]
            for row, sought, repeats in asked:
                lists = [(doc[ends[t] : ends[t + 1]], r * impact[ends[t] : ends[t + 1]]) for t, r in zip(sought, repeats) if ends[t] < ends[t + 1]]
                if lists:
                    best, score = best_of(lists, keys, k)
                    found.append((np.full(len(best), row), best, score))
            rows, best, scores = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(rows)), ids.take(pa.array(best)), pa.array(scores)], ["query", "id", "score"])

    return indexed.where("size(terms) > 0").mapInArrow(search, schema)


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents for each query: ``query_col``, rank, ``id_col``, score.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z
    are lower-cased. A document's score sums, over the query's terms with repeats, the
    term's weight (the rarer, the higher) times its saturated frequency, which counts
    less in long documents; everything after the weights is integer arithmetic. Only
    scores above zero count, equal ones rank by ascending id, and a query gets fewer
    rows if fewer documents score.

    Null texts have no terms. Queries that repeat exactly count once; documents that
    share an id are ranked as documents of their own. An empty table on either side
    gives an empty result. Ids of documents are integers.
    """
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).cast("binary").alias("text")).distinct()
    schema = f"query {queries.schema[query_col].dataType.simpleString()}, id {docs.schema[id_col].dataType.simpleString()}, score long"
    blocks = asked.agg(F.ceil(F.sum(F.length("text")) / QUERY_BYTES)).first()[0] or 1
    found = []
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()
        vocabulary = terms(some.column("text").combine_chunks())[0].unique()
        found.append(stored(_search(stored(index(docs, vocabulary, id_col, text_col), "ranked_search"), some, vocabulary, k, schema), "ranked_search"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")
