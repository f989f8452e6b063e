"""Score texts for toxicity, seeing through leetspeak, spacing and repeated letters.

A disguised word is read as a noisy copy of a plain one. Every byte of it may
stand for itself, for the letters it resembles, or, as a separator or a
repeated letter, for nothing. The Viterbi path through this lattice, under a
trigram model of the corpus' characters, is the restored word. Only stretches
in which a byte is likely to have more than one reading are decoded; elsewhere
the text itself is the only path.

The restored text is scored by logistic regression on the presence of short
character sequences, learned from a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import held_out, slices, stored

#: Look-alike characters and the letters they stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: What may stand between the letters of a spaced-out word.
SEPARATORS = b" .-_*~'/"

#: Log probabilities of the noisy channel: a look-alike for a letter, a look-alike meant
#: literally, a letter written once more, a separator inside a word, one between words.
ALIKE, LITERAL, REPEATED, SEPARATED, SPACED = -1.5, -6.0, -2.0, -1.0, -4.0
#: A doubled letter less likely than this (log probability) may be a disguise.
ODD_DOUBLE = -6.0

#: Character classes: 0 stands between words, 1-26 are letters without case, 27-58 the bytes of other scripts.
CLASS_OF = bytes(b & 31 if chr(b).isalpha() and b < 128 else 27 + b % 32 if b >= 128 else 0 for b in range(256))
BITS = 6
#: Scored sequences are this many classes long and numbered by a hash of GRAM_BITS bits.
GRAM, GRAM_BITS = 5, 24
#: Standard deviations by which a sequence must be commoner in toxic texts; chance alone hardly gives more.
CHANCE = 5.0

_classes = np.frombuffer(CLASS_OF, np.uint8)
_alike = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
_separator = np.isin(np.arange(256), list(SEPARATORS))
_space = np.isin(np.arange(256), [*range(9, 14), 32])


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of each character class after any two others, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 3 * BITS, np.int64)
        for batch in slices(batches, "text", 4 << 20):
            text = b"\n\n".join(t for t in batch.column("text").to_pylist() if t) + b"\n\n"
            c = np.frombuffer(text.translate(CLASS_OF), np.uint8).astype(np.int32)
            total += np.bincount(c[:-2] << 2 * BITS | c[1:-1] << BITS | c[2:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    counts = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(1 << 3 * BITS)
    n[counts["gram"]] = counts["n"]
    n = n.reshape((1 << BITS,) * 3)
    single = (n.sum((0, 1)) + 1) / (n.sum() + (1 << BITS))
    pair = (n.sum(0) + 20 * single) / (n.sum((0, 2))[:, None] + 20)
    model = np.log((n + 5 * pair) / (n.sum(2, keepdims=True) + 5)).astype(np.float32)
    letters = np.arange(1, 27)
    model[letters, letters, letters] = -20  # a letter written three times is noise, however common
    return model


class Restorer:
    """Finds stretches that may be disguised words and replaces them by their likeliest reading."""

    def __init__(self, model: np.ndarray):
        self.model, self.likelihood = model, model.tolist()
        self.known: dict[bytes, bytes] = {}

    def word(self, seen: bytes) -> bytes:
        """The Viterbi path; a state is the classes of the last two characters written."""
        if seen in self.known:
            return self.known[seen]
        best = {(0, 0): (0.0, b"")}
        for b in seen:
            char, c = bytes([b]), CLASS_OF[b]
            readings = [(char if c else b" ", c, SPACED if b in SEPARATORS else 0.0)]
            if chr(b) in LOOKALIKES:
                readings = [(b" ", 0, LITERAL)] + [(r.encode(), CLASS_OF[ord(r)], ALIKE) for r in LOOKALIKES[chr(b)]]
            then: dict[tuple[int, int], tuple[float, bytes]] = {}
            for (p, q), (score, text) in best.items():
                options = [((q, c), score + cost + self.likelihood[p][q][c], text + r) for r, c, cost in readings]
                if b < 128:  # bytes of one character may have the same class
                    options += [((p, q), score + cost + REPEATED, text) for _, c, cost in readings if c and c == q]
                if b in SEPARATORS:
                    options.append(((p, q), score + SEPARATED, text))
                for state, value, written in options:
                    if state not in then or value > then[state][0]:
                        then[state] = value, written
            best = then
        restored = max((score + (self.likelihood[p][q][0] if q else 0.0), text) for (p, q), (score, text) in best.items())[1]
        if len(self.known) > 200_000:
            self.known.clear()
        self.known[seen] = restored
        return restored

    def spans(self, text: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of the bytes to decode, in order and apart from each other."""
        if len(text) < 2:
            return []
        c, alike = _classes[text], _alike[text]
        letter = c > 0
        spaces = np.flatnonzero(_space[text])
        edges = np.concatenate([[-1], spaces, [len(text)]])
        # Words with both a letter and a look-alike, or with a doubled letter that is unlikely there.
        letters, alikes = (np.diff(np.concatenate([[0], np.cumsum(x)])[np.maximum(edges, 0)]) > 0 for x in (letter, alike))
        double = np.flatnonzero((c[1:-1] == c[2:]) & letter[2:] & (text[2:] < 128))
        double = double[self.model[c[double], c[double + 1], c[double + 2]] < ODD_DOUBLE] + 1
        word = np.concatenate([np.flatnonzero(letters & alikes), np.searchsorted(spaces, double)])
        found = set(zip((edges[word] + 1).tolist(), edges[word + 1].tolist()))
        # Three single letters or more, set apart by the same separator; a letter may have several bytes.
        starts = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))
        char = text[starts[:-1]]
        sign = np.concatenate([[False], (_classes[char] > 0) | _alike[char] & ~_separator[char], [False]])
        alone = sign[1:-1] & ~sign[:-2] & ~sign[2:]
        gap = alone[:-2] & alone[2:] & _separator[char[1:-1]]
        run = np.flatnonzero(gap[:-2] & gap[2:] & (char[1:-3] == char[3:-1]))
        found.update(zip(starts[run].tolist(), starts[run + 5].tolist()))
        merged: list[tuple[int, int]] = []
        for start, end in sorted(found):
            if merged and start < merged[-1][1]:
                merged[-1] = merged[-1][0], max(end, merged[-1][1])
            else:
                merged.append((start, end))
        return merged

    def text(self, text: bytes) -> bytes:
        """The text in lower case, disguised words restored."""
        text, parts, done = text.lower(), [], 0
        for start, end in self.spans(np.frombuffer(text, np.uint8)):
            parts += [text[done:start], self.word(text[start:end])]
            done = end
        return b"".join([*parts, text[done:]]) if parts else text


def grams(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The number of every character sequence of the texts, and the text it is in."""
    coded = [b"\0" + t.translate(CLASS_OF) + b"\0" * GRAM for t in texts]
    c = np.frombuffer(b"".join(coded), np.uint8)
    value = np.zeros(max(0, len(c) - GRAM + 1), np.uint32)
    for i in range(GRAM):
        value <<= np.uint32(BITS)
        value |= c[i : i + len(value)]
    value *= np.uint32(2654435761)  # spreads the values; the upper bits are the number
    return value >> np.uint32(32 - GRAM_BITS), np.cumsum([0] + [len(t) for t in coded])


def _found(numbers: np.ndarray, starts: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each known sequence once for every text that has it: (text, place in ``known``'s table - 1)."""
    places = known[numbers]
    at = np.flatnonzero(places)
    pairs = np.unique((np.searchsorted(starts, at, side="right") - 1) << 32 | places[at].astype(np.int64))
    return pairs >> 32, (pairs & 0xFFFFFFFF) - 1


def _lookup(features: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << GRAM_BITS, np.uint16)
    table[features] = np.arange(1, len(features) + 1)
    return table


def fit_weights(doc: np.ndarray, feature: np.ndarray, y: np.ndarray, features: int, steps: int = 500) -> np.ndarray:
    """Ridge-penalized logistic regression on present features; the intercept comes last."""
    weights, squares = np.zeros(features + 1), np.full(features + 1, 1e-9)
    for _ in range(steps):
        margin = np.bincount(doc, weights[feature], len(y)) + weights[-1]
        wrong = (1 / (1 + np.exp(-margin)) - y) / max(1, len(y))
        slope = np.append(np.bincount(feature, wrong[doc], features), wrong.sum())
        slope[:-1] += 1e-5 * weights[:-1]
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
    return weights


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    sample: int = 20_000,
    features: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``id_col``, held_out, score, predicted.

    ``labels`` has ``id_col`` and toxic (1 or 0). The character model counts all texts. The
    classifier learns from at most ``sample`` labelled rows that are not held out, drawn by
    a hash of the id, and uses the ``features`` sequences that tell toxic rows best from
    others; rows with a null label teach nothing. Texts decide the score alone. Null and
    empty texts get the score of a text without any such sequence; repeated rows are scored
    alike; an empty table gives an empty one.
    """
    model = character_model(docs, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    drawn = (
        labels.select(F.col(id_col).alias("id"), F.col("toxic").alias("label"))
        .where(~held_out(F.col("id")) & F.col("label").isNotNull())
        .orderBy(F.xxhash64("id"), "label")
        .limit(sample)
    )

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in slices(batches, "text", 4 << 20):
            clear = [restorer.text(t or b"") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(clear, pa.binary()), batch.column("toxic")], ["text", "toxic"])

    taught = texts.join(F.broadcast(drawn), "id").select("text", (F.col("label") > 0).alias("toxic"))
    taught = stored(taught.mapInArrow(restored, "text binary, toxic boolean"), "toxicity")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, 1 << GRAM_BITS), np.int32)
        for batch in slices(batches, "text", 4 << 20):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            numbers, starts = grams(batch.column("text").to_pylist())
            for i, label in enumerate(toxic):
                n[int(label)][np.unique(numbers[starts[i] : starts[i + 1] - GRAM])] += 1
        found = np.flatnonzero(n.any(0))
        for part in np.array_split(found, len(found) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(n[1][part].astype(np.int64)), pa.array(n[0][part].astype(np.int64))],
                ["gram", "toxic", "clean"],
            )

    sizes = taught.agg(F.sum(F.col("toxic").cast("int")).alias("t"), F.count("*").alias("n")).first()
    t, c = sizes["t"] or 0, sizes["n"] - (sizes["t"] or 0)
    rate_t, rate_c, rate = F.col("toxic") / max(t, 1), F.col("clean") / max(c, 1), (F.col("toxic") + F.col("clean")) / max(t + c, 1)
    deviations = (rate_t - rate_c) / F.sqrt((rate * (1 - rate) + 1e-9) * (1 / max(t, 1) + 1 / max(c, 1)))
    counted = taught.mapInArrow(frequencies, "gram long, toxic long, clean long").groupBy("gram")
    summed = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 1")
    best = summed.withColumn("deviations", deviations).where(F.col("deviations") > CHANCE).orderBy(F.desc("deviations"), "gram")
    chosen = best.limit(features).toPandas()["gram"].to_numpy(np.int64)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _lookup(chosen)
        for batch in slices(batches, "text", 4 << 20):
            doc, feature = _found(*grams(batch.column("text").to_pylist()), known)
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(feature)), batch.column("toxic")], ["features", "toxic"]
            )

    rows: pd.DataFrame = taught.mapInArrow(present, "features array<long>, toxic boolean").toPandas()
    doc = np.repeat(np.arange(len(rows)), [len(f) for f in rows["features"]])
    feature = np.concatenate([np.zeros(0, np.int64), *rows["features"]]).astype(np.int64)
    weights = fit_weights(doc, feature, rows["toxic"].to_numpy(np.float64), len(chosen))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known = Restorer(model), _lookup(chosen)
        for batch in slices(batches, "text", 4 << 20):
            clear = [restorer.text(t or b"") for t in batch.column("text").to_pylist()]
            doc, feature = _found(*grams(clear), known)
            margin = np.bincount(doc, weights[feature], batch.num_rows) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-margin)))], ["id", "score"])

    scored = texts.mapInArrow(score, f"id {docs.schema[id_col].dataType.simpleString()}, score double")
    return scored.select(
        F.col("id").alias(id_col),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
