"""Count the tokens of texts under a word-level byte-pair vocabulary.

The count needs no token ids. A word starts as one symbol per UTF-8 byte, kept
in a doubly linked list; a heap yields the adjacent pair of lowest rank, which
is merged, until no ranked pair is left. Tokens = initial symbols - merges.
Words repeat, so each task remembers the counts of the words it has met.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import slices

#: How many words a task remembers before it starts afresh; bounds memory only.
REMEMBERED = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def merge_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges turn the symbols into tokens, lowest rank first and leftmost among equals."""
    n = len(symbols)
    symbols, after, before = list(symbols), [*range(1, n), -1], [*range(-1, n - 1)]
    heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get((a, b))) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if j < 0 or symbols[i] != a or symbols[j] != b:
            continue  # one of the two has been merged since
        merges += 1
        symbols[i], symbols[j] = a + b, ""
        after[i] = k = after[j]
        after[j] = -1
        if k >= 0:
            before[k] = i
            if (r := ranks.get((a + b, symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, a + b, symbols[k]))
        if (h := before[i]) >= 0 and (r := ranks.get((symbols[h], a + b))) is not None:
            heapq.heappush(heap, (r, h, symbols[h], a + b))
    return merges


class WordCounter(dict):
    """Tokens of each white-space separated word; computes and remembers those it has not met."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(a, b): r for r, (a, b) in enumerate(merges)}
        self.known = spec["model"]["vocab"].keys()
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.pieces = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
        )
        self.characters = byte_characters()
        self.piece_counts: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        # Letter by letter, as str.lower() gives a word's last sigma another form.
        plain = unicodedata.normalize("NFC", word)
        plain = plain.lower() if "Σ" not in plain else "".join(map(str.lower, plain))
        self[word] = n = sum(map(self.piece, self.pieces.findall(plain)))
        return n

    def piece(self, text: str) -> int:
        if (n := self.piece_counts.get(text)) is None:
            if len(self.piece_counts) >= REMEMBERED:
                self.piece_counts.clear()
            symbols = [self.characters[b] for b in text.encode()]
            symbols[-1] += self.end
            symbols = [s for s in symbols if s in self.known]
            self.piece_counts[text] = n = len(symbols) - merge_count(symbols, self.ranks)
        return n

    def text(self, text: str) -> int:
        found = 0
        if "<|" in text:
            text, found = self.special.subn(" ", text)
        # str.split() also splits at four control characters that are no white space to the vocabulary.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        words = regex.split(r"\p{White_Space}+", text) if odd else text.split()
        return found + sum(map(self.__getitem__, words))


def count_tokens(
    docs: DataFrame, vocabulary_file: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``vocabulary_file`` is a tokenizer description (JSON) with lower-casing byte-pair
    merges, read once where the job starts. Its special strings count as one token
    each where a text spells them out. Null and empty texts have 0 bytes and 0
    tokens; repeated rows are counted each; other columns are left out; an
    empty table gives an empty one.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCounter(vocabulary)
        for batch in slices(batches, "text"):
            counts = [words.text(t) if t else 0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    counted = slim.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
