"""Encode texts to token ids with a byte-level byte-pair vocabulary, and decode them.

The vocabulary is a file of base64 tokens and ranks. Texts are encoded in Arrow
batches by ``tiktoken``, which splits and merges them in compiled code. A token
may end inside a character, so bytes are joined before they are read as UTF-8.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import slices

#: Splits text before merging: contractions, letters, digits or symbols with one leading space, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def build_tokenizer(ranks: dict[bytes, int], split: str = SPLIT) -> tiktoken.Encoding:
    """A model that merges within each match of ``split``."""
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Texts to arrays of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole_text, self.one_piece = build_tokenizer(ranks), build_tokenizer(ranks, r"(?s).+")
        # The pattern's white space is the Unicode property, which leaves out four control characters.
        unicode_space = SPLIT.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self.pieces = regex.compile(unicode_space).findall

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.whole_text.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # the library cannot split very long runs of white space
            return np.concatenate([self.one_piece.encode_to_numpy(p, disallowed_special=()) for p in self.pieces(text)])


class Decoder:
    """Token ids back to bytes or text."""

    def __init__(self, tokenizer: tiktoken.Encoding):
        self.to_bytes = tokenizer.decode_bytes

    def to_text(self, ids: Iterable[int]) -> str:
        """Whole characters, also where tokens split them; bytes that form none become U+FFFD."""
        return self.to_bytes(ids).decode("utf-8", errors="replace")


def token_lengths(ranks: dict[bytes, int]) -> np.ndarray:
    """Bytes of each token, by id."""
    found = np.zeros(max(ranks.values()) + 1, np.int32)
    found[list(ranks.values())] = [len(token) for token in ranks]
    return found


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in slices(batches, "text", 1 << 20):
        yield batch, [t or "" for t in batch.column("text").to_pylist()]


def encode_documents(docs: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, then n_tokens, ids and ends (arrays of int).

    Token i covers the text's UTF-8 bytes from ends[i-1] to ends[i]. Columns of
    ``docs`` that have these names are replaced. Null and empty texts have no
    tokens; repeated rows are encoded each; an empty table gives an empty one.
    """
    ranks = read_ranks(ranks_file)
    made = {"n_tokens": "long", "ids": "array<int>", "ends": "array<int>"}
    kept = [c for c in docs.columns if c != text_col and c not in made]
    names = [f"k{i}" for i in range(len(kept))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = Encoder(ranks), token_lengths(ranks)
        for batch, texts in _texts(batches):
            ids = [encoder.encode(t).astype(np.int32) for t in texts]
            counts = np.array([len(i) for i in ids], np.int64)
            bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            ends = np.concatenate([np.cumsum(lengths[i], dtype=np.int32) for i in ids])
            lists = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (np.concatenate(ids), ends)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [pa.array(counts), *lists], names + list(made))

    slim = docs.select(*(F.col(f"`{c}`").alias(k) for k, c in zip(names, kept)), F.col(text_col).alias("text"))
    schema = [f"{k} {docs.schema[c].dataType.simpleString()}" for k, c in zip(names, kept)]
    encoded = slim.mapInArrow(encode, ", ".join(schema + [f"{c} {kind}" for c, kind in made.items()]))
    return encoded.select(*(F.col(k).alias(c) for k, c in zip(names, kept)), *made)


def round_trip_digest(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text; digests of both instead of the tokens themselves.

    One row per input row: ``id_col``, n_tokens, ids_sha256 (of the decimal ids
    joined by one space), decoded_sha256 (of the decoded bytes). Null and empty
    texts have no ids and decode to nothing.
    """
    ranks = read_ranks(ranks_file)

    def sha(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        decoder = Decoder(encoder.whole_text)
        decimals = [str(i) for i in range(max(ranks.values()) + 1)]
        for batch, texts in _texts(batches):
            counts, spelled, decoded = [], [], []
            for text in texts:
                ids = encoder.encode(text).tolist()
                counts.append(len(ids))
                spelled.append(sha(" ".join(map(decimals.__getitem__, ids)).encode()))
                decoded.append(sha(decoder.to_bytes(ids)))
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(spelled), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = slim.mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_col)
