"""Sets of hashed word shingles for batches of texts, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_sets(texts: list[bytes | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, end to end; and where each text's begin (one offset more than texts).

    Letters A-Z are lower-cased; words end at ASCII white space. A text with fewer
    than ``width`` words has all of them as its one shingle; without words it has none.
    """
    data = np.frombuffer(b" ".join([b"", *(t or b"" for t in texts), b""]), np.uint8)
    lengths = np.array([len(t or b"") + 1 for t in texts], np.int64)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[_LOWER[data]] * powers(_BASE, len(data)), dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data))[starts])
    text = np.searchsorted(np.cumsum(lengths), starts, side="left")
    counts = np.bincount(text, minlength=len(texts))
    first = np.cumsum(counts) - counts

    whole = np.zeros(len(words), np.uint64)
    for i in range(width):  # the last words of a text have no full shingle
        whole[: len(words) - i] = mix(whole[: len(words) - i] + words[i:] + np.uint64(i))
    has_full = np.arange(len(words)) + width <= (first + counts)[text]
    hashes, owner = whole[has_full], text[has_full]
    short = np.flatnonzero((counts > 0) & (counts < width))
    few = np.zeros(len(short), np.uint64)
    for i in range(width - 1):
        more = counts[short] > i
        few[more] = mix(few[more] + words[(first[short] + i)[more]] + np.uint64(100 + i))
    hashes, owner = np.concatenate([hashes, few]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
