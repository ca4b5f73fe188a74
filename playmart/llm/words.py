"""Vectorized splitting and hashing of words over Arrow string columns.

Texts stay in Arrow's byte buffer: words are found and hashed with NumPy over many rows
at once, so no Python object is made per word. A missing text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of words made of digits, lower-case letters and non-ASCII characters.
LETTERS = np.r_[np.zeros(0x30, bool), np.ones(10, bool), np.zeros(39, bool), np.ones(26, bool), np.zeros(5, bool), np.ones(128, bool)]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for exponents 0 to n."""
    if len(_powers[0]) <= n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for k, base in enumerate((_BASE, inverse)):
            factors = np.full(n + 1, base)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows, end to end, and each row's offsets (rows + 1)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a run of rows: byte ranges in `data`, a 64-bit hash, and per row the
    range `first[row] : first[row + 1]` of its words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, lower: bool = False, cuts: np.ndarray | None = None) -> Words:
    """Split rows into the longest runs of bytes for which `in_word` holds.

    `cuts` (one flag more than bytes) marks further places where a run ends.
    """
    if lower:
        data = LOWER[data]
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool) if cuts is None else cuts
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverse = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return Words(data, start, end, mix((sums[end] - sums[start]) * inverse[start]), np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1_000_000, most_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds at most `most_bytes` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            until = min(at + most_rows, max(at + 1, int(np.searchsorted(total, before + most_bytes, "right"))))
            yield batch.slice(at, until - at)
            at = until


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words and per row the range of its runs; a row of
    fewer words, but not none, has its whole sequence as one."""
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.r_[0, np.cumsum(runs)]
    at = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    width = np.repeat(np.minimum(counts, size), runs)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = k < width
        if here.all():
            value = mix(value + words.hash[at + k] + np.uint64(k + 1))
        else:
            value[here] = mix(value[here] + words.hash[at[here] + k] + np.uint64(k + 1))
    return value, first
