"""Counts that describe a text's form, for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.words import LOWER, WHITE, Words, find_words, shingles, text_bytes

_LINE = np.arange(256) != 0x0A
#: Classes of characters; a character of several bytes counts once.
CLASSES = ("lower", "upper", "digit", "blank", "line_feed", "stop", "symbol", "mark", "other")
_SYMBOLS = b"#*$%&|<>"


def _class_of(byte: int) -> int:
    x = chr(byte)
    if byte >= 0x80:
        return 8
    if x.islower() or x.isupper():
        return 0 if x.islower() else 1
    if x.isdigit():
        return 2
    if byte == 0x0A:
        return 4
    return 3 if byte <= 0x20 else 5 if x in ".," else 6 if byte in _SYMBOLS else 7


_CLASS = np.array([_class_of(x) for x in range(256)])
_CLASS[0x80:0xC0] = len(CLASSES)  # bytes that continue a character


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return total[first[1:]] - total[first[:-1]]


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct values of each row; rows number 1024 at most."""
    row = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    key = np.sort(row << np.uint64(54) | hashes >> np.uint64(10))
    new = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
    return np.bincount((key[new] >> np.uint64(54)).astype(np.int64), minlength=len(first) - 1)


def repeated_words(words: Words, size: int = 8) -> np.ndarray:
    """Words of each row in windows of `size` words that the row has twice or more."""
    counts = np.diff(words.first)
    value, first = shingles(words, size)
    whole = np.repeat(counts >= size, np.diff(first))
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), np.diff(first))
    key = row << np.uint64(54) | value >> np.uint64(10)
    order = np.sort(key[whole])
    again = np.unique(order[1:][order[1:] == order[:-1]])
    edge = np.zeros(len(words.hash) + 1, np.int64)
    if len(again):
        found = again[np.minimum(np.searchsorted(again, key), len(again) - 1)] == key
        window = np.flatnonzero(found & whole)
        at = window - first[row[window].astype(np.int64)] + words.first[row[window].astype(np.int64)]
        np.add.at(edge, at, 1)
        np.add.at(edge, at + size, -1)
    return _sums(np.cumsum(edge[:-1]) > 0, words.first)


@dataclass
class Measures:
    """Per row: words, code points in words, symbols, repeated lines that have a word,
    words in repeated windows, lines, distinct words (case of A-Z aside), and characters
    of each of `CLASSES`. `lower` has the words with A-Z lower-cased."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    n_distinct: np.ndarray
    classes: np.ndarray
    lower: Words


def measure(texts: pa.Array) -> Measures:
    """Measure up to 1000 texts; one that is missing is like an empty one."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, ~WHITE)
    lower = find_words(LOWER[data], offsets, ~WHITE)
    lines = find_words(data, offsets, _LINE)
    written = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    with_word = np.r_[0, np.cumsum(written)][lines.first]
    kind = _CLASS[data]
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    width = len(CLASSES) + 1
    classes = np.bincount(row * width + kind, minlength=len(texts) * width).reshape(-1, width)[:, :-1]
    return Measures(
        np.diff(words.first), _sums((kind != width - 1) & ~WHITE[data], offsets), classes[:, CLASSES.index("symbol")], np.diff(with_word) - _distinct(lines.hash[written], with_word),
        repeated_words(words), _sums(~_LINE[data], offsets) + 1, _distinct(lower.hash, lower.first), classes, lower,
    )
