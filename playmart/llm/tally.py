"""Counting many keys within a task before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


class Tally:
    """Counts of integer keys by name; it holds about `most` keys before it gives rows out."""

    SCHEMA = "language string, key long, n long"

    def __init__(self, most: int = 2_000_000) -> None:
        self.parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.most = most

    def add(self, name: str, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = self.parts.setdefault(name, [])
        parts.append((keys, counts))
        if len(parts) > 16:
            parts[:] = [summed(*(np.concatenate(x) for x in zip(*parts)))]
            if sum(len(x) for parts in self.parts.values() for x, _ in parts) > self.most:
                yield from self.rows()

    def rows(self) -> Iterator[pa.RecordBatch]:
        """All counts so far, as rows of `SCHEMA`; the tally is then empty."""
        for name, parts in self.parts.items():
            keys, counts = summed(*(np.concatenate(x) for x in zip(*parts)))
            for k in range(0, len(keys), 100_000):
                own = keys[k : k + 100_000].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(own), pa.string()), pa.array(own), pa.array(counts[k : k + 100_000])], ["language", "key", "n"])
        self.parts.clear()
