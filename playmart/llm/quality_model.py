"""A quality classifier that can be read: an additive model with pairwise interactions.

Every feature of a text's form is cut into bins. The model is a table of weights for each
feature and for a few pairs of features, and a text's score adds up one entry of each.
Tables are learned in cycles: each one in turn takes a small step towards what the others
leave unexplained, as far as a tree of at most four leaves over its bins can tell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.measures import CLASSES, measure
from playmart.llm.words import slices

FEATURES = ("log_words", "word_length", "distinct_words", "repeated_words", "repeated_lines", "line_words", *CLASSES)


def features(text: Column) -> Column:
    """Array of `FEATURES` for each text: logarithms, means and shares, 0 for no text."""
    kind = pa.list_(pa.float32())

    @F.arrow_udf("array<float>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], kind)]
            for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
                m = measure(batch.column("text"))
                words, chars = np.maximum(m.n_words, 1), np.maximum(m.classes.sum(1, keepdims=True), 1)
                columns = [np.log1p(m.n_words), m.word_chars / words, m.n_distinct / words, m.n_repeat_words / words, m.n_dup_lines / m.n_lines, np.log1p(m.n_words / m.n_lines)]
                table = np.column_stack([*columns, m.classes / chars]).astype(np.float32)
                parts.append(pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * len(FEATURES)), pa.array(table.ravel())))
            yield pa.concat_arrays(parts)

    return described(text)


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a run of bins in two."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - g[-1] ** 2 / (w[-1] + 1)
    at = int(gain[:-1].argmax()) if len(gain) > 1 else 0
    return (float(gain[at]), at + 1) if len(gain) > 1 else (0.0, 1)


def _tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Steps of a two-level tree over a table of bins, and its gain.

    A table of two axes is cut along the first, and each part along the second.
    """
    best = (np.full(gradient.shape, gradient.sum() / (weight.sum() + 1)), 0.0)
    flat = gradient.ndim == 1
    for axis in range(gradient.ndim):
        g, w = np.moveaxis(gradient, axis, 0), np.moveaxis(weight, axis, 0)
        gain, cut = _split(g if flat else g.sum(1), w if flat else w.sum(1))
        step = np.zeros(g.shape)
        for part in (slice(0, cut), slice(cut, None)):
            own_g, own_w = (g[part], w[part]) if flat else (g[part].sum(0), w[part].sum(0))
            if not len(own_g):
                continue
            more, at = _split(own_g, own_w)
            gain += more
            sides = [own_g[:at].sum() / (own_w[:at].sum() + 1), own_g[at:].sum() / (own_w[at:].sum() + 1)]
            step[part] = np.where(np.arange(len(own_g)) < at, *sides)
        if gain > best[1]:
            best = (np.moveaxis(step, 0, axis), gain)
    return best


@dataclass
class AdditiveModel:
    """Bin edges of each feature, and tables of weights: `start` alone, one for each
    feature, and one for each pair in `pairs`, over every `COARSE`-th edge."""

    edges: list[np.ndarray]
    start: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)

    COARSE = 4

    def _cells(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fine = np.stack([np.searchsorted(e, values[:, k], "right") for k, e in enumerate(self.edges)])
        return fine, fine // self.COARSE

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability, 0 to 1, of the label 1 for rows of features."""
        fine, coarse = self._cells(values)
        total = np.full(len(values), self.start)
        for k, table in enumerate(self.tables):
            if k < len(self.edges):
                total += table[fine[k]]
            else:
                a, b = self.pairs[k - len(self.edges)]
                total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, bins: int = 32, cycles: int = 150, pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Learn from rows of features and labels 0 or 1.

    First come the tables of single features, then those of the pairs that explain most
    of what is left. With no rows every score is 0.5, with one label only it is near it.
    """
    if not len(labels):
        return AdditiveModel([np.zeros(0)] * len(FEATURES))
    model = AdditiveModel([np.unique(np.quantile(x, np.arange(1, bins) / bins)) for x in values.T])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.start = float(np.log(share / (1 - share)))
    fine, coarse = model._cells(values)
    total = np.full(len(labels), model.start)

    def sums(cells: tuple[np.ndarray, ...], shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        at = np.ravel_multi_index(cells, shape)
        return tuple(np.bincount(at, x, int(np.prod(shape))).reshape(shape) for x in (labels - p, p * (1 - p)))

    def learn(cells: list[tuple[np.ndarray, ...]], shapes: list[tuple[int, ...]]) -> None:
        tables = [np.zeros(shape) for shape in shapes]
        for _ in range(cycles):
            for cell, table in zip(cells, tables):
                step = np.clip(_tree(*sums(cell, table.shape))[0], -4, 4) * rate
                table += step
                total[:] += step[cell]
        model.tables += tables

    learn([(x,) for x in fine], [(len(e) + 1,) for e in model.edges])
    size = [len(e) // model.COARSE + 1 for e in model.edges]
    gains = {(a, b): _tree(*sums((coarse[a], coarse[b]), (size[a], size[b])))[1] for a, b in combinations(range(len(size)), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    learn([(coarse[a], coarse[b]) for a, b in model.pairs], [(size[a], size[b]) for a, b in model.pairs])
    return model


def train(labelled: DataFrame, max_rows: int = 50_000) -> AdditiveModel:
    """Fit on (id, features, label) rows, on at most `max_rows` of them.

    Of more, those with the lowest hashes of their ids are taken. Rows without a label or
    features are left out.
    """
    rows = labelled.where("label is not null and features is not null").orderBy(F.xxhash64("id"), "id").limit(max_rows).select("features", "label").toArrow()
    values = np.array(rows["features"].to_pylist(), np.float32).reshape(-1, len(FEATURES))
    return fit(values, rows["label"].to_numpy().astype(float))


def score(model: AdditiveModel, described: Column) -> Column:
    """The model's score, 0 to 1, for arrays of `FEATURES`."""

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))))

    return scored(described)
