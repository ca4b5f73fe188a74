"""Quality rules: a document must be long enough, not repeat itself, and look like prose.

The last is judged by distribution. Each language has a reference, from all its texts:
the shares of character classes, and those of its most common words and of all others. A
document's own two histograms are held against every reference with the Jensen-Shannon
distance, and the nearest one counts. Short texts scatter more, so the limit on words
holds from `least_words` words on; the limit on characters holds for all that pass the
base rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.measures import CLASSES, measure
from playmart.llm.tables import stored
from playmart.llm.tally import Tally
from playmart.llm.words import slices
from playmart.operators.ranking import top_k_per_group

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = pa.struct([(x, pa.int64()) for x in _COUNTS] + [("char_distance", pa.float64()), ("word_distance", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())])


@dataclass
class References:
    """For each language the shares of `CLASSES`, and those of its common words in the
    order of `words` and of all other words. `words` are hashes, `own` tells which belong
    to a language."""

    languages: list[str]
    classes: np.ndarray
    words: np.ndarray
    own: np.ndarray
    shares: np.ndarray


def learn_references(docs: DataFrame, text: str = "text", language: str = "lang", common: int = 40) -> References:
    """Count all texts that have a language; `common` words are kept for each of them."""
    size = len(CLASSES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in slices(batches, "text"):
            names = batch.column("language").dictionary_encode()
            seen = measure(batch.column("text"))
            for k, name in enumerate(names.dictionary.to_pylist()):
                rows = names.indices.to_numpy() == k
                hashes, counts = np.unique(seen.lower.hash[np.repeat(rows, np.diff(seen.lower.first))] >> np.uint64(8), return_counts=True)
                yield from tally.add(name, np.r_[-1 - np.arange(size), hashes.astype(np.int64)], np.r_[seen.classes[rows].sum(0), counts])
        yield from tally.rows()

    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    counts = stored(rows.mapInArrow(count, Tally.SCHEMA).groupBy("language", "key").agg(F.sum("n").alias("n")), "word-counts")
    top = top_k_per_group(counts.where("key >= 0"), ["language"], [F.col("n").desc(), F.col("key")], common).select("language", "key", "n")
    totals = counts.where("key >= 0").groupBy("language").agg(F.sum("n").alias("n")).select("language", F.lit(-1 - size).cast("long").alias("key"), "n")
    found = counts.where("key < 0").union(totals).union(top).collect()  # a few rows for each language
    languages = sorted({row.language for row in found})
    words = np.array(sorted({row.key for row in found if row.key >= 0}), np.int64)
    classes, shares = np.zeros((len(languages), size)), np.zeros((len(languages), len(words) + 1))
    for row in found:
        k = languages.index(row.language)
        if row.key >= 0:
            shares[k, np.searchsorted(words, row.key)] = row.n
        elif row.key == -1 - size:
            shares[k, -1] += row.n
        else:
            classes[k, -1 - row.key] = row.n
    shares[:, -1] -= shares[:, :-1].sum(1)
    return References(languages, classes / np.maximum(classes.sum(1, keepdims=True), 1), words, shares[:, :-1] > 0, shares / np.maximum(shares.sum(1, keepdims=True), 1))


def distance(found: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row's counts to a distribution."""
    p = found / np.maximum(found.sum(1, keepdims=True), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(reference > 0, reference * np.log2(reference / middle), 0)
    return np.sqrt(np.clip(parts.sum(1) / 2, 0, 1))


def judge(references: References, text: Column, char_limit: float = 0.27, word_limit: float = 0.5, least_words: int = 50) -> Column:
    """A struct for each text: the counts of `measures`, `char_distance` and
    `word_distance` to the nearest reference, `base_failed` and `kept`.

    The base rules ask for 20 words, and for at most 30 % of the words in windows of eight
    words that the text repeats. `kept` asks for them and for distances within the limits.
    A missing or empty text fails. Without any reference the distances are 0.
    """

    def verdicts(texts: pa.Array) -> pa.Array:
        seen = measure(texts)
        chars, words = np.full((2, max(1, len(references.languages)), len(texts)), 0.0)
        row = np.repeat(np.arange(len(texts)), np.diff(seen.lower.first))
        if len(references.words):
            hashes = (seen.lower.hash >> np.uint64(8)).astype(np.int64)
            at = np.minimum(np.searchsorted(references.words, hashes), len(references.words) - 1)
            at = np.where(references.words[at] == hashes, at, len(references.words))
            width = len(references.words) + 1
            counts = np.bincount(row * width + at, minlength=len(texts) * width).reshape(-1, width)
            for k in range(len(references.languages)):
                own = np.flatnonzero(references.own[k])
                parts = np.column_stack([counts[:, own], seen.n_words - counts[:, own].sum(1)])
                words[k] = distance(parts, references.shares[k][np.r_[own, -1]])
                chars[k] = distance(seen.classes, references.classes[k])
        nearest = (chars + words).argmin(0), np.arange(len(texts))
        chars, words = chars[nearest], words[nearest]
        failed = (seen.n_words < 20) | (100 * seen.n_repeat_words > 30 * seen.n_words)
        kept = ~failed & (chars <= char_limit) & ((words <= word_limit) | (seen.n_words < least_words))
        return pa.StructArray.from_arrays([pa.array(x) for x in (*(getattr(seen, c) for c in _COUNTS), chars, words, failed, kept)], fields=list(_RESULT))

    @F.arrow_udf("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,char_distance:double,word_distance:double,base_failed:boolean,kept:boolean>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([pa.array([], _RESULT), *(verdicts(batch.column("text")) for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"))])

    return judged(text)
