"""Language identification with n-gram filters that answer for all languages at once.

Training counts the 4-byte n-grams of every document by language. An n-gram belongs to a
language when it is frequent there and not much more frequent elsewhere; that set is at
most ``1 / min_share`` n-grams for each language, whatever the corpus holds. The sets
go into one Bloom filter whose cells are bit masks, one bit for each language, so a
lookup returns all languages that hold an n-gram. A text's language is the one with the
most n-grams, after the share that each language's bits match by chance is taken off.

A text that is missing or has no letter is `und` with score 0, and so is every text
when nothing was learned. Ties go to the language first in alphabetical order. Only the
named columns are read; others may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.tally import Tally
from playmart.llm.words import LOWER, mix, slices, text_bytes

UNKNOWN = "und"
_HASHES = 3
_FOLD = LOWER.copy()
_FOLD[[x for x in range(128) if not chr(x).isalpha()]] = 0x20


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """4-byte n-grams of all rows and each row's range of them (rows + 1).

    Bytes of other characters than letters are blanks; an n-gram that starts with two
    blanks is left out, and one that would pass the end of its text is filled up with
    blanks.
    """
    data = _FOLD[data]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    gram, part = data.astype(np.uint32), data
    blank = data == 0x20
    for k in range(3):
        part = np.append(part[1:], np.uint8(0x20))
        part[ends] = 0x20
        gram <<= np.uint32(8)
        gram |= part
        if k == 0:
            blank &= part == 0x20
    kept = np.flatnonzero(~blank)
    return gram[kept], np.searchsorted(kept, offsets)


def count_grams(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """(language, gram, n): how often each n-gram occurs in all texts of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in slices(batches, "text"):
            grams, first = _grams(*text_bytes(batch.column("text")))
            names = batch.column("language").dictionary_encode()
            key = np.sort(np.repeat(names.indices.to_numpy().astype(np.uint64), np.diff(first)) << np.uint64(32) | grams)
            at = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
            counts, key = np.diff(np.r_[at, len(key)]), key[at]
            cut = np.searchsorted(key >> np.uint64(32), np.arange(len(names.dictionary) + 1, dtype=np.uint64))
            for k, name in enumerate(names.dictionary.to_pylist()):
                own = slice(cut[k], cut[k + 1])
                yield from tally.add(name, (key[own] & np.uint64(0xFFFFFFFF)).astype(np.uint32), counts[own])
        yield from tally.rows()

    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    return rows.mapInArrow(count, Tally.SCHEMA).groupBy("language", F.col("key").alias("gram")).agg(F.sum("n").alias("n"))


@dataclass
class LanguageFilters:
    """The learned filter: `cells[k]` has bit i set if an n-gram of language i, hashed,
    fell on k; more than 64 languages take more columns. `chance` is the probability
    that an n-gram outside a language is found in it."""

    languages: list[str]
    cells: np.ndarray
    chance: np.ndarray

    def _at(self, grams: np.ndarray) -> list[np.ndarray]:
        value = mix(grams.astype(np.uint64) + np.uint64(1))
        step = (value >> np.uint64(32)) | np.uint64(1)
        return [((value + np.uint64(k) * step) & np.uint64(len(self.cells) - 1)).astype(np.int64) for k in range(_HASHES)]

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams that the language holds."""
        grams, first = _grams(data, offsets)
        counts = np.diff(first)
        out = np.zeros((len(counts), len(self.languages)))
        masks = np.bitwise_and.reduce([self.cells[at] for at in self._at(grams)])
        for k in range(len(self.languages)):
            hits = np.r_[0, np.cumsum((masks[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1), dtype=np.int64)]
            share = (hits[first[1:]] - hits[first[:-1]]) / np.maximum(counts, 1)
            out[:, k] = np.clip((share - self.chance[k]) / (1 - self.chance[k]), 0, 1)
        return out


def learn(docs: DataFrame, text: str = "text", language: str = "lang", min_share: float = 2e-5, typical: float = 0.25) -> LanguageFilters:
    """Learn from every row that has a text and a language.

    An n-gram belongs to a language if it makes at least `min_share` of its n-grams, and
    at least `typical` times the share that any other language has of it.
    """
    counts = count_grams(docs, text, language)
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "language").select("language", "gram", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= min_share)
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    found = shares.join(most, "gram").where(F.col("share") >= typical * F.col("most")).groupBy("language").agg(F.collect_list("gram").alias("grams")).collect()
    sets = {row.language: np.array(row.grams, np.uint64) for row in sorted(found, key=lambda row: row.language)}
    size = 1 << max(10, int(12 * max((len(x) for x in sets.values()), default=1)).bit_length())
    filters = LanguageFilters(list(sets), np.zeros((size, max(1, -(-len(sets) // 64))), np.uint64), np.zeros(len(sets)))
    for k, grams in enumerate(sets.values()):
        for at in filters._at(grams):
            filters.cells[at, k // 64] |= np.uint64(1 << (k % 64))
        filters.chance[k] = ((filters.cells[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() ** _HASHES
    return filters


def identify(filters: LanguageFilters, text: Column) -> Column:
    """A struct (language, score) for each text; the score is the share, from 0 to 1, of
    the text's n-grams that the language holds."""
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        seen = np.r_[0, np.cumsum((_FOLD[data] != 0x20) & (data < 128))]
        found = seen[offsets[1:]] > seen[offsets[:-1]]
        for k in np.flatnonzero(~found & (np.diff(offsets) > 0)):
            found[k] = any(x.isalpha() for x in data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8", "replace"))
        return found

    @F.arrow_udf("struct<language:string,score:double>")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*filters.languages, UNKNOWN], object)
        for texts in batches:
            parts = []
            for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
                data, offsets = text_bytes(batch.column("text"))
                letters = has_letter(data, offsets)
                if filters.languages:
                    shares = filters.shares(data, offsets)
                    which, score = shares.argmax(1), shares.max(1)
                else:
                    which, score = np.full(len(letters), -1), np.zeros(len(letters))
                parts.append(pa.StructArray.from_arrays([pa.array(names[np.where(letters, which, -1)], pa.string()), pa.array(np.where(letters, score, 0.0))], fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return best(text)
