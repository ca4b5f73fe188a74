"""Verbatim matches of benchmark texts in documents, found with suffix arrays.

Documents are taken in shards, and each shard's words become a suffix array: the start of
every word, in the order of the words that follow within its document. A binary search
for each window of benchmark words gives all places where it occurs; windows that
continue each other join to the longest verbatim match. Suffixes are ordered by as many
words as a window has, or a few more, for no search looks further.

The benchmark is a query set: it goes to the executors in blocks of `BLOCK_WORDS` words,
and every block is held against all documents in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import LETTERS, Words, find_words, slices, text_bytes

BLOCK_WORDS = 2_000_000
_INDEX = 21  # bits of a position or rank when three of them share 63
_MATCHES = pa.struct([("words", pa.int64()), ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("at", pa.int64()), ("length", pa.int64())])))])


def suffix_array(rank: np.ndarray, until: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ranks from there on, `depth` of them or more.

    `until` holds for each position where its document ends; the shorter of two suffixes
    that agree comes first. Ranks are dense and start at 0.
    """
    at = np.arange(len(rank))
    order = np.argsort(rank, kind="stable")
    known = 1
    while known < depth:
        ahead = at + known
        follows = np.where(ahead < until, rank[np.minimum(ahead, len(rank) - 1)] + 1, 0)
        if len(rank) < 1 << _INDEX:
            key = np.sort(rank << (2 * _INDEX) | follows << _INDEX | at)
            order, key = key & ((1 << _INDEX) - 1), key >> _INDEX
            new = key[1:] != key[:-1]
        else:
            order = np.lexsort((follows, rank))
            new = (np.diff(rank[order]) != 0) | (np.diff(follows[order]) != 0)
        rank = np.empty_like(rank)
        rank[order] = np.r_[0, np.cumsum(new)]
        known *= 2
    return order


@dataclass
class Windows:
    """Windows of benchmark words: hashes (one row each), widths, items and places."""

    size: int
    hashes: np.ndarray
    width: np.ndarray
    item: np.ndarray
    at: np.ndarray
    ids: list[str] = field(default_factory=list)

    def find(self, words: Words) -> list[np.ndarray]:
        """Item, first word and length of each longest match, the words counted through."""
        row_end = np.repeat(words.first[1:], np.diff(words.first))
        known, rank = np.unique(words.hash, return_inverse=True)
        order = suffix_array(rank, row_end, self.size)
        wanted = np.minimum(np.searchsorted(known, self.hashes), len(known) - 1)
        used = np.arange(self.size) < self.width[:, None]
        here = np.flatnonzero(((known[wanted] == self.hashes) | ~used).all(1))
        wanted, used = wanted[here], used[here]

        def bound(past: bool) -> np.ndarray:
            low, high = np.zeros(len(here), np.int64), np.full(len(here), len(order))
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                at = order[middle][:, None] + np.arange(self.size)
                found = np.where(at < row_end[order[middle]][:, None], rank[np.minimum(at, len(rank) - 1)], -1)
                sign = np.sign(found - wanted[active]) * used[active]
                first = sign[np.arange(len(active)), (sign != 0).argmax(1)]
                right = (first <= 0) if past else (first < 0)
                low[active[right]], high[active[~right]] = middle[right] + 1, middle[~right]
            return low

        begin, end = bound(False), bound(True)
        count = end - begin
        window = np.repeat(here, count)
        place = order[np.repeat(begin - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())] if len(here) else np.zeros(0, int)
        shift = place - self.at[window]
        by = np.lexsort((place, shift, self.item[window]))
        item, shift, place, width = self.item[window][by], shift[by], place[by], self.width[window][by]
        starts = np.ones(len(item), bool)
        starts[1:] = (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(place) != 1) | (row_end[place[1:]] != row_end[place[:-1]])
        lasts = np.flatnonzero(np.r_[starts[1:], True]) if len(item) else np.zeros(0, int)
        starts = np.flatnonzero(starts)
        return [item[starts], place[starts], place[lasts] + width[lasts] - place[starts]]


def _blocks(items: DataFrame, item_id: str, text: str, size: int) -> Iterator[Windows]:
    """Windows of all items that have words, `BLOCK_WORDS` words or one item at a time."""

    def block(rows: list[tuple[str, str]]) -> Windows:
        words = find_words(*text_bytes(pa.array([x for _, x in rows], pa.string())), LETTERS, lower=True)
        counts = np.diff(words.first)
        windows = np.where(counts, np.maximum(counts - size + 1, 1), 0)
        item = np.repeat(np.arange(len(rows)), windows)
        at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        width = np.minimum(counts[item], size)
        place = (words.first[item] + at)[:, None] + np.arange(size)
        hashes = words.hash[np.minimum(place, len(words.hash) - 1)] if len(words.hash) else np.zeros((0, size), np.uint64)
        return Windows(size, hashes, width, item, at, [x for x, _ in rows])

    rows: list[tuple[str, str]] = []
    held = 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        rows.append((row[0], row[1]))
        held += row[1].count(" ") + 1
        if held >= BLOCK_WORDS:
            yield block(rows)
            rows, held = [], 0
    if rows:
        yield block(rows)


def _search(windows: Windows | None, text: Column) -> Column:
    @F.arrow_udf("struct<words:long,matches:array<struct<item_id:string,at:long,length:long>>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], _MATCHES)]
            for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 4_000_000, 1 << 20):
                words = find_words(*text_bytes(batch.column("text")), LETTERS, lower=True)
                item, place, length = windows.find(words) if windows and len(words.hash) else [np.zeros(0, int)] * 3
                row = np.searchsorted(words.first, place, "right") - 1
                by = np.lexsort((item, place))
                item, place, length, row = item[by], place[by], length[by], row[by]
                ids = pa.array(np.array([*(windows.ids if windows else []), None], object)[item], pa.string())
                found = pa.StructArray.from_arrays([ids, pa.array(place - words.first[row]), pa.array(length)], fields=list(_MATCHES.field("matches").type.value_type))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32()), found, type=_MATCHES.field("matches").type)
                parts.append(pa.StructArray.from_arrays([pa.array(np.diff(words.first)), lists], fields=list(_MATCHES)))
            yield pa.concat_arrays(parts)

    return search(text)


def find_matches(docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text", report: str = "report") -> DataFrame:
    """All rows of `docs` with a column `report`, added or replaced: a struct

    * words: how many words the text has
    * matches: array of (item_id, at, length), the longest verbatim matches of at least
      `size` words, as word positions; an item of fewer words matches as a whole
    * hit: how many words of the text lie in a match

    Words are runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased. Missing texts
    and texts without words match nothing, on either side. Repeated items all match.
    """
    found = [_search(windows, F.col(text)) for windows in _blocks(benchmark, item_id, item_text, size)] or [_search(None, F.col(text))]
    searched = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != report]).alias("doc"), F.array(*found).alias("found"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["at"].alias("at"), (m["at"] + m["length"]).alias("end"))))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        spans,
        F.struct(zero.alias("upto"), zero.alias("hit")),
        lambda seen, x: F.struct(F.greatest(seen["upto"], x["end"]).alias("upto"), (seen["hit"] + F.greatest(zero, x["end"] - F.greatest(x["at"], seen["upto"]))).alias("hit")),
    )["hit"]
    joined = searched.select("doc", F.col("found")[0]["words"].alias("words"), F.flatten(F.transform("found", lambda x: x["matches"])).alias("matches"))
    return joined.select("doc.*", F.struct("words", "matches", covered.alias("hit")).alias(report))
