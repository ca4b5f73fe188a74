"""Packing of tokenized documents into sequences of fixed capacity, best fit first.

Documents (or pieces of those longer than a sequence) are range-sorted by length, the
longest first. The packing then goes in supersteps, one for each length: its documents
all look for their successor among the gaps, the smallest gap that holds them; where
many want the same one, their rank in the sort decides who gets which; the gaps shrink,
and what found no place looks again, or opens new sequences. This gives the sequences
that best-fit decreasing gives when it takes one document after another.

Documents of one length are alike to the sweep, and so are sequences with one gap. So it
works on runs of them, of which there are at most a few for each length up to the
capacity, whatever the number of documents. Sorting the documents, ranking them and
sending each to its place is done by the executors.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.encoding import encoder
from playmart.llm.tables import stored
from playmart.llm.words import slices
from playmart.operators.ranking import number_rows


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's ids and `end_id`, in pieces
    of at most `capacity` ids.

    Only the last piece may be shorter. `start` counts the document's ids before it, and
    `ids` holds the ids as little-endian unsigned 32-bit integers. A missing or empty text
    is one piece with `end_id` alone.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, first = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids.astype("<u4"), first[1:], end_id)
            first = first + np.arange(len(first))
            count = -(-np.diff(first) // capacity)
            row = np.repeat(np.arange(len(count)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = first[row] + piece * capacity
            end = np.minimum(begin + capacity, first[row + 1])
            offsets = pa.py_buffer((np.r_[begin, first[-1]] * 4).astype(np.int32))
            binary = pa.Array.from_buffers(pa.binary(), len(row), [None, offsets, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(end - begin), binary], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit_runs(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for `lengths[n]` documents of each length n: runs (length, first rank, end
    rank, first sequence, documents in each sequence, offset in it)."""
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence and count
    out, opened = [], 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in runs:
                insort(gaps, gap)
            runs.setdefault(gap, []).append((first, count))

    for length in sorted(lengths, reverse=True):
        rank, total = 0, lengths[length]
        while rank < total:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap = capacity
                first, count = opened, -(-(total - rank) // (capacity // length))
                opened += count
            each = gap // length
            full, rest = divmod(min(total - rank, count * each), each)
            for begin, number, docs in ((first, full, each), (first + full, int(rest > 0), rest)):
                if number:
                    out.append((length, rank, rank + number * docs, begin, docs, capacity - gap))
                    rank += number * docs
                    leave(gap - docs * length, begin, number)
            used = full + (rest > 0)
            leave(gap, first + used, count - used)
    return out


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """All rows of `pieces` with `sequence_id` and `offset`, added or replaced.

    `pieces` has a column `length`, from 1 to `capacity`, and may have any others but
    `_row`; only lengths are sorted, the rest joins them in their places. The pieces of a sequence fill it from offset 0 without gaps, and together
    are at most `capacity` long.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(*columns).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    lengths = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # capacity rows at most
    before, longer = {}, 0
    for length in sorted(lengths, reverse=True):
        before[length], longer = longer, longer + lengths[length]
    runs = [(n, before[n] + a + 1, before[n] + b + 1, s, each, at) for n, a, b, s, each, at in best_fit_runs(lengths, capacity)]
    places = pieces.sparkSession.createDataFrame(runs, "run_length long, first long, until long, sequence long, each long, at long")
    ranked = number_rows(pieces.select("_row", "length"), [F.col("length").desc(), F.col("_row")], "rank")
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until")))
    rank = F.col("rank") - F.col("first")
    placed = placed.select("_row", (F.col("sequence") + F.floor(rank / F.col("each"))).cast("long").alias("sequence_id"), (F.col("at") + rank % F.col("each") * F.col("length")).cast("long").alias("offset"))
    return pieces.join(placed, "_row").select(*columns, "sequence_id", "offset")
