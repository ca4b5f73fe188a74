"""A compressed store of token ids: Parquet rows that each hold one shard's grammar.

A shard is a run of documents in the order of their ids. Its tokens are compressed by
Re-Pair: frequent pairs of symbols are replaced by new symbols (nonterminals), again and
again, all pairs of a round at once. A row keeps the rules, how many tokens each of them
expands to, and the symbols left. No pair spans two documents, so any document can be
decoded alone: its symbols are known, and the expansion lengths say where each one's
tokens go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.encoding import encoder
from playmart.llm.words import mix, slices

_FIRST_RULE = 1 << 16  # ids of the vocabulary lie below
_IDS = 1 << 24  # a stored symbol has 24 bits


def compress(symbols: np.ndarray, first: np.ndarray, least: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols left, each document's range of them, and the rules' pairs (two columns).

    A round counts the pairs within documents and replaces those found `least` times or
    more; where two overlap, the more frequent one goes first, and a pair that this leaves
    fewer places waits. Rounds end when no pair is frequent. A pair never gets more
    frequent, so only new pairs and those frequent before are counted again.
    """
    symbols, last = symbols.astype(np.uint64), np.zeros(len(symbols), bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    rules, known, live = [np.zeros((0, 2), np.uint32)], _FIRST_RULE, ~last
    while len(at := np.flatnonzero(live)):
        pair = symbols[at] << np.uint64(32) | symbols[at + 1]
        beside, k = np.r_[False, np.diff(at) == 1], np.arange(len(at))
        again = beside & np.r_[False, pair[1:] == pair[:-1]]
        apart = (k - np.maximum.accumulate(np.where(again, 0, k))) % 2 == 0  # every other one in a run of one symbol
        names, which = np.unique(pair, return_inverse=True)
        count = np.bincount(which[apart], minlength=len(names))
        frequent = count[which] >= least
        live[at[~frequent]] = False
        rank = np.empty(len(names), np.int64)
        rank[np.lexsort((mix(names), count))] = np.arange(len(names))
        weight = np.where(frequent & apart, rank[which], -1)
        free = weight >= 0
        free[1:] &= ~beside[1:] | (weight[1:] > weight[:-1])
        free[:-1] &= ~beside[1:] | (weight[:-1] > weight[1:])
        used = np.flatnonzero(np.bincount(which[free], minlength=len(names)) >= least)[: _IDS - known]
        if not len(used):
            break
        name = np.zeros(len(names), np.uint64)
        name[used] = np.arange(known, known + len(used), dtype=np.uint64)
        rules.append(np.stack([names[used] >> np.uint64(32), names[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        known += len(used)
        free &= name[which] > 0
        taken = at[free]
        symbols[taken], last[taken] = name[which[free]], last[taken + 1]
        live[taken] = live[np.maximum(taken - 1, 0)] = True
        live &= ~last
        left = np.ones(len(symbols), bool)
        left[taken + 1] = False
        first = np.r_[0, np.cumsum(left)][first]
        symbols, last, live = symbols[left], last[left], live[left]
    return symbols.astype(np.uint32), first, np.concatenate(rules)


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """Tokens that each rule stands for. A rule's parts are ids or earlier rules."""
    lengths = np.zeros(len(rules), np.uint32)
    while (open_ := np.flatnonzero(lengths == 0)).size:
        parts = rules[open_].astype(np.int64) - _FIRST_RULE
        sizes = np.where(parts < 0, 1, lengths[np.maximum(parts, 0)])
        ready = (sizes > 0).all(1)
        lengths[open_[ready]] = sizes[ready].sum(1)
    return lengths


def token_counts(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Tokens that each symbol stands for."""
    return np.where(symbols < _FIRST_RULE, 1, np.r_[lengths, 1][np.maximum(symbols.astype(np.int64) - _FIRST_RULE, 0)]).astype(np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Tokens of the symbols."""
    symbols = symbols.astype(np.int64)
    begin = np.r_[0, np.cumsum(token_counts(symbols, lengths))]
    out, at = np.empty(begin[-1], np.uint32), begin[:-1]
    while len(symbols):
        plain = symbols < _FIRST_RULE
        out[at[plain]] = symbols[plain]
        parts, at = rules[symbols[~plain] - _FIRST_RULE].astype(np.int64), at[~plain]
        at = np.concatenate([at, at + token_counts(parts[:, 0], lengths)])
        symbols = parts.T.ravel()
    return out


def _pack(values: np.ndarray) -> bytes:
    """Numbers below 2**24 as a plane of 16 bits and one of 8."""
    return (values & 0xFFFF).astype("<u2").tobytes() + (values >> 16).astype(np.uint8).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    n = len(data) // 3
    return np.frombuffer(data, "<u2", n).astype(np.uint32) | np.frombuffer(data, np.uint8, n, 2 * n).astype(np.uint32) << 16


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all rows of `docs` and write the store to a new folder.

    Documents are stored in ascending order of `doc_id`, missing ids first; rows that
    repeat an id all stay. Each ends with `end_id`, which is all that a missing or empty
    text has. Other columns are not read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text")):
            ids, first = encoder(tokenizer).encode(batch.column("text"))
            ids, first = np.insert(ids, first[1:], end_id), first + np.arange(len(first))
            symbols, ranges, rules = compress(ids, first)
            row = {"shard": number, "tokens": len(ids), "doc_ids": batch.column("doc_id").to_pylist(), "symbols": np.diff(ranges), "rules": _pack(rules.ravel()), "lengths": expansion_lengths(rules).astype("<u4").tobytes(), "sequence": _pack(symbols)}
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row.values(), [pa.int64(), pa.int64(), pa.list_(batch.schema.field("doc_id").type), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()])], list(row))

    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    made = ordered.mapInArrow(shards, f"shard long, tokens long, doc_ids array<{kind}>, symbols array<long>, rules binary, lengths binary, sequence binary")
    made.select(F.spark_partition_id().alias("range"), "*").write.parquet(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document of a store, or of those in `doc_ids`.

    Only the documents asked for are decoded.

    `start` counts the tokens of all documents before it; `ids` holds its tokens as
    little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(path)
    kind, wanted = rows.schema["doc_ids"].dataType.elementType.simpleString(), set(doc_ids or [])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                rules, lengths = _unpack(row["rules"].as_py()).reshape(-1, 2), np.frombuffer(row["lengths"].as_py(), "<u4")
                sequence, counts, names = _unpack(row["sequence"].as_py()), row["symbols"].values.to_numpy(), row["doc_ids"].values
                asked = np.ones(len(names), bool) if doc_ids is None else np.isin(np.arange(len(names)), [i for i, x in enumerate(names.to_pylist()) if x in wanted])
                first = np.r_[0, np.cumsum(token_counts(sequence, lengths))][np.r_[0, np.cumsum(counts)]]
                ids, sizes = expand(sequence[np.repeat(asked, counts)], rules, lengths), np.diff(first)[asked]
                ends = np.r_[0, np.cumsum(sizes)]
                held = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([names.filter(pa.array(asked)), pa.array(row["before"].as_py() + first[:-1][asked]), pa.array(sizes), held], ["doc_id", "start", "n_tokens", "ids"])

    ranges = rows.groupBy("range").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("tokens").over(earlier.orderBy("range")), F.lit(0)).alias("range_start"))
    shards = rows.select("range", "shard", F.coalesce(F.sum("tokens").over(earlier.partitionBy("range").orderBy("shard")), F.lit(0)).alias("shard_start"))
    starts = shards.join(ranges, "range").select("range", "shard", (F.col("range_start") + F.col("shard_start")).alias("before"))
    placed = rows.join(starts, ["range", "shard"]).select("before", "doc_ids", "symbols", "rules", "lengths", "sequence")
    if doc_ids is not None:
        placed = placed.where(F.exists("doc_ids", lambda x: x.isin(doc_ids)))
    return placed.mapInArrow(documents, f"doc_id {kind}, start long, n_tokens long, ids binary")
