"""How the tokens of two tokenizers line up in each text, and how usual each pairing is.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends; within it, each
two tokens that share a byte are linked. How often two ids are linked in the whole corpus
tells which id of one vocabulary stands for an id of the other.

1. Tasks align texts and collect (pair of ids, document, links) records. Each `RUN_RECORDS`
   of them become a run: sorted by pair, parted by the second tokenizer's id and compressed.
2. Runs of one part are merged, up to `FAN_IN` at a time, through a heap over their next
   blocks, until one run holds the part's links by pair. The second tokenizer's ids come in
   order, so an id's most frequent partner is known once its pairs have passed.
3. Each run meets the counts of its part and gives every document its share.

Texts are aligned word by word: both tokenizers always cut before a single blank between
two other characters. Words repeat, so a task remembers the alignment of recent ones.
"""

from __future__ import annotations

import heapq
import os
import re
import secrets
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import stored
from playmart.llm.tally import summed
from playmart.llm.words import slices

#: Records in a run, runs merged at once, parts of the second tokenizer's ids.
RUN_RECORDS, FAN_IN, PARTS = 2_000_000, 64, 32
#: Words, and links in them, that a task remembers.
WORDS, WORD_LINKS = 200_000, 4_000_000

_TOTAL = np.dtype([("pair", "<u4"), ("records", "<u4"), ("links", "<u8")])
_RECORD = np.dtype([("place", "<u4"), ("links", "<u4")])
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SCHEMA = "doc_id long, run long, place int, n_a long, n_b long, n_groups long, n_links long, groups string, part int, totals binary, records binary"


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, the others in order from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}


class Aligner:
    """Aligns words by a byte-level tokenizer file (a) and a sentence-piece model (b).

    A word has its counts, groups as text and linked pairs, `b << 16 | a` each; `whole` is
    false if a tokenizer doesn't give the word's bytes back.
    """

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        of = _byte_of()
        self.bytes_a = {i: bytes(of[c] for c in token) if all(c in of for c in token) else token.encode() for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.stats = np.zeros((0, 5), np.int64)
        self.pairs: list[np.ndarray] = []
        self.held = 0

    def _align(self, word: bytes, a: list[int], b: list[int]) -> tuple[int, int, int, int, bool]:
        x, y = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        groups, pairs, i, j = [], [], 0, 0
        whole = b"".join(x) == word == b"".join(y)
        if whole:
            first, end_a, end_b = (0, 0), len(x[0]), len(y[0])
            while True:
                pairs.append(b[j] << 16 | a[i])
                step_a, step_b = end_a <= end_b, end_b <= end_a
                i, j = i + step_a, j + step_b
                if step_a and step_b:
                    groups.append(",".join(map(str, a[first[0] : i])) + "|" + ",".join(map(str, b[first[1] : j])))
                    first = (i, j)
                    if i == len(a):
                        break
                end_a += len(x[i]) if step_a else 0
                end_b += len(y[j]) if step_b else 0
        self.groups.append(";".join(groups))
        self.pairs.append(np.array(pairs, np.uint32))
        self.held += len(pairs)
        return len(a), len(b), len(groups), len(pairs), whole

    def learn(self, words: set[str]) -> None:
        """Align the words that aren't known yet; each starts with a blank."""
        new, stats = [w for w in words if w not in self.known], []
        for at in range(0, len(new), 4096):
            some = new[at : at + 4096]
            found = self.a.encode_batch_fast(some, add_special_tokens=False)
            for word, a, b in zip(some, found, self.b.encode([w[1:] for w in some], num_threads=1)):
                self.known[word] = len(self.groups)
                stats.append(self._align(word.encode(), a.ids, b))
        self.stats = np.concatenate([self.stats, np.array(stats, np.int64).reshape(-1, 5)])


def _packed(rows: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(rows.tobytes())


def _run_rows(run: int, keys: list[np.ndarray], links: list[np.ndarray]) -> Iterator[dict]:
    """Rows of a run, one for each part, from keys `pair << 32 | place`."""
    key, n = summed(np.concatenate(keys), np.concatenate(links))
    pair = (key >> np.uint64(32)).astype(np.uint32)
    part = (pair >> np.uint32(16)) % PARTS
    for p in np.unique(part):
        own = np.flatnonzero(part == p)
        first = np.flatnonzero(np.r_[True, np.diff(pair[own]) != 0])
        totals, records = np.empty(len(first), _TOTAL), np.empty(len(own), _RECORD)
        totals["pair"], totals["records"], totals["links"] = pair[own[first]], np.diff(np.r_[first, len(own)]), np.add.reduceat(n[own], first)
        records["place"], records["links"] = key[own] & np.uint64(0xFFFFFFFF), n[own]
        yield {"run": run, "part": int(p), "totals": _packed(totals), "records": _packed(records)}


def _blocks(run: bytes) -> Iterator[np.ndarray]:
    reader = zstandard.ZstdDecompressor().stream_reader(run)
    while block := reader.read(_TOTAL.itemsize << 16):
        yield np.frombuffer(block, _TOTAL)


def merge_runs(runs: list[bytes]) -> Iterator[np.ndarray]:
    """Blocks of a run that holds the links of all runs; a few blocks of each are in memory."""
    sources, held, heap = [_blocks(run) for run in runs], {}, []

    def refill(k: int) -> None:
        if (block := next(sources[k], None)) is None:
            held.pop(k, None)
        else:
            held[k] = block
            heapq.heappush(heap, (int(block["pair"][-1]), k))

    for k in range(len(sources)):
        refill(k)
    while heap:
        bound, k = heapq.heappop(heap)
        taken = []
        for other, block in held.items():
            at = np.searchsorted(block["pair"], bound, "right")
            taken.append(block[:at])
            held[other] = block[at:]
        refill(k)
        rows = np.concatenate(taken)
        if len(rows):
            pairs, links = summed(rows["pair"], rows["links"])
            block = np.zeros(len(pairs), _TOTAL)
            block["pair"], block["links"] = pairs, links
            yield block


def _merged(rows: pa.Table) -> pa.Table:
    packer = zstandard.ZstdCompressor(level=1).compressobj()
    run = b"".join([*(packer.compress(block.tobytes()) for block in merge_runs(rows["totals"].to_pylist())), packer.flush()])
    return pa.table({"part": rows["part"][:1].cast(pa.int32()), "run": rows["merge"][:1].cast(pa.int64()), "totals": pa.array([run], pa.binary())})


def pair_counts(runs: DataFrame) -> DataFrame:
    """(part, run, totals) with one run for each part, from any number of them."""
    while (most := runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0) > 1:
        merge = F.pmod("run", F.lit(-(-most // FAN_IN)))
        runs = stored(runs.select("part", merge.alias("merge"), "totals").groupBy("part", "merge").applyInArrow(_merged, "part int, run long, totals binary"), "pair-counts")
    return runs


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the counts of a part add to each document of a run."""
    part = None
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
            if row["part"] != part:
                part, counts = row["part"], np.concatenate(list(_blocks(row["counts"])))
                side = counts["pair"] >> np.uint32(16)
                first = np.flatnonzero(np.r_[True, side[1:] != side[:-1]])
                highest = np.repeat(np.maximum.reduceat(counts["links"], first), np.diff(np.r_[first, len(side)]))
            totals = np.concatenate(list(_blocks(row["totals"])))
            records = np.frombuffer(zstandard.ZstdDecompressor().stream_reader(row["records"]).readall(), _RECORD)
            at = np.repeat(np.searchsorted(counts["pair"], totals["pair"]), totals["records"])
            links = records["links"].astype(np.int64)
            places, best = summed(records["place"], np.where(counts["links"][at] == highest[at], links, 0))
            _, total = summed(records["place"], counts["links"][at].astype(np.int64) * links)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), row["run"])), pa.array(places.astype(np.int32)), pa.array(best), pa.array(total)], ["run", "place", "best", "total"])


def align_tokens(docs: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of `docs`.

    Texts are encoded with one blank before them. `groups` lists the ids of a and b in each
    group, as in `a1,a2|b1;a3|b2,b3`; with `digest` it is the SHA-256 of that, for results that
    are only compared. `n_best` counts the links whose pair is the most frequent one of its
    id of b, ties included; `count_sum` adds up the corpus-wide counts of all links. A text
    that is missing, empty or not given back byte for byte has zeros and no groups. Repeated
    rows count each. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, schema = Aligner(path_a, path_b), pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _SCHEMA.split(", "))])
        run, place, size, keys, links = secrets.randbits(62), 0, 0, [], []
        for batch in slices(batches, "text"):
            if len(aligner.known) > WORDS or aligner.held > WORD_LINKS:
                aligner.clear()
            texts = [_CUT.split(x) if x else [] for x in batch.column("text").to_pylist()]
            words = [[" " + w for w in x] for x in texts]
            aligner.learn({w for x in words for w in x})
            at = [[aligner.known[w] for w in x] for x in words]
            counts, stats = np.array([len(x) for x in at], np.int64), aligner.stats
            word, row = np.array([k for x in at for k in x], np.int64), np.repeat(np.arange(len(at)), counts)
            whole = np.bincount(row, 1 - stats[word, 4], len(at)) == 0
            sums = [np.where(whole, np.bincount(row, stats[word, k], len(at)), 0).astype(np.int64) for k in range(4)]
            groups = [";".join([aligner.groups[k] for k in x]) if good and x else "" for x, good in zip(at, whole)]
            if digest:
                groups = [sha256(x.encode()).hexdigest() if x else "" for x in groups]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "run": np.full(len(at), run), "place": np.arange(place, place + len(at), dtype=np.int32), **dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums)), "groups": groups, "part": pa.nulls(len(at)), "totals": pa.nulls(len(at)), "records": pa.nulls(len(at))}, schema)
            held = whole[row]
            key, times = np.unique(row[held] << 32 | word[held], return_counts=True)
            if len(key):
                pairs = [aligner.pairs[k] for k in (key & 0xFFFFFFFF).tolist()]
                width = np.array([len(x) for x in pairs])
                places = np.repeat(((key >> 32) + place).astype(np.uint64), width)
                key, times = summed(np.concatenate(pairs).astype(np.uint64) << np.uint64(32) | places, np.repeat(times, width))
                keys.append(key)
                links.append(times)
                size += len(key)
            place += len(at)
            if size >= RUN_RECORDS:
                yield pa.RecordBatch.from_pylist(list(_run_rows(run, keys, links)), schema)
                run, place, size, keys, links = secrets.randbits(62), 0, 0, [], []
        if size:
            yield pa.RecordBatch.from_pylist(list(_run_rows(run, keys, links)), schema)

    aligned = stored(docs.mapInArrow(align, _SCHEMA), "alignments")
    runs = aligned.where("part is not null").select("part", "run", "totals", "records")
    counts = pair_counts(runs.select("part", "run", "totals")).select("part", F.col("totals").alias("counts"))
    shares = runs.join(counts, "part").mapInArrow(_shares, "run long, place int, best long, total long").groupBy("run", "place").agg(F.sum("best").alias("best"), F.sum("total").alias("total"))
    found = aligned.where("part is null").join(shares, ["run", "place"], "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("best", F.lit(0)).cast("long").alias("n_best"), F.coalesce("total", F.lit(0)).cast("long").alias("count_sum"), "groups")
