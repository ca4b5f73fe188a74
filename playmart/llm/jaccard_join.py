"""Documents linked by the Jaccard similarity of their word n-grams, joined exactly.

1. Each document becomes a set of n-gram hashes, and a point: the counts of its n-grams in
   each of 128 groups, or of more for a larger set: were the counts high, unrelated sets
   would look alike. Equal sets are copies; a task sends only one of them on.
2. In any one order of all n-grams, documents that link share one of their first few, so
   these bring them together. In the order used, n-grams that are frequent in a sample come
   last; others come by their hashes. The smallest document with an n-gram leads a block.
3. Each block indexes its points in an R-tree. The sum of the coordinate minima bounds the
   overlap of a box with a whole box of others, then of each two documents. Documents
   without any partner left end here, before their texts are moved.
4. Those that pairs left connect come together once, and pairs that survive, and aren't
   linked through others yet, are verified on the sets.
5. Links and copies give the connected components.

No pair that links is lost, at any size. A block too large for a task is dealt out in
parts, and each two parts meet in a task. Sets are compared by 54-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import stored
from playmart.llm.words import WHITE, find_words, mix, shingles, slices, text_bytes
from playmart.operators.graph import connected_components

_BITS = 54
_MASK = np.uint64((1 << _BITS) - 1)
_DIMENSIONS = 128
_FANOUT = 32
#: Stands for a count of 255 or more in bounds, which are sums of 32-bit floats.
_MANY = 1e12
#: Documents sampled, and n-grams put last at most, to order n-grams; any order finds all links.
SAMPLE_DOCS, FREQUENT_GRAMS = 5_000, 100_000
#: Points, and n-grams, that a task holds at once for a block.
BLOCK_POINTS, BLOCK_GRAMS = 40_000, 2_000_000


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of up to 1000 rows, sorted by row, and each row's range."""
    words = find_words(*text_bytes(texts), ~WHITE, lower=True)
    value, first = shingles(words, size)
    row = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    value = np.sort(row << np.uint64(_BITS) | value >> np.uint64(64 - _BITS))
    value = value[np.r_[True, value[1:] != value[:-1]]] if len(value) else value
    return value & _MASK, np.searchsorted(value, np.arange(len(first), dtype=np.uint64) << np.uint64(_BITS))


def levels(sizes: np.ndarray) -> np.ndarray:
    """0 for sets under 1024 n-grams, and 1 more for each doubling; a set of level k is
    counted in 128 * 2**k groups, so that a group holds eight n-grams or fewer on average."""
    return np.maximum(np.frexp(np.maximum(sizes, 1) / (4 * _DIMENSIONS))[1] - 1, 0).astype(np.int64)


def count_points(grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All sets' counts by group as bytes, end to end, and each set's offsets (sets + 1);
    255 stands for that many or more."""
    groups = _DIMENSIONS << levels(np.diff(first))
    ends = np.r_[0, np.cumsum(groups)]
    at = np.repeat(ends[:-1], np.diff(first)) + (grams % np.repeat(groups, np.diff(first)).astype(np.uint64)).astype(np.int64)
    return np.minimum(np.bincount(at, minlength=ends[-1]), 255).astype(np.uint8), ends


def _folded(points: np.ndarray, ends: np.ndarray, rows: np.ndarray, groups: int) -> np.ndarray:
    """Points of sets of one level, in a number of groups that they may exceed."""
    held = int(ends[rows[0] + 1] - ends[rows[0]])
    counts = points[ends[rows][:, None] + np.arange(held)]
    return np.minimum(counts.reshape(len(rows), -1, groups).sum(1, dtype=np.int32), 255).astype(np.uint8) if held > groups else counts


def _bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of the minima of two points' counts, rounded up."""
    least = np.minimum(a, b)
    return (least.reshape(-1, least.shape[-1]) @ np.ones(least.shape[-1], np.float32)).reshape(least.shape[:-1]) * 1.000001


class CountTree:
    """R-tree over group counts: a box holds `_FANOUT` points, or boxes, of similar sizes.

    An overlap with any set in a box is at most the sum of the minima of its upper corner
    and the other's, so lower corners aren't needed. Where both hold `_MANY` in a group,
    only the sizes bound the overlap. `order` gives each point's set.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.lexsort((*points.T[:4], sizes))
        points, sizes = points[self.order], sizes[self.order]
        self.levels = [(np.where(points == 255, np.float32(_MANY), points.astype(np.float32)), sizes, sizes)]
        while len(self.levels[-1][0]) > 1:
            corner, least, most = self.levels[-1]
            at = np.arange(0, len(corner), _FANOUT)
            self.levels.append((np.maximum.reduceat(corner, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at)))

    def _near(self, box: int, percent: int) -> np.ndarray:
        """Points, from this box of points on, in boxes that may hold a partner of its own."""
        corner, least, most = (x[box] for x in self.levels[1])
        found = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, 0, -1):
            corners, lower, upper = self.levels[depth]
            found = found[(lower[found] * percent <= most * 100) & (upper[found] * 100 >= least * percent)]
            bound = _bound(corners[found], corner)
            found = found[(bound >= _MANY) | (bound * (100 + percent) >= percent * (least + lower[found]))]
            found = (found[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            found = found[found < len(self.levels[depth - 1][0])]
        return found[found >= box * _FANOUT]

    def pairs(self, percent: int, apart: list[np.ndarray], label: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sets a and b of pairs whose overlap may reach the similarity.

        Only pairs that differ in each array of `apart` come. Pairs with one label are left
        out; the caller may change labels between steps.
        """
        points, sizes, _ = self.levels[0]
        for box in range(-(-len(sizes) // _FANOUT) if len(sizes) > 1 else 0):
            own = np.arange(box * _FANOUT, min((box + 1) * _FANOUT, len(sizes)))
            near = self._near(box, percent)
            step = max(16, (1 << 18) // points.shape[1])
            for k in range(0, len(near), step):
                other = near[k : k + step]
                names = label[self.order[own]]
                if (names == names[0]).all():
                    other = other[label[self.order[other]] != names[0]]
                bound = _bound(points[own][:, None], points[other])
                bound = np.where(bound >= _MANY, np.minimum(sizes[own][:, None], sizes[other]), bound)
                fits = (bound * (100 + percent) >= percent * (sizes[own][:, None] + sizes[other])) & (other > own[:, None])
                a, b = np.nonzero(fits)
                a, b = self.order[own[a]], self.order[other[b]]
                new = label[a] != label[b]
                for kind in apart:
                    new &= kind[a] != kind[b]
                if new.any():
                    yield a[new], b[new]


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the sets of each pair, and all that share their labels, one label."""
    while True:
        x, y = label[a], label[b]
        if not (x != y).any():
            return
        root = np.arange(len(label))
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        label[:] = root[label]


def _similar_of_few(points: np.ndarray, ends: np.ndarray, sizes: np.ndarray, apart: list[np.ndarray], percent: int, label: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As `similar`, for so few sets that a tree costs more than it saves."""
    order = np.argsort(sizes)
    a, b = (order[x] for x in np.triu_indices(len(sizes), 1))
    fits = sizes[a] * 100 >= percent * sizes[b]
    for names in apart:
        fits &= names[a] != names[b]
    for a, b in zip(a[fits].tolist(), b[fits].tolist()):
        if label[a] != label[b]:
            small, large = points[ends[a] : ends[a + 1]], points[ends[b] : ends[b + 1]]
            if len(large) > len(small):
                large = np.minimum(large.reshape(-1, len(small)).sum(0), 255)
            least = np.minimum(small, large)
            if int(least.sum()) * (100 + percent) >= percent * int(sizes[a] + sizes[b]) or least.max() == 255:
                yield np.array([a]), np.array([b])


def similar(points: np.ndarray, ends: np.ndarray, sizes: np.ndarray, part: np.ndarray, percent: int, label: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs whose points allow the similarity, in a tree for each two levels that sizes
    may span; if the sets are of two parts, only pairs across them."""
    level = levels(sizes)
    across = [part] if len(part) and part.min() != part.max() else []
    if len(sizes) <= _FANOUT:
        yield from _similar_of_few(points, ends, sizes, across, percent, label)
        return
    for low in np.unique(level):
        own = np.flatnonzero(level == low)
        for high in np.unique(level[(level >= low) & (level <= low + (100 // percent).bit_length())]):
            rows, apart = own, across
            held = _folded(points, ends, own, _DIMENSIONS << int(low))
            if high > low:
                more = np.flatnonzero(level == high)
                rows, apart = np.r_[own, more], [*across, level]
                held = np.concatenate([held, _folded(points, ends, more, _DIMENSIONS << int(low))])
            names = label[rows]
            for a, b in CountTree(held, sizes[rows]).pairs(percent, [x[rows] for x in apart], names):
                yield rows[a], rows[b]
                names[:] = label[rows]


def candidates(points: np.ndarray, ends: np.ndarray, sizes: np.ndarray, part: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block, a set of the group that links may lead to, by their points."""
    label = np.arange(len(sizes))
    for a, b in similar(points, ends, sizes, part, percent, label):
        merge_labels(label, a, b)
    return label


def connect(grams: np.ndarray, first: np.ndarray, part: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block, a set of the group that links lead to, verified."""
    sizes = np.diff(first)
    known, gram = np.unique(grams, return_inverse=True)
    label, held = np.arange(len(sizes)), np.zeros(len(known), bool)
    for left, right in similar(*count_points(grams, first), sizes, part, percent, label):
        for a in np.unique(left):
            b = right[left == a]
            b = b[label[b] != label[a]]
            if not len(b):
                continue
            own = gram[first[a] : first[a + 1]]
            held[own] = True
            ends = np.cumsum(sizes[b])
            at = np.repeat(first[b] - (ends - sizes[b]), sizes[b]) + np.arange(ends[-1])
            both = np.add.reduceat(held[gram[at]].astype(np.int64), ends - sizes[b])
            held[own] = False
            linked = b[both * 100 >= percent * (sizes[a] + sizes[b] - both)]
            merge_labels(label, np.full(len(linked), a), linked)
    return label


def frequent_grams(docs: DataFrame, size: int) -> np.ndarray:
    """N-grams that several documents of a sample hold, the most frequent last."""

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(gram_sets(batch.column("text"), size)[0].astype(np.int64))], ["gram"])

    share = min(1.0, SAMPLE_DOCS / max(docs.count(), 1))
    counts = docs.select("text").sample(share, 1).mapInArrow(grams_of, "gram long").groupBy("gram").count().where("count >= 5")
    return np.array([r.gram for r in counts.orderBy(F.desc("count"), "gram").limit(FREQUENT_GRAMS).collect()][::-1], np.uint64)


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()


def _dealt(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Members with `part`, `low` and `high`: those of a block (leader, low, high) weigh
    about `most` together, and each two members of a leader are in one block."""
    parts = members.groupBy("leader").agg(F.ceil(F.sum(weight) * 2 / most).cast("int").alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    dealt = members.join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    Words are runs of other characters than white space, A-Z lower-cased. A document's
    set holds its distinct runs of `size` words, or its whole sequence if it has fewer.
    Two documents link when 100 * intersection >= `percent` * union; `component_id` is the
    smallest id that links lead to. Documents without words, or without a text, have an
    empty set and link with nothing. Ids are whole numbers; rows that repeat an id are
    documents of their own that share it. A row without an id is only linked to its exact
    copies. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    frequent = frequent_grams(docs, size)
    by_hash = np.argsort(frequent)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, np.uint64)
        for batch in slices(batches, "text"):
            grams, first = gram_sets(batch.column("text"), size)
            counts = np.diff(first)
            sums = [np.r_[np.uint64(0), np.cumsum(mix(grams + np.uint64(k)))] for k in (1, 2)]
            a, b = (x[first[1:]] - x[first[:-1]] for x in sums)
            new, named = np.zeros(len(a), bool), np.flatnonzero(batch.column("doc_id").is_valid())
            new[named[np.unique(a[named], return_index=True)[1]]] = True
            new &= (counts > 0) & ~np.isin(a, sent)  # of equal sets with an id, a task sends one
            sent = np.concatenate([sent, a[new]])
            lead = np.where(new, counts + percent * counts // -100 + 1, 0)
            ends = np.r_[0, np.cumsum(lead)]
            points, place = count_points(grams, first)
            if len(frequent):
                at = by_hash[np.searchsorted(frequent[by_hash], grams).clip(max=len(frequent) - 1)]
                rank = np.where(frequent[at] == grams, at + 1, 0)
                grams = grams[np.argsort(np.repeat(np.arange(len(counts)) * (len(frequent) + 1), counts) + rank, kind="stable")]
            keys = grams[np.repeat(first[:-1] - ends[:-1], lead) + np.arange(ends[-1])].astype(np.int64)
            held = pa.Array.from_buffers(pa.binary(), len(a), [None, pa.py_buffer(place.astype(np.int32)), pa.py_buffer(points)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64)), held, lists], ["doc_id", "n", "a", "b", "point", "keys"])

    def edges_of(rows: pa.Table, label: np.ndarray) -> pa.Table:
        ids, other = rows["doc_id"].to_numpy(), np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": ids[other], "b": ids[label[other]]})

    def survivors(rows: pa.Table) -> pa.Table:
        points, ends = text_bytes(rows["point"].combine_chunks())
        return edges_of(rows, candidates(points, ends, rows["n"].to_numpy(), rows["part"].to_numpy(), percent))

    def links(rows: pa.Table) -> pa.Table:
        found = []
        for batch in slices(iter(rows.select(["text"]).to_batches()), "text"):
            grams, first = gram_sets(batch.column("text"), size)
            found.append((grams, np.diff(first)))
        grams, sizes = (np.concatenate(x) for x in zip(*found))
        return edges_of(rows, connect(grams, np.r_[0, np.cumsum(sizes)], rows["part"].to_numpy(), percent))

    profiles = stored(docs.mapInArrow(profile, "doc_id long, n long, a long, b long, point binary, keys array<long>"), "profiles")
    sent = profiles.where("doc_id is not null").select("doc_id", "n", F.explode("keys").alias("key"))
    leaders = sent.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    members = stored(sent.join(leaders, "key").select("leader", "doc_id", "n").distinct(), "members")
    points = profiles.where("size(keys) > 0").select("doc_id", "n", "point")
    blocks = _dealt(members, F.greatest(F.lit(1), F.col("n") / (4 * _DIMENSIONS)), BLOCK_POINTS).join(points, ["doc_id", "n"])
    near = stored(blocks.groupBy("leader", "low", "high").applyInArrow(survivors, "a long, b long").distinct(), "survivors")
    groups = connected_components(_ends(near), near).select(F.col("label").alias("leader"), F.col("node").alias("doc_id"))
    blocks = _dealt(groups.join(points.groupBy("doc_id").agg(F.max("n").alias("n")), "doc_id"), F.col("n"), BLOCK_GRAMS).select("leader", "doc_id", "part", "low", "high")
    texts = docs.where("text is not null").join(blocks, "doc_id")
    found = stored(texts.groupBy("leader", "low", "high").applyInArrow(links, "a long, b long").distinct(), "links")

    copies = profiles.where("n > 0").groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"))
    firsts = stored(profiles.join(copies, ["n", "a", "b"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "firsts")
    same = firsts.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).join(found.select("a").union(found.select("b")).distinct(), "a", "left_semi")
    edges = found.union(same)
    labels = connected_components(_ends(edges), edges).select(F.col("node").alias("first"), "label")
    return firsts.join(labels, "first", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("label", "first").alias("component_id"))
