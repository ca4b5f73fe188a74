"""Vectors linked by their cosine, found by cross-polytope hashing.

1. Equal vectors are copies: one of them stands for all.
2. Each table rotates vectors at random (signs and fast Hadamard transforms, three times)
   and names the axis nearest to each, `axes` times over: vectors at a small angle often
   get the same name. A vector also goes where one of its axes is the second nearest.
   Tables are added until made-up pairs just at the limit meet with the probability asked.
3. Vectors that share a bucket are compared in double precision. A pair that meets in
   several buckets counts in the first one only, so no pairs are sent or stored.
4. Links and copies give the connected components.

A bucket too large for a task is dealt out in parts, and each two parts meet in a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.jaccard_join import merge_labels
from playmart.llm.tables import dealt, stored
from playmart.llm.words import mix
from playmart.operators.graph import connected_components

#: Vectors of a bucket that a task compares at once.
BLOCK_VECTORS = 4_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row, whose length is a power of two; lengths stay."""
    rows, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
        step *= 2
    return x.reshape(rows, width) / math.sqrt(width)


def nearest_axes(x: np.ndarray, seed: int) -> list[np.ndarray]:
    """The nearest and second nearest of the 2 * width signed axes after a random rotation."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for s in signs:
        x = hadamard(x * s)
    size = np.abs(x)
    row, two = np.arange(len(x)), np.argpartition(-size, 1, axis=1)[:, :2]
    two = np.where((size[row, two[:, 0]] >= size[row, two[:, 1]])[:, None], two, two[:, ::-1])
    return [2 * two[:, k] + (x[row, two[:, k]] < 0) for k in (0, 1)]


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; no square over- or underflows on the way."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def bucket_names(x: np.ndarray, table: int, axes: int) -> np.ndarray:
    """Each row's `axes` + 1 buckets in a table: by its nearest axes, and with one of them
    replaced by the second nearest."""
    names = np.full((len(x), axes + 1), table << 32 | x.shape[1], np.uint64)
    x = np.pad(x, ((0, 0), (0, (1 << max(x.shape[1] - 1, 1).bit_length()) - x.shape[1])))
    found = [nearest_axes(x, table * 64 + k) for k in range(axes)]
    for k, (first, second) in enumerate(found):
        for probe in range(axes + 1):
            names[:, probe] = mix(names[:, probe] + (second if probe == k + 1 else first).astype(np.uint64) + np.uint64(1))
    return names


def tables_for(width: int, axes: int, cosine: float, recall: float) -> int:
    """Tables in which pairs at this cosine meet at least once with probability `recall`."""
    a, b = np.random.default_rng(5).normal(size=(2, 4000, max(width, 2)))
    a = unit(a)
    b = cosine * a + math.sqrt(1 - cosine**2) * unit(b - (a * b).sum(1, keepdims=True) * a)
    met, tables = np.zeros(len(a), bool), 0
    while met.mean() < recall:
        names = [bucket_names(x, tables, axes) for x in (a, b)]
        met |= (names[0][:, :, None] == names[1][:, None]).any((1, 2))
        tables += 1
    return tables


def compare(x: np.ndarray, copies: np.ndarray, buckets: np.ndarray, bucket: int, part: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a bucket, how many others it links with that it met in no bucket
    of a smaller name, and a vector of the group that these links lead to.

    If they are dealt in parts, only pairs across these count.
    """
    met = np.eye(len(x), dtype=bool)
    if part is not None:
        met |= part[:, None] == part
    row, at = np.nonzero(buckets < bucket)
    order = np.argsort(buckets[row, at], kind="stable")
    row, name = row[order], buckets[row, at][order]
    for rows in np.split(row, np.flatnonzero(np.diff(name)) + 1):
        if len(rows) > 1:
            met[np.ix_(rows, rows)] = True
    links, label = np.zeros(len(x), np.int64), np.arange(len(x))
    for k in range(0, len(x), 512):
        linked = (x[k : k + 512] @ x.T >= cosine) & ~met[k : k + 512]
        links[k : k + 512] = linked @ copies
        a, b = np.nonzero(linked & (label[k : k + 512, None] != label))
        merge_labels(label, a + k, b)
    return links, label


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _matrix_of_names(buckets: pa.Array) -> np.ndarray:
    return buckets.flatten().to_numpy().reshape(len(buckets), -1)


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.998, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id) for every row of `vectors`.

    `n_links` counts the other rows whose cosine with this one is at least `cosine`, and
    `component_id` is the smallest id that links lead to. Every link counted is a true one;
    a pair right at the limit is found with probability `recall`, a closer one more often,
    and equal vectors always. Missing and zero vectors, and those with missing, infinite or
    NaN components, link with nothing; vectors of different lengths don't link. Rows that
    repeat an id with another vector share their links to other vectors. A row without an
    id is only linked to its exact copies. Other columns are not read.
    """
    v = F.col("vector")
    sound = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector")).withColumn("vector", F.when(sound, v))
    rows = rows.withColumns({"a": F.when(v.isNotNull(), F.xxhash64(v)), "b": F.xxhash64(F.lit(1), v)})
    distinct = stored(rows.where("a is not null").groupBy("a", "b").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    named = distinct.where("node is not null")
    count, width = named.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(2))).first()
    axes = max(1, round(math.log(max(count, 2)) / math.log(2 * max(width, 2))))
    tables = tables_for(width, axes, cosine, recall)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                for k in range(0, own.num_rows, 2000):
                    part = own.slice(k, 2000)
                    x = unit(_matrix(part.column("vector")))
                    names = np.concatenate([bucket_names(x, t, axes) for t in range(tables)], 1).astype(np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * names.shape[1], pa.int32()), pa.array(names.ravel()))
                    yield pa.RecordBatch.from_arrays([part.column("node"), part.column("a"), lists], ["node", "a", "buckets"])

    def links(group: pa.Table) -> pa.Table:
        x, buckets = unit(_matrix(group["vector"].combine_chunks())), _matrix_of_names(group["buckets"].combine_chunks())
        part = group["part"].to_numpy() if group["low"][0] != group["high"][0] else None
        found, label = compare(x, group["copies"].to_numpy(), buckets, group["bucket"][0].as_py(), part, cosine)
        node, own = group["node"].to_numpy(), np.flatnonzero(found)
        return pa.table({"a": node[own], "b": node[label[own]], "links": found[own]})

    names = stored(named.select("node", "a", "vector").mapInArrow(name, "node long, a long, buckets array<long>"), "buckets")
    members = names.select("node", "a", F.explode(F.array_distinct("buckets")).alias("bucket"))
    blocks = dealt(members, ["bucket"], "a", BLOCK_VECTORS).join(named.join(names, ["node", "a"]), ["node", "a"])
    found = stored(blocks.groupBy("bucket", "low", "high").applyInArrow(links, "a long, b long, links long"), "vector-links")

    edges = found.select("a", "b").where("a != b").distinct()
    ends = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = connected_components(ends, edges)
    sums = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")).join(labels, "node", "left")
    known = distinct.select("a", "b", "node", "copies").join(sums, "node", "left")
    total = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long")
    return rows.select("vec_id", "a", "b").join(known, ["a", "b"], "left").select("vec_id", total.alias("n_links"), F.coalesce("label", "node", "vec_id").alias("component_id"))
