"""Best row per key, top-k per group, and a global top-k with row numbers.

``best_per_key`` and ``top_k_per_group`` filter ``row_number()`` so that Catalyst plans
a partial ``WindowGroupLimit`` before the shuffle: each map task forwards at most k
rows per key, so a key holding a large share of the rows costs no more shuffle than
any other. ``top_k`` sorts and limits first (``TakeOrderedAndProject``) and numbers the
k survivors afterwards, so the single-partition window only ever sees k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import stored


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def best_per_key(df: DataFrame, keys: Sequence, order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by`` (one row per key)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_k_per_group(df: DataFrame, keys: Sequence, order_by: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order_by``, numbered 1..k in ``rank_name``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order_by``; optionally numbered 1..k (ties get different numbers)."""
    out = df.orderBy(*order_by).limit(k)
    if rank_name:
        out = out.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)))
    return out


def group_count(df: DataFrame, keys: Sequence, name: str = "cnt") -> DataFrame:
    """``count(*)`` per key; partial counts are combined before the shuffle."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def dealt_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows dealt out by ``columns``, for groupings and windows over these and more columns.

    They then need no shuffle of their own. Doubles take no part: groupings compare them in
    a normal form, by which the rows would have to be dealt again.
    """
    return df.repartition(*[c for c in columns if df.schema[c].dataType.typeName() not in ("double", "float")])


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (a grouping with no aggregate)."""
    return df.select(*columns).distinct()


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str, parts: int | None = None, ranged: bool = False) -> DataFrame:
    """Number all rows 1..n in ``order_by`` order without sorting them in one task.

    Rows are range-partitioned on the full order and sorted within each range; a row's
    position in its range comes from its place in the sorted partition, and the
    offset of each range from a table of per-range counts (one row per range). The
    order must be total (unique keys) for the numbers to be repeatable. With ``ranged``
    the rows lie in ranges over the first columns of that order already and stay there.
    """
    if not ranged:
        df = df.repartitionByRange(parts, *order_by) if parts else df.repartitionByRange(*order_by)
    placed = (df.sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    local = placed.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33) + 1)
    # Counts and positions must come from the same ranges: materialize them once.
    local = stored(local, "ranges")
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_part", "_mid", "_local", "_off"))
