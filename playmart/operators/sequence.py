"""Ordered operations within a key that stay balanced when one key is huge.

A plain ``lag(...) over (partition by user order by ts)`` sends all of a user's rows to
one task. Here rows are windowed per (key, time bucket) instead; the one row per
bucket that is needed across a bucket boundary (its last row, its running total) is
taken into a small per-bucket table, windowed per key over buckets, and joined back.
A key's bucket table has one row per active bucket, so even a key holding a third of
all rows only puts its bucket summaries, never its rows, in one task.

The windowed rows feed both the per-bucket table and the final join, so they are
checkpointed once (written to the shared checkpoint folder) instead of being
recomputed, with everything upstream of them, for each use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import checkpoint_root

HOUR_MS = 3_600_000


def hour_bucket(ts: str) -> Column:
    return F.floor(F.col(ts) / F.lit(HOUR_MS)).cast("long")


def previous_row(df: DataFrame, keys: Sequence[str], bucket: Column, order_by: Sequence[str],
                 carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the key.

    Rows are ordered by ``order_by`` ascending (NULLs first, as in a window); ``bucket``
    must not decrease along that order. The first row of a key gets NULLs.
    """
    keys = list(keys)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    wb = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    tagged = (df.withColumn("_bkt", bucket)
              .withColumn("_pos", F.row_number().over(wb))
              .withColumn("_is_last", F.lead(F.lit(1)).over(wb).isNull()))
    for c in carry:
        tagged = tagged.withColumn(prefix + c, F.lag(F.col(c)).over(wb))
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    lasts = tagged.where(F.col("_is_last")).select(*keys, "_bkt", *[F.col(c).alias(f"_l_{c}") for c in carry])
    wk = Window.partitionBy(*keys).orderBy("_bkt")
    boundary = lasts.select(*keys, "_bkt", *[F.lag(F.col(f"_l_{c}")).over(wk).alias(f"_b_{c}") for c in carry])
    joined = tagged.join(boundary, [*keys, "_bkt"], "left")
    first = F.col("_pos") == 1
    for c in carry:
        joined = joined.withColumn(prefix + c, F.when(first, F.col(f"_b_{c}")).otherwise(F.col(prefix + c)))
    return joined.drop("_bkt", "_pos", "_is_last", *[f"_b_{c}" for c in carry])


def running_count(df: DataFrame, keys: Sequence[str], bucket: Column, order_by: Sequence[str],
                  flag: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true at or before each row of its key."""
    keys = list(keys)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    wb = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    tagged = (df.withColumn("_bkt", bucket)
              .withColumn("_inb", F.sum(F.col(flag).cast("long")).over(wb)))
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    totals = tagged.groupBy(*keys, "_bkt").agg(F.sum(F.col(flag).cast("long")).alias("_tot"))
    wk = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bkt", F.coalesce(F.sum("_tot").over(wk), F.lit(0)).alias("_off"))
    return (tagged.join(offsets, [*keys, "_bkt"], "left")
            .withColumn(name, (F.col("_off") + F.col("_inb")).cast("long"))
            .drop("_bkt", "_inb", "_off"))
