"""Bounded-memory summaries and reproducible sampling.

Heavy hitters use the mergeable Misra-Gries summary (Agarwal et al., "Mergeable
Summaries", PODS 2012). Each task folds its rows, one Arrow batch at a time, into at
most ``k`` counters: a batch's exact counts are added to the counters, then the
(k+1)-th largest counter value is subtracted from all of them and non-positive ones
are dropped. The task summaries are merged the same way in one small aggregation.
Every subtraction of d removes at least (k+1)*d rows' worth of count, so the total
subtracted, tracked exactly as ``slack``, is at most N/(k+1). An item's counter is
therefore within ``slack`` below its true count, and counter + slack is an upper
bound that exceeds the truth by at most N/(k+1). Memory per task is O(k) counters
plus one batch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.session import checkpoint_root


def _reduce(counts: Counter, k: int) -> tuple[Counter, int]:
    """Keep at most k counters: subtract the (k+1)-th largest value, drop the non-positive."""
    if len(counts) <= k:
        return counts, 0
    values = np.fromiter(counts.values(), "int64", len(counts))
    cut = int(np.partition(values, -(k + 1))[-(k + 1)])
    return Counter({item: n - cut for item, n in counts.items() if n > cut}), cut


def misra_gries_partitions(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Per-task summaries as rows (keys..., count, slack): at most k counters per task.

    Each task also emits one marker row with NULL keys whose ``count`` is the number of
    rows it read and whose ``slack`` is its total subtraction. Key columns must be
    strings; rows with a NULL key are ignored.
    """
    keys = list(keys)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in keys]
                          + [T.StructField("count", T.LongType()), T.StructField("slack", T.LongType())])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = Counter()
        slack = 0
        seen = 0
        for batch in batches:
            batch = batch.dropna(subset=keys)
            seen += len(batch)
            counters.update(zip(*(batch[c] for c in keys)))
            counters, cut = _reduce(counters, k)
            slack += cut
        if counters:
            yield pd.DataFrame([(*item, n, 0) for item, n in counters.items()], columns=[*keys, "count", "slack"])
        yield pd.DataFrame({**{c: [None] for c in keys}, "count": [seen], "slack": [slack]})

    return df.select(*keys).mapInPandas(fold, schema)


def heavy_hitters(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Items with ``estimate`` (true <= estimate <= true + N/(k+1)) and ``total`` (N, rows read).

    One pass over ``df``; the merged summary (at most k counters per task) is
    checkpointed, and only its k+1 largest counters reach the driver. Items missing
    from the result have a true count of at most N/(k+1).
    """
    keys = list(keys)
    checkpoint_root(df.sparkSession)
    summary = misra_gries_partitions(df, keys, k).groupBy(*keys).agg(
        F.sum("count").alias("count"), F.sum("slack").alias("slack")).checkpoint(eager=True)
    is_item = F.col(keys[0]).isNotNull()
    for c in keys[1:]:
        is_item = is_item & F.col(c).isNotNull()
    marker = summary.where(~is_item).agg(F.coalesce(F.sum("slack"), F.lit(0)).alias("s"),
                                         F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first()
    task_slack, total = int(marker["s"]), int(marker["n"])
    top = summary.where(is_item).orderBy(F.col("count").desc()).limit(k + 1).select("count").collect()
    cut = int(top[k]["count"]) if len(top) > k else 0
    return summary.where(is_item & (F.col("count") > F.lit(cut))).select(
        *keys, (F.col("count") + F.lit(task_slack)).cast("long").alias("estimate"), F.lit(total).alias("total"))


def hash_sample(columns: Sequence, fraction: float, seed: int = 42) -> Column:
    """Keep-or-drop flag: a pseudo-random draw per row from a hash of its values and ``seed``.

    Independent of partitioning and order, so a rerun keeps exactly the same rows.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1_000_000_007)) < F.lit(int(fraction * 1_000_000_007))
