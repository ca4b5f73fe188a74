"""Keyed set operations of the incremental loads: new rows, changed rows, merges, ids.

Parquet tables have no MERGE, UPDATE or identity column, so each is an ordinary
DataFrame plan: a left anti join for "insert where absent", one full outer join for
"insert or update", and a two-level offset table for dense row ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str],
             null_as: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``source`` whose key matches no row of ``target``.

    Keys compare with ``=``, so a NULL matches nothing, except the keys named in
    ``null_as``, which compare through ``coalesce(key, sentinel)``: there a NULL equals a
    NULL (and equals the sentinel value itself).
    """
    null_as = null_as or {}
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = None
    for k in keys:
        if k in null_as:
            c = F.coalesce(F.col(k), F.lit(null_as[k])) == F.coalesce(F.col(f"_t_{k}"), F.lit(null_as[k]))
        else:
            c = F.col(k) == F.col(f"_t_{k}")
        cond = c if cond is None else cond & c
    return source.join(t, cond, "left_anti")


def changed(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """True when some pair differs; a NULL on either side is not a difference."""
    cond = F.lit(False)
    for o, n in zip(old, new):
        cond = cond | F.coalesce(o != n, F.lit(False))
    return cond


def merge_dimension(target: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str],
                    overwrite: Sequence[str] = (), patch: Sequence[str] = (),
                    run_col: str | None = None, run: int | None = None, only_changes: bool = False) -> DataFrame:
    """Insert unseen keys and update known ones, in one full outer join.

    * ``overwrite`` columns take the incoming value when any of them differs (both
      sides non-NULL);
    * ``patch`` columns, guarded together, take ``coalesce(incoming, stored)`` when any
      of them differs, so a stored NULL is filled only alongside another change;
    * all other columns keep their stored value.

    A new key takes every column from ``incoming``; ``run_col`` records the run that
    inserted it. With ``only_changes`` the result holds just the rows inserted or altered,
    with the stored values they replace in ``old`` (NULL for a new key).
    """
    t = target.select(key, *columns, *([run_col] if run_col else [])).withColumn("_in_t", F.lit(True))
    s = incoming.select(F.col(key), *[F.col(c).alias(f"_n_{c}") for c in columns])
    j = t.join(s, key, "right_outer" if only_changes else "full_outer")
    is_new = F.col("_in_t").isNull()
    out = [F.col(key)]
    if overwrite:
        ow = changed([F.col(c) for c in overwrite], [F.col(f"_n_{c}") for c in overwrite])
    if patch:
        pw = changed([F.col(c) for c in patch], [F.col(f"_n_{c}") for c in patch])
    for c in columns:
        new = F.col(f"_n_{c}")
        old = F.col(c)
        if c in overwrite:
            keep = F.when(ow, new).otherwise(old)
        elif c in patch:
            keep = F.when(pw, F.coalesce(new, old)).otherwise(old)
        else:
            keep = old
        out.append(F.when(is_new, new).otherwise(keep).alias(c))
    if run_col:
        out.append(F.when(is_new, F.lit(run)).otherwise(F.col(run_col)).cast("int").alias(run_col))
    if only_changes:
        merged = j.select(*out, F.when(~is_new, F.struct(*columns)).alias("old"))
        same = [F.col(c).eqNullSafe(F.col(f"old.{c}")) for c in [*overwrite, *patch]]
        return merged.where(F.col("old").isNull() | ~reduce(Column.__and__, same, F.lit(True)))
    return j.select(*out)


def with_surrogate_key(df: DataFrame, name: str, order_by: Sequence[Column], time_col: str,
                       start: int = 0) -> DataFrame:
    """Number rows densely from ``start + 1`` in ``order_by`` order (which leads with ``time_col``).

    Rows are numbered within each second of ``time_col``; a second's offset is the count
    of rows in earlier seconds, taken from a per-second count table whose cumulative
    sums are computed per day and then across days. Only the per-day table, one row per
    day, passes through a global window, and no window sees more than one second of
    rows or one day of per-second counts.
    """
    # A NULL time gets its own chunk (the load's NOT NULL check rejects it later).
    sec = F.coalesce(F.floor(F.col(time_col) / F.lit(1000)).cast("long"), F.lit(-(2 ** 62)))
    tagged = df.withColumn("_sec", sec)
    per_sec = tagged.groupBy("_sec").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_day", F.floor(F.col("_sec") / F.lit(86400)).cast("long"))
    per_day = per_sec.groupBy("_day").agg(F.sum("_n").alias("_dn"))
    day_off = per_day.withColumn(
        "_doff", F.coalesce(F.sum("_dn").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))).select("_day", "_doff")
    sec_off = per_sec.join(day_off, "_day").withColumn(
        "_off", F.col("_doff") + F.coalesce(
            F.sum("_n").over(Window.partitionBy("_day").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))).select("_sec", "_off")
    w = Window.partitionBy("_sec").orderBy(*order_by)
    return (tagged.join(sec_off, "_sec")
            .withColumn(name, (F.lit(start) + F.col("_off") + F.row_number().over(w)).cast("long"))
            .drop("_sec", "_off"))
