"""Intermediate tables in the folder that all executors share, and groups that fit a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows as Parquet to a new folder under the checkpoint folder and read them
    back: what follows neither repeats the work nor depends on the executors that did it."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dealt(members: DataFrame, keys: list[str], by: str, most: int) -> DataFrame:
    """Rows of groups of two or more with `part`, `low` and `high`, such that each two rows of
    a group share just one block (keys, low, high).

    A group of over `most` rows is dealt in parts by the column `by`; its blocks hold about
    `most` rows of one part, or of two. Across two parts, only pairs of unlike `part` count.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") * 2 / most).cast("int")
    rows = members.join(sizes.select(*keys, F.when(parts <= 2, 1).otherwise(parts).alias("_parts")), keys)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(by), "_parts").cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return rows.withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")}).drop("_parts", "_other")
