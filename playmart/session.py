"""Session settings and the shared scratch location.

Jobs that write intermediate tables or streaming checkpoints use the folder named by
``spark.checkpoint.dir``, which on a cluster must be a shared file system. Only a
``local[...]`` session without that setting gets a fresh private folder, since there
the driver and every executor share one machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playmart.warehouse import remove_own_path, writing

# Settings every job here relies on. Adaptive execution re-plans joins and shuffle
# sizes from runtime statistics; the session zone is pinned so that nothing depending
# on it can change a result (all calendar logic is zone-free anyway).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "playmart",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above.

    ``driver_memory`` only takes effect when this call starts the JVM (local mode runs
    every task inside the driver, so it is the only memory setting that matters there).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and side tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local-mode
    session without one gets a new private folder; a cluster session without one is an
    error, because a machine-local folder is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="playmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Side tables to delete at the end of each open ``side_tables`` block.
_side_tables: list[list[str]] = []


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, computed once and written to a side table under the checkpoint root.

    Parquet keeps them in a fraction of the space of an RDD checkpoint.
    """
    path = new_work_dir(df.sparkSession, purpose)
    if _side_tables:
        _side_tables[-1].append(path)
    with writing(df):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def side_tables(spark: SparkSession) -> Iterator[None]:
    """Side tables written within go at the end: for steps that store their result themselves."""
    _side_tables.append([])
    try:
        yield
    finally:
        for path in _side_tables.pop():
            remove_own_path(spark, path)
