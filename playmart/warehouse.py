"""Storage of the warehouse: two namespaces of Parquet tables under one root folder.

``<root>/staging/{events,songs}`` and ``<root>/model/{songplays,users,songs,artists,time}``.
Each table is a folder of Parquet files with the declared schema. The operations are:

* ``create_tables`` makes every missing table, empty and typed;
* ``reset_tables`` drops and recreates tables for a full refresh;
* ``append`` adds rows through the table's column list (by name, never by position);
* ``rewrite`` replaces a table with rows that may be computed from it;
* ``apply_changes`` inserts and replaces rows by key, writing only the buckets of keys that
  hold them, and keeps the changes as the table's log;
* ``publish_views`` names all tables for plain SQL, such as ``model.songplays``; later writes
  keep these names up to date;
* ``write_layout`` writes with an even spread, a sort for range scans, or buckets for
  co-located joins.

Every write goes to a folder of its own. A small text file in the table's folder lists
the folders that hold its rows, and one rename replaces that list after the write, so a
write that fails leaves the table as it was. An append that names its batch takes the
place of an earlier append of the same batch and can be retried. One writer per table is
assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas

NAMESPACES = {"staging": schemas.STAGING_TABLES, "model": schemas.MODEL_TABLES}
# Rows in a file of a table that is spread evenly.
ROWS_PER_FILE = 1_000_000
# Stored bytes meant for one task. Rows take ten times that or more in memory, where sorts
# and groupings hold them; a task that gets more writes them to disk and reads them again.
TASK_BYTES = 8 << 20


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (side tables only)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that the rows are computed from."""
    return sum(fs.getFileStatus(p).getLen() for fs, p in (_fs_path(df.sparkSession, x) for x in df.inputFiles()))


@contextmanager
def writing(df: DataFrame) -> Iterator[None]:
    """Settings for a write of these rows: its tasks get what they can hold in memory, and its
    shuffle files go as it ends, not when the session does."""
    conf = df.sparkSession.conf
    parts = max(int(conf.get("spark.sql.shuffle.partitions")), -(-stored_bytes(df) // TASK_BYTES))
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * TASK_BYTES),
        "spark.sql.files.maxPartitionBytes": str(2 * TASK_BYTES),
        "spark.sql.parquet.compression.codec": "zstd",
    }
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


@dataclass
class Warehouse:
    """Tables of one warehouse root. ``names`` maps namespace to its folder name.

    ``buckets`` is the number of parts that keyed changes deal a table into; a change of it
    takes effect with a table's next changes, which then write the whole table.
    """

    spark: SparkSession
    root: str
    buckets: int = 16
    replaced: dict[tuple[str, str], list[str]] = field(default_factory=dict, init=False, repr=False)
    written: dict[tuple[str, str], list[str]] = field(default_factory=dict, init=False, repr=False)
    made: set[str] = field(default_factory=set, init=False, repr=False)
    names: dict[str, str] = field(default_factory=lambda: {"staging": "staging", "model": "model"})

    def folder(self, namespace: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.names[namespace]}/{table}"

    def parts(self, namespace: str, table: str) -> list[tuple[str, str]]:
        """The folders that hold the table's rows, each with the batch it was written for."""
        return [x for x in self._listed(namespace, table) if not x[0].endswith("/changes")]

    def _listed(self, namespace: str, table: str) -> list[tuple[str, str]]:
        """All current folders of the table: those of its rows and those of its change log."""
        fs, current = _fs_path(self.spark, f"{self.folder(namespace, table)}/_current")
        if not fs.exists(current):
            return []
        stream = fs.open(current)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [tuple(line.split("\t")) for line in text.splitlines()]

    def _switch(self, namespace: str, table: str, parts: list[tuple[str, str]]) -> None:
        """Make these folders the table, in one rename."""
        folder = self.folder(namespace, table)
        fs, draft = _fs_path(self.spark, f"{folder}/_next-{uuid.uuid4().hex[:12]}")
        stream = fs.create(draft, True)
        stream.write(bytearray("".join(f"{part}\t{batch}\n" for part, batch in parts), "utf-8"))
        stream.close()
        _, current = _fs_path(self.spark, f"{folder}/_current")
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(draft.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration()).rename(draft, current, options)
        if self._is_published(namespace, table):
            self._publish(namespace, table)

    def schema(self, namespace: str, table: str) -> T.StructType:
        return NAMESPACES[namespace][table]

    def exists(self, namespace: str, table: str) -> bool:
        return bool(self.parts(namespace, table))

    def table(self, namespace: str, table: str, without: str | None = None) -> DataFrame:
        """The table's rows, less those of the batch ``without``; a table never written is empty."""
        return self._rows(namespace, table, [part for part, batch in self.parts(namespace, table) if not without or batch != without])

    def _rows(self, namespace: str, table: str, parts: list[str]) -> DataFrame:
        schema = self.schema(namespace, table)
        paths = [f"{self.folder(namespace, table)}/{part}" for part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ DDL

    def create_tables(self, tables: list[tuple[str, str]] | None = None) -> None:
        """Create each missing table (all seven by default), empty and typed."""
        for ns, t in tables or self.all_tables():
            if not self.exists(ns, t):
                self.append(ns, t, self.spark.createDataFrame([], self.schema(ns, t)))

    def reset_tables(self, tables: list[tuple[str, str]] | None = None) -> None:
        """Drop and recreate tables (all seven by default) for a full refresh."""
        for ns, t in tables or self.all_tables():
            self.rewrite(ns, t, self.spark.createDataFrame([], self.schema(ns, t)))

    @staticmethod
    def all_tables() -> list[tuple[str, str]]:
        return [(ns, t) for ns, ts in NAMESPACES.items() for t in ts]

    def publish_views(self) -> list[str]:
        """Name all tables for SQL text, by namespace and table; returns the names.

        Every later write, of any process with the same catalog, keeps the names readable
        and up to date.
        """
        self.create_tables()
        for ns in NAMESPACES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.names[ns]}")
        return [self._publish(ns, t) for ns, t in self.all_tables()]

    def _publish(self, namespace: str, table: str) -> str:
        """Point the table's name at its current folders, read in one scan."""
        name, parts = f"{self.names[namespace]}.{table}", ",".join(part for part, _ in self.parts(namespace, table))
        columns = ", ".join(f"`{c}`" for c in schemas.column_names(self.schema(namespace, table)))
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{self.folder(namespace, table)}/{{{parts}}}`")
        return name

    def _is_published(self, namespace: str, table: str) -> bool:
        """Whether SQL names this very table, not one of another warehouse."""
        name = f"{self.names[namespace]}.{table}"
        if not self.spark.catalog.tableExists(name):
            return False
        about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
        return f"`{self.folder(namespace, table)}/" in about.get("View Text", "")

    # ------------------------------------------------------------ DML

    def append(self, namespace: str, table: str, df: DataFrame, spread: bool = False, batch: str = "") -> None:
        """Append rows, matched to the table's columns by name.

        With ``batch`` they take the place of all rows appended under that name before. With
        ``spread`` no file gets more than ``ROWS_PER_FILE`` rows, so that later readers share
        them evenly; the rows are not moved between tasks for it.
        """
        cols = schemas.column_names(self.schema(namespace, table))
        part = uuid.uuid4().hex[:12]
        self.made.add(f"{self.folder(namespace, table)}/{part}")
        with writing(df):
            df.select(*cols).write.option("maxRecordsPerFile", ROWS_PER_FILE if spread else 0).parquet(f"{self.folder(namespace, table)}/{part}")
        kept = [x for x in self._listed(namespace, table) if not batch or x[1] != batch]
        self._switch(namespace, table, [*kept, (part, batch)])

    def rewrite(self, namespace: str, table: str, df: DataFrame) -> None:
        """Replace a table by rows that may be computed from the table itself.

        The version before stays for its readers; older ones that this object wrote go. The
        table's change log starts anew.
        """
        cols = schemas.column_names(self.schema(namespace, table))
        folder, part = self.folder(namespace, table), uuid.uuid4().hex[:12]
        self.made.add(f"{folder}/{part}")
        with writing(df):
            df.select(*cols).write.parquet(f"{folder}/{part}")
        self._switch(namespace, table, [(part, "")])
        versions = self.written.setdefault((namespace, table), [])
        versions.append(f"{folder}/{part}")
        for old in versions[:-2]:
            remove_own_path(self.spark, old)
        del versions[:-2]

    def apply_changes(self, namespace: str, table: str, key: str, changes: DataFrame, label: str = "") -> None:
        """Insert or replace rows by key.

        ``changes`` holds the rows as they shall be, with the stored row that each replaces
        in ``old`` (NULL for a new key). Only buckets of keys with a change are written, and
        without any change nothing is. One rename makes the rows and their entry in the
        change log current together. The buckets replaced stay for their readers until the
        next changes, if this object wrote them.
        """
        folder, part = self.folder(namespace, table), uuid.uuid4().hex[:12]
        self.made.add(f"{folder}/{part}")
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")
        changes = changes.withColumns({"label": F.lit(label), "bucket": bucket})
        with writing(changes):
            changes.write.parquet(f"{folder}/{part}/changes")
        changes = self.spark.read.schema(changes.schema).parquet(f"{folder}/{part}/changes")
        touched = {f"{r.bucket}/{self.buckets}" for r in changes.select("bucket").distinct().collect()}
        if not touched:
            remove_own_path(self.spark, f"{folder}/{part}")
            return
        stored, names = self.parts(namespace, table), {f"{k}/{self.buckets}" for k in range(self.buckets)}
        dealt = all(batch in names for _, batch in stored)
        old = [path for path, batch in stored if not dealt or batch in touched]
        kept = self._rows(namespace, table, old).join(changes.select(key), key, "left_anti")
        columns = schemas.column_names(self.schema(namespace, table))
        rows = kept.select(*columns).unionByName(changes.select(*columns)).withColumn("bucket", bucket)
        with writing(rows):
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{folder}/{part}/rows")
        fs, path = _fs_path(self.spark, f"{folder}/{part}/rows")
        written = [x.getPath().getName() for x in fs.listStatus(path) if x.isDirectory()]
        new = [(f"{part}/rows/{name}", f"{name.removeprefix('bucket=')}/{self.buckets}") for name in written]
        self._switch(namespace, table, [*(x for x in self._listed(namespace, table) if x[0] not in old), *new, (f"{part}/changes", label)])
        for path in self.replaced.get((namespace, table), []):
            remove_own_path(self.spark, path)
        self.replaced[namespace, table] = [f"{folder}/{x}" for x in old if f"{folder}/{x.split('/')[0]}" in self.made]

    def change_log(self, namespace: str, table: str) -> DataFrame | None:
        """All changes applied since the table was last rewritten, each with the label of its
        run and the row it replaced in ``old``; None if there are none."""
        paths = [f"{self.folder(namespace, table)}/{part}" for part, _ in self._listed(namespace, table) if part.endswith("/changes")]
        return self.spark.read.parquet(*paths).drop("bucket") if paths else None

    def purge(self, namespace: str, table: str) -> list[str]:
        """Delete all folders of a table that it no longer reads, if this object wrote them.

        Returns the others, which only their owner should delete.
        """
        folder, current = self.folder(namespace, table), {part for part, _ in self._listed(namespace, table)}
        fs, path = _fs_path(self.spark, folder)
        old, foreign = [], []
        for name in (x.getPath().getName() for x in fs.listStatus(path) if x.isDirectory()):
            if not any(part.split("/")[0] == name for part in current):
                unused = [name]
            else:  # some buckets of a folder may have been replaced since
                _, rows = _fs_path(self.spark, f"{folder}/{name}/rows")
                buckets = [x.getPath().getName() for x in fs.listStatus(rows) if x.isDirectory()] if fs.exists(rows) else []
                unused = [f"{name}/rows/{x}" for x in buckets if f"{name}/rows/{x}" not in current]
            (old if f"{folder}/{name}" in self.made else foreign).extend(f"{folder}/{x}" for x in unused)
        for part in old:
            remove_own_path(self.spark, part)
        self.written.pop((namespace, table), None)
        self.replaced.pop((namespace, table), None)
        return foreign

    def keep_versions(self) -> None:
        """Leave all versions written so far in place, for readers of the tables as they are."""
        self.written.clear()
        self.replaced.clear()

    def max_value(self, namespace: str, table: str, column: str, without: str | None = None) -> int:
        """Largest value of a numeric column, 0 for an empty table (a single scalar)."""
        row = self.table(namespace, table, without).agg(F.max(column).alias("m")).first()
        return int(row["m"]) if row and row["m"] is not None else 0


def write_layout(df: DataFrame, path: str, mode: str = "overwrite", spread: bool = False,
                 sort_by: list[str] | None = None, partition_by: list[str] | None = None,
                 files: int | None = None) -> None:
    """Write rows spread evenly, range-sorted for scans, and/or in one folder per partition value."""
    out = df
    if spread:
        out = out.hint("rebalance")
    if sort_by:
        out = (out.repartitionByRange(files, *sort_by) if files else out.repartitionByRange(*sort_by))
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with writing(df):
        writer.parquet(path)


def write_bucketed(df: DataFrame, table_name: str, path: str, bucket_by: str, buckets: int,
                   sort_by: list[str] | None = None) -> None:
    """Write a bucketed catalog table at ``path``; tables bucketed alike join without a shuffle.

    Rows are dealt by the bucket column first, so that a task writes few buckets. One that
    holds very many rows, such as those without a value, is shared by several tasks.
    """
    writer = df.hint("rebalance", bucket_by).write.mode("overwrite").option("path", path).bucketBy(buckets, bucket_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    with writing(df):
        writer.format("parquet").saveAsTable(table_name)
