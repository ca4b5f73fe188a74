"""Staging jobs over raw landing lines: bulk loads, and a quarantine for bad log lines.

``landing_lines`` holds the text of every landing file (``source`` is ``log_data`` or
``song_data``); :func:`playmart.sources.landing.read_landing_files` produces the same
shape from a folder of files. A bulk load appends to staging in one write job, so a
bad line fails it before any file is committed. The quarantine path instead writes
bad lines with their reason to a quarantine table and stages only the files that
have none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.plans.loads import fresh_warehouse, load_model, stage
from playmart.session import new_work_dir
from playmart.sources import landing, tables
from playmart.warehouse import Warehouse


def log_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    out = lines.where(F.col("source") == "log_data")
    if prefix:
        out = out.where(F.col("file_path").startswith(prefix))
    return out.select(*landing.LINE_COLUMNS)


def song_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("source") == "song_data").select(*landing.LINE_COLUMNS)


def quarantine_path(wh: Warehouse) -> str:
    return f"{wh.root.rstrip('/')}/staging/quarantine"


def quarantine_and_stage(wh: Warehouse, lines: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Add this delivery's bad log lines to the quarantine table and stage its files without any.

    Each line is parsed once: the report and the staging read the stored result. A file held back is staged once it is delivered again without bad lines. Returns the
    quarantined lines of this delivery. ``paths`` lists a JSON path per staging column.
    """
    parsed = new_work_dir(wh.spark, "parsed-lines")
    landing.validate_log_lines(lines, landing.path_mapping(paths)).drop("text").write.parquet(parsed)
    checked = wh.spark.read.parquet(parsed)
    delivery = f"{quarantine_path(wh)}/{uuid.uuid4().hex[:12]}"
    landing.quarantine_report(checked).write.parquet(delivery)
    bad = wh.spark.read.parquet(delivery)
    good = checked.join(bad.select("file_path").distinct(), "file_path", "left_anti")
    keep_source = "file_path" in wh.schema("staging", "events").names
    stage(wh, events=landing.stage_parsed_lines(good, keep_source))
    return bad


def quarantined(wh: Warehouse) -> DataFrame:
    """The bad lines of all deliveries, with their reasons."""
    return wh.spark.read.option("recursiveFileLookup", "true").parquet(quarantine_path(wh))


class TracedWarehouse(Warehouse):
    """A warehouse whose staged events also carry the file they came from."""

    def schema(self, namespace, table):
        base = super().schema(namespace, table)
        return T.StructType([*base.fields, T.StructField("file_path", T.StringType())]) if (namespace, table) == ("staging", "events") else base


def stage_deliveries(wh: TracedWarehouse, first: DataFrame, correct: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stage a delivery of log lines, then the corrected one that ``correct`` makes from its bad lines.

    One row per file: the delivery that was staged, its bad lines in the first, and the rows
    it has in staging at the end.
    """
    bad = quarantine_and_stage(wh, first)
    quarantine_and_stage(wh, correct(bad))
    staged = wh.table("staging", "events").groupBy("file_path").agg(F.count(F.lit(1)).alias("staged_rows"))
    per_file = bad.groupBy("file_path").agg(F.count(F.lit(1)).alias("bad_lines"))
    files = first.select("file_path").distinct().join(per_file, "file_path", "left").join(staged, "file_path", "left")
    return files.select("file_path", F.when(F.col("bad_lines") > 0, 2).otherwise(1).alias("delivery"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bad_lines", "staged_rows")])


# ---------------------------------------------------------------- jobs over a data folder

def run_stage_log_files(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """Stage every log line under ``prefix`` into a fresh staging.events; fails on any bad line."""
    wh = fresh_warehouse(spark, "stage-logs")
    lines = log_lines(tables.landing_lines(spark, data_dir), prefix)
    stage(wh, events=landing.stage_log_lines(lines))
    return wh.table("staging", "events")


def run_stage_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every song file into a fresh staging.songs; fails on any bad value."""
    wh = fresh_warehouse(spark, "stage-songs")
    stage(wh, songs=landing.stage_song_files(song_lines(tables.landing_lines(spark, data_dir))))
    return wh.table("staging", "songs")


def run_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad log lines with their first reason; stage the files without any."""
    wh = fresh_warehouse(spark, "quarantine")
    return quarantine_and_stage(wh, log_lines(tables.landing_lines(spark, data_dir)))


def landing_schema_drift(lines: DataFrame) -> DataFrame:
    """Per source, JSON key and type of its values: lines, files, and the first and last file."""
    found = landing.keys_and_types(lines.select("source", "file_path", "text"))
    per_file = found.groupBy("source", "key_name", "json_type", "file_path").agg(F.count("*").alias("lines"))
    return per_file.groupBy("source", "key_name", "json_type").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("files"), F.min("file_path").alias("first_file"), F.max("file_path").alias("last_file"))


def run_landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_schema_drift(tables.landing_lines(spark, data_dir))


def run_etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage log files (quarantining bad lines) and song files, then load the five model tables.

    Returns one row per warehouse table with its row count after the run.
    """
    wh = fresh_warehouse(spark, "etl")
    lines = tables.landing_lines(spark, data_dir)
    quarantine_and_stage(wh, log_lines(lines))
    stage(wh, songs=landing.stage_song_files(song_lines(lines)))
    load_model(wh)
    parts = [wh.table(ns, t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(f"{ns}.{t}").alias("table_name"), "rows") for ns, t in wh.all_tables()]
    q = quarantined(wh).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("staging.quarantine").alias("table_name"), "rows")
    out = q
    for p in parts:
        out = out.unionByName(p)
    return out


def load_landing(wh: Warehouse, events_uri: str, songs_uri: str, quarantine: bool = True,
                 paths: list[str] | None = None) -> Warehouse:
    """One full run from raw files: stage log and song files, then load the five model tables.

    With ``quarantine`` bad log lines are held back with their reason and only files
    without one are staged; otherwise any bad line fails the run before anything is
    staged. ``paths`` lists a JSON path per column of staging.events, in column order, for
    logs that name or nest their fields otherwise.
    """
    spark = wh.spark
    if quarantine:
        quarantine_and_stage(wh, landing.read_landing_files(spark, events_uri), paths)
    else:
        stage(wh, events=landing.read_json_paths(spark, events_uri, paths=paths))
    stage(wh, songs=landing.read_json_auto(spark, songs_uri))
    load_model(wh)
    return wh
