"""Load jobs: stage a batch, then load the five model tables from everything staged.

A run appends the batch to staging, then

1. appends new fact rows (distinct plays resolved to songs, less those stored),
2. upserts users (insert unseen, update level),
3. upserts songs (insert unseen, update duration),
4. upserts artists (insert unseen, patch place columns),
5. appends calendar rows for unseen timestamps.

Each table is written by one Spark job, so each is all-or-nothing; a failed run leaves
earlier tables loaded and can simply be repeated (see :func:`run_etl`). With
``Warehouse.run_col`` set, every model row records the run that inserted it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import model
from playmart.plans.star import staged_events, staged_songs
from playmart.session import new_work_dir, side_tables, stored
from playmart.sources.conform import conform_play_log, conform_song_records
from playmart.warehouse import Warehouse, _fs_path, path_exists

LOAD_STEPS = ["songplays", "users", "songs", "artists", "time"]
# The dimensions that are updated in place, with their keys.
UPSERTS = {"users": ("user_id", model.upsert_users), "songs": ("song_id", model.upsert_songs), "artists": ("artist_id", model.upsert_artists)}


class AuditedWarehouse(Warehouse):
    """A warehouse whose model tables carry one extra int column: the inserting run."""

    def __init__(self, spark: SparkSession, root: str, run_col: str = "load_run"):
        super().__init__(spark, root)
        self.run_col = run_col

    def schema(self, namespace, table):
        base = super().schema(namespace, table)
        if namespace != "model":
            return base
        from pyspark.sql import types as T
        return T.StructType(base.fields + [T.StructField(self.run_col, T.IntegerType(), True)])


def _run_col(wh: Warehouse) -> str | None:
    return getattr(wh, "run_col", None)


def stage(wh: Warehouse, events: DataFrame | None = None, songs: DataFrame | None = None, batch: str = "") -> None:
    """Append typed staging rows (already conformed) to the staging tables.

    Each file holds events with the same long texts next to each other. So they take less
    space, in the file and wherever a load moves them between tasks.
    """
    if events is not None:
        events = events.sortWithinPartitions("userAgent", "location", "userId", "sessionId", "ts")
        wh.append("staging", "events", events, spread=True, batch=batch)
    if songs is not None:
        wh.append("staging", "songs", songs, spread=True, batch=batch)


def load_step(wh: Warehouse, step: str, run: int | None = None, batch: str = "") -> None:
    """Run one of the five loads over everything staged.

    With ``batch`` a repeated load takes the place of what it appended before.
    """
    events = wh.table("staging", "events")
    songs = wh.table("staging", "songs")
    rc = _run_col(wh)
    if step == "songplays":
        stored = wh.table("model", "songplays", without=batch)
        start = wh.max_value("model", "songplays", "songplay_id", without=batch)
        with side_tables(wh.spark):
            rows = model.load_songplays(events, songs, stored, start)
            if rc:
                rows = rows.withColumn(rc, F.lit(run).cast("int"))
            wh.append("model", "songplays", rows, batch=batch)
    elif step == "time":
        rows = model.load_time(events, wh.table("model", "time", without=batch))
        if rc:
            rows = rows.withColumn(rc, F.lit(run).cast("int"))
        wh.append("model", "time", rows, batch=batch)
    elif step in UPSERTS:
        key, upsert = UPSERTS[step]
        changes = upsert(events if step == "users" else songs, wh.table("model", step), run, rc, only_changes=True)
        wh.apply_changes("model", step, key, changes, label=str(run or batch))
    else:
        raise ValueError(f"unknown load step {step!r}")


def load_model(wh: Warehouse, run: int | None = None, steps: list[str] | None = None) -> None:
    """The five loads, in order, over everything staged."""
    for step in steps or LOAD_STEPS:
        load_step(wh, step, run)


def run_etl(wh: Warehouse, batches: list[tuple[DataFrame | None, DataFrame | None]]) -> Warehouse:
    """Create missing tables, then for each (events, songs) batch: stage it and load the model."""
    wh.create_tables()
    for run, (events, songs) in enumerate(batches, start=1):
        stage(wh, events, songs)
        load_model(wh, run)
    return wh


def fresh_warehouse(spark: SparkSession, purpose: str, audited: bool = False) -> Warehouse:
    root = new_work_dir(spark, purpose)
    return AuditedWarehouse(spark, root) if audited else Warehouse(spark, root)


def _first_load(spark: SparkSession, data_dir: str, steps: list[str], stage_events: bool, stage_songs: bool,
                purpose: str) -> Warehouse:
    wh = fresh_warehouse(spark, purpose)
    stage(wh, staged_events(spark, data_dir) if stage_events else None,
          staged_songs(spark, data_dir) if stage_songs else None)
    load_model(wh, steps=steps)
    return wh


# ---------------------------------------------------------------- jobs over a data folder

def run_conform_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed log records as staging.events rows (fails on any value that does not fit)."""
    from playmart.sources import tables
    return conform_play_log(tables.play_log(spark, data_dir))


def run_conform_staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed catalogue records as staging.songs rows (fails on any value that does not fit)."""
    from playmart.sources import tables
    return conform_song_records(tables.song_records(spark, data_dir))


def run_load_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both inputs into a fresh warehouse, load the fact, return the stored fact."""
    wh = _first_load(spark, data_dir, ["songplays"], True, True, "load-songplays")
    return wh.table("model", "songplays")


def run_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _first_load(spark, data_dir, ["time"], True, False, "load-time")
    return wh.table("model", "time")


def run_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _first_load(spark, data_dir, ["users"], True, False, "upsert-users")
    return wh.table("model", "users")


def run_upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _first_load(spark, data_dir, ["songs"], False, True, "upsert-songs")
    return wh.table("model", "songs")


def run_upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _first_load(spark, data_dir, ["artists"], False, True, "upsert-artists")
    return wh.table("model", "artists")


def run_etl_rerun_same_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice over unchanged staging; return the fact rows the second load appended.

    Only plays with a NULL session id come back: such a play matches no stored row.
    """
    wh = fresh_warehouse(spark, "rerun", audited=True)
    stage(wh, staged_events(spark, data_dir), staged_songs(spark, data_dir))
    load_model(wh, run=1)
    load_model(wh, run=2)
    facts = wh.table("model", "songplays")
    return facts.where(F.col(wh.run_col) == 2).select(*schemas.FACT_COLUMNS)


# ---------------------------------------------------------------- incremental runs

def landed_by(df: DataFrame, cutoff_date: str, path_col: str = "src_file") -> Column:
    """True for rows whose landing file is dated (YYYY-MM-DD in its name) on or before ``cutoff_date``."""
    d = F.to_date(F.regexp_extract(F.col(path_col), r"(\d{4}-\d{2}-\d{2})", 1))
    return d <= F.to_date(F.lit(cutoff_date))


def in_song_folders(pattern: str, path_col: str = "src_file") -> Column:
    """True for song files whose first folder under song_data/ matches the regex ``pattern``."""
    return F.regexp_like(F.col(path_col), F.lit(f"^song_data/{pattern}/"))


def run_batches(spark: SparkSession, batches: list[tuple[DataFrame | None, DataFrame | None]],
                steps: list[str], purpose: str = "incremental") -> AuditedWarehouse:
    """Stage each (events, songs) batch in turn and run ``steps`` after each, in a fresh audited warehouse."""
    wh = fresh_warehouse(spark, purpose, audited=True)
    for run, (events, songs) in enumerate(batches, start=1):
        stage(wh, events, songs)
        load_model(wh, run, steps)
    return wh


def split_batches(play_log: DataFrame | None, song_records: DataFrame | None, first_events: Column | None,
                  first_songs: Column | None) -> list[tuple[DataFrame | None, DataFrame | None]]:
    """Two staging batches: the rows matching the ``first_*`` predicates, then all rows."""
    events = [None, None] if play_log is None else [conform_play_log(x) for x in (play_log.where(first_events), play_log)]
    songs = [None, None] if song_records is None else [conform_song_records(x) for x in (song_records.where(first_songs), song_records)]
    return list(zip(events, songs))


def incremental_table(wh: AuditedWarehouse, table: str, run_name: str) -> DataFrame:
    return wh.table("model", table).withColumnRenamed(wh.run_col, run_name)


# ---------------------------------------------------------------- full refresh

def full_refresh(wh: Warehouse, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Empty all seven tables, load them again from these inputs, and report what changed.

    One row per model table: its rows before and after, those gone and those new. Ids of
    plays are given anew and not compared; repeated rows pair off one to one. Rows are told
    apart by 128 bits of hashes of all their columns, so only these move between tasks.
    """
    tables = list(schemas.MODEL_TABLES)
    columns = {t: [c for c in schemas.column_names(schemas.MODEL_TABLES[t]) if c != "songplay_id"] for t in tables}
    before = {t: _hashed(wh.table("model", t).select(*columns[t])) for t in tables}
    wh.keep_versions()
    wh.reset_tables()
    stage(wh, events, songs)
    load_model(wh)
    changes = []
    for t in tables:
        both = before[t].withColumn("_old", F.lit(1)).unionByName(_hashed(wh.table("model", t).select(*columns[t])).withColumn("_old", F.lit(0)))
        rows = both.groupBy("hash_1", "hash_2").agg(F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new"))
        sums = {"rows_before": F.col("old"), "rows_after": F.col("new"), "removed_rows": F.greatest(F.col("old") - F.col("new"), F.lit(0)), "added_rows": F.greatest(F.col("new") - F.col("old"), F.lit(0))}
        changes.append(rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in sums.items()]).select(F.lit(t).alias("table_name"), *sums))
    # Counted here, where tasks get what fits their memory.
    return stored(reduce(DataFrame.unionByName, changes), "refresh-report")


# ---------------------------------------------------------------- restartable runs

class InterruptedRun(RuntimeError):
    """Raised to stop a run part way (for instance to exercise a restart)."""


RUN_STEPS = ["stage_events", "stage_songs"] + LOAD_STEPS


def _marker(wh: Warehouse, run_key: str, step: str) -> str:
    return f"{wh.root.rstrip('/')}/_journal/{run_key}/{step}"


def _mark(wh: Warehouse, marker: str) -> None:
    fs, path = _fs_path(wh.spark, marker)
    fs.create(path, True).close()


def run_etl_resumable(wh: Warehouse, run_key: str, events: DataFrame | None, songs: DataFrame | None,
                      stop_after: str | None = None) -> Warehouse:
    """Stage and load one batch, journaling each committed step so a rerun resumes after it.

    A rerun with the same ``run_key`` skips journaled steps. A step that committed but was
    not journaled runs again: its appends carry the run's key and replace what they
    appended before, and the dimension upserts give the same rows again.
    """
    for step in RUN_STEPS:
        marker = _marker(wh, run_key, step)
        if path_exists(wh.spark, marker):
            continue
        if step == "stage_events":
            stage(wh, events=events, batch=run_key)
        elif step == "stage_songs":
            stage(wh, songs=songs, batch=run_key)
        else:
            load_step(wh, step, batch=run_key)
        _mark(wh, marker)
        if stop_after == step:
            raise InterruptedRun(f"run {run_key} stopped after {step}")
    return wh


def _hashed(rows: DataFrame) -> DataFrame:
    """Two 64-bit hashes of each row."""
    # A hash passes over NULLs, so it also takes which columns are NULL.
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]
    return rows.select(*[F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (1, 2)])


def _digest(rows: DataFrame) -> Row:
    """The number of rows and two sums of 64-bit row hashes: equal for the same rows in any order."""
    sums = [F.sum(F.col(f"hash_{seed}").cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return _hashed(rows).agg(F.count(F.lit(1)).alias("rows"), *sums).first()


def same_tables(a: Warehouse, b: Warehouse) -> DataFrame:
    """Per table: row counts in both warehouses and whether they hold the same multiset of rows.

    Tables are compared by digests of all their columns, 128 bits each, so no row is moved.
    """
    found = []
    for ns, t in a.all_tables():
        da, db = _digest(a.table(ns, t)), _digest(b.table(ns, t))
        found.append((f"{ns}.{t}", da["rows"], db["rows"], da == db))
    return a.spark.createDataFrame(found, "table_name string, rows_restarted long, rows_uninterrupted long, same boolean")


def run_etl_restart_after_failure(spark: SparkSession, data_dir: str, stop_after: str = "users") -> DataFrame:
    """Stop a run after ``stop_after``, rerun it, and compare with one uninterrupted run."""
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    clean = run_etl_resumable(fresh_warehouse(spark, "uninterrupted"), "run-1", events, songs)
    restarted = fresh_warehouse(spark, "restarted")
    try:
        run_etl_resumable(restarted, "run-1", events, songs, stop_after=stop_after)
    except InterruptedRun:
        pass
    run_etl_resumable(restarted, "run-1", events, songs)
    return same_tables(restarted, clean)
