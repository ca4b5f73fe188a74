"""Structured Streaming jobs over the activity log and the landing lines.

Sources are Parquet folders read as streams (``pathGlobFilter`` picks the files), so
new files are picked up as they land; every query keeps its progress and state in a
checkpoint folder under the shared checkpoint root and restarts from it. Event time
is ``timestamp_millis(ts)``; the watermark allows eleven days of lateness, longer
than any late delivery, so no row is dropped and duplicate state is kept that long.

``run_*`` functions drive a query with ``Trigger.AvailableNow`` (process what has
landed, then stop) and return the sink's contents. For the event-time aggregations
that only emit a window once the watermark passes it, the result of a bounded run is
the emitted rows plus the windows still open, read from the query's state with
Spark's state data source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.functions.time import hour_floor_ms, hour_of_day
from playmart.operators.keys import merge_dimension
from playmart.operators.ranking import top_k_per_group
from playmart.plans import model
from playmart.session import new_work_dir
from playmart.sources import landing
from playmart.sources.conform import check_required, conform_song_records
from playmart.warehouse import Warehouse, _fs_path, path_exists

LATENESS = "11 days"
# Input that one state partition of a new query is meant for.
STATE_INPUT_BYTES = 32 << 20
# State lives on the executors' disks, in a bounded part of their memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "512",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Events at most 30 minutes apart share a session; the window end is exclusive.
SESSION_GAP = "1800001 milliseconds"


def table_stream(spark: SparkSession, folder: str, glob: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` matching ``glob``.

    If ``glob`` names a folder there, a table of several files, it is read as a whole.
    """
    fs, path = _fs_path(spark, f"{folder}/{glob}")
    options = {"pathGlobFilter": glob}
    if "*" not in glob and fs.exists(path) and fs.getFileStatus(path).isDirectory():
        folder, options = f"{folder}/{glob}", {}
    schema = spark.read.options(**options).parquet(folder).schema
    if files_per_trigger:
        options["maxFilesPerTrigger"] = files_per_trigger
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def with_event_time(df: DataFrame) -> DataFrame:
    return df.where(F.col("ts").isNotNull()).withColumn("event_time", F.timestamp_millis("ts")) \
        .withWatermark("event_time", LATENESS)


def distinct_plays_stream(log: DataFrame, columns: list[str]) -> DataFrame:
    """These columns of plays, once per distinct play key, across micro-batches.

    The state knows a play by 128 bits of hashes, a fraction of the size of its texts.
    """
    plays = with_event_time(log.where(F.col("page") == "NextSong"))
    # A hash passes over NULLs, so it also takes which columns are NULL.
    values = [x for c in schemas.PLAY_KEY for x in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"play_{seed}") for seed in (1, 2)]
    return plays.select(*columns, "event_time", *hashes).dropDuplicates(["play_1", "play_2", "event_time"])


def landed_bytes(spark: SparkSession, folder: str, glob: str) -> int:
    """Size of what has landed in ``folder`` under names matching ``glob``."""
    fs, path = _fs_path(spark, f"{folder}/{glob}")
    return sum(fs.getContentSummary(x.getPath()).getLength() for x in fs.globStatus(path) or [])


def state_partitions(spark: SparkSession, size: int = 0) -> int:
    """State partitions for a new stateful query: one per core of the cluster, or more if
    ``size`` bytes have landed that would make them large."""
    return max(1, spark.sparkContext.defaultParallelism, -(-size // STATE_INPUT_BYTES))


def _run(spark: SparkSession, writer, checkpoint: str, size: int = 0, closes: bool = True) -> None:
    """Start a query on what has landed, wait for it to finish.

    A stateful query fixes its number of state partitions when it first starts (later
    restarts keep the number recorded in the checkpoint, and its kind of state store); it
    is taken from the cluster's parallelism and the ``size`` of the input in bytes rather
    than from the session's shuffle setting. A query that ``closes`` nothing has no rows to
    emit once all input is read; its outdated state goes with the next input.
    """
    settings = {"spark.sql.shuffle.partitions": str(state_partitions(spark, size)), **STATE_STORE,
                "spark.sql.streaming.noDataMicroBatches.enabled": str(closes).lower()}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    q.awaitTermination()


def _open_state(spark: SparkSession, checkpoint: str, operator_id: int) -> DataFrame | None:
    """Rows still held by a stateful operator after the last committed batch."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return None
    return spark.read.format("statestore").option("operatorId", operator_id).load(checkpoint)


# ---------------------------------------------------------------- plays per hour of day

def stream_plays_per_hour(spark: SparkSession, folder: str, glob: str, work: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Running plays per hour of day; the sink holds the complete, current counts.

    A play counts once, however late or often it comes, so its key stays in the state.
    """
    work = work or new_work_dir(spark, "stream-plays-per-hour")
    log = table_stream(spark, folder, glob, files_per_trigger)
    counts = (log.where((F.col("page") == "NextSong") & F.col("ts").isNotNull()).dropDuplicates(schemas.PLAY_KEY)
              .groupBy(hour_of_day("ts").alias("hour")).agg(F.count(F.lit(1)).alias("plays")))
    out = f"{work}/plays_per_hour"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(publish), f"{work}/checkpoint", landed_bytes(spark, folder, glob))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- fact load

def stream_songplays(spark: SparkSession, folder: str, glob: str, song_records: DataFrame, work: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct play once, resolved against the catalogue (static side)."""
    work = work or new_work_dir(spark, "stream-songplays")
    songs = model.song_lookup(conform_song_records(song_records))
    plays = distinct_plays_stream(table_stream(spark, folder, glob, files_per_trigger), schemas.PLAY_KEY).select(
        "ts", F.when(F.col("userId") != "", F.col("userId")).cast("int").alias("userId"), "level",
        F.col("sessionId").cast("int").alias("sessionId"), "location", "userAgent", "song", "artist")
    cond = (plays["song"] == songs["title"]) & (plays["artist"] == songs["artist_name"])
    facts = plays.join(songs, cond, "left").select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    # The same required columns and byte limits as the batch fact load.
    facts = check_required(facts, model.FACT_ROW, "model.songplays")
    out = f"{work}/songplays"
    _run(spark, facts.writeStream.outputMode("append").format("parquet").option("path", out), f"{work}/checkpoint",
         landed_bytes(spark, folder, glob), closes=False)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- session windows

def stream_session_windows(spark: SparkSession, folder: str, glob: str, work: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Per-user event-time sessions (gap 30 minutes, inclusive), closed sessions appended.

    Returns the closed sessions plus those still open at the end of the run.
    """
    work = work or new_work_dir(spark, "stream-sessions")
    log = table_stream(spark, folder, glob, files_per_trigger)
    ev = with_event_time(log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))).dropDuplicates(
        [c for c in log.columns if c != "src_file"] + ["event_time"])
    # Distinct aggregate functions keep the state's buffer names unambiguous.
    sessions = ev.groupBy("userId", F.session_window("event_time", SESSION_GAP).alias("session")).agg(
        F.min("ts").alias("min"), F.max("ts").alias("max"), F.count(F.lit(1)).alias("count"),
        F.sum((F.col("page") == "NextSong").cast("long")).alias("sum"))
    out, ck = f"{work}/sessions", f"{work}/checkpoint"
    _run(spark, sessions.writeStream.outputMode("append").format("parquet").option("path", out), ck, landed_bytes(spark, folder, glob))
    closed = spark.read.schema(sessions.schema).parquet(out).select("userId", "min", "max", "count", "sum")
    state = _open_state(spark, ck, 0)
    if state is not None:
        closed = closed.unionByName(state.select("value.userId", "value.min", "value.max", "value.count",
                                                 "value.sum"))
    return closed.select(F.col("userId").cast("int").alias("user_id"), F.col("min").alias("start_ts"),
                         F.col("max").alias("end_ts"), F.col("count").alias("events"),
                         F.coalesce(F.col("sum"), F.lit(0)).cast("long").alias("plays"))


# ---------------------------------------------------------------- hourly top songs

def stream_hourly_top_songs(spark: SparkSession, folder: str, glob: str, k: int = 3, work: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Plays per (clock hour, song, artist) in event-time windows, then the top ``k`` per hour."""
    work = work or new_work_dir(spark, "stream-hourly-top")
    plays = distinct_plays_stream(table_stream(spark, folder, glob, files_per_trigger), ["ts", "song", "artist"]).where(
        F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = plays.groupBy(F.window("event_time", "1 hour").alias("w"), "song", "artist").agg(
        F.count(F.lit(1)).alias("count"), F.min(hour_floor_ms("ts")).alias("min"))
    out, ck = f"{work}/hourly", f"{work}/checkpoint"
    _run(spark, counts.writeStream.outputMode("append").format("parquet").option("path", out), ck, landed_bytes(spark, folder, glob))
    rows = spark.read.schema(counts.schema).parquet(out).select("min", "song", "artist", "count")
    state = _open_state(spark, ck, 0)
    if state is not None:
        rows = rows.unionByName(state.select("value.min", "key.song", "key.artist", "value.count"))
    ranked = top_k_per_group(rows, ["min"], [F.col("count").desc(), F.col("song"), F.col("artist")], k)
    return ranked.select(F.col("min").alias("window_start"), F.col("rank").cast("int"), "song", "artist",
                         F.col("count").alias("plays"))


# ---------------------------------------------------------------- staging landing lines

def stream_stage_log_lines(spark: SparkSession, folder: str, glob: str, work: str | None = None,
                           files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage landing log lines as they arrive; bad lines go to a quarantine, never stopping the stream.

    Each micro-batch writes its staged rows and quarantined lines into folders named by
    its batch id, replacing them on a retry, so every line lands exactly once however
    often the query stops and restarts. Returns (staged rows, quarantined lines).
    """
    work = work or new_work_dir(spark, "stream-stage")
    lines = table_stream(spark, folder, glob, files_per_trigger).where(F.col("source") == "log_data").select(
        *landing.LINE_COLUMNS)
    staged_dir, quarantine_dir = f"{work}/staged", f"{work}/quarantine"

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        checked = landing.validate_log_lines(batch).persist()
        good = checked.where(F.col("reason").isNull())
        bad = checked.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")
        landing.stage_parsed_lines(good, keep_source=True).write.mode("overwrite").parquet(
            f"{staged_dir}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        checked.unpersist()

    _run(spark, lines.writeStream.foreachBatch(stage_batch), f"{work}/checkpoint")
    staged = spark.read.parquet(staged_dir).drop("batch")
    quarantine = spark.read.parquet(quarantine_dir).drop("batch")
    return staged, quarantine


# ---------------------------------------------------------------- users kept current

def stream_user_level_upsert(spark: SparkSession, folder: str, glob: str, work: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Keep model.users current: per micro-batch, insert new users and update changed levels.

    The streaming state holds each user's latest event (latest ts, NULL first; ties by
    level, names, gender), so a late old event never rolls a level back.
    """
    work = work or new_work_dir(spark, "stream-users")
    wh = Warehouse(spark, f"{work}/warehouse")
    log = table_stream(spark, folder, glob, files_per_trigger).where(
        F.col("userId").isNotNull() & (F.col("userId") != ""))
    rank = F.struct(F.col("ts").isNotNull().alias("a"), (-F.col("ts")).alias("b"),
                    F.col("level").isNull().alias("c"), F.col("level").alias("d"),
                    F.col("firstName").isNull().alias("e"), F.col("firstName").alias("f"),
                    F.col("lastName").isNull().alias("g"), F.col("lastName").alias("h"),
                    F.col("gender").isNull().alias("i"), F.col("gender").alias("j"))
    latest = log.groupBy("userId").agg(F.min(rank).alias("best"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(F.col("userId").cast("int").alias("user_id"), F.col("best.f").alias("first_name"),
                                F.col("best.h").alias("last_name"), F.col("best.j").alias("gender"),
                                F.col("best.d").alias("level"))
        changes = merge_dimension(wh.table("model", "users"), incoming, "user_id",
                                  ["first_name", "last_name", "gender", "level"], overwrite=["level"], only_changes=True)
        wh.apply_changes("model", "users", "user_id", changes, label=str(batch_id))

    _run(spark, latest.writeStream.outputMode("update").foreachBatch(upsert), f"{work}/checkpoint", landed_bytes(spark, folder, glob))
    return wh.table("model", "users")


# ---------------------------------------------------------------- late rows

def stream_late_row_monitor(spark: SparkSession, folder: str, glob: str, lateness_ms: int = 11 * 86_400_000,
                            work: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch and source file: rows, and rows behind the watermark when they arrived.

    The watermark is the largest event time of earlier micro-batches less
    ``lateness_ms``; each batch records the watermark it leaves behind (by batch id,
    so a retried batch rewrites the same record).
    """
    work = work or new_work_dir(spark, "stream-late-monitor")
    log = table_stream(spark, folder, glob, files_per_trigger).select("src_file", "ts")
    marks, counts = f"{work}/watermarks", f"{work}/late_rows"
    mark_schema = T.StructType([T.StructField("batch", T.LongType()), T.StructField("watermark", T.LongType())])

    def monitor(batch: DataFrame, batch_id: int) -> None:
        prev = None
        if path_exists(spark, marks):
            row = (spark.read.schema(mark_schema).parquet(marks).where(F.col("batch") < batch_id)
                   .agg(F.max("watermark")).first())
            prev = row[0] if row else None
        wm = F.lit(prev).cast("long")
        per_file = batch.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("ts") < wm, 1)).alias("late_rows"),
            F.max("ts").alias("max_ts"))
        per_file = per_file.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("watermark", wm)
        per_file.write.mode("overwrite").parquet(f"{counts}/batch={batch_id}")
        top = spark.read.parquet(f"{counts}/batch={batch_id}").agg(F.max("max_ts")).first()[0]
        new_wm = max(x for x in [prev, (top - lateness_ms) if top is not None else None] if x is not None) \
            if (prev is not None or top is not None) else None
        spark.createDataFrame([(batch_id, new_wm)], mark_schema).write.mode("overwrite").parquet(
            f"{marks}/batch={batch_id}")

    _run(spark, log.writeStream.foreachBatch(monitor), f"{work}/checkpoint")
    return spark.read.parquet(counts).select("batch_id", "src_file", "rows", "late_rows", "watermark")


# ---------------------------------------------------------------- jobs over a data folder

def _on_log(job: Callable) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return job(spark, data_dir, "play_log.parquet")
    run.__name__ = f"run_{job.__name__}"
    run.__doc__ = f"{job.__name__} over the play_log of a data folder, read as a stream."
    return run


run_stream_plays_per_hour = _on_log(stream_plays_per_hour)
run_stream_session_windows = _on_log(stream_session_windows)
run_stream_hourly_top_songs = _on_log(stream_hourly_top_songs)
run_stream_user_level_upsert = _on_log(stream_user_level_upsert)
run_stream_late_row_monitor = _on_log(stream_late_row_monitor)


def run_stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    from playmart.sources import tables
    return stream_songplays(spark, data_dir, "play_log.parquet", tables.song_records(spark, data_dir))


def run_stream_stage_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, _ = stream_stage_log_lines(spark, data_dir, "landing_lines.parquet")
    return staged
