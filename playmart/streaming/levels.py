"""History of each user's subscription level, appended from a stream as periods close.

Log files come in the order of their dates, and an event at most eleven days before the
date of its file. So once a file of some date has come, all that happened over eleven days
before it is final: periods whose successor began then are written, once, and never revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.sequence import hour_bucket, previous_row, running_count
from playmart.plans.activity import file_date
from playmart.session import checkpoint_root, new_work_dir
from playmart.streaming.jobs import _run, table_stream
from playmart.warehouse import path_exists, remove_own_path

DAY_MS = 86_400_000
LATEST_DAYS = 11
STATE = "userId string, ts long, level string, record long, events long, newest long"
PERIOD = "user_id int, level string, valid_from long, valid_to long, events long"


def level_periods(events: DataFrame) -> DataFrame:
    """Periods at one level per user, from rows (userId, ts, level, events) that each stand for
    `events` events: the first (ts, level) of each in `start` and of the next one in `next`."""
    order, hour = ["ts", "level"], hour_bucket("ts")
    rows = events.groupBy("userId", *order).agg(F.sum("events").alias("events"))
    rows = previous_row(rows, ["userId"], hour, order, ["level"]).withColumn("begins", ~F.col("level").eqNullSafe(F.col("prev_level")))
    rows = running_count(rows, ["userId"], hour, order, "begins", "period")
    periods = rows.groupBy("userId", "period").agg(F.min(F.struct(*order)).alias("start"), F.sum("events").alias("events")).checkpoint()
    following = periods.select("userId", (F.col("period") - 1).alias("period"), F.col("start").alias("next"))
    return periods.join(following, ["userId", "period"], "left")


def stream_closed_level_periods(spark: SparkSession, folder: str, glob: str, work: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Append each user's level periods once they have closed for good; returns all so far.

    Between micro-batches a table holds what isn't final: the distinct events of the last
    eleven days, and one row per user for the earlier part of the open period. Each batch
    writes its periods and its state to folders of its own, and a batch that is repeated
    after a failure replaces them, so a restart loses and repeats nothing. Events without
    a user, time or level are ignored, as are those that come later than eleven days.
    """
    work = work or new_work_dir(spark, "stream-level-periods")
    log = table_stream(spark, folder, glob, files_per_trigger)
    record = [F.col(c) for c in log.columns if c != "src_file"]
    made: list[str] = []

    def advance(batch: DataFrame, batch_id: int) -> None:
        before = f"{work}/state/batch={batch_id - 1}"
        state = spark.read.schema(STATE).parquet(before) if path_exists(spark, before) else spark.createDataFrame([], STATE)
        day = F.unix_date(file_date()).cast("long")
        seen = state.agg(F.max("newest")).first()[0]
        newest = max((x for x in (seen, batch.agg(F.max(day)).first()[0]) if x is not None), default=0)
        final = (newest - LATEST_DAYS) * DAY_MS
        known = (F.col("userId") != "") & F.col("level").isNotNull() & (F.floor(F.col("ts") / DAY_MS) >= day - LATEST_DAYS)
        if seen is not None:
            known &= F.col("ts") >= (seen - LATEST_DAYS) * DAY_MS
        # A hash skips NULLs, so where they are is hashed too.
        events = batch.where(known).select("userId", "ts", "level", F.xxhash64(*record, *[c.isNull() for c in record]).alias("record"), F.lit(1).cast("long").alias("events"))
        checkpoint_root(spark)
        rows = state.drop("newest").unionByName(events).distinct().checkpoint()
        closed = level_periods(rows).where(F.col("next.ts") < final).checkpoint()
        closed.select(F.col("userId").cast("int").alias("user_id"), "start.level", F.col("start.ts").alias("valid_from"), F.col("next.ts").alias("valid_to"), "events").write.mode("overwrite").parquet(f"{work}/periods/batch={batch_id}")
        left = rows.join(closed.groupBy("userId").agg(F.max("next").alias("open")), "userId", "left").where("open is null or struct(ts, level) >= open").drop("open")
        early = left.where(F.col("ts") < final).groupBy("userId", "level").agg(F.min("ts").alias("ts"), F.sum("events").alias("events")).withColumn("record", F.lit(None).cast("long"))
        after = left.where(F.col("ts") >= final).unionByName(early).withColumn("newest", F.lit(newest).cast("long"))
        made.append(f"{work}/state/batch={batch_id}")
        after.write.mode("overwrite").parquet(made[-1])
        for old in made[:-2]:  # the last but one serves a repeat of this batch
            remove_own_path(spark, old)
        del made[:-2]

    _run(spark, log.writeStream.foreachBatch(advance), f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/periods"):
        return spark.createDataFrame([], PERIOD)
    return spark.read.schema(PERIOD).option("recursiveFileLookup", "true").parquet(f"{work}/periods")


def run_stream_closed_level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed level periods over the play_log of a data folder, read as a stream."""
    return stream_closed_level_periods(spark, data_dir, "play_log.parquet")
