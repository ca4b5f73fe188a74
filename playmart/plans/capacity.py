"""Capacity planning: how many people listen at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.time import utc_date
from playmart.plans.activity import known_user
from playmart.sources import tables

DAY_MS = 86_400_000
# Plays are cut where a slot of ten minutes ends, so that each slot is swept on its own.
SLOT_MS = 600_000


def peak_concurrent_listeners(play_log: DataFrame) -> DataFrame:
    """Per UTC date with a play: the most users listening at one millisecond, and the first such.

    A play covers its start up to its whole seconds later. What a user's plays cover together
    counts once. Each piece of a play adds one listener where the user's earlier pieces of the
    slot end, or where it starts, and takes one away at its end; running totals within a slot
    are then the listeners, since no piece reaches across slots.
    """
    length = F.col("length")
    sound = known_user() & (F.col("page") == "NextSong") & F.col("ts").isNotNull() & (length >= 1) & ~F.isnan(length) & (length < float("inf"))
    plays = play_log.where(sound).select("userId", "ts", "length")
    last = plays.agg(F.max("ts")).first()[0] or 0
    end = F.least(F.col("ts") + 1000 * F.least(F.floor("length"), F.lit(10**11)).cast("long"), F.lit((last // DAY_MS + 1) * DAY_MS))
    slot = lambda at: F.floor(at / SLOT_MS).cast("long")
    pieces = plays.select("userId", "ts", end.alias("end")).withColumn("slot", F.explode(F.sequence(slot(F.col("ts")), slot(F.col("end") - 1))))
    pieces = pieces.select("userId", "slot", F.greatest("ts", F.col("slot") * SLOT_MS).alias("start"), F.least("end", (F.col("slot") + 1) * SLOT_MS).alias("end"))
    pieces = pieces.groupBy("userId", "slot", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("userId", "slot").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.max("end").over(earlier))
    new = pieces.withColumn("start", covered).where("start < end")
    steps = new.select("slot", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("x"))
    changes = steps.groupBy("slot", "x.at").agg(F.sum("x.step").alias("step"))
    listening = changes.withColumn("listeners", F.sum("step").over(Window.partitionBy("slot").orderBy("at")))
    peaks = listening.groupBy(utc_date(F.col("slot") * SLOT_MS).alias("day")).agg(F.max(F.struct("listeners", (-F.col("at")).alias("before"))).alias("peak"))
    days = plays.select(utc_date("ts").alias("day")).distinct()
    return peaks.join(days, "day", "left_semi").select("day", F.col("peak.listeners").alias("peak_listeners"), (-F.col("peak.before")).alias("peak_ts"))


def run_peak_concurrent_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_listeners(tables.play_log(spark, data_dir))
