"""Approximate analytics over the full log: distinct listeners, session-length
quantiles, heavy-hitter songs and a sampled hourly profile.

Each runs in one pass with memory bounded per task: HyperLogLog++ registers for
distinct counts, the Greenwald-Khanna style sketch behind ``percentile_approx`` for
quantiles, a mergeable Misra-Gries summary for heavy hitters, and a hash-based
Bernoulli sample whose draws do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.sketches import hash_sample, heavy_hitters
from playmart.plans.activity import known_user, log_events, log_plays
from playmart.functions.time import hour_of_day
from playmart.sources import tables

QUANTILES = [0.5, 0.9, 0.99]


def approx_listeners_per_song(play_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    plays = play_log.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull())
    return plays.groupBy("song", "artist").agg(
        F.approx_count_distinct(F.when(known_user(), F.col("userId")), rsd).cast("long").alias("listeners_est"))


def session_durations(play_log: DataFrame) -> DataFrame:
    """One row per (sessionId, userId): duration_ms and its most frequent non-NULL level."""
    ev = log_events(play_log.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull()))
    dur = ev.groupBy("sessionId", "userId").agg((F.max("ts") - F.min("ts")).alias("duration_ms"))
    levels = ev.where(F.col("level").isNotNull()).groupBy("sessionId", "userId", "level").agg(
        F.count(F.lit(1)).alias("n"))
    top = levels.groupBy("sessionId", "userId").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("level"))).alias("best"))
    return dur.join(top, ["sessionId", "userId"], "left").select(
        "sessionId", "userId", "duration_ms", F.col("best.level").alias("level"))


def approx_session_length_quantiles(play_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    s = session_durations(play_log)
    q = s.groupBy("level").agg(F.percentile_approx("duration_ms", QUANTILES, accuracy).alias("qs"))
    return q.select("level", F.posexplode("qs").alias("i", "duration_ms_est")).select(
        "level", F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("duration_ms_est").cast("long"))


def approx_heavy_hitter_songs(play_log: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """(song, artist) pairs with at least ``support`` of all plays (every row counted).

    Counters: k = ceil(1/error) - 1, so the overestimate is at most error * N. Reported
    pairs have estimate >= support * N, hence a true share of at least support - error.
    """
    plays = play_log.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull())
    n = plays.select("song", "artist")
    k = int(round(1 / error))  # N/(k+1) < error * N
    hh = heavy_hitters(n, ["song", "artist"], k)
    return hh.where(F.col("estimate") >= F.lit(support) * F.col("total")).select(
        "song", "artist", F.col("estimate").alias("plays_est"))


def sampled_hourly_plays(play_log: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Plays per hour of day from a Bernoulli sample of distinct plays, scaled up by 1/fraction.

    Hours with plays in the full data but none sampled report 0.
    """
    plays = log_plays(play_log).where(F.col("ts").isNotNull())
    keep = hash_sample(["ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist"],
                       fraction, seed)
    return plays.groupBy(hour_of_day("ts").alias("hour")).agg(
        (F.count(F.when(keep, 1)) / F.lit(fraction)).cast("double").alias("plays_est"))


def run_approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_listeners_per_song(tables.play_log(spark, data_dir))


def run_approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_session_length_quantiles(tables.play_log(spark, data_dir))


def run_approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_hitter_songs(tables.play_log(spark, data_dir))


def run_sampled_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_hourly_plays(tables.play_log(spark, data_dir))
