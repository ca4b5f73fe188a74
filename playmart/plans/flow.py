"""The listening-flow graph: which song (and artist) people play next within a session.

A transition is a pair of consecutive distinct plays in one (user, session), ordered
by ts, then itemInSession, song and artist. Consecutive pairs come from
:func:`playmart.operators.sequence.previous_row`, which windows per (user, session,
hour) and stitches hour boundaries through a small per-hour table, so one long or
busy session never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.graph import connected_components, pagerank
from playmart.operators.sequence import hour_bucket, previous_row
from playmart.plans.activity import known_user, log_plays
from playmart.sources import tables


def transitions(play_log: DataFrame) -> DataFrame:
    """Every transition: (from_song, from_artist, to_song, to_artist), one row per occurrence."""
    plays = log_plays(play_log.where(known_user()), extra=("itemInSession",)).where(
        F.col("sessionId").isNotNull() & F.col("ts").isNotNull() & F.col("song").isNotNull()
        & F.col("artist").isNotNull()).select("userId", "sessionId", "ts", "itemInSession", "song", "artist")
    seq = previous_row(plays, ["userId", "sessionId"], hour_bucket("ts"), ["ts", "itemInSession", "song", "artist"],
                       ["song", "artist"])
    return seq.where(F.col("prev_song").isNotNull()).select(
        F.col("prev_song").alias("from_song"), F.col("prev_artist").alias("from_artist"),
        F.col("song").alias("to_song"), F.col("artist").alias("to_artist"))


def song_transitions(play_log: DataFrame, min_count: int = 2) -> DataFrame:
    t = transitions(play_log).groupBy("from_song", "from_artist", "to_song", "to_artist").agg(
        F.count(F.lit(1)).alias("transitions"))
    return t.where(F.col("transitions") >= min_count)


def song_flow_components(play_log: DataFrame) -> DataFrame:
    """Connected clusters of songs linked by any transition, with the smallest song as representative."""
    nodes = (play_log.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull())
             .select(F.struct("song", "artist").alias("node")).distinct())
    pairs = transitions(play_log).select(F.struct(F.col("from_song").alias("song"), F.col("from_artist")
                                                  .alias("artist")).alias("a"),
                                         F.struct(F.col("to_song").alias("song"), F.col("to_artist")
                                                  .alias("artist")).alias("b")).distinct()
    labels = connected_components(nodes, pairs)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node.song").alias("song"), F.col("node.artist").alias("artist"),
        F.col("label.song").alias("rep_song"), F.col("label.artist").alias("rep_artist"), "size")


def artist_pagerank(play_log: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of artists over weighted artist-to-artist transitions (self-transitions dropped)."""
    edges = (transitions(play_log).where(F.col("from_artist") != F.col("to_artist"))
             .groupBy(F.col("from_artist").alias("src"), F.col("to_artist").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")))
    ranks = pagerank(edges, damping, tol)
    return ranks.select(F.col("node").alias("artist"), F.col("rank").alias("pagerank"))


def run_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_transitions(tables.play_log(spark, data_dir))


def run_song_flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_flow_components(tables.play_log(spark, data_dir))


def run_artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_pagerank(tables.play_log(spark, data_dir))
