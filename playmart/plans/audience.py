"""Shared audiences: the artist pairs played by the most common listeners, computed exactly.

Counting every pair of artists in every listener's history is quadratic in the
history, and one heavy listener would put all of theirs in one task. Instead:

1. Rank artists by audience (distinct listeners). Count co-listeners for pairs among
   the top ``h`` artists only; the k-th best of those counts, ``tau``, is a lower
   bound on the k-th best over all pairs.
2. A pair's co-audience is at most the smaller audience of its two artists, so only
   artists with audience >= ``tau`` can be in a top pair. If all of them are within
   the top ``h``, step 1 already counted every candidate pair; otherwise repeat with
   ``h`` = their number, which can only raise ``tau``, so this ends after one more round.

Pairs are generated from each listener's list of candidate artists (at most ``h``), one
row per list position, repartitioned before the pairs are emitted, so a listener with
a long list is spread over many tasks; pair counts are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.ranking import top_k
from playmart.plans.activity import known_user
from playmart.session import checkpoint_root
from playmart.sources import tables


def listener_artists(play_log: DataFrame) -> DataFrame:
    return (play_log.where(known_user() & (F.col("page") == "NextSong") & F.col("artist").isNotNull())
            .select("userId", "artist").distinct())


def pair_counts(user_artists: DataFrame, candidates: DataFrame) -> DataFrame:
    """Co-listener counts for every pair (a < b) of candidate artists."""
    spark = user_artists.sparkSession
    ua = user_artists.join(candidates.select("artist"), "artist", "left_semi")
    lists = ua.groupBy("userId").agg(F.array_sort(F.collect_list("artist")).alias("arts"))
    positions = (lists.select(F.posexplode("arts").alias("i", "a"), "arts")
                 .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    pairs = positions.select("a", F.explode(F.slice("arts", F.col("i") + 2, F.size("arts") - F.col("i") - 1))
                             .alias("b"))
    return pairs.groupBy(F.col("a").alias("artist_a"), F.col("b").alias("artist_b")).agg(
        F.count(F.lit(1)).alias("users"))


def artist_coplay_pairs(play_log: DataFrame, k: int = 100, start: int = 64) -> DataFrame:
    checkpoint_root(play_log.sparkSession)
    ua = listener_artists(play_log).checkpoint(eager=True)
    audience = ua.groupBy("artist").agg(F.count(F.lit(1)).alias("audience")).checkpoint(eager=True)
    total = audience.count()
    order = [F.col("users").desc(), F.col("artist_a"), F.col("artist_b")]
    h = min(start, total)
    while True:
        head = top_k(audience, [F.col("audience").desc(), F.col("artist")], h)
        counts = pair_counts(ua, head).checkpoint(eager=True)
        kth = counts.orderBy(*order).limit(k).agg(F.min("users").alias("t"), F.count(F.lit(1)).alias("n")).first()
        tau = kth["t"] if kth["n"] == k else 1
        needed = audience.where(F.col("audience") >= F.lit(tau)).count()
        if needed <= h or h >= total:
            break
        h = needed
    ranked = top_k(counts, order, k, rank_name="rank")
    return ranked.select(F.col("rank").cast("int"), "artist_a", "artist_b", F.col("users").cast("long"))


def run_artist_coplay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_coplay_pairs(tables.play_log(spark, data_dir))
