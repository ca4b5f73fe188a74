"""Reports over the star schema: plays per hour, top songs, and the model's checks.

Dimension joins are plain equi-joins: adaptive execution broadcasts a dimension when
its runtime size is under the broadcast threshold and otherwise keeps a sort-merge
join, so nothing is broadcast on faith. The time dimension grows with the event log
and is never forced to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.ranking import group_count, top_k, top_k_per_group
from playmart.plans.star import build_model


def top_order() -> list:
    return [F.col("cnt").desc(), F.col("title").asc_nulls_last(), F.col("name").asc_nulls_last()]


def plays_per_hour(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows per hour of day through the time dimension; hours with no play are absent."""
    joined = songplays.select("start_time").join(time.select("start_time", "hour"), "start_time", "inner")
    return group_count(joined, ["hour"]).select(F.col("hour").cast("short"), F.col("cnt").cast("long"))


def _star(songplays: DataFrame, songs: DataFrame, artists: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Fact rows with their song title and artist name, through the fact's own ids."""
    f = songplays.select("song_id", "artist_id", *extra)
    return (f.join(songs.select("song_id", "title"), "song_id", "inner")
            .join(artists.select("artist_id", "name"), "artist_id", "inner"))


def top_songs(songplays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played (title, artist name) pairs, numbered 1..k; the count is not returned."""
    counts = group_count(_star(songplays, songs, artists), ["title", "name"])
    ranked = top_k(counts, top_order(), k, rank_name="song_order")
    return ranked.select("title", "name", F.col("song_order").cast("int"))


def top_songs_by_level(songplays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Per subscription level of the play, the ``k`` most played (title, name) pairs."""
    counts = group_count(_star(songplays, songs, artists, ["level"]), ["level", "title", "name"])
    ranked = top_k_per_group(counts, ["level"], top_order(), k)
    return ranked.select("level", F.col("rank").cast("int"), "title", "name", F.col("cnt").alias("plays"))


def plays_by_artist_location(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Matched plays, artists and listeners per stored artist location (NULL and '' apart)."""
    f = songplays.where(F.col("artist_id").isNotNull()).select("artist_id", "user_id")
    j = f.join(artists.select("artist_id", "location"), "artist_id", "inner")
    return j.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("artist_id").alias("artists"),
        F.countDistinct("user_id").alias("listeners"))


def artist_geo_grid(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Matched plays per one-degree cell of the artist's home (floor of each coordinate)."""
    a = artists.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "artist_id", F.floor("latitude").cast("int").alias("lat_cell"),
        F.floor("longitude").cast("int").alias("lon_cell"))
    j = songplays.select("artist_id", "user_id").join(a, "artist_id", "inner")
    return j.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("artist_id").alias("artists"),
        F.countDistinct("user_id").alias("listeners"))


# Checks of a loaded model; 'fact_unmatched' is informative and never fails a run.
INTEGRITY_CHECKS = ["songplay_id_unique", "fact_time", "fact_user", "fact_song", "fact_artist", "song_artist",
                    "fact_unmatched"]


def integrity_checks(songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame,
                     time: DataFrame, fail: bool = True) -> DataFrame:
    """One row per check with its number of violating rows; raises if ``fail`` and a check breaks."""
    f = songplays.select("songplay_id", "start_time", "user_id", "song_id", "artist_id")
    dup = (f.groupBy("songplay_id").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")))

    def missing(df: DataFrame, dim: DataFrame, key: str, where=None) -> DataFrame:
        src = df if where is None else df.where(where)
        return src.select(key).join(dim.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("v"))

    parts = [
        dup.select(F.lit("songplay_id_unique").alias("check_name"), "v"),
        missing(f, time, "start_time").select(F.lit("fact_time").alias("check_name"), "v"),
        missing(f, users, "user_id").select(F.lit("fact_user").alias("check_name"), "v"),
        missing(f, songs, "song_id", F.col("song_id").isNotNull()).select(F.lit("fact_song").alias("check_name"),
                                                                          "v"),
        missing(f, artists, "artist_id", F.col("artist_id").isNotNull()).select(
            F.lit("fact_artist").alias("check_name"), "v"),
        missing(songs, artists, "artist_id").select(F.lit("song_artist").alias("check_name"), "v"),
        f.where(F.col("song_id").isNull()).agg(F.count(F.lit(1)).alias("v")).select(
            F.lit("fact_unmatched").alias("check_name"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    v = F.col("v").cast("long")
    if fail:
        broken = (F.col("check_name") != F.lit("fact_unmatched")) & (v > 0)
        v = F.when(broken, F.raise_error(F.concat(F.lit("model check failed: "), F.col("check_name")))).otherwise(v)
    return out.select("check_name", v.cast("long").alias("violations"))


# ---------------------------------------------------------------- jobs over a data folder

def run_plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir)
    return plays_per_hour(m["songplays"], m["time"])


def run_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir)
    return top_songs(m["songplays"], m["songs"], m["artists"])


def run_top_songs_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir)
    return top_songs_by_level(m["songplays"], m["songs"], m["artists"])


def run_plays_by_artist_location(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir)
    return plays_by_artist_location(m["songplays"], m["artists"])


def run_artist_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir)
    return artist_geo_grid(m["songplays"], m["artists"])


def run_model_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir, with_ids=True)
    return integrity_checks(m["songplays"], m["users"], m["songs"], m["artists"], m["time"])
