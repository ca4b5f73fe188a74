"""The five model loads, as functions from staged DataFrames to the rows to write.

Staging accumulates: every load ranks over everything staged so far, so a late file of
old events cannot roll a user's level back. The rankings below fix every tie so that a
rerun gives the same rows:

* a song's record: newest year (NULL ranks above every year), then longest duration
  (NULL above all), then title, artist_id, artist_name ascending, NULLs last;
* an artist's record: newest year (NULL first), then one with a latitude, then one with
  a location ('' counts as present), then artist_name, artist_location,
  artist_latitude, artist_longitude ascending, NULLs last; longitude is not ranked;
* a user's row: latest ts (NULL first), then level, firstName, lastName, gender
  ascending, NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.flags import presence_flag
from playmart.functions.time import calendar_parts
from playmart.operators.keys import merge_dimension, new_rows
from playmart.operators.ranking import best_per_key, number_rows
from playmart.sources.conform import check_required


def song_order() -> list:
    return [
        F.col("year").desc_nulls_first(), F.col("duration").desc_nulls_first(),
        F.col("title").asc_nulls_last(), F.col("artist_id").asc_nulls_last(), F.col("artist_name").asc_nulls_last(),
    ]


def artist_order() -> list:
    return [
        F.col("year").desc_nulls_first(),
        presence_flag("artist_latitude").desc(), presence_flag("artist_location").desc(),
        F.col("artist_name").asc_nulls_last(), F.col("artist_location").asc_nulls_last(),
        F.col("artist_latitude").asc_nulls_last(), F.col("artist_longitude").asc_nulls_last(),
    ]


def user_order() -> list:
    return [
        F.col("ts").desc_nulls_first(), F.col("level").asc_nulls_last(), F.col("firstName").asc_nulls_last(),
        F.col("lastName").asc_nulls_last(), F.col("gender").asc_nulls_last(),
    ]


def fact_order() -> list:
    """Sort order that numbers new fact rows."""
    return [F.col(c).asc_nulls_last() for c in schemas.FACT_COLUMNS]


# ---------------------------------------------------------------- rankings

def best_song_records(staged_songs: DataFrame) -> DataFrame:
    """One catalogue record per song_id (NULL song_id forms its own group)."""
    return best_per_key(staged_songs, ["song_id"], song_order())


def best_artist_records(staged_songs: DataFrame) -> DataFrame:
    """One whole catalogue record per artist_id."""
    return best_per_key(staged_songs, ["artist_id"], artist_order())


def latest_user_events(staged_events: DataFrame) -> DataFrame:
    """Each known user's latest event on any page."""
    return best_per_key(staged_events.where(F.col("userId").isNotNull()), ["userId"], user_order())


# ---------------------------------------------------------------- fact

def distinct_plays(staged_events: DataFrame) -> DataFrame:
    """Plays (page exactly 'NextSong'), one per distinct combination of the eight play columns."""
    return staged_events.where(F.col("page") == "NextSong").select(*schemas.PLAY_KEY).distinct()


def song_lookup(staged_songs: DataFrame) -> DataFrame:
    """The kept record of each song, reduced to what the play lookup needs."""
    return best_song_records(staged_songs).select("song_id", "title", "artist_id", "artist_name")


def candidate_songplays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Distinct plays resolved against the catalogue by exact title and artist name.

    A play matching no record keeps NULL ids; one matching k kept records (two song ids
    with the same text) gives k rows. Repeats go after the lookup: rows then lie by song and
    artist already, so a large log is shuffled once for both.
    """
    plays = staged_events.where(F.col("page") == "NextSong").select(*schemas.PLAY_KEY)
    songs = song_lookup(staged_songs)
    cond = (plays["song"] == songs["title"]) & (plays["artist"] == songs["artist_name"])
    joined = plays.join(songs, cond, "left").select(*schemas.PLAY_KEY, "song_id", "artist_id").distinct()
    return joined.select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), F.col("level"),
        F.col("song_id"), F.col("artist_id"), F.col("sessionId").alias("session_id"),
        F.col("location"), F.col("userAgent").alias("user_agent"),
    )


def unstored_songplays(candidates: DataFrame, songplays: DataFrame) -> DataFrame:
    """Candidates with no stored row equal on start_time, user_id, session_id and song_id.

    session_id compares with ``=`` (a NULL session matches nothing, so such plays are
    stored again on every run); song_id compares through ``coalesce(song_id, 'N/A')``.
    Candidates are not checked against each other.
    """
    return new_rows(candidates, songplays, ["start_time", "user_id", "session_id", "song_id"],
                    null_as={"song_id": "N/A"})


def ranged_unstored_songplays(candidates: DataFrame, songplays: DataFrame) -> DataFrame:
    """The rows of :func:`unstored_songplays`, in ranges over start_time and user_id.

    Stored rows come along by their keys alone, so one shuffle serves both this comparison
    and the numbering. Before it, rows with the same long texts are put next to each other:
    then they take a fraction of the space.
    """
    keys = ["start_time", "user_id", "session_id", "song_id"]
    rows = candidates.sortWithinPartitions("user_agent", "location", "user_id", "start_time")
    stored = songplays.where(F.col("session_id").isNotNull()).select(*keys, F.lit(True).alias("_stored"))
    both = rows.unionByName(stored, allowMissingColumns=True).repartitionByRange("start_time", "user_id")
    same = Window.partitionBy(*keys[:3], F.coalesce("song_id", F.lit("N/A")))
    return both.withColumn("_stored", F.max("_stored").over(same)).where("_stored is null").drop("_stored")


def number_songplays(rows: DataFrame, start_id: int = 0, ranged: bool = False) -> DataFrame:
    """Give new fact rows dense ids above ``start_id`` and check the fact's types and limits.

    Ids follow the fact columns in ascending order (NULLs last); they come from range
    partitions over that order with per-range offsets, so no task sorts more than its
    range, however the rows crowd into one second or one user. The sort is worth its cost:
    a load that is repeated gives each play the id it had, on any number of executors.
    ``ranged`` rows lie in ranges over start_time and user_id already.
    """
    checked = check_required(rows, FACT_ROW, "model.songplays")
    numbered = number_rows(checked, fact_order(), "_pos", ranged=ranged)
    numbered = numbered.withColumn("songplay_id", (F.col("_pos") + F.lit(start_id)).cast("long")).drop("_pos")
    return check_required(numbered.select(*schemas.column_names(schemas.SONGPLAYS)), schemas.SONGPLAYS,
                          "model.songplays")


# The fact's columns without its generated id.
FACT_ROW = T.StructType([f for f in schemas.SONGPLAYS.fields if f.name != "songplay_id"])


def checked_songplays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Fact rows of a first load, checked, without ids (for reports that never read the id)."""
    return check_required(candidate_songplays(staged_events, staged_songs), FACT_ROW, "model.songplays")


def load_songplays(staged_events: DataFrame, staged_songs: DataFrame, songplays: DataFrame | None = None,
                   start_id: int = 0) -> DataFrame:
    """Fact rows to append: candidates not yet stored, numbered after ``start_id``."""
    rows = candidate_songplays(staged_events, staged_songs)
    if songplays is None:
        return number_songplays(rows, start_id)
    return number_songplays(ranged_unstored_songplays(rows, songplays), start_id, ranged=True)


# ---------------------------------------------------------------- time

def load_time(staged_events: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """Calendar rows to append: one per distinct ts not yet stored."""
    ts = staged_events.select(F.col("ts").alias("start_time")).distinct()
    if time is not None:
        ts = new_rows(ts, time, ["start_time"])
    parts = calendar_parts("start_time")
    out = ts.select("start_time", *[v.alias(k) for k, v in parts.items()])
    return check_required(out, schemas.TIME, "model.time")


# ---------------------------------------------------------------- dimensions
# Each upsert gives the whole table after the load, or with `only_changes` the rows that it
# inserts or alters (see merge_dimension).

def user_rows(staged_events: DataFrame) -> DataFrame:
    # A user has few profiles, so grouping by them leaves few rows to rank and never sorts the log.
    profiles = staged_events.groupBy("userId", "firstName", "lastName", "gender", "level").agg(
        F.max("ts").alias("last"), F.max(F.col("ts").isNull()).alias("undated"))
    latest = latest_user_events(profiles.withColumn("ts", F.when(~F.col("undated"), F.col("last"))))
    out = latest.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level")
    return check_required(out, schemas.USERS, "model.users")


def song_rows(staged_songs: DataFrame) -> DataFrame:
    best = best_song_records(staged_songs)
    out = best.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration")
    return check_required(out, schemas.SONGS, "model.songs")


def artist_rows(staged_songs: DataFrame) -> DataFrame:
    best = best_artist_records(staged_songs)
    out = best.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                      F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    return check_required(out, schemas.ARTISTS, "model.artists")


def upsert_users(staged_events: DataFrame, users: DataFrame | None = None, run: int | None = None,
                 run_col: str | None = None, only_changes: bool = False) -> DataFrame:
    """The users table after the load: unseen users inserted, only ``level`` updated."""
    incoming = user_rows(staged_events)
    if users is None:
        return incoming if run_col is None else incoming.withColumn(run_col, F.lit(run).cast("int"))
    cols = ["first_name", "last_name", "gender", "level"]
    merged = merge_dimension(users, incoming, "user_id", cols, overwrite=["level"], run_col=run_col, run=run, only_changes=only_changes)
    return merged


def upsert_songs(staged_songs: DataFrame, songs: DataFrame | None = None, run: int | None = None,
                 run_col: str | None = None, only_changes: bool = False) -> DataFrame:
    """The songs table after the load: unseen songs inserted, only ``duration`` updated."""
    incoming = song_rows(staged_songs)
    if songs is None:
        return incoming if run_col is None else incoming.withColumn(run_col, F.lit(run).cast("int"))
    cols = ["title", "artist_id", "year", "duration"]
    return merge_dimension(songs, incoming, "song_id", cols, overwrite=["duration"], run_col=run_col, run=run,
                           only_changes=only_changes)


def upsert_artists(staged_songs: DataFrame, artists: DataFrame | None = None, run: int | None = None,
                   run_col: str | None = None, only_changes: bool = False) -> DataFrame:
    """The artists table after the load: unseen artists inserted; place columns patched."""
    incoming = artist_rows(staged_songs)
    if artists is None:
        return incoming if run_col is None else incoming.withColumn(run_col, F.lit(run).cast("int"))
    cols = ["name", "location", "latitude", "longitude"]
    return merge_dimension(artists, incoming, "artist_id", cols, patch=["location", "latitude", "longitude"],
                           run_col=run_col, run=run, only_changes=only_changes)
