"""Declared types of the seven warehouse tables.

String columns carry their limit in UTF-8 bytes as field metadata (``max_bytes``);
``nullable=False`` marks a required column. Spark's Parquet tables enforce neither, so
:func:`playmart.sources.conform.conform` checks both on the rows being written.
Time is epoch milliseconds in a ``bigint`` everywhere, the model included.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _s(name: str, limit: int, nullable: bool = True) -> T.StructField:
    return T.StructField(name, T.StringType(), nullable, metadata={"max_bytes": limit})


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


# staging.events: one row per log record, all nullable.
STAGING_EVENTS = T.StructType([
    _s("artist", 500),
    _s("auth", 30),
    _s("firstName", 30),
    _s("gender", 1),
    _f("itemInSession", T.IntegerType()),
    _s("lastName", 30),
    _f("length", T.DoubleType()),
    _s("level", 10),
    _s("location", 50),
    _s("method", 10),
    _s("page", 50),
    _f("registration", T.LongType()),
    _f("sessionId", T.IntegerType()),
    _s("song", 500),
    _f("status", T.ShortType()),
    _f("ts", T.LongType()),
    _s("userAgent", 500),
    _f("userId", T.IntegerType()),
])

# staging.songs: one row per catalogue record, all nullable.
STAGING_SONGS = T.StructType([
    _s("song_id", 30),
    _s("artist_id", 30),
    _f("num_songs", T.IntegerType()),
    _f("artist_latitude", T.DoubleType()),
    _f("artist_longitude", T.DoubleType()),
    _s("artist_location", 500),
    _s("artist_name", 500),
    _s("title", 500),
    _f("duration", T.DoubleType()),
    _f("year", T.ShortType()),
])

# model.songplays: one row per play and matching song.
SONGPLAYS = T.StructType([
    _f("songplay_id", T.LongType(), False),
    _f("start_time", T.LongType(), False),
    _f("user_id", T.IntegerType(), False),
    _s("level", 10),
    _s("song_id", 30),
    _s("artist_id", 30),
    _f("session_id", T.IntegerType()),
    _s("location", 50),
    _s("user_agent", 300),
])

# model.users: one row per user.
USERS = T.StructType([
    _f("user_id", T.IntegerType(), False),
    _s("first_name", 30),
    _s("last_name", 30),
    _s("gender", 1),
    _s("level", 10),
])

# model.songs: one row per song.
SONGS = T.StructType([
    _s("song_id", 30, False),
    _s("title", 500),
    _s("artist_id", 30, False),
    _f("year", T.IntegerType()),
    _f("duration", T.DoubleType(), False),
])

# model.artists: one row per artist.
ARTISTS = T.StructType([
    _s("artist_id", 30, False),
    _s("name", 500),
    _s("location", 500),
    _f("latitude", T.DoubleType()),
    _f("longitude", T.DoubleType()),
])

# model.time: one row per distinct event millisecond.
TIME = T.StructType([
    _f("start_time", T.LongType(), False),
    _f("hour", T.ShortType()),
    _f("day", T.ShortType()),
    _f("week", T.ShortType()),
    _f("month", T.ShortType()),
    _f("year", T.ShortType()),
    _f("weekday", T.ShortType()),
])

STAGING_TABLES = {"events": STAGING_EVENTS, "songs": STAGING_SONGS}
MODEL_TABLES = {"songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME}

# The eight columns whose combination identifies one play of the log.
PLAY_KEY = ["ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist"]

# The fact columns a load writes (the id is generated).
FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def byte_limits(schema: T.StructType) -> dict[str, int]:
    return {f.name: f.metadata["max_bytes"] for f in schema.fields if "max_bytes" in f.metadata}


def required_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, with NOT NULL left to the load checks."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
