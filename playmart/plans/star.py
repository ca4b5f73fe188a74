"""Build the star schema from a data folder, lazily, for reports that read the model.

``staged_inputs`` types the parsed input tables as staging rows; ``build_model`` runs
the five first loads over everything staged. Nothing is written: each report composes
these plans and Catalyst prunes what it does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import model
from playmart.sources import tables
from playmart.sources.conform import conform_play_log, conform_song_records


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_play_log(tables.play_log(spark, data_dir))


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_song_records(tables.song_records(spark, data_dir))


def staged_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return staged_events(spark, data_dir), staged_songs(spark, data_dir)


def build_model(spark: SparkSession, data_dir: str, with_ids: bool = False) -> dict[str, DataFrame]:
    """The five model tables of a first load over all inputs of ``data_dir``.

    Fact ids are generated only when asked for; reports that never read them skip the
    numbering pass.
    """
    events, songs = staged_inputs(spark, data_dir)
    facts = model.load_songplays(events, songs) if with_ids else model.checked_songplays(events, songs)
    return {
        "songplays": facts,
        "users": model.upsert_users(events),
        "songs": model.upsert_songs(songs),
        "artists": model.upsert_artists(songs),
        "time": model.load_time(events),
    }
