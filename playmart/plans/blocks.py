"""Each building block of the loads and reports, run on its own over a data folder.

The loads in :mod:`playmart.plans.model` compose these steps; running one alone shows
what it contributes (and lets its plan be inspected) on the full input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.flags import coalesce_default, presence_flag
from playmart.functions.time import calendar_parts, from_epoch_ms
from playmart.operators.keys import changed, new_rows
from playmart.operators.ranking import best_per_key, distinct_rows, group_count, top_k
from playmart.plans import model, reports
from playmart.plans.loads import fresh_warehouse, load_model, stage
from playmart.plans.star import build_model, staged_events, staged_songs
from playmart.session import side_tables
from playmart.sources import landing, tables
from playmart.warehouse import write_layout

# Model names of the staged event columns a play carries into the fact.
PLAY_RENAME = {"ts": "start_time", "userId": "user_id", "level": "level", "sessionId": "session_id",
               "location": "location", "userAgent": "user_agent", "song": "song", "artist": "artist"}

# One JSON path per staging.events column, in column order.
EVENT_JSON_PATHS = [f"$['{c}']" for c in schemas.column_names(schemas.STAGING_EVENTS)]


def _counts(wh) -> DataFrame:
    parts = [wh.table(ns, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f"{ns}.{t}").alias("table_name"),
                                                                         "rows") for ns, t in wh.all_tables()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def json_load_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line parsed by the JSON path list, values as text (not yet typed)."""
    paths = dict(zip(schemas.column_names(schemas.STAGING_EVENTS), EVENT_JSON_PATHS))
    lines = tables.landing_lines(spark, data_dir).where(F.col("source") == "log_data").select(*landing.LINE_COLUMNS)
    parsed = landing.parse_lines(lines, schemas.STAGING_EVENTS, paths)
    return parsed.select("file_path", "line_no", F.col("_malformed").alias("malformed"), "_f.*")


def json_load_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song file, keys matched to staging.songs column names, typed and checked."""
    lines = tables.landing_lines(spark, data_dir).where(F.col("source") == "song_data").select(*landing.LINE_COLUMNS)
    return landing.stage_song_files(lines)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_events(spark, data_dir)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed log to a staging table through its column list, and read it back."""
    wh = fresh_warehouse(spark, "append")
    wh.append("staging", "events", staged_events(spark, data_dir))
    return wh.table("staging", "events")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate fact rows with dense ids from 1, in (start_time, ...) order."""
    return model.number_songplays(model.candidate_songplays(staged_events(spark, data_dir),
                                                            staged_songs(spark, data_dir)))


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables in a fresh warehouse, stage the inputs, and count rows per table."""
    wh = fresh_warehouse(spark, "create")
    wh.create_tables()
    stage(wh, staged_events(spark, data_dir), staged_songs(spark, data_dir))
    return _counts(wh)


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, then reset the four tables a partial refresh names; count rows per table."""
    wh = fresh_warehouse(spark, "reset")
    stage(wh, staged_events(spark, data_dir), staged_songs(spark, data_dir))
    load_model(wh)
    wh.reset_tables([("staging", "events"), ("staging", "songs"), ("model", "users"), ("model", "time")])
    return _counts(wh)


def write_layout_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact range-partitioned and sorted on start_time; read it back."""
    wh = fresh_warehouse(spark, "layout")
    path = f"{wh.folder('model', 'songplays')}/sorted"
    with side_tables(spark):
        facts = model.load_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir), wh.table("model", "songplays"))
        write_layout(facts, path, sort_by=["start_time"])
    return spark.read.parquet(path)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = staged_events(spark, data_dir)
    return ev.select(*[F.col(a).alias(b) for a, b in PLAY_RENAME.items()])


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_events(spark, data_dir).where(F.col("page") == "NextSong")


def filter_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_events(spark, data_dir).where(F.col("userId").isNotNull())


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose latest level differs from their first one (a NULL on either side is no change)."""
    ev = staged_events(spark, data_dir).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    first = best_per_key(ev, ["userId"], [F.col("ts").asc(), F.col("level").asc_nulls_last()]).select(
        "userId", F.col("level").alias("first_level"))
    latest = model.latest_user_events(ev).select("userId", F.col("level").alias("latest_level"))
    j = first.join(latest, "userId")
    return j.select(F.col("userId").alias("user_id"), "first_level", "latest_level",
                    changed([F.col("first_level")], [F.col("latest_level")]).alias("changed"))


def lookup_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.candidate_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def anti_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs that no play resolved to."""
    m = build_model(spark, data_dir)
    return new_rows(m["songs"], m["songplays"].where(F.col("song_id").isNotNull()), ["song_id"])


def anti_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates not matched by an identical earlier load on the four-column key (NULL sessions)."""
    cand = model.candidate_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir))
    return model.unstored_songplays(cand, cand)


def join_fact_time(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir)
    return m["songplays"].join(m["time"], "start_time", "inner")


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir, with_ids=True)
    return reports._star(m["songplays"], m["songs"], m["artists"], ["songplay_id", "start_time", "user_id"])


def distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(staged_events(spark, data_dir).where(F.col("page") == "NextSong"), schemas.PLAY_KEY)


def events_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_count(staged_events(spark, data_dir), ["page"])


def latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.latest_user_events(staged_events(spark, data_dir))


def best_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.best_song_records(staged_songs(spark, data_dir))


def best_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.best_artist_records(staged_songs(spark, data_dir))


def top_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (title, name) groups with the most fact rows, with their counts."""
    m = build_model(spark, data_dir)
    counts = group_count(reports._star(m["songplays"], m["songs"], m["artists"]), ["title", "name"])
    return top_k(counts, reports.top_order(), 10)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = staged_events(spark, data_dir).select("ts").distinct()
    return ev.select("ts", from_epoch_ms("ts").alias("start_time"))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = staged_events(spark, data_dir).select("ts").distinct()
    return ev.select("ts", *[v.alias(k) for k, v in calendar_parts("ts").items()])


def plays_per_song_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per song id, unmatched plays under the sentinel 'N/A'."""
    facts = lookup_songs(spark, data_dir)
    return group_count(facts.select(coalesce_default("song_id", "N/A").alias("song_key")), ["song_key"])


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = staged_songs(spark, data_dir)
    return songs.select("song_id", "artist_id", presence_flag("artist_latitude").alias("has_latitude"),
                        presence_flag("artist_location").alias("has_location"))
