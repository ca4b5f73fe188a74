"""Large tables: what is written, moved between tasks or kept, and that results stay the same."""

from __future__ import annotations

import glob
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql import functions as F

from playmart import schemas, warehouse
from playmart.operators import ranking
from playmart.operators.ranking import number_rows
from playmart.plans import activity, layout, loads, model
from playmart.streaming import jobs as streams
from playmart.warehouse import Warehouse
from playmart_testing import rows_of

EVENT = {"page": "NextSong", "userId": 1, "level": "free", "sessionId": 1, "location": "Town, ST", "userAgent": "agent", "status": 200}


def event_rows(spark, rows):
    """Staged events made up for the tests."""
    return spark.createDataFrame([Row(**{f.name: {**EVENT, **r}.get(f.name) for f in schemas.STAGING_EVENTS}) for r in rows], schemas.STAGING_EVENTS)


def song_rows(spark, rows):
    return spark.createDataFrame([Row(**{f.name: r.get(f.name) for f in schemas.STAGING_SONGS}) for r in rows], schemas.STAGING_SONGS)


def log_rows(spark, rows):
    """A parsed log made up for the tests."""
    kinds = "src_file string, artist string, level string, length double, location string, page string, registration double, sessionId long, song string, ts long, userAgent string, userId string"
    names = [x.split()[0] for x in kinds.split(", ")]
    return spark.createDataFrame([tuple({**EVENT, "userId": "1", "src_file": "a", **r}.get(n) for n in names) for r in rows], kinds)


def exchanges(df) -> list[str]:
    """The shuffles of a plan in which no join broadcasts."""
    spark, key = df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        return re.findall(r"Exchange (?:hash|range)partitioning.*", df._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set(key, before)


def test_staged_files_are_even_without_moving_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_FILE", 10)
    wh = Warehouse(spark, str(tmp_path))
    loads.stage(wh, event_rows(spark, [{"ts": n} for n in range(25)]).coalesce(1))
    files = glob.glob(f"{tmp_path}/staging/events/*/*.parquet")
    assert sorted(pq.ParquetFile(f).metadata.num_rows for f in files) == [5, 10, 10]


def test_plays_are_dealt_once_to_match_songs_and_drop_repeats(spark):
    events = event_rows(spark, [{"ts": 1, "song": "a", "artist": "x"}] * 2 + [{"ts": 2, "song": "b", "artist": "x"}, {"ts": 3}])
    songs = song_rows(spark, [{"song_id": i, "title": "a", "artist_id": "r", "artist_name": "x"} for i in ("s", "t")])
    found = model.candidate_songplays(events, songs)
    assert sum("userAgent" in x or "ts#" in x for x in exchanges(found)) == 0  # only by song and artist
    assert sorted((r.start_time, r.song_id or "") for r in found.collect()) == [(1, "s"), (1, "t"), (2, ""), (3, "")]


def test_a_fact_load_leaves_no_side_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    loads.stage(wh, event_rows(spark, [{"ts": n} for n in range(9)]), song_rows(spark, []))
    loads.load_step(wh, "time")
    root = loads.new_work_dir(spark, "x").rsplit("/", 1)[0].removeprefix("file:")
    before = {*glob.glob(f"{root}/*"), *glob.glob(f"{root}/*/rdd-*")}
    loads.load_step(wh, "songplays")
    assert {*glob.glob(f"{root}/*"), *glob.glob(f"{root}/*/rdd-*")} == before
    assert sorted(r.songplay_id for r in wh.table("model", "songplays").collect()) == [*range(1, 10)]


def test_tables_differ_if_a_null_changes_its_column_or_a_row_its_count(spark, tmp_path):
    rows = {"a": [{"ts": 1, "song": "x"}, {"ts": 2}], "b": [{"ts": 1, "artist": "x"}, {"ts": 2}], "c": [{"ts": 1, "song": "x"}] * 2, "d": [{"ts": 2}, {"ts": 1, "song": "x"}]}
    for name, x in rows.items():
        loads.stage(Warehouse(spark, f"{tmp_path}/{name}"), event_rows(spark, x))
    same = {n: loads.same_tables(*[Warehouse(spark, f"{tmp_path}/{x}") for x in ("a", n)]).where("table_name = 'staging.events'").first().same for n in "bcd"}
    assert same == {"b": False, "c": False, "d": True}


def test_records_are_dealt_once(spark, tmp_path):
    log = log_rows(spark, [{"ts": 1, "length": 2.5}] * 2 + [{"ts": 1, "length": 2.5, "src_file": "b"}, {"ts": 2}])
    found = activity.duplicate_log_records(log)
    assert len(exchanges(found)) == 2  # the records, then the counts of each file
    assert rows_of(found.orderBy("src_file")) == [("a", 3, 1, 0), ("b", 1, 0, 1)]
    wh = Warehouse(spark, str(tmp_path))
    loads.stage(wh, event_rows(spark, [{"ts": 1, "length": 2.5}] * 2 + [{"ts": 2}]))
    assert sorted((r.ts, r.copies) for r in layout.compact_staging(wh).collect()) == [(1, 2), (2, 1)]


def test_level_at_an_instant_needs_no_join_by_user(spark):
    log = log_rows(spark, [{"ts": 1}, {"ts": 5, "level": "paid"}, {"ts": 7, "level": "paid"}, {"ts": 9}])
    found = activity.user_level_as_of(log, 8)
    assert not re.search(r"Join \[userId#\d+\],", found._jdf.queryExecution().executedPlan().toString())
    assert rows_of(found) == [(1, "paid", 5)]


def test_large_inputs_get_more_state_partitions_and_state_on_disk(spark, tmp_path):
    assert streams.state_partitions(spark, 10 << 30) == 320
    log_rows(spark, [{"ts": 1}, {"ts": 2}]).coalesce(1).write.parquet(f"{tmp_path}/log/play_log.parquet")
    found = streams.stream_session_windows(spark, f"{tmp_path}/log", "play_log.parquet", work=f"{tmp_path}/work")
    assert rows_of(found) == [(1, 1, 2, 2, 2)]
    assert "RocksDB" in open(f"{tmp_path}/work/checkpoint/offsets/0").read()


def test_streams_know_plays_by_hashes(spark, tmp_path):
    plays = [{"ts": 1, "song": "a", "artist": "x"}] * 2 + [{"ts": 1, "song": "a", "artist": "x", "location": place} for place in (None, "")]
    log_rows(spark, plays).coalesce(1).write.parquet(f"{tmp_path}/log/play_log.parquet")
    found = streams.stream_hourly_top_songs(spark, f"{tmp_path}/log", "play_log.parquet", work=f"{tmp_path}/work")
    assert rows_of(found) == [(0, 1, "a", "x", 3)]
    assert streams._open_state(spark, f"{tmp_path}/work/checkpoint", 1).select("key.*").columns == ["play_1", "play_2", "event_time"]


def test_a_fact_stream_runs_no_batch_without_input(spark, tmp_path):
    log_rows(spark, [{"ts": 1}, {"ts": 1}, {"ts": 2_000_000_000}]).coalesce(1).write.parquet(f"{tmp_path}/log/play_log.parquet")
    catalogue = spark.createDataFrame([], "src_file string, song_id string, artist_id string, num_songs long, artist_latitude double, artist_longitude double, artist_location string, artist_name string, title string, duration double, year short")
    found = streams.stream_songplays(spark, f"{tmp_path}/log", "play_log.parquet", catalogue, work=f"{tmp_path}/work")
    assert sorted(r.start_time for r in found.collect()) == [1, 2_000_000_000]
    assert [x for x in os.listdir(f"{tmp_path}/work/checkpoint/offsets") if x.isdigit()] == ["0"]


def test_large_writes_have_more_and_smaller_tasks(spark, tmp_path, monkeypatch):
    spark.range(5000).write.parquet(f"{tmp_path}/ids")
    ids, keys = spark.read.parquet(f"{tmp_path}/ids"), ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    before = [spark.conf.get(k) for k in keys]
    monkeypatch.setattr(warehouse, "TASK_BYTES", 1000)
    with warehouse.writing(ids.distinct()):
        assert int(spark.conf.get(keys[0])) == -(-sum(os.path.getsize(f) for f in glob.glob(f"{tmp_path}/ids/*.parquet")) // 1000) > 4
        assert spark.conf.get(keys[1]).rstrip("b") == "2000"
    assert [spark.conf.get(k) for k in keys] == before


def test_numbered_rows_are_not_moved_again_for_their_offsets(spark):
    found = number_rows(spark.range(50).select((-F.col("id")).alias("n")), [F.col("n")], "pos", 3)
    assert len(exchanges(found)) == 1  # the counts of each range
    assert sorted((r.pos, r.n) for r in found.collect()) == [(k + 1, k - 49) for k in range(50)]


def test_latest_users_are_found_without_sorting_the_log(spark):
    events = event_rows(spark, [{"ts": 1, "level": "free"}, {"ts": 3, "level": "paid"}, {"ts": 2, "level": "free"}, {"userId": 2, "ts": 9}, {"userId": 2, "ts": None, "level": "paid"}, {"userId": None, "ts": 1}])
    found = model.user_rows(events)
    steps = re.findall(r"\b(Sort|HashAggregate)\b", found._jdf.queryExecution().executedPlan().toString())
    assert steps[-1] == "HashAggregate"  # the step next to the log
    assert sorted((r.user_id, r.level) for r in found.collect()) == [(1, "paid"), (2, "paid")]


def test_a_refresh_compares_rows_by_hashes(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(loads, "stored", lambda df, purpose: seen.append(df) or df)
    wh = Warehouse(spark, str(tmp_path))
    loads.run_etl(wh, [(event_rows(spark, [{"ts": 1}, {"ts": 2, "level": None}]), song_rows(spark, []))])
    found = loads.full_refresh(wh, event_rows(spark, [{"ts": 1}, {"ts": 2, "location": None}, {"ts": 2, "location": None, "sessionId": 2}]), song_rows(spark, []))
    moved = exchanges(seen[-1])
    assert moved and all("(hash_1" in x for x in moved)
    assert {r.table_name: tuple(r)[1:] for r in found.collect()}["songplays"] == (2, 3, 1, 2)


def test_each_bucket_is_written_by_one_task(spark, tmp_path):
    rows = spark.range(400).select((F.col("id") % 50).cast("string").alias("song_id"), "id").repartition(8)
    warehouse.write_bucketed(rows, "few_files", f"{tmp_path}/few", "song_id", 4, ["id"])
    assert len(glob.glob(f"{tmp_path}/few/*.parquet")) == 4
    assert spark.table("few_files").count() == 400
    spark.sql("DROP TABLE few_files")


def test_compaction_deals_records_in_tasks_that_fit(spark, tmp_path, monkeypatch):
    seen, real = [], layout.writing
    monkeypatch.setattr(layout, "writing", lambda df: seen.append(df.columns[-1]) or real(df))
    wh = Warehouse(spark, str(tmp_path))
    loads.stage(wh, event_rows(spark, [{"ts": 1}] * 3))
    assert [r.copies for r in layout.compact_staging(wh).collect()] == [3]
    assert seen == ["copies"]


def test_staged_events_with_the_same_texts_lie_together(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    loads.stage(wh, event_rows(spark, [{"ts": n, "userAgent": f"agent {n % 3}"} for n in range(30)]).coalesce(1))
    (file,) = glob.glob(f"{tmp_path}/staging/events/*/*.parquet")
    assert pq.read_table(file)["userAgent"].to_pylist() == ["agent 0"] * 10 + ["agent 1"] * 10 + ["agent 2"] * 10


def test_stored_plays_are_dropped_and_new_ones_numbered_in_one_shuffle(spark, tmp_path, monkeypatch):
    seen, real = [], ranking.stored
    monkeypatch.setattr(ranking, "stored", lambda df, purpose: seen.append(df) or real(df, purpose))
    wh = Warehouse(spark, str(tmp_path))
    loads.stage(wh, event_rows(spark, [{"ts": 1, "song": "a", "artist": "x"}, {"ts": 2}, {"ts": 3, "sessionId": None}]), song_rows(spark, []))
    loads.load_step(wh, "songplays")
    loads.stage(wh, event_rows(spark, [{"ts": 2, "level": "paid"}, {"ts": 4}]), song_rows(spark, [{"song_id": "s", "title": "a", "artist_id": "r", "artist_name": "x"}]))
    loads.load_step(wh, "songplays")
    moved = [x for x in exchanges(seen[-1]) if "start_time" in x]
    assert len(moved) == 1 and "range" in moved[0]
    assert sorted((r.songplay_id, r.start_time, r.song_id) for r in wh.table("model", "songplays").collect()) == [
        (1, 1, None), (2, 2, None), (3, 3, None), (4, 1, "s"), (5, 3, None), (6, 4, None)]


def test_sorted_layouts_are_written_in_tasks_that_fit(spark, tmp_path, monkeypatch):
    seen, real = [], warehouse.writing
    monkeypatch.setattr(warehouse, "writing", lambda df: seen.append(df.columns) or real(df))
    warehouse.write_layout(spark.range(9), f"{tmp_path}/sorted", sort_by=["id"])
    assert seen == [["id"]]
    assert spark.read.parquet(f"{tmp_path}/sorted").count() == 9
