"""Streaming jobs over a log replayed as several files in several micro-batches.

The replay folder is built by the test from the sf0.001 tables: the log is cut into
files of consecutive source files, with one file delivered twice to exercise
cross-batch dedup.
"""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from playmart_testing import assert_same_rows, data_dir, duck, rows_of
from playmart import schemas
from playmart.plans import activity, loads, staging
from playmart.sources import tables
from playmart.plans.sql import reference_sql
from playmart.session import new_work_dir
from playmart.streaming import jobs, levels


@pytest.fixture(scope="module")
def replay():
    folder = data_dir("sf0.001")
    log = pd.read_parquet(os.path.join(folder, "play_log.parquet"))
    out = tempfile.mkdtemp(prefix="replay-")
    files = sorted(log["src_file"].unique())
    # Consecutive date ranges, so rows arrive at most the log's own lateness behind.
    size = -(-len(files) // 6)
    chunks = [files[i * size:(i + 1) * size] for i in range(6)]
    for i, chunk in enumerate(chunks):
        log[log["src_file"].isin(chunk)].to_parquet(os.path.join(out, f"part-{i}.parquet"), index=False)
    # A file delivered twice, right after its first delivery.
    log[log["src_file"] == chunks[0][-1]].to_parquet(os.path.join(out, "part-0-again.parquet"), index=False)
    lines = pd.read_parquet(os.path.join(folder, "landing_lines.parquet"))
    lfiles = sorted(lines["file_path"].unique())
    for i in range(4):
        part = lines[lines["file_path"].isin(lfiles[i::4])]
        part.to_parquet(os.path.join(out, f"lines-{i}.parquet"), index=False)
    return folder, out


def test_plays_per_hour_dedups_across_batches(spark, replay):
    folder, out = replay
    got = jobs.stream_plays_per_hour(spark, out, "part-*.parquet", files_per_trigger=2)
    plays = activity.log_plays(tables.play_log(spark, folder)).where("ts IS NOT NULL")
    from playmart.functions.time import hour_of_day
    expected = plays.groupBy(hour_of_day("ts").alias("hour")).count()
    assert_same_rows(rows_of(got.select("hour", "plays")), rows_of(expected))


def test_songplays_stream_equals_batch_load(spark, replay):
    folder, out = replay
    got = jobs.stream_songplays(spark, out, "part-*.parquet", tables.song_records(spark, folder), files_per_trigger=2)
    expected = loads.run_load_songplays(spark, folder).select(*schemas.FACT_COLUMNS)
    assert_same_rows(rows_of(got), rows_of(expected))


def test_session_windows_equal_batch_sessions(spark, replay):
    folder, out = replay
    got = jobs.stream_session_windows(spark, out, "part-*.parquet", files_per_trigger=2)
    expected = activity.run_sessionize_by_inactivity(spark, folder).select(
        "user_id", "start_ts", "end_ts", "events", "plays")
    assert_same_rows(rows_of(got), rows_of(expected))


def test_stage_lines_once_each_and_quarantine(spark, replay):
    folder, out = replay
    staged, quarantine = jobs.stream_stage_log_lines(spark, out, "lines-*.parquet", files_per_trigger=1)
    bad = staging.run_quarantine_bad_lines(spark, folder)
    assert staged.select("file_path", "line_no").distinct().count() == staged.count()
    assert_same_rows(rows_of(quarantine), rows_of(bad.select("file_path", "line_no", "reason")))


def test_user_upsert_covers_every_user(spark, replay):
    folder, out = replay
    got = jobs.stream_user_level_upsert(spark, out, "part-*.parquet", files_per_trigger=2)
    expected = loads.run_upsert_users(spark, folder)
    assert {r.user_id for r in got.collect()} == {r.user_id for r in expected.collect()}
    assert got.select("user_id").distinct().count() == got.count()


def test_closed_level_periods_survive_a_restart(spark, tmp_path):
    log = pd.read_parquet(os.path.join(data_dir("sf0.01"), "play_log.parquet"))
    days = log["src_file"].str.extract(r"(\d{4}-\d{2}-\d{2})")[0].rank(method="dense", pct=True)
    work, counts = new_work_dir(spark, "test-levels"), []
    for k in range(3):  # each start finds a third of the days, in two files that share a day, and the first day again
        part = log[(days > k / 3) & (days <= (k + 1) / 3)]
        for half in range(2):
            part[half::2].to_parquet(tmp_path / f"log-{k}-{half}.parquet", index=False)
        log[days == days.min()].to_parquet(tmp_path / f"log-{k}-again.parquet", index=False)
        found = rows_of(levels.stream_closed_level_periods(spark, str(tmp_path), "log-*.parquet", work))
        counts.append(len(found))
    assert 0 < counts[1] < counts[2]
    assert_same_rows(found, duck(data_dir("sf0.01")).execute(reference_sql()["user_level_changes_stream"]).fetchall())


def test_late_row_monitor_sees_late_rows(spark, replay):
    _, out = replay
    got = jobs.stream_late_row_monitor(spark, out, "part-*.parquet", lateness_ms=3_600_000, files_per_trigger=1)
    rows = got.collect()
    assert len({r.batch_id for r in rows}) >= 6
    assert sum(r.late_rows for r in rows) > 0


@pytest.fixture(scope="module")
def table_of_files(replay):
    """The replay's log and landing lines as tables that are folders of several files."""
    _, out = replay
    folder = tempfile.mkdtemp(prefix="tables-")
    for table, prefix in (("play_log", "part-"), ("landing_lines", "lines-"), ("song_records", "")):
        os.mkdir(os.path.join(folder, f"{table}.parquet"))
        names = [x for x in os.listdir(out) if prefix and x.startswith(prefix)]
        for name in names:
            pd.read_parquet(os.path.join(out, name)).to_parquet(os.path.join(folder, f"{table}.parquet", name), index=False)
    songs = pd.read_parquet(os.path.join(data_dir("sf0.001"), "song_records.parquet"))
    songs.to_parquet(os.path.join(folder, "song_records.parquet", "songs.parquet"), index=False)
    return folder


@pytest.mark.parametrize("job", [
    jobs.run_stream_plays_per_hour, jobs.run_stream_songplays, jobs.run_stream_session_windows, jobs.run_stream_hourly_top_songs,
    jobs.run_stream_stage_log_lines, jobs.run_stream_user_level_upsert, jobs.run_stream_late_row_monitor,
])
def test_streams_read_tables_of_several_files(spark, replay, table_of_files, job):
    found = job(spark, table_of_files).count()
    if job is jobs.run_stream_late_row_monitor:  # it also counts the file that came twice
        assert found > 0
    else:
        assert found == job(spark, replay[0]).count() > 0
