"""Retried runs, corrected deliveries, full refreshes, split log files and tables named for SQL.

The records are invented for the test.
"""

from __future__ import annotations

import json

import pytest
from playmart_testing import data_dir
from pyspark.sql import functions as F

from playmart.plans import loads, staging
from playmart.plans.star import staged_events, staged_songs
from playmart.session import new_work_dir
from playmart.sources.landing import read_landing_files


def test_a_crash_between_commit_and_journal_repeats_nothing(spark, monkeypatch):
    events, songs = staged_events(spark, data_dir("sf0.001")), staged_songs(spark, data_dir("sf0.001"))
    clean = loads.run_etl_resumable(loads.fresh_warehouse(spark, "clean"), "run", events, songs)
    crashed, mark = loads.fresh_warehouse(spark, "crashed"), loads._mark
    due = ["stage_events", "songplays", "time"]

    def crash_once_a_step(wh, marker):
        if due and marker.endswith(f"/{due[0]}"):
            raise loads.InterruptedRun(due.pop(0))
        mark(wh, marker)

    monkeypatch.setattr(loads, "_mark", crash_once_a_step)
    for _ in range(3):
        with pytest.raises(loads.InterruptedRun):
            loads.run_etl_resumable(crashed, "run", events, songs)
    loads.run_etl_resumable(crashed, "run", events, songs)
    assert all(r.same for r in loads.same_tables(crashed, clean).collect())


def test_a_corrected_file_is_staged(spark):
    good, bad = json.dumps({"page": "Home", "ts": 1}), json.dumps({"status": 40000})
    rows = [("a", 1, good), ("a", 2, good), ("a", 3, ""), ("b", 1, good), ("b", 2, bad), ("c", 1, bad)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, text string")
    wh = staging.TracedWarehouse(spark, new_work_dir(spark, "corrected"))
    found = staging.stage_deliveries(wh, lines, lambda held: lines.where("file_path = 'b' and line_no = 1"))
    assert sorted(map(tuple, found.collect())) == [("a", 1, 0, 2), ("b", 2, 1, 1), ("c", 2, 1, 0)]
    assert sorted((r.file_path, r.line_no, r.reason) for r in staging.quarantined(wh).collect()) == [("b", 2, "bad_type"), ("c", 1, "bad_type")]


def test_lines_of_split_files_are_numbered_through(spark, tmp_path):
    texts = {"long.json": [f"line {k} " + "é" * (k % 50) for k in range(3000)], "short.json": ["a", "", "b"], "empty.json": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines), encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000b")
    try:
        found = read_landing_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.text) for r in found)
    assert got == sorted((name, k, line) for name, lines in texts.items() for k, line in enumerate(lines, start=1))


def test_a_refresh_reports_changed_rows_once(spark):
    events, songs = staged_events(spark, data_dir("sf0.001")), staged_songs(spark, data_dir("sf0.001"))
    wh = loads.run_etl(loads.fresh_warehouse(spark, "refreshed"), [(events.where(F.col("ts") % 2 == 0), songs), (events, songs)])
    first = {r.table_name: r for r in loads.full_refresh(wh, events, songs).collect()}
    assert all(r.rows_before - r.removed_rows + r.added_rows == r.rows_after for r in first.values())
    assert first["time"].removed_rows == first["time"].added_rows == 0 < first["time"].rows_after
    assert all(r.removed_rows == r.added_rows == 0 for r in loads.full_refresh(wh, events, songs).collect())
