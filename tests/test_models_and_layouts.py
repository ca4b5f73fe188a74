"""Quality floors of the learned queries, and laws of the layout and restart jobs."""

from __future__ import annotations

import math
import random

import pytest

from playmart_testing import assert_same_rows, data_dir, rows_of
from playmart import schemas
from playmart.plans import layout, loads, model
from playmart.plans.star import staged_events, staged_songs

MARCH = 1740787200000


def auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


def test_fact_layout_keeps_rows_and_avoids_shuffle(spark):
    folder = data_dir("sf0.001")
    facts = layout.run_write_fact_layout(spark, folder)
    expected = loads.run_load_songplays(spark, folder)
    assert_same_rows(rows_of(facts.drop("songplay_id")), rows_of(expected.drop("songplay_id")))
    assert facts.select("songplay_id").distinct().count() == facts.count()
    songs_table = [t.name for t in spark.catalog.listTables() if t.name.startswith("songs_")][-1]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = facts.join(spark.table(songs_table), "song_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan


def test_fact_by_day_round_trip_and_single_day_rewrite(spark, tmp_path):
    folder = data_dir("sf0.001")
    facts = model.load_songplays(staged_events(spark, folder), staged_songs(spark, folder))
    path = str(tmp_path / "by_day")
    layout.write_fact_by_day(facts, path)
    back = spark.read.parquet(path).drop("day")
    assert_same_rows(rows_of(back.select(*facts.columns)), rows_of(facts))
    days = sorted(r.day for r in layout.day_summary(path, spark).collect())
    first = facts.where(f"start_time < {int(days[1].strftime('%s')) * 1000}")
    layout.write_fact_by_day(first.limit(1), path)
    after = layout.day_summary(path, spark).collect()
    assert {r.day: r.rows for r in after}[days[0]] == 1
    assert len(after) == len(days)


def test_compacted_staging_changes_no_load(spark):
    folder = data_dir("odd")
    wh = loads.fresh_warehouse(spark, "compact-law")
    events = staged_events(spark, folder).where("userId IS NOT NULL AND ts IS NOT NULL")
    loads.stage(wh, events=events)
    before = wh.table("staging", "events")
    songs = staged_songs(spark, folder).where("song_id IS NOT NULL AND artist_id IS NOT NULL AND duration IS NOT NULL")
    original = {"plays": rows_of(model.candidate_songplays(before, songs)),
                "users": rows_of(model.upsert_users(before)), "time": rows_of(model.load_time(before))}
    staged_rows = before.count()
    copies = layout.compact_staging(wh)
    after = wh.table("staging", "events")
    assert after.count() == copies.count() < staged_rows
    assert copies.agg({"copies": "sum"}).first()[0] == staged_rows
    assert_same_rows(rows_of(model.candidate_songplays(after, songs)), original["plays"])
    assert_same_rows(rows_of(model.upsert_users(after)), original["users"])
    assert_same_rows(rows_of(model.load_time(after)), original["time"])


def test_restart_reaches_uninterrupted_model(spark):
    rows = loads.run_etl_restart_after_failure(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len(schemas.STAGING_TABLES) + len(schemas.MODEL_TABLES)
    assert all(r.same for r in rows)
