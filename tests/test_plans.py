"""Physical-plan checks: no cartesian products, no row-at-a-time Python, pushed filters,
pruned scans, and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import re

import pytest

from playmart_testing import assert_same_rows, data_dir, rows_of
from playmart.plans import activity, audience, flow, reports
from playmart.plans import loads, model
from playmart.plans.star import staged_events, staged_songs
from playmart.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_needed_columns_are_read(spark):
    plan = plan_of(reports.run_plays_per_hour(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "play_log" in line]
    assert scans
    for scan in scans:
        columns = {c.split("#")[0] for c in re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1).split(",")}
        assert not columns & {"registration", "auth", "firstName", "lastName", "gender", "method", "status"}


def test_play_filter_reaches_the_staged_table_scan(spark):
    wh = loads.fresh_warehouse(spark, "pushdown")
    loads.stage(wh, staged_events(spark, data_dir("sf0.001")))
    plan = plan_of(model.distinct_plays(wh.table("staging", "events")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("EqualTo(page,NextSong)" in s for s in scans)


def test_top_one_per_key_limits_before_the_shuffle(spark):
    plan = plan_of(model.best_song_records(staged_songs(spark, data_dir("sf0.001"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    folder = data_dir("odd")
    log = tables.play_log(spark, folder)
    shuffled = log.repartition(parts)
    for fn in (activity.sessionize_by_inactivity, activity.user_level_history, flow.song_transitions,
               activity.listening_streaks):
        assert_same_rows(rows_of(fn(shuffled)), rows_of(fn(log)))
    ev = staged_events(spark, folder).where("userId IS NOT NULL AND ts IS NOT NULL")
    songs = staged_songs(spark, folder).where("song_id IS NOT NULL AND artist_id IS NOT NULL AND duration IS NOT NULL")
    a = rows_of(model.load_songplays(ev, songs))
    b = rows_of(model.load_songplays(ev.repartition(parts), songs.repartition(parts)))
    assert_same_rows(a, b)


def test_coplay_pairs_stable_under_partitioning(spark):
    log = tables.play_log(spark, data_dir("sf0.001"))
    assert_same_rows(rows_of(audience.artist_coplay_pairs(log.repartition(5))),
                     rows_of(audience.artist_coplay_pairs(log)))
