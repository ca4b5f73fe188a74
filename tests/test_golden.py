"""A small invented scenario run through three loads: batch 1, then batch 2, then both again.

Every row below is made up for the test. The cases: exact duplicates, a play matching
two song ids, a song arriving after its play, NULL session ids, a title in other case,
users with no play, late old events, NULL years ranking first, and the narrow update
rules of each dimension.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart_testing import rows_of
from playmart import schemas
from playmart.plans import loads, reports
from playmart.session import new_work_dir
from playmart.plans.loads import AuditedWarehouse, load_model, stage

T = {"t1": 1546214399999, "t2": 1546214400000, "t3": 1546272000000, "t4": 1546272060000,
     "t5": 1546272120000, "t6": 1546275600000, "t7": 1609459200000}

# (batch, song_id, title, artist_id, artist_name, year, duration, location, latitude, longitude)
SONGS = [
    (1, "S1", "Alpha", "A1", "Ash", 2001, 200.0, "Oslo", 59.9, 10.7),
    (1, "S1", "Alpha", "A1", "Ash", 1999, 250.0, "Bergen", 60.4, 5.3),
    (1, "S2", "Beta", "A2", "Birch", None, 180.0, None, None, None),
    (1, "S2", "Beta", "A2", "Birch", 2005, 190.0, "Lima", -12.0, -77.0),
    (1, "S3", "Gamma", "A3", "Cedar", 2010, 210.0, "Rome", None, None),
    (1, "S4", "Gamma", "A3", "Cedar", 2010, 215.0, None, 41.9, 12.5),
    (1, "S5", "Delta", "A4", "Dune", 2000, 100.0, None, None, None),
    (1, "S5", "Delta", "A4", "Dune", 2000, 90.0, None, None, None),
    (2, "S1", "Alpha", "A1", "Ash", 2002, 205.0, None, 60.0, None),
    (2, "S6", "Omega", "A4", "Dune", 2003, 120.0, "Cairo", 30.0, 31.2),
    (2, "S7", "Eta", "A3", "Cedar", 2011, 130.0, "Milan", 45.5, 9.2),
]

# (batch, ts, userId, lastName, level, sessionId, page, song, artist)
EVENTS = [
    (1, "t1", 1, "Ray", "free", 10, "NextSong", "Alpha", "Ash"),
    (1, "t1", 1, "Ray", "free", 10, "NextSong", "Alpha", "Ash"),
    (1, "t2", 1, "Ray", "free", 10, "NextSong", "Gamma", "Cedar"),
    (1, "t3", 2, "Kim", "free", 20, "NextSong", "Omega", "Dune"),
    (1, "t4", 2, "Kim", "free", None, "NextSong", "Beta", "Birch"),
    (1, "t4", 1, "Ray", "free", 10, "NextSong", "alpha", "Ash"),
    (1, "t5", 3, "Lee", None, 30, "Home", None, None),
    (1, "t6", None, None, "free", 40, "Home", None, None),
    (2, "t7", 1, "Roy", "paid", 11, "NextSong", "Alpha", "Ash"),
    (2, "t7", 3, "Lee", "paid", 31, "Home", None, None),
    (2, "t2", 2, "Kim", "paid", 19, "Home", None, None),
]


def staged(spark, batch):
    ev = [(e[8], "Logged In", "First", "F", 0, e[3], 200.0, e[4], "Oslo", "PUT", e[6], 1540000000000, e[5], e[7],
           200, T[e[1]], "agent/1", e[2]) for e in EVENTS if e[0] in batch]
    so = [(s[1], s[3], 1, s[8], s[9], s[7], s[4], s[2], s[6], s[5]) for s in SONGS if s[0] in batch]
    return (spark.createDataFrame(ev, schemas.STAGING_EVENTS), spark.createDataFrame(so, schemas.STAGING_SONGS))


@pytest.fixture(scope="module")
def runs(spark):
    wh = AuditedWarehouse(spark, new_work_dir(spark, "golden"))
    snapshots = []
    for run, batch in enumerate([{1}, {2}, {1, 2}], start=1):
        events, songs = staged(spark, batch)
        stage(wh, events, songs)
        load_model(wh, run)
        snapshots.append({t: rows_of(wh.table("model", t).drop(wh.run_col)) for t in schemas.MODEL_TABLES})
        snapshots[-1]["q1"] = sorted(rows_of(reports.plays_per_hour(wh.table("model", "songplays"),
                                                                    wh.table("model", "time"))))
        snapshots[-1]["q2"] = sorted(rows_of(reports.top_songs(wh.table("model", "songplays"),
                                                               wh.table("model", "songs"),
                                                               wh.table("model", "artists"))), key=lambda r: r[2])
    snapshots.append(wh.table("model", "songplays").select("songplay_id", wh.run_col).collect())
    return snapshots


def test_songplays(runs):
    facts = sorted(runs[2]["songplays"])
    got = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in facts]
    expected = [
        (1, T["t1"], 1, "free", "S1", "A1", 10), (2, T["t2"], 1, "free", "S3", "A3", 10),
        (3, T["t2"], 1, "free", "S4", "A3", 10), (4, T["t3"], 2, "free", None, None, 20),
        (5, T["t4"], 1, "free", None, None, 10), (6, T["t4"], 2, "free", "S2", "A2", None),
        (7, T["t3"], 2, "free", "S6", "A4", 20), (8, T["t4"], 2, "free", "S2", "A2", None),
        (9, T["t7"], 1, "paid", "S1", "A1", 11), (10, T["t4"], 2, "free", "S2", "A2", None),
    ]
    assert got == expected
    by_run = {r[0]: r[1] for r in runs[3]}
    assert [by_run[i] for i in range(1, 11)] == [1] * 6 + [2] * 3 + [3]


def test_users(runs):
    def view(rows):
        return sorted((r[0], r[2], r[4]) for r in rows)
    assert view(runs[0]["users"]) == [(1, "Ray", "free"), (2, "Kim", "free"), (3, "Lee", None)]
    assert view(runs[1]["users"]) == [(1, "Ray", "paid"), (2, "Kim", "free"), (3, "Lee", None)]
    assert sorted(runs[2]["users"]) == sorted(runs[1]["users"])


def test_songs(runs):
    def view(rows):
        return sorted((r[0], r[3], r[4]) for r in rows)
    assert view(runs[0]["songs"]) == [("S1", 2001, 200.0), ("S2", None, 180.0), ("S3", 2010, 210.0),
                                      ("S4", 2010, 215.0), ("S5", 2000, 100.0)]
    assert view(runs[1]["songs"]) == [("S1", 2001, 205.0), ("S2", None, 180.0), ("S3", 2010, 210.0),
                                      ("S4", 2010, 215.0), ("S5", 2000, 100.0), ("S6", 2003, 120.0),
                                      ("S7", 2011, 130.0)]
    assert sorted(runs[2]["songs"]) == sorted(runs[1]["songs"])


def test_artists(runs):
    def view(rows):
        return sorted((r[0], r[2], r[3], r[4]) for r in rows)
    assert view(runs[0]["artists"]) == [("A1", "Oslo", 59.9, 10.7), ("A2", None, None, None),
                                        ("A3", None, 41.9, 12.5), ("A4", None, None, None)]
    assert view(runs[1]["artists"]) == [("A1", "Oslo", 60.0, 10.7), ("A2", None, None, None),
                                        ("A3", "Milan", 45.5, 9.2), ("A4", None, None, None)]
    assert sorted(runs[2]["artists"]) == sorted(runs[1]["artists"])


def test_time(runs):
    expected = {
        "t1": (23, 30, 52, 12, 2018, 0), "t2": (0, 31, 1, 12, 2018, 1), "t3": (16, 31, 1, 12, 2018, 1),
        "t4": (16, 31, 1, 12, 2018, 1), "t5": (16, 31, 1, 12, 2018, 1), "t6": (17, 31, 1, 12, 2018, 1),
        "t7": (0, 1, 53, 1, 2021, 5),
    }
    got = {r[0]: tuple(r[1:]) for r in runs[1]["time"]}
    assert got == {T[k]: v for k, v in expected.items()}
    assert len(runs[0]["time"]) == 6
    assert sorted(runs[2]["time"]) == sorted(runs[1]["time"])


def test_reports(runs):
    assert runs[0]["q1"] == [(0, 2), (16, 3), (23, 1)]
    assert runs[1]["q1"] == [(0, 3), (16, 5), (23, 1)]
    assert runs[0]["q2"] == [("Gamma", "Cedar", 1), ("Alpha", "Ash", 2), ("Beta", "Birch", 3)]
    assert runs[1]["q2"] == [("Alpha", "Ash", 1), ("Beta", "Birch", 2), ("Gamma", "Cedar", 3), ("Omega", "Dune", 4)]


def test_failing_inputs(spark):
    events, songs = staged(spark, {1})
    bad = events.withColumn("userAgent", F.lit("x" * 301))
    with pytest.raises(Exception, match="user_agent"):
        loads.model.load_songplays(bad, songs).collect()
    no_ts = events.withColumn("ts", F.when(F.col("page") == "Home", F.lit(None)).otherwise(F.col("ts")))
    with pytest.raises(Exception, match="start_time"):
        loads.model.load_time(no_ts).collect()
    null_duration = songs.withColumn("duration", F.lit(None).cast("double"))
    with pytest.raises(Exception, match="duration"):
        loads.model.song_rows(null_duration).collect()
