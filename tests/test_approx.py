"""Approximate queries stay within their stated error bounds against exact DuckDB answers."""

from __future__ import annotations

import math

import pytest

from playmart_testing import data_dir, duck
from playmart.plans import approx

SCALES = ["sf0.01", "odd"]
PLAYS = "FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL"


@pytest.mark.parametrize("scale", SCALES)
def test_listeners_per_song_error(spark, scale):
    folder = data_dir(scale)
    got = {(r.song, r.artist): r.listeners_est for r in approx.run_approx_listeners_per_song(spark, folder).collect()}
    exact = {(a, b): c for a, b, c in duck(folder).execute(
        f"SELECT song, artist, count(DISTINCT CASE WHEN userId <> '' THEN userId END) {PLAYS} GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - c) <= max(5, 0.10 * c) for k, c in exact.items())
    close = sum(abs(got[k] - c) <= max(2, 0.05 * c) for k, c in exact.items())
    assert close >= 0.99 * len(exact)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    n = con.execute(f"SELECT count(*) {PLAYS}").fetchall()[0][0]
    exact = {(a, b): c for a, b, c in con.execute(f"SELECT song, artist, count(*) {PLAYS} GROUP BY 1, 2").fetchall()}
    got = {(r.song, r.artist): r.plays_est for r in approx.run_approx_heavy_hitter_songs(spark, folder).collect()}
    assert {k for k, c in exact.items() if c >= 0.001 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.0005 * n
        assert exact[k] <= est <= exact[k] + 0.0005 * n


@pytest.mark.parametrize("scale", SCALES)
def test_sampled_hours_within_error_and_repeatable(spark, scale):
    folder = data_dir(scale)
    first = {r.hour: r.plays_est for r in approx.run_sampled_hourly_plays(spark, folder).collect()}
    again = {r.hour: r.plays_est for r in approx.run_sampled_hourly_plays(spark, folder).repartition(3).collect()}
    exact = dict(duck(folder).execute(
        "WITH p AS (SELECT DISTINCT ts, userId, level, sessionId, location, userAgent, song, artist FROM play_log "
        "WHERE page = 'NextSong' AND ts IS NOT NULL) "
        "SELECT CAST((ts % 86400000) // 3600000 AS INT), count(*) FROM p GROUP BY 1").fetchall())
    assert first == again
    assert set(first) == set(exact)
    assert all(abs(first[h] - c) <= 4 * math.sqrt(c * 19) + 20 for h, c in exact.items())


@pytest.mark.parametrize("scale", SCALES)
def test_session_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder).execute("""
        WITH ev AS (SELECT DISTINCT * EXCLUDE (src_file) FROM play_log WHERE sessionId IS NOT NULL AND ts IS NOT NULL),
        d AS (SELECT sessionId, userId, max(ts) - min(ts) AS dur FROM ev GROUP BY 1, 2),
        l AS (SELECT sessionId, userId, level, count(*) AS n FROM ev WHERE level IS NOT NULL GROUP BY 1, 2, 3),
        b AS (SELECT sessionId, userId, arg_min(level, (-n, level)) AS level FROM l GROUP BY 1, 2)
        SELECT b.level, d.dur FROM d LEFT JOIN b USING (sessionId, userId)""").fetchall()
    by_level: dict = {}
    for level, dur in rows:
        by_level.setdefault(level, []).append(dur)

    def exact(values, r):
        values = sorted(values)
        need = r * len(values)
        for i, v in enumerate(values, start=1):
            if i >= need - 1e-9:
                return v
        return values[-1]

    got = approx.run_approx_session_length_quantiles(spark, folder).collect()
    assert len(got) == 3 * len(by_level)
    for r in got:
        values = by_level[r.level]
        lo, hi = exact(values, max(r.q - 0.01, 0)), exact(values, min(r.q + 0.01, 1))
        assert lo <= r.duration_ms_est <= hi
