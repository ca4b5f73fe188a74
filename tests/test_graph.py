"""Graph queries against brute-force answers: union-find components and dense power iteration."""

from __future__ import annotations

import numpy as np
import pytest

from playmart_testing import data_dir, duck
from playmart.plans import flow

TRANSITIONS = """
WITH p AS (SELECT ts, userId, level, sessionId, location, userAgent, song, artist, min(itemInSession) AS item
           FROM play_log WHERE page = 'NextSong' AND sessionId IS NOT NULL AND ts IS NOT NULL
             AND song IS NOT NULL AND artist IS NOT NULL AND userId <> ''
           GROUP BY ts, userId, level, sessionId, location, userAgent, song, artist)
SELECT lag(song) OVER w, lag(artist) OVER w, song, artist FROM p
WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, item NULLS FIRST, song, artist)"""


def _transitions(folder):
    return [r for r in duck(folder).execute(TRANSITIONS).fetchall() if r[0] is not None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, scale):
    folder = data_dir(scale)
    nodes = {(a, b) for a, b in duck(folder).execute(
        "SELECT DISTINCT song, artist FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL "
        "AND artist IS NOT NULL").fetchall()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for fs, fa, ts, ta in _transitions(folder):
        ra, rb = find((fs, fa)), find((ts, ta))
        if ra != rb:
            parent[max(ra, rb, key=lambda t: (t[0].encode(), t[1].encode()))] = min(
                ra, rb, key=lambda t: (t[0].encode(), t[1].encode()))
    groups: dict = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {}
    for members in groups.values():
        rep = min(members, key=lambda t: (t[0].encode(), t[1].encode()))
        for m in members:
            expected[m] = (rep, len(members))
    got = {(r.song, r.artist): ((r.rep_song, r.rep_artist), r.size)
           for r in flow.run_song_flow_components(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_pagerank_matches_power_iteration(spark, scale):
    folder = data_dir(scale)
    weights: dict = {}
    for fs, fa, ts, ta in _transitions(folder):
        if fa != ta:
            weights[(fa, ta)] = weights.get((fa, ta), 0) + 1
    names = sorted({a for a, _ in weights} | {b for _, b in weights})
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).max() <= 1e-14:
            r = new
            break
        r = new
    got = {row.artist: row.pagerank for row in flow.run_artist_pagerank(spark, folder).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in index.items():
        assert abs(got[name] - r[i]) < 1e-10
