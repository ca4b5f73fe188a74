"""Staging from JSON files on disk: nested folders, key handling, typing, and rejected inputs.

The records are invented for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from playmart.sources import landing

PLAY = {"artist": "Ash", "auth": "Logged In", "firstName": "Sam", "gender": "F", "itemInSession": 0,
        "lastName": "Ray", "length": 200.0, "level": "free", "location": "Oslo", "method": "PUT",
        "page": "NextSong", "registration": 1540000000000.0, "sessionId": 10, "song": "Alpha", "status": 200,
        "ts": 1546214399999, "userAgent": "agent/1", "userId": "1"}
LOGGED_OUT = '{"artist":null,"auth":"Logged Out","level":"free","location":"","page":"Home","sessionId":40,' \
             '"ts":1546275600000,"userId":"","extra":true}'
SONG = {"song_id": "S1", "artist_id": "A1", "num_songs": 1, "artist_latitude": 59.9, "artist_longitude": 10.7,
        "artist_location": "Oslo", "artist_name": "Ash", "title": "Alpha", "duration": 200.0, "year": 2001}


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_log_files_in_nested_folders(spark, tmp_path):
    root = tmp_path / "log_data"
    write(str(root / "2018" / "12" / "a.json"), [json.dumps(PLAY), "", LOGGED_OUT])
    write(str(root / "2018" / "11" / "deeper" / "b.json"), [json.dumps({**PLAY, "ts": "1546214400000"})])
    lines = landing.read_landing_files(spark, str(root))
    rows = {r.ts: r for r in landing.stage_log_lines(lines).collect()}
    assert len(rows) == 3
    first = rows[1546214399999]
    assert first.userId == 1 and first.registration == 1540000000000 and first.status == 200
    out = rows[1546275600000]
    assert out.userId is None and out.location == "" and out.firstName is None and out.song is None
    assert rows[1546214400000].ts == 1546214400000


def test_song_files_match_keys_by_name(spark, tmp_path):
    root = tmp_path / "song_data"
    write(str(root / "A" / "B" / "C" / "TR1.json"), [json.dumps(SONG)])
    write(str(root / "A" / "B" / "D" / "TR2.json"), [json.dumps({**SONG, "song_id": "S2", "year": "", "x": 1})])
    lines = landing.read_landing_files(spark, str(root))
    rows = {r.song_id: r for r in landing.stage_song_files(lines).collect()}
    assert rows["S1"].year == 2001 and rows["S1"].artist_latitude == 59.9
    assert rows["S2"].year is None


@pytest.mark.parametrize("bad", [
    '{"artist":"Ash","ts":1546214399999',
    '{"ts":1546214399999}{"ts":1546214399998}',
    json.dumps({**PLAY, "userId": "abc"}),
    json.dumps({**PLAY, "userId": 1.5}),
    json.dumps({**PLAY, "status": 40000}),
    json.dumps({**PLAY, "gender": "é"}),
    json.dumps({**PLAY, "userAgent": "x" * 501}),
    json.dumps({**PLAY, "ts": "yesterday"}),
])
def test_bad_log_line_fails_the_load_and_is_quarantined(spark, tmp_path, bad):
    root = tmp_path / "log_data"
    write(str(root / "2025" / "03" / "c.json"), [json.dumps(PLAY), bad])
    lines = landing.read_landing_files(spark, str(root))
    with pytest.raises(Exception, match="staging.events"):
        landing.stage_log_lines(lines).collect()
    report = landing.quarantine_report(landing.validate_log_lines(lines)).collect()
    assert [(r.line_no, r.bad_lines_in_file) for r in report] == [(2, 1)]


def test_one_point_zero_is_an_integer(spark, tmp_path):
    root = tmp_path / "log_data"
    write(str(root / "d.json"), [json.dumps({**PLAY, "userId": 1.0, "sessionId": "12"})])
    row = landing.stage_log_lines(landing.read_landing_files(spark, str(root))).first()
    assert row.userId == 1 and row.sessionId == 12


def test_reasons_in_order(spark):
    # Made-up lines: one cut off, one with a bad type and an over-long field, one too long only.
    lines = spark.createDataFrame([
        ("f", 1, '{"ts":1'), ("f", 2, json.dumps({**PLAY, "userId": "abc", "gender": "é"})),
        ("f", 3, json.dumps({**PLAY, "level": "x" * 11})), ("f", 4, "   "), ("f", 5, json.dumps(PLAY))],
        "file_path string, line_no long, text string")
    got = {r.line_no: r.reason for r in landing.quarantine_report(landing.validate_log_lines(lines)).collect()}
    assert got == {1: "malformed", 2: "bad_type", 3: "too_long"}
    assert landing.validate_log_lines(lines).where(F.col("line_no") == 4).count() == 0


def test_loads_straight_from_files(spark, tmp_path):
    logs, songs = tmp_path / "log_data", tmp_path / "song_data"
    write(str(logs / "2018" / "12" / "a.json"), [json.dumps(PLAY), LOGGED_OUT])
    write(str(songs / "A" / "B" / "C" / "TR1.json"), [json.dumps(SONG)])
    paths = [f"$['{k}']" for k in ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
                                   "level", "location", "method", "page", "registration", "sessionId", "song",
                                   "status", "ts", "userAgent", "userId"]]
    events = landing.read_json_paths(spark, str(logs), paths=paths)
    assert events.count() == 2
    assert landing.read_json_auto(spark, str(songs)).first().song_id == "S1"
    from playmart.plans import staging
    from playmart.plans.loads import fresh_warehouse
    wh = staging.load_landing(fresh_warehouse(spark, "files"), str(logs), str(songs))
    facts = wh.table("model", "songplays").collect()
    assert [(f.song_id, f.user_id) for f in facts] == [("S1", 1)]
