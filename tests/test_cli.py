"""The command line loads nested landing files into a warehouse and prints a report.

The records are invented for the test.
"""

from __future__ import annotations

import json

from playmart.__main__ import main

PLAY = {"artist": "Ash", "auth": "Logged In", "firstName": "Sam", "gender": "F", "itemInSession": 0,
        "lastName": "Ray", "length": 200.0, "level": "free", "location": "Oslo", "method": "PUT",
        "page": "NextSong", "registration": 1540000000000.0, "sessionId": 10, "song": "Alpha", "status": 200,
        "ts": 1546214399999, "userAgent": "agent/1", "userId": "1"}
SONG = {"song_id": "S1", "artist_id": "A1", "num_songs": 1, "artist_latitude": 59.9, "artist_longitude": 10.7,
        "artist_location": "Oslo", "artist_name": "Ash", "title": "Alpha", "duration": 200.0, "year": 2001}


def test_etl_then_report(spark, tmp_path, capsys):
    logs = tmp_path / "landing" / "log_data" / "2018" / "12"
    songs = tmp_path / "landing" / "song_data" / "A" / "B" / "C"
    logs.mkdir(parents=True)
    songs.mkdir(parents=True)
    good = [json.dumps(PLAY), json.dumps({**PLAY, "ts": 1546272000000, "sessionId": 11})]
    (logs / "a.json").write_text("\n".join(good) + "\n")
    (logs / "b.json").write_text(json.dumps({**PLAY, "status": 40000}) + "\n")
    (songs / "TR1.json").write_text(json.dumps(SONG))
    warehouse = str(tmp_path / "warehouse")
    main(["etl", "--landing", str(tmp_path / "landing"), "--warehouse", warehouse])
    out = capsys.readouterr().out
    assert "model.songplays: 2 rows" in out
    assert "staging.events: 2 rows" in out
    main(["report", "top_songs", "--warehouse", warehouse])
    assert "Alpha" in capsys.readouterr().out
