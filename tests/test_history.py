"""Repeated loads: what each run changed, names that stay readable, and buckets left alone."""

from __future__ import annotations

from playmart.plans import history, loads
from playmart.plans.model import upsert_users
from playmart_testing import assert_same_rows, rows_of
from pyspark.sql import functions as F


def test_an_upsert_writes_only_the_buckets_it_changes(spark):
    wh = loads.fresh_warehouse(spark, "buckets")
    schema = wh.schema("model", "users")
    merge = lambda rows: loads.model.merge_dimension(wh.table("model", "users"), spark.createDataFrame(rows, schema), "user_id", ["first_name", "last_name", "gender", "level"], overwrite=["level"], only_changes=True)
    people = [(k, f"name {k}", None, None, "free") for k in range(300)]  # made up for the test
    wh.apply_changes("model", "users", "user_id", merge(people), "first")
    before = set(wh.parts("model", "users"))
    wh.apply_changes("model", "users", "user_id", merge([(7, "x", None, None, "paid"), (8, "y", None, None, None), (9, "name 9", None, None, "free")]), "second")
    after = set(wh.parts("model", "users"))
    assert len(before) == len(after) == 16 and len(before - after) == 1
    want = [(k, name, last, gender, "paid" if k == 7 else level) for k, name, last, gender, level in people]
    assert_same_rows(rows_of(wh.table("model", "users")), want)
    wh.apply_changes("model", "users", "user_id", merge(want), "third")
    assert set(wh.parts("model", "users")) == after
    log = [(r.label, r.user_id, r.old.level, r.level) for r in wh.change_log("model", "users").where("old is not null").collect()]
    assert log == [("second", 7, "free", "paid")]
    assert wh.purge("model", "users") == []
    assert_same_rows(rows_of(wh.table("model", "users")), want)


def test_the_change_log_leads_from_first_to_last_values(spark):
    # Catalogue records made up for the test: later years bring other values, or none.
    columns = "song_id string, title string, artist_id string, artist_name string, year int, duration double, artist_location string, artist_latitude double, artist_longitude double, num_songs int"
    runs = [[("s1", "t", "a1", "n", 1, 1.0, "x", None, 5.0, 1), ("s2", "t", "a2", "n", 1, 2.0, None, None, None, 1)],
            [("s1", "t", "a1", "n", 2, 3.0, "y", 4.0, None, 1), ("s2", "t", "a2", "n", 2, 2.0, "z", None, None, 1)],
            [("s1", "t", "a1", "n", 3, 1.5, "y", 4.5, 5.0, 1), ("s3", "t", "a3", "n", 2, 2.0, "z", None, None, 1)]]
    wh = loads.fresh_warehouse(spark, "log")
    loads_of = [(None, spark.createDataFrame(rows, columns).select(*[F.col(f.name).cast(f.dataType) for f in wh.schema("staging", "songs")])) for rows in runs]
    for run, (_, songs) in enumerate(loads_of, start=1):
        loads.stage(wh, songs=songs)
        loads.load_model(wh, run, ["songs", "artists"])
    found = sorted(map(tuple, history.catalogue_changes(wh).collect()), key=str)
    assert found == sorted([
        (2, "song", "s1", "duration", None, None, 1.0, 3.0), (3, "song", "s1", "duration", None, None, 3.0, 1.5),
        (2, "artist", "a1", "location", "x", "y", None, None), (2, "artist", "a1", "latitude", None, None, None, 4.0),
        (3, "artist", "a1", "latitude", None, None, 4.0, 4.5),
    ], key=str)
