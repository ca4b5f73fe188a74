"""Properties of the keyed merge and the id generator over random small tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.operators.keys import merge_dimension, with_surrogate_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(st.integers(0, 6), values, values, values), max_size=8,
                unique_by=lambda r: r[0])


@SETTINGS
@given(stored=rows, incoming=rows)
def test_merge_updates_only_tracked_columns(spark, stored, incoming):
    schema = "k int, a string, b string, c string"
    t = spark.createDataFrame(stored, schema)
    s = spark.createDataFrame(incoming, schema)
    got = {r.k: r for r in merge_dimension(t, s, "k", ["a", "b", "c"], overwrite=["a"]).collect()}
    old = {r[0]: r for r in stored}
    new = {r[0]: r for r in incoming}
    assert set(got) == set(old) | set(new)
    for k, r in got.items():
        if k not in old:
            assert (r.a, r.b, r.c) == new[k][1:]
            continue
        o = old[k]
        assert (r.b, r.c) == (o[2], o[3])
        n = new.get(k)
        if n is not None and o[1] is not None and n[1] is not None and o[1] != n[1]:
            assert r.a == n[1]
        else:
            assert r.a == o[1]


@SETTINGS
@given(stored=rows, incoming=rows)
def test_patch_never_replaces_a_value_with_null(spark, stored, incoming):
    schema = "k int, a string, b string, c string"
    t = spark.createDataFrame(stored, schema)
    s = spark.createDataFrame(incoming, schema)
    got = {r.k: r for r in merge_dimension(t, s, "k", ["a", "b", "c"], patch=["b", "c"]).collect()}
    for o in stored:
        r = got[o[0]]
        assert r.a == o[1]
        for i, col in ((2, "b"), (3, "c")):
            if o[i] is not None:
                assert getattr(r, col) is not None


@SETTINGS
@given(times=st.lists(st.integers(0, 3 * 86_400_000), min_size=1, max_size=30), start=st.integers(0, 1000))
def test_ids_dense_unique_and_ordered(spark, times, start):
    df = spark.createDataFrame([(t, i % 3) for i, t in enumerate(times)], "start_time long, u int")
    out = with_surrogate_key(df, "id", [F.col("start_time"), F.col("u")], "start_time", start).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(start + 1, start + len(times) + 1))
    by_id = sorted(out, key=lambda r: r.id)
    assert [(r.start_time, r.u) for r in by_id] == sorted((r.start_time, r.u) for r in out)


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 5), st.text("abc", max_size=3)), min_size=1, max_size=40,
                       unique=True), parts=st.integers(1, 6))
def test_global_numbering_matches_a_sort(spark, values, parts):
    from playmart.operators.ranking import number_rows
    df = spark.createDataFrame(values, "n int, s string")
    got = sorted((r.pos, r.n, r.s) for r in number_rows(df, [F.col("n").desc(), F.col("s")], "pos", parts).collect())
    expected = [(i + 1, n, s) for i, (n, s) in enumerate(sorted(values, key=lambda v: (-v[0], v[1])))]
    assert got == expected
