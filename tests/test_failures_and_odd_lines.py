"""A table survives a failed rewrite, and only lines that aren't one JSON object are malformed."""

import json

import pytest
from playmart.session import new_work_dir
from playmart.sources.landing import stage_log_lines, validate_log_lines
from playmart.warehouse import Warehouse
from pyspark.sql import functions as F

# Lines made up for this test.
DEEP = '{"page": "Home", "trace": ' + '{"a": ' * 9 + "1" + "}" * 9 + "}"
LINES = [
    (DEEP, None), ('{"page": "Home"}\t', None), ('{"page": "Home"} {"page": "Home"}', "malformed"), ('{"page": "Ho', "malformed"),
    ('{"page": "Home"} x', "malformed"), ('[{"page": "Home"}]', "malformed"), ('"text"', "malformed"), ("{},", "malformed"),
    (json.dumps({"userAgent": "x" * 100_000}), "too_long"), ('{"length": "200.0d"}', "bad_type"), ('{"length": "200.0"}', None),
    ('{"page": "Home"}] junk', "malformed"), ('{"page": "Home"}, "x"], 1', "malformed"), (' {"page": "Home"}', None), ("{}", None),
    ('{"userId": 1.0000000001}', "bad_type"), ('{"userId": "1.00000000000000000001"}', "bad_type"), ('{"userId": "12.0"}', None), ('{"userId": 1.2e1}', None),
    ('{"length": "NaN"}', "bad_type"), ('{"length": "Infinity"}', "bad_type"), ('{"length": 1e999}', "bad_type"), ('{"length": "-1.5E2"}', None), ('{"length": ""}', None),
]


def test_lines_are_judged_by_their_one_object(spark):
    rows = [("f", k, text) for k, (text, _) in enumerate(LINES)] + [("f", 99, "\t"), ("f", 98, "")]
    found = validate_log_lines(spark.createDataFrame(rows, "file_path string, line_no long, text string"))
    assert {r.line_no: r.reason for r in found.collect()} == {k: reason for k, (_, reason) in enumerate(LINES)}


def test_staging_refuses_just_the_lines_held_back(spark):
    rows = spark.createDataFrame([("f", k, text) for k, (text, _) in enumerate(LINES)], "file_path string, line_no long, text string")
    good = [k for k, (_, reason) in enumerate(LINES) if not reason]
    assert stage_log_lines(rows.where(F.col("line_no").isin(good)), keep_source=True).count() == len(good)
    for k, (_, reason) in enumerate(LINES):
        if reason:
            with pytest.raises(Exception, match="staging.events"):
                stage_log_lines(rows.where(F.col("line_no") == k)).collect()


def test_a_failed_rewrite_leaves_the_table_as_it_was(spark):
    warehouse = Warehouse(spark, new_work_dir(spark, "test-rewrite"))
    warehouse.create_tables()
    users = spark.range(1, 9).select(F.col("id").cast("int").alias("user_id"), *[F.lit("x").alias(c) for c in ("first_name", "last_name")], F.lit("F").alias("gender"), F.lit("free").alias("level"))
    warehouse.append("model", "users", users)
    broken = warehouse.table("model", "users").withColumn("level", F.when(F.col("user_id") > 6, F.raise_error(F.lit("stop"))).otherwise(F.lit("paid")).cast("string"))
    with pytest.raises(Exception, match="stop"):
        warehouse.rewrite("model", "users", broken)
    assert [r.level for r in warehouse.table("model", "users").collect()] == ["free"] * 8
    warehouse.rewrite("model", "users", warehouse.table("model", "users").withColumn("level", F.lit("paid")))
    assert [r.level for r in warehouse.table("model", "users").collect()] == ["paid"] * 8
    warehouse.reset_tables([("model", "users")])
    assert warehouse.table("model", "users").count() == 0
