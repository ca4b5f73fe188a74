"""Loads run again and again, with a record of what each run inserted and changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans.loads import LOAD_STEPS, UPSERTS, AuditedWarehouse, load_model, stage
from playmart.warehouse import Warehouse

# What an upsert may change in a stored catalogue row: texts, then numbers.
TRACKED = {"songs": ("song", "song_id", [], ["duration"]), "artists": ("artist", "artist_id", ["location"], ["latitude", "longitude"])}


def scheduled_loads(wh: AuditedWarehouse, batches: list[tuple[DataFrame | None, DataFrame | None]]) -> DataFrame:
    """Create and name the tables once, then stage each (events, songs) batch and load the model.

    One row per run and model table: the rows inserted, the stored rows changed, and the
    rows after the run. Every table stays readable by its SQL name throughout.
    """
    wh.publish_views()
    for run, (events, songs) in enumerate(batches, start=1):
        stage(wh, events, songs)
        load_model(wh, run)
    runs = wh.spark.range(1, len(batches) + 1).select(F.col("id").cast("int").alias("run"))
    reports = []
    for table in LOAD_STEPS:
        found = wh.table("model", table).groupBy(F.col(wh.run_col).alias("run")).agg(F.count("*").alias("inserted"))
        log = wh.change_log("model", table) if table in UPSERTS else None
        if log is None:
            found = found.withColumn("updated", F.lit(0))
        else:
            updates = log.where("old is not null").groupBy(F.col("label").cast("int").alias("run")).agg(F.count("*").alias("updated"))
            found = found.join(updates, "run", "full_outer")
        reports.append(runs.join(found, "run", "left").withColumn("table_name", F.lit(table)))
    report = reduce(DataFrame.unionByName, reports).na.fill(0, ["inserted", "updated"])
    earlier = report.select("table_name", F.col("run").alias("_run"), F.col("inserted").alias("_inserted"))
    after = report.join(earlier, "table_name").where("_run <= run").groupBy("run", "table_name", "inserted", "updated").agg(F.sum("_inserted").alias("rows_after"))
    return after.select("run", "table_name", *[F.col(c).cast("long").alias(c) for c in ("inserted", "updated", "rows_after")])


def catalogue_changes(wh: Warehouse) -> DataFrame:
    """Each stored value of songs and artists that a run changed, from what and to what.

    Read from the logs that the upserts commit with the tables: the values at insertion,
    changed in the order of runs, are the tables as they are. Texts and numbers have
    columns of their own.
    """
    changes = [wh.spark.createDataFrame([], "run int, entity string, id string, column_name string, old_text string, new_text string, old_number double, new_number double")]
    for table, (entity, key, texts, numbers) in TRACKED.items():
        log = wh.change_log("model", table)
        if log is None:
            continue
        values = [F.struct(F.lit(c).alias("column_name"), *[(F.col(f"{side}{c}") if (c in texts) == (kind == "text") else F.lit(None)).cast("string" if kind == "text" else "double").alias(f"{age}_{kind}")
                                                            for kind in ("text", "number") for age, side in (("old", "old."), ("new", ""))]) for c in [*texts, *numbers]]
        found = log.where("old is not null").select(F.col("label").cast("int").alias("run"), F.lit(entity).alias("entity"), F.col(key).alias("id"), F.explode(F.array(*values)).alias("value"))
        changes.append(found.select("run", "entity", "id", "value.*").where("not (old_text <=> new_text and old_number <=> new_number)"))
    return reduce(DataFrame.unionByName, changes)
