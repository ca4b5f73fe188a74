"""Physical layouts of the warehouse tables, and a compaction of staging.

* ``write_fact_layout``: the fact and the songs dimension bucketed alike on song_id,
  so their join reads matching buckets without a shuffle, with each fact file sorted
  on start_time so range scans skip row groups by their min/max statistics; staging is
  written evenly spread. Unmatched plays (NULL song_id) all share one bucket, which is
  why this layout is a choice and not the default.
* ``partition_fact_by_day``: one folder per UTC day of start_time; a filter on day
  prunes whole folders, and a day can be reloaded alone with a dynamic partition
  overwrite.
* ``compact_staged_events``: staging only ever grows; replacing it by its distinct
  records changes no load result, since every load deduplicates or ranks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import utc_date
from playmart.operators.ranking import dealt_by
from playmart.plans import model
from playmart.plans.loads import fresh_warehouse, stage
from playmart.plans.star import staged_events, staged_songs
from playmart.session import side_tables
from playmart.warehouse import Warehouse, write_bucketed, writing


def _buckets(spark: SparkSession, buckets: int | None) -> int:
    return buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_fact_layout(wh: Warehouse, facts: DataFrame, songs: DataFrame, buckets: int | None = None) -> dict:
    """Write fact and songs bucketed by song_id (fact sorted by start_time within buckets)."""
    spark = wh.spark
    n = _buckets(spark, buckets)
    tag = uuid.uuid4().hex[:10]
    fact_name, songs_name = f"songplays_{tag}", f"songs_{tag}"
    write_bucketed(facts, fact_name, f"{wh.folder('model', 'songplays')}/bucketed-{tag}", "song_id", n, sort_by=["start_time"])
    write_bucketed(songs, songs_name, f"{wh.folder('model', 'songs')}/bucketed-{tag}", "song_id", n, sort_by=["song_id"])
    return {"songplays": fact_name, "songs": songs_name}


def run_write_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact into the layout above and return it as read back from its table."""
    wh = fresh_warehouse(spark, "fact-layout")
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    stage(wh, events, songs)
    ev, so = wh.table("staging", "events"), wh.table("staging", "songs")
    with side_tables(spark):
        names = write_fact_layout(wh, model.load_songplays(ev, so), model.upsert_songs(so))
    return spark.table(names["songplays"])


def write_fact_by_day(facts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write fact rows into one folder per UTC day; an overwrite replaces only the days present."""
    # Range partitions on (day, start_time) split a heavy day over several writers and
    # leave every file sorted on start_time.
    (facts.withColumn("day", utc_date("start_time")).repartitionByRange("day", "start_time")
     .sortWithinPartitions("day", "start_time").write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def day_summary(path: str, spark: SparkSession) -> DataFrame:
    facts = spark.read.parquet(path)
    return facts.groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count("song_id").alias("plays_matched"))


def run_partition_fact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "fact-by-day")
    facts = model.load_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir))
    path = f"{wh.root}/model/songplays_by_day"
    write_fact_by_day(facts, path)
    return day_summary(path, spark)


def compact_staging(wh: Warehouse) -> DataFrame:
    """Replace staging.events by its distinct records; returns them with ``copies``.

    The distinct records and their copy counts are written first (every check passes
    before staging is touched); staging.events is then overwritten from them.
    """
    cols = schemas.column_names(schemas.STAGING_EVENTS)
    # Few records repeat, so they are dealt out first and grouped once.
    compacted = dealt_by(wh.table("staging", "events"), cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    kept = f"{wh.root.rstrip('/')}/staging/events_copies"
    with writing(compacted):
        compacted.write.mode("overwrite").parquet(kept)
    result = wh.spark.read.parquet(kept)
    wh.rewrite("staging", "events", result)
    return result


def run_compact_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "compact")
    stage(wh, events=staged_events(spark, data_dir))
    return compact_staging(wh)
