"""Readers for the parsed input tables of a data folder.

A data folder holds one Parquet dataset per input: ``play_log`` (parsed log records),
``song_records`` (parsed catalogue records) and ``landing_lines`` (raw text lines of
the landing files). Reads are lazy; Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_log")


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_records")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
