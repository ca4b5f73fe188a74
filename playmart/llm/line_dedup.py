"""Removal of lines that many documents share, from levelled sorted runs of line hashes.

Each batch of documents adds one run: (key, documents), sorted by key, where a key is the
hash of a line in normal form. When a level has `fan_in` runs, they merge into one run of
the next level, so n batches leave about fan_in * log(n) runs. A batch is first
anti-joined with the keys that the merged runs already know as common: these lines need
no more counting, however often they come. Any order of batches gives the same common
lines.

Everything is DataFrame functions; lines are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """A text's lines, parted at line feeds; a missing or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def line_key(line: Column) -> Column:
    """Hash of a lower-cased line without white space at its ends; NULL for a blank one."""
    bare = F.trim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


class LineRuns:
    """How many documents hold each line, kept as levelled sorted runs.

    A line is common once `least` documents hold it.
    """

    def __init__(self, spark: SparkSession, least: int, fan_in: int = 4) -> None:
        self.spark, self.least, self.fan_in = spark, least, fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def _common(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).where(F.col("documents") >= self.least).select("key").distinct()

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (key) rows, one for each document and distinct line."""
        run = keys.groupBy("key").agg(F.count("*").alias("documents"))
        if merged := [run for level in self.levels[1:] for run in level]:
            run = run.join(self._common(merged), "key", "left_anti")
        self.levels[0].append(stored(run.sortWithinPartitions("key"), "line-run"))
        for k, level in enumerate(self.levels):
            if len(level) == self.fan_in:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(stored(self._summed(level).sortWithinPartitions("key"), "line-run"))
                level.clear()

    def _summed(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """(key) of every common line."""
        runs = [run for level in self.levels for run in level]
        return self._common([self._summed(runs)] if len(runs) > 1 else runs)


def drop_common_lines(batches: list[DataFrame], least: int = 10, text: str = "text", doc_id: str = "doc_id", report: str | None = None) -> DataFrame:
    """All rows of the batches, without the lines that at least `least` rows hold.

    Lines are the same if they differ only in the case of A-Z and in white space at their
    ends; blank lines always stay. The lines left are joined by line feeds; a missing
    text becomes an empty one. Repeated rows count each, so do repeated ids. `report`
    names a column to add, or to replace, with a struct (lines, dropped) of counts. All
    other columns pass through, whatever their names.
    """
    spark = batches[0].sparkSession
    runs, held = LineRuns(spark, least), []
    for batch in batches:
        keys = F.array_distinct(F.transform(lines_of(lower_ascii(F.col(text))), line_key))
        found = stored(batch.select(F.col(doc_id).alias("id"), F.explode(keys).alias("key")).where("key is not null"), "line-keys")
        runs.add(found.select("key"))
        held.append(found)
    of_document = reduce(DataFrame.unionByName, held).join(runs.common(), "key").groupBy("id").agg(F.collect_set("key").alias("keys"))
    # A document of many common lines has them in short lists, by remainder, so that a line is looked up in one.
    lists = F.ceil(F.sqrt(F.size("keys"))).cast("int")
    of_document = of_document.select("id", F.transform(F.sequence(F.lit(0), lists - 1), lambda k: F.filter("keys", lambda key: F.pmod(key, lists) == k)).alias("common"))
    docs = reduce(DataFrame.unionByName, batches).select(F.struct("*").alias("doc"))
    joined = docs.join(of_document, docs["doc"][doc_id].eqNullSafe(of_document["id"]), "left")
    lines = lines_of(F.col("doc")[text])

    def is_common(line: Column) -> Column:
        key = line_key(lower_ascii(line))
        return F.coalesce(F.array_contains(F.get("common", F.pmod(key, F.size("common")).cast("int")), key), F.lit(False))

    left = F.when(F.col("common").isNull(), lines).otherwise(F.filter(lines, lambda line: ~is_common(line)))
    parts = joined.select("doc", F.size(lines).alias("lines"), left.alias("left"))
    columns = [F.array_join("left", "\n").alias(c) if c == text else F.col("doc")[c].alias(c) for c in batches[0].columns if c != report]
    if report is not None:
        columns.append(F.struct("lines", (F.col("lines") - F.size("left")).alias("dropped")).alias(report))
    return parts.select(*columns)
