"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all documents that the one before it
kept. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import decontamination, jaccard_join, language_id, line_dedup, packing
from playmart.llm.encoding import default_tokenizer
from playmart.llm.jobs import batches, read
from playmart.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: without letters, or hardly an n-gram
    of any known language."""
    filters = language_id.learn(docs)
    found = language_id.identify(filters, F.col("text"))
    return docs.where((found["language"] != language_id.UNKNOWN) & (found["score"] >= 0.1))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that ten documents share."""
    return line_dedup.drop_common_lines(batches(docs), least=10)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their 5-word runs, keep the one with the
    smallest id. Documents left without words stay, and rows that repeat an id stay or go
    together."""
    found = jaccard_join.near_copies(docs, size=5, percent=80)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with ten words in a row of a benchmark item."""
    found = decontamination.find_matches(docs, read(spark, folder, "benchmark"), size=10, report="_report")
    return found.where("_report.hit = 0").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents left, packed into sequences of 2048."""
    pieces = packing.cut_pieces(docs, default_tokenizer(), capacity=2048, end_id=0)
    return packing.best_fit(pieces, capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, with a written table after each."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
