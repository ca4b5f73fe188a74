"""Jobs over the tables of a data folder, each taking (spark, folder).

They choose the parameters, call one operator of this package and derive the result's
columns from what it returns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import chat, decontamination, html_text, jaccard_join, language_id, line_dedup, packing, quality_model, quality_rules, token_alignment, token_store, vector_links
from playmart.llm.encoding import default_tokenizer
from playmart.llm.tables import stored
from playmart.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(parts: int) -> Column:
    """A document's fold, 0 to parts - 1, from the CRC of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three of four folds."""
    docs = read(spark, folder, "documents")
    held_out = fold(4) == 2
    filters = language_id.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(filters, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def batches(docs: DataFrame, count: int = 6) -> list[DataFrame]:
    """Parts of a table read from files, a group of its files each. A table of fewer files is
    small, and dealt by its ids."""
    files = sorted(docs.inputFiles())
    if len(files) < count:
        return [docs.where(F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(count)), F.lit(0)) == k) for k in range(count)]
    return [docs.sparkSession.read.schema(docs.schema).parquet(*files[k::count]) for k in range(count)]


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's count of lines and of those that ten documents share, and the
    SHA-256 of the text left."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_common_lines(batches(docs), least=10, report="report")
    return kept.select(
        "doc_id", F.col("report.lines").cast("long").alias("n_lines"), F.col("report.dropped").cast("long").alias("n_dropped"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that lie in runs of ten benchmark words, and from which items."""
    found = decontamination.find_matches(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"), size=10)
    items = F.array_distinct(F.transform("report.matches", lambda m: m["item_id"]))
    return found.select(
        "doc_id", F.col("report.words").alias("n_words"), F.col("report.hit").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ",").cast("binary"), 256).alias("items_sha256"), (F.col("report.hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    docs = read(spark, folder, "documents")
    pieces = packing.cut_pieces(docs, default_tokenizer(), capacity=2048, end_id=0)
    return packing.best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=2048)


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of texts that share nine tenths of their 3-word runs."""
    return jaccard_join.near_copies(read(spark, folder, "documents"), size=3, percent=90)


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum, read from a new token store."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read(spark, folder, "documents"), path, default_tokenizer(), end_id=1)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts of form, and whether it looks like prose of its corpus."""
    docs = read(spark, folder, "documents")
    references = quality_rules.learn_references(docs)
    return docs.select("doc_id", quality_rules.judge(references, F.col("text")).alias("found")).select("doc_id", "found.*")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels of two of three folds."""
    docs = read(spark, folder, "documents").select("doc_id", (fold(3) == 1).alias("held_out"), quality_model.features(F.col("text")).alias("features"))
    docs = stored(docs, "features")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train(docs.where(~F.col("held_out")).join(labels, "doc_id").withColumnRenamed("doc_id", "id"))
    scored = docs.select("doc_id", "held_out", quality_model.score(model, F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def conversations_by_participant(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once for each participant, with masks and the characters trained."""
    rotated = chat.rotate(read(spark, folder, "conversations"))
    trained = F.aggregate("mask", F.lit(0).cast("long"), lambda total, run: total + F.when(run["trained"], run["length"]).otherwise(0))
    return rotated.withColumn("trained_chars", trained)


def texts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out as a reader sees it."""
    return read(spark, folder, "pages").select("page_id", "url", html_text.page_text(F.col("html")).alias("text"))


def tokens_of_two_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in each document."""
    path_a, path_b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(read(spark, folder, "documents"), path_a, path_b, digest=True).withColumnRenamed("groups", "groups_sha256")


def links_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links at a cosine of 0.95, and whether it is the one to keep of its group."""
    found = vector_links.linked_vectors(read(spark, folder, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
