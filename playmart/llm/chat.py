"""Dialogues as training texts, seen from the side of each participant in turn.

For every participant there is one rendering in which that speaker is the assistant and
all others are named users; only the assistant's words count for training. System turns
stay what they are in each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rotate(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", system: str = "system", max_chars: int = 1_000_000) -> DataFrame:
    """(conv_id, speaker, part, text, mask): each dialogue from each participant's side.

    `text` is the dialogue, every turn between a header and an end mark. `mask` covers it
    with runs (length in characters, trained): trained are the assistant's words and the
    end mark after them. Turns go by `turn`, then speaker and text; those that repeat all
    stay. A missing text is an empty one, a missing speaker is called `unknown`. A
    dialogue in which only the system speaks has no rendering. One of more than
    `max_chars` characters comes in parts, cut between turns and numbered from 0, so that no
    row outgrows a task. Other columns are not read.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("name"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    order = ["turn", "name", "text"]
    before = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parted = rows.withColumn("part", F.floor((F.sum(F.char_length("text")).over(before) - F.char_length("text")) / max_chars).cast("int"))
    dialogues = parted.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct(*order))).alias("turns"))
    speakers = rows.where(F.col("name") != system).select("conv_id", F.col("name").alias("speaker")).distinct()
    joined = dialogues.join(speakers, dialogues["conv_id"].eqNullSafe(speakers["conv_id"])).select(dialogues["conv_id"], "speaker", "part", "turns")

    def rendered(t):
        own = t["name"] == F.col("speaker")
        header = F.when(own, "<|assistant|>\n").when(t["name"] == system, "<|system|>\n").otherwise(F.concat(F.lit("<|user|>"), t["name"], F.lit("\n")))
        return F.struct(header.alias("header"), F.concat(t["text"], F.lit("<|end|>")).alias("body"), own.alias("own"))

    runs = joined.withColumn("turns", F.transform("turns", rendered))
    run = lambda part, trained: F.struct(F.char_length(part).alias("length"), trained.alias("trained"))
    return runs.select(
        "conv_id", "speaker", "part",
        F.array_join(F.transform("turns", lambda t: F.concat(t["header"], t["body"])), "\n").alias("text"),
        F.flatten(F.transform("turns", lambda t, k: F.array(run(F.concat(F.when(k > 0, "\n").otherwise(""), t["header"]), F.lit(False)), run(t["body"], t["own"])))).alias("mask"),
    )
