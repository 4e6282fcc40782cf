"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of input tables) and returns a DataFrame; the next stage reads it back from Parquet. All stages but
the last return the columns of ``docs``, whatever their names beside doc_id, text and source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm import exact, mixing, packing, simhash, toxicity
from immolake.llm.text import kept


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct, with doc_id, text and a 96-bit key that only rows with the same id and text share."""
    keys = [F.xxhash64("doc_id", "text").alias("key"), F.hash("text", "doc_id").alias("more_key")]
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", *keys)


def only(spark: SparkSession, rows: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents of ``rows`` that stay. ``decided`` has key, more_key and stay for each row; of rows with one key, one may stay alone.

    Only keys move, unless too many documents go for Spark to broadcast them.
    """
    keys = ["key", "more_key"]
    fate = decided.groupBy(keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("stay").cast("int")).alias("stays"))
    fate = kept(spark, fate.where("stays < rows"), "gone")
    rows = rows.select("document", *keys).join(fate.select(*keys, "stays"), keys, "left")
    whole = rows.where("stays is null").select("document.*")
    one_of_many = rows.where("stays > 0").groupBy(keys).agg(F.first("document").alias("document"))
    return whole.unionByName(one_of_many.select("document.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose toxicity score, learned from ``labels``, is under one half."""
    rows = keyed(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.score(rows.drop("document"), labels, ["key", "more_key"])
    return only(spark, rows, scored.select("key", "more_key", (F.col("score") < 0.5).alias("stay")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text but for white space: the longest, then the one with the smallest id."""
    rows = keyed(docs)
    found = exact.exact_groups(rows.drop("document"), carry=["key", "more_key"])
    return only(spark, rows, found.select("key", "more_key", F.col("kept").alias("stay")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id. Documents are linked by row, so those without an id count too."""
    rows = keyed(docs)
    numbered = rows.select("key", "more_key", "text", F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("doc_id"))
    found = simhash.near_duplicates(numbered, carry=("key", "more_key", "id")).withColumnRenamed("doc_id", "row")
    found = kept(spark, found, "near-copies")
    first = found.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    first = first.select(F.col("first.row").alias("row"), F.lit(True).alias("stay"))
    found = found.join(first, "row", "left").select("key", F.col("more_key").cast("int"), F.coalesce("stay", F.lit(False)).alias("stay"))
    return only(spark, rows, found)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the source mix takes, once for each pass; where a pass takes only some words of a document, its text has those."""
    size = mixing.word_count(F.col("text"))
    rows, taken = mixing.mix(docs.select(F.struct("*").alias("document"), "doc_id", "source", size.alias("size")))
    taken = taken.groupBy("row", "turn").agg(F.min("first").alias("first"), F.sum("words").alias("words"))
    taken = rows.select("row", "document", "size").join(taken, "row")
    words = F.regexp_extract_all("document.text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("first") + 1).cast("int"), F.col("words").cast("int")), " ")
    text = F.when(F.col("words") == F.col("size"), F.col("document.text")).otherwise(part)
    columns = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return taken.select(*[columns.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All that is left, packed into sequences of 2,048 token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; every stage's result but the last is written to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if k < len(STAGES):
            docs = kept(spark, docs, name.replace(" ", "-"))
    return docs
