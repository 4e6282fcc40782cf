"""Exact duplicates: texts grouped by a 128-bit hash, then compared byte by byte within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.text import kept

#: Rows of one text that look up their group in one task; more are split.
GROUP_ROWS = 1000


def without_white_space(text: Column) -> Column:
    """The text without spaces and the control characters 9 to 13."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def exact_groups(docs: DataFrame, carry: list[str] | None = None, digest=F.md5) -> DataFrame:
    """Groups of rows whose texts are equal but for white space; a null text is empty.

    Returns a row per row of ``docs``: the ``carry`` columns (default: doc_id), keep_id, group_size, kept, and text_sha256 of the text
    without white space. Of a group, the row with the longest original text stays, then the one with the smallest doc_id (null last);
    of repeated rows, one stays. Only texts whose ``digest`` repeats are compared, by grouping on the bytes themselves, so a collision
    never joins two texts. That grouping sums up inside map tasks, and a text's rows find their group in parts of about ``GROUP_ROWS``, so
    all copies of one text never meet in one task.
    """
    spark = docs.sparkSession
    carry = carry or ["doc_id"]
    plain = without_white_space(F.coalesce("text", F.lit("")))
    own = F.struct(*[F.col(c) for c in carry]).alias("own")
    rows = docs.select(own, "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size"), plain.alias("plain"))
    rows = rows.withColumn("digest", digest("plain"))
    rows = rows.withColumn("short", F.xxhash64("digest"))  # eight bytes: enough to pick the texts worth comparing
    repeated = rows.groupBy("short").count().where("count > 1").select("short", F.ceil(F.col("count") / GROUP_ROWS).alias("parts"))
    repeated = kept(spark, repeated, "repeated")  # a table of known size: Spark broadcasts it, or splits the largest groups in the join
    rows = rows.join(repeated, "short", "left").select(
        "own", "doc_id", "size", "digest", "parts", F.when(F.col("parts").isNotNull(), F.col("plain")).alias("plain"),
        F.sha2("plain", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"),
    )
    rows = kept(spark, rows, "exact")
    rank = F.struct("size", (-F.col("doc_id")).alias("minus_id"), (-F.col("row")).alias("minus_row"))
    groups = rows.where("plain is not null").groupBy("digest", "plain", "text_sha256", "parts").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("n"))
    groups = groups.select("text_sha256", "digest", "best", "n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("parts"))).alias("part"))
    rows = rows.select("own", "doc_id", "row", "digest", "text_sha256", (F.pmod(F.xxhash64("row"), F.col("parts")) + 1).alias("part"))
    found = rows.join(groups, ["text_sha256", "digest", "part"], "left")
    return found.select(
        "own.*",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(-F.col("best.minus_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == -F.col("best.minus_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every one of ``documents`` with the row that stands for its text."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
