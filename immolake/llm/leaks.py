"""Benchmark decontamination: which words of a corpus repeat passages of evaluation items.

An item's windows are all its runs of ``window`` words (an item with fewer words is one window). A window occurs in a document only if
every shingle of the window does, so looking for its rarest shingle is enough: this is the prefix that a set join at full containment
needs. Shingles are ranked by how often they occur in the whole corpus. Where a document has a window's rarest shingle, the window must
fit between the document's ends around that place, and its words are then compared one by one.

Documents are read where they lie; of their text, only the places of items' windows are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.text import kept

#: Everything in ASCII but letters and digits separates words; other characters belong to them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Windows (of some hundred bytes each) that are broadcast at once; a larger benchmark is looked for in several passes.
WINDOWS_AT_ONCE = 1 << 20


def words(text: str = "text") -> Column:
    """The words of a text as they are written; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def phrase(w: Column, at: Column, n: int | Column) -> Column:
    """The ``n`` words from the place ``at`` (from 0) joined by spaces, with A to Z in lower case."""
    return F.translate(F.array_join(F.slice(w, at + 1, n), " "), UPPER, LOWER)


def shingle(w: Column, at: Column, size: int) -> Column:
    """A 64-bit hash of ``size`` words from the place ``at``. Phrases that are equal in lower case have the same hash."""
    return F.xxhash64(*[F.upper(F.get(w, at + i)) for i in range(size)])


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The different windows of all items: phrase, length (its words) and items, the ids of the items that have it (null ids left out)."""
    found = benchmark.select("item_id", words().alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    found = found.select("item_id", "words", F.explode(starts).alias("at"))
    found = found.select("item_id", phrase(F.col("words"), F.col("at"), window).alias("phrase"), F.least(F.size("words"), F.lit(window)).alias("length"))
    return found.groupBy("phrase", "length").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def shingles_of(windows: DataFrame, size: int) -> DataFrame:
    """Every shingle of every window with its place; a window with fewer than ``size`` words is one shingle."""
    places = windows.withColumn("words", F.split("phrase", " ")).withColumn("size", F.least("length", F.lit(size)))
    places = places.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))))
    code = F.coalesce(*[F.when(F.col("size") == n, shingle(F.col("words"), F.col("place"), n)) for n in range(1, size + 1)])
    return places.withColumn("code", code).drop("words", "size")


def corpus_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Every place of every document: row, doc_id, words (the document's), at, and code, the shingle there (null at the end).

    A document without words has one place. ``words`` is for conditions on the same row; it must be gone before the next shuffle.
    """
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words().alias("words"))
    # The outer form keeps Spark from testing the words' number in an earlier step, which would split each text twice.
    found = found.select("*", F.explode_outer(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))).alias("at"))
    codes = [F.when(F.col("at") + n <= F.size("words"), shingle(F.col("words"), F.col("at"), n)) for n in sizes]
    return found.withColumn("code", codes[0] if len(codes) == 1 else F.explode_outer(F.array(*codes)))


def with_rarest_shingle(docs: DataFrame, windows: DataFrame, sizes: list[int], size: int, passes: int) -> DataFrame:
    """The windows with code and place of the shingle that is rarest in the corpus (ties: the smallest code, then the first place)."""
    spark = docs.sparkSession
    parts = shingles_of(windows, size)
    wanted = kept(spark, parts.select("code", "part").distinct(), "item-shingles")
    counts = None
    for k in range(passes):
        some = F.broadcast(wanted.where(F.col("part") == k))
        found = corpus_shingles(docs, sizes).select("code").join(some, "code").groupBy("code", "part").count()
        counts = found if counts is None else counts.union(found)
    ranked = parts.join(kept(spark, counts, "shingle-counts"), ["code", "part"], "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "code", "place")).alias("rarest")
    return ranked.groupBy("window", "part", "phrase", "length").agg(rarest).select("window", "part", "phrase", "length", "rarest.code", "rarest.place")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, size: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id; n_words; n_hit, its words inside any occurrence of an item's window; items, the sorted
    ids (as strings) of the items (item_id, text) with occurring windows; spans, the windows' occurrences as first word and length.

    Null and empty texts, of documents or items, have no words and match nothing. Repeated rows each get their result. Items without an
    id mark words but aren't listed. Without any item word, nothing is hit. Other columns of both tables aren't read.
    """
    spark = docs.sparkSession
    windows = item_windows(benchmark.select("item_id", "text"), window).withColumn("window", F.monotonically_increasing_id())
    windows = kept(spark, windows, "item-windows")
    n, lengths = windows.agg(F.count(F.lit(1)), F.collect_set(F.least("length", F.lit(size)))).first()
    passes = max(1, math.ceil(n / WINDOWS_AT_ONCE))
    windows = windows.withColumn("part", F.pmod(F.xxhash64("window"), F.lit(passes)).cast("int"))
    sizes = sorted(lengths) or [size]
    prefixes = kept(spark, with_rarest_shingle(docs, windows.drop("items"), sizes, size, passes), "item-prefixes")
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    same = F.when(fits, phrase(F.col("words"), F.greatest(start, F.lit(0)), F.col("length")) == F.col("phrase"))
    found = None
    for k in range(passes):
        p = F.broadcast(prefixes.where(F.col("part") == k).withColumnRenamed("code", "prefix"))
        some = corpus_shingles(docs, sizes).join(p, (F.col("code") == F.col("prefix")) & same, "left")
        some = some.where("window is not null or at = 0")  # the first place stands for the document itself
        some = some.select("row", "doc_id", F.size("words").alias("n_words"), start.alias("start"), "length", "window")
        found = some if found is None else found.union(some)
    spans = F.array_sort(F.collect_set(F.when(F.col("window").isNotNull(), F.struct("start", "length")))).alias("spans")
    found = found.groupBy("row", "doc_id", "n_words").agg(spans, F.collect_set("window").alias("windows"))
    found = kept(spark, found, "overlaps")
    items = found.select("row", F.explode("windows").alias("window")).join(windows.select("window", "items"), "window")
    items = items.select("row", F.explode("items").alias("item")).groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    no_item = F.expr("cast(array() as array<string>)")
    return found.join(items, "row", "left").select(
        "doc_id", F.col("n_words").cast("long"), covered(F.col("spans")).alias("n_hit"), F.coalesce("items", no_item).alias("items"), "spans"
    )


def covered(spans: Column) -> Column:
    """How many words some spans (sorted by start) cover together."""

    def add(seen: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        more = F.greatest(end - F.greatest(s["start"], seen["end"]), F.lit(0))
        return F.struct((seen["n"] + more).alias("n"), F.greatest(end, seen["end"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add)["n"].cast("long")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every one of ``documents`` with its words that repeat ten words in a row of a ``benchmark`` item, and a digest of those items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = benchmark_overlaps(docs, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
