"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of equal slots. Slot i belongs to the source in whose share of the unit interval the i-th golden-ratio point falls, so
every stretch of the mix holds each source in proportion. A source's documents, in an order shuffled by hash, form one stream of words
cut into equal blocks; its k-th slot takes its k-th block, starting again when the stream ends. A source has as many slots as its target
calls for: those that the points leave out follow at the end, those beyond it stay empty, and its last slot takes the missing words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.llm.text import kept

#: Words in a slot and in a block.
BLOCK_WORDS = 64
#: Weights given to the sources in order, again and again; the mix's size over that of all sources; the most passes over a source.
WEIGHTS, MIX_SIZE, MOST_PASSES = (5, 2, 1), 1.5, 2
GOLDEN = 0.6180339887498949
#: Ordered rows are summed in this many runs first, so no source has to pass through one task.
RUNS, SLOT_RUN, CELLS = 4096, 1 << 16, 1024


def word_count(text: Column) -> Column:
    """Words: runs of characters other than space and the control characters 9 to 13; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, key: str, run: str, order: list, value: Column) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the key's earlier rows, by ``run`` and then ``order``.

    Runs are summed apart and their sums added up afterwards, so the largest key is spread over as many tasks as it has runs.
    """
    rows = rows.withColumn("value", value)
    sums = rows.groupBy(key, run).agg(F.sum("value").alias("run_sum"))
    earlier = Window.partitionBy(key).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, run, F.coalesce(F.sum("run_sum").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy(key, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("value").over(inside), F.lit(0)))
    return rows.join(sums, [key, run]).withColumn("before", F.col("base") + F.col("within")).drop("value", "base", "within", run)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of ``sizes`` (source, size): its number in code-point order (null last), source_size, and target in words.

    Targets are proportional to the weights, up to the most passes over a source; what exceeds that is shared again among the others.
    With sources ordered by limit over weight, that level is the largest share that any tail of them could get.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("number") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    sources = sources.withColumn("number", F.row_number().over(by_name)).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("most", F.col("source_size").cast("double") * MOST_PASSES)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "number")
    every, earlier = Window.partitionBy(F.lit(0)), by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) * MIX_SIZE - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", rest / weights)
    target = F.least("most", F.col("weight") * F.max("level").over(every))
    return sources.select("source", "number", "source_size", target.alias("target"))


def slots_needed(sources: DataFrame) -> DataFrame:
    """Per source number: length (blocks in a pass), passes (whole ones), rest (words of the last, partial pass) and needed slots."""
    words, size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    sources = sources.select("number", "source_size", words.alias("words"), F.ceil(F.col("source_size") / BLOCK_WORDS).alias("length"), F.floor(words / size).alias("passes"))
    sources = sources.withColumn("rest", F.col("words") - F.col("passes") * F.col("source_size"))
    needed = F.col("passes") * F.col("length") + F.ceil(F.col("rest") / BLOCK_WORDS)
    return sources.select("number", "length", "passes", "rest", needed.alias("needed"))


def slots(sources: DataFrame) -> DataFrame:
    """The schedule: slot, number (the source's), and turn, which counts the source's slots from 0."""
    spark = sources.sparkSession
    total, many = sources.agg(F.sum("target"), F.count(F.lit(1))).first()
    total = total or 0.0
    upto = F.sum("target").over(Window.orderBy("number")) / F.lit(total or 1.0)
    shares = sources.select("number", (upto - F.col("target") / F.lit(total or 1.0)).alias("low"), upto.alias("high")).where("high > low")
    cells = F.sequence(F.floor(F.greatest("low", F.lit(0.0)) * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    shares = shares.select("number", "low", "high", F.explode(cells).alias("cell"))
    points = spark.range(round(total / BLOCK_WORDS)).select(F.col("id").alias("slot"), F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)).alias("at"))
    dealt = points.withColumn("cell", F.floor(F.col("at") * CELLS)).join(shares, "cell").where("at >= low and at < high")
    dealt = dealt.select("slot", "number", F.floor(F.col("slot") / SLOT_RUN).alias("run"))
    dealt = running_total(dealt, "number", "run", ["slot"], F.lit(1)).select("slot", "number", F.col("before").alias("turn"))
    needed = slots_needed(sources).select("number", "needed")
    had = needed.join(dealt.groupBy("number").agg((F.max("turn") + 1).alias("had")), "number", "left").withColumn("had", F.coalesce("had", F.lit(0)))
    more = had.where("had < needed").select("number", "had", F.explode(F.sequence("had", F.col("needed") - 1)).alias("turn"))
    slot = F.lit(round(total / BLOCK_WORDS)) + (F.col("turn") - F.col("had")) * many + F.col("number") - 1  # sources take turns
    dealt = dealt.join(F.broadcast(needed), "number").where("turn < needed").drop("needed")
    return dealt.unionByName(more.select(slot.alias("slot"), "number", "turn"))


def mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix of all ``docs`` (doc_id, source, size in words; other columns are kept): the documents and what each slot takes.

    The first frame adds row, a number for each document, source_size and target. The second has a row per document in a slot: slot,
    row, first (words of the document before), words, and turn (0 for the first pass over the source). Documents without words are
    never taken. The same input gives the same mix, apart from identical rows changing places.
    """
    spark = docs.sparkSession
    docs = kept(spark, docs.withColumn("row", F.monotonically_increasing_id()), "mix-documents")
    sources = kept(spark, source_targets(docs), "mix-sources")
    docs = docs.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    order = F.xxhash64("doc_id", "size")
    spread = docs.where("size > 0").select("row", "doc_id", "size", "number", "source_size", order.alias("order"))
    spread = spread.withColumn("run", F.pmod(F.shiftright("order", 40), F.lit(RUNS)))
    spread = running_total(spread, "number", "run", ["order", "doc_id", "row"], F.col("size"))
    block = lambda word: F.floor(word / BLOCK_WORDS)
    blocks = F.sequence(block(F.col("before")), block(F.col("before") + F.col("size") - 1))
    pieces = spread.select("row", "number", "before", "size", F.explode(blocks).alias("block"))
    first = F.greatest(F.col("block") * BLOCK_WORDS - F.col("before"), F.lit(0))
    upto = F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("before"), F.col("size"))
    place = F.col("before") + first
    pieces = pieces.select("row", "number", "block", first.alias("first"), (upto - first).alias("words"), place.alias("place"))
    turns = slots(sources).join(slots_needed(sources), "number")
    turn = F.floor(F.col("turn") / F.col("length"))
    left = F.when(turn == F.col("passes"), F.col("rest"))  # the last pass ends there
    turns = turns.select("slot", "number", F.pmod("turn", "length").alias("block"), turn.alias("turn"), left.alias("left"))
    words = F.least("words", F.col("left") - F.col("place"))  # skips nulls
    taken = turns.join(pieces, ["number", "block"]).select("slot", "row", "first", words.alias("words"), "turn")
    return docs, taken.where("words > 0")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of ``documents`` the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs, taken = mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = taken.groupBy("row").agg(F.sum("words").alias("taken"))
    return docs.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
