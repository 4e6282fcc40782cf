r"""Personal data in texts: exact patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers that match a strict pattern and its check are always found. Looser
patterns give more candidates. On all of them labelers vote: patterns and checksums, gazetteers of known endings and prefixes, and words
around the span. Expectation-maximisation estimates how far each labeler can be trusted from the counts of vote patterns alone, and its
soft labels train a classifier on the shape and the neighbours of a span, which decides on the loose candidates.

Everything runs as DataFrame expressions. A span's place comes from splitting the text by the pattern: the pieces between matches have
known lengths.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.llm.text import kept, stored_model

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
#: A match can only start where the run of its characters starts or the last match ended, so long runs are read once.
_START = r"(?:\G|(?<![{}]))"
STRICT = {
    "email": _START.format(_LOCAL) + rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _START.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates only: written-out addresses, and numbers that may be a phone's or a card's.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+\x20?(?:\(at\)|\[at\]|\(a\))\x20?[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63}+)++",
    "number": r"(?<![0-9A-Za-z.])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![0-9A-Za-z])",
}
#: Characters before and after a span that count as its context.
BEFORE, AFTER = 24, 12

DOMAIN_ENDS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|be|pl|us|ca|example"
CARD_STARTS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38)"
PHONE_STARTS = r"^\+?(?:1|33|34|39|4[0-9]|31|32|35[0-9]|7|8[126]|9[0-8])"
CONTEXT = {
    "email": r"(?i)mail|contact|write|address|schreib|correo|courriel|@",
    "ip": r"(?i)\bip\b|host|server|address|login|client",
    "card": r"(?i)card|visa|credit|master|account|pay|karte|carte|tarjeta",
    "phone": r"(?i)tel|phone|call|fax|mobile|ring|anruf|appel|llam",
}
LABELERS = ("pattern", "check", "gazetteer", "context", "alone")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: str, value: Column) -> Column:
    """Whether a strict match also passes its check: parts up to 255, a Luhn sum, or the number of digits."""
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    number = digits(value)
    if kind == "card":
        return F.length(number).between(12, 19) & F.call_function("luhn_check", number)
    return F.length(number).between(9, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: str, needs: Callable[[Column], Column]) -> Column:
    """An array of all matches: the characters since the last match, the value, and the text before and after it."""
    pieces = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(pieces, lambda p: F.struct(F.length(p).alias("gap"), F.substring(p, 1, AFTER).alias("head"), F.right(p, F.lit(BEFORE)).alias("tail")))
    joined = F.struct(values.alias("values"), pieces.alias("pieces"))
    one = lambda x: F.transform(x["values"], lambda v, i: F.struct(F.get(x["pieces"], i)["gap"].alias("gap"), v.alias("value"), F.get(x["pieces"], i)["tail"].alias("before"), F.get(x["pieces"], i + 1)["head"].alias("after")))
    found = F.element_at(F.transform(F.array(joined), one), 1)  # so that each pattern runs once to split and once to extract
    return F.when(needs(text), found)


def candidates(docs: DataFrame, carry: list[str]) -> tuple[DataFrame, DataFrame]:
    """All rows with their number, and all matches: row, kind, start, end (code points), strict, value, before, after."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    some_digit = lambda t: t.rlike("[0-9]")
    needs = {"email": lambda t: t.contains("@"), "ip": some_digit, "card": some_digit, "phone": lambda t: t.contains("+")}
    loose = {"email": lambda t: t.rlike(r"[(\[]a"), "number": some_digit}
    tagged = lambda kind, strict, found: F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), found.alias("found"))
    runs = [tagged(k, True, matches(text, STRICT[k], needs[k])) for k in KINDS] + [tagged(k, False, matches(text, LOOSE[k], loose[k])) for k in LOOSE]
    rows = docs.select(F.struct(*carry).alias("own"), F.monotonically_increasing_id().alias("row"), F.array(*runs).alias("runs"))
    rows = rows.withColumn("runs", F.filter("runs", lambda r: F.size(r["found"]) > 0))
    rows = kept(spark, rows, "personal-data")
    spans = rows.select("row", F.explode("runs").alias("r")).select("row", "r.kind", "r.strict", F.posexplode("r.found").alias("at", "m"))
    upto = F.sum(F.col("m.gap") + F.length("m.value")).over(Window.partitionBy("row", "kind", "strict").orderBy("at"))
    spans = spans.select("row", "kind", "strict", upto.cast("long").alias("end"), "m.value", "m.before", "m.after")
    spans = spans.withColumn("start", F.col("end") - F.length("value"))
    count = F.length(digits(F.col("value")))
    number_kind = F.when(count.between(12, 19), "card").when(count.between(7, 11), "phone")
    spans = spans.withColumn("kind", F.when(F.col("kind") == "number", number_kind).otherwise(F.col("kind"))).where("kind is not null")
    check = F.coalesce(*[F.when(F.col("kind") == k, passes(k, F.col("value"))) for k in KINDS])
    return rows.select("own", "row"), spans.withColumn("passes", check)


def votes(spans: DataFrame) -> DataFrame:
    """Adds each labeler's vote: 1 for personal data, 0 against, null for none."""
    kind, value = F.col("kind"), F.col("value")
    by_kind = lambda of: F.coalesce(*[F.when(kind == k, of[k]) for k in KINDS])
    known = {
        "email": value.rlike(rf"(?i)(?:\.|dot[)\]]\x20?)(?:{DOMAIN_ENDS})$"),
        "ip": ~value.rlike(r"^(?:0|127|22[4-9]|2[3-5][0-9])\."),
        "card": digits(value).rlike(CARD_STARTS),
        "phone": value.rlike(PHONE_STARTS),
    }
    votes = {
        "pattern": F.col("strict"),
        "check": F.when(kind != "email", F.col("passes")),
        "gazetteer": by_kind(known),
        "context": F.when(by_kind({k: F.col("before").rlike(CONTEXT[k]) for k in KINDS}), True),
        "alone": ~(F.col("before").rlike(r"[0-9=#/_.-]\x20?$") | F.col("after").rlike(r"^\x20?[0-9=/_-]")),
    }
    return spans.select("*", *[votes[n].cast("int").alias(n) for n in LABELERS])


def soft_labels(counts: list[tuple[tuple, int]], rounds: int = 50) -> dict[tuple, float]:
    """Per vote pattern the chance that it marks personal data, by expectation-maximisation over the patterns' counts.

    Each labeler has two reliabilities, for true spans and for others; they start at 0.8 and are estimated with two made-up votes each.
    """
    share, hit, miss = 0.5, [0.8] * len(LABELERS), [0.2] * len(LABELERS)
    chance: dict[tuple, float] = {}
    for _ in range(rounds):
        for pattern, _ in counts:
            odds = math.log(share / (1 - share))
            for k, v in enumerate(pattern):
                if v is not None:
                    odds += math.log(hit[k] / miss[k] if v else (1 - hit[k]) / (1 - miss[k]))
            chance[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        total = sum(n for _, n in counts)
        share = (1 + sum(n * chance[p] for p, n in counts)) / (2 + total)
        for k in range(len(LABELERS)):
            voted = [(p[k], n, chance[p]) for p, n in counts if p[k] is not None]
            hit[k] = (1.6 + sum(v * n * c for v, n, c in voted)) / (2 + sum(n * c for _, n, c in voted))
            miss[k] = (0.4 + sum(v * n * (1 - c) for v, n, c in voted)) / (2 + sum(n * (1 - c) for _, n, c in voted))
    return chance


def classified(spans: DataFrame) -> DataFrame:
    """Adds ``chance``, the classifier's probability that a span is personal data, trained on the soft labels of all spans.

    Spans are summed up by their features first, so training data stay small however often a shape occurs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    patterns = spans.groupBy("kind", *LABELERS).count().collect()  # at most 3 votes for each labeler and kind
    chances = [(k, p, c) for k in KINDS for p, c in soft_labels([(tuple(r[1:-1]), r[-1]) for r in patterns if r[0] == k]).items()]
    if not chances:
        return spans.withColumn("chance", F.lit(0.0))
    pattern = F.concat_ws(",", "kind", *[F.coalesce(F.col(n).cast("string"), F.lit("-")) for n in LABELERS])
    table = [F.lit(x) for k, p, c in chances for x in (",".join([k, *("-" if v is None else str(v) for v in p)]), c)]
    shape = F.regexp_replace(F.regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]", "9")
    named = lambda name, value: F.concat(F.lit(name), F.col("kind"), value)
    features = [named("kind ", F.lit("")), named("shape ", shape), named("start ", F.substring(digits(F.col("value")), 1, 1)), named("before ", F.lower(F.regexp_extract("before", r"([^\s]*)\s*$", 1)).substr(-6, 6)), named("next ", F.substring("after", 1, 1))]
    features += [F.when(F.col(n).isNotNull(), named(f"{n} ", F.col(n).cast("string"))).otherwise("") for n in LABELERS]
    spans = spans.withColumn("words", F.array(*features)).withColumn("soft", F.element_at(F.create_map(*table), pattern))
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("soft").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("soft")).alias("weight"))))
    train = spans.groupBy("words").agg(F.avg("soft").alias("soft"), F.count(F.lit(1)).alias("n")).select("words", "n", sides.alias("s"))
    train = train.select("words", "s.label", (F.col("s.weight") * F.col("n")).alias("weight")).where("weight > 0")
    steps = [HashingTF(numFeatures=1 << 12, binary=True, inputCol="words", outputCol="features"), LogisticRegression(regParam=0.001, maxIter=15, weightCol="weight")]
    return stored_model(spans.sparkSession, Pipeline(stages=steps).fit(train)).transform(spans).withColumn("chance", vector_to_array("probability")[1])


def find(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per row of ``docs`` its ``carry`` columns (default: doc_id), ``base`` (spans of the strict patterns) and ``spans`` (all).

    Both are arrays of structs (start, place, end), by start and then place, the kind's place in KINDS; places count code points and the end is
    exclusive. Patterns of one kind don't overlap, those of different kinds may; an added span overlaps no strict one. A null or empty
    text has none.
    """
    spark = docs.sparkSession
    rows, spans = candidates(docs, carry or ["doc_id"])
    spans = kept(spark, classified(votes(spans)).select("row", "kind", "start", "end", (F.col("strict") & F.col("passes")).alias("base"), "chance"), "spans")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    one = F.struct("start", place.alias("place"), "end")
    found = spans.where("base or chance >= 0.5").groupBy("row").agg(F.array_sort(F.collect_list(F.when(F.col("base"), one))).alias("base"), F.array_distinct(F.collect_list(F.when(~F.col("base"), one))).alias("more"))
    clear = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = found.select("row", "base", F.array_sort(F.concat("base", clear)).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint>>")
    return rows.join(found, "row", "left").select("own.*", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def printed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["place"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every one of ``documents``: counts and a digest of the strict spans, and all spans."""
    found = find(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("base", lambda s: s["place"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(printed(F.col("base")), 256).alias("base_sha256"), printed(F.col("spans")).alias("spans"))
