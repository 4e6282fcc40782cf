"""URL filter: host and path rules first, then a logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.text import stored_model

#: Rules (verdict, host, path): a rule fits its host and all hosts below it, for paths that start with its own; the longest wins.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Labelled hosts and paths, made up for training: what a crawl wants, and what it doesn't. The names are general words of each kind.
WANTED = """
city-library.example/catalogue  museum.example/exhibitions/12  blog.gardening.example/en/tomatoes  www.newsroom.example/politics/55
university.example/physics/lectures  m.weather.example/forecast  recipes.example/soup/9.html  blog.travel-notes.example/fr/paris
history-society.example/archive/1890  docs.software.example/guide/install  www.school.example/timetable  science-daily.example/en/310
forum.cycling.example/thread/77  parliament.example/minutes/2020  blog.anna.example/en/41  www.hospital.example/departments
bookshop.example/novels/33  m.transport.example/lines/4  encyclopedia.example/de/berg  theatre.example/programme/5.html
www.bakery.example/en/120  blog.sailing.example/es/92  astronomy.example/en/640.html  m.railway.example/fr/18  chess.example/de/701/
www.charity.example/donate  blog.photography.example/en/lens  orchestra.example/concerts/8  hiking.example/routes/alps  pottery.example/en/3
"""
UNWANTED = """
casino-royal.example/en/12  www.online-casino.example/slots  bets-today.example/odds  m.best-bets.example/en/3  poker-win.example/bonus/9
buy-pills.example/order  www.pills-online.example/en/61  discount-pharma.example/cheap  spam-links.example/links/5  link-farm.example/en/88
web-ads.example/click  click-track.example/pixel/7  banner-ads.example/en/20  www.ads-server.example/banner  free-prize.example/win/4
xxx-cams.example/live  adult-dating.example/en/6  hot-cams.example/en/15  win-money.example/free  fast-loans.example/cheap/2
casino-bonus.example/fr/31  jackpot-win.example/en/44  sports-bets.example/de/6  cheap-watches.example/replica  www.spam-offers.example/en/9
pills-shop.example/en/17  free-slots.example/en/2  bulk-spam.example/es/5  popup-ads.example/en/71  www.diet-pills.example/en/8
m.casino-club.example/en/4  blog.adult-videos.example/en/6  m.lucky-casino.example/fr/9  blog.adult-shop.example/es/3  m.live-bets.example/en/5
"""
#: A wanted row counts as this many, since most of a crawl is wanted; a url without a familiar n-gram is then allowed.
WANTED_WEIGHT = 4.0
#: Lengths of the character n-grams and the number of hash buckets.
GRAMS, BUCKETS = (3, 4, 5), 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case (A to Z) and the path; both empty where there is none."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of rule and verdict, or null."""
    found = F.lit(None)
    for verdict, at, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(text: Column) -> Column:
    """All character n-grams of a text with marked ends."""
    text = F.concat(F.lit("^"), text, F.lit("$"))
    some = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(n)))
    return F.concat(*[some(n) for n in GRAMS])


def site(host: Column, path: Column) -> Column:
    """Host and path as the model reads them: without the last label of the host, which rules decide on, and with digits as 0."""
    return F.regexp_replace(F.concat(F.regexp_replace(host, r"\.[^.]*$", ""), path), "[0-9]+", "0")


def train(spark: SparkSession, labelled: DataFrame | None = None):
    """A pipeline model over the column ``grams``, from a small table ``labelled`` (url, label: 1 for unwanted)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF

    if labelled is None:
        table = [F.struct(F.lit(f"http://{u}").alias("url"), F.lit(y).alias("label")) for y, urls in ((0.0, WANTED), (1.0, UNWANTED)) for u in urls.split()]
        labelled = spark.range(1).select(F.explode(F.array(*table)).alias("x")).select("x.*")
    host, path = host_and_path(F.col("url"))
    steps = [HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features"), LogisticRegression(regParam=0.001, maxIter=30, weightCol="weight")]
    weight = F.when(F.col("label") == 0, WANTED_WEIGHT).otherwise(1.0)
    rows = labelled.select(grams(site(host, path)).alias("grams"), "label", weight.alias("weight")).coalesce(1)
    return stored_model(spark, Pipeline(stages=steps).fit(rows))


def judge(pages: DataFrame, rules=RULES, labelled: DataFrame | None = None) -> DataFrame:
    """A row per row of ``pages`` (page_id, url): host, path, the rule that decided (or null), verdict and the model's score.

    A null url, or one without ``://``, has an empty host and path; no rule fits it, and the model judges it by its prior.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)).withColumn("grams", grams(site(F.col("host"), F.col("path"))))
    from pyspark.ml.functions import vector_to_array

    scored = train(pages.sparkSession, labelled).transform(rows).withColumn("score", vector_to_array("probability")[1])
    verdict = F.coalesce("found.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each of ``pages``, by its url."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))
