"""Change histories: latest row per event, price changes, and extraction from history pages.

A change-history refresh appends the whole history seen so far, so one event
(id, date text, description) repeats with later refresh times. Descriptions are
compared exactly: case, trailing spaces and no-break spaces make another key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions.columns import mddyyyy_date, trim_ws
from immolake.operators.dedupe import latest_capture_keys, latest_per_key
from immolake.operators.extract import attribute_table_rows
from immolake.schemas import CHANGE_COLUMNS, CHANGE_KEY, NOT_AVAILABLE, PLACEHOLDER_CHANGE_DATE
from immolake.session import as_utc
from immolake.sources.tables import read_input

# Amount separators found inside prices: space, no-break space, narrow no-break space.
_AMOUNT_SPACES = "[ \\u00a0\\u202f]"


def latest_changes(change_rows: DataFrame) -> DataFrame:
    """One row per (id, date_mddyyyy, change_description): the latest refresh's row."""
    return latest_per_key(change_rows.select(*CHANGE_COLUMNS), list(CHANGE_KEY), "update_date_change")


def _amount(text) -> F.Column:
    return F.regexp_replace(text, _AMOUNT_SPACES, "").try_cast("bigint")


def price_changes(latest: DataFrame) -> DataFrame:
    """Price changes parsed from descriptions 'Baisse de prix : <old> € → <new> €' (or 'Hausse')."""
    d = trim_ws("change_description")
    direction = F.when(d.startswith("Baisse de prix"), F.lit("down")).when(d.startswith("Hausse de prix"), F.lit("up"))
    before_euro = F.regexp_extract("change_description", "^([^€]*)€", 1)
    old = F.regexp_extract(before_euro, f"([0-9][0-9   ]*?){_AMOUNT_SPACES}*$", 1)
    new = F.regexp_extract("change_description", f"→{_AMOUNT_SPACES}*([0-9][0-9   ]*?){_AMOUNT_SPACES}*€", 1)
    rows = latest.select(
        "id",
        mddyyyy_date("date_mddyyyy").alias("change_date"),
        direction.alias("direction"),
        _amount(old).alias("old_price"),
        _amount(new).alias("new_price"),
    ).where(F.col("direction").isNotNull())
    pct = F.try_divide(F.col("new_price").cast("double"), F.col("old_price").cast("double")) - F.lit(1.0)
    return rows.withColumn("pct_change", pct)


def history_events(
    queue: DataFrame,
    pages: DataFrame,
    as_of: dt.datetime | str,
) -> DataFrame:
    """Change events of each queued listing (``id``, ``link``) from its latest captured history page.

    ``pages`` holds captures (``url``, ``html``, ``status``, ``fetched_at``). A
    listing without a successful latest capture, or whose page has no row in a
    ``width="98%"`` table, gets one placeholder row with a NULL link, stamped with
    the capture time or ``as_of``. Pages are parsed where they are read; only the
    parsed rows of each URL's latest capture are joined to the queue.
    """
    pages = pages.select("url", "html", "status", "fetched_at")
    latest = latest_capture_keys(pages)
    q = queue.select("id", "link")
    j = q.join(latest, q["link"] == latest["url"], "left").select("id", "link", "status", "fetched_at")
    ok = pages.where(F.col("status") == 200).select("url", "html", F.unix_micros("fetched_at").alias("fetched_us"))
    rows = attribute_table_rows(ok, keep=("url", "fetched_us"), attribute="width", value="98%").select(
        "url", F.timestamp_micros("fetched_us").alias("fetched_at"), "cell1", "cell2"
    )
    hit = j.where(F.col("status") == 200)
    events = hit.join(rows, (hit["link"] == rows["url"]) & (hit["fetched_at"] == rows["fetched_at"])).select(
        hit["id"],
        F.col("cell1").alias("date_mddyyyy"),
        F.col("cell2").alias("change_description"),
        hit["link"],
        hit["fetched_at"].alias("update_date_change"),
    )
    missing = j.join(events.select("id").distinct(), "id", "left_anti").select(
        "id",
        F.lit(PLACEHOLDER_CHANGE_DATE).alias("date_mddyyyy"),
        F.lit(NOT_AVAILABLE).alias("change_description"),
        F.lit(None).cast("string").alias("link"),
        F.coalesce(F.col("fetched_at"), F.lit(as_utc(as_of))).alias("update_date_change"),
    )
    return events.unionByName(missing).distinct()


# -- jobs over an input folder -------------------------------------------------------


def change_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Appended change-history rows reduced to the latest row per event."""
    return latest_changes(read_input(spark, folder, "change_rows"))


def change_price_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Price cuts and rises parsed from the change histories."""
    return price_changes(latest_changes(read_input(spark, folder, "change_rows")))



# -- the same results stated in DuckDB SQL over the input tables --------------------

CHANGE_LATEST_SQL = """
SELECT id, date_mddyyyy, change_description, link, update_date_change FROM (
  SELECT *, row_number() OVER (PARTITION BY id, date_mddyyyy, change_description ORDER BY update_date_change DESC) AS rn
  FROM change_rows) WHERE rn = 1
"""

# Amount separators in DuckDB's regular expressions.
_SQL_SPACES = "[ \\x{00A0}\\x{202F}]"
_SQL_DIGITS = f"([0-9](?:[0-9]|{_SQL_SPACES})*?)"

CHANGE_PRICE_CUTS_SQL = f"""
WITH l AS ({CHANGE_LATEST_SQL}),
d AS (SELECT *, regexp_replace(change_description, '^\\s+|\\s+$', '', 'g') AS t FROM l),
k AS (SELECT id, date_mddyyyy, change_description,
        CASE WHEN starts_with(t, 'Baisse de prix') THEN 'down' WHEN starts_with(t, 'Hausse de prix') THEN 'up' END AS direction
      FROM d)
SELECT id,
  CAST(try_strptime(lpad(date_mddyyyy, 8, '0'), '%m%d%Y') AS DATE) AS change_date,
  direction,
  TRY_CAST(regexp_replace(regexp_extract(regexp_extract(change_description, '^([^€]*)€', 1),
      '{_SQL_DIGITS}{_SQL_SPACES}*$', 1), '{_SQL_SPACES}', '', 'g') AS BIGINT) AS old_price,
  TRY_CAST(regexp_replace(regexp_extract(change_description, '→{_SQL_SPACES}*{_SQL_DIGITS}{_SQL_SPACES}*€', 1),
      '{_SQL_SPACES}', '', 'g') AS BIGINT) AS new_price,
  CAST(new_price AS DOUBLE) / old_price - 1 AS pct_change
FROM k WHERE direction IS NOT NULL
"""
