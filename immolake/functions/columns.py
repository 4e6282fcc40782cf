"""Column expressions used by the jobs. All are built-in Spark expressions (codegen, no UDF)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as text: optional sign, digits with at most one dot, surrounded by white space.
_NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"
_URL = r'https?://[^"]*'


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def street(address: Column | str) -> Column:
    """Street from 'Town (street)': the text after the first '(' with every ')' removed.

    The start offset is taken before ')' is removed, so 'A) (bc)' gives 'c'.
    NULL when the address has no '('.
    """
    v = _c(address)
    p = F.instr(v, "(")
    return F.when(p > 0, F.substring(F.translate(v, ")", ""), p + 1, F.length(v)))


def town(address: Column | str) -> Column:
    """Town from 'Town (street)': the text before the first '(', untrimmed, else the whole value."""
    return F.substring_index(_c(address), "(", 1)


def town_key(address: Column | str) -> Column:
    """Town for grouping: the text before the first '(', trimmed and upper-cased."""
    return F.upper(trim_ws(town(address)))


def trim_ws(c: Column | str) -> Column:
    """Removes leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def lenient_int(text: Column | str) -> Column:
    """Text to a 32-bit integer, truncating toward zero.

    Accepts white space, an optional sign, digits with at most one dot, white space.
    Blank, malformed or out-of-range text gives NULL. Works with ANSI mode on or off.
    """
    num = F.regexp_extract(_c(text), _NUMBER_TEXT, 1)
    return F.nullif(num, F.lit("")).try_cast("double").try_cast("int")


def lenient_long(text: Column | str) -> Column:
    """Like ``lenient_int`` but to a 64-bit integer (prices shown on pages)."""
    num = F.regexp_extract(_c(text), _NUMBER_TEXT, 1)
    return F.nullif(num, F.lit("")).try_cast("double").try_cast("bigint")


def decimal_comma_int(text: Column | str) -> Column:
    """A decimal-comma amount ('185000,40') to a truncated integer; see ``lenient_int``."""
    return lenient_int(F.translate(_c(text), ",", "."))


def days_number(text: Column | str) -> Column:
    """Days as text ('10', '10.0', '1.9', 'nan') to whole days, truncated toward zero.

    'nan' counts as 0; NULL and non-numbers ('hier') give NULL.
    """
    d = _c(text).try_cast("double")
    return F.nanvl(d, F.lit(0.0)).try_cast("int")


def created_date(scrape_date: Column, days_online: Column | str) -> Column:
    """Creation date of a listing: the scrape date minus its days online."""
    return F.date_sub(scrape_date, days_number(days_online))


def positive_number(text: Column | str) -> Column:
    """Text read as a double when it is a number greater than zero ('nan' fails), else NULL."""
    d = _c(text).try_cast("double")
    return F.when(~F.isnan(d) & (d > 0), d)


def first_url(text: Column | str) -> Column:
    """The first 'http://' or 'https://' text up to the next double quote, or NULL."""
    return F.nullif(F.regexp_extract(_c(text), _URL, 0), F.lit(""))


def id_from_href(href: Column | str) -> Column:
    """Listing id: the link text after its first comma, or NULL without a comma."""
    return F.get(F.split(_c(href), ",", 2), 1)


def url_file_name(url: Column | str) -> Column:
    """Landing file name of a download: text after the URL's last '/', plus '.txt'."""
    return F.concat(F.substring_index(_c(url), "/", -1), F.lit(".txt"))


def url_host(url: Column | str) -> Column:
    """Host of a URL: the text between '://' and the next '/', '?' or the end, lower-cased."""
    return F.lower(F.regexp_extract(_c(url), r"://([^/?]*)", 1))


def image_path(root: str, listing_id: Column | str, n: Column | str) -> Column:
    """Path of a listing's n-th image: '<root>/<id>_<n>.jpg'."""
    return F.concat(F.lit(root.rstrip("/") + "/"), _c(listing_id), F.lit("_"), _c(n).cast("string"), F.lit(".jpg"))


def row_hash(cols: Iterable[Column | str]) -> Column:
    """MD5 of the columns joined by '|', integers in decimal, NULL columns skipped."""
    return F.md5(F.concat_ws("|", *[_c(c).cast("string") for c in cols]))


def null_safe_row_hash(cols: Iterable[Column | str]) -> Column:
    """MD5 of the row as JSON with each value under its position, so NULLs cannot shift columns."""
    fields = [_c(c).cast("string").alias(f"c{i}") for i, c in enumerate(cols)]
    return F.md5(F.to_json(F.struct(*fields)))


def business_key(price: Column | str, date: Column | str, area: Column | str) -> Column:
    """MD5 of price, date and area joined by '|'; NULL if any part is NULL."""
    return F.md5(F.concat(_c(price).cast("string"), F.lit("|"), _c(date), F.lit("|"), _c(area).cast("string")))


def text_or_nan(c: Column | str) -> Column:
    """A value as text, a missing one as 'nan'."""
    return F.coalesce(_c(c).cast("string"), F.lit("nan"))


def mddyyyy_date(text: Column | str) -> Column:
    """A change date 'Mddyyyy' (month without leading zero) as a DATE, NULL when invalid."""
    return F.try_to_date(F.lpad(_c(text), 8, "0"), "MMddyyyy")
