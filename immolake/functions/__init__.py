"""Column expressions: address split, lenient casts, hashes, URLs and dates."""

from immolake.functions.columns import (
    business_key,
    created_date,
    days_number,
    decimal_comma_int,
    first_url,
    id_from_href,
    image_path,
    lenient_int,
    mddyyyy_date,
    null_safe_row_hash,
    positive_number,
    row_hash,
    street,
    text_or_nan,
    town,
    town_key,
    trim_ws,
    url_file_name,
    url_host,
)

__all__ = [
    "business_key",
    "created_date",
    "days_number",
    "decimal_comma_int",
    "first_url",
    "id_from_href",
    "image_path",
    "lenient_int",
    "mddyyyy_date",
    "null_safe_row_hash",
    "positive_number",
    "row_hash",
    "street",
    "text_or_nan",
    "town",
    "town_key",
    "trim_ws",
    "url_file_name",
    "url_host",
]
