"""Identifier clean-up for table and column names taken from files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_NAME = "table"


def normalize_name(text: Column) -> Column:
    """Lower-case; turn each space, '-' and '.' into '_'; drop every other
    character that is not a Unicode letter, digit or '_'; trim outer '_';
    an empty result becomes 'table'.  Repeated '_' stay and camel case is not
    split, so 'Order Date' gives 'order_date' and 'Price ($)' gives 'price'."""
    s = F.translate(F.lower(text), " -.", "___")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]", "")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.coalesce(F.nullif(s, F.lit("")), F.lit(FALLBACK_NAME))
