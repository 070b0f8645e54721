"""String normalization for names, SKUs and titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    substring,
    when,
)

# Characters with the Unicode White_Space property. Spark's trim() only removes the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalize_name(text: Column | str) -> Column:
    """Strip and lowercase a user-entered name for comparison."""
    return lower(strip(text))


def matches_store(store_name: str) -> Column:
    """Check whether a row's tenant equals the normalized store name."""
    return col("tenant") == normalize_name(lit(store_name))


def cut(text: Column | str, width: int, default: str = "") -> Column:
    """Truncate to `width` characters, returning `default` for null input."""
    return coalesce(substring(text, 1, width), lit(default))


def clean_sku(sku: Column | str) -> Column:
    """Strip a SKU and remove the single trailing '.0' that spreadsheets add to numeric codes."""
    return regexp_replace(strip(sku), r"\.0\z", "")


def valid_product_sku(sku: Column | str) -> Column:
    """Return the cleaned SKU, or null if it is empty or 'nan' (case-insensitive)."""
    cleaned = clean_sku(sku)
    return when(~cleaned.rlike(r"(?i)\A(nan)?\z"), cleaned)


def words(text: Column | str) -> Column:
    """Split text on whitespace into a sorted array of distinct lowercase tokens."""
    tokens = split(lower(text), f"[{WHITESPACE}]+")
    return sort_array(array_distinct(array_remove(tokens, "")))
