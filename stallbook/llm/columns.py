"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    explode_outer,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

# ASCII separator sets for the two word tokenization modes.
WHITESPACE = b"\t\n\v\f\r "
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def text_hash(text: Column | str) -> Column:
    """Hash the text. Used with `doc_id` to distinguish documents with duplicate or null ids."""
    return xxhash64(or_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_pattern(separators: bytes) -> str:
    """Build a regular expression that matches one word."""
    range_starts = [
        code for code in separators if code == 0 or code - 1 not in separators
    ]
    range_ends = [code for code in separators if code + 1 not in separators]
    return (
        "[^"
        + "".join(
            rf"\x{start:02X}-\x{end:02X}"
            for start, end in zip(range_starts, range_ends)
        )
        + "]+"
    )


def split_words(text: Column, separators: bytes) -> Column:
    return regexp_extract_all(text, lit(word_pattern(separators)), 0)


def search_words(text: Column | str) -> Column:
    """Tokenize text for passage matching: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    return split_words(ascii_lower(or_empty(text)), NON_ALPHANUMERIC)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def optimizer_barrier(value: Column) -> Column:
    """Wrap `value` so that the optimizer cannot inline it into downstream filters and projections."""
    return explode_outer(array(value))


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
