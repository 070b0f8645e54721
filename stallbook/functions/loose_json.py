"""Typed readers for JSON whose fields may be missing, null, quoted or of an unexpected type.

Each body is parsed once into a *document*. `extract_path` extracts its fields as variants, which
distinguish a missing key (SQL null) from a JSON null and `0` from `"0"`. The readers then convert
a variant to a string or number, returning null instead of raising if the conversion fails.

Marketplaces also send "" or an unquoted 0 for unknown values. The `non_blank_` readers map those
to null too, but treat a quoted zero as a real value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from stallbook.functions.money import parse_amount, parse_integer

Reader = Callable[[Column], Column]

# Integers beyond 64 bits are stored as wide decimals; a narrower decimal had a fractional part in the source.
_TEXT_TYPE_PATTERN = r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23]\d),0\))\z"


def parse_document(body: Column) -> Column:
    """Parse a JSON body into one variant per row, or null if it is not an object or array.

    Returns a generator expression because the optimizer inlines a plain expression into every filter
    that uses it, which would parse each body several times. Spark's parser stops after the first
    value, so the body is wrapped in an array with an end sentinel, which `is_whole` checks.
    """
    wrapped = concat(lit("["), body, lit(","), _end_sentinel(body), lit("]"))
    return explode(
        array(when(body.rlike(r"\A[ \t\r\n]*[\[{]"), try_parse_json(wrapped)))
    )


def is_whole(body: Column, document: Column | str = "document") -> Column:
    """Check that the body is a single valid JSON object or array with no trailing content."""
    return try_variant_get(document, "$[1]", "string").eqNullSafe(_end_sentinel(body))


def _end_sentinel(body: Column) -> Column:
    """Return the body's hash as a sentinel, since a body is very unlikely to contain its own hash."""
    return xxhash64(body).cast("string")


def extract_path(
    path: str, schema: str = "variant", document: Column | str = "document"
) -> Column:
    """Extract the value at a JSON path such as '$.results' and cast it to the DDL `schema`.

    Use `variant` for the schema's leaf types. Values that do not match the schema become null.
    """
    return try_variant_get(document, path.replace("$", "$[0]", 1), schema)


def record(*keys: str) -> str:
    """Build the DDL schema for a flat object with the given keys."""
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    return f"struct<{fields}>"


def record_array_schema(*keys: str) -> str:
    """Build the DDL schema for an array of flat objects with the given keys."""
    return f"array<{record(*keys)}>"


def parse_nested_arrays(
    path: str, key: str, element_schema: str, reader: Reader
) -> Column:
    """For each object in the array at `path`, apply `reader` to the elements of its nested `key` array."""
    parents = extract_path(path, f"array<struct<`{key}`: array<{element_schema}>>>")
    return transform(parents, lambda parent: transform(parent[key], reader))


def _is_text(value: Column) -> Column:
    return schema_of_variant(value).rlike(_TEXT_TYPE_PATTERN)


def _parse_once(value: Column, parser: Reader) -> Column:
    """Cast the variant to a string once and apply `parser` to it.

    The cast is the most expensive step of a read, and inside an array lambda Spark would re-evaluate
    it for every reference. A single-element `transform` binds the result to a variable instead.
    """
    return transform(array(value.try_cast("string")), parser)[0]


def _parse_non_blank(value: Column, parser: Reader) -> Column:
    def parse_unless_blank(raw_text: Column) -> Column:
        is_unquoted_zero = raw_text.isin("0", "0.0", "-0.0") & (
            schema_of_variant(value) != "STRING"
        )
        return when((raw_text != "") & ~is_unquoted_zero, parser(raw_text))

    return _parse_once(value, parse_unless_blank)


def text(value: Column) -> Column:
    """Read a JSON string or integer as a string."""
    return when(_is_text(value), value.try_cast("string"))


def amount(value: Column) -> Column:
    """Read a quoted or unquoted number as a decimal with six decimal places."""
    return _parse_once(value, parse_amount)


def integer(value: Column) -> Column:
    """Read a quoted or unquoted number as a bigint, or null if it is fractional or out of range."""
    return _parse_once(value, parse_integer)


def non_blank_text(value: Column) -> Column:
    return when(_is_text(value), _parse_non_blank(value, lambda raw_text: raw_text))


def non_blank_amount(value: Column) -> Column:
    return _parse_non_blank(value, parse_amount)


def non_blank_integer(value: Column) -> Column:
    return _parse_non_blank(value, parse_integer)


def first_present(
    reader: Reader, values: list[Column], default: Column | int | str
) -> Column:
    """Read the first field that is present, even if it is a JSON null. Return `default` if all are missing."""
    value = coalesce(*values)
    return when(value.isNull(), default).otherwise(reader(value))
