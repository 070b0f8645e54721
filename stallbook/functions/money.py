"""Exact decimal arithmetic: compute with six decimal places and round once to cents for storage."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    translate,
    try_divide,
    when,
)

from stallbook.functions.text import strip

AMOUNT_TYPE = "decimal(18,6)"
MONEY_TYPE = "decimal(18,2)"

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\z"


def parse_amount(text: Column) -> Column:
    """Parse a numeric string to six decimal places. Returns null on invalid input or overflow."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE))


def parse_decimal_comma(text: Column) -> Column:
    """Parse an amount with a decimal comma or point. Thousands separators are not supported."""
    return parse_amount(translate(strip(text), ",", "."))


def parse_integer(text: Column) -> Column:
    """Parse a string such as '12', '12.0' or '1e3' as a bigint, or null if it is not a 64-bit integer."""
    decimal_value = text.try_cast("decimal(38,18)")
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN) & (decimal_value % 1 == 0),
        decimal_value.try_cast("bigint"),
    )


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money(amount: Column) -> Column:
    """Round to cents, half away from zero. Returns null on overflow instead of raising."""
    return amount.try_cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group and round to cents. Returns 0 if there are none."""
    return to_money(or_zero(F.sum(amount)))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null when the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact floor of a decimal division. The divisor must be positive.

    Decimal `/` rounds to a fixed scale first, which can push the quotient up to the next integer.
    """
    truncated = call_function("div", dividend, divisor)
    return truncated - (dividend % divisor < 0).cast("int")


def proportional_share(amount: Column, part: Column, whole: Column) -> Column:
    """Compute `amount * part / whole` with the same rounding as `to_money`. `whole` must be positive."""
    cents = call_function("div", F.abs(amount) * part * 200 + whole, whole * 2)
    return to_money(
        when(amount < 0, -cents).otherwise(cents).cast("decimal(20,0)") / 100
    )
