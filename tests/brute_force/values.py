"""Scalar value parsers and helpers for working with lists of row dicts."""

import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

MISSING = object()
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ONE_DAY = timedelta(days=1)


def parse_json(body):
    def reject_constant(token):
        raise ValueError(token)

    try:
        value = json.loads(body, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, (dict, list)) else None


def get(value, *path):
    for key in path:
        if isinstance(key, int):
            value = (
                value[key] if isinstance(value, list) and len(value) > key else MISSING
            )
        else:
            value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def list_or_empty(value):
    return value if isinstance(value, list) else []


def text(value):
    return str(value) if type(value) in (str, int) else None


def parse_number(value):
    if type(value) is str:
        is_numeric = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
        )
        return Decimal(value) if is_numeric else None
    return Decimal(value) if type(value) in (int, Decimal) else None


def parse_amount(value):
    number = parse_number(value)
    if number is None or abs(number) >= 10**12:
        return None
    return number.quantize(Decimal("0.000001"), ROUND_HALF_UP)


def parse_integer(value):
    number = parse_number(value)
    if number is None or not -(2**63) <= number < 2**63 or number != int(number):
        return None
    return int(number)


def parse_or_default(parser, value, default=None):
    result = None if value in ("", 0) else parser(value)
    return default if result is None else result


def first(*values):
    return next((value for value in values if value is not None), None)


def round_to_cents(value):
    return (
        None
        if value is None
        else Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def safe_divide(dividend, divisor):
    return float(dividend) / float(divisor) if divisor else None


def to_date(value):
    try:
        return date.fromisoformat(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value)[0])
    except (TypeError, ValueError):
        return None


def parse_iso_timestamp(value):
    pattern = r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        timestamp = datetime.fromisoformat(
            re.fullmatch(pattern, value.strip(), re.ASCII)[0]
        )
        return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    except (AttributeError, TypeError, ValueError, OverflowError):
        return None


def parse_epoch_seconds(seconds):
    try:
        return EPOCH + timedelta(seconds=seconds)
    except (TypeError, OverflowError):
        return None


def start_of_day(day):
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def start_of_month(timestamp):
    return date(timestamp.year, timestamp.month, 1)


def date_range(first_day, last_day):
    return [
        first_day + ONE_DAY * offset
        for offset in range((last_day - first_day).days + 1)
    ]


def clean_sku(sku):
    return None if sku is None else sku.strip().removesuffix(".0")


def sku_to_product_id(sku):
    return None if clean_sku(sku).lower() in ("", "nan") else clean_sku(sku)


def get_key(row, columns):
    return tuple(row[column] for column in columns.split())


def select_columns(row, columns):
    return {column: row[column] for column in columns.split()}


def sort_rows(rows, columns):
    return sorted(rows, key=lambda row: get_key(row, columns))


def group_rows(rows, columns):
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[get_key(row, columns)].append(row)
    return rows_by_key


def groups(rows, columns):
    """Group rows by the given columns and return a (key dict, rows) pair for each group."""
    return [
        (select_columns(group[0], columns), group)
        for group in group_rows(rows, columns).values()
    ]


def index_by_key(rows, columns):
    """Index rows by the given columns, keeping the last row for each key."""
    return {get_key(row, columns): row for row in rows}


def total(rows, column):
    return sum(row[column] or 0 for row in rows)


def distinct(rows, columns):
    return len({get_key(row, columns) for row in rows})
