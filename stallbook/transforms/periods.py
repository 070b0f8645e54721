"""Resolve the time range of each run and derive its request windows and incremental cursors."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    regexp_substr,
    sequence,
    split,
    unix_micros,
    when,
)

from stallbook.channels import ChannelRegistry
from stallbook.functions.dates import (
    MICROS_PER_DAY,
    format_api_timestamp,
    day_end,
    day_start,
    shift_days,
    parse_strict_date,
    utc_day,
)
from stallbook.functions.money import floor_divide, or_zero
from stallbook.functions.text import strip
from stallbook.operators.frames import union_all
from stallbook.operators.joins import skew_aware_join
from stallbook.operators.running import add_preceding_max
from stallbook.sources.inputs import EXTRACT_RUNS, RUN_KEY
from stallbook.sources.landing import Landing

# Run modes: explicit date range, last N days, incremental from the cursor, or unparseable dates.
RANGE = "intervalo"
LOOKBACK = "retroativo"
INCREMENTAL = "incremental"
INVALID = "invalid"

DEFAULT_LOOKBACK_DAYS = 30
"""Days of ad and billing data that an incremental run reloads, since these have no cursor."""

WINDOW_DAYS = 15
"""The maximum date range that Shopee accepts in a single request."""

ALL_CHANNELS = 0
"""The `channel_id` of rows that cover every channel."""

STORE_CHANNEL_KEY = ["tenant", "channel_id"]


@dataclass(frozen=True)
class Period:
    """The time range of a load, with inclusive UTC start and end timestamps."""

    start: datetime
    end: datetime

    @classmethod
    def between(cls, first_day: str, last_day: str) -> Period:
        """Build a period from `first_day` 00:00:00 to `last_day` 23:59:59 UTC. Dates must be YYYY-MM-DD."""
        start_date = _parse_day(first_day)
        end_date = _parse_day(last_day)
        if start_date > end_date:
            raise ValueError(
                f"The period starts on {start_date}, after its end on {end_date}"
            )
        return cls(
            datetime.combine(start_date, time(), timezone.utc),
            datetime.combine(end_date, time(23, 59, 59), timezone.utc),
        )

    @classmethod
    def trailing(cls, days: int, as_of: datetime) -> Period:
        if days < 0:
            raise ValueError("The number of days must not be negative")
        end = as_of.astimezone(timezone.utc)
        return cls(end - timedelta(days=days), end)

    def has_instant(self, timestamp_col: str) -> Column:
        return col(timestamp_col).between(self.start, self.end)

    @property
    def days(self) -> tuple[date, date]:
        return self.start.date(), self.end.date()

    @property
    def billing_days(self) -> tuple[date, date]:
        """The start and end dates truncated to the first of the month, since billing is monthly."""
        return self.start.date().replace(day=1), self.end.date().replace(day=1)


def _parse_day(text: str) -> date:
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text.strip()):
        raise ValueError(f"Not a date written YYYY-MM-DD: {text!r}")
    return date.fromisoformat(text.strip())


def resolve_runs(runs: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each run's user-entered `period_choice` into a mode, order timestamp bounds and date bounds.

    'start,end' is a range, a number is a lookback in days, and anything else is incremental.
    Incremental runs have a null `order_from` because they start at each channel's cursor.
    """
    choice = col("period_choice")
    range_parts = split(choice, ",", 2)
    parsed_runs = runs.withColumns(
        {
            "first": parse_strict_date(strip(get(range_parts, 0))),
            "last": parse_strict_date(strip(get(range_parts, 1))),
            "days": regexp_substr(strip(choice), lit(r"\A[0-9]{1,4}\z")).cast("int"),
        }
    )
    is_range = isnotnull("first") & isnotnull("last")
    is_relative = ~coalesce(choice.contains(","), lit(False))

    def choose_by_mode(range_value: Column, relative_value: Column) -> Column:
        return when(is_range, range_value).when(is_relative, relative_value)

    run_date = utc_day("started_at")
    days = coalesce("days", lit(DEFAULT_LOOKBACK_DAYS))
    relative_mode = when(isnull("days"), INCREMENTAL).otherwise(LOOKBACK)
    return parsed_runs.select(
        "run_id",
        "tenant",
        choose_by_mode(lit(RANGE), relative_mode).otherwise(INVALID).alias("mode"),
        choose_by_mode(
            day_start("first"), shift_days("started_at", -col("days"))
        ).alias("order_from"),
        choose_by_mode(day_end("last"), col("started_at")).alias("order_to"),
        choose_by_mode(col("first"), date_sub(run_date, days)).alias("day_from"),
        choose_by_mode(col("last"), run_date).alias("day_to"),
        *extra_columns,
    )


def override_run_periods(landing: Landing, days: int | None) -> Landing:
    """Return the inputs with every logged run set to a lookback of `days`, or to incremental if None."""
    if days is not None and not 0 <= days <= 9999:
        raise ValueError("The number of days must lie between 0 and 9999")
    runs = landing.read(EXTRACT_RUNS).withColumn(
        "period_choice", lit(days).cast("string")
    )
    return landing.with_inputs({EXTRACT_RUNS: runs})


def filter_orders_in_period(
    order_records: DataFrame, runs: DataFrame, channels: ChannelRegistry
) -> DataFrame:
    """Keep the order records created within their resolved run's period, and add the run's mode."""
    first_load_start = shift_days(
        "order_to", -channels.setting("first_load_days").cast("int")
    )
    start = coalesce("order_from", first_load_start, "created_at")
    return (
        skew_aware_join(order_records, runs, RUN_KEY, "inner")
        .where(col("created_at").between(start, col("order_to")))
        .select(*RUN_KEY, "channel_id", "order_id", "created_at", "mode")
    )


def compute_order_cursors(
    orders: DataFrame, tenants: DataFrame, channels: ChannelRegistry
) -> DataFrame:
    """Compute the cursor for each store's next incremental load, per channel and across all channels."""
    channel_ids = lit([ALL_CHANNELS, *(channel.channel_id for channel in channels)])
    matches_channel = col("channel_id").isin(ALL_CHANNELS, col("own_channel"))
    return (
        union_all(
            [orders.select(*STORE_CHANNEL_KEY, "created_at"), tenants.select("tenant")]
        )
        .groupBy("tenant", col("channel_id").alias("own_channel"))
        .agg(count("created_at").alias("orders"), F.max("created_at").alias("newest"))
        .withColumn("channel_id", explode(channel_ids))
        .groupBy(*STORE_CHANNEL_KEY)
        .agg(
            or_zero(F.sum(when(matches_channel, col("orders")))).alias("order_rows"),
            F.max(when(matches_channel, col("newest"))).alias("last_created_at"),
        )
        .withColumn("cursor_text", format_api_timestamp("last_created_at"))
    )


def plan_pending_runs(
    runs: DataFrame, cursors: DataFrame, channels: ChannelRegistry
) -> DataFrame:
    """Return one row per resolved run and channel, with the `cursor` from before any of these runs.

    `floor` is the lower bound on order creation time. For an incremental run it is the cursor,
    falling back to the start of the channel's initial load, and then to null.
    """
    channel_ids = lit([channel.channel_id for channel in channels])
    first_load_start = shift_days(
        "order_to", -channels.setting("first_load_days").cast("int")
    )
    lower_bound = coalesce("order_from", "cursor", first_load_start).alias("floor")
    upper_bound = when(col("mode") != INCREMENTAL, col("order_to")).alias("end")
    return skew_aware_join(
        runs.withColumn("channel_id", explode(channel_ids)), cursors, STORE_CHANNEL_KEY
    ).select(*RUN_KEY, "channel_id", "mode", "cursor", lower_bound, upper_bound)


def compute_load_ranges(order_records: DataFrame, pending_runs: DataFrame) -> DataFrame:
    """Compute each pending run's `start` and `end` bounds and its latest eligible order time, `newest`.

    A null bound means unbounded, and a run with no output row loads nothing. Runs need not be
    replayed sequentially: a run with orders at or after its `floor` leaves the cursor at or after
    its latest order, so from the first such run onward the cursor is a running maximum.
    """
    latest_per_run = (
        skew_aware_join(
            order_records,
            pending_runs.where(col("mode") != INVALID),
            [*RUN_KEY, "channel_id"],
            "inner",
        )
        .where("`end` IS NULL OR created_at BETWEEN floor AND `end`")
        .groupBy(*pending_runs.columns)
        .agg(F.max("created_at").alias("newest"))
    )
    first_active_runs = (
        latest_per_run.where("floor IS NULL OR newest >= floor")
        .groupBy(*STORE_CHANNEL_KEY)
        .agg(F.min("run_id").alias("opening_run"))
    )
    active_runs = skew_aware_join(
        latest_per_run, first_active_runs, STORE_CHANNEL_KEY, "inner"
    ).where("run_id >= opening_run")
    incremental_start = when(col("mode") == INCREMENTAL, greatest("reached", "cursor"))
    return add_preceding_max(
        active_runs, STORE_CHANNEL_KEY, ["run_id"], reached=col("newest")
    ).select(
        *RUN_KEY,
        "channel_id",
        coalesce(incremental_start, "floor").alias("start"),
        "end",
        "newest",
    )


def compute_order_ranges(
    runs: DataFrame, order_records: DataFrame, first_load_days: int | None
) -> DataFrame:
    """Return each valid resolved run's order range. Incremental runs start at the latest order of earlier runs.

    `order_records` must belong to a single channel. With no earlier orders, a run looks back `first_load_days`.
    """
    latest_per_run = order_records.groupBy(*RUN_KEY).agg(
        F.max("created_at").alias("newest")
    )
    runs_with_cursor = add_preceding_max(
        runs.join(latest_per_run, RUN_KEY, "full"),
        ["tenant"],
        ["run_id"],
        cursor=col("newest"),
    )
    first_load_start = shift_days("order_to", -lit(first_load_days).cast("int"))
    return runs_with_cursor.where(col("mode") != INVALID).select(
        *RUN_KEY,
        coalesce("order_from", "cursor", first_load_start).alias("order_from"),
        "order_to",
    )


def split_forward_windows(ranges: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Split each order range into windows with shared boundaries. Only the last may be shorter than `days`.

    An empty or reversed range yields one window.
    """
    span_micros = unix_micros("order_to") - unix_micros("order_from")
    window_count = greatest(
        floor_divide(span_micros - 1, lit(days * MICROS_PER_DAY)) + 1, lit(1)
    )
    window_no = col("window_no")
    return ranges.withColumn(
        "window_no", explode(sequence(lit(1), window_count.cast("int")))
    ).select(
        "run_id",
        "window_no",
        "tenant",
        shift_days("order_from", (window_no - 1) * days).alias("window_from"),
        least(shift_days("order_from", window_no * days), "order_to").alias(
            "window_to"
        ),
    )


def split_backward_windows(runs: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Split each run's date range into disjoint windows aligned to its end date, numbered oldest first."""
    first_window_end = date_add("day_from", datediff("day_to", "day_from") % days)
    window_ends = sequence(first_window_end, "day_to", expr(f"INTERVAL {days} DAYS"))
    return (
        runs.where("day_from <= day_to")
        .select(
            *RUN_KEY, "day_from", posexplode(window_ends).alias("index", "window_to")
        )
        .select(
            "run_id",
            (col("index") + 1).alias("window_no"),
            "tenant",
            greatest(date_sub("window_to", days - 1), "day_from").alias("window_from"),
            "window_to",
        )
    )


def build_date_spine(runs: DataFrame) -> DataFrame:
    """Return one row per resolved run and `day` in its date range.

    The run log is small enough to be read by a single task, so it is repartitioned before the explode.
    """
    days = explode(sequence("day_from", "day_to")).alias("day")
    return runs.where("day_from <= day_to").repartition(*RUN_KEY).select(*RUN_KEY, days)
