"""Reconstruct the run-to-run change history that warehouse merges overwrite.

Every window is partitioned by order or listing, over data already reduced to one row per run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from stallbook.functions.money import to_money, or_zero
from stallbook.functions.text import valid_product_sku
from stallbook.operators.joins import skew_aware_join
from stallbook.operators.merge import keep_latest
from stallbook.sources.inputs import RUN_KEY
from stallbook.transforms.orders import POSITION_COLUMNS, ORDER_SNAPSHOT_KEY

CHANNEL_ORDER_KEY = ["tenant", "channel_id", "order_id"]
LISTING_KEY = ["tenant", "listing_id"]


def _assign_versions(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each key's consecutive runs with the same `value_col` into one row with a `version` number."""
    run_window = Window.partitionBy(*key_cols).orderBy("run_id")
    state = struct(value_col)
    return (
        df.withColumn("_changed", ~lag(state).over(run_window).eqNullSafe(state))
        .withColumn("version", count_if("_changed").over(run_window).cast("int"))
        .groupBy(*key_cols, "version", value_col)
        .agg(
            count("*").alias("runs_seen"),
            F.min("run_id").alias("run_id"),
            F.max("run_id").alias("last_run_id"),
        )
    )


def build_status_history(headers: DataFrame, runs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order status history. Each status is valid from the start of the run that first saw it."""
    version_window = Window.partitionBy(*CHANNEL_ORDER_KEY).orderBy("version")
    run_starts = runs.select(*RUN_KEY, col("started_at").alias("valid_from"))
    return skew_aware_join(
        _assign_versions(headers, CHANNEL_ORDER_KEY, "status"), run_starts, RUN_KEY
    ).select(
        *CHANNEL_ORDER_KEY,
        "version",
        "status",
        "runs_seen",
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        lead("version").over(version_window).isNull().alias("is_current"),
    )


def build_sku_history(listings: DataFrame) -> DataFrame:
    """Build each listing's SKU history, ignoring runs in which it had no valid SKU."""
    latest_per_run = (
        keep_latest(
            listings,
            [*LISTING_KEY, "run_id"],
            ["channel_id", *POSITION_COLUMNS, "line_no"],
        )
        .withColumn("sku", valid_product_sku("sku"))
        .where("sku IS NOT NULL")
    )
    return _assign_versions(latest_per_run, LISTING_KEY, "sku").select(
        *LISTING_KEY,
        "version",
        "sku",
        lag("sku")
        .over(Window.partitionBy(*LISTING_KEY).orderBy("version"))
        .alias("previous_sku"),
        col("run_id").alias("first_run_id"),
        "last_run_id",
    )


def find_fee_restatements(snapshots: DataFrame, fees: DataFrame) -> DataFrame:
    """Return the fees added, changed or removed by each reload of an order.

    Each fee is compared twice: as the new value against the order's previous run, and as the old
    value against its next run.
    """
    run_window = Window.partitionBy(*CHANNEL_ORDER_KEY).orderBy("run_id")
    adjacent_runs = snapshots.select(
        *ORDER_SNAPSHOT_KEY,
        lag("run_id").over(run_window).alias("before"),
        lead("run_id").over(run_window).alias("after"),
    )
    comparisons = stack(
        lit(2),
        "before",
        "run_id",
        lit(None),
        "amount",
        "run_id",
        "after",
        "amount",
        lit(None),
    ).alias("previous_run_id", "run_id", "old_amount", "new_amount")
    old_amount = col("old_amount")
    new_amount = col("new_amount")
    change_type = (
        when(old_amount.isNull(), "added")
        .when(new_amount.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        fees.join(adjacent_runs, ORDER_SNAPSHOT_KEY)
        .select(*CHANNEL_ORDER_KEY, "category", comparisons)
        .where("previous_run_id IS NOT NULL AND run_id IS NOT NULL")
        .groupBy(*CHANNEL_ORDER_KEY, "run_id", "category", "previous_run_id")
        .agg(
            F.max(old_amount).alias("old_amount"), F.max(new_amount).alias("new_amount")
        )
        .where(~old_amount.eqNullSafe(new_amount))
        .select(
            *CHANNEL_ORDER_KEY,
            "run_id",
            "category",
            "previous_run_id",
            change_type.alias("change"),
            old_amount,
            new_amount,
            to_money(or_zero(new_amount) - or_zero(old_amount)).alias("delta"),
        )
    )
