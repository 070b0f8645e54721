"""Entry points for run periods, incremental cursors and request windows."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.channels import MARKETPLACES, Shopee
from stallbook.plans.common import read_landed_orders
from stallbook.scratch import materialize
from stallbook.sources.inputs import EXTRACT_RUNS
from stallbook.sources.landing import Landing
from stallbook.transforms import ads, completeness, periods
from stallbook.warehouse.tables import FACT_ORDER


def resolve_run_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each run's tenant, mode and time bounds from its raw input parameters."""
    return periods.resolve_runs(Landing(spark, folder).read(EXTRACT_RUNS))


def filter_order_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed orders that fall within their run's requested period."""
    snapshots_df = read_landed_orders(spark, folder).sightings
    return periods.filter_orders_in_period(
        snapshots_df, resolve_run_periods(spark, folder), MARKETPLACES
    )


def order_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cursor for each store's next incremental load, per channel and overall."""
    orders_df = read_landed_orders(spark, folder).read(FACT_ORDER)
    return periods.compute_order_cursors(
        orders_df, Landing(spark, folder).read(EXTRACT_RUNS), MARKETPLACES
    )


def track_order_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contiguous time intervals for which orders were fetched, per store and channel."""
    searches_df = materialize(
        completeness.order_searches(read_landed_orders(spark, folder))
    )
    return completeness.covered_stretches(
        Landing(spark, folder).read(EXTRACT_RUNS), searches_df
    )


def plan_gap_backfills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date-range runs needed to backfill the gaps in each store's order coverage."""
    return completeness.gap_backfills(track_order_completeness(spark, folder))


def order_fetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's 15-day request windows for Shopee orders."""
    snapshots_df = read_landed_orders(spark, folder, Shopee).sightings
    runs_df = resolve_run_periods(spark, folder)
    return periods.split_forward_windows(
        periods.compute_order_ranges(runs_df, snapshots_df, Shopee.first_load_days)
    )


def ad_fetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's 15-day request windows for Shopee ads, counting the campaigns with a response."""
    windows_df = periods.split_backward_windows(resolve_run_periods(spark, folder))
    responses_df = ads.read_responses(Landing(spark, folder), "shopee_campaign_metrics")
    return ads.compute_window_coverage(windows_df, responses_df)


def ad_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the runs that requested ML ad metrics and those that received any, per store and day."""
    date_spine_df = periods.build_date_spine(resolve_run_periods(spark, folder))
    return ads.compute_day_coverage(
        date_spine_df,
        ads.read_responses(Landing(spark, folder), *ads.ML_METRIC_ENDPOINTS),
    )
