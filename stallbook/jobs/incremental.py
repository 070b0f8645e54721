"""Incremental order loads, driven by cursor or by each run's mode, and lookback restatement."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from stallbook.channels import MARKETPLACES, ChannelRegistry
from stallbook.functions.dates import shift_days
from stallbook.functions.money import money_sum
from stallbook.jobs.backlog import Backlog
from stallbook.jobs.orders import load_batch, parse_new_orders, read_parsed_orders
from stallbook.jobs.products import merge_sold_products, refresh_products
from stallbook.jobs.withdrawals import retract_dropped_observations
from stallbook.operators.frames import union_all
from stallbook.operators.joins import skew_aware_join, disable_broadcast
from stallbook.scratch import materialize, stage
from stallbook.session import run_in_background
from stallbook.sources.inputs import EXTRACT_RUNS, RUN_KEY
from stallbook.sources.landing import Landing
from stallbook.transforms import periods
from stallbook.transforms.completeness import covered_stretches
from stallbook.transforms.orders import CHANNEL_RUN_KEY, ORDER_KEY, OrderBatch
from stallbook.transforms.periods import STORE_CHANNEL_KEY
from stallbook.warehouse.children import build_order_scope
from stallbook.warehouse.store import RowCountsByTable, Warehouse
from stallbook.warehouse.tables import (
    DIM_PRODUCT,
    FACT_ORDER,
    LOADED_RUNS,
    ORDER_COVERAGE,
    ORDER_CURSOR,
    ORDER_SEARCHES,
    TAKEN_ORDERS,
    TAKEN_SPANS,
)


def load_new_orders(
    warehouse: Warehouse,
    landing: Landing,
    channels: ChannelRegistry = MARKETPLACES,
    with_products: bool = False,
) -> RowCountsByTable:
    """Incrementally load logged runs that are new or have new data, each starting from its cursor.

    There is one cursor per store and channel: the latest order creation time loaded by earlier
    runs. Orders and updates before the cursor are handled by `restate_orders`. Late-arriving
    responses rewind the cursor to their run, so the final tables match a single load of all runs
    regardless of arrival order, reruns or interruptions.
    """
    warehouse = warehouse.counting()

    def post_load(_: DataFrame, batch: OrderBatch) -> None:
        if with_products:
            merge_sold_products(warehouse, landing, batch.listings)

    runs = periods.override_run_periods(landing, days=None).read(EXTRACT_RUNS)
    _load_pending_runs(warehouse, landing, channels, runs, post_load)
    return warehouse.counts


def load_logged_runs(
    warehouse: Warehouse, landing: Landing, channels: ChannelRegistry = MARKETPLACES
) -> DataFrame:
    """Load each new run in its requested mode, then refresh its products and their costs.

    A lookback or range run loads the orders in its period and advances the cursor just like an
    incremental run. Returns the stored log of all loaded runs, with each run's payload count and
    the count and value of the orders and products first seen in that run.
    """

    def post_load(pending_runs: DataFrame, batch: OrderBatch) -> None:
        refresh_products(warehouse, landing, batch.listings)
        warehouse.upsert(
            LOADED_RUNS,
            materialize(_compute_run_totals(warehouse, pending_runs, batch)),
        )

    _load_pending_runs(
        warehouse, landing, channels, landing.read(EXTRACT_RUNS), post_load
    )
    return warehouse.read(LOADED_RUNS)


def restate_orders(
    warehouse: Warehouse,
    landing: Landing,
    days: int,
    as_of: datetime | None = None,
    channels: ChannelRegistry = MARKETPLACES,
    with_products: bool = False,
) -> DataFrame:
    """Reload the latest state of the orders created in the `days` up to `as_of`.

    `as_of` defaults to the start time of each store's latest run. If `with_products` is set, also
    run the product job on those orders. Returns the stored orders with the `action` taken on each:
    'inserted', 'changed', 'same' or 'untouched'.
    """
    if days < 0:
        raise ValueError("The number of days must not be negative")
    before = warehouse.read(FACT_ORDER)
    in_lookback = col("created_at").between(shift_days("as_of", -days), col("as_of"))
    parse_new_orders(warehouse, landing, channels)
    latest = read_parsed_orders(warehouse, landing, channels).latest
    recent = latest.transform(
        lambda df: _with_as_of(df, landing, as_of).where(in_lookback).drop("as_of")
    ).saved()
    restated = OrderBatch(recent.payloads, latest=recent)
    load_batch(warehouse, restated)
    if with_products:
        refresh_products(warehouse, landing, restated.listings)
    return _with_actions(before, warehouse.read(FACT_ORDER), restated.sightings)


def track_completeness(
    warehouse: Warehouse,
    landing: Landing,
    stores: DataFrame,
    channels: ChannelRegistry = MARKETPLACES,
) -> DataFrame:
    """Write and return the time intervals covered by the given stores' parsed order searches."""
    scope = _with_channels(stores.select("tenant").distinct(), channels)
    searches = materialize(warehouse.read_matching(ORDER_SEARCHES, scope))
    coverage = materialize(
        covered_stretches(landing.unrestricted().read(EXTRACT_RUNS), searches, channels)
    )
    warehouse.replace(ORDER_COVERAGE, scope, coverage)
    return coverage


def _load_pending_runs(
    warehouse: Warehouse,
    landing: Landing,
    channels: ChannelRegistry,
    runs: DataFrame,
    post_load: Callable[[DataFrame, OrderBatch], None],
) -> None:
    """Load each store's runs from its earliest pending one, then call `post_load` with the runs and their orders."""
    # Find the backlog before parsing, so a file that lands in between is not marked as processed without being parsed.
    feeds_by_job = {
        f"load orders {channel.channel_id}": channel.feeds for channel in channels
    }
    backlog = Backlog.find(warehouse, landing, feeds_by_job, runs)
    if not backlog:
        return
    with run_in_background(
        landing.spark, partial(parse_new_orders, warehouse, landing, channels)
    ):
        pending_runs = stage(
            _get_runs_to_reprocess(
                warehouse, backlog, periods.resolve_runs(runs), channels
            )
        )
        previously_loaded = stage(
            warehouse.read_matching(TAKEN_ORDERS, pending_runs.select(*CHANNEL_RUN_KEY))
        )

    with run_in_background(
        landing.spark,
        partial(track_completeness, warehouse, landing, pending_runs, channels),
    ) as [coverage_future]:
        parsed_orders = read_parsed_orders(
            warehouse, landing.from_run(backlog.landing.run_ranges[0][0]), channels
        )
        spans = materialize(
            periods.compute_load_ranges(parsed_orders.sightings, pending_runs)
        )
        batch = parsed_orders.transform(partial(_filter_to_spans, spans)).ready()
        # Record the observations before merging, so rows from an interrupted load can still be retracted.
        warehouse.upsert(TAKEN_ORDERS, batch.sightings)
        load_batch(warehouse, batch)
        if not previously_loaded.isEmpty():
            retract_dropped_observations(
                warehouse, landing, channels, previously_loaded, batch
            )
        post_load(pending_runs, batch)

    cursor_candidates = union_all(
        [
            pending_runs,
            spans.withColumnRenamed("newest", "cursor"),
            coverage_future.result(),
        ]
    )
    cursors = cursor_candidates.groupBy(*STORE_CHANNEL_KEY).agg(
        F.max("cursor").alias("cursor"),
        F.max("run_id").alias("last_run_id"),
        F.max("complete_until").alias("complete_until"),
    )
    with run_in_background(
        landing.spark,
        partial(
            warehouse.replace, TAKEN_SPANS, pending_runs.select(*CHANNEL_RUN_KEY), spans
        ),
    ):
        warehouse.upsert(ORDER_CURSOR, cursors)
    backlog.settle()


def _get_runs_to_reprocess(
    warehouse: Warehouse, backlog: Backlog, runs: DataFrame, channels: ChannelRegistry
) -> DataFrame:
    """Return each store's runs from its earliest backlog run onward, with cursors rewound to before that run."""
    first_runs = backlog.runs.groupBy("tenant").agg(F.min("run_id").alias("first_run"))
    prior_spans = skew_aware_join(
        warehouse.read(TAKEN_SPANS),
        first_runs,
        ["tenant"],
        "left_semi",
        expr("run_id < first_run"),
    )
    pending_runs = skew_aware_join(
        runs, first_runs, ["tenant"], "left_semi", expr("run_id >= first_run")
    )
    return periods.plan_pending_runs(
        pending_runs,
        prior_spans.groupBy(*STORE_CHANNEL_KEY).agg(F.max("newest").alias("cursor")),
        channels,
    )


def _with_channels(df: DataFrame, channels: ChannelRegistry) -> DataFrame:
    return df.withColumn(
        "channel_id", explode(lit([channel.channel_id for channel in channels]))
    )


def _filter_to_spans(spans: DataFrame, payloads: DataFrame) -> DataFrame:
    created_at = col("created_at")
    in_span = created_at.between(
        coalesce("start", created_at), coalesce("end", created_at)
    )
    return skew_aware_join(payloads, spans, CHANNEL_RUN_KEY, "left_semi", in_span)


def _compute_run_totals(
    warehouse: Warehouse, pending_runs: DataFrame, batch: OrderBatch
) -> DataFrame:
    """Aggregate load metrics per run. Stored rows record their first run, so a rerun gives the same totals."""
    orders = warehouse.read_matching(FACT_ORDER, build_order_scope(batch.sightings))
    products = warehouse.read_matching(
        DIM_PRODUCT, pending_runs.selectExpr("tenant", "run_id AS first_run_id")
    )
    metric_inputs = [
        pending_runs.select(*RUN_KEY, "mode"),
        batch.sightings.select(*RUN_KEY, "position"),
        orders.select("tenant", "first_seen.run_id", "order_id", "goods_amount"),
        products.selectExpr(
            "tenant", "first_run_id AS run_id", "product_id", "unit_cost"
        ),
    ]
    return (
        union_all(metric_inputs)
        .groupBy(*RUN_KEY)
        .agg(
            F.max("mode").alias("mode"),
            count("position").alias("taken"),
            count("order_id").alias("new_orders"),
            money_sum("goods_amount").alias("new_goods_amount"),
            count("product_id").alias("new_products"),
            money_sum("unit_cost").alias("new_unit_costs"),
        )
        .where("mode IS NOT NULL")
    )


def _with_as_of(
    observations: DataFrame, landing: Landing, as_of: datetime | None
) -> DataFrame:
    if as_of is not None:
        return observations.withColumn("as_of", lit(as_of))
    latest_run_starts = (
        landing.read(EXTRACT_RUNS)
        .groupBy("tenant")
        .agg(F.max("started_at").alias("as_of"))
    )
    return skew_aware_join(observations, latest_run_starts, ["tenant"], "inner")


def _with_actions(
    before: DataFrame, after: DataFrame, restated: DataFrame
) -> DataFrame:
    state = struct("status", "paid_amount")
    action = (
        when(isnull("run_id"), "untouched")
        .when(isnull("state_before"), "inserted")
        .when(col("state_before") == state, "same")
        .otherwise("changed")
    )
    return (
        after.join(
            disable_broadcast(restated.select(*ORDER_KEY, "run_id")), ORDER_KEY, "left"
        )
        .join(
            disable_broadcast(before.select(*ORDER_KEY, state.alias("state_before"))),
            ORDER_KEY,
            "left",
        )
        .select(*FACT_ORDER.columns, action.alias("action"))
    )
