"""Command-line interface: run as `python -m stallbook <job> ...` or through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from stallbook.channels import MARKETPLACES
from stallbook.extract.client import Client
from stallbook.extract.fetch import fetch_responses, send_calls, unfinished_calls
from stallbook.jobs import (
    ads,
    audit,
    billing,
    incremental,
    orders,
    products,
    refresh,
    sync,
    upkeep,
)
from stallbook.reports import catalogue, contents, fees, profit, sales
from stallbook.reports import products as product_reports
from stallbook.session import build_session
from stallbook.sources import cost_files
from stallbook.sources.landing import Landing
from stallbook.streaming import costs, facts, responses
from stallbook.streaming.runner import TriggerConfig
from stallbook.transforms.completeness import gap_backfills
from stallbook.transforms.orders import OrderBatch
from stallbook.transforms.periods import DEFAULT_LOOKBACK_DAYS, Period
from stallbook.transforms.star import FilteredTableReader
from stallbook.warehouse import Warehouse, publish
from stallbook.warehouse.database import SqliteConnectionFactory
from stallbook.warehouse.store import RowCountsByTable, TableReader
from stallbook.warehouse.tables import ORDER_COVERAGE, STAR_SCHEMA

log = logging.getLogger(__name__)

REPORTS = {
    "table-totals": contents.table_totals,
    "completeness": lambda tables: tables.read(ORDER_COVERAGE),
    "gap-backfills": lambda tables: gap_backfills(tables.read(ORDER_COVERAGE)),
    "monthly-fees": fees.monthly_fees,
    "item-fee-shares": fees.allocate_item_fees,
    "reconciliation": fees.order_reconciliation,
    "commission-outliers": fees.commission_outliers,
    "sales": sales.sales_rollup,
    "order-values": sales.order_value_quantiles,
    "active-buyers": sales.active_buyers,
    "cohorts": sales.customer_cohorts,
    "rfm": sales.customer_rfm_scores,
    "margins": profit.order_margins,
    "profit": profit.monthly_profit,
    "campaigns": profit.campaign_returns,
    "ad-spend-share": profit.ad_spend_share,
    "costed-items": product_reports.get_live_items_with_cost,
    "uncosted-listings": product_reports.uncosted_listings,
    "abc": product_reports.abc_classes,
    "top-products": product_reports.monthly_top_products,
    "price-gaps": product_reports.price_gaps,
    "bought-together": product_reports.find_product_pairs,
    "sku-suggestions": catalogue.suggest_skus,
}
AUDITS = {
    "responses": audit.audit_responses,
    "constraints": audit.audit_constraints,
    "orphans": audit.audit_orphans,
}
STREAMS = {
    "responses": responses.stream_landed_responses,
    "feed-health": responses.stream_feed_health,
    "orders": facts.ORDERS.start,
    "fees": facts.FEES.start,
    "ad-costs": facts.AD_COSTS.start,
    "operating-costs": facts.OPERATING_COSTS.start,
    "cost-updates": costs.stream_cost_updates,
}


class CommandContext(argparse.Namespace):
    """Parsed arguments, with helpers to open the resources they refer to."""

    spark: SparkSession

    def open_landing(self) -> Landing:
        landing = Landing(self.spark, self.input, first_run_id=self.from_run)
        return landing if self.store is None else landing.for_store(self.store)

    def open_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse)

    def open_tables(self, date_range: Period | None = None) -> TableReader:
        return FilteredTableReader(self.open_warehouse(), self.store, date_range)

    def store_cost_lists(self) -> None:
        if self.cost_folder is not None:
            products.store_cost_lists(
                self.open_warehouse(), self.cost_folder, self.store
            )

    def deliver(self, df: DataFrame) -> None:
        if self.output is None:
            df.show(truncate=False)
        else:
            df.write.parquet(self.output)


def resolve_entry_point(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Resolve a 'module.function' name to a function in `stallbook.plans`."""
    try:
        return resolve_name(f"stallbook.plans.{name}")
    except AttributeError as error:
        raise ValueError(name) from error


def period(typed: str) -> Period:
    """Parse a period given as 'START,END' dates or as a number of days to look back from now."""
    if "," in typed:
        return Period.between(*typed.split(",", 1))
    return Period.trailing(int(typed), datetime.now(timezone.utc))


def parse_timestamp(typed: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(typed)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _log_counts(counts: RowCountsByTable) -> None:
    for name in sorted(counts.keys() & {table.name for table in STAR_SCHEMA}):
        stats = counts[name]
        log.info(
            "%s: %d rows received, %d written, %d deleted",
            name,
            stats["received"],
            stats["written"],
            stats["deleted"],
        )


def _raise_on_failures(outcome: refresh.Outcome) -> None:
    _log_counts(outcome.counts)
    outcome.raise_failures()


def _raise_on_unfinished_requests(requests: DataFrame) -> None:
    unfinished_df = unfinished_calls(requests)
    if not unfinished_df.isEmpty():
        unfinished_df.show(truncate=False)
        raise RuntimeError(
            f"{unfinished_df.count()} calls did not finish; the next fetch tries them again"
        )


def _refresh(call: CommandContext) -> None:
    """load orders, products, costs, ads and bills into the nine tables"""
    call.store_cost_lists()
    refresh_args = (call.spark, call.input, call.warehouse, call.store)
    if call.incremental:
        outcome = refresh.refresh_daily(
            *refresh_args, call.days, first_run_id=call.from_run
        )
    else:
        outcome = refresh.refresh_warehouse(
            *refresh_args, call.period, first_run_id=call.from_run
        )
    _raise_on_failures(outcome)


def _runs(call: CommandContext) -> None:
    """load each new run's orders and products in the mode that it asked for"""
    call.store_cost_lists()
    call.deliver(
        incremental.load_logged_runs(call.open_warehouse(), call.open_landing())
    )


def _backfill(call: CommandContext) -> None:
    """load the orders, ads and bills between two days"""
    outcome = refresh.backfill(
        call.open_warehouse(),
        call.open_landing(),
        call.start,
        call.end,
        with_products=call.with_products,
    )
    _raise_on_failures(outcome)


def _orders(call: CommandContext) -> None:
    """load the five order tables"""
    channels = MARKETPLACES.only(*call.channel) if call.channel else MARKETPLACES
    _log_counts(
        orders.load_orders(
            call.open_warehouse(), call.open_landing(), channels, call.period
        ).counts
    )


def _restate(call: CommandContext) -> None:
    """reload the orders of the trailing days"""
    restated_df = incremental.restate_orders(
        call.open_warehouse(),
        call.open_landing(),
        call.days,
        call.as_of,
        with_products=call.with_products,
    )
    restated_df.groupBy("action").count().show()


def _products(call: CommandContext) -> None:
    """merge sold products and apply the latest cost lists"""
    call.store_cost_lists()
    landing = call.open_landing()
    products.refresh_products(
        call.open_warehouse(), landing, OrderBatch.landed(landing).listings
    )


def _costs(call: CommandContext) -> None:
    """update product costs from the workbook and JSON list in each store's folder"""
    products.ingest_cost_folders(call.open_warehouse(), call.cost_folder, call.store)


def _bulk_costs(call: CommandContext) -> None:
    """update product costs from a folder of bulk price workbooks"""
    workbooks = cost_files.read_bulk_folder(call.spark, call.workbooks, call.store)
    products.apply_bulk_costs(call.open_warehouse(), workbooks)


def _ml_ads(call: CommandContext) -> None:
    """load ML ad costs"""
    _log_counts(
        ads.refresh_ml_ad_costs(call.open_warehouse(), call.open_landing(), call.period)
    )


def _shopee_ads(call: CommandContext) -> None:
    """load Shopee ad costs"""
    _log_counts(
        ads.refresh_shopee_ad_costs(
            call.open_warehouse(), call.open_landing(), call.period, call.zone
        )
    )


def _ad_backfill(call: CommandContext) -> None:
    """load ML ad costs 30 days at a time, resuming where it stopped"""
    ads.backfill_ml_ad_costs(call.open_warehouse(), call.open_landing(), call.name)


def _billing(call: CommandContext) -> None:
    """load monthly operating costs"""
    _log_counts(
        billing.refresh_operating_costs(
            call.open_warehouse(), call.open_landing(), call.period
        )
    )


def _stream(call: CommandContext) -> None:
    """keep tables current as files land"""
    trigger_config = TriggerConfig(call.every, call.files_per_batch)
    STREAMS[call.name](
        call.open_warehouse(), call.open_landing(), trigger_config
    ).awaitTermination()


def _report(call: CommandContext) -> None:
    """compute a report from the stored tables"""
    call.deliver(REPORTS[call.name](call.open_tables(call.period)))


def _audit(call: CommandContext) -> None:
    """check the landed data, and record the findings in the warehouse"""
    call.deliver(AUDITS[call.name](call.open_warehouse(), call.open_landing()))


def _query(call: CommandContext) -> None:
    """run an entry point of stallbook.plans straight on a landing folder"""
    call.deliver(call.function(call.spark, call.input))


def _fetch(call: CommandContext) -> None:
    """fetch and land the responses that logged runs still lack"""
    _raise_on_unfinished_requests(
        fetch_responses(call.open_landing(), Client(call.accounts), call.connections)
    )


def _sync(call: CommandContext) -> None:
    """fetch pending runs, and load what came into the nine tables"""
    pending_df = call.spark.read.parquet(call.pending)
    send = partial(send_calls, Client(call.accounts), call.connections)
    result = sync.sync_runs(
        call.spark, pending_df, send, call.input, call.warehouse, call.cost_folder
    )
    call.deliver(result.totals)
    _raise_on_failures(result.outcome)
    _raise_on_unfinished_requests(result.requests)


def _fold(call: CommandContext) -> None:
    """fold appended change rows, and print the folders that may now be deleted"""
    for folder in upkeep.compact_warehouse(call.open_warehouse(), call.min_loads):
        print(folder)


def _publish(call: CommandContext) -> None:
    """upsert the nine tables into each store's database"""
    if call.mysql is None:
        target = SqliteConnectionFactory(call.sqlite), publish.SQLITE
    else:
        target = call.mysql, publish.MYSQL
    publish.publish(call.open_tables(), *target, call.connections)


def build_parser() -> argparse.ArgumentParser:
    (
        input_opts,
        warehouse_opts,
        period_opts,
        cost_opts,
        product_opts,
        connection_opts,
        output_opts,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    input_opts.add_argument("--input", required=True, help="the landing folder")
    input_opts.add_argument(
        "--from-run", type=int, help="skip the input of earlier runs unread"
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the warehouse folder"
    )
    warehouse_opts.add_argument(
        "--store", help="one store's name; all stores by default"
    )
    period_opts.add_argument(
        "--period", type=period, help="DAYS or START,END; everything by default"
    )
    cost_opts.add_argument(
        "--cost-folder", help="first take in the cost lists in its folder per store"
    )
    product_opts.add_argument(
        "--with-products",
        action="store_true",
        help="then merge sold products and apply costs",
    )
    connection_opts.add_argument("--connections", type=int, default=8)
    output_opts.add_argument(
        "--output", help="a new Parquet folder; by default, show the first rows"
    )

    parser = argparse.ArgumentParser(prog="stallbook")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable[[CommandContext], None], *parents
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        command.set_defaults(run=handler)
        return command

    command = add_job("refresh", _refresh, input_opts, warehouse_opts, cost_opts)
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--period", type=period, help="DAYS or START,END; everything by default"
    )
    mode_group.add_argument(
        "--incremental", action="store_true", help="new runs only: orders by cursor"
    )
    command.add_argument(
        "--days",
        type=int,
        default=DEFAULT_LOOKBACK_DAYS,
        help="of ads and bills, if incremental",
    )
    add_job("runs", _runs, input_opts, warehouse_opts, cost_opts, output_opts)
    command = add_job("backfill", _backfill, input_opts, warehouse_opts, product_opts)
    command.add_argument("start")
    command.add_argument("end")
    add_job("orders", _orders, input_opts, warehouse_opts, period_opts).add_argument(
        "--channel", action="append"
    )
    command = add_job("restate", _restate, input_opts, warehouse_opts, product_opts)
    command.add_argument("--days", type=int, required=True)
    command.add_argument(
        "--as-of", type=parse_timestamp, help="each store's latest run by default"
    )
    add_job("products", _products, input_opts, warehouse_opts, cost_opts)
    add_job("costs", _costs, warehouse_opts).add_argument(
        "cost_folder", help="has a folder per store"
    )
    add_job("bulk-costs", _bulk_costs, warehouse_opts).add_argument(
        "workbooks", help="has a folder per store"
    )
    add_job("ml-ads", _ml_ads, input_opts, warehouse_opts, period_opts)
    add_job(
        "shopee-ads", _shopee_ads, input_opts, warehouse_opts, period_opts
    ).add_argument("--zone", default="UTC")
    add_job("ad-backfill", _ad_backfill, input_opts, warehouse_opts).add_argument(
        "name", help="names its progress"
    )
    add_job("billing", _billing, input_opts, warehouse_opts, period_opts)
    command = add_job("stream", _stream, input_opts, warehouse_opts)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )
    command.add_argument("--files-per-batch", type=int)
    add_job("report", _report, warehouse_opts, period_opts, output_opts).add_argument(
        "name", choices=REPORTS
    )
    add_job("audit", _audit, input_opts, warehouse_opts, output_opts).add_argument(
        "name", choices=AUDITS
    )
    command = add_job("query", _query, output_opts)
    command.add_argument(
        "function", type=resolve_entry_point, help="such as audit.fee_restatements"
    )
    command.add_argument("--input", required=True, help="the landing folder")
    command = add_job("fetch", _fetch, input_opts, connection_opts)
    command.add_argument("--store", help="one store's name; all stores by default")
    command.add_argument(
        "--accounts", type=resolve_name, required=True, metavar="MODULE:FUNCTION"
    )
    command = add_job("sync", _sync, cost_opts, connection_opts, output_opts)
    command.add_argument(
        "pending", help="a Parquet table of the runs to fetch and load"
    )
    command.add_argument("--input", required=True, help="the landing folder")
    command.add_argument("--warehouse", required=True, help="the warehouse folder")
    command.add_argument(
        "--accounts", type=resolve_name, required=True, metavar="MODULE:FUNCTION"
    )
    command = add_job("fold", _fold)
    command.add_argument("--warehouse", required=True, help="the warehouse folder")
    command.add_argument(
        "--min-loads",
        type=int,
        default=2,
        help="leave partitions with fewer loads alone",
    )
    target_group = add_job(
        "publish", _publish, warehouse_opts, connection_opts
    ).add_mutually_exclusive_group(required=True)
    target_group.add_argument("--sqlite", metavar="FOLDER")
    target_group.add_argument("--mysql", type=resolve_name, metavar="MODULE:FUNCTION")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    call = build_parser().parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    call.spark = SparkSession.getActiveSession() or build_session()
    call.run(call)
