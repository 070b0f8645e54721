"""Order load job shared by all channels: quarantine, validate, then merge into the five order tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, percentile_approx, struct

from stallbook.channels import MARKETPLACES, Channel, ChannelRegistry
from stallbook.jobs.backlog import Backlog
from stallbook.jobs.quarantine import quarantine_payloads, quarantine_responses
from stallbook.operators.frames import empty_frame, union_all
from stallbook.operators.joins import disable_broadcast
from stallbook.scratch import materialize, stage
from stallbook.session import run_in_background, run_concurrently
from stallbook.sources.inputs import RUN_KEY
from stallbook.sources.landing import Landing
from stallbook.transforms import quality
from stallbook.transforms.completeness import order_searches
from stallbook.transforms.orders import (
    CHANNEL_RUN_KEY,
    LOAD_SEQUENCE_COLUMNS,
    ORDER_KEY,
    VALID_PAYLOAD_CONDITION,
    OrderBatch,
    get_valid_payloads,
)
from stallbook.transforms.periods import Period
from stallbook.transforms.star import MaterializedTableReader
from stallbook.warehouse.children import build_order_scope, replacing_child_rows
from stallbook.warehouse.store import RowCountsByTable, Warehouse
from stallbook.warehouse.tables import (
    CONSTRAINT_REPORT,
    DETAIL_GAP_REPORT,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_LISTING,
    FACT_FEE,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    ORDER_SEARCHES,
    ORDER_TABLES,
    ORPHAN_REPORT,
    Table,
)

CHILD_TABLES = (FACT_ORDER_ITEM, FACT_FEE)


class OrderLoadResult(NamedTuple):
    """The loaded batch, which supplies listings to the product job, and its row counts per table."""

    batch: OrderBatch
    counts: RowCountsByTable


def load_orders(
    warehouse: Warehouse,
    landing: Landing,
    channels: ChannelRegistry = MARKETPLACES,
    period: Period | None = None,
) -> OrderLoadResult:
    """Load all landed orders for the given channels, or only those created in `period`.

    A period load reads from the parsed order tables, so it only parses bodies not already stored there.
    """
    warehouse = warehouse.counting()
    if period is None:
        with ingest_landed_orders(
            warehouse, landing, channels, loaded_whole=True
        ) as batch:
            load_batch(warehouse, batch)
    else:
        parse_new_orders(warehouse, landing, channels)
        batch = read_parsed_orders(warehouse, landing, channels, period).ready()
        load_batch(warehouse, batch)
    return OrderLoadResult(batch, warehouse.counts)


def parse_new_orders(
    warehouse: Warehouse, landing: Landing, channels: ChannelRegistry
) -> None:
    """Parse the runs with newly landed data into each channel's table (see `get_parsed_table`).

    Channels without feeds have no bodies to parse, so they only have their invalid payloads quarantined.
    """
    if export_channels := [channel for channel in channels if not channel.feeds]:
        quarantine_payloads(
            warehouse, OrderBatch.landed(landing, ChannelRegistry(*export_channels))
        )
    feed_channels = [channel for channel in channels if channel.feeds]
    backlog = feed_channels and Backlog.find(
        warehouse,
        landing,
        {
            f"parse orders {channel.channel_id}": channel.feeds
            for channel in feed_channels
        },
    )
    if not backlog:
        return

    def write_parsed_orders(channel: Channel, payloads: DataFrame) -> None:
        table = get_parsed_table(landing, type(channel))
        warehouse.replace(
            table,
            backlog.runs,
            channel.completed(payloads.where(VALID_PAYLOAD_CONDITION)),
        )

    with ingest_landed_orders(
        warehouse, backlog.landing, ChannelRegistry(*feed_channels)
    ) as batch:
        writes = [
            partial(write_parsed_orders, *channel_payloads)
            for channel_payloads in batch.matching(backlog.runs).payloads.items()
        ]
        run_concurrently(
            landing.spark,
            [*writes, partial(warehouse.upsert, ORDER_SEARCHES, order_searches(batch))],
        )
    backlog.settle()


def read_parsed_orders(
    warehouse: Warehouse,
    landing: Landing,
    channels: ChannelRegistry,
    period: Period | None = None,
) -> OrderBatch:
    """Read the order observations written by `parse_new_orders`, pruning partitions by store and period."""

    def read_payloads(channel: type[Channel]) -> DataFrame:
        if not channel.feeds:
            return get_valid_payloads(channel(landing))
        return landing.restrict(
            warehouse.read(
                get_parsed_table(landing, channel),
                landing.tenant,
                period and period.days,
            )
        )

    batch = OrderBatch(
        {channel(landing): read_payloads(channel) for channel in channels}
    )
    return batch if period is None else batch.where(period.has_instant("created_at"))


def get_parsed_table(landing: Landing, channel: type[Channel]) -> Table:
    """Return the table definition for a channel's valid, typed and enriched payloads, one row per observation."""
    empty_channel = channel(
        landing.with_inputs(
            {feed: empty_frame(landing.spark, feed.columns) for feed in channel.feeds}
        )
    )
    columns = dict(empty_channel.completed(empty_channel.payloads()).dtypes)
    return Table(
        f"parsed_orders_{channel.channel_id}",
        (*RUN_KEY, "order_id"),
        columns,
        dated_by="created_at",
    )


def refresh_store(
    warehouse: Warehouse,
    landing: Landing,
    store_name: str,
    channels: ChannelRegistry = MARKETPLACES,
) -> str:
    """Load all orders for one store, given its user-entered name, and return its tenant.

    An empty or unknown name is rejected. Other stores' input is not read, and since the tenant is
    part of every key, their rows don't change.
    """
    store_landing = landing.for_store(store_name)
    load_orders(warehouse, store_landing, channels)
    return store_landing.tenant


@contextmanager
def ingest_landed_orders(
    warehouse: Warehouse,
    landing: Landing,
    channels: ChannelRegistry,
    loaded_whole: bool = False,
) -> Iterator[OrderBatch]:
    """Parse the landed orders once and yield the batch, recording invalid or missing data in the background."""
    landing = landing.parsing_once()
    with run_in_background(
        landing.spark, *[channel(landing).side_responses for channel in channels]
    ):
        if loaded_whole:
            batch = OrderBatch.with_repeats(landing, channels).ready()
        else:
            batch = OrderBatch.landed(landing, channels).saved()

    def report_response_issues() -> None:
        report_detail_gaps(warehouse, batch)
        quarantine_responses(warehouse, landing, channels.feeds)

    with run_in_background(
        landing.spark,
        partial(quarantine_payloads, warehouse, batch),
        report_response_issues,
    ):
        yield batch


def load_batch(warehouse: Warehouse, batch: OrderBatch) -> None:
    """Validate a materialized batch, report its violations, and merge it into the order tables."""
    tables = MaterializedTableReader(batch, ORDER_TABLES)
    report_violations(warehouse, tables)
    _merge_order_tables(warehouse, batch, tables.rows, one_per_key=True)


def merge_batch(
    warehouse: Warehouse, batch: OrderBatch, tables: Sequence[Table]
) -> None:
    """Merge a materialized batch into a subset of the order tables, skipping validation."""

    def get_incoming_rows(table: Table) -> DataFrame:
        is_reused = table in CHILD_TABLES or (
            table is FACT_ORDER and warehouse.partitions(table)
        )
        return (
            materialize(table.conform(batch.incoming(table)))
            if is_reused
            else batch.incoming(table)
        )

    _merge_order_tables(
        warehouse, batch, {table: get_incoming_rows(table) for table in tables}
    )


def split_batch(batch: OrderBatch, count: int) -> list[OrderBatch]:
    """Split a materialized batch on run boundaries into at most `count` similarly sized batches, oldest first."""
    quantiles = [i / count for i in range(1, count)]
    boundaries = (
        batch.identities.agg(percentile_approx("run_id", quantiles)).first()[0]
        if quantiles
        else []
    )
    batches = []
    for last_run_id in sorted(set(boundaries or [])):
        batches.append(batch.where(col("run_id") <= last_run_id))
        batch = batch.where(col("run_id") > last_run_id)
    return [*batches, batch]


def report_violations(warehouse: Warehouse, tables: MaterializedTableReader) -> None:
    """Record rows that violate a primary key, not-null, length or foreign key constraint.

    These rows are still loaded: Parquet enforces no such constraints, and dropping them would lose sales.
    Only fees need a uniqueness check, since the other tables are already grouped by their keys.
    """
    violations = [
        quality.column_violations(table, df) for table, df in tables.rows.items()
    ]
    violations.append(quality.key_violations(FACT_FEE, tables.read(FACT_FEE)))
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.upsert, CONSTRAINT_REPORT, union_all(violations)),
            lambda: warehouse.upsert(
                ORPHAN_REPORT, quality.find_orphans(quality.foreign_keys(tables))
            ),
        ],
    )


def report_detail_gaps(warehouse: Warehouse, batch: OrderBatch) -> None:
    """Record orders that a run listed but received no details for, so they can be refetched."""
    for channel, payloads in batch.payloads.items():
        gaps = channel.detail_gaps(payloads)
        if gaps is not None:
            gaps = gaps.withColumn("channel_id", lit(channel.channel_id))
            runs = (
                gaps.select(*CHANNEL_RUN_KEY)
                .union(payloads.select(*CHANNEL_RUN_KEY))
                .distinct()
            )
            warehouse.replace(DETAIL_GAP_REPORT, runs, gaps)


def load_channels(
    warehouse: Warehouse, tenants: DataFrame, channels: ChannelRegistry
) -> None:
    """Upsert one channel dimension row per tenant and channel."""
    channel_ids = lit([channel.channel_id for channel in channels])
    tenant_channels = (
        tenants.select("tenant")
        .distinct()
        .withColumn("channel_id", explode(channel_ids))
    )
    warehouse.upsert(
        DIM_CHANNEL,
        tenant_channels.withColumn("channel_name", channels.setting("name")),
    )


def _merge_order_tables(
    warehouse: Warehouse,
    batch: OrderBatch,
    incoming: Mapping[Table, DataFrame],
    one_per_key: bool = False,
) -> None:
    """Upsert dimensions, then order headers, then replace the items and fees of the batch's orders.

    Parent tables are written first, so an interrupted load never leaves dangling foreign keys.
    """
    children = {table: incoming[table] for table in CHILD_TABLES if table in incoming}
    dimensions = [table for table in (DIM_CUSTOMER, DIM_LISTING) if table in incoming]
    upsert = partial(warehouse.upsert, one_per_key=one_per_key)
    with (
        replacing_child_rows(warehouse, *_drop_stale_orders(warehouse, batch, children))
        if children
        else nullcontext()
    ):
        run_concurrently(
            warehouse.spark,
            [partial(upsert, table, incoming[table]) for table in dimensions],
        )
        if FACT_ORDER in incoming:
            upsert(FACT_ORDER, incoming[FACT_ORDER])


def _drop_stale_orders(
    warehouse: Warehouse, batch: OrderBatch, children: Mapping[Table, DataFrame]
) -> tuple[DataFrame, Mapping[Table, DataFrame]]:
    """Return the batch's orders and child rows, excluding orders with a newer observation in the warehouse.

    Excluded orders keep their stored items and fees, so replaying an old run is safe.
    """
    orders = batch.latest.sightings
    if not warehouse.partitions(FACT_ORDER):
        return orders, children
    stored = disable_broadcast(
        warehouse.read_matching(FACT_ORDER, build_order_scope(orders)).select(
            *ORDER_KEY, "last_seen"
        )
    )
    stale_keys = stage(
        orders.join(stored, ORDER_KEY)
        .where(col("last_seen") > struct(*LOAD_SEQUENCE_COLUMNS))
        .select(*ORDER_KEY)
    )
    children = {
        table: df.join(stale_keys, ORDER_KEY, "left_anti")
        for table, df in children.items()
    }
    return orders.join(stale_keys, ORDER_KEY, "left_anti"), children
