"""Entry points for per-run order snapshots and the loads that merge them into the five order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from stallbook.channels import (
    MARKETPLACES,
    Channel,
    ChannelRegistry,
    MercadoLivre,
    Shopee,
)
from stallbook.channels.partner import Partner
from stallbook.jobs import incremental
from stallbook.jobs import orders as order_job
from stallbook.jobs.quarantine import quarantine_payloads
from stallbook.operators.frames import union_all
from stallbook.operators.joins import disable_broadcast
from stallbook.plans.common import (
    read_landed_orders,
    create_temp_warehouse,
    read_published_table,
)
from stallbook.reports import contents
from stallbook.reports.common import (
    compute_fee_totals,
    compute_item_totals,
    with_totals,
)
from stallbook.sources.inputs import EXTRACT_RUNS, RUN_KEY
from stallbook.sources.landing import Landing
from stallbook.transforms.orders import (
    ORDER_KEY,
    POSITION_COLUMNS,
    ORDER_SNAPSHOT_KEY,
    OrderBatch,
    consolidate_lines,
    get_valid_payloads,
    classify_payloads,
)
from stallbook.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_LISTING,
    FACT_FEE,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    ORDER_TABLES,
    Table,
)

_HEADER_COLUMNS = [
    "customer_id",
    "nickname",
    "created_at",
    "status",
    "goods_amount",
    "paid_amount",
]
_LEDGER_COLUMNS = [*RUN_KEY, "order_id", "category", "fee_id", "fee_date", "amount"]


def scan_order_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every landed payload as kept, duplicate or rejected, and quarantine the rejected ones."""
    batch = OrderBatch.with_repeats(Landing(spark, folder)).saved()
    quarantine_payloads(create_temp_warehouse(spark), batch)
    return classify_payloads(batch.identities).select(
        "channel_id", *POSITION_COLUMNS, *RUN_KEY, "order_id", "created_at", "outcome"
    )


def scan_ml_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost of every shipment that a run fetched, whether or not an order references it."""
    return MercadoLivre(Landing(spark, folder)).shipments()


def scan_shopee_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order IDs found by each run's Shopee search, with occurrence counts."""
    return Shopee(Landing(spark, folder)).listed_orders()


def scan_shopee_escrow(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buyer's total and the six fees for every settlement that a run fetched."""
    return Shopee(Landing(spark, folder)).settlements()


def _select_headers(channel: Channel) -> DataFrame:
    headers_df = channel.customers(channel.headers(get_valid_payloads(channel)))
    return headers_df.select(*RUN_KEY, "order_id", *_HEADER_COLUMNS, "origin")


def ml_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header and buyer of every ML order, for each run that fetched it."""
    return _select_headers(MercadoLivre(Landing(spark, folder)))


def shopee_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header and buyer of every Shopee order, for each run that fetched it."""
    return _select_headers(Shopee(Landing(spark, folder)))


def flatten_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Union both marketplaces' order lines, with quantity, price and listing details."""
    landing = Landing(spark, folder)
    channels = [MercadoLivre(landing), Shopee(landing)]
    lines_df = union_all(
        channel.listings(get_valid_payloads(channel)) for channel in channels
    )
    detail_cols = [
        "listing_id",
        "quantity",
        "unit_price",
        "sku",
        "title",
        "listing_type",
    ]
    return lines_df.where("listing_id IS NOT NULL").select(
        *ORDER_SNAPSHOT_KEY, "line_no", *POSITION_COLUMNS, *detail_cols
    )


def consolidate_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items of each order snapshot, merging lines for the same listing."""
    return consolidate_lines(read_landed_orders(spark, folder).lines)


def ml_shipping_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual shipping cost of every ML order, for each run that fetched it."""
    channel = MercadoLivre(Landing(spark, folder))
    shipping_costs_df = channel.with_shipping_cost(get_valid_payloads(channel))
    return shipping_costs_df.select(
        *RUN_KEY, "order_id", "shipment_id", "found", "shipping_cost"
    )


def ml_fee_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ML order's commission, freight and other fees, one row per run and category."""
    return read_landed_orders(spark, folder, MercadoLivre).fees.select(*_LEDGER_COLUMNS)


def shopee_fee_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Shopee order's settled fees, one row per run and category."""
    return read_landed_orders(spark, folder, Shopee).fees.select(*_LEDGER_COLUMNS)


def shopee_detail_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Shopee orders that a run listed but whose details are missing."""
    channel = Shopee(Landing(spark, folder))
    return channel.detail_gaps(channel.payloads())


def _load_and_merge_table(
    spark: SparkSession, folder: str, table: Table, *provenance_cols: str
) -> DataFrame:
    """Load the earlier runs into one order table, then merge in the later runs as a second batch."""
    warehouse = create_temp_warehouse(spark)
    for batch in order_job.split_batch(
        read_landed_orders(spark, folder).saved(), count=2
    ):
        order_job.merge_batch(warehouse, batch, [table])
    return read_published_table(warehouse, table, *provenance_cols)


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer dimension, keeping each buyer's latest nickname."""
    return _load_and_merge_table(spark, folder, DIM_CUSTOMER)


def upsert_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the listing dimension, keeping each listing's first channel and latest SKU, title and type."""
    return _load_and_merge_table(spark, folder, DIM_LISTING)


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the order table. A reload updates only status, paid amount and origin."""
    return _load_and_merge_table(spark, folder, FACT_ORDER)


def replace_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order item table. A reload replaces all of an order's items."""
    return _load_and_merge_table(spark, folder, FACT_ORDER_ITEM, "run_id")


def replace_order_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fee ledger. A reload replaces all of an order's fees."""
    return _load_and_merge_table(spark, folder, FACT_FEE)


def _load_channel(
    spark: SparkSession, folder: str, channel_cls: type[Channel]
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    order_job.load_orders(
        warehouse, Landing(spark, folder), ChannelRegistry(channel_cls)
    )
    summaries_df = contents.order_summaries(warehouse)
    return summaries_df.select(
        *ORDER_KEY, *_HEADER_COLUMNS, "item_rows", "units", "fee_amount"
    )


def load_ml_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order job for ML only and summarize each stored order."""
    return _load_channel(spark, folder, MercadoLivre)


def load_shopee_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order job for Shopee only and summarize each stored order."""
    return _load_channel(spark, folder, Shopee)


def load_custom_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Register the partner marketplace, load it with the standard order job, and summarize each order.

    Nicknames come from the orders rather than the customer dimension, where customer 0 is a
    placeholder for all unknown buyers.
    """
    registry = MARKETPLACES.register(Partner).only("partner")
    warehouse = create_temp_warehouse(spark)
    batch = order_job.load_orders(warehouse, Landing(spark, folder), registry).batch
    orders_df = warehouse.read(FACT_ORDER)
    order_job.load_channels(warehouse, orders_df, registry)
    enriched_df = orders_df.join(
        disable_broadcast(batch.customers.select(*ORDER_KEY, "nickname")), ORDER_KEY
    ).select(*ORDER_KEY, "channel_id", "customer_id", "nickname", "goods_amount")
    return with_totals(
        enriched_df, compute_item_totals(warehouse), compute_fee_totals(warehouse)
    )


def refresh_single_store(
    spark: SparkSession, folder: str, store_name: str | None = None
) -> DataFrame:
    """Load every store's first run, then all runs for one store, and return row counts per store.

    `store_name` defaults to the most recently extracted store.
    """
    landing = Landing(spark, folder)
    warehouse = create_temp_warehouse(spark)
    runs_df = landing.read(EXTRACT_RUNS)
    first_runs_df = runs_df.groupBy("tenant").agg(F.min("run_id").alias("run_id"))
    initial_batch = OrderBatch.with_repeats(landing).matching(first_runs_df).ready()
    order_job.merge_batch(warehouse, initial_batch, ORDER_TABLES)

    if store_name is None:
        store_name = runs_df.agg(max_by("store_name", "run_id")).first()[0]
    tenant = (
        None
        if store_name is None
        else order_job.refresh_store(warehouse, landing, store_name)
    )
    totals_df = contents.store_order_totals(warehouse, runs_df)
    is_refreshed = (col("tenant") == tenant).alias("refreshed")
    return totals_df.select("tenant", is_refreshed, *totals_df.columns[1:])


def load_orders_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order table incrementally, with each run taking only orders from its cursor onward."""
    warehouse = create_temp_warehouse(spark)
    incremental.load_new_orders(warehouse, Landing(spark, folder))
    orders_df = read_published_table(warehouse, FACT_ORDER, "last_seen.run_id")
    return orders_df.withColumnRenamed("run_id", "last_run_id")


def restate_lookback(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Load incrementally, then reprocess the lookback window and return its effect on each order."""
    landing = Landing(spark, folder)
    warehouse = create_temp_warehouse(spark)
    incremental.load_new_orders(warehouse, landing)
    return incremental.restate_orders(warehouse, landing, days)
