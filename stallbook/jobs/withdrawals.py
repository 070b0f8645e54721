"""Retract incrementally loaded order observations that a run no longer yields when reprocessed.

This happens when an earlier run arrives late and moves the cursor, or when a page gets a new response.
Merges cannot be reversed, so the affected rows are recomputed from the remaining parsed orders.
No response bodies are reparsed, and only the affected stores are read.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, inline

from stallbook.channels import MARKETPLACES, ChannelRegistry
from stallbook.channels.base import PAYLOAD_COLUMN_NAMES
from stallbook.jobs.orders import read_parsed_orders
from stallbook.operators.joins import skew_aware_join
from stallbook.scratch import stage
from stallbook.session import run_concurrently
from stallbook.sources.inputs import RUN_KEY, STORED_PRODUCTS
from stallbook.sources.landing import Landing
from stallbook.transforms import products
from stallbook.transforms.orders import ORDER_KEY, ORDER_SNAPSHOT_KEY, OrderBatch
from stallbook.transforms.products import PRODUCT_KEY
from stallbook.transforms.star import MaterializedTableReader
from stallbook.warehouse import Warehouse
from stallbook.warehouse.children import replace_order_facts
from stallbook.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_LISTING,
    DIM_PRODUCT,
    FACT_ORDER,
    ORDER_FACTS,
    TAKEN_ORDERS,
    Table,
)


def retract_dropped_observations(
    warehouse: Warehouse,
    landing: Landing,
    channels: ChannelRegistry,
    previously_loaded: DataFrame,
    batch: OrderBatch,
) -> None:
    """Retract observations in `previously_loaded` that are missing from `batch`, the merged reload of the same runs.

    Their `TAKEN_ORDERS` rows are deleted last, so an interrupted retraction is retried on the next load.
    """
    withdrawn = stage(
        previously_loaded.join(batch.sightings, PAYLOAD_COLUMN_NAMES, "left_anti")
    )
    all_channels = ChannelRegistry(
        *{
            channel.channel_id: channel for channel in (*MARKETPLACES, *channels)
        }.values()
    )
    history = read_parsed_orders(warehouse, landing.unrestricted(), all_channels)

    stale_product_keys = stage(
        _find_stale_products(warehouse, previously_loaded.select(*RUN_KEY), batch)
    )
    if not stale_product_keys.isEmpty():
        listings = history.matching(
            _get_active_observations(warehouse, stale_product_keys, withdrawn)
        ).listings
        _restate_products(warehouse, landing, stale_product_keys, listings)
    if withdrawn.isEmpty():
        return
    active_observations = _get_active_observations(warehouse, withdrawn, withdrawn)
    orders = (
        history.matching(withdrawn.select(*ORDER_KEY))
        .matching(active_observations)
        .ready()
    )
    replace_order_facts(
        warehouse, withdrawn, MaterializedTableReader(orders, ORDER_FACTS).rows
    )
    restate = partial(
        _restate_dimension, warehouse, withdrawn, history.matching(active_observations)
    )
    run_concurrently(
        warehouse.spark,
        [partial(restate, table) for table in (DIM_CUSTOMER, DIM_LISTING)],
    )
    warehouse.replace(TAKEN_ORDERS, withdrawn, TAKEN_ORDERS.empty(warehouse.spark))


def _get_active_observations(
    warehouse: Warehouse, stores: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Return the stores' unretracted observations, from `TAKEN_ORDERS` and from orders written by other loads."""
    stores = stores.select("tenant").distinct()
    loaded = warehouse.read_matching(TAKEN_ORDERS, stores).join(
        withdrawn, PAYLOAD_COLUMN_NAMES, "left_anti"
    )
    stored = warehouse.read_matching(FACT_ORDER, stores).select(
        *ORDER_KEY, inline(array("first_seen", "last_seen"))
    )
    return stage(
        loaded.select(*ORDER_SNAPSHOT_KEY).unionByName(
            stored.join(withdrawn, ORDER_SNAPSHOT_KEY, "left_anti")
        )
    )


def _restate_dimension(
    warehouse: Warehouse, withdrawn: DataFrame, standing: OrderBatch, table: Table
) -> None:
    """Recompute the dimension rows last seen in or after their store's earliest run with a retraction."""
    first_runs = withdrawn.groupBy("tenant").agg(F.min("run_id").alias("first_run"))
    stored = warehouse.read_matching(table, first_runs.select("tenant"))
    affected_rows = skew_aware_join(
        stored,
        first_runs,
        ["tenant"],
        "left_semi",
        expr("last_seen.run_id >= first_run"),
    )
    keys = stage(affected_rows.select(*table.key))
    warehouse.replace(
        table,
        keys,
        table.merged(
            skew_aware_join(standing.incoming(table), keys, table.key, "left_semi")
        ),
    )


def _find_stale_products(
    warehouse: Warehouse, runs: DataFrame, batch: OrderBatch
) -> DataFrame:
    """Return the keys of products whose first or last run is in `runs` but no longer has a sale of that product."""
    stored = warehouse.read_matching(DIM_PRODUCT, runs.select("tenant").distinct())
    product_runs = stored.select(
        *PRODUCT_KEY, explode(array("first_run_id", "run_id")).alias("run_id")
    )
    sold_products = products.consolidate_products(batch.listings)
    stale_products = skew_aware_join(
        product_runs, runs.distinct(), RUN_KEY, "left_semi"
    ).join(sold_products, [*RUN_KEY, "product_id"], "left_anti")
    return stale_products.select(*PRODUCT_KEY).distinct()


def _restate_products(
    warehouse: Warehouse, landing: Landing, keys: DataFrame, listings: DataFrame
) -> None:
    initial_products = products.build_initial_products(
        landing.read(STORED_PRODUCTS)
    ).join(keys, PRODUCT_KEY, "left_semi")
    sold_products = skew_aware_join(
        products.consolidate_products(listings), keys, PRODUCT_KEY, "left_semi"
    )
    warehouse.merge(
        DIM_PRODUCT,
        keys,
        partial(
            products.preserve_stored_costs,
            products.merge_products(initial_products, sold_products),
        ),
    )
