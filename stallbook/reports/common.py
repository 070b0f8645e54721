"""Star schema views shared by multiple reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stallbook.functions.money import to_money, money_sum, or_zero
from stallbook.functions.text import valid_product_sku
from stallbook.operators.joins import skew_aware_join, disable_broadcast
from stallbook.transforms.orders import ORDER_KEY, is_live
from stallbook.transforms.products import PRODUCT_KEY
from stallbook.warehouse.store import TableReader
from stallbook.warehouse.tables import (
    DIM_LISTING,
    DIM_PRODUCT,
    FACT_FEE,
    FACT_ORDER,
    FACT_ORDER_ITEM,
)


def item_revenue() -> Column:
    return to_money(col("quantity") * col("unit_price"))


def is_cost_unusable() -> Column:
    """Check whether the unit cost is unknown (null), never entered (0) or mistyped (negative)."""
    return or_zero("unit_cost") <= 0


def live_orders(tables: TableReader) -> DataFrame:
    """Return the orders that were not cancelled."""
    return tables.read(FACT_ORDER).where(is_live())


def get_known_buyer_orders(tables: TableReader) -> DataFrame:
    """Return live orders with a known buyer. All unknown buyers share customer ID 0."""
    return live_orders(tables).where("customer_id != 0")


def compute_fee_totals(tables: TableReader) -> DataFrame:
    """Compute `fee_amount` for each order that has fees."""
    return (
        tables.read(FACT_FEE)
        .groupBy(*ORDER_KEY)
        .agg(money_sum("amount").alias("fee_amount"))
    )


def compute_item_totals(tables: TableReader) -> DataFrame:
    """Compute `item_rows`, `units` and `items_amount` for each order that has items."""
    return (
        tables.read(FACT_ORDER_ITEM)
        .groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("item_rows"),
            F.sum("quantity").alias("units"),
            money_sum(item_revenue()).alias("items_amount"),
        )
    )


def with_totals(orders: DataFrame, *totals: DataFrame) -> DataFrame:
    """Left join per-order totals to `orders`, filling missing values with 0."""
    for totals_df in totals:
        measures = [name for name in totals_df.columns if name not in ORDER_KEY]
        orders = orders.join(disable_broadcast(totals_df), ORDER_KEY, "left").fillna(
            0, measures
        )
    return orders


def _map_listings_to_products(tables: TableReader) -> DataFrame:
    """Map each listing to its product ID (the normalized SKU), for joining items to products."""
    return tables.read(DIM_LISTING).select(
        *DIM_LISTING.key, valid_product_sku("sku").alias("product_id")
    )


def _join_items_to_listings(tables: TableReader, listings: DataFrame) -> DataFrame:
    items = tables.read(FACT_ORDER_ITEM).withColumn("revenue", item_revenue())
    return skew_aware_join(items, listings, DIM_LISTING.key)


def get_items_with_product(tables: TableReader) -> DataFrame:
    """Return all order items with `revenue` and `product_id` (null if there is no valid SKU)."""
    return _join_items_to_listings(tables, _map_listings_to_products(tables))


def get_items_with_cost(tables: TableReader) -> DataFrame:
    """Like `get_items_with_product`, plus the current `unit_cost` and the resulting `product_cost`."""
    costs = tables.read(DIM_PRODUCT).select(*PRODUCT_KEY, "unit_cost")
    items = _join_items_to_listings(
        tables, skew_aware_join(_map_listings_to_products(tables), costs, PRODUCT_KEY)
    )
    return items.withColumn(
        "product_cost", to_money(col("quantity") * or_zero("unit_cost"))
    )
