"""Marketplace fee reports."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    trunc,
    when,
)

from stallbook.channels import MARKETPLACES, ChannelRegistry
from stallbook.channels.base import COMMISSION, FREIGHT
from stallbook.functions.money import (
    floor_divide,
    to_money,
    money_sum,
    proportional_share,
    safe_divide,
)
from stallbook.operators.joins import skew_aware_join
from stallbook.operators.running import add_preceding_sums
from stallbook.reports.common import (
    compute_fee_totals,
    item_revenue,
    compute_item_totals,
    live_orders,
    with_totals,
)
from stallbook.scratch import materialize
from stallbook.transforms.orders import ORDER_KEY
from stallbook.transforms.periods import STORE_CHANNEL_KEY
from stallbook.warehouse.store import TableReader
from stallbook.warehouse.tables import FACT_FEE, FACT_ORDER_ITEM


def monthly_fees(
    tables: TableReader, channels: ChannelRegistry = MARKETPLACES
) -> DataFrame:
    """Aggregate fees by store, channel, month and category, with each category's share of the month."""
    month_total = F.sum("amount").over(Window.partitionBy(*STORE_CHANNEL_KEY, "month"))
    return (
        tables.read(FACT_FEE)
        .groupBy(
            *STORE_CHANNEL_KEY, trunc("fee_date", "month").alias("month"), "category"
        )
        .agg(
            channels.setting("name").alias("channel_name"),
            count("*").alias("fee_rows"),
            money_sum("amount").alias("amount"),
        )
        .withColumn("share", safe_divide(col("amount"), month_total))
    )


def allocate_item_fees(tables: TableReader) -> DataFrame:
    """Allocate each order's fees to its items pro rata by revenue, or evenly if none has revenue.

    Shares are differences of rounded running totals, so they sum exactly to the order's fees.
    """
    order_window = Window.partitionBy(*ORDER_KEY)
    running_window = order_window.orderBy("listing_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    revenue = col("revenue")
    fees = col("fee_amount")
    weight = when(
        F.max(revenue).over(order_window) > 0, greatest(revenue, lit(0))
    ).otherwise(1)
    running_weight = col("reached")
    total_weight = col("total")
    share = proportional_share(fees, running_weight, total_weight) - proportional_share(
        fees, running_weight - col("weight"), total_weight
    )
    return (
        with_totals(tables.read(FACT_ORDER_ITEM), compute_fee_totals(tables))
        .withColumn("revenue", item_revenue())
        .withColumn("weight", weight)
        .withColumns(
            {
                "reached": F.sum("weight").over(running_window),
                "total": F.sum("weight").over(order_window),
            }
        )
        .select(*ORDER_KEY, "listing_id", "revenue", to_money(share).alias("fee_share"))
        .withColumn("net_revenue", to_money(revenue - col("fee_share")))
    )


def shared_shipment_freight(shipping: DataFrame, fees: DataFrame) -> DataFrame:
    """Compute the freight booked in excess of cost for shipments shared by multiple orders.

    Expects each Mercado Livre order's latest shipping cost and fee ledger rows.
    """
    freight = fees.where(col("category") == FREIGHT).select(*ORDER_KEY, "amount")
    return (
        shipping.where("shipment_id IS NOT NULL")
        .join(freight, ORDER_KEY, "left")
        .groupBy("tenant", "shipment_id")
        .agg(
            count("*").alias("order_count"),
            F.min("order_id").alias("first_order_id"),
            to_money(F.max("shipping_cost")).alias("shipment_cost"),
            money_sum("amount").alias("booked_freight"),
        )
        .where("order_count > 1")
        .withColumn("excess", to_money(col("booked_freight") - col("shipment_cost")))
    )


def order_reconciliation(tables: TableReader) -> DataFrame:
    """Reconcile each live order's header, items and fees, returning one row per discrepancy."""
    checks = {
        "no_items": "item_rows = 0",
        "items_differ": "item_rows > 0 AND items_amount != goods_amount",
        "no_fees": "has_fees = 0",
        "fees_exceed_goods": "fee_amount > goods_amount",
    }
    issues = array_compact(
        array(*[when(expr(condition), name) for name, condition in checks.items()])
    )
    fees = compute_fee_totals(tables).withColumn("has_fees", lit(1))
    return with_totals(live_orders(tables), compute_item_totals(tables), fees).select(
        *ORDER_KEY,
        explode(issues).alias("issue"),
        "channel_id",
        "status",
        "goods_amount",
        "items_amount",
        "fee_amount",
    )


def commission_outliers(
    tables: TableReader, min_peers: int = 5, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Find orders whose commission rate exceeds `factor` times their store and channel's exact median.

    Rates are integer basis points, so the median is computed from a histogram without sorting orders.
    """
    commissions = tables.read(FACT_FEE).where(col("category") == COMMISSION)
    rate_bp = floor_divide(col("commission") * 10_000, col("goods_amount"))
    order_rates = materialize(
        live_orders(tables)
        .where("goods_amount > 0")
        .join(
            commissions.select(*ORDER_KEY, col("amount").alias("commission")), ORDER_KEY
        )
        .select(
            *ORDER_KEY,
            "channel_id",
            "goods_amount",
            "commission",
            rate_bp.alias("rate_bp"),
        )
    )
    histogram = order_rates.groupBy(*STORE_CHANNEL_KEY, "rate_bp").count()
    peer_counts = histogram.groupBy(*STORE_CHANNEL_KEY).agg(
        F.sum("count").alias("peers")
    )
    cumulative = add_preceding_sums(
        histogram, STORE_CHANNEL_KEY, ["rate_bp"], below=col("count")
    )
    medians = (
        skew_aware_join(
            cumulative,
            peer_counts.where(col("peers") >= min_peers),
            STORE_CHANNEL_KEY,
            "inner",
        )
        .where("2 * below < peers AND peers <= 2 * (below + count)")
        .select(*STORE_CHANNEL_KEY, col("rate_bp").alias("median_bp"), "peers")
    )
    is_outlier = col("rate_bp") > col("median_bp") * factor
    return skew_aware_join(order_rates, medians, STORE_CHANNEL_KEY, "inner", is_outlier)
