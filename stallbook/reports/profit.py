"""Margin, profit and advertising efficiency reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    max_by,
    sequence,
    trunc,
    when,
)

from stallbook.functions.dates import utc_day, utc_month
from stallbook.functions.money import to_money, money_sum, or_zero, safe_divide
from stallbook.operators.frames import union_all
from stallbook.reports.common import (
    compute_fee_totals,
    is_cost_unusable,
    live_orders,
    get_items_with_cost,
    with_totals,
)
from stallbook.transforms.orders import ORDER_KEY
from stallbook.warehouse.store import TableReader
from stallbook.warehouse.tables import FACT_AD_COST, FACT_OPERATING_COST


def order_margins(tables: TableReader) -> DataFrame:
    """Compute each live order's margin: goods amount minus fees and product cost.

    `uncosted_units` counts the units with no usable cost, which cause the margin to be overstated.
    """
    order_costs = (
        get_items_with_cost(tables)
        .groupBy(*ORDER_KEY)
        .agg(
            money_sum("product_cost").alias("product_cost"),
            F.sum(when(is_cost_unusable(), col("quantity"))).alias("uncosted_units"),
        )
    )
    orders = live_orders(tables).select(
        *ORDER_KEY, "channel_id", "created_at", "goods_amount"
    )
    return (
        with_totals(orders, compute_fee_totals(tables), order_costs)
        .withColumn(
            "margin", to_money(expr("goods_amount - fee_amount - product_cost"))
        )
        .withColumn("margin_rate", safe_divide(col("margin"), col("goods_amount")))
    )


def monthly_profit(tables: TableReader) -> DataFrame:
    """Compute monthly profit per store, attributing fees and product costs to the order's month."""
    metric_month = trunc("metric_date", "month").alias("month")
    source_dfs = [
        order_margins(tables).withColumn("month", utc_month("created_at")),
        tables.read(FACT_AD_COST).select(
            "tenant", metric_month, col("cost").alias("ad_cost")
        ),
        tables.read(FACT_OPERATING_COST).select(
            "tenant", metric_month, col("amount").alias("operating_cost")
        ),
    ]
    amount_cols = [
        "goods_amount",
        "fee_amount",
        "product_cost",
        "ad_cost",
        "operating_cost",
    ]
    running_window = Window.partitionBy("tenant").orderBy("month")
    return (
        union_all(source_dfs)
        .groupBy("tenant", "month")
        .agg(
            count("order_id").alias("order_count"),
            *[money_sum(name).alias(name) for name in amount_cols],
        )
        .withColumn("profit", to_money(expr(" - ".join(amount_cols))))
        .withColumn("profit_to_date", to_money(F.sum("profit").over(running_window)))
    )


def campaign_returns(tables: TableReader) -> DataFrame:
    """Compute monthly totals and ratios per campaign, using its latest name in each month."""
    clicks, cost = col("clicks"), col("cost")
    month = trunc("metric_date", "month").alias("month")
    return (
        tables.read(FACT_AD_COST)
        .groupBy("tenant", "channel_id", "campaign_id", month)
        .agg(
            max_by("campaign_name", "metric_date").alias("campaign_name"),
            count("*").alias("days"),
            or_zero(F.sum("impressions")).alias("impressions"),
            or_zero(F.sum(clicks)).alias("clicks"),
            money_sum(cost).alias("cost"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "click_rate": safe_divide(clicks, col("impressions")),
                "cost_per_click": safe_divide(cost, clicks),
                "return_on_spend": safe_divide(col("revenue"), cost),
            }
        )
    )


def ad_spend_share(tables: TableReader) -> DataFrame:
    """Compute trailing 7- and 30-day ad spend as a share of sales, for every day of a store's history."""
    sales = live_orders(tables).select(
        "tenant", utc_day("created_at").alias("active"), "goods_amount"
    )
    ad_spend = tables.read(FACT_AD_COST).selectExpr(
        "tenant", "metric_date AS active", "cost AS ad_cost"
    )
    amount_cols = ["goods_amount", "ad_cost"]
    next_active_day = lead("active").over(
        Window.partitionBy("tenant").orderBy("active")
    )
    is_active_day = col("day") == col("active")

    def trailing_share(days: int) -> Column:
        trailing_window = (
            Window.partitionBy("tenant").orderBy("day").rowsBetween(1 - days, 0)
        )
        return safe_divide(
            F.sum("ad_cost").over(trailing_window),
            F.sum("goods_amount").over(trailing_window),
        )

    return (
        union_all([sales, ad_spend])
        .groupBy("tenant", "active")
        .agg(*[money_sum(name).alias(name) for name in amount_cols])
        .withColumn("quiet_until", coalesce(date_sub(next_active_day, 1), "active"))
        .withColumn("day", explode(sequence("active", "quiet_until")))
        .withColumns(
            {name: when(is_active_day, col(name)).otherwise(0) for name in amount_cols}
        )
        .select(
            "tenant",
            "day",
            *amount_cols,
            trailing_share(7).alias("share_7"),
            trailing_share(30).alias("share_30"),
        )
    )
