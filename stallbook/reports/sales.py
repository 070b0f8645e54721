"""Sales and customer reports computed from order headers only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    nullifzero,
    percentile_approx,
    unix_date,
    when,
)

from stallbook.functions.dates import format_month, utc_day, utc_month
from stallbook.functions.money import floor_divide, to_money, money_sum, safe_divide
from stallbook.operators.joins import skew_aware_join
from stallbook.operators.running import add_preceding_sums
from stallbook.reports.common import get_known_buyer_orders, live_orders
from stallbook.scratch import materialize
from stallbook.transforms.orders import is_live
from stallbook.transforms.periods import ALL_CHANNELS
from stallbook.warehouse.store import TableReader
from stallbook.warehouse.tables import FACT_ORDER

ALL_TIME = "all"
CUSTOMER_KEY = ["tenant", "customer_id"]


def sales_rollup(tables: TableReader) -> DataFrame:
    """Roll up orders, amounts and exact distinct buyers by day, month and all time, per channel and overall.

    Cancelled orders are counted only in `order_count` and `cancelled`.
    """
    is_live_order = is_live()
    orders = tables.read(FACT_ORDER).withColumn("day", utc_day("created_at"))
    orders = orders.withColumn("month", format_month(col("day")))
    grouping_sets = [
        ["tenant", *channel_cols, *period_cols]
        for channel_cols in (["channel_id"], [])
        for period_cols in (["day"], ["month"], [])
    ]
    return (
        orders.groupingSets(grouping_sets, "tenant", "channel_id", "day", "month")
        .agg(
            count("*").alias("order_count"),
            count_if(~is_live_order).alias("cancelled"),
            money_sum(when(is_live_order, col("goods_amount"))).alias("goods_amount"),
            money_sum(when(is_live_order, col("paid_amount"))).alias("paid_amount"),
            count_distinct(when(is_live_order, nullifzero("customer_id"))).alias(
                "buyers"
            ),
        )
        .select(
            "tenant",
            coalesce("channel_id", lit(ALL_CHANNELS)).alias("channel_id"),
            coalesce(col("day").cast("string"), "month", lit(ALL_TIME)).alias("period"),
            "order_count",
            "cancelled",
            "goods_amount",
            "paid_amount",
            "buyers",
            safe_divide(col("goods_amount"), expr("order_count - cancelled")).alias(
                "average_order"
            ),
        )
    )


def order_value_quantiles(tables: TableReader, accuracy: int = 2000) -> DataFrame:
    """Approximate the p50, p90 and p99 order value, with a relative rank error of at most 1/`accuracy`."""
    periods = array(format_month(utc_day("created_at")), lit(ALL_TIME))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        live_orders(tables)
        .withColumn("period", explode(periods))
        .groupBy("tenant", "channel_id", "period")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("goods_amount", list(quantiles.values()), accuracy).alias(
                "values"
            ),
        )
        .withColumns(
            {name: col("values")[index] for index, name in enumerate(quantiles)}
        )
        .drop("values")
    )


def active_buyers(tables: TableReader, sketch_bits: int = 14) -> DataFrame:
    """Compute trailing 30-day orders and approximate distinct buyers for each day with a sale.

    Buyers are pre-aggregated into daily HyperLogLog sketches, so the window merges only one row per day.
    """
    trailing_window = (
        Window.partitionBy("tenant").orderBy(unix_date("day")).rangeBetween(-29, 0)
    )
    return (
        get_known_buyer_orders(tables)
        .groupBy("tenant", utc_day("created_at").alias("day"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", sketch_bits).alias("seen"),
        )
        .select(
            "tenant",
            "day",
            F.sum("orders").over(trailing_window).alias("orders_30d"),
            hll_sketch_estimate(hll_union_agg("seen").over(trailing_window)).alias(
                "buyers_30d"
            ),
        )
    )


def customer_cohorts(tables: TableReader) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-purchase month."""
    cohort_key = ["tenant", "cohort_month"]
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(*cohort_key))
    return (
        get_known_buyer_orders(tables)
        .groupBy(*CUSTOMER_KEY, utc_month("created_at").alias("month"))
        .agg(count("*").alias("orders"), F.sum("goods_amount").alias("goods"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*CUSTOMER_KEY))
        )
        .groupBy(
            *cohort_key,
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            money_sum("goods").alias("goods_amount"),
        )
        .select(
            *cohort_key,
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "order_count",
            "goods_amount",
        )
        .withColumn(
            "retention", safe_divide(col("active_customers"), col("cohort_size"))
        )
    )


def customer_rfm_scores(tables: TableReader) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the share of the store's customers with a strictly lower value.

    The three measures are unpivoted and ranked together, as one table of distinct values and counts.
    """
    customers = materialize(
        get_known_buyer_orders(tables)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            unix_date(utc_day(F.max("created_at"))).alias("recency"),
            count("*").alias("frequency"),
            money_sum("goods_amount").alias("spend"),
        )
    )
    measures = ["recency", "frequency", "spend"]
    unpivoted = customers.unpivot(CUSTOMER_KEY, measures, "measure", "value")
    value_key = ["tenant", "measure", "value"]
    ranked = add_preceding_sums(
        unpivoted.groupBy(*value_key).count(),
        value_key[:2],
        ["value"],
        worse=col("count"),
    )
    store_stats = customers.groupBy("tenant").agg(
        count("*").alias("customers"), F.max("recency").alias("last_day")
    )
    score = (floor_divide(col("worse") * 5, col("customers")) + 1).cast("int")
    scores = skew_aware_join(ranked, store_stats, ["tenant"]).select(
        *value_key, "last_day", score.alias("score")
    )
    return (
        skew_aware_join(unpivoted, scores, value_key)
        .groupBy(*CUSTOMER_KEY, "last_day")
        .agg(
            *[
                F.max(when(col("measure") == measure, col(col_name))).alias(
                    f"{measure}_{col_name}"
                )
                for measure in measures
                for col_name in ("value", "score")
            ]
        )
        .select(
            *CUSTOMER_KEY,
            (col("last_day") - col("recency_value")).cast("int").alias("recency_days"),
            col("frequency_value").cast("bigint").alias("order_count"),
            to_money(col("spend_value")).alias("spend"),
            *[f"{measure}_score" for measure in measures],
        )
    )
