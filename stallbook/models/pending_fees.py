"""Estimate fees for unsettled orders so that margins are not overstated."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, regr_slope, try_divide, when

from stallbook.functions.money import or_zero
from stallbook.operators.joins import skew_aware_join
from stallbook.reports.common import compute_fee_totals, live_orders
from stallbook.scratch import materialize
from stallbook.transforms.orders import ORDER_KEY
from stallbook.warehouse.store import TableReader

STORE_PRIOR_ORDERS = 5
"""Shrinkage prior: the number of settled orders at which a store's own fee level gets 50% weight."""


def estimate_fees(
    tables: TableReader, channel_id: int, test_from: datetime
) -> DataFrame:
    """Predict the total fee of a channel's live orders, training on those before `test_from`.

    Fees are roughly a fixed freight charge plus a percentage of the goods amount, so one linear
    regression is fitted across all stores. Predictions are then scaled per store by the relative
    residual of its settled fees.
    """
    split = (
        when(isnull("actual_fee"), "pending")
        .when(col("created_at") < test_from, "train")
        .otherwise("test")
    )
    orders = materialize(
        live_orders(tables)
        .where(col("channel_id") == channel_id)
        .join(
            compute_fee_totals(tables).withColumnRenamed("fee_amount", "actual_fee"),
            ORDER_KEY,
            "left",
        )
        .select(
            *ORDER_KEY,
            split.alias("split"),
            "actual_fee",
            or_zero("goods_amount").alias("goods")
        )
    )
    train_df = orders.where("split = 'train'")
    slope, mean_goods, mean_fee = (
        float(value or 0)
        for value in train_df.agg(
            regr_slope("actual_fee", "goods"), avg("goods"), avg("actual_fee")
        ).first()
    )
    baseline_fee = (col("goods") - mean_goods) * slope + mean_fee

    store_weight = count("*") / (count("*") + STORE_PRIOR_ORDERS)
    relative_residual = try_divide(
        F.sum(col("actual_fee") - baseline_fee), F.sum(F.abs(baseline_fee))
    )
    store_markups = train_df.groupBy("tenant").agg(
        (store_weight * relative_residual).alias("markup")
    )
    predicted_fee = (baseline_fee * (1 + or_zero("markup"))).alias("predicted_fee")
    return skew_aware_join(orders, store_markups, ["tenant"]).select(
        *ORDER_KEY, "split", "actual_fee", predicted_fee
    )
