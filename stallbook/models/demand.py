"""Forecast unit demand per product for inventory planning."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, unix_micros

from stallbook.functions.dates import MICROS_PER_DAY
from stallbook.functions.money import floor_divide
from stallbook.scratch import materialize
from stallbook.transforms.products import PRODUCT_KEY

_FEATURES = ["recent_units", "earlier_units", "recent_orders", "earlier_orders"]


def forecast_units(
    sales: DataFrame, cutoff: datetime, horizon_days: int, lookback_spans: int = 4
) -> DataFrame:
    """Forecast unit sales over the `horizon_days` from `cutoff`, for each product sold before the cutoff.

    Sales are bucketed into spans of one horizon, with span 0 starting at the cutoff. A single linear
    model for all products is trained to predict span -1 from the preceding spans, then applied to span 0.
    Order counts are included as features because a single bulk purchase is a poor predictor of demand.
    Features cover the last `lookback_spans` spans; increase it for steady but slow-moving products.
    `actual_units` holds any sales known so far in the forecast span, for evaluation.
    """
    if lookback_spans < 2:
        raise ValueError("A forecast needs at least two spans of history")
    elapsed_micros = unix_micros("created_at") - unix_micros(lit(cutoff))
    span = floor_divide(elapsed_micros, lit(horizon_days * MICROS_PER_DAY)).alias(
        "span"
    )
    sales_by_span = materialize(
        sales.groupBy(*PRODUCT_KEY, span).agg(
            F.sum("quantity").alias("units"), count("*").alias("orders")
        )
    )
    train_df, scoring_df = (
        _build_features(sales_by_span, target_span, lookback_spans)
        for target_span in (-1, 0)
    )
    forecast = (
        col("recent_units")
        if train_df.isEmpty()
        else _fit_weighted_least_squares(train_df)
    )
    return scoring_df.select(
        *PRODUCT_KEY,
        "recent_units",
        "actual_units",
        greatest(forecast, lit(0.0)).alias("forecast_units"),
    )


def _build_features(
    sales_by_span: DataFrame, target_span: int, lookback_spans: int
) -> DataFrame:
    """Return lag features and the units sold in `target_span`, for each product sold before that span."""

    def sum_over_spans(measure: str, first: int, last: int) -> Column:
        return expr(
            f"sum(IF(span BETWEEN {target_span + first} AND {target_span + last}, {measure}, 0))"
        )

    lag_features = [
        sum_over_spans(measure, first, last).alias(f"{prefix}_{measure}")
        for measure in ("units", "orders")
        for prefix, first, last in (
            ("recent", -1, -1),
            ("earlier", -lookback_spans, -2),
        )
    ]
    return (
        sales_by_span.groupBy(*PRODUCT_KEY)
        .agg(
            *lag_features,
            sum_over_spans("units", 0, 0).alias("actual_units"),
            F.min("span").alias("since"),
        )
        .where(col("since") < target_span)
    )


def _fit_weighted_least_squares(train_df: DataFrame) -> Column:
    """Fit the model and return its prediction expression. Weights offset count variance growing with the mean."""
    weight = 1 / (1 + F.abs("recent_units") + F.abs("earlier_units"))
    features_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    regression = LinearRegression(
        labelCol="actual_units", weightCol="weight", regParam=0.001, solver="normal"
    )
    model = regression.fit(features_df.withColumn("weight", weight))
    terms = (
        col(name) * float(coefficient)
        for name, coefficient in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
