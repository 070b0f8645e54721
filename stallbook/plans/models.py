"""Entry points that train and score machine learning models directly from a landing folder."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stallbook.channels import Shopee
from stallbook.models.charge_classes import predict_charge_classes
from stallbook.models.demand import forecast_units
from stallbook.models.pending_fees import estimate_fees
from stallbook.plans.common import build_landed_tables
from stallbook.reports.products import product_sales
from stallbook.sources.landing import Landing
from stallbook.transforms import billing


def learn_charge_classes(
    spark: SparkSession, folder: str, test_from: date = date(2026, 2, 1)
) -> DataFrame:
    """Return each labelled charge's rule-based class and the class predicted from its label text."""
    charges_df = billing.billing_charges(Landing(spark, folder))
    return predict_charge_classes(billing.classify(charges_df), test_from)


def estimate_pending_fees(
    spark: SparkSession,
    folder: str,
    test_from: datetime = datetime(2026, 2, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the predicted fee for every live Shopee order, with the actual fee for settled orders."""
    return estimate_fees(
        build_landed_tables(spark, folder), Shopee.channel_id, test_from
    )


def forecast_product_demand(
    spark: SparkSession,
    folder: str,
    cut_off: datetime = datetime(2026, 3, 1, tzinfo=timezone.utc),
    horizon_days: int = 28,
    history_spans: int = 4,
) -> DataFrame:
    """Return each product's forecast and actual units sold over the horizon after the cut-off."""
    return forecast_units(
        product_sales(build_landed_tables(spark, folder)),
        cut_off,
        horizon_days,
        history_spans,
    )
