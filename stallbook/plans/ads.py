"""Entry points for advertising accounts, campaigns, metrics and the ad cost table."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs import ads as ad_job
from stallbook.plans.common import create_temp_warehouse, read_published_table
from stallbook.scratch import materialize
from stallbook.sources.inputs import AD_RESPONSES, RUN_KEY
from stallbook.sources.landing import Landing
from stallbook.transforms import ads
from stallbook.warehouse.tables import FACT_AD_COST


def ml_advertisers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run that requested its ML advertising account, with the account if one was found."""
    landing = Landing(spark, folder)
    requesting_runs_df = (
        landing.read(AD_RESPONSES)
        .where("endpoint = 'ml_advertisers'")
        .select(*RUN_KEY)
        .distinct()
    )
    advertisers_df = ads.extract_advertisers(
        ads.read_responses(landing, "ml_advertisers")
    )
    return requesting_runs_df.join(advertisers_df, RUN_KEY, "left").fillna(
        {"shape": "none"}
    )


def ad_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's advertising campaigns on both marketplaces."""
    responses_df = ads.read_responses(
        Landing(spark, folder), "ml_campaigns", "shopee_campaigns"
    )
    return ads.ml_campaigns(responses_df).unionByName(
        ads.shopee_campaigns(responses_df)
    )


def ml_ad_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize ML campaign and account metrics to one schema across response shapes and field names."""
    return ads.extract_ml_metrics(
        ads.read_responses(Landing(spark, folder), *ads.ML_METRIC_ENDPOINTS)
    )


def shopee_ad_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize Shopee campaign metrics to one schema across date formats and field names."""
    return ads.extract_shopee_metrics(
        ads.read_responses(Landing(spark, folder), "shopee_campaign_metrics")
    )


def shopee_ads_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals per run and Shopee campaign, before later runs overwrite earlier ones."""
    run_costs_df = ads.compute_shopee_run_costs(
        ads.read_responses(Landing(spark, folder), *ads.SHOPEE_ENDPOINTS)
    )
    return run_costs_df.select(
        *RUN_KEY, "metric_date", "campaign_id", "campaign_name", *ads.METRIC_COLUMNS
    )


def superseded_account_ad_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ML spend that a plain upsert would double-count at account and campaign level."""
    responses_df = materialize(
        ads.read_responses(Landing(spark, folder), *ads.ML_ENDPOINTS)
    )
    return ads.find_superseded_account_costs(ads.compute_ml_run_costs(responses_df))


def refresh_ml_ad_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ML advertising job and return the rows it stored."""
    warehouse = create_temp_warehouse(spark)
    ad_job.refresh_ml_ad_costs(warehouse, Landing(spark, folder))
    return read_published_table(warehouse, FACT_AD_COST).drop("channel_id")


def refresh_shopee_ad_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Shopee advertising job and return the rows it stored."""
    warehouse = create_temp_warehouse(spark)
    ad_job.refresh_shopee_ad_costs(warehouse, Landing(spark, folder))
    return read_published_table(warehouse, FACT_AD_COST).drop("channel_id")


def resume_ad_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill ML ad costs, stopping after the first batch and then resuming from the checkpoint."""
    landing = Landing(spark, folder)
    warehouse = create_temp_warehouse(spark)
    ad_job.backfill_ml_ad_costs(warehouse, landing, "full history", max_batches=1)
    ad_costs_df = ad_job.backfill_ml_ad_costs(warehouse, landing, "full history")
    return ad_costs_df.select(*FACT_AD_COST.columns, "batch_no").drop("channel_id")
