"""Entry points for billing periods, charges and the operating cost table."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs import billing as billing_job
from stallbook.plans.common import create_temp_warehouse, read_published_table
from stallbook.scratch import materialize
from stallbook.sources.landing import Landing
from stallbook.transforms import billing
from stallbook.warehouse.tables import FACT_OPERATING_COST


def scan_billing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw billing period keys that ML listed for each run."""
    return billing.get_official_period_keys(Landing(spark, folder))


def select_billing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the billing periods that each run loads."""
    return billing.select_periods(Landing(spark, folder))


def billing_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the charges for each run's billing periods from the summary, falling back to the details."""
    return billing.billing_charges(Landing(spark, folder))


def classify_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each charge's operating cost type, if any, and its absolute amount."""
    return billing.classify(billing_charges(spark, folder)).selectExpr(
        "fetch_seq",
        "position",
        *billing.BILL_KEY,
        "cost_type",
        "matched_by",
        "cost AS amount"
    )


def monthly_operating_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount per run, bill and cost type, before later runs overwrite earlier ones."""
    return FACT_OPERATING_COST.conform(billing.run_costs(Landing(spark, folder)))


def operating_cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each billing run's totals by operating cost type."""
    return billing.compute_run_totals(billing.run_costs(Landing(spark, folder)))


def unclassified_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the charges that match no classification rule, to help extend the rules."""
    return billing.summarize_unclassified_charges(
        materialize(billing.classify(billing_charges(spark, folder)))
    )


def refresh_operating_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the billing job and return the rows it stored, each with its source run ID."""
    warehouse = create_temp_warehouse(spark)
    billing_job.refresh_operating_costs(warehouse, Landing(spark, folder))
    return read_published_table(warehouse, FACT_OPERATING_COST, "run_id")
