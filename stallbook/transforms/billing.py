"""Derive operating costs (storage, collection, returns and affiliates) from ML's monthly bills."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    months_between,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    trunc,
    upper,
    when,
)

from stallbook.functions import loose_json as js
from stallbook.functions.dates import parse_strict_date
from stallbook.functions.money import money_sum, or_zero
from stallbook.functions.text import normalize_name, strip
from stallbook.operators.joins import skew_aware_join, disable_broadcast
from stallbook.sources.inputs import BILLING_RESPONSES, EXTRACT_RUNS, RUN_KEY
from stallbook.sources.landing import Landing
from stallbook.sources.responses import get_latest_responses
from stallbook.transforms.periods import resolve_runs

# Charge type codes for each cost type.
TYPE_CODES = {
    "ARMAZENAMENTO_FULL": ("STORAGE",),
    "COLETA_FULL": ("FULFILLMENT",),
    "DEVOLUCAO": ("RETURN",),
    "CUSTO_AFILIADO": (
        "AFFILIATES",
        "PADS_AFFILIATES",
        "AFFILIATE_PROGRAM",
        "PRODUCT_ADS_AFFILIATES",
    ),
}

# Keywords for each cost type, matched against the lower-cased label. Earlier cost types take precedence.
LABEL_KEYWORDS = {
    "ARMAZENAMENTO_FULL": ("storage", "armazenamento", "almacenamiento"),
    "COLETA_FULL": ("fulfillment", "inbound", "coleta"),
    "DEVOLUCAO": ("return", "devolução", "devolucion", "devolucao"),
    "CUSTO_AFILIADO": ("afiliado", "affiliate", "porcentagem de parceria"),
}

BILL_KEY = [*RUN_KEY, "period"]


@cache
def _parse_period_keys() -> Column:
    schema = "array<struct<period: struct<key: variant>>>"
    entries = coalesce(
        js.extract_path("$.results", schema), js.extract_path("$", schema)
    )
    return array_compact(
        transform(entries, lambda entry: js.non_blank_text(entry["period"]["key"]))
    )


def get_official_period_keys(landing: Landing) -> DataFrame:
    """Return each run's distinct ML period keys across all billing groups, including malformed keys."""
    responses = get_latest_responses(
        landing, BILLING_RESPONSES, "periods", keys=_parse_period_keys()
    )
    return responses.select(*RUN_KEY, explode("keys").alias("key")).distinct()


def select_periods(landing: Landing) -> DataFrame:
    """Return the official billing periods in each run's month range, or calendar months if ML listed no keys."""
    month_ranges = (
        resolve_runs(landing.read(EXTRACT_RUNS))
        .withColumns(
            {"first": trunc("day_from", "month"), "last": trunc("day_to", "month")}
        )
        .where("first <= last")
    )
    has_no_keys = isnull("key")
    months = transform(
        sequence(lit(0), months_between("last", "first").cast("int")),
        lambda offset: add_months("first", offset),
    )
    candidates = when(has_no_keys, months).otherwise(
        array(parse_strict_date(col("key")))
    )
    return (
        month_ranges.join(
            disable_broadcast(get_official_period_keys(landing)), RUN_KEY, "left"
        )
        .withColumn("period", explode(candidates))
        .where("period BETWEEN first AND last")
        .select(
            "run_id",
            "period",
            "tenant",
            row_number()
            .over(Window.partitionBy(*RUN_KEY).orderBy("period"))
            .alias("period_no"),
            when(has_no_keys, "generated").otherwise("official").alias("source"),
        )
    )


@cache
def _parse_charges() -> Column:
    schema = js.record_array_schema("type", "label", "amount")
    summary = coalesce(
        js.extract_path("$.bill_includes.charges", schema),
        when(
            js.extract_path("$.bill_includes").isNull(),
            js.extract_path("$.charges", schema),
        ),
    )
    nested_charges = coalesce(
        *[js.extract_path(f"$.{key}") for key in ("charges", "details", "results")]
    )
    details = coalesce(js.extract_path("$", schema), nested_charges.try_cast(schema))
    return transform(
        when(col("endpoint") == "summary", summary).otherwise(details),
        lambda charge: struct(
            js.text(charge["type"]).alias("charge_type"),
            js.text(charge["label"]).alias("label"),
            js.amount(charge["amount"]).alias("amount"),
        ),
    )


def typed_fields() -> dict[str, Column]:
    """Return the parsing expressions for the billing response fields that `run_costs` needs."""
    is_period_list = col("endpoint") == "periods"
    return {
        "keys": when(is_period_list, _parse_period_keys()),
        "charges": when(~is_period_list, _parse_charges()),
    }


def response_scope() -> Column:
    """Return the billing period a response affects. Null for period lists, which can affect the whole run."""
    period = coalesce(parse_strict_date(col("period_key")).cast("string"), lit(""))
    return when(col("endpoint") != "periods", period)


def cost_scope() -> Column:
    """Return the `response_scope` that a `run_costs` row was derived from."""
    return col("metric_date").cast("string")


def read_charge_lists(landing: Landing, *endpoints: str) -> DataFrame:
    """Read the latest 'summary' or 'details' responses, keep those with `charges`, and add their `period`."""
    return (
        get_latest_responses(
            landing, BILLING_RESPONSES, *endpoints, charges=_parse_charges()
        )
        .where("size(charges) > 0")
        .withColumns(
            {"period": parse_strict_date(col("period_key")), "source": col("endpoint")}
        )
    )


def billing_charges(landing: Landing) -> DataFrame:
    """Return the charges for each run and period from the summary, or from the details if it has no charges."""
    is_summary = col("source") == "summary"
    return (
        read_charge_lists(landing, "summary", "details")
        .join(
            disable_broadcast(select_periods(landing).select(*BILL_KEY)),
            BILL_KEY,
            "left_semi",
        )
        .withColumn(
            "_summarised", bool_or(is_summary).over(Window.partitionBy(*BILL_KEY))
        )
        .where(is_summary == col("_summarised"))
        .select("*", posexplode("charges").alias("position", "charge"))
        .select("fetch_seq", "position", *BILL_KEY, "source", "charge.*")
    )


@cache
def _type_by_code() -> Column:
    return coalesce(
        *[
            when(col("_code").isin(*codes), cost_type)
            for cost_type, codes in TYPE_CODES.items()
        ]
    )


@cache
def _type_by_label() -> Column:
    matches = [
        when(reduce(or_, map(col("_label").contains, keywords)), cost_type)
        for cost_type, keywords in LABEL_KEYWORDS.items()
    ]
    return coalesce(*matches)


def classify(charges: DataFrame) -> DataFrame:
    """Classify charges by type code, falling back to label, and add `cost_type`, `matched_by` and `cost`.

    The cost is the absolute value of the amount, so credits also increase costs.
    """
    matched_by = when(isnotnull(_type_by_code()), "type").when(
        isnotnull("cost_type"), "label"
    )
    return (
        charges.withColumns(
            {"_code": upper(strip("charge_type")), "_label": lower("label")}
        )
        .withColumn("cost_type", coalesce(_type_by_code(), _type_by_label()))
        .withColumns({"matched_by": matched_by, "cost": or_zero(F.abs("amount"))})
        .drop("_code", "_label")
    )


def compute_period_costs(classified_charges: DataFrame) -> DataFrame:
    """Compute the unrounded `amount` and the number of `charges` per run, period and cost type."""
    return (
        classified_charges.where("cost_type IS NOT NULL")
        .groupBy(*RUN_KEY, col("period").alias("metric_date"), "cost_type")
        .agg(
            F.sum("cost").alias("amount"),
            count("*").alias("charges"),
            count_if(col("matched_by") == "label").alias("by_label"),
        )
    )


def run_costs(landing: Landing) -> DataFrame:
    """Compute the operating cost rows to load for each landed run."""
    return compute_period_costs(classify(billing_charges(landing)))


def compute_run_totals(period_costs: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_period_costs` by run and cost type."""
    return period_costs.groupBy(*RUN_KEY, "cost_type").agg(
        count("*").alias("periods"),
        F.sum("charges").alias("charges"),
        F.sum("by_label").alias("by_label"),
        money_sum("amount").alias("amount"),
    )


def summarize_unclassified_charges(classified_charges: DataFrame) -> DataFrame:
    """Aggregate unclassified charges by type and label, using the latest run of each bill.

    Scans the input twice.
    """
    latest_runs = classified_charges.groupBy("tenant", "period").agg(
        F.max("run_id").alias("run_id")
    )
    amount = col("amount")
    return (
        skew_aware_join(
            classified_charges.where("cost_type IS NULL"),
            latest_runs,
            BILL_KEY,
            "left_semi",
        )
        .fillna("", ["charge_type", "label"])
        .groupBy(
            "tenant",
            upper(strip("charge_type")).alias("type_key"),
            normalize_name("label").alias("label_key"),
        )
        .agg(
            count("*").alias("charges"),
            count_distinct("period").alias("periods"),
            F.max("period").alias("last_period"),
            money_sum(when(amount > 0, amount)).alias("debits"),
            money_sum(when(amount < 0, amount)).alias("credits"),
        )
    )
