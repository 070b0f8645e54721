"""Normalise both marketplaces' advertising responses into daily costs per campaign.

Most functions take the output of `read_responses`, so response bodies only need to be parsed once.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_utc_timestamp,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    try_sum,
    when,
)

from stallbook.channels import MercadoLivre, Shopee
from stallbook.functions import loose_json as js
from stallbook.functions.dates import epoch_to_timestamp, parse_strict_date, utc_day
from stallbook.functions.money import to_money, money_sum, or_zero
from stallbook.operators.frames import union_all
from stallbook.operators.joins import skew_aware_join, disable_broadcast
from stallbook.operators.merge import upsert
from stallbook.sources.inputs import AD_RESPONSES, RUN_KEY
from stallbook.sources.landing import Landing
from stallbook.sources.responses import get_latest_responses
from stallbook.warehouse.tables import FACT_AD_COST

ML_METRIC_ENDPOINTS = ("ml_campaign_metrics", "ml_account_metrics")
ML_ENDPOINTS = ("ml_advertisers", "ml_campaigns", *ML_METRIC_ENDPOINTS)
SHOPEE_ENDPOINTS = ("shopee_campaigns", "shopee_campaign_metrics")

# JSON keys that each marketplace may use for each metric, in order of precedence.
ML_METRIC_ALIASES = {
    "impressions": ("impressions", "prints"),
    "clicks": ("clicks",),
    "cost": ("cost", "consumed_budget"),
    "revenue": ("amount_total", "amount", "gmv"),
}
SHOPEE_METRIC_ALIASES = {
    "impressions": ("impression", "views"),
    "clicks": ("click", "clicks"),
    "cost": ("expense", "cost"),
    "revenue": ("gmv", "direct_gmv"),
}

# Dashboards depend on these values: default campaign names, Shopee's ID prefix, ML account totals.
ML_DEFAULT_CAMPAIGN_NAME = "Campanha Sem Nome"
SHOPEE_DEFAULT_CAMPAIGN_NAME = "Campanha_Sem_Nome"
SHOPEE_PREFIX = "SHP_"
ACCOUNT_ID = "CONSOLIDADO"
ACCOUNT_NAME = "Custos Gerais da Conta"

AD_DAY_KEY = ["tenant", "channel_id", "metric_date"]

_METRIC_PARSERS = {
    "impressions": js.integer,
    "clicks": js.integer,
    "cost": js.amount,
    "revenue": js.amount,
}
METRIC_COLUMNS = list(_METRIC_PARSERS)

# JSON path of the advertiser object for each response body shape.
_ADVERTISER_PATHS = {"wrapped": "$.advertisers[0]", "list": "$[0]", "object": "$"}


def _parse_advertiser() -> Column:
    candidates = []
    for shape, path in _ADVERTISER_PATHS.items():
        advertiser_id = js.non_blank_integer(js.extract_path(f"{path}.advertiser_id"))
        advertiser = struct(
            advertiser_id.alias("advertiser_id"), lit(shape).alias("shape")
        )
        candidates.append(when(advertiser_id.isNotNull(), advertiser))
    return coalesce(*candidates)


def _parse_campaigns(
    paths: list[str], id_key: str, name_key: str, default_name: str
) -> Column:
    return transform(
        coalesce(
            *[
                js.extract_path(path, js.record_array_schema(id_key, name_key))
                for path in paths
            ]
        ),
        lambda campaign: struct(
            js.non_blank_text(campaign[id_key]).alias("campaign_id"),
            coalesce(js.text(campaign[name_key]), lit(default_name)).alias(
                "campaign_name"
            ),
        ),
    )


def _parse_ml_campaigns() -> Column:
    return _parse_campaigns(["$.results", "$"], "id", "name", ML_DEFAULT_CAMPAIGN_NAME)


def _parse_shopee_campaigns() -> Column:
    return _parse_campaigns(
        ["$.response.campaign_list"],
        "campaign_id",
        "campaign_name",
        SHOPEE_DEFAULT_CAMPAIGN_NAME,
    )


def _parse_metrics(
    record: Column, aliases: Mapping[str, tuple[str, ...]]
) -> list[Column]:
    return [
        js.first_present(_METRIC_PARSERS[name], [record[key] for key in keys], 0).alias(
            name
        )
        for name, keys in aliases.items()
    ]


def _parse_ml_records() -> Column:
    keys = ["date", "day", *sum(ML_METRIC_ALIASES.values(), ())]

    def parse_record(record: Column) -> Column:
        raw_date = coalesce(
            js.non_blank_text(record["date"]), js.non_blank_text(record["day"])
        )
        metric_date = when(raw_date.isNull(), col("date_to")).otherwise(
            parse_strict_date(raw_date)
        )
        return struct(
            metric_date.alias("metric_date"), *_parse_metrics(record, ML_METRIC_ALIASES)
        )

    single_record = when(
        js.extract_path("$.results").isNull(),
        array(js.extract_path("$", js.record(*keys))),
    )
    record_arrays = [
        js.extract_path(path, js.record_array_schema(*keys))
        for path in ("$.results", "$")
    ]
    return transform(coalesce(*record_arrays, single_record), parse_record)


def _parse_shopee_records() -> Column:
    keys = ["timestamp", "date", *sum(SHOPEE_METRIC_ALIASES.values(), ())]

    def parse_record(record: Column) -> Column:
        metric_date = js.first_present(
            lambda value: parse_strict_date(js.text(value)),
            [record["date"]],
            col("date_to"),
        )
        return struct(
            js.non_blank_integer(record["timestamp"]).alias("epoch"),
            metric_date.alias("metric_date"),
            *_parse_metrics(record, SHOPEE_METRIC_ALIASES),
        )

    return transform(
        js.extract_path("$.response.performance_list", js.record_array_schema(*keys)),
        parse_record,
    )


# Maps each typed response column to its source endpoints and its parser.
_FIELD_PARSERS = {
    "advertiser": (("ml_advertisers",), _parse_advertiser),
    "ml_campaigns": (("ml_campaigns",), _parse_ml_campaigns),
    "ml_records": (ML_METRIC_ENDPOINTS, _parse_ml_records),
    "shopee_campaigns": (("shopee_campaigns",), _parse_shopee_campaigns),
    "shopee_records": (("shopee_campaign_metrics",), _parse_shopee_records),
}


@cache
def _parse_field(name: str) -> Column:
    endpoints, parser = _FIELD_PARSERS[name]
    return when(col("endpoint").isin(*endpoints), parser())


def typed_fields(*endpoints: str) -> dict[str, Column]:
    """Return the parsing expressions for the typed columns of the given endpoints (default: all)."""
    requested = set(endpoints or ML_ENDPOINTS + SHOPEE_ENDPOINTS)
    return {
        name: _parse_field(name)
        for name, (sources, _) in _FIELD_PARSERS.items()
        if requested & set(sources)
    }


def read_responses(landing: Landing, *endpoints: str) -> DataFrame:
    """Read the latest ad responses for `endpoints` (default: all), parsing their bodies into typed columns."""
    return get_latest_responses(
        landing, AD_RESPONSES, *endpoints, **typed_fields(*endpoints)
    )


def response_scope() -> Column:
    """Return the scope of costs a response affects within its run: a request day on ML, a campaign on Shopee.

    Null for advertiser and campaign lists, which can affect all of the run's costs.
    """
    ml_day = coalesce(col("date_to").cast("string"), lit(""))
    shopee_campaign = concat_ws("", lit(SHOPEE_PREFIX), "campaign_id")
    is_ml = col("endpoint").isin(*ML_METRIC_ENDPOINTS)
    is_shopee = col("endpoint") == "shopee_campaign_metrics"
    return when(is_ml, ml_day).when(is_shopee, shopee_campaign)


def cost_scope() -> Column:
    """Return the `response_scope` that a `compute_run_costs` row was derived from."""
    return coalesce(col("request_day").cast("string"), "campaign_id")


def extract_advertisers(responses: DataFrame) -> DataFrame:
    """Return the advertiser ID and response body `shape` for each run that found an ML advertising account."""
    return (
        responses.where("endpoint = 'ml_advertisers'")
        .groupBy(*RUN_KEY)
        .agg(max_by("advertiser", "fetch_seq").alias("advertiser"))
        .where("advertiser IS NOT NULL")
        .select(*RUN_KEY, "advertiser.*")
    )


def _extract_campaigns(
    responses: DataFrame, endpoint: str, channel_id: int
) -> DataFrame:
    latest_name = max_by("campaign.campaign_name", struct("fetch_seq", "position"))
    return (
        responses.where(col("endpoint") == endpoint)
        .select(
            *RUN_KEY, "fetch_seq", posexplode(endpoint).alias("position", "campaign")
        )
        .where("campaign.campaign_id IS NOT NULL")
        .withColumn("channel_id", lit(channel_id))
        .groupBy(*RUN_KEY, "channel_id", "campaign.campaign_id")
        .agg(latest_name.alias("campaign_name"))
    )


def ml_campaigns(responses: DataFrame) -> DataFrame:
    """Return each run's ML campaigns, deduplicated to keep the latest name."""
    return _extract_campaigns(responses, "ml_campaigns", MercadoLivre.channel_id)


def shopee_campaigns(responses: DataFrame) -> DataFrame:
    """Return each run's Shopee campaigns with unprefixed IDs, deduplicated to keep the latest name."""
    return _extract_campaigns(responses, "shopee_campaigns", Shopee.channel_id)


def extract_ml_metrics(responses: DataFrame) -> DataFrame:
    """Return one row per ML metric record, with `level` 'campaign' or 'account'. Malformed dates become null."""
    level = when(col("endpoint") == "ml_account_metrics", "account").otherwise(
        "campaign"
    )
    return (
        responses.where(col("endpoint").isin(*ML_METRIC_ENDPOINTS))
        .where("date_to IS NOT NULL")
        .select("*", posexplode("ml_records").alias("position", "record"))
        .withColumns({"level": level, "request_day": col("date_to")})
        .select(
            "fetch_seq",
            "position",
            *RUN_KEY,
            "level",
            "campaign_id",
            "request_day",
            "record.*",
        )
    )


def extract_shopee_metrics(responses: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return one row per Shopee metric record, dated by its timestamp in `timezone` if it has one."""
    epoch = col("record.epoch")
    local_date = utc_day(from_utc_timestamp(epoch_to_timestamp(epoch), timezone))
    metric_date = when(epoch.isNull(), col("record.metric_date")).otherwise(local_date)
    metric_cols = [f"record.{name}" for name in METRIC_COLUMNS]
    return (
        responses.where("endpoint = 'shopee_campaign_metrics'")
        .select("*", posexplode("shopee_records").alias("position", "record"))
        .select(
            "fetch_seq",
            "position",
            *RUN_KEY,
            "campaign_id",
            metric_date.alias("metric_date"),
            *metric_cols,
        )
    )


def compute_ml_run_costs(responses: DataFrame) -> DataFrame:
    """Compute the ad cost rows to load for each run that has an ML advertiser.

    Uses the metrics of the campaigns listed in the run, falling back to account totals for any
    request day on which none of those campaigns has a record.
    """
    metrics = extract_ml_metrics(responses)
    advertisers = disable_broadcast(extract_advertisers(responses))
    campaigns = skew_aware_join(
        ml_campaigns(responses), advertisers, RUN_KEY, "left_semi"
    )
    campaign_costs = skew_aware_join(
        metrics.where("level = 'campaign'"),
        disable_broadcast(campaigns),
        [*RUN_KEY, "campaign_id"],
        "inner",
    )
    request_day_key = [*RUN_KEY, "request_day"]
    covered_days = campaign_costs.select(*request_day_key).distinct()
    account_totals = skew_aware_join(
        metrics.where("level = 'account'"), advertisers, RUN_KEY, "left_semi"
    )
    fallback_costs = skew_aware_join(
        account_totals, disable_broadcast(covered_days), request_day_key, "left_anti"
    )
    account_cols = {
        "channel_id": lit(MercadoLivre.channel_id),
        "campaign_id": lit(ACCOUNT_ID),
        "campaign_name": lit(ACCOUNT_NAME),
    }
    costs = union_all(
        [campaign_costs, fallback_costs.withColumns(account_cols)]
    ).dropna(subset="metric_date")
    return FACT_AD_COST.conform(costs)


def compute_shopee_run_costs(responses: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute daily ad cost totals for the Shopee campaigns listed in each run."""
    daily_totals = (
        extract_shopee_metrics(responses, timezone)
        .where("metric_date IS NOT NULL")
        .groupBy(*RUN_KEY, "campaign_id", "metric_date")
        .agg(*[try_sum(name).alias(name) for name in METRIC_COLUMNS])
    )
    costs = skew_aware_join(
        daily_totals,
        disable_broadcast(shopee_campaigns(responses)),
        [*RUN_KEY, "campaign_id"],
        "inner",
    ).withColumns(
        {
            "campaign_id": concat(lit(SHOPEE_PREFIX), "campaign_id"),
            **dict.fromkeys(("fetch_seq", "position", "request_day"), lit(None)),
        }
    )
    return FACT_AD_COST.conform(costs)


def compute_run_costs(responses: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute each run's ad cost rows for both marketplaces."""
    return compute_ml_run_costs(responses).unionByName(
        compute_shopee_run_costs(responses, timezone)
    )


def merge_costs(incoming: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert incoming rows and drop the account totals for days that have campaign rows.

    This avoids double-counting spend that one run reported as a total and another by campaign. Both
    steps share one shuffle: each ML campaign row is duplicated under its day's account merge key,
    where it takes precedence over any total, and the duplicate is then filtered out.
    """
    if existing is None:
        existing = FACT_AD_COST.empty(incoming.sparkSession)
    merge_inputs = [
        _explode_merge_keys(FACT_AD_COST.conform(df)) for df in (existing, incoming)
    ]
    merged = upsert(
        *merge_inputs, [*AD_DAY_KEY, "_slot"], ["_is_campaign", *FACT_AD_COST.version]
    )
    return merged.where("_slot = campaign_id").drop("_slot", "_is_campaign")


def _explode_merge_keys(costs: DataFrame) -> DataFrame:
    is_campaign = col("campaign_id") != ACCOUNT_ID
    account_key = when(
        is_campaign & (col("channel_id") == MercadoLivre.channel_id), ACCOUNT_ID
    )
    merge_keys = array_compact(array("campaign_id", account_key))
    return costs.withColumns(
        {"_is_campaign": is_campaign, "_slot": explode(merge_keys)}
    )


def find_superseded_account_costs(incoming: DataFrame) -> DataFrame:
    """Compare the account totals that `merge_costs` drops with the campaign costs that replace them."""
    is_account = col("campaign_id") == ACCOUNT_ID
    return (
        FACT_AD_COST.merged(incoming)
        .groupBy("tenant", "metric_date")
        .agg(
            F.max(when(is_account, col("run_id"))).alias("account_run_id"),
            F.max(when(is_account, col("cost"))).alias("account_cost"),
            count_if(~is_account).alias("campaigns"),
            money_sum(when(~is_account, col("cost"))).alias("campaign_cost"),
        )
        .where("account_run_id IS NOT NULL AND campaigns > 0")
        .withColumn("difference", to_money(col("account_cost") - col("campaign_cost")))
    )


def compute_window_coverage(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `answered` to each planned Shopee window: the number of campaign responses for that exact date range."""
    window_key = [*RUN_KEY, "window_from", "window_to"]
    response_counts = (
        responses.where("endpoint = 'shopee_campaign_metrics'")
        .withColumnsRenamed({"date_from": "window_from", "date_to": "window_to"})
        .groupBy(*window_key)
        .agg(count("*").alias("answered"))
    )
    response_count = or_zero("answered").alias("answered")
    return windows.join(response_counts, window_key, "left").select(
        *windows.columns, response_count
    )


def compute_day_coverage(requested_days: DataFrame, responses: DataFrame) -> DataFrame:
    """Count, per tenant and `day`, the runs that requested that day and those that received an ML record."""
    days_with_metrics = (
        extract_ml_metrics(responses)
        .selectExpr(*RUN_KEY, "request_day AS day", "run_id AS answered_run")
        .distinct()
    )
    return (
        requested_days.join(days_with_metrics, [*RUN_KEY, "day"], "left")
        .groupBy("tenant", "day")
        .agg(
            count("*").alias("runs_asking"),
            count("answered_run").alias("runs_answered"),
            F.max("answered_run").alias("last_answered_run"),
        )
    )
