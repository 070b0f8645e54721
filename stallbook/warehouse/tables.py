"""Table definitions for the star schema and the auxiliary tables that jobs maintain."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, substring

from stallbook.functions.dates import utc_day
from stallbook.functions.money import MONEY_TYPE
from stallbook.operators.frames import ColumnTypes, conform, empty_frame
from stallbook.operators.merge import upsert
from stallbook.sources.inputs import COST_FILES
from stallbook.sources.landing import FILE_COLUMNS
from stallbook.sources.responses import ENVELOPE_COLUMNS

# Partition granularities, expressed as the length of the ISO date prefix: YYYY-MM(-DD).
MONTH, DAY = 7, 10

BUCKET_PERIOD_COLUMNS = ["store_bucket", "period"]
"""The partition columns derived from a row's own values."""


def store_bucket(tenant: Column, store_buckets: int) -> Column:
    return pmod(F.hash(tenant), lit(store_buckets))


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table's schema and merge rule.

    `columns` are exposed to dashboards. `provenance` columns record each row's lineage, which makes
    merges idempotent. When rows share a `key`, the highest `version` takes precedence, except in
    the `fixed` columns. `required` and `widths` are constraints whose violations are reported.

    Rows are partitioned by a hash of their tenant and, if `dated_by` is set, by the UTC `period` of
    that column. Loading recent data or a single store therefore touches few partitions.
    """

    name: str
    key: tuple[str, ...]
    columns: ColumnTypes
    provenance: ColumnTypes = field(default_factory=dict)
    version: tuple[str, ...] = ()
    fixed: tuple[str, ...] = ()
    dated_by: str | None = None
    period: int = MONTH
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)

    @property
    def stored_columns(self) -> ColumnTypes:
        return {**self.columns, **self.provenance}

    def period_name(self) -> Column:
        if self.dated_by is None:
            return lit("all")
        return coalesce(
            substring(self._day().cast("string"), 1, self.period), lit("undated")
        )

    def placed(self, df: DataFrame, store_buckets: int) -> DataFrame:
        """Add the `store_bucket` partition column, and `period` if it can be derived from `df`."""
        partition_columns = {"store_bucket": store_bucket(col("tenant"), store_buckets)}
        if self.dated_by is None or self.dated_by in df.columns:
            partition_columns["period"] = self.period_name()
        return df.withColumns(partition_columns)

    def in_periods_of(self, first: date, last: date) -> Column:
        """Return a partition filter for the periods that overlap the inclusive date range."""
        return col("period").between(
            *(day.isoformat()[: self.period] for day in (first, last))
        )

    def is_within(self, first: date, last: date) -> Column:
        """Return a filter for rows dated within the inclusive range. Requires the `period` column."""
        return self.in_periods_of(first, last) & self._day().between(first, last)

    def empty(self, spark: SparkSession) -> DataFrame:
        return empty_frame(spark, self.stored_columns)

    def conform(self, df: DataFrame) -> DataFrame:
        return conform(df, self.stored_columns, f"A batch for {self.name}")

    def merged(
        self, incoming_df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the result of upserting `incoming_df` into `existing_df`, which defaults to an empty table."""
        if existing_df is None:
            existing_df = self.empty(incoming_df.sparkSession)
        return upsert(
            existing_df, self.conform(incoming_df), self.key, self.version, self.fixed
        )

    def _day(self) -> Column:
        return (
            col(self.dated_by)
            if self.stored_columns[self.dated_by] == "date"
            else utc_day(self.dated_by)
        )


_RUN_PROVENANCE = "run_id: bigint, channel_id: int"
_PAGE_PROVENANCE = f"{_RUN_PROVENANCE}, fetch_seq: bigint, position: int"

DIM_CHANNEL = Table(
    "dim_channel",
    key=("tenant", "channel_id"),
    columns={"tenant": "string", "channel_id": "int", "channel_name": "string"},
    widths={"channel_name": 50},
)
DIM_CUSTOMER = Table(
    "dim_customer",
    key=("tenant", "customer_id"),
    columns={
        "tenant": "string",
        "customer_id": "bigint",
        "nickname": "string",
        "full_name": "string",
    },
    provenance={"last_seen": f"struct<{_PAGE_PROVENANCE}>"},
    version=("last_seen",),
    required=("nickname",),
    widths={"nickname": 100, "full_name": 255},
)
DIM_LISTING = Table(
    "dim_listing",
    key=("tenant", "listing_id"),
    columns={
        "tenant": "string",
        "listing_id": "string",
        "channel_id": "int",
        "sku": "string",
        "title": "string",
        "listing_type": "string",
    },
    provenance={
        "first_seen": f"struct<{_RUN_PROVENANCE}>",
        "last_seen": f"struct<{_PAGE_PROVENANCE}, line_no: int>",
    },
    version=("last_seen",),
    fixed=("first_seen", "channel_id"),
    widths={"listing_id": 50, "sku": 100, "title": 255, "listing_type": 50},
)
DIM_PRODUCT = Table(
    "dim_product",
    key=("tenant", "product_id"),
    columns={
        "tenant": "string",
        "product_id": "string",
        "sku": "string",
        "description": "string",
        "unit_cost": MONEY_TYPE,
    },
    provenance={
        "first_run_id": "bigint",
        "run_id": "bigint",
        "cost_source": "string",
        "cost_file": "struct<saved_at: timestamp, file_id: bigint>",
        "cost_pass": "int",
    },
    required=("description",),
    widths={"product_id": 50, "sku": 100, "description": 255},
)
FACT_ORDER = Table(
    "fact_order",
    key=("tenant", "order_id"),
    columns={
        "tenant": "string",
        "order_id": "string",
        "channel_id": "int",
        "customer_id": "bigint",
        "created_at": "timestamp",
        "status": "string",
        "goods_amount": MONEY_TYPE,
        "paid_amount": MONEY_TYPE,
        "origin": "string",
    },
    provenance={
        "first_seen": f"struct<{_RUN_PROVENANCE}>",
        "last_seen": f"struct<{_RUN_PROVENANCE}>",
    },
    version=("last_seen",),
    fixed=("first_seen", "channel_id", "customer_id", "created_at", "goods_amount"),
    dated_by="created_at",
    required=("created_at", "status", "goods_amount", "paid_amount"),
    widths={"order_id": 50, "status": 50, "origin": 100},
)
FACT_ORDER_ITEM = Table(
    "fact_order_item",
    key=("tenant", "order_id", "listing_id"),
    columns={
        "tenant": "string",
        "order_id": "string",
        "listing_id": "string",
        "quantity": "bigint",
        "unit_price": MONEY_TYPE,
    },
    provenance={"run_id": "bigint", "ordered_at": "timestamp"},
    dated_by="ordered_at",
    required=("quantity", "unit_price"),
)
FACT_FEE = Table(
    "fact_fee",
    key=("tenant", "order_id", "category"),
    columns={
        "tenant": "string",
        "order_id": "string",
        "category": "string",
        "channel_id": "int",
        "fee_id": "string",
        "fee_date": "date",
        "amount": MONEY_TYPE,
    },
    dated_by="fee_date",
    widths={"category": 50},
)
FACT_AD_COST = Table(
    "fact_ad_cost",
    key=("tenant", "channel_id", "metric_date", "campaign_id"),
    columns={
        "tenant": "string",
        "channel_id": "int",
        "metric_date": "date",
        "campaign_id": "string",
        "campaign_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "cost": MONEY_TYPE,
        "revenue": MONEY_TYPE,
    },
    provenance={
        "run_id": "bigint",
        "fetch_seq": "bigint",
        "position": "int",
        "request_day": "date",
    },
    version=("run_id", "fetch_seq", "position"),
    dated_by="metric_date",
    widths={"campaign_id": 50, "campaign_name": 255},
)
FACT_OPERATING_COST = Table(
    "fact_operating_cost",
    key=("tenant", "metric_date", "cost_type"),
    columns={
        "tenant": "string",
        "metric_date": "date",
        "cost_type": "string",
        "amount": MONEY_TYPE,
    },
    provenance={"run_id": "bigint"},
    version=("run_id",),
    dated_by="metric_date",
    widths={"cost_type": 100},
)

ORDER_FACTS = (FACT_ORDER, FACT_ORDER_ITEM, FACT_FEE)
ORDER_TABLES = (DIM_CUSTOMER, DIM_LISTING, *ORDER_FACTS)
STAR_SCHEMA = (
    DIM_CHANNEL,
    DIM_PRODUCT,
    *ORDER_TABLES,
    FACT_AD_COST,
    FACT_OPERATING_COST,
)

# Foreign key name -> (child table, referenced parent table).
FOREIGN_KEYS = {
    "order_customer": (FACT_ORDER, DIM_CUSTOMER),
    "item_order": (FACT_ORDER_ITEM, FACT_ORDER),
    "item_listing": (FACT_ORDER_ITEM, DIM_LISTING),
}

QUARANTINED_RESPONSES = Table(
    "quarantined_responses",
    key=("tenant", "landed_at", "feed", "fetch_seq"),
    columns={**ENVELOPE_COLUMNS, "reason": "string"},
    dated_by="landed_at",
)
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    key=("tenant", "run_id", "channel_id", "kind", "fetch_seq", "place"),
    columns={
        "tenant": "string",
        "run_id": "bigint",
        "channel_id": "int",
        "kind": "string",
        "fetch_seq": "bigint",
        "place": "string",
        "reason": "string",
        "record": "string",
    },
)
QUARANTINED_COST_FILES = Table(
    "quarantined_cost_files",
    key=("tenant", "file_id"),
    columns={
        "file_id": "bigint",
        "tenant": "string",
        "kind": "string",
        "saved_at": "timestamp",
        "reason": "string",
    },
)
CONSTRAINT_REPORT = Table(
    "constraint_report",
    key=("tenant", "table_name", "column_name", "rule", "row_key"),
    columns={
        "tenant": "string",
        "table_name": "string",
        "column_name": "string",
        "rule": "string",
        "row_key": "string",
        "length": "int",
    },
)
ORPHAN_REPORT = Table(
    "orphan_report",
    key=("tenant", "link", "row_key"),
    columns={"tenant": "string", "link": "string", "row_key": "string"},
)
DETAIL_GAP_REPORT = Table(
    "detail_gap_report",
    key=("tenant", "run_id", "channel_id", "order_id"),
    columns={
        "tenant": "string",
        "run_id": "bigint",
        "channel_id": "int",
        "order_id": "string",
        "times_listed": "bigint",
        "reason": "string",
    },
)
COST_SOURCE_REPORT = Table(
    "cost_source_report",
    key=("tenant", "kind"),
    columns={
        "tenant": "string",
        "kind": "string",
        "file_id": "bigint",
        "verdict": "string",
    },
)
BILLING_RUN_REPORT = Table(
    "billing_run_report",
    key=("tenant", "run_id", "cost_type"),
    columns={
        "tenant": "string",
        "run_id": "bigint",
        "cost_type": "string",
        "periods": "bigint",
        "charges": "bigint",
        "by_label": "bigint",
        "amount": MONEY_TYPE,
    },
)
ORDER_CURSOR = Table(
    "order_cursor",
    key=("tenant", "channel_id"),
    columns={
        "tenant": "string",
        "channel_id": "int",
        "cursor": "timestamp",
        "last_run_id": "bigint",
        "complete_until": "timestamp",
    },
    version=("last_run_id",),
)
ORDER_COVERAGE = Table(
    "order_coverage",
    key=("tenant", "channel_id", "stretch_no"),
    columns={
        "tenant": "string",
        "channel_id": "int",
        "stretch_no": "int",
        "covered_from": "timestamp",
        "covered_to": "timestamp",
        "searches": "bigint",
        "gap_to": "timestamp",
        "complete_until": "timestamp",
    },
)
SYNC_REPORT = Table(
    "sync_report",
    key=("tenant", "pass_no", "channel_id", "table_name"),
    columns={
        "pass_no": "int",
        "tenant": "string",
        "channel_id": "int",
        "table_name": "string",
        "loaded_rows": "bigint",
    },
)
LOADED_RUNS = Table(
    "loaded_runs",
    key=("tenant", "run_id"),
    columns={
        "run_id": "bigint",
        "tenant": "string",
        "mode": "string",
        "taken": "bigint",
        "new_orders": "bigint",
        "new_goods_amount": MONEY_TYPE,
        "new_products": "bigint",
        "new_unit_costs": MONEY_TYPE,
    },
)
COST_FILE_VERSIONS = Table(
    "cost_file_versions",
    key=("tenant", "kind", "saved_at"),
    columns=COST_FILES.columns,
    provenance={"sha256": "string"},
    dated_by="saved_at",
)

# Internal job state tables.
_RUN_KEY_COLUMNS = {"tenant": "string", "run_id": "bigint"}
_CHANNEL_RUN_KEY_COLUMNS = {**_RUN_KEY_COLUMNS, "channel_id": "int"}


def _make_key_only_table(
    name: str, dated_by: str | None = None, **columns: str
) -> Table:
    return Table(name, tuple(columns), columns, dated_by=dated_by)


LANDED_FILES = _make_key_only_table(
    "landed_files", **_RUN_KEY_COLUMNS, feed="string", **FILE_COLUMNS
)
JOB_PROGRESS = Table(
    "job_progress",
    (*_RUN_KEY_COLUMNS, "job"),
    {**_RUN_KEY_COLUMNS, "job": "string", "files": "bigint"},
)
ORDER_MONTHS = _make_key_only_table(
    "order_months", tenant="string", order_id="string", month="string"
)
ORDER_SEARCHES = Table(
    "order_searches",
    tuple(_CHANNEL_RUN_KEY_COLUMNS),
    {**_CHANNEL_RUN_KEY_COLUMNS, "finished": "boolean", "newest": "timestamp"},
)
TAKEN_SPANS = Table(
    "taken_spans",
    tuple(_CHANNEL_RUN_KEY_COLUMNS),
    {
        **_CHANNEL_RUN_KEY_COLUMNS,
        **dict.fromkeys(("start", "end", "newest"), "timestamp"),
    },
)
TAKEN_ORDERS = _make_key_only_table(
    "taken_orders",
    dated_by="created_at",
    **_CHANNEL_RUN_KEY_COLUMNS,
    order_id="string",
    fetch_seq="bigint",
    position="int",
    created_at="timestamp",
)
SEEN_COST_LISTS = Table(
    "seen_cost_lists",
    key=("tenant", "kind"),
    columns={
        "tenant": "string",
        "kind": "string",
        "path": "string",
        "saved_at": "timestamp",
        "length": "bigint",
    },
)

# Per-run ad and operating costs, before later runs supersede earlier ones.
PARSED_ML_ADS = Table(
    "parsed_ml_ads",
    ("run_id", *FACT_AD_COST.key),
    FACT_AD_COST.stored_columns,
    dated_by="metric_date",
)
PARSED_SHOPEE_ADS = replace(PARSED_ML_ADS, name="parsed_shopee_ads")
PARSED_BILLS = Table(
    "parsed_bills",
    ("run_id", *FACT_OPERATING_COST.key),
    FACT_OPERATING_COST.stored_columns,
    dated_by="metric_date",
)
