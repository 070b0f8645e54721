"""Schema definitions for all landing folder inputs."""

from dataclasses import dataclass

from stallbook.operators.frames import ColumnTypes


@dataclass(frozen=True, eq=False)
class Input:
    """A table in the landing folder."""

    name: str
    columns: ColumnTypes


@dataclass(frozen=True, eq=False)
class Feed(Input):
    """An input with one row per HTTP response. `request` defines the request parameter columns."""

    request: ColumnTypes

    @property
    def request_key(self) -> list[str]:
        """Columns that identify a request. Responses with the same key are attempts at the same request."""
        return ["tenant", "run_id", *self.request]


def _make_feed(name: str, **request_columns: str) -> Feed:
    columns = {
        "fetch_seq": "bigint",
        "tenant": "string",
        "run_id": "bigint",
        "landed_at": "timestamp",
        **request_columns,
        "http_status": "int",
        "body": "string",
    }
    return Feed(name, columns, request_columns)


ML_ORDER_PAGES = _make_feed("ml_order_pages", page_no="int")
ML_SHIPMENTS = _make_feed("ml_shipments", shipment_id="string")
SHOPEE_ORDER_PAGES = _make_feed("shopee_order_pages", endpoint="string", page_no="int")
SHOPEE_ESCROWS = _make_feed("shopee_escrows", order_sn="string")
AD_RESPONSES = _make_feed(
    "ad_responses",
    endpoint="string",
    campaign_id="string",
    date_from="date",
    date_to="date",
)
# `page_no` is set only on the subsequent pages of a paginated bill.
BILLING_RESPONSES = _make_feed(
    "billing_responses",
    endpoint="string",
    bill_group="string",
    period_key="string",
    page_no="int",
)
FEEDS = (
    ML_ORDER_PAGES,
    ML_SHIPMENTS,
    SHOPEE_ORDER_PAGES,
    SHOPEE_ESCROWS,
    AD_RESPONSES,
    BILLING_RESPONSES,
)

EXTRACT_RUNS = Input(
    "extract_runs",
    {
        "run_id": "bigint",
        "store_name": "string",
        "period_choice": "string",
        "started_at": "timestamp",
    },
)
NEWEST_ORDERS = Input(
    "newest_orders",
    {
        "tenant": "string",
        "run_id": "bigint",
        "channel_id": "int",
        "responses": "bigint",
        "created_at": "timestamp",
    },
)
FETCH_LOG = Input(
    "fetch_log",
    {
        "tenant": "string",
        "run_id": "bigint",
        "feed": "string",
        "call": "string",
        "filing": "string",
        "endpoint": "string",
        "subject": "string",
        "date_from": "date",
        "date_to": "date",
        "time_from": "timestamp",
        "time_to": "timestamp",
        "bill_group": "string",
        "page_no": "int",
        "tries": "int",
        "http_status": "int",
        "body_chars": "bigint",
        "outcome": "string",
        "fetch_seq": "bigint",
        "landed_at": "timestamp",
    },
)
COST_FILES = Input(
    "cost_files",
    {
        "file_id": "bigint",
        "tenant": "string",
        "kind": "string",
        "saved_at": "timestamp",
        "content": "binary",
    },
)
STORED_PRODUCTS = Input(
    "stored_products",
    {
        "product_id": "string",
        "tenant": "string",
        "sku": "string",
        "description": "string",
        "unit_cost": "decimal(10,2)",
    },
)

RUN_KEY = ["tenant", "run_id"]
"""Identifies one extraction run of one store. All aggregation, fallback and deduplication is scoped to this key."""
