"""Quarantine invalid input with a rejection reason instead of failing the job or dropping it silently."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, isnull, lit, struct, to_json, when

from stallbook.operators.frames import union_all
from stallbook.sources import cost_files
from stallbook.sources.inputs import RUN_KEY, Feed
from stallbook.sources.landing import Landing
from stallbook.sources.responses import get_invalid_responses
from stallbook.transforms.orders import OrderBatch, rejection_reason
from stallbook.warehouse import Warehouse
from stallbook.warehouse.tables import (
    QUARANTINED_COST_FILES,
    QUARANTINED_RECORDS,
    QUARANTINED_RESPONSES,
)


def _build_rejected_rows(
    df: DataFrame, kind: str, position_columns: Sequence[str], reason: Column
) -> DataFrame:
    """Return the rows with a non-null `reason`, serialized as JSON with their source response and position."""
    return df.where(reason.isNotNull()).select(
        *RUN_KEY,
        "channel_id",
        lit(kind).alias("kind"),
        "fetch_seq",
        concat_ws(".", *position_columns).alias("place"),
        reason.alias("reason"),
        to_json(struct("*"), {"timeZone": "UTC"}).alias("record"),
    )


def quarantine_responses(
    warehouse: Warehouse, landing: Landing, feeds: Iterable[Feed]
) -> None:
    """Quarantine invalid responses from the given feeds, along with their raw bodies.

    Call this with a landing returned by `parsing_once`, after the job has read the valid responses from it.
    """
    if invalid_responses := [get_invalid_responses(landing, feed) for feed in feeds]:
        warehouse.upsert(QUARANTINED_RESPONSES, union_all(invalid_responses))


def quarantine_payloads(warehouse: Warehouse, batch: OrderBatch) -> None:
    """Quarantine payloads missing an ID or timestamp, and order lines missing a listing ID."""
    rejected_payloads = [
        _build_rejected_rows(df, "order", ["position"], rejection_reason())
        for df in batch.payloads.values()
    ]
    no_listing_reason = when(isnull("listing_id"), "no_listing_id")
    rejected_lines = _build_rejected_rows(
        batch.all_lines, "order_line", ["position", "line_no"], no_listing_reason
    )
    warehouse.upsert(
        QUARANTINED_RECORDS, union_all([*rejected_payloads, rejected_lines])
    )


def quarantine_ad_records(
    warehouse: Warehouse, metrics: DataFrame, channel_id: int
) -> None:
    """Quarantine ad metric records whose date cannot be parsed."""
    records = metrics.withColumn("channel_id", lit(channel_id))
    bad_date_reason = when(isnull("metric_date"), "bad_date")
    warehouse.upsert(
        QUARANTINED_RECORDS,
        _build_rejected_rows(records, "ad_metric", ["position"], bad_date_reason),
    )


def quarantine_cost_files(warehouse: Warehouse, entries: DataFrame) -> None:
    """Record the parsed cost files that are malformed or missing a column."""
    rejected_files = cost_files.get_file_statuses(entries.where("verdict != 'ok'"))
    warehouse.upsert(
        QUARANTINED_COST_FILES, rejected_files.withColumnRenamed("verdict", "reason")
    )
