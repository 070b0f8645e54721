"""Validate landed responses and deduplicate repeated attempts at the same request."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from stallbook.functions import loose_json as js
from stallbook.operators.frames import to_ddl, union_all
from stallbook.operators.merge import keep_latest
from stallbook.scratch import stage
from stallbook.sources.inputs import Feed
from stallbook.sources.landing import Landing

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

ENVELOPE_COLUMNS = {
    "feed": "string",
    "fetch_seq": "bigint",
    "tenant": "string",
    "run_id": "bigint",
    "landed_at": "timestamp",
    "request": "string",
    "http_status": "int",
    "body": "string",
}

REQUEST_KEY = ["feed", "tenant", "run_id", "request"]
"""Columns that identify a request in the envelope schema."""


@cache
def _parse_body() -> Column:
    return js.parse_document(when(col("http_status") == HTTP_OK, col("body")))


@cache
def _failure_reason() -> Column:
    status = col("http_status")
    error = js.extract_path("$.error")
    has_api_error = (schema_of_variant(error) == "STRING") & (
        error.try_cast("string") != ""
    )
    return (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(~js.is_whole(col("body")), "bad_json")
        .when(has_api_error, "api_error")
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add the parsed `document` and a failure `reason`, which is null for valid responses."""
    return responses_df.withColumn("document", _parse_body()).withColumn(
        "reason", _failure_reason()
    )


def get_latest_responses(
    landing: Landing, feed: Feed, *endpoints: str, **fields: Column
) -> DataFrame:
    """Return the latest valid response per request and run, optionally filtered to `endpoints`.

    `fields` are extracted from `document` before deduplication, so response bodies are not shuffled.
    A stream cannot determine which response is the latest, so it returns every valid one.
    """
    if feed in landing.typed:
        valid_df = _filter_by_endpoints(landing.typed[feed], endpoints)
    else:
        valid_df = _read_parsed_responses(landing, feed, endpoints, fields).where(
            f"http_status = {HTTP_OK} AND reason IS NULL"
        )
    valid_df = valid_df.selectExpr(*feed.request_key, "fetch_seq", *fields)
    return (
        valid_df
        if valid_df.isStreaming
        else keep_latest(valid_df, feed.request_key, ["fetch_seq"])
    )


def get_validated_responses(landing: Landing, feed: Feed) -> DataFrame:
    """Return a feed's responses as envelopes with their failure `reason`, reusing cached parse results."""
    cached_by_endpoints = {
        key[1]: df
        for key, df in dict(landing.saved_parses or {}).items()
        if key[0] is feed
    }
    parsed_dfs = list(cached_by_endpoints.values())
    if () not in cached_by_endpoints:
        is_parsed = (
            col("endpoint").isin(*set().union(*cached_by_endpoints))
            if cached_by_endpoints
            else lit(False)
        )
        parsed_dfs.append(parse_responses(landing.read(feed).where(~is_parsed)))
    return union_all(_to_envelopes(df, feed) for df in parsed_dfs)


def get_invalid_responses(landing: Landing, feed: Feed) -> DataFrame:
    """Return the rows of `get_validated_responses` that failed validation, including their bodies."""
    return get_validated_responses(landing, feed).where("reason IS NOT NULL")


def to_typed_responses(
    responses_df: DataFrame, feed: Feed, fields: Mapping[str, Column]
) -> DataFrame:
    """Add `reason`, `fields` and the envelope columns. Only invalid responses retain their body."""
    return _extract_fields(responses_df, fields).withColumns(_request_key_columns(feed))


def _read_parsed_responses(
    landing: Landing,
    feed: Feed,
    endpoints: tuple[str, ...],
    fields: Mapping[str, Column],
) -> DataFrame:
    """Read responses with their `reason` and `fields`. Only invalid responses retain their body."""
    cache_key = (feed, endpoints, *fields)
    parse_cache = landing.saved_parses
    if parse_cache and cache_key in parse_cache:
        return parse_cache[cache_key]
    parsed_df = _extract_fields(
        _filter_by_endpoints(landing.read(feed), endpoints), fields
    )
    return (
        parsed_df
        if parse_cache is None
        else parse_cache.setdefault(cache_key, stage(parsed_df))
    )


def _filter_by_endpoints(
    responses_df: DataFrame, endpoints: tuple[str, ...]
) -> DataFrame:
    return (
        responses_df.where(col("endpoint").isin(*endpoints))
        if endpoints
        else responses_df
    )


def _extract_fields(responses_df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    body_if_invalid = when(isnotnull("reason"), col("body"))
    return (
        parse_responses(responses_df)
        .withColumns({**fields, "body": body_if_invalid})
        .drop("document")
    )


def _request_key_columns(feed: Feed) -> dict[str, Column]:
    return {"feed": lit(feed.name), "request": to_json(struct(*feed.request))}


def _to_envelopes(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    return parsed_df.withColumns(_request_key_columns(feed)).selectExpr(
        *ENVELOPE_COLUMNS, "reason"
    )


def validate_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return responses with their failure `reason`, in the envelope schema shared by all feeds.

    The request columns are serialized into a single JSON string.
    """
    return _to_envelopes(parse_responses(responses_df), feed)


def validate_feeds(landing: Landing, feeds: Iterable[Feed]) -> DataFrame:
    """Apply `validate_responses` to each feed and union the results, keeping duplicates."""
    return union_all(validate_responses(landing.read(feed), feed) for feed in feeds)


def from_envelopes(envelopes_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter envelopes to one feed and convert them back to that feed's schema."""
    return (
        envelopes_df.where(col("feed") == feed.name)
        .withColumn("request", from_json("request", to_ddl(feed.request)))
        .select("*", "request.*")
        .select(*feed.columns)
    )
