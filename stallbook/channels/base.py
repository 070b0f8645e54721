"""The interface a marketplace must implement to be loaded by the shared order job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, create_map, lit, try_element_at

from stallbook.functions.money import AMOUNT_TYPE, MONEY_TYPE
from stallbook.functions.text import cut
from stallbook.operators.joins import skew_aware_join, disable_broadcast
from stallbook.sources.inputs import RUN_KEY, Feed
from stallbook.sources.landing import Landing

# Default buyer nickname when the marketplace does not provide one.
UNKNOWN_BUYER = "CLIENTE NÃO INFORMADO"

# Ledger categories common to all marketplaces.
COMMISSION = "COMISSAO"
FREIGHT = "FRETE"

PAYLOAD_COLUMNS = {
    "tenant": "string",
    "run_id": "bigint",
    "channel_id": "int",
    "order_id": "string",
    "fetch_seq": "bigint",
    "position": "int",
}
PAYLOAD_COLUMN_NAMES = list(PAYLOAD_COLUMNS)
"""Columns that identify a row's order and the run, response and position it came from."""

# Required output columns of each of the five mappings, in addition to PAYLOAD_COLUMN_NAMES.
MAPPING_COLUMNS = {
    "customers": {"customer_id": "bigint", "nickname": "string", "full_name": "string"},
    "headers": {
        "customer_id": "bigint",
        "created_at": "timestamp",
        "status": "string",
        "goods_amount": MONEY_TYPE,
        "paid_amount": MONEY_TYPE,
        "origin": "string",
    },
    "items": {
        "created_at": "timestamp",
        "line_no": "int",
        "listing_id": "string",
        "quantity": "bigint",
        "unit_price": AMOUNT_TYPE,
    },
    "fees": {
        "category": "string",
        "fee_id": "string",
        "fee_date": "date",
        "amount": MONEY_TYPE,
    },
    "listings": {
        "line_no": "int",
        "listing_id": "string",
        "sku": "string",
        "title": "string",
        "listing_type": "string",
    },
}


class Channel(ABC):
    """Base class for a marketplace: reads its raw orders and maps them to five standard schemas.

    Each mapping takes rows from `payloads`, one per order and run, and returns `PAYLOAD_COLUMN_NAMES`
    plus its `MAPPING_COLUMNS`. Quarantine, deduplication, validation and merges are handled elsewhere.
    """

    channel_id: ClassVar[int]
    name: ClassVar[str]
    feeds: ClassVar[tuple[Feed, ...]] = ()
    """The order page feed, followed by the feed for `supplements`."""

    supplement_key: ClassVar[str | None] = None
    """The join key between payloads and supplements, or None if the marketplace has no supplements."""

    first_load_days: ClassVar[int | None] = None
    """Lookback in days for an incremental load that has no cursor yet; None loads all history."""

    def __init__(self, landing: Landing) -> None:
        self.landing = landing

    @abstractmethod
    def payloads(self) -> DataFrame:
        """Return all raw orders with `PAYLOAD_COLUMN_NAMES`, `created_at` and any columns the mappings need."""

    @abstractmethod
    def customers(self, orders: DataFrame) -> DataFrame:
        """Return one buyer row per order."""

    @abstractmethod
    def headers(self, orders: DataFrame) -> DataFrame:
        """Return one header row per order."""

    @abstractmethod
    def items(self, orders: DataFrame) -> DataFrame:
        """Return one row per order line. Lines with a null `listing_id` are quarantined downstream."""

    @abstractmethod
    def fees(self, orders: DataFrame) -> DataFrame:
        """Return one row per order and fee category."""

    @abstractmethod
    def listings(self, orders: DataFrame) -> DataFrame:
        """Return one row per order line, describing the listing that was sold."""

    def supplements(self) -> DataFrame | None:
        """Return data fetched separately from orders, such as shipments, keyed by run and `supplement_key`.

        Each row includes the `fetch_seq` of its response as `supplement_seq`.
        """
        return None

    def completed(self, orders: DataFrame) -> DataFrame:
        """Left join payloads to their supplements. Input that is already joined is returned unchanged."""
        if self.supplement_key is None or "supplement_seq" in orders.columns:
            return orders
        join_keys = [*RUN_KEY, self.supplement_key]
        if self.supplement_key == "order_id":
            # The key is unique per order and run, so there is no skew to handle, and the supplements' shuffle is reused.
            return orders.join(disable_broadcast(self.supplements()), join_keys, "left")
        return skew_aware_join(orders, disable_broadcast(self.supplements()), join_keys)

    def side_responses(self) -> dict[str, DataFrame]:
        """Return the keys of responses that require a matching payload, by relationship name."""
        return {}

    def detail_gaps(self, payloads: DataFrame) -> DataFrame | None:
        """Return orders that a run listed but got no payload for, or None if not applicable."""
        return None


class ChannelRegistry:
    """An immutable registry of marketplaces with unique ids and names."""

    def __init__(self, *channels: type[Channel]) -> None:
        self._by_name = {channel.name.casefold(): channel for channel in channels}
        ids = {channel.channel_id for channel in channels}
        if not len(ids) == len(self._by_name) == len(channels):
            raise ValueError("Every channel needs an id and a name of its own")

    def __iter__(self) -> Iterator[type[Channel]]:
        return iter(self._by_name.values())

    @property
    def feeds(self) -> list[Feed]:
        return [feed for channel in self for feed in channel.feeds]

    def register(self, channel: type[Channel]) -> ChannelRegistry:
        """Return a new registry that also contains `channel`."""
        return ChannelRegistry(*self, channel)

    def find(self, name: str) -> type[Channel]:
        """Look up a marketplace by name, case-insensitively."""
        try:
            return self._by_name[name.strip().casefold()]
        except KeyError:
            raise ValueError(f"Unknown channel: {name!r}") from None

    def only(self, *names: str) -> ChannelRegistry:
        return ChannelRegistry(*map(self.find, names))

    def setting(self, attribute: str) -> Column:
        """Return a column that looks up a channel class attribute, such as `name`, by `channel_id`."""
        pairs = [(channel.channel_id, getattr(channel, attribute)) for channel in self]
        lookup_map = create_map(*[lit(element) for pair in pairs for element in pair])
        return try_element_at(lookup_map, col("channel_id"))


def explode_page_orders(
    pages: DataFrame, channel_id: int, *array_columns: str
) -> DataFrame:
    """Explode each page's `headers` into payload rows, with the matching element of each of `array_columns`.

    The parallel arrays are separate columns so that unused ones are pruned rather than read and shuffled.
    """
    return pages.selectExpr(
        "*", "posexplode(headers) AS (position, header)"
    ).selectExpr(
        *RUN_KEY,
        f"{channel_id} AS channel_id",
        "fetch_seq",
        "position",
        "header.*",
        *[f"get({column}, position) AS {column}" for column in array_columns],
    )


def map_customers(orders: DataFrame) -> DataFrame:
    """Map payloads with a `customer_id` and a nullable `nickname` to customer rows."""
    return orders.withColumns(
        {"nickname": cut("nickname", 100, UNKNOWN_BUYER), "full_name": lit("")}
    )


def map_nested_lines(orders: DataFrame) -> DataFrame:
    """Explode each payload's array of standardized `lines` for the items and listings mappings."""
    exploded_df = orders.selectExpr(
        *PAYLOAD_COLUMN_NAMES, "created_at", "posexplode(lines) AS (line_no, line)"
    )
    return exploded_df.selectExpr(
        *PAYLOAD_COLUMN_NAMES, "created_at", "line_no", "line.*"
    )


def fee_id(prefix: str) -> Column:
    """Build a deterministic '<prefix>-<order>-<category>' id that is stable across reloads."""
    return concat_ws("-", lit(prefix), "order_id", "category")
