"""Transform raw orders from any set of channels into rows for the five order tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    try_sum,
    when,
)

from stallbook.channels import MARKETPLACES, Channel, ChannelRegistry
from stallbook.channels.base import (
    MAPPING_COLUMNS,
    PAYLOAD_COLUMN_NAMES,
    PAYLOAD_COLUMNS,
)
from stallbook.functions.money import to_money
from stallbook.operators.frames import conform, union_all
from stallbook.operators.joins import skew_aware_join, disable_broadcast
from stallbook.operators.merge import keep_latest
from stallbook.scratch import stage
from stallbook.session import run_concurrently
from stallbook.sources.landing import Landing
from stallbook.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_LISTING,
    FACT_FEE,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    Table,
)

ORDER_KEY = ["tenant", "order_id"]
CHANNEL_RUN_KEY = ["tenant", "run_id", "channel_id"]
ORDER_SNAPSHOT_KEY = [*CHANNEL_RUN_KEY, "order_id"]
"""Identifies an order snapshot: one order as extracted by one run."""

LOAD_SEQUENCE_COLUMNS = ["run_id", "channel_id"]
"""Defines the load order of snapshots, regardless of when their responses landed."""

POSITION_COLUMNS = ["fetch_seq", "position"]

# Status values that the two marketplaces use for cancelled orders.
CANCELLED_STATUSES = ("cancelled", "CANCELLED")

VALID_PAYLOAD_CONDITION = "order_id IS NOT NULL AND created_at IS NOT NULL"


def is_live() -> Column:
    """Return whether an order counts as a sale, i.e. is not cancelled. Orders with a null status count."""
    return coalesce(~col("status").isin(*CANCELLED_STATUSES), lit(True))


def rejection_reason() -> Column:
    """Return the reason a payload cannot be loaded, or null if it is valid."""
    return when(isnull("order_id"), "no_id").when(isnull("created_at"), "bad_time")


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Keep the latest payload per order snapshot, since adjacent pages overlap. Invalid payloads are all kept."""
    keyed = payloads.withColumn(
        "_apart", when(~expr(VALID_PAYLOAD_CONDITION), struct(*POSITION_COLUMNS))
    )
    return keep_latest(keyed, [*ORDER_SNAPSHOT_KEY, "_apart"], POSITION_COLUMNS).drop(
        "_apart"
    )


def get_valid_payloads(channel: Channel) -> DataFrame:
    """Return one valid payload per order snapshot, the input to a channel's mappings."""
    return deduplicate_payloads(channel.payloads()).where(VALID_PAYLOAD_CONDITION)


class OrderBatch:
    """Per-channel order payloads for a set of runs, and the normalised rows derived from them."""

    def __init__(
        self, payloads: Mapping[Channel, DataFrame], latest: OrderBatch | None = None
    ) -> None:
        self.payloads = payloads
        self._latest = latest

    @classmethod
    def with_repeats(
        cls, landing: Landing, channels: ChannelRegistry = MARKETPLACES
    ) -> OrderBatch:
        """Read all landed payloads, including duplicates. Apply `deduplicate_payloads` or `ready` before mapping."""
        instances = [channel_cls(landing) for channel_cls in channels]
        return cls(
            dict(
                zip(
                    instances,
                    run_concurrently(
                        landing.spark, [channel.payloads for channel in instances]
                    ),
                )
            )
        )

    @classmethod
    def landed(
        cls, landing: Landing, channels: ChannelRegistry = MARKETPLACES
    ) -> OrderBatch:
        """Read all landed runs, deduplicated to one payload per order snapshot."""
        return cls.with_repeats(landing, channels).transform(deduplicate_payloads)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderBatch:
        """Apply `func` to the payloads of every channel."""
        return OrderBatch({channel: func(df) for channel, df in self.payloads.items()})

    def saved(
        self, materialize: Callable[[DataFrame], DataFrame] = stage
    ) -> OrderBatch:
        """Materialise the payloads so that pages are parsed once rather than once per derived table."""
        dfs = list(self.payloads.values())
        materialized = run_concurrently(
            dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
        )
        return OrderBatch(dict(zip(self.payloads, materialized)))

    def ready(self) -> OrderBatch:
        """Materialise the payloads like `saved`, for a batch whose items and fees are needed.

        A single shuffle removes any duplicates and flags each order's latest snapshot.
        """
        snapshot_id = struct("_run", "_channel")
        staged = stage(
            self._side_by_side()
            .withColumn("_next", lag(snapshot_id).over(_latest_first_window()))
            .where(~snapshot_id.eqNullSafe(col("_next")))
            .withColumn("_is_last", isnull("_next"))
            .drop("_order", "_run", "_place", "_next"),
            "_channel",
        )
        return OrderBatch(
            self._by_channel(staged),
            latest=OrderBatch(self._by_channel(staged.where("_is_last"))),
        )

    def where(self, condition: Column) -> OrderBatch:
        return self.transform(lambda df: df.where(condition))

    def matching(self, keys: DataFrame) -> OrderBatch:
        """Semi-join the payloads to `keys` on all columns of `keys`."""
        return self.transform(
            lambda df: skew_aware_join(df, keys, keys.columns, "left_semi")
        )

    @cached_property
    def identities(self) -> DataFrame:
        """The identifying columns and creation time of every payload, including invalid ones."""
        return union_all(
            df.select(*PAYLOAD_COLUMN_NAMES, "created_at")
            for df in self.payloads.values()
        )

    @property
    def sightings(self) -> DataFrame:
        """The order snapshots to load: `identities` filtered to valid payloads."""
        return self.identities.where(VALID_PAYLOAD_CONDITION)

    @cached_property
    def latest(self) -> OrderBatch:
        """The latest snapshot of each order. Items and fees are loaded only from this snapshot."""
        if self._latest is not None:
            return self._latest
        ranked = self._side_by_side().withColumn(
            "_recency", row_number().over(_latest_first_window())
        )
        return OrderBatch(self._by_channel(ranked.where("_recency = 1")))

    @cached_property
    def customers(self) -> DataFrame:
        return self._mapped("customers")

    @cached_property
    def headers(self) -> DataFrame:
        return self._mapped("headers")

    @cached_property
    def all_lines(self) -> DataFrame:
        """All order lines, including those without a listing."""
        return self._mapped("items")

    @property
    def lines(self) -> DataFrame:
        return self.all_lines.where("listing_id IS NOT NULL")

    @cached_property
    def listings(self) -> DataFrame:
        return self._mapped("listings").where("listing_id IS NOT NULL")

    @cached_property
    def fees(self) -> DataFrame:
        return self._mapped("fees")

    def incoming(self, table: Table) -> DataFrame:
        """Return the rows to load from this batch into one of the five order tables."""
        if table is FACT_ORDER_ITEM:
            return consolidate_lines(
                self.latest.lines, F.max("created_at").alias("ordered_at")
            )
        if table is FACT_FEE:
            return self.latest.fees
        if table is DIM_CUSTOMER:
            return with_provenance(self.customers, *POSITION_COLUMNS)
        if table is DIM_LISTING:
            return with_provenance(self.listings, *POSITION_COLUMNS, "line_no")
        if table is FACT_ORDER:
            return with_provenance(self.headers)
        raise ValueError(f"{table.name} is not an order table")

    def read(self, table: Table) -> DataFrame:
        """Return an order table as it would be after loading this batch into an empty warehouse."""
        df = self.incoming(table)
        return table.merged(df) if table.version else table.conform(df)

    def _side_by_side(self) -> DataFrame:
        """Union all channels' payloads, since channels may share order IDs. Invalid payloads get distinct keys."""
        common_cols = [
            struct(
                *ORDER_KEY,
                when(~expr(VALID_PAYLOAD_CONDITION), struct(*POSITION_COLUMNS)),
            ).alias("_order"),
            col("run_id").alias("_run"),
            col("channel_id").alias("_channel"),
            struct(*POSITION_COLUMNS).alias("_place"),
        ]
        return union_all(
            df.select(
                *common_cols,
                *(
                    df[name].alias(f"_{channel.channel_id}_{name}")
                    for name in df.columns
                ),
            )
            for channel, df in self.payloads.items()
        )

    def _by_channel(self, combined: DataFrame) -> dict[Channel, DataFrame]:
        return {
            channel: combined.where(col("_channel") == channel.channel_id)
            .select(*(f"_{channel.channel_id}_{name}" for name in df.columns))
            .toDF(*df.columns)
            for channel, df in self.payloads.items()
        }

    def _mapped(self, mapping_name: str) -> DataFrame:
        columns = {**PAYLOAD_COLUMNS, **MAPPING_COLUMNS[mapping_name]}
        return union_all(
            conform(
                getattr(channel, mapping_name)(df.where(VALID_PAYLOAD_CONDITION)),
                columns,
                f"The {mapping_name} mapping of {channel.name}",
            )
            for channel, df in self.payloads.items()
        )


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy("_order").orderBy(
        *map(desc, ("_run", "_channel", "_place"))
    )


def with_provenance(df: DataFrame, *tiebreaker_cols: str) -> DataFrame:
    """Add the `first_seen` and `last_seen` columns that merges use to find a key's first and last occurrence."""
    return df.withColumns(
        {
            "first_seen": struct(*LOAD_SEQUENCE_COLUMNS),
            "last_seen": struct(*LOAD_SEQUENCE_COLUMNS, *tiebreaker_cols),
        }
    )


def consolidate_lines(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate lines by order snapshot and listing: total quantity, maximum unit price and any `extra_aggs`."""
    return lines.groupBy(*ORDER_SNAPSHOT_KEY, "listing_id").agg(
        try_sum("quantity").alias("quantity"),
        to_money(F.max("unit_price")).alias("unit_price"),
        *extra_aggs,
    )


def classify_payloads(payload_metadata: DataFrame) -> DataFrame:
    """Label each payload's `outcome` as 'kept', 'repeat', 'no_id' or 'bad_time'. Scans the input twice."""
    position = struct(*POSITION_COLUMNS)
    last_positions = (
        payload_metadata.where(VALID_PAYLOAD_CONDITION)
        .groupBy(*ORDER_SNAPSHOT_KEY)
        .agg(F.max(position).alias("_last"))
    )
    outcome = coalesce(
        rejection_reason(), when(position == col("_last"), "kept").otherwise("repeat")
    )
    return (
        skew_aware_join(
            payload_metadata, disable_broadcast(last_positions), ORDER_SNAPSHOT_KEY
        )
        .withColumn("outcome", outcome)
        .drop("_last")
    )


def compute_load_counts(raw_batch: OrderBatch) -> DataFrame:
    """Count the incoming rows for each table by run and channel. Expects a batch that has not been deduplicated."""
    deduplicated = raw_batch.transform(deduplicate_payloads)
    count_specs = [
        (
            raw_batch.identities,
            {"payloads": count("*"), "rejected": count(rejection_reason())},
        ),
        (
            deduplicated.customers,
            {"order_rows": count("*"), "customer_rows": count_distinct("customer_id")},
        ),
        (
            consolidate_lines(deduplicated.lines),
            {"item_rows": count("*"), "listing_rows": count_distinct("listing_id")},
        ),
        (deduplicated.fees, {"fee_rows": count("*")}),
    ]
    partial_counts = union_all(
        df.groupBy(*CHANNEL_RUN_KEY).agg(
            *[agg.alias(name) for name, agg in aggs.items()]
        )
        for df, aggs in count_specs
    )
    count_cols = [name for _, aggs in count_specs for name in aggs]
    return (
        partial_counts.groupBy(*CHANNEL_RUN_KEY)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .fillna(0, count_cols)
        .selectExpr(
            *CHANNEL_RUN_KEY,
            "payloads",
            "order_rows",
            "payloads - order_rows - rejected AS repeats",
            "rejected",
            *[f"{table}_rows" for table in ("item", "listing", "fee", "customer")],
        )
    )
