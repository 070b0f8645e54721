"""Configure and start checkpointed streaming queries."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallbook.operators.frames import union_all
from stallbook.sources.inputs import Feed
from stallbook.sources.landing import Landing
from stallbook.sources.responses import validate_responses
from stallbook.warehouse import Warehouse

STATE_PARTITIONS_CONF = "spark.stallbook.statePartitions"
"""Config key for the number of join state partitions in a new order stream. The count is fixed after the first start."""

MIN_STATE_PARTITIONS = 16


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default, it processes all available input and then stops.

    With an `interval` such as '1 minute', it keeps running. `files_per_batch` applies to each feed.
    Appended change rows are compacted every `fold_every` micro-batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    fold_every: int = 200


AVAILABLE_NOW = TriggerConfig()


def get_state_warehouse(warehouse: Warehouse, stream_name: str) -> Warehouse:
    """Return the warehouse for a stream's private state tables, stored next to its checkpoint."""
    folder = f"{warehouse.folder}/_streams/{stream_name}"
    return Warehouse(warehouse.spark, folder, warehouse.store_buckets)


def create_stream_join_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of `spark` and about two partitions per core for stream-stream joins.

    Each partition commits four state stores per micro-batch regardless of row count, and adaptive query
    execution cannot coalesce them. A shuffle partition count tuned for batch jobs is therefore far too high.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or session.conf.get(key, None) is None:
            session.conf.set(key, value)
    target_partitions = max(
        2 * spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    session.conf.set(
        "spark.sql.shuffle.partitions",
        spark.conf.get(STATE_PARTITIONS_CONF, f"{num_partitions}"),
    )
    return session


def read_validated_stream(
    landing: Landing, feeds: Iterable[Feed], trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the responses of several feeds, each with a failure `reason` that is null if it is valid."""
    return union_all(
        validate_responses(
            landing.read_stream(feed, trigger_config.files_per_batch), feed
        )
        for feed in feeds
    )


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Warehouse, Warehouse, DataFrame], object],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists.

    `process_batch` is called with the target warehouse, the stream's state warehouse and each micro-batch.
    """
    target_warehouse = warehouse.counting()
    state_warehouse = get_state_warehouse(warehouse, stream_name)

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(target_warehouse, state_warehouse, batch_df)
        if (batch_id + 1) % trigger_config.fold_every == 0:
            for table_warehouse in (target_warehouse, state_warehouse):
                for table in table_warehouse.merged_tables():
                    table_warehouse.fold(table)

    trigger_options = (
        {"availableNow": True}
        if trigger_config.interval is None
        else {"processingTime": trigger_config.interval}
    )
    return (
        stream_df.writeStream.foreachBatch(process_and_compact)
        .option("checkpointLocation", f"{state_warehouse.folder}/checkpoint")
        .trigger(**trigger_options)
        .start()
    )
