"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size estimates for compressed JSON are far too low, so broadcast mainly on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # A response body can be hundreds of kilobytes, so the default batch of 4096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A merge joins existing rows to the batch's keys. When the keys are too large to broadcast, these
    # settings still allow dynamic partition pruning and Bloom filtering before the shuffle.
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1g",
    # Listing a few hundred partition directories is not worth a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streams checkpoint a few DataFrames per micro-batch; let Spark clean up the unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of an expression takes more JVM calls than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates hundreds of classes; these two settings let later batches hit the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on any of them."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("stallbook")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def run_in_background(
    spark: SparkSession, *actions: Callable[[], T]
) -> Iterator[list[Future[T]]]:
    """Run independent actions in background threads, so straggler tasks do not leave the cluster idle.

    Exiting the `with` block waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in input order."""
    with run_in_background(spark, *actions) as futures:
        return [future.result() for future in futures]
