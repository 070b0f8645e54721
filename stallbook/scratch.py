"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stallbook import files
from stallbook.session import run_concurrently


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stallbook-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage and return its path."""
    return files.make_temporary_folder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage. Use for narrow DataFrames with multiple consumers."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    dfs = list(dfs)
    get_shared_folder(dfs[0].sparkSession)
    return run_concurrently(dfs[0].sparkSession, [df.checkpoint for df in dfs])


def stage(
    rows: DataFrame, *partition_by: str, session: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use for wide DataFrames whose consumers read a subset.

    If `session` is given, the data is read back in it, so all derived DataFrames use its configuration.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by))
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, session: SparkSession | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage `rows` and collect `aggregates` as observed metrics in the same job."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return stage(observed, session=session), observation.get
