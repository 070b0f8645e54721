"""Schema and union helpers for DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to DDL types."""


def to_ddl(schema: ColumnTypes) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def empty_frame(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def conform(df: DataFrame, schema: ColumnTypes, dataset_name: str) -> DataFrame:
    """Select and cast exactly the columns in `schema`. Unlike `DataFrame.to`, raise on any missing column."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in schema if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks required columns: {', '.join(missing_columns)}"
        )
    casts = (
        f"try_cast(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    )
    return df.selectExpr(*casts)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
