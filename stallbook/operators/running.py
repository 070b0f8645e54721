"""Running aggregates that scale to groups of any size.

A window partitioned by store sorts all of a large store's rows in one task. These functions
range-partition the rows evenly instead. Each partition is scanned independently and combined with
the aggregate of the preceding partitions, which takes only one row per partition to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id

from stallbook.functions.money import or_zero
from stallbook.scratch import materialize

SortOrder = Sequence[Column | str]


def add_preceding_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: SortOrder,
    **value_exprs: Column
) -> DataFrame:
    """Add one column per keyword with its sum over the group's preceding rows, or 0 if there are none."""
    return _scan(
        df,
        group_cols,
        order_cols,
        value_exprs,
        F.sum,
        lambda a, b: or_zero(a) + or_zero(b),
    )


def add_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: SortOrder,
    **value_exprs: Column
) -> DataFrame:
    """Add one column per keyword with its maximum over the group's preceding rows, or null if there are none."""
    return _scan(df, group_cols, order_cols, value_exprs, F.max, greatest)


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: SortOrder,
    value_exprs: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both passes below the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_partitions_window = (
        Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(*preceding_frame)
    )
    preceding_rows_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(*[agg_fn(expr).alias(name) for name, expr in value_exprs.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_partitions_window)
                for name in value_exprs
            }
        )
    )
    running_aggs = {
        name: combine_fn(col(name), agg_fn(expr).over(preceding_rows_window))
        for name, expr in value_exprs.items()
    }
    return (
        partitioned_df.join(offsets_df, [*group_cols, "_range"])
        .withColumns(running_aggs)
        .drop("_range")
    )
