"""Partition pruning and Parquet row group skipping for lookups of stored rows."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, length, lit, struct

from stallbook.warehouse.catalog import Partition

# Ids that increase over time, so Parquet min/max statistics can skip files from other periods.
SEQUENTIAL_ID_COLUMNS = ("run_id", "order_id")
MAX_ID_RANGES = 100

RANGE_GROUP_COLUMN = "near"
"""A scope column that groups rows with nearby ids, for example by month. It is not part of the join key."""


def prune_partitions(
    scope: DataFrame, partitions: Iterable[Partition]
) -> tuple[list[Partition], Column, int]:
    """Return the partitions matching a scope, a range filter on its sequential ids, and its row count.

    Partitions match on bucket and, if the scope has one, on period. Ids get one range per value of
    `RANGE_GROUP_COLUMN`, so a single old id does not widen a range to the full history. Order ids are
    also grouped by length, since each marketplace has its own id format. Above `MAX_ID_RANGES` groups,
    a single range is used. Spark's runtime filters further reduce the rows that pass the range filter.
    """
    id_columns = [name for name in SEQUENTIAL_ID_COLUMNS if name in scope.columns]
    period = col("period") if "period" in scope.columns else lit("")
    agg_exprs = [
        collect_set(struct("store_bucket", period)).alias("places"),
        count("*").alias("size"),
    ]
    agg_exprs += [array(F.min(name), F.max(name)).alias(name) for name in id_columns]
    group_exprs = {
        "order_id": length("order_id"),
        RANGE_GROUP_COLUMN: col(RANGE_GROUP_COLUMN),
    }
    groups = (
        scope.groupBy(
            *(group_exprs[name] for name in group_exprs if name in scope.columns)
        )
        .agg(*agg_exprs)
        .take(MAX_ID_RANGES + 1)
    )
    if len(groups) > MAX_ID_RANGES:
        groups = [scope.agg(*agg_exprs).first()]

    bucket_periods = {
        tuple(bucket_period) for group in groups for bucket_period in group["places"]
    }
    range_filters = [
        reduce(
            and_, [col(name).between(*group[name]) for name in id_columns], lit(True)
        )
        for group in groups
    ]
    matching_partitions = [
        p
        for p in partitions
        if p.place in bucket_periods or (p.store_bucket, "") in bucket_periods
    ]
    return (
        matching_partitions,
        reduce(or_, range_filters, lit(False)),
        sum(group["size"] for group in groups),
    )
