"""Deduplication, upsert and change data capture logic, as pure functions over DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct, when


def keep_latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the row with the greatest `order_cols`.

    Spark applies the row-number limit both before and after the shuffle, so even a heavily skewed key
    shuffles only one row per task. Unlike `max_by` over a struct, this still allows column pruning.
    """
    order_by_sql = ", ".join(f"{name} DESC" for name in order_cols)
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by_sql})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _recency")
        .where("_recency = 1")
        .drop("_recency")
    )


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = (),
    immutable_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge both inputs into one row per key. Either input may contain duplicate keys.

    Values, including nulls, come from the row with the greatest `version_cols`. The `immutable_cols`
    are never updated: they come from the row with the smallest `immutable_cols[0]`. Incoming rows win
    ties. The merge is therefore idempotent and independent of how rows are split into batches.
    """
    combined_df = existing_df.selectExpr("*", "false AS _incoming").unionByName(
        incoming_df.selectExpr("*", "true AS _incoming")
    )
    if not immutable_cols:
        return keep_latest(combined_df, key_cols, [*version_cols, "_incoming"]).drop(
            "_incoming"
        )
    mutable_cols = [
        name for name in existing_df.columns if name not in (*key_cols, *immutable_cols)
    ]
    earliest_sql = f"min_by(struct({', '.join(immutable_cols)}), struct({immutable_cols[0]}, NOT _incoming))"
    latest_sql = f"max_by(struct({', '.join(mutable_cols)}), struct({', '.join(version_cols)}, _incoming))"
    return (
        combined_df.groupBy(*key_cols)
        .agg(expr(f"{earliest_sql} AS _first"), expr(f"{latest_sql} AS _last"))
        .selectExpr(*key_cols, "_first.*", "_last.*")
        .selectExpr(*existing_df.columns)
    )


def compute_changes(
    existing_df: DataFrame,
    desired_df: DataFrame,
    key_cols: Sequence[str],
    observation: Observation,
) -> DataFrame:
    """Return the change rows that turn `existing_df` into `desired_df`.

    Each changed key yields its old rows, flagged as `withdrawn`, and its new rows. `observation`
    records the number of desired rows (`received`) and of rows removed without replacement (`deleted`).
    """
    value_cols = [name for name in desired_df.columns if name not in key_cols]
    struct_sql = f"struct({', '.join(value_cols or key_cols)})"
    return (
        desired_df.selectExpr(*key_cols, f"{struct_sql} AS _new")
        .unionByName(
            existing_df.selectExpr(*key_cols, f"{struct_sql} AS _old"),
            allowMissingColumns=True,
        )
        .groupBy(*key_cols)
        .agg(
            *(
                expr(f"sort_array(collect_list({side})) AS {side}")
                for side in ("_old", "_new")
            )
        )
        .observe(
            observation,
            expr("zeroifnull(sum(size(_new))) AS received"),
            expr("zeroifnull(sum(if(size(_new) = 0, size(_old), 0))) AS deleted"),
        )
        .where("_old != _new")
        .selectExpr(
            *key_cols,
            "size(_old) AS _olds",
            "posexplode(concat(_old, _new)) AS (_place, _row)",
        )
        .selectExpr(
            *key_cols,
            *(f"_row.{name}" for name in value_cols),
            "_place < _olds AS withdrawn",
        )
    )


def resolve_changes(
    changes_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = (),
    immutable_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply change rows in `load_no` order and return the current rows.

    A `withdrawn` row is a tombstone for its key's rows from all earlier loads. Other rows follow
    `upsert` semantics. Every window is partitioned by the key, so Spark can push filters and
    semi-joins on the key below the single shuffle.
    """
    key_window = Window.partitionBy(*key_cols)
    load_no = col("load_no")
    row_version = struct(*version_cols, load_no)
    immutable_values = {
        name: min_by(name, struct(immutable_cols[0], -load_no)).over(key_window)
        for name in immutable_cols
    }
    return (
        changes_df.withColumn(
            "_voided_by", F.max(when(col("withdrawn"), load_no)).over(key_window)
        )
        .where("NOT withdrawn AND load_no >= zeroifnull(_voided_by)")
        .withColumns(
            {
                "_wins": row_version == F.max(row_version).over(key_window),
                **immutable_values,
            }
        )
        .where("_wins")
        .drop("_voided_by", "_wins")
    )
