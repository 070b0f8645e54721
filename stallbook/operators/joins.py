"""Joins for data that may be heavily skewed toward one key, such as a store's best seller."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_or, col, expr, last, lead, lit, max_by

from stallbook.functions.dates import day_start, utc_day
from stallbook.operators.frames import conform, union_all
from stallbook.scratch import stage

# About 1.5 MB on disk, which is below the recommended broadcast threshold.
BLOOM_FILTER_WORDS = 2**17


def skew_aware_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Run an equi-join that lets adaptive query execution (AQE) split skewed keys in `fact_df`.

    Spark only splits a skewed join if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. This rules out the common case of a dimension that was just grouped
    by the join key. Also joining on a hash of the key, seeded differently for each pair of inputs,
    forces the join to use its own partitioning. Spark still broadcasts small dimensions.
    """
    fact_types = dict(fact_df.dtypes)
    dim_types = dict(dim_df.dtypes)
    if any(fact_types[name] != dim_types[name] for name in join_keys):
        raise TypeError(
            f"Equal keys only hash alike if their types are equal: {list(join_keys)}"
        )
    key_aliases = {name: f"_matched_{name}" for name in join_keys}
    predicates = [f"`{name}` = `{alias}`" for name, alias in key_aliases.items()]
    seed = zlib.crc32(" ".join([*fact_types, *dim_types]).encode())
    predicates.append(
        " = ".join(
            f"hash({seed}, {', '.join(cols)})"
            for cols in (join_keys, key_aliases.values())
        )
    )
    join_condition = expr(" AND ".join(predicates))
    if condition is not None:
        join_condition &= condition
    return fact_df.join(
        dim_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Apply to one side of a join where both sides grow with the input.

    Spark estimates a materialized DataFrame's size from its compressed source files, and counts an
    exploded array as one row. It can therefore mistake millions of parsed rows for a few megabytes
    and collect them on the driver for a broadcast.
    """
    return df.hint("merge")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, compared null-safely on `keys_df`'s columns.

    The keys are staged as a Bloom filter of at most `num_words` 64-bit rows. Spark broadcasts the
    filter if its files are small enough, in which case `df` is not shuffled. More keys only raise the
    false positive rate, which is about 3% for a million keys at the default size.
    """
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    column_types = dict(df.dtypes)
    keys_df = conform(
        keys_df, {name: column_types[name] for name in keys_df.columns}, "The keys"
    )
    word_index = expr(f"int(pmod(shiftright({hash_sql}, 18), {num_words}))")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_df = stage(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_marks"))
    )
    probed_df = df.join(bloom_df, word_index == col("_word"), "left")
    may_match = col("_marks").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed_df.where(may_match).drop(*bloom_df.columns), probed_df.where(
        ~may_match
    ).drop(*bloom_df.columns)


def as_of_join(
    events_df: DataFrame,
    changes_df: DataFrame,
    join_keys: Sequence[str],
    event_time_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` to each event from its key's latest change at or before `event_time_col`.

    `changes_df` must have the join keys, `valid_from` and a non-null `value_col`, with at most one row
    per key and timestamp. Events are never sorted by key and only join to changes from the same day.
    The value in effect at midnight is forward-filled, which takes at most one row per key and day.
    Both inputs are read twice, so pass materialized DataFrames.
    """
    events_df = events_df.withColumn("_day", utc_day(event_time_col))
    changes_df = changes_df.select(
        *join_keys, utc_day("valid_from").alias("_day"), "valid_from", value_col
    )

    preceding_days_window = (
        Window.partitionBy(*join_keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_start_df = (
        union_all([changes_df, events_df.select(*join_keys, "_day")])
        .groupBy(*join_keys, "_day")
        .agg(max_by(value_col, "valid_from").alias(value_col))
        .withColumn(
            value_col, last(value_col, ignorenulls=True).over(preceding_days_window)
        )
        .withColumn("valid_from", day_start("_day"))
    )
    intraday_window = Window.partitionBy(*join_keys, "_day").orderBy(
        "valid_from", "_is_change"
    )
    intervals_df = (
        union_all([day_start_df, changes_df.withColumn("_is_change", lit(True))])
        .withColumn("_until", lead("valid_from").over(intraday_window))
        .select(
            *join_keys, "_day", col("valid_from").alias("_since"), "_until", value_col
        )
    )
    event_time = col(event_time_col)
    in_interval = (col("_since") <= event_time) & (
        col("_until").isNull() | (event_time < col("_until"))
    )
    return skew_aware_join(
        events_df, intervals_df, [*join_keys, "_day"], condition=in_interval
    ).drop("_day", "_since", "_until")
