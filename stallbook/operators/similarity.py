"""Exact set similarity join between two collections of small word sets."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stallbook.operators.joins import skew_aware_join, disable_broadcast
from stallbook.scratch import materialize


def jaccard_similarity_join(
    left_df: DataFrame,
    right_df: DataFrame,
    group_cols: Sequence[str],
    threshold: Decimal,
) -> DataFrame:
    """Return each group's `left_words` and `right_words` pairs with Jaccard `similarity` >= `threshold`.

    Both inputs must have `group_cols` and `words`, a sorted array of distinct words. Identical sets are
    deduplicated. Candidates come from prefix filtering: with words ordered rarest first, the first two
    words shared by similar sets fall in a short prefix (Wang, Li and Feng, "Can We Beat the Prefix
    Filtering?", 2012). Sets are joined only on those word pairs, and only if enough words remain on
    both sides to reach the threshold. There are no false negatives.
    """
    sets_df = left_df.select(*group_cols, "words", lit("left").alias("side")).union(
        right_df.select(*group_cols, "words", lit("right"))
    )
    signatures_df = _build_prefix_signatures(
        materialize(_sort_words_by_frequency(sets_df.distinct(), group_cols)), threshold
    )
    join_keys = [*group_cols, "signature"]

    def select_side(side: str) -> DataFrame:
        prefixed_cols = [
            col(column).alias(f"{side}_{column}")
            for column in ("words", "size", "reach")
        ]
        return signatures_df.where(col("side") == side).select(
            *join_keys, *prefixed_cols
        )

    # Filter on size before joining the sets, so a frequent word pair yields no candidates among
    # sets that cannot reach the threshold.
    bucket_keys = [*join_keys, "right_size", "right_reach"]
    total_size = col("left_size") + col("right_size")
    max_overlap = least("left_reach", "right_reach")
    may_match = max_overlap >= (total_size - max_overlap) * threshold
    buckets_df = select_side("right").select(*bucket_keys).distinct()
    candidates_df = skew_aware_join(
        select_side("left"),
        disable_broadcast(buckets_df),
        join_keys,
        "inner",
        may_match,
    )

    overlap = F.size(array_intersect("left_words", "right_words"))
    return (
        skew_aware_join(
            candidates_df,
            disable_broadcast(select_side("right")),
            bucket_keys,
            "inner",
            overlap >= (total_size - overlap) * threshold,
        )
        .select(
            *group_cols,
            "left_words",
            "right_words",
            (overlap / (total_size - overlap)).alias("similarity"),
        )
        .distinct()
    )


def _sort_words_by_frequency(
    sets_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add an `ordered` column with each set's words sorted by ascending frequency within the group."""
    exploded_df = sets_df.withColumn("word", explode("words"))
    word_counts_df = exploded_df.groupBy(*group_cols, "word").count()
    sorted_words = sort_array(collect_list(struct("count", "word")))["word"]
    return (
        skew_aware_join(
            exploded_df,
            disable_broadcast(word_counts_df),
            [*group_cols, "word"],
            "inner",
        )
        .groupBy(*sets_df.columns)
        .agg(sorted_words.alias("ordered"))
    )


def _build_prefix_signatures(sets_df: DataFrame, threshold: Decimal) -> DataFrame:
    """Return one row per word pair that could be the first two words shared with a similar set.

    `reach` is the upper bound on the overlap given that pair. If a set is small enough to match on a
    single shared word, each word is also paired with itself.
    """
    size = col("size")
    first_pos = col("first")
    second_pos = col("second")
    min_overlap = ceil(size * threshold).cast("int")
    max_first_pos = when(min_overlap > 1, second_pos - 1).otherwise(second_pos)
    return (
        sets_df.withColumn("size", F.size("ordered"))
        .select(
            "*",
            posexplode(F.slice("ordered", 1, size - min_overlap + 2)).alias(
                "second", "word"
            ),
        )
        .select(
            "*",
            posexplode(F.slice("ordered", 1, max_first_pos + 1)).alias(
                "first", "rarer"
            ),
        )
        .withColumns(
            {
                "signature": xxhash64("rarer", "word"),
                "reach": when(first_pos == second_pos, 1).otherwise(
                    size - second_pos + 1
                ),
            }
        )
    )
