"""Exact co-occurrence counts for item pairs that meet a minimum support threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, struct

from stallbook.operators.joins import skew_aware_join
from stallbook.scratch import materialize


def find_frequent_pairs(
    basket_items: DataFrame, group_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return pairs `item_a` < `item_b` with their support `baskets_both`, from distinct (`basket`, `item`) rows.

    Two lossless filters keep large baskets from blowing up the self-join. First, items in fewer than
    `min_support` baskets are pruned. Then each item's largest basket is excluded: a pair with two shared
    baskets is still found in the smaller one, while a one-off wholesale order, being the largest for all
    its items, generates no pairs. A final join adds back the one shared basket a pair may have missed.

    `basket_items` is read several times, so pass a materialized DataFrame.
    """
    if min_support < 2:
        raise ValueError("A frequent pair shares at least two baskets")
    item_key = [*group_cols, "item"]
    basket_key = [*group_cols, "basket"]

    frequent_items = (
        basket_items.groupBy(*item_key).count().where(col("count") >= min_support)
    )
    frequent_rows = skew_aware_join(basket_items, frequent_items, item_key, "left_semi")
    basket_sizes = (
        frequent_rows.groupBy(*basket_key)
        .agg(count("*").alias("size"))
        .where("size > 1")
    )
    ranked = materialize(
        skew_aware_join(frequent_rows, basket_sizes, basket_key, "inner").select(
            *item_key, struct("size", "basket").alias("basket")
        )
    )
    largest_baskets = ranked.groupBy(*item_key).agg(F.max("basket").alias("largest"))
    probes = skew_aware_join(ranked, largest_baskets, item_key, "inner").where(
        "basket < largest"
    )

    def with_suffix(suffix: str) -> DataFrame:
        return probes.withColumnsRenamed(
            {"item": f"item_{suffix}", "largest": f"largest_{suffix}"}
        )

    candidate_pairs = (
        with_suffix("a")
        .join(with_suffix("b"), basket_key)
        .where("item_a < item_b")
        .groupBy(*group_cols, "item_a", "item_b", "largest_a", "largest_b")
        .count()
    )
    # Of the two excluded baskets, only the smaller can contain both items.
    excluded_basket_lookups = candidate_pairs.withColumns(
        {
            "basket": least("largest_a", "largest_b"),
            "item": expr("IF(largest_a < largest_b, item_b, item_a)"),
        }
    )
    support = col("count") + coalesce("shared", lit(0))
    return (
        skew_aware_join(
            excluded_basket_lookups,
            ranked.withColumn("shared", lit(1)),
            [*item_key, "basket"],
        )
        .select(*group_cols, "item_a", "item_b", support.alias("baskets_both"))
        .where(col("baskets_both") >= min_support)
    )
