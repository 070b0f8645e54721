import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from stallbook.operators.components import connected_components
from stallbook.operators.cooccurrence import find_frequent_pairs
from stallbook.operators.joins import as_of_join, skew_aware_join, split_by_bloom_filter
from stallbook.operators.merge import keep_latest, upsert
from stallbook.operators.running import add_preceding_max, add_preceding_sums
from stallbook.operators.similarity import jaccard_similarity_join
from stallbook.scratch import materialize
from tests.builders import parse_utc
from tests.helpers import get_physical_plan, override_spark_conf, collect_sorted_tuples

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def test_keep_latest_limits_rows_per_key_before_shuffle(spark):
    latest_df = keep_latest(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
    )
    assert (
        "row_number(), 1, Partial"
        in get_physical_plan(latest_df).partition("Exchange")[2]
    )
    assert collect_sorted_tuples(latest_df) == [(0, 98), (1, 99)]


def test_upsert_is_idempotent_and_independent_of_batching(spark):
    schema = "key string, first int, fixed string, last int, updated string"
    rows = [("a", 1, "one", 1, "x"), ("a", 2, "two", 2, "y"), ("a", 3, None, 3, None)]
    for batches in ([rows], [rows[:1], rows[1:]], [rows[2:], rows[:2], rows[1:2]]):
        stored_df = spark.createDataFrame([], schema)
        for batch in batches:
            incoming_df = spark.createDataFrame(batch, schema)
            stored_df = upsert(
                stored_df, incoming_df, ["key"], ["last"], ["first", "fixed"]
            )
        assert collect_sorted_tuples(stored_df) == [("a", 1, "one", 3, None)]


def test_chained_joins_to_aggregated_dimensions_use_aqe_skew_handling(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id < 20000, 0, id) AS key", "md5(string(id))"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with override_spark_conf(spark, skew_join_conf):
        with_counts_df = skew_aware_join(
            facts_df, facts_df.groupBy("key").count(), ["key"]
        )
        joined_df = skew_aware_join(
            with_counts_df,
            facts_df.groupBy("key").agg(F.count("*").alias("again")),
            ["key"],
        )
        assert Counter(row["count"] for row in joined_df.collect()) == {
            20_000: 20_000,
            1: 40_000,
        }
        assert get_physical_plan(joined_df).count("skew=true") == 2


def test_skew_aware_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_aware_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_running_aggregates_span_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), position, rng.choice([None, *range(-5, 50)]))
        for position in range(400)
    ]
    expected = []
    for group, position, _ in rows:
        preceding_values = [
            value
            for other_group, _, value in rows[:position]
            if other_group == group and value is not None
        ]
        expected.append(
            (position, sum(preceding_values), max(preceding_values, default=None))
        )
    df = spark.createDataFrame(rows, "store string, place int, value int")
    with override_spark_conf(spark, MANY_PARTITIONS_CONF):
        with_sums_df = add_preceding_sums(df, ["store"], ["place"], total=col("value"))
        result_df = add_preceding_max(
            with_sums_df, ["store"], ["place"], peak=col("value")
        )
        assert collect_sorted_tuples(result_df, "place", "total", "peak") == expected


def test_as_of_join_matches_latest_change_at_or_before_each_event(spark):
    rng = random.Random(2)

    def generate_timestamp():
        return parse_utc("2026-01-01") + timedelta(hours=6 * rng.randrange(60))

    changes = {(rng.choice("ab"), generate_timestamp()): price for price in range(30)}
    events = [
        (event_id, rng.choice(["a", "b", "c", None]), generate_timestamp())
        for event_id in range(300)
    ]
    expected = []
    for event_id, key, event_time in events:
        prior_changes = [
            (valid_from, price)
            for (sku, valid_from), price in changes.items()
            if sku == key and valid_from <= event_time
        ]
        expected.append((event_id, max(prior_changes, default=(None, None))[1]))
    joined_df = as_of_join(
        spark.createDataFrame(events, "number int, sku string, at timestamp"),
        spark.createDataFrame(
            [(*key, price) for key, price in changes.items()],
            "sku string, valid_from timestamp, price int",
        ),
        ["sku"],
        "at",
        "price",
    )
    assert collect_sorted_tuples(joined_df, "number", "price") == expected


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("hub", 500, spoke) for spoke in range(100, 200)]
    edges += [("hub", a, b) for a, b in [(1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]]
    edges_df = spark.createDataFrame(edges, "store string, a int, b int")
    assert collect_sorted_tuples(
        connected_components(edges_df, ["store"], "a", "b")
    ) == [
        *[("chain", node, 0) for node in range(1, 300)],
        ("hub", 2, 1),
        ("hub", 3, 1),
        *[("hub", node, 100) for node in [*range(101, 200), 500]],
    ]


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_frequent_pairs_are_counted_exactly(spark, min_baskets):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(25), rng.choice([1, 2, 3, 5, 20]))) for _ in range(25)
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = [
        ("shop", basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    basket_items_df = spark.createDataFrame(rows, "store string, basket int, item int")
    pairs_df = find_frequent_pairs(materialize(basket_items_df), ["store"], min_baskets)
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        collect_sorted_tuples(pairs_df, "item_a", "item_b", "baskets_both") == expected
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    items_df = spark.range(200_000).selectExpr("'shop' AS store", "id AS item")
    basket_items_df = items_df.withColumn(
        "basket", explode(array(lit(-1), expr("item div 2")))
    )
    assert (
        find_frequent_pairs(materialize(basket_items_df), ["store"], 2).count()
        == 100_000
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "1"])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng, threshold = random.Random(5), Decimal(threshold)
    word_sets = defaultdict(set)
    for side in ["left", "right"] * 150:
        word_sets[side].add(
            tuple(
                sorted(
                    rng.sample("abcdefghijklmnop", rng.choice([0, 1, 2, 3, 5, 10, 15]))
                )
            )
        )
    expected = sorted(
        (list(a), list(b), len({*a} & {*b}) / len({*a, *b}))
        for a in word_sets["left"]
        for b in word_sets["right"]
        if a and len({*a} & {*b}) >= threshold * len({*a, *b})
    )
    left_df, right_df = (
        spark.createDataFrame(
            [("shop", words) for words in side], "store string, words array<string>"
        )
        for side in word_sets.values()
    )
    assert (
        collect_sorted_tuples(
            jaccard_similarity_join(left_df, right_df, ["store"], threshold).drop(
                "store"
            )
        )
        == expected
    )


@pytest.mark.parametrize("words", [1, 4096])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, words):
    rows = [
        (tenant, number) for tenant in ("a", None) for number in (None, 7, *range(300))
    ]
    keys = [
        ("a", None),
        (None, 7),
        (None, 7),
        ("b", 1),
        *(("a", number) for number in range(0, 300, 10)),
    ]
    df = spark.createDataFrame(rows, "tenant string, number long").coalesce(2)
    keys_df = spark.createDataFrame(keys, "tenant string, number int").coalesce(2)
    candidates, unmatched = map(
        collect_sorted_tuples, split_by_bloom_filter(df, keys_df, words)
    )
    assert Counter(candidates + unmatched) == Counter(rows) and not set(
        unmatched
    ) & set(keys)
    assert words == 1 or len(candidates) < 40
