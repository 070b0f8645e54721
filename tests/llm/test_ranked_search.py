import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stallbook.llm import queries, ranked_search, statements
from stallbook.llm.ranked_search import (
    Bm25,
    group_identical_bags,
    rank_documents,
    build_term_bags,
)
from tests.helpers import (
    assert_rows_equal,
    get_data_folder,
    get_physical_plan,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    tokenize_for_search,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_bm25(docs, items, top_k=20, k1=12, b=25):
    bags = [
        (doc_id, Counter(tokenize_for_search(text)))
        for doc_id, text in docs
        if tokenize_for_search(text)
    ]
    n_documents = len(bags)
    total_length = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)
    query_terms_by_item = defaultdict(list)
    for item_id, text in set(items):
        query_terms_by_item[item_id] += tokenize_for_search(text)

    def compute_score(terms, bag):
        length_factor = 100 - b + b * bag.total() * n_documents // total_length
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * bag[term] // (1000 * bag[term] + k1 * length_factor))
            for term in terms
            if term in bag
        )

    rows = []
    for item_id, terms in query_terms_by_item.items():
        ranked = sorted(
            (-compute_score(terms, bag), doc_id)
            for doc_id, bag in bags
            if doc_id is not None
        )
        rows += [
            {"item_id": item_id, "rank": rank, "doc_id": doc_id, "score": -neg_score}
            for rank, (neg_score, doc_id) in enumerate(ranked[:top_k], 1)
            if neg_score
        ]
    return rows


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    assert_rows_equal(
        queries.best_documents_per_item(spark, folder),
        run_duckdb_query(statements.BEST_DOCUMENTS_PER_ITEM, folder),
    )


def test_handles_edge_case_texts_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = generate_text(1, 500_000, "abcd")
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (20, "one two"),
        (20, "one two"),
        (20, "two"),
        (None, "one"),
    ]
    items = [
        *enumerate([*EDGE_CASE_TEXTS, long_text[:50_000]]),
        (30, "Two two"),
        (30, "Two two"),
        (30, "one"),
        (None, "ONE"),
    ]
    conflicting_columns = ("score", "rank", "item", "terms", "length", "key")
    ranked_df = rank_documents(
        add_conflicting_columns(table(spark, docs), "item_id", *conflicting_columns),
        add_conflicting_columns(
            table(spark, items, ITEMS_SCHEMA), *conflicting_columns
        ),
    )
    assert_rows_equal(ranked_df, brute_force_bm25(docs, items))


def test_breaks_ties_by_doc_id_within_and_across_groups_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(ranked_search, "CELLS_AT_ONCE", 200)
    words = ["a", "b", "c", "d", "unasked", "other"]
    docs = [
        (
            n * 7919 % 1000 - 500,
            " ".join(words[n // 6**position % 6] for position in range(4)),
        )
        for n in range(900)
    ]
    items = list(enumerate(["a", "a b", "d c c", "a b c d", "absent", "b"]))
    ranked_df = rank_documents(
        table(spark, docs),
        table(spark, items, ITEMS_SCHEMA),
        7,
        Bm25(20, 75),
        block_bytes=200,
    )
    assert_rows_equal(ranked_df, brute_force_bm25(docs, items, 7, 20, 75))


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark):
    items_df = table(
        spark, [("common", "the"), ("both", "the rare")], "item_id string, text string"
    )
    ranked_df = rank_documents(documents(spark, ["the rare"] + ["the"] * 600), items_df)
    assert collect_sorted_tuples(ranked_df, "item_id", "doc_id") == [("both", 0)]


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")])]
)
def test_returns_no_rows_without_documents_or_items(spark, texts, items):
    assert rank_documents(
        documents(spark, texts), table(spark, items, ITEMS_SCHEMA)
    ).isEmpty()


def test_groups_texts_differing_only_in_non_query_terms_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    texts = ["a b x", "B, y; A", "z a b", "a a b", "a b", "x y z"]
    bags_df = build_term_bags(
        documents(spark, texts), pa.array([b"a", b"b"], pa.large_binary())
    )
    groups_df = group_identical_bags(
        bags_df.withColumn("length_factor", col("length")), top=2
    )
    assert collect_sorted_tuples(groups_df, "members", "counts") == [
        ([0, 1], [1, 1]),
        ([3], [2, 1]),
        ([4], [1, 1]),
    ]
    plan = get_physical_plan(groups_df).partition("== Initial Plan ==")[0]
    assert (
        plan.count("Exchange") == 1
        and "WindowGroupLimit" in plan.partition("Exchange")[2]
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        Bm25(b_percent=101)
    with pytest.raises(ValueError):
        rank_documents(documents(spark, []), table(spark, [], ITEMS_SCHEMA), top=0)
