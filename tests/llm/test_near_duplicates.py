import math
import random
from itertools import combinations

import numpy as np
import pytest

from stallbook.llm import near_duplicates, queries, statements
from stallbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stallbook.llm.set_sketch import SetSketch
from tests.helpers import (
    assert_rows_equal,
    get_data_folder,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
    table,
    add_conflicting_columns,
)


def brute_force_groups(texts):
    tokenized_texts = [
        split_on_whitespace((text or "").translate(ASCII_LOWER)) for text in texts
    ]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and groups[a] != groups[b]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def compute_sketch(*sets):
    return SetSketch().registers(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))


@pytest.fixture(scope="module")
def elements():
    return np.random.default_rng(1).integers(2**64, size=400_000, dtype=np.uint64)


def test_merged_sketches_equal_sketch_of_union(elements):
    left, empty, right, union = compute_sketch(
        elements[:90_000], elements[:0], elements[70_000:], elements
    )
    assert (SetSketch.merge(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize(
    "only_left, shared, only_right",
    [(50, 300, 50), (0, 300, 100), (250, 100, 50), (200, 0, 200)],
)
def test_jaccard_estimates_are_unbiased_with_no_false_negatives(
    elements, only_left, shared, only_right
):
    unions = elements.reshape(1000, 400)
    true_jaccard = shared / 400
    left = compute_sketch(*unions[:, : only_left + shared])
    right = compute_sketch(*unions[:, only_left:])
    sizes = np.full(1000, only_left + shared), np.full(1000, shared + only_right)
    estimate, rejection_score = SetSketch().compare(left, right, *sizes, 0.75)
    assert abs(estimate.mean() - true_jaccard) < 0.01 and estimate.std() < 0.045
    assert (
        (rejection_score <= SimilarityConfig().max_doubt) == (true_jaccard >= 0.75)
    ).all()


@pytest.mark.parametrize("crowded", [2, 16])
def test_groups_match_brute_force(spark, crowded):
    rng = random.Random(1)
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 60)
    sliding_window_words = generate_text(3, 400).split()
    texts = [apply_random_edits(original, rng.randrange(7), rng) for _ in range(150)]
    texts += [apply_random_edits(generate_text(4, 100), 2, rng) for _ in range(60)]
    texts += [
        f"{boilerplate} {generate_text(100 + i // 2, rng.randrange(5, 40))}"
        for i in range(120)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        generate_text(5, 34),
        generate_text(5, 44),
        generate_text(6, 33),
        generate_text(6, 44),
        "A b",
        "a\nB",
        "a b c",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(crowded=crowded)
    )
    assert collect_sorted_tuples(groups_df) == brute_force_groups(texts)


def test_templated_pages_are_verified_in_tiles_except_in_small_buckets(
    spark, monkeypatch
):
    rng = random.Random(2)
    words = generate_text(7, 400).split()
    candidate_pair_dfs = []
    pages = [
        " ".join(
            f"{word}{rng.randrange(10)}" if position % 20 == 10 else word
            for position, word in enumerate(words)
        )
        for _ in range(600)
    ]
    original_screen = near_duplicates._screen
    monkeypatch.setattr(
        near_duplicates,
        "_screen",
        lambda pairs, *args: candidate_pair_dfs.append(pairs)
        or original_screen(pairs, *args),
    )
    actual = collect_sorted_tuples(
        find_near_duplicate_groups(
            documents(spark, pages), SimilarityConfig(tile_size=30_000)
        )
    )
    assert (
        actual == brute_force_groups(pages)
        and 5 < sum(not is_kept for *_, is_kept in actual) < 100
    )
    assert candidate_pair_dfs[-1].count() < math.comb(len(pages), 2) / 10


def test_handles_long_texts_duplicate_rows_null_ids_and_extra_columns(spark):
    long_text = generate_text(1, 150_000)
    same_prefix_text = f"{long_text[:400_000]} {generate_text(2, 80_000)}"
    rows = [
        (5, long_text),
        (4, f"{long_text} end"),
        (6, same_prefix_text),
        (7, "twice"),
        (7, "twice"),
        (8, "twice"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*rows, (None, "twice"), (9, None)]),
        "kept",
        "size",
        "group",
        "sketch",
    )
    assert collect_sorted_tuples(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (4, 4, True),
        (5, 4, False),
        (6, 6, True),
        (7, 7, True),
        (7, 7, True),
        (8, 7, False),
        (9, 9, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 4, 6, 7, 9)
    ]


def test_shared_id_merges_groups_of_all_its_texts(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (1, first),
        (2, second),
        (5, first),
        (5, second),
        (5, third),
        (5, None),
        (6, f"{third} end"),
        (7, "alone"),
    ]
    docs_df = table(spark, rows)
    actual = collect_sorted_tuples(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert actual == [(1, 1), (2, 1), *[(5, 1)] * 4, (6, 1), (7, 7)]


def test_heavily_duplicated_rows_are_compared_once(spark):
    near_duplicates_df = table(
        spark, [(1, generate_text(1, 100)), (2, f"{generate_text(1, 100)} end")]
    )
    docs_df = near_duplicates_df.selectExpr("*", "explode(sequence(1, 20000)) AS copy")
    counts_df = (
        find_near_duplicate_groups(docs_df).groupBy("doc_id", "component_id").count()
    )
    assert collect_sorted_tuples(counts_df) == [(1, 1, 20_000), (2, 1, 20_000)]


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    expected = run_duckdb_query(statements.NEAR_DUPLICATE_COMPONENTS, folder)
    result_df = queries.near_duplicate_components(spark, folder)
    assert not all(row["kept"] for row in expected) and result_df.columns == list(
        expected[0]
    )
    assert_rows_equal(result_df, expected)
