import hashlib
import random
from collections import defaultdict

import pytest

from stallbook.llm import queries, statements
from stallbook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_temp_index,
)
from stallbook.llm.positional_index import PositionalIndex
from tests.helpers import (
    LazyParquetTables,
    assert_rows_equal,
    get_data_folder,
    capture_spark_events,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    tokenize_for_search,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def find_phrase_matches(words, phrase, slop):
    """Yield the shortest matching span at each start position, using a brute-force scan."""
    for start in range(len(words)):
        n_matched = 0
        for position, word in enumerate(
            words[start : start + len(phrase) + slop], start
        ):
            n_matched += word == phrase[n_matched]
            if n_matched in (0, len(phrase)):
                yield from [(start, position + 1)] * bool(n_matched)
                break


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    """Return texts and their index.

    The random texts use a four-word vocabulary, so phrases often match, overlap, and nearly match across texts.
    """
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("AbcÉ", [6, 3, 1, 1], k=rng.randrange(40)))
        for _ in range(60)
    ] + EDGE_CASE_TEXTS
    path = str(tmp_path_factory.mktemp("index") / "dense")
    PositionalIndex.build(documents(spark, texts), path, segment_bytes=300)
    return texts, PositionalIndex(spark, path)


@pytest.mark.parametrize(
    "slop, words_per_block", [(0, 10**6), (0, 40), (1, 10**6), (3, 40)]
)
def test_search_matches_brute_force(spark, dense, slop, words_per_block):
    texts, index = dense
    rng = random.Random(2)
    phrases = [rng.choices("abcÉ", k=rng.randint(1, 6)) for _ in range(40)] + [
        ["absent"],
        ["a", "absent"],
    ]
    rows = [
        *enumerate(phrases),
        (0, phrases[0]),
        (98, []),
        (99, None),
        (97, ["a", None]),
    ]
    matches_df = index.search(
        table(spark, rows, "phrase_id int, words array<string>"), slop, words_per_block
    )
    assert collect_sorted_tuples(
        matches_df, "phrase_id", "doc_id", "start", "end"
    ) == sorted(
        (str(phrase_id), doc_id, *span)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for span in find_phrase_matches(tokenize_for_search(text), phrase, slop)
    )


def test_segments_split_across_tasks_return_same_matches(spark, dense, tmp_path):
    texts, index = dense
    PositionalIndex.build(
        documents(spark, texts), f"{tmp_path}/whole", segment_bytes=300
    )
    index_df = spark.read.parquet(f"{tmp_path}/whole")
    index_df.where("segment % 2 = 0").union(
        index_df.where("segment % 2 = 1").repartition(3)
    ).write.parquet(f"{tmp_path}/cut")
    phrases_df = table(
        spark,
        enumerate([["a", "b"], ["c", "a", "a"], ["one"]]),
        "phrase_id int, words array<string>",
    )
    expected = collect_sorted_tuples(index.search(phrases_df, slop=1))
    assert (
        expected
        and collect_sorted_tuples(
            PositionalIndex(spark, f"{tmp_path}/cut").search(phrases_df, slop=1)
        )
        == expected
    )


def test_search_shuffles_each_phrase_once_and_no_postings(spark, tmp_path):
    words = generate_text(1, 60).split()
    index = PositionalIndex.build(
        documents(spark, [" ".join(words)] * 40), f"{tmp_path}/index", segment_bytes=1
    )
    phrases_df = table(
        spark,
        [(n, words[n : n + 10]) for n in range(50)],
        "phrase_id int, words array<string>",
    )
    matches = []
    events = capture_spark_events(
        spark, lambda: matches.extend(index.search(phrases_df).collect())
    )
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert (
        len(matches) == 50 * 40
        and sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        < 2 * 50
    )


def test_index_counts_words_in_edge_case_texts(dense):
    texts, index = dense
    expected = [(n, len(tokenize_for_search(text))) for n, text in enumerate(texts)]
    assert collect_sorted_tuples(index.documents(), "doc_id", "n_words") == expected


def test_handles_ngram_windows_short_items_and_edge_case_items(spark):
    long_item = generate_text(1, 30).split()
    short_item = "Tiny ITEM, here"
    texts = [
        f"{generate_text(2, 5)} {' '.join(long_item[3:15]).upper()}! {generate_text(3, 5)}",
        " ".join(long_item[:9]),
        "a tiny item here; tiny-item-here",
        f"{generate_text(4, 200_000)} {' '.join(long_item[-10:])} tiny item here",
        "nameless",
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (9, " ".join(long_item)),
        (10, short_item),
        (10, short_item),
        (3, None),
        (4, "..."),
        (None, "nameless"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "n_words", "segment", "term", "hits"
    )
    actual = collect_by_id(
        find_contamination(
            build_temp_index(docs_df),
            add_conflicting_columns(
                table(spark, items, ITEMS_SCHEMA), "words", "start"
            ),
        )
    )
    assert [(actual[n]["n_hit"], actual[n]["item_ids"]) for n in range(5)] == [
        (12, ["9"]),
        (0, []),
        (6, ["10"]),
        (13, ["10", "9"]),
        (1, []),
    ]
    assert actual[3]["n_words"] == 200_013
    assert actual[2]["hits"] == [{"start": 1, "end": 4}, {"start": 4, "end": 7}]
    assert {n for n, row in actual.items() if row["contaminated"]} == {
        0,
        2,
        3,
        4,
    } and len(actual) == len(texts)


def test_slop_matches_passage_with_inserted_word(spark):
    words = generate_text(1, 10).split()
    index = build_temp_index(
        documents(spark, [" ".join([*words[:5], "inserted", *words[5:]])])
    )
    items_df = table(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    assert [
        find_contamination(index, items_df, slop=slop).first()["n_hit"]
        for slop in (0, 1)
    ] == [0, 11]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "the leak"),
        (1, "the leak"),
        (None, "a leak"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "contaminated")
    items_df = table(spark, [(7, "leak")], ITEMS_SCHEMA)
    contamination_df = find_contamination(build_temp_index(docs_df), items_df)
    assert collect_sorted_tuples(contamination_df, "doc_id", "n_hit") == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 0),
        (3, 0),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [(2,), (2,), (3,)]


def test_contamination_does_not_affect_other_texts_with_same_id(spark):
    rows = [(doc_id, text) for doc_id in (None, 1) for text in ("a leak", "clean")]
    docs_df = add_conflicting_columns(table(spark, rows), "text_hash")
    items_df = table(spark, [(7, "leak")], ITEMS_SCHEMA)
    contamination_df = find_contamination(build_temp_index(docs_df), items_df)
    assert collect_sorted_tuples(contamination_df, "doc_id", "n_words", "n_hit") == [
        (None, 1, 0),
        (None, 2, 1),
        (1, 1, 0),
        (1, 2, 1),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, items_df), "doc_id", "text"
    ) == [(None, "clean"), (1, "clean")]


def test_handles_empty_tables(spark):
    assert find_contamination(
        build_temp_index(documents(spark, [])), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, ["a", None]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 2
    )


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    expected = run_duckdb_query(statements.BENCHMARK_CONTAMINATION, folder)
    result_df = queries.benchmark_contamination(spark, folder)
    assert any(row["contaminated"] for row in expected) and result_df.columns == list(
        expected[0]
    )
    assert_rows_equal(result_df, expected)


def test_query_matches_brute_force_ngram_lookup(spark):
    folder = get_data_folder("sf0.01")
    item_ids_by_ngram = defaultdict(set)
    tables = LazyParquetTables(folder)
    for item in tables["benchmark"]:
        if words := tokenize_for_search(item["text"]):
            for start in range(max(len(words) - 9, 1)):
                item_ids_by_ngram[tuple(words[start : start + 10])].add(
                    str(item["item_id"])
                )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    expected = []
    for doc in tables["documents"]:
        words = tokenize_for_search(doc["text"])
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "n_items": len(item_ids),
                "items_sha256": hashlib.sha256(
                    ",".join(sorted(item_ids)).encode()
                ).hexdigest(),
                "contaminated": bool(hit_positions),
            }
        )
    assert_rows_equal(queries.benchmark_contamination(spark, folder), expected)
