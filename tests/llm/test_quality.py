import random
from collections import Counter

from pyspark.sql.functions import col

from stallbook.llm import queries
from stallbook.llm.decision_list import (
    Condition,
    Example,
    Rule,
    first_matching_rule,
    learn_rules,
)
from stallbook.llm.quality import drop_low_quality, fit_quality_rules, evaluate_quality
from tests.helpers import (
    LazyParquetTables,
    get_data_folder,
    get_physical_plan,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_operators,
    collect_by_id,
    documents,
    generate_text,
    split_on_whitespace,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def generate_points(seed, n):
    rng = random.Random(seed)
    return [{name: rng.random() for name in "xyz"} for _ in range(n)]


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "é#\r\n", "\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    at_limit, over_limit = (
        f"a b c d e {generate_text(1, n_filler_words)} a b c d e"
        for n_filler_words in (40, 39)
    )
    texts += [
        *EDGE_CASE_TEXTS,
        at_limit,
        over_limit,
        generate_text(2, 9),
        generate_text(2, 10),
        "a " * 6,
        "a " * 50_000,
    ]
    texts += [f"{generate_text(3, 150_000)}\n{generate_text(3, 7)}"]
    actual = collect_by_id(
        evaluate_quality(
            add_conflicting_columns(
                documents(spark, texts), "n_words", "statistics", "kept"
            ),
            [],
        )
    )
    for doc_id, text in enumerate(texts):
        assert reference_statistics(text).items() <= actual[doc_id].items(), text[:200]
        assert actual[doc_id]["kept"] != actual[doc_id]["base_failed"]


def test_learns_conjunctions_from_noisy_labels():
    def true_label(point):
        return (point["x"] > 0.7 and point["y"] <= 0.4) or point["z"] > 0.95

    rng = random.Random(2)
    rules = learn_rules(
        [
            Example(point, true_label(point) != (rng.random() < 0.02))
            for point in generate_points(1, 3000)
        ]
    )
    assert (
        sum(
            any(rule.holds(point) for rule in rules) == true_label(point)
            for point in generate_points(3, 2000)
        )
        > 1970
    )
    assert len(rules) <= 4 and sum(len(rule.conditions) for rule in rules) <= 9


def test_learns_no_rules_from_noise_or_single_outlier():
    rng = random.Random(1)
    assert (
        learn_rules(
            [Example(point, rng.random() < 0.1) for point in generate_points(2, 1000)]
        )
        == []
    )
    assert learn_rules([Example({"x": x}, x == 0) for x in range(50)]) == []
    assert (
        learn_rules([Example({"x": 1}, rejected) for rejected in (True, False) * 9])
        == learn_rules([])
        == []
    )


def test_returns_name_of_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 2),)),
        Rule((Condition("x", True, 0), Condition("x", False, 3))),
    ]
    rule_names_df = spark.range(4).select(
        "id", first_matching_rule(rules, {"x": col("id")})
    )
    assert [name for _, name in collect_sorted_tuples(rule_names_df)] == [
        None,
        "x > 0 and x <= 3",
        "x > 0 and x <= 3",
        "x > 2",
    ]


def test_handles_edge_case_labels_duplicate_rows_and_extra_columns(spark):
    # Every third text is deliberately corrupted for the test.
    rows = [
        (n, generate_text(n, 30).replace(" ", "$$ " if n % 3 == 0 else " "))
        for n in range(60)
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*rows, rows[1], (None, rows[2][1]), (61, None)]),
        "rejected",
        "statistics",
    )
    labels = [(n, int(n % 3 > 0)) for n in range(30)] + [
        (1, 0),
        (31, None),
        (None, 0),
        (999, 0),
        (61, 0),
    ]
    [rule] = fit_quality_rules(
        docs_df, add_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text")
    )
    assert str(rule).startswith("symbols_per_word > ")
    filtered_df = drop_low_quality(docs_df, [rule])
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        (1,),
        *((n,) for n in range(60) if n % 3),
    ]


def test_handles_empty_tables(spark):
    assert (
        fit_quality_rules(documents(spark, ["a"]), table(spark, [], LABELS_SCHEMA))
        == []
    )
    assert (
        fit_quality_rules(documents(spark, []), table(spark, [(1, 0)], LABELS_SCHEMA))
        == []
    )
    assert evaluate_quality(documents(spark, []), []).isEmpty()


def test_rules_generalize_to_held_out_labels(spark):
    docs_df, labels_df = (
        queries.read_table(spark, get_data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    evaluated_df = (
        evaluate_quality(docs_df, rules)
        .where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_tuples(evaluated_df, "quality", "kept"))
    assert confusion_matrix[1, False] == 0 and confusion_matrix[0, False] >= max(
        5, 4 * confusion_matrix[0, True]
    )


def test_query_runs_without_shuffle_or_python_operators(spark):
    folder = get_data_folder("sf0.001")
    result_df = queries.quality_verdicts(spark, folder)
    assert_no_python_operators(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = collect_by_id(result_df)
    for doc in LazyParquetTables(folder)["documents"]:
        assert (
            reference_statistics(doc["text"]).items() <= actual[doc["doc_id"]].items()
        )
