import random
import re

import pytest

from stallbook.llm import queries
from stallbook.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from stallbook.llm.licenses import find_licenses
from tests.helpers import (
    LazyParquetTables,
    get_data_folder,
    capture_query_plans,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_operators,
    collect_by_id,
    documents,
    generate_text,
    tokenize_for_search,
    table,
    add_conflicting_columns,
)

LICENSE_WORDS = generate_text(1, 60).split()
NOTICE = [LicenseTemplate("made-up", " ".join(LICENSE_WORDS))]
SPANS_SCHEMA = "doc_id long, template int, start long, end long"


def find_license_name_positions(text):
    words = tokenize_for_search(text)
    return [
        (start, label)
        for label, phrase in (
            (template.label, tokenize_for_search(template.text))
            for template in NAME_TEMPLATES
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def test_finds_edited_notices_across_alignment_diagonals(spark):
    variants = [
        LICENSE_WORDS,
        [*LICENSE_WORDS[:20], "two", "more", *LICENSE_WORDS[20:]],
        [
            *LICENSE_WORDS[:10],
            *LICENSE_WORDS[13:30],
            "swapped",
            *LICENSE_WORDS[31:45],
            "added",
            *LICENSE_WORDS[45:],
        ],
        [*LICENSE_WORDS[:20], "x", LICENSE_WORDS[21], "y", *LICENSE_WORDS[23:]],
        LICENSE_WORDS + LICENSE_WORDS,
        LICENSE_WORDS[:30],
        LICENSE_WORDS[30:] + LICENSE_WORDS[:30],
        [*LICENSE_WORDS[:10], *generate_text(2, 40).split(), *LICENSE_WORDS[50:]],
    ]
    docs_df = documents(
        spark,
        [
            f"{generate_text(3, 7)} {', '.join(words).upper()}\n{generate_text(4, 3)}"
            for words in variants
        ],
    )
    assert collect_sorted_tuples(
        find_licenses(docs_df, NOTICE), "doc_id", "start", "end", "score"
    ) == [
        (0, 7, 67, 1.0),
        (1, 7, 69, 1 - 2 / 60),
        (2, 7, 65, 1 - 5 / 60),
        (3, 7, 67, 1 - 2 / 60),
        (4, 7, 67, 1.0),
        (4, 67, 127, 1.0),
    ]


def test_finds_verbatim_notice_surrounded_by_its_own_fragments(spark):
    rng, texts, expected = random.Random(1), [], set()
    for template_idx, template in enumerate(NOTICE_TEMPLATES):
        words = tokenize_for_search(template.text)

        def sample_fragments():
            starts = rng.choices(range(len(words)), k=rng.randint(0, 6))
            return [
                word
                for start in starts
                for word in words[start : start + rng.randint(4, 8)]
            ]

        for prefix, suffix in [
            (words[:5] * 2, []),
            (words[:5] * 500, words[-4:] * 500),
        ] + [(sample_fragments(), sample_fragments()) for _ in range(20)]:
            doc_words = [*prefix, *words, *suffix]
            starts = [
                start
                for start in range(len(doc_words))
                if doc_words[start : start + len(words)] == words
            ]
            expected |= {
                (len(texts), template_idx, start, start + len(words))
                for start in starts
            }
            texts.append(" ".join(doc_words))
    exact_matches_df = find_licenses(documents(spark, texts), NOTICE_TEMPLATES).where(
        "score = 1"
    )
    assert collect_sorted_tuples(
        exact_matches_df, "doc_id", "template", "start", "end"
    ) == collect_sorted_tuples(table(spark, expected, SPANS_SCHEMA))


def test_adjacent_fragments_do_not_cause_missed_or_duplicate_matches(spark):
    edited_words = [*LICENSE_WORDS[:20], "two", "more", *LICENSE_WORDS[20:]]
    variants = [
        LICENSE_WORDS[:5] + LICENSE_WORDS,
        LICENSE_WORDS[:5] * 4 + edited_words,
        edited_words + LICENSE_WORDS[-5:] * 4,
    ]
    matches_df = find_licenses(documents(spark, map(" ".join, variants)), NOTICE)
    assert collect_sorted_tuples(matches_df, "doc_id", "start", "end", "score") == [
        (0, 5, 65, 1.0),
        (1, 20, 82, 1 - 2 / 60),
        (2, 0, 62, 1 - 2 / 60),
    ]


def test_every_default_template_matches_its_own_text(spark):
    templates = NAME_TEMPLATES + NOTICE_TEMPLATES
    matches_df = find_licenses(
        documents(spark, [template.text for template in templates])
    )
    self_matches = collect_sorted_tuples(
        matches_df.where("doc_id = template"), "template", "label", "score"
    )
    assert self_matches == [
        (template_idx, template.label, 1.0)
        for template_idx, template in enumerate(templates)
    ]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = table(
        spark, [(1, "MIT license"), (1, "MIT license"), (None, "a cc-by-nc work")]
    )
    matches_df = find_licenses(
        add_conflicting_columns(docs_df, "words", "template", "label", "k", "position")
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "label", "start") == [
        (None, "cc-by", 1),
        (None, "cc-by-nc", 1),
        (1, "mit", 0),
    ]


def test_texts_with_same_id_are_matched_independently(spark, tmp_path):
    halves = [LICENSE_WORDS[:30], [*["filler"] * 30, *LICENSE_WORDS[30:]]]
    assert find_licenses(
        table(spark, [(None, " ".join(words)) for words in halves]), NOTICE
    ).isEmpty()
    rows = [(1, "MIT license"), (1, "the Apache License"), (1, "none")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_labels(spark, str(tmp_path))
    assert collect_sorted_tuples(result_df, "n_words", "base_labels") == [
        (1, ""),
        (2, "mit"),
        (3, "apache"),
    ]


def test_handles_empty_tables_and_rejects_invalid_templates(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
    for templates in ([], [LicenseTemplate("wordless", "...")]):
        with pytest.raises(ValueError):
            find_licenses(documents(spark, ["a"]), templates)
    with pytest.raises(ValueError, match="at most 10 characters"):
        find_licenses(documents(spark, ["a"]), NOTICE, max_total_chars=10)


def test_query_scans_documents_once_without_python_operators(spark):
    plans = capture_query_plans(
        spark,
        lambda: queries.license_labels(spark, get_data_folder("sf0.001")).toArrow(),
    )
    assert sum(plan.count("documents.parquet") for plan in plans) == 1
    assert not any(re.search("Python|Pandas|Arrow|RDD", plan) for plan in plans)


def test_query_counts_every_exact_license_name_match(spark, tmp_path):
    texts = [
        row["text"]
        for row in LazyParquetTables(get_data_folder("sf0.001"))["documents"]
    ] + EDGE_CASE_TEXTS
    texts += [
        "CC BY cc_by CC cc by by",
        "mit licenses, MIT\nLICENSE",
        "gnu general public",
        "cc by " * 40_000,
    ]
    texts += [generate_text(1, 150_000) + " GNU General Public License"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_labels(spark, str(tmp_path))
    assert_no_python_operators(result_df)
    actual = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        name_matches, row = find_license_name_positions(text), actual[doc_id]
        starts = [start for start, _ in name_matches]
        labels = sorted({label for _, label in name_matches})
        assert (row["n_words"], row["n_base"]) == (
            len(tokenize_for_search(text)),
            len(name_matches),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row["base_labels"] == ",".join(labels) and set(labels) <= set(
            row["labels"].split(",")
        )
        assert row["score"] == (1.0 if row["labels"] else 0.0)
