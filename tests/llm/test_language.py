import zlib

import pytest

from stallbook.llm import queries
from stallbook.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.helpers import LazyParquetTables, get_data_folder, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.llm.plain_language import compute_language_shares

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmnst", "bb": "aouklprst", "cc": "éñжщ漢字at"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 50, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(40)
    ]
    rows += [
        (None, "dd"),
        ("123", "ee"),
        (generate_text(1, 50), None),
        *[rows[0]] * 100,
    ]
    return add_conflicting_columns(
        table(spark, rows, LABELLED_SCHEMA), "excerpt", "rank"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_code_switched_text_is_split_at_language_boundaries(spark, model):
    parts = [
        ("aa", "😀 meine " + generate_text(100, 30, "aeimn")),
        ("cc", generate_text(101, 8, "éñжщ")),
        ("bb", generate_text(102, 12, "oupr")),
    ]
    text = ", ".join(part for _, part in parts)
    [row] = collect_by_id(identify_languages(documents(spark, [text]), model)).values()
    actual = [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["lang_spans"]
    ]
    assert actual == [(lang, part.removeprefix("😀 ")) for lang, part in parts]
    assert row["lang_pred"] == "aa" and row["score"] == pytest.approx(31 / 51, abs=0.03)


def test_ambiguous_word_is_labelled_from_context(spark, model):
    texts = [
        f"{generate_text(7, 8, ALPHABETS[lang])} talks {generate_text(8, 8, ALPHABETS[lang])}"
        for lang in ("aa", "bb")
    ]
    actual = collect_by_id(identify_languages(documents(spark, texts), model))
    assert [[span["lang"] for span in actual[n]["lang_spans"]] for n in (0, 1)] == [
        ["aa"],
        ["bb"],
    ]


def test_handles_edge_case_and_long_texts(spark, model):
    majority_lang_last_text = f"{generate_text(1, 20_000, ALPHABETS['aa'])} {generate_text(2, 40_000, ALPHABETS['bb'])}"
    texts = [majority_lang_last_text, "m" * 100_000, "12 34 😀 ½", *EDGE_CASE_TEXTS]
    actual = collect_by_id(
        identify_languages(
            add_conflicting_columns(documents(spark, texts), "score", "lang"), model
        )
    )
    assert model.languages == list(ALPHABETS) and actual[0]["lang_pred"] == "bb"
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        if any(map(str.isalpha, text or "")):
            assert (
                row["lang_pred"] in ALPHABETS
                and 0 < row["score"] <= 1
                and row["lang"] == "extra"
            )
        else:
            assert (row["lang_pred"], row["score"], row["lang_spans"]) == ("und", 0, [])


def test_handles_duplicate_rows_null_ids_and_ties(spark):
    uniform_model = LanguageModel.fit([("bb", "1"), ("aa", "2")])
    predictions_df = identify_languages(
        table(spark, [(None, "word"), (1, "word"), (1, "word")]), uniform_model
    )
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score") == [
        (None, "aa", 0.5),
        (1, "aa", 0.5),
        (1, "aa", 0.5),
    ]


def test_training_sample_is_independent_of_partitioning(labelled):
    baseline_model, repartitioned_model = (
        fit_language_model(df, 10, 100) for df in (labelled, labelled.repartition(7))
    )
    assert (baseline_model.crf.weights == repartitioned_model.crf.weights).all()


def test_max_languages_is_configurable(spark):
    letter_by_lang = {f"l{n:03}": chr(0x4E00 + n) for n in range(101)}
    labelled_df = table(
        spark,
        [
            (generate_text(1, 6, letter), lang)
            for lang, letter in letter_by_lang.items()
        ],
        LABELLED_SCHEMA,
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(labelled_df)
    predictions_df = identify_languages(
        labelled_df, fit_language_model(labelled_df, max_languages=101)
    )
    assert collect_sorted_tuples(predictions_df, "lang", "lang_pred") == [
        (lang, lang) for lang in letter_by_lang
    ]


def test_query_matches_reference_model_trained_without_held_out_docs(spark, tmp_path):
    rows = [
        (generate_text(seed, 30, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(15)
    ]
    rows += [
        (f"{rows[n][0].upper()}; {rows[n + 15][0][: 9 * n]}", None) for n in range(30)
    ]
    rows += [(text, None) for text in EDGE_CASE_TEXTS]
    held_out_ids = {n for n in range(len(rows)) if zlib.crc32(str(n).encode()) % 5 == 0}
    docs = [
        (n, text, "unseen" if n in held_out_ids else lang)
        for n, (text, lang) in enumerate(rows)
    ]
    table(spark, docs, f"doc_id long, {LABELLED_SCHEMA}").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_id(queries.document_languages(spark, str(tmp_path)))

    model = LanguageModel.fit(
        sorted((lang, text) for _, text, lang in docs if lang in ALPHABETS)
    )
    assert len(actual) == len(docs)
    for doc_id, text, _ in docs:
        shares = compute_language_shares(model, text)
        row = actual[doc_id]
        assert (row["held_out"], row["lang_pred"]) == (
            doc_id in held_out_ids,
            max(shares, key=shares.get),
        )
        assert row["score"] == pytest.approx(max(shares.values()), abs=1e-4)


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, ["word"]), untrained_model), "lang_pred"
    ) == [("und",)]


def test_accuracy_on_held_out_documents(spark):
    folder = get_data_folder("sf0.01")
    actual = collect_by_id(queries.document_languages(spark, folder))
    docs = LazyParquetTables(folder)["documents"]
    held_out_docs = [
        doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert {doc["doc_id"] for doc in held_out_docs} == {
        doc_id for doc_id, row in actual.items() if row["held_out"]
    }
    assert sum(
        actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out_docs
    ) >= 0.97 * len(held_out_docs)
