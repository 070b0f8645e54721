"""All documents in this module are synthetic test data, including the low-quality text and PII."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from stallbook.llm import queries
from stallbook.llm.bounded import get_tokenizer_path
from stallbook.scratch import stage
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(900, 25)
ORIGINAL = generate_text(901, 200)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 40) for doc_id in range(20)} | {
    30: ORIGINAL,
    31: generate_text(31, 60_000),
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 40).replace(" ", "%% ") for doc_id in range(20, 30)
}
FAULTY_DOCS = {
    40: ORIGINAL,
    41: f"{ORIGINAL} and a little more",
    42: f"{generate_text(42, 30)} {ITEM} {generate_text(43, 30)}",
    43: None,
    44: "too short",
    45: f"{generate_text(45, 20)} ann@example.org {generate_text(46, 20)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = [
        (doc_id, text, "xx", None, text and len(text))
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | FAULTY_DOCS).items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(10, 27)]
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    actual = collect_by_id(corpus_pipeline.run(spark, folder))
    expected = CLEAN_DOCS | {45: FAULTY_DOCS[45].replace("ann@example.org", "[EMAIL]")}
    assert {
        doc_id: tokenizer.decode(row["token_ids"]) for doc_id, row in actual.items()
    } == expected
    assert all(
        actual[doc_id]["n_chars"] == len(text) for doc_id, text in expected.items()
    )


@pytest.mark.parametrize("number, n_rows", list(enumerate([3, 12, 13, 13, 13])))
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, folder, number, n_rows
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, ORIGINAL),
        (1, ORIGINAL),
        (None, generate_text(2, 30)),
    ]
    docs_df = add_conflicting_columns(
        table(spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA),
        "kept",
        "n_tokens",
    )
    result_df = stage(corpus_pipeline.STAGES[number][1](spark, docs_df, folder))
    assert collect_sorted_tuples(result_df, "kept") == [("extra",)] * n_rows
    assert (
        result_df.dtypes == docs_df.dtypes or number == len(corpus_pipeline.STAGES) - 1
    )


def test_each_stage_handles_empty_table(spark, folder):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert stage(
            stage_fn(spark, table(spark, [], DOCUMENTS_SCHEMA), folder)
        ).isEmpty()
