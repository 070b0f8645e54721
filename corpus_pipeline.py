"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

This script is part of `stallbook.llm`. Each stage takes the output of the previous stage and a
folder containing the `labels` and `benchmark` tables. Stages pass extra columns through, and empty
input produces empty output. See each operator's docstring for how it handles edge cases.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stallbook.llm import decontamination, near_duplicates, pieces, pii, quality
from stallbook.llm.bounded import get_tokenizer_path
from stallbook.llm.pii_examples import generate_synthetic_examples
from stallbook.llm.queries import PIECE_MODEL, read_table
from stallbook.scratch import stage
from stallbook.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including null and empty texts."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Texts with no words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Texts with no words never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null texts stay null."""
    redacted_df = pii.redact_pii(
        docs, pii.fit_pii_tagger(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip`. A null text produces no tokens."""
    return pieces.encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("personal_data", redact_documents),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "input", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
