"""Queries that run each operator on a folder of tables with production settings and return a flat schema.

The folder contains the Parquet tables `documents`, `benchmark`, `labels` and `pages`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from stallbook.llm import (
    decontamination,
    fill_in_middle,
    language,
    licenses,
    near_duplicates,
    pieces,
    pii,
    quality,
    ranked_search,
    simhash,
    token_files,
    urls,
)
from stallbook.llm.bounded import get_tokenizer_path
from stallbook.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from stallbook.llm.pii_examples import generate_synthetic_examples
from stallbook.llm.pii_patterns import PATTERNS
from stallbook.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
LANGUAGE_FOLDS = 5
URL_RULES = (
    urls.UrlRule("com", "/", allow=True),
    urls.UrlRule("example.com", "/en/", allow=False),
    urls.UrlRule("www.example.com", "/en/", allow=True),
    urls.UrlRule("net", "/es/", allow=False),
    urls.UrlRule("net", "/fr/", allow=False),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching items."""
    index = decontamination.build_temp_index(read_table(spark, folder, "documents"))
    return decontamination.find_contamination(
        index, read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded = pieces.encode_pieces(
        read_table(spark, folder, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses and best match score. The `base` columns cover only license name matches."""
    texts, spans = licenses.scan_licenses(
        read_table(spark, folder, "documents"), NAME_TEMPLATES + NOTICE_TEMPLATES
    )
    is_name = col("template") < len(NAME_TEMPLATES)
    matches = spans.groupBy(
        col("doc_id").alias("found_id"), col("text_hash").alias("found_hash")
    ).agg(
        count_if(is_name).alias("n_base"),
        F.min(when(is_name, col("start"))).alias("first_word"),
        F.max(when(is_name, col("start"))).alias("last_word"),
        _format_sorted_set(when(is_name, col("label"))).alias("base_labels"),
        _format_sorted_set(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    return (
        texts.join(
            matches, expr("doc_id <=> found_id AND text_hash = found_hash"), "left"
        )
        .drop("text_hash", "found_id", "found_hash")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One fold in five is `held_out` from training."""
    held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(docs.where("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _format_spans(col("lang_spans"), "lang").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, folder, "documents")
    rules = quality.fit_quality_rules(docs, read_table(spark, folder, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark)
    docs = read_table(spark, folder, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    token_files.write_token_files(
        docs, output_dir, tokenizer_path, END_ID, special_tokens_as_text=False
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed. The template tree is trained on page content quality."""
    quality_rules = quality.fit_quality_rules(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return urls.filter_urls(
        read_table(spark, folder, "pages"),
        urls.is_junk_page("html", quality_rules),
        URL_RULES,
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans. The counts and `base_sha256` cover only spans marked `proven`."""
    pii_df = pii.find_pii(
        read_table(spark, folder, "documents"),
        pii.fit_pii_tagger(generate_synthetic_examples(spark)),
    )
    proven_spans = F.filter("pii_spans", lambda span: span["proven"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(proven_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(_format_spans(proven_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("pii_spans"), "kind").alias("spans"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its cluster at a Hamming radius of 4."""
    clusters = simhash.cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return ranked_search.rank_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with hashes of the output and restored text."""
    examples = fill_in_middle.apply_fim(read_table(spark, folder, "documents")).drop(
        "text"
    )
    return fill_in_middle.restore_texts(examples).select(
        "doc_id",
        col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("fim_text", 256).alias("output_sha256"),
        sha2("text", 256).alias("restored_sha256"),
    )


def _format_sorted_set(value: Column) -> Column:
    return array_join(sort_array(collect_set(value)), ",")


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
