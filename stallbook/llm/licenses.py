"""Fuzzy license notice detection by seed-and-extend with diagonal voting, using only Spark expressions.

Hashed word n-grams of each text are joined to an index of template n-grams. Each seed match (a `vote`)
lies on a diagonal: its position in the text minus its position in the template. An exact copy of a
template puts all seeds on one diagonal, and each inserted or deleted word shifts them to an adjacent one.
Nearby diagonals are therefore merged into a band. Within a band, each diagonal is extended to the
candidate span that covers the most of the template, which is verified by word-level edit distance.

Texts are scanned once and only seed matches are retained. Each seed carries the next few words, which
avoids a join back to the texts.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    rpad,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from stallbook.llm.columns import optimizer_barrier, search_words, text_hash
from stallbook.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from stallbook.operators.merge import keep_latest
from stallbook.scratch import stage

DOCUMENT_KEY = ("doc_id", "text_hash")
BAND_KEY = (*DOCUMENT_KEY, "template", "band")

# Encode each word as one character so that `levenshtein` counts word edits. The code point is the word's first
# position in the template, offset into Unicode's supplementary planes. Words not in the template map to "?".
FIRST_SYMBOL, NO_SYMBOL = 0x10000, "?"


class LicenseScan(NamedTuple):
    texts: DataFrame
    """One row per scanned row: `doc_id`, `text_hash`, `n_words`."""
    spans: DataFrame
    """One row per verified span: `doc_id`, `text_hash`, `template` (its index), `label`, `start`, `end`, `score`."""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    gram_words: int = 4,
    max_gap: int = 8,
    max_total_chars: int = 1_000_000,
) -> LicenseScan:
    """Find template matches in each text. Templates are broadcast, so exceeding `max_total_chars` raises ValueError.

    Positions are zero-based indices into `columns.search_words`, end exclusive. `score` is 1 minus the
    span's edit distance divided by the template's word count. A template shorter than `gram_words` is a
    single n-gram. Diagonals at most `max_gap` apart are merged, and words further than that from a seed
    match count as edits. Exact matches are always reported, regardless of context. A fuzzy match is
    suppressed by an overlapping span in the same band with fewer edits, with ties going to the earlier span.

    Empty input and null or empty texts produce no spans. Long texts are not truncated. All templates that
    match at the same position are reported. Duplicate rows do not produce duplicate spans. Different texts
    sharing a `doc_id` (including null) are scanned separately and identified by `text_hash`. Other columns
    are ignored.
    """
    if (
        not templates
        or sum(len(template.text) for template in templates) > max_total_chars
    ):
        raise ValueError(
            f"Give at least one template, and at most {max_total_chars} characters in all"
        )
    catalog = _build_template_catalog(docs.sparkSession, templates, gram_words)
    min_k, max_template_words, max_edits = catalog.agg(
        F.min("k"), F.max(size("wording")), F.max("max_edits")
    ).first()
    if not min_k:
        raise ValueError("Every template needs a word")
    scanned = stage(_find_seed_matches(docs, catalog, min_k, max_gap))
    texts = scanned.where("template IS NULL").select(
        *DOCUMENT_KEY, col("vote.position").cast("long").alias("n_words")
    )
    candidates = _extend_seed_matches(
        _merge_diagonals(scanned.where("template IS NOT NULL")), max_edits
    )
    return LicenseScan(
        texts,
        _select_best_spans(
            _verify_candidates(candidates, catalog, max_template_words),
            max_template_words + max_edits,
        ),
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    **options: int,
) -> DataFrame:
    """Return the matched license spans. See `scan_licenses` for options and edge cases."""
    return scan_licenses(docs, templates, **options).spans


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    labels, texts, min_scores = (lit(list(values)) for values in zip(*templates))
    templates_df = spark.range(1).select(
        inline(arrays_zip(lit(list(range(len(templates)))), labels, texts, min_scores))
    )
    return (
        templates_df.toDF("template", "label", "text", "min_score")
        .withColumn("wording", search_words("text"))
        .withColumn("k", least(size("wording"), lit(gram_words)))
        .withColumn(
            "max_edits",
            expr("floor(size(wording) * (1 - CAST(min_score AS decimal(7, 6))))").cast(
                "int"
            ),
        )
        .drop("text", "min_score")
    )


def _ngram_hash(words_col: str, position_col: str, k: Column | int) -> Column:
    return xxhash64(F.slice(words_col, col(position_col) + 1, k))


def _find_seed_matches(
    docs: DataFrame, catalog: DataFrame, min_k: int, max_gap: int
) -> DataFrame:
    """Match n-grams of all lengths in a single join, using the hash of their first `min_k` words as the join key.

    The position after a text's last word yields a row with a null template, which records the word count.
    Everything from the explode to the final select runs in one whole-stage codegen loop, so the word array
    is never copied.
    """
    template_ngrams = catalog.withColumn(
        "place", explode(expr("sequence(0, size(wording) - k)"))
    ).select(
        "template",
        "place",
        "k",
        least("max_edits", lit(max_gap)).alias("max_drift"),
        _ngram_hash("wording", "place", min_k).alias("head"),
        _ngram_hash("wording", "place", col("k")).alias("gram"),
    )
    words = optimizer_barrier(search_words("text")).alias("words")
    texts = docs.select("doc_id", text_hash("text").alias("text_hash"), words)
    text_positions = texts.withColumn(
        "position", explode(sequence(lit(0), size("words")))
    )
    prefix_matches = _ngram_hash("words", "position", min_k) == col("head")
    ngram_matches = _ngram_hash("words", "position", col("k")) == col("gram")
    seed = struct(
        "position",
        "place",
        F.slice("words", col("position") + 1, col("k") + max_gap).alias("words"),
    )
    return (
        text_positions.join(
            broadcast(template_ngrams), prefix_matches & ngram_matches, "left"
        )
        .where("template IS NOT NULL OR position = size(words)")
        .select(
            *DOCUMENT_KEY,
            "template",
            "max_drift",
            expr("position - place AS diagonal"),
            seed.alias("vote"),
        )
    )


def _merge_diagonals(seeds: DataFrame) -> DataFrame:
    """Collect each diagonal's seeds into `own` in text order, and assign nearby diagonals the same `band`."""
    diagonal_window = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    starts_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "max_drift"
    )
    return (
        seeds.groupBy(*DOCUMENT_KEY, "template", "max_drift", "diagonal")
        .agg(sort_array(collect_set("vote")).alias("own"))
        .withColumn("starts_band", starts_band)
        .withColumn("band", count_if("starts_band").over(diagonal_window))
    )


def _extend_seed_matches(diagonals: DataFrame, max_edits: int) -> DataFrame:
    """Extend diagonals into distinct candidate spans, each with its seeds (`votes`) from `first_at` to `last_at`.

    A diagonal is only extended by seeds that lie further out in both the text and the template. This
    prevents a nearby phrase that repeats part of the notice from lengthening the span.
    """

    def extend_boundary(edge_seed: Column, direction: int) -> Column:
        def signed_distance(seed: Column, field: str) -> Column:
            return direction * (seed[field] - edge_seed[field])

        def sort_key(seed: Column) -> Column:
            return struct(
                signed_distance(seed, "place"),
                -signed_distance(seed, "position"),
                seed["position"].alias("position"),
            )

        outer_seeds = F.filter(
            "near",
            lambda seed: (signed_distance(seed, "place") > 0)
            & (signed_distance(seed, "position") > 0),
        )
        return coalesce(
            array_max(transform(outer_seeds, sort_key))["position"],
            edge_seed["position"],
        )

    neighbor_window = (
        Window.partitionBy(*BAND_KEY)
        .orderBy("diagonal")
        .rangeBetween(-max_edits, max_edits)
    )
    bounds = {
        "first_at": extend_boundary(element_at("own", 1), -1),
        "last_at": extend_boundary(element_at("own", -1), 1),
    }
    seeds_in_span = F.filter(
        "near", lambda seed: seed["position"].between(col("first_at"), col("last_at"))
    )
    extended = (
        diagonals.withColumn("near", flatten(collect_list("own").over(neighbor_window)))
        .withColumns(bounds)
        .select(
            *BAND_KEY, *bounds, "diagonal", sort_array(seeds_in_span).alias("votes")
        )
    )
    return keep_latest(extended, [*BAND_KEY, *bounds], ["size(votes)", "diagonal"])


def _verify_candidates(
    candidates: DataFrame, catalog: DataFrame, max_template_words: int
) -> DataFrame:
    seeds = col("votes")
    symbols = NO_SYMBOL + "".join(
        chr(FIRST_SYMBOL + n) for n in range(max_template_words)
    )

    def encode_words(words: Column) -> Column:
        positions = transform(
            words, lambda word: array_position("wording", word).cast("int")
        )
        return array_join(
            transform(
                positions, lambda position: get(split(lit(symbols), ""), position)
            ),
            "",
        )

    def encode_until_next_seed(seed: Column, index: Column) -> Column:
        length = coalesce(
            get(seeds, index + 1)["position"] - seed["position"], col("k")
        )
        return rpad(encode_words(F.slice(seed["words"], 1, length)), length, NO_SYMBOL)

    edit_distance = levenshtein(
        array_join(transform(seeds, encode_until_next_seed), ""),
        encode_words(col("wording")),
    )
    return (
        candidates.join(broadcast(catalog), "template")
        .withColumns(
            {
                "start": col("first_at").cast("long"),
                "end": (col("last_at") + col("k")).cast("long"),
            }
        )
        .where(F.abs(col("end") - col("start") - size("wording")) <= col("max_edits"))
        .withColumn("edits", optimizer_barrier(edit_distance))
        .where("edits <= max_edits")
        .select(
            *BAND_KEY,
            "label",
            "start",
            "end",
            "edits",
            (1 - col("edits") / size("wording")).alias("score"),
        )
    )


def _select_best_spans(verified: DataFrame, max_span_words: int) -> DataFrame:
    span = struct("edits", "start", "end")
    neighbor_window = (
        Window.partitionBy(*BAND_KEY)
        .orderBy("start")
        .rangeBetween(-max_span_words, max_span_words)
    )

    def is_better_overlapping_span(other: Column) -> Column:
        return (
            (other < span)
            & (other["start"] < col("end"))
            & (col("start") < other["end"])
        )

    return (
        verified.withColumn("rivals", collect_list(span).over(neighbor_window))
        .where((col("edits") == 0) | ~exists("rivals", is_better_overlapping_span))
        .select(*DOCUMENT_KEY, "template", "label", "start", "end", "score")
    )
