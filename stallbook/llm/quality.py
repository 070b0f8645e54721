"""Filter low-quality documents using two fixed rules and a decision list learned from labels.

Statistics and rules are native, row-level Spark expressions, so evaluating a corpus takes a single
scan with no shuffle or Python worker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exists,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stallbook.llm.bounded import bounded_sample, broadcast_if_small
from stallbook.llm.columns import (
    WHITESPACE,
    array_sum,
    bind_once,
    optimizer_barrier,
    or_empty,
    split_words,
    word_pattern,
)
from stallbook.llm.decision_list import Example, Rule, first_matching_rule, learn_rules
from stallbook.scratch import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
BASE_RULE_NAME = "too short or repetitive"


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 for null. Words are split on ASCII whitespace.

    n_words, word_chars      number of words, and their total length in code points
    n_symbols                occurrences of the characters `#*$%&|<>`
    n_exclamations           exclamation marks
    n_shouted                runs of two or more uppercase letters
    n_lines, n_dup_lines     non-blank lines, and how many of them duplicate an earlier line
    n_echoes                 words identical to the previous word
    n_repeat_words           words covered by a 5-gram that occurs more than once in the text
    """
    text = or_empty(text)
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(word_pattern(WHITESPACE))
    )

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_shouted": regexp_count(text, lit(r"\p{Lu}{2,}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_echoes": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(
        split_words(text, WHITESPACE),
        lambda words: bind_once(lines, lambda lines: build_stats(words, lines)),
    )


def rule_features(statistics: Column) -> dict[str, Column]:
    """Return the features that rules can test. They are ratios, so rules apply to texts of any length."""

    def ratio(numerator: str, denominator: str = "n_words") -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols"),
        "exclamations_per_word": ratio("n_exclamations"),
        "shouted_share": ratio("n_shouted"),
        "echo_share": ratio("n_echoes"),
        "repeated_share": ratio("n_repeat_words"),
        "duplicate_line_share": ratio("n_dup_lines", denominator="n_lines"),
        "mean_word_length": ratio("word_chars"),
    }


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that reject documents labelled 0 in `labels` (`doc_id`, `quality`).

    Trains on the statistics of at most `max_examples` labelled documents, excluding those that the
    fixed rules already reject. Null labels and labels with no matching document are ignored. If a
    document has several labels, the highest is used. Returns no rules if there are no examples.
    """
    doc_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("rejected"))
    )
    sample = stage(
        bounded_sample(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_examples
        )
    )
    statistics = col("statistics")
    features_df = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sample), "doc_id")
        .select(
            "doc_id",
            "rejected",
            optimizer_barrier(text_statistics("text")).alias("statistics"),
        )
        .where(~_fails_base_rule(statistics))
        .select("doc_id", "rejected", *rule_features(statistics).values())
        .distinct()
    )
    feature_names = list(rule_features(statistics))
    rows = features_df.orderBy(xxhash64("doc_id")).take(max_examples)
    return learn_rules(
        [Example(dict(zip(feature_names, row[2:])), row["rejected"]) for row in rows],
        min_precision,
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, the `text_statistics` fields, `base_failed`, `rejected_by` and `kept` for each row.

    `base_failed` is true if the text has fewer than ten words or more than 20% repeated words.
    `rejected_by` names that base rule, or else describes the first matching learned rule. Null and
    empty texts count as too short, and a text exactly at a fixed threshold passes. Each row is
    evaluated independently on its full text, including duplicate rows and rows with null ids. Other
    columns are ignored, and empty input returns no rows.
    """
    statistics = col("statistics")
    return (
        docs.select(
            "doc_id", optimizer_barrier(text_statistics("text")).alias("statistics")
        )
        .select(
            "*",
            _fails_base_rule(statistics).alias("base_failed"),
            _rejection_reason(statistics, rules).alias("rejected_by"),
        )
        .select(
            "doc_id",
            "statistics.*",
            "base_failed",
            "rejected_by",
            isnull("rejected_by").alias("kept"),
        )
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    statistics = array(text_statistics("text"))
    return docs.where(
        exists(statistics, lambda stats: _rejection_reason(stats, rules).isNull())
    )


def is_rejected(text: Column, rules: Sequence[Rule]) -> Column:
    """Return whether `evaluate_quality` would reject the text."""
    return bind_once(
        text_statistics(text),
        lambda statistics: _rejection_reason(statistics, rules).isNotNull(),
    )


def _fails_base_rule(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _rejection_reason(statistics: Column, rules: Sequence[Rule]) -> Column:
    return when(_fails_base_rule(statistics), BASE_RULE_NAME).otherwise(
        first_matching_rule(rules, rule_features(statistics))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out repeats in most texts, so only the rest need their n-grams sorted.
    """
    n_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), n_ngrams - 1)

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        gaps = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return array_sum(gaps)

    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        ),
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
