"""Allow or block URLs using static rules and a tree of path templates, entirely in Spark expressions.

Each host's paths form a tree, which is generalised top-down. Numbers and ids in a segment are first
replaced with wildcards. Then, at each level, a branch keeps its name only if it has enough pages and
its bad-page rate differs significantly from its siblings'; the other branches and their subtrees are
merged into `*`. Outlier siblings with similar rates are merged under a name such as `{ads|*}`.
A template is blocked if its bad-page rate, smoothed towards its host's rate, exceeds a threshold.

Only counts are aggregated by host, so even a very large host shuffles one row per task and branch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    get,
    isnotnull,
    lag,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from stallbook.llm.columns import ascii_lower, bind_once, or_empty
from stallbook.llm.decision_list import Rule
from stallbook.llm.quality import is_rejected
from stallbook.operators.joins import skew_aware_join
from stallbook.scratch import stage

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
HEX_ID_PATTERN = (
    r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{8}[0-9A-Fa-f-]{4,}+(?![0-9A-Za-z])"
)
COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")
PARENT_KEY = ["host", "template"]

# Patterns for non-rendered HTML, boilerplate elements, line-breaking tags, and all remaining markup.
HIDDEN_HTML_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
BOILERPLATE_PATTERN = r"(?is)<(title|nav|footer)\b.*?(?:</\1>|\z)"
LINE_BREAK_PATTERN = r"(?i)</?(?:p|br|div|li|tr|h[1-6])\b[^<>]*+>"
MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"

# Words typical of gambling, pharmacy, adult and loan spam.
SPAM_WORDS = (
    "casino jackpot bets betting viagra cialis pills porn xxx escort payday".split()
)


class UrlRule(NamedTuple):
    """Matches paths that start with `path` on a lowercase `host` and all its subdomains."""

    host: str
    path: str
    allow: bool


@dataclass(frozen=True)
class TreeSettings:
    """Template tree settings. Paths split into at most `depth` segments; `smoothing` is a label pseudo-count."""

    depth: int = 4
    min_pages: int = 5
    min_z_score: float = 3.0
    smoothing: float = 3.0
    block_above: float = 0.6


def is_junk_page(
    html: Column | str,
    quality_rules: Sequence[Rule],
    spam_words: Sequence[str] = SPAM_WORDS,
) -> Column:
    """Return a weak label that is true if the static or learned quality rules reject the page's main text.

    Those rules miss fluently written spam, so a page is also junk if its visible text contains any of the
    lowercase `spam_words`. Returns null for null HTML. Individual labels may be wrong, but it takes many
    to block a template.
    """

    def is_junk(visible_html: Column) -> Column:
        content = _strip_html(regexp_replace(visible_html, BOILERPLATE_PATTERN, " "))
        has_spam_word = arrays_overlap(
            split(lower(_strip_html(visible_html)), "[^a-z]+"), lit(list(spam_words))
        )
        return has_spam_word | bind_once(
            content, lambda text: is_rejected(text, quality_rules)
        )

    return when(
        isnotnull(html),
        bind_once(regexp_replace(html, HIDDEN_HTML_PATTERN, " "), is_junk),
    )


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page's `url` as allowed or blocked. `is_bad` is the label, null for unlabelled pages.

    Returns `page_id`, `host`, `path`, `rule` (the longest match, or null), `verdict` (`allow` or
    `block`, from the matching rule or else the tree), `template` and its smoothed `bad_share`.

    A URL that is null or lacks `://` gets an empty host and path, which match no rule. URLs are never
    truncated. Block rules win ties, and a template exactly at the threshold is allowed. Duplicate rows
    are all counted and returned, and ids may be null. Empty input returns no rows. Other columns are
    ignored unless `is_bad` references them.
    """
    host, path = (
        regexp_extract(or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_urls = stage(
        pages.select(
            "page_id",
            ascii_lower(host).alias("host"),
            path.alias("path"),
            is_bad.alias("is_bad"),
        ).withColumn("shape", _normalize_path(col("path"), settings.depth))
    )
    rule = _match_longest_rule(rules)
    is_allowed = coalesce(rule["allow"], col("bad_share") <= settings.block_above)
    return skew_aware_join(
        parsed_urls,
        _score_templates(_build_template_tree(parsed_urls, settings), settings),
        ["host", "shape"],
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        when(is_allowed, "allow").otherwise("block").alias("verdict"),
        when(col("template") == "", "/").otherwise(col("template")).alias("template"),
        "bad_share",
    )


def _strip_html(html: Column) -> Column:
    return regexp_replace(
        regexp_replace(html, LINE_BREAK_PATTERN, "\n"), MARKUP_PATTERN, " "
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    cases = when(lit(False), lit(None).cast("struct<name: string, allow: boolean>"))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.allow, rule.host)
    ):
        matches_host = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.allow).alias("allow")
        )
        cases = cases.when(
            matches_host & col("path").startswith(rule.path), rule_struct
        )
    return cases


def _normalize_path(path: Column, depth: int) -> Column:
    """Split a path into segments, replacing hex ids and numbers with wildcards."""
    normalized = regexp_replace(
        regexp_replace(path, HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return array_remove(split(btrim(normalized, lit("/")), "/+", depth), "")


def _totals(df: DataFrame, *group_cols: str, prefix: str = "") -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(prefix + name) for name in COUNT_COLUMNS)
    )


def _build_template_tree(parsed_urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each host's distinct normalized paths (`shape`) with their counts and assigned `template`."""
    paths = stage(
        parsed_urls.groupBy("host", "shape")
        .agg(
            count("*").alias("n_pages"),
            count("is_bad").alias("n_labelled"),
            count_if("is_bad").alias("n_bad"),
        )
        .withColumn("template", lit(""))
    )
    for level in range(paths.agg(F.max(size("shape"))).first()[0] or 0):
        segments = paths.withColumn("segment", get("shape", level))
        branch_name = when(col("segment").isNotNull(), coalesce("own_name", lit("*")))
        paths = stage(
            skew_aware_join(
                segments,
                _merge_similar_branches(
                    stage(_find_distinct_branches(segments, settings)), settings
                ),
                [*PARENT_KEY, "segment"],
            )
            .withColumn("template", concat_ws("/", "template", branch_name))
            .drop("segment", "own_name")
        )
    return paths


def _z_score(
    n_bad: Column, n_labelled: Column, other_bad: Column, other_labelled: Column
) -> Column:
    """Return the absolute two-proportion z-score, or null if either sample is empty or all labels agree."""
    sample_size = n_labelled.cast("double")
    total_size = n_labelled + other_labelled
    pooled_rate = try_divide(n_bad + other_bad, total_size)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide(sample_size * other_labelled, total_size)
    )
    return try_divide(F.abs(n_bad - sample_size * pooled_rate), sqrt(variance))


def _find_distinct_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the branches with at least `min_pages` that have no siblings or differ significantly from them."""
    branches = _totals(segments.where("segment IS NOT NULL"), *PARENT_KEY, "segment")
    parents = _totals(branches, *PARENT_KEY, prefix="parent_")
    sibling_counts = expr("parent_n_bad - n_bad"), expr(
        "parent_n_labelled - n_labelled"
    )
    is_significant = (
        _z_score(col("n_bad"), col("n_labelled"), *sibling_counts)
        >= settings.min_z_score
    )
    return (
        skew_aware_join(
            branches.where(col("n_pages") >= settings.min_pages),
            parents,
            PARENT_KEY,
            "inner",
        )
        .where((col("n_pages") == col("parent_n_pages")) | is_significant)
        .select(*PARENT_KEY, "segment", *COUNT_COLUMNS)
    )


def _merge_similar_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign each branch an `own_name`, shared with the siblings it is statistically indistinguishable from.

    Siblings are first binned by integer percentage of bad pages, so each window sorts at most 101 bins
    regardless of the sibling count. A bin merges with the previous one unless they differ significantly.
    """
    branches = branches.withColumn(
        "percent", expr("(100 * n_bad) div greatest(n_labelled, 1)")
    )
    percent_window = Window.partitionBy(*PARENT_KEY).orderBy("percent")
    group_window = Window.partitionBy(*PARENT_KEY, "group")
    previous_counts = (
        lag(name).over(percent_window) for name in ("n_bad", "n_labelled")
    )
    first_segment = F.min("segment").over(group_window)
    is_singleton = F.sum("n_branches").over(group_window) == 1
    bins = (
        branches.groupBy(*PARENT_KEY, "percent")
        .agg(
            F.min("segment").alias("segment"),
            count("*").alias("n_branches"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
        .withColumn(
            "differs",
            _z_score(col("n_bad"), col("n_labelled"), *previous_counts)
            >= settings.min_z_score,
        )
        .withColumn("group", count_if("differs").over(percent_window))
        .withColumn(
            "own_name",
            when(is_singleton, first_segment).otherwise(
                format_string("{%s|*}", first_segment)
            ),
        )
        .select(*PARENT_KEY, "percent", "own_name")
    )
    return skew_aware_join(branches, bins, [*PARENT_KEY, "percent"]).select(
        *PARENT_KEY, "segment", "own_name"
    )


def _score_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add each template's bad-page rate, smoothed towards the host rate, itself smoothed towards the corpus rate."""
    n_bad, n_labelled = paths.agg(F.sum("n_bad"), F.sum("n_labelled")).first()

    def smooth_rate(prior: Column) -> Column:
        weight = col("n_labelled") + settings.smoothing
        return coalesce(
            try_divide(col("n_bad") + settings.smoothing * prior, weight), prior
        )

    corpus_rate = lit(n_bad / n_labelled if n_labelled else 0.0)
    host_rates = _totals(paths, "host").select(
        "host", smooth_rate(corpus_rate).alias("host_share")
    )
    template_rates = skew_aware_join(
        _totals(paths, "host", "template"), host_rates, ["host"]
    ).select("host", "template", smooth_rate(col("host_share")).alias("bad_share"))
    return skew_aware_join(
        paths.drop(*COUNT_COLUMNS), template_rates, ["host", "template"]
    )
