"""Finding training documents that quote benchmark items, through a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from stallbook.llm.bounded import broadcast_if_small
from stallbook.llm.columns import optimizer_barrier, search_words, text_hash
from stallbook.llm.positional_index import PositionalIndex
from stallbook.scratch import create_scratch_folder, stage

WINDOW_WORDS = 10


def build_temp_index(docs: DataFrame) -> PositionalIndex:
    """An index of `docs` that lasts as long as the application."""
    return PositionalIndex.build(
        docs, f"{create_scratch_folder(docs.sparkSession)}/index"
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Every run of `window_words` words of each item's `text`, as a phrase named by its `item_id`.

    A shorter item is one window, and an item without words or text has none.
    """
    items = benchmark.select(
        "item_id", optimizer_barrier(search_words("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        items.where(size("words") > 0)
        .withColumn("start", explode(starts))
        .select(
            col("item_id").alias("phrase_id"),
            F.slice("words", "start", window_words).alias("words"),
        )
    )


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """For each indexed document, where it holds a window of a benchmark item.

    With `slop`, a window also counts if up to that many other words were inserted into it.
    Returns `doc_id`, `n_words`, `hits` (the distinct word spans, sorted), `n_hit` (words inside any
    of them), `item_ids` (distinct, sorted as text) and `contaminated`.

    A null or empty text has no words, and texts of any length are searched whole. Repeated items
    count once. An item with a null id gives hits but is not listed. Every row comes back with the
    hits of its own text, also if its `doc_id` is shared or null. An empty benchmark leaves all clean,
    and the index of an empty table gives no rows.
    """
    matches = index.search(build_benchmark_windows(benchmark, window_words), slop)
    found = matches.groupBy(
        col("doc_id").alias("found_id"), col("text_hash").alias("found_hash")
    ).agg(
        sort_array(collect_set(struct("start", "end"))).alias("hits"),
        sort_array(collect_set("phrase_id")).alias("item_ids"),
    )
    return (
        index.documents()
        .join(found, expr("doc_id <=> found_id AND text_hash = found_hash"), "left")
        .withColumns({name: coalesce(name, array()) for name in ("hits", "item_ids")})
        .select(
            "doc_id",
            "n_words",
            "hits",
            _count_covered_words(col("hits")).alias("n_hit"),
            "item_ids",
        )
        .withColumn("contaminated", size("hits") > 0)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `find_contamination` finds nothing."""
    matches = build_temp_index(docs).search(
        build_benchmark_windows(benchmark, window_words), slop
    )
    leaked = broadcast_if_small(stage(matches.select("doc_id", "text_hash").distinct()))
    is_leaked = docs["doc_id"].eqNullSafe(leaked["doc_id"]) & (
        text_hash(docs["text"]) == leaked["text_hash"]
    )
    return docs.join(leaked, is_leaked, "left_anti")


def _count_covered_words(sorted_spans: Column) -> Column:
    def extend(so_far: Column, span: Column) -> Column:
        reach = greatest(so_far["reach"], span["end"])
        added = reach - greatest(so_far["reach"], span["start"])
        return struct(reach.alias("reach"), (so_far["total"] + added).alias("total"))

    return aggregate(sorted_spans, expr("struct(0L AS reach, 0L AS total)"), extend)[
        "total"
    ]
