"""Ranking all documents for each query item by BM25, scoring each distinct bag of terms once.

A score depends only on how often a document holds the items' terms, and on its length factor. So
documents are cut down to that vocabulary, and those with equal bags and factors form a class: copies,
and texts that differ only in other words. Classes are scored, and the best expanded to their members.
Scores are integers, so a ranking does not depend on the order in which they were summed.

Items are taken in blocks of bounded size, each of which costs one pass over the documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from stallbook.llm import arrays
from stallbook.llm.bounded import MAX_BROADCAST_BYTES, ROW_OVERHEAD_BYTES
from stallbook.llm.columns import NON_ALPHANUMERIC, search_words
from stallbook.operators.frames import union_all
from stallbook.operators.running import add_preceding_sums
from stallbook.scratch import stage

CELLS_AT_ONCE = 1 << 19
BAG_CLASS_KEY = ["bag_hash", "length_factor", "terms", "counts"]


@dataclass(frozen=True)
class Bm25:
    """BM25 in fixed point, with `k1` in tenths and `b` in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "Need a k1 of 0 or more, and a b between 0 and 100 percent"
            )

    @staticmethod
    def weights(holders: np.ndarray, n_documents: int) -> np.ndarray:
        """The inverse document frequency, in thousandths, of terms that so many documents hold."""
        return np.floor(
            1000 * np.log((2 * n_documents + 2) / (2 * holders + 1))
        ).astype(np.int64)

    def length_factor(self, length: str, n_documents: int, total_length: int) -> Column:
        """100 for a document of average length, and more for a longer one."""
        share = f"({self.b_percent} * {length} * {n_documents}L) div {max(total_length, 1)}L"
        return 100 - self.b_percent + expr(share)

    def saturations(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """What so many occurrences of a term are worth, in millionths of the most that any could be."""
        counts = counts.astype(np.int64)
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_factors)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 20,
    bm25: Bm25 = Bm25(),
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Each item's `top` documents that score above 0: `item_id`, `rank` (from 1), `doc_id` and `score`.

    Terms lie between ASCII characters other than letters and digits, with A-Z lower-cased. A term
    counts as often as its item has it. Equal scores rank by ascending id. Texts of any length are
    used whole, and a null or termless one matches nothing and is in no statistic. Each row of `docs`
    is a document, so repeated ones rank side by side; one without an id counts in the statistics but
    is not returned. Rows of `items` with one id, or without any, are one item made of their distinct
    texts. Other columns are ignored, and if either table is empty so is the result.

    A block of items takes `block_bytes` in memory, and at most one item more. It never changes the result.
    """
    if top < 1:
        raise ValueError("Need at least one document per item")
    numbers, terms = _assign_item_blocks(items, block_bytes)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    blocks = sorted(numbers.agg(collect_set("block")).first()[0]) or [0]
    classes = union_all(
        stage(_search_block(texts, terms.where(col("block") == block), top, bm25))
        for block in blocks
    )

    def best(rows: DataFrame, least_id: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("score"), least_id)
        )
        return rows.withColumn("rank", rank).where(col("rank") <= top)

    members = best(classes, col("members")[0]).select(
        "item", "score", explode("members").alias("doc_id")
    )
    return (
        best(members, col("doc_id"))
        .join(numbers, "item")
        .select("key.item_id", "rank", "doc_id", "score")
    )


def build_term_bags(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Each `doc_id` with its `length`, the places of its `terms` in `vocabulary`, and their `counts`."""
    return texts.mapInArrow(
        partial(_build_term_vectors, vocabulary),
        "doc_id long, length long, terms array<int>, counts array<int>",
    )


def group_identical_bags(bags: DataFrame, top: int) -> DataFrame:
    """One row per distinct bag and `length_factor`, with its `top` least ids as `members`.

    Later members tie with those and can never rank. They are dropped before the shuffle, so a class
    of any size sends `top` rows per task. Rows are told apart by a hash, and verified where it agrees.
    """
    return (
        bags.where("doc_id IS NOT NULL AND size(terms) > 0")
        .withColumn("bag_hash", xxhash64(*BAG_CLASS_KEY[1:]))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*BAG_CLASS_KEY).orderBy("doc_id")),
        )
        .where(col("place") <= top)
        .groupBy(*BAG_CLASS_KEY)
        .agg(sort_array(collect_list("doc_id")).alias("members"))
    )


def _assign_item_blocks(
    items: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """The number and `block` of each `item`, and how many `repeats` it has of each `term`."""
    counted = stage(
        items.select(struct("item_id").alias("key"), col("text").cast("string"))
        .distinct()
        .select("key", explode(search_words("text")).alias("term"))
        .groupBy("key", "term")
        .agg(count("*").alias("repeats"))
    )
    sizes = counted.groupBy("key").agg(
        F.sum(octet_length("term") + ROW_OVERHEAD_BYTES).alias("bytes")
    )
    placed = add_preceding_sums(
        sizes.withColumn("all", lit(0)),
        ["all"],
        ["key"],
        item=lit(1),
        start=col("bytes"),
    )
    numbers = stage(
        placed.selectExpr("key", "item", f"start div {block_bytes} AS block")
    )
    return numbers, counted.join(numbers, "key").drop("key")


def _search_block(
    texts: DataFrame, terms: DataFrame, top: int, bm25: Bm25
) -> DataFrame:
    """For one block of items, each task's best classes: `item`, `score` and `members`."""
    block = (
        terms.select("item", col("term").cast("binary"), "repeats")
        .toArrow()
        .sort_by("term")
    )
    coded = block["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    bags = stage(build_term_bags(texts, coded.dictionary))

    n_documents, total_length = bags.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    held = bags.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(len(coded.dictionary), np.int64)
    holders[held["term"].to_numpy()] = held["count"].to_numpy()

    places = coded.indices.to_numpy()
    numbers, columns = np.unique(block["item"].to_numpy(), return_inverse=True)
    weights = bm25.weights(holders, n_documents)[places] * block["repeats"].to_numpy()
    scorer = _InvertedIndexScorer(
        bm25,
        top,
        numbers,
        arrays.lengths_to_offsets(np.bincount(places)),
        columns,
        weights,
    )
    factored = bags.withColumn(
        "length_factor", bm25.length_factor("length", n_documents, total_length or 0)
    )
    return group_identical_bags(factored, top).mapInArrow(
        scorer.best_classes, "item long, score long, members array<long>"
    )


def _build_term_vectors(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in arrays.iter_row_chunks(batches):
        words, word_offsets = arrays.split_lowercase_words(
            rows["text"].fill_null(""), NON_ALPHANUMERIC
        )
        places = (
            pc.index_in(words.dictionary, vocabulary)
            .fill_null(-1)
            .to_numpy()[words.indices.to_numpy()]
        )
        cells, counts = np.unique(
            (arrays.parent_indices(word_offsets) << 32 | places)[places >= 0],
            return_counts=True,
        )
        offsets = np.searchsorted(cells >> 32, np.arange(len(rows) + 1))
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "length": np.diff(word_offsets),
                "terms": arrays.list_array(offsets, cells.astype(np.int32)),
                "counts": arrays.list_array(offsets, counts.astype(np.int32)),
            }
        )


@dataclass(frozen=True)
class _InvertedIndexScorer:
    """A block of items, inverted: for each term, the `columns` of the items that have it and their `weights`."""

    bm25: Bm25
    top: int
    item_numbers: np.ndarray
    term_offsets: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def best_classes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Each item's `top` classes, which hold its `top` documents. A class must reach the `bars` so far."""
        leaders = []
        bars = np.ones(len(self.item_numbers), np.int64)
        for classes in self._portions(batches):
            scores = self._scores(classes)
            rows, columns = np.nonzero(scores >= bars)
            found = {
                "column": columns,
                "score": scores[rows, columns],
                "members": classes["members"].take(rows),
            }
            leaders.append(pa.record_batch(found))
            if sum(map(len, leaders)) + len(leaders) > 2 * self.top * len(bars):
                leaders = [self._cut(leaders, bars)]
        if leaders:
            best = self._cut(leaders, bars)
            yield best.set_column(
                0, "item", pa.array(self.item_numbers).take(best["column"])
            )

    def _portions(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Few enough classes at a time that their products and scores fit `CELLS_AT_ONCE`."""
        n_askers = np.diff(self.term_offsets)
        for batch in batches:
            products = arrays.lengths_to_offsets(
                n_askers[batch["terms"].flatten().to_numpy()]
            )
            cells = np.diff(products[arrays.list_offsets(batch["terms"])]) + len(
                self.item_numbers
            )
            yield from (
                batch[part] for part in arrays.slice_by_budget(cells, CELLS_AT_ONCE)
            )

    def _scores(self, classes: pa.RecordBatch) -> np.ndarray:
        """One row per class and one column per item."""
        rows = arrays.parent_indices(arrays.list_offsets(classes["terms"]))
        terms = classes["terms"].flatten().to_numpy()
        worth = self.bm25.saturations(
            classes["counts"].flatten().to_numpy(),
            classes["length_factor"].to_numpy()[rows],
        )
        n_askers = self.term_offsets[terms + 1] - self.term_offsets[terms]
        askers = arrays.concat_ranges(self.term_offsets[terms], n_askers)
        scores = np.zeros((len(classes), len(self.item_numbers)), np.int64)
        cells = np.repeat(rows * scores.shape[1], n_askers) + self.columns[askers]
        np.add.at(
            scores.ravel(), cells, np.repeat(worth, n_askers) * self.weights[askers]
        )
        return scores

    def _cut(self, leaders: list[pa.RecordBatch], bars: np.ndarray) -> pa.RecordBatch:
        """Keep each item's `top` classes, and raise its bar to the last of them."""
        found = pa.concat_batches(leaders)
        columns = found["column"].to_numpy()
        scores = found["score"].to_numpy()
        order = np.lexsort(
            (pc.list_element(found["members"], 0).to_numpy(), -scores, columns)
        )
        ranks = np.arange(len(order)) - np.searchsorted(columns[order], columns[order])
        last = order[ranks == self.top - 1]
        bars[columns[last]] = scores[last]
        return found.take(order[ranks < self.top])
