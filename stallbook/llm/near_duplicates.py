"""Near-duplicate detection on word shingle sets, using LSH banding over SetSketch registers.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on a band of registers share a bucket.
3. Each representative is compared with the most central member of each of its buckets. This resolves a
   near-duplicate cluster of any size in about one comparison per member.
4. Buckets that still span several connected components are compared across components. Oversized
   buckets, typically caused by boilerplate, are first split losslessly by their members' rarest shingles.
   Buckets that remain oversized are verified in tiles rather than pairwise.

Each comparison computes a maximum-likelihood similarity estimate from the two sketches. Pairs that the
estimate does not rule out are verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from stallbook.llm import arrays
from stallbook.llm.bounded import broadcast_if_small
from stallbook.llm.columns import WHITESPACE
from stallbook.llm.set_sketch import SetSketch
from stallbook.llm.tiles import build_tiled_edges
from stallbook.operators.components import connected_components
from stallbook.operators.joins import skew_aware_join
from stallbook.scratch import stage, stage_with_metrics

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and candidate search settings.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-6 (5e-8 at
    0.8), and is even less likely to exceed `max_doubt`. `crowded` and `tile_size` only affect performance.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    sketch: SetSketch = SetSketch()
    band_size: int = 4
    max_doubt: float = 16.0
    crowded: int = 16
    tile_size: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch.size % self.band_size
        ):
            raise ValueError(
                "Need a threshold in (0, 1], a word per shingle, and whole bands"
            )

    @property
    def fraction(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets with these sizes and overlap meet the Jaccard threshold, in exact integer arithmetic."""
        numerator, denominator = self.fraction
        return denominator * overlap.cast("long") >= numerator * (
            size + other_size - overlap
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest ID in its component) and `kept`.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit
    hashes. A text shorter than one shingle counts as a single shingle. A null or blank text has no
    shingles and matches nothing. Long texts are not truncated. The threshold is inclusive.
    Rows that share an ID form one node with the edges of all their texts, and each row is returned. A row
    with a null ID has no edges, gets a null component and is kept. Other columns are ignored. Empty input
    returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sketches = stage(_compute_sketches(texts, similarity))
    representatives = stage(
        sketches.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "size", "registers")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    fingerprint_groups = representatives.select(
        "fingerprint", col("doc_id").alias("group")
    )
    duplicate_ids = broadcast_if_small(
        stage(sketches.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    )
    buckets = stage(_find_shared_buckets(representatives, similarity))
    candidates = _drop_exact_duplicates(texts, duplicate_ids).join(
        buckets.select("doc_id"), "doc_id", "left_semi"
    )
    shingle_sets = stage(_build_shingle_sets(candidates, similarity))

    def screen_and_verify(pairs: DataFrame) -> DataFrame:
        return stage(
            _verify_pairs(
                _screen(pairs, representatives, similarity), shingle_sets, similarity
            )
        )

    duplicate_id_groups = skew_aware_join(
        sketches.join(duplicate_ids, "doc_id", "left_semi"),
        fingerprint_groups,
        ["fingerprint"],
        "inner",
    )
    edges = screen_and_verify(_pair_with_bucket_centers(buckets)).unionByName(
        duplicate_id_groups.selectExpr("doc_id", "`group` AS other_id")
    )
    initial_components = connected_components(edges, [], "doc_id", "other_id")
    members = _remap_groups(
        buckets.withColumn("group", col("doc_id")), initial_components
    )
    entries = stage(
        _split_oversized_buckets(
            stage(_filter_unresolved_buckets(members)), shingle_sets, similarity
        )
    )
    is_oversized = col("members") > similarity.crowded
    entries, metrics = stage_with_metrics(
        _with_pivot_groups(entries, similarity), crowded=count_if(is_oversized)
    )
    group_edges = screen_and_verify(
        _find_cross_group_pairs(entries.where(~is_oversized), similarity)
    ).select("group", "other_group")
    if metrics["crowded"]:
        oversized_entries = entries.where(is_oversized)
        group_edges = group_edges.union(
            build_tiled_edges(
                oversized_entries,
                shingle_sets,
                similarity.fraction,
                similarity.tile_size,
            )
        )
    merged_components = connected_components(group_edges, [], "group", "other_group")

    doc_groups = skew_aware_join(
        sketches.drop("registers"), fingerprint_groups, ["fingerprint"]
    )
    grouped = _remap_groups(
        _remap_groups(
            doc_groups.withColumn("group", coalesce("group", "doc_id")),
            initial_components,
        ),
        merged_components,
    )
    return grouped.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "`group` AS component_id",
        "`group` <=> doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns.

    Rows with the same ID and text are deduplicated. Only rows with a duplicate ID are shuffled for that step.
    """
    id_counts = (
        find_near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    dropped_or_duplicate_ids = stage(id_counts.where("NOT kept OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(col("doc_id").alias("id")))
        return docs.join(ids, docs["doc_id"].cast("long").eqNullSafe(ids["id"]), how)

    unique_docs = filter_by_ids(dropped_or_duplicate_ids, "left_anti")
    duplicate_ids = dropped_or_duplicate_ids.where("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(duplicate_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
    words, word_offsets = arrays.split_lowercase_words(texts, WHITESPACE)
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Zero-pad each text so that one shorter than a shingle still produces its own shingle.
    n_words = np.diff(word_offsets)
    padded_offsets = arrays.lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[
        words.indices.to_numpy()
    ]
    rolling = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        rolling = (rolling + padded[shift : shift + len(rolling)]) * HASH_MULTIPLIER
        rolling ^= rolling >> 32

    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = rolling[arrays.concat_ranges(padded_offsets[:-1], counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct = arrays.Spans.cut(hashes != np.roll(hashes, 1), offsets)
    return hashes[distinct.starts], distinct.offsets


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle set `size`, `registers` and `fingerprint` (null for an empty set or a null ID)."""
    shingle_words = similarity.shingle_words
    set_sketch = similarity.sketch

    @arrow_udf("struct<size: long, fingerprint: binary, registers: binary>")
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in arrays.iter_text_chunks(batches):
            hashes, offsets = shingle_hashes(chunk, shingle_words)
            registers = set_sketch.registers(hashes, offsets)
            yield arrays.struct_array(
                size=np.diff(offsets),
                fingerprint=pa.array(
                    map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
                ),
                registers=pa.array(row.tobytes() for row in registers),
            )

    fingerprint_expr = "if(sketch.size > 0 AND doc_id IS NOT NULL, sketch.fingerprint, NULL) AS fingerprint"
    sketches = texts.select("doc_id", sketch_udf("text").alias("sketch"))
    return sketches.selectExpr(
        "doc_id", "sketch.size", fingerprint_expr, "sketch.registers"
    )


def _drop_exact_duplicates(texts: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return the distinct rows, shuffling only those with a duplicate ID."""
    possible_duplicates = texts.join(duplicate_ids, "doc_id", "left_semi")
    return texts.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        possible_duplicates.distinct()
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_words = similarity.shingle_words

    @arrow_udf("array<long>")
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in arrays.iter_text_chunks(batches):
            hashes, offsets = shingle_hashes(chunk, shingle_words)
            yield arrays.list_array(offsets, hashes.view(np.int64))

    return texts.select("doc_id", shingles_udf("text").alias("shingles"))


def _find_shared_buckets(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per member of each multi-member LSH bucket, with the bucket size in `members`."""
    band_bytes = 2 * similarity.band_size
    n_bands = similarity.sketch.size // similarity.band_size
    band_value = substring("registers", col("band") * band_bytes + 1, band_bytes)
    banded = representatives.withColumn(
        "band", explode(sequence(lit(0), lit(n_bands - 1)))
    )
    entries = banded.select(
        xxhash64("band", band_value).alias("bucket"), "doc_id", "size"
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("members")).where("members > 1")
    )
    return skew_aware_join(entries, shared_buckets, ["bucket"], "inner")


def _pair_with_bucket_centers(buckets: DataFrame) -> DataFrame:
    """Pair each member with its bucket's center: the member with the largest total size across its buckets.

    In a cluster of edited copies, the center is the original, which the others are most similar to.
    """
    centrality = F.sum("members").over(Window.partitionBy("doc_id"))
    centers = (
        buckets.withColumn("company", centrality)
        .groupBy("bucket")
        .agg(F.max(struct("company", "doc_id"))["doc_id"].alias("other_id"))
    )
    pairs = skew_aware_join(buckets, centers, ["bucket"], "inner").where(
        "doc_id != other_id"
    )
    return pairs.select("doc_id", "other_id").distinct()


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join `values` onto both sides of each pair. `other_id` can be heavily skewed, so it is joined last."""
    other_values = values.toDF(
        "other_id", *(f"other_{name}" for name in values.columns[1:])
    )
    return skew_aware_join(
        skew_aware_join(pairs, values, ["doc_id"], "inner"),
        other_values,
        ["other_id"],
        "inner",
    )


def _screen(
    pairs: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter to the pairs that could plausibly meet the threshold, based on their sketches."""
    set_sketch = similarity.sketch
    threshold = similarity.threshold

    @arrow_udf("double")
    def rejection_score_udf(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        registers = [
            arrays.flatten_bytes(side)[0].view(np.uint16).reshape(-1, set_sketch.size)
            for side in (left, right)
        ]
        return pa.array(
            set_sketch.compare(
                *registers, left_size.to_numpy(), right_size.to_numpy(), threshold
            )[1]
        )

    pair_sketches = _join_pair_values(
        pairs, representatives.select("doc_id", "size", "registers")
    )
    is_plausible = (
        rejection_score_udf("registers", "other_registers", "size", "other_size")
        <= similarity.max_doubt
    )
    return pair_sketches.where(is_plausible).select(*pairs.columns)


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    sizes = (F.size(name).cast("long") for name in ("shingles", "other_shingles"))
    return (
        _join_pair_values(pairs, shingle_sets)
        .where(similarity.reached(overlap, *sizes))
        .select(*pairs.columns)
    )


def _remap_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `group` with the ID of its connected component, if it has one."""
    group_mapping = components.withColumnRenamed("node", "group")
    return (
        skew_aware_join(df, group_mapping, ["group"])
        .withColumn("group", coalesce("component", "group"))
        .drop("component")
    )


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets that span more than one group, with the bucket size in `members`."""
    unresolved_buckets = (
        entries.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            (F.min("group") != F.max("group")).alias("is_mixed"),
        )
        .where("is_mixed")
    )
    return skew_aware_join(
        entries.drop("members"),
        unresolved_buckets.drop("is_mixed"),
        ["bucket"],
        "inner",
    )


def _split_oversized_buckets(
    entries: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace oversized buckets with one bucket per rare shingle (prefix filtering), without losing any matches.

    Shingles shared by several groups are ordered from rarest to most common. A pair lands in the bucket of
    its first shared shingle, and its overlap is bounded by each document's `reach`: its number of shingles
    from that one onward. Entries whose `reach` is too small to meet the threshold with any document are pruned.
    """
    is_oversized = col("members") > similarity.crowded
    oversized_bucket_docs = (
        entries.where(is_oversized)
        .select("doc_id", "size", "group")
        .distinct()
        .join(shingle_sets, "doc_id")
    )
    shared_shingles = _filter_unresolved_buckets(
        oversized_bucket_docs.select(
            explode("shingles").alias("bucket"), "doc_id", "size", "group"
        )
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("members"), "bucket")
    shingle_entries = shared_shingles.withColumn(
        "reach", row_number().over(frequency_window).cast("long")
    )
    max_overlap, size = col("reach"), col("size")
    band_entries = entries.where(~is_oversized).withColumn("reach", size)
    return band_entries.unionByName(
        shingle_entries.where(similarity.reached(max_overlap, size, max_overlap))
    ).drop("members")


def _with_pivot_groups(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep entries whose sizes allow a match in their bucket, adding their count (`members`) and pivot group (`host`).

    The pivot is one of the bucket's groups, most likely the largest. It appears on only one side of the
    pair join, so it is never compared with itself.
    """
    min_sizes = entries.groupBy("bucket").agg(F.min("size").alias("smallest"))
    can_match = similarity.reached(col("reach"), col("size"), col("smallest"))
    eligible = skew_aware_join(entries, min_sizes, ["bucket"], "left_semi", can_match)
    pivot_group = F.min(struct(xxhash64("doc_id"), "group"))["group"].alias("host")
    return skew_aware_join(
        eligible,
        eligible.groupBy("bucket").agg(pivot_group, count("*").alias("members")),
        ["bucket"],
        "inner",
    )


def _find_cross_group_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs within small buckets that are not yet connected and whose sizes allow a match."""
    non_pivot_entries = entries.where("`group` != host").selectExpr(
        "bucket",
        "doc_id AS other_id",
        "size AS other_size",
        "`group` AS other_group",
        "reach AS other_reach",
    )
    is_new_pair = expr("`group` = host OR `group` < other_group")
    can_match = similarity.reached(
        least("reach", "other_reach"), col("size"), col("other_size")
    )
    pairs = skew_aware_join(
        entries, non_pivot_entries, ["bucket"], "inner", is_new_pair & can_match
    )
    return pairs.select("doc_id", "other_id", "group", "other_group").distinct()
