"""Cluster documents whose SimHash fingerprints are within a small Hamming distance.

1. Deduplicate the fingerprints.
2. Split the bits into `radius + 1` bands and bucket by band value. By the pigeonhole principle, two
   fingerprints within the radius match on at least one band. Oversized buckets are split recursively
   on the bits that still vary within them. No matching pair is lost, and group size per task is bounded.
3. Compare the fingerprints in each bucket using bit planes, and emit only the edges needed to keep
   its components connected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lit,
    sequence,
)

from stallbook.llm import arrays
from stallbook.llm.bit_planes import BITS, find_pairs_within_radius
from stallbook.llm.bounded import broadcast_if_small
from stallbook.llm.columns import WHITESPACE, bind_once
from stallbook.operators.components import connected_components
from stallbook.operators.frames import union_all
from stallbook.operators.joins import skew_aware_join
from stallbook.scratch import stage

SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash over word shingles. Fingerprints match at a Hamming distance of at most `radius`.

    `max_bucket` limits the number of fingerprints compared pairwise in a bucket. It does not affect the result.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    max_bucket: int = 16_384

    def __post_init__(self) -> None:
        # A bucket of more than 2**radius fingerprints has at least one varying bit per band, so splitting terminates.
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.max_bucket < 2**self.radius
        ):
            raise ValueError(
                "Need a word per shingle, a radius of 0 or more, and buckets of at least 2**radius"
            )


def cluster_by_simhash(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits as a long) and `component_id` for each row.

    `component_id` is the smallest id in the row's connected component. Words are split on ASCII
    whitespace, with A-Z lowercased. Every shingle occurrence counts toward the per-bit majority vote,
    and ties resolve to 0. A text shorter than a shingle is treated as a single shingle. Null and blank
    texts have fingerprint 0 and are clustered like any other. Texts are never truncated. All rows are
    returned, including those with duplicate or null ids. Rows are matched on text only, and a cluster
    whose ids are all null has a null `component_id`. Other columns are ignored, and empty input
    returns no rows.
    """
    hashed_docs = stage(
        docs.select(
            col("doc_id").cast("long"),
            compute_fingerprint(col("text"), config).alias("fingerprint"),
        )
    )
    vertices = stage(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges = build_fingerprint_edges(vertices.select("fingerprint"), config)
    roots = connected_components(edges, [], "fingerprint", "other").toDF(
        "fingerprint", "root"
    )
    with_roots = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = skew_aware_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return skew_aware_join(hashed_docs, assignments, ["fingerprint"])


def drop_simhash_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Drop rows whose id `cluster_by_simhash` clusters with a smaller id, preserving all input columns.

    Rows with a null id are kept. Rows that share an id are kept or dropped together.
    """
    duplicate_ids = stage(
        cluster_by_simhash(docs, config).where("doc_id > component_id").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def compute_fingerprint(text: Column, config: SimHash = SimHash()) -> Column:
    """Compute a text's SimHash. Each bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    shingle_words = config.shingle_words
    seed = config.seed

    @arrow_udf("long")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            yield pa.array(
                _majority_bits(*_hash_shingles(texts, shingle_words, seed)).view(
                    np.int64
                )
            )

    return fingerprint_udf(text.cast("string"))


def build_fingerprint_edges(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges with the same connected components as the graph of all matches.

    The input must be a materialized table of distinct fingerprints. Each bucket emits fewer edges than it has members.
    """
    return (
        _assign_bounded_buckets(fingerprints, config)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_build_spanning_edges, config.radius),
            "fingerprint long, other long",
        )
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle as its space-joined words, and return the hashes with per-text offsets."""
    encoded_words, word_offsets = arrays.split_lowercase_words(texts, WHITESPACE)
    words = encoded_words.dictionary_decode()
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = arrays.concat_ranges(word_offsets[:-1], n_shingles)
    lengths = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    hashes = np.empty(len(starts), np.uint64)
    for chunk in arrays.slice_by_budget(lengths, SHINGLE_BATCH_SIZE * shingle_words):
        chunk_words = words.take(arrays.concat_ranges(starts[chunk], lengths[chunk]))
        word_lists = arrays.list_array(
            arrays.lengths_to_offsets(lengths[chunk]), chunk_words
        )
        shingles = pc.binary_join(word_lists, pa.scalar(b" ", words.type)).to_numpy(
            zero_copy_only=False
        )
        hashes[chunk] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)),
            np.uint64,
            len(shingles),
        )
    return hashes, arrays.lengths_to_offsets(n_shingles)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty_rows]
    counts = np.diff(offsets)[nonempty_rows]
    fingerprints = np.zeros(len(offsets) - 1, np.uint64)
    for bit in range(BITS):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[nonempty_rows] |= (2 * votes > counts).astype(np.uint64) << bit
    return fingerprints


def _assign_bounded_buckets(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return (`bucket`, `fingerprint`) rows where every matching pair shares a bucket and none exceeds `max_bucket`."""
    n_bands = config.radius + 1
    initial_masks = [
        sum(1 << bit for bit in range(band, BITS, n_bands)) for band in range(n_bands)
    ]
    masks = lit(np.array(initial_masks, np.uint64).view(np.int64))
    pending = fingerprints.withColumns({"bucket": lit(0), "masks": masks})
    completed = []
    while True:
        entries = pending.select(
            "bucket", "fingerprint", explode("masks").alias("mask")
        ).selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_buckets = stage(
            entries.groupBy("bucket")
            .agg(count("*").alias("members"), varying_bits.alias("varying"))
            .where(col("members") > config.max_bucket)
            .select(
                "bucket",
                _split_bits_round_robin(col("varying"), n_bands).alias("masks"),
            )
        )
        if oversized_buckets.isEmpty():
            return union_all([*completed, entries])
        completed.append(
            skew_aware_join(entries, oversized_buckets, ["bucket"], "left_anti")
        )
        pending = stage(
            skew_aware_join(entries, oversized_buckets, ["bucket"], "inner")
        )


def _split_bits_round_robin(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits round-robin across `n_bands` masks."""

    def build_mask(positions: Column, band: int) -> Column:
        band_positions = F.filter(positions, lambda _, i: i % n_bands == band)
        one = lit(1).cast("long")
        return aggregate(
            band_positions,
            one - one,
            lambda acc, pos: acc.bitwiseOR(call_function("shiftleft", one, pos)),
        )

    set_bit_positions = F.filter(
        sequence(lit(0), lit(BITS - 1)), lambda pos: getbit(bits, pos) == 1
    )
    return bind_once(
        set_bit_positions,
        lambda positions: array(
            *(build_mask(positions, band) for band in range(n_bands))
        ),
    )


def _build_spanning_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each non-root fingerprint to the root (first member) of its component within the bucket."""
    for buckets, fingerprints in _iter_complete_buckets(batches):
        roots = np.arange(len(buckets))
        for pairs in find_pairs_within_radius(
            fingerprints.view(np.uint64),
            np.searchsorted(buckets, buckets, "right"),
            radius,
        ):
            roots = arrays.union_components(roots, *pairs)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[non_roots],
                "other": fingerprints[roots[non_roots]],
            }
        )


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted `bucket` and `fingerprint` columns in chunks that never split a bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffer = np.hsplit(
            buffer, [np.count_nonzero(buffer[0] != buffer[0, -1:])]
        )
        yield complete
    yield buffer
