"""Tiled similarity verification for large buckets, without materializing candidate pairs as rows.

Pages generated from one template can all have pairwise similarity just below the threshold, so no
filter can prune them. Their shingle sets are partitioned into tiles of bounded size. Each set probes
every tile that contains one of its candidates once, and is compared with all sets indexed in that
tile in one vectorized operation. Only the resulting edges are emitted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lit, pmod, struct, xxhash64

from stallbook.llm import arrays
from stallbook.operators.joins import skew_aware_join
from stallbook.operators.running import add_preceding_sums
from stallbook.scratch import stage

PROBE_TILES = 2
CELLS_AT_ONCE = 1 << 20
DENSE_FRACTION = 1 / 16


def build_tiled_edges(
    bucket_entries: DataFrame,
    shingle_sets: DataFrame,
    threshold: tuple[int, int],
    tile_size: int,
) -> DataFrame:
    """Return enough (`group`, `other_group`) edges to connect all groups with similar members in a bucket.

    `bucket_entries` has one row per `bucket` and `doc_id`, with the document's `size` and `group`, the
    bucket's `members` count, and its `host`: a group whose members do not probe, which avoids comparing
    them with each other. `threshold` is a (numerator, denominator) pair. Each task receives one tile of
    `tile_size` shingles and about twice as many shingles in probe sets.
    """
    # Sort by each document's largest bucket so that mutual candidates are co-located in few tiles.
    primary_buckets = bucket_entries.groupBy("doc_id", "group").agg(
        F.max("size").alias("size"),
        F.max(struct("members", "bucket"))["bucket"].alias("home"),
        lit(0).alias("all"),
    )
    with_offsets = add_preceding_sums(
        primary_buckets, ["all"], ["home", "doc_id"], start=col("size")
    )
    doc_tiles = stage(
        with_offsets.selectExpr(
            "doc_id", "`group`", "size", f"start div {tile_size} AS tile"
        )
    )

    tiled_entries = bucket_entries.join(doc_tiles.select("doc_id", "tile"), "doc_id")
    bucket_tiles = tiled_entries.groupBy("bucket", "tile").agg(
        expr("bool_or(`group` = host) AS has_host")
    )
    probe_entries = tiled_entries.where("`group` != host").selectExpr(
        "bucket", "doc_id", "tile AS own_tile"
    )
    candidate_tiles = skew_aware_join(
        probe_entries,
        bucket_tiles,
        ["bucket"],
        "inner",
        expr("has_host OR tile <= own_tile"),
    )
    probes = stage(
        candidate_tiles.select("tile", "doc_id")
        .distinct()
        .join(doc_tiles.drop("tile"), "doc_id")
    )

    salt_counts = probes.groupBy("tile").agg(
        ceil(F.sum("size") / (PROBE_TILES * tile_size)).alias("shifts")
    )
    probe_side = skew_aware_join(probes, salt_counts, ["tile"]).withColumn(
        "shift", pmod(xxhash64("doc_id"), "shifts")
    )
    build_side = doc_tiles.join(salt_counts, "tile").withColumn(
        "shift", explode(expr("sequence(0, shifts - 1)"))
    )
    tile_rows = probe_side.withColumn("visits", lit(True)).unionByName(
        build_side.withColumn("visits", lit(False))
    )
    return (
        skew_aware_join(
            tile_rows, shingle_sets.where("size(shingles) > 0"), ["doc_id"], "inner"
        )
        .groupBy("tile", "shift")
        .applyInArrow(
            lambda table: _find_group_edges(table, threshold),
            "`group` long, other_group long",
        )
    )


def _find_group_edges(table: pa.Table, threshold: tuple[int, int]) -> pa.Table:
    groups = np.unique(table["group"].to_numpy())
    sides = [
        table.filter(pc.equal(table["visits"], is_probe)) for is_probe in (True, False)
    ]
    probe_nodes, build_nodes = (
        np.searchsorted(groups, side["group"].to_numpy()) for side in sides
    )
    probe_sizes, build_sizes = (
        np.diff(arrays.list_offsets(side["shingles"])) for side in sides
    )
    roots = np.arange(len(groups))
    for chunk, intersection_sizes in compute_intersection_sizes(
        *(side["shingles"].combine_chunks() for side in sides)
    ):
        union_sizes = probe_sizes[chunk, None] + build_sizes - intersection_sizes
        probe_idx, build_idx = np.nonzero(
            threshold[1] * intersection_sizes >= threshold[0] * union_sizes
        )
        roots = arrays.union_components(
            roots, probe_nodes[chunk][probe_idx], build_nodes[build_idx]
        )
    return pa.table({"group": groups, "other_group": groups[roots]}).filter(
        groups != groups[roots]
    )


def compute_intersection_sizes(
    probe_sets: pa.ListArray, build_sets: pa.ListArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the intersection size of each probe set with each build set, one chunk of probe sets at a time.

    Elements that occur in many build sets are counted with a matrix product, the rest with an inverted index.
    """
    elements = build_sets.flatten().to_numpy()
    build_indices = arrays.parent_indices(arrays.list_offsets(build_sets))
    vocabulary, codes, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    postings = build_indices[np.argsort(codes)]
    posting_offsets = arrays.lengths_to_offsets(frequencies)
    is_dense = frequencies > max(1, DENSE_FRACTION * len(build_sets))
    dense_columns = np.cumsum(is_dense) - 1

    def to_indicator_matrix(
        n_sets: int, set_indices: np.ndarray, element_codes: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((n_sets, is_dense.sum()), np.float32)
        dense_mask = is_dense[element_codes]
        matrix[set_indices[dense_mask], dense_columns[element_codes[dense_mask]]] = 1
        return matrix

    build_matrix = to_indicator_matrix(len(build_sets), build_indices, codes)
    offsets = arrays.list_offsets(probe_sets)
    probe_codes = (
        pc.index_in(probe_sets.flatten(), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    posting_lengths = np.append(np.where(is_dense, 0, frequencies), 0)
    cells_per_probe = np.diff(
        arrays.lengths_to_offsets(posting_lengths[probe_codes])[offsets]
    ) + sum(build_matrix.shape)
    for chunk in arrays.slice_by_budget(cells_per_probe, CELLS_AT_ONCE):
        bounds = offsets[chunk.start : chunk.stop + 1]
        chunk_codes = probe_codes[bounds[0] : bounds[-1]]
        probe_indices = arrays.parent_indices(bounds)
        chunk_codes, probe_indices = (
            chunk_codes[chunk_codes >= 0],
            probe_indices[chunk_codes >= 0],
        )
        counts = (
            to_indicator_matrix(chunk.stop - chunk.start, probe_indices, chunk_codes)
            @ build_matrix.T
        ).astype(np.int64)
        np.add.at(
            counts,
            (
                np.repeat(probe_indices, posting_lengths[chunk_codes]),
                postings[
                    arrays.concat_ranges(
                        posting_offsets[chunk_codes], posting_lengths[chunk_codes]
                    )
                ],
            ),
            1,
        )
        yield chunk, counts
