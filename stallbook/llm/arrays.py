"""Flat numpy representations of text, for vectorized batch processing without per-word loops.

A ragged list is a flat array plus `offsets`: list `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a ragged list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `budget`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in order, in chunks of at most `max_bytes` of `text`. An oversized row gets its own chunk."""
    for batch in batches:
        for chunk_slice in slice_by_budget(byte_lengths(batch["text"]), max_bytes):
            yield batch[chunk_slice]
        release_memory()


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, chunked to limit task memory. Nulls become empty strings."""
    for texts in batches:
        for chunk_slice in slice_by_budget(byte_lengths(texts), max_bytes):
            yield texts[chunk_slice].fill_null("")
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Otherwise a reused worker retains each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the offsets into `pyarrow.compute.list_flatten(lists)`."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null string or binary values, and their offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    if not len(binary_array) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(binary_array) + 1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = "".join(texts).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def map_characters(
    code_points: np.ndarray, convert: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map every character through `convert`, calling it only once per distinct character."""
    is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    is_present[code_points] = True
    lookup = np.zeros(len(is_present), dtype)
    lookup[is_present] = [
        convert(chr(code_point)) for code_point in np.flatnonzero(is_present)
    ]
    return lookup[code_points]


@dataclass(frozen=True)
class Spans:
    """Ordered spans over flattened texts. `offsets` groups the spans by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, split_mask: np.ndarray, text_offsets: np.ndarray) -> Spans:
        """Split every text before each position where `split_mask` is true."""
        is_boundary = np.append(split_mask, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, text_offsets)
        )

    @classmethod
    def runs(cls, mask: np.ndarray, text_offsets: np.ndarray) -> Spans:
        """Return the maximal runs of true values in `mask` within each text."""
        spans = cls.cut(mask != np.roll(mask, 1), text_offsets)
        return spans.where(mask[spans.starts])

    def where(self, mask: np.ndarray) -> Spans:
        indices = np.flatnonzero(mask)
        return Spans(
            self.starts[indices],
            self.ends[indices],
            np.searchsorted(indices, self.offsets),
        )

    def of(self, code_units: np.ndarray) -> pa.LargeBinaryArray:
        """Extract the bytes of `code_units` covered by each span."""
        boundaries = np.zeros(2 * len(self.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        buffers = [
            None,
            pa.py_buffer(boundaries * code_units.itemsize),
            pa.py_buffer(code_units),
        ]
        gaps_and_spans = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return gaps_and_spans.take(np.arange(1, len(boundaries) - 1, 2))


def split_lowercase_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII `separators`. Return the words and each text's word offsets."""
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    word_spans = Spans.runs(is_word_byte[data], text_offsets)
    return word_spans.of(data).dictionary_encode(), word_spans.offsets


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge (`left`, `right`) edges into union-find `roots`. Return the smallest node in each node's component."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
