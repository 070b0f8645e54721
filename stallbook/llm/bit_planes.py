"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 pairs per machine word.

Fingerprints are transposed into bit planes: plane `p` holds bit `p` of each fingerprint, so one word
from every plane forms a block of 64 fingerprints. A probe is compared with a whole block by summing
the differing bits in a bit-sliced counter. The counter is biased to overflow as soon as the distance
exceeds the radius, and a block is pruned once all its lanes have overflowed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import zip_longest
from operator import or_

import numpy as np

from stallbook.llm import arrays

BITS = 64
PLANES_PER_BATCH = 8
BLOCKS_PER_BATCH = 1 << 14
ALL_LANES_MASK = np.uint64(2**64 - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: row `p` packs bit `p` of every fingerprint, 64 per word, lowest bit first."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs `i < j < ends[i]` with a Hamming distance of at most `radius`."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    for batch_slice in arrays.slice_by_budget(n_blocks, BLOCKS_PER_BATCH):
        probe_indices = np.repeat(starts[batch_slice] - 1, n_blocks[batch_slice])
        blocks = arrays.concat_ranges(
            starts[batch_slice] // BITS, n_blocks[batch_slice]
        )
        skip_low = np.maximum(starts[probe_indices] - blocks * BITS, 0).astype(
            np.uint64
        )
        skip_high = np.maximum((blocks + 1) * BITS - ends[probe_indices], 0).astype(
            np.uint64
        )
        lane_masks = (ALL_LANES_MASK << skip_low) & (ALL_LANES_MASK >> skip_high)
        matched, lane_masks = find_lanes_within_radius(
            planes, fingerprints[probe_indices], blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield probe_indices[matched[rows]], blocks[matched[rows]] * BITS + lanes


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block selected by `lane_masks`.

    Returns the indices of the probes with a match within `radius`, and masks of their matching lanes.
    """
    width = radius.bit_length()
    bias = 2**width - 1 - radius
    counter = [
        np.full_like(lane_masks, ALL_LANES_MASK if bias >> digit & 1 else 0)
        for digit in range(width)
    ]
    active = np.arange(len(lane_masks))
    for first_plane in range(0, BITS, PLANES_PER_BATCH):
        active_probes, active_blocks = probes[active], blocks[active]
        differences = [
            planes[p][active_blocks] ^ -(active_probes >> p & 1)
            for p in range(first_plane, first_plane + PLANES_PER_BATCH)
        ]
        lane_masks = lane_masks & ~_carry_save_add(counter, differences)
        remaining = np.flatnonzero(lane_masks)
        active, lane_masks, counter = (
            active[remaining],
            lane_masks[remaining],
            [digit[remaining] for digit in counter],
        )
        if not len(active):
            break
    return active, lane_masks


def _carry_save_add(counter: list[np.ndarray], addends: list[np.ndarray]) -> np.ndarray:
    """Add one-bit planes to a bit-sliced counter in place and return a mask of the lanes that overflow.

    A carry-save adder adds two planes to a digit and emits one carry plane, so each digit halves the work.
    """
    for digit in counter:
        carries = []
        for a, b in zip_longest(addends[::2], addends[1::2], fillvalue=np.uint64(0)):
            partial_sum = digit ^ a
            carries.append(digit & a | partial_sum & b)
            np.bitwise_xor(partial_sum, b, out=digit)
        addends = carries
    return reduce(or_, addends)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
