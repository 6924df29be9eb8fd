"""SimHash fingerprints of all sliding windows, and an index for Hamming radius search."""

from collections.abc import Iterable, Iterator
from itertools import zip_longest

import numpy as np

from rentroll.llm.batches import sizes_to_offsets, ragged_indices

BitPlanes = list[np.ndarray]

_BLOCKS, _BLOCK_BITS = 4, 16
_SELF_FLAGS_MASK = np.uint32(0x08040201)  # Byte k selects the flag for block k.


def sliding_fingerprints(
    feature_hashes: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHash of every sliding window, as one array for each of the ascending ``window_sizes``.

    A fingerprint bit is set if it is set in more than half of the window's hashes. A window's 64 counters are
    bit-sliced: plane ``p`` holds bit ``p`` of every counter in one integer. Extending all windows to the next size
    therefore takes only a few integer operations per position.
    """
    pow2_counters = [[feature_hashes]]
    counters = []
    current_size = 0
    for size in window_sizes:
        while current_size < size:
            exponent = (size - current_size).bit_length() - 1
            while len(pow2_counters) <= exponent:
                left_half = [plane.copy() for plane in pow2_counters[-1]]
                pow2_counters.append(
                    _merge_window_counters(
                        left_half,
                        1 << len(pow2_counters) - 1,
                        pow2_counters[-1],
                        1 << len(pow2_counters),
                    )
                )
            counters = _merge_window_counters(
                counters,
                current_size,
                pow2_counters[exponent],
                current_size + (1 << exponent),
            )
            current_size += 1 << exponent
        majority = np.zeros_like(counters[0])
        for bit, plane in enumerate(counters):
            (np.bitwise_and if size // 2 >> bit & 1 else np.bitwise_or)(
                majority, plane, out=majority
            )
        yield majority


class HammingIndex:
    """Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    Fingerprints within ``radius`` bits of each other differ by at most ``radius // 4`` bits in at least one of their
    four blocks. All block values within that distance are indexed, so the search has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= radius // _BLOCKS
        ).astype(np.int32)
        blocks = fingerprints.view("<u2").reshape(-1, _BLOCKS) + (
            np.arange(_BLOCKS, dtype=np.int32) << _BLOCK_BITS
        )
        keys = (blocks[:, :, None] ^ flip_masks).ravel()
        self.owners = (np.argsort(keys) // (_BLOCKS * len(flip_masks))).astype(np.int32)
        keys, counts = np.unique(keys, return_counts=True)
        self.firsts = sizes_to_offsets(counts).astype(np.int32)
        self.flags = np.zeros(1 << _BLOCK_BITS, np.uint8)
        np.bitwise_or.at(
            self.flags,
            keys.astype(np.uint16),
            (1 << (keys >> _BLOCK_BITS)).astype(np.uint8),
        )
        self.bitmap = np.zeros(_BLOCKS << _BLOCK_BITS >> 5, np.uint32)
        np.bitwise_or.at(self.bitmap, keys >> 5, 1 << (keys & 31).astype(np.uint32))
        self.keys_before = sizes_to_offsets(np.bitwise_count(self.bitmap)).astype(
            np.int32
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all distinct (query, indexed fingerprint) pairs within the radius, as two index arrays."""
        block_values = queries.view("<u2")
        matched_blocks = (
            (
                self.flags.take(block_values, mode="wrap").view("<u4")
                & _SELF_FLAGS_MASK
            ).view(np.uint8)
            != 0
        ).nonzero()[0]
        key_ranks = self._number_of(
            block_values[matched_blocks]
            + ((matched_blocks & _BLOCKS - 1) << _BLOCK_BITS)
        )
        bucket_starts = self.firsts[key_ranks]
        match_idx, bucket_pos = ragged_indices(
            self.firsts[key_ranks + 1] - bucket_starts
        )
        query_idx = matched_blocks[match_idx] // _BLOCKS
        candidate_idx = self.owners[bucket_starts[match_idx] + bucket_pos]
        within_radius = (
            np.bitwise_count(queries[query_idx] ^ self.fingerprints.take(candidate_idx))
            <= self.radius
        )
        pairs = (
            query_idx[within_radius] * len(self.fingerprints)
            + candidate_idx[within_radius]
        )
        return np.divmod(
            np.unique(pairs) if len(pairs) else pairs, len(self.fingerprints)
        )

    def _number_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the rank of each indexed key: the number of set bits that precede it in the bitmap."""
        word_idx = keys >> 5
        return self.keys_before[word_idx].astype(np.intp) + np.bitwise_count(
            self.bitmap[word_idx] & (1 << (keys & 31)) - 1
        )


def _merge_window_counters(
    left: BitPlanes, left_size: int, right: BitPlanes, merged_size: int
) -> BitPlanes:
    """Add the counters of adjacent windows to get those of windows of ``merged_size``. Modifies ``left`` in place."""
    right = [plane[left_size:] for plane in right]
    total = [plane[: len(right[0])] for plane in left]
    total += [
        np.zeros_like(right[0]) for _ in range(len(total), merged_size.bit_length())
    ]
    carry = total[0] & right[0]
    scratch = np.empty_like(right[0])
    total[0] ^= right[0]
    for plane, addend in zip_longest(total[1:], right[1:]):
        np.bitwise_and(plane, carry, out=scratch)
        plane ^= carry
        carry, scratch = scratch, carry
        if addend is not None:
            carry |= plane & addend
            plane ^= addend
    return total
