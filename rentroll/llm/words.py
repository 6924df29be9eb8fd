"""Vectorised word tokenisation over a shared byte buffer, and hashing of words and word n-grams."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentroll.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffers,
    ragged_indices,
)

# Word delimiters, written for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# The SplitMix64 finaliser multipliers and increment.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """The byte offsets of the words in a batch of texts.

    Word ``k`` is ``data[starts[k]:ends[k]]``. Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``.
    In ``data``, text ``i`` begins at ``offsets[i]`` and is followed by one space. ``inside`` is a boolean mask of
    the bytes that belong to a word.
    """

    data: np.ndarray
    inside: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def strings(self) -> pa.Array:
        """Return all words in order as a string array."""
        return to_binary_array(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        acc = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        long_word_idx, block_idx = ragged_indices((sizes[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        byte_offset = 8 * (block_idx + 1)
        tails = (
            blocks[self.starts[word_idx] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_offset, 8)]
        )
        np.add.at(acc, word_idx, mix64(tails + mix64(byte_offset.view(np.uint64))))
        return mix64(acc)


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ``WHITE_SPACE`` without normalising them."""
    return _split_by_mask(
        texts, lambda data: (data != 0x20) & (data - np.uint8(0x09) > 4)
    )


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words, for comparisons that ignore case and punctuation."""
    return _split_by_mask(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), _alphanumeric_mask
    )


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash the window of ``length`` words starting at each position. Windows that cross a text boundary are invalid."""
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, (length + 1) // 2, seed)
    return mix64(
        half_hashes * np.uint64(_GOLDEN_RATIO_64 + 2 * seed)
        + np.roll(half_hashes, -(length // 2))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def _split_by_mask(
    texts: pa.Array, mask_fn: Callable[[np.ndarray], np.ndarray]
) -> WordSpans:
    data, offsets = to_byte_buffers(pc.binary_join_element_wise(texts, "", " "))
    data = np.concatenate([data, np.full(8, 0x20, np.uint8)])
    mask = mask_fn(data)
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
    return WordSpans(
        data, mask, offsets, starts, ends, np.searchsorted(starts, offsets)
    )


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the alphanumeric bytes in lowercase UTF-8 text.

    All non-ASCII characters count as letters, except the symbols in U+0080 to U+00BF and U+2000 to U+2FFF.
    """
    mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return mask
