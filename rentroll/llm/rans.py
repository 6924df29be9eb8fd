"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i % num_lanes``. Each lane has a 64-bit state. All lanes advance in lockstep
and share one stream of 32-bit words. A checkpoint stores the states and the stream position at the start of a
segment, plus the CRC-32 of that segment's symbols, so every segment can be decoded and verified independently.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rentroll.llm.batches import sizes_to_offsets

CHECKPOINT_SCHEMA = (
    "struct<n_tokens: int, position: bigint, states: binary, crc32: bigint>"
)

_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << _WORD_BITS
_SPARE_BITS = 4  # Makes the table at least 16 times the alphabet size.
_MAX_LANES = 1024
_SEGMENT_STEPS = 512


class CorruptBlockError(ValueError):
    """Raised when stored data does not decode to what was written."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids, encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


@dataclass
class FrequencyTable:
    """Quantized symbol frequencies for the rANS coder. The frequencies sum to a power of two."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table proportional to the counts, with at least one slot for every observed symbol."""
        num_slots = 1 << len(counts).bit_length() + _SPARE_BITS
        observed = counts > 0
        frequencies = (
            counts / max(counts.sum(), 1) * (num_slots - observed.sum())
        ).astype(np.int64) + observed
        frequencies[frequencies.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    def encode(self, symbols: np.ndarray) -> tuple[bytes, list[dict]]:
        """Encode one block into a stream and checkpoints. Encoding runs in reverse so that decoding runs forward."""
        num_lanes = min(_MAX_LANES, len(symbols) // _SEGMENT_STEPS + 1)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        stream, checkpoints, words_written = [np.empty(0, "<u4")], [], 0
        for segment_start in reversed(
            range(0, len(symbols), num_lanes * _SEGMENT_STEPS)
        ):
            segment = symbols[
                segment_start : segment_start + num_lanes * _SEGMENT_STEPS
            ]
            frequencies = self.frequencies[segment]
            cumulative_freqs = self._starts[segment]
            if not frequencies.all():
                raise ValueError("a symbol has no share in the frequency table")
            for offset in reversed(range(0, len(segment), num_lanes)):
                frequency = frequencies[offset : offset + num_lanes]
                state = states[: len(frequency)]
                renorm_lanes = np.flatnonzero(state >> 64 - self._bits >= frequency)
                stream.append(state[renorm_lanes].astype("<u4"))
                words_written += len(renorm_lanes)
                state[renorm_lanes] >>= _WORD_BITS
                quotient, remainder = np.divmod(state, frequency)
                state[:] = (
                    (quotient << self._bits)
                    + remainder
                    + cumulative_freqs[offset : offset + num_lanes]
                )
            checkpoints.append(
                (
                    len(segment),
                    words_written,
                    states.astype("<u8").tobytes(),
                    ids_crc32(segment),
                )
            )
        return np.concatenate(stream[::-1]).tobytes(), [
            {
                "n_tokens": n_tokens,
                "position": words_written - words_remaining,
                "states": state_bytes,
                "crc32": crc,
            }
            for n_tokens, words_remaining, state_bytes, crc in reversed(checkpoints)
        ]

    def decode(self, stream: bytes, checkpoint: dict) -> np.ndarray:
        """Decode the segment that starts at ``checkpoint`` and verify its checksum."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        position = checkpoint["position"]
        states = np.frombuffer(checkpoint["states"], "<u8").copy()
        symbols = np.empty(checkpoint["n_tokens"], np.int32)
        for offset in range(0, len(symbols), len(states)):
            state = states[: len(symbols) - offset]
            slot = state & (1 << self._bits) - 1
            symbols[offset : offset + len(state)] = symbol = self._symbol_at[
                slot.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self.frequencies[symbol] * (state >> self._bits)
                + slot
                - self._starts[symbol]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if position + len(renorm_lanes) > len(words):
                raise CorruptBlockError("a block's stream ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if ids_crc32(symbols) != checkpoint["crc32"]:
            raise CorruptBlockError("a segment does not match its checksum")
        return symbols

    @cached_property
    def _bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def _starts(self) -> np.ndarray:
        return sizes_to_offsets(self.frequencies.astype(np.int64)).astype(np.uint64)

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))
