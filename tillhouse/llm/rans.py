"""Entropy coding for blocks of token ids, using a static range asymmetric numeral system (rANS).

Follows Duda (2013), with the interleaving of Giesen (2014): token ``i`` is assigned to lane ``i``
modulo the lane count. Each lane has a 64-bit state, and all lanes share one stream of 32-bit words,
so each vectorised NumPy step processes one token per lane.
"""

from __future__ import annotations

import numpy as np

# Frequencies sum to 2 ** SCALE_BITS, and a state never falls below 2 ** WORD_BITS.
SCALE_BITS = 20
WORD_BITS = 32
IDS_PER_LANE = 512


def quantise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integer frequencies, assigning at least 1 to every observed token id."""
    is_observed = counts > 0
    remaining_slots = (1 << SCALE_BITS) - is_observed.sum()
    frequencies = is_observed + (
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a static frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self.id_in_slot = np.repeat(ids, frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block and return the final lane states (the decoder checkpoint) and payload."""
        num_lanes = len(ids) // IDS_PER_LANE + 1
        states = np.full(num_lanes, 1 << WORD_BITS, "<u8")
        words = [np.empty(0, "<u4")]
        for offset in reversed(range(0, len(ids), num_lanes)):
            symbols = ids[offset : offset + num_lanes].astype(np.intp)
            state = states[: len(symbols)]
            frequency = self.frequencies[symbols]
            renorm_lanes = np.flatnonzero(
                state >> (2 * WORD_BITS - SCALE_BITS) >= frequency
            )
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << SCALE_BITS) + remainder + self.starts[symbols]
        return states.tobytes(), np.concatenate(words[::-1]).tobytes()

    def decode(self, checkpoint: bytes, payload: bytes, count: int) -> np.ndarray:
        """Decode ``count`` ids. Raises ``ValueError`` on a payload size or final state mismatch."""
        states = np.frombuffer(checkpoint, "<u8").copy()
        words = np.frombuffer(payload, "<u4")
        ids, words_read = np.empty(count, "<u4"), 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & ((1 << SCALE_BITS) - 1)
            symbols = self.id_in_slot[slot.view(np.intp)].astype(np.intp)
            ids[offset : offset + len(symbols)] = symbols
            state[:] = (
                self.frequencies[symbols] * (state >> SCALE_BITS)
                + slot
                - self.starts[symbols]
            )
            renorm_lanes = np.flatnonzero(state < 1 << WORD_BITS)
            if words_read + len(renorm_lanes) > len(words):
                raise ValueError("the block ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != 1 << WORD_BITS).any():
            raise ValueError("the block doesn't unwind to its first state")
        return ids
