"""Elias-Fano encoding of monotone sequences, with vectorised search directly on the encoded data."""

from typing import NamedTuple

import numpy as np

from loadproof.llm.arrays import sizes_to_offsets

# Lookup table of the set bit positions of each byte value, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


class DecodedSequence(NamedTuple):
    """The decoded ``values`` of an `EliasFano` sequence, with the same query interface."""

    values: np.ndarray

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.values[positions]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.searchsorted(self.values, values)
        return positions, np.append(self.values, -1)[positions] == values


class EliasFano(NamedTuple):
    """Stores ``n`` sorted values below ``u`` in about ``2 + log2(u / n)`` bits each, plus one for a rank directory.

    The low bits of each value are bit-packed in ``lows``, and its high bits give its bucket. ``highs`` encodes
    bucket sizes in unary: a zero bit per bucket, followed by a one per value in it. ``header`` holds the low-bit
    width and the bucket count. Every field is a plain array so that it can be memory-mapped.
    """

    header: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative 64-bit integers."""
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(len(values), 1)).bit_length() - 1)
        buckets = (max_value >> width) + 1
        indices = np.arange(len(values))

        lows = np.zeros(len(values) * width // 64 + 2, np.uint64)
        if width:
            low, (word, shift) = (values & (1 << width) - 1).astype(
                np.uint64
            ), _split_bit_positions(indices * width)
            np.add.at(lows, word, low << shift)
            np.add.at(lows[1:], word, low >> 1 >> 63 - shift)

        bits = np.zeros(((len(values) + buckets + 1) // 64 + 1) * 64, bool)
        bits[(values >> width) + indices + 1] = True
        highs = np.packbits(bits, bitorder="little").view(np.uint64)
        return cls(
            np.array([width, buckets]),
            lows,
            highs,
            sizes_to_offsets(np.bitwise_count(highs)).astype(np.uint32),
        )

    def decoded(self) -> DecodedSequence:
        """Decode all values in a single pass, which is much faster per value than searching."""
        bit_positions = np.flatnonzero(
            np.unpackbits(self.highs.view(np.uint8), bitorder="little").view(bool)
        )
        values = bit_positions - np.arange(1, len(bit_positions) + 1)
        width = int(self.header[0])
        if width:
            values <<= width
            values |= self._first_lows(len(values))
        return DecodedSequence(values)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        return (self._select(positions, ones=True) - positions - 1) << int(
            self.header[0]
        ) | self._low(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether it is an exact match."""
        width, buckets = self.header.tolist()
        bucket = np.minimum(values >> width, buckets)
        low = values & (1 << width) - 1
        start, end = (
            self._select(boundary, ones=False) - boundary
            for boundary in (bucket, bucket + 1)
        )
        is_match = np.zeros(len(values), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) >> 1
            difference = self._low(mid) - low[active]
            is_match[active[difference == 0]] = True
            is_less = difference < 0
            start[active[is_less]], end[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[start[active] < end[active]]
        return start, is_match

    def _low(self, positions: np.ndarray) -> np.ndarray:
        width = int(self.header[0])
        word, shift = _split_bit_positions(positions * width)
        return (
            (self.lows[word] >> shift | self.lows[word + 1] << 1 << 63 - shift)
            & (1 << width) - 1
        ).view(np.int64)

    def _first_lows(self, count: int) -> np.ndarray:
        """Unpack the low bits of the first ``count`` values.

        Eight values fill whole bytes, so every eighth value has the same bit offset in a strided view.
        """
        width = int(self.header[0])
        lows = np.empty(count, np.int64)
        if width + 7 > 64:
            return self._low(np.arange(count))
        for start in range(min(8, count)):
            (byte_offset, bit_offset), out_view = (
                divmod(start * width, 8),
                lows[start::8],
            )
            np.right_shift(
                np.ndarray(len(out_view), "<i8", self.lows, byte_offset, width),
                bit_offset,
                out=out_view,
            )
        return np.bitwise_and(lows, (1 << width) - 1, out=lows)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit position in ``highs`` for each zero-based rank: select1 if ``ones``, otherwise select0."""
        word_ranks = self.ones_before.astype(np.int64)
        if not ones:
            word_ranks = 64 * np.arange(len(word_ranks)) - word_ranks
        word = np.searchsorted(word_ranks, ranks, "right") - 1
        bits = self.highs[word] if ones else ~self.highs[word]
        remaining = (ranks - word_ranks[word]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_popcount = np.bitwise_count(bits.astype(dtype))
            in_upper_half = (remaining >= lower_popcount).view(np.uint8)
            bits = (bits >> in_upper_half * half_width).astype(dtype)
            remaining -= in_upper_half * lower_popcount
            bit_offset += in_upper_half * half_width
        return word * 64 + (bit_offset + _SET_BIT_POSITIONS[bits, remaining])


def _split_bit_positions(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_positions >> 6, (bit_positions & 63).view(np.uint64)
