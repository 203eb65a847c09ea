"""Elias-Fano encoding of ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of each number are bit-packed. The high bits are stored in unary: number ``i`` sets bit
``high + i`` of a bit vector. Decoding it requires a *select* query for the ``i``-th set bit. A rank
directory, holding the count of set bits before each block, narrows the search to one block.

Layout, little-endian: count (4 bytes), blocks (4), low bits per number (1), the directory (4 per
block), the high bits (64 per block) and the low bits.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IIB")
_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES


def encode(numbers: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2**32 unsigned integers."""
    numbers = np.asarray(numbers, np.uint64)
    if np.any(numbers[1:] < numbers[:-1]):
        raise ValueError("the numbers must not decrease")
    count = len(numbers)
    max_value = int(numbers.max(initial=0))
    low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    num_blocks = ((max_value >> low_width) + count) // _BLOCK_BITS + 1
    set_bit_positions = (numbers >> low_width).astype(np.int64) + np.arange(count)
    high = np.zeros(num_blocks * _BLOCK_BITS, bool)
    high[set_bit_positions] = True
    directory = np.searchsorted(
        set_bit_positions, np.arange(num_blocks) * _BLOCK_BITS
    ).astype("<u4")
    value_bytes = numbers.astype("<u8").view(np.uint8).reshape(count, 8)
    low = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_width]
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (high, low))
    return b"".join(
        [_HEADER.pack(count, num_blocks, low_width), directory.tobytes(), *packed]
    )


class EliasFano:
    """Random access to an Elias-Fano sequence without fully decoding it."""

    def __init__(self, encoded: bytes):
        self._count, num_blocks, self._width = _HEADER.unpack_from(encoded)
        self._directory = np.frombuffer(encoded, "<u4", num_blocks, _HEADER.size)
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER.size + self._directory.nbytes
        )
        self._high = bits[: num_blocks * _BLOCK_BYTES].reshape(num_blocks, _BLOCK_BYTES)
        self._low = bits[num_blocks * _BLOCK_BYTES :]

    def __len__(self) -> int:
        return self._count

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the numbers at the given zero-based indices."""
        ranks = np.asarray(ranks, np.int64)
        if np.any((ranks < 0) | (ranks >= self._count)):
            raise IndexError(f"the sequence has {self._count} numbers")
        block_ids = (
            np.searchsorted(self._directory, ranks.astype(np.uint32), "right") - 1
        )
        unique_block_ids, inverse_indices = np.unique(block_ids, return_inverse=True)
        set_bit_positions = np.flatnonzero(
            np.unpackbits(self._high[unique_block_ids], bitorder="little")
        )
        local_ranks = (
            np.searchsorted(set_bit_positions, inverse_indices * _BLOCK_BITS)
            + ranks
            - self._directory[block_ids]
        )
        high = (
            block_ids * _BLOCK_BITS
            + set_bit_positions[local_ranks] % _BLOCK_BITS
            - ranks
        ).astype(np.uint64)
        bit_offsets = ranks[:, None] * self._width + np.arange(self._width)
        low = (self._low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(np.uint64)
        return high << self._width | (
            low << np.arange(self._width, dtype=np.uint64)
        ).sum(axis=1)
