"""Length-limited canonical Huffman coding, with checkpoints for random access to the bitstream."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Ensures that a code fits in a four-byte window at any bit offset within its first byte.
MAX_CODE_BITS = 24

_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code lengths for the symbol counts, limited to ``max_bits``.

    Uses package-merge (Larmore and Hirschberg, 1990). Symbols with a zero count get no code. Ties
    are broken by giving the shorter codes to later symbols.
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(symbols)} symbols cannot have codes of at most {max_bits} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(symbols))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(symbols) - 2, 1)
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """A canonical Huffman code defined by ``lengths``, ordered by length and then by symbol."""

    lengths: np.ndarray

    @cached_property
    def codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        widths = np.uint64(1) << (64 - self.lengths[self._symbols])
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._symbols] = np.cumsum(widths) - widths
        return codes

    def encode(self, symbols: np.ndarray, stride: int) -> tuple[bytes, np.ndarray]:
        """Return the MSB-first bitstream and the bit offset of every ``stride``-th symbol."""
        lengths = self.lengths.take(symbols)
        if not lengths.all():
            raise ValueError(f"symbol {symbols[lengths.argmin()]} has no code")
        ends = np.cumsum(lengths, dtype=np.uint64)
        offsets = ends - lengths
        # A code starts in every 32-bit word except possibly the last, and may spill into the next.
        aligned = self.codes.take(symbols) >> (offsets & np.uint64(31))
        word_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1] + 1, 32, dtype=np.uint64)
        )
        merged = np.bitwise_or.reduceat(aligned, word_starts)
        words = np.append(merged >> np.uint64(32), np.uint64(0))
        words[1:] |= merged & np.uint64(0xFFFFFFFF)
        return (
            words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8],
            offsets[::stride],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, stride: int, n: int
    ) -> np.ndarray:
        """Decode the first ``n`` symbols from a sequence of consecutive checkpoints.

        A lookup table maps the next bits to a symbol and its code length. The segments between
        checkpoints are independent, so each vectorized step decodes one symbol from all of them.
        """
        # Pad the payload because decoding reads past the end of a short final segment.
        data = np.frombuffer(payload + bytes(4 + stride * MAX_CODE_BITS // 8), np.uint8)
        windows = np.ndarray(len(data) - 3, ">u4", data, strides=(1,)).astype(np.int64)
        table = self._table
        unused_bits = 32 - int(self.lengths.max())
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((min(stride, n), len(bit_offsets)), table.dtype)
        for entry in entries:
            index = windows.take(bit_offsets >> 3) >> (unused_bits - (bit_offsets & 7))
            entry[:] = table.take(index & (len(table) - 1))
            bit_offsets += entry & ((1 << _LENGTH_BITS) - 1)
        return entries.T.ravel()[:n] >> _LENGTH_BITS

    @cached_property
    def _symbols(self) -> np.ndarray:
        return np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]

    @cached_property
    def _table(self) -> np.ndarray:
        lengths = self.lengths[self._symbols].astype(np.int64)
        entries = (self._symbols << _LENGTH_BITS | lengths).astype(np.int32)
        # Resize because a single-symbol code fills only half of the table.
        return np.resize(
            np.repeat(entries, 1 << (lengths[-1] - lengths)), 1 << lengths[-1]
        )
