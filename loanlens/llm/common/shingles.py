"""Word shingle sets and circulant MinHash signatures for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanlens.llm.common.words import Words, mix64, counts_to_offsets, window_hashes

# Shingles per block, sized to stay in the CPU cache while all signature coordinates are computed.
_BLOCK = 1 << 15
_FIRST_FACTOR = 0x7FEB352D
_SECOND_FACTOR = 0x846CA68B


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = counts_to_offsets(sizes)
    shingles = np.empty(offsets[-1], np.uint64)
    is_full_window = np.repeat(counts >= width, sizes)
    shingles[is_full_window] = window_hashes(hashes, width)[words.window_starts(width)]
    for text_idx in np.flatnonzero((counts > 0) & (counts < width)):
        word_hashes = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
        shingles[offsets[text_idx]] = window_hashes(word_hashes, len(word_hashes))[0]
    for text_idx in np.flatnonzero(sizes > 1):
        shingles[offsets[text_idx] : offsets[text_idx + 1]].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], np.diff(counts_to_offsets(is_first)[offsets])


def circulant_signatures(
    shingles: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Compute a C-MinHash signature (Li and Li, 2022) of ``length`` coordinates for each set.

    Only two permutations are needed. ``sigma`` maps each shingle to a position modulo 2 ** 32.
    Coordinate ``k`` is the minimum over the set of ``pi`` circularly shifted by ``k``:
    ``min(pi(sigma(x) - k))``. Both are computed on the fly. Empty sets get the maximum value.
    """
    positions = (mix64(shingles) >> np.uint64(32)).astype(np.uint32)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    signatures = np.full((len(sizes), length), 0xFFFFFFFF, np.uint32)
    for block_start in range(0, len(positions), _BLOCK):
        block_set_ids = set_ids[block_start : block_start + _BLOCK]
        starts = np.flatnonzero(np.diff(block_set_ids, prepend=-1))
        min_hashes = np.empty((length, len(starts)), np.uint32)
        # pi is a multiply, an xorshift and another multiply, each of which is bijective.
        # The first step is linear, so shifting by one position takes a single subtraction.
        shifted = positions[block_start : block_start + _BLOCK] * np.uint32(
            _FIRST_FACTOR
        )
        permuted = np.empty_like(shifted)
        for k in range(length):
            shifted -= np.uint32(_FIRST_FACTOR)
            np.right_shift(shifted, 15, out=permuted)
            permuted ^= shifted
            permuted *= np.uint32(_SECOND_FACTOR)
            np.minimum.reduceat(permuted, starts, out=min_hashes[k])
        signatures[block_set_ids[starts]] = np.minimum(
            signatures[block_set_ids[starts]], min_hashes.T
        )
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding the hash with the band index."""
    keys = np.broadcast_to(
        mix64(np.arange(n_bands, dtype=np.uint64)), (len(signatures), n_bands)
    )
    for row in range(rows_per_band):
        keys = mix64(keys ^ signatures[:, row * n_bands : (row + 1) * n_bands])
    return keys


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Hash each coordinate to two bits and pack 32 coordinates into each 64-bit integer."""
    bits = mix64(signatures.astype(np.uint64)) & np.uint64(3)
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    grouped = bits.reshape(len(signatures), signatures.shape[1] // 32, 32)
    return np.bitwise_or.reduce(grouped << shifts, axis=2)


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return an order-independent 128-bit digest of each shingle set."""
    offsets = counts_to_offsets(sizes)
    halves = [
        np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[offsets])
        for values in (shingles, mix64(shingles))
    ]
    return pa.array(
        [digest.tobytes() for digest in np.stack(halves, axis=1)], pa.binary()
    )
