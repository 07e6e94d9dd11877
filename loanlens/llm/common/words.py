"""Vectorized word splitting and 64-bit hashing that avoids creating a Python object per word."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Lookup tables of the bytes that can form a word. Each one includes all non-ASCII bytes.
NON_SPACE = np.array([not (byte == 32 or 9 <= byte <= 13) for byte in range(256)])
LETTERS = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)

# Texts are processed in chunks of roughly this size to bound memory usage per task.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LONG_SPAN_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + _GOLDEN_RATIO
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group values into lists of the given lengths, viewing uint64 as Spark's signed long."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin fingerprint of each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of newline-terminated texts padded with eight zeros, and the text offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
    data = np.zeros(offsets[-1] + 8, np.uint8)
    if len(texts):
        data[:-8] = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
    return data, offsets


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of a contiguous UTF-8 buffer.

    ``offsets[i]`` is the index of the first word of text ``i``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> "Words":
        """Split non-null texts into words. The letter tables also split on Unicode punctuation."""
        data, text_offsets = to_byte_buffer(texts)
        is_word_byte = word_bytes.take(data[:-8])
        if not word_bytes[ord("!")]:
            _unmark_unicode_punctuation(data, is_word_byte)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        start = boundaries[0::2].copy()
        end = boundaries[1::2].copy()
        return cls(data, start, end, np.searchsorted(start, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners(), values, len(self.counts))

    def read(self, positions: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        lengths = self.end - self.start
        hashes = mix64(
            self.read(self.start, lengths) + lengths.astype(np.uint64) * _GOLDEN_RATIO
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            block = self.read(
                self.start[remaining] + offset, lengths[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] ^ block)
            remaining = remaining[lengths[remaining] > offset + 8]
        for word_idx in remaining:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.start[word_idx] : self.end[word_idx]]
            )
        return hashes

    def spellings(self, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each word's vocabulary index, and the hash, start and end of each unique word."""
        vocab_indices, unique_hashes = pd.factorize(hashes)
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[vocab_indices] = np.arange(len(vocab_indices))
        return (
            vocab_indices,
            unique_hashes,
            self.start[representatives],
            self.end[representatives],
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, discarding punctuation."""
    return Words.of(pc.utf8_lower(texts), LETTERS_AND_DIGITS)


def chunk_slices(texts: pa.Array, chunk_bytes: int | None = None) -> list[slice]:
    """Return consecutive slices of roughly ``chunk_bytes`` each, never splitting a text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // (chunk_bytes or CHUNK_BYTES))) + 1),
        len(texts),
    ]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def apply_text_udf(
    func: Callable[..., Mapping[str, object]], schema_ddl: str, *extra_cols: str
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column, returning a struct of ``schema_ddl``.

    ``func`` takes an array of texts plus one array for each of ``extra_cols``, and returns an array
    per field. Null texts are passed as empty strings, and invalid UTF-8 is replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        structs = []
        for chunk in chunk_slices(columns[0]):
            values = func(*(column[chunk] for column in columns))
            arrays = [
                pa.array(values[field.name]).cast(field.type) for field in arrow_type
            ]
            structs.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(structs)

    text = make_valid_utf8(coalesce("text", lit("")))
    return arrow_udf(process_batch, schema)(text, *extra_cols)


def _unmark_unicode_punctuation(data: np.ndarray, is_word_byte: np.ndarray) -> None:
    """Clear the mask for U+0080-U+00BF and U+2000-U+203F (spaces, quotes, dashes and symbols)."""
    latin1_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    is_word_byte[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
