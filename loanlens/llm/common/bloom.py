"""Size-bounded blocked Bloom filters over 64-bit hashes, built with Spark.

Each hash sets four bits in one 64-bit cell. There are no false negatives. Exceeding the capacity of
``MAX_CELLS`` only raises the false positive rate, which affects performance but not correctness.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_count, bit_or, col

from loanlens.llm.common.words import to_list_array
from loanlens.sources.storage import stage_as_parquet

# Caps the filter that the driver collects and sends to the executors at 64 MB.
MAX_CELLS = 1 << 23

_BITS_PER_HASH = 4
_CELLS_PER_SHARD = 1 << 10
_HASHES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A set of hashes that allows false positives. The number of cells is a power of two."""

    cells: np.ndarray

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        indices, masks = _cell_indices_and_masks(hashes, len(self.cells))
        return self.cells[indices] & masks == masks


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a filter containing every value in a materialized column of hashes."""
    n_cells = min(_next_power_of_two(hashes.count()), MAX_CELLS)
    cells_df = _build_partial_cells(hashes, n_cells)
    return _collect_filter(cells_df.select("cell", col("seen").alias("bits")), n_cells)


def build_duplicate_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a filter containing every duplicated value in a materialized column of hashes.

    Two intermediate filters track the bits set at least once and more than once. They have a cell
    per row and stay distributed across the executors. Only cells with enough repeated bits are
    collected, folded into a filter sized for their count.
    """
    n_cells = _next_power_of_two(hashes.count())
    repeated_bits = col("again")
    repeated_df = _build_partial_cells(hashes, n_cells).where(
        bit_count(repeated_bits) >= _BITS_PER_HASH
    )
    repeated_df = stage_as_parquet(
        repeated_df.select("cell", repeated_bits.alias("bits")), "repeated-cells"
    )
    return _collect_filter(
        repeated_df, min(_next_power_of_two(repeated_df.count()), MAX_CELLS)
    )


def might_contain(bloom: BloomFilter, hashes: Column) -> Column:
    """Check whether each hash may be in the filter. The column must not contain nulls."""

    def check_membership(values: pa.Array) -> pa.Array:
        return pa.array(bloom.admits(values.to_numpy().view(np.uint64)))

    return arrow_udf(check_membership, "boolean")(hashes)


def filter_by_bloom(bloom: BloomFilter, hash_arrays: Column) -> Column:
    """Keep the hashes in each array that may be in the filter. The input must not contain nulls."""

    def filter_hashes(lists: pa.Array) -> pa.Array:
        hashes = lists.flatten().to_numpy().view(np.uint64)
        is_match = bloom.admits(hashes)
        row_indices = lists.value_parent_indices().to_numpy()[is_match]
        return to_list_array(
            hashes[is_match], np.bincount(row_indices, minlength=len(lists))
        )

    return arrow_udf(filter_hashes, "array<long>")(hash_arrays)


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()


def _cell_indices_and_masks(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select a cell from the low bits, and one bit in each 16-bit lane from the high bits."""
    masks = np.zeros(len(hashes), np.uint64)
    for lane in range(_BITS_PER_HASH):
        bit_offsets = (hashes >> np.uint64(48 + 4 * lane)) & np.uint64(15)
        masks |= np.uint64(1 << 16 * lane) << bit_offsets
    return (hashes & np.uint64(n_cells - 1)).view(np.int64), masks


def _build_partial_cells(hashes: DataFrame, n_cells: int) -> DataFrame:
    """Return ``cell``, ``seen`` and ``again`` rows. Tasks shuffle cells packed by shard."""

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _rebatch_hashes(batches):
            indices, masks = _cell_indices_and_masks(values, n_cells)
            cells = _merge_cells(
                np.stack(
                    [indices, masks.view(np.int64), np.zeros_like(indices)], axis=1
                )
            )
            shard_ids, shard_starts = np.unique(
                cells[:, 0] // _CELLS_PER_SHARD, return_index=True
            )
            packed = [chunk.tobytes() for chunk in np.split(cells, shard_starts[1:])]
            yield pa.record_batch(
                {"shard": shard_ids, "cells": pa.array(packed, pa.binary())}
            )

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty((0, 3), np.int64)
        for batch in batches:
            unpacked = np.frombuffer(
                b"".join(batch["cells"].to_pylist()), np.int64
            ).reshape(-1, 3)
            cells = _merge_cells(np.concatenate([pending, unpacked]))
            in_last_shard = (
                cells[:, 0] // _CELLS_PER_SHARD == batch["shard"][-1].as_py()
            )
            pending = cells[in_last_shard]
            yield _to_record_batch(cells[~in_last_shard])
        yield _to_record_batch(pending)

    packed_df = hashes.mapInArrow(pack_shards, "shard long, cells binary")
    sorted_df = packed_df.repartition("shard").sortWithinPartitions("shard")
    return sorted_df.mapInArrow(merge_shards, "cell long, seen long, again long")


def _rebatch_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch[0].to_numpy().view(np.uint64))
        n_buffered += len(batch)
        if n_buffered >= _HASHES_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _merge_cells(cells: np.ndarray) -> np.ndarray:
    """Merge into one row per cell, sorted by index. Bits set in several rows count as repeated."""
    indices, seen, repeated = cells[np.argsort(cells[:, 0])].T
    group_starts = np.flatnonzero(np.diff(indices, prepend=-1))
    repeated = np.bitwise_or.reduceat(repeated, group_starts)
    for bit in range(64):
        repeated |= (np.add.reduceat((seen >> bit) & 1, group_starts) > 1).astype(
            np.int64
        ) << bit
    return np.stack(
        [indices[group_starts], np.bitwise_or.reduceat(seen, group_starts), repeated],
        axis=1,
    )


def _to_record_batch(cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(("cell", "seen", "again"), np.ascontiguousarray(cells.T)))
    )


def _collect_filter(cells_df: DataFrame, n_cells: int) -> BloomFilter:
    folded = cells_df.groupBy(col("cell") % n_cells).agg(bit_or("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[folded[0].to_numpy()] = folded[1].to_numpy()
    return BloomFilter(cells.view(np.uint64))
