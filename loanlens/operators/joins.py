"""Join helpers that broadcast a table only when its measured size is small enough."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)

BROADCAST_BYTES = 32 * 1024 * 1024
SALT_BUCKETS = 16
HOT_KEYS = 4096
_HOT_KEY_MIN_ROWS = 64

# Maximum number of key ranges pushed down to a scan, kept low enough to evaluate on every row.
_N_KEY_RANGES = 32

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 32

# For a null-safe join, the hash table stores each key column three times and is also sparser.
_NULL_SAFE_FACTOR = 3


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory broadcast size of ``df``."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_bytes += 8 * coalesce(array_size(name), lit(0))
        if dtype == "array<string>":
            row_bytes += octet_length(concat_ws("", name))
    return coalesce(F.sum(row_bytes), lit(0))


def fits_broadcast(df: DataFrame, factor: int = 1) -> bool:
    """Return whether a DataFrame of numbers, strings and arrays of those can be broadcast.

    This scans ``df``, so materialise it first.
    """
    return factor * df.agg(estimate_size_bytes(df)).first()[0] <= BROADCAST_BYTES


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a join side that grows with the data is never broadcast.

    Spark estimates size from compressed file sizes, which greatly understates the memory used by a
    key column, and does not account for rows added by an explode.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialised DataFrame if it fits, otherwise apply ``with_shuffle_hint``."""
    return broadcast(df) if fits_broadcast(df) else with_shuffle_hint(df)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], *, small: bool
) -> DataFrame:
    """Left join to a lookup table with unique keys, tolerating key skew in ``rows``.

    A ``small`` table is broadcast. Otherwise the join key is salted, and adaptive query execution
    further splits any partitions that are still too large for one task.
    """
    if small:
        return rows.join(broadcast(lookup_df), list(on), "left")
    return _salted_join(rows, lookup_df, on, "left")


def skew_join(
    rows: DataFrame, groups_df: DataFrame, key: str, size: str = "n"
) -> DataFrame:
    """Inner join to a table with unique keys whose ``size`` column holds each key's row count.

    The ``HOT_KEYS`` largest groups are broadcast to avoid shuffling their rows, so no large key
    that is shuffled has more than ``1 / HOT_KEYS`` of all rows. Both sides are read twice.
    """
    large_groups_df = groups_df.where(col(size) > _HOT_KEY_MIN_ROWS)
    hot_df = broadcast(large_groups_df.orderBy(desc(size), key).limit(HOT_KEYS))
    return rows.join(hot_df, key).unionByName(
        rows.join(hot_df, key, "left_anti").join(groups_df, key)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a large stored table to ``keys_df``, which has a single integer key column.

    Key ranges are pushed down to the scan, enabling file skipping if the table is sorted by key.
    A small key set is broadcast to avoid shuffling the table, and a large one uses a salted join.
    ``keys_df`` is read several times, so materialise it first.
    """
    (key,) = keys_df.columns
    distinct_keys_df = keys_df.where(col(key).isNotNull()).distinct()
    ranges, size_bytes = _compute_key_ranges(distinct_keys_df)
    pruned_df = df.where(
        reduce(or_, (col(key).between(*bounds) for bounds in ranges), lit(False))
    )
    if size_bytes <= BROADCAST_BYTES:
        return pruned_df.join(broadcast(distinct_keys_df), key, "left_semi")
    return _salted_join(pruned_df, distinct_keys_df, [key], "left_semi")


def null_safe_equal(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    """Build a null-safe equality join condition on the ``key`` columns."""
    return reduce(and_, (left[name].eqNullSafe(right[name]) for name in key))


def anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is not in the materialised ``keys_df``, using null-safe equality."""
    right = (
        broadcast(keys_df)
        if fits_broadcast(keys_df, _NULL_SAFE_FACTOR)
        else with_shuffle_hint(keys_df)
    )
    return rows.join(right, null_safe_equal(rows, right, keys_df.columns), "left_anti")


def left_join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join two aggregated DataFrames using null-safe key equality."""
    renamed_df = right.withColumnsRenamed({name: f"_right_{name}" for name in key})
    condition = reduce(
        and_, (col(name).eqNullSafe(col(f"_right_{name}")) for name in key)
    )
    return left.join(renamed_df, condition, "left").drop(
        *(f"_right_{name}" for name in key)
    )


def _compute_key_ranges(keys_df: DataFrame) -> tuple[list[tuple[int, int]], int]:
    """Return the min and max key of each equal-width bucket, and the keys' size in bytes."""
    key = col(keys_df.columns[0])
    size_bytes, min_key, max_key = keys_df.agg(
        estimate_size_bytes(keys_df), F.min(key), F.max(key)
    ).first()
    if min_key is None:
        return [], size_bytes
    bucket = floor(key / ((max_key - min_key) / (_N_KEY_RANGES - 1) + 1))
    bounds = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return sorted(row[1:] for row in bounds), size_bytes


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    salted_df = rows.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(with_shuffle_hint(replicated_df), [*on, "_salt"], how).drop(
        "_salt"
    )
