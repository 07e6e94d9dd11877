"""Distributed quickselect: find a table's k-th smallest key without sorting or shuffling it."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from loanlens.sources.storage import checkpoint

# Each round retains roughly 2 / PIVOTS of the candidate rows.
PIVOTS = 63


def kth_smallest(
    rows: DataFrame, key: Sequence[str], k: int, seed: int = 0
) -> tuple[int, ...]:
    """Return the ``k``-th smallest key (1-based). Keys are integers and may contain duplicates.

    Each round samples random pivots and counts exactly how many rows fall below, at and above each.
    Either a pivot is the result, or the search narrows to the rows between two pivots. Only pivots
    and counts are collected to the driver. ``rows`` is read several times, so materialize it first.
    """
    candidates_df = rows.select(*key)
    for round_seed in count(seed):
        sample_df = candidates_df.orderBy(xxhash64(lit(round_seed), *key)).limit(PIVOTS)
        pivots = sorted(set(map(tuple, sample_df.collect())))
        bucketed_df = candidates_df.withColumn(
            "_cell", expr(_pivot_bucket_sql(key, pivots, 0, len(pivots)))
        )
        for bucket, size in sorted(bucketed_df.groupBy("_cell").count().collect()):
            if 1 <= k <= size:
                break
            k -= size
        else:
            raise ValueError("k must be from 1 to the number of rows")
        if bucket % 2:
            return pivots[bucket // 2]
        candidates_df = checkpoint(
            bucketed_df.where(col("_cell") == bucket).select(*key)
        )


def key_at_most(key: Sequence[str], bound: Sequence[int]) -> Column:
    """Check whether a row's composite key is lexicographically less than or equal to ``bound``."""
    return expr(_compare_key_sql(key, bound, "<="))


def _pivot_bucket_sql(
    key: Sequence[str], pivots: list[tuple], low: int, high: int
) -> str:
    """Build a SQL binary search that yields ``2 * i + 1`` at pivot ``i``, ``2 * i`` just below."""
    if low == high:
        return str(2 * low)
    mid = (low + high) // 2
    left_sql = _pivot_bucket_sql(key, pivots, low, mid)
    right_sql = _pivot_bucket_sql(key, pivots, mid + 1, high)
    return (
        f"CASE WHEN {_compare_key_sql(key, pivots[mid], '<')} THEN {left_sql}"
        f" WHEN {_compare_key_sql(key, pivots[mid], '<=')} THEN {2 * mid + 1} ELSE {right_sql} END"
    )


def _compare_key_sql(key: Sequence[str], bound: Sequence[int], operator: str) -> str:
    """Build a SQL comparison between a composite key and ``bound``.

    Arrays compare lexicographically and keep Spark's generated code identical across rounds.
    """
    columns = ", ".join(f"bigint(`{name}`)" for name in key)
    return f"array({columns}) {operator} array({', '.join(f'{value:d}L' for value in bound)})"
