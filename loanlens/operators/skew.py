"""Skew handling for shuffles in which a single key may hold a third of the rows.

An aggregate reduces every key map-side, but partitions by all of its grouping columns, so later
steps have to shuffle again. Here only the few hot keys are pre-aggregated. All other rows go
through a single shuffle, whose partitioning is reused by every later step on the key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from loanlens.operators.joins import HOT_KEYS

# Rows per key that one task handles comfortably, and the expected sample count for such a key.
CROWD_ROWS = 1_000_000
_SAMPLED_ROWS_THRESHOLD = 64

# Rows per partition that a task can expand several times over and still aggregate in memory.
PART_ROWS = 100_000


def reduce_hot_keys(
    rows: DataFrame, key: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to the rows of hot keys and pass all other rows through unchanged.

    Null is treated like any other key. A key that is passed through has fewer than ``CROWD_ROWS``
    rows, or is not among the ``HOT_KEYS`` largest. Hot keys are detected by sampling, so the
    caller's result must be the same whether or not a key is reduced.
    """
    regular_df, hot_df = split_hot_keys(rows, key)
    return regular_df if hot_df is None else regular_df.unionByName(reduce_fn(hot_df))


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows and hot-key rows. The latter is ``None`` if there are no hot keys."""
    hot_keys = _find_hot_keys(rows, key)
    if not hot_keys:
        return rows, None
    is_non_null_hot_key = col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    is_hot_key = when(col(key).isNull(), None in hot_keys).otherwise(
        is_non_null_hot_key
    )
    return rows.where(~is_hot_key), rows.where(is_hot_key)


def repartition_by_row_count(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition up to ``n_rows`` rows by key into partitions of about ``PART_ROWS`` or fewer.

    By default, Spark sizes partitions by compressed bytes and creates no more than
    ``spark.sql.shuffle.partitions``, so per-task memory use would grow with the table.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, -(-n_rows // PART_ROWS)), key)


def sort_and_deduplicate(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per key, sorted by key. Rows sharing a key must be identical.

    The range shuffle used for sorting also co-locates the duplicates.
    """
    partitioned_df = reduce_hot_keys(rows, key, DataFrame.distinct).repartitionByRange(
        key
    )
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        partitioned_df.withColumn("_copy", row_number)
        .where("_copy = 1")
        .drop("_copy")
        .orderBy(key)
    )


def _find_hot_keys(rows: DataFrame, key: str) -> list:
    fraction = min(_SAMPLED_ROWS_THRESHOLD / CROWD_ROWS, 1.0)
    sample_counts_df = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_n"))
    )
    hot_keys_df = sample_counts_df.where(col("_n") >= fraction * CROWD_ROWS / 2)
    return [row[key] for row in hot_keys_df.orderBy(desc("_n"), key).take(HOT_KEYS)]
