"""Counts, shares, rankings and histograms, all using partial aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loanlens.functions.numbers import ColumnOrName, bucket_start
from loanlens.operators.ordered import descending, nulls_last, with_rank


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows, ``n``."""
    return df.agg(count("*").alias("n"))


def count_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """The number of rows ``n`` of every value of the keys; null is a value."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def count_by_non_null(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Like ``count_by``, but group by an expression and exclude rows where it is null.

    The null group is dropped by its zero count, as filtering on the expression would evaluate it
    twice.
    """
    grouped = df.select(expr.alias(name)).groupBy(name)
    return grouped.agg(count(name).alias("n")).where("n > 0")


def grand_total(counts_df: DataFrame, column: str = "n") -> Column:
    """Sum a column of an aggregated DataFrame in a scalar subquery that reuses its shuffle."""
    return counts_df.agg(F.sum(column)).scalar()


def share_by(df: DataFrame, key: str) -> DataFrame:
    """Return the ``count_by`` result with each key's ``share`` of all rows, from 0 to 1."""
    counts_df = count_by(df, key)
    return counts_df.withColumn("share", col("n") / grand_total(counts_df))


def rank_counts(counts_df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Prepend a ``rank`` column by descending count, breaking ties by key with nulls last."""
    ranked_df = with_rank(counts_df, [descending(count_col), nulls_last(key)])
    return ranked_df.select("rank", *counts_df.columns)


def rank_by_count(df: DataFrame, key: str) -> DataFrame:
    """Rank keys by row count, returning ``rank``, the key and ``n``."""
    return rank_counts(count_by(df, key), key)


def compute_histogram(
    df: DataFrame, amount: ColumnOrName, width: int = 1000
) -> DataFrame:
    """The number of rows ``n`` from ``lo`` up to but excluding ``hi``, where there are any.

    Rows without a usable amount are left out.
    """
    counts_df = count_by_non_null(df, bucket_start(amount, width), "lo")
    return counts_df.select("lo", (col("lo") + width).alias("hi"), "n")
