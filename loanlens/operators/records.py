"""Row selection: deduplication, latest record per key and top-N by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, xxhash64

from loanlens.functions.loans import issue_month
from loanlens.functions.numbers import ColumnOrName, as_column
from loanlens.functions.sql_text import quote_identifiers


def deduplicate_loans(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``loan_id`` and the given columns, and drop duplicate rows.

    Only these columns are shuffled, and duplicates are removed map-side first, so even a heavily
    duplicated record does not cause skew.
    """
    return df.select("loan_id", *columns).distinct()


def get_loans_with_issue_month(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the deduplicated loans that have a valid date, with their issue ``month``."""
    loans_df = deduplicate_loans(df, issue_month().alias("month"), *columns)
    return loans_df.where(col("month").isNotNull())


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``key``, ``order`` and ``columns`` of each key's last row, with nulls sorting first.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key.
    """
    row = expr(f"struct({', '.join(quote_identifiers([*order, *columns]))})")
    latest = max_by(row, struct(*order)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*")


def exclude_values(df: DataFrame, column: ColumnOrName, values: Sequence) -> DataFrame:
    """Drop rows where ``column`` is null or in ``values``. The filter is pushed to the scan."""
    return df.where(~as_column(column).isin(*values))


def take_smallest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return one row for each of the ``n`` smallest keys. Rows sharing a key must be identical.

    A key-only scan finds the minimum key in each hash bucket. These minimums are distinct, so the
    ``n``-th smallest is a tight upper bound on the requested keys. The second scan skips every file
    above that bound, and the full table is never shuffled.
    """
    candidates_df = df.where(col(key).isNotNull())
    bucket_mins_df = candidates_df.groupBy(pmod(xxhash64(key), lit(4 * n + 1))).agg(
        F.min(key).alias(key)
    )
    smallest_mins = bucket_mins_df.orderBy(key).take(n)
    if smallest_mins and len(smallest_mins) == n:
        candidates_df = candidates_df.where(col(key) <= smallest_mins[-1][key])
    return candidates_df.distinct().orderBy(key).limit(n)
