"""Table profiling: column statistics and distribution drift between two datasets."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from loanlens.functions.numbers import ratio_or_zero
from loanlens.functions.sql_text import finite_or_default, quote_identifier
from loanlens.sources.frames import create_local_df
from loanlens.sources.storage import checkpoint


def profile_columns(df: DataFrame, id_cols: Collection[str] = ()) -> DataFrame:
    """Return each column's missing and distinct counts, numeric statistics and maximum length.

    NaN and infinities count as missing, and ``id_cols`` get no numeric statistics. The table is
    scanned once: its columns are unpivoted, and equal values are combined map-side before the
    shuffle.
    """
    stack_args = ", ".join(
        _cell(position, field) for position, field in enumerate(df.schema)
    )
    stacked_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (position, whole, real, text)"
    )
    numeric_value = coalesce(col("whole").cast("double"), "real")
    is_present = numeric_value.isNotNull() | col("text").isNotNull()
    summary_df = stacked_df.groupBy("position").agg(
        count("*").alias("n_rows"),
        count_if(~is_present).alias("n_missing"),
        count_distinct(when(is_present, struct("whole", "real", "text"))).alias(
            "n_distinct"
        ),
        F.min(numeric_value).alias("min"),
        F.max(numeric_value).alias("max"),
        _overflow_safe_statistic(avg, numeric_value).alias("mean"),
        _overflow_safe_statistic(stddev_samp, numeric_value).alias("stddev"),
        F.max(length("text")).alias("max_length"),
    )
    column_names_df = create_local_df(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    is_measure = ~col("column_name").isin(*id_cols)
    return column_names_df.join(summary_df, "position", "left").select(
        "column_name",
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_rows", "n_missing", "n_distinct")
        ),
        *(
            when(is_measure, col(name)).alias(name)
            for name in ("min", "max", "mean", "stddev")
        ),
        "max_length",
    )


def compute_drift(
    baseline_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the count and share of each value of the given string columns across two tables.

    ``distance`` is the column's total variation distance: the fraction of one table's rows that
    would have to change value for the two distributions to match.
    """
    combined_df = baseline_df.select(*columns, lit(False).alias("is_new")).unionByName(
        new_df.select(*columns, lit(True).alias("is_new"))
    )
    counts_df = checkpoint(
        combined_df.unpivot("is_new", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            count_if(~col("is_new")).alias("n_book"), count_if("is_new").alias("n_new")
        )
    )
    # Both broadcast tables below have only one row per compared column.
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n_book").alias("all_book"), F.sum("n_new").alias("all_new")
    )
    shares_df = counts_df.join(broadcast(totals_df), "column_name").select(
        *counts_df.columns,
        ratio_or_zero("n_book", "all_book").alias("share_book"),
        ratio_or_zero("n_new", "all_new").alias("share_new"),
    )
    abs_diff = F.abs(col("share_book") - col("share_new"))
    distances_df = shares_df.groupBy("column_name").agg(
        (F.sum(abs_diff) / 2).alias("distance")
    )
    return shares_df.join(broadcast(distances_df), "column_name")


def _overflow_safe_statistic(
    statistic: Callable[[Column], Column], value: Column
) -> Column:
    """Compute a statistic, scaling very large values down and the result up to avoid overflow."""
    scale = 2.0**600
    needs_scaling = F.max(F.abs(value)) > 2.0**400
    return when(needs_scaling, statistic(value / scale) * scale).otherwise(
        statistic(value)
    )


def _cell(position: int, field: StructField) -> str:
    """Build a column's ``stack`` arguments. Integers stay bigint, since doubles lose precision."""
    quoted_name = quote_identifier(field.name)
    bigint_sql = "bigint(NULL)"
    double_sql = "double(NULL)"
    string_sql = "string(NULL)"
    if isinstance(field.dataType, IntegralType):
        bigint_sql = f"bigint({quoted_name})"
    elif isinstance(field.dataType, NumericType):
        double_sql = finite_or_default(field.name, "NULL")
    else:
        string_sql = f"string({quoted_name})"
    return f"{position}, {bigint_sql}, {double_sql}, {string_sql}"
