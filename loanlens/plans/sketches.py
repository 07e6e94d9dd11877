"""Single-scan approximate aggregations that shuffle small mergeable sketches instead of rows.

Duplicate records are not removed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from loanlens.functions.loans import interest_owed, issue_year
from loanlens.operators.quantiles import approximate_quantiles, sketch_merge_group
from loanlens.sources.tables import read_loans

_PERCENTILES = (1, 25, 50, 75, 99)

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# Tracking this many accounts bounds the error of each count at 0.03% of the total row count.
_MAX_TRACKED_ACCOUNTS = 10_000


def amount_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the loan amount and of the interest owed, per industry."""
    loans = read_loans(spark, source).withColumn("total_money", interest_owed())
    unpivoted = loans.unpivot(
        "industry", ["total_loan", "total_money"], "measure", "value"
    )
    probabilities = [percent / 100 for percent in _PERCENTILES]
    summary = approximate_quantiles(
        unpivoted, ["industry", "measure"], "value", probabilities
    )
    estimates = col("quantiles").alias("estimate")
    pairs = arrays_zip(lit(list(_PERCENTILES)).alias("percent"), estimates)
    return summary.select("industry", "measure", "n", inline(pairs)).select(
        "industry", "measure", "percent", "n", "estimate"
    )


def distinct_borrowers_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct borrowers per industry and issue year, with subtotals and a grand total.

    The totals merge the per-group sketches, which avoids double counting and additional scans.
    """
    loans = read_loans(spark, source).where(col("user_id").isNotNull())
    partials = loans.withColumns(
        {"issue_year": issue_year(), "part": sketch_merge_group()}
    )
    partials = partials.groupBy("industry", "issue_year", "part").agg(
        count("*").alias("n_rows"), hll_sketch_agg("user_id", _HLL_BITS).alias("sketch")
    )
    group_sketches = partials.groupBy("industry", "issue_year").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )
    levels = lit(["industry_year", "industry", "year", "all"])
    return (
        group_sketches.cube("industry", "issue_year")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_borrowers"),
        )
        .select("level", "industry", "issue_year", "n_rows", "n_borrowers")
    )


def frequent_borrowers_approx(spark: SparkSession, source: str) -> DataFrame:
    """Find all accounts with at least 0.5% of the records, excluding any with under 0.4%.

    The threshold is the midpoint, so its distance from either bound exceeds the sketch's error.
    """
    min_share = 0.0045
    loans = read_loans(spark, source).where(col("user_id").isNotNull())
    max_tracked = lit(_MAX_TRACKED_ACCOUNTS)
    partials = (
        loans.select("user_id", sketch_merge_group().alias("part"))
        .groupBy("part")
        .agg(
            count("*").alias("n"),
            call_function("approx_top_k_accumulate", col("user_id"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty tasks emit nothing; Spark cannot serialise an empty merge buffer.
    merged = partials.groupBy(lit(True)).agg(
        F.sum("n").alias("n_total"),
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    # At most 250 accounts can each have 0.4% of the records.
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(250))
    accounts = merged.select(inline(top_k).alias("user_id", "n_estimate"), "n_total")
    return accounts.where(col("n_estimate") >= min_share * col("n_total"))
