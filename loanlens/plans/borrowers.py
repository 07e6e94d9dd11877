"""Borrower-level reports. Loans are deduplicated, and those without a ``user_id`` are excluded.

A pooled account can heavily skew ``user_id``, so a borrower's loans are always partially
aggregated before the shuffle and never collected into a window partition or a list.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from loanlens.functions.loans import interest_owed
from loanlens.functions.numbers import finite_or_null
from loanlens.operators.counting import grand_total
from loanlens.operators.joins import left_join_null_safe
from loanlens.operators.records import get_loans_with_issue_month, deduplicate_loans
from loanlens.schema import LABEL
from loanlens.sources.storage import checkpoint
from loanlens.sources.tables import read_loans

_HISTORY_SALT_BUCKETS = 64


def interest_aggregates() -> list[Column]:
    """Return aggregates for the loan count, the count with finite interest, and total interest."""
    finite_interest = finite_or_null(interest_owed())
    return [
        count("*").alias("n_loans"),
        count(finite_interest).alias("n_priced"),
        F.sum(finite_interest).alias("total_money"),
    ]


def employer_share_by_borrower(spark: SparkSession, source: str) -> DataFrame:
    """Compute each employer type's share of borrowers, based on each borrower's latest loan.

    ``n_changed`` counts the borrowers with more than one employer type across their loans.
    """
    borrowers = (
        _read_loans_with_borrower(spark, source)
        .groupBy("user_id")
        .agg(
            max_by("employer_type", "loan_id").alias("employer_type"),
            (F.min("employer_type") != F.max("employer_type")).alias("changed"),
        )
    )
    counts = checkpoint(
        borrowers.groupBy("employer_type").agg(
            count("*").alias("n_borrowers"), count_if("changed").alias("n_changed")
        )
    )
    share = col("n_borrowers") / grand_total(counts, "n_borrowers")
    return counts.select(
        "employer_type", "n_borrowers", share.alias("share"), "n_changed"
    )


def borrower_interest_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum each borrower's principal and interest over the loans with finite interest."""
    term_cols = ("total_loan", "year_of_loan", "monthly_payment")
    loans = deduplicate_loans(
        _read_loans_with_borrower(spark, source), "user_id", *term_cols
    )
    principal = F.sum(
        when(finite_or_null(interest_owed()).isNotNull(), col("total_loan"))
    )
    totals = loans.groupBy("user_id").agg(
        *interest_aggregates(), principal.alias("principal")
    )
    return totals.select("user_id", "n_loans", "n_priced", "principal", "total_money")


def top_borrowers_by_industry(
    spark: SparkSession, source: str, *, top: int = 10
) -> DataFrame:
    """Return each industry's largest borrowers and their share of its total principal.

    Amounts are summed as two-place decimals, so ties do not depend on summation order.
    """
    valid_loans = _read_loans_with_borrower(spark, source).where(
        "total_loan > 0 AND total_loan < 1e12"
    )
    decimal_amount = col("total_loan").cast("decimal(15, 2)").alias("amount")
    loans = deduplicate_loans(valid_loans, "industry", "user_id", decimal_amount)
    borrowers = loans.groupBy("industry", "user_id").agg(
        count("*").alias("n_loans"), F.sum("amount").alias("amount")
    )
    # Spark also applies the rank limit within each task, so only local top-N rows are shuffled.
    rank_window = Window.partitionBy("industry").orderBy(desc("amount"), "user_id")
    ranked = borrowers.withColumn("rank", row_number().over(rank_window))
    top_borrowers = ranked.where(col("rank") <= top)
    totals = loans.groupBy("industry").agg(
        F.sum("amount").cast("double").alias("total")
    )
    principal = col("amount").cast("double")
    return left_join_null_safe(top_borrowers, totals, ["industry"]).select(
        "industry",
        "rank",
        "user_id",
        "n_loans",
        principal.alias("principal"),
        try_divide(principal, "total").alias("share"),
    )


def borrower_loan_history(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each loan with aggregates of its borrower's loans from earlier months.

    Running totals are computed over each borrower's monthly totals and joined back. The join key
    is salted so that a pooled account's busiest month is spread across tasks.
    """
    loans = get_loans_with_issue_month(
        _read_loans_with_borrower(spark, source), "user_id", "total_loan", LABEL
    )
    salted = loans.withColumn(
        "salt", pmod(xxhash64("loan_id"), lit(_HISTORY_SALT_BUCKETS))
    )
    join_keys = ["user_id", "month", "salt"]
    totals = salted.groupBy(*join_keys).agg(
        count("*").alias("n"),
        count_if(col(LABEL) == 1).alias("n_defaults"),
        F.sum(finite_or_null("total_loan")).alias("principal"),
    )
    month_window = Window.partitionBy("user_id").orderBy("month")
    prior_months = month_window.rangeBetween(Window.unboundedPreceding, -1)
    history = totals.select(
        *join_keys,
        coalesce(F.sum("n").over(prior_months), lit(0)).alias("n_earlier"),
        coalesce(F.sum("n_defaults").over(prior_months), lit(0)).alias(
            "n_earlier_defaults"
        ),
        coalesce(F.sum("principal").over(prior_months), lit(0.0)).alias(
            "earlier_principal"
        ),
        (col("month") - F.max("month").over(prior_months)).alias("months_since_last"),
    )
    # A left join avoids an inferred filter on one side, so both sides reuse one scan and shuffle.
    joined = salted.select("loan_id", *join_keys).join(history, join_keys, "left")
    return joined.select("loan_id", "user_id", *history.drop(*join_keys).columns)


def _read_loans_with_borrower(spark: SparkSession, source: str) -> DataFrame:
    return read_loans(spark, source).where(col("user_id").isNotNull())
