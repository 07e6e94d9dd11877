"""Portfolio composition and risk by grade, industry, tenure and time.

The default rate is the share of defaults among loans labelled 0 or 1, or null if there are none.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
)

from loanlens.functions import loans as expressions
from loanlens.functions.annuity import monthly_factor
from loanlens.functions.loans import default_rate, issue_month
from loanlens.functions.numbers import (
    bucket_start,
    finite_or_null,
    is_binary,
    is_finite,
)
from loanlens.operators.counting import count_by
from loanlens.operators.deliveries import get_current_versions
from loanlens.operators.joins import left_join_null_safe
from loanlens.operators.ordered import SortedSlices
from loanlens.operators.records import get_loans_with_issue_month, deduplicate_loans
from loanlens.operators.skew import repartition_by_row_count, reduce_hot_keys
from loanlens.schema import LABEL
from loanlens.sources.storage import checkpoint
from loanlens.sources.tables import read_loans, read_table

_MAX_TERM_YEARS = 50


def amount_distribution_by_class(
    spark: SparkSession, source: str, *, width: int = 1000
) -> DataFrame:
    """Build a histogram of amounts per risk grade, with shares and default rates per bucket."""
    loans = read_loans(spark, source).withColumn(
        "lo", bucket_start("total_loan", width)
    )
    buckets = (
        loans.where(col("lo").isNotNull())
        .groupBy("class", "lo")
        .agg(count("*").alias("n"), default_rate().alias("default_rate"))
    )
    return (
        SortedSlices.of(buckets, ["class"], ["lo"])
        .running_totals("n")
        .select(
            "class",
            "lo",
            (col("lo") + width).alias("hi"),
            "n",
            (col("n") / col("n_total")).alias("share"),
            (col("n_so_far") / col("n_total")).alias("cumulative_share"),
            "default_rate",
        )
    )


def tenure_status_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of verification and mortgage status by employment tenure."""
    loans = read_loans(spark, source).withColumn(
        "tenure_years", expressions.tenure_years()
    )
    statuses = loans.unpivot(
        "tenure_years",
        ["censor_status", "house_loan_status"],
        "status_column",
        "status",
    )
    group_cols = ["status_column", "tenure_years"]
    counts = checkpoint(count_by(statuses, *group_cols, "status"))
    # Small enough to broadcast: 2 status columns x (11 tenures + null) is at most 24 rows.
    totals = broadcast(counts.groupBy(*group_cols).agg(F.sum("n").alias("total")))
    with_totals = left_join_null_safe(counts, totals, group_cols)
    return with_totals.select(*counts.columns, (col("n") / col("total")).alias("share"))


def default_rate_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate loans, borrowers, principal and default rate by grade, industry and employer type.

    All subtotals are included. ``level`` is a grouping ID that distinguishes rolled-up columns from
    null values, with bits 4 for grade, 2 for industry and 1 for employer type. Each loan counts
    once.
    """
    dimensions = ("class", "industry", "employer_type")
    measures = {
        "n_loans": lit(1).cast("long"),
        "principal": finite_or_null("total_loan"),
        "n_labelled": is_binary(LABEL).cast("long"),
        "n_defaults": (col(LABEL) == 1).cast("long"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    loans = read_loans(spark, source).withColumns(measures)
    loans = loans.select("loan_id", "user_id", *dimensions, *measures)

    def deduplicate_and_aggregate(df: DataFrame) -> DataFrame:
        grouped = df.distinct().groupBy("user_id", *dimensions)
        return grouped.agg(F.min("loan_id").alias("loan_id"), *sum_exprs)

    # Duplicates share a user_id, so one task deduplicates and rolls up a borrower to all levels.
    partitioned = repartition_by_row_count(
        reduce_hot_keys(loans, "user_id", deduplicate_and_aggregate),
        "user_id",
        loans.count(),
    )
    base_totals = deduplicate_and_aggregate(partitioned)
    exploded = base_totals.withColumn("level", explode(lit(list(range(8)))))
    grouping_cols = [
        when(col("level").bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in zip(dimensions, (4, 2, 1))
    ]
    per_borrower = exploded.groupBy("user_id", "level", *grouping_cols).agg(*sum_exprs)
    grouped = per_borrower.groupBy("level", *dimensions)
    return grouped.agg(count("user_id").alias("n_borrowers"), *sum_exprs).select(
        "level",
        *dimensions,
        "n_loans",
        "n_borrowers",
        "principal",
        try_divide("n_defaults", "n_labelled").alias("default_rate"),
    )


def issue_month_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute volume, running loan count, and monthly and rolling 12-month default rates.

    Loans are deduplicated and grouped by issue month. Those without a valid month are excluded.
    """
    monthly_totals = (
        get_loans_with_issue_month(read_loans(spark, source), "total_loan", LABEL)
        .groupBy("month")
        .agg(
            count("*").alias("n_loans"),
            coalesce(F.sum(finite_or_null("total_loan")), lit(0.0)).alias("principal"),
            count_if(col(LABEL) == 1).alias("n_defaults"),
            count_if(is_binary(LABEL)).alias("n_labelled"),
        )
    )
    # Years have four digits, so this unpartitioned window holds at most 120,000 rows.
    month_window = Window.orderBy("month")
    defaults_12m, labelled_12m = (
        F.sum(name).over(month_window.rangeBetween(-11, 0))
        for name in ("n_defaults", "n_labelled")
    )
    return monthly_totals.select(
        expressions.month_label("month").alias("issue_month"),
        "n_loans",
        "principal",
        F.sum("n_loans").over(month_window).alias("cumulative_loans"),
        try_divide("n_defaults", "n_labelled").alias("default_rate"),
        try_divide(defaults_12m, labelled_12m).alias("default_rate_12m"),
    )


def credit_age_default_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the default rate by whole years of credit history at the time of issue.

    Each loan counts once. Loans with an invalid date are grouped under null ``credit_years``.
    """
    years = floor((issue_month() - expressions.first_credit_month()) / 12).cast("int")
    loans = deduplicate_loans(
        read_loans(spark, source), years.alias("credit_years"), LABEL
    )
    return loans.groupBy("credit_years").agg(
        count("*").alias("n_loans"),
        count_if(is_binary(LABEL)).alias("n_labelled"),
        default_rate().alias("default_rate"),
    )


def grade_migration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the risk grade transition matrix resulting from delivered corrections.

    Each booked loan counts once, by its original and current grade; new loans are excluded.
    ``n_corrected`` counts loans with a delivery, and ``share`` is relative to the original grade.
    """
    # Both sides are deduplicated on the join key alone, so the join needs no extra shuffle.
    booked = read_loans(spark, source).select(
        "loan_id", col("class").alias("class_before")
    )
    current_versions = get_current_versions(
        read_table(spark, source, "loan_deliveries"), ["class"]
    )
    loans = booked.dropDuplicates(["loan_id"]).join(current_versions, "loan_id", "left")
    class_after = when(isnull("delivery_id"), col("class_before")).otherwise(
        col("class")
    )
    transitions = loans.groupBy("class_before", class_after.alias("class_after")).agg(
        count("*").alias("n_loans"), count("delivery_id").alias("n_corrected")
    )
    with_totals = SortedSlices.of(
        transitions, ["class_before"], ["class_after"]
    ).running_totals("n_loans")
    share = col("n_loans") / col("n_loans_total")
    return with_totals.select(*transitions.columns, share.alias("share"))


def monthly_instalments_due(spark: SparkSession, source: str) -> DataFrame:
    """Sum scheduled instalments by risk grade and calendar month.

    Instalments are due from the month after issue to the end of the term. Loans are pre-aggregated
    by grade, issue month and term, so schedules are exploded per cohort rather than per loan.
    """
    valid_loans = read_loans(spark, source).where(
        _has_valid_term() & is_finite("monthly_payment") & (col("monthly_payment") > 0)
    )
    loans = get_loans_with_issue_month(
        valid_loans, "class", "year_of_loan", "monthly_payment"
    )
    cohorts = loans.groupBy("class", "month", "year_of_loan").agg(
        count("*").alias("n_loans"), F.sum("monthly_payment").alias("amount")
    )
    schedule = sequence(col("month") + 1, col("month") + 12 * col("year_of_loan"))
    return (
        cohorts.withColumn("due", explode(schedule))
        .groupBy(
            "class",
            expressions.year_of("due").alias("due_year"),
            expressions.month_of_year("due").alias("due_month"),
        )
        .agg(F.sum("n_loans").alias("n_loans"), F.sum("amount").alias("amount_due"))
    )


def implied_interest_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the annual rate implied by each loan's instalments, alongside the stated rate.

    The rate is negative if the instalments do not repay the principal. Loans with a missing or
    out-of-range term, principal or instalment are excluded.
    """
    range_checks = [
        col(name).between(0.01, 1e12) for name in ("total_loan", "monthly_payment")
    ]
    valid_loans = read_loans(spark, source).where(
        _has_valid_term() & range_checks[0] & range_checks[1]
    )
    loans = deduplicate_loans(
        valid_loans, "total_loan", "monthly_payment", "year_of_loan", "interest"
    )
    factor = monthly_factor("total_loan", "monthly_payment", 12 * col("year_of_loan"))
    return loans.withColumn("monthly_factor", factor).select(
        "loan_id",
        "monthly_factor",
        (1200 * (col("monthly_factor") - 1)).alias("implied_rate"),
        col("interest").alias("stated_rate"),
    )


def _has_valid_term() -> Column:
    return col("year_of_loan").between(1, _MAX_TERM_YEARS)
