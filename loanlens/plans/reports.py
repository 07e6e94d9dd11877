"""Standard reports on industries, loan amounts, employers, interest and tenure.

The reports count records rather than borrowers, and duplicates are not removed. Category labels are
compared by exact string match. Each run publishes its files as a new release under ``output``.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, get, lit

from loanlens.functions import csv_text
from loanlens.functions.loans import TENURE_LABELS, interest_owed, tenure_years
from loanlens.functions.numbers import floor_of_text
from loanlens.operators import lines as line_operators
from loanlens.operators.counting import (
    count_by_non_null,
    compute_histogram,
    rank_by_count,
    rank_counts,
    count_rows,
    share_by,
)
from loanlens.operators.records import exclude_values
from loanlens.plans.ingest import LINE_COUNTS_MESSAGE
from loanlens.schema import LOAN_COLUMNS
from loanlens.sources.releases import publishing
from loanlens.sources.storage import checkpoint, resolve_output_folder, stage_as_parquet
from loanlens.sources.tables import read_lines_without_offsets, read_loans

log = logging.getLogger(__name__)

# Output columns of the three CSV reports.
_EMPLOYER_CSV_COLUMNS = ("employer_type", "share")
_INTEREST_CSV_COLUMNS = ("user_id", "total_money")
_TENURE_CSV_COLUMNS = ("user_id", "censor_status", "work_year")

# Loan columns needed to build those reports.
_REPORTED_COLUMNS = (
    "loan_id",
    "user_id",
    "total_loan",
    "year_of_loan",
    "monthly_payment",
    "employer_type",
    "work_year",
    "censor_status",
)


def compute_interest_per_loan(loans: DataFrame) -> DataFrame:
    """Return ``loan_id``, ``user_id`` and ``total_money``, the interest owed over the loan term."""
    return loans.select("loan_id", "user_id", interest_owed().alias("total_money"))


def filter_long_tenure(loans: DataFrame, more_than_years: int = 5) -> DataFrame:
    """Drop loans whose tenure is null or at most ``more_than_years``, keeping unrecognised labels."""
    return exclude_values(loans, "work_year", TENURE_LABELS[: more_than_years + 1])


def get_long_tenure_loans(loans: DataFrame, more_than_years: int = 5) -> DataFrame:
    """Apply ``filter_long_tenure`` and convert tenure to years (null for unrecognised labels)."""
    filtered = filter_long_tenure(loans, more_than_years)
    return filtered.select(
        "loan_id", "user_id", "censor_status", tenure_years().alias("work_year")
    )


def loan_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the records in the loan book."""
    return count_rows(read_loans(spark, source))


def industry_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank the industries in the loan book by record count."""
    return rank_by_count(read_loans(spark, source), "industry").orderBy("rank")


def loan_distribution(
    spark: SparkSession, source: str, *, width: int = 1000
) -> DataFrame:
    """Count the records in the loan book per loan amount bucket."""
    return compute_histogram(read_loans(spark, source), "total_loan", width).orderBy(
        "lo"
    )


def industry_ranking_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank the industries in raw export lines and write them as ``<industry> <n>`` lines.

    This is a quick check on exports that have not been ingested. Each file's first line is skipped,
    lines are split on every comma regardless of quoting, and lines with too few fields are dropped.
    """
    lines = read_lines_without_offsets(spark, source, skip_first=True)
    industry = get(
        csv_text.split_ignoring_quotes("line"), LOAN_COLUMNS.index("industry")
    )
    ranking = rank_counts(count_by_non_null(lines, industry, "industry"), "industry")
    report = ranking.withColumn("line", concat_ws(" ", "industry", "n"))
    with publishing(
        spark, resolve_output_folder(spark, output, "industry-ranking")
    ) as release:
        release.add_report("industry_ranking", report, ["rank"])
    return report


def loan_distribution_report(
    spark: SparkSession, source: str, output: str | None = None, *, width: int = 1000
) -> DataFrame:
    """Count raw export lines per loan amount bucket and write them as ``((lo,hi),n)`` lines.

    Header lines are dropped wherever they appear, as are lines whose amount is not a plain decimal.
    """
    lines = line_operators.drop_headers(read_lines_without_offsets(spark, source))
    amounts = line_operators.extract_fields(
        lines, {"amount": LOAN_COLUMNS.index("total_loan")}
    )
    histogram = compute_histogram(amounts, floor_of_text("amount"), width)
    report = checkpoint(
        histogram.withColumn("line", format_string("((%d,%d),%d)", "lo", "hi", "n"))
    )
    with publishing(
        spark, resolve_output_folder(spark, output, "loan-distribution")
    ) as release:
        release.add_report("loan_distribution", report, ["lo"])
    return report


def employer_share_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each employer type's share of the loan records and write it as CSV."""
    shares = checkpoint(share_by(read_loans(spark, source), "employer_type"))
    with publishing(
        spark, resolve_output_folder(spark, output, "employer-share")
    ) as release:
        release.add_csv("employer_share", shares.select(*_EMPLOYER_CSV_COLUMNS))
    return shares


def interest_owed_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the interest owed on every loan and write it with the borrower ID as CSV."""
    interest_df = compute_interest_per_loan(read_loans(spark, source))
    with publishing(
        spark, resolve_output_folder(spark, output, "interest-owed")
    ) as release:
        release.add_csv("interest_owed", interest_df.select(*_INTEREST_CSV_COLUMNS))
    return interest_df


def long_tenure_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the loans of borrowers employed for over five years and write them as CSV."""
    loans = get_long_tenure_loans(read_loans(spark, source))
    with publishing(
        spark, resolve_output_folder(spark, output, "long-tenure")
    ) as release:
        release.add_csv("long_tenure", loans.select(*_TENURE_CSV_COLUMNS))
    return loans


def long_tenure_status_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each verification status among the loans in ``long_tenure_export``."""
    return share_by(get_long_tenure_loans(read_loans(spark, source)), "censor_status")


def borrower_reports_from_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the employer, interest and tenure reports directly from raw CSV exports.

    The lines are parsed once and the required columns are staged, so all three reports describe the
    same records. They are published together and returned as a union with a ``report`` column. The
    accepted and rejected line counts are logged and recorded in the release manifest.
    """
    validated = line_operators.validate_lines(read_lines_without_offsets(spark, source))
    validated, counts = line_operators.observe_outcome_counts(
        validated.select("outcome", *_REPORTED_COLUMNS)
    )
    accepted = validated.where(col("outcome") == line_operators.ACCEPTED)
    loans = stage_as_parquet(accepted.drop("outcome"), "records")
    log.info(LINE_COUNTS_MESSAGE, counts.get)

    reports = {
        "employer_share": share_by(loans, "employer_type").select(
            *_EMPLOYER_CSV_COLUMNS
        ),
        "interest_owed": compute_interest_per_loan(loans).select(
            *_INTEREST_CSV_COLUMNS
        ),
        "long_tenure": get_long_tenure_loans(loans).select(*_TENURE_CSV_COLUMNS),
    }
    with publishing(
        spark, resolve_output_folder(spark, output, "borrower-reports")
    ) as release:
        release.facts.update(counts.get)
        for name, df in reports.items():
            release.add_csv(name, df)
    tagged_dfs = (
        df.select(lit(name).alias("report"), "*") for name, df in reports.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
