"""Data quality checks to run ahead of the reports and models."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from loanlens.functions import loans as expressions
from loanlens.functions.numbers import bucket_start, is_binary, is_finite
from loanlens.operators.counting import count_by
from loanlens.operators.profiling import compute_drift, profile_columns
from loanlens.operators.records import deduplicate_loans
from loanlens.schema import CATEGORICAL_COLUMNS, ID_COLUMNS, LABEL
from loanlens.sources.releases import publishing
from loanlens.sources.storage import resolve_output_folder
from loanlens.sources.tables import read_loans, read_table

log = logging.getLogger(__name__)

_CHECKED_COLUMNS = (
    "loan_id",
    "user_id",
    "total_loan",
    "year_of_loan",
    "monthly_payment",
    "work_year",
    "issue_date",
    "earlies_credit_mon",
    LABEL,
)


def build_violation_conditions() -> dict[str, Column]:
    """Map each row-level rule to its violation condition. Missing dates and tenures are allowed."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    def is_positive(name: str) -> Column:
        return is_finite(name) & (col(name) > 0)

    return {
        "missing_user": col("user_id").isNull(),
        "bad_amount": is_false_or_null(is_positive("total_loan")),
        "bad_terms": is_false_or_null(
            is_positive("year_of_loan") & is_positive("monthly_payment")
        ),
        "unknown_tenure": col("work_year").isNotNull()
        & expressions.tenure_years().isNull(),
        "bad_issue_date": expressions.issue_month_feature().isNull(),
        "bad_credit_month": expressions.credit_history_feature().isNull(),
        "bad_label": is_false_or_null(is_binary(LABEL)),
    }


def find_invalid_loans(loans: DataFrame) -> DataFrame:
    """Return one row per invalid loan with the checked columns, ``n_rows`` and violated ``rules``.

    Duplicate records violate the ``repeated`` rule.
    """
    rules = {"repeated": col("n_rows") > 1, **build_violation_conditions()}
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    counts = loans.groupBy(*_CHECKED_COLUMNS).agg(count("*").alias("n_rows"))
    return counts.where(reduce(or_, rules.values())).withColumn(
        "rules", array_compact(violated_rules)
    )


def loan_rule_violations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List each loan's violations of the validation rules that the reports and models rely on.

    Two tables are published under ``output``. ``quarantine`` holds each invalid loan with its
    violated rules and checked values. ``loans_per_rule`` holds the counts, which are also logged.
    """
    with publishing(
        spark, resolve_output_folder(spark, output, "rule-violations")
    ) as release:
        invalid_loans = release.add_table(
            "quarantine", find_invalid_loans(read_loans(spark, source))
        )
        violations = invalid_loans.select(
            "loan_id", explode("rules").alias("rule"), "n_rows"
        )
        rule_counts = release.add_table("loans_per_rule", count_by(violations, "rule"))
    for rule, n in sorted(rule_counts.collect()):
        log.info("%d loans break the rule %s", n, rule)
    return violations


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every loan column: missing and distinct values, range, spread and length."""
    return profile_columns(read_loans(spark, source), ID_COLUMNS)


def application_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure distribution drift between new applications and the loan book used for training.

    Categorical columns and tenure are compared by value, and the amount in buckets of 1,000.
    """
    categorical_columns = (*CATEGORICAL_COLUMNS, "work_year")
    amount_bucket = bucket_start("total_loan").cast("string").alias("total_loan")
    loans, applications = (
        deduplicate_loans(
            read_table(spark, source, name), *categorical_columns, amount_bucket
        )
        for name in ("loans", "loan_applications")
    )
    return compute_drift(loans, applications, [*categorical_columns, "total_loan"])
