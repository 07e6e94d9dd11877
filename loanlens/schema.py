"""Schema definitions for the five input tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_UTC_TIME = TimestampNTZType()


def _table(*fields) -> StructType:
    return StructType([StructField(name, data_type) for name, data_type in fields])


# Loan record fields, in the column order of the exports.
_LOAN_FIELDS = (
    ("loan_id", _BIGINT),
    ("user_id", _BIGINT),
    ("total_loan", _DOUBLE),
    ("year_of_loan", _INT),
    ("interest", _DOUBLE),
    ("monthly_payment", _DOUBLE),
    ("class", _TEXT),
    ("sub_class", _TEXT),
    ("work_type", _TEXT),
    ("employer_type", _TEXT),
    ("industry", _TEXT),
    ("work_year", _TEXT),
    ("house_exist", _INT),
    ("house_loan_status", _INT),
    ("censor_status", _INT),
    ("marriage", _INT),
    ("offsprings", _INT),
    ("issue_date", _TEXT),
    ("use", _INT),
    ("post_code", _DOUBLE),
    ("region", _INT),
    ("debt_loan_ratio", _DOUBLE),
    ("del_in_18month", _DOUBLE),
    ("scoring_low", _DOUBLE),
    ("scoring_high", _DOUBLE),
    ("pub_dero_bankrup", _DOUBLE),
    ("early_return", _DOUBLE),
    ("early_return_amount", _DOUBLE),
    ("early_return_amount_3mon", _DOUBLE),
    ("recircle_b", _DOUBLE),
    ("recircle_u", _DOUBLE),
    ("initial_list_status", _INT),
    ("earlies_credit_mon", _TEXT),
    ("title", _DOUBLE),
    ("policy_code", _DOUBLE),
    ("f0", _DOUBLE),
    ("f1", _DOUBLE),
    ("f2", _DOUBLE),
    ("f3", _DOUBLE),
    ("f4", _DOUBLE),
    ("f5", _DOUBLE),
    ("is_default", _INT),
)

LOANS = _table(*_LOAN_FIELDS)
LOAN_LINES = _table(("file_id", _BIGINT), ("byte_offset", _BIGINT), ("line", _TEXT))
LOAN_DELIVERIES = _table(
    ("delivery_id", _BIGINT),
    ("changed_at", _UTC_TIME),
    ("received_at", _UTC_TIME),
    *_LOAN_FIELDS
)
LOAN_APPLICATIONS = _table(*_LOAN_FIELDS[:-1], ("applied_at", _UTC_TIME))
LEGACY_SCORES = _table(
    ("loan_id", _BIGINT),
    ("scorecard", _TEXT),
    ("scored_at", _UTC_TIME),
    ("score", _DOUBLE),
    ("prediction", _DOUBLE),
    ("is_default", _INT),
)

TABLES = {
    "loans": LOANS,
    "loan_lines": LOAN_LINES,
    "loan_deliveries": LOAN_DELIVERIES,
    "loan_applications": LOAN_APPLICATIONS,
    "legacy_scores": LEGACY_SCORES,
}

LOAN_COLUMNS = tuple(LOANS.names)
ID_COLUMNS = ("loan_id", "user_id")
CATEGORICAL_COLUMNS = ("class", "sub_class", "work_type", "employer_type", "industry")
LABEL = "is_default"

# Sentinels for missing numeric and string values.
MISSING_NUMBER = -1
MISSING_TEXT = "-1"
