"""Column expressions for loan records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat,
    conv,
    expr,
    floor,
    lit,
    lpad,
    md5,
    substring,
    try_element_at,
    when,
)

from loanlens.functions.numbers import ColumnOrName, as_column, is_binary
from loanlens.schema import LABEL, MISSING_TEXT

# Employment tenure labels; a label's index is its number of years.
TENURE_LABELS = (
    "< 1 year",
    "1 year",
    "2 years",
    "3 years",
    "4 years",
    "5 years",
    "6 years",
    "7 years",
    "8 years",
    "9 years",
    "10+ years",
)

# Month abbreviations that prefix the date of the first credit line.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def interest_owed(
    years: ColumnOrName = "year_of_loan",
    payment: ColumnOrName = "monthly_payment",
    principal: ColumnOrName = "total_loan",
) -> Column:
    """Return total instalments minus the principal; negative if they do not repay it."""
    return as_column(years) * as_column(payment) * 12 - as_column(principal)


def default_rate(label: ColumnOrName = LABEL) -> Column:
    """Aggregate the default rate over rows labelled 0 or 1; null if there are none."""
    return avg(when(is_binary(label), as_column(label)))


def tenure_years(label: ColumnOrName = "work_year") -> Column:
    """Return years of employment, 0 to 10; null unless the label exactly matches a known one."""
    return _lookup_position(TENURE_LABELS, as_column(label)) - 1


def issue_year(date: ColumnOrName = "issue_date") -> Column:
    """Extract the year from a date string; null unless it starts with four digits."""
    text = as_column(date).cast("string")
    return when(text.rlike(r"\A[0-9]{4}"), substring(text, 1, 4).try_cast("int"))


def issue_month(date: ColumnOrName = "issue_date") -> Column:
    """Parse a date string into months since January of year 0; null if the month is invalid.

    Only characters 1-4 and 6-7 are read, so any separator and any trailing text are accepted.
    """
    text = as_column(date).cast("string")
    return when(
        text.rlike(r"(?s)\A[0-9]{4}.(?:0[1-9]|1[0-2])"), _parse_year_month(text) - 1
    )


def first_credit_month(month: ColumnOrName = "earlies_credit_mon") -> Column:
    """Parse a month like ``Aug-2001`` into an ``issue_month`` index; null if it is invalid."""
    text = as_column(month)
    return _parse_trailing_year(text) * 12 + _parse_leading_month(text) - 1


def year_of(month: ColumnOrName) -> Column:
    """Return the calendar year of an ``issue_month`` index."""
    return floor(as_column(month) / 12).cast("int")


def month_of_year(month: ColumnOrName) -> Column:
    """Return the calendar month, 1 to 12, of an ``issue_month`` index."""
    return as_column(month) % 12 + 1


def month_label(month: ColumnOrName) -> Column:
    """Format an ``issue_month`` index as ``YYYY-MM``; null stays null."""
    year = lpad(year_of(month).cast("string"), 4, "0")
    return concat(year, lit("-"), lpad(month_of_year(month).cast("string"), 2, "0"))


def issue_month_feature(
    date: ColumnOrName = "issue_date", base_year: int = 2000
) -> Column:
    """Encode the issue date as a month number, where January of ``base_year`` is 1.

    A missing date gives 0 and a malformed one gives null. The month's range is not validated.
    """
    text = as_column(date).cast("string")
    is_parsable = text.rlike(r"(?s)\A[0-9]{4}.[0-9]{2}")
    return when(_is_missing(text), 0).when(
        is_parsable, _parse_year_month(text) - base_year * 12
    )


def credit_history_feature(
    month: ColumnOrName = "earlies_credit_mon", end_year: int = 2021
) -> Column:
    """Return the months from the first credit line to December of ``end_year`` as a model feature.

    A missing value gives 0, and one without a four-digit year gives null. An unknown month name
    defaults to December.
    """
    text = as_column(month)
    start_month = _parse_trailing_year(text) * 12 + coalesce(
        _parse_leading_month(text), lit(12)
    )
    return when(_is_missing(text), 0).otherwise((end_year + 1) * 12 - start_month)


def split_bucket(key: ColumnOrName = "loan_id", seed: int = 42) -> Column:
    """Hash the key and seed into a deterministic bucket from 0 to 99."""
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def _lookup_position(names: tuple[str, ...], text: Column) -> Column:
    map_entries = ", ".join(
        f"'{name}', {position}" for position, name in enumerate(names, 1)
    )
    return try_element_at(expr(f"map({map_entries})"), text)


def _is_missing(text: Column) -> Column:
    return text.isNull() | (text == MISSING_TEXT)


def _parse_year_month(text: Column) -> Column:
    return substring(text, 1, 4).try_cast("int") * 12 + substring(text, 6, 2).try_cast(
        "int"
    )


def _parse_leading_month(text: Column) -> Column:
    return _lookup_position(MONTH_NAMES, substring(text, 1, 3))


def _parse_trailing_year(text: Column) -> Column:
    suffix = substring(text, -4, 4)
    return when(suffix.rlike(r"\A[0-9]{4}\z"), suffix.try_cast("int"))
