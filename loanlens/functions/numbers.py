"""Numeric expressions that safely handle nulls, NaN and infinities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    pmod,
    substring_index,
    try_divide,
    when,
)

ColumnOrName = Column | str

# A double represents every integer below this bound exactly, so bucket boundaries are exact.
MAX_AMOUNT = 1e15


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark sorts NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), as_column(value))


def is_binary(value: ColumnOrName) -> Column:
    """Check whether a label or prediction is 0 or 1."""
    return as_column(value).isin(0, 1)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 where the quotient is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def bucket_start(amount: ColumnOrName, width: int = 1000) -> Column:
    """Round the amount down to a multiple of ``width``; null if non-finite or out of range.

    Uses integer arithmetic because ``amount / width`` can round up across a bucket boundary.
    """
    amount = as_column(amount)
    floored = floor(amount)
    in_range = (amount > -MAX_AMOUNT) & (amount < MAX_AMOUNT)
    return when(in_range, floored - pmod(floored, lit(width)))


def floor_of_text(text: ColumnOrName) -> Column:
    """Return the floor of a plain decimal string with up to 15 integer digits; otherwise null.

    The digits are parsed directly so that ``999.99999999999999999`` does not round up to 1000.
    """
    text = as_column(text)
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    has_negative_fraction = text.startswith("-") & text.rlike(r"\.0*+[1-9]")
    return when(
        text.rlike(r"\A-?[0-9]{1,15}(?:\.[0-9]++)?\z"),
        integer_part - has_negative_fraction.cast("int"),
    )
