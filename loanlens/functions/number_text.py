"""Parse numeric strings from other systems: with a plus sign, an exponent, or ``7.0`` for 7.

Integers are parsed directly from their digits. Casting through a double would lose the last digits
of a long id, and casting through a decimal would round away a tiny fractional part.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    repeat,
    replace,
    rtrim,
    substring_index,
    when,
)

from loanlens.functions.csv_text import VALUE_TYPES

_NUMBER_PATTERN = r"[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_BIGINT_DIGITS = 19

# Patterns whose matches always fit the corresponding type.
_IN_RANGE_PATTERNS = {
    "int": r"-?+[0-9]{1,9}+(?:\.0++)?+",
    "bigint": r"-?+[0-9]{1,18}+(?:\.0++)?+",
    "double": rf"(?:{_NUMBER_PATTERN}|NaN|-?+Infinity)",
}


def whole_number(text: Column) -> Column:
    """Parse the text as a ``bigint``; null if it cannot be represented exactly."""
    mantissa = regexp_extract(text, "[0-9.]++", 0)
    trimmed_digits = rtrim(replace(mantissa, lit(".")), lit("0"))
    significant_digits = ltrim(trimmed_digits, lit("0"))
    exponent = regexp_extract(concat(text, lit("e0")), "[eE]([^e]++)", 1).try_cast(
        "int"
    )
    decimal_position = length(substring_index(mantissa, ".", 1)) + exponent.cast(
        "bigint"
    )
    n_zeros = decimal_position - length(trimmed_digits)
    sign = when(text.startswith("-"), "-").otherwise("")
    integer_text = concat(
        sign, significant_digits, repeat(lit("0"), n_zeros.cast("int"))
    )
    return (
        when(
            _full_match(text, _IN_RANGE_PATTERNS["bigint"]),
            substring_index(text, ".", 1).cast("bigint"),
        )
        .when(~_full_match(text, _NUMBER_PATTERN), None)
        .when(significant_digits == "", 0)
        .when(n_zeros.between(0, _BIGINT_DIGITS), integer_text.try_cast("bigint"))
    )


def narrowest_type(text: Column) -> Column:
    """Return the index in ``VALUE_TYPES`` of the narrowest type that holds the value exactly."""
    type_index = VALUE_TYPES.index
    as_bigint = whole_number(text)
    return (
        when(text.isNull() | (text == ""), type_index("empty"))
        .when(_full_match(text, _IN_RANGE_PATTERNS["int"]), type_index("int"))
        .when(_full_match(text, r"-?+[0-9]++\.0*+[1-9][0-9]*+"), type_index("double"))
        .when(~_full_match(text, _IN_RANGE_PATTERNS["double"]), type_index("string"))
        .when(as_bigint.isNull(), type_index("double"))
        .when(as_bigint.between(-(2**31), 2**31 - 1), type_index("int"))
        .otherwise(type_index("bigint"))
    )


def passes_fast_range_check(values: Column, dtypes: Sequence[str]) -> Column:
    """Quickly check an array of numeric strings; nearly all valid arrays pass, and no others."""
    pattern = ",".join(f"(?:{_IN_RANGE_PATTERNS[dtype]})?+" for dtype in dtypes)
    return _full_match(array_join(values, ",", ""), pattern)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
