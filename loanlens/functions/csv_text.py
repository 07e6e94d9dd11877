"""Expressions for parsing and validating CSV lines.

Spark's CSV reader accepts stray quotes, exponents and padded numbers, and does not report why it
rejected a line. Exports must follow a stricter format, defined here as regular expressions. All
quantifiers are possessive, so long fields cause neither backtracking nor stack growth.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    expr,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from loanlens.functions.numbers import ColumnOrName, as_column, is_finite
from loanlens.functions.sql_text import quote_identifier

# Value types from narrowest to widest; each can represent the values of those before it.
VALUE_TYPES = ("empty", "int", "bigint", "double", "string")

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'

# Numbers with few enough digits that they cannot overflow their type.
_SHORT_NUMBER_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,300}+(?:\.[0-9]++)?+",
}


def split_ignoring_quotes(line: ColumnOrName, separator: str = ",") -> Column:
    """Split a line on the separator, treating quotes as ordinary characters."""
    return split(line, re.escape(separator))


def is_header(
    line: ColumnOrName, first_column: str = "loan_id", separator: str = ","
) -> Column:
    """Check whether the text before the first separator is the name of the first column."""
    line = as_column(line)
    return line.startswith(first_column + separator) | (line == first_column)


def split_values(line: ColumnOrName, separator: str = ",") -> Column:
    """Split a line into fields and strip enclosing quotes; null if the quoting is malformed.

    Inner quotes remain doubled; ``typed_value_sql`` unescapes them.
    """
    line, sep = as_column(line), re.escape(separator)
    value_pattern = lit(rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^"{sep}]*+)"?+{sep}')
    quoted_values = regexp_extract_all(concat(line, lit(separator)), value_pattern, 1)
    return when(~line.contains('"'), split_ignoring_quotes(line, separator)).when(
        line.rlike(_record_pattern(separator, "*+")), quoted_values
    )


def has_field_count(line: Column, n_fields: int, separator: str = ",") -> Column:
    """Check whether the line is correctly quoted and has exactly ``n_fields`` fields."""
    separator_bytes = octet_length(line) - octet_length(replace(line, lit(separator)))
    unquoted_match = separator_bytes == (n_fields - 1) * len(separator.encode())
    quoted_match = line.rlike(_record_pattern(separator, f"{{{n_fields - 1}}}+"))
    return when(line.contains('"'), quoted_match).otherwise(unquoted_match)


def typed_value_sql(values_col: str, index: int, field: StructField) -> str:
    """Return SQL casting one ``split_values`` element to the field's type; empty becomes null."""
    value = f"get({quote_identifier(values_col)}, {index})"
    dtype = field.dataType.simpleString()
    typed = (
        f"""replace({value}, '""', '"')"""
        if dtype == "string"
        else f"CAST({value} AS {dtype})"
    )
    return f"IF({value} != '', {typed}, NULL)"


def narrowest_type_index(value: Column) -> Column:
    """Return the index in ``VALUE_TYPES`` of the narrowest type that can represent the value."""
    # A failed cast costs an exception, so only try bigint, which rarely fails.
    as_bigint = value.try_cast("bigint")
    integer_type_index = (
        when(as_bigint.between(-(2**31), 2**31 - 1), VALUE_TYPES.index("int"))
        .when(as_bigint.isNotNull(), VALUE_TYPES.index("bigint"))
        .otherwise(VALUE_TYPES.index("double"))
    )
    return (
        when(value == "", VALUE_TYPES.index("empty"))
        .when(
            ~value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?+\z"), VALUE_TYPES.index("string")
        )
        .when(value.contains("."), VALUE_TYPES.index("double"))
        .otherwise(integer_type_index)
    )


def first_invalid_column(values: Column, schema: StructType) -> Column:
    """Return the name of the first column whose value does not fit its type, or null."""

    def fits_type(value: Column, declared: Column) -> Column:
        overflows = (declared == VALUE_TYPES.index("double")) & ~is_finite(
            value.try_cast("double")
        )
        return (narrowest_type_index(value) <= declared) & ~coalesce(
            overflows, lit(False)
        )

    type_ids = ", ".join(
        str(VALUE_TYPES.index(field.dataType.simpleString())) for field in schema
    )
    position = array_position(
        zip_with(values, expr(f"array({type_ids})"), fits_type), False
    )
    return get(
        split_ignoring_quotes(lit(",".join(schema.names))), position.cast("int") - 1
    )


def passes_fast_validation(line: ColumnOrName, schema: StructType) -> Column:
    """Run a fast check that accepts nearly all valid lines and rejects all malformed ones.

    It requires a non-empty first field and unquoted numbers short enough to be in range.
    """
    dtypes = [field.dataType.simpleString() for field in schema]
    string_pattern = _field_pattern(",")
    other_patterns = [
        (
            f"(?:{_SHORT_NUMBER_PATTERNS[dtype]})?+"
            if dtype != "string"
            else string_pattern
        )
        for dtype in dtypes[1:]
    ]
    first_pattern = _SHORT_NUMBER_PATTERNS.get(dtypes[0], r'[^", ][^",]*+')
    return as_column(line).rlike(rf"\A{','.join([first_pattern, *other_patterns])}\z")


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^"{re.escape(separator)}]*+)'


def _record_pattern(separator: str, quantifier: str) -> str:
    field = _field_pattern(separator)
    return rf"\A{field}(?:{re.escape(separator)}{field}){quantifier}\z"
