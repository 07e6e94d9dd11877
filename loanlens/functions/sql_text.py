"""Helpers for building projections as SQL strings.

Building a ``Column`` takes a dozen JVM calls. Across a loan's 42 columns, that overhead exceeds
the runtime of a small batch, so wide projections use ``selectExpr``.
"""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name for use in SQL."""
    return [quote_identifier(name) for name in names]


def make_codegen_friendly(expressions: Iterable[str]) -> list[str]:
    """Return equivalent expressions that keep a wide projection fast.

    Whole-stage codegen puts a projection into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes, so they run several times slower. A higher-order function anywhere in the
    projection makes Spark generate it separately, split into short methods, so the first expression
    is wrapped in a no-op ``transform``.
    """
    first, *rest = expressions
    return [f"transform(array({first}), value -> value)[0]", *rest]


def alias_expressions(expressions: Iterable[str], names: Iterable[str]) -> list[str]:
    """Alias each SQL expression with the corresponding name."""
    return [
        f"{sql} AS {quote_identifier(name)}"
        for sql, name in zip(expressions, names, strict=True)
    ]


def finite_or_default(name: str, default: str) -> str:
    """Return SQL casting a column to double, with ``default`` for null, NaN and infinities."""
    value = f"double({quote_identifier(name)})"
    return f"IF(abs({value}) < double('inf'), {value}, {default})"


def format_fixed_point(name: str, decimals: int = 6) -> str:
    """Return SQL formatting a double column to fixed decimals, rounding half up; null stays null.

    A decimal cast gives the same digits as ``format_string`` faster, but overflows on large values.
    """
    value = quote_identifier(name)
    decimal_type = f"decimal({13 + decimals}, {decimals})"
    return (
        f"CASE WHEN abs({value}) < 1e12d THEN string(CAST({value} AS {decimal_type}))"
        f" WHEN {value} IS NOT NULL THEN format_string('%.{decimals}f', {value}) END"
    )
