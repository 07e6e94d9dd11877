"""Encode loan records as the 39 numeric features used by the loan default models."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import IntegralType

from loanlens.functions import loans as expressions
from loanlens.functions.sql_text import (
    quote_identifiers,
    make_codegen_friendly,
    finite_or_default,
    quote_identifier,
)
from loanlens.models.categories import CategoryNumbering
from loanlens.schema import (
    CATEGORICAL_COLUMNS,
    ID_COLUMNS,
    LABEL,
    LOAN_COLUMNS,
    MISSING_NUMBER,
    MISSING_TEXT,
)


def get_feature_columns(
    columns: Sequence[str],
    exclude: Collection[str] = (*ID_COLUMNS, LABEL),
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
) -> tuple[str, ...]:
    """Return the non-categorical feature columns in table order, then the categorical ones."""
    numeric_cols = [
        name for name in columns if name not in exclude and name not in categorical_cols
    ]
    return (*numeric_cols, *categorical_cols)


FEATURES = get_feature_columns(LOAN_COLUMNS)
RECODERS = {
    "work_year": expressions.tenure_years,
    "issue_date": expressions.issue_month_feature,
    "earlies_credit_mon": expressions.credit_history_feature,
}


def fill_missing(
    df: DataFrame, numeric_fill: int = MISSING_NUMBER, text_fill: str = MISSING_TEXT
) -> DataFrame:
    """Replace null and NaN in numeric columns, and null in string columns, with sentinel values."""
    return df.fillna(numeric_fill).fillna(text_fill)


def build_recode_expressions() -> dict[str, Column]:
    """Build expressions that convert the tenure label and the two date strings to numbers."""
    return {name: recode() for name, recode in RECODERS.items()}


def assemble_feature_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """Assemble numeric columns into an array of doubles.

    Null and non-finite values are replaced with ``MISSING_NUMBER``.
    """
    schema, sentinel = df.schema, f"{MISSING_NUMBER}d"
    # Reference each integer column only once so that Spark can inline its recode expression.
    value_exprs = (
        (
            f"coalesce(double({quote_identifier(name)}), {sentinel})"
            if isinstance(schema[name].dataType, IntegralType)
            else finite_or_default(name, sentinel)
        )
        for name in columns
    )
    feature_array = expr(f"array({', '.join(make_codegen_friendly(value_exprs))})")
    return feature_array.alias("features", metadata={"names": list(columns)})


def with_features(
    records: DataFrame, category_index: CategoryNumbering, *keep_cols: str | Column
) -> DataFrame:
    """Return ``keep_cols``, ``features`` and ``n_unseen`` for loans or applications.

    Rows are encoded independently and none are dropped. Feature names are stored in the metadata
    of ``features``. ``keep_cols`` are evaluated on the original records, before any recoding.
    """
    with_passthrough = records.withColumn("_kept", struct(*keep_cols))
    recoded = with_passthrough.selectExpr(
        "_kept", *quote_identifiers(FEATURES)
    ).withColumns(build_recode_expressions())
    indexed = category_index.with_indexes(recoded)
    return indexed.select(
        "_kept.*", assemble_feature_array(indexed, FEATURES), "n_unseen"
    )
