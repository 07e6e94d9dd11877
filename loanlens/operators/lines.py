"""Parse raw export lines into fields, typed records and rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loanlens.functions import csv_text
from loanlens.functions.sql_text import (
    quote_identifiers,
    make_codegen_friendly,
    alias_expressions,
)
from loanlens.schema import LOANS

# Validation outcomes, which determine where a line is written.
ACCEPTED, QUARANTINE = "accepted", "quarantine"


def drop_headers(
    lines_df: DataFrame, first_column: str = "loan_id", separator: str = ","
) -> DataFrame:
    """Drop all header lines, including those in the middle of concatenated files."""
    return lines_df.where(~csv_text.is_header("line", first_column, separator))


def extract_fields(
    lines_df: DataFrame, positions: Mapping[str, int], separator: str = ","
) -> DataFrame:
    """Replace ``line`` with ``n_fields`` and the named fields at the given zero-based positions.

    Quotes are treated as ordinary characters. Empty or out-of-range fields are null.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    split_df = lines_df.select(
        *passthrough_cols,
        csv_text.split_ignoring_quotes("line", separator).alias("_fields"),
    )
    field_exprs = (
        nullif(get("_fields", position), lit("")).alias(name)
        for name, position in positions.items()
    )
    return split_df.select(
        *passthrough_cols, size("_fields").alias("n_fields"), *field_exprs
    )


def rejection_reason(schema: StructType = LOANS) -> Column:
    """Return a struct of ``reason`` and ``bad_column`` if ``line`` is invalid, otherwise null.

    A single regex accepts nearly all lines, so only the rest are validated field by field.
    """
    line = col("line")
    values = csv_text.split_values(line)
    invalid_column = csv_text.first_invalid_column(values, schema)

    def build_rejection(reason: str, column: Column | None = None) -> Column:
        column = lit(None).cast("string") if column is None else column
        return struct(lit(reason).alias("reason"), column.alias("bad_column"))

    return (
        when(csv_text.passes_fast_validation(line, schema), None)
        .when(line.rlike(r"\A *+\z"), build_rejection("blank"))
        .when(csv_text.is_header(line, schema.names[0]), build_rejection("header"))
        .when(values.isNull(), build_rejection("quoting"))
        .when(size(values) != len(schema), build_rejection("field_count"))
        .when(get(values, 0) == "", build_rejection("missing_id"))
        .when(invalid_column.isNotNull(), build_rejection("bad_value", invalid_column))
    )


def parse_records(lines_df: DataFrame, schema: StructType = LOANS) -> DataFrame:
    """Replace ``line``, which must be a valid record, with the typed columns of the schema."""
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    split_df = lines_df.select(
        *passthrough_cols, csv_text.split_values("line").alias("_values")
    )
    typed_exprs = (
        csv_text.typed_value_sql("_values", index, field)
        for index, field in enumerate(schema)
    )
    return split_df.selectExpr(
        *quote_identifiers(passthrough_cols),
        *alias_expressions(make_codegen_friendly(typed_exprs), schema.names),
    )


def validate_lines(lines_df: DataFrame, schema: StructType = LOANS) -> DataFrame:
    """Validate and parse each line once, so that a single write can route it by ``outcome``.

    ``ACCEPTED`` rows populate the schema columns, and ``QUARANTINE`` rows populate ``reason``,
    ``bad_column`` and ``line``. The columns of the other outcome are null.
    """
    flagged_df = lines_df.withColumn("_fault", once(rejection_reason(schema)))
    valid_line = when(col("_fault").isNull(), col("line"))
    parsed_df = parse_records(
        flagged_df.withColumns({"_line": col("line"), "line": valid_line}), schema
    )
    return with_outcome(parsed_df.withColumnRenamed("_line", "line"))


def with_outcome(lines_df: DataFrame) -> DataFrame:
    """Flatten the ``_fault`` struct and add ``outcome``. Only rejected rows keep ``line``."""
    is_rejected = col("_fault").isNotNull()
    return lines_df.withColumns(
        {
            "outcome": when(is_rejected, QUARANTINE).otherwise(ACCEPTED),
            "reason": col("_fault.reason"),
            "bad_column": col("_fault.bad_column"),
            "line": when(is_rejected, col("line")),
        }
    ).drop("_fault")


def observe_outcome_counts(validated_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``n_accepted`` and ``n_rejected`` on the next action."""
    observation = Observation()
    is_accepted = col("outcome") == ACCEPTED
    count_exprs = (
        count_if(is_accepted).alias("n_accepted"),
        count_if(~is_accepted).alias("n_rejected"),
    )
    return validated_df.observe(observation, *count_exprs), observation


def once(value: Column) -> Column:
    """Wrap an expression in a generator so that Spark does not re-evaluate it at each use."""
    return explode(array(value))


def get_rejected_lines(lines_df: DataFrame, schema: StructType = LOANS) -> DataFrame:
    """Return only the invalid lines, with ``reason`` and ``bad_column`` before ``line``."""
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    candidates_df = lines_df.where(~csv_text.passes_fast_validation("line", schema))
    return candidates_df.select(
        *passthrough_cols,
        inline(array_compact(array(rejection_reason(schema)))),
        "line",
    )


def infer_schemas(
    lines_df: DataFrame, n_fields: int, first_column: str = "loan_id"
) -> DataFrame:
    """Return the column name, value count and narrowest type for each file and field position.

    Only lines with ``n_fields`` correctly quoted fields are used, and column names come only from
    a header at the start of the file. Malformed lines are treated as empty values, so that their
    file still appears in the result.
    """
    file_cols = [
        name for name in lines_df.columns if name not in ("byte_offset", "line")
    ]
    split_df = lines_df.select(
        *file_cols, "byte_offset", csv_text.split_values("line").alias("values")
    )
    is_well_formed = array_size("values") == n_fields
    empty_values = array_repeat(lit(""), n_fields)
    cells_df = split_df.select(
        *file_cols,
        "byte_offset",
        (is_well_formed & (get("values", 0) == first_column))
        .eqNullSafe(True)
        .alias("in_header"),
        posexplode(when(is_well_formed, col("values")).otherwise(empty_values)).alias(
            "position", "value"
        ),
    )

    type_index = when(
        ~col("in_header"), csv_text.narrowest_type_index(col("value"))
    ).otherwise(0)
    header_name = when(
        col("in_header") & (col("byte_offset") == 0), nullif("value", lit(""))
    )
    # Grouping by the string keeps this a hash aggregate; max() of a string would require a sort.
    type_counts_df = cells_df.groupBy(
        *file_cols, "position", header_name.alias("name"), type_index.alias("kind")
    ).count()
    type_names = lit(list(csv_text.VALUE_TYPES))
    return type_counts_df.groupBy(*file_cols, "position").agg(
        replace(F.max("name"), lit('""'), lit('"')).alias("column_name"),
        F.sum(when(col("kind") > 0, col("count")).otherwise(0)).alias("n_values"),
        get(type_names, F.max("kind")).alias("inferred_type"),
    )
