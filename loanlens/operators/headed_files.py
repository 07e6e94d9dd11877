"""Parse export lines using each file's own header, so that column layouts can vary by file.

Headers are extracted into a lookup table with one row per file. Each line is joined to its header
and its values are reordered to match the target schema, so one job can load any mix of layouts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType, NumericType, StructType

from loanlens.functions import number_text
from loanlens.functions.csv_text import VALUE_TYPES, split_values, typed_value_sql
from loanlens.functions.sql_text import (
    quote_identifiers,
    make_codegen_friendly,
    alias_expressions,
)
from loanlens.operators.joins import fits_broadcast, lookup
from loanlens.operators.lines import once, with_outcome
from loanlens.schema import LOANS
from loanlens.sources.storage import checkpoint


@dataclass(frozen=True)
class HeadedFiles:
    """Raw lines, their valid headers, and the target schema, whose first column is the id."""

    lines: DataFrame
    headers: DataFrame
    schema: StructType
    few_headers: bool

    @classmethod
    def of(cls, lines_df: DataFrame, schema: StructType = LOANS) -> "HeadedFiles":
        """Extract headers that are correctly quoted, include the id and repeat no schema column."""
        first_lines_df = lines_df.where("byte_offset = 0").select(
            "file_id", _strip_bom().alias("_header")
        )
        parsed_df = first_lines_df.withColumn("_names", once(split_values("_header")))
        header_names = col("_names")
        schema_names = lit(schema.names)
        known_names = F.filter(header_names, lambda name: name.isin(schema.names))
        no_duplicates = size(known_names) == size(array_distinct(known_names))
        positions = transform(
            schema_names,
            lambda name: array_position(header_names, name).cast("int") - 1,
        )
        valid_df = parsed_df.where(
            array_contains(header_names, schema.names[0]) & no_duplicates
        ).select(
            "file_id",
            "_header",
            size(header_names).alias("_n_fields"),
            positions.alias("_positions"),
        )
        headers_df = checkpoint(valid_df)
        return cls(lines_df, headers_df, schema, fits_broadcast(headers_df))

    def judged(self) -> DataFrame:
        """Validate all lines except each file's valid leading header, splitting each line once.

        The output has the same format as ``validate_lines``, and missing columns are null.
        ``reason`` is ``no_header``, ``blank``, ``header``, ``quoting``, ``field_count``,
        ``missing_id`` or ``bad_value``, in which case ``bad_column`` names an invalid column.
        ``value_types`` holds a one-digit type code per field, used by ``column_types``.
        """
        integer_positions = [
            i for i, dtype in self._types() if isinstance(dtype, IntegralType)
        ]
        valid_texts = when(col("_fault").isNull(), col("_texts"))
        integer_values = transform(
            _select_elements("_texts", integer_positions), number_text.whole_number
        )
        cast_exprs = (
            (
                f"CAST(_wholes[{integer_positions.index(i)}] AS {field.dataType.simpleString()})"
                if i in integer_positions
                else typed_value_sql("_texts", i, field)
            )
            for i, field in enumerate(self.schema)
        )
        is_complete_row = (size("_values") == col("_n_fields")) & ~_is_repeated_header()
        type_codes = transform("_values", number_text.narrowest_type).cast(
            "array<string>"
        )
        prepared_df = (
            self._with_faults()
            .withColumn("_texts", valid_texts)
            .withColumns(
                {
                    "_wholes": integer_values,
                    "value_types": when(is_complete_row, array_join(type_codes, "")),
                }
            )
        )
        passthrough_cols = quote_identifiers(
            [*self.lines.columns, "_fault", "value_types"]
        )
        typed_cols = alias_expressions(
            make_codegen_friendly(cast_exprs), self.schema.names
        )
        return with_outcome(prepared_df.selectExpr(*passthrough_cols, *typed_cols))

    def column_types(self, validated_df: DataFrame) -> DataFrame:
        """Return each column's name, value count and narrowest type, per file with a valid header.

        All lines with the header's field count are included, whether accepted or rejected, except
        repeated headers. Columns outside the target schema are also reported.
        """
        patterns_df = validated_df.groupBy("file_id", "value_types").agg(
            count("*").alias("n")
        )
        type_codes = split("value_types", "").cast("array<int>")
        types_df = patterns_df.select(
            "file_id", "n", posexplode(type_codes).alias("position", "kind")
        )
        stats_df = types_df.groupBy("file_id", "position").agg(
            F.sum(when(col("kind") > 0, col("n"))).alias("n_values"),
            F.max("kind").alias("kind"),
        )
        columns_df = self.headers.select(
            "file_id", posexplode(split_values("_header")).alias("position", "name")
        )
        return columns_df.join(stats_df, ["file_id", "position"], "left").select(
            "file_id",
            "position",
            replace("name", lit('""'), lit('"')).alias("column_name"),
            coalesce("n_values", lit(0)).alias("n_values"),
            get(lit(list(VALUE_TYPES)), coalesce("kind", lit(0))).alias(
                "inferred_type"
            ),
        )

    def _split(self) -> DataFrame:
        """Join lines to their file's layout, drop valid leading headers and add ``_values``."""
        joined_df = lookup(
            self.lines, self.headers, ["file_id"], small=self.few_headers
        )
        body_df = joined_df.where((col("byte_offset") != 0) | col("_header").isNull())
        return body_df.withColumn("_values", once(split_values("line")))

    def _with_faults(self) -> DataFrame:
        """Add ``_texts`` (values in schema order) and ``_fault`` (the error, or null if valid)."""
        ordered_values = transform(
            "_positions", lambda position: get("_values", position)
        )
        bad_column = self._first_misfit()
        error = (
            when(col("_header").isNull(), _fault("no_header"))
            .when(col("line").rlike(r"\A *+\z"), _fault("blank"))
            .when(_is_repeated_header(), _fault("header"))
            .when(col("_values").isNull(), _fault("quoting"))
            .when(size("_values") != col("_n_fields"), _fault("field_count"))
            .when(get("_texts", 0) == "", _fault("missing_id"))
            .when(self._numbers_surely_fit(), None)
            .when(bad_column.isNotNull(), _fault("bad_value", bad_column))
        )
        return (
            self._split()
            .withColumn("_texts", once(ordered_values))
            .withColumn("_fault", once(error))
        )

    def _numbers_surely_fit(self) -> Column:
        types = {
            i: dtype.simpleString()
            for i, dtype in self._types()
            if isinstance(dtype, NumericType)
        }
        return number_text.passes_fast_range_check(
            _select_elements("_texts", list(types)), list(types.values())
        )

    def _first_misfit(self) -> Column:
        declared_codes = lit(
            [VALUE_TYPES.index(dtype.simpleString()) for _, dtype in self._types()]
        )
        fits_type = zip_with(
            "_texts",
            declared_codes,
            lambda x, code: number_text.narrowest_type(x) <= code,
        )
        return get(
            lit(self.schema.names), array_position(fits_type, False).cast("int") - 1
        )

    def _types(self) -> list[tuple]:
        return [(i, field.dataType) for i, field in enumerate(self.schema)]


def _select_elements(array_col: str, positions: list[int]) -> Column:
    return expr(f"array({', '.join(f'get({array_col}, {i})' for i in positions)})")


def _strip_bom() -> Column:
    line = col("line")
    return when(line.startswith("\ufeff"), substr(line, lit(2))).otherwise(line)


def _is_repeated_header() -> Column:
    return _strip_bom() == col("_header")


def _fault(reason: str, column: Column | None = None) -> Column:
    column = lit(None).cast("string") if column is None else column
    return struct(lit(reason).alias("reason"), column.alias("bad_column"))
