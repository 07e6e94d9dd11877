"""Parallel reader for CSV files with a header that never silently drops records.

Spark reads a multiline CSV file in a single task, and an unbalanced quote can consume the records
that follow it. This module always splits files across tasks and reads them as lines. An initial
scan isolates the few lines that are not complete records, merges those that form multiline
records, and fails if any remain. Every record is therefore validated, regardless of column
pruning. Streaming jobs use the same scan and parse each micro-batch with the same code.
"""

import csv

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType, StructField, StructType

from loanlens.functions import csv_text
from loanlens.functions.sql_text import (
    make_codegen_friendly,
    alias_expressions,
    quote_identifier,
)
from loanlens.operators.joins import fits_broadcast, lookup
from loanlens.operators.ordered import SortedSlices
from loanlens.sources.frames import create_local_df
from loanlens.sources.storage import checkpoint

# Standard CSV: quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Larger records are assumed to come from an unclosed quote and are not reassembled.
MAX_RECORD_BYTES = 1 << 27


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    separator: str = ",",
) -> DataFrame:
    """Read CSV files that start with a header, resolving columns by name.

    Without ``schema``, an extra pass infers each column as numeric or string, and all files must
    have the same header. With ``schema``, column order may differ between files, and a value that
    cannot be cast to its column's type fails the job. Empty fields are read as null. Blank lines
    and repeated headers are skipped.

    A record with malformed quoting or the wrong field count raises an error with its file and line
    number; use ``ingest_loan_files`` for such files. A quoted value containing a line that is itself
    a complete record also fails, because it is indistinguishable from an unclosed quote.
    """
    return parse_csv(scan_csv(spark.read, path), schema, separator=separator)


def scan_csv(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line as ``value``, with its ``file`` and the offset of its split as ``block``."""
    return reader.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        "value",
    )


def parse_csv(
    lines_df: DataFrame, schema: StructType | None = None, *, separator: str = ","
) -> DataFrame:
    """Parse the ``scan_csv`` output of whole files into records, as described in ``read_csv``."""
    header_row = (
        lines_df.where("block = 0")
        .select(_strip_carriage_return("value"), "file")
        .first()
    )
    if header_row is None:
        return create_local_df(lines_df.sparkSession, [], schema or StructType())
    header = header_row[0]
    names = next(csv.reader([header], delimiter=separator))
    line = _strip_carriage_return("value")
    is_record = csv_text.has_field_count(line, len(names), separator) & ~line.isin(
        header, ""
    )
    records_df = lines_df.where(is_record).select(line.alias("line"))
    merged_df = _merge_multiline_records(
        _find_irregular_lines(lines_df, is_record), header, len(names), separator
    )
    invalid_df = merged_df.where("NOT is_fine").select("file", "number")
    if invalid_row := invalid_df.orderBy(col("number") > 1, "file", "number").first():
        location = f"line {invalid_row.number} of {invalid_row.file}"
        if invalid_row.number > 1:
            raise ValueError(
                f"{location} starts no well-quoted record of {len(names)} fields"
            )
        mismatched_files = [
            file for file, _ in invalid_df.where("number = 1").collect()
        ]
        if schema is None or header_row.file in mismatched_files:
            raise ValueError(f"{location} is not the header of the other files")
        group_dfs = (
            lines_df.where(col("file").isin(mismatched_files) == is_mismatch)
            for is_mismatch in (False, True)
        )
        return DataFrame.union(
            *(
                parse_csv(group_df, schema, separator=separator)
                for group_df in group_dfs
            )
        )
    records_df = records_df.union(
        merged_df.where(~col("line").isin(header, "")).select("line")
    )
    values_df = records_df.select(
        csv_text.split_values("line", separator).alias("values")
    )
    if schema is None:
        schema = _infer_schema(values_df, names)
    if missing_columns := [name for name in schema.names if name not in names]:
        raise ValueError(
            f"the header of {header_row.file} lacks {', '.join(missing_columns)}"
        )
    cast_exprs = (_strict_cast(field, names.index(field.name)) for field in schema)
    return values_df.selectExpr(
        *alias_expressions(make_codegen_friendly(cast_exprs), schema.names)
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool
) -> DataFrame:
    """Read the output of ``write_csv``, preserving carriage returns inside values."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema=schema,
        header=header,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        positiveInf="Infinity",
        negativeInf="-Infinity",
    )


def _strip_carriage_return(name: str) -> Column:
    text = col(name)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _find_irregular_lines(lines_df: DataFrame, is_record: Column) -> DataFrame:
    """Return ``file``, 1-based line ``number`` and ``value`` of non-record lines in a single scan.

    Complete records are only counted per block. A file that starts with one gets a row with a null
    ``value``.
    """
    indexed_df = lines_df.withColumns(
        {"row": monotonically_increasing_id(), "value": when(~is_record, col("value"))}
    )
    irregular_row_id = when(col("value").isNotNull(), col("row")).alias("apart")
    line_groups = indexed_df.groupBy("file", "block", "value", irregular_row_id)
    line_groups = checkpoint(
        line_groups.agg(count("*").alias("n"), F.min("row").alias("first"))
    )
    blocks_df = line_groups.groupBy("file", "block").agg(
        F.sum("n").alias("n"), F.min("first").alias("first")
    )
    preceding_lines = F.sum("n").over(
        Window.partitionBy("file").orderBy("block")
    ) - col("n")
    offset = (preceding_lines + 1 - col("first")).alias("shift")
    offsets_df = checkpoint(blocks_df.select("file", "block", offset))
    numbered_df = lookup(
        line_groups, offsets_df, ["file", "block"], small=fits_broadcast(offsets_df)
    )
    numbered_df = numbered_df.select(
        "file", (col("first") + col("shift")).alias("number"), "value"
    )
    return numbered_df.where("value IS NOT NULL OR number = 1")


def _merge_multiline_records(
    irregular_df: DataFrame, header: str, n_fields: int, separator: str
) -> DataFrame:
    """Merge multiline records, each running from one line with an odd quote count to the next.

    Other lines remain separate rows. ``is_fine`` flags valid records and blank lines, except on a
    file's first line, which must match ``header``.
    """
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    parity_df = irregular_df.withColumn("flips", coalesce(n_quotes % 2, lit(0)))
    cumulative_df = SortedSlices.of(parity_df, ["file"], ["number"]).running_totals(
        "flips"
    )
    is_multiline = (col("flips") == 1) | (col("flips_so_far") % 2 == 1)
    record_id = when(is_multiline, ceil(col("flips_so_far") / 2)).otherwise(
        -col("number")
    )
    n_bytes = F.sum(octet_length("value") + 1).over(
        Window.partitionBy("file", "record")
    )
    fragment = when(n_bytes <= MAX_RECORD_BYTES, struct("number", "value"))
    fragments_df = cumulative_df.withColumn("record", record_id).withColumn(
        "piece", fragment
    )
    merged_df = fragments_df.groupBy("file", "record").agg(
        F.min("number").alias("number"),
        (F.max("number") - F.min("number") + 1 == count("piece")).alias("is_unbroken"),
        array_join(sort_array(collect_list("piece"))["value"], "\n").alias("line"),
    )
    line = col("line")
    is_complete = csv_text.has_field_count(line, n_fields, separator) | (line == "")
    is_well_formed = col("is_unbroken") & is_complete
    is_valid = when(col("number") == 1, line == header).otherwise(is_well_formed)
    merged_df = merged_df.withColumn("line", _strip_carriage_return("line"))
    return checkpoint(
        merged_df.select("file", "number", "line", is_valid.alias("is_fine"))
    )


def _infer_schema(values_df: DataFrame, names: list[str]) -> StructType:
    cells_df = values_df.select(posexplode("values").alias("position", "value"))
    type_names = csv_text.VALUE_TYPES
    value = col("value")
    type_index = csv_text.narrowest_type_index(value)
    # Scientific notation, NaN and infinities are not plain numbers but still parse as doubles.
    is_number = (type_index == type_names.index("string")) & value.try_cast(
        "double"
    ).isNotNull()
    type_index = when(is_number, type_names.index("double")).otherwise(type_index)
    max_type_indexes = dict(
        cells_df.groupBy("position").agg(F.max(type_index)).collect()
    )
    column_types = (
        type_names[max_type_indexes.get(position) or -1]
        for position in range(len(names))
    )
    return StructType.fromDDL(
        ", ".join(
            f"{quote_identifier(name)} {dtype}"
            for name, dtype in zip(names, column_types)
        )
    )


def _strict_cast(field: StructField, position: int) -> str:
    """Build a SQL cast that fails on invalid values regardless of the session's ANSI mode."""
    raw_expr = f"get(`values`, {position})"
    dtype = field.dataType.simpleString()
    if dtype == "string":
        return csv_text.typed_value_sql("values", position, field)
    normalized_expr = raw_expr
    if isinstance(field.dataType, IntegralType):
        # Tools without a nullable integer type write 3 as 3.0.
        normalized_expr = f"IF(contains({raw_expr}, '.'), regexp_replace({raw_expr}, '[.]0*$', ''), {raw_expr})"
    error_expr = (
        f"raise_error(concat('{field.name} cannot hold the value ', {raw_expr}))"
    )
    return f"IF({raw_expr} != '', coalesce(try_cast({normalized_expr} AS {dtype}), {error_expr}), NULL)"
