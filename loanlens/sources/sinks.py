"""Output writers. Executors write the files; a folder is complete once it contains ``_SUCCESS``.

Writers never overwrite a complete output or files that Spark did not write. Rerunnable jobs write
through ``releases``, which gives each run new folders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

from loanlens.functions.sql_text import (
    make_codegen_friendly,
    format_fixed_point,
    alias_expressions,
    quote_identifier,
)
from loanlens.sources import storage
from loanlens.sources.csv_files import CSV_OPTIONS

# Multiline CSV files are not splittable, so cap the number of rows a single task has to read.
_CSV_ROWS_PER_FILE = 1_000_000

# Matches the files Spark writes to an output folder: part files, markers and checksums.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*}"


def write_report(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column],
    line_col: str | Column = "line",
) -> None:
    """Write one UTF-8 line per row, sorted by ``order_by`` across part files in name order."""
    _create_writer(df.orderBy(*order_by).select(line_col), path).text(path)


def write_csv(
    df: DataFrame, path: str, *, header: bool = False, decimals: int = 6
) -> None:
    """Write UTF-8 CSV with standard quoting, fixed-point doubles, and nulls as empty fields."""
    column_exprs = (
        (
            format_fixed_point(name, decimals)
            if dtype == "double"
            else quote_identifier(name)
        )
        for name, dtype in df.dtypes
    )
    writer = _create_writer(
        df.selectExpr(
            *alias_expressions(make_codegen_friendly(column_exprs), df.columns)
        ),
        path,
    )
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(
        path, header=header, lineSep="\n"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return it as read from storage."""
    _create_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer for a new folder, or one that overwrites an incomplete earlier write."""
    spark = df.sparkSession
    writer = df.write.options(**storage.SUCCESS_MARKER_OPTIONS)
    if not storage.exists(spark, path):
        return writer
    n_non_spark_entries = storage.count_entries(spark, path) - storage.count_entries(
        spark, path, _SPARK_OUTPUT_GLOB
    )
    if (
        n_non_spark_entries
        or storage.is_file(spark, path)
        or storage.is_complete(spark, path)
    ):
        raise FileExistsError(f"{path} is taken")
    return writer.mode("overwrite")
