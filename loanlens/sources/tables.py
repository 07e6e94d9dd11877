"""Locate and read the input tables.

A job's ``source`` is either

* a folder of tables, in which table ``name`` is the file or folder ``name.parquet`` or
  ``name.csv``, or
* the table itself: a file, a folder of files, a glob pattern, or a job's output folder, in which
  case the first table of the current release is read.

Non-Parquet sources are read as CSV with a header, or as plain text for ``loan_lines``. A folder
that is empty when a stream starts is treated as Parquet only if its name ends in ``.parquet``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.sql_text import quote_identifiers
from loanlens.schema import TABLES
from loanlens.sources import releases, storage
from loanlens.sources.csv_files import read_csv
from loanlens.sources.text_files import (
    read_lines_with_offsets,
    scan_blocks,
    drop_first_lines,
)


@dataclass(frozen=True)
class TableLocation:
    """A table's path and whether it is stored as Parquet."""

    path: str
    is_parquet: bool


def find_table(spark: SparkSession, source: str, table_name: str) -> TableLocation:
    """Resolve ``source`` to the location of ``table_name``; see the module docstring for rules."""
    if not storage.is_file(spark, source) and releases.list_release_numbers(
        spark, source
    ):
        release = releases.open_release(spark, source)
        source = release.location(next(iter(release.outputs)))
    source, is_parquet = source.rstrip("/"), source.rstrip("/").endswith(".parquet")
    if not storage.is_file(spark, source):
        for suffix in ("parquet", "csv"):
            if storage.exists(spark, f"{source}/{table_name}.{suffix}"):
                return TableLocation(
                    f"{source}/{table_name}.{suffix}", suffix == "parquet"
                )
        if storage.count_entries(
            spark, source, f"{{{','.join(TABLES)}}}.{{parquet,csv}}"
        ):
            raise FileNotFoundError(f"{source} holds other tables, but no {table_name}")
        is_parquet = (
            is_parquet or storage.count_entries(spark, source, "{*.parquet,*=*}") > 0
        )
    if not is_parquet:
        return TableLocation(source, is_parquet=False)
    # Validate columns first: reading the wrong table with an explicit schema silently yields nulls.
    missing_columns = set(TABLES[table_name].names) - set(
        spark.read.parquet(source).columns
    )
    if missing_columns:
        raise ValueError(
            f"{source} is no {table_name} table: it lacks {', '.join(sorted(missing_columns))}"
        )
    return TableLocation(source, is_parquet=True)


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read one of the five input tables with its declared schema."""
    location = find_table(spark, source, table_name)
    schema = TABLES[table_name]
    if location.is_parquet:
        return (
            spark.read.schema(schema)
            .parquet(location.path)
            .selectExpr(*quote_identifiers(schema.names))
        )
    if table_name == "loan_lines":
        return read_lines_with_offsets(spark, location.path)
    return read_csv(spark, location.path, schema)


def read_loans(spark: SparkSession, source: str) -> DataFrame:
    """Read the loans table. Rows with the same ``loan_id`` are exact duplicates."""
    return read_table(spark, source, "loans")


def read_loan_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw export lines with their offsets. Text sources also include ``file_path``."""
    return read_table(spark, source, "loan_lines")


def read_lines_without_offsets(
    spark: SparkSession, source: str, *, skip_first: bool = False
) -> DataFrame:
    """Read only the ``line`` column, which for text files is much cheaper than computing offsets.

    ``skip_first`` drops the first line of each file, regardless of its content.
    """
    location = find_table(spark, source, "loan_lines")
    if location.is_parquet:
        lines_df = spark.read.schema(TABLES["loan_lines"]).parquet(location.path)
        return (lines_df.where("byte_offset != 0") if skip_first else lines_df).select(
            "line"
        )
    blocks_df = scan_blocks(spark.read, location.path)
    return (drop_first_lines(blocks_df) if skip_first else blocks_df).select("line")
