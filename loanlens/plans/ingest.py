"""Ingestion of raw CSV exports and diagnostics for rejected lines.

A line is accepted if it has all 42 loan fields, each fully quoted or unquoted, a ``loan_id``, and
only plain numbers that fit their column types. Values are never trimmed or repaired. Use
``load_exports_by_header`` for exports from other systems, whose columns and number formats vary.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64
from pyspark.sql.types import StructType

from loanlens.functions.sql_text import quote_identifiers
from loanlens.operators import lines as line_operators
from loanlens.operators.headed_files import HeadedFiles
from loanlens.operators.joins import filter_by_keys
from loanlens.operators.lines import ACCEPTED, QUARANTINE
from loanlens.schema import LOAN_COLUMNS, LOANS
from loanlens.sources.frames import as_schema
from loanlens.sources.releases import publishing
from loanlens.sources.storage import checkpoint, resolve_output_folder
from loanlens.sources.stored import VersionedTable
from loanlens.sources.tables import read_loan_lines

log = logging.getLogger(__name__)

LINE_COUNTS_MESSAGE = "accepted %(n_accepted)d lines and rejected %(n_rejected)d"

_LINE_KEY = ["file_id", "byte_offset"]
_VALIDATION_SCHEMA = (
    "file_id bigint, byte_offset bigint, file_path string, reason string, bad_column string,"
    " line string"
)
_FILES_SCHEMA = "file_id bigint, file_path string, n_lines bigint, digest bigint"


@dataclass(frozen=True)
class LoadedExports:
    """The table of all ingested lines and the registry of ingested files.

    Each load is a single write to the ``outcome=accepted`` and ``outcome=quarantine`` partitions of
    a new version, so accepted and quarantined lines are committed atomically.
    """

    lines: VersionedTable
    files: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "LoadedExports":
        """Open the ``lines`` and ``files`` tables under ``folder``."""
        schema = StructType([*as_schema(_VALIDATION_SCHEMA), *LOANS]).add(
            "outcome", "string"
        )
        return cls(
            VersionedTable(spark, f"{folder}/lines", schema, partition_by=["outcome"]),
            VersionedTable(spark, f"{folder}/files", _FILES_SCHEMA),
        )

    def load(self, lines: DataFrame) -> dict[str, int]:
        """Append new lines and return their ``n_accepted`` and ``n_rejected`` counts."""
        if "file_path" in lines.columns:
            self.register(lines)
        else:
            lines = lines.withColumn("file_path", lit(None).cast("string"))
        if self.lines.versions():
            lines = self._not_loaded(lines)
        validated, counts = line_operators.observe_outcome_counts(
            line_operators.validate_lines(lines)
        )
        self.commit(validated, self.lines.next_version())
        return counts.get

    def commit(self, validated: DataFrame, version: int) -> None:
        """Commit validated lines as ``version``, unless that version already exists."""
        self.lines.commit(validated, version)

    def accepted(
        self, versions: Sequence[int] | None = None, with_path: bool = False
    ) -> DataFrame:
        """Return typed records with file and offset, for the given versions (default: all)."""
        path_cols = ["file_path"] if with_path else []
        columns = quote_identifiers([*_LINE_KEY, *path_cols, *LOAN_COLUMNS])
        return self._with(ACCEPTED, versions).selectExpr(*columns)

    def quarantine(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Return rejected lines with location and reason, for the given versions (default: all)."""
        return self._with(QUARANTINE, versions).select(
            *as_schema(_VALIDATION_SCHEMA).names
        )

    def register(self, lines: DataFrame) -> None:
        """Record each whole file's line count and checksum. Raise if a known file has changed."""
        incoming = lines.groupBy("file_id", "file_path").agg(
            count("*").alias("n_lines"),
            bit_xor(xxhash64("byte_offset", "line")).alias("digest"),
        )
        existing = self.files.read_all()
        new = checkpoint(incoming.join(existing, existing.columns, "left_anti"))
        if (
            changed := new.join(existing, "file_id", "left_semi")
            .select("file_path")
            .first()
        ):
            raise ValueError(
                f"{changed.file_path} has changed since it was loaded; deliver it under a new name"
            )
        if not new.isEmpty():
            self.files.commit(new, self.files.next_version())

    def _with(self, outcome: str, versions: Sequence[int] | None) -> DataFrame:
        stored = (
            self.lines.read_all()
            if versions is None
            else self.lines.read_versions(versions)
        )
        return stored.where(col("outcome") == outcome)

    def _not_loaded(self, lines: DataFrame) -> DataFrame:
        """Drop already loaded lines. Skips their shuffle if all files are new, the usual case."""
        file_ids = checkpoint(lines.select("file_id").distinct())
        loaded = filter_by_keys(self.lines.read_all().select(*_LINE_KEY), file_ids)
        return lines if loaded.isEmpty() else lines.join(loaded, _LINE_KEY, "left_anti")


def ingest_loan_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load CSV exports into a typed table, quarantine malformed lines, and return the table.

    Lines are keyed by file and offset, so reloading the same files is idempotent. If a file's
    content has changed since it was loaded, the run fails and loads nothing.
    """
    tables = LoadedExports.at(spark, resolve_output_folder(spark, output, "ingest"))
    log.info(LINE_COUNTS_MESSAGE, tables.load(read_loan_lines(spark, source)))
    return tables.accepted()


def load_exports_by_header(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load CSV exports, matching columns by header name in any order, and return the records.

    Unknown columns are ignored and missing ones are null. Numbers may have a sign or an exponent,
    and ``7.0`` is a valid integer. A file is rejected if its header lacks ``loan_id`` or repeats a
    loan column. Each run atomically publishes three tables under ``output``: ``accepted``,
    ``quarantine`` with a reason for each line, and ``column_types``, inferred per file.
    """
    files = HeadedFiles.of(read_loan_lines(spark, source))
    validated, counts = line_operators.observe_outcome_counts(files.judged())
    quarantine_cols = [
        name
        for name in as_schema(_VALIDATION_SCHEMA).names
        if name in validated.columns
    ]
    columns_by_table = {
        ACCEPTED: [*_LINE_KEY, *LOAN_COLUMNS],
        QUARANTINE: quarantine_cols,
    }
    with publishing(
        spark, resolve_output_folder(spark, output, "exports-by-header")
    ) as release:
        stored = release.add_tables(validated, "outcome", columns_by_table)
        release.add_table("column_types", files.column_types(stored))
        release.facts.update(counts.get)
    log.info(LINE_COUNTS_MESSAGE, release.facts)
    return release.read(ACCEPTED)


def rejected_line_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the location and first validation failure of each rejected line.

    The reasons are ``blank``, ``header``, ``quoting``, ``field_count``, ``missing_id`` and
    ``bad_value``, for which ``bad_column`` names the leftmost invalid column.
    """
    return line_operators.get_rejected_lines(read_loan_lines(spark, source))


def infer_file_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Infer column names and types separately for each export, to detect schema drift."""
    return line_operators.infer_schemas(
        read_loan_lines(spark, source), len(LOAN_COLUMNS)
    )


def positional_field_scan(spark: SparkSession, source: str) -> DataFrame:
    """Extract the id, amount, industry and label of each non-header line as raw strings."""
    field_names = ("loan_id", "total_loan", "industry", "is_default")
    lines = line_operators.drop_headers(read_loan_lines(spark, source))
    return line_operators.extract_fields(
        lines, {name: LOAN_COLUMNS.index(name) for name in field_names}
    )
