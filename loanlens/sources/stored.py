"""Append-only Parquet tables with one folder per version.

A version is committed once its folder has a ``_SUCCESS`` marker. Readers therefore never see a
partial write, a failed job leaves the previous state readable, and commits are idempotent.
Committed data is never rewritten or deleted. Concurrent writers are not supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.functions.sql_text import quote_identifiers
from loanlens.sources import storage
from loanlens.sources.frames import as_schema


class VersionedTable:
    """A table of ``version=N`` folders, read together as a log or individually as snapshots.

    Each version is partitioned by the ``partition_by`` columns, and ``options`` are passed to the
    Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.partition_by = list(partition_by)
        self.options = options or {}

    def versions(self) -> list[int]:
        """List committed versions in ascending order, assuming incomplete ones always come last."""
        folder_names = storage.list_entries(self.spark, self.path, "version=*")
        versions = sorted(int(name.removeprefix("version=")) for name in folder_names)
        while versions and not self.has(versions[-1]):
            versions.pop()
        return versions

    def has(self, version: int) -> bool:
        """Return whether the version is committed."""
        return storage.is_complete(self.spark, self.folder(version))

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self.versions(), default=-1) + 1

    def folder(self, version: int) -> str:
        """Return the path of a version's folder."""
        return f"{self.path}/version={version}"

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` unless already committed, and return the stored version."""
        if not self.has(version):
            writer = df.selectExpr(*quote_identifiers(self.schema.names)).write.mode(
                "overwrite"
            )
            writer.options(**self.options, **storage.SUCCESS_MARKER_OPTIONS)
            writer.parquet(self.folder(version), partitionBy=self.partition_by or None)
        return self.read_versions([version])

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions."""
        return self.read_numbered(versions).drop("version")

    def read_all(self) -> DataFrame:
        """Read all committed versions."""
        return self.read_versions(self.versions())

    def read_latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read_versions(self.versions()[-1:])

    def read_numbered(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        schema = StructType(list(self.schema)).add("version", "long")
        reader = self.spark.read.schema(schema)
        if not versions:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(*map(self.folder, versions))
