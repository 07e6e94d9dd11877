"""Atomic publishing of multiple outputs, so readers always see a consistent snapshot.

A run writes its outputs to a new ``release-N-<id>`` folder and then commits them by writing a
small manifest, ``manifests/N.json``. The highest-numbered manifest defines the current release.
Nothing is overwritten or deleted, so a failed run leaves the current release intact, and a new
commit does not affect reads in progress.

Partitioned tables can be written incrementally. The manifest lists every partition, and unchanged
partitions point to the earlier releases that wrote them.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.sources import sinks, storage
from loanlens.sources.csv_files import read_written_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """The named outputs of one run, with run metadata such as line counts in ``facts``."""

    spark: SparkSession
    path: str
    number: int
    home: str
    outputs: dict[str, dict] = field(default_factory=dict)
    facts: dict = field(default_factory=dict)

    def folder(self, name: str) -> str:
        """Return the folder containing the files that this run wrote for an output."""
        return f"{self.path}/{self.outputs[name]['folder']}"

    def location(self, name: str) -> str:
        """Return the path of the full output: its folder, or a glob matching its partitions."""
        partitions = self.outputs[name].get("parts")
        if not partitions:
            return self.folder(name)
        escaped_paths = (
            re.sub(r"([,}])", r"\\\1", f"{root}/{partition}")
            for partition, root in partitions.items()
        )
        return f"{self.path}/{{{','.join(escaped_paths)}}}"

    def read(self, name: str) -> DataFrame:
        """Read a report or table using the schema it was written with."""
        output = self.outputs[name]
        folder = self.folder(name)
        schema = StructType.fromDDL(output["schema"])
        if output["format"] == "csv":
            return read_written_csv(self.spark, folder, schema, output["header"])
        if output.get("parts"):
            return self._read_parts(output["parts"], schema)
        return self.spark.read.load(folder, output["format"], schema)

    def homes(self) -> set[str]:
        """Return this release's folder and those of its reused partitions, relative to ``path``."""
        roots = (
            root
            for output in self.outputs.values()
            for root in output.get("parts", {}).values()
        )
        return {self.home, *(root.partition("/")[0] for root in roots)}

    def _read_parts(
        self, partitions: Mapping[str, str], schema: StructType
    ) -> DataFrame:
        dfs = []
        for root in sorted(set(partitions.values())):
            base_path = f"{self.path}/{root}"
            folders = (
                f"{base_path}/{partition}"
                for partition in partitions
                if partitions[partition] == root
            )
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*folders)
            )
        return reduce(DataFrame.union, dfs).select(*schema.names)


class DraftRelease(Release):
    """An uncommitted release that is not yet visible to readers."""

    def add_report(
        self, name: str, df: DataFrame, order_by: Sequence[str | Column]
    ) -> None:
        """Add the ``line`` column as a text report sorted by ``order_by``."""
        sinks.write_report(df, self._declare(name, df.select("line"), "text"), order_by)

    def add_csv(self, name: str, df: DataFrame, *, header: bool = False) -> None:
        """Add the DataFrame as a CSV output."""
        sinks.write_csv(
            df, self._declare(name, df, "csv", header=header), header=header
        )

    def add_table(self, name: str, df: DataFrame) -> DataFrame:
        """Add the DataFrame as a Parquet table and return it as read from storage."""
        return sinks.write_table(df, self._declare(name, df, "parquet"))

    def add_tables(
        self,
        df: DataFrame,
        partition_col: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Add several Parquet tables in one pass and return all their rows as read from storage.

        ``partition_col`` holds each row's table name, and ``columns_by_table`` lists the columns
        that each table exposes.
        """
        root = f"{self.path}/{self.home}/by-{partition_col}"
        df.write.partitionBy(partition_col).parquet(root)
        for name, columns in columns_by_table.items():
            subdir = f"by-{partition_col}/{partition_col}={name}"
            storage.make_folder(
                self.spark, self._declare(name, df[list(columns)], "parquet", subdir)
            )
        return self.spark.read.schema(df.schema).parquet(root)

    def add_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        emptied: Collection[str] = (),
    ) -> DataFrame:
        """Add a Parquet table partitioned by ``partition_col`` and return the full table.

        Partitions present in ``df`` are replaced, as in a dynamic partition overwrite. Partition
        values in ``emptied`` lose their previous rows even if there are no new ones. All other
        partitions are reused from the current release without being copied.
        """
        folder = self._declare(name, df, "parquet")
        # Rebalance to write small partitions as one file each and split large ones across tasks.
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            folder
        )
        previous_partitions = {}
        if self.number:
            previous_output = open_release(
                self.spark, self.path, self.number - 1
            ).outputs.get(name, {})
            previous_partitions = {
                partition: root
                for partition, root in previous_output.get("parts", {}).items()
                if unquote(partition.partition("=")[2]) not in emptied
            }
        output = self.outputs[name]
        new_partitions = storage.list_entries(self.spark, folder, f"{partition_col}=*")
        output["parts"] = previous_partitions | dict.fromkeys(
            new_partitions, output["folder"]
        )
        return self.read(name)

    def add_model(self, name: str, model: PipelineModel) -> PipelineModel:
        """Add a fitted pipeline and return it reloaded from storage."""
        self.outputs[name] = {"folder": f"{self.home}/{name}", "format": "pipeline"}
        model.save(self.folder(name))
        return PipelineModel.load(self.folder(name))

    def _declare(
        self, name: str, df: DataFrame, file_format: str, subdir: str = "", **metadata
    ) -> str:
        folder = f"{self.home}/{subdir or name}"
        schema = df.schema.toNullable().toDDL()
        self.outputs[name] = {
            "folder": folder,
            "format": file_format,
            "schema": schema,
            **metadata,
        }
        return self.folder(name)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[DraftRelease]:
    """Yield a draft and commit it as the current release under ``path`` if the block succeeds."""
    number = max(list_release_numbers(spark, path), default=-1) + 1
    draft = DraftRelease(
        spark, path, number, f"release-{number}-{uuid.uuid4().hex[:12]}"
    )
    yield draft
    manifest = {"home": draft.home, "outputs": draft.outputs, "facts": draft.facts}
    storage.create_text(
        spark, _manifest_path(path, number), json.dumps(manifest, indent=2)
    )
    log.info("published %s in %s/%s", ", ".join(draft.outputs), path, draft.home)


def publish_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Publish a release with a single Parquet table and return the table as read from storage."""
    with publishing(df.sparkSession, path) as release:
        return release.add_table(name, df)


def list_release_numbers(spark: SparkSession, path: str) -> list[int]:
    """List the published release numbers in ascending order."""
    if not storage.exists(spark, f"{path}/manifests"):
        return []
    file_names = storage.list_entries(spark, f"{path}/manifests", "[0-9]*.json")
    return sorted(int(name.removesuffix(".json")) for name in file_names)


def open_release(spark: SparkSession, path: str, number: int | None = None) -> Release:
    """Open the release with the given number, defaulting to the current release."""
    release_numbers = list_release_numbers(spark, path)
    number = max(release_numbers, default=None) if number is None else number
    if number not in release_numbers:
        raise FileNotFoundError(f"{path} holds no such release")
    manifest = json.loads(storage.read_text(spark, _manifest_path(path, number)))
    return Release(spark, path, number, **manifest)


def superseded_folders(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """List the folders unused by the last ``keep`` releases, for a retention policy to delete."""
    retained_releases = [
        open_release(spark, path, number)
        for number in list_release_numbers(spark, path)[-keep:]
    ]
    active_folders = {
        folder for release in retained_releases for folder in release.homes()
    }
    return [
        f"{path}/{name}"
        for name in storage.list_entries(spark, path, "release-[0-9]*-*")
        if retained_releases
        and name not in active_folders
        and int(name.split("-")[1]) <= retained_releases[-1].number
    ]


def _manifest_path(path: str, number: int) -> str:
    return f"{path}/manifests/{number:08d}.json"
