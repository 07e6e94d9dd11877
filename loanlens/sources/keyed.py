"""A keyed Parquet table whose upsert and lookup costs scale with the number of rows involved.

As in an LSM tree, the table consists of a few *sorted runs*: folders of files sorted by key, where
newer runs take precedence over older ones. Each upsert adds a run. Once enough recent runs
accumulate they are compacted, but only with runs of similar size, so a large table is not
rewritten until a comparable amount of data has changed.

Lookups skip data at two levels. Per-file key ranges prune files, and pushing the keys down to the
Parquet page index limits decoding to the matching pages of a few hundred rows each.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import IntegralType, StructType

from loanlens.functions.sql_text import quote_identifiers, quote_identifier
from loanlens.operators.joins import (
    broadcast_if_small,
    filter_by_keys,
    with_shuffle_hint,
    anti_join_keys,
)
from loanlens.sources import storage
from loanlens.sources.stored import VersionedTable

# Runs up to this size are scanned in full, without pruning.
SCAN_BYTES = 16 * 1024 * 1024

# Maximum number of lookup keys for file pruning and page pruning, respectively.
FILE_KEYS = 1_000_000
PAGE_KEYS = 4096

_WRITE_OPTIONS = {"maxRecordsPerFile": 1_000_000, "parquet.page.row.count.limit": 512}
_FILE_RANGES_SCHEMA = "name string, low bigint, high bigint"

# Longer IN lists are pushed down to Parquet only as a min/max range.
_MAX_PUSHDOWN_IN_VALUES = 10


class SortedRun(NamedTuple):
    """A folder with the latest row per key written by versions ``first`` through ``last``."""

    first: int
    last: int
    folder: str


class KeyedTable:
    """A table with one row per key, updated by versioned upserts. Null is a valid key.

    ``changes`` holds the rows written by each upsert. Committed data is immutable, and a failure at
    any point leaves the previous state readable. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        merge_runs: int = 8,
    ):
        self.changes = VersionedTable(
            spark, f"{path}/changes", schema, options=_WRITE_OPTIONS
        )
        self.spark, self.path, self.schema = spark, path, self.changes.schema
        self.key, self.merge_runs = list(key), merge_runs

    def upsert(self, rows: DataFrame, version: int) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as read from storage."""
        committed_df = self.changes.commit(rows.orderBy(*self.key), version)
        self._note_file_ranges(self._merge_recent(self.runs()))
        return committed_df

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._overlaid(
            [self._scan(run.folder) for run in self.runs()] or [self._scan()]
        )

    def lookup(
        self, keys_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest rows whose first key column, an integer, has a value in ``keys_df``.

        The result contains the key plus ``columns``, or all columns by default. ``keys_df`` may be
        evaluated more than once.
        """
        output_columns = self.schema.names if columns is None else [*self.key, *columns]
        keys_df = keys_df.toDF(self.key[0]).dropna().distinct()
        runs = self.runs()
        large_runs = [run for run in runs if self._size(run) > SCAN_BYTES]
        sorted_keys = _collect_keys_if_small(keys_df) if large_runs else None
        run_dfs = []
        for run in runs:
            if run in large_runs and sorted_keys is not None:
                # Checkpoint so the large predicate does not propagate through the caller's plan.
                run_dfs.append(
                    storage.checkpoint(
                        self.rows_near(run, sorted_keys).select(*output_columns)
                    )
                )
            else:
                run_dfs.append(
                    self._scan(run.folder).selectExpr(
                        *quote_identifiers(output_columns)
                    )
                )
        if not large_runs:
            latest_df = self._overlaid(
                run_dfs or [self._scan().selectExpr(*quote_identifiers(output_columns))]
            )
            return latest_df.join(
                broadcast_if_small(keys_df) if run_dfs else with_shuffle_hint(keys_df),
                self.key[0],
                "left_semi",
            )
        return self._newest(filter_by_keys(_union_with_run_index(run_dfs), keys_df))

    def rows_near(self, run: SortedRun, sorted_keys: np.ndarray) -> DataFrame:
        """Scan a run with pruning on ``sorted_keys``. The result may also contain other keys."""
        paths = [run.folder]
        if storage.is_complete(self.spark, self._ranges_folder(run)):
            ranges_df = self.spark.read.schema(_FILE_RANGES_SCHEMA).parquet(
                self._ranges_folder(run)
            )
            file_names, min_keys, max_keys = (
                column.to_numpy() for column in ranges_df.toArrow().columns
            )
            has_key_in_range = np.searchsorted(sorted_keys, min_keys) < np.searchsorted(
                sorted_keys, max_keys, "right"
            )
            paths = [f"{run.folder}/{name}" for name in file_names[has_key_in_range]]
        if not len(sorted_keys):
            return self._scan()
        df = self._scan(*paths)
        return (
            df
            if len(sorted_keys) > PAGE_KEYS
            else df.where(_build_in_predicate(self.key[0], sorted_keys))
        )

    def runs(self) -> list[SortedRun]:
        """Return the table's active runs, oldest first."""
        version_ranges = (
            name.split("-")
            for name in storage.list_entries(self.spark, f"{self.path}/merged")
        )
        merged_runs = {
            int(last): self._merged_run(int(first), int(last))
            for first, last in version_ranges
        }
        runs = []
        for version in reversed(self.changes.versions()):
            if runs and version >= runs[-1].first:
                continue
            runs.append(SortedRun(version, version, self.changes.folder(version)))
            if version in merged_runs and storage.is_complete(
                self.spark, merged_runs[version].folder
            ):
                runs[-1] = merged_runs[version]
        return runs[::-1]

    def superseded_folders(self) -> list[str]:
        """List the folders that new reads no longer need and a retention policy can delete."""
        active_folders = set()
        for run in self.runs():
            active_folders |= {
                run.folder,
                self._ranges_folder(run),
                self.changes.folder(run.last),
            }
        folders = (
            f"{self.path}/{subdir}/{name}"
            for subdir in ("changes", "merged", "ranges")
            for name in storage.list_entries(self.spark, f"{self.path}/{subdir}")
        )
        return [
            folder
            for folder in folders
            if folder not in active_folders and storage.is_complete(self.spark, folder)
        ]

    def _merge_recent(self, runs: list[SortedRun]) -> SortedRun:
        """Compact recent runs if none exceeds half their total size, and return the latest run.

        Each compaction at least doubles the size of a row's run, which bounds write amplification.
        """
        if len(runs) < self.merge_runs or runs[-1].first < runs[-1].last:
            return runs[-1]
        sizes = [self._size(run) for run in runs]
        for start in range(len(runs) - self.merge_runs + 1):
            if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                merged_run = self._merged_run(runs[start].first, runs[-1].last)
                latest_df = self._newest(
                    _union_with_run_index(
                        [self._scan(run.folder) for run in runs[start:]]
                    )
                )
                writer = latest_df.orderBy(*self.key).write.options(
                    **_WRITE_OPTIONS, **storage.SUCCESS_MARKER_OPTIONS
                )
                writer.parquet(merged_run.folder, mode="overwrite")
                return merged_run
        return runs[-1]

    def _note_file_ranges(self, run: SortedRun) -> None:
        key_name = self.key[0]
        folder = self._ranges_folder(run)
        if not isinstance(self.schema[key_name].dataType, IntegralType):
            return
        if self._size(run) > SCAN_BYTES and not storage.is_complete(self.spark, folder):
            by_file = self._scan(run.folder).groupBy(
                col("_metadata.file_name").alias("name")
            )
            key = col(key_name).cast("bigint")
            ranges_df = by_file.agg(
                F.min(key).alias("low"), F.max(key).alias("high")
            ).dropna()
            ranges_df.write.options(**storage.SUCCESS_MARKER_OPTIONS).parquet(
                folder, mode="overwrite"
            )

    def _overlaid(self, run_dfs: list[DataFrame]) -> DataFrame:
        """Apply later runs as upserts to the base run, which is the largest, without sorting it."""
        base_df, *delta_dfs = run_dfs
        if not delta_dfs:
            return base_df
        updates_df = (
            delta_dfs[0]
            if len(delta_dfs) == 1
            else self._newest(_union_with_run_index(delta_dfs))
        )
        updated_keys_df = reduce(DataFrame.union, delta_dfs).select(*self.key)
        return anti_join_keys(base_df, updated_keys_df).unionByName(updates_df)

    def _newest(self, indexed_df: DataFrame) -> DataFrame:
        """Keep the latest row per key. Windows are small, as a key has at most one row per run."""
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_run"))
        )
        return (
            indexed_df.withColumn("_age", recency_rank)
            .where("_age = 1")
            .drop("_run", "_age")
        )

    def _scan(self, *paths: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _size(self, run: SortedRun) -> int:
        return storage.size(self.spark, run.folder)

    def _merged_run(self, first: int, last: int) -> SortedRun:
        return SortedRun(first, last, f"{self.path}/merged/{first}-{last}")

    def _ranges_folder(self, run: SortedRun) -> str:
        return f"{self.path}/ranges/{run.first}-{run.last}"


def _union_with_run_index(run_dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union, (df.withColumn("_run", lit(i)) for i, df in enumerate(run_dfs))
    )


def _collect_keys_if_small(keys_df: DataFrame) -> np.ndarray | None:
    """Collect and sort the keys, or return None without collecting if they exceed ``FILE_KEYS``."""
    return (
        np.sort(keys_df.toArrow()[0].to_numpy())
        if keys_df.count() <= FILE_KEYS
        else None
    )


def _build_in_predicate(name: str, keys: np.ndarray) -> str:
    """Build a SQL predicate with one IN list to filter rows and short IN lists to prune pages."""

    def build_in_list(values: np.ndarray) -> str:
        return f"{quote_identifier(name)} IN ({', '.join(map(str, values.tolist()))})"

    def build_or_tree(values: np.ndarray) -> str:
        if len(values) <= _MAX_PUSHDOWN_IN_VALUES:
            return build_in_list(values)
        return f"({' OR '.join(map(build_or_tree, np.array_split(values, 2)))})"

    return f"{build_in_list(keys)} AND {build_or_tree(keys)}"
