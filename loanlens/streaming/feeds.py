"""Read input directories as file streams and run a job on their micro-batches."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from loanlens.schema import TABLES
from loanlens.sources import storage
from loanlens.sources.csv_files import parse_csv, scan_csv
from loanlens.sources.tables import find_table
from loanlens.sources.text_files import scan_blocks, with_byte_offsets

BatchHandler = Callable[[DataFrame, int], object]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Every batch has to read the stored tables, so use large batches to amortise that over a backlog.
_BATCH_BYTES_PER_CORE = 1024**3
_MIN_CORES = 64


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size limits for a streaming job.

    Without ``every``, the job processes the available files and stops; with an interval such as
    ``1 minute``, it runs until stopped. Batches are limited by ``max_files`` if set, otherwise by
    ``max_bytes``. If neither is set, the batch size scales with the cluster's core count.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int | None = None


class InputStreams:
    """The input streams of one job, checkpointed under ``output``.

    A CSV record can span lines and even tasks, so it cannot be parsed row by row in a stream.
    Instead, a separate landing query parses each batch of CSV files with the batch jobs' parser
    and writes Parquet, which the job then streams. Landing is at-least-once: a batch replayed
    after a restart is written twice, but every job that reads these tables deduplicates its input.
    """

    def __init__(
        self, spark: SparkSession, source: str, output: str, pace: TriggerConfig
    ):
        self.spark = spark
        self.source = source
        self.output = output
        self.pace = pace
        self._landings: list[tuple[DataFrame, BatchHandler, str]] = []

    def read(self, name: str) -> DataFrame:
        """Stream a table with its declared schema. ``loan_lines`` needs ``with_line_offsets``."""
        table = find_table(self.spark, self.source, name)
        schema = TABLES[name]
        path = table.path
        if storage.is_file(self.spark, path):
            # The file source requires a directory or a glob, so turn a single file into a glob.
            path = re.sub(r"([^/])$", r"[\1]", path)
        if table.is_parquet:
            return self._reader().schema(schema).parquet(path)
        if name == "loan_lines":
            return scan_blocks(self._reader(), path)
        landing_path = f"{self.output}/landed/{name}"
        storage.make_folder(self.spark, f"{landing_path}/records")
        write_batch = partial(_write_landing_batch, schema, f"{landing_path}/records")
        self._landings.append(
            (scan_csv(self._reader(), path), write_batch, landing_path)
        )
        return self._reader().schema(schema).parquet(f"{landing_path}/records")

    def run(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler(batch, batch_id)`` on each micro-batch of a stream derived from ``read``.

        After a restart the last batch is replayed with the same ID, so ``handler`` must commit its
        results under that ID to get exactly-once semantics.
        """
        with ExitStack() as stack:
            queries = []
            for stage in [*self._landings, (stream, handler, self.output)]:
                queries.append(self._start(*stage))
                stack.callback(queries[-1].stop)
                if not self.pace.every:
                    queries[-1].awaitTermination()
            # Stop all queries as soon as one of them terminates or fails.
            while not any(query.awaitTermination(1) for query in queries):
                continue

    def _reader(self) -> DataStreamReader:
        # By default, the file source ignores files over a week older than the newest one seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.pace.max_files:
            return reader.option("maxFilesPerTrigger", self.pace.max_files)
        cores = max(self.spark.sparkContext.defaultParallelism, _MIN_CORES)
        max_bytes = self.pace.max_bytes or cores * _BATCH_BYTES_PER_CORE
        return reader.option("maxBytesPerTrigger", max_bytes)

    def _start(
        self, stream: DataFrame, handler: BatchHandler, folder: str
    ) -> StreamingQuery:
        def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
            # State is only committed if the whole batch is computed, so materialize it even when
            # ``handler`` skips a replayed batch. Caching also avoids rereading the source files.
            batch.persist()
            try:
                batch.count()
                handler(batch, batch_id)
            finally:
                batch.unpersist()

        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(
            materialize_and_process
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{folder}/progress"
            )


def with_line_offsets(batch: DataFrame) -> DataFrame:
    """Return a ``loan_lines`` batch with ``byte_offset`` and ``file_path`` (null unless text)."""
    if "byte_offset" in batch.columns:
        return batch.withColumn("file_path", lit(None).cast("string"))
    return with_byte_offsets(batch)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit each key once, in its first batch. Rows that share a key must be exact duplicates.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. A key is new as long as it has appeared in only one batch.
    """
    value_columns = [name for name in stream.columns if name not in key]
    aggregated_df = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*key)
        .agg(
            *(first(name).alias(name) for name in value_columns),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
    )
    return aggregated_df.where("_is_new").select(*stream.columns)


def _write_landing_batch(
    schema: StructType, folder: str, lines: DataFrame, _number: int
) -> None:
    parse_csv(lines, schema).write.parquet(folder, mode="append")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is configured, as keys are never evicted."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
