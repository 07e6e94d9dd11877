"""Read text files as lines with their file ID and byte offset.

Spark splits a large file into blocks, but does not expose the offset of each line. Offsets are
computed during the scan: each task opens the file to find the offset of its block's first line,
then accumulates line lengths from there. Line contents are never shuffled or sent to Python.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from loanlens.operators.joins import fits_broadcast, lookup
from loanlens.sources.storage import checkpoint

_BYTE_ORDER_MARK = "\ufeff".encode()
_BLOCK = ["file_id", "file_size", "block"]
_PEEK_BYTES = 1 << 14

# Files that Arrow can open directly: on these file systems, and either uncompressed or gzipped.
_SEEKABLE_FILE_PATTERN = re.compile(
    r"(file|hdfs|s3a?|gs|abfss?):(?!.*\.(bz2|deflate|lz[4o]|snappy|zstd?|gzip)$)"
)


def scan_blocks(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line with its length in bytes and the file block it came from.

    Files are identified by path, so a corrected export must use a new file name.
    """
    return reader.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        (octet_length("value") + 1).cast("bigint").alias("n_bytes"),
        regexp_replace("value", r"\r\z", "").alias("line"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_path").alias("file_path"),
    )


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_id``, ``byte_offset``, ``line`` and ``file_path`` for every line in one scan.

    Files that Arrow cannot open are checkpointed first, and offsets are computed from that copy.
    """
    blocks = scan_blocks(spark.read, path)
    if not _can_look_into(blocks.inputFiles()):
        return with_byte_offsets(checkpoint(blocks))
    bom, peek_bytes = _BYTE_ORDER_MARK, _PEEK_BYTES

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_first_line_offset(uri: str, offset: int) -> int:
        fs, file_path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        if offset == 0:
            with fs.open_input_stream(file_path) as file:
                return len(bom) if file.read(len(bom)) == bom else 0
        with fs.open_input_file(file_path) as file:
            file.seek(offset)
            while (chunk := file.read(peek_bytes)) and b"\n" not in chunk:
                offset += len(chunk)
            return offset + chunk.index(b"\n") + 1

    return _select_with_offsets(
        _with_block_positions(blocks, find_first_line_offset), col("place.start")
    )


def drop_first_lines(blocks: DataFrame) -> DataFrame:
    """Drop the first line of each file from ``scan_blocks`` output, in a single pass."""
    return _with_block_positions(blocks).where(~_is_first_line())


def with_byte_offsets(blocks: DataFrame) -> DataFrame:
    """Like ``read_lines_with_offsets``, for checkpointed or micro-batch ``scan_blocks`` output.

    These inputs have fixed block boundaries, so each block starts where the preceding ones end.
    """
    block_offsets = checkpoint(_compute_block_offsets(blocks))
    positioned_df = lookup(
        _with_block_positions(blocks),
        block_offsets,
        _BLOCK,
        small=fits_broadcast(block_offsets),
    )
    return _select_with_offsets(positioned_df, col("start"))


def _can_look_into(files: list[str]) -> bool:
    if not files or not all(map(_SEEKABLE_FILE_PATTERN.match, files)):
        return False
    try:
        fs, file_path = FileSystem.from_uri(re.sub("^s3a:", "s3:", files[0]))
        return fs.get_file_info(file_path).is_file
    except (OSError, pa.ArrowException):
        return False


def _select_with_offsets(positioned_df: DataFrame, block_start: Column) -> DataFrame:
    offset = when(_is_first_line(), 0).otherwise(block_start + col("place.within"))
    return positioned_df.select(
        "file_id", offset.alias("byte_offset"), "line", "file_path"
    )


def _is_first_line() -> Column:
    return (col("block") == 0) & (col("place.within") == 0)


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute the offset of each block's first line. The window runs over one row per block."""
    block_sizes = blocks.groupBy(*_BLOCK).agg(F.sum("n_bytes").alias("n_bytes"))
    file_window = Window.partitionBy("file_id")
    preceding_bytes = F.sum("n_bytes").over(file_window.orderBy("block")) - col(
        "n_bytes"
    )
    # The reader strips the BOM, so infer it from the file size minus the total line length.
    # The difference is one byte smaller if the file has no trailing newline.
    missing_bytes = col("file_size") - F.sum("n_bytes").over(file_window)
    has_bom = missing_bytes.isin(len(_BYTE_ORDER_MARK) - 1, len(_BYTE_ORDER_MARK))
    start = preceding_bytes + has_bom.cast("int") * len(_BYTE_ORDER_MARK)
    return block_sizes.select(*_BLOCK, start.alias("start"))


def _with_block_positions(
    blocks: DataFrame, find_start: Callable[[str, int], int] | None = None
) -> DataFrame:
    """Add a ``place`` struct with the line's offset ``within`` its block and the block's ``start``.

    ``start`` is ``find_start(file_path, block)``, or 0 if no function is given.
    """

    def compute_positions(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        current_block, bytes_read, start = None, 0, 0
        for *numeric_columns, paths in batches:
            file_ids, block_ids, sizes = (
                column.to_numpy() for column in numeric_columns
            )
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (block_ids[1:] != block_ids[:-1])
                )
                + 1
            )
            offsets = np.cumsum(sizes) - sizes
            starts = np.empty_like(sizes)
            for first, end in zip([0, *boundaries], [*boundaries, len(sizes)]):
                if (file_ids[first], block_ids[first]) != current_block:
                    current_block = (file_ids[first], block_ids[first])
                    bytes_read = 0
                    start = (
                        find_start(paths[first].as_py(), int(block_ids[first]))
                        if find_start
                        else 0
                    )
                offsets[first:end] += bytes_read - offsets[first]
                starts[first:end] = start
                bytes_read = offsets[end - 1] + sizes[end - 1]
            yield pa.StructArray.from_arrays([offsets, starts], ["within", "start"])

    # The UDF depends on preceding rows, so mark it nondeterministic to prevent filter pushdown.
    position_udf = arrow_udf(
        compute_positions, "within long, start long"
    ).asNondeterministic()
    path = col("file_path") if find_start else lit("")
    return blocks.withColumn("place", position_udf("file_id", "block", "n_bytes", path))
