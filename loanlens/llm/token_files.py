"""Read and write token ids as Huffman-coded binary blocks, in document order.

A token file folder contains three Parquet tables, all written by Spark:

* ``blocks``: one bit stream of whole documents per row, with the bit offset of every ``stride``-th
  id. Blocks can be decoded independently. Each file is one shard, and sorting the files by name
  gives the documents in order.
* ``code``: the frequency and code length of every id that occurs. The Huffman code is canonical,
  so the lengths fully define it.
* ``shards``: the starting token offset of each shard. It is written last and marks the folder as
  complete.

Texts are tokenized once, in their input partitions. Only the token ids are shuffled, and only once.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens.llm.common.huffman import CanonicalCode, code_lengths
from loanlens.llm.common.tokenizing import TextEncoder
from loanlens.llm.common.words import to_list_array, chunk_slices, counts_to_offsets
from loanlens.operators.joins import fits_broadcast, lookup
from loanlens.operators.ordered import SortedSlices
from loanlens.sources import storage
from loanlens.sources.frames import as_schema, create_local_df

_BLOCKS_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<int>,"
    " stride int, checkpoints array<long>, payload binary"
)
_CODE_SCHEMA = "id int, n long, n_bits int"
_SHARDS_SCHEMA = "shard int, shard_start long, n_tokens long"

_TEXT_CHUNK_BYTES = 1 << 22
# Keep row groups small: these rows are large, and readers load a whole row group into memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 4,
}


@dataclass(frozen=True)
class TokenFileLayout:
    """Storage layout settings. Shard and block sizes are soft limits, as documents are never split.

    Code lengths are capped at ``max_bits``, so the decoding table has at most ``2 ** max_bits``
    entries.
    """

    max_bits: int = 20
    stride: int = 256
    block_tokens: int = 1 << 18
    shard_tokens: int = 1 << 24

    def __post_init__(self) -> None:
        if min(self.stride, self.block_tokens, self.shard_tokens) < 1:
            raise ValueError("strides, blocks and shards must hold one id at least")


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a complete token file folder. Each block has a global token offset, ``start``."""

    blocks: DataFrame
    code: CanonicalCode

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenFiles":
        """Load the Huffman code and compute block offsets. Raise if the folder is incomplete."""
        if not storage.is_complete(spark, f"{folder}/shards"):
            raise FileNotFoundError(f"{folder} holds no complete token files")
        code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{folder}/code").toArrow()
        ids = code_table["id"].to_numpy()
        lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
        lengths[ids] = code_table["n_bits"].to_numpy()
        shards = (
            spark.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{folder}/shards")
            .drop("n_tokens")
        )
        blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
        joined = lookup(blocks, shards, ["shard"], small=fits_broadcast(shards))
        start = col("shard_start") + col("offset")
        return cls(joined.withColumn("start", start), CanonicalCode(lengths))

    def documents(self) -> DataFrame:
        """Return the ``doc_id``, global token offset ``start`` and ``ids`` of every document."""
        return self._per_document(
            "ids array<int>", lambda ids, lengths: [to_list_array(ids, lengths)]
        )

    def checksums(self) -> DataFrame:
        """Like ``documents``, but return ``n_tokens`` and ``ids_crc32`` instead of ``ids``.

        ``ids_crc32`` is the CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
        """

        def compute_checksums(ids: np.ndarray, lengths: np.ndarray) -> list:
            ids_per_doc = np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1])
            return [lengths, pa.array(map(zlib.crc32, ids_per_doc), pa.int64())]

        return self._per_document("n_tokens long, ids_crc32 long", compute_checksums)

    def window(self, first: int, end: int) -> DataFrame:
        """Return the ids at positions ``[first, end)``, as ``start`` and ``ids`` per block.

        Decoding begins at the last checkpoint before ``first``, so its cost scales with the window
        size.
        """
        code = self.code

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                low, high = np.clip(
                    [first - block["start"], end - block["start"]], 0, None
                )
                ids = _decode_block(code, block, low, min(high, block["n_tokens"]))
                columns = [
                    [block["start"] + low],
                    to_list_array(ids, np.array([len(ids)])),
                ]
                yield pa.record_batch(columns, ["start", "ids"])

        start = col("start")
        n_tokens = col("n_tokens")
        overlaps = greatest(start, lit(first)) < least(start + n_tokens, lit(end))
        return self.blocks.where(overlaps).mapInArrow(
            decode, "start long, ids array<int>"
        )

    def _per_document(
        self, fields: str, build_columns: Callable[..., list]
    ) -> DataFrame:
        """Decode the blocks into one row per document.

        ``build_columns`` computes ``fields`` from a block's token ids and document lengths.
        """
        code = self.code
        schema = as_schema(f"doc_id long, start long, {fields}")

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                lengths = np.array(block["doc_lengths"], np.int64)
                columns = build_columns(
                    _decode_block(code, block, 0, block["n_tokens"]), lengths
                )
                doc_ids = pa.array(block["doc_ids"], pa.int64())
                starts = block["start"] + counts_to_offsets(lengths)[:-1]
                yield pa.record_batch([doc_ids, starts, *columns], schema.names)

        return self.blocks.mapInArrow(decode, schema)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Tokenize each ``text``, append ``end_id``, and write to a new folder in ``doc_id`` order.

    ``tokenizer_file`` is the JSON file of a ``tokenizers`` tokenizer and is only read on the
    driver. Texts are never truncated, and a null or empty text produces only ``end_id``. Every row
    is a document: null ``doc_id`` values sort last, and rows with the same ``doc_id`` are ordered
    by a hash of their token ids. Empty input produces a complete folder with no blocks. All other
    columns are ignored.
    """
    spark = docs.sparkSession
    if storage.count_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    if end_id < 0:
        raise ValueError("the end id cannot be negative")
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    vocab_size = max(encoder.n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)

    tokens = _tokenize_documents(docs, encoder, end_id, id_dtype)
    counts = _count_ids(tokens, vocab_size, id_dtype)
    code = CanonicalCode(code_lengths(counts, layout.max_bits))
    used_ids = np.flatnonzero(counts)
    code_rows = zip(
        used_ids.tolist(), counts[used_ids].tolist(), code.lengths[used_ids].tolist()
    )
    create_local_df(spark, code_rows, _CODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/code"
    )

    sort_keys = asc_nulls_last("doc_id"), "digest", "row"
    n_shards = _choose_shard_count(spark, int(counts.sum()), layout)
    sorted_tokens = tokens.repartitionByRange(
        n_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    writer = _encode_blocks(sorted_tokens, code, id_dtype, layout).write.options(
        **_SMALL_ROW_GROUP_OPTIONS
    )
    writer.option("maxRecordsPerFile", 0).parquet(
        f"{folder}/blocks", compression="none"
    )
    _write_shard_starts(spark, folder)
    return TokenFiles.open(spark, folder)


def _tokenize_documents(
    docs: DataFrame, encoder: TextEncoder, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize the documents and stage ``doc_id`` and binary ``ids`` as Parquet.

    The ``digest`` and ``row`` columns are tie-breakers for duplicate ``doc_id`` values.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _TEXT_CHUNK_BYTES):
                ids, counts = broadcast_encoder.value.encode(batch["text"][chunk])
                terminated_ids = np.insert(
                    ids.astype(id_dtype), np.cumsum(counts), end_id
                )
                byte_offsets = (
                    counts_to_offsets(counts + 1) * id_dtype.itemsize
                ).astype(np.int32)
                buffers = [
                    None,
                    pa.py_buffer(byte_offsets),
                    pa.py_buffer(terminated_ids),
                ]
                packed = pa.Array.from_buffers(pa.binary(), len(counts), buffers)
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "ids": packed})
                pa.default_memory_pool().release_unused()

    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text)
    tokens = texts.mapInArrow(tokenize, "doc_id long, ids binary").withColumns(
        {"digest": xxhash64("ids"), "row": monotonically_increasing_id()}
    )
    return storage.stage_as_parquet(
        tokens, "token-ids", compression="zstd", **_SMALL_ROW_GROUP_OPTIONS
    )


def _count_ids(tokens: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    """Count each token id across all documents. Each task pre-aggregates to one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["ids"]):
                ids = np.frombuffer(b"".join(batch["ids"][chunk].to_pylist()), id_dtype)
                local_counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "n": local_counts[local_counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _choose_shard_count(
    spark: SparkSession, n_tokens: int, layout: TokenFileLayout
) -> int:
    """Choose enough shards to meet the target size, or more if that gives idle cores full blocks."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_tokens // layout.block_tokens
    )
    return max(math.ceil(n_tokens / layout.shard_tokens), parallelism, 1)


def _encode_blocks(
    tokens: DataFrame, code: CanonicalCode, id_dtype: np.dtype, layout: TokenFileLayout
) -> DataFrame:
    """Encode each sorted partition as one shard. A block's ``offset`` is relative to its shard."""
    schema = to_arrow_schema(as_schema(_BLOCKS_SCHEMA))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for block_docs in _group_into_blocks(
            _iter_rows(batches), layout.block_tokens * id_dtype.itemsize
        ):
            ids = np.frombuffer(b"".join(doc["ids"] for doc in block_docs), id_dtype)
            payload, checkpoints = code.encode(ids, layout.stride)
            block = {
                "shard": block_docs[0]["shard"],
                "offset": offset,
                "n_tokens": len(ids),
                "doc_ids": [doc["doc_id"] for doc in block_docs],
                "doc_lengths": [
                    len(doc["ids"]) // id_dtype.itemsize for doc in block_docs
                ],
                "stride": layout.stride,
                "checkpoints": checkpoints.astype(np.int64),
                "payload": payload,
            }
            yield pa.RecordBatch.from_pylist([block], schema)
            offset += len(ids)

    sharded = tokens.select(spark_partition_id().alias("shard"), "doc_id", "ids")
    return sharded.mapInArrow(encode, _BLOCKS_SCHEMA)


def _group_into_blocks(docs: Iterator[dict], target_bytes: int) -> Iterator[list[dict]]:
    block_docs, size = [], 0
    for doc in docs:
        block_docs.append(doc)
        size += len(doc["ids"])
        if size >= target_bytes:
            yield block_docs
            block_docs, size = [], 0
    if block_docs:
        yield block_docs


def _write_shard_starts(spark: SparkSession, folder: str) -> None:
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    totals = SortedSlices.of(sizes, [], ["shard"]).running_totals("n_tokens")
    starts = totals.selectExpr(
        "shard", "n_tokens_so_far - n_tokens AS shard_start", "n_tokens"
    )
    starts.write.options(**storage.SUCCESS_MARKER_OPTIONS).parquet(f"{folder}/shards")


def _decode_block(code: CanonicalCode, block: dict, first: int, end: int) -> np.ndarray:
    """Decode the ids at positions ``[first, end)`` within a block."""
    stride = block["stride"]
    first_checkpoint = first // stride
    checkpoints = np.array(
        block["checkpoints"][first_checkpoint : math.ceil(end / stride)]
    )
    ids = code.decode(
        block["payload"], checkpoints, stride, end - first_checkpoint * stride
    )
    return ids[first % stride :]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), 16):
            yield from batch.slice(offset, 16).to_pylist()
