"""Importance resampling towards a target distribution (Xie et al., 2023).

Unigrams and bigrams are hashed into buckets and counted in the corpus and in the target. The log
ratio of the two distributions gives an array of importance weights, which is used to score every
document without a shuffle. Gumbel top-k sampling then selects documents without replacement. The
cutoff is found by quickselect, so only the selected rows are ever sorted.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    substring,
)

from loanlens.llm.common.joins import semi_join
from loanlens.llm.common.selection import key_at_most, kth_smallest
from loanlens.llm.common.words import (
    LETTERS_AND_DIGITS,
    Words,
    to_byte_buffer,
    chunk_slices,
    apply_text_udf,
)
from loanlens.operators.ordered import with_rank
from loanlens.sources.storage import stage_as_parquet

# Weights and scores are natural logs in fixed point (integer thousandths), so that sums are exact.
_SCALE = 1000

# Order by score descending (shortfall is the negated score), then by id, then by row position.
_SORT_KEY = ("shortfall", "doc_id", "row")

# Per-byte lookup table for the CRC-32 register. The checksum is the bitwise NOT of the register.
_UINT32_MASK = 0xFFFFFFFF
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), _UINT32_MASK) for byte in range(256)], np.uint32
)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of up to ``max_words`` words, hashed into buckets with CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.max_words, self.n_buckets) < 1:
            raise ValueError("features need one word and one bucket at least")

    def buckets(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the first word index and the bucket of every n-gram."""
        registers = np.full(len(words.start), _UINT32_MASK, np.uint32)
        for offset in range(self.max_words):
            start = words.start[offset:]
            end = words.end[offset:]
            registers = _update_crc_registers(
                registers[: len(start)], words.data, start, end
            )
            ngram_starts = words.window_starts(offset + 1)
            yield ngram_starts, ~registers[ngram_starts] % self.n_buckets
            registers = _crc_step(registers, ord(" "))


@dataclass(frozen=True)
class ImportanceWeights:
    """The scaled log ratio of target to corpus probability for each bucket of ``features``."""

    features: HashedNgrams
    values: np.ndarray

    def weigh(self, texts: pa.Array) -> dict:
        """Return ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio) per text."""
        words = _split_words(texts)
        text_idx = words.owners()
        n_features, total = np.zeros((2, len(texts)), np.int64)
        for starts, buckets in self.features.buckets(words):
            n_features += np.bincount(text_idx[starts], minlength=len(texts))
            total += np.bincount(
                text_idx[starts], self.values[buckets], len(texts)
            ).astype(np.int64)
        weight = total // np.maximum(n_features, 1)
        return {"n_words": words.counts, "n_features": n_features, "weight": weight}


def fit_importance_weights(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceWeights:
    """Fit weights from the feature counts of ``text`` in both tables, with add-one smoothing.

    Duplicate rows and features are counted every time, and null texts have no features. An empty
    table gives a uniform distribution. Other columns are ignored, regardless of their names.
    """
    corpus_counts, target_counts = (
        (_count_buckets(df, features) + 1).tolist() for df in (docs, target)
    )
    corpus_total = float(sum(corpus_counts))
    target_total = float(sum(target_counts))
    log_ratios = [
        math.floor(
            _SCALE
            * math.log(target_count * corpus_total / (corpus_count * target_total))
        )
        for corpus_count, target_count in zip(corpus_counts, target_counts)
    ]
    return ImportanceWeights(features, np.array(log_ratios))


def resample(
    docs: DataFrame,
    weights: ImportanceWeights,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank`` per row.

    ``score`` is the weight plus Gumbel noise that depends only on ``seed`` and the id. Of the rows
    with at least ``min_words`` words, the top ``percent`` by score are sampled, with the count
    rounded down and ties broken by the smaller id. Texts are never truncated; a null or empty text
    has weight 0. Duplicate rows are ranked separately. A row with a null id has a null score and is
    never sampled. Empty input gives empty output, and other columns are ignored, regardless of
    their names.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    text_stats = apply_text_udf(
        weights.weigh, "n_words long, n_features long, weight long"
    )
    scores = docs.select("doc_id", text_stats.alias("weighed")).select(
        "doc_id", "weighed.*"
    )
    score = col("weight") + _gumbel_noise(seed)
    scores = scores.withColumns({"score": score, "row": monotonically_increasing_id()})
    scores = stage_as_parquet(scores, "importance-scores").withColumn(
        "shortfall", -col("score")
    )

    is_eligible = (col("n_words") >= min_words) & col("doc_id").isNotNull()
    sample_size = percent * scores.where(is_eligible).count() // 100
    is_sampled = lit(False)
    if sample_size:
        is_sampled = is_eligible & key_at_most(
            _SORT_KEY,
            kth_smallest(scores.where(is_eligible), _SORT_KEY, sample_size, seed),
        )
    sampled = with_rank(scores.where(is_sampled), _SORT_KEY)
    all_rows = sampled.unionByName(scores.where(~is_sampled), allowMissingColumns=True)
    return all_rows.select("doc_id", "n_features", "weight", "score", "rank")


def select_sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the rows, with all columns, whose id has a rank in the output of ``resample``."""
    sampled_ids = stage_as_parquet(
        sample.where(col("rank").isNotNull()).select("doc_id"), "drawn-ids"
    )
    return semi_join(docs, sampled_ids, docs["doc_id"])


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_SCALE * log(-log(uniform)))


def _count_buckets(df: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count features per bucket. Each task pre-aggregates, emitting at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                for _, buckets in features.buckets(_split_words(batch["text"][chunk])):
                    histogram += np.bincount(buckets, minlength=len(histogram))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(histogram), "n": histogram[histogram > 0]}
        )

    texts = df.select(make_valid_utf8("text").alias("text")).dropna()
    partial_counts = texts.mapInArrow(count_partition, "bucket long, n long")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _split_words(texts: pa.Array) -> Words:
    """Split into words. Unlike ``split_normalized_words``, keep typographic punctuation in them."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    boundaries = np.flatnonzero(np.diff(LETTERS_AND_DIGITS.take(data), prepend=False))
    start = boundaries[0::2].copy()
    end = boundaries[1::2].copy()
    return Words(data, start, end, np.searchsorted(start, offsets))


def _update_crc_registers(
    registers: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return each CRC register updated with its word, byte by byte and vectorised across words."""
    lengths = np.minimum(end - start, _LONG_WORD_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    sorted_registers = registers[order]
    position = start[order]
    for n_done in np.cumsum(np.bincount(lengths))[:-1]:
        sorted_registers[n_done:] = _crc_step(
            sorted_registers[n_done:], data.take(position[n_done:])
        )
        position[n_done:] += 1
    registers = np.empty_like(sorted_registers)
    registers[order] = sorted_registers
    for word_idx in np.flatnonzero(end - start > _LONG_WORD_BYTES):
        remaining = data[start[word_idx] + _LONG_WORD_BYTES : end[word_idx]]
        registers[word_idx] = (
            zlib.crc32(remaining, int(~registers[word_idx])) ^ _UINT32_MASK
        )
    return registers


def _crc_step(registers: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ byte) ^ (registers >> 8)
