"""Quality grading using cumulative-link ordinal regression over hashed text features.

All grades share one weight per hashed feature and differ only in their ordered thresholds. Each
text therefore has a single latent score, which determines both its expected grade and its
probability of reaching a given minimum grade.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from loanlens.llm.common.samples import join_labelled_texts, sample_labels
from loanlens.llm.common.words import (
    Words,
    to_list_array,
    apply_text_udf,
    mix64,
    window_hashes,
)
from loanlens.llm.learning.linear import (
    OrdinalModel,
    SparseRows,
    fit_ordinal,
    fit_ordinal_from_sums,
    ordinal_sums,
)
from loanlens.sources.storage import checkpoint

# Approximate limit on the feature values one process holds in memory during training.
MAX_IN_MEMORY_CELLS = 4_000_000

_FEATURE_HASH_BITS = 16


def _byte_shape(byte: int) -> int:
    char = chr(byte)
    if byte > 127 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


# Word shape lookup table: lowercase and non-ASCII map to "a", uppercase to "A" and digits to "0".
_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model and the grades seen in training, in ascending order."""

    grades: np.ndarray
    regression: OrdinalModel

    def grade(self, texts: pa.Array, min_grade: float) -> dict:
        """Predict ``expected_grade`` and ``tail_probability``, i.e. P(grade >= ``min_grade``)."""
        if not len(self.grades):
            return {
                "expected_grade": pa.nulls(len(texts)),
                "tail_probability": np.ones(len(texts)),
            }
        tail_probs = self.regression.tails(hashed_features(texts))
        padded_probs = np.pad(
            tail_probs, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0))
        )
        return {
            "expected_grade": self.grades[0] + tail_probs @ np.diff(self.grades),
            "tail_probability": padded_probs[
                :, np.searchsorted(self.grades, min_grade)
            ],
        }


def hashed_features(texts: pa.Array) -> SparseRows:
    """Extract sparse hashed features from each text.

    Features are the square-root frequencies of words, word shapes and each type of repetition,
    plus the binned text length and binned fraction of repeated word trigrams.
    """
    words = Words.of(texts)
    doc_indices = words.owners()
    n_words = np.maximum(words.counts, 1)
    hashes = Words(
        _lowercase_bytes(words.data), words.start, words.end, words.offsets
    ).hashes()
    shapes = Words(_BYTE_SHAPES.take(words.data), words.start, words.end, words.offsets)
    affix_len = np.minimum(words.end - words.start, 2)
    shape_codes = shapes.read(words.start, affix_len) << np.uint64(16) | shapes.read(
        words.end - affix_len, affix_len
    )
    starts = words.window_starts(3)
    trigrams = window_hashes(hashes, 3)[starts] + doc_indices[starts].astype(np.uint64)
    repeated_trigram_rows = doc_indices[
        starts[pd.Series(trigrams).duplicated().to_numpy()]
    ]
    repeated_word_rows = doc_indices[1:][
        (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    count_features = [
        (doc_indices, hashes),
        (doc_indices, shape_codes),
        (repeated_trigram_rows, 0),
        (repeated_word_rows, 0),
    ]
    keys = [
        rows << _FEATURE_HASH_BITS | _feature_indices(namespace, x)
        for namespace, (rows, x) in enumerate(count_features)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> _FEATURE_HASH_BITS
    all_rows = np.arange(len(texts))
    binned_features = [
        np.log2(words.counts + 1),
        5 * np.bincount(repeated_trigram_rows, minlength=len(texts)) / n_words,
    ]
    return SparseRows(
        len(texts),
        np.concatenate([rows, *(all_rows for _ in binned_features)]),
        np.concatenate(
            [
                keys % (1 << _FEATURE_HASH_BITS),
                *(
                    _feature_indices(namespace, x)
                    for namespace, x in enumerate(binned_features, len(count_features))
                ),
            ]
        ),
        np.concatenate(
            [
                np.sqrt(counts / n_words[rows]),
                *(np.full(len(texts), 0.3) for _ in binned_features),
            ]
        ),
    )


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = 5000, penalty: float = 0.1
) -> QualityModel:
    """Train on the full texts of up to ``max_examples`` ratings (``doc_id`` and ``grade``).

    Grades are numeric, and higher is better. Null and NaN grades are ignored, and a document with
    multiple ratings uses the highest. Training runs on the Spark driver for up to
    ``MAX_IN_MEMORY_CELLS`` feature values. Larger datasets stay on the executors, which aggregate
    the gradient of the same likelihood at each iteration.
    """

    def extract_features(texts: pa.Array) -> dict:
        matrix = hashed_features(texts)
        order = np.argsort(matrix.row, kind="stable")
        row_sizes = np.bincount(matrix.row)
        return {
            "slots": to_list_array(matrix.column[order], row_sizes),
            "values": to_list_array(matrix.value[order].astype(np.float32), row_sizes),
        }

    labels = ratings.select("doc_id", col("grade").cast("double").alias("label"))
    examples = join_labelled_texts(docs, sample_labels(labels, max_examples))
    features = apply_text_udf(
        extract_features, "slots array<int>, values array<float>"
    ).alias("features")
    featurized = examples.select("doc_id", "label", features).select(
        "doc_id", "label", "features.*"
    )
    featurized = checkpoint(featurized)
    cells_by_grade = dict(
        featurized.groupBy("label").agg(F.sum(size("slots"))).collect()
    )
    grades = np.array(sorted(cells_by_grade))
    n_shards = sum(cells_by_grade.values()) // MAX_IN_MEMORY_CELLS + 1
    shape = len(grades), 1 << _FEATURE_HASH_BITS
    if n_shards == 1:
        feature_matrix, levels = _to_features_and_levels(
            featurized.toArrow().sort_by("doc_id"), grades
        )
        return QualityModel(
            grades, fit_ordinal(feature_matrix, levels, *shape, penalty)
        )
    compute_sums = partial(
        _aggregate_ordinal_sums,
        checkpoint(featurized.repartition(n_shards, "doc_id")),
        grades,
    )
    return QualityModel(grades, fit_ordinal_from_sums(compute_sums, *shape, penalty))


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    A document is kept if its probability of reaching ``min_grade`` is at least ``min_probability``.
    Rows are scored independently, texts are never truncated, and null text is treated as empty. A
    model trained without ratings predicts a null grade and keeps every row. Empty input gives empty
    output, and other columns are ignored regardless of name.
    """
    schema = "expected_grade double, tail_probability double"
    graded = apply_text_udf(lambda texts: model.grade(texts, min_grade), schema)
    graded = docs.select("doc_id", graded.alias("graded")).select("doc_id", "graded.*")
    return graded.withColumn("kept", col("tail_probability") >= min_probability)


def _to_features_and_levels(
    table: pa.Table | pa.RecordBatch, grades: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return the sparse feature matrix and the index of each row's label in ``grades``."""
    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["slots"]).to_numpy()
    )
    columns_and_values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("slots", "values")
    )
    return SparseRows(len(table), row_indices, *columns_and_values), np.searchsorted(
        grades, table["label"].to_numpy()
    )


def _aggregate_ordinal_sums(
    shards: DataFrame, grades: np.ndarray, thresholds: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Aggregate ``ordinal_sums`` over all partitions. Each task returns one model-sized vector."""
    vector_size = 1 + len(thresholds) + len(weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vector_size)
        for batch in batches:
            total += ordinal_sums(
                *_to_features_and_levels(batch, grades), thresholds, weights
            )
        yield pa.record_batch({"sums": [total.tobytes()]})

    return sum(
        np.frombuffer(row.sums)
        for row in shards.mapInArrow(sum_partition, "sums binary").collect()
    )


def _lowercase_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def _feature_indices(namespace: int, values: np.ndarray | int) -> np.ndarray:
    namespaced = np.atleast_1d(values).astype(np.uint64) ^ np.uint64(namespace << 56)
    return (mix64(namespaced) >> np.uint64(64 - _FEATURE_HASH_BITS)).view(np.int64)
