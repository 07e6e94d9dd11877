"""Deterministic, size-bounded sampling for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)

MAX_CLASSES = 256

_SAMPLE_HASH_RANGE = 1 << 40


def sample_labels(
    labels: DataFrame, max_rows: int, *, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id`` and ``label`` by hashing the id.

    With ``balanced``, the limit is split equally between labels. Rows with a null id or label are
    dropped, and a document with multiple labels keeps the maximum.
    """
    valid_df = labels.dropna(subset=["doc_id", "label"])
    stratum = col("label") if balanced else lit(0)
    stratum_counts = (
        valid_df.groupBy(stratum.alias("stratum"))
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(stratum_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    if not stratum_counts:
        return valid_df.select("doc_id", "label").limit(0)
    quota = max(max_rows // len(stratum_counts), 1)
    # Pre-sample to about twice the quota to keep the shuffle small.
    fractions = create_map(
        *(lit(x) for name, n in stratum_counts for x in (name, (2 * quota + 32) / n))
    )
    sampled_df = valid_df.where(draw("doc_id") < fractions[stratum])
    sampled_df = sampled_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    sort_keys = draw("doc_id"), "doc_id"
    if not balanced:
        return sampled_df.orderBy(*sort_keys).limit(quota)
    rank = row_number().over(Window.partitionBy("label").orderBy(*sort_keys))
    return sampled_df.withColumn("rank", rank).where(col("rank") <= quota).drop("rank")


def join_labelled_texts(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` once per document of a size-bounded sample."""
    joined_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return joined_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def draw(*columns: str | Column) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
