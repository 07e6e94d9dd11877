"""Exact deduplication that shuffles only candidate duplicates.

The first pass hashes every text and builds a Bloom filter of the hashes that may occur more than
once. In the second pass, rows that miss the filter are known to be unique and skip the shuffle.
The remaining rows are grouped by SHA-256, which eliminates the filter's false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, xxhash64

from loanlens.llm.common.bloom import might_contain, build_duplicate_bloom_filter
from loanlens.llm.common.joins import semi_join, anti_join
from loanlens.operators.joins import skew_join
from loanlens.sources.storage import stage_as_parquet


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared in full, with null treated as an empty string. Each duplicate group keeps its
    largest ``doc_id``, with null ids ranking lowest. Fully identical rows each count towards the
    group size and get the same result. Empty input returns no rows, and all other columns are
    ignored regardless of their names.
    """
    return _build_dedup_decisions(docs).drop("fingerprint")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the ``kept`` row for each distinct text, preserving all columns.

    If that row occurs more than once, only one copy is retained.
    """
    duplicate_groups = (
        _build_dedup_decisions(docs)
        .where("group_size > 1")
        .groupBy("doc_id", "fingerprint", "kept")
    )
    duplicates_df = stage_as_parquet(
        duplicate_groups.count().where("NOT kept OR count > 1"), "surplus-rows"
    )
    join_keys = docs["doc_id"], _fingerprint(docs["text"])
    unique_df = anti_join(
        docs, duplicates_df.select("doc_id", "fingerprint"), *join_keys
    )
    repeated_keys_df = duplicates_df.where("kept").select("doc_id", "fingerprint")
    if repeated_keys_df.isEmpty():
        return unique_df
    return unique_df.union(
        semi_join(docs, repeated_keys_df, *join_keys).dropDuplicates(["doc_id", "text"])
    )


def _fingerprint(text: Column) -> Column:
    return xxhash64(coalesce(text, lit("")))


def _build_dedup_decisions(docs: DataFrame) -> DataFrame:
    hashed_df = docs.select(
        "doc_id",
        _fingerprint(col("text")).alias("fingerprint"),
        sha2(coalesce("text", lit("")), 256).alias("text_sha256"),
    )
    hashed_df = stage_as_parquet(hashed_df, "text-hashes")
    is_candidate = might_contain(
        build_duplicate_bloom_filter(hashed_df.select("fingerprint")),
        col("fingerprint"),
    )
    candidates_df = stage_as_parquet(hashed_df.where(is_candidate), "suspect-hashes")
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    joined_df = skew_join(
        candidates_df,
        stage_as_parquet(groups_df, "text-groups"),
        "text_sha256",
        "group_size",
    )
    unique_df = hashed_df.where(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return unique_df.unionByName(joined_df).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "fingerprint"
    )
