"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are linked first and reduced to one representative.
2. Documents whose signatures match in a band share a bucket. Each is compared only with the
   bucket's most central member, so the cost is linear rather than quadratic in the group size.
3. Buckets that still span several connected components may contain missed links. Their documents
   go through an exact prefix filter that generates only cross-component candidate pairs.
   Candidates are pruned per component first, which avoids pairwise comparison of two large groups
   that are similar but below the threshold.

Every link is verified against the full shingle sets, with shingles stored as 64-bit hashes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loanlens.llm.common import shingles
from loanlens.llm.common.bloom import filter_by_bloom, build_bloom_filter
from loanlens.llm.common.components import connected_components
from loanlens.llm.common.joins import semi_join, anti_join
from loanlens.llm.common.words import to_list_array, apply_text_udf
from loanlens.operators.joins import skew_join
from loanlens.sources.storage import checkpoint, stage_as_parquet

_NUM_SALTS = 64
_DOCUMENTS_PER_SALT = 10_000

# Skip the overlap bound check when a document matches at most this many members of a component.
_SMALL_COMPONENT_SIZE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings.

    Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``percent`` percent. The number of bands is chosen so that the false negative rate is
    about ``miss_rate`` at the threshold, and much lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 3e-7

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent < 100:
            raise ValueError(
                "shingles need a word at least, and percent must be from 50 to 99"
            )

    @property
    def n_bands(self) -> int:
        band_match_prob = (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    @property
    def n_coordinates(self) -> int:
        return 32 * math.ceil(self.n_bands * self.band_rows / 32)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Texts are never truncated, and a text shorter than one shingle counts as a single shingle. Rows
    with no words or a null id are never linked and always kept. Rows with the same id are treated
    as one document and share a component. Empty input gives empty output.
    """
    signatures = _compute_signatures(docs, similarity)
    roots = _find_components(docs, signatures, similarity).toDF("doc_id", "root")
    with_roots = signatures.select("doc_id", "n_shingles").join(roots, "doc_id", "left")
    return with_roots.select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    duplicate_ids = _find_components(
        docs, _compute_signatures(docs, similarity), similarity
    ).select("node")
    return anti_join(docs, duplicate_ids, docs["doc_id"])


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_words = similarity.shingle_words
    band_rows = similarity.band_rows
    n_bands = similarity.n_bands
    n_coordinates = similarity.n_coordinates

    def minhash_batch(texts: pa.Array) -> dict:
        sets, sizes = shingles.shingle_sets(texts, shingle_words)
        minhashes = shingles.circulant_signatures(sets, sizes, n_coordinates)
        band_keys = shingles.band_keys(minhashes, n_bands, band_rows)
        sketches = shingles.sketches(minhashes)
        return {
            "n_shingles": sizes,
            "digest": shingles.set_digests(sets, sizes),
            "buckets": to_list_array(band_keys.ravel(), np.full(len(sizes), n_bands)),
            "sketch": to_list_array(
                sketches.ravel(), np.full(len(sizes), sketches.shape[1])
            ),
        }

    schema = "n_shingles long, digest binary, buckets array<long>, sketch array<long>"
    signatures = docs.select(
        "doc_id", apply_text_udf(minhash_batch, schema).alias("signed")
    )
    return stage_as_parquet(signatures.select("doc_id", "signed.*"), "signatures")


def _find_components(
    docs: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = _link_identical_sets(eligible)
    members = _find_bucket_members(
        anti_join(eligible, exact_duplicates.select("node"), eligible["doc_id"])
    )
    sets = _compute_shingle_sets(
        docs, checkpoint(members.select("doc_id").distinct()), similarity
    )
    star_components = connected_components(
        _confirmed(_star_pairs(members, similarity), sets, similarity)
    )
    candidate_pairs = _prefix_filter_pairs(
        _find_unresolved_docs(members, star_components), sets, similarity
    )
    return connected_components(
        star_components.union(exact_duplicates).union(
            _confirmed(candidate_pairs, sets, similarity)
        )
    )


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Link each duplicate (``node``) to the smallest id with the same shingle set (``root``)."""
    groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("n")
    )
    duplicates = skew_join(
        signatures.select("doc_id", "digest"),
        checkpoint(groups.where("n > 1")),
        "digest",
    )
    return checkpoint(
        duplicates.where("doc_id != root").select(col("doc_id").alias("node"), "root")
    )


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return one row per document and shared bucket.

    ``centrality`` is the total size of the document's shared buckets. Most buckets are singletons,
    so a Bloom filter of the shared buckets prunes them before the second shuffle.
    """
    buckets = signatures.select(explode("buckets").alias("bucket"))
    shared_buckets = checkpoint(
        buckets.groupBy("bucket").agg(count("*").alias("n")).where("n > 1")
    )
    candidate_buckets = filter_by_bloom(
        build_bloom_filter(shared_buckets.select("bucket")), col("buckets")
    )
    doc_buckets = stage_as_parquet(
        signatures.select("doc_id", explode(candidate_buckets).alias("bucket")),
        "likely-buckets",
    )
    per_document = skew_join(doc_buckets, shared_buckets, "bucket").groupBy("doc_id")
    per_document = per_document.agg(
        collect_set("bucket").alias("shared"), F.sum("n").alias("centrality")
    )
    members = per_document.join(signatures.select("doc_id", "sketch"), "doc_id")
    members = members.dropDuplicates(["doc_id"])
    exploded = members.select(
        "doc_id", "centrality", "sketch", explode("shared").alias("bucket")
    )
    return stage_as_parquet(exploded, "bucket-members")


def _compute_shingle_sets(
    docs: DataFrame, ids: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shingle_words = similarity.shingle_words

    def shingle_batch(texts: pa.Array) -> dict:
        return {"shingles": to_list_array(*shingles.shingle_sets(texts, shingle_words))}

    selected_docs = semi_join(docs, ids, docs["doc_id"])
    sets = selected_docs.select(
        "doc_id", apply_text_udf(shingle_batch, "shingles array<long>").alias("set")
    )
    return stage_as_parquet(sets.select("doc_id", "set.shingles"), "shingle-sets")


def _star_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each member with its bucket's centre, keeping pairs that pass the sketch filter."""
    centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id", "sketch")).alias("centre"),
        count("*").alias("n"),
    )
    pairs = skew_join(members, checkpoint(centres), "bucket").where(
        "doc_id != centre.doc_id"
    )
    candidates = pairs.where(
        _passes_sketch_filter(col("sketch"), col("centre.sketch"), similarity)
    )
    return candidates.select(
        col("doc_id").alias("one"), col("centre.doc_id").alias("other")
    )


def _passes_sketch_filter(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Check that sketch mismatches are at most 7 sigma above the mean for a pair at the threshold."""
    n = similarity.n_coordinates
    mismatch_rate = 0.75 * (1 - similarity.percent / 100)
    mismatches = lit(0)
    for i in range(n // 32):
        xor_bits = left[i].bitwiseXOR(right[i])
        mismatch_bits = xor_bits.bitwiseOR(shiftrightunsigned(xor_bits, 1))
        mismatches += bit_count(mismatch_bits.bitwiseAND(0x5555555555555555))
    return (
        mismatches
        <= n * mismatch_rate
        + 7 * math.sqrt(n * mismatch_rate * (1 - mismatch_rate))
        + 1
    )


def _find_unresolved_docs(members: DataFrame, star_components: DataFrame) -> DataFrame:
    """Return documents in buckets that span multiple components and have uncompared pairs."""
    with_roots = members.drop("sketch").join(
        star_components.toDF("doc_id", "root"), "doc_id", "left"
    )
    with_roots = checkpoint(with_roots.withColumn("root", coalesce("root", "doc_id")))
    bucket_stats = with_roots.groupBy("bucket").agg(
        count("*").alias("n"), (F.min("root") != F.max("root")).alias("is_split")
    )
    split_buckets = checkpoint(bucket_stats.where("is_split AND n > 2"))
    return (
        skew_join(with_roots, split_buckets, "bucket")
        .select("doc_id", "root")
        .distinct()
    )


def _prefix_filter_pairs(
    unresolved_docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    Shingles are ordered by ascending document frequency. Starting at their first shared shingle,
    both documents must have enough shingles remaining to reach the required overlap (Xiao et al.,
    2008). Boilerplate shared by many documents sorts last, so it does not generate candidates.
    """
    percent = similarity.percent
    unresolved_sets = stage_as_parquet(
        sets.join(unresolved_docs, "doc_id"), "unsettled-sets"
    )
    tokens = unresolved_sets.select(
        "doc_id",
        "root",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = tokens.groupBy("shingle").agg(
        count("*").alias("n"), (F.min("root") != F.max("root")).alias("is_split")
    )
    shared_tokens = skew_join(
        tokens, checkpoint(shingle_stats.where("is_split")), "shingle"
    )
    shared_sets = stage_as_parquet(
        _cross_component_shingles(shared_tokens), "outward-sets"
    )
    ranked = shared_sets.select("doc_id", "root", "size", posexplode("shared"))
    ranked = ranked.selectExpr("doc_id", "root", "size", "col.*", "pos + 1L AS left")
    # The smaller set in a pair needs more remaining shingles, so it uses the shorter index prefix.
    in_index_prefix = (100 + percent) * col("left") >= 2 * percent * col("size")
    prefixes = ranked.where(100 * col("left") >= percent * col("size"))
    prefixes = prefixes.withColumn("is_deep", in_index_prefix)

    candidates = _find_candidate_components(prefixes, percent)
    # Probe each component with only the shingles that matched it, not the document's whole prefix.
    viable_targets = _filter_by_overlap_bound(candidates, shared_sets, percent)
    probes = checkpoint(
        candidates.drop("members").join(
            viable_targets, ["doc_id", "target"], "left_semi"
        )
    )
    prefix_index = probes.where("is_deep").selectExpr(
        "shingle",
        "n",
        "target AS root",
        "root AS target",
        "struct(doc_id, size, left) AS small",
    )
    pairs = _salted_join_on_shingle(probes, prefix_index, "root", "target")
    max_overlap = least("left", "small.left")
    return (
        pairs.where("small.size <= size")
        .where(
            _meets_jaccard_threshold(
                max_overlap, col("size"), col("small.size"), percent
            )
        )
        .selectExpr(
            "least(doc_id, small.doc_id) AS one",
            "greatest(doc_id, small.doc_id) AS other",
        )
    )


def _cross_component_shingles(shared_tokens: DataFrame) -> DataFrame:
    """Collect each document's cross-component shingles into ``shared``, most frequent first.

    Members of a component with the same ``shared`` array overlap equally with any outside document.
    The smallest of them matches everything the others do, so it is kept as their representative.
    """
    sorted_shingles = sort_array(collect_list(struct("n", "shingle")), asc=False)
    sets = shared_tokens.groupBy("doc_id", "root", "size").agg(
        sorted_shingles.alias("shared")
    )
    smallest = F.min(struct("size", "doc_id")).alias("smallest")
    return (
        sets.groupBy("root", "shared")
        .agg(smallest)
        .select("root", "smallest.*", "shared")
    )


def _find_candidate_components(prefixes: DataFrame, percent: int) -> DataFrame:
    """Join prefix rows to each candidate ``target`` component and its matching ``members`` count."""
    targets = prefixes.groupBy("shingle", "n", col("root").alias("target")).agg(
        bool_or("is_deep").alias("meets_deep"),
        F.max("left").alias("most_left"),
        F.min("size").alias("least_size"),
        count("*").alias("members"),
    )
    probe_flags = when(col("is_deep"), lit([False, True])).otherwise(lit([True]))
    probes = prefixes.withColumn("meets_deep", explode(probe_flags))
    candidates = _salted_join_on_shingle(probes, targets, "meets_deep")
    max_overlap = least("left", "most_left")
    candidates = candidates.where(
        _meets_jaccard_threshold(max_overlap, col("size"), col("least_size"), percent)
    )
    return checkpoint(
        candidates.where("root != target").select(
            *prefixes.columns, "target", "members"
        )
    )


def _filter_by_overlap_bound(
    candidates: DataFrame, shared_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the ``doc_id`` and ``target`` pairs that may still meet the similarity threshold.

    A document's overlap with the union of a component's shingles is an upper bound on its overlap
    with any one member. The bound is only checked for targets with many matching members.
    """
    candidates = checkpoint(
        candidates.groupBy("doc_id", "target").agg(F.max("members").alias("members"))
    )
    is_large = col("members") > _SMALL_COMPONENT_SIZE
    small_targets = candidates.where(~is_large).drop("members")
    large_targets = candidates.where(is_large)
    if large_targets.isEmpty():
        return small_targets
    members = semi_join(
        shared_sets,
        checkpoint(large_targets.select("target").distinct()),
        shared_sets["root"],
    )
    target_shingles = members.selectExpr("root AS target", "size", "inline(shared)")
    target_shingles = target_shingles.groupBy("target", "shingle", "n").agg(
        F.min("size").alias("least_size")
    )
    probes = large_targets.join(shared_sets, "doc_id").select(
        "doc_id", "target", "size", inline("shared")
    )
    bounds = (
        _salted_join_on_shingle(probes, target_shingles, "target")
        .groupBy("doc_id", "target", "size")
        .agg(count("*").alias("overlap"), F.min("least_size").alias("least_size"))
    )
    may_match = _meets_jaccard_threshold(
        col("overlap"), col("size"), col("least_size"), percent
    )
    return small_targets.union(bounds.where(may_match).select("doc_id", "target"))


def _salted_join_on_shingle(
    rows: DataFrame, lookup: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join on shingle, salting in proportion to its document frequency ``n`` to reduce skew."""
    n_salts = ceil(col("n") / _DOCUMENTS_PER_SALT)
    salted = rows.withColumn("salt", pmod(xxhash64("doc_id"), n_salts))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, ["shingle", "n", "salt", *extra_keys])


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return (100 + percent) * overlap.cast("long") >= percent * (
        size.cast("long") + other_size
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    pairs = checkpoint(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    pairs_with_sets = pairs
    for side, other_side in (("one", "other"), ("other", "one")):
        # Salt to spread a document with many pairs across tasks, replicating its set to each.
        salt = pmod(xxhash64(other_side), lit(_NUM_SALTS))
        salted_keys = pairs.select(side, salt.alias("salt")).distinct()
        replicated_sets = salted_keys.join(sets.toDF(side, f"{side}_set"), side)
        pairs_with_sets = pairs_with_sets.withColumn("salt", salt).join(
            replicated_sets, [side, "salt"]
        )
    overlap = F.size(array_intersect("one_set", "other_set"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("one_set"), F.size("other_set"), similarity.percent
    )
    return pairs_with_sets.where(is_similar).select("one", "other")
