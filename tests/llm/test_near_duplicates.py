"""Tests for near-duplicate detection, checked against an in-memory all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import jobs, near_duplicates, statements
from loanlens.llm.common import shingles
from loanlens.llm.common.words import mix64
from loanlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from loanlens.sources.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_rows, generate_text, run_statement, words


def brute_force_clusters(
    texts: dict[int, str], shingle_size: int
) -> dict[int, tuple[int, int]]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in starts}
    roots = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingle_sets[left] and 5 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 4 * len(shingle_sets[left] | shingle_sets[right]):
            new_root, old_root = sorted((roots[left], roots[right]))
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return {doc_id: (len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in texts}


def families() -> dict[int, str]:
    """Generate chains of edits, near-threshold copies and short texts that share a passage."""
    rng, texts = random.Random(1), []
    for family in range(6):
        base = words(120, family)
        for step in range(30):
            edited = list(base)
            for _ in range(rng.randrange(6)):
                edited[rng.randrange(120)] = f"edit{rng.randrange(9)}"
            texts.append(" ".join(edited))
            base = edited if family % 2 and step % 3 == 0 else base
    texts += [
        f"{generate_text(60, 99)} {generate_text(rng.randrange(40), 100 + i % 45)}"
        for i in range(120)
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def found(docs, shingle_size: int) -> dict[int, tuple[int, int]]:
    rows = find_near_duplicates(docs, SimilarityConfig(shingle_size)).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def test_clusters_match_sql(spark, corpus):
    expected = run_statement(corpus, statements.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(jobs.near_duplicate_groups(spark, corpus), expected)


def test_near_threshold_clusters_match_brute_force(documents, as_if_large):
    texts = families()
    assert found(documents(texts.items()), 5) == brute_force_clusters(texts, 5)


def test_prefix_filter_finds_edges_missed_by_star_pairs(documents, monkeypatch):
    original_star_pairs = near_duplicates._star_pairs

    def star_pairs_for_size_two_buckets(members, similarity):
        size_two_buckets = members.groupBy("bucket").count().where("count = 2")
        return original_star_pairs(
            members.join(size_two_buckets, "bucket", "left_semi"), similarity
        )

    monkeypatch.setattr(near_duplicates, "_star_pairs", star_pairs_for_size_two_buckets)
    texts = families()
    assert found(documents(texts.items()), 4) == brute_force_clusters(texts, 4)


def make_page_versions(n_docs: int) -> dict[int, str]:
    """Copy four page versions, each just below threshold with the next, adding two words per copy."""
    rng, page, texts = random.Random(2), words(400, 0), []
    for version in range(4):
        page = [
            f"e{version}{x}" if i % 36 == 9 * version else x for i, x in enumerate(page)
        ]
        for _ in range(n_docs // 4):
            copy = list(page)
            for _ in range(2):
                copy.insert(rng.randrange(400), f"own{len(texts)}")
            texts.append(" ".join(copy))
    return dict(enumerate(texts))


def test_similar_clusters_avoid_all_pairs_comparison(documents, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    clusters = found(documents(make_page_versions(2000).items()), 5)
    assert {root for _, root in clusters.values()} == {0, 500, 1000, 1500}
    assert sum(pair_counts) < 20 * 2000


def test_prefix_is_not_replicated_per_candidate_component(spark, monkeypatch):
    # Each set has 80 shingles common to all sets, plus 20 each shared with exactly one other set.
    common_shingles = list(range(1000, 1080))
    shingle_sets = [
        (i, common_shingles + [21 * min(i, j) + max(i, j) for j in range(21) if j != i])
        for i in range(21)
    ]
    shingle_sets = create_local_df(
        spark, shingle_sets, "doc_id long, shingles array<long>"
    )
    checkpointed_dfs = []
    original_checkpoint = near_duplicates.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(near_duplicates, "checkpoint", checkpoint_spy)
    singletons_df = shingle_sets.selectExpr("doc_id", "doc_id AS root")
    n_pairs = (
        near_duplicates._prefix_filter_pairs(
            singletons_df, shingle_sets, SimilarityConfig()
        )
        .distinct()
        .count()
    )
    # Only pairs among the first 13 sets have their shared shingle early enough in both prefixes.
    assert (
        n_pairs == 13 * 12 // 2
        and max(df.count() for df in checkpointed_dfs) <= 21 * 20
    )


def test_finds_single_edge_bridging_two_large_clusters(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_DOCUMENTS_PER_SALT", 16)
    original_star_pairs = near_duplicates._star_pairs

    def star_pairs_within_clusters(members, similarity):
        return original_star_pairs(members, similarity).where(
            "one div 100 = other div 100"
        )

    monkeypatch.setattr(near_duplicates, "_star_pairs", star_pairs_within_clusters)
    texts = {
        100 * cluster
        + i: f"{generate_text(200, 0)} {generate_text(24 if i == 7 else 28, 1 + cluster)} own{i}"
        for cluster in range(2)
        for i in range(30)
    }
    texts |= {doc_id: texts[doc_id].removesuffix(" own7") for doc_id in (7, 107)}
    assert (
        len({root for _, root in brute_force_clusters(texts | {7: ""}, 5).values()})
        == 3
    )
    clusters = found(documents(texts.items()), 5)
    assert clusters == brute_force_clusters(texts, 5) and {
        root for _, root in clusters.values()
    } == {0}


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(documents):
    base = words(103, 0)
    texts = {
        1: " ".join(base),
        2: " ".join(base[:83]),
        3: " ".join(base[-82:]),
        4: "A  b",
        5: "a\nB",
        6: "a b a",
        7: "É",
        8: "é",
    }
    expected = {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}
    clusters = found(documents(texts.items()), 4)
    assert {doc_id: root for doc_id, (_, root) in clusters.items()} == expected
    assert clusters == brute_force_clusters(texts, 4)


def test_handles_edge_case_rows(documents):
    long_copy = generate_text(150_000, 5) + " the end"
    docs = documents(
        [
            *make_edge_case_rows(),
            (20, long_copy),
            (21, generate_text(30, 7)),
            (22, generate_text(30, 8)),
        ]
    )
    rows = find_near_duplicates(docs).collect()
    assert len(rows) == 12
    assert {row.doc_id: row.component_id for row in rows if not row.kept} == {
        20: 5,
        21: 7,
    }
    assert [row.n_shingles for row in rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and deduplicated_df.count() == 10


def test_handles_empty_input(documents):
    assert find_near_duplicates(documents([])).isEmpty()


def test_signatures_are_circular_shifts_of_one_permutation():
    shingle_hashes, sizes = shingles.shingle_sets(
        pa.array([generate_text(40_000, 1), "", generate_text(9, 2)]), 5
    )
    signatures = shingles.circulant_signatures(shingle_hashes, sizes, 8)
    sigma = (mix64(shingle_hashes) >> np.uint64(32)).astype(np.uint32)

    def permute(indices):
        indices = indices * np.uint32(0x7FEB352D)
        return (indices ^ indices >> 15) * np.uint32(0x846CA68B)

    for k in range(8):
        shifted = permute(sigma - np.uint32(k + 1))
        assert list(signatures[[0, 2], k]) == [
            shifted[: sizes[0]].min(),
            shifted[sizes[0] :].min(),
        ]


def test_lsh_bands_collide_independently_at_threshold():
    texts = [" ".join(words(54, seed)[:n]) for seed in range(2000) for n in (54, 44)]
    config = SimilarityConfig()
    shingle_sets = shingles.shingle_sets(pa.array(texts), 5)
    signatures = shingles.circulant_signatures(*shingle_sets, config.n_coordinates)
    keys = shingles.band_keys(signatures, config.n_bands, config.band_rows)
    collisions = (keys[0::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.8**5
    assert collisions.min() > 0
    assert collisions.mean() == pytest.approx(config.n_bands * collision_prob, rel=0.02)
    assert collisions.var() == pytest.approx(
        config.n_bands * collision_prob * (1 - collision_prob), rel=0.15
    )
