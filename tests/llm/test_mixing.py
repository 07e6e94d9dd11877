"""Tests for mixing sources according to target weights."""

import random
import struct
from collections import Counter

import pytest
import xxhash

from loanlens.llm import jobs
from loanlens.llm.mixing import assign_cyclic_weights, apply_mix_schedule, schedule_mix
from loanlens.sources.frames import create_local_df
from tests.llm.made_up import make_edge_case_rows


def reference_targets(sizes: dict, weights: dict, budget: float, epochs: int) -> dict:
    targets = {}
    while unallocated := [source for source in sizes if source not in targets]:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = [
            source
            for source in unallocated
            if budget_per_weight * weights[source] > epochs * sizes[source]
        ]
        targets |= {source: epochs * sizes[source] for source in capped}
        if not capped:
            targets |= {
                source: budget_per_weight * weights[source] for source in unallocated
            }
    return targets


def shuffle_doc_ids(doc_ids: list[int], seed: int, epoch: int) -> list[int]:
    """Sort IDs by the signed XXH64 of seed, epoch and ID, with each hash seeding the next."""
    state = 42
    for value in (seed, epoch):
        state = xxhash.xxh64_intdigest(struct.pack("<i", value), state)
    hashes = {x: xxhash.xxh64_intdigest(struct.pack("<q", x), state) for x in doc_ids}
    return sorted(doc_ids, key=lambda x: hashes[x] ^ 1 << 63)


def reference_schedule(
    queues: dict, sizes: dict, targets: dict, budget: float
) -> list[int]:
    """Schedule documents by earliest finish time (weighted fair queuing), up to the budget."""
    consumed, schedule = Counter(), []
    while finish_times := [
        ((consumed[name] + sizes[queue[0]]) / targets[name], name)
        for name, queue in queues.items()
        if queue
    ]:
        _, source = min(finish_times)
        doc_id = queues[source].pop(0)
        consumed[source] += sizes[doc_id]
        if consumed.total() > budget:
            break
        schedule.append(doc_id)
    return schedule


@pytest.mark.parametrize("ratio, epochs", [(0.6, 1), (1.5, 2)])
def test_order_and_cutoff_match_reference_schedule(
    spark, documents, as_if_large, ratio, epochs
):
    rng = random.Random(3)
    weights = {"hot": 3.0, "news": 2**0.5, "rare": 5**0.5}
    sources = dict(enumerate(rng.choices(list(weights), (6, 3, 1), k=90)))
    sizes = {doc_id: rng.choice((0, 1, 5, 5, 17, 60)) for doc_id in sources}
    ids_by_source = {
        name: [x for x in sources if sources[x] == name and sizes[x]]
        for name in weights
    }
    source_sizes = {
        name: sum(sizes[x] for x in doc_ids) for name, doc_ids in ids_by_source.items()
    }
    budget = ratio * sum(sizes.values())
    queues = {
        name: [
            x
            for epoch in range(1, epochs + 1)
            for x in shuffle_doc_ids(doc_ids, 7, epoch)
        ]
        for name, doc_ids in ids_by_source.items()
    }
    targets = reference_targets(source_sizes, weights, budget, epochs)
    expected = reference_schedule(queues, sizes, targets, budget)
    docs = documents(
        [(x, "word " * sizes[x], "en", source) for x, source in sources.items()]
    )
    weights_df = create_local_df(
        spark, list(weights.items()), "source string, weight double"
    )
    rows = schedule_mix(docs, weights_df, ratio, epochs, seed=7).collect()
    actual = sorted(
        (position, row.doc_id) for row in rows for position in row.positions
    )
    assert actual == list(enumerate(expected, 1))


def test_each_source_is_within_one_document_of_target(spark, corpus, table):
    docs_by_id = {row.doc_id: row for row in table("documents").collect()}
    rows = jobs.source_mix(spark, corpus).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(doc.text.encode().split()) for doc_id, doc in docs_by_id.items()
    }
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source = docs_by_id[row.doc_id].source
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for row in rows:
        source = docs_by_id[row.doc_id].source
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )
    assert (
        0 <= 1.5 * sizes.total() - sampled_sizes.total() < max(max_doc_sizes.values())
    )


def test_mix_is_proportional_at_every_prefix_and_partition_invariant(
    spark, documents, request
):
    docs = documents([(i, "a b", "en", "big" if i % 4 else None) for i in range(400)])
    weights_df = create_local_df(
        spark, [("big", 2.0), (None, 1.0)], "source string, weight double"
    )
    schedule_df = schedule_mix(docs, weights_df, 0.9, 2)
    mixed_rows = apply_mix_schedule(docs, schedule_df).orderBy("position").collect()
    assert [row.position for row in mixed_rows] == list(range(1, 361))
    for end in range(1, 361):
        assert abs(sum(row.source is None for row in mixed_rows[:end]) - end / 3) <= 1
    first_epoch = [row.doc_id for row in mixed_rows if row.source is None][:100]
    assert sorted(first_epoch) == list(range(0, 400, 4)) != first_epoch
    expected = sorted(schedule_df.collect())
    request.getfixturevalue("as_if_large")
    assert (
        sorted(schedule_mix(docs.repartition(7), weights_df, 0.9, 2).collect())
        == expected
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(documents):
    docs = documents(
        [(1, "a", "en", source) for source in ("b", None, "é", "B", "", "b")]
    )
    weights = dict(assign_cyclic_weights(docs, (3, 1, 2)).collect())
    assert weights == {"": 3, "B": 1, "b": 2, "é": 3, None: 1}


def test_handles_edge_case_rows_and_excludes_unweighted_source(spark, documents):
    docs = documents([*make_edge_case_rows(), (9, "not wanted", "en", "other")])
    weights_df = create_local_df(
        spark, [("web", 1.0), (None, 1.0)], "source string, weight double"
    )
    schedule_df = schedule_mix(docs, weights_df, 5.0, 2)
    sizes = {1: 0, 2: 0, 3: 0, 4: 3, 5: 150_000, 6: 2, 7: 30, None: 30}
    expected = {**{doc_id: (n, 2 * n) for doc_id, n in sizes.items()}, 9: (2, 0)}
    rows = schedule_df.collect()
    assert (
        len(rows) == 10
        and {row.doc_id: (row.size, row.taken) for row in rows} == expected
    )
    mixed_df = apply_mix_schedule(docs, schedule_df)
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {4: 2, 5: 2, 6: 2, 7: 4}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_samples_nothing_from_empty_input_or_null_text(documents, rows):
    assert [
        row.taken for row in jobs.schedule_default_mix(documents(rows)).collect()
    ] == [0] * len(rows)
