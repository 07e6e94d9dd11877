"""Test the operators against brute-force references, exercising the large-data code paths."""

import random
from decimal import Decimal, getcontext
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from loanlens.functions.annuity import monthly_factor
from loanlens.operators import counting, joins, metrics
from loanlens.operators.correlation import correlation_matrix
from loanlens.operators.isotonic import fit_isotonic
from loanlens.operators.joins import fits_broadcast, lookup, filter_by_keys
from loanlens.operators.ordered import (
    BEFORE,
    RunningAggregate,
    SortedSlices,
    SortKey,
    as_of,
)
from loanlens.operators.records import take_smallest_keys
from loanlens.sources.frames import create_local_df
from tests import brute_force

SCORES_SCHEMA = "card string, score double, is_default int"


def test_ranking_breaks_ties_by_key_with_nulls_last(spark, as_if_large):
    df = create_local_df(
        spark, [(key,) for key in ("b", None, "a", "c", "c")], "key string"
    )
    ranking = sorted(map(tuple, counting.rank_by_count(df, "key").collect()))
    assert ranking == [(1, "c", 2), (2, "a", 1), (3, "b", 1), (4, None, 1)]


def test_running_totals_span_slices(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, f"g{i % 9}"]), i, i % 7)
        for i in range(400)
    ]
    slices = SortedSlices.of(
        create_local_df(spark, rows, "g string, at int, n int"), ["g"], ["at"]
    )
    assert slices.rows.where("g = 'hot'").select("_slice").distinct().count() >= 3
    for row in slices.running_totals("n").collect():
        assert row.n_so_far == sum(
            n for group, i, n in rows if group == row.g and i <= row.at
        )
        assert row.n_total == sum(n for group, _, n in rows if group == row.g)


@pytest.mark.parametrize("descending, nulls_first", [(False, False), (True, True)])
def test_sorted_slices_match_native_window_ordering(
    spark, as_if_large, descending, nulls_first
):
    df = spark.range(300).selectExpr(
        "id",
        "elt(int(id % 5 + 1), NULL, '', 'é', string(unhex('80')), string(unhex('FF'))) AS g",
        "array(NULL, double('nan'), -0d, 0d, 0.1d, double('-inf'), 1e-320d)[id % 7] AS x",
        "IF(id % 11 > 0, timestamp_micros(id % 3), NULL) AS at",
    )
    sort_keys = SortKey("x", descending, nulls_first), SortKey(
        "at", not descending, nulls_first
    )
    order = [*sort_keys, "id"]
    actual_df = SortedSlices.of(df, ["g"], order).running(
        least=RunningAggregate(F.min, "id", BEFORE)
    )
    window = Window.partitionBy("g").orderBy(order[0].order(), order[1].order(), "id")
    expected_df = df.select(
        "id", F.min("id").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert dict(actual_df.select("id", "least").collect()) == dict(
        expected_df.collect()
    )


def test_compare_roc_auc_uses_delong_placement_values(spark):
    scores = [
        (1, 0.9, 0.9),
        (1, 0.5, 0.1),
        (0, 0.5, 0.4),
        (0, 0.2, 0.6),
        (0, 0.1, None),
    ]
    df = create_local_df(spark, scores, "is_default int, a double, b double")
    # Placement values differ by 0 and 3/4 for defaults, and by 1/4 and 1/2 for non-defaults.
    variance = np.var([0, 0.75], ddof=1) / 2 + np.var([0.25, 0.5], ddof=1) / 2
    comparison = metrics.compare_roc_auc(df, [], "a", "b").first()
    assert tuple(comparison) == pytest.approx((2, 2, 0.875, 0.5, variance**0.5))


def test_as_of_join_returns_latest_event_at_or_before_each_probe(spark, as_if_large):
    rng = random.Random(2)
    keys = [1, 1, 1, 2, 3]
    events = {
        (rng.choice(keys), rng.randrange(10, 200)): rng.random() for _ in range(40)
    }
    probes = [
        (rng.choice([*keys, 4]), rng.randrange(200), probe_id)
        for probe_id in range(300)
    ]
    events = [(*key, value) for key, value in events.items()]
    joined_rows = as_of(
        create_local_df(spark, probes, "k int, asked int, number int"),
        create_local_df(spark, events, "k int, at int, v double"),
        ["k"],
        "asked",
        "at",
    ).collect()
    assert sorted(row.number for row in joined_rows) == list(range(300))
    for row in joined_rows:
        candidates = [
            (ts, value) for k, ts, value in events if k == row.k and ts <= row.asked
        ]
        assert (row.event and tuple(row.event)) == max(candidates, default=None)


def test_salted_lookup_matches_broadcast_lookup(spark, as_if_large):
    df = spark.range(0, 300, 1, 20).selectExpr("id", "IF(id % 3 = 0, 0, id % 11) AS k")
    lookup_df = spark.range(8).selectExpr("id AS k", "id * 10 AS v")
    assert not fits_broadcast(lookup_df)
    salted_rows, broadcast_rows = (
        sorted(lookup(df, lookup_df, ["k"], small=is_small).collect())
        for is_small in (False, True)
    )
    assert salted_rows == broadcast_rows and len(salted_rows) == 300


def test_skew_join_handles_hot_and_regular_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    df = spark.range(600).selectExpr("id", "IF(id < 500, id % 2, id) AS key")
    joined_df = joins.skew_join(df, df.groupBy("key").agg(count("*").alias("n")), "key")
    assert sorted(joined_df.select("id", "n").collect()) == [
        (i, 250 if i < 500 else 1) for i in range(600)
    ]


def test_filter_by_keys_ignores_null_and_duplicate_keys(spark):
    keys_df = create_local_df(spark, [(3,), (None,), (7,), (3,)], "id bigint")
    assert sorted(
        row.id for row in filter_by_keys(spark.range(10), keys_df).collect()
    ) == [3, 7]
    assert filter_by_keys(spark.range(10), keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize("n", [0, 1, 4, 30, 60])
def test_take_smallest_keys_handles_many_duplicates(spark, n):
    df = spark.range(201).selectExpr(
        "CASE WHEN id < 150 THEN id % 2 WHEN id < 200 THEN id END k"
    )
    assert [row.k for row in take_smallest_keys(df, "k", n).collect()] == [
        0,
        1,
        *range(150, 200),
    ][:n]


def test_undefined_rates_are_zero_and_accuracy_is_null_for_empty_input(spark):
    predictions = [(1, 0.0), (0, 0.0), (None, 0.0)]
    df = create_local_df(spark, predictions, "is_default int, prediction double")
    assert tuple(metrics.binary_metrics(df).first()) == (
        3,
        0,
        1,
        0,
        1,
        0.0,
        0.0,
        0.0,
        1 / 3,
    )
    empty_metrics = metrics.binary_metrics(df.limit(0)).first()
    assert tuple(empty_metrics) == (0, 0, 0, 0, 0, 0.0, 0.0, 0.0, None)


def test_ungrouped_roc_auc_counts_ties_as_half(spark, as_if_large):
    rng = random.Random(3)
    rows = [("a", rng.randrange(30) / 10, rng.randrange(2)) for _ in range(300)]
    result = metrics.roc_auc(create_local_df(spark, rows, SCORES_SCHEMA)).first()
    _, scores, labels = zip(*rows)
    assert result.auc == pytest.approx(brute_force.pairwise_auc(labels, scores))
    assert result.gini == pytest.approx(2 * result.auc - 1)


@pytest.mark.parametrize("ranges", [40, 1000])
def test_binned_roc_auc_is_within_error_bound_on_edge_cases(spark, as_if_large, ranges):
    rng = random.Random(4)
    imbalanced = [(rng.random(), 0) for _ in range(4000)]
    imbalanced += [(1 - rng.random() / 500, 1) for _ in range(9)]
    scorecards = {
        "smooth": [
            (rng.gauss(label, 1), label) for label in rng.choices([0, 1], k=4000)
        ],
        "narrow": [
            (0.5 + 1e-9 * rng.gauss(label, 1), label)
            for label in rng.choices([0, 1], k=3000)
        ],
        "heavy tie": [
            *[(0.5, 1)] * 900,
            *((0.5 + rng.gauss(0, 1e-6), 0) for _ in range(900)),
            (9.0, 1),
        ],
        "rare": imbalanced,
        "all equal": [(0.2, 0), (0.2, 1)],
        "one label": [(0.1, 0), (0.4, 0)],
    }
    rows = [(card, *row) for card, samples in scorecards.items() for row in samples]
    df = create_local_df(
        spark,
        [*rows, ("unusable", None, 1), ("smooth", float("nan"), 1)],
        SCORES_SCHEMA,
    )
    auc_df = metrics.binned_roc_auc(df, ["card"], ranges=ranges)
    results = {row.card: row for row in auc_df.collect()}
    assert tuple(results["unusable"])[1:4] == (0, 0, None)
    for card, samples in scorecards.items():
        scores, labels = zip(*samples)
        assert (results[card].n_defaults, results[card].n_others) == (
            sum(labels),
            labels.count(0),
        )
        expected = brute_force.pairwise_auc(labels, scores)
        assert results[card].auc == pytest.approx(expected, abs=1.2 / ranges)


@pytest.mark.parametrize("large", [False, True])
def test_isotonic_fit_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)
    noisy_points = [
        (n := rng.randint(1, 4), sum(rng.random() < i / 200 for _ in range(n)))
        for i in range(200)
    ]
    points_by_card = {
        "noisy": noisy_points,
        "falling": [(9, 9 - i) for i in range(10)],
        "late collapse": [(60, i) for i in range(60)] + [(5000, 0)],
        "single": [(3, 1)],
    }
    rows = [
        (card, i - 20.0, *point)
        for card, points in points_by_card.items()
        for i, point in enumerate(points)
    ]
    df = create_local_df(
        spark, rows, "card string, score double, n bigint, n_defaults bigint"
    )
    fitted = sorted(fit_isotonic(df, "card", fan_in=2).collect())
    assert len(fitted) == len(rows)
    for card, card_rows in groupby(fitted, lambda row: row.card):
        expected = brute_force.brute_force_isotonic(*zip(*points_by_card[card]))
        assert [row.calibrated for row in card_rows] == pytest.approx(expected)


def test_monthly_factor_is_accurate_across_input_range(spark):
    getcontext().prec = 60
    amounts = [
        0.01,
        1.0,
        99.99,
        400.0,
        14400.0,
        14400.001,
        14399.9,
        240000.0,
        3e6,
        1e9,
        1e12,
    ]
    cases = list(product(amounts, amounts, [12, 36, 120, 600]))
    loans_df = create_local_df(
        spark, cases, "principal double, payment double, months int"
    )
    factors_df = loans_df.select("*", monthly_factor(*loans_df.columns))
    for principal, payment, months, factor in factors_df.collect():
        low, high = (
            Decimal(factor) * (1 + Decimal(margin)) for margin in ("-1e-12", "1e-12")
        )
        present_values = [
            Decimal(payment) * (1 - g**-months) / (g - 1) for g in (low, high)
        ]
        assert present_values[0] > Decimal(principal) > present_values[1], (
            principal,
            payment,
            months,
        )


def test_correlation_matrix_handles_large_offsets_and_constant_columns(
    spark, as_if_large
):
    rng = np.random.default_rng(6)
    base = rng.normal(size=500)
    values = np.column_stack(
        [base, 1e9 + base + rng.normal(size=500), np.full(500, 0.1), -1e-9 * base]
    )
    df = create_local_df(
        spark, [(row,) for row in values.tolist()], "v array<double>"
    ).repartition(7)
    n, matrix = correlation_matrix(df, "v", 4)
    non_constant = [0, 1, 3]
    assert n == 500 and np.isnan(matrix[2]).all()
    expected = np.corrcoef(values[:, non_constant].T)
    assert matrix[np.ix_(non_constant, non_constant)] == pytest.approx(
        expected, abs=1e-7
    )
    assert correlation_matrix(df.where(lit(False)), "v", 4)[0] == 0
