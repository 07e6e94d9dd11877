"""Test that sketch estimates stay within their error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanlens.operators import metrics, quantiles
from loanlens.plans import sketches
from loanlens.sources.tables import read_loans
from tests import made_up


@pytest.fixture(scope="module")
def wide_book(spark, small_book, tmp_path_factory) -> str:
    """Write a multi-file loan book with far more borrowers and amounts than a sketch can hold."""
    rng = random.Random(10)
    # User 1 has a third of the rows, user 2 just over 0.5% and user 3 just under 0.4%.
    user_ids = (
        [1] * 40_000 + [2] * 601 + [3] * 479 + [None] * 50 + list(range(10, 78_930))
    )
    rng.shuffle(user_ids)
    rows = [
        made_up.loan(
            i,
            user_id=user_id,
            total_loan=rng.choice([5000.0, rng.lognormvariate(9, 1)]),
            industry=rng.choice(["a", "a", "b", None]),
            issue_date=rng.choice(["2015-01-01", "2016/1/1", "unknown"]),
        )
        for i, user_id in enumerate(user_ids)
    ]
    folder = tmp_path_factory.mktemp("wide")
    for part in range(4):
        made_up.write_parquet_file(
            folder / f"loans.parquet/{part}.parquet", "loans", rows[part::4]
        )
    return str(folder)


@pytest.fixture(params=["odd_book", "wide_book"])
def source(request, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, source):
    values_by_group = defaultdict(list)
    columns = (
        "industry",
        "total_loan",
        "year_of_loan * monthly_payment * 12 - total_loan",
    )
    for industry, *amounts in read_loans(spark, source).selectExpr(*columns).collect():
        for measure, value in zip(("total_loan", "total_money"), amounts):
            if value is not None and np.isfinite(value):
                values_by_group[industry, measure].append(value)
    estimates = sketches.amount_quantiles_approx(spark, source).collect()
    assert len(estimates) == 5 * len(values_by_group)
    for row in estimates:
        values = np.array(values_by_group[row.industry, row.measure])
        level = row.percent / 100
        assert row.n == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= (level + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (level - 0.001) * row.n - 1


def test_error_bounds_hold_when_merging_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MERGE_GROUPS", 8)
    n = 1_000_000
    levels = [0.01, 0.25, 0.5, 0.75, 0.99]
    # Every score from 0 to n - 1 occurs once, so each score equals its rank.
    df = spark.range(0, n, 1, 64).selectExpr(
        f"double(id * 7919 % {n}) AS score", "'a' AS card"
    )
    summary = quantiles.approximate_quantiles(df, ["card"], "score", levels).first()
    assert summary.n == n and summary.quantiles == pytest.approx(
        n * np.array(levels), abs=n / 1000
    )

    labels = np.arange(n) * 31 % 1000 < np.arange(n) / n * 1000
    exact_auc = np.cumsum(~labels)[labels].sum() / labels.sum() / (~labels).sum()
    labelled_df = df.selectExpr(
        "*", f"int(score * 31 % 1000 < score / {n} * 1000) AS is_default"
    )
    assert metrics.binned_roc_auc(labelled_df, ["card"]).first().auc == pytest.approx(
        exact_auc, abs=0.002
    )


def test_distinct_borrowers_are_within_five_percent_at_every_level(spark, source):
    users_by_group = defaultdict(list)
    loans_df = read_loans(spark, source).dropna(subset="user_id")
    for user_id, industry, date in loans_df.select(
        "user_id", "industry", "issue_date"
    ).collect():
        prefix = (date or "")[:4]
        year = (
            int(prefix)
            if len(prefix) == 4 and prefix.isascii() and prefix.isdigit()
            else None
        )
        users_by_group["industry_year", industry, year].append(user_id)
        users_by_group["industry", industry, None].append(user_id)
        users_by_group["year", None, year].append(user_id)
        users_by_group["all", None, None].append(user_id)
    estimates = sketches.distinct_borrowers_approx(spark, source).collect()
    assert len(estimates) == len(users_by_group)
    for *group, n_rows, n_borrowers in estimates:
        assert n_rows == len(users_by_group[tuple(group)])
        assert n_borrowers == pytest.approx(
            len(set(users_by_group[tuple(group)])), rel=0.05, abs=2
        )


def test_frequent_borrowers_include_all_heavy_hitters_and_no_rare_users(spark, source):
    users_df = read_loans(spark, source).select("user_id").dropna()
    counts = Counter(row.user_id for row in users_df.collect())
    total = counts.total()
    frequent_df = sketches.frequent_borrowers_approx(spark, source)
    estimates = {row.user_id: row for row in frequent_df.collect()}
    assert {user_id for user_id, n in counts.items() if n >= 0.005 * total} <= set(
        estimates
    )
    for user_id, row in estimates.items():
        assert counts[user_id] >= 0.004 * total and row.n_total == total
        assert abs(row.n_estimate - counts[user_id]) <= 0.001 * total


@pytest.mark.parametrize(
    "job",
    [
        sketches.amount_quantiles_approx,
        sketches.distinct_borrowers_approx,
        sketches.frequent_borrowers_approx,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, made_up.write_tables(tmp_path, loans=[])).collect() == []
