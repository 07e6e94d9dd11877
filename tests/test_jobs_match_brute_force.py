"""Test jobs that have no SQL equivalent against brute-force references on edge-case data."""

import math
from collections import defaultdict

import numpy as np
import pytest

from loanlens.plans import portfolio, scorecards
from tests import brute_force, made_up


@pytest.fixture(scope="module")
def usable_scores() -> dict[str, list[tuple[float, int]]]:
    """Map each scorecard in the edge-case tables to its (finite score, binary label) pairs."""
    pairs_by_scorecard = {}
    for row in made_up.make_edge_case_tables()["legacy_scores"]:
        pairs = pairs_by_scorecard.setdefault(row["scorecard"], [])
        if (
            row["score"] is not None
            and math.isfinite(row["score"])
            and row["is_default"] in (0, 1)
        ):
            pairs.append((row["score"], row["is_default"]))
    return pairs_by_scorecard


def test_binned_roc_auc_matches_pairwise_auc(spark, odd_book, usable_scores):
    rows = scorecards.roc_auc_binned(spark, odd_book).collect()
    assert sorted(row.scorecard for row in rows) == sorted(usable_scores)
    for row in rows:
        scores = [score for score, _ in usable_scores[row.scorecard]]
        labels = [label for _, label in usable_scores[row.scorecard]]
        assert (row.n_defaults, row.n_others) == (labels.count(1), labels.count(0))
        assert row.auc == pytest.approx(
            brute_force.pairwise_auc(labels, scores), abs=0.001
        )


def test_isotonic_calibration_matches_brute_force(
    spark, odd_book, usable_scores, as_if_large
):
    rows = sorted(scorecards.isotonic_score_calibration(spark, odd_book).collect())
    assert {row.scorecard for row in rows} == {
        name for name, pairs in usable_scores.items() if pairs
    }
    for name, pairs in usable_scores.items():
        labels_by_score = defaultdict(list)
        for score, label in sorted(pairs):
            labels_by_score[score].append(label)
        n = list(map(len, labels_by_score.values()))
        n_defaults = list(map(sum, labels_by_score.values()))
        scorecard_rows = [row for row in rows if row.scorecard == name]
        assert [row[1:4] for row in scorecard_rows] == list(
            zip(labels_by_score, n, n_defaults)
        )
        assert [row.calibrated for row in scorecard_rows] == pytest.approx(
            brute_force.brute_force_isotonic(n, n_defaults)
        )


def test_present_value_at_implied_rate_equals_principal(spark, odd_book):
    def is_between(value, low, high) -> bool:
        return value is not None and low <= value <= high

    valid_loans = {
        loan["loan_id"]: loan
        for loan in made_up.make_edge_case_tables()["loans"]
        if is_between(loan["year_of_loan"], 1, 50)
        and is_between(loan["total_loan"], 0.01, 1e12)
        and is_between(loan["monthly_payment"], 0.01, 1e12)
    }
    rows = portfolio.implied_interest_rate(spark, odd_book).collect()
    assert sorted(row.loan_id for row in rows) == sorted(valid_loans)
    assert (
        min(row.implied_rate for row in rows)
        < 0
        < max(row.implied_rate for row in rows)
    )
    for row in rows:
        loan = valid_loans[row.loan_id]
        months = np.arange(1, 12 * loan["year_of_loan"] + 1)
        present_values = (
            loan["monthly_payment"] / (1 + row.implied_rate / 1200) ** months
        )
        assert present_values.sum() == pytest.approx(loan["total_loan"], rel=1e-9)
        assert row.implied_rate == pytest.approx(1200 * (row.monthly_factor - 1))
        assert row.stated_rate == loan["interest"]
