"""Tests for jobs that persist models and reuse them for scoring."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanlens.models.default_model import ModelSet
from loanlens.models.registry import ModelRegistry
from loanlens.plans import prediction
from loanlens.plans.refresh import refresh_default_model
from loanlens.sources.tables import read_loans, read_table
from loanlens.sql_checks import load_check_sql
from tests import made_up
from tests.brute_force import Labelled, Logistic, pairwise_auc
from tests.comparing import assert_same_rows, run_sql
from tests.files import stopping_at


def make_separable_loan_fields(loan_id: int) -> dict:
    return {
        "total_loan": 1000.0 * (1 + loan_id % 10),
        "is_default": int(loan_id % 10 > 6),
    }


@pytest.fixture
def mislabelled_book(tmp_path) -> str:
    """Write synthetic loans with inverted labels, plus deliveries that correct them."""
    correct = {loan_id: make_separable_loan_fields(loan_id) for loan_id in range(200)}
    inverted = {
        key: row | {"is_default": 1 - row["is_default"]} for key, row in correct.items()
    }
    return made_up.write_tables(
        tmp_path / "in",
        loans=[made_up.loan(key, **row) for key, row in inverted.items()],
        loan_deliveries=[
            made_up.make_delivery(key, key, 1, **row) for key, row in correct.items()
        ],
        loan_applications=[made_up.loan(1000, total_loan=10_000.0)],
    )


def test_saved_trees_score_each_application_once_and_match_fresh_models(
    spark, odd_book, tmp_path
):
    output = str(tmp_path / "out")
    kinds = ["tree", "forest"]
    scored = prediction.score_applications_with_trees(spark, odd_book, output).toArrow()
    assert scored.column_names == [
        "model",
        "loan_id",
        "user_id",
        "probability",
        "prediction",
    ]
    assert all(
        row["prediction"] == (row["probability"] > 0.5) for row in scored.to_pylist()
    )

    applications_df = read_table(spark, odd_book, "loan_applications")
    fresh_models = ModelSet.train(read_loans(spark, odd_book), kinds)
    wide_df = fresh_models.probabilities(
        applications_df, "loan_id", "user_id"
    ).distinct()
    expected_df = wide_df.unpivot(["loan_id", "user_id"], kinds, "model", "probability")
    assert_same_rows(expected_df, scored.drop_columns("prediction"))

    # This source has no training data, so scoring must reuse the saved models.
    rows = pq.read_table(f"{odd_book}/loan_applications.parquet").to_pylist()
    new_source = made_up.write_tables(tmp_path / "later", loan_applications=rows)
    assert_same_rows(
        prediction.score_applications_with_trees(spark, new_source, output), scored
    )


def test_refresh_counts_and_metrics_match_reference(spark, book, tmp_path):
    merged = run_sql(book, load_check_sql("merge_loan_deliveries")).to_pylist()
    corrected = Labelled.read(
        made_up.write_tables(tmp_path, loans=merged, loan_applications=[])
    )
    old, new = (
        refresh_default_model(spark, book).orderBy("model", ascending=False).collect()
    )

    test = corrected.test
    assert (old.n_train, new.n_train) == tuple(
        len(dataset.train.labels) for dataset in (Labelled.read(book), corrected)
    )
    for row in (old, new):
        assert (row.n_test, row.n_test_defaults) == (
            len(test.labels),
            test.labels.sum(),
        )
    ref_model = Logistic.fit(corrected.train.features, corrected.train.labels)
    probabilities = ref_model.probability(test.features)
    brier = np.mean((probabilities - test.labels) ** 2)
    assert (new.mean_probability, new.brier, new.auc) == pytest.approx(
        (probabilities.mean(), brier, pairwise_auc(test.labels, probabilities)),
        abs=2e-4,
    )
    assert (old.is_active, new.is_active) == (
        new.brier >= old.brier,
        new.brier < old.brier,
    )


def test_better_model_is_promoted_only_after_refresh_completes(
    spark, mislabelled_book, tmp_path
):
    output = str(tmp_path / "models")

    def get_prediction() -> float:
        scored_df = prediction.score_applications(
            spark, mislabelled_book, registry=output
        )
        return scored_df.first().prediction

    with stopping_at("decisions", 1):
        refresh_default_model(spark, mislabelled_book, output)
    assert (ModelRegistry(spark, output).active().model_version, get_prediction()) == (
        0,
        0.0,
    )

    rows = refresh_default_model(spark, mislabelled_book, output).collect()
    assert {row.model: (row.auc, row.is_active) for row in rows} == {
        "old": (0.0, False),
        "new": (1.0, True),
    }
    assert (ModelRegistry(spark, output).active().model_version, get_prediction()) == (
        2,
        1.0,
    )


def test_old_model_stays_active_when_test_set_is_empty(
    spark, mislabelled_book, tmp_path
):
    train_ids = Labelled.read(mislabelled_book).train.loan_ids.tolist()
    loans = [
        made_up.loan(loan_id, **make_separable_loan_fields(loan_id))
        for loan_id in train_ids
    ]
    source = made_up.write_tables(tmp_path / "few", loans=loans, loan_deliveries=[])
    assert sorted(map(tuple, refresh_default_model(spark, source).collect())) == [
        ("new", len(loans), 0, 0, None, None, None, False),
        ("old", len(loans), 0, 0, None, None, None, True),
    ]
