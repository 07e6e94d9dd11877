"""Forests for large datasets train on compact binned rows, by the same rules as for small ones."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from loanlens.models import training
from loanlens.models.default_model import DefaultModel
from loanlens.plans import explanation, prediction
from loanlens.sources.frames import create_local_df
from tests import made_up
from tests.brute_force import pairwise_auc

EXAMPLES_SCHEMA = "features array<double>, is_default int"


@pytest.fixture(autouse=True)
def every_book_is_large(monkeypatch):
    """Force the large-dataset path, which must avoid MLlib because it holds per-row objects."""
    monkeypatch.setattr(training, "MLLIB_FOREST_ROWS", 0, raising=False)
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("fitted by MLlib")
    )


@pytest.fixture
def examples() -> tuple[np.ndarray, np.ndarray]:
    """Return nine features (one constant, one huge) and noisy labels based on two of the others."""
    rng = np.random.default_rng(5)
    features = rng.integers(0, 12, (600, 9)).astype(float)
    features[:, 7], features[:, 8] = 3.0, (features[:, 8] - 5) * 2.9e307
    return features, (
        features[:, 0] + features[:, 1] + rng.normal(0, 3, 600) > 13
    ).astype(int)


@pytest.fixture
def decided(tmp_path) -> str:
    """Write loans whose label depends only on ``f1``, plus a low- and a high-risk application."""
    loans = [
        made_up.loan(i, f1=float(i % 10), is_default=int(i % 10 > 4))
        for i in range(400)
    ]
    applications = [
        made_up.loan(i, f1=f1, applied_at=None) for i, f1 in ((1, 0.0), (2, 9.0))
    ]
    return made_up.write_tables(
        tmp_path / "in", loans=loans, loan_applications=applications
    )


def make_examples_df(spark, features: np.ndarray, labels: np.ndarray):
    return create_local_df(
        spark, zip(features.tolist(), labels.tolist()), EXAMPLES_SCHEMA
    )


def test_binned_forest_meets_minimum_auc_on_holdout_set(spark, book):
    scored = prediction.forest_predictions(spark, book).toArrow().to_pandas()
    assert scored["probability"].between(0, 1).all()
    assert (
        pairwise_auc(scored["is_default"].to_numpy(), scored["probability"].to_numpy())
        >= 0.8
    )


def test_binned_forest_is_saved_and_reproduces_scores(spark, decided, tmp_path):
    output = str(tmp_path / "out")
    first_rows = sorted(
        prediction.score_applications_by_forest(spark, decided, output).collect()
    )
    assert [row.prediction for row in first_rows] == [0.0, 1.0]
    forest = DefaultModel.load(spark, f"{output}/model", "forest").fitted
    assert (len(forest.trees), forest.getMaxDepth(), forest.getMaxBins()) == (
        50,
        7,
        700,
    )
    rerun_df = prediction.score_applications_by_forest(spark, decided, output)
    assert sorted(rerun_df.collect()) == first_rows


def test_binned_forest_base_rate_and_contributions_sum_to_probability(spark, decided):
    (reason,) = explanation.forest_prediction_reasons(spark, decided, top=39).collect()
    assert (reason.loan_id, reason.feature, reason.value) == (2, "f1", 9.0)
    assert reason.base_rate + reason.contribution == pytest.approx(reason.probability)
