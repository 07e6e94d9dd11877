"""Model fits share computation and limit concurrency so their rows fit in cluster memory."""

import threading
import time

import pytest
from pyspark.sql import functions as F

from loanlens.models import training
from loanlens.plans import cross_fitting, prediction
from tests import made_up
from tests.brute_force import pairwise_auc


@pytest.fixture
def source(tmp_path) -> str:
    """Write 300 loans spanning three years, with labels loosely correlated with the features."""
    loans = [
        made_up.loan(
            i,
            **{f"f{k}": float(i * (k + 3) % (11 + 2 * k)) for k in range(6)},
            issue_date=f"{2015 + i % 3}-07-01",
            is_default=int(i * 3 % 11 + i % 7 > 9),
        )
        for i in range(300)
    ]
    applications = [made_up.loan(1, applied_at=None)]
    return made_up.write_tables(
        tmp_path / "in", loans=loans, loan_applications=applications
    )


@pytest.fixture
def running_fits(monkeypatch) -> list[int]:
    """Limit cluster capacity to one fit and record the number of active fits as each starts."""
    monkeypatch.setattr(training, "ROWS_PER_CORE", 1, raising=False)
    active_threads, active_counts = set(), []

    def track_concurrency(fit):
        def wrapper(*args):
            active_threads.add(threading.get_ident())
            active_counts.append(len(active_threads))
            time.sleep(0.2)
            try:
                return fit(*args)
            finally:
                active_threads.discard(threading.get_ident())

        return wrapper

    for model_type, fit in dict(training.FIT_FUNCTIONS).items():
        monkeypatch.setitem(training.FIT_FUNCTIONS, model_type, track_concurrency(fit))
    return active_counts


def test_large_folds_are_fitted_sequentially(spark, source, running_fits):
    assert cross_fitting.out_of_fold_predictions(spark, source).count() == 300
    assert running_fits == [1] * 5


def test_large_models_are_compared_sequentially(spark, source, running_fits):
    assert prediction.compare_default_models(spark, source).count() == 3
    assert running_fits == [1] * 3


def test_large_tree_and_forest_are_trained_sequentially(spark, source, running_fits):
    assert prediction.score_applications_with_trees(spark, source).count() == 2
    assert running_fits == [1] * 2
