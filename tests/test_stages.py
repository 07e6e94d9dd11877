"""Tests for ``pyspark.ml`` preprocessing and model stages, and out-of-fold predictions."""

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from loanlens.models import stages, training
from loanlens.models.default_model import DefaultModel
from loanlens.plans.cross_fitting import out_of_fold_predictions
from loanlens.sources.releases import open_release
from loanlens.sources.tables import read_loans, read_table
from loanlens.sql_checks import load_check_sql
from tests import made_up
from tests.brute_force import Labelled, Logistic
from tests.comparing import assert_same_rows, run_sql


def expected_fold(loan_id: int) -> int:
    return int(hashlib.md5(f"42:{loan_id}".encode()).hexdigest()[:8], 16) % 100 // 20


@pytest.mark.parametrize("kind", ["logistic", "tree"])
def test_loaded_pipeline_matches_default_model_on_raw_records(
    spark, odd_book, tmp_path, kind
):
    loans_df = read_loans(spark, odd_book)
    raw_df = read_table(spark, odd_book, "loan_applications")
    *feature_stages, classifier = stages.build_default_pipeline(kind).getStages()
    preprocessor = Pipeline(stages=feature_stages).fit(loans_df)
    train_df = training.with_split(loans_df).where("split = 'train'")
    Pipeline(stages=[*preprocessor.stages, classifier]).fit(train_df).save(
        str(tmp_path / "model")
    )

    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(raw_df)
    expected_df = DefaultModel.train(loans_df, kind).score(raw_df, *raw_df.columns)
    assert_same_rows(
        scored_df.select(expected_df.columns), expected_df.toArrow(), within=1e-6
    )


def test_cross_validator_tunes_pipeline_of_custom_and_builtin_stages(spark, small_book):
    slicer = VectorSlicer(
        inputCol="features", outputCol="few", names=["interest", "class_index"]
    )
    *feature_stages, _ = stages.build_default_pipeline().getStages()
    classifier = stages.DefaultClassifier(kind="tree", featuresCol="few")
    cv_model = CrossValidator(
        estimator=Pipeline(stages=[*feature_stages, slicer, classifier]),
        estimatorParamMaps=ParamGridBuilder().addGrid(classifier.depth, [0, 2]).build(),
        evaluator=BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="is_default"
        ),
        numFolds=2,
        parallelism=2,
        seed=1,
    ).fit(read_loans(spark, small_book).where("is_default IN (0, 1)"))
    assert cv_model.avgMetrics[0] == 0.5 and cv_model.avgMetrics[1] > 0.6
    assert cv_model.bestModel.stages[-1].fitted.depth == 2


def test_out_of_fold_predictions_match_reference_model(spark, small_book, tmp_path):
    loans = pq.read_table(f"{small_book}/loans.parquet").to_pylist()
    predictions = out_of_fold_predictions(
        spark, small_book, str(tmp_path / "out")
    ).collect()
    predictions_by_id = {row.loan_id: row for row in predictions}
    assert {row.loan_id: row.is_default for row in predictions} == {
        row["loan_id"]: row["is_default"] for row in loans
    }
    assert len(predictions) == len(predictions_by_id) and any(
        row.n_unseen for row in predictions
    )
    for fold in range(5):
        source = made_up.write_tables(
            tmp_path / str(fold),
            loans=[
                x
                for x in loans
                if expected_fold(x["loan_id"]) != fold and x["is_default"] in (0, 1)
            ],
            loan_applications=[x for x in loans if expected_fold(x["loan_id"]) == fold],
        )
        train = Labelled.read(source)
        ref_model = Logistic.fit(train.features, train.labels)
        for encoded in run_sql(
            source, load_check_sql("encode_applications")
        ).to_pylist():
            row = predictions_by_id[encoded["loan_id"]]
            assert (row.fold, row.n_unseen) == (fold, encoded["n_unseen"])
            assert (
                abs(
                    row.probability
                    - ref_model.probability(np.array(encoded["features"]))
                )
                < 2e-3
            )
            assert row.prediction == (row.probability > 0.5)
    assert len(open_release(spark, str(tmp_path / "out")).outputs) == 6


@pytest.mark.parametrize("label", [0, None])
def test_saved_pipeline_predicts_null_with_fewer_than_two_classes(
    spark, tmp_path, label
):
    source = made_up.write_tables(tmp_path, loans=[made_up.loan(1, is_default=label)])
    loans_df = read_loans(spark, source)
    stages.build_default_pipeline().fit(loans_df.dropna(subset="is_default")).save(
        str(tmp_path / "model")
    )
    row = PipelineModel.load(str(tmp_path / "model")).transform(loans_df).first()
    assert (row.probability, row.prediction, row.n_unseen) == (
        None,
        None,
        5 * (label is None),
    )
