"""Test the models against exact in-memory reference fits and on held-out loans."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector

from loanlens.models import training
from loanlens.models.categories import CategoryNumbering
from loanlens.models.default_model import DefaultModel
from loanlens.models.features import FEATURES
from loanlens.plans import book as book_jobs
from loanlens.plans import explanation, prediction, preparation
from loanlens.plans.quality import column_profile
from loanlens.sources.frames import create_local_df
from loanlens.sources.tables import read_loans, read_table
from loanlens.sql_checks import load_check_sql
from tests import made_up
from tests.brute_force import Labelled, Logistic, pairwise_auc
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def labelled(book) -> Labelled:
    return Labelled.read(book)


@pytest.fixture(scope="module")
def tree_predictions(spark, book):
    return held_out(prediction.decision_tree_predictions(spark, book))


@pytest.fixture(scope="module")
def forest_predictions(spark, book):
    return held_out(prediction.forest_predictions(spark, book))


def held_out(predictions_df):
    """Return predictions sorted by loan ID to match ``Labelled``, checking the 0.5 threshold."""
    pdf = predictions_df.toArrow().to_pandas().sort_values("loan_id")
    assert list(pdf["prediction"]) == list((pdf["probability"] > 0.5).astype(float))
    return pdf


def test_feature_names_are_in_expected_order(spark, small_book):
    assert len(FEATURES) == 39
    assert [FEATURES[i] for i in (0, 4, 33, 34)] == [
        "total_loan",
        "work_year",
        "f5",
        "class",
    ]
    features_field = preparation.prepare_features(spark, small_book).schema["features"]
    assert features_field.metadata["names"] == list(FEATURES)


def test_csv_features_match_parquet_features(spark, tmp_path):
    loans = [
        made_up.loan(1, industry="two\nlines"),
        made_up.loan(2, total_loan=made_up.NAN, work_year=None),
    ]
    source = made_up.write_tables(tmp_path / "in", loans=loans)
    book_jobs.csv_round_trip(spark, source, str(tmp_path / "csv"))
    csv_features_df = preparation.prepare_features(spark, str(tmp_path / "csv"))
    assert_same_rows(
        csv_features_df, preparation.prepare_features(spark, source).toArrow()
    )


def test_unseen_category_gets_next_index_and_zero_vector(spark):
    train_df = create_local_df(
        spark, [("b",), ("a",), ("c",), ("c",), (None,)], "kind string"
    )
    encoder = CategoryNumbering.learn(train_df, ["kind"])
    test_df = create_local_df(
        spark,
        [(0, "c"), (1, "-1"), (2, "a"), (3, "b"), (4, "new")],
        "at int, kind string",
    )
    for row in encoder.with_one_hot(encoder.with_indexes(test_df)).collect():
        assert (row.kind, row.n_unseen) == (row.at, int(row.at == 4))
        assert list(row.kind_onehot) == [float(i == row.at) for i in range(4)]


@pytest.mark.parametrize("source_name", ["book", "odd_book"])
def test_logistic_coefficients_minimise_objective(spark, request, source_name):
    source = request.getfixturevalue(source_name)
    train = Labelled.read(source).train
    reference = Logistic.fit(train.features, train.labels)
    coefficients_df = explanation.logistic_coefficients(spark, source)
    *rows, intercept = coefficients_df.orderBy("position").collect()
    coefficients = np.array([row.coefficient for row in rows])
    fitted = Logistic(coefficients, intercept.coefficient, reference.spread)
    train_data = (train.features, train.labels)
    objective_gap = fitted.objective(*train_data) - reference.objective(*train_data)
    assert objective_gap < 1e-7
    assert [row.stddev for row in rows] == pytest.approx(reference.spread)
    assert rows[FEATURES.index("policy_code")].coefficient == 0


@pytest.mark.parametrize("source_name", ["small_book", "odd_book"])
@pytest.mark.parametrize("variant", ["logistic", "class_weighted", "one_hot_logistic"])
def test_logistic_predictions_match_reference_fit(spark, request, source_name, variant):
    source = request.getfixturevalue(source_name)
    dataset = Labelled.read(source)
    if variant == "one_hot_logistic":
        one_hot = [
            column[:, None] == np.unique(column)
            for column in dataset.features[:, 34:].T
        ]
        features = np.hstack([dataset.features[:, :34], *one_hot])
        dataset = Labelled(dataset.loan_ids, dataset.labels, features, dataset.buckets)
    train, test = dataset.train, dataset.test
    weights = (
        1 / np.bincount(train.labels)[train.labels]
        if variant == "class_weighted"
        else None
    )
    reference = Logistic.fit(train.features, train.labels, weights=weights)
    predictions = held_out(getattr(prediction, f"{variant}_predictions")(spark, source))
    assert list(predictions["loan_id"]) == list(test.loan_ids)
    assert list(predictions["is_default"]) == list(test.labels)
    expected = reference.probability(test.features)
    assert list(predictions["probability"]) == pytest.approx(expected, abs=1e-3)


def test_predictions_support_filter_and_join(spark, small_book):
    scored_df = prediction.logistic_predictions(spark, small_book)
    ids_df = read_loans(spark, small_book).select("loan_id").distinct()
    flagged_df = (
        scored_df.where("probability > 0.5")
        .join(ids_df, "loan_id")
        .orderBy("probability")
    )
    assert len(flagged_df.collect()) == sum(held_out(scored_df)["prediction"]) > 0


@pytest.mark.parametrize("source_name", ["small_book", "odd_book"])
def test_score_applications_reuses_saved_model(spark, request, source_name, tmp_path):
    source = request.getfixturevalue(source_name)
    train = Labelled.read(source).train
    query = f"FROM ({load_check_sql('encode_applications')}) ORDER BY loan_id"
    encoded = run_sql(source, query).to_pydict()
    expected = Logistic.fit(train.features, train.labels).probability(
        np.array(encoded["features"])
    )
    prediction.score_applications(spark, source, str(tmp_path))
    # The second run has no loans to train on, so it must load the saved model.
    applications_path = f"{source}/loan_applications.parquet"
    predictions = held_out(
        prediction.score_applications(spark, applications_path, str(tmp_path))
    )
    assert list(predictions["loan_id"]) == encoded["loan_id"]
    assert list(predictions["probability"]) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("source_name", ["book", "odd_book"])
def test_tree_rules_reproduce_node_counts_and_predictions(spark, request, source_name):
    source = request.getfixturevalue(source_name)
    dataset = Labelled.read(source)
    predictions = held_out(prediction.decision_tree_predictions(spark, source))
    nodes = {
        row.node_id: row
        for row in explanation.decision_tree_rules(spark, source).collect()
    }

    def iter_decision_path(features):
        node = nodes[1]
        yield node
        while node.feature is not None:
            goes_right = features[FEATURES.index(node.feature)] > node.threshold
            node = nodes[2 * node.node_id + int(goes_right)]
            yield node

    node_labels = defaultdict(list)
    for features, label in zip(dataset.train.features, dataset.train.labels):
        for node in iter_decision_path(features):
            node_labels[node.node_id].append(label)
    for node_id, node in nodes.items():
        assert (node.n, node.n_defaults) == (
            len(node_labels[node_id]),
            sum(node_labels[node_id]),
        )
        assert node.n > 0 and node.depth == node_id.bit_length() - 1 <= 5
        assert node.prediction == float(2 * node.n_defaults > node.n)
    leaves = [
        list(iter_decision_path(features))[-1] for features in dataset.test.features
    ]
    default_rates = [leaf.n_defaults / leaf.n for leaf in leaves]
    assert list(predictions["probability"]) == pytest.approx(default_rates)


def test_tree_predictions_match_gini_classifier(spark, book, tree_predictions):
    splits = training.split_train_test(read_loans(spark, book))
    train_df, test_df = (
        df.withColumn("features", array_to_vector("features")) for df in splits
    )
    classifier = DecisionTreeClassifier(
        labelCol="is_default", impurity="gini", seed=training.SEED
    )
    expected_df = (
        classifier.fit(train_df).transform(test_df).select("loan_id", "prediction")
    )
    actual = zip(tree_predictions["loan_id"], tree_predictions["prediction"])
    assert sorted(map(tuple, expected_df.collect())) == list(actual)


def test_comparison_metrics_match_individual_models(
    spark, book, labelled, tree_predictions, forest_predictions
):
    train, test = labelled.train, labelled.test
    probabilities = {
        "tree": tree_predictions["probability"].to_numpy(),
        "logistic": Logistic.fit(train.features, train.labels).probability(
            test.features
        ),
        "forest": forest_predictions["probability"].to_numpy(),
    }
    metrics = {
        row.model: row
        for row in prediction.compare_default_models(spark, book).collect()
    }
    assert set(metrics) == set(probabilities)
    for name, row in metrics.items():
        predicted_default = probabilities[name] > 0.5
        assert (row.n_train, row.n_test) == (len(train.labels), len(predicted_default))
        assert row.n_test_defaults == sum(test.labels)
        assert row.tp == sum(predicted_default & (test.labels == 1))
        assert row.fp == sum(predicted_default & (test.labels == 0))
        assert row.tp + row.tn + row.fp + row.fn == row.n_test
        assert row.auc == pytest.approx(
            pairwise_auc(test.labels, probabilities[name]), abs=1e-4
        )
        assert row.auc >= (0.70 if name == "tree" else 0.75)
        assert (row.auc_raw == row.auc) == (name != "tree")


def test_forest_is_evaluated_on_all_edge_case_test_rows(spark, odd_book):
    test = Labelled.read(odd_book).test
    predictions = held_out(prediction.forest_predictions(spark, odd_book))
    assert list(predictions["loan_id"]) == list(test.loan_ids)
    assert predictions["probability"].between(0, 1).all()
    assert (predictions.groupby("loan_id")["probability"].nunique() == 1).all()
    metrics = (
        prediction.compare_default_models(spark, odd_book)
        .where("model = 'forest'")
        .first()
    )
    assert metrics.tp + metrics.fp == sum(predictions["prediction"])
    assert metrics.auc == pytest.approx(
        pairwise_auc(test.labels, predictions["probability"])
    )


def test_forest_has_no_test_label_leakage(spark, small_book, tmp_path):
    test_ids = set(Labelled.read(small_book).test.loan_ids)
    loans = pq.read_table(f"{small_book}/loans.parquet").to_pylist()
    flipped_loans = [
        (
            row | {"is_default": 1 - row["is_default"]}
            if row["loan_id"] in test_ids
            else row
        )
        for row in loans
    ]
    original_predictions, flipped_predictions = (
        held_out(prediction.forest_predictions(spark, source))
        for source in (small_book, made_up.write_tables(tmp_path, loans=flipped_loans))
    )
    assert list(original_predictions["probability"]) == list(
        flipped_predictions["probability"]
    )


def test_forest_is_independent_of_input_file_layout(spark, small_book, tmp_path):
    read_loans(spark, small_book).repartition(5).write.parquet(
        f"{tmp_path}/loans.parquet"
    )
    expected = prediction.forest_predictions(spark, small_book).toArrow()
    assert_same_rows(
        prediction.forest_predictions(spark, str(tmp_path)), expected, within=0
    )


@pytest.mark.parametrize("kind", ["tree", "forest"])
def test_tree_model_scores_match_after_save_and_load(spark, small_book, tmp_path, kind):
    model = DefaultModel.train(read_loans(spark, small_book), kind)
    model.save(f"{tmp_path}/model")
    applications_df = read_table(spark, small_book, "loan_applications")
    expected = model.score(applications_df, "loan_id", "user_id").distinct().toArrow()
    scored_df = prediction.score_applications(
        spark, small_book, str(tmp_path), kind=kind
    )
    assert_same_rows(scored_df, expected, within=0)
    with pytest.raises(FileNotFoundError, match="no logistic model"):
        prediction.score_applications(spark, small_book, str(tmp_path))


def test_statistics_and_fits_are_stable_with_extreme_outlier(
    spark, small_book, tmp_path
):
    loans = pq.read_table(f"{small_book}/loans.parquet").to_pylist()
    train_ids_df = training.split_train_test(read_loans(spark, small_book))[0].select(
        "loan_id"
    )
    outlier_id = min(row.loan_id for row in train_ids_df.collect())

    def write_with_outlier(amount: float) -> str:
        modified = [
            x | {"recircle_b": amount} if x["loan_id"] == outlier_id else x
            for x in loans
        ]
        return made_up.write_tables(tmp_path / str(amount), loans=modified)

    # All other values are negligible next to either outlier, so only the column's scale differs.
    large = write_with_outlier(1e50)
    huge = write_with_outlier(1e200)
    for job in (
        preparation.feature_correlations,
        prediction.class_weighted_predictions,
    ):
        assert_same_rows(job(spark, huge), job(spark, large).toArrow(), within=1e-4)
    expected = prediction.logistic_predictions(spark, large).toArrow()
    assert_same_rows(
        prediction.logistic_predictions(spark, huge), expected, within=1e-4
    )
    key_columns = {
        column_profile: "column_name",
        explanation.logistic_coefficients: "feature",
    }
    for job, key in key_columns.items():
        scaled, base = (
            job(spark, x).where(f"{key}='recircle_b'").first() for x in (huge, large)
        )
        assert scaled.stddev == pytest.approx(base.stddev * 1e150)


def test_logistic_regression_raises_when_not_converged(spark, small_book, monkeypatch):
    monkeypatch.setattr(training, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        prediction.logistic_predictions(spark, small_book)


def test_forest_importance_ranks_predictive_feature_first(spark, tmp_path):
    loans = [
        made_up.loan(i, f1=float(i % 10), f2=float(i % 7), is_default=int(i % 10 > 6))
        for i in range(300)
    ]
    df = explanation.forest_feature_importance(
        spark, made_up.write_tables(tmp_path, loans=loans)
    )
    ranked = df.orderBy("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, 40))
    assert [row.feature for row in ranked[:3]] == ["f1", "f2", "total_loan"]
    assert (
        sum(row.importance for row in ranked) == pytest.approx(1)
        and ranked[2].importance == 0
    )


def test_reasons_list_predictive_features_and_sum_to_probability(spark, tmp_path):
    predictive_features = [
        name for name in FEATURES if isinstance(made_up.loan(1)[name], float)
    ]

    def make_record(loan_id: int, is_risky: bool) -> dict:
        values = dict.fromkeys(predictive_features, 9.0 if is_risky else 2.0)
        return made_up.loan(
            loan_id, **values, is_default=int(is_risky), applied_at=None
        )

    source = made_up.write_tables(
        tmp_path,
        loans=[make_record(i, i % 4 == 0) for i in range(300)],
        loan_applications=[
            make_record(1, True),
            make_record(1, True),
            make_record(2, False),
        ],
    )
    reasons = (
        explanation.forest_prediction_reasons(spark, source, top=39)
        .orderBy("rank")
        .collect()
    )
    assert {(row.loan_id, row.value) for row in reasons} == {(1, 9.0)}
    assert {row.feature for row in reasons} <= set(predictive_features)
    contributions = [row.contribution for row in reasons]
    assert contributions == sorted(contributions, reverse=True)
    assert reasons[0].base_rate + sum(contributions) == pytest.approx(
        reasons[0].probability
    )


def test_single_class_input_predicts_that_class_and_empty_input_raises(spark, tmp_path):
    repaid_loans = [made_up.loan(i, f1=float(i)) for i in range(40)]
    source = made_up.write_tables(tmp_path / "calm", loans=repaid_loans)
    for row in prediction.compare_default_models(spark, source).collect():
        assert (row.tn, row.accuracy, row.auc) == (row.n_test, 1.0, None)
    with pytest.raises(ValueError, match="no labelled loans"):
        prediction.logistic_predictions(
            spark, made_up.write_tables(tmp_path / "empty", loans=[])
        )
