"""Jobs that train default models and generate predictions.

Models are fitted on the training set from ``train_test_split`` and evaluated on its test set.
Only loans labelled 0 or 1 are used, and duplicate records are not removed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from loanlens.models import training
from loanlens.models.categories import CategoryNumbering
from loanlens.models.default_model import DefaultModel, ModelSet
from loanlens.models.one_hot import fit_one_hot_logistic, with_one_hot_log_odds
from loanlens.models.registry import ModelRegistry
from loanlens.models.trees import leaves, read_trees
from loanlens.operators import metrics
from loanlens.schema import LABEL
from loanlens.sources.releases import publish_table
from loanlens.sources.storage import resolve_output_folder
from loanlens.sources.tables import read_loans, read_table


def decision_tree_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict default for every held-out loan with a decision tree of depth 5."""
    return _fit_and_predict(
        training.fit_tree, *training.split_train_test(read_loans(spark, source))
    )


def logistic_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict default for every held-out loan with a regularised logistic regression."""
    return _fit_and_predict(
        training.fit_logistic, *training.split_train_test(read_loans(spark, source))
    )


def forest_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict default for every held-out loan with a random forest of 50 trees of depth 7."""
    return _fit_and_predict(
        training.fit_forest, *training.split_train_test(read_loans(spark, source))
    )


def class_weighted_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict default with a logistic regression that uses balanced class weights to raise recall."""
    train_df, test_df = training.split_train_test(read_loans(spark, source))
    return _fit_and_predict(training.fit_balanced_logistic, train_df, test_df)


def one_hot_logistic_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict default with a logistic regression on one-hot encoded categorical features.

    With index encoding, the model would treat a category's frequency rank as a numeric quantity.
    """
    loans = read_loans(spark, source)
    indexer = CategoryNumbering.learn(loans)
    train_df, test_df = training.split_train_test(loans, indexer)
    with training.cached(train_df):
        model = fit_one_hot_logistic(train_df, indexer)
    probability = training.sigmoid(col("log_odds")).alias("probability")
    scored = with_one_hot_log_odds(test_df, model, indexer).select(
        "loan_id", LABEL, probability
    )
    return training.with_prediction(scored)


def compare_default_models(spark: SparkSession, source: str) -> DataFrame:
    """Train the tree, logistic and forest models on the same split and compare their test metrics.

    ``auc`` ranks by probability. ``auc_raw`` ranks by the models' raw output, which for the tree is
    the number of training defaults in the leaf and so favours large leaves over risky ones.
    """
    train_df, test_df = training.split_train_test(read_loans(spark, source))
    with training.cached(train_df):
        n_train = train_df.count()
        fit_tasks = [
            partial(fit_fn, train_df) for fit_fn in training.FIT_FUNCTIONS.values()
        ]
        models = dict(
            zip(
                training.FIT_FUNCTIONS,
                training.fit_concurrently(spark, fit_tasks, n_train),
            )
        )

    (nodes,) = read_trees(spark, models["tree"])
    leaf_defaults = lit([float(leaf.n_defaults) for leaf in leaves(nodes)])
    models["tree"].setLeafCol("leaf")
    for name, model in models.items():
        test_df = training.with_probability(model, test_df, name)
    test_df = test_df.withColumn(
        "tree_raw", get(leaf_defaults, col("leaf").cast("int"))
    )
    scores = test_df.unpivot(LABEL, [*models, "tree_raw"], "ranking", "score")
    metrics_df = metrics.evaluate(
        training.with_prediction(scores, "score"), ["ranking"]
    )

    # The unpartitioned window covers only the four result rows.
    ranking, auc = col("ranking"), col("auc")
    tree_raw_auc = F.max(when(ranking == "tree_raw", auc)).over(Window.partitionBy())
    return (
        metrics_df.withColumn(
            "auc_raw", when(ranking == "tree", tree_raw_auc).otherwise(auc)
        )
        .where(ranking != "tree_raw")
        .select(
            ranking.alias("model"),
            lit(n_train).cast("bigint").alias("n_train"),
            (col("n_defaults") + col("n_others")).alias("n_test"),
            col("n_defaults").alias("n_test_defaults"),
            *metrics.CONFUSION_COLUMNS,
            *metrics.RATE_COLUMNS,
            "auc",
            "auc_raw",
        )
    )


def score_applications(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    kind: str = "logistic",
    registry: str = "",
) -> DataFrame:
    """Flag the applications that are likely to default, using a model that is trained only once.

    The first run saves the model to ``model`` under ``output``. Every run scores with the saved
    model and publishes the ``predictions`` table. To retrain, use a different ``output``.
    ``kind`` is ``logistic``, ``tree`` or ``forest``. If ``registry`` points to the output of
    ``refresh_default_model``, training is skipped and the registry's active model is used instead.
    """
    output = resolve_output_folder(spark, output, "application-scores")
    if registry:
        model = ModelRegistry(spark, registry).load_active()
    else:
        model = DefaultModel.stored(spark, source, f"{output}/model", kind)
    scored = model.score(
        read_table(spark, source, "loan_applications"), "loan_id", "user_id"
    )
    return publish_table(scored.dropDuplicates(["loan_id"]), output, "predictions")


def score_applications_by_forest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run ``score_applications`` with a saved random forest, the model that ranks risk best."""
    return score_applications(spark, source, output, kind="forest")


def score_applications_with_trees(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score every application with both a saved decision tree and a saved random forest.

    The first run trains both models and saves them with their category index to ``models`` under
    ``output``. Every run loads them and publishes the ``predictions`` table, which has one row per
    model and application. Applications are deduplicated by ``loan_id``.
    """
    output = resolve_output_folder(spark, output, "application-tree-scores")
    models = ModelSet.stored(spark, source, f"{output}/models", ["tree", "forest"])
    id_columns = ["loan_id", "user_id"]
    scored = models.probabilities(
        read_table(spark, source, "loan_applications"), *id_columns
    )
    unpivoted = scored.dropDuplicates(["loan_id"]).unpivot(
        id_columns, None, "model", "probability"
    )
    predictions = training.with_prediction(
        unpivoted.select("model", *id_columns, "probability")
    )
    return publish_table(predictions, output, "predictions")


def _fit_and_predict(
    fit_fn: Callable[[DataFrame], training.Model],
    train_df: DataFrame,
    test_df: DataFrame,
) -> DataFrame:
    with training.cached(train_df):
        model = fit_fn(train_df)
    return training.score(model, test_df).select(
        "loan_id", LABEL, "probability", "prediction"
    )
