"""Explainability reports on the default models, intended for credit officers."""

from statistics import fmean

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    first,
    get,
    lit,
    posexplode,
    row_number,
    when,
)

from loanlens.models import training
from loanlens.models.default_model import DefaultModel
from loanlens.models.features import FEATURES, with_features
from loanlens.models.trees import leaf_contributions, read_trees
from loanlens.sources.frames import create_local_df
from loanlens.sources.storage import resolve_output_folder
from loanlens.sources.tables import read_loans, read_table


def logistic_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Return the logistic model's coefficients and intercept, in log odds of default.

    ``coefficient`` is per unit of the feature and ``standardized`` per standard deviation.
    """
    train, _ = training.split_train_test(read_loans(spark, source))
    with training.cached(train):
        model = training.fit_logistic(train)
        stddevs = training.compute_feature_stddev(train)
    feature_stats = zip(FEATURES, stddevs.tolist(), model.coefficients.tolist())
    rows = [
        (name, position, stddev, coefficient, coefficient * stddev)
        for position, (name, stddev, coefficient) in enumerate(feature_stats)
    ]
    return create_local_df(
        spark,
        [*rows, ("intercept", len(FEATURES), None, model.intercept, None)],
        "feature string, position int, stddev double, coefficient double, standardized double",
    )


def decision_tree_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return the decision tree as one row per node, with the node's training row counts.

    From node k, a value at or below ``threshold`` goes to node 2k and any other to node 2k + 1.
    """
    train, _ = training.split_train_test(read_loans(spark, source))
    with training.cached(train):
        (nodes,) = read_trees(spark, training.fit_tree(train))
    rows = [
        (
            node.number,
            node.depth,
            None if node.position is None else FEATURES[node.position],
            node.threshold,
            node.n,
            node.n_defaults,
            float(node.default_share > training.THRESHOLD),
        )
        for node in sorted(nodes, key=lambda node: node.number)
    ]
    return create_local_df(
        spark,
        rows,
        "node_id int, depth int, feature string, threshold double, n bigint, n_defaults bigint,"
        " prediction double",
    )


def forest_feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank features by normalized mean decrease in Gini impurity across the forest's trees."""
    train, _ = training.split_train_test(read_loans(spark, source))
    with training.cached(train):
        importance = training.fit_forest(train).featureImportances.toArray().tolist()
    ranked = sorted(range(len(FEATURES)), key=lambda position: -importance[position])
    rows = [
        (FEATURES[idx], idx, importance[idx], rank)
        for rank, idx in enumerate(ranked, 1)
    ]
    return create_local_df(
        spark, rows, "feature string, position int, importance double, rank int"
    )


def forest_prediction_reasons(
    spark: SparkSession, source: str, output: str | None = None, *, top: int = 3
) -> DataFrame:
    """Return the top positive feature contributions for each application the forest flags.

    ``contribution`` is the change in probability from the splits on a feature along the
    application's decision paths. ``base_rate`` plus all contributions equals ``probability``.
    ``value`` is the encoded feature value, so a category appears as its index.

    Uses the forest saved under ``output``, e.g. by ``score_applications_by_forest``. If none
    exists, one is trained and saved first.
    """
    output = resolve_output_folder(spark, output, "application-scores")
    model = DefaultModel.stored(spark, source, f"{output}/model", "forest")
    forest = model.fitted
    category_index = model.numbering
    trees = read_trees(spark, forest)

    applications = read_table(spark, source, "loan_applications").drop(
        "user_id", "applied_at"
    )
    encoded = with_features(applications.distinct(), category_index, "loan_id")
    scored = training.with_probability(forest.setLeafCol("leaves"), encoded)
    # A filter would score every application twice; exploding a null array drops the row instead.
    leaves = vector_to_array("leaves").cast("array<int>")
    flagged_leaves = when(col("probability") > training.THRESHOLD, leaves)
    paths = scored.select(
        "loan_id",
        "probability",
        "features",
        posexplode(flagged_leaves).alias("tree", "leaf"),
    )
    # Small enough to broadcast: 50 trees of at most 128 leaves, with at most 7 features per path.
    contributions = broadcast(leaf_contributions(spark, trees))
    reasons = (
        paths.join(contributions, ["tree", "leaf"])
        .groupBy("loan_id", "position")
        .agg(
            first("probability").alias("probability"),
            first(get("features", col("position"))).alias("value"),
            F.sum("contribution").alias("contribution"),
        )
    )
    rank_window = Window.partitionBy("loan_id").orderBy(
        desc("contribution"), "position"
    )
    positive_reasons = reasons.where("contribution > 0")
    ranked = positive_reasons.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= top).select(
        "loan_id",
        "probability",
        lit(fmean(nodes[0].default_share for nodes in trees)).alias("base_rate"),
        "rank",
        get(lit(list(FEATURES)), col("position")).alias("feature"),
        "value",
        "contribution",
    )
