"""Feature engineering steps and exploratory feature analysis for the loan models."""

import logging
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    row_number,
)

from loanlens.functions.numbers import is_binary
from loanlens.models.categories import CategoryNumbering, build_category_index
from loanlens.models.features import (
    FEATURES,
    fill_missing,
    build_recode_expressions,
    with_features,
)
from loanlens.models.training import with_split
from loanlens.operators import metrics
from loanlens.operators.correlation import correlation_matrix
from loanlens.schema import CATEGORICAL_COLUMNS, LABEL, MISSING_NUMBER
from loanlens.sources.frames import create_local_df
from loanlens.sources.tables import read_loans, read_table

log = logging.getLogger(__name__)


def fill_missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Fill missing numeric and string values in the loan table with the sentinel -1."""
    return fill_missing(read_loans(spark, source))


def recode_tenure_and_dates(spark: SparkSession, source: str) -> DataFrame:
    """Convert each loan's tenure label and two date strings to numeric values."""
    recoded = (expr.alias(name) for name, expr in build_recode_expressions().items())
    return read_loans(spark, source).select("loan_id", *recoded)


def category_index(spark: SparkSession, source: str) -> DataFrame:
    """Index the values of each of the five categorical columns by descending frequency."""
    return build_category_index(read_loans(spark, source))


def one_hot_encoding(spark: SparkSession, source: str) -> DataFrame:
    """One-hot encode the five categorical columns as arrays with one element per category."""
    loans = read_loans(spark, source).select("loan_id", *CATEGORICAL_COLUMNS)
    indexer = CategoryNumbering.learn(loans)
    # Any consumer can read plain arrays. Models use sparse vectors from ``with_one_hot`` instead.
    one_hot_exprs = (
        f"array_insert(array_repeat(0d, {size - 1}), `{name}` + 1, 1d) AS {name}_onehot"
        for name, size in indexer.sizes.items()
    )
    return indexer.with_indexes(loans).selectExpr("loan_id", *one_hot_exprs)


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Split the loans deterministically into training and test sets, roughly 80/20."""
    return with_split(read_loans(spark, source).select("loan_id", LABEL))


def prepare_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the label (-1 if unknown) and the 39 unscaled features for every loan record.

    The feature names are logged, and are also available in ``FEATURES`` and the column metadata.
    """
    log.info("features: %s", ", ".join(FEATURES))
    loans = read_loans(spark, source)
    label = coalesce(LABEL, lit(MISSING_NUMBER)).alias(LABEL)
    return with_features(loans, CategoryNumbering.learn(loans), "loan_id", label).drop(
        "n_unseen"
    )


def encode_applications(spark: SparkSession, source: str) -> DataFrame:
    """Build the 39 features for each application, using the loan book's category index.

    ``n_unseen`` counts the categorical columns whose value does not appear in the loan book.
    """
    indexer = CategoryNumbering.learn(read_loans(spark, source))
    applications = read_table(spark, source, "loan_applications").drop(
        "user_id", "applied_at"
    )
    return with_features(applications.distinct(), indexer, "loan_id")


def feature_auc_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank the features by the distance of their univariate ROC AUC from the 0.5 baseline."""
    auc_df = metrics.roc_auc(
        _unpivot_features(spark, source), ["position"], also={"n_distinct": lit(1)}
    )
    names_df = create_local_df(
        spark, zip(FEATURES, range(len(FEATURES))), "feature string, position int"
    )
    # The unpartitioned window covers only 39 rows, one per feature.
    rank_window = Window.orderBy(F.abs("gini").desc(), "position")
    return names_df.join(auc_df, "position", "left").select(
        "feature",
        "position",
        coalesce("n_distinct", lit(0)).cast("bigint").alias("n_distinct"),
        "auc",
        row_number().over(rank_window).alias("rank"),
    )


def feature_information_value(
    spark: SparkSession, source: str, *, bands: int = 10
) -> DataFrame:
    """Bin every feature by quantile, highest values first, and report the default risk per bin.

    ``weight_of_evidence`` is the log of a bin's share of all defaults divided by its share of all
    non-defaults, with 0.5 added to each count to keep it finite. ``information_value`` aggregates
    it over a feature's bins and, unlike ROC AUC, also captures non-monotonic relationships.
    """
    counts = metrics.count_per_score(_unpivot_features(spark, source), ["position"])
    binned = metrics.bin_by_quantile(
        metrics.with_cumulative_counts(counts, ["position"]), ["position"], bands
    )
    # Each window partition holds only the bins of one feature.
    feature_window = Window.partitionBy("position")
    defaults = col("n_defaults") + 0.5
    non_defaults = col("n") - col("n_defaults") + 0.5
    default_share, non_default_share = (
        n / F.sum(n).over(feature_window) for n in (defaults, non_defaults)
    )
    woe_df = binned.withColumns(
        {
            "weight_of_evidence": F.log(default_share / non_default_share),
            "lead": default_share - non_default_share,
        }
    )
    information_value = F.sum(col("lead") * col("weight_of_evidence")).over(
        feature_window
    )
    return woe_df.select(
        get(lit(list(FEATURES)), col("position")).alias("feature"),
        "position",
        "band",
        col("min_score").alias("min_value"),
        col("max_score").alias("max_value"),
        "n",
        "n_defaults",
        "weight_of_evidence",
        information_value.alias("information_value"),
    )


def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Pearson correlation of every feature pair, and of each feature with the label.

    The correlation is null if either variable is constant.
    """
    names = (*FEATURES, LABEL)
    values = array_append("features", col(LABEL).cast("double"))
    values_df = _load_labelled_features(spark, source).select(values.alias("values"))
    n, matrix = correlation_matrix(values_df, "values", len(names))
    pairs = [
        (names[a], names[b], n, None if np.isnan(matrix[a, b]) else float(matrix[a, b]))
        for a, b in combinations(range(len(names)), 2)
    ]
    schema = "feature_a string, feature_b string, n bigint, correlation double"
    return create_local_df(spark, pairs, schema)


def _unpivot_features(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per labelled loan and feature, with the feature value in ``score``."""
    features_df = _load_labelled_features(spark, source)
    return features_df.select(LABEL, posexplode("features").alias("position", "score"))


def _load_labelled_features(spark: SparkSession, source: str) -> DataFrame:
    loans = read_loans(spark, source)
    return with_features(
        loans.where(is_binary(LABEL)), CategoryNumbering.learn(loans), LABEL
    )
