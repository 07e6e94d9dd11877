"""Train/test splitting, fitting and scoring for the three loan default model types.

Tree models are fitted as regressors on the 0/1 label. The variance of a binary label is half its
Gini impurity, so they choose the same splits as a Gini classifier, and a leaf's mean is its default
rate. MLlib's classifiers also merge sibling leaves that predict the same class. At a 20% default
rate that affects most leaves, and the pruned tree ranks risk noticeably worse.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    col,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType

from loanlens.functions.loans import split_bucket
from loanlens.functions.numbers import is_binary
from loanlens.functions.sql_text import make_codegen_friendly
from loanlens.models.binned_forest import grow_forest
from loanlens.models.categories import CategoryNumbering
from loanlens.models.features import with_features
from loanlens.schema import LABEL

SEED = 42
TRAIN_PERCENT = 80
THRESHOLD = 0.5
MAX_ITERATIONS = 1000

# Row limit for MLlib forests, their input partition count, and the chunk size for duplicate rows.
MLLIB_FOREST_ROWS = 2_000_000
_FOREST_PARTITIONS = 8
_FOREST_ROWS_PER_PARTITION = 25_000

# Approximate cache capacity per core. Each running fit caches its own copy of the training data.
ROWS_PER_CORE = 1_000_000
_MAX_CONCURRENT_FITS = 8

# Cached features take about 330 bytes per row, ten times the row's size in Parquet.
CACHED_PARTITION_ROWS = 250_000

# Sums of squares of values up to this limit do not overflow, regardless of row count.
_MAX_UNSCALED_VALUE = 1e100


@dataclass(frozen=True)
class LogisticModel:
    """Fitted logistic regression, with coefficients in log odds of default per feature unit."""

    coefficients: np.ndarray
    intercept: float


Model = LogisticModel | DecisionTreeRegressionModel | RandomForestRegressionModel


def with_split(
    rows: DataFrame,
    key: str = "loan_id",
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``split`` (``train`` or ``test``).

    The split is based on a hash of the key, so duplicates stay together. Unlike ``randomSplit``,
    it is deterministic across runs, partitionings and task retries.
    """
    bucketed_df = rows.withColumn("bucket", split_bucket(key, seed))
    split = when(col("bucket") < train_percent, "train").otherwise("test")
    return bucketed_df.withColumn("split", split)


def split_train_test(
    loans: DataFrame, numbering: CategoryNumbering | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split loans labelled 0 or 1 as in ``with_split``, keeping the id, label and ``features``."""
    numbering = numbering or CategoryNumbering.learn(loans)
    labelled_df = loans.where(is_binary(LABEL))
    features_df = with_features(labelled_df, numbering, "loan_id", LABEL).drop(
        "n_unseen"
    )
    is_train = split_bucket("loan_id", SEED) < TRAIN_PERCENT
    return features_df.where(is_train), features_df.where(~is_train)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        if rows.isEmpty():
            raise ValueError("there are no labelled loans to learn from")
        yield rows
    finally:
        rows.unpersist()


def repartition_if_large(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition evenly if ``n_rows`` exceeds ``CACHED_PARTITION_ROWS`` per core."""
    n_partitions = -(-n_rows // CACHED_PARTITION_ROWS)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_partitions) if n_partitions > n_cores else rows


def fit_logistic(
    train: DataFrame,
    penalty: float = 0.01,
    *,
    weight: str | None = None,
    tolerance: float = 1e-6,
) -> LogisticModel:
    """Fit a logistic regression to convergence, with an L2 penalty on standardised coefficients."""
    weight_params = {"weightCol": weight} if weight else {}
    scaled_df, scales = _scale_features(train)
    model = LogisticRegression(
        featuresCol="scaled",
        labelCol=LABEL,
        family="binomial",
        regParam=penalty,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
        **weight_params,
    ).fit(scaled_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the regression has not converged in {MAX_ITERATIONS} iterations"
        )
    return LogisticModel(model.coefficients.toArray() * scales, model.intercept)


def fit_balanced_logistic(train: DataFrame, penalty: float = 0.01) -> LogisticModel:
    """Run ``fit_logistic`` with balanced class weights."""
    n_defaults, n_non_defaults = train.agg(
        *(count_if(col(LABEL) == label) for label in (1, 0))
    ).first()
    if not n_defaults or not n_non_defaults:
        return fit_logistic(train, penalty)
    # Zero out constant features, as fractional weights can give them a tiny nonzero variance.
    feature_exprs = (
        f"features[{i}]" if std else "0d"
        for i, std in enumerate(compute_feature_stddev(train))
    )
    weighted_df = train.select(
        LABEL,
        expr(f"array({', '.join(feature_exprs)})").alias("features"),
        when(col(LABEL) == 1, 1 / n_defaults)
        .otherwise(1 / n_non_defaults)
        .alias("weight"),
    )
    # MLlib standardises by the unbiased weighted variance; the penalty assumes population variance.
    bias_correction = 1 - (1 / n_defaults + 1 / n_non_defaults) / 4
    return fit_logistic(weighted_df, penalty * bias_correction, weight="weight")


def fit_tree(
    train: DataFrame, depth: int = 5, bins: int = 32
) -> DecisionTreeRegressionModel:
    """Fit a decision tree with Gini splits. Category indexes are treated as continuous features."""
    return DecisionTreeRegressor(
        featuresCol="vector", labelCol=LABEL, maxDepth=depth, maxBins=bins, seed=SEED
    ).fit(_with_vector(train))


def fit_forest(
    train: DataFrame, depth: int = 7, bins: int = 700, trees: int = 50
) -> RandomForestRegressionModel:
    """Fit a random forest with Gini splits, considering sqrt(n_features) features per split.

    Above ``MLLIB_FOREST_ROWS`` rows, ``grow_forest`` does the same using a compact row format.
    """
    forest = RandomForestRegressor(
        featuresCol="vector",
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        featureSubsetStrategy="sqrt",
        seed=SEED,
    )
    n_rows = train.count()
    if n_rows <= MLLIB_FOREST_ROWS:
        return forest.fit(_with_vector(_repartition_deterministically(train)))
    return grow_forest(
        forest, train.select(_feature_array(train).alias("features"), LABEL), n_rows
    )


FIT_FUNCTIONS = {"tree": fit_tree, "logistic": fit_logistic, "forest": fit_forest}


def fit_concurrently(
    spark: SparkSession, fits: Sequence[Callable[[], Model]], n_rows: int = 0
) -> list[Model]:
    """Run independent fits concurrently, as a single fit leaves the cluster idle between passes.

    Concurrency decreases as ``n_rows``, the training set size per fit, grows. Large fits saturate
    the cluster on their own, and running them together would spill their cached data to disk.
    """
    row_capacity = ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    with ThreadPoolExecutor(
        min(_MAX_CONCURRENT_FITS, -(-row_capacity // max(n_rows, 1)))
    ) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(fit)) for fit in fits]
        return [future.result() for future in futures]


def compute_feature_stddev(rows: DataFrame) -> np.ndarray:
    """Return the sample standard deviation of each feature."""
    scaled_df, scales = _scale_features(rows)
    return scaled_df.agg(Summarizer.std(col("scaled"))).first()[0].toArray() / scales


def log_odds(
    model: LogisticModel,
    positions: Sequence[int] | None = None,
    features: str = "features",
) -> Column:
    """Build the log odds as a SQL expression over ``features``, or only those at ``positions``."""
    weights = model.coefficients.tolist()
    indices = range(len(weights)) if positions is None else positions
    terms = (f"{weight!r}d * {features}[{i}]" for i, weight in zip(indices, weights))
    return expr(
        " + ".join(make_codegen_friendly([f"double('{model.intercept!r}')", *terms]))
    )


def sigmoid(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-logit))


def with_probability(
    model: Model, rows: DataFrame, name: str = "probability"
) -> DataFrame:
    """Add the model's probability of default."""
    if isinstance(model, LogisticModel):
        return rows.withColumn(name, sigmoid(log_odds(model)))
    return model.transform(_with_vector(rows), {model.predictionCol: name}).drop(
        "vector"
    )


def with_leaf_indices(model: Model, rows: DataFrame, name: str) -> DataFrame:
    """Add each row's leaf index for a tree, or a vector of leaf indices for a forest."""
    param_map = {model.predictionCol: "", model.leafCol: name}
    return model.transform(_with_vector(rows), param_map).drop("vector")


def with_prediction(rows: DataFrame, probability: str = "probability") -> DataFrame:
    """Add ``prediction``: 1 if the probability of default exceeds ``THRESHOLD``, else 0."""
    return rows.withColumn("prediction", (col(probability) > THRESHOLD).cast("double"))


def score(model: Model, rows: DataFrame) -> DataFrame:
    """Replace ``features`` with ``probability`` and ``prediction``."""
    return with_prediction(with_probability(model, rows)).drop("features")


def _with_vector(rows: DataFrame) -> DataFrame:
    is_array = isinstance(rows.schema["features"].dataType, ArrayType)
    return rows.withColumn(
        "vector", array_to_vector("features") if is_array else col("features")
    )


def _feature_array(rows: DataFrame) -> Column:
    is_array = isinstance(rows.schema["features"].dataType, ArrayType)
    return col("features") if is_array else vector_to_array(col("features"))


def _scale_features(rows: DataFrame) -> tuple[DataFrame, np.ndarray | float]:
    """Add ``scaled``, the features scaled into [-1, 1] by powers of two; also return the factors.

    This scaling is exact and preserves standardised values, while keeping squares from overflowing.
    If no magnitude exceeds ``_MAX_UNSCALED_VALUE``, the factor is 1, which avoids copying each
    vector on every later pass.
    """
    values = _feature_array(rows)
    max_abs = F.max(greatest(array_max("values"), -array_min("values")))
    rows = _with_vector(rows)
    if (
        rows.select(values.alias("values")).agg(max_abs).first()[0] or 0
    ) <= _MAX_UNSCALED_VALUE:
        return rows.withColumn("scaled", col("vector")), 1.0
    bounds = rows.agg(Summarizer.metrics("min", "max").summary(col("vector"))).first()[
        0
    ]
    _, exponents = np.frexp(
        np.maximum(-bounds["min"].toArray(), bounds["max"].toArray())
    )
    scales = np.ldexp(1.0, -np.clip(exponents, 0, 1022))
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(scales), inputCol="vector")
    return scaler.setOutputCol("scaled").transform(rows), scales


def _repartition_deterministically(rows: DataFrame) -> DataFrame:
    """Repartition and sort rows based only on their values and duplicate counts.

    Bootstrap sampling depends on row order within each partition, so this makes the forest
    reproducible regardless of file layout or cluster size. Heavily duplicated rows are split into
    chunks and spread across partitions.
    """
    group_cols = ["features", LABEL]
    chunk_size = _FOREST_ROWS_PER_PARTITION
    chunk_start = explode(sequence(lit(0), col("count") - 1, lit(chunk_size))).alias(
        "first"
    )
    chunks_df = rows.groupBy(*group_cols).count().select("*", chunk_start)
    chunks_df = chunks_df.repartition(
        _FOREST_PARTITIONS, *group_cols, "first"
    ).sortWithinPartitions(*group_cols)
    n_copies = least(col("count") - col("first"), lit(chunk_size)).cast("int")
    return chunks_df.select(
        "features", explode(array_repeat(LABEL, n_copies)).alias(LABEL)
    )
