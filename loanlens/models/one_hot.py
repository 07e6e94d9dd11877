"""Logistic regression with one-hot encoded categorical features."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from loanlens.models import training
from loanlens.models.categories import CategoryNumbering
from loanlens.models.features import FEATURES
from loanlens.operators.joins import fits_broadcast, lookup
from loanlens.schema import CATEGORICAL_COLUMNS, LABEL
from loanlens.sources.frames import create_local_df

_N_NUMERIC_FEATURES = len(FEATURES) - len(CATEGORICAL_COLUMNS)


def fit_one_hot_logistic(
    train_df: DataFrame, category_index: CategoryNumbering
) -> training.LogisticModel:
    """Fit on the numeric features followed by a sparse one-hot slot per known category value."""
    numeric_vector = array_to_vector(F.slice("features", 1, _N_NUMERIC_FEATURES))
    unpacked = train_df.select(
        LABEL,
        numeric_vector.alias(
            "plain", metadata={"ml_attr": {"num_attrs": _N_NUMERIC_FEATURES}}
        ),
        *(_index(name).alias(name) for name in CATEGORICAL_COLUMNS),
    )
    input_cols = ["plain", *(f"{name}_onehot" for name in CATEGORICAL_COLUMNS)]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    encoded = assembler.transform(category_index.with_one_hot(unpacked))
    # Use a tight tolerance: rare values lie many standard deviations out, which magnifies fit error.
    return training.fit_logistic(encoded, tolerance=1e-8)


def with_one_hot_log_odds(
    df: DataFrame, model: training.LogisticModel, category_index: CategoryNumbering
) -> DataFrame:
    """Add ``log_odds`` from ``features``, joining each categorical column to its coefficients."""
    df = df.withColumn("log_odds", training.log_odds(model, range(_N_NUMERIC_FEATURES)))
    offset = _N_NUMERIC_FEATURES
    for name in CATEGORICAL_COLUMNS:
        weights = model.coefficients[
            offset : offset + category_index.sizes[name]
        ].tolist()
        weights_df = create_local_df(
            df.sparkSession, enumerate(weights), "_index long, _weight double"
        )
        df = df.withColumn("_index", _index(name).cast("long"))
        df = lookup(df, weights_df, ["_index"], small=fits_broadcast(weights_df))
        log_odds = col("log_odds") + coalesce("_weight", lit(0.0))
        df = df.withColumn("log_odds", log_odds).drop("_index", "_weight")
        offset += len(weights)
    return df


def _index(column_name: str) -> Column:
    return col("features")[FEATURES.index(column_name)]
