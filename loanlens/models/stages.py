"""Feature preparation and loan default models as ``pyspark.ml`` stages.

They can be used in a ``Pipeline`` or ``CrossValidator`` alongside MLlib stages, and are saved and
loaded with it. ``build_default_pipeline`` chains them into a pipeline that fits on and scores raw
loan records. Each stage appends columns and leaves its input columns unchanged.
"""

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from loanlens.functions.numbers import is_binary
from loanlens.functions.sql_text import quote_identifiers, alias_expressions
from loanlens.models import training
from loanlens.models.categories import CategoryNumbering
from loanlens.models.default_model import load_model, save_model
from loanlens.models.features import (
    FEATURES,
    RECODERS,
    assemble_feature_array,
    build_recode_expressions,
)
from loanlens.schema import CATEGORICAL_COLUMNS, LABEL
from loanlens.sources import storage

# Column names of the 39 features after recoding and indexing.
FEATURE_COLUMNS = [
    (
        f"{name}_index"
        if name in CATEGORICAL_COLUMNS
        else f"{name}_number" if name in RECODERS else name
    )
    for name in FEATURES
]


def build_default_pipeline(kind: str = "logistic", **params: float) -> Pipeline:
    """Build a pipeline that recodes, indexes, imputes and assembles features, then classifies."""
    classifier = DefaultClassifier(kind=kind, **params)
    return Pipeline(
        stages=[LoanRecoder(), CategoryIndexer(), FeatureAssembler(), classifier]
    )


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Persistable stage that takes params as keyword arguments, falling back to ``defaults``."""

    defaults: dict = {}

    def __init__(self, **values):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**values)


class _FittedStage(_Stage):
    """Stage that saves its fitted state in a ``data`` directory alongside its params."""

    def save_data(self, spark: SparkSession, path: str) -> None:
        raise NotImplementedError

    def load_data(self, spark: SparkSession, path: str) -> None:
        raise NotImplementedError

    def write(self) -> DefaultParamsWriter:
        return _DataWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _DataReader(cls)


class _DataWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_data(self.sparkSession, f"{path}/data")


class _DataReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.load_data(self.sparkSession, f"{path}/data")
        return stage


class LoanRecoder(_Stage, Transformer):
    """Adds ``<column>_number`` for the tenure label and the two date strings; null if malformed."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"{name}_number": expr
                for name, expr in build_recode_expressions().items()
            }
        )


class CategoryIndexer(_Stage, Estimator, HasInputCols):
    """Indexes string columns of any cardinality by descending value frequency."""

    defaults = {"inputCols": list(CATEGORICAL_COLUMNS)}

    def _fit(self, df: DataFrame) -> "CategoryIndexerModel":
        numbering = CategoryNumbering.learn(df, self.getInputCols())
        return self._copyValues(CategoryIndexerModel(numbering))


class CategoryIndexerModel(_FittedStage, Model, HasInputCols):
    """Adds ``<column>_index`` and ``n_unseen``. Unseen values map to the next unused index."""

    def __init__(self, numbering: CategoryNumbering | None = None):
        super().__init__()
        self.numbering = numbering

    def save_data(self, spark: SparkSession, path: str) -> None:
        self.numbering.save(path)

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.numbering = CategoryNumbering.load(spark, path, self.getInputCols())

    def _transform(self, df: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        indexed_df = self.numbering.with_indexes(
            df.withColumn("_labels", struct(*input_cols))
        )
        original_exprs = (
            f"_labels.`{name}`" if name in input_cols else f"`{name}`"
            for name in df.columns
        )
        index_exprs = alias_expressions(
            quote_identifiers(input_cols), (f"{name}_index" for name in input_cols)
        )
        return indexed_df.selectExpr(*original_exprs, *index_exprs, "n_unseen")


class FeatureAssembler(_Stage, Transformer, HasInputCols, HasOutputCol):
    """Assembles numeric columns into a vector, imputing -1 for missing or non-finite values."""

    defaults = {"inputCols": FEATURE_COLUMNS, "outputCol": "features"}

    def _transform(self, df: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        attributes = [{"idx": i, "name": name} for i, name in enumerate(input_cols)]
        metadata = {
            "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(input_cols)}
        }
        vector = array_to_vector(assemble_feature_array(df, input_cols))
        return df.select("*", vector.alias(self.getOutputCol(), metadata=metadata))


class _ClassifierParams(HasFeaturesCol, HasLabelCol):
    kind = Param(
        Params._dummy(), "kind", "logistic, tree or forest", TypeConverters.toString
    )
    penalty = Param(
        Params._dummy(), "penalty", "a regression's L2 penalty", TypeConverters.toFloat
    )
    depth = Param(
        Params._dummy(), "depth", "the greatest depth of a tree", TypeConverters.toInt
    )
    trees = Param(
        Params._dummy(), "trees", "the size of a forest", TypeConverters.toInt
    )


class DefaultClassifier(_Stage, Estimator, _ClassifierParams):
    """Fits a loan default model of the given ``kind`` on rows labelled 0 or 1.

    Unless set, ``penalty``, ``depth`` and ``trees`` use the defaults in ``training``. If either
    class is missing from the data, fitting is skipped and the model predicts null.
    """

    defaults = {"kind": "logistic", "labelCol": LABEL}

    def _fit(self, df: DataFrame) -> "DefaultClassifierModel":
        kind = self.getOrDefault("kind")
        label_col = self.getLabelCol()
        if kind not in training.FIT_FUNCTIONS:
            raise ValueError(
                f"the kinds of model are {', '.join(training.FIT_FUNCTIONS)}, not {kind}"
            )
        params = {
            name: self.getOrDefault(name)
            for name in ("penalty", "depth", "trees")
            if self.isSet(name)
        }
        labelled_df = df.where(is_binary(label_col)).select(
            self.getFeaturesCol(), label_col
        )
        train_df = labelled_df.toDF("features", LABEL).persist()
        try:
            has_both_classes = train_df.agg(F.min(LABEL) < F.max(LABEL)).first()[0]
            model = (
                training.FIT_FUNCTIONS[kind](train_df, **params)
                if has_both_classes
                else None
            )
        finally:
            train_df.unpersist()
        return self._copyValues(DefaultClassifierModel(model))


class DefaultClassifierModel(_FittedStage, Model, _ClassifierParams):
    """Adds the ``probability`` of default and ``prediction``, which is 1 when it exceeds 0.5."""

    def __init__(self, fitted: training.Model | None = None):
        super().__init__()
        self.fitted = fitted

    def save_data(self, spark: SparkSession, path: str) -> None:
        if self.fitted is None:
            storage.create_text(
                spark, f"{path}/unfitted", "The rows lacked one of the labels."
            )
        else:
            save_model(spark, path, self.getOrDefault("kind"), self.fitted)

    def load_data(self, spark: SparkSession, path: str) -> None:
        if not storage.exists(spark, f"{path}/unfitted"):
            self.fitted = load_model(spark, path, self.getOrDefault("kind"))

    def _transform(self, df: DataFrame) -> DataFrame:
        model = self.fitted
        features_col = self.getFeaturesCol()
        if model is None:
            scored_df = df.withColumn("probability", lit(None).cast("double"))
        elif isinstance(model, training.LogisticModel):
            logit = training.log_odds(model, features="_values")
            scored_df = df.withColumn("_values", vector_to_array(col(features_col)))
            scored_df = scored_df.withColumn(
                "probability", training.sigmoid(logit)
            ).drop("_values")
        else:
            param_map = {
                model.featuresCol: features_col,
                model.predictionCol: "probability",
            }
            scored_df = model.transform(df, param_map)
        return training.with_prediction(scored_df)
