"""The production loan default model: a regression, tree or forest saved with its category index."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession

from loanlens.models import training
from loanlens.models.categories import CategoryNumbering
from loanlens.models.features import with_features
from loanlens.sources.frames import create_local_df
from loanlens.sources.sinks import write_table
from loanlens.sources.storage import exists, is_complete
from loanlens.sources.tables import read_loans

_TREE_MODELS = {
    "tree": DecisionTreeRegressionModel,
    "forest": RandomForestRegressionModel,
}


@dataclass(frozen=True)
class ModelSet:
    """Models that share a category index, keyed by model type (see ``training.FIT_FUNCTIONS``)."""

    numbering: CategoryNumbering
    fitted: Mapping[str, training.Model]

    @classmethod
    def train(cls, loans: DataFrame, model_types: Sequence[str]) -> "ModelSet":
        """Fit the category index on all loans and the models on the training split."""
        if unknown := [
            model_type
            for model_type in model_types
            if model_type not in training.FIT_FUNCTIONS
        ]:
            raise ValueError(
                f"the kinds of model are {', '.join(training.FIT_FUNCTIONS)}, not {unknown[0]}"
            )
        category_index = CategoryNumbering.learn(loans)
        train_df, _ = training.split_train_test(loans, category_index)
        with training.cached(train_df):
            fit_tasks = [
                partial(training.FIT_FUNCTIONS[model_type], train_df)
                for model_type in model_types
            ]
            models = training.fit_concurrently(
                loans.sparkSession, fit_tasks, train_df.count()
            )
            return cls(category_index, dict(zip(model_types, models)))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, model_types: Sequence[str]
    ) -> "ModelSet":
        """Load models written by ``save``."""
        models = {
            model_type: load_model(spark, path, model_type)
            for model_type in model_types
        }
        return cls(CategoryNumbering.load(spark, f"{path}/numbering"), models)

    @classmethod
    def stored(
        cls, spark: SparkSession, source: str, path: str, model_types: Sequence[str]
    ) -> "ModelSet":
        """Load the models at ``path``, first training them on ``source`` if none exist."""
        if not is_complete(spark, f"{path}/numbering"):
            cls.train(read_loans(spark, source), model_types).save(path)
        return cls.load(spark, path, model_types)

    def save(self, path: str) -> None:
        """Save the models. Saved models are never overwritten, so predictions stay consistent.

        The category index is written last, so its success marker means the whole set is complete.
        """
        spark = self.numbering.table.sparkSession
        if is_complete(spark, f"{path}/numbering"):
            raise FileExistsError(f"{path} holds a model already")
        for model_type, model in self.fitted.items():
            save_model(spark, path, model_type, model)
        self.numbering.save(f"{path}/numbering")

    def probabilities(self, records: DataFrame, *keep_cols: str | Column) -> DataFrame:
        """Return ``keep_cols`` and a probability column per model type, encoding records once."""
        df = with_features(records, self.numbering, *keep_cols)
        for model_type, model in self.fitted.items():
            df = training.with_probability(model, df, model_type)
        return df.drop("features", "n_unseen")


@dataclass(frozen=True)
class DefaultModel:
    """A single-model ``ModelSet``, with everything needed to score a record."""

    numbering: CategoryNumbering
    fitted: training.Model
    kind: str

    @classmethod
    def train(cls, loans: DataFrame, model_type: str = "logistic") -> "DefaultModel":
        """Fit the category index on all loans and the model on the training split."""
        return cls._of(ModelSet.train(loans, [model_type]), model_type)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, model_type: str = "logistic"
    ) -> "DefaultModel":
        """Load a model written by ``save``."""
        return cls._of(ModelSet.load(spark, path, [model_type]), model_type)

    @classmethod
    def stored(
        cls, spark: SparkSession, source: str, path: str, model_type: str = "logistic"
    ) -> "DefaultModel":
        """Load the model at ``path``, first training it on ``source`` if none exists."""
        return cls._of(ModelSet.stored(spark, source, path, [model_type]), model_type)

    def save(self, path: str) -> None:
        """Save the model, raising ``FileExistsError`` if ``path`` already contains one."""
        ModelSet(self.numbering, {self.kind: self.fitted}).save(path)

    def score(self, records: DataFrame, *keep_cols: str | Column) -> DataFrame:
        """Return ``keep_cols``, ``probability`` and ``prediction`` for every record."""
        encoded = with_features(records, self.numbering, *keep_cols).drop("n_unseen")
        return training.score(self.fitted, encoded)

    @classmethod
    def _of(cls, model_set: ModelSet, model_type: str) -> "DefaultModel":
        return cls(model_set.numbering, model_set.fitted[model_type], model_type)


def save_model(
    spark: SparkSession, path: str, model_type: str, model: training.Model
) -> None:
    """Save a regression, tree or forest to the ``model_type`` subdirectory of ``path``."""
    if model_type in _TREE_MODELS:
        model.write().overwrite().save(f"{path}/{model_type}")
    else:
        row = model.coefficients.tolist(), model.intercept
        params_df = create_local_df(
            spark, [row], "coefficients array<double>, intercept double"
        )
        write_table(params_df, f"{path}/{model_type}")


def load_model(spark: SparkSession, path: str, model_type: str) -> training.Model:
    """Load a model written by ``save_model``."""
    if not exists(spark, f"{path}/{model_type}"):
        raise FileNotFoundError(f"{path} holds no {model_type} model")
    if model_type in _TREE_MODELS:
        return _TREE_MODELS[model_type].load(f"{path}/{model_type}")
    coefficients, intercept = spark.read.parquet(f"{path}/{model_type}").first()
    return training.LogisticModel(np.array(coefficients), intercept)
