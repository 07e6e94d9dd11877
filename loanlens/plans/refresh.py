"""Retraining and promotion of the default model as loan corrections arrive."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from loanlens.functions.numbers import is_binary
from loanlens.models import training
from loanlens.models.default_model import DefaultModel
from loanlens.models.registry import ModelRegistry, ModelEvaluation
from loanlens.operators import metrics
from loanlens.plans.book import merge_loan_deliveries
from loanlens.schema import LABEL
from loanlens.sources.storage import resolve_output_folder, stage_as_parquet
from loanlens.sources.tables import read_loans


def refresh_default_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Retrain the default model on the corrected loan book and promote it only if it is better.

    The champion (``old``) is the active model in ``output``; the first run trains it on the loan
    book with no deliveries applied. The challenger (``new``) is trained with all deliveries
    applied. Both are loaded from storage and evaluated on the corrected book's test set, each with
    its own category index. The challenger is promoted if its Brier score is strictly lower.

    ``score_applications --registry`` scores with whichever model is active.
    """
    output = resolve_output_folder(spark, output, "default-models")
    registry = ModelRegistry(spark, output)
    champion = registry.active()
    if champion is None:
        champion = replace(
            _train_and_register(registry, read_loans(spark, source)), is_active=True
        )
        registry.decide([champion])
    # Stage the loan book: it is read several times, and each read would repeat the join with its changes.
    corrected = stage_as_parquet(
        merge_loan_deliveries(spark, source, f"{output}/book"), "corrected-book"
    )
    champion, challenger = _evaluate_models(
        registry,
        _side(corrected, "test"),
        champion,
        _train_and_register(registry, corrected),
    )

    promote = (
        None not in (champion.brier, challenger.brier)
        and challenger.brier < champion.brier
    )
    decision_df = registry.decide(
        [
            replace(champion, is_active=not promote),
            replace(challenger, is_active=promote),
        ]
    )
    model_name = when(
        col("model_version") == challenger.model_version, "new"
    ).otherwise("old")
    return decision_df.select(model_name.alias("model"), "*").drop("model_version")


def _side(loans: DataFrame, split: str) -> DataFrame:
    return training.with_split(loans.where(is_binary(LABEL))).where(
        col("split") == split
    )


def _train_and_register(registry: ModelRegistry, loans: DataFrame) -> ModelEvaluation:
    return ModelEvaluation(
        registry.add(DefaultModel.train(loans)), _side(loans, "train").count()
    )


def _evaluate_models(
    registry: ModelRegistry, test_df: DataFrame, *candidates: ModelEvaluation
) -> list[ModelEvaluation]:
    """Evaluate each model on the test set. The metrics are null if the test set is empty."""
    scored_dfs = (
        registry.load(candidate.model_version)
        .score(test_df, LABEL)
        .withColumn("at", lit(index))
        for index, candidate in enumerate(candidates)
    )
    scored = reduce(lambda left, right: left.unionByName(right), scored_dfs)
    aggregations = {
        "n": count("*"),
        "probabilities": F.sum("probability"),
        "squares": F.sum((col("probability") - col(LABEL)) ** 2),
    }
    metrics_df = metrics.roc_auc(
        scored, ["at"], "probability", also=aggregations
    ).selectExpr("at", "n", "n_defaults", "probabilities / n", "squares / n", "auc")
    metrics_by_index = {index: values for index, *values in metrics_df.collect()}
    return [
        ModelEvaluation(
            candidate.model_version, candidate.n_train, *metrics_by_index.get(index, ())
        )
        for index, candidate in enumerate(candidates)
    ]
