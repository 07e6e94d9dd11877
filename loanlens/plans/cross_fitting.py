"""Out-of-fold default predictions for booked loans."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from loanlens.functions.loans import split_bucket
from loanlens.functions.numbers import is_binary
from loanlens.models import training
from loanlens.models.stages import build_default_pipeline
from loanlens.schema import LABEL
from loanlens.sources.releases import publishing
from loanlens.sources.storage import resolve_output_folder
from loanlens.sources.tables import read_loans

_N_FOLDS = 5


def out_of_fold_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    kind: str = "logistic",
) -> DataFrame:
    """Predict each booked loan's default probability with a pipeline fitted without that loan.

    Loans are assigned to five folds using the same hash as ``train_test_split``. For each fold, a
    full pipeline, including category indexing, is fitted on the labelled records of the other four
    and saved. Each pipeline is reloaded to score its held-out fold, including unlabelled loans. The
    pipelines are published as ``fold_0`` to ``fold_4`` alongside ``predictions``. The probability
    is null when the training folds are missing one of the label classes.
    """
    fold = floor(split_bucket("loan_id", training.SEED) * _N_FOLDS / 100).cast("int")
    loans = read_loans(spark, source).withColumn("fold", fold)

    with publishing(
        spark, resolve_output_folder(spark, output, "out-of-fold")
    ) as release:

        def fit_fold(held_out: int) -> PipelineModel:
            train = loans.where((col("fold") != held_out) & is_binary(LABEL))
            return release.add_model(
                f"fold_{held_out}", build_default_pipeline(kind).fit(train)
            )

        fit_fns = [partial(fit_fold, fold_id) for fold_id in range(_N_FOLDS)]
        models = training.fit_concurrently(spark, fit_fns, loans.count())
        scored = (
            model.transform(loans.where(col("fold") == fold_id)).select(
                "loan_id", "fold", LABEL, "n_unseen", "probability", "prediction"
            )
            for fold_id, model in enumerate(models)
        )
        return release.add_table(
            "predictions", reduce(DataFrame.union, scored).distinct()
        )
