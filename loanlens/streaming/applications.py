"""Streaming jobs for loan applications, deduplicated however far apart the duplicates arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.functions.numbers import bucket_start
from loanlens.models.default_model import DefaultModel
from loanlens.operators.counting import count_by
from loanlens.sources.keyed import KeyedTable
from loanlens.sources.storage import resolve_output_folder
from loanlens.sources.stored import VersionedTable
from loanlens.streaming.counters import add_to_stored_totals
from loanlens.streaming.feeds import InputStreams, TriggerConfig, deduplicate_stream


def stream_daily_amount_distribution(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    width: int = 1000,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a daily histogram of requested amounts. Late rows update their application date."""
    output = resolve_output_folder(spark, output, "daily-amounts")
    schema = "applied_on date, lo bigint, hi bigint, n bigint"
    daily_counts = KeyedTable(spark, f"{output}/counts", schema, ["applied_on", "lo"])

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        increments = count_by(batch, *daily_counts.key).withColumn(
            "hi", col("lo") + width
        )
        daily_counts.upsert(
            add_to_stored_totals(increments, daily_counts, ["n"]), batch_id
        )

    streams = InputStreams(spark, source, output, pace)
    applications = streams.read("loan_applications")
    binned_df = applications.select(
        "loan_id", _applied_on(), bucket_start("total_loan", width).alias("lo")
    )
    streams.run(
        deduplicate_stream(binned_df.dropna(subset=["lo"]), ["loan_id"]), update_counts
    )
    return daily_counts.read()


def stream_score_applications(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming applications and append each prediction to a table exactly once.

    The model is loaded from ``<output>/model`` on every start, and trained only if it is missing.
    """
    output = resolve_output_folder(spark, output, "live-scores")
    model = DefaultModel.stored(spark, source, f"{output}/model")
    schema = "loan_id bigint, applied_on date, probability double, prediction double"
    predictions = VersionedTable(spark, f"{output}/predictions", schema)

    # Score before deduplicating, so the shuffle and state store hold four columns instead of 42.
    streams = InputStreams(spark, source, output, pace)
    applications = streams.read("loan_applications")
    scored_df = model.score(applications, "loan_id", _applied_on())
    streams.run(deduplicate_stream(scored_df, ["loan_id"]), predictions.commit)
    return predictions.read_all()


def _applied_on() -> Column:
    return col("applied_at").cast("date").alias("applied_on")
