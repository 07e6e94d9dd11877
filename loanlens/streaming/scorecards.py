"""Streaming jobs that monitor external scorecards as scores and loan outcomes arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, extract, lit, make_dt_interval

from loanlens.functions.numbers import is_binary
from loanlens.operators import metrics
from loanlens.operators.ordered import as_of
from loanlens.schema import LABEL
from loanlens.sources.keyed import KeyedTable
from loanlens.sources.storage import checkpoint, resolve_output_folder
from loanlens.streaming.counters import add_to_stored_totals
from loanlens.streaming.feeds import InputStreams, TriggerConfig, deduplicate_stream

_WINDOWS_SCHEMA = (
    "scorecard string, window_start date, tp bigint, tn bigint, fp bigint, fn bigint,"
    " precision double, recall double, f1 double, accuracy double"
)
_REPORTS_SCHEMA = "loan_id bigint, delivery_id bigint, changed_at timestamp_ntz"
_SCORES_SCHEMA = "loan_id bigint, scorecard string, scored_at timestamp_ntz, score double, prediction double"
_WARNINGS_SCHEMA = (
    "delivery_id bigint, scorecard string, loan_id bigint, score double, prediction double,"
    " lead_days int"
)


def stream_scorecard_metrics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each scorecard's metrics over four-week sliding windows starting every Monday (UTC).

    Rows are deduplicated, and a late row updates all four windows that contain it.
    """
    output = resolve_output_folder(spark, output, "scorecard-windows")
    windows = KeyedTable(
        spark, f"{output}/windows", _WINDOWS_SCHEMA, ["scorecard", "window_start"]
    )

    def update_metrics(batch: DataFrame, batch_id: int) -> None:
        # Windows are aligned to the Unix epoch, which is four days before a Monday.
        window = F.window("scored_at", "28 days", "7 days", startTime="4 days")
        windowed_df = batch.withColumn("window_start", window["start"].cast("date"))
        counts = add_to_stored_totals(
            metrics.compute_confusion_matrix(windowed_df, windows.key),
            windows,
            metrics.CONFUSION_COLUMNS,
        )
        windows.upsert(metrics.with_rates(counts), batch_id)

    streams = InputStreams(spark, source, output, pace)
    predictions = streams.read("legacy_scores").drop("score")
    valid_df = predictions.where(is_binary("prediction") & is_binary(LABEL))
    streams.run(
        deduplicate_stream(valid_df, ["loan_id", "scorecard", "scored_at"]),
        update_metrics,
    )
    return windows.read()


def stream_default_warnings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    horizon_days: int = 90,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join each reported default to the loan's latest preceding score from each scorecard.

    A score qualifies if it is at most ``horizon_days`` older than the default. Either side may
    arrive first, so both are stored and each batch recomputes the join for its loans. A match can
    only be superseded by a later score, so an upsert is sufficient.
    """
    output = resolve_output_folder(spark, output, "default-warnings")
    reports = KeyedTable(
        spark, f"{output}/reports", _REPORTS_SCHEMA, ["loan_id", "delivery_id"]
    )
    scores = KeyedTable(
        spark, f"{output}/scores", _SCORES_SCHEMA, ["loan_id", "scorecard", "scored_at"]
    )
    warnings = KeyedTable(
        spark, f"{output}/warnings", _WARNINGS_SCHEMA, ["delivery_id", "scorecard"]
    )

    def update_warnings(batch: DataFrame, batch_id: int) -> None:
        for table, required_column in ((reports, "delivery_id"), (scores, "scorecard")):
            incoming_df = batch.where(col(required_column).isNotNull()).select(
                *table.schema.names
            )
            table.upsert(incoming_df.distinct(), batch_id)
        affected_reports = checkpoint(reports.lookup(batch.select("loan_id")))
        candidate_scores = lookup_candidate_scores(
            scores, affected_reports, horizon_days
        )
        warnings.upsert(
            get_latest_scores_before(affected_reports, candidate_scores, horizon_days),
            batch_id,
        )

    streams = InputStreams(spark, source, output, pace)
    defaults = streams.read("loan_deliveries").where(
        (col(LABEL) == 1) & col("changed_at").isNotNull()
    )
    combined_df = defaults.select(*reports.schema.names).unionByName(
        streams.read("legacy_scores").select(*scores.schema.names),
        allowMissingColumns=True,
    )
    streams.run(combined_df, update_warnings)
    return warnings.read()


def lookup_candidate_scores(
    scores: KeyedTable, reports: DataFrame, horizon_days: int
) -> DataFrame:
    """Look up the reported loans' scores from ``horizon_days`` before the earliest report onward."""
    min_changed_at = reports.agg(F.min("changed_at").cast("string")).first()[0]
    cutoff = lit(min_changed_at).cast("timestamp_ntz") - _days_interval(horizon_days)
    return scores.lookup(reports.select("loan_id")).where(col("scored_at") >= cutoff)


def get_latest_scores_before(
    reports: DataFrame, scores: DataFrame, horizon_days: int
) -> DataFrame:
    """Return the loan's latest score within the horizon for each default report and scorecard."""
    join_keys = ["loan_id", "scorecard"]
    report_scorecards = reports.join(scores.select(*join_keys).distinct(), "loan_id")
    matched_df = as_of(
        report_scorecards, scores.distinct(), join_keys, "changed_at", "scored_at"
    )
    lead_time = col("changed_at") - col("event.scored_at")
    return matched_df.where(lead_time <= _days_interval(horizon_days)).select(
        "delivery_id",
        "scorecard",
        "loan_id",
        "event.score",
        "event.prediction",
        extract(lit("DAY"), lead_time).alias("lead_days"),
    )


def _days_interval(days: int) -> Column:
    return make_dt_interval(lit(days))
