"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from loanlens.operators.joins import filter_by_keys
from loanlens.operators.lines import validate_lines
from loanlens.plans.ingest import LoadedExports
from loanlens.sources.keyed import KeyedTable
from loanlens.sources.storage import resolve_output_folder
from loanlens.streaming.counters import add_to_stored_totals
from loanlens.streaming.feeds import InputStreams, TriggerConfig, with_line_offsets

_REPORT_SCHEMA = (
    "file_id bigint, n_lines bigint, n_accepted bigint, n_rejected bigint, n_loans bigint,"
    " principal double"
)


def stream_ingest_loan_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest incoming exports like ``ingest_loan_files`` and maintain a per-file load report.

    ``n_loans`` counts a file's distinct loans, even if its lines span several batches.
    """
    output = resolve_output_folder(spark, output, "ingest")
    tables = LoadedExports.at(spark, output)
    report = KeyedTable(spark, f"{output}/report", _REPORT_SCHEMA, ["file_id"])

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        tables.commit(validate_lines(with_line_offsets(batch)), batch_id)
        accepted_df = tables.accepted([batch_id])
        rejected_df = tables.quarantine([batch_id])

        new_loans = accepted_df.select("file_id", "loan_id").distinct()
        # Most files arrive in a single batch, in which case earlier batches need not be read.
        seen_files = report.lookup(accepted_df.select("file_id"), [])
        if not seen_files.isEmpty():
            previous_loans = tables.accepted(range(batch_id)).select(
                "file_id", "loan_id"
            )
            seen_loans = filter_by_keys(previous_loans.distinct(), seen_files)
            new_loans = new_loans.join(seen_loans, ["file_id", "loan_id"], "left_anti")
        increments = _aggregate_load_stats(accepted_df, rejected_df, new_loans)
        file_ids = batch.select("file_id")
        report.upsert(
            add_to_stored_totals(increments, report, increments.columns[1:], file_ids),
            batch_id,
        )

    streams = InputStreams(spark, source, output, pace)
    streams.run(streams.read("loan_lines"), ingest_batch)
    return report.read()


def _aggregate_load_stats(
    accepted_df: DataFrame, rejected_df: DataFrame, new_loans: DataFrame
) -> DataFrame:
    tagged_df = (
        accepted_df.select("file_id", lit("accepted").alias("kind"), "total_loan")
        .union(rejected_df.select("file_id", lit("rejected"), lit(None)))
        .union(new_loans.select("file_id", lit("loan"), lit(None)))
    )
    kind = col("kind")
    return tagged_df.groupBy("file_id").agg(
        count_if(kind != "loan").alias("n_lines"),
        count_if(kind == "accepted").alias("n_accepted"),
        count_if(kind == "rejected").alias("n_rejected"),
        count_if(kind == "loan").alias("n_loans"),
        coalesce(F.sum("total_loan"), lit(0.0)).alias("principal"),
    )
