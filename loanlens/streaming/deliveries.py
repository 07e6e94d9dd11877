"""Streaming jobs that consume the loan change feed.

Each job looks up a batch's loans in a table of current versions, upserts the newer records, and
then updates its own result from the resulting changes. Duplicate and stale deliveries have no
effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loanlens.functions.loans import interest_owed
from loanlens.operators.counting import grand_total, rank_counts
from loanlens.operators.deliveries import (
    VERSION_ORDER,
    upsert_deliveries,
    to_signed_changes,
    build_versions_schema,
)
from loanlens.plans.book import open_loan_table
from loanlens.sources.keyed import KeyedTable
from loanlens.sources.storage import resolve_output_folder
from loanlens.sources.stored import VersionedTable
from loanlens.streaming.counters import IncrementalTotals, add_to_stored_totals
from loanlens.streaming.feeds import InputStreams, BatchHandler, TriggerConfig

_RECEIPTS_SCHEMA = "loan_id bigint, delivery_id bigint"
_COUNTS_SCHEMA = "loan_id bigint, n_deliveries bigint"


def stream_merge_loans(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest version of each delivered loan and its count of distinct deliveries."""
    output = resolve_output_folder(spark, output, "delivered-loans")
    loans = open_loan_table(spark, f"{output}/loans")
    receipts = KeyedTable(
        spark, f"{output}/receipts", _RECEIPTS_SCHEMA, ["loan_id", "delivery_id"]
    )
    counts = KeyedTable(spark, f"{output}/counts", _COUNTS_SCHEMA, ["loan_id"])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_deliveries(loans, batch, batch_id)
        incoming_df = batch.select(*receipts.key).distinct()
        existing_df = receipts.lookup(batch.select("loan_id"))
        new_receipts = receipts.upsert(
            incoming_df.join(existing_df, receipts.key, "left_anti"), batch_id
        )
        increments = new_receipts.groupBy("loan_id").agg(
            count("delivery_id").alias("n_deliveries")
        )
        affected_keys = new_receipts.select("loan_id")
        counts.upsert(
            add_to_stored_totals(increments, counts, ["n_deliveries"], affected_keys),
            batch_id,
        )

    streams = InputStreams(spark, source, output, pace)
    streams.run(streams.read("loan_deliveries"), merge_batch)
    return loans.read().join(counts.read(), "loan_id").drop("changed_at")


def stream_industry_ranking(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish a ranking of industries by number of delivered loans after each batch.

    A correction to a loan's industry decrements the old industry's count and increments the new one.
    """
    output = resolve_output_folder(spark, output, "live-ranking")
    ranking = VersionedTable(
        spark,
        f"{output}/ranking",
        "rank bigint, industry string, n bigint, share double",
    )

    def update_ranking(changes: DataFrame, batch_id: int) -> None:
        combined_df = ranking.read_latest().select("industry", "n").union(changes)
        counts = (
            combined_df.groupBy("industry").agg(F.sum("n").alias("n")).where("n > 0")
        )
        ranked_df = rank_counts(counts, "industry")
        ranking.commit(
            ranked_df.withColumn("share", col("n") / grand_total(ranked_df)), batch_id
        )

    _stream_version_changes(
        InputStreams(spark, source, output, pace), ["industry"], update_ranking
    )
    return ranking.read_latest()


def stream_borrower_interest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each borrower's total interest as loans are delivered, corrected or reassigned.

    Each new version is added to its borrower's total and the previous version is retracted
    exactly, so the cost depends only on the number of changes, even for a large pooled account.
    """
    output = resolve_output_folder(spark, output, "borrower-interest")
    totals = IncrementalTotals(spark, f"{output}/totals", "user_id bigint")

    def update_totals(changes: DataFrame, batch_id: int) -> None:
        borrower_changes = changes.where(col("user_id").isNotNull())
        totals.post(borrower_changes.withColumn("amount", interest_owed()), batch_id)

    columns = ["user_id", "total_loan", "year_of_loan", "monthly_payment"]
    _stream_version_changes(
        InputStreams(spark, source, output, pace), columns, update_totals
    )
    return totals.read().withColumnsRenamed({"n": "n_loans", "total": "total_money"})


def _stream_version_changes(
    streams: InputStreams, columns: list[str], handler: BatchHandler
) -> None:
    """Upsert the given loan columns and pass each batch's signed changes to ``handler``."""
    schema = build_versions_schema(columns, remember=columns)
    loans = KeyedTable(streams.spark, f"{streams.output}/loans", schema, ["loan_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(to_signed_changes(upsert_deliveries(loans, batch, batch_id)), batch_id)

    streams.run(
        streams.read("loan_deliveries").select("loan_id", *VERSION_ORDER, *columns),
        process_batch,
    )
