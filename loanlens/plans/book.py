"""Loan book maintenance jobs: preview, export, archive and upsert delivered changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from loanlens.functions.loans import issue_month, month_label
from loanlens.operators.counting import rank_counts
from loanlens.operators.deliveries import (
    VERSION_ORDER,
    upsert_deliveries,
    build_versions_schema,
)
from loanlens.operators.joins import filter_by_keys, with_shuffle_hint
from loanlens.operators.records import take_smallest_keys, deduplicate_loans
from loanlens.operators.skew import sort_and_deduplicate
from loanlens.schema import LOAN_COLUMNS
from loanlens.sources.keyed import KeyedTable
from loanlens.sources.releases import open_release, publishing
from loanlens.sources.storage import resolve_output_folder
from loanlens.sources.stored import VersionedTable
from loanlens.sources.tables import read_loans, read_table

_RANKING_SCHEMA = "rank bigint, industry string, n_before bigint, n_in bigint, n_out bigint, n_after bigint"


def loan_preview(spark: SparkSession, source: str, *, n: int = 20) -> DataFrame:
    """Return the ``n`` loans with the smallest IDs, regardless of the storage layout."""
    return take_smallest_keys(read_loans(spark, source), "loan_id", n)


def csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the loan book as CSV with a header and read it back.

    The only differences are that doubles are rounded to six decimals and empty strings become null.
    """
    with publishing(
        spark, resolve_output_folder(spark, output, "loans-csv")
    ) as release:
        release.add_csv("loans", read_loans(spark, source), header=True)
    return release.read("loans")


def monthly_loan_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    months: Sequence[str] = (),
) -> DataFrame:
    """Archive the loan book partitioned by issue month and summarise the stored partitions.

    Loans without a valid date go to the ``unknown`` partition. The loaded partitions are
    overwritten atomically and the others are left unchanged. ``months`` (``YYYY-MM``) restricts the
    load, and any listed month that no longer has loans is removed from the archive.
    """
    month = coalesce(month_label(issue_month()), lit("unknown"))
    loans_df = read_loans(spark, source).withColumn("issue_month", month)
    if months:
        loans_df = loans_df.where(col("issue_month").isin(*months))
    with publishing(spark, resolve_output_folder(spark, output, "archive")) as release:
        archived_df = release.add_parts(
            "loans", loans_df, "issue_month", emptied=months
        )
    return archived_df.groupBy("issue_month").agg(
        count("*").alias("n_rows"),
        count_distinct("loan_id").alias("n_loans"),
        F.min("loan_id").alias("min_loan_id"),
        F.max("loan_id").alias("max_loan_id"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived loans. Filtering on ``issue_month`` enables partition pruning."""
    return open_release(spark, path).read("loans")


def open_loan_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that holds each loan's current record and the delivery it came from."""
    return KeyedTable(spark, path, build_versions_schema(LOAN_COLUMNS[1:]), ["loan_id"])


def merge_loan_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and new loans into the stored loan book, and return it.

    The first run loads the deduplicated book. After that initial load, only changed loans are
    written. ``delivery_id`` is null for loans that no delivery has updated.
    """
    table = open_loan_table(spark, resolve_output_folder(spark, output, "loans"))
    if not table.changes.versions():
        null_version_cols = dict.fromkeys(VERSION_ORDER, lit(None))
        book_df = sort_and_deduplicate(
            read_loans(spark, source), "loan_id"
        ).withColumns(null_version_cols)
        table.upsert(book_df.to(table.schema), 0)
    deliveries_df = read_table(spark, source, "loan_deliveries")
    upsert_deliveries(table, deliveries_df, table.changes.next_version())
    return table.read().drop("changed_at")


def incremental_industry_ranking(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the stored industry ranking from deliveries, and return it with gains and losses.

    Only the first run aggregates the full loan book. After that, the stored counts are adjusted
    for the changed loans. ``n_in`` and ``n_out`` are net changes relative to the original book,
    regardless of intermediate versions.
    """
    output = resolve_output_folder(spark, output, "industry-changes")
    ranking_table = VersionedTable(spark, f"{output}/ranking", _RANKING_SCHEMA)
    schema = build_versions_schema(["industry"], remember=["industry"])
    delivered_table = KeyedTable(spark, f"{output}/delivered", schema, ["loan_id"])
    book_df = deduplicate_loans(read_loans(spark, source), "industry")

    if not ranking_table.versions():
        initial_counts_df = book_df.selectExpr(
            "industry", "1 AS n_before", "0 AS n_in", "0 AS n_out"
        )
        _commit_ranking(ranking_table, initial_counts_df, 0)

    # Ranking n + 1 is derived from change set n. Catch up if a run failed between the two commits.
    deliveries_df = read_table(spark, source, "loan_deliveries")
    upsert_deliveries(
        delivered_table, deliveries_df, delivered_table.changes.next_version()
    )
    for version in range(
        ranking_table.next_version(), delivered_table.changes.next_version() + 1
    ):
        deltas_df = _compute_industry_deltas(
            delivered_table.changes.read_versions([version - 1]), book_df
        )
        counts_df = ranking_table.read_latest().unionByName(
            deltas_df, allowMissingColumns=True
        )
        _commit_ranking(ranking_table, counts_df, version)
    return ranking_table.read_latest()


def _compute_industry_deltas(changes_df: DataFrame, book_df: DataFrame) -> DataFrame:
    """Compute the ``n_in`` and ``n_out`` deltas for a set of changed loans.

    A version whose industry (``place``) differs from the book's (``origin``) counts towards
    ``n_in`` for ``place`` and ``n_out`` for ``origin``. The new version is added and the previous
    one is retracted. Both columns are structs, to distinguish a missing loan from a null industry.
    """
    matched_df = filter_by_keys(book_df, changes_df.select("loan_id"))
    origins_df = matched_df.select("loan_id", struct("industry").alias("origin"))
    versions_df = changes_df.join(
        with_shuffle_hint(origins_df), "loan_id", "left"
    ).selectExpr(
        "origin", "stack(2, struct(industry), 1, previous, -1) AS (place, sign)"
    )
    reclassified_df = versions_df.where(
        col("place").isNotNull() & ~col("place").eqNullSafe(col("origin"))
    )
    deltas_df = reclassified_df.selectExpr(
        "stack(2, place, sign, 0, origin, 0, sign) AS (place, n_in, n_out)"
    )
    return deltas_df.where(col("place").isNotNull()).select(
        "place.industry", "n_in", "n_out"
    )


def _commit_ranking(
    ranking_table: VersionedTable, counts_df: DataFrame, version: int
) -> None:
    totals_df = counts_df.groupBy("industry").agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_before", "n_in", "n_out")
        )
    )
    updated_df = totals_df.withColumn(
        "n_after", col("n_before") + col("n_in") - col("n_out")
    )
    nonzero_df = updated_df.where("n_before > 0 OR n_after > 0")
    ranking_table.commit(rank_counts(nonzero_df, "industry", "n_after"), version)
