"""Update the standard reports incrementally from incoming exports and publish them together."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from loanlens.functions.loans import interest_owed
from loanlens.functions.numbers import bucket_start, finite_or_null
from loanlens.operators.deliveries import upsert_deliveries, to_signed_changes
from loanlens.operators.headed_files import HeadedFiles
from loanlens.plans.ingest import LoadedExports
from loanlens.plans.reports import filter_long_tenure
from loanlens.schema import LOANS
from loanlens.sources.keyed import KeyedTable
from loanlens.sources.releases import (
    Release,
    open_release,
    publishing,
    list_release_numbers,
)
from loanlens.sources.storage import resolve_output_folder
from loanlens.streaming.counters import IncrementalTotals
from loanlens.streaming.feeds import InputStreams, TriggerConfig, with_line_offsets

REPORTS = ("industry", "amount", "employer_type", "long_tenure", "interest")

_OUTPUT_COLUMNS = ("label", "n", "share", "total_money")
_REPORTED_COLUMNS = (
    "user_id",
    "total_loan",
    "year_of_loan",
    "monthly_payment",
    "employer_type",
    "industry",
    "work_year",
    "censor_status",
)

# Sort key for picking a loan's last line. Text files sort by path; lines from a table have none.
_LINE_ORDER_TYPES = {"file_path": "string", "file_id": "long", "byte_offset": "long"}


def stream_publish_loan_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish the industry, amount, employer, tenure and interest reports as CSV exports arrive.

    Each file must arrive in a single batch. Files are parsed as in ``load_exports_by_header``, and
    rejected lines are quarantined. Loans are deduplicated by keeping the last line of the last file
    that contains them. After each batch, the five reports are published as one release under
    ``<output>/reports``. Returns the union of the current release's reports, with the loan count
    ``n``, its ``share`` of the report and, for borrower interest, the sum ``total_money`` per
    ``report`` and ``label``.
    """
    output = resolve_output_folder(spark, output, "live-reports")
    exports = LoadedExports.at(spark, output)
    loans = KeyedTable(spark, f"{output}/loans", _build_loans_schema(), ["loan_id"])
    totals = IncrementalTotals(spark, f"{output}/totals", "report string, label string")
    reports_path = f"{output}/reports"

    def update_reports(batch: DataFrame, batch_id: int) -> None:
        if batch_id in list_release_numbers(spark, reports_path):
            return
        exports.commit(HeadedFiles.of(with_line_offsets(batch)).judged(), batch_id)
        records = exports.accepted([batch_id], with_path=True)
        changes = upsert_deliveries(loans, records, batch_id, list(_LINE_ORDER_TYPES))
        totals.post(_compute_report_deltas(to_signed_changes(changes)), batch_id)
        with publishing(spark, reports_path) as release:
            reports = _with_shares(totals.read())
            release.add_tables(
                reports, "report", dict.fromkeys(REPORTS, _OUTPUT_COLUMNS)
            )

    streams = InputStreams(spark, source, output, pace)
    streams.run(streams.read("loan_lines"), update_reports)
    if not list_release_numbers(spark, reports_path):
        return _with_shares(totals.read())
    return union_reports(open_release(spark, reports_path))


def union_reports(release: Release) -> DataFrame:
    """Union the five reports of a release, adding each report's name as a ``report`` column."""
    report_dfs = (
        release.read(name).select(lit(name).alias("report"), "*") for name in REPORTS
    )
    return reduce(DataFrame.union, report_dfs)


def _build_loans_schema() -> StructType:
    report_fields = [LOANS[name] for name in _REPORTED_COLUMNS]
    schema = StructType([LOANS["loan_id"], *report_fields])
    for name, data_type in _LINE_ORDER_TYPES.items():
        schema.add(name, data_type)
    return schema.add("previous", StructType(report_fields))


def _compute_report_deltas(changes: DataFrame) -> DataFrame:
    """Convert signed loan changes into deltas for each of the five reports."""

    def to_deltas(
        report: str, df: DataFrame, label_column: str, amount: Column | None = None
    ) -> DataFrame:
        amount_value = lit(amount).cast("double")
        deltas = df.select(
            lit(report), col(label_column).cast("string"), "sign", amount_value
        )
        return deltas.toDF("report", "label", "sign", "amount")

    measures = {
        "lo": bucket_start("total_loan"),
        "owed": finite_or_null(interest_owed()),
    }
    loans = changes.withColumns(measures)
    report_deltas = (
        to_deltas("industry", loans, "industry"),
        to_deltas("amount", loans.where(col("lo").isNotNull()), "lo"),
        to_deltas("employer_type", loans, "employer_type"),
        to_deltas("long_tenure", filter_long_tenure(loans), "censor_status"),
        to_deltas(
            "interest", loans.where(col("owed").isNotNull()), "user_id", col("owed")
        ),
    )
    return reduce(DataFrame.union, report_deltas)


def _with_shares(totals: DataFrame) -> DataFrame:
    # There are only five reports, so their sizes are safe to broadcast.
    report_sizes = broadcast(totals.groupBy("report").agg(F.sum("n").alias("size")))
    return totals.join(report_sizes, "report").selectExpr(
        "report", "label", "n", "n / size AS share", "total AS total_money"
    )
