"""Loan version history and point-in-time queries, by effective time and by arrival time.

A loan's versions are ordered by ``changed_at`` (nulls first) and then by ``delivery_id``. Its row
in the loan book precedes all deliveries. Duplicate rows count once. The data may be heavily skewed
towards one loan or borrower, so hot keys are processed in sorted slices rather than in a single
task.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when
from pyspark.sql.types import StructType

from loanlens.functions.sql_text import quote_identifiers, quote_identifier
from loanlens.operators.deliveries import VERSION_ORDER
from loanlens.operators.joins import with_shuffle_hint
from loanlens.operators.ordered import (
    BEFORE,
    WHOLE,
    RunningAggregate,
    SortedGroups,
    SortedSlices,
    descending,
    nulls_last,
)
from loanlens.operators.records import deduplicate_loans
from loanlens.operators.skew import split_hot_keys, reduce_hot_keys
from loanlens.schema import LABEL, LOAN_COLUMNS, LOANS
from loanlens.sources.frames import as_schema
from loanlens.sources.keyed import KeyedTable
from loanlens.sources.storage import checkpoint, resolve_output_folder
from loanlens.sources.tables import read_loans, read_table

_VERSION_COLUMNS = (*LOAN_COLUMNS, "delivery_id", "valid_from")
_DETAILS_SCHEMA = (
    "number int, delivery_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz,"
    " is_current boolean, changed_columns array<string>"
)
_EXPOSURE_COLUMNS = ("n_loans", "n_defaults", "principal")

_SortFactory = Callable[..., SortedGroups | SortedSlices]


class LoanHistory:
    """An SCD Type 2 table of all loan versions. Each update is a single commit.

    No-op deliveries are stored but hidden from reads, because a late-arriving delivery may be
    inserted before one and turn it into a real change.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*LOANS, *as_schema(_DETAILS_SCHEMA)])
        self.table = KeyedTable(spark, path, schema, ["loan_id", "delivery_id"])

    def start(self, loans: DataFrame) -> None:
        """Write the loan book as each loan's first version, unless already initialized."""
        initial_cols = {
            "number": lit(1),
            "is_current": lit(True),
            "changed_columns": array(),
        }
        null_cols = dict.fromkeys(("delivery_id", "valid_from", "valid_to"), lit(None))
        # The range shuffle that sorts the table also co-locates duplicates.
        partitioned = reduce_hot_keys(
            loans, "loan_id", DataFrame.distinct
        ).repartitionByRange("loan_id")
        versions = partitioned.distinct().withColumns(initial_cols | null_cols)
        self.table.upsert(versions.to(self.table.schema), 0)

    def apply(self, deliveries: DataFrame) -> None:
        """Merge new deliveries into the history, reading and writing only the affected loans."""
        incoming = deliveries.withColumnRenamed("changed_at", "valid_from")
        existing_keys = self.table.lookup(incoming.select("loan_id"), [])
        incoming = incoming.selectExpr(*quote_identifiers(_VERSION_COLUMNS)).distinct()
        new = checkpoint(
            incoming.join(with_shuffle_hint(existing_keys), self.table.key, "left_anti")
        )
        if not new.isEmpty():
            stored = self.table.lookup(new.select("loan_id")).selectExpr(
                *quote_identifiers(_VERSION_COLUMNS)
            )
            versions = _with_version_details(checkpoint(stored.unionByName(new)))
            self.table.upsert(versions, self.table.changes.next_version())

    def read(self) -> DataFrame:
        """Return the versions, excluding no-ops, numbered from 1 and with validity periods."""
        return (
            self.table.read()
            .where("number IS NOT NULL")
            .withColumnRenamed("number", "version")
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the loan book as of a naive UTC timestamp. ``valid_to`` is exclusive."""
        as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
        not_expired = col("is_current") | (col("valid_to") > as_of_ts)
        return (
            self.read()
            .where(has_started & not_expired)
            .selectExpr(*quote_identifiers(LOAN_COLUMNS))
        )


def loan_version_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update and return the loan history: each version, its validity period and changed columns.

    The first run stores the loan book. Every run then merges new deliveries, inserting
    late-arriving ones between existing versions. A version identical to its predecessor is omitted.
    """
    return _update_history(spark, source, output).read()


def loan_book_as_of(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at: str = "2021-07-01",
) -> DataFrame:
    """Return a point-in-time snapshot of the loan book from the ``loan_version_history`` table.

    ``at`` is a date or timestamp in UTC. Any report can be rerun against the saved snapshot.
    """
    timestamp = datetime.fromisoformat(at)
    if timestamp.tzinfo:
        raise ValueError("give the moment in UTC and without a zone")
    return _update_history(spark, source, output).as_of(timestamp)


def application_borrower_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each application with its borrower's point-in-time loans, defaults and principal.

    Only deliveries received strictly before the application are used, which avoids leaking future
    data. A reassigned loan stops counting towards its previous borrower, and principal includes
    only amounts from 0.01 to 1e9. All three are null if ``user_id`` or ``applied_at`` is null.
    """
    applications = read_table(spark, source, "loan_applications")
    deduped = deduplicate_loans(applications, "user_id", col("applied_at").alias("at"))
    has_keys = col("user_id").isNotNull() & col("at").isNotNull()
    deliveries = read_table(spark, source, "loan_deliveries")
    periods = _compute_known_periods(read_loans(spark, source), deliveries)

    # Union applications and exposure deltas into one timeline. Applications sort first on ties.
    timeline = deduped.where(has_keys).unionByName(
        _compute_exposure_deltas(periods), allowMissingColumns=True
    )
    slices = SortedSlices.of(timeline, ["user_id"], ["at", nulls_last("loan_id")])
    totals = slices.running(
        **{name: RunningAggregate(F.sum, f"{name}_added") for name in _EXPOSURE_COLUMNS}
    )
    enriched = totals.where(col("loan_id").isNotNull())
    return enriched.unionByName(
        deduped.where(~has_keys), allowMissingColumns=True
    ).select(
        "loan_id", "user_id", "n_loans", "n_defaults", col("principal").cast("double")
    )


def _update_history(
    spark: SparkSession, source: str, output: str | None
) -> LoanHistory:
    history = LoanHistory(spark, resolve_output_folder(spark, output, "loan-history"))
    if not history.table.changes.versions():
        history.start(read_loans(spark, source))
    history.apply(read_table(spark, source, "loan_deliveries"))
    return history


def _with_version_details(versions: DataFrame) -> DataFrame:
    """Diff and number each loan's versions. Checkpoint the input first, as it is read repeatedly.

    Both window passes and the table's sort order share one shuffle. Only hot keys are split into
    slices, whose boundaries and totals are collected to the driver.
    """
    regular_rows, hot_rows = split_hot_keys(versions, "loan_id")
    partitioned = regular_rows.repartitionByRange("loan_id")
    regular_versions = _with_validity_periods(
        _with_changed_columns(partitioned, SortedGroups), SortedGroups
    )
    if hot_rows is None:
        return regular_versions
    hot_versions = _with_validity_periods(
        _with_changed_columns(hot_rows, SortedSlices.of), SortedSlices.of
    )
    return regular_versions.unionByName(hot_versions)


def _with_changed_columns(versions: DataFrame, sort_factory: _SortFactory) -> DataFrame:
    """Add ``changed_columns`` and ``shown``, which is 1 for a first or changed version."""
    order_cols = ["valid_from", "delivery_id"]
    value_cols = [name for name in LOAN_COLUMNS if name != "loan_id"]
    record = expr(
        f"struct({', '.join(quote_identifiers([*order_cols, *value_cols]))})"
    ).alias("record")
    oldest_first = sort_factory(
        versions.select("loan_id", *order_cols, record), ["loan_id"], order_cols
    )
    diff_sql = ", ".join(
        f"IF(before IS NULL OR before.{quote_identifier(name)} <=> record.{quote_identifier(name)}, NULL, '{name}')"
        for name in value_cols
    )
    compared = oldest_first.running(
        before=RunningAggregate(F.max, "record", BEFORE)
    ).selectExpr(
        "loan_id",
        "record.*",
        "before IS NULL AS is_first",
        f"array_compact(array({diff_sql})) AS changed_columns",
    )
    return compared.withColumn(
        "shown", expr("int(is_first OR size(changed_columns) > 0)")
    )


def _with_validity_periods(
    versions: DataFrame, sort_factory: _SortFactory
) -> DataFrame:
    """Add ``number``, ``valid_to`` and ``is_current`` to shown versions, scanning newest first."""
    is_shown = col("shown") == 1
    with_start = versions.withColumn("start", when(is_shown, struct("valid_from")))
    newest_first = [descending("valid_from"), descending("delivery_id")]
    windowed = sort_factory(with_start, ["loan_id"], newest_first).running(
        next_start=RunningAggregate(F.min, "start", BEFORE),
        n_later=RunningAggregate(F.sum, "shown", BEFORE),
        n_shown=RunningAggregate(F.sum, "shown", WHOLE),
    )
    return windowed.withColumns(
        {
            "number": when(is_shown, col("n_shown") - col("n_later")).cast("int"),
            "valid_to": when(is_shown, col("next_start.valid_from")),
            "is_current": is_shown & (col("n_later") == 0),
        }
    )


def _compute_known_periods(loans: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the interval (``since``, ``until``] in which each version was the latest received.

    It runs from the version's arrival to the first arrival of a newer one. Null means unbounded.
    Versions that were already superseded on arrival are dropped.
    """
    value_cols = ("user_id", "total_loan", LABEL)
    versions = deduplicate_loans(
        deliveries, *value_cols, *VERSION_ORDER, col("received_at").alias("since")
    )
    newest_first = SortedSlices.of(
        versions, ["loan_id"], list(map(descending, VERSION_ORDER))
    )
    delivery_periods = newest_first.running(
        until=RunningAggregate(F.min, "since", BEFORE)
    )
    first_arrivals = deliveries.groupBy("loan_id").agg(
        F.min("received_at").alias("until")
    )
    initial_periods = deduplicate_loans(loans, *value_cols).join(
        first_arrivals, "loan_id", "left"
    )
    valid_periods = delivery_periods.where("until IS NULL OR since < until")
    return valid_periods.unionByName(initial_periods, allowMissingColumns=True).select(
        *value_cols, "since", "until"
    )


def _compute_exposure_deltas(periods: DataFrame) -> DataFrame:
    """Sum exposure changes by borrower and timestamp. Decimals make reversals cancel exactly."""
    events = periods.where(col("user_id").isNotNull()).selectExpr(
        "*", "stack(2, since, 1, until, -1) AS (at, sign)"
    )
    sign, amount = col("sign"), col("total_loan")
    principal = when(amount.between(0.01, 1e9), sign * amount).cast("decimal(28, 18)")
    return (
        events.where("sign = 1 OR at IS NOT NULL")
        .groupBy("user_id", "at")
        .agg(
            F.sum(sign).alias("n_loans_added"),
            F.sum(when(col(LABEL) == 1, sign)).alias("n_defaults_added"),
            F.sum(principal).alias("principal_added"),
        )
    )
