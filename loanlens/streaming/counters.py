"""Persisted counts and sums, updated incrementally per batch with support for retractions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    lit,
    log10,
    struct,
    when,
    xxhash64,
)

from loanlens.functions.numbers import finite_or_null
from loanlens.operators.joins import left_join_null_safe
from loanlens.sources.frames import as_schema
from loanlens.sources.keyed import KeyedTable

# Each magnitude bucket spans a factor of 10 ** 8. The decimal type preserves the full precision of
# a double, with headroom to sum 10 ** 13 values.
_MAGNITUDE_DIGITS = 8
_MIN_MAGNITUDE = -38
_DIGITS_TYPE = "decimal(38, 17)"
_TOTALS_SCHEMA = (
    "n bigint, n_priced bigint, total double,"
    f" parts array<struct<magnitude: int, n: bigint, digits: {_DIGITS_TYPE}>>"
)


def add_to_stored_totals(
    increments: DataFrame,
    table: KeyedTable,
    total_columns: Sequence[str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add a batch's increments to the stored totals and return the new totals for its keys.

    For a large table, pass the batch's ``keys`` to look up only the matching rows.
    """
    stored_df = table.read() if keys is None else table.lookup(keys, total_columns)
    stored_df = stored_df.select(*table.key, struct(*total_columns).alias("_stored"))
    totals = {
        name: col(name) + coalesce(col("_stored")[name], lit(0))
        for name in total_columns
    }
    return (
        left_join_null_safe(increments, stored_df, table.key)
        .withColumns(totals)
        .drop("_stored")
    )


class IncrementalTotals:
    """Row count and sum of amounts per group, maintained under inserts and retractions.

    Subtracting doubles would accumulate rounding errors, and one extreme outlier could corrupt a
    total permanently. Sums are therefore stored as decimals, one per magnitude bucket, so that a
    retraction cancels exactly. The cost of a batch depends on its own row count, not on the size
    of the groups it updates.
    """

    def __init__(self, spark: SparkSession, path: str, group_schema: str):
        self.group = as_schema(group_schema).names
        schema = f"slot bigint, {group_schema}, {_TOTALS_SCHEMA}"
        self.table = KeyedTable(spark, path, schema, ["slot", *self.group])

    def post(self, changes: DataFrame, version: int) -> None:
        """Apply changes with group columns, ``amount`` and ``sign`` (1 inserts, -1 retracts)."""
        if self.table.changes.has(version):
            return
        key = self.table.key
        amount = finite_or_null("amount")
        exponent = floor(log10(F.abs(amount)) / _MAGNITUDE_DIGITS).cast("int")
        magnitude = greatest(coalesce(exponent, lit(0)), lit(_MIN_MAGNITUDE))
        scale = F.pow(lit(10.0), _MAGNITUDE_DIGITS * col("magnitude"))
        deltas = changes.withColumns(
            {
                "slot": xxhash64(*self.group),
                "magnitude": when(amount.isNotNull(), magnitude),
            }
        )
        scaled_amount = (
            (col("sign") * amount / scale).cast(_DIGITS_TYPE).alias("digits")
        )
        deltas = deltas.select(*key, "magnitude", col("sign").alias("n"), scaled_amount)
        stored_df = self.table.lookup(deltas.select("slot"), ["parts"]).select(
            *key, inline("parts")
        )

        partial_sums = deltas.unionByName(stored_df).groupBy(*key, "magnitude")
        partial_sums = partial_sums.agg(
            F.sum("n").alias("n"), F.sum("digits").alias("digits")
        )
        has_rows = col("n") != 0
        totals = partial_sums.groupBy(*key).agg(
            F.sum("n").alias("n"),
            F.sum(when(col("magnitude").isNull(), 0).otherwise(col("n"))).alias(
                "n_priced"
            ),
            F.sum(when(has_rows, col("digits").cast("double") * scale)).alias("total"),
            collect_list(when(has_rows, struct("magnitude", "n", "digits"))).alias(
                "parts"
            ),
        )
        self.table.upsert(totals, version)

    def read(self) -> DataFrame:
        """Return non-empty groups with ``n`` rows, ``n_priced`` finite amounts and their ``total``."""
        return (
            self.table.read()
            .where("n > 0")
            .select(*self.group, "n", "n_priced", "total")
        )
