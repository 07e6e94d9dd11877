"""Upserts from the change feed, in which each delivery is a full loan record.

A loan's current version is the delivery with the latest ``changed_at`` (null is oldest), with ties
broken by the highest ``delivery_id``. Arrival time is ignored, so upserts are idempotent and
independent of delivery order and batching.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, struct
from pyspark.sql.types import StructType

from loanlens.operators.joins import with_shuffle_hint
from loanlens.operators.records import get_latest_per_key
from loanlens.schema import LOAN_DELIVERIES
from loanlens.sources.keyed import KeyedTable

VERSION_ORDER = ("changed_at", "delivery_id")


def get_current_versions(deliveries_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``loan_id``, ``VERSION_ORDER`` and ``columns`` for each loan's current version."""
    return get_latest_per_key(deliveries_df, ["loan_id"], VERSION_ORDER, columns)


def build_versions_schema(
    columns: Sequence[str], remember: Sequence[str] = ()
) -> StructType:
    """Build the schema of a table maintained by ``upsert_deliveries``."""
    schema = StructType(
        [LOAN_DELIVERIES[name] for name in ("loan_id", *columns, *VERSION_ORDER)]
    )
    if remember:
        schema.add("previous", StructType([LOAN_DELIVERIES[name] for name in remember]))
    return schema


def upsert_deliveries(
    table: KeyedTable,
    deliveries_df: DataFrame,
    version: int,
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Upsert deliveries that are newer than the stored rows and return the applied changes.

    If the table has a ``previous`` struct, it is populated from the replaced row, or null for a new
    loan. Downstream aggregates can then be updated incrementally from the changes, and the stored
    changes can be replayed if a job fails between the two steps.
    """
    if table.changes.has(version):
        return table.changes.read_versions([version])
    schema = table.schema
    previous_cols = (
        schema["previous"].dataType.names if "previous" in schema.names else []
    )
    value_cols = [
        name for name in schema.names if name not in ("loan_id", "previous", *order_by)
    ]

    stored_df = table.lookup(
        deliveries_df.select("loan_id"), [*order_by, *previous_cols]
    ).select(
        "loan_id",
        struct(*order_by).alias("stored_version"),
        struct(*previous_cols).alias("previous"),
    )
    is_newer = col("stored_version").isNull() | (
        struct(*order_by) > col("stored_version")
    )
    latest_df = get_latest_per_key(deliveries_df, ["loan_id"], order_by, value_cols)
    changes_df = latest_df.join(with_shuffle_hint(stored_df), "loan_id", "left").where(
        is_newer
    )
    return table.upsert(changes_df, version)


def to_signed_changes(changes_df: DataFrame) -> DataFrame:
    """Return the columns tracked in ``previous`` with ``sign``: 1 for new rows, -1 for replaced."""
    new_values = struct(*changes_df.schema["previous"].dataType.names)
    versions_df = changes_df.select(
        posexplode(array(new_values, "previous")).alias("age", "version")
    )
    return versions_df.where("version IS NOT NULL").selectExpr(
        "version.*", "1 - 2 * age AS sign"
    )
