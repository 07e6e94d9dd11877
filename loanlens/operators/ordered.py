"""Ranks and running aggregates over groups that are too large for one task.

A regular window sends a whole group to one task. Here, sampled boundaries range-partition the rows
into evenly sized slices, each row is assigned to its slice by binary search, and the window runs
within each slice. That window is the only shuffle of the rows. A group spans slices only if it
contains a boundary, so the cross-slice aggregates have at most two rows per slice and are safe to
broadcast.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exists,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from loanlens.operators.joins import left_join_null_safe
from loanlens.sources.storage import checkpoint

SLICE_COLUMN = "_slice"

# Target slice size. Slices grow beyond it when needed to stay within _SLICES_PER_TASK.
ROWS_PER_SLICE = 50_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16

# Boundaries are passed as one JSON string, since building a literal for each value is slow.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Window frames: the preceding rows, the preceding and current rows, or the entire group.
BEFORE = "before"
SO_FAR = "so far"
WHOLE = "whole"


class SortKey(NamedTuple):
    """A sort column with its direction and null ordering. Defaults to ascending, nulls first."""

    name: str
    descending: bool = False
    nulls_first: bool = True

    def order(self) -> Column:
        """Return the sort expression for ``orderBy``."""
        column = col(self.name)
        if self.descending:
            return (
                column.desc_nulls_first()
                if self.nulls_first
                else column.desc_nulls_last()
            )
        return column.asc_nulls_first() if self.nulls_first else column.asc_nulls_last()

    def precedes(self, left: Column, right: Column) -> Column:
        """Check whether ``left`` sorts before ``right``. The two values must differ."""
        is_before = left > right if self.descending else left < right
        return coalesce(is_before, (left if self.nulls_first else right).isNull())


def descending(name: str) -> SortKey:
    """Return a descending sort key with nulls last."""
    return SortKey(name, descending=True, nulls_first=False)


def nulls_last(name: str) -> SortKey:
    """Return an ascending sort key with nulls last."""
    return SortKey(name, nulls_first=False)


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` over a ``BEFORE``, ``SO_FAR`` or ``WHOLE`` window frame.

    For an empty frame, the sum is 0 and the minimum and maximum are null.
    """

    aggregate: Callable[[str], Column]
    column: str
    over: str = SO_FAR

    def within(self, window: WindowSpec) -> Column:
        """Apply the aggregate over its frame of an ordered window."""
        frame_end = {BEFORE: -1, SO_FAR: 0, WHOLE: Window.unboundedFollowing}[self.over]
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return self.aggregate(self.column).over(frame)

    def combined(self, *values: Column) -> Column:
        """Merge partial aggregates computed over disjoint sets of rows."""
        if self.aggregate is F.sum:
            first, *rest = (coalesce(value, lit(0)) for value in values)
            return sum(rest, first)
        if len(values) == 1:
            return values[0]
        return greatest(*values) if self.aggregate is F.max else least(*values)


@dataclass(frozen=True)
class SortedSlices:
    """Rows assigned to range slices (``SLICE_COLUMN``) by ``group`` and then ``order``."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[SortKey]
    n_slices: int
    may_span: Column

    @classmethod
    def of(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[str | SortKey]
    ) -> "SortedSlices":
        """Assign rows to slices. ``order`` must have few ties, since tied rows share a slice.

        The rows are checkpointed and the boundaries are literals, so every later read sees the
        same slices, even after an executor is lost.
        """
        order = [SortKey(key) if isinstance(key, str) else key for key in order]
        keys = [*map(SortKey, group), *order]
        checkpointed_df = checkpoint(rows)
        edges = _sample_edges(checkpointed_df, group, keys)
        if not edges:
            return cls(
                checkpointed_df.withColumn(SLICE_COLUMN, lit(0)),
                group,
                order,
                1,
                lit(False),
            )
        json_edges, group_hashes = zip(*edges)
        edges_type = (
            checkpointed_df.select(array(struct(*(key.name for key in keys))))
            .schema[0]
            .dataType
        )
        edges_array = from_json(
            lit(f"[{','.join(json_edges)}]"), edges_type, _TIMESTAMP_FORMAT_OPTIONS
        )
        sliced_df = checkpointed_df.withColumn(
            SLICE_COLUMN, _find_slice_index(edges_array, len(edges), keys)
        )
        return cls(
            sliced_df,
            group,
            order,
            len(edges) + 1,
            _group_hash(group).isin(*set(group_hashes)),
        )

    def running(self, **outputs: RunningAggregate) -> DataFrame:
        """Add a column for each running aggregate, named after its keyword."""
        slice_window = Window.partitionBy(*self.group, SLICE_COLUMN).orderBy(
            *(key.order() for key in self.order)
        )
        output_exprs = []
        for name, agg in outputs.items():
            slice_value = agg.within(slice_window)
            cross_slice_value = col(f"_others{name}")
            if self.n_slices == 1:
                value = agg.combined(slice_value)
            elif agg.over == WHOLE:
                value = agg.combined(coalesce(cross_slice_value, slice_value))
            else:
                value = agg.combined(slice_value, cross_slice_value)
            output_exprs.append(value.alias(name))
        df = (
            self.rows.coalesce(1)
            if self.n_slices == 1
            else self._with_other_slices(outputs)
        )
        return df.select(
            *(name for name in self.rows.columns if name != SLICE_COLUMN), *output_exprs
        )

    def running_totals(self, *columns: str) -> DataFrame:
        """Add the inclusive running sum ``<column>_so_far`` and group total ``<column>_total``."""
        frames = {"so_far": SO_FAR, "total": WHOLE}
        return self.running(
            **{
                f"{column}_{suffix}": RunningAggregate(F.sum, column, frames[suffix])
                for column in columns
                for suffix in frames
            }
        )

    def _with_other_slices(self, outputs: dict[str, RunningAggregate]) -> DataFrame:
        """For groups that span slices, add aggregates over the preceding slices or all slices."""
        join_key = [*self.group, SLICE_COLUMN]
        per_slice = self.rows.where(self.may_span).groupBy(*join_key)
        per_slice = per_slice.agg(
            *(agg.aggregate(agg.column).alias(name) for name, agg in outputs.items())
        )
        group_window = Window.partitionBy(*self.group)
        preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        cross_slice_exprs = (
            agg.aggregate(name)
            .over(group_window if agg.over == WHOLE else preceding_window)
            .alias(f"_others{name}")
            for name, agg in outputs.items()
        )
        return left_join_null_safe(
            self.rows,
            broadcast(per_slice.select(*join_key, *cross_slice_exprs)),
            join_key,
        )


@dataclass(frozen=True)
class SortedGroups:
    """Like ``SortedSlices``, but without sampling or a broadcast, for groups that fit in a task."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str | SortKey]

    def running(self, **outputs: RunningAggregate) -> DataFrame:
        """Add a column for each running aggregate, named after its keyword."""
        keys = (SortKey(key) if isinstance(key, str) else key for key in self.order)
        window = Window.partitionBy(*self.group).orderBy(*(key.order() for key in keys))
        output_exprs = (
            agg.combined(agg.within(window)).alias(name)
            for name, agg in outputs.items()
        )
        return self.rows.select("*", *output_exprs)


def with_rank(
    rows: DataFrame,
    order: Sequence[str | SortKey],
    group: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a one-based row number within each group, in the given order."""
    slices = SortedSlices.of(rows.withColumn("_one", lit(1)), group, order)
    return slices.running(**{name: RunningAggregate(F.sum, "_one")}).drop("_one")


def as_of(
    left_df: DataFrame,
    events_df: DataFrame,
    key: Sequence[str],
    left_time: str,
    event_time: str,
) -> DataFrame:
    """As-of join each left row to its key's latest event at or before its time.

    The match is returned as the struct ``event``. Both sides are unioned into one timeline and the
    latest event is forward-filled, so the cost per key is the sum of the two row counts rather
    than their product.
    """
    event_cols = [name for name in events_df.columns if name not in (*key, event_time)]
    left_cols = [name for name in left_df.columns if name not in key]
    timeline_df = events_df.select(
        *key,
        col(event_time).alias("_time"),
        struct(event_time, *event_cols).alias("_event"),
    ).unionByName(
        left_df.select(
            *key, col(left_time).alias("_time"), struct(*left_cols).alias("_probe")
        ),
        allowMissingColumns=True,
    )
    slices = SortedSlices.of(timeline_df, key, ["_time", "_probe"])
    filled_df = slices.running(event=RunningAggregate(F.max, "_event")).where(
        col("_probe").isNotNull()
    )
    return filled_df.select(*key, "_probe.*", "event")


def _sample_edges(
    rows: DataFrame, group: Sequence[str], keys: list[SortKey]
) -> list[tuple]:
    """Sample the lower bound of each slice after the first, as (JSON key, group hash) pairs."""
    n_rows = rows.count()
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(math.ceil(n_rows / ROWS_PER_SLICE), _SLICES_PER_TASK * n_partitions)
    if n_slices <= 1:
        return []
    sample_df = rows.sample(min(_SAMPLES_PER_SLICE * n_slices / n_rows, 1.0), seed=0)
    sample_df = sample_df.select(*(key.name for key in keys))
    # Sort after the JSON round trip, since serialisation can alter values such as invalid UTF-8.
    json_df = sample_df.select(
        to_json(struct("*"), _TIMESTAMP_FORMAT_OPTIONS).alias("_text")
    )
    parsed_keys = from_json("_text", sample_df.schema, _TIMESTAMP_FORMAT_OPTIONS)
    parsed_df = json_df.select("_text", inline(array(parsed_keys)))
    sorted_df = parsed_df.repartition(1).sortWithinPartitions(
        *(key.order() for key in keys)
    )
    samples = sorted_df.select("_text", _group_hash(group)).collect()
    return [
        samples[i * len(samples) // n_slices] for i in range(1, n_slices) if samples
    ]


def _group_hash(group: Sequence[str]) -> Column:
    return xxhash64(lit(0), *group)


def _find_slice_index(edges: Column, n_edges: int, keys: list[SortKey]) -> Column:
    """Count the boundaries that sort at or before each row, using binary search."""

    def is_at_or_before_row(edge: Column) -> Column:
        condition = when(edge.isNull(), False)
        for key in keys:
            edge_value = edge[key.name]
            row_value = col(key.name)
            condition = condition.when(
                ~edge_value.eqNullSafe(row_value), key.precedes(edge_value, row_value)
            )
        return condition.otherwise(True)

    def advance(index: Column, step: Column) -> Column:
        candidate = array(get(edges, index + step - 1))
        return when(exists(candidate, is_at_or_before_row), index + step).otherwise(
            index
        )

    steps = [2**power for power in reversed(range(n_edges.bit_length()))]
    return F.aggregate(lit(steps), lit(0), advance)
