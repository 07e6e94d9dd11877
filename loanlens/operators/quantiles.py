"""Approximate quantiles from KLL sketches that are merged in stages.

Each scan task sketches its own rows, however many tasks there are. The sketches are merged into
``MERGE_GROUPS`` intermediate groups before the final merge, so no task has to merge all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    spark_partition_id,
    when,
)

from loanlens.functions.numbers import is_finite

MERGE_GROUPS = 256

# Gives a rank error within 0.0004 at 99% confidence; 0.001 is seven standard deviations out.
# A sketch retains about three times this many values, and is exact until it has seen this many.
_SKETCH_SIZE = 8192


def sketch_merge_group() -> Column:
    """Return the intermediate merge group for the sketch of a row's partition."""
    return spark_partition_id() % MERGE_GROUPS


def approximate_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return each group's exact count ``n`` of finite values and its approximate ``quantiles``.

    There is one quantile per probability. Each is an input value with a rank error within 0.001.
    Sketches are non-deterministic, so materialise the result if it is read more than once.
    """
    values_df = rows.where(is_finite(value)).select(
        *group_cols,
        col(value).cast("double").alias("_value"),
        sketch_merge_group().alias("_part"),
    )
    partial_sketches_df = values_df.groupBy(*group_cols, "_part").agg(
        kll_sketch_agg_double("_value", _SKETCH_SIZE).alias("_sketch")
    )
    merged_df = partial_sketches_df.groupBy(*group_cols).agg(
        kll_merge_agg_double("_sketch", _SKETCH_SIZE).alias("_sketch")
    )
    n = kll_sketch_get_n_double("_sketch")
    target_ranks = expr(f"array({', '.join(f'{float(p)!r}d' for p in probabilities)})")
    quantiles = when(n > 0, kll_sketch_get_quantile_double("_sketch", target_ranks))
    return merged_df.select(*group_cols, n.alias("n"), quantiles.alias("quantiles"))
