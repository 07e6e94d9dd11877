"""Distributed isotonic regression of a 0/1 label on a score, for many groups of any size.

The pool adjacent violators algorithm (PAVA) merges adjacent scores whose default rates do not
increase. Merge order does not affect the result, so each sorted slice is pooled independently, and
the remaining blocks are merged hierarchically over longer runs of slices. Few blocks remain, as
more distinct increasing rates require ever larger blocks: ``n`` rows leave ``O(n ** (2 / 3))``
blocks in the worst case, and typically a few dozen.
"""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from loanlens.operators.ordered import SLICE_COLUMN, RunningAggregate, SortedSlices


def fit_isotonic(points_df: DataFrame, group_col: str, fan_in: int = 64) -> DataFrame:
    """Add ``calibrated``, the least-squares non-decreasing fit on the score within each group.

    ``points_df`` has one row per ``group_col`` and ``score``, with ``n`` and ``n_defaults``.
    Each level of the merge combines ``fan_in`` runs of slices into one.
    """
    slices = SortedSlices.of(points_df, [group_col], ["score"])
    blocks_df = slices.rows.select(
        group_col, col(SLICE_COLUMN).alias("run"), "score", "n", "n_defaults"
    )
    blocks_df = _pool_adjacent_violators(blocks_df, group_col)
    n_runs = slices.n_slices
    while n_runs > 1:
        merged_runs_df = blocks_df.withColumn("run", floor(col("run") / fan_in))
        blocks_df = _pool_adjacent_violators(merged_runs_df, group_col)
        n_runs = math.ceil(n_runs / fan_in)

    # Rates increase across blocks, so a running max forward-fills each block's rate to its points.
    rates_df = blocks_df.select(
        group_col, "score", (col("n_defaults") / col("n")).alias("rate")
    )
    slices_with_rates = replace(
        slices, rows=slices.rows.join(rates_df, [group_col, "score"], "left")
    )
    fitted_df = slices_with_rates.running(calibrated=RunningAggregate(F.max, "rate"))
    return fitted_df.select(*points_df.columns, "calibrated")


def _pool_adjacent_violators(blocks_df: DataFrame, group_col: str) -> DataFrame:
    """Apply PAVA within each group and run. Each block is keyed by its lowest score."""

    def pool_batches(batches):
        pooled = None
        for batch in batches:
            pooled = pd.concat([pooled, batch], ignore_index=True)
            group_ids = (
                pooled.groupby([group_col, "run"], sort=False).ngroup().to_numpy()
            )
            n = pooled["n"].to_numpy()
            n_defaults = pooled["n_defaults"].to_numpy()
            start_rows = np.arange(len(pooled))
            while True:
                rate = n_defaults / n
                block_groups = group_ids[start_rows]
                is_boundary = (rate[1:] > rate[:-1]) | (
                    block_groups[1:] != block_groups[:-1]
                )
                if is_boundary.all():
                    break
                starts = np.flatnonzero(np.append(True, is_boundary))
                n = np.add.reduceat(n, starts)
                n_defaults = np.add.reduceat(n_defaults, starts)
                start_rows = start_rows[starts]
            pooled = pooled.iloc[start_rows].assign(n=n, n_defaults=n_defaults)
            # Carry over the blocks of the last (group, run), as they may merge with the next batch.
            is_pending = group_ids[start_rows] == group_ids[-1]
            yield pooled[~is_pending]
            pooled = pooled[is_pending]
        if pooled is not None:
            yield pooled

    sorted_df = blocks_df.repartition(group_col, "run").sortWithinPartitions(
        group_col, "score"
    )
    return sorted_df.mapInPandas(pool_batches, blocks_df.schema)
