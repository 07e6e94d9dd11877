"""Binary classification metrics for separating defaults (1) from non-defaults (0).

All metrics are computed per group, and none requires a group to fit in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from loanlens.functions.numbers import is_binary, is_finite, ratio_or_zero
from loanlens.operators.joins import skew_join, fits_broadcast, lookup
from loanlens.operators.ordered import SortedSlices, descending
from loanlens.operators.quantiles import approximate_quantiles
from loanlens.schema import LABEL
from loanlens.sources.storage import checkpoint

CONFUSION_COLUMNS = ("tp", "tn", "fp", "fn")
RATE_COLUMNS = ("precision", "recall", "f1", "accuracy")

# Pair counts overflow 64-bit integers at a few billion rows.
_EXACT_COUNT_TYPE = "decimal(18, 0)"


def confusion_aggregates(
    label: str = LABEL, prediction: str = "prediction"
) -> dict[str, Column]:
    """Return the confusion matrix aggregates by name, ignoring non-binary labels or predictions."""
    cells = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}
    return {
        name: count_if((col(label) == actual) & (col(prediction) == predicted))
        for name, (actual, predicted) in cells.items()
    }


def compute_confusion_matrix(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = "prediction",
) -> DataFrame:
    """Count ``tp``, ``tn``, ``fp`` and ``fn`` per group."""
    return df.groupBy(*group_cols).agg(
        *_alias_columns(confusion_aggregates(label, prediction))
    )


def with_rates(counts_df: DataFrame, accuracy: Column | None = None) -> DataFrame:
    """Add accuracy and the positive class's precision, recall and F1 (each 0 if undefined)."""
    tp, tn, fp, fn = map(col, CONFUSION_COLUMNS)
    return counts_df.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "accuracy": (
                try_divide(tp + tn, tp + tn + fp + fn) if accuracy is None else accuracy
            ),
        }
    )


def binary_metrics(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n``, confusion counts and rates in one pass. Accuracy is over all ``n`` rows."""
    counts_df = df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        *_alias_columns(confusion_aggregates(label, prediction)),
        count_if(col(label) == col(prediction)).alias("_right"),
    )
    return with_rates(counts_df, try_divide("_right", "n")).drop("_right")


def is_scored(score: str = "score", label: str = LABEL) -> Column:
    """Check that a row has the finite score and binary label required for a ROC curve."""
    return is_finite(score) & is_binary(label)


def count_per_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = LABEL,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count ``n_defaults`` and ``n_others`` per group and distinct ``score``.

    Rows that fail ``is_scored`` are grouped under a null score and excluded from both counts.
    """
    is_valid = is_scored(score, label)
    return (
        df.withColumn("score", when(is_valid, col(score)))
        .groupBy(*group_cols, "score")
        .agg(
            count_if(col("score").isNotNull() & (col(label) == 1)).alias("n_defaults"),
            count_if(col("score").isNotNull() & (col(label) == 0)).alias("n_others"),
            *_alias_columns(also or {}),
        )
    )


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add cumulative counts by descending score and group totals to ``count_per_score`` output."""
    slices = SortedSlices.of(counts_df, group_cols, [descending("score")])
    return slices.running_totals("n_defaults", "n_others")


def bin_by_quantile(
    curve_df: DataFrame, group_cols: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Bin ``with_cumulative_counts`` output into score bands of similar size, numbered from 1.

    Tied scores share a band, so bands can be uneven or missing.
    """
    counts_df = curve_df.selectExpr(
        "*",
        "n_defaults + n_others AS n",
        "n_defaults_so_far + n_others_so_far AS n_so_far",
        "n_defaults_total + n_others_total AS n_total",
    )
    band = expr(f"int(1 + {n_bands} * (n_so_far - n) div n_total)").alias("band")
    return counts_df.groupBy(*group_cols, band).agg(
        F.sum("n").alias("n"),
        F.sum("n_defaults").alias("n_defaults"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        *(
            F.max(name).alias(name)
            for name in ("n_defaults_so_far", "n_defaults_total", "n_total")
        ),
    )


def roc_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = LABEL,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC per group, or null unless both classes are present.

    ``auc`` is the fraction of (default, non-default) pairs in which the default scores higher, with
    ties counting half, and ``gini`` is ``2 * auc - 1``. Pairs are counted from running totals and
    never materialised. ``also`` specifies additional counts to aggregate in the same pass.
    """
    curve_df = with_cumulative_counts(
        count_per_score(df, group_cols, score, label, also), group_cols
    )
    half_wins_per_negative = 2 * col("n_defaults_so_far") - col("n_defaults")
    count_cols = ["n_defaults", "n_others", *(also or {})]
    totals_df = curve_df.groupBy(*group_cols).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
        F.sum(
            col("n_others").cast(_EXACT_COUNT_TYPE)
            * half_wins_per_negative.cast(_EXACT_COUNT_TYPE)
        ).alias("half_wins"),
    )
    n_pairs = col("n_defaults").cast(_EXACT_COUNT_TYPE) * col("n_others").cast(
        _EXACT_COUNT_TYPE
    )
    half_wins = col("half_wins")
    return totals_df.select(
        *group_cols,
        *count_cols,
        (try_divide(half_wins.cast("double"), n_pairs.cast("double")) / 2).alias("auc"),
        try_divide((half_wins - n_pairs).cast("double"), n_pairs.cast("double")).alias(
            "gini"
        ),
    )


def evaluate(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = LABEL,
    prediction: str = "prediction",
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, accuracy and AUC per group in one pass."""
    return with_rates(
        roc_auc(df, group_cols, score, label, confusion_aggregates(label, prediction))
    )


def binned_roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = LABEL,
    ranges: int = 1000,
) -> DataFrame:
    """Approximate ``roc_auc`` with at most ``ranges`` score bins, shuffling only the bin counts.

    Bin edges are quantiles of the defaults' scores, and a score equal to an edge gets its own bin.
    No bin with multiple scores then holds more than ``2 / ranges`` of the defaults, so the error is
    at most about ``1 / ranges``, regardless of ties or class imbalance.
    """
    n_edges = (ranges - 1) // 2
    probabilities = [i / (n_edges + 1) for i in range(1, n_edges + 1)]
    quantiles_df = approximate_quantiles(
        df.where(col(label) == 1), group_cols, score, probabilities
    )
    edges_df = checkpoint(
        quantiles_df.select(*group_cols, col("quantiles").alias("_edges"))
    )

    binned_df = lookup(
        df.select(*group_cols, score, label),
        edges_df,
        group_cols,
        small=fits_broadcast(edges_df),
    )
    binned_df = _with_bin_index(binned_df, score, n_edges)
    is_on_edge = get("_edges", col("_passed") - 1).eqNullSafe(col(score))
    score_bin = when(is_finite(score), 2 * col("_passed") - is_on_edge.cast("int"))
    return roc_auc(
        binned_df.select(*group_cols, score_bin.alias("score"), label),
        group_cols,
        "score",
        label,
    )


def compare_roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score_a: str,
    score_b: str,
    label: str = LABEL,
) -> DataFrame:
    """Compute two paired ROC AUCs per group and the DeLong standard error of their difference.

    A row's placement value is the fraction of opposite-class rows it is ranked correctly against,
    with ties counting half. The ``std_error`` of ``auc_a - auc_b`` is derived from the difference
    between each row's two placement values, and is null unless each class has at least two rows.
    Placement values come from running totals, so pairs are never materialised. Rows without two
    valid scores and a valid label are excluded.
    """
    valid_df = df.where(is_scored(score_a, label) & is_scored(score_b, label))
    indexed_df = valid_df.select(
        *group_cols, label, score_a, score_b, monotonically_increasing_id()
    )
    scores_df = checkpoint(
        indexed_df.toDF(*group_cols, "_label", "_a", "_b", "_row")
    ).selectExpr("*", "stack(2, 1, _a, -1, _b) AS (_side, score)")
    curve_group_cols = [*group_cols, "_side"]
    join_key = struct(*curve_group_cols, "score").alias("_point")
    curve_df = with_cumulative_counts(
        count_per_score(scores_df, curve_group_cols, label="_label"), curve_group_cols
    ).select(
        join_key,
        expr("n_defaults + n_others AS n"),
        expr(
            "2 * (n_others_total - n_others_so_far) + n_others AS half_wins_of_default"
        ),
        expr("2 * n_defaults_so_far - n_defaults AS half_wins_of_other"),
    )
    placements_df = skew_join(
        scores_df.select(join_key, "_row", "_label"), checkpoint(curve_df), "_point"
    ).selectExpr(
        "_point.*",
        "_row",
        "_label",
        "IF(_label = 1, half_wins_of_default, half_wins_of_other) AS wins",
    )
    per_row_df = placements_df.groupBy(*group_cols, "_row", "_label").agg(
        expr("sum(IF(_side = 1, wins, 0)) AS wins_a"), expr("sum(_side * wins) AS gap")
    )
    stats_df = per_row_df.groupBy(*group_cols).agg(
        expr("count_if(_label = 1) AS n_defaults"),
        expr("count_if(_label = 0) AS n_others"),
        expr(
            f"sum(CAST(wins_a AS {_EXACT_COUNT_TYPE})) FILTER (WHERE _label = 1) AS wins_a"
        ),
        expr(
            f"sum(CAST(gap AS {_EXACT_COUNT_TYPE})) FILTER (WHERE _label = 1) AS gaps"
        ),
        expr("var_samp(gap) FILTER (WHERE _label = 1) AS spread_of_defaults"),
        expr("var_samp(gap) FILTER (WHERE _label = 0) AS spread_of_others"),
    )

    def normalize_by_pair_count(half_wins_sql: str) -> Column:
        return expr(f"try_divide(double({half_wins_sql}), 2d * n_defaults * n_others)")

    unscaled_error_sql = (
        "sqrt(n_defaults * spread_of_defaults + n_others * spread_of_others)"
    )
    return stats_df.select(
        *group_cols,
        "n_defaults",
        "n_others",
        normalize_by_pair_count("wins_a").alias("auc_a"),
        normalize_by_pair_count("wins_a - gaps").alias("auc_b"),
        normalize_by_pair_count(unscaled_error_sql).alias("std_error"),
    )


def _with_bin_index(df: DataFrame, score: str, n_edges: int) -> DataFrame:
    """Add ``_passed``, the number of ``_edges`` at or below the score, using binary search."""
    df = df.withColumn("_passed", lit(0))
    bin_index = col("_passed")
    for power in reversed(range(n_edges.bit_length())):
        step = 2**power
        reaches_edge = get("_edges", bin_index + (step - 1)) <= col(score)
        df = df.withColumn(
            "_passed", when(reaches_edge, bin_index + step).otherwise(bin_index)
        )
    return df


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
