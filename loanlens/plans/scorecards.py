"""Evaluation of external scorecards against observed loan outcomes.

Unless a job states otherwise, duplicate and rescored rows are all counted, and ranking metrics use
rows with a finite score and a label of 0 or 1. Scores at or above a threshold are flagged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from loanlens.functions.loans import interest_owed
from loanlens.functions.numbers import is_binary, ratio_or_zero
from loanlens.operators import metrics
from loanlens.operators.counting import count_by
from loanlens.operators.isotonic import fit_isotonic
from loanlens.operators.ordered import SortedSlices
from loanlens.operators.records import get_latest_per_key
from loanlens.schema import LABEL
from loanlens.sources.tables import read_loans, read_table

_SCORECARD_KEY = ["scorecard"]
_MONEY_TYPE = "decimal(18, 2)"

# Critical z-value for a two-sided test at the 5% significance level.
_Z_CRITICAL = 1.96


def scorecard_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each scorecard's confusion matrix, precision, recall, F1 and accuracy."""
    return metrics.binary_metrics(_read_scores(spark, source), _SCORECARD_KEY)


def roc_auc_exact(spark: SparkSession, source: str) -> DataFrame:
    """Compute each scorecard's exact ROC AUC."""
    return metrics.roc_auc(_read_scores(spark, source), _SCORECARD_KEY).drop("gini")


def roc_auc_binned(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each scorecard's ROC AUC to within about 0.001 without sorting its scores."""
    return metrics.binned_roc_auc(_read_scores(spark, source), _SCORECARD_KEY).drop(
        "gini"
    )


def roc_curve_points(spark: SparkSession, source: str) -> DataFrame:
    """Compute each scorecard's ROC and precision-recall curves, one point per distinct score."""
    tp = col("n_defaults_so_far")
    fp = col("n_others_so_far")
    return _load_cumulative_counts(spark, source).select(
        "scorecard",
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, "n_defaults_total").alias("recall"),
        ratio_or_zero(fp, "n_others_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def threshold_for_recall(
    spark: SparkSession, source: str, *, percents: Sequence[int] = (50, 70, 90)
) -> DataFrame:
    """Find the highest threshold that reaches each target recall, and its precision."""
    tp = col("n_defaults_so_far")
    fp = col("n_others_so_far")
    targets = _load_cumulative_counts(spark, source).withColumn(
        "target_percent", explode(lit(list(percents)))
    )
    scaled_target_tp = col("target_percent") * col("n_defaults_total")
    crosses_target = (100 * tp >= scaled_target_tp) & (
        100 * (tp - col("n_defaults")) < scaled_target_tp
    )
    return targets.where(crosses_target).select(
        "scorecard",
        "target_percent",
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (col("n_defaults_total") - tp).alias("fn"),
        (col("n_others_total") - fp).alias("tn"),
        (tp / (tp + fp)).alias("precision"),
        (tp / col("n_defaults_total")).alias("recall"),
    )


def score_decile_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute lift and the cumulative share of defaults per score decile, riskiest first.

    Tied scores share a decile, so deciles can be uneven or missing.
    """
    overall_rate = col("n_defaults_total") / col("n_total")
    return metrics.bin_by_quantile(
        _load_cumulative_counts(spark, source), _SCORECARD_KEY
    ).select(
        "scorecard",
        col("band").alias("decile"),
        "n",
        "n_defaults",
        "min_score",
        "max_score",
        try_divide(col("n_defaults") / col("n"), overall_rate).alias("lift"),
        try_divide("n_defaults_so_far", "n_defaults_total").alias("captured"),
    )


def scorecard_separation(spark: SparkSession, source: str) -> DataFrame:
    """Find the thresholds that best separate the classes, for each scorecard with both classes.

    ``ks`` is the Kolmogorov-Smirnov statistic (the maximum of recall minus false positive rate) and
    ``best_f1`` is the maximum F1. Each is reported with the highest threshold that achieves it.
    ``average_precision`` is the precision at each default's score, averaged over the defaults.
    """
    tp = col("n_defaults_so_far")
    fp = col("n_others_so_far")
    n_defaults = col("n_defaults_total")
    n_others = col("n_others_total")
    points = _load_cumulative_counts(spark, source).where(
        (n_defaults > 0) & (n_others > 0)
    )

    def max_with_threshold(
        metric: Column, metric_name: str, threshold_name: str
    ) -> Column:
        return F.max(
            struct(metric.alias(metric_name), col("score").alias(threshold_name))
        )

    summary = points.groupBy("scorecard").agg(
        max_with_threshold(tp / n_defaults - fp / n_others, "ks", "ks_threshold").alias(
            "widest"
        ),
        max_with_threshold(
            2 * tp / (tp + fp + n_defaults), "best_f1", "f1_threshold"
        ).alias("best"),
        F.sum(col("n_defaults") / n_defaults * tp / (tp + fp)).alias(
            "average_precision"
        ),
    )
    return summary.select("scorecard", "widest.*", "best.*", "average_precision")


def score_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compare predicted risk with the observed default rate in ten score bins from 0 to 1."""
    score = col("score")
    valid_scores = _read_scores(spark, source).where(
        score.between(0, 1) & is_binary(LABEL)
    )
    score_bin = least(floor(score * 10), lit(9)).cast("int").alias("band")
    error = score - col(LABEL)
    return valid_scores.groupBy("scorecard", score_bin).agg(
        count("*").alias("n"),
        F.sum(LABEL).alias("n_defaults"),
        avg(score).alias("mean_score"),
        avg(LABEL).alias("default_rate"),
        avg(error * error).alias("brier"),
    )


def isotonic_score_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Fit an isotonic regression of default rate on score for each scorecard."""
    points = _load_score_counts(spark, source).selectExpr(
        "scorecard", "score", "n_defaults + n_others AS n", "n_defaults"
    )
    return fit_isotonic(points, "scorecard")


def metrics_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Compute each scorecard's metrics per industry, using its latest prediction for each loan.

    Loans missing from the loan book are grouped with those that have a null industry.
    """
    predictions = _load_latest_valid_predictions(spark, source, "score").where(
        metrics.is_scored()
    )
    # Deduplicate on the join key alone so that the join can reuse this shuffle of the loan book.
    industries = (
        read_loans(spark, source)
        .select("loan_id", "industry")
        .dropDuplicates(["loan_id"])
    )
    group_keys = ["scorecard", "industry"]
    metrics_df = metrics.evaluate(
        predictions.join(industries, "loan_id", "left"), group_keys
    )
    return metrics_df.select(
        *group_keys, *metrics.CONFUSION_COLUMNS, *metrics.RATE_COLUMNS, "auc"
    )


def scorecard_head_to_head(spark: SparkSession, source: str) -> DataFrame:
    """Compare each pair of scorecards on the loans both scored, using their latest predictions.

    A loan has at most one prediction per scorecard. Loans with identical results are aggregated
    first, so scorecard pairs are generated only for the few distinct combinations.
    """
    is_correct = (col("prediction") == col(LABEL)).alias("right")
    prediction_struct = struct("scorecard", "prediction", is_correct)
    per_loan = (
        _load_latest_valid_predictions(spark, source)
        .groupBy("loan_id")
        .agg(sort_array(collect_list(prediction_struct)).alias("verdicts"))
    )
    pairs = _explode_pairs(count_by(per_loan, "verdicts"), "verdicts")

    def count_loans_where(condition: str) -> Column:
        return F.sum(when(expr(condition), col("n")).otherwise(0))

    return pairs.groupBy(
        col("a.scorecard").alias("scorecard_a"), col("b.scorecard").alias("scorecard_b")
    ).agg(
        F.sum("n").alias("n"),
        count_loans_where("a.right AND b.right").alias("both_right"),
        count_loans_where("a.right AND NOT b.right").alias("only_a_right"),
        count_loans_where("NOT a.right AND b.right").alias("only_b_right"),
        count_loans_where("NOT a.right AND NOT b.right").alias("both_wrong"),
        (count_loans_where("a.prediction = b.prediction") / F.sum("n")).alias(
            "agreement"
        ),
    )


def scorecard_auc_significance(spark: SparkSession, source: str) -> DataFrame:
    """Test whether the ROC AUC difference of each scorecard pair is statistically significant.

    Runs DeLong's test on the loans whose latest rows from both scorecards have a finite score and
    the same label. A pair needs at least two defaults and two non-defaults.
    """
    latest = _load_latest_scores(spark, source, "score", LABEL).where(
        metrics.is_scored()
    )
    per_loan = latest.groupBy("loan_id", LABEL).agg(
        sort_array(collect_list(struct("scorecard", "score"))).alias("scores")
    )
    paired_scores = _explode_pairs(per_loan, "scores").selectExpr(
        LABEL,
        *(f"{side}.{x} AS {x}_{side}" for side in "ab" for x in ("scorecard", "score")),
    )
    auc_df = metrics.compare_roc_auc(
        paired_scores, ["scorecard_a", "scorecard_b"], "score_a", "score_b"
    )
    difference = F.abs(col("auc_a") - col("auc_b"))
    eligible_pairs = auc_df.where("n_defaults >= 2 AND n_others >= 2")
    margin = _Z_CRITICAL * col("std_error")
    return eligible_pairs.withColumn("is_significant", difference > margin)


def scorecard_profit_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Find the approval cut-off that would have maximised profit for each scorecard.

    A cut-off approves the loans whose latest score is at or below it. A repaid loan earns its
    interest and a default loses its principal, both summed exactly to the cent. Loans that are
    missing from the loan book or have an out-of-range term or amount are excluded. Ties go to the
    lowest cut-off, and the cut-off is null if none yields a positive profit.
    """
    latest = _load_latest_scores(spark, source, "score", LABEL).where(
        metrics.is_scored()
    )
    profit = when(col(LABEL) == 1, -col("principal")).otherwise(col("interest"))
    loans = latest.join(
        _get_principal_and_interest(read_loans(spark, source)), "loan_id"
    )
    per_score = loans.groupBy("scorecard", "score").agg(
        count("*").alias("n"),
        F.sum(LABEL).alias("n_defaults"),
        F.sum(profit).alias("profit"),
    )
    curve = SortedSlices.of(per_score, _SCORECARD_KEY, ["score"]).running_totals(
        "n", "n_defaults", "profit"
    )

    cutoff_stats = struct("score", "n_so_far", "n_defaults_so_far", "profit_so_far")
    ranking_key = when(col("profit_so_far") > 0, struct("profit_so_far", -col("score")))
    best_cutoffs = curve.groupBy("scorecard").agg(
        F.sum("n").alias("n_loans"),
        F.sum("profit").cast("double").alias("profit_all"),
        max_by(cutoff_stats, ranking_key).alias("best"),
    )
    return best_cutoffs.selectExpr(
        "scorecard",
        "n_loans",
        "profit_all",
        "best.score AS cutoff",
        "coalesce(best.n_so_far, 0) AS n_approved",
        "coalesce(best.n_defaults_so_far, 0) AS n_approved_defaults",
        "coalesce(double(best.profit_so_far), 0) AS profit",
    )


def _explode_pairs(df: DataFrame, column: str) -> DataFrame:
    """Explode an array column into one row per pair of elements, with ``a`` preceding ``b``."""
    exploded = df.select("*", posexplode(column).alias("position", "a"))
    remaining_elements = F.slice(column, col("position") + 2, size(column))
    return exploded.withColumn("b", explode(remaining_elements)).drop(
        column, "position"
    )


def _get_principal_and_interest(loans: DataFrame) -> DataFrame:
    """Return ``principal`` and ``interest`` to the cent, one row per loan with in-range terms."""
    amounts = [col("monthly_payment"), col("total_loan")]
    is_valid_payment, is_valid_principal = (
        amount.between(0.01, 1e9) for amount in amounts
    )
    payment, principal = (amount.cast(_MONEY_TYPE) for amount in amounts)
    valid_loans = loans.where(
        col("year_of_loan").between(1, 50) & is_valid_payment & is_valid_principal
    ).select(
        "loan_id",
        principal.alias("principal"),
        interest_owed("year_of_loan", payment, principal)
        .cast(_MONEY_TYPE)
        .alias("interest"),
    )
    return valid_loans.dropDuplicates(["loan_id"])


def _read_scores(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "legacy_scores")


def _load_score_counts(spark: SparkSession, source: str) -> DataFrame:
    return metrics.count_per_score(
        _read_scores(spark, source).where(metrics.is_scored()), _SCORECARD_KEY
    )


def _load_cumulative_counts(spark: SparkSession, source: str) -> DataFrame:
    return metrics.with_cumulative_counts(
        _load_score_counts(spark, source), _SCORECARD_KEY
    )


def _load_latest_scores(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return get_latest_per_key(
        _read_scores(spark, source), ["loan_id", "scorecard"], ["scored_at"], columns
    )


def _load_latest_valid_predictions(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    """Return the latest row per loan and scorecard if it is valid, with no fallback to older rows."""
    latest = _load_latest_scores(spark, source, "prediction", LABEL, *columns)
    return latest.where(is_binary("prediction") & is_binary(LABEL))
