"""Evaluate predicted probabilities against observed price drops.

Rows are pre-aggregated by score in basis points, so a curve has at most 10,001 points per model and the scored rows
never need to be sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.functions.numeric import to_basis_points, ratio_or_zero
from dipwatch.models.bundles import DANGER
from dipwatch.operators.features import HORIZON_ROWS, has_price_drop
from dipwatch.operators.series import BY_ENTITY

# F-beta's beta squared (0.7^2) as a fraction: a false positive weighs about twice as much as a false negative.
BETA_SQUARED = (49, 100)
CALIBRATION_BINS = 10


def compute_precision_recall_curve(
    scored: DataFrame, by: str, *extra_aggs: Column
) -> DataFrame:
    """Return metrics per ``by`` group and distinct ``cutoff_bp``, flagging the labelled rows at or above that score.

    ``extra_aggs`` are additional aggregates over the rows with exactly that score.
    """
    cumulative_window = Window.partitionBy(by).orderBy(F.desc("cutoff_bp"))
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fn_weight, fp_weight = BETA_SQUARED
    counts = {
        "n_flagged": F.sum("rows_at").over(cumulative_window),
        "n_hits": F.sum("hits_at").over(cumulative_window),
        "n_positive": F.sum("hits_at").over(group_window),
    }
    rates = {
        "precision_rate": ratio_or_zero("n_hits", "n_flagged"),
        "recall_rate": ratio_or_zero("n_hits", "n_positive"),
        "f_beta": F.expr(
            f"{sum(BETA_SQUARED)} * n_hits / ({fn_weight} * n_positive + {fp_weight} * n_flagged)"
        ),
    }
    group_metrics = {
        "is_best": F.col("cutoff_bp")
        == F.max(F.struct("f_beta", "cutoff_bp")).over(group_window)["cutoff_bp"],
        "pr_auc": ratio_or_zero(
            F.sum(F.expr("precision_rate * hits_at")).over(group_window), "n_positive"
        ),
    }
    return (
        scored.groupBy(
            by, to_basis_points(F.col("drop_probability")).alias("cutoff_bp")
        )
        .agg(
            F.expr("count(*) AS rows_at"), F.expr("sum(label) AS hits_at"), *extra_aggs
        )
        .withColumns(counts)
        .withColumns(rates)
        .withColumns(group_metrics)
    )


def best_cutoffs(scored: DataFrame, by: str) -> DataFrame:
    """Return the ``threshold`` that maximizes F0.7 per ``by`` group, with its metrics and the average precision.

    The threshold is the lowest probability that rounds to the best cutoff, so it flags exactly the same rows.
    """
    threshold_expr = "greatest((cutoff_bp - 0.5D) / 10000, 0D) AS threshold"
    best_df = compute_precision_recall_curve(scored, by).where("is_best")
    return best_df.selectExpr(
        by, threshold_expr, "f_beta", "precision_rate", "recall_rate", "pr_auc"
    )


def compute_classification_metrics(scored: DataFrame, by: str) -> DataFrame:
    """Return the precision and recall of ``risk_status`` and the probabilities' average precision per ``by`` group."""
    predicted_positives = F.expr(f"count_if(risk_status = '{DANGER}') AS warnings_at")
    true_positives = F.expr(
        f"count_if(risk_status = '{DANGER}' AND label = 1) AS right_warnings_at"
    )
    return (
        compute_precision_recall_curve(scored, by, predicted_positives, true_positives)
        .groupBy(by)
        .agg(
            F.expr("sum(rows_at) AS n_rows"),
            F.expr("sum(hits_at) AS n_positive"),
            F.expr("sum(warnings_at) AS n_flagged"),
            F.expr("sum(right_warnings_at) AS n_hits"),
            ratio_or_zero(F.sum("right_warnings_at"), F.sum("warnings_at")).alias(
                "precision_rate"
            ),
            ratio_or_zero(F.sum("right_warnings_at"), F.sum("hits_at")).alias(
                "recall_rate"
            ),
            F.expr("max(pr_auc) AS pr_auc"),
        )
    )


def compute_calibration_curve(scored: DataFrame, by: str) -> DataFrame:
    """Return the mean probability and observed positive rate per ``by`` group and equal-width probability bin."""
    probability_bin = F.expr(
        f"least(int({CALIBRATION_BINS} * drop_probability), {CALIBRATION_BINS - 1}) AS band"
    )
    return scored.groupBy(by, probability_bin).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(label) AS n_positive"),
        F.expr("avg(drop_probability) AS mean_probability"),
        F.expr("avg(label) AS observed_rate"),
        F.expr("avg(pow(drop_probability - label, 2)) AS brier"),
    )


def compute_monthly_outcomes(scored_master: DataFrame) -> DataFrame:
    """Return the monthly confusion matrix, precision and recall of predictions against subsequent price drops."""
    price_dropped = has_price_drop(
        BY_ENTITY.lowest_ahead("close_price", HORIZON_ROWS), F.col("close_price")
    )
    return (
        scored_master.withColumns(
            {"fell": price_dropped, "warned": F.col("risk_status") == DANGER}
        )
        .where("fell IS NOT NULL")
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.expr("count_if(warned AND fell) AS hits"),
            F.expr("count_if(warned AND NOT fell) AS false_alarms"),
            F.expr("count_if(NOT warned AND fell) AS misses"),
            F.expr("count_if(NOT warned AND NOT fell) AS quiet"),
        )
        .withColumn(
            "precision_rate", ratio_or_zero("hits", F.expr("hits + false_alarms"))
        )
        .withColumn("recall_rate", ratio_or_zero("hits", F.expr("hits + misses")))
    )
