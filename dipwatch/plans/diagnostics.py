"""Diagnostic jobs for the risk report: explain predictions and show how much they rely on uncertain or imputed inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dipwatch.models import explain
from dipwatch.operators import features, master
from dipwatch.plans.datasets import history, load_recent_datasets
from dipwatch.settings import DEFAULT_RUN_DATE


def risk_explanation(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each feature's contribution to each entity's current risk, using its historical mean as the baseline."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    bundle, latest_df = datasets.to_score(model_dir)
    windowed_df = features.with_window_features(history(spark, input_dir).usable)
    history_features_df = features.with_row_features(
        windowed_df, bundle.crisis_fit or datasets.crisis_fit
    )
    return explain.compute_feature_contributions(
        latest_df,
        bundle,
        explain.compute_feature_means(history_features_df, bundle.features),
    )


def hotfix_answer_sensitivity(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Find entities whose risk status depends on the manually entered hotfix count, so only those need user input."""
    bundle, latest_df = load_recent_datasets(spark, input_dir, run_date).to_score(
        model_dir
    )
    return explain.compute_hotfix_sensitivity(latest_df, bundle)


def signal_staleness(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the age of the review and search values that are forward-filled into each entity's latest row."""
    return master.compute_signal_staleness(
        load_recent_datasets(spark, input_dir, run_date).attached
    )


def measured_signal_averages(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the signals' moving averages after imputation with those computed from observed days only."""
    _, span = features.MOVING_AVERAGES["ema_3_neg"]
    return master.compare_observed_and_imputed_averages(
        load_recent_datasets(spark, input_dir, run_date).attached, span
    )
