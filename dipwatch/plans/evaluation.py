"""Jobs that validate the stored models and evaluate them on historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.models import explain, metrics, scoring
from dipwatch.models.bundles import Bundle, ModelRegistry, describe_bundles
from dipwatch.operators import profiles
from dipwatch.operators.features import AVAILABLE_FEATURES, MODEL_FEATURES
from dipwatch.plans.datasets import HistoryDatasets, history, load_recent_datasets
from dipwatch.runtime import run_concurrently, materialize, scratch_dir
from dipwatch.settings import DEFAULT_RUN_DATE
from dipwatch.sources.landing import Landing
from dipwatch.sources.store import TableSpec

SKIPPED_BUNDLES = TableSpec(
    "reports/skipped_bundles", "bundle_name string, missing_features string"
)


def model_bundle_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload every bundle in the landing table, and report whether a daily run provides its features."""
    registry = ModelRegistry(spark, output_dir or scratch_dir(spark, "models"))
    return describe_bundles(
        registry.adopt(Landing(spark, input_dir).table("model_bundles")),
        AVAILABLE_FEATURES,
    )


def stack_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every historical day with each stored model, and report the models skipped because of missing features."""
    datasets = history(spark, input_dir)
    report_table = SKIPPED_BUNDLES.at(spark, output_dir or scratch_dir(spark, "models"))
    skipped_df = describe_bundles(
        datasets.table("model_bundles"), MODEL_FEATURES
    ).where("NOT is_usable")
    features_df, bundles, _ = run_concurrently(
        lambda: datasets.features,
        lambda: _collect_compatible_bundles(datasets),
        lambda: report_table.replace(skipped_df),
    )
    return scoring.score_with_bundles(features_df, bundles, "game_id", "obs_date")


def fbeta_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each stored model's precision-recall curve and flag the threshold with the best F0.7 score."""
    return metrics.compute_precision_recall_curve(
        _score_labelled_history(spark, input_dir), "bundle_name"
    ).select(
        "bundle_name",
        "cutoff_bp",
        "n_flagged",
        "n_hits",
        "precision_rate",
        "recall_rate",
        "f_beta",
        "is_best",
    )


def pr_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each stored model's precision, recall and average precision on historical data."""
    return metrics.compute_classification_metrics(
        _score_labelled_history(spark, input_dir), "bundle_name"
    )


def score_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each stored model's predicted probabilities with the observed rate of price drops."""
    return metrics.compute_calibration_curve(
        _score_labelled_history(spark, input_dir), "bundle_name"
    )


def feature_reliance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the current model's feature importance on historical data."""
    datasets = history(spark, input_dir)
    bundle, features_df = run_concurrently(
        datasets.bundle,
        lambda: materialize(datasets.features.select(*MODEL_FEATURES), "features"),
    )
    return explain.compute_feature_importance(features_df, bundle)


def signal_drift(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure feature drift between the current run and the models' historical training data."""
    history_datasets = history(spark, input_dir)
    recent_datasets = load_recent_datasets(spark, input_dir, run_date)
    # Share the crisis index model between both datasets so it is fitted only once.
    recent_datasets.crisis_fit = history_datasets.crisis_fit
    return profiles.compute_feature_drift(
        history_datasets.features, recent_datasets.features, MODEL_FEATURES
    )


def _collect_compatible_bundles(datasets: HistoryDatasets) -> list[Bundle]:
    """Return bundles whose features exist in the history, collected to the driver as they parameterize the query plan."""
    compatible_df = datasets.table("model_bundles").where(
        F.forall("features", lambda feature: feature.isin(*MODEL_FEATURES))
    )
    return [
        Bundle.from_row(row, datasets.landing.path("model_bundles"))
        for row in compatible_df.collect()
    ]


def _score_labelled_history(spark: SparkSession, input_dir: str) -> DataFrame:
    datasets = history(spark, input_dir)
    features_df, bundles = run_concurrently(
        lambda: datasets.features, lambda: _collect_compatible_bundles(datasets)
    )
    return scoring.score_with_bundles(
        features_df.where("label IS NOT NULL"), bundles, "label"
    )
