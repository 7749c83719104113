"""Jobs that build training data from historical games and train models on it."""

from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.models import experiments, linear, scoring
from dipwatch.models.bundles import DANGER, Bundle, Metrics, ModelRegistry
from dipwatch.models.examples import (
    HELD_OUT_FOLD,
    MAX_FIT_ROWS,
    build_company_folds,
    summarize_folds,
    build_labelled_examples,
)
from dipwatch.models.learners import GBTConfig, RandomForestConfig
from dipwatch.models.metrics import compute_classification_metrics
from dipwatch.models.stacking import Trial, train_stack
from dipwatch.operators import features
from dipwatch.operators.crisis import (
    CrisisIndexModel,
    compute_expanding_crisis_index,
    fit_crisis_index,
)
from dipwatch.operators.series import BY_ENTITY
from dipwatch.plans.datasets import history, load_recent_datasets
from dipwatch.plans.history_store import read_stored_signals
from dipwatch.runtime import run_concurrently, create_local_df, materialize, scratch_dir
from dipwatch.settings import DEFAULT_RUN_DATE
from dipwatch.sources.landing import Landing
from dipwatch.sources.store import TableSpec

UNUSABLE_HISTORY = TableSpec(
    "reports/unusable_history", "game_id bigint, obs_date date, bad_measures string"
)

DEFAULT_FIRST_QUARTER = date(2023, 1, 1)

TUNING_GRID = tuple(
    (
        GBTConfig(depth=boosting_depth, balanced=balanced),
        RandomForestConfig(depth=forest_depth, balanced=balanced),
    )
    for boosting_depth, forest_depth, balanced in product((2, 3), (4, 6), (True, False))
)
_TRIALS_SCHEMA = """
    trial_rank int, boosting_trees int, boosting_depth int, forest_trees int, forest_depth int, balanced boolean,
    threshold double, f_beta double, precision_rate double, recall_rate double, pr_auc double"""


@dataclass(frozen=True)
class _HoldoutSplit:
    """A train/holdout split by company, with the crisis index fitted on training companies only to avoid leakage."""

    training: DataFrame
    held_out: DataFrame
    fit: CrisisIndexModel

    def test(self, bundle: Bundle) -> DataFrame:
        """Score the holdout set with the bundle."""
        return bundle.score(
            features.with_row_features(self.held_out, bundle.crisis_fit)
        )

    def measured(self, bundle: Bundle) -> Bundle:
        """Return a copy of the bundle with its holdout metrics, which are all 0 if the holdout set is empty."""
        metrics_row = compute_classification_metrics(
            self.test(bundle).withColumn("bundle_name", F.lit(bundle.name)),
            "bundle_name",
        ).first()
        metrics = (
            Metrics(
                metrics_row.precision_rate, metrics_row.recall_rate, metrics_row.pr_auc
            )
            if metrics_row
            else Metrics()
        )
        return replace(bundle, metrics=metrics)


def _split_holdout(signals_df: DataFrame) -> _HoldoutSplit:
    folds_df = build_company_folds(signals_df)
    is_training = F.col("fold") != HELD_OUT_FOLD
    examples_df, crisis_model = run_concurrently(
        lambda: materialize(
            build_labelled_examples(signals_df).join(folds_df, "company"), "examples"
        ),
        lambda: fit_crisis_index(
            signals_df.join(folds_df.where(is_training), "company", "left_semi")
        ),
    )
    return _HoldoutSplit(
        examples_df.where(is_training), examples_df.where(~is_training), crisis_model
    )


def _save_and_reload(
    spark: SparkSession, bundle: Bundle, output_dir: str | None
) -> Bundle:
    registry = ModelRegistry(spark, output_dir or scratch_dir(spark, "models"))
    registry.save(bundle)
    return registry.load(bundle.name)


def _load_signal_history(
    spark: SparkSession, input_dir: str, history_dir: str | None = None
) -> DataFrame:
    return (
        read_stored_signals(spark, history_dir)
        if history_dir
        else Landing(spark, input_dir).table("signal_history")
    )


def history_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the thirteen model features from the history and write a report of invalid rows."""
    datasets = history(spark, input_dir)
    report_table = UNUSABLE_HISTORY.at(
        spark, output_dir or scratch_dir(spark, "history")
    )
    invalid_df = features.find_invalid_history(datasets.table("signal_history"))
    features_df, _ = run_concurrently(
        lambda: datasets.features, lambda: report_table.replace(invalid_df)
    )
    return features_df.drop("label")


def drop_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each history row by whether the price dropped at least 2% within the game's next three observations."""
    labelled_df = features.with_label(history(spark, input_dir).usable)
    return labelled_df.select(
        "game_id", "obs_date", "close_price", "lowest_close", "horizon_date", "label"
    )


def company_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each company to one of five folds and return summary counts."""
    return summarize_folds(_load_signal_history(spark, input_dir))


def crisis_index_expanding_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each history row's crisis index from an expanding-window fit as of the start of its month."""
    return compute_expanding_crisis_index(_load_signal_history(spark, input_dir))


def stack_train(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
    history_dir: str | None = None,
) -> DataFrame:
    """Train and save the stacked classifier, and score the holdout companies with the saved bundle.

    If ``history_dir`` is set, train on the history that ``history_extend`` stores there, which includes tracked games.
    """
    holdout = _split_holdout(_load_signal_history(spark, input_dir, history_dir))
    trained_bundle, _ = train_stack(
        holdout.training, holdout.fit, max_fit_rows=max_fit_rows
    )
    bundle = _save_and_reload(spark, holdout.measured(trained_bundle), output_dir)
    return holdout.test(bundle).select(
        "game_id",
        "obs_date",
        "company",
        "label",
        "drop_probability",
        F.lit(bundle.threshold).alias("threshold"),
        (F.col("risk_status") == DANGER).alias("is_danger"),
    )


def stack_tuning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Grid-search tree depths and class balancing across company folds, and save the best stacked classifier.

    Returns one row per trial, ranked by out-of-fold average precision. Only the best model is evaluated on the
    holdout companies, so the holdout metric is free of selection bias.
    """
    holdout = _split_holdout(_load_signal_history(spark, input_dir))
    trained_bundle, trials = train_stack(
        holdout.training, holdout.fit, TUNING_GRID, max_fit_rows=max_fit_rows
    )
    bundle = holdout.measured(trained_bundle)
    ModelRegistry(spark, output_dir or scratch_dir(spark, "models")).save(bundle)
    trials_df = create_local_df(
        spark,
        [_trial_to_row(rank, trial) for rank, trial in enumerate(trials, start=1)],
        _TRIALS_SCHEMA,
    )
    is_best = F.col("trial_rank") == 1
    return trials_df.withColumns(
        {"is_best": is_best, "held_out_pr_auc": F.when(is_best, bundle.metrics.pr_auc)}
    )


def _trial_to_row(rank: int, trial: Trial) -> dict[str, object]:
    gbt_config, forest_config = trial.recipe
    return {
        "trial_rank": rank,
        "boosting_trees": gbt_config.trees,
        "boosting_depth": gbt_config.depth,
        "forest_trees": forest_config.trees,
        "forest_depth": forest_config.depth,
        "balanced": forest_config.balanced,
        "threshold": trial.threshold,
        "f_beta": trial.f_beta,
        **asdict(trial.metrics),
    }


def retrain_and_predict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train the stacked classifier on the full history, save it, and score each entity's latest row with it."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    signals_df = datasets.table("signal_history")
    crisis_model, folds_df = run_concurrently(
        lambda: datasets.crisis_fit, lambda: build_company_folds(signals_df)
    )

    def train_and_save() -> Bundle:
        examples_df = materialize(
            build_labelled_examples(signals_df).join(folds_df, "company"), "examples"
        )
        trained_bundle, _ = train_stack(
            examples_df, crisis_model, max_fit_rows=max_fit_rows
        )
        return _save_and_reload(spark, trained_bundle, output_dir)

    def prepare_latest_features() -> DataFrame:
        return materialize(
            scoring.override_hotfixes(
                BY_ENTITY.latest_rows(datasets.features), datasets.entities
            ),
            "latest",
        )

    bundle, latest_df = run_concurrently(train_and_save, prepare_latest_features)
    return bundle.score(latest_df).select(
        "entity_id",
        "company",
        "date",
        "hotfix_count",
        "crisis_index_scaled",
        "drop_probability",
        F.lit(bundle.threshold).alias("threshold"),
        "risk_status",
    )


def walk_forward_backtest(
    spark: SparkSession, input_dir: str, since: date = DEFAULT_FIRST_QUARTER
) -> DataFrame:
    """Score each quarter from ``since`` onward with a model trained only on earlier data."""
    return experiments.run_walk_forward_backtest(
        materialize(
            build_labelled_examples(_load_signal_history(spark, input_dir)), "examples"
        ),
        since,
    )


def signal_ablation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare models trained on market features, player signals, or both, on the holdout companies."""
    holdout = _split_holdout(_load_signal_history(spark, input_dir))
    return experiments.run_feature_ablation(
        features.with_row_features(holdout.training, holdout.fit),
        features.with_row_features(holdout.held_out, holdout.fit),
    )


def logistic_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a logistic regression baseline and return each feature's odds ratio for a price drop."""
    examples_df = (
        history(spark, input_dir)
        .features.where("label IS NOT NULL")
        .select("label", *features.MODEL_FEATURES)
    )
    return linear.compute_odds_ratios(
        materialize(examples_df, "examples"), features.MODEL_FEATURES
    )
