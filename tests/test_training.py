"""Tests for model training: predictive performance, data leakage and persistence."""

from collections import Counter
from dataclasses import replace
from datetime import date
from unittest import mock

import numpy as np
import pytest

from dipwatch.errors import MissingInputError, NotEnoughDataError
from dipwatch.models import stacking
from dipwatch.models.bundles import Bundle, Metrics, ModelRegistry
from dipwatch.models.examples import (
    build_company_folds,
    sample_training_examples,
    build_labelled_examples,
    cache_weighted_examples,
)
from dipwatch.models.explain import compute_hotfix_sensitivity
from dipwatch.models.learners import RandomForestConfig, fit_single
from dipwatch.operators.features import MODEL_FEATURES
from dipwatch.plans import daily, evaluation, training
from dipwatch.plans.datasets import history
from dipwatch.runtime import materialize
from dipwatch.streaming.alerts import stream_risk_status
from tests.brute_force import average_precision
from tests.support import (
    assert_same_rows,
    crash_at_commit,
    read_table,
    records,
    run_spec_sql,
    sorted_tuples,
    write_tables,
)


def compute_lift(rows):
    return average_precision(rows) / np.mean([row["label"] for row in rows])


def collect_by_game_and_date(result):
    return {(row["game_id"], row["obs_date"]): row for row in records(result)}


@pytest.fixture(scope="module")
def examples(sample_dir):
    """Return labelled history rows with their features and folds, computed by the spec SQL."""
    features, labels, folds = (
        collect_by_game_and_date(run_spec_sql(sample_dir, name))
        for name in ("history_features", "drop_label", "entity_holdout")
    )
    return [
        features[key] | row | folds[key]
        for key, row in labels.items()
        if row["label"] is not None
    ]


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Run the training job and return its output directory and holdout predictions."""
    model_dir = str(tmp_path_factory.mktemp("trained"))
    return model_dir, records(training.stack_train(spark, sample_dir, model_dir))


def test_stack_scores_exact_holdout_set_and_beats_random_baseline(trained, examples):
    _, predictions = trained
    columns = ("game_id", "obs_date", "company", "label")
    assert sorted_tuples(predictions, *columns) == sorted_tuples(
        [row for row in examples if row["fold"] == 0], *columns
    )
    assert all(0 <= row["drop_probability"] <= 1 for row in predictions)
    assert all(
        row["is_danger"] == (row["drop_probability"] >= row["threshold"])
        for row in predictions
    )
    assert compute_lift(predictions) >= 1.2


def test_saved_bundle_contains_holdout_metrics(spark, trained):
    model_dir, predictions = trained
    bundle = ModelRegistry(spark, model_dir).load()
    assert (bundle.features, {bundle.threshold}) == (
        MODEL_FEATURES,
        {row["threshold"] for row in predictions},
    )
    assert bundle.metrics.precision_rate == pytest.approx(
        np.mean([r["label"] for r in predictions if r["is_danger"]])
    )
    assert bundle.metrics.recall_rate == pytest.approx(
        np.mean([r["is_danger"] for r in predictions if r["label"]])
    )
    assert bundle.metrics.pr_auc == pytest.approx(
        average_precision(predictions), abs=1e-12
    )


def test_holdout_companies_do_not_leak_into_training(
    spark, sample_dir, trained, tmp_path
):
    _, predictions = trained
    perturbed_company = predictions[0]["company"]
    rows = [
        (
            row | {"negative_pct": 99.0, "trend_value": 0.0}
            if row["company"] == perturbed_company
            else row
        )
        for row in read_table(sample_dir, "signal_history")
    ]
    rerun_predictions = records(
        training.stack_train(spark, write_tables(tmp_path, signal_history=rows[::-1]))
    )
    assert_same_rows(
        *(
            [row for row in result if row["company"] != perturbed_company]
            for result in (rerun_predictions, predictions)
        )
    )


def test_null_feature_yields_null_prediction(spark, sample_dir, trained):
    features_df = (
        history(spark, sample_dir)
        .features.drop("log_volume")
        .selectExpr("*", "double(NULL) AS log_volume")
    )
    scored_df = ModelRegistry(spark, trained[0]).load().score(features_df)
    assert set(sorted_tuples(scored_df, "drop_probability", "risk_status")) == {
        (None, None)
    }


def test_streaming_uses_calibration_from_trained_bundle(spark, sample_dir, trained):
    model_dir, predictions = trained
    holdout = collect_by_game_and_date(predictions)
    alerts = collect_by_game_and_date(
        stream_risk_status(spark, sample_dir, model_dir=model_dir)
    )
    common_keys = sorted(holdout.keys() & alerts.keys())
    actual, expected = (
        [rows[key]["drop_probability"] for key in common_keys]
        for rows in (alerts, holdout)
    )
    assert common_keys and actual == pytest.approx(expected)


def test_interrupted_save_preserves_previous_bundle(spark, sample_dir, trained, out):
    registry = ModelRegistry(spark, out)
    previous_bundle = history(spark, sample_dir).bundle()
    with pytest.raises(MissingInputError, match=out):
        registry.load()
    registry.save(previous_bundle)
    registry.save(replace(previous_bundle, name="other", threshold=0.9))
    with crash_at_commit("bundles"):
        registry.save(ModelRegistry(spark, trained[0]).load())
    assert registry.load() == previous_bundle


def test_training_requires_both_classes(spark, tiny_dir, tmp_path):
    constant_price_rows = [
        row | {"close_price": 10.0} for row in read_table(tiny_dir, "signal_history")
    ]
    input_dir = write_tables(tmp_path, signal_history=constant_price_rows)
    with pytest.raises(NotEnoughDataError, match="0 rows with label 1"):
        training.stack_train(spark, input_dir)
    assert training.walk_forward_backtest(spark, input_dir).isEmpty()
    assert training.logistic_baseline(spark, input_dir).isEmpty()


def test_stack_trains_on_messy_history(spark, messy_dir):
    predictions = records(training.stack_train(spark, messy_dir))
    assert predictions and all(0 <= row["drop_probability"] <= 1 for row in predictions)


def test_daily_run_uses_retrained_bundle(spark, sample_dir, out):
    report = records(training.retrain_and_predict(spark, sample_dir, out))
    invariant_cols = ("entity_id", "company", "date", "hotfix_count")
    assert sorted_tuples(report, *invariant_cols) == sorted_tuples(
        run_spec_sql(sample_dir, "risk_prediction"), *invariant_cols
    )
    assert (
        np.corrcoef(
            np.transpose(
                sorted_tuples(report, "crisis_index_scaled", "drop_probability")
            )
        )[0, 1]
        > 0
    )
    prediction_cols = ("entity_id", "drop_probability", "risk_status")
    assert sorted_tuples(
        daily.risk_prediction(spark, sample_dir, model_dir=out), *prediction_cols
    ) == sorted_tuples(report, *prediction_cols)


def test_tuning_saves_best_trial(spark, sample_dir, examples, out):
    best_trial, *other_trials = sorted(
        records(training.stack_tuning(spark, sample_dir, out)),
        key=lambda row: row["trial_rank"],
    )
    bundle = ModelRegistry(spark, out).load()
    assert len(other_trials) == len(training.TUNING_GRID) - 1
    assert best_trial["is_best"] and all(
        row["pr_auc"] <= best_trial["pr_auc"] and not row["is_best"]
        for row in other_trials
    )
    assert (bundle.threshold, bundle.metrics.pr_auc) == (
        best_trial["threshold"],
        best_trial["held_out_pr_auc"],
    )
    assert best_trial["held_out_pr_auc"] >= 1.2 * np.mean(
        [row["label"] for row in examples if row["fold"] == 0]
    )


def test_walk_forward_backtest_has_no_look_ahead_bias(
    spark, sample_dir, examples, tmp_path
):
    predictions = records(training.walk_forward_backtest(spark, sample_dir))
    assert (
        collect_by_game_and_date(predictions).keys()
        == collect_by_game_and_date(
            [row for row in examples if row["obs_date"].year >= 2023]
        ).keys()
    )
    for quarter_start, n_train in set(
        sorted_tuples(predictions, "quarter_start", "n_train")
    ):
        assert n_train == sum(row["horizon_date"] < quarter_start for row in examples)
    assert compute_lift(predictions) >= 1.2
    cutoff_date = date(2023, 2, 1)
    rows = [
        r | {"negative_pct": 1.0} if r["obs_date"] >= cutoff_date else r
        for r in read_table(sample_dir, "signal_history")
    ]
    rerun_predictions = records(
        training.walk_forward_backtest(
            spark, write_tables(tmp_path, signal_history=rows)
        )
    )
    assert_same_rows(
        *(
            [row for row in result if row["obs_date"] < cutoff_date]
            for result in (rerun_predictions, predictions)
        )
    )


def test_ablation_shows_player_signals_are_predictive(spark, sample_dir, examples):
    predictions = records(training.signal_ablation(spark, sample_dir))
    n_holdout = sum(row["fold"] == 0 for row in examples)
    assert Counter(row["feature_set"] for row in predictions) == dict.fromkeys(
        ("market", "players", "all"), n_holdout
    )
    for feature_set, pr_auc in set(sorted_tuples(predictions, "feature_set", "pr_auc")):
        rows = [row for row in predictions if row["feature_set"] == feature_set]
        assert pr_auc == pytest.approx(average_precision(rows))
        assert feature_set == "market" or compute_lift(rows) >= 1.2


def test_logistic_baseline_matches_newton_method_solution(spark, sample_dir, examples):
    feature_matrix = np.array(
        [[row[name] for name in MODEL_FEATURES] for row in examples]
    )
    labels = np.array([row["label"] for row in examples])
    design_matrix = np.column_stack(
        [
            (feature_matrix - feature_matrix.mean(axis=0)) / feature_matrix.std(axis=0),
            np.ones(len(labels)),
        ]
    )
    penalty = np.diag([0.01] * 13 + [0])
    weights = np.zeros(14)
    for _ in range(20):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * (p * (1 - p)) @ design_matrix / len(labels) + penalty
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (p - labels) / len(labels) + penalty @ weights
        )
    rows_by_term = {
        row["term"]: row
        for row in records(training.logistic_baseline(spark, sample_dir))
    }
    terms = [rows_by_term[name] for name in (*MODEL_FEATURES, "intercept")]
    assert [term["odds_ratio"] for term in terms] == pytest.approx(
        np.exp(weights), rel=1e-9
    )
    assert [term["feature_mean"] for term in terms] == pytest.approx(
        [*feature_matrix.mean(axis=0), None]
    )
    assert [term["feature_sd"] for term in terms] == pytest.approx(
        [*feature_matrix.std(axis=0), None]
    )


def test_constant_feature_has_odds_ratio_of_one(spark, tiny_dir, tmp_path):
    rows = [row | {"market_cap": 0.1} for row in read_table(tiny_dir, "signal_history")]
    result_df = training.logistic_baseline(
        spark, write_tables(tmp_path, signal_history=rows)
    )
    assert sorted_tuples(
        result_df.where("term = 'log_market_cap'"), "odds_ratio", "feature_sd"
    ) == [(pytest.approx(1), 1)]


def test_dropped_rows_and_skipped_bundles_are_reported(
    spark, messy_dir, messy_tables, out
):
    valid_df = training.history_features(spark, messy_dir, out)
    dropped_df = training.UNUSABLE_HISTORY.at(spark, out).read()
    assert valid_df.count() + dropped_df.count() == len(messy_tables["signal_history"])
    assert ("close_price",) in sorted_tuples(dropped_df, "bad_measures")
    evaluation.stack_score(spark, messy_dir, out)
    assert sorted_tuples(evaluation.SKIPPED_BUNDLES.at(spark, out).read()) == [
        ("draft", "Log_Volume,forum_posts")
    ]


def test_training_sample_is_capped_and_partitioned_by_row_count_only(spark):
    def get_partition_sizes(n_input_partitions):
        ids_df = spark.range(200_000, numPartitions=n_input_partitions)
        examples_df = ids_df.selectExpr(
            "id AS game_id", "DATE '2024-01-01' AS obs_date", "int(id % 2) AS label"
        )
        with cache_weighted_examples(
            *sample_training_examples(examples_df, max_rows=120_000)
        ) as weighted_df:
            return sorted_tuples(
                weighted_df.selectExpr("spark_partition_id() AS part")
                .groupBy("part")
                .count()
            )

    sizes = get_partition_sizes(2)
    assert (len(sizes), sum(size for _, size in sizes)) == (
        3,
        pytest.approx(120_000, rel=0.01),
    )
    assert get_partition_sizes(7) == sizes


def test_hotfix_sensitivity_uses_split_thresholds_from_trained_model(spark):
    train_df = spark.range(2000).selectExpr(
        "id AS entity_id", "id % 20 AS hotfix_count", "int(id % 20 > 14) AS label"
    )
    model = fit_single(
        train_df, ["hotfix_count"], RandomForestConfig(trees=2, depth=1, balanced=False)
    )
    result_df = compute_hotfix_sensitivity(
        train_df.limit(1), Bundle("trained", ("hotfix_count",), 0.5, Metrics(), model)
    )
    assert sorted_tuples(result_df, "answer_matters", "fewest_for_danger") == [
        (True, 15)
    ]


def test_stack_fitted_on_sample_computes_threshold_and_metrics_on_all_rows(
    spark, sample_dir
):
    dataset = history(spark, sample_dir)
    signals_df = dataset.table("signal_history")
    examples_df = materialize(
        build_labelled_examples(signals_df).join(
            build_company_folds(signals_df), "company"
        ),
        "examples",
    )
    with mock.patch.object(
        stacking, "best_cutoffs", wraps=stacking.best_cutoffs
    ) as best_cutoffs_spy:
        bundle, _ = stacking.train_stack(
            examples_df,
            dataset.crisis_fit,
            [(RandomForestConfig(trees=2, depth=2),)],
            max_fit_rows=1000,
        )
    predictions = records(best_cutoffs_spy.call_args.args[0])
    flagged_labels = [
        row["label"]
        for row in predictions
        if row["drop_probability"] >= bundle.threshold
    ]
    assert len(predictions) == examples_df.count() > 2000
    assert bundle.metrics.precision_rate == pytest.approx(np.mean(flagged_labels))
    assert bundle.metrics.pr_auc == pytest.approx(average_precision(predictions))
