"""Tests for operators and models against small, hand-calculated examples."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from dipwatch.errors import MissingFeatureError, NotEnoughDataError
from dipwatch.models import explain, metrics, scoring
from dipwatch.models.bundles import Bundle, Metrics
from dipwatch.models.trees import BaseLearner, ObliviousTree, TreeStack
from dipwatch.operators import (
    events,
    features,
    master,
    patches,
    prices,
    reviews,
    trends,
)
from dipwatch.operators.crisis import CrisisIndexModel, fit_crisis_index
from dipwatch.operators.entities import clean_entities
from dipwatch.settings import RunWindow
from tests.messy import TAXONOMY
from tests.support import make_df, make_landing_df, records, sorted_tuples

SIGNAL_PAIR_SCHEMA = "negative_pct double, trend_value double"


def january(day):
    return date(2024, 1, day)


def make_entities_df(spark, **overrides):
    return clean_entities(
        make_landing_df(
            spark, "entities", [{"entity_id": 1, **overrides}, {"entity_id": 2}]
        )
    )


@pytest.fixture
def bars(spark):
    closes = {
        1: 100,
        2: 110,
        4: 99,
        5: 99,
        6: 777,
        8: 198,
        9: 99,
        10: 99,
        11: 99,
        12: 500,
    }
    fetched_at = datetime(2024, 2, 1)
    return make_landing_df(
        spark,
        "price_bars",
        [
            ("T", january(day), float(close), 5, fetched_at)
            for day, close in closes.items()
        ],
    )


def test_prices_skip_weekends_forward_fill_holidays_and_exclude_run_date_bar(
    spark, bars
):
    window = RunWindow(january(12), lookback_days=4, warmup_days=7)
    finance_df = prices.build_recent_finance(
        make_entities_df(spark, company="Acme", ticker=" T"), bars, window
    )
    assert sorted_tuples(
        finance_df, "date", "close_price", "daily_return", "volatility_7d"
    ) == [
        (january(8), 198, 100, 0),
        (january(9), 99, -50, 0),
        (january(10), 99, 0, pytest.approx(45.355737)),
        (january(11), 99, 0, pytest.approx(45.408201)),
        (january(12), 99, 0, pytest.approx(45.408201)),
    ]


def test_run_date_bar_is_included_when_enabled(spark, bars):
    window = RunWindow(january(12), lookback_days=0, include_run_date_bar=True)
    assert sorted_tuples(prices.build_recent_prices(bars, window), "close_price") == [
        (500,)
    ]


def test_reviews_are_aggregated_by_local_target_date(spark):
    entities_df = make_entities_df(spark, launch_date="2023-12-30")
    patches_df = make_landing_df(
        spark,
        "patches",
        [{"entity_id": 1, "patch_date": "10 January 2024", "patch_time": "16:30"}],
    )
    review_rows = [
        (1704639599, "english", 600, False),
        (1704639600, "english", 60, False),
        (1704682800, "korean", 90, True),
        (1704682800, "korean", 59, False),
        (1704682800, "german", 90, False),
        (1705244399, "english", 61, True),
        (1705244400, "english", 61, True),
    ]
    schema = "entity_id bigint, timestamp_created bigint, lang string, playtime bigint, voted_up boolean"
    target_dates_df = events.get_target_dates(entities_df, patches_df, since=january(1))
    summary_df = reviews.compute_event_sentiment(
        make_df(spark, schema, [(1, *review) for review in review_rows]),
        entities_df,
        target_dates_df,
    )
    assert [day.day for (day,) in sorted_tuples(target_dates_df, "date")] == [
        1,
        2,
        8,
        9,
        10,
        11,
        12,
        13,
        14,
    ]
    assert sorted_tuples(summary_df, "date", "total_votes", "negative_ratio") == [
        (january(8), 2, 0.5),
        (january(14), 1, 0),
    ]
    assert sorted_tuples(
        patches.count_daily_hotfixes(patches_df), "date", "hotfix_count"
    ) == [(january(10), 1)]


def test_dst_transition_does_not_skip_target_dates(spark):
    patches_df = make_landing_df(
        spark,
        "patches",
        [{"entity_id": 1, "patch_date": "2024-03-11", "patch_time": "20:00"}],
    )
    target_dates_df = events.get_target_dates(
        make_entities_df(spark, tz="America/Los_Angeles"), patches_df
    )
    assert [day.day for (day,) in sorted_tuples(target_dates_df, "date")] == list(
        range(8, 15)
    )


@pytest.mark.parametrize("has_korean, peaks", [(True, [40, 70]), (False, [40, 2])])
def test_missing_language_feed_is_zero_filled(spark, has_korean, peaks):
    fetched_at = datetime(2024, 1, 9)
    english_rows = [
        (1, january(8), 10, 40, 0, 5, False, fetched_at),
        (1, january(9), 1, 2, 3, 4, False, fetched_at),
    ]
    korean_rows = [(1, january(9), 0, 70, 0, 0, True, fetched_at)] if has_korean else []
    summary_df = trends.build_trend_summary(
        trends.union_feeds(
            make_landing_df(spark, "trend_en", english_rows),
            make_landing_df(spark, "trend_ko", korean_rows),
        ),
        make_entities_df(spark, en_brand="Star Forge", ko_brand="별"),
        make_landing_df(spark, "term_taxonomy", TAXONOMY),
        RunWindow(january(9)),
    )
    assert summary_df.count() == 16
    assert ("Star Forge optimization", "?", "optimization") in sorted_tuples(
        summary_df, "raw_keyword", "category", "keyword"
    )
    assert [
        peak
        for _, peak in sorted_tuples(
            trends.compute_summary_peaks(summary_df), "date", "trend_value"
        )
    ] == peaks


@pytest.mark.parametrize(
    "look_ahead, filled", [(True, [20, 20, 20, 40]), (False, [0, 20, 20, 40])]
)
def test_missing_monday_signal_is_forward_filled_from_friday_not_sunday(
    spark, look_ahead, filled
):
    def make_daily_df(column_ddl, values_by_day):
        return make_df(
            spark,
            f"entity_id bigint, date date, {column_ddl}",
            [(1, january(d), v) for d, v in values_by_day.items()],
        )

    joined_df = master.join_signals(
        make_daily_df("close_price double", dict.fromkeys((4, 5, 8, 9), 1.0)),
        make_daily_df("negative_ratio double", {5: 0.2, 7: 0.9, 9: 0.4}),
        make_daily_df("trend_value int", {6: 80}),
        make_daily_df("hotfix_count bigint", {6: 3}),
    )
    actual = sorted_tuples(
        master.impute_signals(joined_df, look_ahead),
        "date",
        "negative_pct",
        "trend_value",
        "hotfix_count",
    )
    assert [row[1:] for row in actual] == [(value, 0, 0) for value in filled]


def test_crisis_index_is_not_clipped(spark):
    history = [
        (0.0, 0.0),
        (10.0, 20.0),
        (20.0, 10.0),
        (30.0, 30.0),
        (None, 1.0),
        (1.0, math.nan),
        (math.inf, 1.0),
    ]
    model = fit_crisis_index(make_df(spark, SIGNAL_PAIR_SCHEMA, history))
    result_df = model.apply(
        make_df(
            spark,
            SIGNAL_PAIR_SCHEMA,
            [(0.0, 0.0), (0.0, 10.0), (15.0, 15.0), (40.0, 40.0)],
        )
    )
    assert (model.n_rows, model.n_rejected) == (4, 3)
    assert CrisisIndexModel.from_frame(model.to_frame(spark)) == model
    expected = [(-1.897367, 0), (-1.264911, 16.666667), (0, 50), (3.162278, 133.333333)]
    assert np.array(
        sorted_tuples(result_df, "crisis_index", "crisis_index_scaled")
    ) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("slope", [0.7, -0.7])
def test_loadings_match_first_singular_vector(spark, slope):
    x, noise = np.random.default_rng(0).normal(size=(2, 300))
    pairs = np.column_stack([40 + 9 * x, 30 + 4 * (slope * x + noise)])
    first_component = np.linalg.svd((pairs - pairs.mean(axis=0)) / pairs.std(axis=0))[
        2
    ][0]
    model = fit_crisis_index(make_df(spark, SIGNAL_PAIR_SCHEMA, pairs.tolist()))
    assert [model.load_neg, model.load_trend] == pytest.approx(
        first_component * np.sign(first_component[0])
    )


@pytest.mark.parametrize(
    "history, loadings, scaled",
    [
        ([(0.1, 1.0), (0.1, 3.0), (0.1, 5.0)], (0, 1), [0, 50, 100]),
        ([(1.0, 0.1), (3.0, 0.1), (5.0, 0.1)], (1, 0), [0, 50, 100]),
        ([(0.1, 0.7)] * 3, (0.5**0.5, 0.5**0.5), [0, 0, 0]),
        (
            [(0.1, 0.1), (0.1, 0.7), (0.3, 0.1), (0.3, 0.7)],
            (0.5**0.5, 0.5**0.5),
            [0, 50, 50, 100],
        ),
    ],
)
def test_crisis_index_handles_constant_and_uncorrelated_signals(
    spark, history, loadings, scaled
):
    history_df = make_df(spark, SIGNAL_PAIR_SCHEMA, history)
    model = fit_crisis_index(history_df)
    assert (model.load_neg, model.load_trend) == pytest.approx(loadings)
    assert [
        value
        for (value,) in sorted_tuples(model.apply(history_df), "crisis_index_scaled")
    ] == pytest.approx(scaled)


@pytest.mark.parametrize("history", [[], [(None, 1.0)]])
def test_crisis_index_fit_raises_without_valid_signal_pairs(spark, history):
    with pytest.raises(NotEnoughDataError, match="no row"):
        fit_crisis_index(make_df(spark, SIGNAL_PAIR_SCHEMA, history))


def test_features_handle_missing_market_cap_and_negative_volume(spark):
    schema = """entity_id bigint, date date, volume bigint, daily_return double, negative_pct double,
                crisis_index_scaled double"""
    input_df = make_df(
        spark,
        schema,
        [(1, january(1), 0, 3.0, 10.0, 5.0), (1, january(2), -1, 0.0, 20.0, 5.0)],
    )
    actual = sorted_tuples(
        features.with_risk_features(input_df), "date", *features.DERIVED_FEATURES
    )
    assert actual[0][1:] == (0, 0, pytest.approx(3), 10, 0, 0, 0)
    assert actual[1][1:] == (None, 0, pytest.approx(2), 15, None, None, 1)


def make_single_tree_bundle(feature_names, tree, threshold=0.5):
    return Bundle(
        "small",
        feature_names,
        threshold,
        Metrics(),
        TreeStack(-1.0, [BaseLearner(2.0, [tree])]),
    )


def test_null_and_equal_values_do_not_exceed_split_and_danger_threshold_is_inclusive(
    spark,
):
    bundle = make_single_tree_bundle(
        ("b", "a"), ObliviousTree([1, 0], [1.0, 5.0], [0.0, -9.0, 9.0, 1.0])
    )
    input_df = make_df(
        spark,
        "id int, a double, b bigint",
        [(0, 1.0, 5), (1, None, None), (2, 1.1, 5), (3, 1.0, 6)],
    )
    predictions = sorted_tuples(
        bundle.score(input_df), "id", "risk_status", "drop_probability"
    )
    assert [status for _, status, _ in predictions] == [
        "danger",
        "danger",
        "safe",
        "danger",
    ]
    assert [probability for *_, probability in predictions] == pytest.approx(
        [0.5, 0.5, 0.26899, 0.73101], abs=1e-5
    )


@pytest.mark.parametrize("n_idle_trees", [0, 500])
def test_nan_is_treated_as_null_regardless_of_model_size(spark, n_idle_trees):
    trees = [
        ObliviousTree([0], [1.0], [-9.0, 9.0]),
        *[ObliviousTree([0], [0.0], [0.0, 0.0])] * n_idle_trees,
    ]
    input_df = make_df(spark, "x double", [(math.nan,), (None,), (0.0,)])
    scored_df = TreeStack(-1.0, [BaseLearner(2.0, trees)]).with_probability(
        input_df, ["x"]
    )
    assert [row.drop_probability for row in scored_df.collect()] == pytest.approx(
        [0.26899] * 3, abs=1e-5
    )


def test_hotfix_sensitivity_handles_high_split_threshold(spark):
    bundle = make_single_tree_bundle(
        ("hotfix_count",), ObliviousTree([0], [10.5], [-9.0, 9.0])
    )
    result_df = explain.compute_hotfix_sensitivity(
        make_df(spark, "entity_id bigint, hotfix_count bigint", [(1, 12)]), bundle
    )
    assert sorted_tuples(result_df, "answer_matters", "fewest_for_danger") == [
        (True, 11)
    ]


def test_scoring_supports_1000_deep_trees(spark):
    trees = [
        ObliviousTree([0] * 6, [n / 1000] * 6, [leaf / 63_000 for leaf in range(64)])
        for n in range(1000)
    ]
    scored_df = TreeStack(0.0, [BaseLearner(1.0, trees)]).with_probability(
        spark.range(1, 2), ["id"]
    )
    assert scored_df.first().drop_probability == pytest.approx(
        1 / (1 + math.exp(-1 / (1 + math.exp(-1))))
    )


def test_missing_feature_error_lists_feature_names(spark):
    with pytest.raises(MissingFeatureError, match="forum_posts, ID"):
        make_single_tree_bundle(
            ("id", "forum_posts", "ID"), ObliviousTree([0], [0.0], [0.0, 1.0])
        ).score(spark.range(1))


def test_scoring_without_bundles_returns_empty_dataframe(spark):
    scored_df = scoring.score_with_bundles(spark.range(3), [], "id")
    assert (scored_df.columns, scored_df.count()) == (
        ["bundle_name", "id", "drop_probability", "risk_status"],
        0,
    )


def test_best_cutoff_and_average_precision(spark):
    scores = [("m", 0.9, 1), ("m", 0.8, 0), ("m", 0.7, 1), ("m", 0.4, 1), ("m", 0.2, 0)]
    scores += [("none", 0.3, 0), ("none", 0.1, 0)]
    result_df = metrics.best_cutoffs(
        make_df(spark, "model string, drop_probability double, label int", scores),
        "model",
    )
    metrics_by_model = {
        row.pop("model"): list(row.values()) for row in records(result_df)
    }
    assert metrics_by_model["m"] == pytest.approx(
        [0.39995, 0.817185, 0.75, 1, 0.805556]
    )
    assert metrics_by_model["none"] == pytest.approx([0.29995, 0, 0, 0, 0])


def test_gap_of_exactly_48_hours_does_not_split_burst(spark):
    patch_times = [
        ("2024-01-01", "10:00"),
        ("2024-01-03", "10:00"),
        ("2024-01-03", "10:00"),
        ("2024-01-05", "10:00:01"),
    ]
    patches_df = make_landing_df(
        spark,
        "patches",
        [{"entity_id": 1, "patch_date": d, "patch_time": t} for d, t in patch_times],
    )
    bursts_df = patches.merge_bursts(patches.compute_hotfix_spans(patches_df))
    assert [
        count for _, count in sorted_tuples(bursts_df, "first_seconds", "n_hotfixes")
    ] == [3, 1]
