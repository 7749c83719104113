"""Tests for studies and diagnostics against hand-calculated results."""

from datetime import UTC, date, datetime

import pytest

from dipwatch.models import explain, metrics, scoring
from dipwatch.models.bundles import Bundle, Metrics, describe_bundles
from dipwatch.models.examples import summarize_folds
from dipwatch.models.trees import BaseLearner, ObliviousTree, TreeStack
from dipwatch.operators import (
    entities,
    events,
    market_studies,
    master,
    profiles,
    review_studies,
    trends,
)
from dipwatch.runtime import materialize
from tests.support import make_df, make_landing_df, sorted_tuples

ENTITY_DAY_SCHEMA = "entity_id bigint, date date"
VOTES_SCHEMA = f"{ENTITY_DAY_SCHEMA}, total_votes bigint, negative_votes bigint"


def january(day):
    """Return the given day of January 2024, which starts on a Monday."""
    return date(2024, 1, day)


def make_review(
    lang="english", playtime=60, voted_up=False, entity_id=1, created=(1, 10)
):
    epoch_seconds = int(datetime(2024, *created, tzinfo=UTC).timestamp())
    return dict(
        entity_id=entity_id,
        lang=lang,
        timestamp_created=epoch_seconds,
        playtime=playtime,
        voted_up=voted_up,
    )


@pytest.fixture(scope="module")
def games(spark):
    """Return a valid game (Seoul time zone, launched 10 January) and one with mostly blank or invalid fields."""
    raw_rows = [
        (1, " Acme ", "T", "42", "Star", "별", " ", "10 Jan 2024", 5.0, None),
        (2, "　", "T", "4x", "Moon", None, "asia/seoul", "soon", -1.0, None),
    ]
    return materialize(
        entities.clean_entities(make_landing_df(spark, "entities", raw_rows)), "games"
    )


def test_validation_lists_all_failed_checks(games):
    assert sorted_tuples(
        entities.validate_entities(games),
        "entity_id",
        "company",
        "zone",
        "launch_day",
        "problems",
    ) == [
        (1, "Acme", "Asia/Seoul", january(10), ""),
        (2, None, None, None, "company,app_id,ko_brand,zone,market_cap"),
    ]


def test_keyword_plan_has_eight_phrases_only_for_games_with_both_brands(games):
    plan = sorted_tuples(
        trends.build_keyword_plan(games), "entity_id", "term_no", "geo", "raw_keyword"
    )
    assert (len(plan), plan[0], plan[-1]) == (
        8,
        (1, 1, "", "Star crash"),
        (1, 8, "KR", "별 업데이트"),
    )


def test_game_without_target_dates_does_not_require_reviews(games):
    assert sorted_tuples(
        events.count_target_dates(games, events.get_launch_window_dates(games))
    ) == [
        (1, 4, january(10), january(13), True),
        (2, 0, None, None, False),
    ]


def test_filter_funnel_attributes_review_to_first_failed_rule(spark, games):
    rows = [
        make_review(),
        make_review(created=(1, 9)),
        make_review(playtime=59),
        make_review("English", 0),
        make_review(None, voted_up=None),
    ]
    reviews_df = make_landing_df(spark, "reviews", [*rows, make_review(entity_id=2)])
    assert sorted_tuples(
        review_studies.compute_filter_funnel(
            reviews_df, games, events.get_launch_window_dates(games)
        )
    ) == [
        (1, "kept", 1, 1, 0.2),
        (1, "malformed", 1, 0, 0.2),
        (1, "off_window", 1, 1, 0.2),
        (1, "other_language", 1, 1, 0.2),
        (1, "short_playtime", 1, 1, 0.2),
        (2, "no_zone", 1, 1, 1.0),
    ]


def test_playtime_cutoff_is_inclusive(spark):
    reviews_df = make_landing_df(
        spark,
        "reviews",
        [
            make_review(playtime=29),
            make_review(playtime=120, voted_up=True),
            make_review("german"),
        ],
    )
    assert sorted_tuples(
        review_studies.sweep_playtime_cutoffs(reviews_df),
        "min_minutes",
        "total_votes",
        "negative_ratio",
    ) == [
        (0, 2, 0.5),
        (30, 1, 0.0),
        (60, 1, 0.0),
        (120, 1, 0.0),
        (600, 0, None),
    ]


def test_languages_are_compared_by_local_month(spark, games):
    rows = [
        make_review(),
        make_review(voted_up=True),
        make_review("korean"),
        make_review(None, created=(1, 31, 15)),
    ]
    assert sorted_tuples(
        review_studies.compare_sentiment_by_language(
            make_landing_df(spark, "reviews", rows), games
        )
    ) == [
        (1, january(1), 2, 1, 0, 0.5, 1.0, None, 0.5),
        (1, date(2024, 2, 1), 0, 0, 1, None, None, 1.0, None),
    ]


def test_launch_running_negative_ratio_carries_forward_on_days_without_votes(
    spark, games
):
    votes_df = make_df(
        spark,
        VOTES_SCHEMA,
        [(1, january(9), 9, 9), (1, january(11), 1, 1), (1, january(13), 3, 0)],
    )
    assert sorted_tuples(
        review_studies.get_launch_votes(votes_df, games),
        "day_offset",
        "total_votes",
        "running_negative_ratio",
    ) == [
        (0, 0, None),
        (1, 1, 1.0),
        (2, 0, 1.0),
        (3, 3, 0.25),
    ]


def test_post_patch_window_includes_patch_date(spark):
    daily_counts = [(6, 9, 9), (7, 4, 1), (10, 1, 1), (13, 3, 2), (14, 9, 0)]
    votes_df = make_df(
        spark,
        VOTES_SCHEMA,
        [(1, january(day), *counts) for day, *counts in daily_counts],
    )
    patch_dates_df = make_df(
        spark, f"{ENTITY_DAY_SCHEMA}, n_patches bigint", [(1, january(10), 2)]
    )
    assert sorted_tuples(
        review_studies.compute_sentiment_shift(votes_df, patch_dates_df)
    ) == [(1, january(10), 2, 4, 4, 0.25, 0.75, 0.5)]


def test_monday_patch_return_uses_friday_close_as_baseline(spark, games):
    closes = {4: 1.0, 5: 100.0, 8: 50.0, 9: 75.0, 10: 125.0}
    prices_df = make_df(
        spark,
        "ticker string, date date, close_price double",
        [("T", january(day), close) for day, close in closes.items()],
    )
    hotfixes_df = make_df(
        spark,
        f"{ENTITY_DAY_SCHEMA}, hotfix_count bigint",
        [(1, january(8), 2), (1, january(9), 0)],
    )
    result_df = market_studies.compute_post_patch_returns(hotfixes_df, games, prices_df)
    assert sorted_tuples(result_df) == [
        (1, january(8), 2, january(5), 100.0, 25.0, -50.0)
    ]


def test_weekday_and_weekend_signals_are_aggregated_separately(spark, games):
    sentiment_df = make_df(
        spark,
        VOTES_SCHEMA,
        [(1, january(5), 4, 1), (1, january(6), 1, 1), (1, january(7), 3, 1)],
    )
    hotfixes_df = make_df(
        spark, f"{ENTITY_DAY_SCHEMA}, hotfix_count bigint", [(1, january(7), 2)]
    )
    peaks_df = make_df(
        spark, f"{ENTITY_DAY_SCHEMA}, trend_value int", [(1, january(8), 30)]
    )
    assert sorted_tuples(
        market_studies.compare_weekday_weekend_signals(
            games, sentiment_df, hotfixes_df, peaks_df
        )
    ) == [
        (1, 4, 4, 0.25, 0.5, 0, 2, 30, None),
        (2, 0, 0, None, None, 0, 0, None, None),
    ]


def test_lead_lag_detects_negative_correlation_with_next_return(spark):
    rows = [
        (1, january(day), *pair)
        for day, pair in enumerate(
            [(1.0, 0.0), (5.0, -1.0), (2.0, -5.0), (0.0, -2.0)], 1
        )
    ]
    history_df = make_df(
        spark,
        "game_id int, obs_date date, negative_pct double, daily_return double",
        rows,
    )
    result_df = market_studies.compute_lead_lag_correlations(
        history_df.selectExpr(
            "*", "1 trend_value", "1 hotfix_count", "1 crisis_index_scaled"
        )
    )
    lead_one_df = result_df.where("lead_rows = 1 AND correlation IS NOT NULL")
    assert sorted_tuples(lead_one_df) == [("negative_pct", 1, 3, pytest.approx(-1))]


def test_hotspot_requires_minimum_share_of_negative_reviews(spark):
    rows = [
        make_review(),
        make_review(),
        make_review(created=(1, 11)),
        make_review(entity_id=2),
        make_review(entity_id=2, voted_up=True),
    ]
    assert sorted_tuples(
        profiles.find_negative_hotspots(
            make_landing_df(spark, "reviews", rows), one_in=2
        )
    ) == [(1, january(10), 2, 4)]


def test_daily_peak_uses_latest_records_and_breaks_ties_alphabetically(spark):
    taxonomy_df = make_landing_df(
        spark,
        "term_taxonomy",
        [(term, "en", "bug", term) for term in ("crash", "bug", "lag")],
    )
    english_rows = [
        (1, january(1), crash_value, 40, 99, 0, False, datetime(2024, 1, fetch_day))
        for fetch_day, crash_value in ((2, 90), (3, 40))
    ]
    phrases_df = make_landing_df(
        spark, "trend_phrases", [(1, "Star lag", january(2), 7, datetime(2024, 1, 3))]
    )
    wide_df = trends.union_feeds(
        make_landing_df(spark, "trend_en", english_rows),
        make_landing_df(spark, "trend_ko", []),
    )
    peaks_df = trends.compute_daily_peaks(wide_df, phrases_df, taxonomy_df)
    assert sorted_tuples(peaks_df) == [
        (1, january(1), 40, "bug"),
        (1, january(2), 7, "lag"),
    ]


def test_value_at_exactly_three_standard_deviations_is_not_outlier(spark):
    history_df, current_df = (
        make_df(spark, "x double", [(x,) for x in xs])
        for xs in ((8.0, 12.0), (16.0, 20.0, None))
    )
    assert sorted_tuples(
        profiles.compute_feature_drift(history_df, current_df, ["x"])
    ) == [("x", 10, 2, 2, 18, 2, 4, 1)]


def test_probability_of_one_falls_in_highest_calibration_bin(spark):
    scores = [("m", 1.0, 1), ("m", 0.9, 0), ("m", 0.1, 0)]
    result_df = metrics.compute_calibration_curve(
        make_df(spark, "model string, drop_probability double, label int", scores),
        "model",
    )
    expected = [(1, 1, 0, 0.1, 0, 0.01), (9, 2, 1, 0.95, 0.5, 0.405)]
    assert [row[1:] for row in sorted_tuples(result_df)] == list(
        map(pytest.approx, expected)
    )


def test_companies_are_assigned_to_folds_in_code_point_order(spark):
    rows = [
        {"game_id": n, "company": name, "obs_date": january(1)}
        for n, name in enumerate("aBé가ZbB")
    ]
    assert sorted_tuples(
        summarize_folds(make_landing_df(spark, "signal_history", rows)),
        "company",
        "fold",
        "n_games",
    ) == [
        ("B", 1, 2),
        ("Z", 2, 1),
        ("a", 3, 1),
        ("b", 4, 1),
        ("é", 0, 1),
        ("가", 1, 1),
    ]


def test_safe_day_resets_danger_streak(spark):
    daily_statuses = enumerate(["danger", "danger", "safe", "danger"], start=1)
    scored_df = make_df(
        spark,
        f"{ENTITY_DAY_SCHEMA}, risk_status string",
        [(1, january(day), status) for day, status in daily_statuses],
    )
    assert [
        streak
        for _, streak in sorted_tuples(
            scoring.with_danger_streak(scored_df), "date", "danger_streak"
        )
    ] == [1, 2, 0, 1]


def test_bundle_requires_case_sensitive_feature_name_match(spark):
    learners = [
        {
            "weight": 1.0,
            "trees": [{"slots": [0], "cuts": [0.0], "leaves": [0.0, 1.0]}] * 3,
        }
    ] * 2
    bundles_df = make_landing_df(
        spark,
        "model_bundles",
        [("b", ["hotfix_count", "Volume"], 0.5, None, 0.0, learners)],
    )
    result_df = describe_bundles(bundles_df, ["hotfix_count", "volume"])
    assert sorted_tuples(result_df) == [
        ("b", "hotfix_count,Volume", 2, 6, "Volume", False, True, 0.5, 0, 0, 0)
    ]


def test_only_features_used_in_splits_affect_predictions(spark):
    # The probability is 0.731 when x > 4 and 0.269 otherwise. The mean of x is 3.
    model = TreeStack(
        -1.0, [BaseLearner(2.0, [ObliviousTree([0], [4.0], [-99.0, 99.0])])]
    )
    bundle = Bundle("small", ("x", "y"), 0.5, Metrics(), model)
    features_df = make_df(
        spark, "entity_id int, x double, y double", [(1, 0.0, 0.0), (2, 6.0, 8.0)]
    )
    assert sorted_tuples(explain.compute_feature_importance(features_df, bundle)) == [
        ("x", 3, pytest.approx(0.231, abs=1e-3), 1, 0, 2),
        ("y", 4, 0, 0, 0, 2),
    ]
    decisive_df = explain.compute_feature_contributions(
        features_df, bundle, {"x": 3.0, "y": 4.0}
    ).where("is_decisive")
    assert sorted_tuples(decisive_df, "entity_id", "feature", "contribution") == [
        (2, "x", pytest.approx(0.462, abs=1e-3))
    ]


def test_signal_staleness_is_measured_in_calendar_days(spark):
    rows = [
        (1, january(4), 5.0, None),
        (1, january(5), 6.0, None),
        (1, january(8), None, None),
    ]
    signals_df = make_df(
        spark, f"{ENTITY_DAY_SCHEMA}, negative_pct double, trend_value double", rows
    )
    assert sorted_tuples(master.compute_signal_staleness(signals_df)) == [
        (1, january(8), 3, 2, 3, 0, None)
    ]
