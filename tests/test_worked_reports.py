"""Tests for labels, backtests and audits against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from dipwatch.models import metrics, scoring
from dipwatch.operators import features, market_studies, prices
from dipwatch.operators.crisis import compute_expanding_crisis_index
from dipwatch.operators.stitching import stitch_batches
from tests.support import make_df, make_landing_df, sorted_tuples


def january(day):
    """Return the given day of January 2024, which starts on a Monday."""
    return date(2024, 1, day)


def test_price_drop_of_exactly_two_percent_is_labelled_positive(spark):
    closes = [0.0, 100.0, 99.0, 101.0, 98.0, 97.03, 99.5]
    prices_df = make_df(
        spark,
        "game_id int, obs_date date, close_price double",
        [(1, january(day), close) for day, close in enumerate(closes, start=1)],
    )
    labelled_rows = sorted_tuples(
        features.with_label(prices_df), "obs_date", "lowest_close", "label"
    )
    assert [row[1:] for row in labelled_rows] == [
        (99, None),
        (98, 1),
        (97.03, 0),
        (97.03, 1),
        *[(None, None)] * 3,
    ]


def test_warnings_are_evaluated_against_next_three_rows(spark):
    daily_values = [
        (100, "danger"),
        (100, "safe"),
        (90, "danger"),
        (90, "safe"),
        (95, "safe"),
        *[(95, "danger")] * 3,
    ]
    scored_df = make_df(
        spark,
        "entity_id int, date date, close_price int, risk_status string",
        [
            (1, january(day), *values)
            for day, values in enumerate(daily_values, start=1)
        ],
    )
    assert sorted_tuples(metrics.compute_monthly_outcomes(scored_df)) == [
        (january(1), 1, 1, 1, 2, 0.5, 0.5)
    ]


def test_watchlist_ranks_tied_publishers_equally_and_breaks_game_ties_by_lowest_id(
    spark,
):
    report_df = make_df(
        spark,
        "entity_id int, company string, probability_pct double, risk_status string",
        [
            (5, "A", 70.0, "danger"),
            (2, "A", 70.0, "danger"),
            (3, "A", 1.0, "safe"),
            (4, "a", 70.0, "danger"),
            (1, "B", 10.0, "safe"),
        ],
    )
    assert sorted_tuples(scoring.build_watchlist(report_df)) == [
        ("A", 3, 2, "danger", 70.0, 2, 1),
        ("B", 1, 0, "safe", 10.0, 1, 3),
        ("a", 1, 1, "danger", 70.0, 4, 1),
    ]


def test_crisis_episode_starts_at_threshold_and_spans_weekend(spark):
    daily_values = [
        (3, 69.9, 50, 9),
        (4, 70, 45, 1),
        (5, 80, 44, 0),
        (8, 80, 40, 2),
        (9, 10, 0, 9),
        (10, 75, 30, 0),
    ]
    schema = "entity_id int, date date, crisis_index_scaled double, close_price double, hotfix_count int"
    input_df = make_df(
        spark, schema, [(1, january(day), *values) for day, *values in daily_values]
    )
    assert sorted_tuples(market_studies.find_crisis_episodes(input_df)) == [
        (1, january(4), january(8), 3, 80, january(5), 3, pytest.approx(-20), False),
        (1, january(10), january(10), 1, 75, january(10), 0, None, True),
    ]


def test_batches_are_stitched_on_overlapping_dates_and_gap_starts_new_segment(spark):
    def make_trend_row(fetch_day, day, value, is_partial=False):
        return (
            1,
            january(day),
            value,
            None,
            0,
            0,
            is_partial,
            datetime(2024, 2, fetch_day),
        )

    english_rows = [
        make_trend_row(1, 1, 100),
        make_trend_row(1, 2, 50),
        make_trend_row(1, 3, 1, True),
        make_trend_row(2, 2, 25),
        make_trend_row(2, 3, 100),
    ]
    english_rows += [
        make_trend_row(3, 3, 10),
        make_trend_row(3, 4, 5),
        make_trend_row(3, 4, 5),
        make_trend_row(4, 9, 7),
    ]
    stitched_df = stitch_batches(
        make_landing_df(spark, "trend_en", english_rows),
        make_landing_df(spark, "trend_ko", []),
    )
    actual = [
        row[1:]
        for row in sorted_tuples(
            stitched_df, "trend_date", "segment", "factor", "stitched_peak"
        )
    ]
    assert actual == list(
        map(
            pytest.approx,
            [(1, 1, 100), (1, 2, 50), (1, 20, 200), (1, 20, 100), (2, 1, 7)],
        )
    )


def test_weekend_bar_does_not_end_price_gap(spark):
    bars = [
        (3, 9.0, 1, 1),
        (3, 9.0, 1, 1),
        (3, math.nan, None, 2),
        (6, 5.0, 1, 1),
        (9, 0.0, 1, 1),
        (11, 5.0, -1, 1),
    ]
    rows = [
        ("T", january(day), close, volume, datetime(2024, 2, fetch_day))
        for day, close, volume, fetch_day in bars
    ]
    audit_df = prices.audit_bars(make_landing_df(spark, "price_bars", rows))
    assert sorted_tuples(audit_df) == [
        ("T", 6, 1, 4, january(3), january(11), 1, 1, 2, 2, 4, 3)
    ]


def test_expanding_crisis_index_is_fitted_on_prior_months(spark):
    # January has means 10 and 20 and standard deviations 10 and 20, so its index ranges from -√2 to √2.
    history_df = make_df(
        spark,
        "game_id int, obs_date date, negative_pct double, trend_value double",
        [
            (1, january(1), 0.0, 0.0),
            (1, january(2), 20.0, 40.0),
            (1, date(2024, 2, 1), 30.0, 60.0),
        ],
    )
    assert sorted_tuples(compute_expanding_crisis_index(history_df))[0][
        2:
    ] == pytest.approx((2, 2 * math.sqrt(2), 150))


def test_warning_strategy_avoids_flagged_drop_but_not_later_drop(spark):
    closes = [100.0, 110.0, 55.0, 0.0, 60.0, 66.0, 33.0]
    input_df = make_df(
        spark,
        "ticker string, date date, close_price double, warned boolean",
        [
            ("T", january(day), close, day == 2)
            for day, close in enumerate(closes, start=1)
        ],
    )
    (actual,) = sorted_tuples(
        market_studies.backtest_warning_strategy(
            input_df.drop("close_price"), input_df.drop("warned")
        )
    )
    assert actual[1:] == pytest.approx((7, 1, 3, 0.3025, 0.605, 0.725, 0.5))
