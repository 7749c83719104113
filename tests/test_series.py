"""Compare window operators with pandas, and skew-safe operators with their standard equivalents."""

import random
from datetime import date, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dipwatch.operators.series import TimeSeriesSpec
from dipwatch.operators.skew import salted_join, with_global_row_number
from tests.support import assert_same_rows, make_df, session_settings, sorted_tuples

SERIES = TimeSeriesSpec("key")
FIRST_DAY = date(2020, 1, 1)


def make_series_df(spark, **values_by_key):
    rows = [
        (key, FIRST_DAY + timedelta(days=offset), value)
        for key, values in values_by_key.items()
        for offset, value in enumerate(values)
    ]
    return make_df(spark, "key string, date date, x double", rows[::-1])


def collect_series_values(df, column, key="a"):
    return [
        value for _, value in sorted_tuples(df.where(f"key = '{key}'"), "date", column)
    ]


def test_moving_average_and_relative_change_match_known_values(spark):
    df = make_series_df(spark, a=[10.0, 20.0, 0.0, 40.0], b=[1e6, -1e6])
    assert collect_series_values(
        SERIES.with_moving_averages(df, {"y": ("x", 3)}), "y"
    ) == [10, 15, 7.5, 23.75]
    assert collect_series_values(
        df.withColumn("y", SERIES.relative_change("x")), "y"
    ) == [0, 1, -1, 0]


@pytest.mark.parametrize("span", [2, 3, 5, 30, 200])
def test_moving_average_matches_recursive_ema_across_blocks(spark, span):
    rng = random.Random(span)
    values = [
        rng.choice((0.0, rng.gauss(0, 5), rng.gauss(0, 1e4))) for _ in range(20_000)
    ]
    actual = collect_series_values(
        SERIES.with_moving_averages(
            make_series_df(spark, a=values, b=[7.0]), {"y": ("x", span)}
        ),
        "y",
    )
    assert actual == pytest.approx(
        pd.Series(values).ewm(span=span, adjust=False).mean().tolist(),
        rel=1e-12,
        abs=1e-10,
    )


def test_moving_average_carries_forward_and_decays_weight_over_nulls(spark):
    df = make_series_df(
        spark, a=[None, 80.0, None, 80.0, 20.0, None, 20.0, None], b=[None, None]
    )
    ema_df = SERIES.with_moving_averages(df, {"y": ("x", 3)})
    assert collect_series_values(ema_df, "y") == pytest.approx(
        [None, 80, 80, 80, 50, 50, 30, 30], abs=1e-12
    )
    assert collect_series_values(ema_df, "y", key="b") == [None, None]


@pytest.mark.parametrize("span", [2, 3, 5, 30])
def test_moving_average_with_gaps_matches_pandas_across_blocks(spark, span):
    rng, values = random.Random(span), [None] * 300
    while len(values) < 30_000:
        values += [
            rng.choice((0.0, rng.gauss(0, 5), rng.gauss(0, 1e4)))
            for _ in range(rng.choice((1, 1, 2, 9)))
        ]
        values += [None] * rng.choices(
            (1, 2, 4, 40, 255, 256, 3000), (300, 100, 100, 10, 1, 1, 0.3)
        )[0]
    df = make_series_df(spark, a=values, b=[7.0]).withColumn(
        "filled", SERIES.gap_filled("x", look_ahead=False)
    )
    ema_df = SERIES.with_moving_averages(
        df, {"y": ("x", span), "z": ("filled", span)}
    ).where("key = 'a'")
    raw_series = pd.Series(values, dtype=float)
    expected = (
        pd.DataFrame({"y": raw_series, "z": raw_series.ffill().fillna(0)})
        .ewm(span=span, adjust=False)
        .mean()
    )
    actual = ema_df.toArrow().sort_by("date").select(["y", "z"]).to_pandas()
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-12, atol=1e-10)


def test_moving_average_rejects_span_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        SERIES.with_moving_averages(make_series_df(spark, a=[1.0]), {"y": ("x", 1)})


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.none() | st.floats(0, 100), min_size=1, max_size=12))
def test_gap_filling_matches_pandas(spark, values):
    df = make_series_df(spark, a=values, b=[55.0]).withColumns(
        {
            "both": SERIES.gap_filled("x", look_ahead=True),
            "past": SERIES.gap_filled("x", look_ahead=False),
        }
    )
    forward_filled = pd.Series(values, dtype=float).ffill()
    assert (
        collect_series_values(df, "both") == forward_filled.bfill().fillna(0).tolist()
    )
    assert collect_series_values(df, "past") == forward_filled.fillna(0).tolist()


@settings(max_examples=15, deadline=None, database=None)
@given(st.sets(st.dates(date(2024, 3, 1), date(2024, 3, 31)), min_size=1, max_size=8))
def test_weekday_alignment_matches_pandas(spark, days):
    aligned_df = SERIES.on_weekdays(
        make_df(
            spark, "key string, date date, x int", [("a", day, day.day) for day in days]
        )
    )
    weekdays = pd.bdate_range(min(days), max(days)).date
    expected = [
        (day, day in days, day.day if day in days else None) for day in weekdays
    ]
    assert sorted_tuples(aligned_df, "date", "is_observed", "x") == expected


def test_weekday_spine_is_empty_when_end_precedes_start(spark):
    assert SERIES.weekday_spine(
        make_series_df(spark, a=[1.0]), date(2024, 1, 9), date(2024, 1, 2)
    ).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_df(
        spark,
        "id int, k string",
        [(n, ("hot", "hot", f"k{n % 7}", None)[n % 4]) for n in range(4000)],
    )
    lookup_df = make_df(
        spark,
        "k string, v int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)],
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["k"], "id", how), df.join(lookup_df, "k", how)
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    names = sorted([f"n{n}" for n in range(500)] + ["", "É", "Ａ", "🎮"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(
            make_df(spark, "name string", [(name,) for name in names[::-1]]),
            "name",
            "place",
        )
    assert sorted_tuples(numbered_df, "place", "name") == list(
        enumerate(names, start=1)
    )
