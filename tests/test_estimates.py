"""Approximate aggregates stay within their documented error bounds."""

from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from dipwatch.functions.dates import LAST_SECOND
from dipwatch.operators import profiles
from dipwatch.operators.features import MODEL_FEATURES
from dipwatch.plans import studies
from tests.support import read_table, records, run_spec_sql


@pytest.fixture(params=["messy_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(row, values, percentiles, rank_error):
    values = np.array(values)
    estimates = [row[f"p{percentile:02d}"] for percentile in percentiles]
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates, strict=True):
        assert np.abs(values - estimate).min() < 1e-6
        assert np.mean(values < estimate - 1e-6) <= percentile / 100 + rank_error
        assert np.mean(values <= estimate + 1e-6) >= percentile / 100 - rank_error


def test_approx_distinct_reviewers_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for review in read_table(folder, "reviews"):
        created_at = review["timestamp_created"]
        if review["author_id"] is not None and created_at is not None:
            months = (
                [f"{datetime.fromtimestamp(created_at, UTC):%Y-%m}"]
                if created_at <= LAST_SECOND
                else []
            )
            for period in (*months, "all"):
                groups[review["entity_id"], period].append(review)
    actual = records(studies.approx_distinct_reviewers(spark, folder))
    assert len(actual) == len(groups)
    for row in actual:
        group = groups[row["entity_id"], row["period"]]
        negative_reviewers = {
            review["author_id"] for review in group if review["voted_up"] is False
        }
        assert row["n_rows"] == len(group)
        assert row["reviewers"] == pytest.approx(
            len({review["author_id"] for review in group}), rel=0.05, abs=3
        )
        assert row["negative_reviewers"] == (
            pytest.approx(len(negative_reviewers), rel=0.05, abs=3)
            if negative_reviewers
            else 0
        )


def test_approx_distinct_reviewers_at_high_cardinality(spark):
    reviews_df = spark.range(2_000_000).selectExpr(
        "1L AS entity_id",
        "id % 700000 AS author_id",
        "id * 4 AS timestamp_created",
        "id % 2 = 0 AS voted_up",
    )
    overall = (
        profiles.estimate_distinct_reviewers(reviews_df).where("period = 'all'").first()
    )
    assert (overall.reviewers, overall.negative_reviewers) == pytest.approx(
        (700_000, 350_000), rel=0.05
    )


def test_approx_playtime_quantiles_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for review in read_table(folder, "reviews"):
        if review["playtime"] is not None and review["voted_up"] is not None:
            groups[review["entity_id"], review["voted_up"]].append(review["playtime"])
    actual = records(studies.approx_playtime_quantiles(spark, folder))
    assert len(actual) == len(groups)
    for row in actual:
        playtimes = groups[row["entity_id"], row["voted_up"]]
        assert (row["n_rows"], row["n_short"]) == (
            len(playtimes),
            sum(minutes < 60 for minutes in playtimes),
        )
        assert_quantiles(row, playtimes, (10, 50, 90, 99), rank_error=0.005)


def test_approx_feature_quantiles_within_rank_error(spark, folder):
    values_by_feature = run_spec_sql(folder, "history_features").to_pydict()
    actual = records(studies.approx_feature_quantiles(spark, folder))
    assert sorted(row["feature"] for row in actual) == sorted(MODEL_FEATURES)
    for row in actual:
        values = values_by_feature[row["feature"]]
        assert row["n_rows"] == len(values)
        assert (row["min_value"], row["max_value"]) == pytest.approx(
            (min(values), max(values)), abs=1e-9
        )
        assert_quantiles(row, values, (1, 25, 50, 75, 99), rank_error=0.001)
