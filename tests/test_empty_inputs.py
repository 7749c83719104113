"""Jobs return empty results for empty input tables instead of failing."""

import pytest

from dipwatch.cli import discover_jobs
from dipwatch.plans import evaluation, studies
from tests.support import COLUMNS, sorted_tuples, write_tables

JOBS_USING_VALID_HISTORY = (
    "stack_score",
    "pr_metrics",
    "feature_reliance",
    "approx_feature_quantiles",
    "crisis_index_expanding_fit",
    "logistic_baseline",
    "walk_forward_backtest",
)
STREAMING_JOBS = tuple(name for name in discover_jobs() if name.startswith("stream_"))


@pytest.fixture(scope="module")
def empty_dir(messy_tables, tmp_path_factory):
    """Write empty tables, except for the model bundles and one history row usable only for index calibration."""
    tables = dict.fromkeys(COLUMNS, []) | {
        "model_bundles": messy_tables["model_bundles"],
        "signal_history": [
            (*messy_tables["signal_history"][0][:3], None, None, 1.0, 1.0, None, None)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("job", [*JOBS_USING_VALID_HISTORY, *STREAMING_JOBS])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert discover_jobs()[job](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job", ["history_features", "company_holdout", "crisis_index_expanding_fit"]
)
def test_empty_history_returns_no_rows(spark, tmp_path, job):
    assert (
        discover_jobs()[job](spark, write_tables(tmp_path, signal_history=[])).collect()
        == []
    )


def test_summaries_return_zero_count_rows_for_empty_input(spark, empty_dir):
    assert (
        sorted_tuples(
            studies.signal_lead_lag(spark, empty_dir), "n_pairs", "correlation"
        )
        == [(0, None)] * 44
    )
    drift_df = evaluation.signal_drift(spark, empty_dir).drop("feature")
    assert sorted_tuples(drift_df) == [(None, None, 0, None, None, None, 0)] * 13
