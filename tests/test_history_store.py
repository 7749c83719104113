"""Tests for the history store: incremental loads, crash recovery, idempotent reruns and use in training."""

from datetime import date

import pytest

from dipwatch.errors import MissingInputError
from dipwatch.models.examples import build_labelled_examples
from dipwatch.plans.history_store import (
    HISTORY_FITS,
    STORED_HISTORY,
    history_extend,
    read_stored_signals,
)
from dipwatch.plans.training import stack_train
from tests.support import (
    assert_same_rows,
    list_commits,
    crash_at_commit,
    records,
    run_spec_sql,
    sorted_tuples,
)


def test_incremental_interrupted_and_repeated_runs_match_single_run(
    spark, messy_dir, out
):
    expected = records(run_spec_sql(messy_dir, "history_extend"))
    first_run_date = date(2024, 3, 25)
    first_run_df = history_extend(spark, messy_dir, out, first_run_date).where(
        "source = 'tracked'"
    )
    assert max(sorted_tuples(first_run_df, "obs_date")) == (date(2024, 3, 22),)
    with crash_at_commit(STORED_HISTORY.name):
        history_extend(spark, messy_dir, out)
    history_table = STORED_HISTORY.at(spark, out)
    n_before = history_table.read().count()

    assert_same_rows(history_extend(spark, messy_dir, out), expected)

    n_appended = sum(
        row["source"] == "tracked" and row["obs_date"] >= first_run_date
        for row in expected
    )
    assert (
        spark.read.parquet(history_table.live_folders()[-1]).count()
        == n_appended
        == len(expected) - n_before
    )
    commits_before_rerun = list_commits(out)
    assert_same_rows(history_extend(spark, messy_dir, out), expected)
    assert list_commits(out) == commits_before_rerun
    assert sorted_tuples(HISTORY_FITS.at(spark, out).read(), "fit_name") == [
        ("2024-03-25",),
        ("2024-04-03",),
        ("original",),
    ]
    expected_labels = sorted(
        (row["label"],) for row in expected if row["label"] is not None
    )
    assert (
        sorted_tuples(build_labelled_examples(read_stored_signals(spark, out)), "label")
        == expected_labels
    )


def test_training_raises_when_stored_history_is_missing(spark, messy_dir, out):
    with pytest.raises(MissingInputError, match="extended_history"):
        stack_train(spark, messy_dir, history_dir=out)
