"""Tests for the daily run's outputs, exclusion reports, input validation and failure recovery."""

import csv
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dipwatch.errors import MissingFeatureError, MissingInputError, SchemaMismatchError
from dipwatch.plans import daily, steps
from tests.support import (
    assert_same_rows,
    list_commits,
    crash_at_commit,
    run_spec_sql,
    sorted_tuples,
    write_tables,
)

RUN_FOLDER = "2024-04-03"


@pytest.fixture(scope="module")
def finished(spark, messy_dir, tmp_path_factory):
    """Return the output directory of an uninterrupted daily run."""
    output_dir = str(tmp_path_factory.mktemp("finished"))
    daily.daily_risk_run(spark, messy_dir, output_dir)
    return output_dir


@pytest.fixture
def altered(messy_tables, tmp_path):
    """Return a function that writes the messy tables with overrides. An override of None omits the table."""

    def write_inputs(**overrides):
        tables = {
            name: rows
            for name, rows in (messy_tables | overrides).items()
            if rows is not None
        }
        return write_tables(tmp_path / "altered", **tables)

    return write_inputs


def test_every_entity_appears_in_each_output_or_its_exclusion_report(
    spark, messy_tables, finished
):
    reasons = {}
    for output, report in [
        (daily.FINANCE, daily.WITHOUT_FINANCE),
        (daily.REVIEW_SUMMARY, daily.WITHOUT_REVIEWS),
        (daily.TREND_SUMMARY, daily.WITHOUT_TREND),
        (daily.MASTER, daily.WITHOUT_MASTER),
    ]:
        included_df, excluded_df = (
            spec.at(spark, f"{finished}/{RUN_FOLDER}").read()
            for spec in (output, report)
        )
        ids = [
            *set(sorted_tuples(included_df, "entity_id")),
            *sorted_tuples(excluded_df, "entity_id"),
        ]
        assert sorted(ids) == [entity[:1] for entity in messy_tables["entities"]]
        reasons[output.name] = {
            reason for (reason,) in sorted_tuples(excluded_df, "reason")
        }
    assert reasons["finance"] == {"blank_company", "blank_ticker", "no_bars"}
    assert reasons["review_summary"] == {"bad_app_id", "bad_zone", "no_counted_review"}
    assert "blank_brand" in reasons["trend_summary"]
    assert reasons["master"] == {
        "no_finance",
        "no_reviews",
        "no_trend",
        "bad_market_cap",
    }
    assert ("soon",) in sorted_tuples(
        daily.UNDATED_PATCHES.at(spark, f"{finished}/{RUN_FOLDER}").read(), "patch_date"
    )


def test_trend_summary_keeps_each_entity_in_one_sorted_file(messy_dir, finished):
    entities_by_file = []
    for path in Path(finished, RUN_FOLDER, "trend_summary").rglob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfentity_id,date,game,event,")
        rows = csv.DictReader(path.read_text(encoding="utf-8-sig").splitlines())
        keys = [
            (
                int(r["entity_id"]),
                r["game"],
                r["event"],
                r["category"],
                r["keyword"],
                r["date"],
            )
            for r in rows
        ]
        assert keys == sorted(keys)
        entities_by_file += {key[0] for key in keys}
    assert sorted(entities_by_file) == sorted(
        run_spec_sql(messy_dir, "trend_summary")["entity_id"].unique().to_pylist()
    )


def test_rerun_with_unchanged_inputs_creates_no_commits(spark, messy_dir, finished):
    prior_commits = list_commits(finished)
    assert_same_rows(
        daily.daily_risk_run(spark, messy_dir, finished),
        run_spec_sql(messy_dir, "daily_risk_run"),
    )
    assert list_commits(finished) == prior_commits


def test_failed_run_resumes_without_recomputing_committed_stages(
    spark, messy_dir, finished, out
):
    for stage in ("review_summary", "master", "risk_report"):
        with crash_at_commit(stage):
            daily.daily_risk_run(spark, messy_dir, out)
    assert_same_rows(
        daily.daily_risk_run(spark, messy_dir, out),
        run_spec_sql(messy_dir, "daily_risk_run"),
    )
    for spec in (
        daily.FINANCE,
        daily.REVIEW_SUMMARY,
        daily.TREND_SUMMARY,
        daily.MASTER,
        daily.RISK_REPORT,
    ):
        assert_same_rows(
            *(
                spec.at(spark, f"{output_dir}/{RUN_FOLDER}").read()
                for output_dir in (out, finished)
            )
        )
        assert len(list_commits(f"{out}/{RUN_FOLDER}/{spec.name}")) == 1


def test_rerun_reflects_model_bundle_and_entity_changes(
    spark, messy_tables, altered, out
):
    input_dir = altered()
    daily.daily_risk_run(spark, input_dir, out)
    write_tables(
        input_dir, model_bundles=[("current", *messy_tables["model_bundles"][1][1:])]
    )
    prior_commits = list_commits(out)
    daily.daily_risk_run(spark, input_dir, out)
    assert [
        Path(commit).parts[1]
        for commit in list_commits(out)
        if commit not in prior_commits
    ] == ["risk_report"]
    write_tables(input_dir, entities=messy_tables["entities"][:1])
    assert_same_rows(
        daily.daily_risk_run(spark, input_dir, out),
        run_spec_sql(input_dir, "daily_risk_run"),
    )
    assert_same_rows(
        daily.RISK_REPORT.at(spark, f"{out}/{RUN_FOLDER}").read(),
        run_spec_sql(input_dir, "risk_prediction"),
    )


def test_does_not_reuse_output_from_earlier_run_date(spark, messy_dir, finished):
    later_run_df = daily.daily_risk_run(spark, messy_dir, finished, date(2025, 1, 1))
    assert set(
        sorted_tuples(later_run_df, "finance_rows", "outcome", "risk_status")
    ) == {(0, "no_finance", None)}


def test_rerun_overwrites_only_reprocessed_entities(
    spark, messy_dir, messy_tables, altered, out
):
    first_df = daily.finance_features(spark, messy_dir, out)
    second_df = daily.finance_features(
        spark, altered(entities=messy_tables["entities"][:1]), out, date(2024, 4, 5)
    )
    assert set(sorted_tuples(second_df, "entity_id", "window_start")) == {
        (1, date(2024, 3, 6))
    }
    assert_same_rows(
        daily.FINANCE.at(spark, out).read(),
        first_df.where("entity_id != 1").union(second_df),
    )


def test_missing_patch_log_is_treated_as_empty(spark, altered):
    actual = daily.master_dataset(spark, altered(patches=None)).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_spec_sql(altered(patches=[]), "master_dataset"))


def test_hotfix_override_is_ignored_when_model_lacks_hotfix_count(
    spark, messy_tables, altered
):
    input_dir = altered(
        model_bundles=[("current", *messy_tables["model_bundles"][1][1:])]
    )
    assert_same_rows(
        daily.risk_report(spark, input_dir), run_spec_sql(input_dir, "risk_prediction")
    )
    assert all(
        row.hotfix_count == row.computed_count
        for row in steps.hotfix_override(spark, input_dir).collect()
    )


def test_report_in_reused_directory_excludes_stale_entities(
    spark, messy_dir, messy_tables, altered, out
):
    assert daily.risk_prediction(spark, messy_dir, out, date(2024, 4, 2)).count() > 1
    input_dir = altered(entities=messy_tables["entities"][:1])
    assert_same_rows(
        daily.risk_prediction(spark, input_dir, out),
        run_spec_sql(input_dir, "risk_prediction"),
    )


def test_crisis_index_views_include_all_training_rows(spark, messy_dir):
    n_rows = daily.crisis_index_fit(spark, messy_dir).first().n_rows
    views = (steps.standardize, steps.first_component, steps.minmax_rescale)
    assert [view(spark, messy_dir).count() for view in views] == [n_rows] * 3


def test_scores_latest_master_table(spark, messy_dir, out):
    with pytest.raises(MissingInputError, match="No master table"):
        daily.predict_from_master(spark, messy_dir, out)
    daily.master_dataset(spark, messy_dir, out)
    assert_same_rows(
        daily.predict_from_master(spark, messy_dir, out),
        run_spec_sql(messy_dir, "risk_prediction"),
    )


@pytest.mark.parametrize(
    "job", [daily.daily_risk_run, daily.master_dataset, daily.crisis_index_fit]
)
def test_missing_signal_history_raises_descriptive_error(spark, altered, job):
    with pytest.raises(MissingInputError, match="signal_history"):
        job(spark, altered(signal_history=None))


def test_schema_mismatch_fails_before_writing_output(spark, altered, out):
    input_dir = altered()
    pq.write_table(
        pa.table({"ticker": ["T"], "bar_date": ["2024-04-01"]}),
        f"{input_dir}/price_bars.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="price_bars.*bar_date is string.*volume is absent"
    ):
        daily.daily_risk_run(spark, input_dir, out)
    assert not Path(out).exists()


def test_missing_bundle_or_features_raise_descriptive_errors(
    spark, messy_tables, altered
):
    draft_bundle = messy_tables["model_bundles"][2]
    with pytest.raises(MissingInputError, match="current"):
        daily.risk_prediction(spark, altered(model_bundles=[draft_bundle]))
    with pytest.raises(MissingFeatureError, match="Log_Volume, forum_posts"):
        daily.risk_prediction(
            spark, altered(model_bundles=[("current", *draft_bundle[1:])])
        )
