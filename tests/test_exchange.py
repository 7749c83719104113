"""Tests for exporting named CSV files and running the pipeline from external CSV files."""

import csv
import os
import re
from pathlib import Path

import pandas as pd
import pytest

from dipwatch.errors import MissingFeatureError, MissingInputError, SchemaMismatchError
from dipwatch.plans import exchange
from dipwatch.runtime import materialize
from dipwatch.settings import DEFAULT_RUN_DATE, RunWindow
from dipwatch.sources.exchange_files import HISTORY_HEADERS, PATCH_HEADERS
from dipwatch.sources.landing import Landing
from tests.support import (
    assert_same_rows,
    list_commits,
    executed_plans,
    make_df,
    read_table,
    records,
    session_settings,
    run_spec_sql,
    sorted_tuples,
    write_tables,
)

SOURCE_JOBS = {
    "finance": "finance_features",
    "reviews": "review_sentiment",
    "trend": "trend_summary",
    "master": "master_dataset",
}


@pytest.fixture(scope="module")
def exported(spark, tiny_dir, tmp_path_factory):
    """Export into a non-empty directory and return the directory and the export report."""
    export_dir = tmp_path_factory.mktemp("exported")
    (export_dir / "finance_Earlier.csv").write_text("kept")
    return export_dir, records(
        exchange.data_folder_export(spark, tiny_dir, str(export_dir))
    )


def test_export_writes_rows_of_highest_entity_id_per_file_name(tiny_dir, exported):
    export_dir, report = exported
    for kind, job in SOURCE_JOBS.items():
        source_pdf = run_spec_sql(tiny_dir, job).to_pandas()
        report_rows = [row for row in report if row["kind"] == kind]
        assert sorted(row["entity_id"] for row in report_rows) == sorted(
            set(source_pdf.entity_id)
        )
        for row in report_rows:
            max_entity_id = max(
                other["entity_id"]
                for other in report_rows
                if other["file_name"] == row["file_name"]
            )
            assert row["status"] in (
                "bad_name",
                "written" if max_entity_id == row["entity_id"] else "collided",
            )
            if row["status"] != "written":
                assert row["n_rows"] is None
                continue
            path = export_dir / row["file_name"]
            entity_pdf = source_pdf[source_pdf.entity_id == max_entity_id].drop(
                columns="entity_id"
            )
            assert path.read_bytes().startswith(
                b"\xef\xbb\xbf" + row["header"].encode() + b"\n"
            )
            sort_columns = (
                ["category", "keyword", "date", "raw_keyword"]
                if kind == "trend"
                else ["date"]
            )
            string_dtypes = dict.fromkeys(entity_pdf.select_dtypes(object), str)
            expected = (
                entity_pdf.sort_values(sort_columns)
                .astype(string_dtypes)
                .reset_index(drop=True)
            )
            actual = pd.read_csv(path, header=0, names=entity_pdf.columns)
            pd.testing.assert_frame_equal(actual, expected, check_dtype=False)
            assert (row["n_rows"], row["first_date"], row["last_date"]) == (
                len(entity_pdf),
                min(entity_pdf.date),
                max(entity_pdf.date),
            )
    assert (export_dir / "finance_Earlier.csv").read_text() == "kept"


def test_invalid_and_colliding_file_names_do_not_block_other_files(spark, out):
    companies = ["A B", "AB", "ab", "../up", "x" * 189, "별, 100%"]
    entities_df = make_df(
        spark, "entity_id bigint, company string", enumerate(companies)
    )
    finance_df = entities_df.selectExpr("*", "DATE '2024-04-03' AS date").to(
        spark.createDataFrame([], exchange.daily.FINANCE.schema).schema
    )
    report_df = exchange.publish_datasets(entities_df, out, finance=finance_df)
    expected_statuses = [
        "collided",
        "written",
        "written",
        "bad_name",
        "bad_name",
        "written",
    ]
    assert [
        status for _, status in sorted_tuples(report_df, "entity_id", "status")
    ] == expected_statuses
    assert sorted(os.listdir(out)) == [
        "finance_AB.csv",
        "finance_ab.csv",
        "finance_별,100%.csv",
    ]


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_export_shuffles_rows_once_and_does_not_split_files_under_skew(
    spark, out, broadcast_up_to
):
    games = [
        (1, "Hot"),
        (2, "Twice"),
        (2, "Twice"),
        (3, None),
        (4, "One"),
        (4, "Other"),
        (None, "Nobody"),
    ]
    entities_df = make_df(spark, "entity_id bigint, company string", games)
    finance_df = (
        spark.range(3000, numPartitions=6)
        .selectExpr(
            "IF(id < 5, nullif(id, 0), 1) AS entity_id",
            "date_from_unix_date(3000 - id) AS date",
        )
        .to(spark.createDataFrame([], exchange.daily.FINANCE.schema).schema)
    )
    skew_split_conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_up_to,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with session_settings(spark, skew_split_conf), executed_plans(spark) as plans:
        exchange.publish_datasets(entities_df, out, finance=finance_df)

    dates_by_file = {
        path.stem: list(pd.read_csv(path).Date) for path in Path(out).iterdir()
    }
    expected_row_counts = {
        "finance_Hot": 2996,
        "finance_Twice": 2,
        "finance_One": 1,
        "finance_Other": 1,
    }
    assert {
        name: len(dates) for name, dates in dates_by_file.items()
    } == expected_row_counts
    assert dates_by_file["finance_Hot"] == sorted(set(dates_by_file["finance_Hot"]))
    (write_plan,) = (plan for plan in plans if "written-files" in plan)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", write_plan) == [
        "entity_id",
        "entity_id",
    ]


def test_predictions_from_exported_master_files_match_pipeline(
    spark, tiny_dir, exported
):
    export_dir, report = exported
    entity_by_file = {
        r["file_name"]: r["entity_id"]
        for r in report
        if (r["kind"], r["status"]) == ("master", "written")
    }
    for index, name in enumerate(sorted(entity_by_file)):
        os.utime(export_dir / name, (0, 2000 if index < 2 else 1000))
    predictions = {
        row.pop("entity_id"): row
        for row in records(run_spec_sql(tiny_dir, "risk_prediction"))
    }
    hotfix_counts = [
        (name, predictions[entity_id]["hotfix_count"])
        for name, entity_id in entity_by_file.items()
    ]
    answers_df = make_df(spark, "file_name string, hotfix_answer bigint", hotfix_counts)
    expected = [
        {
            "file_name": name,
            "is_newest": name == sorted(entity_by_file)[1],
            "n_rows": 23,
            "n_problems": 0,
            **predictions[entity_id],
        }
        for name, entity_id in entity_by_file.items()
    ]
    assert_same_rows(
        exchange.predict_from_files(
            spark, tiny_dir, str(export_dir), answers=answers_df
        ),
        expected,
    )


def test_external_master_file_columns_are_resolved_by_header(
    spark, tiny_dir, exported, tmp_path
):
    def score_latest_file():
        return exchange.predict_from_files(
            spark, tiny_dir, str(tmp_path), newest_only=True
        )

    with pytest.raises(MissingInputError, match="Master_Dataset_"):
        score_latest_file()
    combined_pdf = pd.concat(
        map(pd.read_csv, sorted(exported[0].glob("Master_Dataset_*.csv"))[:2])
    )
    combined_pdf.drop(columns="Volume").to_csv(tmp_path / "Master_Dataset_old.csv")
    os.utime(tmp_path / "Master_Dataset_old.csv", (0, 1000))
    with pytest.raises(MissingFeatureError, match="old.csv lacks Volume.*log_volume"):
        score_latest_file()
    combined_pdf.iloc[::-1, ::-1].drop(columns="Market_Cap").to_csv(
        tmp_path / "Master_Dataset_new.csv", lineterminator="\r\n"
    )
    (row,) = score_latest_file().collect()
    assert (row.n_rows, row.company, str(row.date)) == (
        46,
        max(combined_pdf.Company),
        "2024-04-03",
    )
    assert 0 < row.drop_probability < 1


def test_run_from_csv_matches_run_from_landing_tables(spark, tiny_dir, tmp_path, out):
    landing_tables = (
        "entities",
        "price_bars",
        "review_pages",
        "trend_en",
        "trend_ko",
        "term_taxonomy",
        "model_bundles",
    )
    input_dir = write_tables(
        tmp_path / "in", **{name: read_table(tiny_dir, name) for name in landing_tables}
    )
    history_csv = tmp_path / "history.csv"
    patches_pdf = pd.DataFrame(read_table(tiny_dir, "patches"))
    slugs = {
        row["entity_id"]: row["slug"]
        for row in records(run_spec_sql(tiny_dir, "entity_slug"))
        if "_" in row["kind"]
    }
    for entity_id, entity_pdf in patches_pdf[patches_pdf.entity_id.isin(slugs)].groupby(
        "entity_id"
    ):
        path = Path(input_dir, f"{slugs[entity_id]}_Patches.csv")
        entity_pdf.rename(columns=PATCH_HEADERS).iloc[:, ::-1].to_csv(
            path, encoding="utf-8-sig", quoting=csv.QUOTE_ALL
        )

    def run_pipeline():
        return exchange.run_from_csv(spark, input_dir, str(history_csv), input_dir, out)

    with pytest.raises(MissingInputError, match="history.csv"):
        run_pipeline()
    history_pdf = pd.DataFrame(read_table(tiny_dir, "signal_history"))
    history_pdf.rename(columns={"negative_pct": "Negative_Ratio"}).to_csv(history_csv)
    with pytest.raises(SchemaMismatchError, match="lacks Trend_Value"):
        run_pipeline()
    history_pdf.rename(columns=HISTORY_HEADERS).to_csv(history_csv)

    result_df = run_pipeline()

    prediction_columns = ["entity_id", "drop_probability", "risk_status"]
    expected = run_spec_sql(tiny_dir, "risk_prediction").select(prediction_columns)
    assert_same_rows(
        result_df.where("outcome = 'scored'").select(prediction_columns), expected
    )
    patch_counts = dict(sorted_tuples(result_df, "entity_id", "patch_rows"))
    assert patch_counts == {
        game_id: sum(patches_pdf.entity_id == game_id) * (game_id in slugs)
        for game_id in patch_counts
    }
    ids_without_patches = sorted_tuples(
        exchange.MISSING_PATCH_FILES.at(spark, f"{out}/2024-04-03").read(), "entity_id"
    )
    assert ids_without_patches == [
        (game_id,) for game_id, count in patch_counts.items() if not count
    ]


def test_rerun_after_edits_matches_fresh_run_and_rewrites_only_affected_tables(
    spark, tiny_dir, tmp_path, out
):
    entity_id = records(run_spec_sql(tiny_dir, "risk_prediction"))[0]["entity_id"]
    patches_pdf = (
        pd.DataFrame(read_table(tiny_dir, "patches"))
        .query(f"entity_id == {entity_id}")
        .rename(columns=PATCH_HEADERS)
    )
    patch_files_df = make_df(
        spark, "entity_id bigint, file_name string", [(entity_id, "log.csv")]
    )

    def run_pipeline(output_dir, patch_date, history_max):
        hotfix_pdf = pd.DataFrame(
            [{"Date": patch_date, "Time": "12:00", "Patch_Title": "Hotfix"}]
        )
        pd.concat([patches_pdf, hotfix_pdf]).to_csv(tmp_path / "log.csv")
        (tmp_path / "history.csv").write_text(
            f"Negative_Ratio,Trend_Value\n0,0\n{history_max},{history_max}\n"
        )
        input_paths = (str(tmp_path / "history.csv"), str(tmp_path))
        return records(
            exchange.run_from_csv(
                spark, tiny_dir, *input_paths, output_dir, patch_files=patch_files_df
            )
        )

    before = run_pipeline(out, "2024-04-31", 90)
    after = run_pipeline(out, "2024-04-01", 10)

    assert_same_rows(after, run_pipeline(None, "2024-04-01", 10))
    old_row, new_row = (
        next(row for row in rows if row["entity_id"] == entity_id)
        for rows in (before, after)
    )
    assert (new_row["bad_dates"], new_row["hotfixes"]) == (
        old_row["bad_dates"] - 1,
        old_row["hotfixes"] + 1,
    )
    expected_commits = {
        "finance": 1,
        "trend_summary": 1,
        "review_summary": 2,
        "crisis_fit": 2,
        "master": 2,
        "risk_report": 2,
    }
    assert {
        name: len(list_commits(f"{out}/2024-04-03/{name}")) for name in expected_commits
    } == expected_commits


def test_run_from_csv_materializes_only_daily_trend_peaks(
    spark, messy_tables, tmp_path, out, monkeypatch
):
    input_dir = write_tables(tmp_path / "in", **messy_tables | {"patches": []})
    history_csv = tmp_path / "history.csv"
    pd.DataFrame(read_table(input_dir, "signal_history")).rename(
        columns=HISTORY_HEADERS
    ).to_csv(history_csv)
    daily, materialized = exchange.daily, {}
    monkeypatch.setattr(
        daily,
        "materialize",
        lambda df, name: materialized.setdefault(name, materialize(df, name)),
    )

    result_df = exchange.run_from_csv(
        spark, input_dir, str(history_csv), str(tmp_path / "no_logs"), out
    )

    expected_keys = sorted(
        set(
            sorted_tuples(run_spec_sql(input_dir, "trend_summary"), "entity_id", "date")
        )
    )
    assert (
        expected_keys
        and sorted_tuples(materialized["trend_summary"], "entity_id", "date")
        == expected_keys
    )
    common_columns = ["entity_id", "outcome", "risk_status"]
    assert_same_rows(
        result_df.select(common_columns),
        run_spec_sql(input_dir, "daily_risk_run").select(common_columns),
    )
    for table, job in (
        (daily.TREND_SUMMARY, "trend_summary"),
        (daily.MASTER, "master_dataset"),
    ):
        assert_same_rows(
            table.at(spark, f"{out}/{DEFAULT_RUN_DATE}").read(),
            run_spec_sql(input_dir, job),
        )


def read_history(spark, input_dir, path):
    datasets = exchange._CsvBackedDatasets(
        Landing(spark, input_dir),
        RunWindow(DEFAULT_RUN_DATE),
        str(path),
        input_dir,
        None,
    )
    return datasets.table("signal_history")


def test_single_history_file_is_read_by_multiple_tasks(spark, tiny_dir, tmp_path):
    path = tmp_path / "history [1] 5%.csv"
    lines = (f'"A, ""B""",{n},{n / 2}\r\n' for n in range(5000))
    path.write_text(
        '"Company, Inc",Trend_Value,Negative_Ratio\r\n' + "".join(lines), "utf-8-sig"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        history_df = read_history(spark, tiny_dir, path)
    assert sorted_tuples(history_df) == [(n / 2, n) for n in range(5000)]
    assert len(history_df.inputFiles()) > 2


def test_history_part_files_allow_different_columns_and_multiline_fields(
    spark, tiny_dir, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "Negative_Ratio,Trend_Value\n1,2\n\n3\n4,N/A\n5,6,surplus\n", "utf-8-sig"
    )
    (tmp_path / "b.csv").write_text(
        'Trend_Value,Note,Negative_Ratio\r\n8,"one\n0,0,0\nnote",7\r\n10,,9\r\n'
    )
    assert sorted_tuples(read_history(spark, tiny_dir, tmp_path)) == [
        (1, 2),
        (3, None),
        (4, None),
        (5, 6),
        (7, 8),
        (9, 10),
    ]
