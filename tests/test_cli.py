"""Tests for the command-line interface."""

from datetime import date

import pytest

from dipwatch.cli import build_parser, discover_jobs, main
from tests.support import sorted_tuples


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
    assert "merge_bars" not in discover_jobs()


def test_parses_date_arguments():
    options = build_parser().parse_args(
        ["price_bars_upsert", "in", "--cutoffs", "2024-01-01", "2024-02-01"]
    )
    assert options.cutoffs == [date(2024, 1, 1), date(2024, 2, 1)]


@pytest.mark.parametrize(
    "command",
    [
        "price_bar_audit in --run-date 2024-01-01",
        "predict_from_master in",
        "daily_risk_run in",
    ],
)
def test_rejects_unsupported_or_missing_option(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("dipwatch.cli.build_session", lambda: spark)
    return lambda *args: main(args)


def test_save_option_writes_full_result(spark, run, tiny_dir, out):
    assert (
        run("finance_features", tiny_dir, "--run-date", "2024-02-29", "--save", out)
        == 0
    )
    assert max(sorted_tuples(spark.read.parquet(out), "date")) == (date(2024, 2, 29),)


def test_missing_input_prints_error_and_exits_nonzero(run, tmp_path, capsys):
    assert run("entity_validation", str(tmp_path)) == 1
    assert "The input table entities is absent" in capsys.readouterr().err
