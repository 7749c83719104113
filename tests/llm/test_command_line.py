"""Tests for the corpus jobs CLI."""

import pytest

from dipwatch.llm.__main__ import JOBS, main
from tests.support import assert_same_rows, run_spec_sql


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_save_writes_full_result(spark, monkeypatch, tiny_dir, out):
    monkeypatch.setattr("dipwatch.cli.build_session", lambda: spark)
    assert main(["exact_duplicate_groups", tiny_dir, "--save", out]) == 0
    assert_same_rows(
        spark.read.parquet(out), run_spec_sql(tiny_dir, "exact_duplicate_groups")
    )
