"""Tests that persistent tables reach the same state when loads are split, reordered, repeated or interrupted."""

from datetime import date, datetime
from pathlib import Path

import pytest

from dipwatch.plans import upkeep
from dipwatch.sources.landing import Landing
from tests import brute_force
from tests.support import (
    COLUMNS,
    assert_same_rows,
    list_commits,
    crash_at_commit,
    read_table,
    records,
    run_spec_sql,
    sorted_tuples,
    write_tables,
)

LATE_TABLES = ("price_bars", "reviews", "trend_en", "trend_ko", "trend_phrases")


@pytest.mark.parametrize(
    "job, table",
    [
        (upkeep.price_bars_upsert, upkeep.BARS),
        (upkeep.trend_store_upsert, upkeep.TREND_DAYS),
        (upkeep.review_archive_merge, upkeep.REVIEW_ARCHIVE),
        (upkeep.finance_daily_refresh, upkeep.FINANCE_HISTORY),
    ],
)
def test_job_reruns_are_idempotent_after_crash(spark, messy_dir, out, job, table):
    with crash_at_commit(table.name, skip=1):
        job(spark, messy_dir, out)
    assert table.at(spark, out).read().count() > 0
    for _ in range(2):
        assert_same_rows(
            job(spark, messy_dir, out), run_spec_sql(messy_dir, job.__name__)
        )


def test_price_bar_upsert_is_independent_of_load_order(spark, messy_dir, out):
    bars_table = upkeep.BARS.at(spark, out)
    for load in reversed(
        Landing(spark, messy_dir).loads(
            date(2024, 3, 1), date(2024, 3, 20), date(2024, 4, 2)
        )
    ):
        upkeep.merge_bars(bars_table, load.table("price_bars"))
    assert_same_rows(bars_table.read(), run_spec_sql(messy_dir, "price_bars_upsert"))


def test_older_finance_run_does_not_overwrite_newer_run(spark, messy_dir, out):
    refreshed_df = upkeep.finance_daily_refresh(
        spark, messy_dir, out, upkeep.DEFAULT_RUN_DATES[::-1] * 2
    )
    assert_same_rows(refreshed_df, run_spec_sql(messy_dir, "finance_daily_refresh"))
    assert len(list_commits(out)) == 3


def test_review_pages_merge_across_multiple_loads(
    spark, messy_dir, messy_tables, tmp_path, out
):
    for load_index in (1, 0):
        pages = messy_tables["review_pages"][load_index::2]
        input_dir = write_tables(
            tmp_path / str(load_index),
            reviews=messy_tables["reviews"],
            review_pages=pages,
        )
        merged_df = upkeep.review_archive_merge(spark, input_dir, out)
    assert_same_rows(merged_df, run_spec_sql(messy_dir, "review_archive_merge"))


@pytest.mark.parametrize("tables", ["messy_dir", "sample_dir"])
def test_patch_log_merge_matches_brute_force_reference(spark, request, tables, out):
    input_dir = request.getfixturevalue(tables)
    with crash_at_commit("patch_log", skip=1):
        upkeep.patch_log_merge(spark, input_dir, out)
    for _ in range(2):
        assert_same_rows(
            upkeep.patch_log_merge(spark, input_dir, out),
            list(brute_force.merged_patch_log(input_dir)),
        )
    rows = [
        *read_table(input_dir, "patches"),
        *brute_force.parse_page_builds(input_dir),
    ]
    n_blank_ids = sum(not (row["build_id"] or "").strip() for row in rows)
    assert upkeep.BUILD_QUARANTINE.at(spark, out).read().count() == n_blank_ids > 0


def copy_without_late_rows(source_dir, target_dir):
    tables = {name: read_table(source_dir, name) for name in COLUMNS}
    for name in LATE_TABLES:
        arrival_col = "landed_at" if name == "reviews" else "fetched_at"
        tables[name] = [
            row for row in tables[name] if row[arrival_col] < datetime(2024, 3, 25)
        ]
    return write_tables(target_dir, **tables)
