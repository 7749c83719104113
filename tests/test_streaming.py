"""Streams end in the same tables wherever their batches are cut, and wherever they crash."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from dipwatch.operators.skew import build_data_skipping_filter
from dipwatch.plans.datasets import history
from dipwatch.plans.intake import PAGE_QUARANTINE, PAGE_REVIEWS
from dipwatch.streaming import alerts, reviews, signals
from tests.support import (
    assert_same_rows,
    list_commits,
    crash_at_commit,
    make_df,
    append_table_file,
    run_spec_sql,
    sorted_tuples,
    write_tables,
)

# Each job with the tables it streams, and the tables whose writes it must survive failing.
STREAM_CASES = [
    (reviews.stream_review_pages, ["review_pages"], ["ledger"]),
    (reviews.stream_daily_review_votes, ["reviews"], ["late_reviews"]),
    (reviews.stream_event_sentiment, ["reviews", "patches"], ["review_days"]),
    (reviews.stream_review_upsert, ["reviews"], ["live_scores", "standing_reviews"]),
    (reviews.stream_negative_surge, ["reviews"], ["surges"]),
    (signals.stream_price_features, ["price_bars"], ["latest_prices", "bars"]),
    (signals.stream_trend_peak, ["trend_en", "trend_ko"], ["trend_peaks"]),
    (signals.stream_hotfix_bursts, ["patches"], ["bursts"]),
]


@pytest.mark.parametrize(
    "job, sources, crashes",
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_any_batches_with_crashes_between(
    spark, messy_dir, messy_tables, tmp_path, out, job, sources, crashes
):
    folder = write_tables(tmp_path / "in", entities=messy_tables["entities"])

    def land_part(part):
        for name in sources:
            append_table_file(folder, name, messy_tables[name][part::4])

    land_part(0)
    job(spark, folder, out)
    land_part(1)
    for table in crashes:
        with crash_at_commit(table):
            job(spark, folder, out)
    with crash_at_commit(crashes[-1], after=True):
        job(spark, folder, out)
    land_part(2)
    land_part(3)
    assert_same_rows(
        job(spark, folder, out, files_per_batch=1),
        run_spec_sql(messy_dir, job.__name__),
    )
    written = list_commits(out)
    job(spark, folder, out)
    assert list_commits(out) == written


def test_streamed_pages_give_the_same_reviews_as_a_batch(spark, messy_dir, out):
    ledger = reviews.stream_review_pages(spark, messy_dir, out)
    kept, rejected = (
        spec.at(spark, f"{out}/review_pages").read()
        for spec in (PAGE_REVIEWS, PAGE_QUARANTINE)
    )
    assert_same_rows(kept, run_spec_sql(messy_dir, "review_pages_ingest"))
    failed = ledger.where("status IN ('http_error', 'malformed')")
    assert sorted_tuples(
        rejected.where("item_no IS NULL"), "page_id", "reason"
    ) == sorted_tuples(failed, "page_id", "status")


def make_review(review_id, voted_up, landed_at=datetime(2024, 3, 1), entity_id=1):
    return review_id, entity_id, None, "english", 1_709_251_200, 60, voted_up, landed_at


def test_a_review_is_late_only_beyond_72_hours(spark, tmp_path, out):
    rows = [
        make_review(1, True, datetime(2024, 3, 4)),
        make_review(2, True, datetime(2024, 3, 4, microsecond=1)),
    ]
    folder = write_tables(tmp_path / "in", entities=[{"entity_id": 1}], reviews=rows)
    assert sorted_tuples(
        reviews.stream_daily_review_votes(spark, folder, out), "total_votes"
    ) == [(1,)]
    assert sorted_tuples(
        reviews.LATE_REVIEWS.at(spark, f"{out}/daily_review_votes").read(), "review_id"
    ) == [(2,)]


def test_a_patch_log_that_appears_later_opens_earlier_days(spark, tmp_path, out):
    folder = write_tables(
        tmp_path / "in", entities=[{"entity_id": 1}], reviews=[make_review(1, False)]
    )
    assert reviews.stream_event_sentiment(spark, folder, out).isEmpty()
    append_table_file(
        folder,
        "patches",
        [{"entity_id": 1, "patch_date": "2024-03-04", "patch_time": "00:00"}],
    )
    assert sorted_tuples(
        reviews.stream_event_sentiment(spark, folder, out), "date", "total_votes"
    ) == [(date(2024, 3, 1), 1)]


def test_late_praise_withdraws_a_surge(spark, tmp_path, out):
    append_table_file(tmp_path, "reviews", [make_review(n, n < 5) for n in range(10)])
    assert reviews.stream_negative_surge(spark, str(tmp_path), out).count() == 4
    append_table_file(tmp_path, "reviews", [make_review(10, True)])
    assert reviews.stream_negative_surge(spark, str(tmp_path), out).isEmpty()


def test_a_file_with_an_old_modification_time_is_not_skipped(spark, tmp_path, out):
    append_table_file(tmp_path, "reviews", [make_review(1, True)])
    reviews.stream_review_upsert(spark, str(tmp_path), out)
    append_table_file(tmp_path, "reviews", [make_review(2, True)])
    os.utime(tmp_path / "reviews.parquet" / "part-0001.parquet", (1e9, 1e9))
    assert sorted_tuples(
        reviews.stream_review_upsert(spark, str(tmp_path), out), "n_reviews"
    ) == [(2,)]


def test_a_game_whose_only_review_moves_away_has_no_score(spark, tmp_path, out):
    append_table_file(tmp_path, "reviews", [make_review(1, True)])
    reviews.stream_review_upsert(spark, str(tmp_path), out)
    append_table_file(
        tmp_path, "reviews", [make_review(1, False, datetime(2024, 3, 2), entity_id=2)]
    )
    assert sorted_tuples(reviews.stream_review_upsert(spark, str(tmp_path), out)) == [
        (2, 1, 1, 1.0, 1)
    ]


def test_alerts_carry_their_series_over_batches_and_crashes(
    spark, messy_dir, messy_tables, tmp_path, out
):
    folder = write_tables(tmp_path / "in", model_bundles=messy_tables["model_bundles"])
    rows = sorted(messy_tables["signal_history"], key=lambda row: row[2])
    append_table_file(folder, "signal_history", rows[:300])
    alerts.stream_risk_status(
        spark, folder, out, fit=history(spark, messy_dir).crisis_fit
    )
    crashes = [("alerts", False), ("tails", False), ("tails", True)]
    for part, (table, after) in zip(
        (rows[300:310], rows[310:800], rows[800:]), crashes, strict=True
    ):
        append_table_file(folder, "signal_history", part[::-1])
        with crash_at_commit(table, after=after):
            alerts.stream_risk_status(spark, folder, out)
        alerts.stream_risk_status(spark, folder, out)
    straggler = (0, "Acme", date(2020, 1, 1), 1.0, 1, 1.0, 1.0, 0, 1.0)
    append_table_file(folder, "signal_history", [straggler])
    assert_same_rows(
        alerts.stream_risk_status(spark, folder, out),
        run_spec_sql(messy_dir, "stream_risk_status"),
    )
    assert sorted_tuples(
        alerts.OUT_OF_ORDER.at(spark, f"{out}/risk_status").read()
    ) == [straggler]


def test_waiting_files_are_scored_in_date_order(
    spark, messy_dir, messy_tables, tmp_path, out
):
    folder = write_tables(tmp_path / "in", model_bundles=messy_tables["model_bundles"])
    rows = sorted(messy_tables["signal_history"], key=lambda row: row[2])
    append_table_file(folder, "signal_history", rows[500:])
    os.utime(Path(folder, "signal_history.parquet", "part-0000.parquet"), (1e9, 1e9))
    append_table_file(folder, "signal_history", rows[:500])
    found = alerts.stream_risk_status(spark, folder, out, files_per_batch=1)
    assert_same_rows(found, run_spec_sql(messy_dir, "stream_risk_status"))


def test_new_and_repeated_bars_need_none_of_the_older_ones(spark, tmp_path, out):
    def bar(month, day, fetched_on):
        return (
            "T",
            date(2024, month, day),
            100.0 + day * day % 17,
            day,
            datetime(2024, 3, fetched_on),
        )

    append_table_file(
        tmp_path,
        "price_bars",
        [bar(month, day, 1) for month in (1, 2) for day in range(1, 20)],
    )
    signals.stream_price_features(spark, str(tmp_path), out)
    for january_file in Path(out).rglob("month=2024-01-01/*.parquet"):
        january_file.write_text("made-up damage that fails any read of this file")
    append_table_file(tmp_path, "price_bars", [bar(2, day, 2) for day in (16, 19, 22)])
    found = signals.stream_price_features(spark, str(tmp_path), out)
    assert_same_rows(found, run_spec_sql(tmp_path, "stream_price_features"))


def test_a_few_ranges_cover_new_ids_and_stragglers_and_little_else(spark):
    ids = make_df(
        spark,
        "id bigint",
        [(value,) for value in (-(2**63), 17, 90_000, *range(99_900, 100_000))],
    )
    assert (
        spark.range(100_000).where(build_data_skipping_filter(ids, "id")).count() == 102
    )
    assert ids.where(build_data_skipping_filter(ids.where("false"), "id")).isEmpty()
