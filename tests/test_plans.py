"""Physical plan checks that keep jobs efficient on large, skewed inputs."""

import contextlib
import io
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dipwatch.operators import crisis
from dipwatch.operators.series import BY_ENTITY
from dipwatch.operators.skew import salted_join
from dipwatch.plans import daily, evaluation, intake, steps, studies
from dipwatch.plans.datasets import load_archive_datasets, load_recent_datasets
from dipwatch.sources.csv_files import CsvFormat
from dipwatch.sources.store import TableSpec
from tests.support import session_settings, write_tables

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        yield


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "job",
    [
        daily.risk_report,
        intake.source_coverage,
        intake.dataset_slugs,
        steps.patch_table_extract,
        evaluation.fbeta_threshold,
        studies.patch_sentiment_shift,
        studies.patch_return_study,
        studies.approx_negative_hotspots,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, tiny_dir, job
):
    plan = explain_plan(job(spark, tiny_dir))
    assert not re.search(
        "Python|Pandas|MapInArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"Exchange SinglePartition.*\n(?!.*partial_)", plan)


def test_daily_run_scans_and_parses_each_large_source_once(spark, tiny_dir):
    plan = explain_plan(daily.risk_report(spark, tiny_dir))
    assert [
        len(find_table_scans(plan, table))
        for table in ("price_bars", "review_pages", "entities")
    ] == [1, 1, 0]
    for lang in ("en", "ko"):
        value_scan, fetch_scan = sorted(
            find_table_scans(plan, f"trend_{lang}"),
            key=lambda scan: f"{lang}_bug" not in scan,
        )
        assert "GreaterThanOrEqual(trend_date,2024-03-04)" in value_scan
        assert (
            "ReadSchema: struct<entity_id:bigint,fetched_at:timestamp_ntz>"
            in fetch_scan
        )
    assert (
        sum(
            "from_json(StructField(page" in line
            for line in plan.splitlines()
            if "Filter" in line[:200]
        )
        == 0
    )


def test_filters_and_projections_are_pushed_down(spark, tiny_dir):
    datasets = load_recent_datasets(spark, tiny_dir)
    (bars_scan,) = find_table_scans(explain_plan(datasets.finance), "price_bars")
    (pages_scan,) = find_table_scans(explain_plan(datasets.sentiment), "review_pages")
    (reviews_scan,) = find_table_scans(
        explain_plan(load_archive_datasets(spark, tiny_dir).sentiment), "reviews"
    )
    (coverage_scan,) = find_table_scans(
        explain_plan(intake.source_coverage(spark, tiny_dir)), "review_pages"
    )
    assert "GreaterThanOrEqual(bar_date,2024-02-23)" in bars_scan
    assert (
        "EqualTo(http_status,200)" in pages_scan
        and "In(lang, [english,korean])" in pages_scan
    )
    assert (
        "GreaterThanOrEqual(playtime,60)" in reviews_scan
        and "author_id" not in reviews_scan
    )
    assert "body" not in coverage_scan


@pytest.mark.parametrize("job", [studies.review_filter_funnel])
def test_reviews_are_partially_aggregated_before_shuffle(spark, tiny_dir, job):
    plan_above_scan = explain_plan(job(spark, tiny_dir)).split("/reviews.parquet")[0]
    assert "partial_count" in plan_above_scan.rsplit("Exchange", 1)[1]


def test_all_history_features_share_one_shuffle(spark, tiny_dir):
    assert explain_plan(evaluation.stack_score(spark, tiny_dir)).count("Exchange") == 1


def test_moving_averages_shuffle_once_and_skip_gap_windows_for_non_nullable_columns(
    spark, tiny_dir
):
    df = spark.range(100).selectExpr(
        "id % 7 AS entity_id", "id AS date", "nullif(id, 5) AS x", "id AS y"
    )
    nullable_plan, non_nullable_plan = (
        explain_plan(BY_ENTITY.with_moving_averages(df, {"ema": (column, 3)}))
        for column in "xy"
    )
    assert nullable_plan.count("Exchange") == non_nullable_plan.count("Exchange") == 1
    assert non_nullable_plan.count("Window [") < nullable_plan.count("Window [")
    assert "_gap" not in explain_plan(evaluation.stack_score(spark, tiny_dir))


def test_taxonomy_is_broadcast_only_when_small(spark, tiny_dir, monkeypatch):
    assert (
        explain_plan(daily.risk_report(spark, tiny_dir)).count("BroadcastExchange") == 1
    )
    monkeypatch.setattr("dipwatch.sources.landing.MAX_BROADCAST_BYTES", 10)
    assert (
        explain_plan(daily.risk_report(spark, tiny_dir)).count("BroadcastExchange") == 0
    )


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10MB"])
def test_salted_join_distributes_hot_key_across_partitions(spark, broadcast_up_to):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS k")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_up_to,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf):
        joined_df = salted_join(
            df, df.groupBy("k").agg(F.max("id").alias("top")), ["k"], "id"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.3 * 30_000 / 8


def test_hot_key_is_written_by_multiple_tasks(spark, out):
    df = spark.range(2400, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id % 20) AS k", "id"
    )
    table = TableSpec("files", "k bigint, id bigint", csv=CsvFormat(folder_per="k")).at(
        spark, out
    )
    assert (
        table.replace(df).read().exceptAll(df).isEmpty()
        and table.read().count() == 2400
    )
    tasks_by_key = {
        folder.name: {path.name[:10] for path in folder.glob("*.csv")}
        for folder in Path(out).rglob("k=*")
    }
    assert len(tasks_by_key["k=-1"]) >= 3
    assert sum(map(len, tasks_by_key.values())) < len(tasks_by_key) + 8


def test_reviews_skewed_by_game_and_day_are_distributed_across_tasks(spark, tmp_path):
    games = [
        {"entity_id": entity_id, "launch_date": "2024-03-01"}
        for entity_id in range(200)
    ]
    input_dir = write_tables(tmp_path, entities=games)
    spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS review_id",
        "IF(id % 2 = 0, 0, id % 200) AS entity_id",
        "'english' AS lang",
        "1709251200L AS timestamp_created",
        "60L AS playtime",
        "true AS voted_up",
    ).write.parquet(f"{input_dir}/reviews.parquet")
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, low_skew_threshold_conf):
        pdf = (
            steps.reviews_in_window(spark, input_dir)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert len(pdf) == 60_000
    assert pdf.task[pdf.entity_id == 0].value_counts(normalize=True).max() <= 0.5


def test_extrema_candidates_are_pruned_with_fractional_trend_values(spark):
    pairs_df = spark.range(60_000).selectExpr(
        "int(id % 30) AS month", "rand(1) AS negative_pct", "rand(2) AS trend_value"
    )
    assert crisis._find_extrema_candidates(pairs_df, last_month=29).count() < 20_000


def test_pages_of_games_without_target_dates_are_filtered_before_parsing(
    spark, tiny_dir
):
    plan_above_scan = explain_plan(
        load_recent_datasets(spark, tiny_dir).sentiment
    ).split("/review_pages.parquet")[0]
    assert "LeftSemi" in plan_above_scan.rsplit("from_json", 1)[1]
