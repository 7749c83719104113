"""Jobs cut a large input into more tasks than the session asks for, and give the same rows."""

import uuid
from pathlib import Path

import pytest

from dipwatch import sizing
from dipwatch.plans import daily, exchange
from dipwatch.sources import crowded
from dipwatch.sources.landing import Landing
from dipwatch.streaming.reviews import stream_event_sentiment
from tests.support import (
    assert_same_rows,
    session_settings,
    run_spec_sql,
    sorted_tuples,
)

N_PARTITIONS = 13
TWO_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_large(spark, messy_dir, monkeypatch):
    """Runs a job as if its tables filled ``N_PARTITIONS`` partitions, and checks that a stage had as many tasks."""

    def run(job, tables, growth=1):
        n_bytes = growth * Landing(spark, messy_dir).size(*tables)
        group = uuid.uuid4().hex
        monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
        monkeypatch.setattr(
            sizing, "INPUT_BYTES_PER_PARTITION", n_bytes // N_PARTITIONS + 1
        )
        spark.sparkContext.setJobGroup(group, job.__name__)
        with session_settings(spark, TWO_TASKS_CONF):
            rows = job(spark, messy_dir).toArrow()
        tracker = spark.sparkContext.statusTracker()
        stages = (
            stage
            for number in tracker.getJobIdsForGroup(group)
            for stage in tracker.getJobInfo(number).stageIds
        )
        assert N_PARTITIONS in {
            info.numTasks for info in map(tracker.getStageInfo, stages) if info
        }
        return rows

    return run


def test_partitions_follow_the_input_and_settings_are_restored(spark):
    before = spark.conf.getAll
    for n_partitions in (100, 600):
        n_bytes = n_partitions * sizing.INPUT_BYTES_PER_PARTITION
        with pytest.raises(OSError, match="simulated"), sizing.tasks_sized_for(
            spark, n_bytes
        ):
            assert spark.conf.get("spark.sql.shuffle.partitions") == str(n_partitions)
            raise OSError("simulated")
    assert spark.conf.getAll == before


def test_many_rows_that_compress_well_are_not_broadcast(spark, out, capsys):
    spark.range(1_000_000).selectExpr("id DIV 250 AS id").write.parquet(out)
    with sizing.tasks_sized_for(spark, 2 * sizing.SMALL_INPUT_BYTES):
        spark.range(10).join(spark.read.parquet(out), "id", "left_semi").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_a_large_export_reads_its_crowded_folder_back(as_large, messy_dir, monkeypatch):
    monkeypatch.setattr(crowded, "MAX_PLAIN_ENTRIES", 0)
    files = as_large(
        exchange.data_folder_export, daily.RUN_INPUT_TABLES, daily.RUN_EXPANSION_FACTOR
    ).to_pylist()
    written = [
        file for file in files if (file["kind"], file["status"]) == ("trend", "written")
    ]
    owners = sorted_tuples(run_spec_sql(messy_dir, "trend_summary"), "entity_id")
    assert written and all(
        file["n_rows"] == owners.count((file["entity_id"],)) for file in written
    )


def get_writer_task_ids(folder):
    return {path.name.split("-")[1] for path in Path(folder).rglob("part-*.parquet")}


def test_a_large_micro_batch_gets_more_tasks(spark, messy_dir, out, monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(
        sizing,
        "INPUT_BYTES_PER_PARTITION",
        Landing(spark, messy_dir).size("reviews") // N_PARTITIONS,
    )
    with session_settings(spark, TWO_TASKS_CONF):
        assert_same_rows(
            stream_event_sentiment(spark, messy_dir, out),
            run_spec_sql(messy_dir, "stream_event_sentiment"),
        )
    assert len(get_writer_task_ids(out)) >= N_PARTITIONS


def test_a_large_import_gets_more_tasks(spark, tmp_path, out, monkeypatch):
    content = "Date,Company,Volume\n" + "".join(
        f"2024/04/02,Company {n},0\n" for n in range(500)
    )
    (tmp_path / "Master_Dataset_A.csv").write_text(content)
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(
        sizing, "INPUT_BYTES_PER_PARTITION", len(content) // N_PARTITIONS
    )
    with session_settings(
        spark, {**TWO_TASKS_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert (
            sorted_tuples(
                exchange.import_master_files(spark, str(tmp_path), out), "log_volume"
            )
            == [(0,)] * 500
        )
    assert len(get_writer_task_ids(f"{out}/imported_features")) >= N_PARTITIONS


def test_a_large_trend_summary_gets_more_tasks(as_large, messy_dir):
    summary = as_large(
        daily.trend_summary,
        ("entities", "trend_en", "trend_ko"),
        daily.SUMMARY_EXPANSION_FACTOR,
    )
    assert_same_rows(summary, run_spec_sql(messy_dir, "trend_summary"))
