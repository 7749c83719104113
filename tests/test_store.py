"""Tests for stored tables, CSV files, snapshots and scratch directories."""

import csv
import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.errors import DipwatchError, MissingInputError
from dipwatch.runtime import scratch_dir
from dipwatch.sources.csv_files import CsvFormat
from dipwatch.sources.snapshots import read_latest_snapshot
from dipwatch.sources.store import TableSpec
from tests.support import crash_at_commit, make_df, sorted_tuples

COUNTS = TableSpec("counts", "k int, n bigint", key=("k",))


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, COUNTS.schema, rows)


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_missing_table_reads_as_empty_and_raises_when_required(spark, out):
    table = COUNTS.at(spark, out)
    assert (
        table.exists(),
        sorted_tuples(table.read()),
        table.superseded_folders(),
    ) == (False, [], [])
    with pytest.raises(MissingInputError, match=out):
        table.require()


@pytest.mark.parametrize("layout", [None, CsvFormat(), CsvFormat(folder_per="k")])
def test_upsert_replaces_all_rows_for_matching_keys_and_preserves_others(
    spark, tmp_path, counts, layout
):
    table = replace(COUNTS, csv=layout).at(spark, str(tmp_path / "odd [name] {x}"))
    table.upsert(counts((1, 10), (1, 11), (2, 20), (3, 30)))
    assert sorted_tuples(table.upsert(counts((1, 12), (4, 40))).read()) == [
        (1, 12),
        (4, 40),
    ]
    table.upsert(counts((3, 31), (4, 41), (4, 41)))
    table.upsert(counts())
    assert sorted_tuples(table.read()) == [(1, 12), (2, 20), (3, 31), (4, 41), (4, 41)]


def test_merge_is_atomic_and_idempotent(spark, out, counts):
    table = COUNTS.at(spark, out)
    table.merge(counts((1, 1), (1, 1), (2, 5)), add_up, "load-1")
    with crash_at_commit("counts"):
        table.merge(counts((1, 10)), add_up, "load-11")
    assert sorted_tuples(table.read()) == [(1, 2), (2, 5)]
    for _ in range(2):
        table.merge(counts((1, 10)), add_up, "load-11")
    assert sorted_tuples(table.read()) == [(1, 12), (2, 5)]


def test_compaction_merges_changes_and_retains_superseded_folders(spark, out, counts):
    table = replace(COUNTS, max_changes=2, keep="n > 0").at(spark, out)
    for rows in ([(1, 1), (2, 2)], [(1, 0)], [(3, 3)]):
        table.upsert(counts(*rows))
    assert (sorted_tuples(table.read()), len(table.live_folders())) == (
        [(2, 2), (3, 3)],
        3,
    )
    table.upsert(counts((2, 0), (1, 7)))
    assert (sorted_tuples(table.read()), len(table.live_folders())) == (
        [(1, 7), (3, 3)],
        1,
    )
    assert [os.path.isdir(folder) for folder in table.superseded_folders()] == [
        True
    ] * 4


def test_small_changes_are_compacted_without_rewriting_large_base(spark, out, counts):
    table = replace(COUNTS, max_changes=2, keep="n != 0").at(spark, out)
    base = table.replace(
        spark.range(100_000).selectExpr("id AS k", "xxhash64(id) AS n")
    )
    for row in [(0, 5), (1, 0), (0, 6), (2, 7), (-1, 8), (2, 9)]:
        table.upsert(counts(row))
    assert table.live_folders()[0] == base.folder and len(table.live_folders()) == 3
    assert (sorted_tuples(table.read().where("k < 3")), table.read().count()) == (
        [(-1, 8), (0, 6), (2, 9)],
        100_000,
    )
    assert len(table.superseded_folders()) == 6


def test_compaction_preserves_appended_duplicates(spark, out, counts):
    table = replace(COUNTS, key=(), max_changes=1).at(spark, out)
    for batch_id in (0, 1, 2, 3, 1):
        table.append(counts((1, 1)), f"batch-{batch_id}")
    assert (sorted_tuples(table.read()), len(table.live_folders())) == ([(1, 1)] * 4, 2)


def test_read_prunes_month_partitions(spark, out):
    table = TableSpec("days", "day date", month_of="day").at(spark, out)
    table.replace(
        make_df(spark, "day date", [(date(2024, 1, 31),), (date(2024, 2, 1),)])
    )
    for january_file in Path(out).rglob("month=2024-01-01/*.parquet"):
        january_file.write_text("made-up damage that fails any read of this file")
    assert sorted_tuples(table.read([date(2024, 2, 1)])) == [(date(2024, 2, 1),)]
    assert sorted_tuples(table.read([])) == []


def test_merge_handles_min_and_max_dates(spark, out):
    table = TableSpec("days", "day date", key=("day",), month_of="day").at(spark, out)
    for _ in range(2):
        table.merge(
            make_df(spark, "day date", [(date.min,), (date.max,)]),
            lambda rows: rows.distinct(),
        )
    assert sorted_tuples(table.read()) == [(date.min,), (date.max,)]


def test_rejects_invalid_write_mode_or_label(spark, out, counts):
    with pytest.raises(ValueError, match="has a key"):
        COUNTS.at(spark, out).append(counts())
    with pytest.raises(ValueError, match="has no key"):
        replace(COUNTS, key=()).at(spark, out).upsert(counts())
    with pytest.raises(ValueError, match="label"):
        COUNTS.at(spark, out).upsert(counts(), "../x")


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text('",\\\r\n\t #a한🛠\ufeff', min_size=1), min_size=20, max_size=60)
)
@example(['"', '""', "\\", 'a\\"', "\r", "\r\n", " ", "#", '\x00"', "x" * 3_000_000])
def test_csv_round_trips_arbitrary_text(spark, texts):
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    table = TableSpec("texts", "a string, id int, b string", csv=CsvFormat()).at(
        spark, scratch_dir(spark, "texts")
    )
    assert sorted_tuples(
        table.replace(make_df(spark, table.spec.schema, rows)).read()
    ) == sorted(rows)


def test_csv_output_is_readable_by_standard_parser(spark, out):
    df = make_df(spark, "title string, n int", [('say "hi",\nC:\\', 1)])
    CsvFormat({"title": "Title"}).write(df, df.columns, out)
    (path,) = Path(out).glob("*.csv")
    assert path.read_bytes() == b'\xef\xbb\xbfTitle,n\n"say ""hi"",\nC:\\",1\n'
    with path.open(encoding="utf-8-sig", newline="") as handle:
        assert list(csv.DictReader(handle)) == [{"Title": 'say "hi",\nC:\\', "n": "1"}]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_spreadsheet_exported_csv(spark, tmp_path, line_end):
    lines = ["\ufeffx,name", "1.5,별", ",N/A", 'NaN,"a ""b"""', "N/A,none", ""]
    (tmp_path / "Master_Dataset_A.csv").write_bytes(line_end.join(lines).encode())
    df = read_latest_snapshot(spark, str(tmp_path), "x double, name string")
    assert sorted_tuples(df, "x", "name") == [
        (None, None),
        (None, 'a "b"'),
        (None, "none"),
        (1.5, "별"),
    ]


@pytest.mark.parametrize(
    "content", ["n,k\n1,2\n", "k,count\n1,2\n", "k\n1\n", "k,n\n1,many\n"]
)
def test_csv_read_rejects_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "wrong.csv").write_text(content)
    with pytest.raises(Exception, match="wrong.csv"):
        CsvFormat().read(
            spark, StructType.fromDDL(COUNTS.schema), str(tmp_path)
        ).collect()


def test_latest_snapshot_is_selected_by_mtime_then_greatest_name(spark, tmp_path):
    def write_snapshot(name, value, mtime):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"n\n{value}\n")
        os.utime(tmp_path / name, (mtime, mtime))

    write_snapshot("notes.csv", 0, 9000)
    with pytest.raises(MissingInputError, match="Master_Dataset_"):
        read_latest_snapshot(spark, str(tmp_path), "n int")
    write_snapshot("Master_Dataset_A.csv", 1, 2000)
    write_snapshot("Master_Dataset_Z.csv", 2, 1000)
    assert sorted_tuples(read_latest_snapshot(spark, str(tmp_path), "n int")) == [
        ("Master_Dataset_A", 1)
    ]
    write_snapshot("Master_Dataset_B/part-0.csv", 3, 500)
    write_snapshot("Master_Dataset_B/part-1.csv", 4, 2000)
    assert sorted_tuples(read_latest_snapshot(spark, str(tmp_path), "n int"), "n") == [
        (3,),
        (4,),
    ]


def test_scratch_dir_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_dir(configured_session, "x").startswith("hdfs:///shared/dipwatch/x-")
    with pytest.raises(DipwatchError, match="spark.checkpoint.dir"):
        scratch_dir(make_cluster_session({}), "x")


def test_scratch_dir_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "x").startswith(
        str(tmp_path)
    )
