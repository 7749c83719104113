"""Tests for reading external CSV files, checked against Python's csv module. All malformed files are synthetic."""

import csv
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.errors import MissingInputError, RejectedRecordError, SchemaMismatchError
from dipwatch.functions.dates import parse_foreign_date
from dipwatch.functions.numeric import parse_number, parse_whole_number
from dipwatch.sources import foreign_csv
from dipwatch.sources.dated_records import DatedRecords
from dipwatch.sources.foreign_csv import CsvFiles
from tests.support import make_df, session_settings, sorted_tuples

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16k"}


def write(path, header, rows, encoding="utf-8", **dialect):
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, **dialect).writerows([header, *rows])


def parse_texts(spark, parser, texts):
    return dict(
        make_df(spark, "text string", zip(texts))
        .select("text", parser(F.col("text")))
        .collect()
    )


def test_parses_spreadsheet_and_dataframe_date_formats(spark):
    valid_dates = [
        "2024-04-02",
        "2024/04/02",
        " 2024/4/2 ",
        "2024.04.02",
        "2024. 4. 2.",
        "20240402",
        "2024-4-2",
        "2 Apr 2024",
        "April 2, 2024",
        "4/2/2024",
        "2024-04-02 00:00:00",
        "2024-04-02T23:59:59.5Z",
        "2024-04-02 00:00:00+09:00",
        "4/2/2024 3:04 PM",
    ]
    invalid_dates = [
        None,
        "",
        "2024",
        "2024-04",
        "2024/06/31",
        "2024/04-02",
        "0000/04/02",
        "2024-04-02 25:00",
        "45384",
    ]
    expected = dict.fromkeys(valid_dates, date(2024, 4, 2)) | dict.fromkeys(
        invalid_dates
    )
    assert parse_texts(spark, parse_foreign_date, expected) == expected


def test_parses_only_finite_decimal_numbers(spark):
    expected_floats = {" -1.5 ": -1.5, "1E3": 1000.0, ".5": 0.5, "7.": 7.0}
    expected_floats |= dict.fromkeys(
        [None, "", "1,234", "12%", "5d", "0x1p3", "inf", "NaN", "1e999"]
    )
    assert parse_texts(spark, parse_number, expected_floats) == expected_floats
    expected_integers = {
        "9007199254740993": 2**53 + 1,
        "12.0": 12,
        "1e3": 1000,
        "12.5": None,
        "1e30": None,
    }
    assert (
        parse_texts(spark, parse_whole_number, expected_integers) == expected_integers
    )


@pytest.mark.parametrize("max_broadcast_files", [100, 0])
def test_preserves_record_order_for_mixed_file_layouts(
    spark, monkeypatch, tmp_path, max_broadcast_files
):
    monkeypatch.setattr(foreign_csv, "MAX_BROADCAST_FILES", max_broadcast_files)
    rng, expected = random.Random(1), []
    layouts = {
        "large : plain.csv": (["A", "x", 'B, "b"'], 'a ,"#\\한', 3000, {}),
        "large+breaks 100%.csv": (
            ['B, "b"', "A"],
            'a ,"\n',
            3000,
            {"lineterminator": "\n"},
        ),
        "small [1] 별.csv": (
            ["", "A", "A", 'B, "b"'],
            'a,"\n',
            30,
            {"encoding": "utf-8-sig", "quoting": csv.QUOTE_ALL},
        ),
        "without: b.csv": (["x", "A"], "ab", 30, {"encoding": "utf-8-sig"}),
        "zero records.csv": (["A"], "a", 0, {}),
    }
    for name, (header, alphabet, n_rows, write_options) in layouts.items():
        rows = [
            [
                "".join(rng.choices(alphabet, k=rng.randrange(6))).strip(" ")
                for _ in header
            ]
            for _ in range(n_rows)
        ]
        write(tmp_path / name, header, rows, **write_options)
        row_dicts = (dict(zip(header[::-1], row[::-1])) for row in rows)
        expected += [
            (name, row["A"] or None, row.get('B, "b"', "absent") or None)
            for row in row_dicts
        ]
    (tmp_path / "notes.txt").write_text("A\nnot matched\n")

    with session_settings(spark, SMALL_SPLITS_CONF):
        csv_files = CsvFiles(spark, str(tmp_path), "*.csv")
        records_df = csv_files.records(
            {"a": "A", "b": 'B, "b"'}, {"b": "absent"}
        ).withColumn("task", F.spark_partition_id())
        rows = sorted(records_df.collect(), key=lambda row: row[:2])

    assert [(row.file_name, row.a, row.b) for row in rows] == expected
    assert sorted_tuples(csv_files.listing, "file_name", "header") == [
        (name, layout[0]) for name, layout in layouts.items()
    ]
    task_counts = [
        len({row.task for row in rows if row.file_name == name}) for name in layouts
    ]
    assert task_counts[0] > 1 and task_counts[1:] == [1, 1, 1, 0]


def test_typed_read_splits_large_file_across_tasks(spark, tmp_path):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(4000)]
    write(
        tmp_path / "a.csv",
        ["x", "Note", "Day"],
        [("N/A", 'say "hi"', f"{day:%Y/%m/%d}") for day in days],
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = CsvFiles(spark, str(tmp_path / "a.csv")).read(
            StructType.fromDDL("day date, x double"), {"day": "Day"}
        )
        rows = sorted_tuples(df.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in rows] == [(day, None) for day in days]
    assert len({partition_id for *_, partition_id in rows}) > 4


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        ("", MissingInputError, "no CSV file"),
        ("day\n2024-01-01\n", SchemaMismatchError, "a.csv lacks n"),
        (
            '"two\nlines",day,n\n,2024-01-01,1\n',
            SchemaMismatchError,
            "a.csv lacks day, n",
        ),
        ("day,n\n2024-01-01,many\n", Exception, "many"),
        ("day,n\n2024-01-01,1,234\n", Exception, "Surplus cell '234' in a.csv"),
        (
            'day,n,note\n2024-01-01,1,"open\n2024-01-02,2,\n',
            RejectedRecordError,
            "a.csv has a quote",
        ),
        ("day,n\nsoon,1\n", Exception, "Unreadable day 'soon'"),
    ],
)
def test_typed_read_raises_on_invalid_input(spark, tmp_path, content, error, message):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(error, match=message):
        CsvFiles(spark, str(tmp_path)).read(
            StructType.fromDDL("day date, n int")
        ).collect()


def test_reports_validation_errors_with_record_numbers_across_splits(spark, tmp_path):
    rows = [[date(2000, 1, 1) + timedelta(n), n] for n in range(5000)]
    rows[0][0], rows[2500][1], rows[2501][1], rows[4000][0], rows[4999][0] = (
        "",
        "1,5",
        "NaN",
        rows[7][0],
        "2013/02/30",
    )
    write(tmp_path / "a.csv", ["Date", "x"], rows)
    write(
        tmp_path / "b.csv",
        ["Date"],
        [["2024/04/02"], ["2024/04/03", ""], ["2024/04/04", "more"]],
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        records = DatedRecords.read(
            CsvFiles(spark, str(tmp_path)), "x double", {"date": "Date"}
        )
    assert records.rows.select("place.split").distinct().count() > 3
    assert sorted_tuples(records.problems()) == [
        ("a.csv", 1, "Date", None, "missing_date"),
        ("a.csv", 2501, "x", "1,5", "unreadable_value"),
        ("a.csv", 4001, "Date", "2000-01-08", "repeated_date"),
        ("a.csv", 5000, "Date", "2013/02/30", "unreadable_date"),
        ("b.csv", None, "x", None, "absent_column"),
        ("b.csv", 3, None, "more", "surplus_cell"),
    ]
    assert sorted_tuples(records.dated.where("file_name = 'b.csv'"), "date_text") == [
        ("2024/04/02",),
        ("2024/04/03",),
    ]
    assert sorted_tuples(records.standing().where("date = '2000-01-08'"), "x") == [
        (4000,)
    ]
