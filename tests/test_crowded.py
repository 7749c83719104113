"""Tests for directories with many small files. All edge-case and corrupt files are synthetic."""

import gzip
from pathlib import Path

import pytest

from dipwatch import sizing
from dipwatch.plans import intake
from dipwatch.plans.folder_merge import merge_data_folder
from dipwatch.sources import crowded, csv_files, foreign_csv
from dipwatch.sources.dated_records import add_record_numbers
from dipwatch.sources.foreign_csv import CsvFiles
from tests.support import sorted_tuples, write_tables


def test_small_files_in_large_directory_are_listed_and_read_in_tasks(spark, tmp_path):
    expected = sorted(
        (f"a_{n}.csv", str(n)) for n in range(crowded.MAX_PLAIN_ENTRIES + 1)
    )
    for name, value in expected:
        (tmp_path / name).write_text(f"N\n{value}\n")
    records_df = CsvFiles(spark, str(tmp_path), "{a_,b_}*.csv").records({"n": "N"})
    assert sorted_tuples(records_df, "file_name", "n") == expected
    assert not [path for path in records_df.inputFiles() if path.endswith(".csv")]


def test_large_directory_reader_matches_default_reader(spark, tmp_path, monkeypatch):
    contents = {
        "plain + 100% 별.csv": '\ufeffA,B\n1,2\n\n  \n a , b \n,\n"",x\n#3\n4,5,6,7\na\uffffb,\ufffe1'.encode(),
        "quotes.csv": b'\n\n"B",A\n"x,""y""",a\\\n"1"2,z\na"b,c\n "d",e\n',
        "breaks.csv": b'A,B\n"one\n\ntwo",2\n"a\r\nb","c\rd"\n',
        "windows: breaks.csv": b'A,B\r\n"one\r\ntwo",2\r\n"a\nb",3\r\n',
        "returns.csv": b"A,B\r1,2\r3,4",
        "unclosed.csv": b'A,B\n1,2\n3,"open\n4,5\n',
        "latin.csv": b"A,B\ncaf\xe9,1\n",
        "wide.csv": "A,B\n1,2\n".encode("utf-16-le"),
        "header only.csv": b"A,B",
        "large [1].csv": b"B,A\n" + b"1,2\n" * 100,
        "large breaks.csv": b"B,A\n" + b'"1\n",2\n' * 100,
        "packed.csv.gz": gzip.compress(b"A,B\n8,9\n"),
        "empty.csv": b"",
        **dict.fromkeys(("_skipped.csv", ".hidden.csv", "notes.txt"), b"A,B\n0,0\n"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "reports.csv").mkdir()

    def read_directory():
        source = CsvFiles(spark, str(tmp_path), "*.[cC]sv*")
        df = source.records({"a": "A", "b": "B"}).checkpoint()
        return sorted_tuples(source.listing.drop("stored_name")), sorted_tuples(
            add_record_numbers(df, df)
        )

    listing, records = read_directory()
    monkeypatch.setattr(crowded, "MAX_PLAIN_ENTRIES", 0)
    monkeypatch.setattr(foreign_csv, "MAX_OPENED_BYTES", 200)
    large_dir_listing, large_dir_records = read_directory()
    assert large_dir_listing == listing and len(listing) == 12
    assert large_dir_records == records


def test_merge_bypasses_spark_reader_for_large_directory(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "data"
    history_path = tmp_path / "history.csv"
    data_dir.mkdir()
    history_path.write_text("Negative_Ratio,Trend_Value\n10,5\n50,30\n90,80\n")
    (data_dir / "finance_Acme.csv").write_text(
        "Date,Close,Volume,Company,Window_Start,Daily_Return,Volatility_7D\n2024/04/02,9.5,7,Acme,2024-03-04,0,0\n"
    )
    (data_dir / "steam_sentiment_summary_5.csv").write_text(
        "date,negative_ratio\n2024-04-02,0.25\n"
    )
    (data_dir / "pytrend_summary_Orb.csv").write_text(
        "date,category,value\n2024-04-02,bug,40\n"
    )
    (data_dir / "Orb_Patches.csv").write_text(
        'Date,Patch_Title\n2 April 2024,"A\nhotfix"\n'
    )
    entity = {
        "entity_id": 1,
        "company": "Acme",
        "app_id": "5",
        "en_brand": "Orb",
        "market_cap": 2.0,
    }
    original_load = type(spark.read).load

    def guarded_load(reader, path, *args, **options):
        assert str(data_dir) not in path
        return original_load(reader, path, *args, **options)

    monkeypatch.setattr(type(spark.read), "load", guarded_load)
    monkeypatch.setattr(crowded, "MAX_PLAIN_ENTRIES", 0)
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    df = merge_data_folder(
        spark,
        write_tables(tmp_path / "in", entities=[entity]),
        str(data_dir),
        str(history_path),
    )
    assert sorted_tuples(
        df, "close_price", "negative_pct", "trend_value", "hotfix_count"
    ) == [(9.5, 25, 40, 1)]
    assert (data_dir / "Master_Dataset_Acme.csv").exists()


def test_task_based_patch_csv_round_trip_matches_native_spark(
    spark, tmp_path, monkeypatch
):
    titles = [
        '"',
        '""',
        "\\",
        'a\\"',
        "\r",
        "a\r\nb\n",
        " ",
        " a, b ",
        "#",
        '\x00"',
        "\ufeff한🛠\uffff",
    ]
    titles.append("x" * 300_000)
    patches = [
        {"entity_id": n - 1, "patch_date": text, "patch_link": text}
        for n, text in enumerate([*titles, None])
    ]
    input_dir = write_tables(
        tmp_path / "in",
        patches=[*patches, {"entity_id": 99, "patch_date": "", "patch_link": "NA"}],
    )

    def read_csv_bytes(output):
        return sorted(
            (path.parent.name, path.read_bytes())
            for path in (tmp_path / output).rglob("*.csv")
        )

    monkeypatch.setattr(crowded, "MAX_PLAIN_ENTRIES", 0)
    df = intake.patch_csv_round_trip(spark, input_dir, str(tmp_path / "tasks"))
    assert sorted_tuples(df, "entity_id", "patch_date", "patch_link") == [
        *sorted_tuples(patches),
        (99, None, None),
    ]
    assert not [path for path in df.inputFiles() if path.endswith(".csv")]
    monkeypatch.setattr(csv_files, "reachable_folder", lambda *_: None)
    intake.patch_csv_round_trip(spark, input_dir, str(tmp_path / "spark"))
    assert read_csv_bytes("tasks") == read_csv_bytes("spark")


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("m\n1\n", "wrong.csv"),
        ("n\n1,2\n", "wrong.csv"),
        ("n\nmany\n", "'many' in k=1"),
    ],
)
def test_large_directory_reader_rejects_invalid_header_or_record(
    spark, out, monkeypatch, content, message
):
    monkeypatch.setattr(crowded, "MAX_PLAIN_ENTRIES", 0)
    df = spark.range(2).selectExpr("nullif(id, 0) AS k", "id AS n")
    csv_format = csv_files.CsvFormat(folder_per="k")
    csv_format.write(df, df.columns, out)
    assert sorted_tuples(csv_format.read(spark, df.schema, out)) == [(None, 0), (1, 1)]
    Path(out, "k=1", "wrong.csv").write_text(content)
    with pytest.raises(Exception, match=message):
        csv_format.read(spark, df.schema, out).collect()
