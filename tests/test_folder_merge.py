"""Tests for merging a folder of CSV files into the master table. The inline CSV data is synthetic."""

from datetime import date

import pandas as pd
import pytest

from dipwatch.errors import MissingInputError
from dipwatch.plans import folder_merge
from dipwatch.plans.exchange import MISSING_PATCH_FILES, data_folder_export
from dipwatch.plans.folder_merge import merge_data_folder
from dipwatch.sources.exchange_files import (
    HISTORY_HEADERS,
    MASTER_HEADERS,
    PATCH_HEADERS,
)
from tests.support import (
    assert_same_rows,
    make_df,
    read_table,
    records,
    run_spec_sql,
    sorted_tuples,
    write_tables,
)

FILES = {
    "history.csv": "Negative_Ratio,Trend_Value\n0,0\n100,100\n",
    "finance_BigCo.csv": """Note,Date,Close,Volume,Company,Window_Start,Daily_Return,Volatility_7D
x,2024/03/28,10,5.0,Big Co Ltd,2024/03/04,1,2
x,2024/03/29,99,1,Big Co Ltd,2024/03/04,1,2
x,2024/03/29,11,6,Big Co Ltd,2024/03/04,1,2
x,someday,12,7,Big Co Ltd,2024/03/04,1,2
x,2024/04/01,n/a,lots,,,,
""",
    "steam_sentiment_summary_1.csv": "negative_ratio,date\n0.5,2024-03-29\n0.9,2024-03-31\n",
    "steam_sentiment_summary_x2.csv": "date,negative_ratio\n",
    "steam_sentiment_summary_3.csv": "date,positive_ratio\n2024-03-29,1\n",
    "pytrend_summary_OurGame.csv": """date,category,value
2024-03-28,bug,20
2024-03-28,sentiment_neg,30
2024-03-28,sentiment_pos,90
1 Apr 2024,bug,70
""",
    "Our_Game_Patches.csv": 'Date,Patch_Title\n2024/04/01,"Hot\nfix"\n2024/04/01,N/A\n4/1/2024,Hotfix\nsoon,Hotfix\n',
    "OurGame_Patches.csv": "Date,Title\n2024/04/01,Content\n",
}
ENTITIES = [
    dict(
        entity_id=1, company=" Big Co", app_id="1", en_brand="Our Game", market_cap=20.0
    ),
    dict(entity_id=2, company="BigCo", app_id="x2", en_brand="OurGame", market_cap=0.0),
    dict(entity_id=3, company="bigco", app_id="3", en_brand="Our Game", market_cap=1.0),
    dict(
        entity_id=4, company="BigCo", app_id=" ", en_brand=None, market_cap=float("nan")
    ),
]


def test_export_and_merge_round_trip_reproduces_master_table(spark, tiny_dir, tmp_path):
    export_report = records(data_folder_export(spark, tiny_dir, str(tmp_path)))
    written_ids = [
        row["entity_id"]
        for row in export_report
        if row["status"] == "written" and row["kind"] != "master"
    ]
    with pytest.raises(MissingInputError, match="history.csv"):
        merge_data_folder(spark, tiny_dir, str(tmp_path), str(tmp_path / "history.csv"))
    history_pdf, patches_pdf = (
        pd.DataFrame(read_table(tiny_dir, name))
        for name in ("signal_history", "patches")
    )
    history_pdf.rename(columns=HISTORY_HEADERS).to_csv(tmp_path / "history.csv")
    for entity_id, entity_pdf in patches_pdf.groupby("entity_id"):
        entity_pdf.rename(columns=PATCH_HEADERS).to_csv(tmp_path / f"{entity_id}.csv")
    patch_files_df = make_df(
        spark,
        "entity_id bigint, file_name string",
        [(game_id, f"{game_id}.csv") for game_id in set(written_ids)],
    )

    merged = records(
        merge_data_folder(
            spark,
            tiny_dir,
            str(tmp_path),
            str(tmp_path / "history.csv"),
            patch_files_df,
        )
    )

    expected = [
        row
        for row in records(run_spec_sql(tiny_dir, "master_dataset"))
        if written_ids.count(row["entity_id"]) == 3
    ]
    assert expected and any(row["hotfix_count"] for row in expected)
    assert_same_rows(
        [row for row in merged if written_ids.count(row["entity_id"]) == 3], expected
    )


def test_merge_handles_shared_malformed_and_missing_files(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", entities=ENTITIES)
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)

    def run_merge():
        return merge_data_folder(
            spark, input_dir, str(tmp_path), str(tmp_path / "history.csv")
        ).toArrow()

    def read_report(spec, *columns):
        return sorted_tuples(spec.at(spark, str(tmp_path)).read(), *columns)

    merged = run_merge()
    thursday = date(2024, 3, 28)
    friday = date(2024, 3, 29)
    monday = date(2024, 4, 1)
    window_start = date(2024, 3, 4)
    value_columns = (
        "company",
        "close_price",
        "volume",
        "window_start",
        "negative_pct",
        "trend_value",
        "hotfix_count",
    )
    assert sorted_tuples(merged, "entity_id", "date", *value_columns, "market_cap") == [
        (1, thursday, "Big Co Ltd", 10, 5, window_start, 50, 30, 0, 20),
        (1, friday, "Big Co Ltd", 11, 6, window_start, 50, 30, 0, 20),
        (1, monday, "Big Co", 0, 0, thursday, 50, 70, 2, 20),
        (2, thursday, "Big Co Ltd", 10, 5, window_start, 0, 30, 0, 0),
        (2, friday, "Big Co Ltd", 11, 6, window_start, 0, 30, 0, 0),
        (2, monday, "BigCo", 0, 0, thursday, 0, 70, 0, 0),
    ]
    assert not any(column.null_count for column in merged.columns)
    assert sorted(merged["crisis_index_scaled"].to_pylist()) == pytest.approx(
        [15, 15, 35, 40, 40, 60]
    )
    assert read_report(folder_merge.UNMERGED_ENTITIES) == [
        (3, "absent_column", "steam_sentiment_summary_3.csv"),
        (3, "absent_file", "finance_bigco.csv"),
        *(
            (4, reason, None)
            for reason in ("bad_market_cap", "blank_app_id", "blank_brand")
        ),
    ]
    assert read_report(MISSING_PATCH_FILES) == [
        (2, "OurGame_Patches.csv", "absent_column"),
        (4, None, "absent_file"),
    ]
    assert read_report(folder_merge.INPUT_QUARANTINE) == [
        ("OurGame_Patches.csv", None, "Patch_Title", None, "absent_column"),
        ("Our_Game_Patches.csv", 4, "Date", "soon", "unreadable_date"),
        ("finance_BigCo.csv", 3, "Date", "2024/03/29", "repeated_date"),
        ("finance_BigCo.csv", 4, "Date", "someday", "unreadable_date"),
        ("finance_BigCo.csv", 5, "Volume", "lots", "unreadable_value"),
        (
            "steam_sentiment_summary_3.csv",
            None,
            "negative_ratio",
            None,
            "absent_column",
        ),
    ]
    assert read_report(folder_merge.UNWRITTEN_MASTERS, "entity_id", "status") == [
        (1, "collided")
    ]
    master_pdf = pd.read_csv(tmp_path / "Master_Dataset_BigCo.csv")
    assert (list(master_pdf.columns), set(master_pdf.Market_Cap)) == (
        list(MASTER_HEADERS.values()),
        {0},
    )

    (tmp_path / "pytrend_summary_OurGame.csv").write_text("date,value\n2024-03-28,20\n")
    assert run_merge().num_rows == 0
    assert read_report(folder_merge.UNWRITTEN_MASTERS) == [
        (None, "master", "Master_Dataset_BigCo.csv", "stale")
    ]
