"""Files with a non-UTF-8 encoding or an unclosed quote are reported and excluded. All test files are synthetic."""

import pytest

from dipwatch.errors import RejectedRecordError
from dipwatch.plans.exchange import MISSING_PATCH_FILES
from dipwatch.plans.folder_merge import UNMERGED_ENTITIES, merge_data_folder
from dipwatch.plans.master_files import MasterFiles, raise_on_validation_errors
from dipwatch.sources.exchange_files import read_history
from tests.support import session_settings, sorted_tuples, write_tables

FINANCE_CSV = (
    "Date,Close,Volume,Company,Window_Start,Daily_Return,Volatility_7D\n"
    + "".join(f"2024-04-0{day},10,5,가나,2024-03-04,1,2\n" for day in (1, 2))
)
PATCHES_CSV = "Date,Patch_Title\n2024-04-01,Hotfix é\n2024-04-02,Hotfix\n"


def test_non_utf8_master_files_are_reported_once_and_not_scorable(spark, tmp_path):
    header = "Date,Company,Volume,Negative_Ratio,Daily_Return,Crisis_Index_Scaled\n"
    company_by_encoding = {
        "utf-8": "가나",
        "utf-8-sig": "가나",
        "cp949": "가나",
        "cp1252": "Café",
        "utf-16": "A",
        "utf-16-le": "A",
    }
    for encoding, company in company_by_encoding.items():
        (tmp_path / f"Master_Dataset_{encoding}.csv").write_text(
            f"{header}2024-04-02,{company},1,2,3,4\n", encoding
        )

    master_files = MasterFiles(spark, str(tmp_path))

    non_utf8_files = [
        f"Master_Dataset_{encoding}.csv"
        for encoding in ("cp1252", "cp949", "utf-16", "utf-16-le")
    ]
    assert sorted(
        sorted_tuples(master_files.problems(), "file_name", "reason")
    ) == sorted((name, "not_utf8") for name in non_utf8_files)
    assert (
        sorted_tuples(master_files.with_features(), "company", "is_scorable")
        == [("가나", True)] * 2
    )
    with pytest.raises(
        RejectedRecordError, match="^Master_Dataset_cp1252.csv: not_utf8$"
    ):
        raise_on_validation_errors(master_files.problems())


def test_rejects_history_with_non_utf8_value_in_last_split(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text(
        "Company,Negative_Ratio,Trend_Value\n" + "Plain,1,2\n" * 5000 + "가나,3,4\n",
        "cp949",
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        with pytest.raises(
            RejectedRecordError, match="history.csv is not encoded in UTF-8"
        ):
            read_history(spark, str(path))


def test_merge_excludes_all_rows_of_malformed_finance_and_patch_files(spark, tmp_path):
    games = [
        ("Sound", "Whole"),
        ("Sound", "Foreign"),
        ("Sound", "Open"),
        ("Foreign", "Whole"),
        ("Open", "Whole"),
    ]
    entities = [
        dict(
            entity_id=entity_id,
            company=company,
            app_id="1",
            en_brand=brand,
            market_cap=1.0,
        )
        for entity_id, (company, brand) in enumerate(games, 1)
    ]
    file_contents = {
        "history.csv": b"Negative_Ratio,Trend_Value\n0,0\n100,100\n",
        "steam_sentiment_summary_1.csv": b"date,negative_ratio\n",
        **{
            f"pytrend_summary_{brand}.csv": b"date,category,value\n"
            for _, brand in games
        },
        "finance_Sound.csv": FINANCE_CSV.encode(),
        "finance_Foreign.csv": FINANCE_CSV.encode("cp949"),
        "finance_Open.csv": FINANCE_CSV.replace("가나", '"가나', 1).encode(),
        "Whole_Patches.csv": PATCHES_CSV.encode(),
        "Foreign_Patches.csv": PATCHES_CSV.encode("cp1252"),
        "Open_Patches.csv": PATCHES_CSV.replace("Hotfix", '"Hotfix', 1).encode(),
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_bytes(content)
    input_dir = write_tables(tmp_path / "in", entities=entities)
    data_dir = str(tmp_path)

    merged_df = merge_data_folder(spark, input_dir, data_dir, f"{data_dir}/history.csv")

    assert sorted_tuples(merged_df, "entity_id", "hotfix_count") == [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 0),
        (3, 0),
        (3, 0),
    ]
    assert sorted_tuples(UNMERGED_ENTITIES.at(spark, data_dir).read()) == [
        (4, "not_utf8", "finance_Foreign.csv"),
        (5, "unclosed_quote", "finance_Open.csv"),
    ]
    assert sorted_tuples(MISSING_PATCH_FILES.at(spark, data_dir).read()) == [
        (2, "Foreign_Patches.csv", "not_utf8"),
        (3, "Open_Patches.csv", "unclosed_quote"),
    ]
