"""Tests for importing and scoring external master files, checked against pandas. The malformed files are synthetic."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from dipwatch.errors import MissingInputError, RejectedRecordError
from dipwatch.operators.features import DERIVED_FEATURES
from dipwatch.plans.exchange import (
    IMPORTED_FEATURES,
    MASTER_QUARANTINE,
    check_master_files,
    import_master_files,
    predict_from_files,
)
from tests.support import assert_same_rows, records, sorted_tuples

NUMERIC_COLUMNS = [
    "Close",
    "Volume",
    "Daily_Return",
    "Volatility_7D",
    "Negative_Ratio",
    "Trend_Value",
    "Hotfix_Count",
    "Crisis_Index_Scaled",
    "Market_Cap",
]


def make_synthetic_master(company, n_days, seed):
    rng = np.random.default_rng(seed)
    numeric_pdf = pd.DataFrame(
        rng.integers(-3, 90, (n_days, len(NUMERIC_COLUMNS))),
        columns=NUMERIC_COLUMNS,
        dtype=float,
    )
    business_days = pd.bdate_range(end="2024-04-02", periods=n_days)
    return numeric_pdf.mask(rng.random(numeric_pdf.shape) < 0.3).assign(
        Date=business_days, Company=company
    )


def reference_features(file_name, master_pdf):
    log_volume = np.log1p(master_pdf.Volume.where(master_pdf.Volume >= 0))
    negative_ratio = master_pdf.Negative_Ratio
    market_cap = master_pdf.get("Market_Cap", pd.Series(0.0, master_pdf.index))
    feature_values = (
        log_volume,
        np.log1p(market_cap.where(market_cap >= 0)),
        master_pdf.Daily_Return.ewm(span=5, adjust=False).mean(),
        negative_ratio.ewm(span=3, adjust=False).mean(),
        negative_ratio * log_volume,
        master_pdf.Crisis_Index_Scaled * log_volume,
        (negative_ratio / negative_ratio.shift().replace(0, np.nan) - 1).fillna(0),
    )
    features_pdf = pd.DataFrame(
        {
            "file_name": file_name,
            "date": master_pdf.Date.dt.date,
            **dict(zip(DERIVED_FEATURES, feature_values)),
        }
    )
    return (
        features_pdf.astype(object).where(features_pdf.notna(), None).to_dict("records")
    )


def test_imported_features_match_pandas_and_are_overwritten_on_rerun(
    spark, tmp_path, out
):
    with pytest.raises(MissingInputError, match="Master_Dataset_"):
        import_master_files(spark, str(tmp_path), out)
    first_pdf = make_synthetic_master("NA", 40, 1)
    second_pdf = make_synthetic_master("Z, Inc", 30, 2).iloc[:-5]
    no_market_cap_pdf = make_synthetic_master("Z, Inc", 20, 3).drop(
        columns="Market_Cap"
    )
    pd.concat([first_pdf, second_pdf]).sample(frac=1).to_csv(
        tmp_path / "Master_Dataset_a.csv", date_format="%Y/%m/%d"
    )
    no_market_cap_pdf.to_csv(
        tmp_path / "Master_Dataset_b.csv", date_format="%B %d, %Y", encoding="utf-8-sig"
    )

    imported_df = import_master_files(spark, str(tmp_path), out, strict=True)

    expected = [
        *reference_features("Master_Dataset_a.csv", first_pdf),
        *reference_features("Master_Dataset_a.csv", second_pdf),
    ]
    expected += reference_features("Master_Dataset_b.csv", no_market_cap_pdf)
    assert_same_rows(imported_df.drop("date_text", "is_scorable"), expected)
    expected_scorable = [
        ("Master_Dataset_a.csv", "2024/03/26"),
        ("Master_Dataset_b.csv", "April 02, 2024"),
    ]
    assert (
        sorted_tuples(imported_df.where("is_scorable"), "file_name", "date_text")
        == expected_scorable
    )

    no_market_cap_pdf.iloc[:3].assign(
        Date=["2024-03-01", "2024/06/31", "2024-03-01"]
    ).to_csv(tmp_path / "Master_Dataset_b.csv")
    reimported_df = import_master_files(spark, str(tmp_path), out)
    assert (
        sorted_tuples(reimported_df.where("is_scorable"), "file_name", "date_text")
        == expected_scorable[:1]
    )
    assert sorted_tuples(reimported_df.where("date IS NULL")) == [
        ("Master_Dataset_b.csv", "2024/06/31", *[None] * 8, False)
    ]
    assert IMPORTED_FEATURES.at(spark, out).read().count() == 40 + 25 + 2
    quarantined_rows = sorted_tuples(MASTER_QUARANTINE.at(spark, out).read())
    assert (
        quarantined_rows
        == sorted_tuples(check_master_files(spark, str(tmp_path)))
        == [
            ("Master_Dataset_b.csv", 2, "Date", "2024/06/31", "unreadable_date"),
            ("Master_Dataset_b.csv", 3, "Date", "2024-03-01", "repeated_date"),
        ]
    )


def test_scoring_does_not_fall_back_to_older_row_on_parse_failure(
    spark, tiny_dir, tmp_path, out, caplog
):
    master_pdf = make_synthetic_master("A", 3, 4)
    dates_by_case = {
        "iso": ["2024-03-29", "2024-04-01", "2024-04-02"],
        "mixed": ["29 Mar 2024", "2024-04-01 00:00:00", "2024/04/02"],
        "unreadable": ["2024-03-29", "2024-04-01", "today"],
        "tied": ["2024-03-29", "2024-04-02", "2024-04-02"],
    }
    tables = {
        name: master_pdf.assign(Date=date_strings)
        for name, date_strings in dates_by_case.items()
    }
    tables |= {"tied_reversed": tables["tied"].iloc[::-1], "empty": master_pdf.iloc[:0]}
    for name, table in tables.items():
        table.to_csv(tmp_path / f"Master_Dataset_{name}.csv")
    valid_csv = (tmp_path / "Master_Dataset_iso.csv").read_text()
    (tmp_path / "Master_Dataset_unclosed.csv").write_text(
        valid_csv.replace("04-01,A", '04-01,"A')
    )
    (tmp_path / "Other:_Game_Patches.csv").write_text("Date\n")
    (tmp_path / "Master_Dataset_cut_off.csv").touch()

    result = records(
        predict_from_files(spark, tiny_dir, str(tmp_path), output_dir=out).drop(
            "is_newest"
        )
    )

    predictions = {
        row.pop("file_name").removeprefix("Master_Dataset_").removesuffix(".csv"): row
        for row in result
    }
    assert (
        predictions["mixed"] == predictions["iso"]
        and predictions["tied_reversed"] == predictions["tied"]
    )
    summary = {
        name: (row["n_rows"], row["n_problems"], row["date"])
        for name, row in predictions.items()
    }
    assert [summary[name] for name in ("iso", "tied")] == [
        (3, 0, date(2024, 4, 2)),
        (3, 1, date(2024, 4, 2)),
    ]
    assert [summary[name] for name in ("unreadable", "empty")] == [
        (3, 1, None),
        (0, 0, None),
    ]
    assert {
        name for name, row in predictions.items() if row["risk_status"] is None
    } == {"unreadable", "empty", "unclosed"}
    date_error = (
        "Master_Dataset_unreadable.csv",
        3,
        "Date",
        "today",
        "unreadable_date",
    )
    quote_error = ("Master_Dataset_unclosed.csv", None, None, None, "unclosed_quote")
    assert {date_error, quote_error} < set(
        sorted_tuples(MASTER_QUARANTINE.at(spark, out).read())
    )
    assert "1 CSV files" in caplog.text
    with pytest.raises(
        RejectedRecordError, match="Record 3 of Master_Dataset_tied.csv: repeated_date"
    ):
        predict_from_files(spark, tiny_dir, str(tmp_path), strict=True)
