"""File names and headers of the CSV files that analysts exchange, and readers for the history and patch logs."""

from functools import cached_property
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.text import compact_slug, file_slug
from dipwatch.operators.skew import salted_join
from dipwatch.runtime import materialize
from dipwatch.sources.csv_files import normalize_nulls
from dipwatch.sources.files import escape_glob
from dipwatch.sources.foreign_csv import CsvFiles

# File name prefixes per dataset, the patch log suffix, and the column-to-header mappings.
FILE_PREFIXES = {
    "finance": "finance_",
    "reviews": "steam_sentiment_summary_",
    "trend": "pytrend_summary_",
    "master": "Master_Dataset_",
}
PATCH_FILE_SUFFIX = "_Patches.csv"
HISTORY_HEADERS = {"negative_pct": "Negative_Ratio", "trend_value": "Trend_Value"}
PATCH_HEADERS = {
    "patch_date": "Date",
    "patch_day": "Day",
    "patch_time": "Time",
    "patch_title": "Patch_Title",
    "build_id": "Build_ID",
    "patch_link": "Patch_Link",
}
MASTER_HEADERS = {
    "date": "Date",
    "company": "Company",
    "close_price": "Close",
    "volume": "Volume",
    "window_start": "Window_Start",
    "daily_return": "Daily_Return",
    "volatility_7d": "Volatility_7D",
    "negative_pct": "Negative_Ratio",
    "trend_value": "Trend_Value",
    "hotfix_count": "Hotfix_Count",
    "crisis_index": "Crisis_Index",
    "crisis_index_scaled": "Crisis_Index_Scaled",
    "market_cap": "Market_Cap",
}


def file_name(dataset: str) -> Column:
    """Build a cleaned entity's file name for ``dataset``, or null if the identifying column is blank."""
    identifier = {"reviews": F.col("app_id"), "trend": compact_slug("en_brand")}.get(
        dataset, compact_slug("company")
    )
    return F.concat(F.lit(FILE_PREFIXES[dataset]), identifier, F.lit(".csv")).alias(
        "file_name"
    )


def file_pattern(*datasets: str) -> str:
    """Return a glob that matches all files of the given datasets."""
    prefixes = ",".join(FILE_PREFIXES[dataset] for dataset in datasets)
    return f"{prefixes}*.csv" if len(datasets) == 1 else f"{{{prefixes}}}*.csv"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read both signals from a history file or directory of part files. Raises if the file or a signal is missing."""
    source = CsvFiles(spark, path)
    source.require_usable(HISTORY_HEADERS.values())
    signal_cols = (F.col(signal).try_cast("double") for signal in HISTORY_HEADERS)
    return materialize(
        source.records(HISTORY_HEADERS).select(*signal_cols), "history-records"
    )


class PatchLogs:
    """Reader for a directory of per-game patch logs.

    ``names`` maps each ``entity_id`` to its log's ``file_name``, which defaults to the English brand's slug plus
    ``PATCH_FILE_SUFFIX``. Files missing a ``NEEDED`` column are skipped, because without titles every build would be
    classified as a hotfix. Corrupt files are also skipped, because they would silently undercount hotfixes.
    """

    NEEDED = (PATCH_HEADERS["patch_date"], PATCH_HEADERS["patch_title"])

    def __init__(
        self, entities: DataFrame, folder: str, names: DataFrame | None = None
    ):
        default_name = F.concat(file_slug("en_brand"), F.lit(PATCH_FILE_SUFFIX)).alias(
            "file_name"
        )
        self.names = (
            entities.select("entity_id", default_name)
            if names is None
            else names.select("entity_id", "file_name")
        )
        self._entities, self._folder = entities, folder

    @cached_property
    def source(self) -> CsvFiles:
        """The files matching the common suffix of the expected names, which avoids reading unrelated files."""
        reversed_name = F.reverse(F.nullif("file_name", F.lit("")))
        suffix = commonprefix(
            [
                name or ""
                for name in self.names.agg(
                    F.min(reversed_name), F.max(reversed_name)
                ).first()
            ]
        )[::-1]
        return CsvFiles(
            self.names.sparkSession,
            self._folder,
            f"*{escape_glob(suffix) or '.[cC][sS][vV]'}",
        )

    def per_entity(self, per_file_df: DataFrame) -> DataFrame:
        """Join rows to their entities on ``file_name``, excluding invalid logs."""
        valid_df = self.names.distinct().join(
            self.source.judged(self.NEEDED).dropna(), "file_name", "left_anti"
        )
        return salted_join(
            valid_df, per_file_df, ["file_name"], spread_by="entity_id"
        ).drop("file_name")

    def table(self) -> DataFrame:
        """Return the logs with the schema of the ``patches`` landing table."""
        records_df = self.source.records(PATCH_HEADERS).drop("place", "surplus_cell")
        return materialize(
            normalize_nulls(self.per_entity(records_df)), "patch-records"
        )

    def unusable(self) -> DataFrame:
        """Return the entities whose log is missing or invalid, with the expected ``file_name`` and a ``reason``."""
        expected_df = self._entities.select("entity_id").join(
            self.names, "entity_id", "left"
        )
        return self.source.unusable(expected_df, self.NEEDED)
