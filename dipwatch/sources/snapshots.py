"""Find and read the latest CSV snapshot in a folder."""

import fnmatch
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.errors import MissingInputError
from dipwatch.sources import files
from dipwatch.sources.foreign_csv import CsvFiles

log = logging.getLogger(__name__)

MASTER_SNAPSHOT_PATTERN = "Master_Dataset_*"


def find_latest_snapshot(
    spark: SparkSession, folder: str, pattern: str = MASTER_SNAPSHOT_PATTERN
) -> str:
    """Return the name of the most recently modified snapshot that matches ``pattern``.

    A snapshot is a CSV file, or a folder of CSV files that takes the modification time of its latest file. Ties are
    broken by the greatest name, ignoring the extension. File contents are not read.
    """
    return _newest(
        spark,
        folder,
        pattern,
        tie=F.regexp_replace("name", r"\.csv$", ""),
        with_folders=True,
    )


def find_latest_file(spark: SparkSession, folder: str, pattern: str) -> str:
    """Like ``find_latest_snapshot``, but consider only files and break ties by the greatest full name."""
    return _newest(spark, folder, pattern, tie=F.col("name"), with_folders=False)


def _newest(
    spark: SparkSession, folder: str, pattern: str, tie: Column, with_folders: bool
) -> str:
    latest_name = None
    if files.exists(spark, folder):
        reader = spark.read.options(
            pathGlobFilter="*.csv", recursiveFileLookup=with_folders
        )
        relative_path = F.substr(
            "path", F.lit(len(files.qualify_path(spark, folder).rstrip("/")) + 2)
        )
        listing_df = reader.load(files.escape_glob(folder), "binaryFile")
        names_df = listing_df.withColumn(
            "name", F.substring_index(relative_path, "/", 1)
        )
        matches_pattern = F.col("name").rlike(rf"\A{fnmatch.translate(pattern)}")
        sort_key = F.when(matches_pattern, F.struct("modificationTime", tie))
        latest_name, n_non_empty = names_df.agg(
            F.max_by("name", sort_key), F.count("*")
        ).first()
        if n_empty := files.count_listed_files(listing_df) - n_non_empty:
            log.warning(
                "%d CSV files in %s are empty and count as absent, however new they are.",
                n_empty,
                folder,
            )
    if latest_name is None:
        raise MissingInputError(f"No CSV snapshot matches {pattern} in {folder}")
    return latest_name


def read_latest_snapshot(
    spark: SparkSession,
    folder: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
    pattern: str = MASTER_SNAPSHOT_PATTERN,
) -> DataFrame:
    """Read the latest snapshot with ``CsvFiles.read`` and prepend a ``snapshot_name`` column."""
    name = find_latest_snapshot(spark, folder, pattern)
    df = CsvFiles(spark, f"{folder}/{name}", "*.csv").read(
        StructType.fromDDL(schema), headers
    )
    return df.select(F.lit(name.removesuffix(".csv")).alias("snapshot_name"), "*")
