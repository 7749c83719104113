"""Write CSV exports as standalone files with explicit file names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.sources.csv_files import DIALECT
from dipwatch.sources.task_csv import write_files
from dipwatch.sources.task_files import get_folder_spec


def to_csv_lines(
    df: DataFrame, headers: Mapping[str, str], order_by: Sequence[str]
) -> DataFrame:
    """Format rows that have a ``file_name`` for ``write_lines``. ``order_by`` must list string or date columns."""
    return df.select(
        "file_name",
        F.lit(",".join(headers.values())).alias("header"),
        F.array(*(F.col(column).cast("string") for column in order_by)).alias("place"),
        F.to_csv(F.struct(*headers), DIALECT).alias("line"),
    )


def write_lines(
    lines_df: DataFrame, folder: str, are_together: bool = False
) -> DataFrame:
    """Write one file per ``file_name`` to ``folder`` and return the file names. Other files are left untouched.

    Files are written in parallel. Each is streamed by a single task, so memory use is independent of file size.
    Set ``are_together`` to skip the shuffle when each file's lines are already in a single partition.
    """
    partitioned_df = lines_df if are_together else lines_df.repartition("file_name")
    sorted_df = partitioned_df.sortWithinPartitions("file_name", "place", "line").drop(
        "place"
    )
    return write_files(sorted_df, get_folder_spec(lines_df.sparkSession, folder))
