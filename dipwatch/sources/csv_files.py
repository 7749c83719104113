"""Read and write spreadsheet-compatible CSV: a header row, UTF-8 with a byte order mark, and doubled inner quotes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from dipwatch.functions.text import is_missing
from dipwatch.sources.crowded import LargeDirectory
from dipwatch.sources.files import create_marker, exists, escape_glob
from dipwatch.sources.task_csv import BYTE_ORDER_MARK, read_subfolders, write_files
from dipwatch.sources.task_files import reachable_folder

# The value Spark uses in the directory name of a null partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LINE_END = "\n"
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvFormat:
    """The headers, partitioning and sort order of a table stored as CSV.

    ``headers``: a mapping from column names to CSV headers.
    ``keep_together``: a grouping column. Each group is written by a single task, so groups must be small.
    ``folder_per``: the partition column, which is omitted from the files. Each partition directory holds one file
    if the column is also ``keep_together``. Otherwise the rows are range-partitioned evenly, and a value gets one
    file per range that it spans.
    ``order_by``: the columns to sort each file by, where present.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    keep_together: str | None = None
    folder_per: str | None = None
    order_by: Sequence[str] = ()

    def write(self, df: DataFrame, columns: Sequence[str], path: str) -> None:
        """Write ``columns`` of ``df`` to a new directory."""
        partition_cols = [self.folder_per] if self.folder_per else []
        names = {
            column: self.headers.get(column, column)
            for column in columns
            if column not in partition_cols
        }
        spark = df.sparkSession
        # An existing path falls through to Spark's writer, which rejects it.
        use_task_writer = self._has_folder_per_id(df.schema) and not exists(spark, path)
        if use_task_writer and (target := reachable_folder(spark, path)):
            write_files(self._as_lines(df, names), target)
            create_marker(spark, f"{path}/_SUCCESS")
            return
        first_col = next(iter(names))
        names[first_col] = BYTE_ORDER_MARK + names[first_col]
        writer = (
            self._arranged(df)
            .select(*columns)
            .withColumnsRenamed(names)
            .write.partitionBy(*partition_cols)
        )
        writer.options(**DIALECT, lineSep=_LINE_END).csv(path)

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read the output of ``write``, preserving strings exactly. Fails on a header or type mismatch.

        Each file was written by a single task and is read by one. Use ``CsvFiles`` for files from other tools.
        """
        if self._has_folder_per_id(schema) and (
            large_dir := LargeDirectory.at(spark, path)
        ):
            return self._read_in_tasks(large_dir, schema)
        file_schema = StructType(
            [StructField(self.headers.get(f.name, f.name), f.dataType) for f in schema]
        )
        reader = spark.read.schema(file_schema).options(
            **DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        return (
            reader.csv(escape_glob(path), lineSep=_LINE_END)
            .select(*file_schema.names)
            .toDF(*schema.names)
        )

    def _has_folder_per_id(self, schema: StructType) -> bool:
        """Return whether the partition column is an integer, and so may have high cardinality."""
        return self.folder_per in schema.names and isinstance(
            schema[self.folder_per].dataType, IntegralType
        )

    def _as_lines(self, df: DataFrame, names: Mapping[str, str]) -> DataFrame:
        """Format CSV lines for ``write_files``. Files are named by partition ID, so task retries reuse the names."""
        partition_value = F.coalesce(
            F.col(self.folder_per).cast("string"), F.lit(_NULL_PARTITION)
        )
        return self._arranged(df).select(
            F.format_string(
                f"{self.folder_per}=%s/part-%05d.csv",
                partition_value,
                F.spark_partition_id(),
            ).alias("file_name"),
            F.to_csv(F.struct(*map(F.lit, names.values())), DIALECT).alias("header"),
            F.to_csv(F.struct(*names), {**DIALECT, "lineSep": _LINE_END}).alias("line"),
        )

    def _read_in_tasks(
        self, large_dir: LargeDirectory, schema: StructType
    ) -> DataFrame:
        data_cols = [column for column in schema.names if column != self.folder_per]
        raw_df = read_subfolders(
            large_dir,
            f"{self.folder_per}=*",
            [self.headers.get(name, name) for name in data_cols],
        )
        raw_values = {
            column: F.nullif(F.col("cells")[index], F.lit(""))
            for index, column in enumerate(data_cols)
        }
        raw_values[self.folder_per] = F.nullif(
            F.substring_index("folder", "=", -1), F.lit(_NULL_PARTITION)
        )

        def cast_or_fail(column: StructField) -> Column:
            raw = raw_values[column.name]
            cast_error = F.raise_error(
                F.format_string(f"Unreadable {column.name} '%s' in %s", raw, "folder")
            )
            return F.coalesce(
                raw.try_cast(column.dataType), F.when(raw.isNotNull(), cast_error)
            ).alias(column.name)

        return raw_df.select(*map(cast_or_fail, schema))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition the rows for writing and sort within partitions.

        The partition count is explicit because Spark would size partitions by their small shuffle volume, ignoring
        the much higher cost of formatting text and opening files.
        """
        key = self.folder_per or self.keep_together
        if key is None:
            return df.sortWithinPartitions(*self.order_by) if self.order_by else df
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sort_cols = [column for column in self.order_by if column in df.columns]
        if self.keep_together:
            return df.repartition(num_partitions, key).sortWithinPartitions(
                key, *sort_cols
            )
        return df.repartitionByRange(
            num_partitions, key, F.xxhash64(*df.columns)
        ).sortWithinPartitions(key, *sort_cols)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace missing-value markers from other tools, such as ``N/A`` and ``NaN``, with null in string columns."""
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    return df.withColumns(
        {name: F.when(~is_missing(F.col(name)), F.col(name)) for name in string_cols}
    )
