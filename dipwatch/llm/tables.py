"""Scratch tables, join helpers and id deduplication shared by all corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.runtime import scratch_dir

MAX_BROADCAST_BYTES = 32 << 20

_WRITE_SETTINGS = {
    # Once a table is written, its upstream shuffle files are no longer needed for retries.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
# Small row groups and frequent size checks limit reader and writer memory when a row holds several megabytes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """The intermediate tables of one operator run, in a new folder under ``spark.checkpoint.dir``.

    Written tables cut the lineage in a way that survives lost executors. The folder goes when the ``with`` block
    ends, so whatever is returned from the block must come from ``keep``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name
        self._folder = scratch_dir(spark, f"{name}-work")
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def save(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as an intermediate table that exists until it is discarded or the block exits."""
        path = f"{self._folder}/{next(self._numbers)}"
        table = write_table(df, path, *partition_by)
        self._paths[table] = path
        return table

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a scratch table that persists after the block exits."""
        return write_table(df, scratch_dir(self._spark, self._name))

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``save`` to free their storage."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def _remove(self, scratch_path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    spark = df.sparkSession
    with _override_write_settings(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _override_write_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in _WRITE_SETTINGS}
    for key, value in _WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def broadcast_if_small(
    table: DataFrame, extra_bytes: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough; otherwise its join shuffles both sides.

    ``extra_bytes`` is the per-row size of variable-length data such as strings and arrays.
    """
    row_bytes = F.lit(16 + 8 * len(table.columns)).cast("long")
    if extra_bytes is not None:
        row_bytes += F.coalesce(extra_bytes, F.lit(0))
    return (
        F.broadcast(table) if total(table, row_bytes) <= MAX_BROADCAST_BYTES else table
    )


def total(df: DataFrame, value: Column | str) -> int | float:
    """Return the sum of ``value`` over all rows, or 0 if ``df`` is empty."""
    return df.agg(F.sum(value)).first()[0] or 0


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(...)`` so that the result can be joined back to ``df`` on a skewed key.

    Adaptive query execution (AQE) splits a skewed join key only if both sides come directly from a shuffle. Also
    grouping by the hash of the keys leaves the groups unchanged, but forces the join to reshuffle the aggregates.
    """
    return (
        df.groupBy(*keys, F.xxhash64(*keys).alias("_key_hash"))
        .agg(*aggregates)
        .drop("_key_hash")
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id. All operators deduplicate ids this way.

    Rows with a null id are dropped, since no result could reference them. Among rows that share an id, the one with
    the greatest ``content`` is kept, with the other columns as tie-breakers. Input without duplicates costs only a
    scan of the id column; otherwise, only the rows kept for duplicate ids are materialized.
    """
    non_null_df = df.where(F.col(id_column).isNotNull())
    duplicate_ids = (
        aggregate_for_skew_join(non_null_df, [id_column], F.count("*").alias("n"))
        .where("n > 1")
        .select(id_column)
    )
    if duplicate_ids.isEmpty():
        return non_null_df
    row_struct = F.struct("*")
    duplicates = non_null_df.join(duplicate_ids, id_column, "left_semi").select(
        F.col(id_column).alias("id"), row_struct.alias("row")
    )
    max_rows = duplicates.groupBy("id").agg(
        F.max_by("row", F.struct(f"row.{content}", F.to_json("row"))).alias("row")
    )
    resolved_df = write_table(
        max_rows.select("row.*"), scratch_dir(df.sparkSession, "repeated-ids")
    )
    resolved_ids = broadcast_if_small(
        resolved_df.select(id_column), F.octet_length(F.col(id_column).cast("string"))
    )
    return (
        non_null_df.join(resolved_ids, id_column, "left_anti")
        .unionByName(resolved_df)
        .select(*map(quoted, df.columns))
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with null texts replaced by empty strings."""
    deduplicated = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    return deduplicated.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
