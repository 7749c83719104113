"""Distributed listing and reading for directories with many files.

Spark's built-in readers keep an entry for every file of a directory in a single process, including files excluded
by a glob filter, and launch a task for every few files.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from dipwatch.runtime import materialize
from dipwatch.sources import files
from dipwatch.sources.task_files import FolderSpec, reachable_folder

# A directory with more entries than this is considered large.
MAX_PLAIN_ENTRIES = 1000

# Target bytes per task, bytes buffered per batch, and the estimated cost in bytes of opening a file.
TASK_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
OPEN_BYTES = 4 << 10
_ENTRIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class LargeDirectory:
    """A directory with many entries, and the spec that tasks use to access it."""

    spark: SparkSession
    access: FolderSpec

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self | None:
        """Return the directory at ``path``, or None if it is missing, small, or only accessible to Spark's readers."""
        if not files.is_folder(spark, path):
            return None
        if files.qualify_path(spark, path).startswith("file:"):
            # Hadoop paginates listings on other file systems, but lists a mounted directory all at once.
            entries = reachable_folder(spark, path).connect().entries()
        else:
            entries = files.entries(spark, path)
        is_large = next(islice(entries, MAX_PLAIN_ENTRIES, None), None) is not None
        folder_spec = reachable_folder(spark, path) if is_large else None
        return folder_spec and cls(spark, folder_spec)

    @cached_property
    def entries(self) -> DataFrame:
        """The ``file_name`` and ``size`` of each entry that Spark would not skip. Subdirectories have a null size."""
        folder_spec = self.access
        batch_size = _ENTRIES_PER_BATCH
        schema = pa.schema({"file_name": pa.string(), "size": pa.int64()})

        def list_entries(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entry_iter = folder_spec.connect().entries()
            while batch := list(islice(entry_iter, batch_size)):
                yield pa.record_batch(list(zip(*batch, strict=True)), schema)

        entries_df = self.spark.range(1, numPartitions=1).mapInArrow(
            list_entries, "file_name string, size bigint"
        )
        return materialize(entries_df, "entries")

    def matching(self, pattern: str) -> DataFrame:
        """Return the entries whose names match a glob."""
        return self.entries.where(
            F.col("file_name").rlike(files.glob_to_regex(self.spark, pattern))
        )

    def dealt(self, entries_df: DataFrame) -> DataFrame:
        """Repartition entries by file name, choosing the partition count from their estimated read cost."""
        cost_bytes = (
            entries_df.agg(
                F.sum(F.coalesce("size", F.lit(OPEN_BYTES)) + OPEN_BYTES)
            ).first()[0]
            or 0
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(cost_bytes / TASK_BYTES),
        )
        return entries_df.repartition(num_partitions, "file_name")

    def pieces(
        self, files_df: DataFrame, splitter: Callable[[bytes], list[bytes | None]]
    ) -> DataFrame:
        """Read small files and explode each into one row per ``value`` from ``splitter``, with a 0-based ``serial``."""
        folder_spec = self.access
        max_batch_bytes = BATCH_BYTES

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            connection = folder_spec.connect()
            for batch in batches:
                buffer, buffered_bytes = [], 0
                for end, name in enumerate(batch["file_name"].to_pylist(), start=1):
                    content = connection.read(name)
                    buffer.append(splitter(content))
                    buffered_bytes += len(content)
                    if buffered_bytes >= max_batch_bytes or end == len(batch):
                        yield batch[end - len(buffer) : end].append_column(
                            "cut", pa.array(buffer, pa.list_(pa.binary()))
                        )
                        buffer, buffered_bytes = [], 0

        schema = StructType([*files_df.schema]).add("cut", ArrayType(BinaryType()))
        exploded_df = (
            self.dealt(files_df)
            .mapInArrow(read_files, schema)
            .select(*files_df.columns, F.posexplode("cut"))
        )
        return exploded_df.selectExpr(
            *files_df.columns, "bigint(pos) AS serial", "string(col) AS value"
        )
