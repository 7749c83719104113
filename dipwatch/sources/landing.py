"""Reader for the landing directory, where each table is a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.errors import MissingInputError, SchemaMismatchError
from dipwatch.functions.dates import start_of_day
from dipwatch.runtime import run_concurrently, compute_fingerprint, create_local_df
from dipwatch.sources import files
from dipwatch.sources.schemas import ARRIVAL_COLUMN, LANDING_SCHEMAS, OPTIONAL_TABLES

MAX_BROADCAST_BYTES = 1 << 20


@dataclass(frozen=True)
class Landing:
    """Reads landing tables with their declared schemas, optionally filtered by arrival time."""

    spark: SparkSession
    folder: str
    since: date | None = None
    before: date | None = None

    def arrived(self, since: date | None = None, before: date | None = None) -> Self:
        """Return a reader for rows that arrived in ``[since, before)``. Tables without arrival times are unfiltered."""
        return replace(self, since=since, before=before)

    def loads(self, *cutoffs: date) -> list[Self]:
        """Split all arrivals at the cutoff dates and return one reader per incremental load, in order."""
        return [
            self.arrived(since, before)
            for since, before in pairwise([None, *sorted(cutoffs), None])
        ]

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a landing table. Raises ``MissingInputError`` with the table name if it is required but missing."""
        if table_name in OPTIONAL_TABLES and not self._has(table_name):
            return create_local_df(self.spark, [], LANDING_SCHEMAS[table_name])
        df = self.spark.read.schema(LANDING_SCHEMAS[table_name]).parquet(
            self._glob(table_name)
        )
        if table_name in ARRIVAL_COLUMN and self.since:
            df = df.where(F.col(ARRIVAL_COLUMN[table_name]) >= start_of_day(self.since))
        if table_name in ARRIVAL_COLUMN and self.before:
            df = df.where(F.col(ARRIVAL_COLUMN[table_name]) < start_of_day(self.before))
        return df

    def lookup(self, table_name: str) -> DataFrame:
        """Read a lookup table, adding a broadcast hint only if its files are small."""
        df = self.table(table_name)
        return (
            F.broadcast(df)
            if files.size_in_bytes(self.spark, self.path(table_name))
            <= MAX_BROADCAST_BYTES
            else df
        )

    def stream(
        self, table_name: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read a landing table as a file stream, oldest files first."""
        # By default, Spark silently skips a new file that is more than a week older than one it has already read.
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[table_name]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A file stream treats a plain path as a directory. Using a glob also supports single-file tables.
        return reader.parquet(
            self._glob(table_name).removesuffix("parquet") + "{parquet}"
        )

    def version(self, *table_names: str) -> str:
        """Return a fingerprint of the tables' file paths, sizes and modification times, without reading any data."""
        globs = [
            self._glob(table_name)
            for table_name in table_names
            if self._has(table_name)
        ]
        if not globs:
            return ""
        listing_df = self.spark.read.load(globs, "binaryFile", recursiveFileLookup=True)
        return compute_fingerprint(
            listing_df.select("path", "length", "modificationTime")
        )

    def size(self, *table_names: str) -> int:
        """Return the total size of the tables in bytes, ignoring any that are missing."""
        return sum(
            files.size_in_bytes(self.spark, self.path(name))
            for name in table_names
            if self._has(name)
        )

    def check(self, *table_names: str) -> None:
        """Validate that required tables exist and that each existing table has its declared columns and types."""
        tables_to_check = [
            name
            for name in table_names
            if name not in OPTIONAL_TABLES or self._has(name)
        ]
        run_concurrently(
            *(partial(self._check_schema, name) for name in tables_to_check)
        )

    def _check_schema(self, table_name: str) -> None:
        actual = dict(self.spark.read.parquet(self._glob(table_name)).dtypes)
        expected = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(LANDING_SCHEMAS[table_name])
        }
        mismatches = [
            f"{column} is {actual.get(column, 'absent')}, expected {dtype}"
            for column, dtype in expected.items()
            if actual.get(column) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"Table {table_name} does not match its schema: {'; '.join(mismatches)}."
            )

    def _has(self, table_name: str) -> bool:
        return files.exists(self.spark, self.path(table_name))

    def _glob(self, table_name: str) -> str:
        if table_name not in OPTIONAL_TABLES and not self._has(table_name):
            raise MissingInputError(
                f"The input table {table_name} is absent: {self.path(table_name)}"
            )
        return files.escape_glob(self.path(table_name))
