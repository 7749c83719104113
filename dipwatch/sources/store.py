"""Crash-safe table storage for jobs, backed by folders of plain Parquet or CSV files.

Each write goes to a new folder and is committed by creating an empty marker of the same name in ``_commits``.
Nothing is modified, renamed or deleted in place, so writes are atomic for readers, even on object stores. A write
may have a label, which acts as an idempotency key: a second write with the same label is skipped, so loads and
micro-batches are safe to replay. A table supports one writer at a time. The current rows for a key are those in the
latest commit that contains the key.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from dipwatch.errors import MissingInputError
from dipwatch.runtime import cached, create_local_df
from dipwatch.sources import files
from dipwatch.sources.csv_files import CsvFormat

# Partition filter: month start dates (as dates or strings), a single date for that month onward, or None for all.
Months = Collection[date | str] | date | None

# Commit kinds: a full snapshot, a delta, or a cumulative delta of all changes since the last full snapshot.
_FULL = "full"
_CHANGES = "changes"
_ALL_CHANGES = "all-changes"

# Compaction rewrites the whole table only once its deltas reach this fraction of the base snapshot's size.
_REWRITE_FRACTION = 0.2


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table.

    ``key``: the upsert key columns. An upsert replaces all stored rows with a matching key.
    ``month_of``: the date column used to partition the Parquet files by month.
    ``keep``: a SQL predicate. An upserted row that fails it acts as a tombstone and deletes its key.
    ``max_changes``: the number of delta commits allowed before they are compacted.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    csv: CsvFormat | None = None
    month_of: str | None = None
    keep: str | None = None
    max_changes: int = 16

    def at(self, spark: SparkSession, folder: str) -> "StoredTable":
        """Return a handle to this table under the given output folder."""
        return StoredTable(spark, self, f"{folder}/{self.name}")


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    attempt: str

    @classmethod
    def parse(cls, name: str) -> Self:
        number, kind, label, attempt = name.split(".")
        return cls(int(number), kind, label, attempt)

    @property
    def name(self) -> str:
        return f"{self.number:09d}.{self.kind}.{self.label}.{self.attempt}"


class WriteResult(NamedTuple):
    """A committed write. ``read()`` loads the written rows back from their files."""

    folder: str
    read: Callable[[], DataFrame]


class StoredTable:
    """Handle for reading and writing the table stored at a path."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path
        self.schema = StructType.fromDDL(spec.schema)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._newest() is not None

    def version(self) -> str | None:
        """Return a version string that changes with every commit, or None if there are no commits."""
        latest_commit = self._newest()
        return latest_commit and latest_commit.attempt

    def require(self) -> DataFrame:
        """Read the table, raising ``MissingInputError`` if it has never been written."""
        if not self.exists():
            raise MissingInputError(
                f"No {self.spec.name} table has been written to {self.path}"
            )
        return self.read()

    def read(self, months: Months = None) -> DataFrame:
        """Read the table, which is empty before the first commit. ``months`` prunes a month-partitioned table."""
        live_commits = self._live_commits()
        if not live_commits:
            return create_local_df(self.spark, [], self.spec.schema)
        df = self._combined(live_commits, months)
        return df.where(self.spec.keep) if self.spec.keep else df

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``, pruning month partitions where possible."""
        if not self.exists():
            return self.read()
        key_cols, months = list(self.spec.key), None
        if self.spec.month_of in key_cols:
            months = df.agg(
                F.collect_set(F.trunc(self.spec.month_of, "month").cast("string"))
            ).first()[0]
        return self.read(months).join(
            df.select(*key_cols).distinct(), key_cols, "left_semi"
        )

    def replace(self, df: DataFrame, label: str | None = None) -> WriteResult:
        """Overwrite the table with ``df``."""
        return self._write(df, _FULL, label)

    def append(self, df: DataFrame, label: str | None = None) -> WriteResult:
        """Append rows to a table that has no key."""
        if self.spec.key:
            raise ValueError(
                f"Table {self.spec.name} has a key; upsert into it instead."
            )
        return self._change(df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> WriteResult:
        """Replace the stored rows for each key in ``df`` and keep all others. Only ``df`` is written."""
        if not self.spec.key:
            raise ValueError(
                f"Table {self.spec.name} has no key; append to it instead."
            )
        return self._change(df, label)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> WriteResult:
        """Apply ``combine`` to the union of ``df`` and the stored rows with matching keys, and upsert the result.

        ``combine`` must be associative, because it is first applied to ``df`` alone.
        """
        if not self.exists():
            return self.upsert(combine(df), label)
        with cached(combine(df)) as incoming_df:
            return self.upsert(
                combine(incoming_df.unionByName(self.matching(incoming_df))), label
            )

    def compact(self) -> None:
        """Rewrite the table as a single folder of evenly sized files."""
        self.replace(self._evened(self.read()))

    def live_folders(self) -> list[str]:
        """Return the folders that make up the current table version, oldest first."""
        return [self._folder(commit) for commit in self._live_commits()]

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer use, for a retention job to expire."""
        live_commits = self._live_commits()
        names = (
            files.iter_names_descending(self.spark, self.path, "[0-9]*.*.*.*")
            if live_commits
            else ()
        )
        candidates = (
            commit
            for commit in map(_Commit.parse, names)
            if commit.number <= live_commits[-1].number
        )
        return [
            self._folder(commit) for commit in candidates if commit not in live_commits
        ]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _commits(self, label: str = "*") -> Iterator[_Commit]:
        """Iterate over the commits, newest first, using a single directory listing."""
        return map(
            _Commit.parse,
            files.iter_names_descending(
                self.spark, f"{self.path}/_commits", f"[0-9]*.*.{label}.*"
            ),
        )

    def _newest(self, label: str = "*") -> _Commit | None:
        return next(self._commits(label), None)

    def _live_commits(self) -> list[_Commit]:
        live_commits, commits = [], self._commits()
        for commit in commits:
            live_commits.append(commit)
            if commit.kind == _ALL_CHANGES:
                live_commits.append(
                    next(older for older in commits if older.kind == _FULL)
                )
            if commit.kind != _CHANGES:
                break
        return live_commits[::-1]

    def _change(self, df: DataFrame, label: str | None) -> WriteResult:
        result = self._write(df, _CHANGES, label)
        base, *deltas = self._live_commits()
        if len(deltas) > self.spec.max_changes:
            if sum(map(self._size, deltas)) >= _REWRITE_FRACTION * self._size(base):
                self.compact()
            else:
                self._write(
                    self._evened(self._combined(deltas)), _ALL_CHANGES, label=None
                )
        return result

    def _size(self, commit: _Commit) -> int:
        return files.size_in_bytes(self.spark, self._folder(commit))

    def _evened(self, df: DataFrame) -> DataFrame:
        if self.spec.csv:
            return df
        rebalanced_df = df.hint("rebalance", *self.spec.key)
        return (
            rebalanced_df.sortWithinPartitions(*self.spec.key)
            if self.spec.key
            else rebalanced_df
        )

    def _write(self, df: DataFrame, kind: str, label: str | None) -> WriteResult:
        if label and not label.replace("-", "").isalnum():
            raise ValueError(
                f"A label holds only letters, digits and hyphens, not {label!r}."
            )
        commit = self._newest(label) if label else None
        if commit is None:
            latest_commit = self._newest()
            number, kind = (
                (latest_commit.number + 1, kind) if latest_commit else (1, _FULL)
            )
            commit = _Commit(number, kind, label or "_", uuid.uuid4().hex[:12])
            self._save(df, self._folder(commit))
            files.create_marker(self.spark, f"{self.path}/_commits/{commit.name}")
        return WriteResult(self._folder(commit), partial(self._load, commit))

    def _save(self, df: DataFrame, folder: str) -> None:
        if self.spec.csv:
            self.spec.csv.write(df, self.schema.names, folder)
            return
        typed_df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )
        if self.spec.month_of:
            typed_df.withColumn(
                "month", F.trunc(self.spec.month_of, "month")
            ).write.partitionBy("month").parquet(folder)
        else:
            typed_df.write.parquet(folder)

    def _load(self, commit: _Commit, months: Months = None) -> DataFrame:
        if self.spec.csv:
            return self.spec.csv.read(self.spark, self.schema, self._folder(commit))
        folder = files.escape_glob(self._folder(commit))
        if not self.spec.month_of:
            return self.spark.read.schema(self.schema).parquet(folder)
        df = self.spark.read.schema(
            StructType([*self.schema]).add("month", DateType())
        ).parquet(folder)
        if isinstance(months, date):
            return df.where(F.col("month") >= months.replace(day=1)).drop("month")
        return (
            df if months is None else df.where(F.col("month").isin(*map(str, months)))
        ).drop("month")

    def _combined(self, commits: list[_Commit], months: Months = None) -> DataFrame:
        """Merge the given commits on read, taking each key's rows from the latest commit that contains it.

        Only the keys of the small delta commits are aggregated, so the base commit is not shuffled as long as those
        keys fit under Spark's broadcast threshold.
        """
        key_cols = list(self.spec.key)
        commit_dfs = [self._load(commit, months) for commit in commits]
        if not key_cols or len(commit_dfs) == 1:
            return reduce(DataFrame.union, commit_dfs)
        base_df, *delta_dfs = (
            df.withColumn("_part", F.lit(index)) for index, df in enumerate(commit_dfs)
        )
        changes_df = reduce(DataFrame.union, delta_dfs)
        latest_df = changes_df.groupBy(*key_cols).agg(F.max("_part").alias("_newest"))
        joined_df = base_df.union(changes_df).join(latest_df, key_cols, "left")
        return joined_df.where("_part = coalesce(_newest, 0)").select(
            *self.schema.names
        )
