"""Read and write CSV files with headers directly in Spark tasks, for outputs with one file per game.

For such small files, Spark's writer spends far longer creating and committing each file than writing its rows.
"""

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dipwatch.runtime import materialize
from dipwatch.sources.crowded import BATCH_BYTES, LargeDirectory
from dipwatch.sources.task_files import FolderSpec

BYTE_ORDER_MARK = "\ufeff"

_MAX_CELL_CHARS = 2**31 - 1
_BATCH_ROWS = 10_000


def write_files(sorted_df: DataFrame, target: FolderSpec) -> DataFrame:
    """Write consecutive rows with the same ``file_name`` to one file, and return the file names.

    Each file contains the ``header`` followed by every ``line``.
    """

    def iter_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, pa.StringScalar]]:
        for batch in batches:
            offsets = pa.array(
                [0, *pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()],
                pa.int32(),
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"].cast(pa.string())), "\n"
            )
            first_rows = batch.take(offsets[:-1])
            yield from zip(
                first_rows["file_name"].to_pylist(),
                first_rows["header"].to_pylist(),
                texts,
                strict=True,
            )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = target.connect()
        for (name, header), chunks in groupby(iter_chunks(batches), itemgetter(0, 1)):
            with connection.publish(name) as stream:
                stream.write(f"{BYTE_ORDER_MARK}{header}\n".encode())
                for *_, text in chunks:
                    stream.writelines((text.as_buffer(), b"\n"))
            yield pa.record_batch({"file_name": [name]})

    return materialize(
        sorted_df.mapInArrow(write_partition, "file_name string"), "written-files"
    )


def read_subfolders(
    directory: LargeDirectory, pattern: str, header: Sequence[str]
) -> DataFrame:
    """Return the ``folder`` and ``cells`` of every record in the subfolders that match a glob. Files are streamed.

    The read fails if a file's header differs from ``header`` or a record has the wrong number of cells.
    """
    folder_spec = directory.access
    expected_header = list(header)

    def iter_records(connection, name: str) -> Iterator[list[str]]:
        with io.TextIOWrapper(
            connection.open(name), encoding="utf-8-sig", newline=""
        ) as stream:
            rows = filter(None, csv.reader(stream, strict=True))
            if (actual_header := next(rows, expected_header)) != expected_header:
                raise ValueError(
                    f"{name} in {folder_spec.path} has the header {actual_header}, not {expected_header}"
                )
            for cells in rows:
                if len(cells) != len(expected_header):
                    raise ValueError(
                        f"{name} in {folder_spec.path} has a record of {len(cells)} cells"
                    )
                yield cells

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(_MAX_CELL_CHARS)
        connection = folder_spec.connect()
        folders = []
        records = []
        n_chars = 0
        schema = pa.schema({"folder": pa.string(), "cells": pa.list_(pa.string())})
        for folder in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            for name, _ in connection.entries(folder):
                for cells in iter_records(connection, f"{folder}/{name}"):
                    folders.append(folder)
                    records.append(cells)
                    n_chars += sum(map(len, cells))
                    if n_chars >= BATCH_BYTES or len(records) == _BATCH_ROWS:
                        yield pa.record_batch([folders, records], schema)
                        folders, records, n_chars = [], [], 0
        yield pa.record_batch([folders, records], schema)

    subfolders_df = directory.dealt(directory.matching(pattern).where("size IS NULL"))
    return subfolders_df.mapInArrow(
        read_partition, "folder string, cells array<string>"
    )
