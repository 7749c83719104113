"""Read and write WARC 1.1 files with one gzip member per record.

Both return an *index*: the ``file``, ``offset``, ``length`` and SHA-256 ``digest`` of each record's stored bytes.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dipwatch.llm.tables import deduplicate_by_id, total, write_table
from dipwatch.runtime import scratch_dir
from dipwatch.sources import files
from dipwatch.sources.task_files import get_folder_spec

READ_BYTES = 1 << 20

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_INDEX_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
    ("digest", pa.binary()),
]
_WRITE_RESULT_SCHEMA = pa.schema([*_INDEX_FIELDS, ("page_id", pa.int64())])
_MEMBERS_SCHEMA = pa.schema([("page_id", pa.int64()), ("member", pa.binary())])
_READ_RESULT_SCHEMA = pa.schema(
    [
        *_INDEX_FIELDS,
        ("readable", pa.bool_()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 1 << 30,
    min_files: int = 16,
    level: int = 1,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files to a new ``folder`` and return the index with ``page_id``.

    Pages are hash-partitioned by id across at least ``min_files`` files of about ``file_bytes`` uncompressed bytes,
    and compressed at gzip ``level``. ``captured_at`` is in UTC. Output is deterministic, so task retries are idempotent.

    Null URLs are omitted from the header, and control characters and spaces in URLs are percent-encoded. Null HTML is
    written as an empty record marked as truncated, and long pages are never split across records. Ids are handled as
    in ``deduplicate_by_id``, other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    target = get_folder_spec(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    unique_pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    n_files = max(
        min_files, total(unique_pages, F.octet_length("html")) // file_bytes + 1
    )

    def compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                _serialize_record(**page, captured_at=captured_at)
                for page in batch.to_pylist()
            )
            members = [zlib.compress(record, level, _GZIP_WBITS) for record in records]
            yield pa.record_batch([batch["page_id"], members], _MEMBERS_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = target.connect()
        for file_name, members in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            index, offset = [], 0
            with connection.publish(file_name) as stream:
                for row in members:
                    length = stream.write(row["member"])
                    index.append(
                        (
                            file_name,
                            offset,
                            length,
                            hashlib.sha256(row["member"]).digest(),
                            row["page_id"],
                        )
                    )
                    offset += length
            yield pa.record_batch(list(zip(*index)), _WRITE_RESULT_SCHEMA)

    file_col = F.format_string(
        "pages-%06d.warc.gz", F.pmod(F.xxhash64("page_id"), F.lit(n_files))
    )
    members = unique_pages.withColumn("html", F.col("html").cast("binary")).mapInArrow(
        compress_records, from_arrow_schema(_MEMBERS_SCHEMA)
    )
    sorted_members = (
        members.withColumn("file", file_col)
        .repartition("file")
        .sortWithinPartitions("file", "page_id")
    )
    index = write_table(
        sorted_members.mapInArrow(
            write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        ),
        scratch_dir(spark, "warc-index"),
    )
    files.create_marker(spark, f"{folder}/_SUCCESS")
    return index


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records of every ``*.warc.gz`` file in ``folder``.

    Returns the index plus ``readable``, ``record_type``, ``record_id``, ``url`` and ``payload``. HTTP headers are
    stripped from response payloads. Corrupt bytes produce a row with ``readable`` set to false, and reading resumes at
    the next record. An empty record marked as truncated has a null payload. A folder with no matching files produces
    empty output.
    """
    source = get_folder_spec(spark, folder)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(files.escape_glob(folder))
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = source.connect()
        for file_name in (
            file_name for batch in batches for file_name in batch["file"].to_pylist()
        ):
            buffer, buffered_bytes = [], 0
            with connection.open_if_present(file_name) as stream:
                for record in _iter_records(stream):
                    buffer.append({"file": file_name, **record})
                    buffered_bytes += len(record.get("payload") or b"") + 256
                    if buffered_bytes >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _READ_RESULT_SCHEMA)
                        buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _READ_RESULT_SCHEMA)

    return listing.select(F.substring_index("path", "/", -1).alias("file")).mapInArrow(
        read_partition, from_arrow_schema(_READ_RESULT_SCHEMA)
    )


def range_digest(stream: BinaryIO, start: int, end: int) -> bytes:
    """Return the SHA-256 digest of the byte range ``[start, end)``, which must lie within the file."""
    digest = hashlib.sha256()
    stream.seek(start)
    for offset in range(start, end, READ_BYTES):
        digest.update(stream.read(min(READ_BYTES, end - offset)))
    return digest.digest()


def _serialize_record(
    page_id: int, url: str | None, html: bytes | None, captured_at: datetime
) -> bytes:
    block = html or b""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {captured_at} {digest}').urn}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha256:{digest}",
        "WARC-Truncated": "unspecified" if html is None else None,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    offset, file_size = 0, stream.seek(0, io.SEEK_END)
    while offset < file_size:
        try:
            content, end = _decompress_member(stream, offset)
        except zlib.error:
            content, end = b"", _find_next_member(stream, offset + 1, file_size)
        yield {
            "offset": offset,
            "length": end - offset,
            "digest": range_digest(stream, offset, end),
            **_parse_record(content),
        }
        offset = end


def _decompress_member(stream: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return its content and end offset."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while not decompressor.eof:
        if not (chunk := stream.read(io.DEFAULT_BUFFER_SIZE)):
            raise zlib.error("The file ends inside a member.")
        parts.append(decompressor.decompress(chunk))
    return b"".join(parts), stream.tell() - len(decompressor.unused_data)


def _find_next_member(stream: BinaryIO, start: int, file_size: int) -> int:
    for offset in range(start, file_size, READ_BYTES):
        stream.seek(offset)
        if (
            magic_pos := stream.read(READ_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
        ) >= 0:
            return offset + magic_pos
    return file_size


def _parse_record(content: bytes) -> dict:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(_BLANK_LINE)
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        return {"readable": False}
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(_BLANK_LINE)[2]
    return {
        "readable": True,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "payload": None if "warc-truncated" in fields and not block else block,
    }
