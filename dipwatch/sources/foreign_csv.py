"""Reader for third-party CSV files with a header row. Works on any file system that Spark's readers support.

These files may have different columns, and may contain multiline quoted values that prevent splitting on line
boundaries. A first pass over the raw lines finds each file's header and detects multiline records. Spark's CSV reader
then splits every file across tasks, except for those with multiline records.

In a large directory, tasks read the small files directly and split them into records for Spark's CSV parser.
"""

import re
from collections.abc import Callable, Collection, Mapping
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from dipwatch.errors import MissingInputError, RejectedRecordError, SchemaMismatchError
from dipwatch.functions.dates import parse_foreign_date
from dipwatch.functions.evaluation import with_pushdown_barrier
from dipwatch.runtime import create_local_df, materialize
from dipwatch.sources import files
from dipwatch.sources.crowded import LargeDirectory
from dipwatch.sources.csv_files import BYTE_ORDER_MARK, DIALECT, normalize_nulls

# Broadcast the per-file column positions for up to this many files. A file name is at most 255 bytes.
MAX_BROADCAST_FILES = 100_000

# In a large directory, tasks read files up to this size fully into memory.
MAX_OPENED_BYTES = 4 << 20

# The position of a record. Within a file, positions increase in record order.
POSITION_TYPE = "struct<split: bigint, serial: bigint>"
_SINGLE_SPLIT_POSITION = "struct(0L AS split, serial) AS place"

# Disable Hadoop's checksum files on mounted directories. Hadoop cannot build a checksum path for a file name that
# contains a colon, and would reject a file edited after its checksum was written.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# File extensions that Spark's readers decompress.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

# ``from_csv`` treats U+FFFF as a line terminator, so it is escaped before parsing and restored afterwards.
_ESCAPE_SEQUENCES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))

_CELL_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_LISTING_SCHEMA = """
    file_name string, stored_name string, size bigint, header array<string>, has_line_breaks boolean, damage string"""
_CORRUPTION_MESSAGES = {
    "not_utf8": "is not encoded in UTF-8",
    "unclosed_quote": "has a quote that is never closed",
}


class CsvFiles:
    """Reader for the CSV file at ``path``, or for the files in that directory whose names match a glob.

    As elsewhere in Spark, empty files and files whose names start with ``.`` or ``_`` are treated as missing.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = "*"):
        self.spark = spark
        self.path = path
        self.pattern = pattern

    @cached_property
    def listing(self) -> DataFrame:
        """One row of metadata per ``file_name``.

        ``header`` holds the trimmed column names from the first line, and is empty if that line has an unclosed quote.

        ``damage`` is null for a valid file. After an ``unclosed_quote``, all remaining records are read as one cell.
        A ``not_utf8`` file, common in spreadsheet exports, has a null header and yields no records, because distinct
        names in it would decode to the same replacement characters.
        """
        if not files.exists(self.spark, self.path):
            return create_local_df(self.spark, [], _LISTING_SCHEMA)
        lines_df = self._lines().withColumns(
            {
                "line": F.ltrim("value", F.lit(BYTE_ORDER_MARK)),
                "valid": F.is_valid_utf8("value"),
            }
        )
        line = F.col("line")
        first_line = F.col("first_line")
        is_header_candidate = (F.col("place.split") == 0) & (F.trim(line) != "")
        has_odd_quotes = line.contains('"') & (
            F.regexp_count(line, F.lit('"')) % 2 == 1
        )
        relevant_df = lines_df.where(
            is_header_candidate
            | has_odd_quotes
            | _has_unclosed_quote(line)
            | ~F.col("valid")
        )
        file_stats_df = relevant_df.groupBy("stored_name", "size").agg(
            F.min_by(line, "place").alias("first_line"),
            F.bool_or(_has_unclosed_quote(line)).alias("has_line_breaks"),
            F.count_if(has_odd_quotes).alias("n_odd_lines"),
            F.bool_and("valid").alias("valid"),
        )
        # Without a byte order mark, English in UTF-16 is valid UTF-8 in which every other character is NUL.
        is_utf8 = F.col("valid") & ~first_line.contains("\0")
        is_unclosed = F.expr("has_line_breaks AND n_odd_lines % 2 = 1")
        cells = F.regexp_extract_all(
            F.concat(first_line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
        )
        header = F.when(_has_unclosed_quote(first_line), F.array()).otherwise(
            F.transform(cells, _parse_header_name)
        )
        listing_df = file_stats_df.withColumns(
            {
                "file_name": F.url_decode(
                    F.replace("stored_name", F.lit("+"), F.lit("%2B"))
                ),
                "header": F.when(is_utf8, header),
                "damage": F.when(~is_utf8, "not_utf8").when(
                    is_unclosed, "unclosed_quote"
                ),
            }
        )
        return materialize(
            listing_df.select(*StructType.fromDDL(_LISTING_SCHEMA).names), "csv-listing"
        )

    def size(self) -> int:
        """Return the total size of the files in bytes."""
        return self.listing.agg(F.sum("size")).first()[0] or 0

    def require_any(self) -> None:
        """Raise ``MissingInputError`` with the searched location if no file is found."""
        if self.listing.isEmpty():
            location = (
                self.path if self.pattern == "*" else f"{self.pattern} in {self.path}"
            )
            raise MissingInputError(f"There is no CSV file {location}")

    def lacking(self, headers: Collection[str]) -> DataFrame:
        """Return each ``file_name`` known to be missing any of ``headers``, with the missing ones in ``absent``."""
        return self.listing.select(
            "file_name", _missing_headers(headers).alias("absent")
        ).where("size(absent) > 0")

    @property
    def damaged(self) -> DataFrame:
        """The ``file_name`` and ``damage`` of each corrupt file that cannot be read in full."""
        return self.listing.select("file_name", "damage").dropna()

    def judged(self, headers: Collection[str]) -> DataFrame:
        """Validate each file for missing ``headers`` and corruption. ``reason`` is null for a valid ``file_name``."""
        reason = F.when(
            F.size(_missing_headers(headers)) > 0, "absent_column"
        ).otherwise(F.col("damage"))
        return self.listing.select("file_name", reason.alias("reason"))

    def unusable(self, expected_df: DataFrame, headers: Collection[str]) -> DataFrame:
        """Return the rows of ``expected_df`` whose ``file_name`` is missing or fails ``judged``, with a ``reason``."""
        joined_df = expected_df.join(
            self.judged(headers).withColumn("is_present", F.lit(True)),
            "file_name",
            "left",
        )
        reason = F.expr("IF(is_present, reason, 'absent_file') AS reason")
        return joined_df.select(*expected_df.columns, reason).where(
            "reason IS NOT NULL"
        )

    def first_lacking(self, headers: Collection[str]) -> Row | None:
        """Return the first row of ``lacking`` by file name, or None if there is none."""
        return self.lacking(headers).orderBy("file_name").first()

    def require_usable(self, headers: Collection[str]) -> None:
        """Raise if there are no files, or if a file is corrupt or missing any of ``headers``, naming that file."""
        self.require_any()
        if invalid := self.first_lacking(headers):
            raise SchemaMismatchError(
                f"{invalid.file_name} lacks {', '.join(invalid.absent)} (read from {self.path})"
            )
        if invalid := self.damaged.orderBy("file_name").first():
            raise RejectedRecordError(
                f"{invalid.file_name} {_CORRUPTION_MESSAGES[invalid.damage]} (read from {self.path})"
            )

    def records(
        self, headers: Mapping[str, str], defaults: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return each record's ``file_name``, its position (``place``), and the columns in ``headers`` as strings.

        Columns are resolved against each file's own header, and extra columns are ignored. Empty cells are null, as
        are columns missing from a file unless ``defaults`` provides a value. ``surplus_cell`` is the first cell beyond
        the header's width, which only occurs in records with an unquoted comma.
        """
        positions = {
            f"at_{column}": F.array_position("header", name)
            for column, name in headers.items()
        }
        positions["at_surplus_cell"], columns = F.size("header") + 1, [
            *headers,
            "surplus_cell",
        ]
        layouts_df = self.listing.where("header IS NOT NULL").withColumns(positions)
        is_large = F.col("size") > files.get_min_split_bytes(self.spark)
        # Only names of files larger than a split are collected, so there are fewer names than read tasks.
        stats = layouts_df.agg(
            F.count("*").alias("n_files"),
            F.bool_or("has_line_breaks").alias("has_line_breaks"),
            F.collect_list(
                F.when(F.col("has_line_breaks") & is_large, F.col("stored_name"))
            ).alias("unsplittable"),
            *(F.collect_set(position).alias(position) for position in positions),
        ).first()
        if not stats.n_files:
            columns_ddl = ", ".join(f"{column} string" for column in columns)
            return create_local_df(
                self.spark,
                [],
                f"file_name string, place {POSITION_TYPE}, {columns_ddl}",
            )

        def resolve_column(column: str) -> Column:
            position = F.col(f"at_{column}")
            value = F.when(
                position == 0, F.lit((defaults or {}).get(column)).cast("string")
            )
            for index in sorted(set(stats[f"at_{column}"]) - {0}):
                value = value.when(
                    position == index, F.nullif(f"cell_{index}", F.lit(""))
                )
            return value.alias(column)

        cells = [f"cell_{index}" for index in range(1, max(stats.at_surplus_cell) + 1)]
        dfs = []
        if self._crowd:
            small_files_df = layouts_df.where(self._is_opened).select(
                "file_name", "size", *positions
            )
            dfs.append(self._opened_cells(stats, cells, small_files_df))
            layouts_df = layouts_df.where(~self._is_opened)
        if self._scanned:
            layouts_df = layouts_df.select("stored_name", "file_name", *positions)
            layouts_df = (
                F.broadcast(layouts_df)
                if stats.n_files <= MAX_BROADCAST_FILES
                else layouts_df
            )
            dfs.append(
                self._scanned_cells(stats, cells).join(layouts_df, "stored_name")
            )
        return reduce(
            DataFrame.union,
            (
                df.select("file_name", "place", *map(resolve_column, columns))
                for df in dfs
            ),
        )

    def read(
        self, schema: StructType, headers: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read the records with ``schema``. Headers default to the column name unless mapped in ``headers``.

        Markers such as ``N/A`` become null, and dates may use any format that ``parse_foreign_date`` supports. Fails
        on a missing column, an extra cell or a value that cannot be cast to its type.
        """
        header_map = {
            column: (headers or {}).get(column, column) for column in schema.names
        }
        self.require_usable(header_map.values())
        error_message = F.format_string(
            "Surplus cell '%s' in %s", "surplus_cell", "file_name"
        )
        validated_df = self.records(header_map).where(
            F.assert_true(F.isnull("surplus_cell"), error_message).isNull()
        )
        normalized_df = normalize_nulls(validated_df.select(*header_map))
        typed_cols = {
            field.name: F.col(field.name).cast(field.dataType) for field in schema
        }
        for column in (field.name for field in schema if field.dataType == DateType()):
            parse_error = F.raise_error(
                F.format_string(
                    f"Unreadable {column} '%s' in %s", column, F.lit(self.path)
                )
            )
            typed_cols[column] = F.coalesce(
                parse_foreign_date(F.col(column)),
                F.when(F.isnotnull(column), parse_error),
            )
        return normalized_df.withColumns(typed_cols)

    @cached_property
    def _crowd(self) -> LargeDirectory | None:
        """The path as a ``LargeDirectory``, or None if it is not one or Spark's readers must list it themselves.

        They must do so for table partitions, and for file names with a colon, which Hadoop globs cannot express.
        """
        large_dir = LargeDirectory.at(self.spark, self.path)
        name = F.col("file_name")
        needs_listing = F.when(F.isnull("size"), name.contains("=")).otherwise(
            ~self._is_opened & name.contains(":")
        )
        return (
            large_dir
            if large_dir and large_dir.entries.where(needs_listing).isEmpty()
            else None
        )

    @property
    def _entries(self) -> DataFrame:
        return self._crowd.matching(self.pattern).dropna()

    @cached_property
    def _is_opened(self) -> Column:
        """A predicate for the small, uncompressed files of a large directory, which tasks read directly."""
        return (F.col("size") <= MAX_OPENED_BYTES) & ~F.col("file_name").rlike(
            _COMPRESSED_SUFFIX_PATTERN
        )

    @cached_property
    def _scanned(self) -> list[str]:
        """The paths passed to Spark's readers. For a large directory, only its large or compressed files."""
        if not self._crowd:
            return [self.path]
        return [
            f"{self.path}/{row.file_name}"
            for row in self._entries.where(~self._is_opened).collect()
        ]

    def _scan(self, kind: str, schema: str | None = None, **options) -> DataFrame:
        reader = self.spark.read.options(
            **_NO_CHECKSUM_OPTIONS, **options, pathGlobFilter=self.pattern
        )
        return reader.load(
            [files.escape_glob(path) for path in self._scanned], kind, schema
        )

    def _lines(self) -> DataFrame:
        """Read each line as a ``value``, with its source file metadata and position."""
        dfs = (
            [self._scan("text").select("value", *_source_metadata_columns())]
            if self._scanned
            else []
        )
        if self._crowd:
            lines_df = self._crowd.pieces(
                self._entries.where(self._is_opened), bytes.splitlines
            )
            dfs.append(
                lines_df.selectExpr(
                    "value",
                    "replace(file_name, '%', '%25') AS stored_name",
                    "size",
                    _SINGLE_SPLIT_POSITION,
                )
            )
        return reduce(DataFrame.union, dfs)

    def _opened_cells(
        self, stats: Row, cells: list[str], layouts_df: DataFrame
    ) -> DataFrame:
        """Read small files directly into positional columns, keeping the file's layout columns on each record."""

        def apply_replacement(text: Column, replacement: tuple[str, str]) -> Column:
            return F.replace(text, *map(F.lit, replacement))

        schema = ", ".join(f"{cell} string" for cell in cells)
        unescapes = [pair[::-1] for pair in _ESCAPE_SEQUENCES[::-1]]
        parsed = F.from_csv(
            reduce(apply_replacement, _ESCAPE_SEQUENCES, F.col("value")),
            schema,
            DIALECT,
        )
        records_df = self._crowd.pieces(
            layouts_df, _make_record_splitter(stats.has_line_breaks)
        ).where("value IS NOT NULL")
        cell_cols = (
            reduce(apply_replacement, unescapes, F.col("cells")[cell]).alias(cell)
            for cell in cells
        )
        return records_df.withColumn("cells", with_pushdown_barrier(parsed)).select(
            *layouts_df.columns, F.expr(_SINGLE_SPLIT_POSITION), *cell_cols
        )

    def _scanned_cells(self, stats: Row, cells: list[str]) -> DataFrame:
        """Scan records into positional columns. Spark applies file name and size filters before opening any file."""
        # With an unread column pruned, Spark selects cells by position and does not treat short records as malformed.
        schema = ", ".join(f"{cell} string" for cell in (*cells, "unread"))
        single_line_df = self._scan("csv", schema, **DIALECT)
        if not stats.has_line_breaks:
            return single_line_df.select(*cells, *_source_metadata_columns())
        is_small = F.col("_metadata.file_size") <= files.get_min_split_bytes(self.spark)
        use_multiline = is_small | F.col("_metadata.file_name").isin(stats.unsplittable)
        multiline_df = (
            self._scan("csv", schema, **DIALECT, multiLine=True)
            .where(use_multiline)
            .select(*cells, *_source_metadata_columns())
        )
        # Drop lines containing only spaces, to match single-line mode.
        is_blank = (F.trim(cells[0]) == "") & (F.concat_ws("", *cells[1:]) == "")
        multiline_df = multiline_df.where(
            ~F.coalesce(is_blank & (F.col(cells[0]) != ""), F.lit(False))
        )
        return multiline_df.union(
            single_line_df.where(~use_multiline).select(
                *cells, *_source_metadata_columns()
            )
        )


def _source_metadata_columns() -> list[Column]:
    split_start = F.col("_metadata.file_block_start")
    row_id = F.monotonically_increasing_id()
    return [
        F.col("_metadata.file_name").alias("stored_name"),
        F.col("_metadata.file_size").alias("size"),
        F.struct(split_start.alias("split"), row_id.alias("serial")).alias("place"),
    ]


def _make_record_splitter(
    has_line_breaks: bool,
) -> Callable[[bytes], list[bytes | None]]:
    """Return a function that splits a file into records as Spark would, skipping the header.

    The function is nested so that it is serialized by value with the tasks. A whitespace-only line is not a record,
    but if ``has_line_breaks`` is set it still occupies a position, as in Spark's own reader.
    """
    cell = rb'(?:"[^"]*+(?:"|\Z))*+[^,\r\n]*+'
    record_re = re.compile(rb"(?=[^\r\n])%b(?:,%b)*+" % (cell, cell))
    line_end_re = re.compile(rb"\r\n?|\n|\Z")
    bom = BYTE_ORDER_MARK.encode()
    whitespace = bytes(range(ord(" ") + 1))

    def split_records(content: bytes) -> list[bytes | None]:
        normalized = content.removeprefix(bom).replace(
            line_end_re.search(content)[0] or b"\n", b"\n"
        )
        lines = (
            record_re.findall(normalized)
            if b'"' in normalized
            else normalized.splitlines()
        )
        records = [line if line.strip(whitespace) else None for line in lines if line]
        return (records if has_line_breaks else list(filter(None, records)))[1:]

    return split_records


def _missing_headers(headers: Collection[str]) -> Column:
    return F.array_except(F.lit(list(headers)).cast("array<string>"), "header")


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)


def _parse_header_name(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.trim(F.when(cell.startswith('"'), unquoted).otherwise(cell))
