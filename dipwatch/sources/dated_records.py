"""Parse daily records from possibly malformed CSV files, reporting parse errors without failing the read."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.functions.dates import parse_foreign_date
from dipwatch.functions.numeric import parse_number, parse_whole_number
from dipwatch.functions.text import is_missing, trimmed
from dipwatch.runtime import materialize
from dipwatch.sources.foreign_csv import CsvFiles

# Each error ``reason`` and how it is handled:
#   missing_date, unreadable_date   the record is rejected
#   surplus_cell                    the record is rejected, since its cells may be misaligned with the header
#   unreadable_value                the value is treated as null
#   repeated_date                   reported on the last record with that date; all duplicates are kept
#   absent_column                   reported once per file, with no ``record_no``; the column is null throughout
#   unclosed_quote                  reported once per file; later records are read as part of the quoted cell
#   not_utf8                        reported once per file; none of its records are read
PARSE_ERROR_SCHEMA = (
    "file_name string, record_no bigint, header string, text string, reason string"
)

_PARSERS = {
    "double": parse_number,
    "bigint": parse_whole_number,
    "date": parse_foreign_date,
}


@dataclass(frozen=True)
class DatedRecords:
    """Typed records from a set of CSV files, parsed once and materialized.

    ``rows`` contains ``file_name``, ``place``, the raw ``date_text``, the parsed ``date`` and the ``values``
    columns. Rejected records have a null ``date``.
    """

    source: CsvFiles
    rows: DataFrame
    values: Sequence[str]
    date_header: str
    expected_headers: Sequence[str]

    @classmethod
    def read(
        cls,
        source: CsvFiles,
        value_schema: str,
        headers: Mapping[str, str],
        defaults: Mapping[str, str] | None = None,
    ) -> Self:
        """Parse ``date`` and the string, double, bigint and date columns in the DDL ``value_schema``.

        Headers default to the column name unless mapped in ``headers``. Columns in ``defaults`` are optional.
        Strings are left unchanged. Blank cells and markers such as ``NaN`` parse to null numbers and are not errors.
        """
        dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(value_schema)
        }
        header_map = {
            column: headers.get(column, column) for column in ("date", *dtypes)
        }
        parsers = {
            column: _PARSERS[dtype]
            for column, dtype in dtypes.items()
            if dtype != "string"
        }
        raw_cols = {f"{column}_text": F.col(column) for column in ("date", *parsers)}
        parsed_df = (
            source.records(header_map, defaults)
            .withColumns(raw_cols)
            .withColumns(
                {
                    column: parse(F.col(column))
                    for column, parse in {"date": parse_foreign_date, **parsers}.items()
                }
            )
        )

        def build_error(
            column: str, missing_reason: str | None, invalid_reason: str
        ) -> Column:
            raw = F.col(f"{column}_text")
            reason = F.when(
                is_missing(trimmed(raw)), F.lit(missing_reason).cast("string")
            ).otherwise(invalid_reason)
            error = F.struct(
                F.lit(header_map[column]).alias("header"),
                raw.alias("text"),
                reason.alias("reason"),
            )
            return F.when(F.isnull(column), error)

        errors = F.array(
            build_error("date", "missing_date", "unreadable_date"),
            *(build_error(column, None, "unreadable_value") for column in parsers),
        )
        is_aligned = F.isnull("surplus_cell")
        surplus_error = F.expr(
            "array(struct(string(NULL) AS header, surplus_cell AS text, 'surplus_cell' AS reason))"
        )
        validated_df = parsed_df.withColumns(
            {
                "date": F.when(is_aligned, F.col("date")),
                "flaws": F.when(
                    is_aligned, F.filter(errors, lambda x: x["reason"].isNotNull())
                ).otherwise(surplus_error),
            }
        )
        df = materialize(
            validated_df.select(
                "file_name", "place", "date_text", *header_map, "flaws"
            ),
            "dated-records",
        )
        required_headers = [
            header
            for column, header in header_map.items()
            if column not in (defaults or {})
        ]
        return cls(source, df, list(dtypes), header_map["date"], required_headers)

    @property
    def dated(self) -> DataFrame:
        """The records with a valid date."""
        return self.rows.where("date IS NOT NULL").drop("flaws")

    def standing(self) -> DataFrame:
        """Deduplicate by file and date, keeping the last record since it is treated as a correction."""
        last_values = F.max_by(F.struct(*self.values), "place").alias("last")
        return (
            self.dated.groupBy("file_name", "date")
            .agg(last_values)
            .select("file_name", "date", "last.*")
        )

    def problems(self, one_per: Sequence[str] | None = ()) -> DataFrame:
        """Return errors as ``PARSE_ERROR_SCHEMA`` rows.

        Records must be unique by file, date and the ``one_per`` columns. Pass None to skip the duplicate check.
        """
        error_dfs = [self.rows.select("file_name", "place", F.inline("flaws"))]
        if one_per is not None:
            counts_df = self.dated.groupBy("file_name", "date", *one_per).agg(
                F.count("*").alias("n"),
                F.max(F.struct("place", "date_text")).alias("last"),
            )
            duplicate_error_cols = (
                F.lit(self.date_header),
                "last.date_text",
                F.lit("repeated_date"),
            )
            error_dfs.append(
                counts_df.where("n > 1").select(
                    "file_name", "last.place", *duplicate_error_cols
                )
            )
        missing_df = self.source.lacking(self.expected_headers).selectExpr(
            "file_name",
            "bigint(NULL)",
            "explode(absent)",
            "string(NULL)",
            "'absent_column'",
        )
        corrupt_df = self.source.damaged.selectExpr(
            "file_name", "bigint(NULL)", "string(NULL)", "string(NULL)", "damage"
        )
        return (
            add_record_numbers(reduce(DataFrame.union, error_dfs), self.rows)
            .union(missing_df)
            .union(corrupt_df)
        )


def add_record_numbers(subset_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Replace ``place`` with a 1-based, per-file ``record_no`` for a subset of the materialized ``records_df``.

    The window sorts only one row per file split, so a large file does not pass through a single task.
    """
    splits_df = records_df.groupBy("file_name", "place.split").agg(
        F.min("place.serial").alias("first"), F.count("*").alias("n")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("n")
    offsets_df = splits_df.select(
        "file_name", "split", (preceding_count + 1 - F.col("first")).alias("shift")
    )
    joined_df = subset_df.withColumn("split", F.col("place.split")).join(
        offsets_df, ["file_name", "split"]
    )
    record_no = F.expr("place.serial + shift AS record_no")
    return joined_df.select(
        *(record_no if column == "place" else column for column in subset_df.columns)
    )
