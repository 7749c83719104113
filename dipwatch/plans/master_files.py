"""Read master CSV files produced by any tool and prepare them for model scoring."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.errors import MissingFeatureError, RejectedRecordError
from dipwatch.models.bundles import Bundle
from dipwatch.operators import features
from dipwatch.operators.crisis import CrisisIndexModel
from dipwatch.operators.series import TimeSeriesSpec
from dipwatch.sources.dated_records import DatedRecords
from dipwatch.sources.exchange_files import MASTER_HEADERS, file_pattern
from dipwatch.sources.foreign_csv import CsvFiles

_MEASURE_COLUMNS = [
    column
    for column in MASTER_HEADERS
    if column not in ("date", "company", "window_start")
]
MEASURES_SCHEMA = ", ".join(
    f"{column} {'bigint' if column == 'hotfix_count' else 'double'}"
    for column in _MEASURE_COLUMNS
)

# Columns that no derived feature requires, mapped to the raw value to use when a file lacks them.
_OPTIONAL_COLUMN_DEFAULTS = dict.fromkeys(
    set(_MEASURE_COLUMNS).difference(*features.FEATURE_DEPENDENCIES.values())
) | {"market_cap": "0"}
# Break ties between same-day records by value, so results do not depend on row order within a file.
_TIEBREAKER_COLUMNS = (*_MEASURE_COLUMNS, "place")


class MasterFiles:
    """Reader for the master files in a folder. Each (file, company) pair is a separate time series."""

    def __init__(
        self, spark: SparkSession, folder: str, pattern: str = file_pattern("master")
    ):
        self.source = CsvFiles(spark, folder, pattern)
        self.source.require_any()

    @cached_property
    def records(self) -> DatedRecords:
        """All parsed records. A missing ``Market_Cap`` column defaults to 0, while a blank cell is null."""
        return DatedRecords.read(
            self.source,
            f"company string, {MEASURES_SCHEMA}",
            MASTER_HEADERS,
            _OPTIONAL_COLUMN_DEFAULTS,
        )

    def problems(self) -> DataFrame:
        """Return all record-, cell- and column-level validation errors."""
        return self.records.problems(one_per=["company"])

    def require_features(self, bundle: Bundle) -> None:
        """Raise an error naming the file and affected features if any file lacks a column required by ``bundle``."""
        dependencies = {
            feature: features.FEATURE_DEPENDENCIES.get(feature, (feature,))
            for feature in bundle.features
        }
        if bundle.crisis_fit:
            index_inputs = dict.fromkeys(
                ("crisis_index", "crisis_index_scaled"), ("negative_pct", "trend_value")
            )
            dependencies = {
                name: [dep for c in columns for dep in index_inputs.get(c, (c,))]
                for name, columns in dependencies.items()
            }
        dependencies = {"date": ["date"], "company": ["company"], **dependencies}
        required_headers = {
            feature: {MASTER_HEADERS[column] for column in columns}
            for feature, columns in dependencies.items()
        }
        if invalid_file := self.source.first_lacking(
            sorted(set().union(*required_headers.values()))
        ):
            missing_features = ", ".join(
                feature
                for feature, headers in required_headers.items()
                if headers & set(invalid_file.absent)
            )
            missing_headers = ", ".join(invalid_file.absent)
            raise MissingFeatureError(
                f"{invalid_file.file_name} lacks {missing_headers}, so these features are missing: {missing_features}"
            )

    def with_features(self, crisis_model: CrisisIndexModel | None = None) -> DataFrame:
        """Return the records with a valid date, adding the seven derived features and ``is_scorable``.

        A file's last record, ordered by company and then date, is scorable unless any record in the file was rejected
        or lost. That record may be the latest, and an older one must not be scored in its place. If given,
        ``crisis_model`` recomputes the crisis index, overriding the values in the files.
        """
        dated_df = self.records.dated.withColumn(
            "series", F.struct("file_name", "company")
        )
        features_df = features.with_risk_features(
            crisis_model.apply(dated_df) if crisis_model else dated_df,
            TimeSeriesSpec("series", ties=_TIEBREAKER_COLUMNS),
        )
        last_records_df = (
            self.records.rows.groupBy("file_name")
            .agg(
                F.max(F.struct("company", "date", *_TIEBREAKER_COLUMNS))["place"].alias(
                    "place"
                ),
                F.bool_and(F.isnotnull("date")).alias("is_scorable"),
            )
            .join(self.source.damaged, "file_name", "left_anti")
        )
        return (
            features_df.drop("series")
            .join(last_records_df, ["file_name", "place"], "left")
            .fillna(False, ["is_scorable"])
        )


def raise_on_validation_errors(errors_df: DataFrame) -> None:
    """Raise ``RejectedRecordError`` describing the first validation error, if there is one."""
    if first_error := errors_df.orderBy("file_name", "record_no", "header").first():
        location = (
            first_error.file_name
            if first_error.record_no is None
            else f"Record {first_error.record_no} of {first_error.file_name}"
        )
        column_suffix = f" in {first_error.header}" if first_error.header else ""
        value_suffix = f" ({first_error.text!r})" if first_error.text else ""
        raise RejectedRecordError(
            f"{location}: {first_error.reason}{column_suffix}{value_suffix}"
        )
