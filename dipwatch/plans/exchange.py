"""Jobs that import analyst-provided CSV files and export a run's datasets in the same format."""

from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.models import scoring
from dipwatch.models.bundles import Bundle
from dipwatch.operators.features import DERIVED_FEATURES
from dipwatch.operators.skew import salted_join
from dipwatch.plans import daily
from dipwatch.plans.datasets import BaseDatasets, Recent, load_recent_datasets
from dipwatch.plans.master_files import (
    MEASURES_SCHEMA,
    MasterFiles,
    raise_on_validation_errors,
)
from dipwatch.runtime import (
    run_concurrently,
    compute_fingerprint,
    materialize,
    scratch_dir,
)
from dipwatch.settings import DEFAULT_RUN_DATE, RunWindow
from dipwatch.sizing import tune_for_input_size, tasks_sized_for
from dipwatch.sources import named_csv
from dipwatch.sources.dated_records import PARSE_ERROR_SCHEMA
from dipwatch.sources.exchange_files import (
    FILE_PREFIXES,
    MASTER_HEADERS,
    PatchLogs,
    file_name,
    file_pattern,
    read_history,
)
from dipwatch.sources.files import escape_glob
from dipwatch.sources.foreign_csv import CsvFiles
from dipwatch.sources.landing import Landing
from dipwatch.sources.snapshots import find_latest_file
from dipwatch.sources.store import TableSpec
from dipwatch.sources.task_files import get_folder_spec

# File name restrictions for compatibility with common file systems.
MAX_NAME_BYTES = 200
FORBIDDEN_IN_NAME = r'[\x00-\x1F\\/:*?"<>|]'

UNWRITTEN_FILES = TableSpec(
    "reports/unwritten_files",
    "entity_id bigint, kind string, file_name string, status string",
)
MISSING_PATCH_FILES = TableSpec(
    "reports/without_patch_file", "entity_id bigint, file_name string, reason string"
)
MASTER_QUARANTINE = TableSpec("quarantine/master_records", PARSE_ERROR_SCHEMA)
IMPORTED_FEATURES = TableSpec(
    "imported_features",
    f"""file_name string, date_text string, date date, company string, {MEASURES_SCHEMA},
        {", ".join(f"{feature} double" for feature in DERIVED_FEATURES)}, is_scorable boolean""",
)

# Table spec and column-to-header mapping for each dataset kind.
_EXPORT_LAYOUTS = {
    "finance": (daily.FINANCE, MASTER_HEADERS),
    "reviews": (daily.REVIEW_SUMMARY, {}),
    "trend": (daily.TREND_SUMMARY, {}),
    "master": (daily.MASTER, MASTER_HEADERS),
}


@tune_for_input_size(*daily.RUN_INPUT_TABLES, growth=daily.RUN_EXPANSION_FACTOR)
def data_folder_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export a run's finance, review, trend and master rows as CSV files named after company, app and brand.

    On a file name collision, the entity with the highest id is written. Returns the status of each entity's files,
    with statistics from reading the written files back. Fails fast if Spark tasks cannot access the output folder.
    """
    run = load_recent_datasets(spark, input_dir, run_date)
    folder = output_dir or scratch_dir(spark, "data-folder")
    get_folder_spec(spark, folder)
    dataset_names = ("finance", "sentiment", "trend_summary")
    finance, sentiment, trend = run_concurrently(
        *(partial(run.keep, name) for name in dataset_names)
    )
    master_df = materialize(run.master, "master")
    status_df = publish_datasets(
        run.entities,
        folder,
        finance=finance,
        reviews=sentiment,
        trend=trend,
        master=master_df,
    )
    UNWRITTEN_FILES.at(spark, folder).replace(status_df.where("status != 'written'"))
    published = CsvFiles(spark, folder, file_pattern(*FILE_PREFIXES))
    date_col = F.coalesce("titled", "plain").try_cast("date")
    stats_df = (
        published.records({"titled": "Date", "plain": "date"})
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
    )
    headers_df = published.listing.selectExpr(
        "file_name", "'written' AS status", "array_join(header, ',') AS header"
    )
    written_df = headers_df.join(stats_df, "file_name")
    return status_df.join(written_df, ["file_name", "status"], "left").select(
        *status_df.columns, *written_df.columns[2:]
    )


def publish_datasets(
    entities: DataFrame, folder: str, **datasets: DataFrame
) -> DataFrame:
    """Write each dataset, keyed by kind, as one file per entity. Returns each ``file_name`` with its ``status``."""

    def get_candidate_files(kind: str) -> DataFrame:
        entities_with_data = entities.join(
            datasets[kind].select("entity_id").distinct(), "entity_id", "left_semi"
        )
        return entities_with_data.select(
            "entity_id", F.lit(kind).alias("kind"), file_name(kind)
        )

    candidates_df = materialize(
        reduce(DataFrame.union, map(get_candidate_files, datasets)), "file-claims"
    )
    owners_df = candidates_df.groupBy("file_name").agg(
        F.max("entity_id").alias("owner")
    )
    is_invalid = (F.octet_length("file_name") > MAX_NAME_BYTES) | F.col(
        "file_name"
    ).rlike(FORBIDDEN_IN_NAME)
    status = (
        F.when(is_invalid, "bad_name")
        .when(F.col("entity_id") < F.col("owner"), "collided")
        .otherwise("written")
    )
    joined_df = salted_join(
        candidates_df, owners_df, ["file_name"], spread_by="entity_id"
    )
    status_df = materialize(
        joined_df.select(*candidates_df.columns, status.alias("status")), "file-names"
    )

    def build_csv_lines(kind: str) -> DataFrame:
        spec, header_overrides = _EXPORT_LAYOUTS[kind]
        headers = {
            column: header_overrides.get(column, column)
            for column in StructType.fromDDL(spec.schema).names[1:]
        }
        writable_df = status_df.where(f"kind = '{kind}' AND status = 'written'")
        # Each file belongs to one entity, so the join's shuffle also co-locates its rows. Repartition both sides
        # explicitly, since Spark may skip or split an implicit shuffle. Each task has few file names, so a shuffle
        # hash join is cheap and avoids sorting the rows twice.
        file_names_df = writable_df.repartition("entity_id").hint("shuffle_hash")
        export_df = (
            datasets[kind].repartition("entity_id").join(file_names_df, "entity_id")
        )
        return named_csv.to_csv_lines(export_df, headers, spec.csv.order_by)

    named_csv.write_lines(
        reduce(DataFrame.union, map(build_csv_lines, datasets)),
        folder,
        are_together=True,
    )
    return status_df


def predict_from_files(
    spark: SparkSession,
    input_dir: str,
    master_dir: str,
    model_dir: str | None = None,
    newest_only: bool = False,
    answers: DataFrame | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Score the last row of each ``Master_Dataset_*.csv`` in a folder, and mark the file that was modified last.

    The files may come from any tool, may lack ``Market_Cap`` and may have blank cells. Their rows are taken by company
    and then by date. A tie in time goes to the greatest name. ``answers`` gives some ``file_name`` values a typed
    ``hotfix_answer``.

    Whatever cannot be read is named in ``quarantine/master_records`` and counted in ``n_problems``; with ``strict`` it
    fails the job. A file with an unreadable date gets no verdict, because that record may be its newest.
    """
    bundle = BaseDatasets(Landing(spark, input_dir)).bundle(model_dir)
    latest_file = find_latest_file(spark, master_dir, file_pattern("master"))
    master_files = MasterFiles(
        spark,
        master_dir,
        escape_glob(latest_file) if newest_only else file_pattern("master"),
    )
    master_files.require_features(bundle)
    with tasks_sized_for(spark, master_files.source.size()) as materialize_result:
        errors_df = _quarantine_invalid_records(
            master_files, output_dir or scratch_dir(spark, "file-prediction"), strict
        )
        return materialize_result(
            _build_file_reports(master_files, bundle, errors_df, latest_file, answers)
        )


def _build_file_reports(
    master_files: MasterFiles,
    bundle: Bundle,
    errors_df: DataFrame,
    latest_file: str,
    answers: DataFrame | None,
) -> DataFrame:
    scorable_df = (
        master_files.with_features(bundle.crisis_fit)
        .where("is_scorable")
        .withColumn("entity_id", F.col("file_name"))
    )
    if answers is not None:
        scorable_df = scoring.apply_bundle_overrides(
            scorable_df,
            answers.selectExpr("file_name AS entity_id", "hotfix_answer"),
            bundle,
        )
    reports_df = scoring.build_risk_report(
        bundle.score(scorable_df), bundle
    ).withColumnRenamed("entity_id", "file_name")
    return (
        master_files.source.listing.select(
            "file_name", (F.col("file_name") == latest_file).alias("is_newest")
        )
        .join(
            master_files.records.rows.groupBy("file_name").agg(
                F.expr("count(*) AS n_rows")
            ),
            "file_name",
            "left",
        )
        .join(
            errors_df.groupBy("file_name").agg(F.expr("count(*) AS n_problems")),
            "file_name",
            "left",
        )
        .fillna(0)
        .join(reports_df, "file_name", "left")
    )


def import_master_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Import the ``Master_Dataset_*.csv`` files in the input folder, from any tool, into a table of model features.

    Moving averages step over blank cells. Records with a readable date go to ``imported_features``, and whatever
    cannot be read is named in ``quarantine/master_records``; a rerun replaces both. With ``strict``, any problem fails
    the job instead. Returns every record, those without a date too, and marks the one per file that can be scored.
    """
    master_files = MasterFiles(spark, input_dir)
    folder = output_dir or scratch_dir(spark, "master-import")
    with tasks_sized_for(spark, master_files.source.size()):
        _quarantine_invalid_records(master_files, folder, strict)
        imported_df = (
            IMPORTED_FEATURES.at(spark, folder)
            .replace(master_files.with_features())
            .read()
        )
    undated_df = master_files.records.rows.where("date IS NULL").selectExpr(
        "file_name", "date_text", "false AS is_scorable"
    )
    dated_df = imported_df.select(
        "file_name", "date_text", "date", *DERIVED_FEATURES, "is_scorable"
    )
    return dated_df.unionByName(undated_df, allowMissingColumns=True)


def check_master_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report unparseable dates and numbers, duplicate dates and missing columns in the input folder's master files."""
    master_files = MasterFiles(spark, input_dir)
    with tasks_sized_for(spark, master_files.source.size()) as materialize_result:
        return materialize_result(master_files.problems())


def _quarantine_invalid_records(
    master_files: MasterFiles, folder: str, strict: bool
) -> DataFrame:
    errors_df = (
        MASTER_QUARANTINE.at(master_files.source.spark, folder)
        .replace(master_files.problems())
        .read()
    )
    if strict:
        raise_on_validation_errors(errors_df)
    return errors_df


class _CsvBackedDatasets(Recent):
    """Datasets for a run that reads its patch logs and calibration history from CSV files."""

    def __init__(
        self,
        reader: Landing,
        window: RunWindow,
        history_csv: str,
        patch_dir: str,
        patch_files: DataFrame | None,
    ):
        super().__init__(reader, window)
        self._history_csv = history_csv
        self.patch_logs = PatchLogs(self.entities, patch_dir, patch_files)

    def table(self, name: str) -> DataFrame:
        """Return a landing table, reading ``patches`` and ``signal_history`` from CSV instead."""
        if name == "patches":
            return self._patches
        return self._history if name == "signal_history" else super().table(name)

    def version(self, *names: str) -> str:
        """Return the combined version of the given tables, using a content fingerprint for CSV-backed ones."""
        csv_tables = [name for name in names if name in ("patches", "signal_history")]
        landing_version = super().version(
            *(name for name in names if name not in csv_tables)
        )
        return " ".join(
            [
                landing_version,
                *(compute_fingerprint(self.table(name)) for name in csv_tables),
            ]
        )

    @cached_property
    def _patches(self) -> DataFrame:
        return self.patch_logs.table()

    @cached_property
    def _history(self) -> DataFrame:
        return read_history(self.spark, self._history_csv)


@tune_for_input_size(*daily.RUN_INPUT_TABLES, growth=daily.RUN_EXPANSION_FACTOR)
def run_from_csv(
    spark: SparkSession,
    input_dir: str,
    history_csv: str,
    patch_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    model_dir: str | None = None,
    patch_files: DataFrame | None = None,
) -> DataFrame:
    """Run the daily pipeline with patch logs and calibration history from CSV, and return a per-entity summary.

    ``history_csv`` is a file or a folder of part files. ``patch_files`` maps each ``entity_id`` to the ``file_name``
    of its log in ``patch_dir``; the default is the English brand slug followed by ``_Patches.csv``. A missing log is
    treated as empty. A rerun into the same folder recomputes only the stages whose inputs have changed.
    """
    run = _CsvBackedDatasets(
        Landing(spark, input_dir),
        RunWindow(run_date),
        history_csv,
        patch_dir,
        patch_files,
    )
    bundle, patch_log, _ = run_concurrently(
        lambda: run.bundle(model_dir),
        lambda: run.table("patches"),
        lambda: run.table("signal_history"),
    )
    pipeline = daily.DailyPeaksPipeline(
        run, f"{output_dir or scratch_dir(spark, 'runs')}/{run_date}"
    )
    (_, sentiment, _, master_df, predictions_df), _ = run_concurrently(
        lambda: pipeline.finish(bundle),
        lambda: pipeline.table(MISSING_PATCH_FILES).replace(run.patch_logs.unusable()),
    )
    metrics = {
        "patch_rows": (patch_log, "count(*)"),
        "bad_dates": (pipeline.table(daily.UNDATED_PATCHES).read(), "count(*)"),
        "target_days": (run.targets, "count(*)"),
        "review_votes": (sentiment, "sum(total_votes)"),
    }
    summary_df = run.entities.select("entity_id")
    for name, (df, agg_expr) in metrics.items():
        summary_df = summary_df.join(
            df.groupBy("entity_id").agg(F.expr(agg_expr).alias(name)),
            "entity_id",
            "left",
        )
    scored_df = master_df.groupBy("entity_id").agg(
        F.sum("hotfix_count").alias("hotfixes"),
        F.max_by("crisis_index_scaled", "date").alias("crisis_index_scaled"),
    )
    scored_df = scored_df.join(
        predictions_df.select("entity_id", "drop_probability", "risk_status"),
        "entity_id",
    )
    return pipeline.with_outcome(summary_df.fillna(0)).join(
        scored_df, "entity_id", "left"
    )
