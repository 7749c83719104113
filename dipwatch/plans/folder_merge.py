"""Build the master table from a folder of CSV files written by ``data_folder_export`` or other tools."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.operators import master, patches, trends
from dipwatch.operators.crisis import fit_crisis_index
from dipwatch.operators.entities import clean_entities
from dipwatch.operators.skew import salted_join
from dipwatch.plans.exchange import (
    UNWRITTEN_FILES,
    MISSING_PATCH_FILES,
    publish_datasets,
)
from dipwatch.runtime import run_concurrently, materialize
from dipwatch.sizing import tasks_sized_for
from dipwatch.sources.dated_records import PARSE_ERROR_SCHEMA, DatedRecords
from dipwatch.sources.exchange_files import (
    MASTER_HEADERS,
    PATCH_HEADERS,
    PatchLogs,
    file_name,
    file_pattern,
    read_history,
)
from dipwatch.sources.foreign_csv import CsvFiles
from dipwatch.sources.landing import Landing
from dipwatch.sources.store import TableSpec
from dipwatch.sources.task_files import get_folder_spec

UNMERGED_ENTITIES = TableSpec(
    "reports/not_merged", "entity_id bigint, reason string, file_name string"
)
UNWRITTEN_MASTERS = replace(UNWRITTEN_FILES, name="reports/unwritten_masters")
INPUT_QUARANTINE = TableSpec("quarantine/input_records", PARSE_ERROR_SCHEMA)

# Read schema (excluding the date column) and column-to-header mapping for each dataset kind.
_INPUT_SPECS = {
    "finance": (
        """close_price double, volume bigint, company string, window_start date, daily_return double,
           volatility_7d double""",
        MASTER_HEADERS,
    ),
    "reviews": ("negative_ratio double", {}),
    "trend": ("category string, value double", {}),
}
_PATCH_INPUT_SPEC = (
    "patch_title string",
    {"date": PATCH_HEADERS["patch_date"], **PATCH_HEADERS},
)
# Required entity parameters, mapped to the error code reported when they are null.
_PARAMETER_ERROR_CODES = {
    "company": "blank_company",
    "app_id": "blank_app_id",
    "en_brand": "blank_brand",
    "market_cap": "bad_market_cap",
}


def merge_data_folder(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    history_csv: str,
    patch_files: DataFrame | None = None,
) -> DataFrame:
    """Build the master table from a folder of finance, review, trend and patch files, and export it to that folder.

    ``entities`` is the only landing table read. Each entity uses the three files named after its company, app and
    brand, even if they are shared, plus the patch log given by ``patch_files``, as in ``run_from_csv``. Blank prices
    are treated as 0. Finance and review files are deduplicated by date, keeping the last record. No state is kept
    between runs, and each run overwrites four reports in the folder:

    - ``reports/not_merged``: the invalid parameters and missing or unusable files of excluded entities.
    - ``reports/without_patch_file``: entities that have no hotfixes because they lack a usable patch log.
    - ``reports/unwritten_masters``: name collisions, invalid names and ``stale`` master files from earlier runs.
    - ``quarantine/input_records``: unparseable dates and numbers, duplicate dates and missing columns.
    """
    get_folder_spec(spark, data_dir)
    entities = materialize(
        clean_entities(Landing(spark, input_dir).table("entities")), "entities"
    )
    patch_logs = PatchLogs(entities, data_dir, patch_files)
    sources = {
        kind: CsvFiles(spark, data_dir, file_pattern(kind)) for kind in _INPUT_SPECS
    }
    with tasks_sized_for(
        spark,
        sum(
            run_concurrently(
                *(source.size for source in (patch_logs.source, *sources.values()))
            )
        ),
    ):
        return _merge_sources(entities, patch_logs, sources, data_dir, history_csv)


def _merge_sources(
    entities: DataFrame,
    patch_logs: PatchLogs,
    sources: dict[str, CsvFiles],
    data_dir: str,
    history_csv: str,
) -> DataFrame:
    spark = entities.sparkSession
    crisis_model, patch_records, *datasets = run_concurrently(
        lambda: fit_crisis_index(read_history(spark, history_csv)),
        lambda: DatedRecords.read(patch_logs.source, *_PATCH_INPUT_SPEC),
        *(
            partial(DatedRecords.read, sources[kind], *_INPUT_SPECS[kind])
            for kind in _INPUT_SPECS
        ),
    )
    inputs = dict(zip(_INPUT_SPECS, datasets, strict=True))

    def build_and_publish_master() -> DataFrame:
        excluded_df = (
            UNMERGED_ENTITIES.at(spark, data_dir)
            .replace(_find_excluded_entities(entities, inputs))
            .read()
        )
        valid_entities = materialize(
            entities.join(excluded_df, "entity_id", "left_anti"), "ready"
        )
        hotfixes_df = patch_logs.per_entity(
            patches.count_hotfixes(patch_records.dated, "file_name")
        )
        signals_df = master.join_signals(
            *_build_entity_inputs(valid_entities, inputs), hotfixes_df
        )
        master_df = materialize(
            master.build_master_from_files(signals_df, valid_entities, crisis_model),
            "master",
        )
        status_df = publish_datasets(valid_entities, data_dir, master=master_df)
        UNWRITTEN_MASTERS.at(spark, data_dir).replace(
            _find_unwritten_files(status_df, data_dir)
        )
        return master_df

    error_dfs = [
        inputs["finance"].problems(),
        inputs["reviews"].problems(),
        inputs["trend"].problems(one_per=None),
        patch_records.problems(one_per=None).join(
            patch_logs.names, "file_name", "left_semi"
        ),
    ]
    merged_df, *_ = run_concurrently(
        build_and_publish_master,
        lambda: INPUT_QUARANTINE.at(spark, data_dir).replace(
            reduce(DataFrame.union, error_dfs)
        ),
        lambda: MISSING_PATCH_FILES.at(spark, data_dir).replace(patch_logs.unusable()),
    )
    return merged_df


def _find_excluded_entities(
    entities: DataFrame, inputs: dict[str, DatedRecords]
) -> DataFrame:
    error_codes = F.array(
        *(
            F.when(F.isnull(parameter), reason)
            for parameter, reason in _PARAMETER_ERROR_CODES.items()
        )
    )
    errors_df = entities.select(
        "entity_id",
        F.explode(error_codes).alias("reason"),
        F.expr("string(NULL) AS file_name"),
    )
    for kind, records in inputs.items():
        required_files_df = entities.select("entity_id", file_name(kind)).dropna()
        errors_df = errors_df.unionByName(
            records.source.unusable(required_files_df, records.expected_headers)
        )
    return errors_df.where("reason IS NOT NULL")


def _build_entity_inputs(
    valid_entities: DataFrame, inputs: dict[str, DatedRecords]
) -> list[DataFrame]:
    """Return finance rows, review ratios and search peaks per entity, reducing each file to daily rows only once."""
    daily_by_kind = {
        "finance": inputs["finance"]
        .standing()
        .withColumnRenamed("company", "listed_as"),
        "reviews": inputs["reviews"].standing(),
        "trend": trends.compute_summary_peaks(inputs["trend"].dated, "file_name"),
    }
    return [
        salted_join(
            valid_entities.select("entity_id", file_name(kind)),
            daily_df,
            ["file_name"],
            "entity_id",
        ).drop("file_name")
        for kind, daily_df in daily_by_kind.items()
    ]


def _find_unwritten_files(status_df: DataFrame, folder: str) -> DataFrame:
    """Return the master files that could not be written, plus stale ones in the folder that this run did not write."""
    existing_df = CsvFiles(
        status_df.sparkSession, folder, file_pattern("master")
    ).listing
    stale_df = existing_df.join(
        status_df.where("status = 'written'"), "file_name", "left_anti"
    )
    return status_df.where("status != 'written'").union(
        stale_df.selectExpr("NULL", "'master'", "file_name", "'stale'")
    )
