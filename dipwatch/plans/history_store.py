"""Persistent history of earlier and tracked games, used to calibrate the crisis index and train models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.numeric import finite_or_null
from dipwatch.operators import features
from dipwatch.operators.crisis import FIT_SCHEMA, CrisisIndexModel, fit_crisis_index
from dipwatch.plans.datasets import ARCHIVE_INPUT_TABLES, load_archive_datasets
from dipwatch.runtime import run_concurrently, materialize, scratch_dir
from dipwatch.settings import DEFAULT_RUN_DATE
from dipwatch.sizing import tune_for_input_size
from dipwatch.sources.store import StoredTable, TableSpec

EARLIER, TRACKED = "history", "tracked"
ORIGINAL_FIT_NAME = "original"

STORED_HISTORY = TableSpec(
    "extended_history",
    """source string, series_id bigint, obs_date date, company string, close_price double, volume bigint,
       negative_pct double, trend_value double, hotfix_count bigint, market_cap double""",
    key=("source", "series_id", "obs_date"),
)
# ``fit_name`` is either ``ORIGINAL_FIT_NAME`` or the run date whose history the fit covers.
HISTORY_FITS = TableSpec(
    "history_fits", f"fit_name string, {FIT_SCHEMA}", key=("fit_name",)
)

_DOUBLE_COLUMNS = ("close_price", "negative_pct", "trend_value", "market_cap")


@tune_for_input_size(*ARCHIVE_INPUT_TABLES, "signal_history")
def history_extend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert the tracked games' rows before the run date into the stored history, and refit the crisis index.

    The table is seeded from ``signal_history``. Each run writes only new or changed rows, so reruns are idempotent
    and an interrupted run is completed by the next. The original fit is stored alongside the fit for each run date.
    Returns the history with each row's ``label`` and its index under both the original and the new fit. These are
    derived from the stored measures on read, so new data or a new fit never requires rewriting existing rows.
    """
    datasets = load_archive_datasets(spark, input_dir)
    folder = output_dir or scratch_dir(spark, "history")
    history_table = STORED_HISTORY.at(spark, folder)
    fits_table = HISTORY_FITS.at(spark, folder)
    seed_df = _to_history_schema(
        datasets.table("signal_history"), EARLIER, "game_id", "obs_date"
    )
    _, tracked_df = run_concurrently(
        lambda: history_table.upsert(seed_df, label=EARLIER),
        lambda: _to_history_schema(
            datasets.master.where(F.col("date") < run_date),
            TRACKED,
            "entity_id",
            "date",
        ),
    )
    original_fit = _get_or_store_fit(
        fits_table, datasets.crisis_fit, ORIGINAL_FIT_NAME, label=ORIGINAL_FIT_NAME
    )
    existing_df = history_table.read().where(F.col("source") == TRACKED)
    changes_df = materialize(tracked_df.exceptAll(existing_df), "history-changes")
    if not changes_df.isEmpty():
        history_table.upsert(changes_df)
    history_df = history_table.read().where(
        (F.col("source") == EARLIER) | (F.col("obs_date") < run_date)
    )
    new_fit = _get_or_store_fit(
        fits_table,
        fit_crisis_index(history_df),
        str(run_date),
        label=f"{run_date}-{history_table.version()}",
    )
    labelled_df = features.with_label_where_valid(history_df, ["source", "series_id"])
    return labelled_df.withColumns(
        {"old_index": original_fit.scaled_index(), "new_index": new_fit.scaled_index()}
    )


def read_stored_signals(spark: SparkSession, history_dir: str) -> DataFrame:
    """Read the history written by ``history_extend`` in the ``signal_history`` schema. Fails if it does not exist.

    Tracked games get a hashed surrogate key, since their ids may collide with those of earlier games.
    """
    game_id = F.when(F.col("source") == EARLIER, F.col("series_id")).otherwise(
        F.xxhash64("source", "series_id")
    )
    history_df = STORED_HISTORY.at(spark, history_dir).require()
    return history_df.select(
        game_id.alias("game_id"), "company", "obs_date", *features.MEASURE_COLUMNS
    )


def _to_history_schema(
    df: DataFrame, source: str, series_col: str, day: str
) -> DataFrame:
    measures = (
        finite_or_null(name).alias(name) if name in _DOUBLE_COLUMNS else name
        for name in features.MEASURE_COLUMNS
    )
    keys = (
        F.lit(source).alias("source"),
        F.col(series_col).alias("series_id"),
        F.col(day).alias("obs_date"),
    )
    return df.select(*keys, "company", *measures)


def _get_or_store_fit(
    fits_table: StoredTable, fit: CrisisIndexModel, name: str, label: str
) -> CrisisIndexModel:
    """Return the fit already stored under ``label``, or store and return ``fit`` if there is none."""
    fit_df = (
        fit.to_frame(fits_table.spark).withColumn("fit_name", F.lit(name)).coalesce(1)
    )
    return CrisisIndexModel.from_frame(
        fits_table.upsert(fit_df, label).read().drop("fit_name")
    )
