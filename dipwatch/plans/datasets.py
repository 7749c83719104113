"""Dataset definitions that apply the operators to the landing tables. Each dataset is a DataFrame used by jobs."""

from collections.abc import Callable
from datetime import date
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from dipwatch.errors import NotEnoughDataError
from dipwatch.models.bundles import CURRENT, Bundle, ModelRegistry, get_bundle
from dipwatch.models.scoring import get_latest_features
from dipwatch.operators import (
    events,
    features,
    master,
    patches,
    prices,
    reviews,
    trends,
)
from dipwatch.operators.crisis import CrisisIndexModel, fit_crisis_index, has_pair
from dipwatch.operators.entities import clean_entities
from dipwatch.runtime import run_concurrently, materialize
from dipwatch.settings import DEFAULT_RUN_DATE, RunWindow
from dipwatch.sources import review_pages
from dipwatch.sources.landing import Landing

# Input tables that determine the size of the full-history master table.
ARCHIVE_INPUT_TABLES = (
    "entities",
    "price_bars",
    "reviews",
    "patches",
    "trend_en",
    "trend_ko",
    "trend_phrases",
)


class BaseDatasets:
    """Datasets shared by all jobs: cleaned entities, daily patch counts, search feeds and the fitted crisis index."""

    def __init__(self, landing: Landing):
        self.landing = landing
        self.spark = landing.spark

    def table(self, name: str) -> DataFrame:
        """Read a landing table."""
        return self.landing.table(name)

    def version(self, *names: str) -> str:
        """Return a version string that changes whenever any of the named tables changes."""
        return self.landing.version(*names)

    def bundle(self, model_dir: str | None = None) -> Bundle:
        """Load the current model bundle from a training job's ``model_dir`` if given, otherwise from the landing table.

        Fails if the bundle is missing or requires a feature that no job produces.
        """
        if model_dir:
            bundle = ModelRegistry(self.spark, model_dir).load(CURRENT)
        else:
            bundle = get_bundle(
                self.table("model_bundles"), CURRENT, self.landing.path("model_bundles")
            )
        bundle.require_features(features.AVAILABLE_FEATURES)
        return bundle

    @cached_property
    def entities(self) -> DataFrame:
        """The cleaned entities."""
        return clean_entities(self.table("entities"))

    @cached_property
    def hotfixes(self) -> DataFrame:
        """Patch and hotfix counts per entity and day."""
        return patches.count_daily_hotfixes(self.table("patches"))

    @cached_property
    def trend_feeds(self) -> DataFrame:
        """The union of the English and Korean search batches, in wide format."""
        return trends.union_feeds(self.table("trend_en"), self.table("trend_ko"))

    @cached_property
    def taxonomy(self) -> DataFrame:
        """Lookup table mapping each search term to its language, category and keyword."""
        return self.landing.lookup("term_taxonomy")

    @cached_property
    def crisis_fit(self) -> CrisisIndexModel:
        """The crisis index model, fitted on the full signal history on first access."""
        return fit_crisis_index(self.table("signal_history"))


class Recent(BaseDatasets):
    """Datasets for a single daily run."""

    def __init__(self, landing: Landing, window: RunWindow):
        super().__init__(landing)
        self.window = window
        self._written: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def _once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a small dataset on first access and reuse it across concurrent stages."""
        with self._locks.setdefault(name, Lock()):
            if name not in self._written:
                self._written[name] = materialize(build_fn(), name)
            return self._written[name]

    def keep(self, dataset_name: str) -> DataFrame:
        """Materialize the named dataset so that datasets derived from it afterwards do not recompute it."""
        setattr(
            self, dataset_name, materialize(getattr(self, dataset_name), dataset_name)
        )
        return getattr(self, dataset_name)

    @property
    def entities(self) -> DataFrame:
        """The cleaned entities, materialized once per run."""
        return self._once("entities", lambda: clean_entities(self.table("entities")))

    @cached_property
    def finance(self) -> DataFrame:
        """Weekday prices, returns and volatility."""
        return prices.build_recent_finance(
            self.entities, self.table("price_bars"), self.window
        )

    @property
    def targets(self) -> DataFrame:
        """Launch and patch dates on or after the start of the run window."""
        start_date = self.window.start
        return self._once(
            "targets",
            lambda: events.get_target_dates(
                self.entities, self.table("patches"), start_date
            ),
        )

    @cached_property
    def sentiment(self) -> DataFrame:
        """Vote ratios on target dates. Pages in untracked languages or for games with no target date are not parsed."""
        pages_df = (
            self.table("review_pages")
            .where("http_status = 200")
            .where(reviews.is_tracked_language())
        )
        target_pages_df = pages_df.join(self.targets, "entity_id", "left_semi")
        crawled_df = review_pages.extract_reviews(
            review_pages.parse_pages(target_pages_df)
        )
        return reviews.compute_event_sentiment(
            crawled_df, self.entities.where("has_app_id"), self.targets
        )

    @cached_property
    def trend_summary(self) -> DataFrame:
        """The latest search batches in long format, with taxonomy tags."""
        return trends.build_trend_summary(
            self.trend_feeds, self.entities, self.taxonomy, self.window
        )

    @cached_property
    def attached(self) -> DataFrame:
        """Finance rows joined with their signals, before missing values are imputed."""
        peaks_df = trends.compute_summary_peaks(self.trend_summary)
        return master.join_signals(
            self.finance, self.sentiment, peaks_df, self.hotfixes
        )

    @cached_property
    def master(self) -> DataFrame:
        """The master table, computed directly from the landing tables."""
        crisis_model, joined_df = run_concurrently(
            lambda: self.crisis_fit, lambda: self.attached
        )
        return master.build_recent_master(joined_df, self.entities, crisis_model)

    @cached_property
    def features(self) -> DataFrame:
        """The master table with the model features."""
        return features.with_risk_features(self.master)

    def to_score(self, model_dir: str | None = None) -> tuple[Bundle, DataFrame]:
        """Return the current bundle and each entity's latest feature row, prepared for scoring with that bundle."""
        bundle, master_df = run_concurrently(
            lambda: self.bundle(model_dir), lambda: self.master
        )
        return bundle, get_latest_features(master_df, self.entities, bundle)


class _UnmaterializedMixin(Recent):
    def _once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return build_fn()


class ArchiveDatasets(BaseDatasets):
    """Datasets covering all ingested data for the tracked games."""

    @cached_property
    def price_series(self) -> DataFrame:
        """The full weekday price series for each ticker."""
        return prices.price_series(prices.get_latest_bars(self.table("price_bars")))

    @cached_property
    def targets(self) -> DataFrame:
        """All launch and patch dates."""
        return events.get_target_dates(self.entities, self.table("patches"))

    @cached_property
    def votes(self) -> DataFrame:
        """Vote counts per local date."""
        return reviews.count_daily_votes(self.table("reviews"), self.entities)

    @cached_property
    def sentiment(self) -> DataFrame:
        """Vote ratios on target dates."""
        return reviews.compute_event_sentiment(
            self.table("reviews"), self.entities, self.targets
        )

    @cached_property
    def peaks(self) -> DataFrame:
        """Daily peak search interest for negative terms."""
        return trends.compute_daily_peaks(
            self.trend_feeds, self.table("trend_phrases"), self.taxonomy
        )

    @cached_property
    def attached(self) -> DataFrame:
        """Each entity's price series joined with its signals, before missing values are imputed."""
        finance_df = master.build_finance_history(self.entities, self.price_series)
        return master.join_signals(
            finance_df, self.sentiment, self.peaks, self.hotfixes
        )

    @cached_property
    def master(self) -> DataFrame:
        """The master table for all dates."""
        crisis_model, joined_df = run_concurrently(
            lambda: self.crisis_fit, lambda: self.attached
        )
        return master.build_master_history(joined_df, self.entities, crisis_model)


class HistoryDatasets(BaseDatasets):
    """Datasets for the historical games used to calibrate, train and test the models."""

    @cached_property
    def calibrating(self) -> DataFrame:
        """Rows used to fit the crisis index."""
        return self.table("signal_history").where(has_pair())

    @cached_property
    def usable(self) -> DataFrame:
        """Rows whose measures are all valid."""
        return features.filter_valid_history(self.table("signal_history"))

    @cached_property
    def features(self) -> DataFrame:
        """The thirteen model features and the nullable label for each valid row."""
        windowed_df = features.with_window_features(features.with_label(self.usable))
        columns = ("game_id", "obs_date", "company", *features.MODEL_FEATURES, "label")
        return features.with_row_features(windowed_df, self._fit_or_neutral()).select(
            *columns
        )

    def _fit_or_neutral(self) -> CrisisIndexModel:
        """Return the fitted model or a neutral fallback. With no rows to fit there are no valid rows, so any model works."""
        try:
            return self.crisis_fit
        except NotEnoughDataError:
            return CrisisIndexModel(
                n_rows=0,
                mean_neg=0,
                sd_neg=1,
                mean_trend=0,
                sd_trend=1,
                load_neg=0,
                load_trend=0,
            )


def load_recent_datasets(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> Recent:
    """Return the datasets for the run on ``run_date``."""
    return Recent(Landing(spark, input_dir), RunWindow(run_date))


def load_single_stage_datasets(
    spark: SparkSession, input_dir: str, run_date: date
) -> Recent:
    """Like ``load_recent_datasets``, but skip materialization, which only helps when several stages share a dataset."""
    return _UnmaterializedMixin(Landing(spark, input_dir), RunWindow(run_date))


def load_archive_datasets(spark: SparkSession, input_dir: str) -> ArchiveDatasets:
    """Return the datasets covering all ingested dates."""
    return ArchiveDatasets(Landing(spark, input_dir))


def history(spark: SparkSession, input_dir: str) -> HistoryDatasets:
    """Return the datasets for the historical games."""
    return HistoryDatasets(Landing(spark, input_dir))
