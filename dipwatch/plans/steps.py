"""Debug views that expose the intermediate results of other jobs, for tracing unexpected values to their source.

Each view returns the output of a single pipeline step and adds no business logic.
"""

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.text import last_word
from dipwatch.models import scoring
from dipwatch.models.bundles import ModelRegistry
from dipwatch.models.examples import build_company_folds
from dipwatch.operators import (
    entities,
    events,
    features,
    master,
    patches,
    prices,
    reviews,
    trends,
)
from dipwatch.operators.series import BY_ENTITY, BY_GAME
from dipwatch.plans.datasets import load_archive_datasets, history, load_recent_datasets
from dipwatch.runtime import materialize, scratch_dir
from dipwatch.settings import DEFAULT_RUN_DATE
from dipwatch.sources import patch_pages
from dipwatch.sources.landing import Landing

_GAME_DATE_KEY = ("game_id", "obs_date")
_SIGNAL_COLUMNS = ("entity_id", "date", "negative_pct", "trend_value", "hotfix_count")


# Entities and prices


def entity_slug(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the slugs used in each entity's file names."""
    return entities.build_slugs(load_archive_datasets(spark, input_dir).entities)


def price_bars_scan(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the latest version of each price bar that a run reads, per entity."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    bars_df = prices.get_latest_bars(
        prices.filter_bars_for_run(datasets.table("price_bars"), datasets.window)
    )
    return prices.per_entity(datasets.entities, bars_df).selectExpr(
        "entity_id", "bar_date AS date", "close_price", "volume"
    )


def weekday_spine(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each entity's weekday date spine for a run, including the warm-up period."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    return BY_ENTITY.weekday_spine(
        datasets.table("entities"), datasets.window.warmup_start, run_date
    )


def calendar_align(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align each ticker's bars to a weekday calendar, with nulls for missing days."""
    return prices.align_bars_to_weekdays(
        prices.get_latest_bars(Landing(spark, input_dir).table("price_bars"))
    )


def forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each ticker's weekday bars with missing days forward-filled."""
    return prices.forward_fill_bars(calendar_align(spark, input_dir))


def daily_return(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each ticker's close prices and daily returns."""
    return load_archive_datasets(spark, input_dir).price_series.select(
        "ticker", "date", "close_price", "daily_return"
    )


def rolling_volatility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each ticker's daily returns and seven-day rolling volatility."""
    return load_archive_datasets(spark, input_dir).price_series.select(
        "ticker", "date", "daily_return", "volatility_7d"
    )


def lookback_trim(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a run's price series without the warm-up period, before nulls are filled."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    return prices.build_recent_prices(datasets.table("price_bars"), datasets.window)


def zero_fill(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a run's price series with nulls replaced by 0."""
    return prices.fill_nulls_with_zero(lookback_trim(spark, input_dir, run_date))


def entity_enrich(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each entity's full price series, enriched with company and market cap."""
    datasets = load_archive_datasets(spark, input_dir)
    return master.build_finance_history(datasets.entities, datasets.price_series)


# Patches and target dates


def patch_table_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the build rows from all saved patch pages."""
    extracted_df = patch_pages.extract_builds(
        Landing(spark, input_dir).table("patch_pages")
    )
    return patch_pages.filter_build_rows(extracted_df).drop("fetched_at")


def parse_mixed_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each patch's raw date string and parsed UTC date."""
    parsed_df = patches.with_utc_time(Landing(spark, input_dir).table("patches"))
    return parsed_df.select("entity_id", "build_id", "patch_date", "utc_date")


def patch_local_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count patches per game and local date."""
    datasets = load_archive_datasets(spark, input_dir)
    return patches.count_patches_by_local_date(
        datasets.table("patches"), datasets.entities
    )


def hotfix_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each patch's title with a 0/1 hotfix flag."""
    is_hotfix_col = (
        patches.is_hotfix(F.col("patch_title")).cast("int").alias("is_hotfix")
    )
    return (
        Landing(spark, input_dir)
        .table("patches")
        .select("entity_id", "build_id", "patch_title", is_hotfix_col)
    )


def launch_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the target dates in each game's launch window."""
    return events.get_launch_window_dates(
        load_archive_datasets(spark, input_dir).entities
    )


def patch_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the target dates in each patch window, with duplicates where windows overlap."""
    datasets = load_archive_datasets(spark, input_dir)
    return events.get_patch_window_dates(datasets.table("patches"), datasets.entities)


def target_date_union(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each game's distinct target dates across the full archive."""
    return load_archive_datasets(spark, input_dir).targets


# Reviews


def language_union(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter archived reviews to the tracked languages."""
    return (
        Landing(spark, input_dir).table("reviews").where(reviews.is_tracked_language())
    )


def playtime_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter archived reviews to those that meet the minimum playtime."""
    return Landing(spark, input_dir).table("reviews").where(reviews.has_min_playtime())


def epoch_local_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each eligible review with its local date."""
    datasets = load_archive_datasets(spark, input_dir)
    return reviews.with_local_date(
        reviews.filter_eligible_reviews(datasets.table("reviews")), datasets.entities
    )


def reviews_in_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the individual reviews that contribute to sentiment on target dates."""
    # Materialize first: Spark only splits a skewed (game, date) join key if the other side is not an aggregation.
    targets_df = materialize(target_date_union(spark, input_dir), "targets")
    return reviews.filter_to_target_dates(
        epoch_local_date(spark, input_dir), targets_df
    )


def daily_review_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each game's daily vote shares, including non-target dates."""
    return reviews.with_vote_shares(load_archive_datasets(spark, input_dir).votes)


def negative_percent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the negative review percentage used in the master table."""
    return reviews.compute_negative_pct(
        load_archive_datasets(spark, input_dir).sentiment
    )


# Search interest


def trend_batch_ingest(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return both feeds' rows in the report window that were fetched by the run date, including partial rows."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    return datasets.trend_feeds.where(
        trends.is_fetched_by_run_date(datasets.window)
        & trends.is_in_report_window(datasets.window)
    ).drop(*trends.PARTIAL_FLAG_COLUMNS)


def trend_batch_join(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each game's latest English and Korean batches, joined by date."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    return trends.get_latest_batches(datasets.trend_feeds, datasets.window)


def keyword_align(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the joined batches with missing values filled for every requested term."""
    return trends.fill_missing_values(trend_batch_join(spark, input_dir, run_date))


def trend_unpivot(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Unpivot the joined batches to one row per date and phrase, before tagging."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    return trends.unpivot_phrases(
        keyword_align(spark, input_dir, run_date), datasets.entities, datasets.window
    )


def days_from_event(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the offset in days from the run date for each phrase and date."""
    phrases_df = trend_unpivot(spark, input_dir, run_date)
    return phrases_df.select(
        "entity_id", "raw_keyword", "date", "event_date", "days_from_event"
    )


def last_token(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each game's distinct free-text phrases with their last token."""
    phrases_df = (
        Landing(spark, input_dir)
        .table("trend_phrases")
        .select("entity_id", "raw_keyword")
        .distinct()
    )
    return phrases_df.withColumn("term", last_word("raw_keyword"))


def taxonomy_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each game's free-text phrases with their taxonomy tags."""
    return trends.tag_terms(
        last_token(spark, input_dir), load_archive_datasets(spark, input_dir).taxonomy
    )


def negative_category_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter free-text phrase rows to the negative categories, which count toward the daily peak."""
    datasets = load_archive_datasets(spark, input_dir)
    return trends.filter_negative_categories(
        trends.tag_phrases(datasets.table("trend_phrases"), datasets.taxonomy)
    )


def ordered_output(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the trend summary for all games, sorted for display."""
    return load_recent_datasets(spark, input_dir, run_date).trend_summary.orderBy(
        *trends.SUMMARY_SORT_COLUMNS, "entity_id"
    )


# Master table and crisis index


def signal_join(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the signals joined to a run's finance rows, before imputation."""
    return load_recent_datasets(spark, input_dir, run_date).attached.select(
        *_SIGNAL_COLUMNS
    )


def gap_fill(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the signals joined to a run's finance rows, with missing values imputed."""
    return master.impute_signals(
        signal_join(spark, input_dir, run_date), look_ahead=True
    )


def standardize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the z-scores of the historical review and trend signals."""
    datasets = history(spark, input_dir)
    return datasets.calibrating.withColumns(datasets.crisis_fit.z_scores()).select(
        *_GAME_DATE_KEY, "z_neg", "z_trend"
    )


def first_component(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unscaled historical crisis index."""
    datasets = history(spark, input_dir)
    return datasets.calibrating.select(
        *_GAME_DATE_KEY, datasets.crisis_fit.index().alias("crisis_index")
    )


def minmax_rescale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the historical crisis index before and after min-max scaling."""
    datasets = history(spark, input_dir)
    return datasets.crisis_fit.apply(datasets.calibrating).select(
        *_GAME_DATE_KEY, "crisis_index", "crisis_index_scaled"
    )


def crisis_index(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Apply the crisis index model fitted on the history to a run's imputed signals."""
    return history(spark, input_dir).crisis_fit.apply(
        gap_fill(spark, input_dir, run_date)
    )


def master_projection(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a run's master table without writing any output."""
    return load_recent_datasets(spark, input_dir, run_date).master


# Features and scores


def ema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the history's two exponential moving averages alongside their source columns."""
    features_df = features.with_window_features(history(spark, input_dir).usable)
    return features_df.select(
        *_GAME_DATE_KEY, "daily_return", "ema_5_return", "negative_pct", "ema_3_neg"
    )


def safe_pct_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the historical negative review percentage and its relative change."""
    features_df = features.with_window_features(history(spark, input_dir).usable)
    return features_df.select(*_GAME_DATE_KEY, "negative_pct", "neg_ratio_pct_chg")


def log_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the log-transformed historical volume and market cap."""
    features_df = features.with_log_features(history(spark, input_dir).usable)
    return features_df.select(*_GAME_DATE_KEY, "log_volume", "log_market_cap")


def interaction_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the historical interaction terms between negative sentiment and trading activity."""
    return history(spark, input_dir).features.select(
        *_GAME_DATE_KEY, "panic_signal", "crisis_volume_ratio"
    )


def latest_row(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the latest feature row for each entity."""
    return BY_ENTITY.latest_rows(
        load_recent_datasets(spark, input_dir, run_date).features
    )


def hotfix_override(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each entity's latest computed hotfix count alongside the count used for scoring."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    latest_df = BY_ENTITY.latest_rows(datasets.master)
    counts_df = latest_df.selectExpr(
        "entity_id", "date", "hotfix_count AS computed_count", "hotfix_count"
    )
    return scoring.apply_bundle_overrides(
        counts_df, datasets.entities, datasets.bundle()
    )


def feature_assemble(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the current model's feature vector into one row per slot for each history row."""
    datasets = history(spark, input_dir)
    bundle = datasets.bundle()
    bundle.require_features(datasets.features.columns)
    vectors_df = scoring.build_vector_assembler(bundle.features).transform(
        datasets.features
    )
    return vectors_df.select(
        *_GAME_DATE_KEY,
        F.posexplode(vector_to_array(F.col("inputs"))).alias("slot", "value")
    )


def risk_decision(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current model's drop probability, threshold and risk status for each history row."""
    datasets = history(spark, input_dir)
    bundle = datasets.bundle()
    threshold_col = F.lit(bundle.threshold).alias("threshold")
    return bundle.score(datasets.features).select(
        *_GAME_DATE_KEY, "drop_probability", threshold_col, "risk_status"
    )


def model_bundle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the current bundle, then use it to score each historical game's latest row."""
    datasets = history(spark, input_dir)
    registry = ModelRegistry(spark, output_dir or scratch_dir(spark, "models"))
    registry.save(datasets.bundle())
    scored_df = registry.load().score(BY_GAME.latest_rows(datasets.features))
    return scored_df.select(*_GAME_DATE_KEY, "drop_probability", "risk_status")


def entity_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fold assigned to each history row."""
    signals_df = Landing(spark, input_dir).table("signal_history")
    return signals_df.join(build_company_folds(signals_df), "company").select(
        *_GAME_DATE_KEY, "company", "fold"
    )
