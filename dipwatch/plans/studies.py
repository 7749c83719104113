"""Exploratory analysis jobs: signal profiles, data excluded by the daily filters, and price response studies."""

from pyspark.sql import DataFrame, SparkSession

from dipwatch.operators import market_studies, patches, profiles, review_studies
from dipwatch.operators.features import MODEL_FEATURES
from dipwatch.operators.reviews import MIN_PLAYTIME_MINUTES
from dipwatch.plans.datasets import ARCHIVE_INPUT_TABLES, load_archive_datasets, history
from dipwatch.sizing import tune_for_input_size
from dipwatch.sources.landing import Landing


@tune_for_input_size("entities", "reviews", "patches")
def review_filter_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the archived reviews removed by each sentiment filter, per game."""
    datasets = load_archive_datasets(spark, input_dir)
    return review_studies.compute_filter_funnel(
        datasets.table("reviews"), datasets.entities, datasets.targets
    )


def playtime_cutoff_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each game's negative review share across a range of minimum playtime cutoffs."""
    return review_studies.sweep_playtime_cutoffs(
        Landing(spark, input_dir).table("reviews")
    )


@tune_for_input_size("entities", "reviews")
def language_sentiment_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the sentiment of English, Korean and other reviews per game and month."""
    datasets = load_archive_datasets(spark, input_dir)
    return review_studies.compare_sentiment_by_language(
        datasets.table("reviews"), datasets.entities
    )


@tune_for_input_size("entities", "reviews")
def launch_reception(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each game's review votes for the first four days from launch."""
    datasets = load_archive_datasets(spark, input_dir)
    return review_studies.get_launch_votes(datasets.votes, datasets.entities)


@tune_for_input_size("entities", "reviews", "patches")
def patch_sentiment_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the negative review share before and after each patch date."""
    datasets = load_archive_datasets(spark, input_dir)
    return review_studies.compute_sentiment_shift(
        datasets.votes,
        patches.count_patches_by_local_date(
            datasets.table("patches"), datasets.entities
        ),
    )


def patch_return_study(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the publisher's stock return over the three weekdays from each patch date."""
    datasets = load_archive_datasets(spark, input_dir)
    return market_studies.compute_post_patch_returns(
        datasets.hotfixes, datasets.entities, datasets.price_series
    )


@tune_for_input_size(*ARCHIVE_INPUT_TABLES)
def weekend_signal_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the reviews, hotfixes and search peaks that are excluded from model input for falling on weekends."""
    datasets = load_archive_datasets(spark, input_dir)
    return market_studies.compare_weekday_weekend_signals(
        datasets.entities, datasets.sentiment, datasets.hotfixes, datasets.peaks
    )


def signal_lead_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate each player signal with returns at leads and lags of up to five rows."""
    return market_studies.compute_lead_lag_correlations(
        history(spark, input_dir).features
    )


@tune_for_input_size(*ARCHIVE_INPUT_TABLES)
def crisis_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each game's periods of high crisis index, with their hotfixes and price change."""
    return market_studies.find_crisis_episodes(
        load_archive_datasets(spark, input_dir).master
    )


def approx_distinct_reviewers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers and distinct negative reviewers per game."""
    return profiles.estimate_distinct_reviewers(
        Landing(spark, input_dir).table("reviews")
    )


def approx_playtime_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate playtime quantiles for each game's positive and negative reviews."""
    return profiles.estimate_playtime_quantiles(
        Landing(spark, input_dir).table("reviews"), MIN_PLAYTIME_MINUTES
    )


def approx_feature_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quantiles of each model feature over the history."""
    return profiles.estimate_feature_quantiles(
        history(spark, input_dir).features, MODEL_FEATURES
    )


def approx_negative_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the (game, date) pairs that account for at least 0.1% of all negative reviews."""
    return profiles.find_negative_hotspots(Landing(spark, input_dir).table("reviews"))
