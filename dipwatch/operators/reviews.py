"""Aggregate individual reviews into daily vote ratios.

Reviews are the largest and most skewed input, so they are pre-aggregated by game and quarter hour, which benefits
from map-side partial aggregation. Time zones and target dates are then joined to the counts instead of the raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.dates import floor_to_time_bucket, local_date
from dipwatch.functions.evaluation import with_pushdown_barrier
from dipwatch.operators.entities import get_entity_timezones

# A review is eligible if it is in one of these languages and its author had played at least this many minutes.
LANGUAGES = ("english", "korean")
MIN_PLAYTIME_MINUTES = 60

ENTITY_DATE_KEY = ["entity_id", "date"]


def is_tracked_language() -> Column:
    """Check whether a review or page is in one of the tracked languages."""
    return F.col("lang").isin(*LANGUAGES)


def has_min_playtime(min_minutes: int = MIN_PLAYTIME_MINUTES) -> Column:
    """Check whether the author had played at least ``min_minutes``, long enough for an informed review."""
    return F.col("playtime") >= min_minutes


def is_complete() -> Column:
    """Check whether a review has a non-null timestamp, playtime and vote."""
    return F.expr(
        "timestamp_created IS NOT NULL AND playtime IS NOT NULL AND voted_up IS NOT NULL"
    )


def filter_eligible_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to the reviews that count towards sentiment. Duplicates are not removed."""
    return reviews.where(is_complete() & is_tracked_language() & has_min_playtime())


def build_vote_aggregates() -> list[Column]:
    """Build the aggregate expressions for ``total_votes`` and ``negative_votes``."""
    return [
        F.expr("count(*) AS total_votes"),
        F.expr("count_if(NOT voted_up) AS negative_votes"),
    ]


def sum_votes(
    vote_counts: DataFrame, group_cols: Sequence[Column | str] = ENTITY_DATE_KEY
) -> DataFrame:
    """Sum vote counts by ``group_cols``, which defaults to entity and date."""
    return vote_counts.groupBy(*group_cols).agg(
        F.expr("sum(total_votes) AS total_votes"),
        F.expr("sum(negative_votes) AS negative_votes"),
    )


def count_votes_by_quarter_hour(
    reviews: DataFrame, entities: DataFrame, *group_cols: str
) -> DataFrame:
    """Count votes by entity, quarter hour and ``group_cols``, adding nullable ``zone`` and local ``date`` columns."""
    time_bucket = floor_to_time_bucket(F.col("timestamp_created")).alias("slot")
    return (
        reviews.groupBy("entity_id", time_bucket, *group_cols)
        .agg(*build_vote_aggregates())
        .join(get_entity_timezones(entities), "entity_id", "left")
        .withColumn(
            "date", with_pushdown_barrier(local_date(F.col("slot"), F.col("zone")))
        )
    )


def count_daily_votes(reviews: DataFrame, entities: DataFrame) -> DataFrame:
    """Count eligible reviews' votes per entity and local date. Entities without a time zone are excluded."""
    return sum_votes(
        count_votes_by_quarter_hour(filter_eligible_reviews(reviews), entities).where(
            "zone IS NOT NULL AND date IS NOT NULL"
        )
    )


def with_vote_shares(votes: DataFrame) -> DataFrame:
    """Build the review summary from daily votes: the total, plus positive and negative counts and ratios."""
    return votes.selectExpr(
        "entity_id",
        "date",
        "total_votes",
        "total_votes - negative_votes AS positive_votes",
        "negative_votes",
        "negative_votes / total_votes AS negative_ratio",
        "(total_votes - negative_votes) / total_votes AS positive_ratio",
    )


def filter_to_target_dates(df: DataFrame, target_dates: DataFrame) -> DataFrame:
    """Filter rows to their entity's target dates. The semi join avoids duplicates when event windows overlap."""
    return df.join(target_dates, ENTITY_DATE_KEY, "left_semi").select(*df.columns)


def compute_event_sentiment(
    reviews: DataFrame, entities: DataFrame, target_dates: DataFrame
) -> DataFrame:
    """Compute the review summary for the target dates."""
    return with_vote_shares(
        filter_to_target_dates(count_daily_votes(reviews, entities), target_dates)
    )


def with_local_date(reviews: DataFrame, entities: DataFrame) -> DataFrame:
    """Add the local ``date`` to individual reviews for row-level output. For counts, use ``count_daily_votes``."""
    review_date = with_pushdown_barrier(
        local_date(F.col("timestamp_created"), F.col("zone"))
    )
    return reviews.join(get_entity_timezones(entities), "entity_id").select(
        *reviews.columns, review_date.alias("date")
    )


def compute_negative_pct(summary: DataFrame) -> DataFrame:
    """Compute the ``negative_pct`` signal (0 to 100) from the review summary."""
    return summary.selectExpr(
        "entity_id", "date", "100 * negative_ratio AS negative_pct"
    )
