"""Analyses of the review archive: the impact of the sentiment filters, and sentiment around launches and patches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.operators.events import DAYS_AFTER_LAUNCH, DAYS_AROUND_PATCH
from dipwatch.operators.reviews import (
    ENTITY_DATE_KEY,
    LANGUAGES,
    sum_votes,
    count_votes_by_quarter_hour,
    is_tracked_language,
    is_complete,
    has_min_playtime,
)

PLAYTIME_CUTOFFS = (0, 30, 60, 120, 600)


def compute_filter_funnel(
    reviews: DataFrame, entities: DataFrame, target_dates: DataFrame
) -> DataFrame:
    """Count each entity's reviews by the first filter that rejects them, or as ``kept`` if they pass every filter."""
    rejection_reason = (
        F.when(~is_complete(), "malformed")
        .when(~is_tracked_language().eqNullSafe(True), "other_language")
        .when(~has_min_playtime(), "short_playtime")
    )
    # Rejected reviews need no date, so null their timestamps to aggregate them into one row per entity and reason.
    labeled_reviews = reviews.withColumn("defect", rejection_reason).withColumn(
        "timestamp_created", F.expr("IF(defect IS NULL, timestamp_created, NULL)")
    )
    outcome = F.expr("""
        CASE WHEN zone IS NULL THEN 'no_zone' WHEN defect IS NOT NULL THEN defect
             WHEN is_target THEN 'kept' ELSE 'off_window' END AS outcome""")
    target_flags = target_dates.withColumn("is_target", F.lit(True))
    votes = count_votes_by_quarter_hour(labeled_reviews, entities, "defect").join(
        target_flags, ENTITY_DATE_KEY, "left"
    )
    return sum_votes(votes, ["entity_id", outcome]).selectExpr(
        "entity_id",
        "outcome",
        "total_votes AS n_reviews",
        "negative_votes AS n_negative",
        "total_votes / sum(total_votes) OVER (PARTITION BY entity_id) AS share",
    )


def sweep_playtime_cutoffs(
    reviews: DataFrame, cutoffs: Sequence[int] = PLAYTIME_CUTOFFS
) -> DataFrame:
    """Compute each entity's negative ratio at several minimum playtime cutoffs in a single pass."""
    cutoff_exprs = ", ".join(
        f"""struct({minutes} AS min_minutes, count_if(playtime >= {minutes}) AS total_votes,
                   count_if(playtime >= {minutes} AND NOT voted_up) AS negative_votes)"""
        for minutes in cutoffs
    )
    return (
        reviews.where(is_tracked_language())
        .where("playtime IS NOT NULL AND voted_up IS NOT NULL")
        .groupBy("entity_id")
        .agg(F.expr(f"array({cutoff_exprs}) AS tallies"))
        .selectExpr("entity_id", "inline(tallies)")
        .withColumn("negative_ratio", F.try_divide("negative_votes", "total_votes"))
    )


def compare_sentiment_by_language(reviews: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute vote counts and negative ratios per entity and local month for English, Korean and other languages."""
    lang_groups = (*LANGUAGES, "other")
    valid_reviews = reviews.where(is_complete() & has_min_playtime())
    labeled_reviews = valid_reviews.withColumn(
        "lang", F.when(is_tracked_language(), F.col("lang")).otherwise("other")
    )
    return (
        count_votes_by_quarter_hour(labeled_reviews, entities, "lang")
        .where("zone IS NOT NULL AND date IS NOT NULL")
        .groupBy("entity_id", F.trunc("date", "month").alias("month"))
        .agg(
            *(
                F.expr(f"sum(IF(lang = '{lang}', total_votes, 0)) AS {lang}_votes")
                for lang in lang_groups
            ),
            *(
                F.expr(
                    f"sum(IF(lang = '{lang}', negative_votes, 0)) AS {lang}_negative"
                )
                for lang in lang_groups
            ),
        )
        .selectExpr(
            "entity_id",
            "month",
            *(f"{lang}_votes" for lang in lang_groups),
            *(
                f"try_divide({lang}_negative, {lang}_votes) AS {lang}_ratio"
                for lang in lang_groups
            ),
        )
        .withColumn("gap", F.expr("korean_ratio - english_ratio"))
    )


def get_launch_votes(votes: DataFrame, entities: DataFrame) -> DataFrame:
    """Return daily ``votes`` for the launch day and the next three days, for games reviewed in that period."""
    day_exprs = ", ".join(
        f"""struct({offset} AS day_offset, date_add(launch_day, {offset}) AS date,
                   sum(IF(age = {offset}, total_votes, 0)) AS total_votes,
                   sum(IF(age = {offset}, negative_votes, 0)) AS negative_votes,
                   sum(IF(age <= {offset}, negative_votes, NULL)) / sum(IF(age <= {offset}, total_votes, NULL))
                       AS running_negative_ratio)"""
        for offset in range(DAYS_AFTER_LAUNCH + 1)
    )
    return (
        votes.join(entities.select("entity_id", "launch_day"), "entity_id")
        .withColumn("age", F.datediff("date", "launch_day"))
        .where(f"age BETWEEN 0 AND {DAYS_AFTER_LAUNCH}")
        .groupBy("entity_id", "launch_day")
        .agg(F.expr(f"array({day_exprs}) AS days"))
        .selectExpr("entity_id", "inline(days)")
    )


def compute_sentiment_shift(votes: DataFrame, patch_days: DataFrame) -> DataFrame:
    """Compare the negative ratio over the three days before each patch day with that day and the next three.

    Patch days and daily votes are unioned into one series, which avoids a range join for overlapping periods.
    """
    window = Window.partitionBy("entity_id").orderBy("day")
    periods = {
        "before": window.rangeBetween(-DAYS_AROUND_PATCH, -1),
        "after": window.rangeBetween(0, DAYS_AROUND_PATCH),
    }
    period_sums = {
        f"{metric}_{period}": F.sum(f"{metric}_votes").over(period_window)
        for period, period_window in periods.items()
        for metric in ("total", "negative")
    }
    return (
        votes.unionByName(patch_days, allowMissingColumns=True)
        .withColumn("day", F.unix_date("date"))
        .withColumns(period_sums)
        .where("n_patches IS NOT NULL")
        .selectExpr(
            "entity_id",
            "date AS local_date",
            "n_patches",
            *(f"coalesce(total_{period}, 0) AS votes_{period}" for period in periods),
            *(
                f"negative_{period} / total_{period} AS ratio_{period}"
                for period in periods
            ),
        )
        .withColumn("shift", F.expr("ratio_after - ratio_before"))
    )
