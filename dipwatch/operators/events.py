"""Target dates: the local dates around a launch or patch on which player reactions are measured."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.evaluation import with_pushdown_barrier
from dipwatch.operators.patches import count_patches_by_local_date

DAYS_AFTER_LAUNCH = 3
DAYS_AROUND_PATCH = 3


def explode_event_windows(
    events_df: DataFrame, days_before: int, days_after: int, *extra_columns: str
) -> DataFrame:
    """Explode each event into one row per calendar day in the window around its ``date``."""
    offsets_df = events_df.selectExpr(
        "entity_id",
        "date",
        *extra_columns,
        f"explode(sequence({-days_before}, {days_after})) AS day_offset",
    )
    return offsets_df.selectExpr(
        "entity_id", "date_add(date, day_offset) AS date", *extra_columns
    )


def get_launch_window_dates(entities_df: DataFrame) -> DataFrame:
    """Return the launch date and the next three calendar days for entities with a valid time zone."""
    launches_df = entities_df.withColumn(
        "date", with_pushdown_barrier(F.expr("IF(zone IS NULL, NULL, launch_day)"))
    )
    return explode_event_windows(
        launches_df.where("date IS NOT NULL"), 0, DAYS_AFTER_LAUNCH
    )


def get_patch_window_dates(
    patches_df: DataFrame, entities_df: DataFrame, utc_since: date = date.min
) -> DataFrame:
    """Return the seven calendar days centred on each local patch date. Overlapping windows produce duplicates."""
    return explode_event_windows(
        count_patches_by_local_date(patches_df, entities_df, utc_since),
        DAYS_AROUND_PATCH,
        DAYS_AROUND_PATCH,
    )


def get_target_dates(
    entities_df: DataFrame, patches_df: DataFrame, since: date | None = None
) -> DataFrame:
    """Return each entity's distinct launch and patch window dates, on or after ``since`` if given.

    Enumerating the dates lets reviews be matched to events with an equi-join instead of a range join.
    """
    if since is None:
        return (
            get_launch_window_dates(entities_df)
            .union(get_patch_window_dates(patches_df, entities_df))
            .distinct()
        )
    # No time zone is more than a day ahead of UTC, so older patches can be filtered out before the shuffle.
    patch_dates_df = get_patch_window_dates(
        patches_df, entities_df, utc_since=since - timedelta(days=DAYS_AROUND_PATCH + 1)
    )
    return (
        get_launch_window_dates(entities_df)
        .union(patch_dates_df)
        .where(F.col("date") >= since)
        .distinct()
    )


def count_target_dates(entities_df: DataFrame, target_dates_df: DataFrame) -> DataFrame:
    """Return the count and range of each entity's target dates, and whether its reviews should be fetched."""
    counts_df = target_dates_df.groupBy("entity_id").agg(
        F.expr("count(*) AS n_days"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    )
    return entities_df.join(counts_df, "entity_id", "left").selectExpr(
        "entity_id",
        "coalesce(n_days, 0) AS n_days",
        "first_date",
        "last_date",
        "first_date IS NOT NULL AND has_app_id AS needs_reviews",
    )
