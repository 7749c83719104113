"""Patch log transformations: release time parsing, hotfix detection and aggregation."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.functions.dates import (
    SECONDS_PER_DAY,
    EPOCH,
    SECONDS_PER_HOUR,
    floor_to_time_bucket,
    epoch_seconds,
    local_date,
    parse_date,
    parse_time,
)
from dipwatch.functions.evaluation import with_pushdown_barrier
from dipwatch.functions.text import is_missing, trim_to_null
from dipwatch.operators.entities import get_entity_timezones

# A build is a hotfix if its title equals UNTITLED or contains HOTFIX_WORD (case-insensitive).
UNTITLED, HOTFIX_WORD = "no title", "hotfix"

BURST_GAP_SECONDS = 48 * SECONDS_PER_HOUR


def is_hotfix(title: Column) -> Column:
    """Check whether a build is a hotfix: it is untitled or its title contains "hotfix". Titles are not trimmed."""
    return is_missing(title) | title.rlike(rf"(?i)\A{UNTITLED}\z|{HOTFIX_WORD}")


def with_utc_time(patches_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``utc_date`` and ``utc_seconds``, null where the source strings cannot be parsed.

    With ``strict``, a non-blank date that cannot be parsed fails the job with an error that includes the value.
    """
    parsed_date = parse_date(F.col("patch_date"))
    if strict:
        error_message = F.format_string(
            "Unreadable patch date '%s' of entity %d", "patch_date", "entity_id"
        )
        parsed_date = F.coalesce(
            parsed_date,
            F.when(
                trim_to_null("patch_date").isNotNull(), F.raise_error(error_message)
            ),
        )
    utc_seconds = epoch_seconds("utc_date", parse_time(F.col("patch_time")))
    return patches_df.withColumn("utc_date", parsed_date).withColumn(
        "utc_seconds", utc_seconds
    )


def with_local_date(
    patches_df: DataFrame, entities_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the UTC time, the ``local_date`` in the entity's time zone, and its ``day_shift`` from the UTC date."""
    return (
        with_utc_time(patches_df, strict)
        .join(get_entity_timezones(entities_df), "entity_id", "left")
        .withColumn("local_date", local_date(F.col("utc_seconds"), F.col("zone")))
        .withColumn("day_shift", F.datediff("local_date", "utc_date"))
    )


def find_invalid_dates(patches_df: DataFrame) -> DataFrame:
    """Return the rows excluded from daily counts because their date is missing or cannot be parsed."""
    return patches_df.where(parse_date(F.col("patch_date")).isNull()).select(
        "entity_id", "build_id", "patch_date"
    )


def count_patches_by_local_date(
    patches_df: DataFrame, entities_df: DataFrame, utc_since: date = date.min
) -> DataFrame:
    """Compute ``n_patches`` per entity and local ``date``, for patches on or after the UTC date ``utc_since``.

    Rows are pre-aggregated before the time zone join to limit skew from games with many patches.
    """
    return (
        with_utc_time(patches_df)
        .withColumn(
            "slot", with_pushdown_barrier(floor_to_time_bucket(F.col("utc_seconds")))
        )
        .where(F.col("slot") >= (utc_since - EPOCH).days * SECONDS_PER_DAY)
        .groupBy("entity_id", "slot")
        .agg(F.count("*").alias("n_patches"))
        .join(get_entity_timezones(entities_df), "entity_id")
        .withColumn(
            "date", with_pushdown_barrier(local_date(F.col("slot"), F.col("zone")))
        )
        .where("date IS NOT NULL")
        .groupBy("entity_id", "date")
        .agg(F.sum("n_patches").alias("n_patches"))
    )


def count_daily_hotfixes(patches_df: DataFrame) -> DataFrame:
    """Compute ``n_patches`` and ``hotfix_count`` per entity and logged ``date``, without time zone conversion."""
    dated_df = patches_df.withColumn(
        "date", with_pushdown_barrier(parse_date(F.col("patch_date")))
    )
    return count_hotfixes(dated_df.where("date IS NOT NULL"), "entity_id")


def count_hotfixes(dated_df: DataFrame, key_column: str) -> DataFrame:
    """Compute ``n_patches`` and ``hotfix_count`` per ``date`` for each patch log identified by ``key_column``."""
    hotfix_count = F.count_if(is_hotfix(F.col("patch_title")))
    return dated_df.groupBy(key_column, "date").agg(
        F.count("*").alias("n_patches"), hotfix_count.alias("hotfix_count")
    )


def compute_hotfix_spans(patches_df: DataFrame) -> DataFrame:
    """Aggregate hotfixes into one time span per entity and UTC day.

    A day is shorter than the burst gap, so a span never covers two bursts.
    """
    return (
        with_utc_time(patches_df.where(is_hotfix(F.col("patch_title"))))
        .groupBy("entity_id", F.expr(f"floor(utc_seconds / {SECONDS_PER_DAY}) AS day"))
        .agg(
            F.expr("min(utc_seconds) AS first_seconds"),
            F.expr("max(utc_seconds) AS last_seconds"),
            F.expr("count(utc_seconds) AS n_hotfixes"),
        )
        .where("n_hotfixes > 0")
        .drop("day")
    )


def merge_bursts(spans: DataFrame) -> DataFrame:
    """Sessionize each entity's hotfix spans into bursts, merging spans that overlap or are at most 48 hours apart.

    The output has the same columns as the input spans, so it can be merged again.
    """
    entity_window = Window.partitionBy("entity_id").orderBy("first_seconds")
    prev_max_end = F.max("last_seconds").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "starts_burst", F.col("first_seconds") - prev_max_end > BURST_GAP_SECONDS
        )
        .withColumn("burst", F.count_if("starts_burst").over(entity_window))
        .groupBy("entity_id", "burst")
        .agg(
            F.expr("min(first_seconds) AS first_seconds"),
            F.expr("max(last_seconds) AS last_seconds"),
            F.expr("sum(n_hotfixes) AS n_hotfixes"),
        )
        .drop("burst")
    )
