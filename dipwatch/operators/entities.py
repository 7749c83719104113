"""Cleaning and validation of the run parameters. Each entity is a (publisher, game) pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.dates import parse_date
from dipwatch.functions.evaluation import with_pushdown_barrier
from dipwatch.functions.numeric import is_finite_non_negative
from dipwatch.functions.text import (
    compact_slug,
    file_slug,
    is_digits,
    trim_to_null,
    parse_integer,
)
from dipwatch.operators.skew import salted_join

DEFAULT_ZONE = "Asia/Seoul"

# Maps IANA names missing from the JVM's time zone list to equivalent names that it supports.
_TIMEZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}

_STRING_COLUMNS = ("company", "ticker", "app_id", "en_brand", "ko_brand")

# Maps each validation check to its SQL failure condition, in reporting order.
_FAILURE_CONDITIONS = {
    "company": "company IS NULL",
    "ticker": "ticker IS NULL",
    "app_id": "NOT has_app_id",
    "en_brand": "en_brand IS NULL",
    "ko_brand": "ko_brand IS NULL",
    "zone": "zone IS NULL",
    "market_cap": "market_cap IS NULL",
}


def clean_entities(typed_df: DataFrame) -> DataFrame:
    """Normalize entities to the schema that downstream operators expect, setting blank or invalid values to null.

    Besides the trimmed strings and ``market_cap``, the output has ``has_app_id``, ``zone_name`` (the IANA name),
    ``zone`` (its Spark equivalent), ``launch_day``, and ``hotfix_answer`` (the first non-negative integer answer).
    """
    hotfix_counts = F.filter(
        F.transform("hotfix_answers", parse_integer), lambda count: count >= 0
    )
    market_cap = F.col("market_cap")
    cleaned_df = typed_df.select(
        "entity_id",
        *(trim_to_null(column).alias(column) for column in _STRING_COLUMNS),
        F.coalesce(trim_to_null("tz"), F.lit(DEFAULT_ZONE)).alias("zone_name"),
        parse_date(F.col("launch_date")).alias("launch_day"),
        F.when(is_finite_non_negative(market_cap), market_cap).alias("market_cap"),
        F.get(hotfix_counts, 0).alias("hotfix_answer"),
    )
    supported_sql = ", ".join(
        f"'{zone}'" for zone in _get_supported_timezones(typed_df.sparkSession)
    )
    aliases_sql = ", ".join(
        f"'{name}', '{zone}'" for name, zone in _TIMEZONE_ALIASES.items()
    )
    zone = F.expr(
        f"IF(zone_name IN ({supported_sql}), zone_name, try_element_at(map({aliases_sql}), zone_name))"
    )
    return cleaned_df.withColumns(
        {"zone": zone, "has_app_id": is_digits(F.col("app_id"))}
    )


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones Spark supports, excluding the non-IANA offsets and abbreviations it also accepts."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return sorted(zone_id for zone_id in zone_ids if not zone_id.startswith("SystemV/"))


def get_entity_timezones(entities_df: DataFrame) -> DataFrame:
    """Return ``entity_id`` and ``zone`` for entities with a valid time zone."""
    return entities_df.select(
        "entity_id", with_pushdown_barrier(F.col("zone")).alias("zone")
    ).where("zone IS NOT NULL")


def validate_entities(entities_df: DataFrame) -> DataFrame:
    """Return each entity's cleaned parameters, its failed checks as ``problems``, and an ``is_valid`` flag."""
    failed_checks_sql = ", ".join(
        f"IF({condition}, '{check}', NULL)"
        for check, condition in _FAILURE_CONDITIONS.items()
    )
    return entities_df.selectExpr(
        "entity_id",
        *_STRING_COLUMNS,
        "IF(zone IS NULL, NULL, zone_name) AS zone",
        "launch_day",
        f"concat_ws(',', {failed_checks_sql}) AS problems",
    ).withColumn("is_valid", F.expr("problems = ''"))


def build_slugs(entities_df: DataFrame) -> DataFrame:
    """Build each entity's company, brand and patch log filename slugs, one row per ``kind`` with a non-null slug."""
    slugs_df = entities_df.select(
        "entity_id",
        compact_slug("company").alias("company"),
        compact_slug("en_brand").alias("brand"),
        file_slug("en_brand").alias("patch_log"),
    )
    return slugs_df.unpivot("entity_id", None, "kind", "slug").where("slug IS NOT NULL")


def find_slug_collisions(entities_df: DataFrame) -> DataFrame:
    """Return each slug with the number of entities sharing it and whether their files would overwrite each other."""
    slugs_df = build_slugs(entities_df)
    counts_df = slugs_df.groupBy("kind", "slug").agg(F.count("*").alias("n_entities"))
    joined_df = salted_join(
        slugs_df, counts_df, ["kind", "slug"], spread_by="entity_id"
    )
    return joined_df.selectExpr(
        "entity_id", "kind", "slug", "n_entities", "n_entities > 1 AS collides"
    )


def find_excluded_entities(
    entities_df: DataFrame, output_df: DataFrame, reason_sql: str
) -> DataFrame:
    """Return the entities missing from ``output_df``, with a ``reason`` column computed from ``reason_sql``."""
    output_ids_df = output_df.select("entity_id").distinct()
    return entities_df.join(output_ids_df, "entity_id", "left_anti").selectExpr(
        "entity_id", f"{reason_sql} AS reason"
    )
