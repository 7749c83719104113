"""Per-entity data completeness checks for a run's inputs and outputs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.operators.prices import per_entity
from dipwatch.operators.reviews import is_tracked_language
from dipwatch.operators.trends import is_fetched_by_run_date, is_in_report_window
from dipwatch.settings import RunWindow


def summarize_source_coverage(
    entities: DataFrame,
    bars: DataFrame,
    pages: DataFrame,
    trend: DataFrame,
    patches: DataFrame,
    window: RunWindow,
) -> DataFrame:
    """Return, per entity, whether each source has rows for the run, and the latest price and search trend dates.

    ``trend`` contains both trend feeds. Each source is reduced to one row per join key before it is joined.
    """
    price_coverage = bars.groupBy("ticker").agg(
        F.bool_or(
            F.col("bar_date").between(window.warmup_start, window.last_bar_date)
        ).alias("has_prices"),
        F.max("bar_date").alias("last_bar_date"),
    )
    trend_coverage = trend.groupBy("entity_id").agg(
        F.bool_or(is_fetched_by_run_date(window) & is_in_report_window(window)).alias(
            "has_trend"
        ),
        F.max("trend_date").alias("last_trend_date"),
    )
    successful_pages = pages.where("http_status = 200").where(is_tracked_language())
    return (
        per_entity(entities.select("entity_id", "ticker"), price_coverage, "left")
        .join(trend_coverage, "entity_id", "left")
        .join(
            successful_pages.selectExpr("entity_id", "true AS has_reviews").distinct(),
            "entity_id",
            "left",
        )
        .join(
            patches.selectExpr("entity_id", "true AS has_patches").distinct(),
            "entity_id",
            "left",
        )
        .fillna(False)
        .selectExpr(
            "entity_id",
            "has_prices",
            "has_reviews",
            "has_trend",
            "has_patches",
            "has_prices AND has_reviews AND has_trend AS is_ready",
            "last_bar_date",
            "last_trend_date",
        )
    )


def count_rows_per_entity(entities: DataFrame, **outputs: DataFrame) -> DataFrame:
    """Return each entity's row count in each output, in a column named after that output."""
    count_exprs = (
        F.expr(f"count_if(source.name = '{name}') AS {name}") for name in outputs
    )
    row_counts = _union_with_labels(outputs).groupBy("entity_id").agg(*count_exprs)
    return entities.select("entity_id").join(row_counts, "entity_id", "left").fillna(0)


def get_first_missing_reason(**missing_by_reason: DataFrame) -> DataFrame:
    """Return the entities in any of the given DataFrames, with the name of the first match as ``reason``."""
    return (
        _union_with_labels(missing_by_reason)
        .groupBy("entity_id")
        .agg(F.expr("min(source).name AS reason"))
    )


def _union_with_labels(dfs_by_name: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.selectExpr(
            "entity_id", f"struct({index} AS place, '{name}' AS name) AS source"
        )
        for index, (name, df) in enumerate(dfs_by_name.items())
    )
    return reduce(DataFrame.union, labelled_dfs)
