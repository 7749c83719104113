"""Stitch overlapping, independently scaled search trend batches into long series on a common scale.

The number of batches per game is unbounded, so no window spans all of them. Instead, batches are range-partitioned
into evenly sized ranges. Each cumulative value is computed first within a range, then across the ranges' final
values, and the two results are combined.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.operators.skew import assign_sorted_ranges
from dipwatch.operators.trends import FEEDS, TrendFeed
from dipwatch.runtime import materialize

_SERIES_KEY = ["entity_id", "lang"]
_RANGE_KEY = [*_SERIES_KEY, "range_no"]
_BATCH_KEY = [*_SERIES_KEY, "fetched_at"]


def stitch_batches(english_trends: DataFrame, korean_trends: DataFrame) -> DataFrame:
    """Return each day's peak from its latest batch, rescaled to the first batch of its ``segment``.

    Each batch is scaled by the ratio of the previous batch's total to its own over their overlapping days. A new
    segment starts when there is no overlap or either total is not positive. Partial days are excluded.
    """
    daily_trends = reduce(
        DataFrame.union, map(_get_complete_days, FEEDS, (english_trends, korean_trends))
    )
    scale_factors = _compute_scale_factors(
        materialize(_compute_scale_ratios(daily_trends), "batch-links")
    )
    latest_peaks = daily_trends.groupBy(*_SERIES_KEY, "trend_date").agg(
        F.expr("max(fetched_at) AS fetched_at"),
        F.expr("max_by(peak, fetched_at) AS peak"),
    )
    return latest_peaks.join(scale_factors, _BATCH_KEY).selectExpr(
        *_SERIES_KEY,
        "trend_date",
        "segment",
        "factor",
        "factor * peak AS stitched_peak",
    )


def _get_complete_days(feed: TrendFeed, rows: DataFrame) -> DataFrame:
    total = F.expr(
        " + ".join(f"coalesce({column}, 0L)" for column in feed.columns.values())
    )
    complete_days = rows.where("NOT is_partial <=> true").withColumn(
        "lang", F.lit(feed.lang)
    )
    return complete_days.select(
        *_BATCH_KEY, "trend_date", total.alias("total"), feed.peak().alias("peak")
    )


def _compute_scale_ratios(daily_trends: DataFrame) -> DataFrame:
    """Compute the ``ratio`` of the previous batch's scale to each batch's own, or null if they are not comparable."""
    batch_totals = daily_trends.groupBy(*_BATCH_KEY).agg(
        F.expr("map_from_entries(collect_set(struct(trend_date, total))) AS totals")
    )
    batches = assign_sorted_ranges(batch_totals, *_BATCH_KEY)
    within_range_window = Window.partitionBy(*_RANGE_KEY).orderBy("fetched_at")
    prev_range_totals = (
        batches.groupBy(*_RANGE_KEY)
        .agg(F.expr("max_by(totals, fetched_at) AS closing"))
        .select(
            *_RANGE_KEY,
            F.lag("closing")
            .over(Window.partitionBy(*_SERIES_KEY).orderBy("range_no"))
            .alias("handed_over"),
        )
    )
    overlap_expr = """filter(map_values(map_zip_with(earlier, totals, (day, theirs, ours) -> array(theirs, ours))),
                       pair -> pair[0] IS NOT NULL AND pair[1] IS NOT NULL)"""
    overlap_sums = {
        name: F.expr(f"aggregate(shared, 0L, (total, pair) -> total + pair[{index}])")
        for index, name in enumerate(("theirs", "ours"))
    }
    return (
        batches.join(prev_range_totals, _RANGE_KEY)
        .withColumn(
            "earlier",
            F.coalesce(F.lag("totals").over(within_range_window), "handed_over"),
        )
        .withColumn("shared", F.expr(overlap_expr))
        .withColumns(overlap_sums)
        .selectExpr(
            *_RANGE_KEY,
            "fetched_at",
            "IF(theirs > 0 AND ours > 0, theirs / ours, NULL) AS ratio",
        )
    )


def _compute_scale_factors(scale_ratios: DataFrame) -> DataFrame:
    """Compute each batch's ``segment`` and ``factor``, the cumulative product of the ratios within that segment."""
    flagged_ratios = scale_ratios.selectExpr(
        *_RANGE_KEY,
        "fetched_at",
        "int(ratio IS NULL) AS starts",
        "coalesce(ratio, 1D) AS ratio",
    )
    batches = _with_cumulative_scale(flagged_ratios, _RANGE_KEY, "fetched_at")
    range_ends = batches.groupBy(*_RANGE_KEY).agg(
        F.expr("max(segment) AS starts"), F.expr("max_by(factor, fetched_at) AS ratio")
    )
    cross_range_window = Window.partitionBy(*_SERIES_KEY).orderBy("range_no")
    range_offsets = _with_cumulative_scale(range_ends, _SERIES_KEY, "range_no").select(
        *_RANGE_KEY,
        F.lag("segment", default=0).over(cross_range_window).alias("opening_segment"),
        F.lag("factor").over(cross_range_window).alias("opening_factor"),
    )
    return batches.join(range_offsets, _RANGE_KEY).selectExpr(
        *_BATCH_KEY,
        "int(opening_segment + segment) AS segment",
        "IF(segment = 0, opening_factor, 1D) * factor AS factor",
    )


def _with_cumulative_scale(
    df: DataFrame, partition_cols: list[str], order_by: str
) -> DataFrame:
    """Add ``segment``, the cumulative sum of ``starts``, and ``factor``, the segment's cumulative ``ratio`` product."""
    segmented_df = df.withColumn(
        "segment",
        F.sum("starts").over(Window.partitionBy(*partition_cols).orderBy(order_by)),
    )
    return segmented_df.withColumn(
        "factor",
        F.product("ratio").over(
            Window.partitionBy(*partition_cols, "segment").orderBy(order_by)
        ),
    )
