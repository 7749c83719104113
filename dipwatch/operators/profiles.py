"""Profile review and feature distributions. All aggregates use bounded state, even for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.dates import utc_date
from dipwatch.functions.numeric import double_sql

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations from the mean.
HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most the row count divided by the accuracy.
PLAYTIME_PERCENTILES = (10, 50, 90, 99)
PLAYTIME_ACCURACY = 1_000
FEATURE_PERCENTILES = (1, 25, 50, 75, 99)
FEATURE_ACCURACY = 4_000

HOTSPOT_SHARE_DENOMINATOR = 1_000
OUTLIER_STDDEVS = 3


def estimate_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers and distinct negative reviewers per entity, by UTC month and overall (``all``).

    Reviews are scanned once: the overall estimate comes from the union of the entity's monthly HLL sketches.
    """
    id_exprs = {
        "reviewers": "author_id",
        "negative_reviewers": "IF(NOT voted_up, author_id, NULL)",
    }
    return (
        reviews.where("author_id IS NOT NULL AND timestamp_created IS NOT NULL")
        .groupBy(
            "entity_id",
            F.trunc(utc_date(F.col("timestamp_created")), "month").alias("month"),
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(f"hll_sketch_agg({id_expr}, {HLL_LG_CONFIG_K}) AS {name}")
                for name, id_expr in id_exprs.items()
            ),
        )
        .withColumn(
            "period",
            F.expr("explode(array_compact(array(left(string(month), 7), 'all')))"),
        )
        .groupBy("entity_id", "period")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in id_exprs
            ),
        )
    )


def estimate_playtime_quantiles(
    reviews: DataFrame, threshold_minutes: int
) -> DataFrame:
    """Estimate playtime quantiles and count reviews with playtime under ``threshold_minutes``, per entity and vote."""
    summary = (
        reviews.where("playtime IS NOT NULL AND voted_up IS NOT NULL")
        .groupBy("entity_id", "voted_up")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if(playtime < {threshold_minutes}) AS n_short"),
            F.percentile_approx(
                "playtime", [p / 100 for p in PLAYTIME_PERCENTILES], PLAYTIME_ACCURACY
            ).alias("at"),
        )
    )
    return _expand_quantile_columns(summary, PLAYTIME_PERCENTILES)


def estimate_feature_quantiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact minimum and maximum and the approximate quantiles of each feature."""
    summary = (
        df.unpivot([], list(features), "feature", "value")
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.percentile_approx(
                "value", [p / 100 for p in FEATURE_PERCENTILES], FEATURE_ACCURACY
            ).alias("at"),
        )
    )
    return _expand_quantile_columns(summary, FEATURE_PERCENTILES)


def _expand_quantile_columns(
    summary: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    return summary.withColumns(
        {f"p{p:02d}": F.get("at", index) for index, p in enumerate(percentiles)}
    ).drop("at")


def find_negative_hotspots(
    reviews: DataFrame, one_in: int = HOTSPOT_SHARE_DENOMINATOR
) -> DataFrame:
    """Find the (entity, UTC date) pairs that account for at least ``1 / one_in`` of all negative reviews.

    Partial aggregation reduces the data enough to use exact counts rather than estimates.
    """
    negative_reviews = reviews.where("NOT voted_up AND timestamp_created IS NOT NULL")
    return (
        negative_reviews.groupBy(
            "entity_id", utc_date(F.col("timestamp_created")).alias("date")
        )
        .agg(F.count("*").alias("negative_votes"))
        .withColumn("n_total", negative_reviews.agg(F.count("*")).scalar())
        .where(f"date IS NOT NULL AND negative_votes * {one_in} >= n_total")
    )


def compute_feature_drift(
    history: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure each feature's drift from ``history`` to ``current``, in historical standard deviations."""
    baseline = history.agg(
        *(F.expr(f"struct(avg({name}), stddev_pop({name}))") for name in features)
    ).first()
    drift_exprs = ", ".join(
        _build_drift_expr(name, *moments)
        for name, moments in zip(features, baseline, strict=True)
    )
    return current.agg(F.expr(f"array({drift_exprs}) AS comparisons")).selectExpr(
        "inline(comparisons)"
    )


def _build_drift_expr(
    feature: str, history_mean: float | None, history_sd: float | None
) -> str:
    mean, sd, scale = map(double_sql, (history_mean, history_sd, history_sd or 1.0))
    return f"""struct(
        '{feature}' AS feature, {mean} AS history_mean, {sd} AS history_sd, count({feature}) AS n_current,
        avg({feature}) AS current_mean, stddev_pop({feature}) AS current_sd,
        (avg({feature}) - {mean}) / {scale} AS shift,
        count_if(abs({feature} - {mean}) > {OUTLIER_STDDEVS} * {scale}) AS n_outliers)"""
