"""Analyses of the relationship between player signals and share prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.dates import is_weekday, previous_weekday
from dipwatch.functions.numeric import percent_change
from dipwatch.operators.features import HORIZON_ROWS
from dipwatch.operators.series import BY_ENTITY, BY_GAME, BY_TICKER
from dipwatch.runtime import create_local_df

CRISIS_THRESHOLD = 70
MAX_LEAD_ROWS = 5
LEADING_SIGNALS = ("negative_pct", "trend_value", "hotfix_count", "crisis_index_scaled")


def compute_post_patch_returns(
    hotfixes_df: DataFrame, entities_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """For each patch date, compute the final and worst returns over the three weekdays after the preceding close."""
    close = F.col("close_price")
    forward_returns_df = prices_df.select(
        "ticker",
        F.expr("date AS base_date"),
        close.alias("base_close"),
        percent_change(
            F.lead(close, HORIZON_ROWS).over(BY_TICKER.ordered), close
        ).alias("return_3d"),
        percent_change(
            BY_TICKER.lowest_ahead("close_price", HORIZON_ROWS), close
        ).alias("worst_return"),
    )
    return (
        hotfixes_df.join(entities_df.select("entity_id", "ticker"), "entity_id")
        .withColumn("base_date", previous_weekday("date"))
        .join(
            forward_returns_df.where("base_close > 0 AND return_3d IS NOT NULL"),
            ["ticker", "base_date"],
        )
        .select(
            "entity_id",
            "date",
            "hotfix_count",
            "base_date",
            "base_close",
            "return_3d",
            "worst_return",
        )
    )


def compare_weekday_weekend_signals(
    entities_df: DataFrame,
    sentiment_df: DataFrame,
    hotfixes_df: DataFrame,
    peaks_df: DataFrame,
) -> DataFrame:
    """Aggregate each entity's signals separately for weekdays and weekends. The master table excludes weekends."""
    day_type_filters = {"weekday": "is_weekday", "weekend": "NOT is_weekday"}
    measure_templates = {
        "votes": "sum(total_votes) {only}",
        "ratio": "sum(negative_votes) {only} / sum(total_votes) {only}",
        "hotfixes": "sum(hotfix_count) {only}",
        "peak": "max(trend_value) {only}",
    }
    agg_exprs = [
        F.expr(template.format(only=f"FILTER (WHERE {condition})")).alias(
            f"{day_type}_{measure}"
        )
        for measure, template in measure_templates.items()
        for day_type, condition in day_type_filters.items()
    ]
    totals_df = (
        sentiment_df.unionByName(hotfixes_df, allowMissingColumns=True)
        .unionByName(peaks_df, allowMissingColumns=True)
        .withColumn("is_weekday", is_weekday("date"))
        .groupBy("entity_id")
        .agg(*agg_exprs)
    )
    count_columns = [
        f"{day_type}_{measure}"
        for day_type in day_type_filters
        for measure in ("votes", "hotfixes")
    ]
    return (
        entities_df.select("entity_id")
        .join(totals_df, "entity_id", "left")
        .fillna(0, count_columns)
    )


def compute_lead_lag_correlations(
    features_df: DataFrame, max_lead: int = MAX_LEAD_ROWS
) -> DataFrame:
    """Compute the pooled correlation of each signal with the same game's return ``lead_rows`` rows later."""
    leads = range(-max_lead, max_lead + 1)
    shifted_returns = F.array(
        *(F.lead("daily_return", lead).over(BY_GAME.ordered) for lead in leads)
    )
    correlations_df = (
        features_df.select(*LEADING_SIGNALS, shifted_returns.alias("returns"))
        .selectExpr(*LEADING_SIGNALS, "posexplode(returns) AS (place, partner)")
        .where("partner IS NOT NULL")
        .groupBy(F.expr(f"place - {max_lead} AS lead_rows"))
        .agg(
            F.count("*").alias("n_pairs"),
            *(_safe_corr(name, "partner").alias(name) for name in LEADING_SIGNALS),
        )
    )
    return (
        create_local_df(
            features_df.sparkSession,
            [{"lead_rows": lead} for lead in leads],
            "lead_rows int",
        )
        .join(correlations_df, "lead_rows", "left")
        .unpivot(
            ["lead_rows", "n_pairs"], list(LEADING_SIGNALS), "signal", "correlation"
        )
        .selectExpr(
            "signal", "lead_rows", "coalesce(n_pairs, 0) AS n_pairs", "correlation"
        )
    )


def _safe_corr(x: str, y: str) -> Column:
    """Return Pearson's r, or null if either column is constant (where ``corr`` would raise in ANSI mode)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def find_crisis_episodes(
    master_df: DataFrame, threshold: float = CRISIS_THRESHOLD
) -> DataFrame:
    """Summarize each entity's runs of consecutive rows with a scaled crisis index of at least ``threshold``."""
    is_below_threshold = F.col("crisis_index_scaled") < threshold
    window_columns = {
        "calm_rows_before": F.count_if(is_below_threshold).over(BY_ENTITY.so_far),
        "close_before": BY_ENTITY.previous("close_price"),
        "is_last": BY_ENTITY.is_last(),
    }
    return (
        master_df.withColumns(window_columns)
        .where(~is_below_threshold)
        .groupBy("entity_id", "calm_rows_before")
        .agg(
            F.expr("min(date) AS start_date"),
            F.expr("max(date) AS end_date"),
            F.expr("int(count(*)) AS n_days"),
            F.expr("max(crisis_index_scaled) AS peak_index"),
            F.expr("min(struct(-crisis_index_scaled, date)).date AS peak_date"),
            F.expr("sum(hotfix_count) AS hotfixes"),
            percent_change(
                F.max_by("close_price", "date"), F.min_by("close_before", "date")
            ).alias("price_change"),
            F.expr("bool_or(is_last) AS is_open"),
        )
        .drop("calm_rows_before")
    )


def backtest_warning_strategy(
    warnings_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """For each ticker in ``warnings_df``, compare buy-and-hold with exiting for the three rows after each warning.

    Both strategies start with a portfolio value of 1.
    """
    close = F.col("close_price")
    prev_close = BY_TICKER.previous("close_price")
    daily_df = prices_df.join(warnings_df, ["ticker", "date"]).withColumns(
        {
            "factor": F.when(
                (close > 0) & (prev_close > 0), close / prev_close
            ).otherwise(1.0),
            "is_out": F.count_if("warned").over(
                BY_TICKER.ordered.rowsBetween(-HORIZON_ROWS, -1)
            )
            > 0,
        }
    )
    growth_factors = {
        "hold": F.col("factor"),
        "follow": F.expr("IF(is_out, 1D, factor)"),
    }
    equity_df = daily_df.withColumns(
        {
            name: F.product(factor).over(BY_TICKER.so_far)
            for name, factor in growth_factors.items()
        }
    )
    running_highs = {
        f"{name}_high": F.greatest(F.max(name).over(BY_TICKER.so_far), F.lit(1.0))
        for name in growth_factors
    }
    return (
        equity_df.withColumns(running_highs)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if("warned").alias("n_warned"),
            F.count_if("is_out").alias("n_out"),
            *(F.max_by(name, "date").alias(f"{name}_value") for name in growth_factors),
            *(
                F.expr(f"max(1 - {name} / {name}_high) AS {name}_drawdown")
                for name in growth_factors
            ),
        )
    )
