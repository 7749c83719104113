"""Feature and label definitions shared by scoring, training and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.operators.crisis import CrisisIndexModel
from dipwatch.operators.series import BY_ENTITY, BY_GAME, TimeSeriesSpec

# Maps each exponential moving average (EMA) column to its (input column, span).
MOVING_AVERAGES = {
    "ema_5_return": ("daily_return", 5),
    "ema_3_neg": ("negative_pct", 3),
}

# A price drop means that one of the next three closes is at most this fraction of the current close.
HORIZON_ROWS, FALLEN_SHARE = 3, 0.98

MEASURE_COLUMNS = (
    "close_price",
    "volume",
    "negative_pct",
    "trend_value",
    "hotfix_count",
    "market_cap",
)
# Maps each derived feature to the master table columns it requires.
FEATURE_DEPENDENCIES = {
    "log_volume": ("volume",),
    "log_market_cap": (),
    "ema_5_return": ("daily_return",),
    "ema_3_neg": ("negative_pct",),
    "panic_signal": ("negative_pct", "volume"),
    "crisis_volume_ratio": ("crisis_index_scaled", "volume"),
    "neg_ratio_pct_chg": ("negative_pct",),
}
DERIVED_FEATURES = tuple(FEATURE_DEPENDENCIES)
# Features used for model training.
MODEL_FEATURES = (
    "daily_return",
    "volatility_7d",
    "negative_pct",
    "trend_value",
    "hotfix_count",
    "crisis_index_scaled",
    *DERIVED_FEATURES,
)
# Features available to any model in a daily run.
AVAILABLE_FEATURES = (
    "close_price",
    "volume",
    "crisis_index",
    "market_cap",
    *MODEL_FEATURES,
)


def with_log_features(df: DataFrame) -> DataFrame:
    """Add ``log_volume`` and ``log_market_cap``, null for negative inputs. A missing market cap column counts as 0."""
    market_cap_sql = "market_cap" if "market_cap" in df.columns else "0D"
    input_exprs = {"log_volume": "volume", "log_market_cap": market_cap_sql}
    return df.withColumns(
        {
            name: F.expr(f"IF({expr} >= 0, log1p({expr}), NULL)")
            for name, expr in input_exprs.items()
        }
    )


def with_interaction_features(df: DataFrame) -> DataFrame:
    """Add the interactions of ``negative_pct`` and ``crisis_index_scaled`` with ``log_volume``."""
    return df.withColumns(
        {
            "panic_signal": F.expr("negative_pct * log_volume"),
            "crisis_volume_ratio": F.expr("crisis_index_scaled * log_volume"),
        }
    )


def mark_ema_inputs_non_nullable(df: DataFrame) -> DataFrame:
    """Mark EMA input columns that already have no nulls as non-nullable, so that their EMAs need fewer windows."""
    return df.fillna(0, [column for column, _ in MOVING_AVERAGES.values()])


def with_momentum_features(df: DataFrame, series_spec: TimeSeriesSpec) -> DataFrame:
    """Add both moving averages and the relative change in ``negative_pct``."""
    with_change_df = df.withColumn(
        "neg_ratio_pct_chg", series_spec.relative_change("negative_pct")
    )
    return series_spec.with_moving_averages(with_change_df, MOVING_AVERAGES)


def with_risk_features(
    master_df: DataFrame, series_spec: TimeSeriesSpec = BY_ENTITY
) -> DataFrame:
    """Add the seven derived features to a master table. Windows are partitioned by entity by default."""
    features_df = with_interaction_features(
        with_log_features(with_momentum_features(master_df, series_spec))
    )
    return features_df.select(*master_df.columns, *DERIVED_FEATURES)


def _build_validity_expr(measure: str) -> str:
    return f"({measure} >= 0 AND {measure} < double('inf'))"


def filter_valid_history(history_df: DataFrame) -> DataFrame:
    """Return the history rows where all six measures are finite and non-negative."""
    return history_df.where(" AND ".join(map(_build_validity_expr, MEASURE_COLUMNS)))


def find_invalid_history(history_df: DataFrame) -> DataFrame:
    """Return the invalid history rows, with the failing column names in ``bad_measures``."""
    bad_measures_sql = ", ".join(
        f"IF({_build_validity_expr(measure)}, NULL, '{measure}')"
        for measure in MEASURE_COLUMNS
    )
    checked_df = history_df.selectExpr(
        "game_id", "obs_date", f"concat_ws(',', {bad_measures_sql}) AS bad_measures"
    )
    return checked_df.where("bad_measures != ''")


def with_returns(valid_df: DataFrame) -> DataFrame:
    """Add each game's daily return and volatility to valid history rows, using 0 where they are undefined."""
    return (
        valid_df.withColumn("daily_return", BY_GAME.daily_return("close_price"))
        .withColumn("volatility_7d", BY_GAME.volatility("daily_return"))
        .fillna(0, ["daily_return", "volatility_7d"])
    )


def with_window_features(valid_df: DataFrame) -> DataFrame:
    """Add the window-based features to valid history rows. None of them depends on fitted parameters."""
    return with_momentum_features(
        mark_ema_inputs_non_nullable(with_returns(valid_df)), BY_GAME
    )


def with_row_features(df: DataFrame, crisis_model: CrisisIndexModel) -> DataFrame:
    """Add the row-level features. No shuffle is needed, so each fold or quarter can apply its own crisis model."""
    return with_interaction_features(with_log_features(crisis_model.apply(df)))


def has_price_drop(lowest_close: Column, close: Column) -> Column:
    """Check whether the price fell at least 2%. Null if the horizon is incomplete or the close is 0 (pre-listing)."""
    return F.when(close > 0, lowest_close <= close * FALLEN_SHARE)


def with_label(valid_df: DataFrame) -> DataFrame:
    """Add the ``lowest_close`` of each game's next three rows, their ``horizon_date``, and the binary ``label``."""
    horizon_columns = {
        "lowest_close": BY_GAME.lowest_ahead("close_price", HORIZON_ROWS),
        "horizon_date": F.lead("obs_date", HORIZON_ROWS).over(BY_GAME.ordered),
    }
    label = has_price_drop(F.col("lowest_close"), F.col("close_price")).cast("int")
    return valid_df.withColumns(horizon_columns).withColumn("label", label)


def with_label_where_valid(
    history_df: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Add ``label`` to each time series identified by ``partition_columns``. Invalid rows get a null label.

    Invalid rows go into a separate window partition, so the horizon of a valid row skips them without a second pass.
    """
    is_valid = F.expr(
        f"({' AND '.join(map(_build_validity_expr, MEASURE_COLUMNS))}) IS TRUE"
    )
    labelled_df = with_label(
        history_df.withColumn(
            "game_id", F.struct(*partition_columns, is_valid.alias("is_usable"))
        )
    )
    return labelled_df.select(
        *history_df.columns,
        F.when(F.col("game_id.is_usable"), F.col("label")).alias("label"),
    )
