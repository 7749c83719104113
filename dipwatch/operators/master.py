"""The master table: prices and player signals aligned to a weekday calendar per entity."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.operators.crisis import CrisisIndexModel
from dipwatch.operators.prices import per_entity, price_series, fill_nulls_with_zero
from dipwatch.operators.reviews import ENTITY_DATE_KEY, compute_negative_pct
from dipwatch.operators.series import BY_ENTITY

IMPUTED_SIGNALS = ("negative_pct", "trend_value")
MASTER_COLUMNS = (
    "entity_id",
    "date",
    "company",
    "close_price",
    "volume",
    "window_start",
    "daily_return",
    "volatility_7d",
    "negative_pct",
    "trend_value",
    "hotfix_count",
    "crisis_index",
    "crisis_index_scaled",
    "market_cap",
)
HISTORY_COLUMNS = tuple(column for column in MASTER_COLUMNS if column != "window_start")


def join_signals(
    finance_df: DataFrame,
    sentiment_df: DataFrame,
    peaks_df: DataFrame,
    hotfixes_df: DataFrame,
) -> DataFrame:
    """Left join the signals onto the finance rows by entity and date.

    Signals on other dates, such as weekends, are dropped, but still set the entity's ``has_reviews`` and
    ``has_trend``. Every input has at most one row per entity and date, so a union and a single shuffle by entity
    replace three joins, and downstream windows reuse that partitioning. ``company`` is dropped here and joined back
    later, because a string value column would make Spark use sort-based aggregation, at twice the cost.
    """
    source_dfs = [
        finance_df.drop("company", "market_cap").withColumn(
            "is_finance_day", F.lit(True)
        ),
        compute_negative_pct(sentiment_df).withColumn("has_reviews", F.lit(True)),
        peaks_df.selectExpr(
            *ENTITY_DATE_KEY, "double(trend_value) AS trend_value", "true AS has_trend"
        ),
        hotfixes_df.select(*ENTITY_DATE_KEY, "hotfix_count"),
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )
    agg_exprs = [
        F.expr(f"any_value({name}, true) AS {name}")
        for name in unioned_df.columns
        if name not in ENTITY_DATE_KEY
    ]
    return (
        unioned_df.repartition("entity_id")
        .groupBy(*ENTITY_DATE_KEY)
        .agg(*agg_exprs)
        .withColumns(
            {
                flag: F.count(flag).over(BY_ENTITY.whole) > 0
                for flag in ("has_reviews", "has_trend")
            }
        )
        .where("is_finance_day")
        .drop("is_finance_day")
    )


def impute_signals(joined_df: DataFrame, look_ahead: bool) -> DataFrame:
    """Impute missing review and search signals from neighbouring days, and fill null hotfix counts with 0."""
    imputed_columns = {
        signal: BY_ENTITY.gap_filled(signal, look_ahead) for signal in IMPUTED_SIGNALS
    }
    return joined_df.withColumns(imputed_columns).fillna(0, ["hotfix_count"])


def compute_signal_staleness(joined_df: DataFrame) -> DataFrame:
    """For each entity and imputed signal, count the observed rows and the days since the last observation."""
    staleness_exprs = (
        F.expr(expr)
        for signal, source in zip(IMPUTED_SIGNALS, ("review", "trend"), strict=True)
        for expr in (
            f"count({signal}) AS {source}_rows",
            f"datediff(max(date), max(date) FILTER (WHERE {signal} IS NOT NULL)) AS {source}_age_days",
        )
    )
    return joined_df.groupBy("entity_id").agg(
        F.expr("max(date) AS date"), F.expr("count(*) AS n_rows"), *staleness_exprs
    )


def compare_observed_and_imputed_averages(joined_df: DataFrame, span: int) -> DataFrame:
    """Return each observed signal with its exponential moving average before and after imputation."""
    imputed_df = joined_df.withColumns(
        {f"filled_{name}": BY_ENTITY.gap_filled(name, True) for name in IMPUTED_SIGNALS}
    )
    ema_specs = {
        f"{signal}_{kind}_ema": (column, span)
        for signal in IMPUTED_SIGNALS
        for kind, column in (("measured", signal), ("filled", f"filled_{signal}"))
    }
    return BY_ENTITY.with_moving_averages(imputed_df, ema_specs).select(
        *ENTITY_DATE_KEY, *IMPUTED_SIGNALS, *ema_specs
    )


def build_recent_master(
    joined_df: DataFrame, entities_df: DataFrame, crisis_model: CrisisIndexModel
) -> DataFrame:
    """Build a run's master table for entities that have prices, reviews, search trends and a valid market cap."""
    imputed_df = impute_signals(
        joined_df.where("has_reviews AND has_trend"), look_ahead=True
    )
    return _enrich_master(imputed_df, entities_df, crisis_model).select(*MASTER_COLUMNS)


def build_master_from_files(
    joined_df: DataFrame, entities_df: DataFrame, crisis_model: CrisisIndexModel
) -> DataFrame:
    """Build the master table from finance rows that may contain nulls and carry their own company in ``listed_as``.

    Null numbers default to 0, a null company to the entity's company, and a null window start to its first date.
    """
    window_start = F.coalesce("window_start", F.min("date").over(BY_ENTITY.whole))
    imputed_df = impute_signals(
        fill_nulls_with_zero(joined_df), look_ahead=True
    ).withColumn("window_start", window_start)
    enriched_df = _enrich_master(imputed_df, entities_df, crisis_model)
    return enriched_df.withColumn("company", F.coalesce("listed_as", "company")).select(
        *MASTER_COLUMNS
    )


def build_finance_history(
    entities_df: DataFrame, price_series_df: DataFrame
) -> DataFrame:
    """Return the full price series of each entity with a company and a valid market cap, filling nulls with 0."""
    valid_entities_df = entities_df.select(
        "entity_id", "company", "ticker", "market_cap"
    ).dropna()
    return per_entity(valid_entities_df, fill_nulls_with_zero(price_series_df)).drop(
        "ticker", "has_bar"
    )


def build_master_history(
    joined_df: DataFrame, entities_df: DataFrame, crisis_model: CrisisIndexModel
) -> DataFrame:
    """Build the master table for all dates. Signals are optional and are imputed without look-ahead."""
    return _enrich_master(
        impute_signals(joined_df, look_ahead=False), entities_df, crisis_model
    ).select(*HISTORY_COLUMNS)


def build_incremental_finance(seeds_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Extend each entity's price series from the stored master rows in ``seeds_df`` with the later bars in ``bars_df``.

    A missing price stored as 0 produces the same returns as the null it replaced.
    """
    daily_prices_df = seeds_df.select(*ENTITY_DATE_KEY, "close_price", "volume").union(
        bars_df.select("entity_id", "bar_date", "close_price", "volume")
    )
    price_series_df = price_series(
        daily_prices_df.withColumnsRenamed({"entity_id": "ticker", "date": "bar_date"})
    )
    return (
        fill_nulls_with_zero(price_series_df)
        .withColumnRenamed("ticker", "entity_id")
        .drop("has_bar")
    )


def build_incremental_history(
    joined_df: DataFrame,
    seeds_df: DataFrame,
    entities_df: DataFrame,
    crisis_model: CrisisIndexModel,
) -> DataFrame:
    """Build the master rows after ``seeds_df``, forward-filling its stored signals until the first new observation."""
    seed_signals_df = seeds_df.select(
        *ENTITY_DATE_KEY, F.struct(*IMPUTED_SIGNALS).alias("seed")
    )
    signal_columns = {
        signal: F.coalesce(f"seed.{signal}", signal) for signal in IMPUTED_SIGNALS
    }
    imputed_df = impute_signals(
        joined_df.join(seed_signals_df, ENTITY_DATE_KEY, "left").withColumns(
            signal_columns
        ),
        look_ahead=False,
    )
    return _enrich_master(
        imputed_df.where("seed IS NULL"), entities_df, crisis_model
    ).select(*HISTORY_COLUMNS)


def _enrich_master(
    imputed_df: DataFrame, entities_df: DataFrame, crisis_model: CrisisIndexModel
) -> DataFrame:
    return crisis_model.apply(
        imputed_df.join(
            entities_df.select("entity_id", "company", "market_cap").dropna(),
            "entity_id",
        )
    )


def detect_changed_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming master rows that are new or differ from the existing ones, with a ``change`` type.

    The type is ``inserted`` for a new row, ``revised`` if the close, volume or an imputed signal changed, or ``same``
    if only other columns changed.
    """
    value_columns_sql = ", ".join(
        column for column in HISTORY_COLUMNS if column not in ENTITY_DATE_KEY
    )
    is_revised_sql = " OR ".join(
        f"{column} != old.{column}"
        for column in ("close_price", "volume", *IMPUTED_SIGNALS)
    )
    change_type_sql = f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_revised_sql} THEN 'revised' ELSE 'same' END"
    return (
        incoming_df.join(
            existing_df.selectExpr(
                *ENTITY_DATE_KEY, f"struct({value_columns_sql}) AS old"
            ),
            ENTITY_DATE_KEY,
            "left",
        )
        .where(f"NOT old <=> struct({value_columns_sql})")
        .selectExpr(*HISTORY_COLUMNS, f"{change_type_sql} AS change")
    )
