"""Transform downloaded price bars into weekday prices, returns and volatility."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.functions.dates import is_weekday, weekday_number
from dipwatch.functions.numeric import is_finite, nan_to_null
from dipwatch.operators.series import BY_TICKER
from dipwatch.operators.skew import salted_join
from dipwatch.settings import RunWindow

PRICE_COLUMNS = ["close_price", "volume", "daily_return", "volatility_7d"]


def to_bar_versions(bars: DataFrame) -> DataFrame:
    """Convert downloaded bars to the stored bar schema so that the two can be unioned."""
    return bars.select(
        "ticker",
        "bar_date",
        nan_to_null("close_price").alias("close_price"),
        "volume",
        F.expr("fetched_at AS first_fetched_at"),
        F.expr("fetched_at AS last_fetched_at"),
    )


def standing_bars(versions: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the latest values regardless of row order or duplicates."""
    return versions.groupBy("ticker", "bar_date").agg(
        F.expr("max_by(close_price, last_fetched_at) AS close_price"),
        F.expr("max_by(volume, last_fetched_at) AS volume"),
        F.expr("min(first_fetched_at) AS first_fetched_at"),
        F.expr("max(last_fetched_at) AS last_fetched_at"),
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest downloaded bar for each ticker and date."""
    return standing_bars(to_bar_versions(bars))


def filter_bars_for_run(bars: DataFrame, window: RunWindow) -> DataFrame:
    """Filter bars to the run's reporting period and the preceding warm-up period."""
    return bars.where(
        F.col("bar_date").between(window.warmup_start, window.last_bar_date)
    )


def align_bars_to_weekdays(
    latest_bars: DataFrame, window: RunWindow | None = None
) -> DataFrame:
    """Reindex deduplicated bars to the weekdays of a run or of each ticker's full history, leaving gaps null."""
    return align_bars_to_span(
        latest_bars, (window.warmup_start, window.run_date) if window else None
    )


def align_bars_to_span(
    latest_bars: DataFrame, date_range: tuple[date | Column, date | Column] | None
) -> DataFrame:
    """Reindex deduplicated bars to the weekdays in ``date_range``, which may vary by series."""
    finite_close = F.when(is_finite("close_price"), F.col("close_price"))
    daily_bars = latest_bars.select(
        "ticker",
        F.expr("bar_date AS date"),
        finite_close.alias("close_price"),
        "volume",
    )
    return BY_TICKER.on_weekdays(daily_bars, date_range).withColumnRenamed(
        "is_observed", "has_bar"
    )


def forward_fill_bars(weekday_bars: DataFrame) -> DataFrame:
    """Forward-fill close price and volume independently across holidays and trading halts."""
    return weekday_bars.withColumns(
        {
            column: BY_TICKER.forward_filled(column)
            for column in ("close_price", "volume")
        }
    )


def price_series(latest_bars: DataFrame, window: RunWindow | None = None) -> DataFrame:
    """Build forward-filled weekday prices, returns and volatility per ticker, null where history is insufficient."""
    return with_returns(align_bars_to_weekdays(latest_bars, window))


def with_returns(weekday_bars: DataFrame) -> DataFrame:
    """Forward-fill weekday bars and add daily return and volatility columns."""
    return (
        forward_fill_bars(weekday_bars)
        .withColumn("daily_return", BY_TICKER.daily_return("close_price"))
        .withColumn("volatility_7d", BY_TICKER.volatility("daily_return"))
    )


def fill_nulls_with_zero(prices: DataFrame) -> DataFrame:
    """Replace nulls in the price columns with 0, as the models expect."""
    return prices.fillna(0, PRICE_COLUMNS)


def per_entity(
    entities: DataFrame, ticker_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join entities to per-ticker data, so prices are computed once even when many games share a ticker."""
    return salted_join(entities, ticker_df, ["ticker"], spread_by="entity_id", how=how)


def build_recent_prices(bars: DataFrame, window: RunWindow) -> DataFrame:
    """Build prices for the run's reporting period. Warm-up rows are dropped only after the window functions run."""
    return price_series(
        get_latest_bars(filter_bars_for_run(bars, window)), window
    ).where(F.col("date") >= window.start)


def build_recent_finance(
    entities: DataFrame, bars: DataFrame, window: RunWindow
) -> DataFrame:
    """Build a run's finance rows: one per weekday for each entity with a company and a bar, with nulls set to 0."""
    listed_entities = entities.where("company IS NOT NULL").select(
        "entity_id", "company", "ticker"
    )
    return per_entity(
        listed_entities, fill_nulls_with_zero(build_recent_prices(bars, window))
    ).select(
        "entity_id",
        "date",
        "close_price",
        "volume",
        "company",
        F.lit(window.start).alias("window_start"),
        "daily_return",
        "volatility_7d",
    )


def audit_bars(bars: DataFrame) -> DataFrame:
    """Count the duplicates, revisions, invalid values and missing weekdays per ticker that filling would mask."""
    downloads = bars.groupBy("ticker", "bar_date", "fetched_at").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("max(close_price) AS close_price"),
        F.expr("max(volume) AS volume"),
    )
    daily_bars = downloads.groupBy("ticker", F.expr("bar_date AS date")).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_downloads"),
        F.expr("max_by(close_price, fetched_at) AS close_price"),
        F.expr("max_by(volume, fetched_at) AS volume"),
    )
    # A gap ends at this row and starts on the weekday after the previous weekday bar, or else at the first bar.
    preceding_window = BY_TICKER.ordered.rowsBetween(Window.unboundedPreceding, -1)
    next_expected_weekday = F.max(F.expr("IF(is_weekday, number + 1, NULL)")).over(
        preceding_window
    )
    gap_start = F.coalesce(
        next_expected_weekday, F.min("number").over(preceding_window)
    )
    return (
        daily_bars.withColumns(
            {"is_weekday": is_weekday("date"), "number": weekday_number("date")}
        )
        .withColumn("gap", F.col("number") - gap_start)
        .groupBy("ticker")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows - n_downloads) AS n_repeats"),
            F.expr("count(*) AS n_dates"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("count_if(n_downloads > 1) AS n_revised"),
            F.expr("count_if(NOT is_weekday) AS n_weekend"),
            F.count_if(~is_finite("close_price") | F.expr("close_price <= 0")).alias(
                "n_bad_close"
            ),
            F.expr("count_if(volume IS NULL OR volume < 0) AS n_bad_volume"),
            F.expr(
                "max(number + int(is_weekday)) - min(number) - count_if(is_weekday) AS n_missing"
            ),
            F.expr("coalesce(max(gap), 0) AS longest_gap"),
        )
    )
