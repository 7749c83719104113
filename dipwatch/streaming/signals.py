"""Streaming jobs that incrementally update the price, search trend and hotfix tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.operators import patches, prices, trends
from dipwatch.operators.features import MOVING_AVERAGES
from dipwatch.operators.series import BY_TICKER, VOLATILITY_WINDOW_ROWS
from dipwatch.plans.upkeep import BARS
from dipwatch.runtime import cached
from dipwatch.sources.store import TableSpec
from dipwatch.streaming.runner import StreamJob

# Per-ticker state: the next row depends only on the last eight rows, regardless of the length of the series.
LATEST_PRICES = TableSpec(
    "latest_prices",
    """ticker string, date date, close_price double, volume bigint, daily_return double, volatility_7d double,
       ema_5_return double, is_last boolean""",
    key=("ticker",),
)
TREND_PEAKS = TableSpec(
    "trend_peaks",
    "entity_id bigint, trend_date date, en_peak int, ko_peak int, trend_value int, is_partial boolean",
    key=("entity_id", "trend_date"),
)
BURSTS = TableSpec(
    "bursts",
    "entity_id bigint, first_seconds bigint, last_seconds bigint, n_hotfixes bigint",
    key=("entity_id",),
)

_BAR_COLUMNS = ("ticker", "bar_date", "close_price", "volume")


def stream_price_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each ticker's latest return, volatility and moving average.

    New days are computed incrementally from the ticker's stored state. A revised or late bar invalidates all later
    rows, so only then is the ticker's full history read and its series recomputed.
    """
    job = StreamJob(spark, "price_features", input_dir, output_dir, files_per_batch)
    bars_table = job.table(BARS)
    state_table = job.table(LATEST_PRICES)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        existing = bars_table.matching(batch_df)
        with (
            cached(
                prices.standing_bars(
                    prices.to_bar_versions(batch_df).unionByName(existing)
                )
            ) as merged,
            cached(
                merged.select(*_BAR_COLUMNS).subtract(existing.select(*_BAR_COLUMNS))
            ) as changed,
        ):
            state = state_table.matching(changed)
            last_dates = state.where("is_last").select("ticker", "date")
            first_changes = (
                changed.groupBy("ticker")
                .agg(F.min("bar_date").alias("start"))
                .join(last_dates, "ticker", "left")
            )
            tickers_to_recompute = first_changes.where(
                "date IS NULL OR start <= date"
            ).select("ticker")
            pending_bars = changed
            if not tickers_to_recompute.isEmpty():
                history = prices.standing_bars(
                    bars_table.read()
                    .unionByName(merged)
                    .join(tickers_to_recompute, "ticker", "left_semi")
                )
                pending_bars = changed.join(
                    tickers_to_recompute, "ticker", "left_anti"
                ).union(history.select(*_BAR_COLUMNS))
            state_table.upsert(
                _advance_series_state(
                    state.join(tickers_to_recompute, "ticker", "left_anti"),
                    pending_bars,
                ),
                batch_label,
            )
            bars_table.upsert(merged, batch_label)

    job.drain(job.source("price_bars"), process_batch)
    return state_table.read().where("is_last").drop("is_last")


def _advance_series_state(state: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Extend each ticker's state, if any, with the later bars in ``new_bars`` and return the new trailing rows."""
    previous_bars = state.withColumnRenamed("date", "bar_date").select(*_BAR_COLUMNS)
    previous_ema = state.where("is_last").selectExpr(
        "ticker", "date AS reached_on", "ema_5_return AS reached"
    )
    series = prices.fill_nulls_with_zero(
        prices.price_series(previous_bars.union(new_bars))
    ).join(previous_ema, "ticker", "left")
    # Use the last stored EMA as the input for every state row, so the average resumes from exactly that value.
    column, span = MOVING_AVERAGES["ema_5_return"]
    seeded = series.withColumn(
        "feed", F.expr(f"IF(date <= reached_on, reached, {column})")
    )
    tail_markers = {
        "is_last": BY_TICKER.is_last(),
        "beyond": F.lead("date", VOLATILITY_WINDOW_ROWS + 1).over(BY_TICKER.ordered),
    }
    with_ema = BY_TICKER.with_moving_averages(seeded, {"ema_5_return": ("feed", span)})
    return with_ema.withColumns(tail_markers).where("beyond IS NULL")


def stream_trend_peak(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each game's daily search peak from the English and Korean feeds. A newer batch can lower the peak."""
    job = StreamJob(spark, "trend_peak", input_dir, output_dir, files_per_batch)
    peak_columns = {
        f"{feed.lang}_peak": F.when(F.isnotnull(f"{feed.lang}_fetched_at"), feed.peak())
        for feed in trends.FEEDS
    }
    daily_peaks = (
        trends.standing_days(
            trends.union_feeds(job.source("trend_en"), job.source("trend_ko"))
        )
        .withColumns(peak_columns)
        .withColumns(
            {
                "trend_value": F.greatest(*peak_columns),
                "is_partial": trends.is_any_feed_partial(),
            }
        )
    )
    return job.mirror(daily_peaks, TREND_PEAKS)


def stream_hotfix_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally sessionize each game's hotfixes into bursts. A late row can merge two bursts.

    Session windows would need a watermark to emit output, so the stored bursts serve as the only state instead.
    """
    job = StreamJob(spark, "hotfix_bursts", input_dir, output_dir, files_per_batch)
    bursts_table = job.table(BURSTS)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        bursts_table.merge(
            patches.compute_hotfix_spans(batch_df), patches.merge_bursts, batch_label
        )

    job.drain(
        job.source("patches").select(
            "entity_id", "patch_date", "patch_time", "patch_title"
        ),
        process_batch,
    )
    return bursts_table.read()
