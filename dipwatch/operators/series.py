"""Window operators for daily time series.

A series has at most one row per key and day. Raw rows are reduced to daily grain upstream by partial aggregation,
so window partition size is bounded by the number of days, regardless of a key's raw row count. All operators of one
``TimeSeriesSpec`` share a single shuffle, and each runs in time linear in the length of the series.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dipwatch.functions.dates import is_weekday
from dipwatch.functions.numeric import percent_change

VOLATILITY_WINDOW_ROWS = 7

# A weight this small is below double precision, even when applied to a value 1e20 times larger than the others.
_NEGLIGIBLE_WEIGHT = 1e-40
_BLOCK_STEP = 256
# Multiples of this value can be summed as doubles without rounding error.
_TICK = 2.0**-20
_CLOCK_PARTS = ("time", "drift", "step_ahead", "share")


def explode_days(start_date: Column, end_date: Column) -> Column:
    """Generate one row per epoch day from ``start_date`` to ``end_date`` inclusive, or none if the range is reversed.

    Uses an integer sequence because a date sequence would depend on the session time zone.
    """
    return F.explode(
        F.when(
            start_date <= end_date,
            F.sequence(F.unix_date(start_date), F.unix_date(end_date)),
        )
    )


@dataclass(frozen=True)
class TimeSeriesSpec:
    """Window specs and operators for daily time series partitioned by ``key`` and ordered by ``day``.

    ``ties`` lists the tiebreaker columns for sources that may have multiple rows per day.
    """

    key: str
    day: str = "date"
    ties: tuple[str, ...] = ()

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window over the entire series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def ordered(self) -> WindowSpec:
        """Window partitioned by key and ordered by date, then by the tiebreakers."""
        return Window.partitionBy(self.key).orderBy(self.day, *self.ties)

    @property
    def so_far(self) -> WindowSpec:
        """Cumulative window from the start of the series through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def weekday_spine(
        self, keys: DataFrame, start_date: date, end_date: date
    ) -> DataFrame:
        """Build a date spine with one row per key and weekday from ``start_date`` to ``end_date``, holidays included."""
        spine = keys.select(
            self.key, explode_days(F.lit(start_date), F.lit(end_date)).alias("_day")
        )
        return spine.select(
            self.key, F.date_from_unix_date("_day").alias(self.day)
        ).where(is_weekday(self.day))

    def on_weekdays(
        self,
        df: DataFrame,
        date_range: tuple[date | Column, date | Column] | None = None,
    ) -> DataFrame:
        """Reindex each series to every weekday in ``date_range``, which defaults to its own first and last dates.

        Weekend rows are dropped. Missing days get null values and false in the new ``is_observed`` column.
        Each row is exploded into the days up to the next row, which avoids a join with a calendar table.
        """
        date_col = F.col(self.day)
        value_cols = [
            column for column in df.columns if column not in (self.key, self.day)
        ]
        start, end = (
            (F.lit(date_range[0]), F.lit(date_range[1]))
            if date_range
            else (date_col, date_col)
        )
        explode_bounds = {
            "_first": F.when(
                F.lag(date_col).over(self.ordered).isNull(), start
            ).otherwise(date_col),
            "_last": F.coalesce(
                F.date_sub(F.lead(date_col).over(self.ordered), 1), end
            ),
        }
        return (
            (df.where(date_col.between(*date_range)) if date_range else df)
            .withColumns(explode_bounds)
            .withColumn("_day", explode_days(F.col("_first"), F.col("_last")))
            .withColumn("is_observed", F.expr(f"_day = unix_date({self.day})"))
            .selectExpr(
                self.key,
                f"date_from_unix_date(_day) AS {self.day}",
                "is_observed",
                *(
                    f"IF(is_observed, {column}, NULL) AS {column}"
                    for column in value_cols
                ),
            )
            .where(is_weekday(self.day))
        )

    def previous(self, column: Column | str) -> Column:
        """Return the value from the previous row."""
        return F.lag(column).over(self.ordered)

    def is_last(self) -> Column:
        """Check whether the current row is the latest in its series."""
        return F.lead(self.day).over(self.ordered).isNull()

    def latest_rows(self, df: DataFrame) -> DataFrame:
        """Return the latest row of each series, reusing the ascending sort from the feature windows."""
        return (
            df.withColumn("_is_last", self.is_last()).where("_is_last").drop("_is_last")
        )

    def forward_filled(self, column: str) -> Column:
        """Return the last non-null value at or before the current row."""
        return F.last(column, ignorenulls=True).over(self.so_far)

    def gap_filled(self, column: str, look_ahead: bool) -> Column:
        """Forward-fill nulls, then backfill if ``look_ahead`` is set, then default to 0.

        Only leading nulls remain after forward-filling, so the backfill value is the series' first non-null value.
        """
        backfill = (
            [F.first(column, ignorenulls=True).over(self.whole)] if look_ahead else []
        )
        return F.coalesce(self.forward_filled(column), *backfill, F.lit(0.0))

    def daily_return(self, close_col: str) -> Column:
        """Return the percent change from the previous row, or null if the previous value is null or zero."""
        return percent_change(close_col, self.previous(close_col))

    def relative_change(self, column: str) -> Column:
        """Return the fractional change from the previous row, or 0 if either value is null or the previous is zero."""
        return F.coalesce(F.try_divide(column, self.previous(column)) - 1, F.lit(0.0))

    def volatility(
        self, returns_col: str, n_rows: int = VOLATILITY_WINDOW_ROWS
    ) -> Column:
        """Return the sample standard deviation of the last ``n_rows`` returns, or null if any are missing."""
        window = self.ordered.rowsBetween(1 - n_rows, Window.currentRow)
        return F.when(
            F.count(returns_col).over(window) == n_rows,
            F.stddev_samp(returns_col).over(window),
        )

    def lowest_ahead(self, column: str, n_rows: int) -> Column:
        """Return the minimum over the next ``n_rows`` rows, or null if fewer rows remain."""
        has_full_window = F.lead(self.day, n_rows).over(self.ordered).isNotNull()
        return F.when(
            has_full_window, F.min(column).over(self.ordered.rowsBetween(1, n_rows))
        )

    def with_moving_averages(
        self, df: DataFrame, ema_specs: Mapping[str, tuple[str, int]]
    ) -> DataFrame:
        """Add exponential moving averages (EMAs), specified as ``{name: (column, span)}``.

        An EMA is seeded with the first non-null value and then follows ``(1 - a) * previous + a * value``, with
        ``a = 2 / (span + 1)``. It is null until seeded. It carries forward over nulls while its weight keeps decaying:
        a value after ``k`` nulls gives ``(w * previous + a * value) / (w + a)``, with ``w = (1 - a) ** (k + 1)``.

        The recurrence unrolls to a cumulative sum with geometrically growing weights, divided by the current weight.
        The weights would overflow on a long series, so the sum is computed in blocks, each carrying over the previous
        block's final value. Blocks are long enough that older contributions fall below floating-point precision.
        """
        preceding_window = self.ordered.rowsBetween(Window.unboundedPreceding, -1)
        gap_cols = {}
        decay_time_cols = {}
        weighted_sum_cols = {}
        ema_cols = {}
        for name, (column, span) in ema_specs.items():
            if span < 2:
                raise ValueError(f"The span of {name} must be at least 2, not {span}.")
            alpha = 2 / (span + 1)
            block_size = _BLOCK_STEP * math.ceil(
                math.log(_NEGLIGIBLE_WEIGHT, 1 - alpha) / _BLOCK_STEP
            )
            if df.schema[column].nullable:
                non_null_index = F.when(F.isnotnull(column), F.col("_row"))
                gap_cols[f"_{name}_gap"] = (
                    non_null_index
                    - F.last(non_null_index, ignorenulls=True).over(preceding_window)
                    - 1
                )
                decay_time_cols[f"_{name}_clock"] = self._clock_over_gaps(
                    F.col(f"_{name}_gap"), alpha, block_size
                )
                time, residual, next_step, effective_alpha = (
                    F.col(f"_{name}_clock.{field}") for field in _CLOCK_PARTS
                )
            else:
                time = F.col("_row")
                residual = F.lit(0.0)
                next_step = 1
                effective_alpha = F.expr(f"IF(_row = 0, 1D, {alpha!r}D)")
            block_id = F.floor(time / block_size)
            block_offset = time % block_size
            decay = F.lit(1 - alpha)
            block_window = Window.partitionBy(self.key, block_id).orderBy(
                self.day, *self.ties
            )
            weight = F.pow(decay, block_size - 1 - block_offset) / F.pow(
                decay, residual
            )
            weighted_sum_cols[name] = F.sum(
                effective_alpha * F.col(column) * weight
            ).over(block_window.rowsBetween(Window.unboundedPreceding, 0))
            prev_block_sum = F.last(
                F.when(block_offset + next_step >= block_size, F.col(name)),
                ignorenulls=True,
            ).over(preceding_window)
            carryover = (
                F.coalesce(prev_block_sum, F.lit(0.0))
                * F.pow(decay, block_offset + 1)
                * F.pow(decay, residual)
            )
            ema_cols[name] = F.col(name) / weight + carryover
        df = df.withColumn("_row", F.row_number().over(self.ordered) - 1)
        for columns in filter(
            None, (gap_cols, decay_time_cols, weighted_sum_cols, ema_cols)
        ):
            df = df.withColumns(columns)
        return df.drop("_row", *gap_cols, *decay_time_cols)

    def _clock_over_gaps(self, gap: Column, alpha: float, max_step: int) -> Column:
        """Build a struct with each row's gap-adjusted decay time and effective smoothing factor (``share``).

        Weights decay by ``1 - alpha`` per unit of time. ``gap`` counts the nulls preceding a value, and is null on null
        rows and on the first value. Without gaps, time equals the row index. After a gap it advances by a fractional
        step, whose remainder modulo ``_TICK`` is summed separately as ``drift`` to preserve precision on long series.
        """
        total_weight = F.pow(F.lit(1 - alpha), gap + 1) + alpha
        step_after_gap = F.least(
            gap + 1 - F.log(1 - alpha, total_weight), F.lit(float(max_step))
        )
        step = F.when(gap.isNull(), 0.0).when(gap == 0, 1.0).otherwise(step_after_gap)
        quantized_step = step - step % _TICK
        fields = (
            F.sum(quantized_step).over(self.so_far),
            F.sum(step % _TICK).over(self.so_far),
            F.lead(quantized_step).over(self.ordered),
            F.when(gap.isNull(), 1.0)
            .when(gap == 0, alpha)
            .otherwise(alpha / total_weight),
        )
        return F.struct(
            *(
                field.alias(name)
                for name, field in zip(_CLOCK_PARTS, fields, strict=True)
            )
        )


BY_ENTITY = TimeSeriesSpec("entity_id")
BY_TICKER = TimeSeriesSpec("ticker")
BY_GAME = TimeSeriesSpec("game_id", "obs_date")
