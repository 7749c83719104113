"""The crisis index: the first principal component of standardized negative reviews and search peaks.

Two standardized columns have the covariance matrix ``[[1, r], [r, 1]]``, whose first component is
``(1, sign(r)) / sqrt(2)`` when the negative review loading is chosen to be positive. Fitting therefore needs only two
aggregations, one for the moments and one for the index min and max, and only those results are sent to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.errors import NotEnoughDataError
from dipwatch.functions.numeric import double_sql, is_finite
from dipwatch.runtime import create_local_df

_COMPONENT_SCHEMA = "mean_neg double, sd_neg double, mean_trend double, sd_trend double, load_neg double, load_trend double"
FIT_SCHEMA = f"n_rows bigint, n_rejected bigint, {_COMPONENT_SCHEMA}, index_min double, index_max double"

# A correlation this close to 0 is floating-point noise and must not determine the sign of a loading.
_CORRELATION_EPSILON = 1e-12


@dataclass(frozen=True)
class CrisisIndexModel:
    """A fitted crisis index that can be applied to any DataFrame with ``negative_pct`` and ``trend_value``."""

    n_rows: int
    mean_neg: float
    sd_neg: float
    mean_trend: float
    sd_trend: float
    load_neg: float
    load_trend: float
    index_min: float = 0.0
    index_max: float = 0.0
    n_rejected: int = 0

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Self:
        """Load the model from a single-row DataFrame."""
        return cls(**model_df.first().asDict())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a single-row DataFrame."""
        return create_local_df(spark, [asdict(self)], FIT_SCHEMA)

    def z_scores(self) -> dict[str, Column]:
        """Return the z-score of each signal, using the fitted mean and standard deviation."""
        return {
            name: F.expr(expr)
            for name, expr in _build_z_score_exprs(self._literal).items()
        }

    def index(self) -> Column:
        """Return the unscaled index."""
        return F.expr(_build_index_expr(self._literal))

    def scaled_index(self) -> Column:
        """Return the index, min-max scaled so that the training history spans 0 to 100."""
        return F.expr(_build_scaled_index_expr(self._literal))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``crisis_index`` and ``crisis_index_scaled``, on which the history spans 0 to 100. Nothing is clipped."""
        return _with_crisis_index(df, self._literal)

    def _literal(self, param_name: str) -> str:
        return double_sql(getattr(self, param_name))


def _build_z_score_exprs(param_sql: Callable[[str], str]) -> dict[str, str]:
    return {
        "z_neg": f"((negative_pct - {param_sql('mean_neg')}) / {param_sql('sd_neg')})",
        "z_trend": f"((trend_value - {param_sql('mean_trend')}) / {param_sql('sd_trend')})",
    }


def _build_index_expr(param_sql: Callable[[str], str] = str) -> str:
    """Build the index SQL. ``param_sql`` maps a parameter name to SQL, by default the column of that name."""
    z_scores = _build_z_score_exprs(param_sql)
    return f"{param_sql('load_neg')} * {z_scores['z_neg']} + {param_sql('load_trend')} * {z_scores['z_trend']}"


def _build_scaled_index_expr(param_sql: Callable[[str], str]) -> str:
    min_sql = param_sql("index_min")
    max_sql = param_sql("index_max")
    return f"100 * ({_build_index_expr(param_sql)} - {min_sql}) / IF({max_sql} = {min_sql}, 1D, {max_sql} - {min_sql})"


def _with_crisis_index(
    df: DataFrame, param_sql: Callable[[str], str] = str
) -> DataFrame:
    exprs = {
        "crisis_index": _build_index_expr(param_sql),
        "crisis_index_scaled": _build_scaled_index_expr(param_sql),
    }
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


@dataclass(frozen=True)
class _Moments:
    """Count, means, and centred sums of squares and cross products of both signals. ``+`` merges them exactly."""

    n: int
    mean_neg: float
    mean_trend: float
    squares_neg: float
    squares_trend: float
    products: float

    @staticmethod
    def aggregate() -> Column:
        """Aggregate the non-null signal pairs. A constant column uses its value as the mean to avoid rounding error."""
        return F.expr("""struct(
            count(negative_pct),
            IF(min(negative_pct) = max(negative_pct), min(negative_pct), avg(negative_pct)),
            IF(min(trend_value) = max(trend_value), min(trend_value), avg(trend_value)),
            var_pop(negative_pct) * count(negative_pct),
            var_pop(trend_value) * count(negative_pct),
            covar_pop(negative_pct, trend_value) * count(negative_pct)) AS moments""")

    def __add__(self, other: Self) -> Self:
        n = self.n + other.n
        delta_neg = other.mean_neg - self.mean_neg
        delta_trend = other.mean_trend - self.mean_trend
        weight = self.n * other.n / n
        return _Moments(
            n,
            self.mean_neg + delta_neg * other.n / n,
            self.mean_trend + delta_trend * other.n / n,
            self.squares_neg + other.squares_neg + weight * delta_neg * delta_neg,
            self.squares_trend
            + other.squares_trend
            + weight * delta_trend * delta_trend,
            self.products + other.products + weight * delta_neg * delta_trend,
        )

    def component(self) -> CrisisIndexModel:
        """Return the first principal component as a model without ``index_min`` and ``index_max``.

        A constant column gets a standard deviation of 1, and a loading of 0 unless both columns are constant.
        """
        sd_neg = math.sqrt(self.squares_neg / self.n)
        sd_trend = math.sqrt(self.squares_trend / self.n)
        if (sd_neg == 0) != (sd_trend == 0):
            loadings = (0.0, 1.0) if sd_neg == 0 else (1.0, 0.0)
        else:
            is_anticorrelated = (
                self.products / self.n < -_CORRELATION_EPSILON * sd_neg * sd_trend
            )
            loadings = (
                1 / math.sqrt(2),
                (-1 if is_anticorrelated else 1) / math.sqrt(2),
            )
        return CrisisIndexModel(
            self.n,
            self.mean_neg,
            sd_neg or 1.0,
            self.mean_trend,
            sd_trend or 1.0,
            *loadings,
        )


def has_pair() -> Column:
    """Check that both signals are finite, which is the only requirement for computing a row's index."""
    return is_finite("negative_pct") & is_finite("trend_value")


def fit_crisis_index(history_df: DataFrame) -> CrisisIndexModel:
    """Fit the index on the rows where both signals are finite. Raise ``NotEnoughDataError`` if there are none."""
    signals_df = history_df.withColumn("has_pair", has_pair()).selectExpr(
        "IF(has_pair, negative_pct, NULL) AS negative_pct",
        "IF(has_pair, trend_value, NULL) AS trend_value",
    )
    moments_row, n_total = signals_df.agg(_Moments.aggregate(), F.count("*")).first()
    moments = _Moments(*moments_row)
    if moments.n == 0:
        raise NotEnoughDataError(
            "The history has no row with a finite negative_pct and trend_value to fit on."
        )
    model = moments.component()
    index_min, index_max = signals_df.agg(
        F.min(model.index()), F.max(model.index())
    ).first()
    return replace(
        model, index_min=index_min, index_max=index_max, n_rejected=n_total - moments.n
    )


def compute_expanding_crisis_index(history_df: DataFrame) -> DataFrame:
    """Compute each row's index with a model fitted on all earlier months only. The first month produces no rows.

    The history is scanned three times, regardless of the number of months. Only one row of moments per calendar
    month is collected, and only one model per calendar month is broadcast.
    """
    valid_df = history_df.where(has_pair()).withColumn(
        "month", F.expr("year(obs_date) * 12 + month(obs_date)")
    )
    monthly_rows = sorted(valid_df.groupBy("month").agg(_Moments.aggregate()).collect())
    cumulative_moments = accumulate(_Moments(*row.moments) for row in monthly_rows[:-1])
    components_df = create_local_df(
        history_df.sparkSession,
        [
            {"month": row.month, **asdict(prior.component())}
            for row, prior in zip(monthly_rows[1:], cumulative_moments, strict=True)
        ],
        f"month int, n_rows bigint, {_COMPONENT_SCHEMA}",
    )
    models_df = (
        _find_extrema_candidates(
            valid_df, last_month=monthly_rows[-1].month if monthly_rows else 0
        )
        .join(F.broadcast(components_df), "month")
        .groupBy(*components_df.columns)
        .agg(
            F.expr(f"min({_build_index_expr()}) AS index_min"),
            F.expr(f"max({_build_index_expr()}) AS index_max"),
        )
    )
    return _with_crisis_index(
        valid_df.join(F.broadcast(models_df), "month")
    ).selectExpr(
        "game_id", "obs_date", "n_rows AS n_fit", "crisis_index", "crisis_index_scaled"
    )


def _find_extrema_candidates(df: DataFrame, last_month: int) -> DataFrame:
    """For each month, return the signal pairs from earlier months that could be the min or max of its index.

    The index is monotonic in both signals, so a pair matters only if it is on its month's Pareto frontier in one of
    the four diagonal directions. The filter runs once map-side and again after repartitioning by month.
    """

    def filter_pareto_frontier(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            months, negative_pct, trend_value = (
                column.to_numpy() for column in batch.columns
            )
            sorted_idx = np.lexsort((negative_pct, trend_value, months))
            frontier_mask = np.zeros(len(batch), bool)
            for month_idx in np.split(
                sorted_idx, np.flatnonzero(np.diff(months[sorted_idx])) + 1
            ):
                for scan_idx, sign in product((month_idx, month_idx[::-1]), (1, -1)):
                    values = sign * negative_pct[scan_idx]
                    frontier_mask[
                        scan_idx[
                            values
                            > np.maximum.accumulate(np.append(-np.inf, values))[:-1]
                        ]
                    ] = True
            yield batch.filter(frontier_mask)

    signals_df = df.where(F.col("month") < last_month).select(
        "month", "negative_pct", "trend_value"
    )
    candidates_df = (
        signals_df.mapInArrow(filter_pareto_frontier, signals_df.schema)
        .repartition("month")
        .sortWithinPartitions("month")
    )
    later_months = F.expr(f"explode(sequence(month + 1, {last_month}))")
    return candidates_df.mapInArrow(
        filter_pareto_frontier, signals_df.schema
    ).withColumn("month", later_months)
