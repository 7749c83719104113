"""Ridge logistic regression, used as an interpretable baseline for the tree ensembles.

With so few features, Newton's method reaches the exact optimum in under ten passes over the data, whereas MLlib's
L-BFGS takes dozens and stops short of it. Each pass collects only the loss, gradient and Hessian.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.errors import DipwatchError
from dipwatch.functions.numeric import double_sql
from dipwatch.runtime import create_local_df

# The model minimizes the mean log loss plus this factor times the sum of its squared coefficients.
RIDGE_PENALTY = 0.005

# Convergence is quadratic near the optimum, so the error left after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100

_ODDS_RATIO_SCHEMA = (
    "term string, odds_ratio double, feature_mean double, feature_sd double"
)


def compute_odds_ratios(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's odds ratio per standard deviation, plus the intercept's odds.

    The result is empty unless both classes are present.
    """
    n_rows, positive_rate, *moments = examples.selectExpr(
        "count(*)",
        "avg(label)",
        *(f"struct(avg({name}), stddev_pop({name}))" for name in features),
    ).first()
    if n_rows == 0 or positive_rate in (0, 1):
        return create_local_df(examples.sparkSession, [], _ODDS_RATIO_SCHEMA)
    scales = {
        name: (mean, sd or 1.0)
        for name, (mean, sd) in zip(features, moments, strict=True)
    }
    scaled_exprs = (
        f"({name} - {double_sql(mean)}) / {double_sql(sd)} AS {name}"
        for name, (mean, sd) in scales.items()
    )
    initial_weights = np.array(
        [0.0] * len(features) + [math.log(positive_rate / (1 - positive_rate))]
    )
    weights = _minimize_log_loss(
        examples.selectExpr("label", *scaled_exprs, "1D AS intercept"),
        n_rows,
        initial_weights,
    )
    terms = [
        {
            "term": name,
            "odds_ratio": math.exp(weight),
            "feature_mean": mean,
            "feature_sd": sd,
        }
        for (name, (mean, sd)), weight in zip(
            (scales | {"intercept": (None, None)}).items(), weights, strict=True
        )
    ]
    return create_local_df(examples.sparkSession, terms, _ODDS_RATIO_SCHEMA)


def _minimize_log_loss(
    design_df: DataFrame, n_rows: int, weights: np.ndarray
) -> np.ndarray:
    """Run Newton's method with step halving from ``weights``. The last weight (the intercept) is not penalized."""
    ridge = np.diag([2 * RIDGE_PENALTY] * (len(weights) - 1) + [0.0])
    best_objective = math.inf
    step = np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        candidate = weights + step
        loss, gradient, hessian = (
            total / n_rows
            for total in _compute_loss_and_derivatives(design_df, candidate)
        )
        objective = loss + candidate @ ridge @ candidate / 2
        if objective > best_objective and not math.isclose(objective, best_objective):
            step /= 2
            continue
        weights, best_objective = candidate, objective
        step = -np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights + step
    raise DipwatchError(
        f"The linear model did not converge in {_MAX_ITERATIONS} passes."
    )


def _compute_loss_and_derivatives(
    design_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log loss, gradient and Hessian. ``design_df`` holds the label followed by the input columns."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy()
            inputs = np.column_stack(batch.columns[1:])
            margins = inputs @ weights
            softplus = np.logaddexp(0, margins)
            probabilities = np.exp(margins - softplus)
            hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs
            sums = np.r_[
                np.sum(softplus - labels * margins),
                inputs.T @ (probabilities - labels),
                hessian.ravel(),
            ]
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    indexed_sums = (
        design_df.mapInArrow(compute_partial_sums, "place bigint, part double")
        .groupBy("place")
        .agg(F.sum("part"))
        .collect()
    )
    totals = np.array([total for _, total in sorted(indexed_sums)])
    n_weights = len(weights)
    return (
        totals[0],
        totals[1 : 1 + n_weights],
        totals[1 + n_weights :].reshape(n_weights, n_weights),
    )
