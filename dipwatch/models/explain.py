"""Explain model predictions by rescoring rows with one feature changed at a time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.numeric import double_sql
from dipwatch.models.bundles import DANGER, SAFE, Bundle

_MAX_HOTFIX_COUNT = 2**63 - 1


def compute_feature_means(
    df: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Return the mean of each distinct feature. The means are ``None`` if ``df`` is empty."""
    return (
        df.agg(*(F.avg(feature).alias(feature) for feature in dict.fromkeys(features)))
        .first()
        .asDict()
    )


def compute_counterfactual_scores(
    df: DataFrame, bundle: Bundle, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Return one row per input row and ``feature`` in ``fill_values``, with the original prediction and ``feature_value``.

    ``filled_probability`` and ``filled_status`` hold the prediction after replacing that feature with ``fill_value``.
    """
    stack_args = ", ".join(
        f"'{name}', double({name}), {double_sql(value)}"
        for name, value in fill_values.items()
    )
    filled = (
        bundle.score(df)
        .selectExpr(
            "*",
            f"stack({len(fill_values)}, {stack_args}) AS (feature, feature_value, fill_value)",
        )
        .withColumns(
            {
                name: F.expr(f"IF(feature = '{name}', fill_value, {name})")
                for name in fill_values
            }
        )
    )
    rescored = bundle.with_probability(filled, "filled_probability")
    return rescored.withColumn("filled_status", bundle.status("filled_probability"))


def compute_feature_importance(df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the mean absolute probability change and status flip counts when each feature is replaced by its mean."""
    bundle.require_features(df.columns)
    return (
        compute_counterfactual_scores(
            df, bundle, compute_feature_means(df, bundle.features)
        )
        .groupBy("feature", "fill_value")
        .agg(
            F.expr(
                "avg(abs(filled_probability - drop_probability)) AS mean_abs_change"
            ),
            F.expr(
                f"count_if(risk_status = '{DANGER}' AND filled_status = '{SAFE}') AS n_to_safe"
            ),
            F.expr(
                f"count_if(risk_status = '{SAFE}' AND filled_status = '{DANGER}') AS n_to_danger"
            ),
            F.expr("count(*) AS n_rows"),
        )
    )


def compute_feature_contributions(
    latest_df: DataFrame, bundle: Bundle, baselines: Mapping[str, float | None]
) -> DataFrame:
    """Return, per entity and feature, the actual probability minus the probability at the feature's baseline value."""
    return compute_counterfactual_scores(latest_df, bundle, baselines).selectExpr(
        "entity_id",
        "feature",
        "feature_value",
        "fill_value AS ordinary_value",
        "drop_probability",
        "drop_probability - filled_probability AS contribution",
        "risk_status != filled_status AS is_decisive",
    )


def compute_hotfix_sensitivity(latest_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return each entity's probability range over all possible hotfix counts.

    The probability is constant between split thresholds, so only 0 and the first count above each one are scored.
    """
    hotfix_counts = sorted(
        {
            0,
            *(
                int(split) + 1
                for split in bundle.cuts_on("hotfix_count")
                if 0 <= split < _MAX_HOTFIX_COUNT
            ),
        }
    )
    return (
        bundle.score(
            latest_df.withColumn(
                "hotfix_count", F.explode(F.lit(hotfix_counts).cast("array<bigint>"))
            )
        )
        .groupBy("entity_id")
        .agg(
            F.expr("min(drop_probability) AS lowest_probability"),
            F.expr("max(drop_probability) AS highest_probability"),
            F.expr(
                f"min(IF(risk_status = '{DANGER}', hotfix_count, NULL)) AS fewest_for_danger"
            ),
            F.expr(
                f"bool_or(risk_status = '{DANGER}') AND bool_or(risk_status = '{SAFE}') AS answer_matters"
            ),
        )
    )
