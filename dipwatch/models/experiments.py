"""Walk-forward backtesting and feature ablation to measure the predictive power of the features."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.models.examples import (
    EXAMPLE_KEY_COLUMNS,
    LabelCounts,
    sample_training_examples,
    cache_weighted_examples,
)
from dipwatch.models.learners import fit_single
from dipwatch.models.metrics import best_cutoffs
from dipwatch.operators.crisis import fit_crisis_index
from dipwatch.operators.features import MODEL_FEATURES, with_row_features
from dipwatch.runtime import run_concurrently, create_local_df, materialize

FEATURE_SETS = {
    "market": (
        "daily_return",
        "volatility_7d",
        "log_volume",
        "log_market_cap",
        "ema_5_return",
    ),
    "players": (
        "negative_pct",
        "trend_value",
        "hotfix_count",
        "crisis_index_scaled",
        "ema_3_neg",
        "neg_ratio_pct_chg",
    ),
    "all": MODEL_FEATURES,
}

_KEY_AND_LABEL_COLUMNS = (*EXAMPLE_KEY_COLUMNS, "label")
_BACKTEST_SCHEMA = "game_id bigint, obs_date date, quarter_start date, n_train bigint, label int, drop_probability double"


def run_walk_forward_backtest(examples: DataFrame, first_quarter: date) -> DataFrame:
    """Score each quarter's examples with a model and a crisis index fitted only on earlier data.

    To avoid look-ahead bias, an example is used for training only if its label horizon ends before the quarter
    starts. Quarters whose training data lacks either class produce no rows.
    """
    quarter = F.trunc("obs_date", "quarter")
    quarters = sorted(
        examples.where(quarter >= first_quarter).agg(F.collect_set(quarter)).first()[0]
    )
    empty_df = create_local_df(examples.sparkSession, [], _BACKTEST_SCHEMA)

    def score_quarter(start: date) -> DataFrame:
        train_df = examples.where(F.col("horizon_date") < start)
        counts = LabelCounts.of(train_df)
        if not counts.has_both:
            return empty_df
        crisis_model = fit_crisis_index(train_df)
        features_df = with_row_features(train_df, crisis_model).select(
            *_KEY_AND_LABEL_COLUMNS, *MODEL_FEATURES
        )
        with cache_weighted_examples(
            *sample_training_examples(features_df, counts=counts)
        ) as weighted_df:
            model = fit_single(weighted_df, MODEL_FEATURES)
        return (
            model.with_probability(
                with_row_features(examples.where(quarter == start), crisis_model),
                MODEL_FEATURES,
            )
            .withColumns(
                {"quarter_start": F.lit(start), "n_train": F.lit(counts.total)}
            )
            .select(*empty_df.columns)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(*(partial(score_quarter, start) for start in quarters)),
        empty_df,
    )


def run_feature_ablation(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Score ``test_df`` with one identically configured model per feature set and add each set's ``pr_auc``."""
    with cache_weighted_examples(
        *sample_training_examples(
            train_df.select(*_KEY_AND_LABEL_COLUMNS, *MODEL_FEATURES)
        )
    ) as weighted_df:
        models = run_concurrently(
            *(
                partial(fit_single, weighted_df, features)
                for features in feature_sets.values()
            )
        )
    scored_dfs = (
        model.with_probability(test_df, features).withColumn("feature_set", F.lit(name))
        for (name, features), model in zip(feature_sets.items(), models, strict=True)
    )
    scored = materialize(
        reduce(DataFrame.union, scored_dfs).select(
            "feature_set", *_KEY_AND_LABEL_COLUMNS, "drop_probability"
        ),
        "scores",
    )
    pr_auc_by_set = best_cutoffs(scored, "feature_set").select("feature_set", "pr_auc")
    return scored.join(F.broadcast(pr_auc_by_set), "feature_set")
