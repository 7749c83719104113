"""Train a stacked model: tree ensembles plus a logistic meta-learner fitted on their out-of-fold probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.errors import NotEnoughDataError
from dipwatch.models.bundles import CURRENT, Bundle, Metrics, StackingPipelineModel
from dipwatch.models.examples import (
    EXAMPLE_KEY_COLUMNS,
    MAX_FIT_ROWS,
    sample_training_examples,
    cache_weighted_examples,
)
from dipwatch.models.learners import GBTConfig, LearnerConfig, RandomForestConfig
from dipwatch.models.metrics import best_cutoffs
from dipwatch.models.scoring import build_vector_assembler
from dipwatch.operators.crisis import CrisisIndexModel
from dipwatch.operators.features import MODEL_FEATURES, with_row_features
from dipwatch.runtime import run_concurrently, materialize

StackConfig = tuple[LearnerConfig, ...]
DEFAULT_STACK_CONFIG: StackConfig = (GBTConfig(), RandomForestConfig())

# Base learner probabilities are strongly correlated; a small L2 penalty keeps their weights from cancelling out.
META_REG_PARAM = 0.01


@dataclass(frozen=True)
class Trial:
    """A stack configuration with its fitted meta-learner and out-of-fold metrics at the best threshold."""

    recipe: StackConfig
    meta: PipelineModel
    threshold: float
    f_beta: float
    metrics: Metrics


def train_stack(
    examples: DataFrame,
    fit: CrisisIndexModel,
    recipes: Sequence[StackConfig] = (DEFAULT_STACK_CONFIG,),
    name: str = CURRENT,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> tuple[Bundle, list[Trial]]:
    """Cross-validate each stack configuration in ``recipes`` by ``fold``, then refit the best on all folds.

    Returns the bundle, with its out-of-fold threshold and metrics, and all trials in descending order of average
    precision. Base learners shared by several configurations are fitted only once per fold. Training data is
    downsampled to about ``max_fit_rows`` if it is larger; thresholds, metrics and the ranking use all examples.
    """
    assembler = build_vector_assembler(MODEL_FEATURES)
    assembled = assembler.transform(with_row_features(examples, fit)).select(
        *EXAMPLE_KEY_COLUMNS, "fold", "label", "inputs"
    )
    unique_learners = dict.fromkeys(learner for config in recipes for learner in config)
    output_cols = {
        learner: f"vote_{index}" for index, learner in enumerate(unique_learners)
    }
    sample, counts = sample_training_examples(assembled, max_fit_rows)
    with cache_weighted_examples(sample, counts) as weighted_df:

        def fit_on_all_folds(config: StackConfig) -> list[Transformer]:
            return _fit_base_learners(
                weighted_df, {learner: output_cols[learner] for learner in config}
            )

        all_rows = weighted_df if sample is assembled else assembled
        cross_validate = partial(
            _cross_validate, weighted_df, all_rows, recipes, output_cols, max_fit_rows
        )
        if len(recipes) == 1:
            trials, base_models = run_concurrently(
                cross_validate, partial(fit_on_all_folds, recipes[0])
            )
        else:
            trials = cross_validate()
            base_models = fit_on_all_folds(trials[0].recipe)
    best_trial = trials[0]
    model = StackingPipelineModel(
        PipelineModel([assembler, *base_models, *best_trial.meta.stages])
    )
    return (
        Bundle(
            name, MODEL_FEATURES, best_trial.threshold, best_trial.metrics, model, fit
        ),
        trials,
    )


def _cross_validate(
    fit_rows: DataFrame,
    all_rows: DataFrame,
    recipes: Sequence[StackConfig],
    outputs: dict[LearnerConfig, str],
    max_fit_rows: int,
) -> list[Trial]:
    oof_predictions = _predict_out_of_fold(fit_rows, all_rows, outputs)
    sample, _ = sample_training_examples(oof_predictions, max_fit_rows)
    meta_models = run_concurrently(
        *(
            partial(_fit_meta_learner, sample, [outputs[learner] for learner in config])
            for config in recipes
        )
    )
    probability = vector_to_array(F.col("probability"))[1].alias("drop_probability")
    scored_dfs = (
        meta_model.transform(oof_predictions).select(
            F.lit(index).alias("number"), "label", probability
        )
        for index, meta_model in enumerate(meta_models)
    )
    best_per_config = sorted(
        best_cutoffs(reduce(DataFrame.union, scored_dfs), "number").collect()
    )
    trials = [
        Trial(
            config,
            meta_model,
            best.threshold,
            best.f_beta,
            Metrics(best.precision_rate, best.recall_rate, best.pr_auc),
        )
        for config, meta_model, best in zip(
            recipes, meta_models, best_per_config, strict=True
        )
    ]
    return sorted(trials, key=lambda trial: -trial.metrics.pr_auc)


def _predict_out_of_fold(
    fit_rows: DataFrame, all_rows: DataFrame, outputs: dict[LearnerConfig, str]
) -> DataFrame:
    """Return each row's key, label and probabilities from base learners fitted on the other folds of ``fit_rows``."""
    fit_folds, all_folds = (
        sorted(df.agg(F.collect_set("fold")).first()[0]) for df in (fit_rows, all_rows)
    )
    if len(fit_folds) < 2:
        raise NotEnoughDataError(
            "Stacking needs labelled rows of companies in at least two folds."
        )

    def predict_fold(fold: int) -> DataFrame:
        fold_model = PipelineModel(
            _fit_base_learners(fit_rows.where(f"fold != {fold}"), outputs)
        )
        return fold_model.transform(all_rows.where(f"fold = {fold}")).select(
            *EXAMPLE_KEY_COLUMNS, "label", *outputs.values()
        )

    return materialize(
        reduce(
            DataFrame.union,
            run_concurrently(*(partial(predict_fold, fold) for fold in all_folds)),
        ),
        "votes",
    )


def _fit_base_learners(
    train_df: DataFrame, outputs: dict[LearnerConfig, str]
) -> list[Transformer]:
    return run_concurrently(
        *(
            partial(learner.estimator(output_col).fit, train_df)
            for learner, output_col in outputs.items()
        )
    )


def _fit_meta_learner(votes: DataFrame, columns: list[str]) -> PipelineModel:
    """Fit the meta-learner without class weights to recalibrate the base learners' class-balanced probabilities."""
    assembler = VectorAssembler(inputCols=columns, outputCol="votes")
    meta_learner = LogisticRegression(
        featuresCol="votes",
        regParam=META_REG_PARAM,
        tol=1e-4,
        predictionCol="",
        rawPredictionCol="",
    )
    return PipelineModel([assembler, meta_learner.fit(assembler.transform(votes))])
