"""Tree ensembles used as base learners. Each reads the ``inputs`` vector and adds a probability vector column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame

from dipwatch.models.bundles import StackingPipelineModel
from dipwatch.models.scoring import build_vector_assembler

SEED = 7
MIN_LEAF_ROWS = 20


@dataclass(frozen=True)
class GBTConfig:
    """Gradient-boosted tree hyperparameters. Fitting takes ``trees * depth`` passes over the data."""

    trees: int = 12
    depth: int = 3
    balanced: bool = True
    step: float = 0.2

    def estimator(self, output_col: str) -> GBTClassifier:
        """Return an unfitted classifier configured to write probabilities to ``output_col``."""
        classifier = GBTClassifier(
            maxIter=self.trees, stepSize=self.step, **_get_common_params(self)
        )
        return classifier.setProbabilityCol(output_col).setRawPredictionCol("")


@dataclass(frozen=True)
class RandomForestConfig:
    """Random forest hyperparameters. Trees are trained in parallel, so fitting takes only about ``depth`` passes."""

    trees: int = 30
    depth: int = 5
    balanced: bool = True

    def estimator(self, output_col: str) -> RandomForestClassifier:
        """Return an unfitted classifier configured to write probabilities to ``output_col``."""
        return RandomForestClassifier(
            numTrees=self.trees,
            probabilityCol=output_col,
            rawPredictionCol="",
            **_get_common_params(self)
        )


LearnerConfig = GBTConfig | RandomForestConfig


def _get_common_params(learner: LearnerConfig) -> dict[str, object]:
    weight_params = {"weightCol": "weight"} if learner.balanced else {}
    return {
        "featuresCol": "inputs",
        "predictionCol": "",
        "maxDepth": learner.depth,
        "minInstancesPerNode": MIN_LEAF_ROWS,
        "seed": SEED,
        **weight_params,
    }


def fit_single(
    rows: DataFrame,
    features: Sequence[str],
    learner: LearnerConfig = RandomForestConfig(),
) -> StackingPipelineModel:
    """Fit a single ensemble on the training rows and return it as a standalone model."""
    assembler = build_vector_assembler(features)
    return StackingPipelineModel(
        PipelineModel(
            [assembler, learner.estimator("probability").fit(assembler.transform(rows))]
        )
    )
