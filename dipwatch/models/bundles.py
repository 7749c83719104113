"""Model bundles, which package a model with its ordered features, decision threshold and metrics."""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dipwatch.errors import MissingFeatureError, MissingInputError
from dipwatch.models.trees import TreeStack
from dipwatch.operators.crisis import FIT_SCHEMA, CrisisIndexModel
from dipwatch.runtime import create_local_df
from dipwatch.sources.schemas import LANDING_SCHEMAS
from dipwatch.sources.store import TableSpec

CURRENT = "current"
DANGER, SAFE = "danger", "safe"

BUNDLES = TableSpec(
    "bundles",
    f"{LANDING_SCHEMAS['model_bundles']}, pipeline string, crisis_fit struct<{FIT_SCHEMA}>",
    key=("bundle_name",),
)


@dataclass(frozen=True)
class Metrics:
    """Evaluation metrics on held-out data. Unknown values default to 0."""

    precision_rate: float = 0.0
    recall_rate: float = 0.0
    pr_auc: float = 0.0


@dataclass(frozen=True)
class StackingPipelineModel:
    """A fitted MLlib pipeline that transforms the feature columns into a ``probability`` vector."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> Self:
        """Load the pipeline saved at ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the pipeline to a new folder."""
        self.pipeline.save(path)

    def cuts(self) -> list[tuple[int, float]]:
        """Return the feature index and threshold of every tree split."""
        debug_string = "".join(
            getattr(stage, "toDebugString", "") for stage in self.pipeline.stages
        )
        return [
            (int(index), float(threshold))
            for index, threshold in re.findall(
                r"If \(feature (\d+) <= (\S+)\)", debug_string
            )
        ]

    def with_probability(
        self, df: DataFrame, features: Sequence[str], name: str = "drop_probability"
    ) -> DataFrame:
        """Add the predicted drop probability as column ``name``, or null if any of ``features`` is null."""
        is_complete = F.expr(
            " AND ".join(f"{feature} IS NOT NULL" for feature in features)
        )
        probability = F.when(is_complete, vector_to_array(F.col("probability"))[1])
        return self.pipeline.transform(df).select(*df.columns, probability.alias(name))


@dataclass(frozen=True)
class Bundle:
    """A model and its scoring metadata. ``crisis_fit`` is the crisis index calibration used in training, if any."""

    name: str
    features: tuple[str, ...]
    threshold: float
    metrics: Metrics
    model: TreeStack | StackingPipelineModel
    crisis_fit: CrisisIndexModel | None = None

    @classmethod
    def from_row(cls, row: Row, folder: str) -> Self:
        """Build a bundle from a row of the bundle table stored in ``folder``."""
        record = row.asDict(recursive=True)
        pipeline_path = record.get("pipeline")
        crisis_params = record.get("crisis_fit")
        return cls(
            name=row.bundle_name,
            features=tuple(row.features),
            threshold=row.threshold,
            metrics=Metrics(
                **{
                    name: value or 0.0
                    for name, value in (record["metrics"] or {}).items()
                }
            ),
            model=(
                StackingPipelineModel.load(f"{folder}/{pipeline_path}")
                if pipeline_path
                else TreeStack.from_record(record)
            ),
            crisis_fit=CrisisIndexModel(**crisis_params) if crisis_params else None,
        )

    def missing_features(self, available_columns: Collection[str]) -> list[str]:
        """Return the bundle's features that are missing from ``available_columns``, matching by exact name."""
        return [
            feature for feature in self.features if feature not in available_columns
        ]

    def require_features(self, available_columns: Collection[str]) -> None:
        """Raise ``MissingFeatureError`` listing any features missing from ``available_columns``."""
        if missing := self.missing_features(available_columns):
            raise MissingFeatureError(
                f"Bundle {self.name} needs features that are missing: {', '.join(missing)}"
            )

    def cuts_on(self, feature: str) -> set[float]:
        """Return the split thresholds for ``feature``, at which the predicted probability can change."""
        return {
            threshold
            for index, threshold in self.model.cuts()
            if self.features[index] == feature
        }

    def with_probability(
        self, df: DataFrame, name: str = "drop_probability"
    ) -> DataFrame:
        """Add the predicted drop probability as column ``name``."""
        self.require_features(df.columns)
        return self.model.with_probability(df, self.features, name)

    def status(self, probability_col: str = "drop_probability") -> Column:
        """Return ``danger`` at or above the threshold, ``safe`` below it, and null if the probability is null."""
        is_danger = F.col(probability_col) >= self.threshold
        return F.when(is_danger, DANGER).when(~is_danger, SAFE)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``drop_probability`` and ``risk_status`` columns."""
        return self.with_probability(df).withColumn("risk_status", self.status())


def get_bundle(bundles_df: DataFrame, name: str, folder: str) -> Bundle:
    """Return bundle ``name`` from a bundle table, or raise ``MissingInputError`` citing the source ``folder``."""
    row = bundles_df.where(F.col("bundle_name") == name).first()
    if row is None:
        raise MissingInputError(f"There is no model bundle named {name} in {folder}")
    return Bundle.from_row(row, folder)


def describe_bundles(
    bundles_df: DataFrame, available_columns: Sequence[str]
) -> DataFrame:
    """Summarize each stored tree ensemble: its size, metrics and features missing from ``available_columns``."""
    missing = F.filter("features", lambda feature: ~feature.isin(*available_columns))
    return bundles_df.withColumn("missing", missing).selectExpr(
        "bundle_name",
        "array_join(features, ',') AS feature_list",
        "size(learners) AS n_learners",
        "size(flatten(learners.trees)) AS n_trees",
        "array_join(missing, ',') AS missing_features",
        "size(missing) = 0 AS is_usable",
        "array_contains(features, 'hotfix_count') AS uses_hotfix",
        "threshold",
        *(
            f"coalesce(metrics.{metric}, 0D) AS {metric}"
            for metric in asdict(Metrics())
        ),
    )


class ModelRegistry:
    """Stores bundles in an output folder. Bundles are upserted by name, leaving the others unchanged."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BUNDLES.at(spark, folder)

    def adopt(self, landed_bundles: DataFrame) -> DataFrame:
        """Upsert all bundles from a landing table and return the reloaded registry table."""
        bundles_df = landed_bundles.withColumns(
            {"pipeline": F.lit(None), "crisis_fit": F.lit(None)}
        )
        return self.table.upsert(bundles_df).read()

    def save(self, bundle: Bundle) -> None:
        """Save a bundle. Its row is written last, so an interrupted save leaves the previous version active."""
        record = {
            "bundle_name": bundle.name,
            "features": bundle.features,
            "threshold": bundle.threshold,
            "metrics": asdict(bundle.metrics),
            "crisis_fit": bundle.crisis_fit and asdict(bundle.crisis_fit),
        }
        if isinstance(bundle.model, TreeStack):
            record |= asdict(bundle.model)
        else:
            record["pipeline"] = f"models/{uuid.uuid4().hex}"
            bundle.model.save(f"{self.table.path}/{record['pipeline']}")
        self.table.upsert(
            create_local_df(self.table.spark, [record], BUNDLES.schema).coalesce(1)
        )

    def load(self, name: str = CURRENT) -> Bundle:
        """Load a bundle by name, or raise an error citing the path if it does not exist."""
        return get_bundle(self.table.read(), name, self.table.path)
