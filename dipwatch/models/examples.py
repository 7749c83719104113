"""Build labelled examples from the history and assign company-level folds to prevent train/test leakage."""

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.errors import NotEnoughDataError
from dipwatch.operators.features import (
    filter_valid_history,
    with_label,
    with_window_features,
)
from dipwatch.operators.skew import with_global_row_number
from dipwatch.runtime import cached, materialize

N_FOLDS = 5
HELD_OUT_FOLD = 0

EXAMPLE_KEY_COLUMNS = ("game_id", "obs_date")

# Ensembles of a few dozen shallow trees do not improve beyond this many examples, and each fit takes many passes.
MAX_FIT_ROWS = 400_000

# Training passes are short, so partitions must be large enough to justify the task scheduling overhead.
ROWS_PER_PARTITION = 50_000


def build_labelled_examples(history: DataFrame) -> DataFrame:
    """Return the labelled history rows with the features that do not depend on fitted parameters."""
    return with_window_features(with_label(filter_valid_history(history))).where(
        "label IS NOT NULL"
    )


def assign_folds(companies: DataFrame) -> DataFrame:
    """Assign distinct companies to folds round-robin, ordered by name in code point order."""
    numbered = with_global_row_number(companies, "company", "position")
    return numbered.withColumn("fold", F.expr(f"int(position % {N_FOLDS})")).drop(
        "position"
    )


def build_company_folds(history: DataFrame) -> DataFrame:
    """Return each company's ``fold``. A company's games share its prices, so they must stay in the same fold.

    The result is materialized so that Spark can broadcast it if it is small and split skewed join keys otherwise.
    """
    return materialize(assign_folds(history.select("company").distinct()), "folds")


def summarize_folds(history: DataFrame) -> DataFrame:
    """Return each company's fold and its counts of games, labelled rows and positive labels."""
    labels = with_label(filter_valid_history(history)).select(
        "company", "game_id", "label"
    )
    company_counts = (
        labels.unionByName(
            history.select("company", "game_id"), allowMissingColumns=True
        )
        .groupBy("company")
        .agg(
            F.expr("count(DISTINCT game_id) AS n_games"),
            F.expr("count(label) AS n_labelled"),
            F.expr("count_if(label = 1) AS n_positive"),
        )
    )
    return assign_folds(company_counts).select(
        "company", "fold", "n_games", "n_labelled", "n_positive"
    )


@dataclass(frozen=True)
class LabelCounts:
    """Counts of positive (price drop) and negative examples."""

    positive: int
    negative: int

    @classmethod
    def of(cls, examples: DataFrame) -> Self:
        """Count the labels of ``examples``."""
        return cls(
            *examples.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
        )

    @property
    def total(self) -> int:
        """The total number of examples."""
        return self.positive + self.negative

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.positive > 0 and self.negative > 0


def sample_training_examples(
    examples: DataFrame, max_rows: int = MAX_FIT_ROWS, counts: LabelCounts | None = None
) -> tuple[DataFrame, LabelCounts]:
    """Return the training examples and their label counts, downsampled by key hash to about ``max_rows`` if needed."""
    counts = counts or LabelCounts.of(examples)
    if counts.total <= max_rows:
        return examples, counts
    sample = examples.where(
        F.pmod(F.xxhash64(*EXAMPLE_KEY_COLUMNS), F.lit(counts.total)) < max_rows
    )
    return sample, LabelCounts.of(sample)


def cache_weighted_examples(
    examples: DataFrame, counts: LabelCounts
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the examples with a class-balancing ``weight`` column.

    Partitioning and row order depend only on the keys, so a learner's random sampling is reproducible across runs and
    when partitions are recomputed after executor loss. Raises ``NotEnoughDataError`` unless both classes are present.
    """
    if not counts.has_both:
        raise NotEnoughDataError(
            f"Training needs both labels, but there are {counts.positive} rows with label 1"
            f" and {counts.negative} with label 0."
        )
    weight = F.expr(
        f"{counts.total} / IF(label = 1, {counts.positive}, {counts.negative}) / 2"
    )
    return cached(
        examples.withColumn("weight", weight)
        .withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 2}})
        .repartition(math.ceil(counts.total / ROWS_PER_PARTITION), *EXAMPLE_KEY_COLUMNS)
        .sortWithinPartitions(*EXAMPLE_KEY_COLUMNS)
    )
