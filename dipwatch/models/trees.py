"""Stacked ensembles of oblivious (symmetric) trees, stored as plain data and evaluated as Spark SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.numeric import double_sql, nan_to_null

# Trees are batched because each SQL string costs several JVM calls, but parse time is superlinear for very long ones.
_TREES_PER_SQL_EXPR = 16


@dataclass(frozen=True)
class ObliviousTree:
    """A tree in which level ``i`` adds ``2^i`` to the leaf index if input ``slots[i]`` exceeds ``cuts[i]``."""

    slots: Sequence[int]
    cuts: Sequence[float]
    leaves: Sequence[float]

    def sql(self, input_cols: Sequence[str]) -> str:
        """Return a SQL expression for a row's leaf value. Null inputs never exceed a threshold."""
        index_terms = [
            f"IF({input_cols[slot]} > {double_sql(threshold)}, {1 << level}, 0)"
            for level, (slot, threshold) in enumerate(
                zip(self.slots, self.cuts, strict=True)
            )
        ]
        # Encode the leaves as a single literal so the expression grows with tree depth rather than leaf count.
        leaves_sql = f"CAST(split('{' '.join(repr(float(leaf)) for leaf in self.leaves)}', ' ') AS array<double>)"
        return f"{leaves_sql}[{' + '.join(index_terms) or 0}]"


@dataclass(frozen=True)
class BaseLearner:
    """A tree ensemble that predicts the sigmoid of its trees' sum. ``weight`` is its coefficient in the stack."""

    weight: float
    trees: Sequence[ObliviousTree]

    def margin(self, input_cols: Sequence[str]) -> Column:
        """Return the sum of the tree outputs."""
        tree_exprs = [tree.sql(input_cols) for tree in self.trees]
        batches = (
            tree_exprs[start : start + _TREES_PER_SQL_EXPR]
            for start in range(0, len(tree_exprs), _TREES_PER_SQL_EXPR)
        )
        return _balanced_sum([F.expr(" + ".join(batch)) for batch in batches])


@dataclass(frozen=True)
class TreeStack:
    """A stacked model that predicts the sigmoid of ``meta_bias`` plus the weighted base learner probabilities."""

    meta_bias: float
    learners: Sequence[BaseLearner]

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        """Build a stack from a row of a bundle table."""
        learners = [
            BaseLearner(
                learner["weight"], [ObliviousTree(**tree) for tree in learner["trees"]]
            )
            for learner in record["learners"]
        ]
        return cls(record["meta_bias"], learners)

    def cuts(self) -> list[tuple[int, float]]:
        """Return the ``(feature index, threshold)`` pair of every split in every tree."""
        trees = (tree for learner in self.learners for tree in learner.trees)
        return [
            split for tree in trees for split in zip(tree.slots, tree.cuts, strict=True)
        ]

    def with_probability(
        self,
        df: DataFrame,
        features: Sequence[str],
        output_col: str = "drop_probability",
    ) -> DataFrame:
        """Add the predicted probability as ``output_col``. Slots index into ``features``; NaN is treated as null."""
        quoted_features = (
            "`" + feature.replace("`", "``") + "`" for feature in features
        )
        input_cols = {
            f"_slot_{slot}": nan_to_null(F.col(feature).cast("double"))
            for slot, feature in enumerate(quoted_features)
        }
        return (
            df.withColumns(input_cols)
            .withColumn(output_col, self._as_expression(list(input_cols)))
            .drop(*input_cols)
        )

    def _as_expression(self, input_cols: Sequence[str]) -> Column:
        weighted_probabilities = [
            float(learner.weight) * _sigmoid(learner.margin(input_cols))
            for learner in self.learners
        ]
        # Whole-stage code generation would put all trees in one method, too large for the JVM to JIT-compile.
        # A lambda anywhere in the projection makes Spark emit many short methods instead, which runs ten times as fast.
        bias = F.expr(
            f"transform(array({double_sql(self.meta_bias)}), bias -> bias)[0]"
        )
        return _sigmoid(bias + _balanced_sum(weighted_probabilities))


def _sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum ``terms`` pairwise to keep the expression shallow even with hundreds of trees."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
