"""Helpers that control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expensive_expr: Column) -> Column:
    """Wrap an expression so downstream filters and joins reuse its result instead of re-evaluating it.

    Spark pushes predicates, including null checks inferred from joins, below a projection by inlining the
    expressions they reference. It cannot push them below a generator. Use this only for columns that are always needed.
    """
    return F.explode(F.array(expensive_expr))
