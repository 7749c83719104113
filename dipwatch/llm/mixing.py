"""Resample sources to target weights with entropy balancing (Hainmueller 2012), using only DataFrame operations.

Each document has ``max_copies`` slots. Among all distributions over filled slots that meet each source's target word
count, the maximum-entropy one fills a slot with odds ``exp(tilt * size)``. Each source has one tilt, the Lagrange
multiplier of its constraint, and the tilts minimise the convex dual

    sum over documents of max_copies * log(1 + exp(tilt * size))  -  sum over sources of tilt * target.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.errors import DipwatchError
from dipwatch.llm.tables import Workspace, broadcast_if_small, deduplicate_by_id, total
from dipwatch.llm.text import WORD_PATTERN
from dipwatch.operators.skew import with_global_row_number

Weights = Mapping[str | None, float] | Sequence[float]

_MAX_NEWTON_STEPS = 100
_ROUNDING_SWEEPS = 2


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_ratio: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document for a mix with ``total_ratio`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled over
    the sources in code point order, nulls last. Each target is capped at ``max_copies`` times the source size, and the
    excess is redistributed to the other sources by weight. The result is deterministic for a given input and ``seed``.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target``, ``rate``
    (expected copies), ``copies`` (the rate rounded up or down) and ``taken`` (word count across all copies). Null is
    treated as a regular source. A null text or one with no words has size 0 and no copies, and long texts are never
    split. Documents with the same source and size have the same rate, and a hash of the id and ``seed`` determines
    which are rounded up. Ids are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input
    produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or total_ratio < 0 or max_copies < 1:
        raise ValueError(
            "Give at least one weight and one copy, and no negative weight or ratio."
        )
    with Workspace(docs.sparkSession, "mix") as work:
        doc_sizes = work.save(
            deduplicate_by_id(docs.select("doc_id", "text", "source")).select(
                "doc_id",
                F.col("source").cast("string"),
                _source_key(F.col("source")).alias("key"),
                F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
                .cast("long")
                .alias("size"),
            )
        )
        histogram = work.save(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
        )
        sources = histogram.groupBy("key").agg(F.sum("words").alias("source_size"))
        targets = _with_targets(
            work.save(_with_weights(sources, weights)), total_ratio, max_copies
        )
        tilts = _solve_tilts(work, histogram, targets, max_copies)
        rate = F.when(F.col("size") > 0, max_copies * _fill_probability()).otherwise(
            0.0
        )
        initial_copies = F.when(F.col("tilt") < 0, F.ceil(rate)).otherwise(
            F.floor(rate)
        )
        doc_rates = work.save(
            doc_sizes.join(_broadcast_source_table(tilts), "key").withColumns(
                {"rate": rate, "start": initial_copies}
            )
        )
        adjusted_ids = _select_docs_to_round(work, doc_rates, seed).withColumn(
            "moves", F.lit(True)
        )
        copies = F.col("start") + F.when(
            F.col("moves"), F.signum("tilt").cast("long")
        ).otherwise(0)
        return work.keep(
            doc_rates.join(adjusted_ids, "doc_id", "left")
            .withColumns({"copies": copies, "taken": copies * F.col("size")})
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "rate",
                "copies",
            )
        )


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the source sort order, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _broadcast_source_table(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, F.octet_length("key"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.array(*(_source_key(F.lit(source)) for source in weights))
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "key"), F.lit(0.0))
        )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    numbered = with_global_row_number(sources, "key", "position")
    return numbered.withColumn(
        "weight", weight_array[(F.col("position") - 1) % len(weights)]
    ).drop("position")


def _with_targets(sources: DataFrame, total_ratio: float, max_copies: int) -> DataFrame:
    """Allocate word targets by water-filling, redistributing the excess of capped sources to the rest by weight."""
    budget = total_ratio * total(sources, "source_size")
    cap = max_copies * F.col("source_size")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * F.col("weight") >= cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            _deterministic_sum(F.when(~is_capped, F.col("weight")), 18),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "key",
                "source_size",
                F.least(words_per_weight * F.col("weight"), cap).alias("target"),
            )
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _deterministic_sum(value: Column, scale: int = 9) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast(f"decimal(38, {scale})")).cast("double")


def _fill_probability() -> Column:
    return 1 / (1 + F.exp(-F.col("tilt") * F.col("size")))


def _solve_tilts(
    work: Workspace, histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Minimise the dual with Newton's method, solving all sources at once since the Hessian is diagonal.

    The gradient is steepest at tilt 0, so iterations starting there never overshoot. Capped and zero-target sources
    have infinite tilts and are not updated.
    """
    infinity, target = float("inf"), F.col("target")
    initial_tilt = (
        F.when(target <= 0, -infinity)
        .when(target >= max_copies * F.col("source_size"), infinity)
        .otherwise(0.0)
    )
    state = work.save(targets.withColumn("tilt", initial_tilt))
    fill_prob = F.when(F.col("size") > 0, _fill_probability()).otherwise(0.0)
    expected_words = max_copies * F.col("words") * fill_prob
    curvature = expected_words * (1 - fill_prob) * F.col("size")
    not_converged = F.abs("gradient") > 0.01 + 1e-9 * target
    for _ in range(_MAX_NEWTON_STEPS):
        moments = (
            histogram.join(state, "key")
            .groupBy("key", "source_size", "target", "tilt")
            .agg(
                _deterministic_sum(expected_words).alias("words"),
                _deterministic_sum(curvature).alias("hessian"),
            )
            .withColumn("gradient", F.col("words") - target)
        )
        step = F.when(not_converged, F.col("gradient") / F.col("hessian")).otherwise(
            0.0
        )
        state = work.save(
            moments.withColumn("tilt", F.col("tilt") - step).drop("words", "hessian")
        )
        if not total(state, not_converged.cast("int")):
            return state.drop("gradient")
    raise DipwatchError(
        f"The tilts have not settled after {_MAX_NEWTON_STEPS} Newton steps."
    )


def _select_docs_to_round(
    work: Workspace, doc_rates: DataFrame, seed: int
) -> DataFrame:
    """Select the documents whose copy count differs by one from ``start``, the rate rounded opposite to the tilt.

    Candidates are ranked by Pareto sampling (Rosén 1997), which respects their fractional rates, and selected while
    they fit in the source's remaining gap to its target. Short documents rank last, so they can fine-tune the total.
    A second pass skips documents that no longer fit, and finally the closest fit is selected if it reduces the gap.
    """
    fraction = F.abs(F.col("rate") - F.col("start"))
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    pareto_rank = uniform / (1 - uniform) * (1 - fraction) / fraction
    candidates = doc_rates.where(fraction > 0).select(
        "doc_id", "key", "size", pareto_rank.alias("turn")
    )
    gaps = work.save(
        doc_rates.groupBy("key").agg(
            F.expr("abs(max(target) - sum(start * size)) AS gap")
        )
    )
    selected_dfs = []
    for _ in range(_ROUNDING_SWEEPS):
        ranked = _with_cumulative_words(
            work, candidates.join(_broadcast_source_table(gaps), "key")
        )
        ranked = work.save(
            ranked.withColumn("fits", F.greatest("size", "running") <= F.col("gap"))
        )
        selected_words = F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0))
        gaps = work.save(
            ranked.groupBy("key").agg((F.max("gap") - selected_words).alias("gap"))
        )
        selected_dfs.append(ranked.where("fits").select("doc_id"))
        candidates = ranked.where("NOT fits").select(*candidates.columns)
    residual = F.abs(F.col("gap") - F.col("size"))
    improving_docs = candidates.join(_broadcast_source_table(gaps), "key").where(
        residual < F.col("gap")
    )
    best_fit = improving_docs.groupBy("key").agg(
        F.min_by("doc_id", F.struct(residual, "turn", "doc_id")).alias("doc_id")
    )
    return reduce(DataFrame.unionByName, selected_dfs, best_fit.select("doc_id"))


def _with_cumulative_words(work: Workspace, candidates: DataFrame) -> DataFrame:
    """Add a per-source running total of the sizes that fit the gap, using range partitions to split large sources."""
    sort_keys = ["key", "turn", "doc_id"]
    partitioned = work.save(
        candidates.repartitionByRange(*sort_keys).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    eligible_words = F.when(F.col("size") <= F.col("gap"), F.col("size")).otherwise(0)
    partition_offset = F.sum("words").over(
        Window.partitionBy("key").orderBy("range_no")
    ) - F.col("words")
    offsets = (
        partitioned.groupBy("key", "range_no")
        .agg(F.sum(eligible_words).alias("words"))
        .withColumn("earlier", partition_offset)
    )
    running_window = (
        Window.partitionBy("key", "range_no")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, ["key", "range_no"]).select(
        *candidates.columns,
        (F.col("earlier") + F.sum(eligible_words).over(running_window)).alias(
            "running"
        ),
    )
