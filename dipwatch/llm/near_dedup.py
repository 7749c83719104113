"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

Documents whose signatures match on a band share a *bucket*. Buckets are never expanded into all pairs. Instead, their
members are assigned to comparison groups of bounded size (*panels*), and each panel emits only the edges that merge
its connected components. A *seat* is a row that assigns one document to one panel.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    ragged_arange,
)
from dipwatch.llm.components import connected_components
from dipwatch.llm.tables import (
    Workspace,
    broadcast_if_small,
    aggregate_for_skew_join,
    select_id_and_text,
)
from dipwatch.llm.text import ngram_hashes, whitespace_word_hashes, slice_text_batches

# Each MinHash value is truncated to 16 bits, so four of them pack into exactly one 64-bit band.
_ROWS_PER_BAND = 4
_BLOCK_SHINGLES = 500_000
_BUCKET_KEYS = ["band", "leader"]
_BLOCK_PAIR_KEYS = [*_BUCKET_KEYS, "block", "other_block"]


@dataclass(frozen=True)
class MinHashConfig:
    """Configuration for near-duplicate detection.

    Two documents with similarity ``s`` share no band with probability ``(1 - s**4) ** bands``, which is 3 in 10
    million at the default threshold. Lower thresholds need more bands. ``block_docs`` only controls the size of the
    comparison groups.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 40
    block_docs: int = 128
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.block_docs) < 1
            or not 0 < self.threshold_percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and threshold_percent at most 100."
            )

    @property
    def least_agreement(self) -> int:
        """Minimum matching MinHash values for a pair: five standard deviations below the mean at the threshold."""
        n = self.bands * _ROWS_PER_BAND
        threshold = self.threshold_percent / 100
        return math.floor(
            n * threshold - 5 * math.sqrt(n * threshold * (1 - threshold))
        )


def near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingle sets.

    Text is split on whitespace with ASCII letters lowercased, and shingles are compared by their 64-bit hashes.
    Candidates are generated from LSH bands, filtered on their full signatures and verified on their full shingle sets.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept``. A text shorter than a shingle counts as one shingle, and long texts are never truncated. A null text or
    one with no words has no shingles and matches nothing. Ids are deduplicated with ``deduplicate_by_id``, other
    columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession, "near-dedup") as work:
        schema = (
            "doc_id long, n_shingles long, set_digest binary, signature array<long>"
        )
        signatures = work.save(
            texts.mapInArrow(partial(_compute_signatures, settings=settings), schema)
        )
        non_empty = signatures.where("n_shingles > 0")
        # Deduplicate identical shingle sets, keeping one representative document for each.
        representatives = work.save(
            non_empty.groupBy("set_digest").agg(F.min("doc_id").alias("original"))
        )
        deduped = work.save(
            non_empty.join(
                representatives.select(F.col("original").alias("doc_id")),
                "doc_id",
                "left_semi",
            )
        )
        find_edges = partial(_find_verified_edges, work, texts, deduped, settings)

        followers = work.save(_find_bucket_followers(deduped, settings))
        initial_parents = connected_components(
            work, find_edges(_pair_blocks_with_leaders(followers))
        )
        pools = work.save(
            _pool_unresolved_buckets(
                work.save(_with_component(followers, initial_parents, "doc_id"))
            )
        )
        second_pass_edges = find_edges(
            _seats_across_components(
                work.save(_prune_by_shingle_overlap(work, texts, pools, settings)),
                settings,
            )
        )
        parents = connected_components(
            work, second_pass_edges.unionByName(initial_parents.toDF("a", "b"))
        )

        joined = signatures.join(representatives, "set_digest", "left").withColumn(
            "original", F.coalesce("original", "doc_id")
        )
        return work.keep(
            _with_component(joined, parents, "original").select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                (F.col("doc_id") == F.col("component")).alias("kept"),
            )
        )


def shingle_sets(column: pa.Array | pa.ChunkedArray, n_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    words = whitespace_word_hashes(column)
    offsets = lengths_to_offsets(
        np.where(words.lengths > 0, np.maximum(words.lengths, n_words), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ragged_arange(offsets[:-1], words.lengths).values] = words.values
    shingles = ngram_hashes(Ragged(padded, offsets), n_words)
    for row in shingles.rows():
        row.sort()
    is_first = run_start_mask(shingles.values)
    is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first)


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures using the multiply-add-shift family of universal hash functions."""
    n_hashes = settings.bands * _ROWS_PER_BAND
    coefficients = mix64(
        np.arange(1, 2 * n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(settings.seed)
    )
    hash_params = list(
        zip(coefficients[:n_hashes] | np.uint64(1), coefficients[n_hashes:])
    )
    for batch in slice_text_batches(batches):
        sets = shingle_sets(batch["text"], settings.shingle_words)
        has_shingles = sets.lengths > 0
        starts = sets.offsets[:-1][has_shingles]
        hashes = np.empty_like(sets.values)
        min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
        for row, (multiplier, increment) in zip(min_hashes, hash_params):
            np.multiply(sets.values, multiplier, out=hashes)
            hashes += increment
            np.minimum.reduceat(hashes, starts, out=row)
        signatures = np.zeros((len(batch), n_hashes), np.uint16)
        signatures[has_shingles] = mix64(min_hashes).T.astype(np.uint16)
        offsets = settings.bands * np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "set_digest": [
                    hashlib.sha256(row).digest()[:16] for row in sets.rows()
                ],
                "signature": pa.ListArray.from_arrays(
                    offsets, signatures.view(np.int64).ravel()
                ),
            }
        )


def _n_blocks(docs: Column, shingles: Column, settings: MinHashConfig) -> Column:
    return F.least(
        docs, F.ceil(F.greatest(docs / settings.block_docs, shingles / _BLOCK_SHINGLES))
    )


def _find_bucket_followers(signed: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return each bucket's members except its ``leader`` (smallest id). Later stages key buckets by band and leader."""
    members = signed.select(
        "doc_id", "n_shingles", F.posexplode("signature").alias("band", "key")
    )
    buckets = aggregate_for_skew_join(
        members,
        ["key", "band"],
        F.min("doc_id").alias("leader"),
        F.count("*").alias("docs"),
        F.sum("n_shingles").alias("shingles"),
    )
    block = F.pmod(
        F.xxhash64("doc_id", "band"),
        _n_blocks(F.col("docs"), F.col("shingles"), settings),
    )
    joined = members.join(buckets.where("docs > 1"), ["key", "band"]).where(
        "doc_id != leader"
    )
    return joined.select(*_BUCKET_KEYS, "doc_id", "n_shingles", block.alias("block"))


def _with_component(df: DataFrame, parents: DataFrame, id_column: str) -> DataFrame:
    joined = df.join(parents.withColumnRenamed("node", id_column), id_column, "left")
    return joined.withColumn("component", F.coalesce("parent", id_column)).drop(
        "parent"
    )


def _pair_blocks_with_leaders(followers: DataFrame) -> DataFrame:
    """Group each block of followers with its leader, which connects a cluster of near-duplicates in linear time."""
    unique_pairs = followers.groupBy("leader", "doc_id").agg(
        F.min("band").alias("band"), F.min_by("block", "band").alias("block")
    )
    assignments = unique_pairs.select(
        *_BUCKET_KEYS, "block", F.explode(F.array("leader", "doc_id")).alias("doc_id")
    ).distinct()
    return assignments.withColumns(
        {"other_block": F.col("block"), "component": F.col("doc_id")}
    )


def _filter_multi_component_groups(
    members: DataFrame, keys: list[str], **metrics: Column
) -> DataFrame:
    """Keep members of multi-component groups, adding the group's size, largest component and summed ``metrics``."""
    metrics = {"docs": F.lit(1), "shingles": F.col("n_shingles"), **metrics}
    component_stats = members.groupBy(*keys, "component").agg(
        *(F.sum(value).alias(name) for name, value in metrics.items())
    )
    largest = F.max(F.struct("docs", "shingles", "component")).alias("largest")
    group_stats = aggregate_for_skew_join(
        component_stats, keys, *(F.sum(name).alias(name) for name in metrics), largest
    )
    return members.join(group_stats.where("docs > largest.docs"), keys)


def _pool_unresolved_buckets(followers: DataFrame) -> DataFrame:
    """Return the followers of buckets that still contain multiple components.

    Similar documents share a bucket in many bands. To avoid repeated comparisons, buckets with the same largest
    component are merged into one pool, with that component as its ``leader``.
    """
    unresolved = _filter_multi_component_groups(followers, _BUCKET_KEYS)
    return unresolved.select(
        F.col("largest.component").alias("leader"), "doc_id", "n_shingles", "component"
    ).distinct()


def _prune_by_shingle_overlap(
    work: Workspace, texts: DataFrame, pools: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Drop documents that share too few shingles with all other components combined to match any of them.

    This clears hot buckets caused by boilerplate in otherwise dissimilar documents. The smaller set of a matching pair
    has a stricter bound: at threshold ``t``, at least ``2t / (1 + t)`` of it must be shared. Documents below that
    bound are flagged ``passive``, and two passive documents cannot match. Pages generated from one template whose
    similarity stays below the threshold are all passive.
    """
    members = work.save(pools.select("doc_id", "component").distinct())
    shingles = work.save(
        texts.join(broadcast_if_small(members), "doc_id").mapInArrow(
            partial(_explode_shingles, n_words=settings.shingle_words),
            "doc_id long, component long, shingle long",
        )
    )
    shingle_stats = aggregate_for_skew_join(
        shingles,
        ["shingle"],
        (F.min("component") < F.max("component")).alias("several"),
    )
    overlap_counts = (
        shingles.join(shingle_stats.where("several"), "shingle", "left_semi")
        .groupBy("doc_id")
        .count()
    )
    overlap = F.col("count")
    scaled_min_overlap = settings.threshold_percent * F.col("n_shingles")
    candidates = pools.join(overlap_counts, "doc_id").where(
        100 * overlap >= scaled_min_overlap
    )
    return candidates.withColumn(
        "passive", (100 + settings.threshold_percent) * overlap < 2 * scaled_min_overlap
    )


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = shingle_sets(batch["text"], n_words)
        exploded = batch.select(["doc_id", "component"]).take(sets.owners)
        yield exploded.append_column("shingle", pa.array(sets.values.view(np.int64)))


def _seats_across_components(pools: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Assign pool members to block pairs so that every two members are compared, unless both are *inner* members.

    Inner members need no comparison with each other. They are the pool's largest component, or its passive members if
    there are more of those.
    """
    passive = F.col("passive").cast("long")
    unresolved = _filter_multi_component_groups(
        pools,
        ["leader"],
        passive_docs=passive,
        passive_shingles=passive * F.col("n_shingles"),
    )
    is_inner, inner_docs, inner_shingles = (
        F.expr(f"IF(passive_docs > largest.docs, {if_passive}, {if_largest})")
        for if_passive, if_largest in (
            ("passive", "component = largest.component"),
            ("passive_docs", "largest.docs"),
            ("passive_shingles", "largest.shingles"),
        )
    )
    n_inner = _n_blocks(inner_docs, inner_shingles, settings)
    n_outer = _n_blocks(
        F.col("docs") - inner_docs, F.col("shingles") - inner_shingles, settings
    )
    doc_hash = F.xxhash64("doc_id")
    own_block = F.when(is_inner, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1,
    )
    return (
        unresolved.where(F.col("docs") > inner_docs)
        .withColumn("own", own_block)
        .withColumn("met", F.explode(paired_blocks))
        .select(
            F.lit(0).alias("band"),
            "leader",
            F.least("own", "met").alias("block"),
            F.greatest("own", "met").alias("other_block"),
            "doc_id",
            "component",
        )
    )


def _find_verified_edges(
    work: Workspace,
    texts: DataFrame,
    signed: DataFrame,
    settings: MinHashConfig,
    seats: DataFrame,
) -> DataFrame:
    """Filter each comparison group by signature, then join and verify texts only for documents with a likely match."""
    candidates = work.save(
        seats.join(signed.select("doc_id", "signature"), "doc_id")
        .groupBy(*_BLOCK_PAIR_KEYS)
        .applyInArrow(
            lambda panel: _filter_by_signature(panel, settings),
            "band int, leader long, block long, other_block long, doc_id long, component long",
        )
    )
    grouped = texts.join(broadcast_if_small(candidates), "doc_id").groupBy(
        *_BLOCK_PAIR_KEYS
    )
    return grouped.applyInArrow(
        lambda panel: _verify_candidates(panel, settings), "a long, b long"
    )


def _filter_by_signature(panel: pa.Table, settings: MinHashConfig) -> pa.Table:
    min_hashes = (
        panel["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint16)
        .reshape(len(panel), -1)
    )
    components = panel["component"].to_numpy()
    min_matches = settings.least_agreement
    is_candidate = np.zeros(len(panel), bool)
    for i in range(len(panel) - 1):
        others = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        others = others[
            (min_hashes[others] == min_hashes[i]).sum(axis=1) >= min_matches
        ]
        if len(others):
            is_candidate[i] = is_candidate[others] = True
    return panel.select([*_BLOCK_PAIR_KEYS, "doc_id", "component"]).filter(is_candidate)


def _verify_candidates(panel: pa.Table, settings: MinHashConfig) -> pa.Table:
    sets = shingle_sets(panel["text"], settings.shingle_words)
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    sizes = sets.lengths
    components = panel["component"].to_numpy()
    labels = components.copy()
    for i, doc_shingle_ids in enumerate(Ragged(shingle_ids, sets.offsets).rows()):
        if (labels[i:] == labels[i]).all():
            break
        in_doc = np.zeros(len(vocabulary), bool)
        in_doc[doc_shingle_ids] = True
        overlap = np.add.reduceat(
            in_doc[shingle_ids], sets.offsets[:-1], dtype=np.int64
        )
        matched_labels = labels[
            100 * overlap >= settings.threshold_percent * (sizes + sizes[i] - overlap)
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return pa.table(
        {"a": components[labels != components], "b": labels[labels != components]}
    )
