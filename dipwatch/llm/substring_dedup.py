"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of a document. Its *anchor* (minimizer) is the half-length substring
with the lowest hash, so equal windows have equal anchors. A *segment* is a run of windows that share an anchor.
Segments are the unit of shuffling: partitioning them by anchor co-locates equal suffixes in one shard without
needing a row per suffix.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.llm import arrays
from dipwatch.llm.arrays import Ragged
from dipwatch.llm.suffix_sort import compute_lcp_array, build_suffix_array
from dipwatch.llm.tables import Workspace, select_id_and_text, total
from dipwatch.llm.text import (
    to_binary_column,
    text_bytes,
    slice_text_batches,
    window_hashes,
)

_ANCHORS_PER_SHARD = 1_000_000
_SEGMENT_INDEX_SCHEMA = (
    "shard long, anchors binary, docs binary, starts binary, sizes binary"
)
_RANGES_SCHEMA = "doc_id long, start long, end long"
_MATCHES_SCHEMA = f"{_RANGES_SCHEMA}, window binary, starts array<long>"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, shard_segments: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never span documents and are computed on the original input. Repeats
    within a single document are kept. Each task sorts ``shard_segments`` segments at a time, which bounds memory use
    without affecting the result.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, each
    ``[start, end)``) and ``kept_bytes``, which is binary because a span may end inside a multi-byte character. Null
    texts are treated as empty, and very long texts are searched in full. Ids are deduplicated as in
    ``deduplicate_by_id``, other columns are ignored, and empty input gives an empty result.
    """
    if min_bytes < 2 or shard_segments < 1:
        raise ValueError("min_bytes must be at least 2, and shard_segments at least 1.")
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession, "substring-dedup") as workspace:
        candidate_spans = workspace.save(
            _merge_spans_per_document(_find_shared_segments(texts, min_bytes))
        )
        passages = workspace.save(
            _with_spans(texts, candidate_spans, "inner").mapInArrow(
                _extract_spans, "doc_id long, start long, text binary"
            )
        )
        segments = passages.mapInArrow(
            partial(_extract_segments, width=min_bytes),
            "anchor int, doc_id long, start long, segment binary",
        )
        # Unlike hash partitioning, range partitioning spreads a hot anchor across many tasks, which avoids skew.
        sorted_segments = segments.repartitionByRange(
            "anchor", "doc_id", "start"
        ).sortWithinPartitions("anchor")
        search_fn = partial(
            _search_shards, width=min_bytes, shard_segments=shard_segments
        )
        matches = workspace.save(sorted_segments.mapInArrow(search_fn, _MATCHES_SCHEMA))
        local_repeats = matches.where("window IS NULL").select("doc_id", "start", "end")
        removed_spans = workspace.keep(
            _merge_spans_per_document(
                local_repeats.unionByName(_find_cross_shard_repeats(matches, min_bytes))
            )
        )
    return _with_spans(texts, removed_spans, "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept_bytes binary",
    )


def _compute_segments(
    texts: Ragged, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, start position and window count of each segment in a batch."""
    anchor_width = width // 2
    hashes = window_hashes(texts.values, anchor_width)
    position_mask = np.uint64(0xFFFFFFFF)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = width - anchor_width + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    is_start = arrays.run_start_mask(minimizers)
    is_start[texts.offsets[texts.offsets < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    ends = np.minimum(
        np.append(starts, len(is_start))[1:],
        texts.offsets[texts.owner_of(starts) + 1] - width + 1,
    )
    starts, ends = starts[starts < ends], ends[starts < ends]
    return (
        arrays.mix64(hashes[minimizers[starts] & position_mask]),
        starts,
        ends - starts,
    )


def _find_shared_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the byte ranges of segments whose anchor occurs in multiple documents. Only these can contain repeats."""
    expected_anchors = 4 * total(texts, F.octet_length("text")) // width
    n_shards = (
        expected_anchors // _ANCHORS_PER_SHARD
        + texts.sparkSession.sparkContext.defaultParallelism
    )
    segment_index = texts.mapInArrow(
        partial(_build_segment_index, width=width, n_shards=n_shards),
        _SEGMENT_INDEX_SCHEMA,
    )
    return segment_index.groupBy("shard").applyInArrow(
        lambda shard: _find_shared_in_shard(shard, width), _RANGES_SCHEMA
    )


def _build_segment_index(
    batches: Iterable[pa.RecordBatch], width: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's segment metadata, without the text bytes, packed into one row per anchor shard."""
    for batch in batches:
        parts = []
        for chunk in slice_text_batches([batch]):
            texts = text_bytes(chunk["text"])
            anchors, starts, sizes = _compute_segments(texts, width)
            row_indices = texts.owner_of(starts)
            parts.append(
                (
                    anchors,
                    chunk["doc_id"].to_numpy()[row_indices],
                    starts - texts.offsets[row_indices],
                    sizes,
                )
            )
        if not parts:
            continue
        anchors, doc_ids, starts, sizes = map(np.concatenate, zip(*parts))
        # Once an anchor has appeared in two documents of a batch, its remaining segments are known to be shared. Flag
        # them with a negative size and distribute them evenly, so that a hot anchor does not skew its shard.
        is_known_shared = _follows_shared_anchor(anchors, doc_ids)
        salted_keys = arrays.mix64(
            arrays.mix64(doc_ids.view(np.uint64)) + starts.view(np.uint64)
        )
        shards = arrays.assign_shards(
            np.where(is_known_shared, salted_keys, anchors), n_shards
        )
        sizes = np.where(is_known_shared, -sizes, sizes).astype(np.int32)
        order = np.argsort(shards, kind="stable")
        shard_ids, slices = arrays.group_slices(shards[order])
        rows_by_shard = [order[rows] for rows in slices]
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "anchors": pa.array(
                    [
                        arrays.pack(anchors[rows].astype(np.uint32))
                        for rows in rows_by_shard
                    ],
                    pa.binary(),
                ),
                "docs": pa.array(
                    [arrays.pack_deltas(doc_ids[rows]) for rows in rows_by_shard],
                    pa.binary(),
                ),
                "starts": pa.array(
                    [
                        arrays.pack(starts[rows].astype(np.int32))
                        for rows in rows_by_shard
                    ],
                    pa.binary(),
                ),
                "sizes": pa.array(
                    [arrays.pack(sizes[rows]) for rows in rows_by_shard], pa.binary()
                ),
            }
        )


def _follows_shared_anchor(anchors: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Return a mask of the segments whose anchor has already occurred in two different documents."""
    order = np.argsort(anchors, kind="stable")
    is_anchor_start = arrays.run_start_mask(anchors[order])
    is_doc_change = arrays.run_start_mask(docs[order]) & ~is_anchor_start
    n_prior_changes = np.cumsum(is_doc_change) - is_doc_change
    is_known_shared = np.empty(len(order), bool)
    is_known_shared[order] = (
        n_prior_changes
        > n_prior_changes[is_anchor_start][np.cumsum(is_anchor_start) - 1]
    )
    return is_known_shared


def _find_shared_in_shard(shard: pa.Table, width: int) -> pa.Table:
    anchors = np.concatenate(
        [arrays.unpack(cell, np.uint32) for cell in shard["anchors"]]
    )
    doc_ids = np.concatenate(
        [arrays.unpack_steps(cell, np.int64) for cell in shard["docs"]]
    )
    starts = np.concatenate([arrays.unpack(cell, np.int32) for cell in shard["starts"]])
    sizes = np.concatenate([arrays.unpack(cell, np.int32) for cell in shard["sizes"]])
    order = np.argsort(anchors)
    group_starts = np.flatnonzero(arrays.run_start_mask(anchors[order]))
    ordered_doc_ids = doc_ids[order]
    is_multi_doc = np.minimum.reduceat(
        ordered_doc_ids, group_starts
    ) != np.maximum.reduceat(ordered_doc_ids, group_starts)
    is_shared = sizes < 0
    is_shared[
        order[np.repeat(is_multi_doc, np.diff(group_starts, append=len(order)))]
    ] = True
    shared_starts = starts[is_shared].astype(np.int64)
    return pa.table(
        {
            "doc_id": doc_ids[is_shared],
            "start": shared_starts,
            "end": shared_starts + np.abs(sizes[is_shared]) + width - 1,
        }
    )


def _merge_spans_per_document(byte_ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent byte ranges into a sorted list of spans."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = preceding_window.rowsBetween(Window.unboundedPreceding, 0)
    is_span_start = F.coalesce(
        F.col("start") > F.max("end").over(preceding_window), F.lit(True)
    )
    premerged = (
        byte_ranges.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_merge_ranges_within_batch, _RANGES_SCHEMA)
    )
    return (
        premerged.withColumn("opens", is_span_start)
        .withColumn("span", F.count_if("opens").over(running_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _merge_ranges_within_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, starts, ends = (
            batch[name].to_numpy() for name in ("doc_id", "start", "end")
        )
        doc_offsets = np.cumsum(arrays.run_start_mask(doc_ids)) << 32
        order = np.argsort(doc_offsets + starts)
        starts, ends = starts[order], ends[order]
        group_starts = np.flatnonzero(
            doc_offsets + starts
            > np.append(0, np.maximum.accumulate(doc_offsets + ends))[:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[group_starts],
                "start": starts[group_starts],
                "end": np.maximum.reduceat(ends, group_starts),
            }
        )


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Attach spans with a sort-merge join. Most documents have spans, so the table is not worth broadcasting."""
    return texts.join(spans.hint("merge"), "doc_id", how).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _span_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of each span in a batch."""
    spans = batch["spans"].flatten()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
    )
    starts = spans.field("start").to_numpy()
    return row_indices, starts, spans.field("end").to_numpy() - starts


def _extract_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts, (row_indices, starts, lengths) = text_bytes(batch["text"]), _span_arrays(
            batch
        )
        passages = arrays.gather_slices(
            texts.values, texts.offsets[row_indices] + starts, lengths
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "text": to_binary_column(passages),
            }
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts, (row_indices, starts, lengths) = text_bytes(batch["text"]), _span_arrays(
            batch
        )
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[
            arrays.ragged_arange(texts.offsets[row_indices] + starts, lengths).values
        ] = False
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "spans": batch["spans"],
                "kept_bytes": to_binary_column(texts.where(keep_mask)),
            }
        )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        passages = text_bytes(batch["text"])
        anchors, starts, sizes = _compute_segments(passages, width)
        row_indices = passages.owner_of(starts)
        yield pa.record_batch(
            {
                "anchor": anchors.astype(np.int32),
                "doc_id": batch["doc_id"].take(row_indices),
                "start": batch["start"].to_numpy()[row_indices]
                + starts
                - passages.offsets[row_indices],
                "segment": to_binary_column(
                    arrays.gather_slices(passages.values, starts, sizes + width - 1)
                ),
            }
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], width: int, shard_segments: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= shard_segments:
            yield from _search_shard(buffer[:shard_segments], width)
            buffer = buffer[shard_segments:]
    if buffer:
        yield from _search_shard(buffer, width)


def _search_shard(shard: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Build a suffix array over a shard's distinct segments and yield the ranges that repeat an earlier document.

    The first and last anchors may continue in other shards, so their unmatched windows are also emitted, with their
    bytes, for cross-shard matching.
    """
    anchors, doc_ids, starts = (
        shard[name].to_numpy() for name in ("anchor", "doc_id", "start")
    )
    encoded = shard["segment"].dictionary_encode()
    distinct_segments = text_bytes(encoded.dictionary)
    segment_ids = encoded.indices.to_numpy()
    window_starts = arrays.ragged_arange(
        distinct_segments.offsets[segment_ids],
        distinct_segments.lengths[segment_ids] - width + 1,
    )
    is_window_start = np.zeros(len(distinct_segments.values), bool)
    is_window_start[window_starts.values] = True

    suffix_array = build_suffix_array(distinct_segments.values, is_window_start, width)
    is_interval_start = (
        compute_lcp_array(distinct_segments.values, suffix_array, width) < width
    )
    interval_by_position = np.empty(len(is_window_start), np.int32)
    interval_by_position[suffix_array] = np.cumsum(is_interval_start) - 1

    row_indices = window_starts.owners
    intervals = interval_by_position[window_starts.values]
    min_doc_ids = np.full(is_interval_start.sum(), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, intervals, doc_ids[row_indices])
    is_repeat = doc_ids[row_indices] > min_doc_ids[intervals]
    positions = arrays.ragged_arange(starts, window_starts.lengths).values
    run_starts, run_ends = arrays.find_true_runs(
        Ragged(is_repeat, window_starts.offsets)
    )
    yield _build_match_batch(
        doc_id=doc_ids[row_indices[run_starts]],
        start=positions[run_starts],
        end=positions[run_ends - 1] + width,
    )

    boundary_indices = np.flatnonzero(
        ((anchors == anchors[0]) | (anchors == anchors[-1]))[row_indices] & ~is_repeat
    )
    boundary_indices = boundary_indices[np.argsort(intervals[boundary_indices])]
    boundary_intervals, counts = np.unique(
        intervals[boundary_indices], return_counts=True
    )
    windows = arrays.gather_slices(
        distinct_segments.values,
        suffix_array[is_interval_start][boundary_intervals],
        np.full(len(counts), width),
    )
    yield _build_match_batch(
        doc_id=min_doc_ids[boundary_intervals],
        window=to_binary_column(windows),
        starts=pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(counts), positions[boundary_indices]
        ),
    )


def _build_match_batch(doc_id: np.ndarray, **columns) -> pa.RecordBatch:
    column_types = {
        "start": pa.int64(),
        "end": pa.int64(),
        "window": pa.binary(),
        "starts": pa.list_(pa.int64()),
    }
    null_columns = {
        name: pa.nulls(len(doc_id), dtype) for name, dtype in column_types.items()
    }
    return pa.record_batch({"doc_id": doc_id, **null_columns, **columns})


def _find_cross_shard_repeats(matches: DataFrame, width: int) -> DataFrame:
    """Find repeats among the windows at shard boundaries. Each shard emits only one row per distinct window."""
    min_doc_id = F.min("doc_id").over(Window.partitionBy("window"))
    repeats = (
        matches.where("window IS NOT NULL")
        .withColumn("first_doc", min_doc_id)
        .where("doc_id > first_doc")
    )
    return repeats.select("doc_id", F.explode("starts").alias("start")).withColumn(
        "end", F.col("start") + width
    )
