"""Exact deduplication using content-defined chunking."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.arrays import Ragged, lengths_to_offsets, ragged_arange
from dipwatch.llm.tables import (
    Workspace,
    broadcast_if_small,
    aggregate_for_skew_join,
    select_id_and_text,
)
from dipwatch.llm.text import (
    to_binary_column,
    collapse_gaps,
    is_space,
    text_bytes,
    slice_text_batches,
    window_hashes,
)

_BOUNDARY_WINDOW_BYTES = 16
_CHUNKS_SCHEMA = "doc_id long, position long, chunk binary, text_sha256 string"


def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 2048, fingerprint_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of whitespace to a single space.

    Texts are split into content-defined chunks of about ``chunk_bytes``. Each distinct chunk gets an id, and documents
    are duplicates if their ordered chunk id lists are equal. Full texts are never shuffled. Fingerprints only select
    candidate chunks for byte-wise comparison, so ``fingerprint_bits`` affects the cost but not the result.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``, ``kept``,
    ``text_sha256`` (of the normalised text) and ``n_chunks``. Null text is treated as empty, and leading and trailing
    whitespace is significant. Very long texts simply produce more chunks. Ids are handled as in ``deduplicate_by_id``,
    other columns are ignored, and empty input produces an empty result.
    """
    if chunk_bytes < 4 or not 1 <= fingerprint_bits <= 64:
        raise ValueError(
            "chunk_bytes must be at least 4, and fingerprint_bits between 1 and 64."
        )
    with Workspace(docs.sparkSession, "exact-dedup") as workspace:
        chunks = select_id_and_text(docs).mapInArrow(
            partial(_chunk_documents, chunk_bytes=chunk_bytes), _CHUNKS_SCHEMA
        )
        fingerprint = F.shiftrightunsigned(F.xxhash64("chunk"), 64 - fingerprint_bits)
        chunk_id_lists = workspace.save(
            _build_chunk_id_lists(
                workspace, workspace.save(chunks.withColumn("fingerprint", fingerprint))
            )
        )
        groups = aggregate_for_skew_join(
            chunk_id_lists,
            ["recipe"],
            F.min("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        return workspace.keep(
            chunk_id_lists.join(groups, "recipe").select(
                "doc_id",
                "keep_id",
                "group_size",
                (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                "text_sha256",
                F.size("recipe").cast("long").alias("n_chunks"),
            )
        )


def _build_chunk_id_lists(workspace: Workspace, chunks: DataFrame) -> DataFrame:
    """Return each document's ordered chunk ids. A chunk's id is the (doc_id, position) of its first occurrence."""
    location = F.struct("doc_id", "position")
    counts = chunks.groupBy("fingerprint").count()
    duplicate_fingerprints = workspace.save(
        counts.where("count > 1").select("fingerprint")
    )
    candidates = workspace.save(
        chunks.join(
            broadcast_if_small(duplicate_fingerprints), "fingerprint", "left_semi"
        ).drop("text_sha256")
    )
    join_keys = ["fingerprint", "chunk"]
    first_occurrences = aggregate_for_skew_join(
        candidates, join_keys, F.min(location).alias("identifier")
    )
    verified = candidates.join(first_occurrences, join_keys).select(
        "doc_id", "position", "identifier"
    )
    chunk_entry = F.struct(
        "position", F.coalesce("identifier", location).alias("identifier")
    )
    chunk_ids = F.sort_array(F.collect_list(chunk_entry))["identifier"]
    return (
        chunks.join(verified, ["doc_id", "position"], "left")
        .groupBy("doc_id")
        .agg(chunk_ids.alias("recipe"), F.max("text_sha256").alias("text_sha256"))
    )


def _chunk_documents(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        raw = text_bytes(batch["text"])
        texts = collapse_gaps(raw, is_space(raw.values))
        starts = find_chunk_starts(texts, chunk_bytes)
        row_indices = starts.owners
        positions = np.arange(len(row_indices)) - starts.offsets[row_indices]
        digests = pa.array([hashlib.sha256(text).hexdigest() for text in texts.rows()])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "position": positions,
                "chunk": to_binary_column(
                    Ragged(texts.values, np.append(starts.values, len(texts.values)))
                ),
                "text_sha256": digests.take(pa.array(row_indices, mask=positions > 0)),
            }
        )


def find_chunk_starts(texts: Ragged, chunk_bytes: int) -> Ragged:
    """Return each text's chunk start offsets within the batch. An empty text has a single empty chunk.

    A boundary follows each byte window whose hash is below a threshold, unless another such window ends shortly
    before it. An edit therefore moves only nearby boundaries. Spans without a boundary are split every
    ``8 * chunk_bytes`` bytes.
    """
    window_starts = np.flatnonzero(
        window_hashes(texts.values, _BOUNDARY_WINDOW_BYTES)
        < np.uint64((1 << 64) // chunk_bytes)
    )
    row_indices = texts.owner_of(window_starts)
    in_bounds = window_starts + _BOUNDARY_WINDOW_BYTES < texts.offsets[row_indices + 1]
    boundaries = window_starts[in_bounds] + _BOUNDARY_WINDOW_BYTES
    row_indices = row_indices[in_bounds]
    prev_boundaries = np.maximum(
        np.append(0, boundaries)[:-1], texts.offsets[row_indices]
    )
    meets_min_size = boundaries - prev_boundaries >= chunk_bytes // 4
    starts = np.sort(np.concatenate([texts.offsets[:-1], boundaries[meets_min_size]]))
    row_offsets = lengths_to_offsets(
        np.bincount(row_indices[meets_min_size], minlength=len(texts.lengths)) + 1
    )
    max_chunk_bytes = 8 * chunk_bytes
    n_subchunks = np.maximum(
        -(-np.diff(starts, append=len(texts.values)) // max_chunk_bytes), 1
    )
    subchunks = ragged_arange(np.zeros_like(starts), n_subchunks)
    return Ragged(
        starts[subchunks.owners] + max_chunk_bytes * subchunks.values,
        subchunks.offsets[row_offsets],
    )
