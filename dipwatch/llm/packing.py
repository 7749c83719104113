"""Bin-pack document pieces into training sequences, using exact complements first and best fit for the remainder.

Pieces of equal length are interchangeable, so the packing is planned on a histogram of lengths, which has at most one
row per possible length regardless of corpus size. The plan is a list of patterns, each with a sequence count, and a
piece is assigned to a slot by its rank among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.llm.tables import Workspace, broadcast_if_small, quoted
from dipwatch.runtime import create_local_df

# Maximum number of pieces in a complement, a set of pieces that fills a gap exactly.
MAX_COMPLEMENT_PIECES = 3
# A complement's longest piece must be at least this fraction of the longest piece that fits. Using up short pieces
# while long ones remain would leave nothing to pack the long ones with.
_MIN_LEAD = 0.9
# Number of salt buckets for ranking pieces of one length. Avoids skew, as a third of all pieces may share a length.
LANES = 2048

_SLOTS_SCHEMA = "length long, first_rank long, n_slots long, per_sequence long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences, each with pieces of these ``lengths`` and ``gap`` unused tokens."""

    gap: int
    lengths: tuple[int, ...]
    n_sequences: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces (``doc_id``, ``piece``, ``length``) into a small number of sequences of at most ``capacity`` tokens.

    Returns the input rows with a zero-based ``sequence_id`` and the piece's ``offset`` in that sequence, replacing any
    existing columns with those names. Sequences are filled contiguously from offset 0, and pieces are never split.

    Pieces of equal length are assigned to slots in order of a hash of ``doc_id`` and ``piece``, so the packing is
    deterministic. Duplicate rows and null ids are packed like any other row, and empty input produces empty output.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``; ``tokenize_pieces`` never produces one.
    """
    spark = pieces.sparkSession
    passthrough_columns = [
        quoted(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    with Workspace(spark, "packing") as work:
        salted = work.save(
            pieces.select(
                F.col("length").cast("long"),
                F.pmod(F.xxhash64("doc_id", "piece"), F.lit(LANES)).alias("lane"),
                F.struct(*passthrough_columns).alias("row"),
            )
        )
        bucket_counts = work.save(salted.groupBy("length", "lane").count())
        counts = bucket_counts.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        ).agg(F.sum("count"))
        slots = create_local_df(
            spark,
            list(_slots(plan_sequences(dict(counts.collect()), capacity))),
            _SLOTS_SCHEMA,
        )

        running_window = (
            Window.partitionBy("length")
            .orderBy("lane")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        bucket_offsets = bucket_counts.select(
            "length",
            "lane",
            (F.sum("count").over(running_window) - F.col("count")).alias("before"),
        )
        local_rank = (
            F.row_number().over(
                Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
            )
            - 1
        )
        ranked = salted.withColumn("place", local_rank).join(
            bucket_offsets, ["length", "lane"]
        )
        assigned = (
            ranked.join(broadcast_if_small(slots), "length")
            .withColumn("slot", F.expr("before + place - first_rank"))
            .where("slot >= 0 AND slot < n_slots")
        )
        return work.keep(
            assigned.selectExpr(
                "row.*",
                "first_sequence + slot DIV per_sequence AS sequence_id",
                "first_offset + slot % per_sequence * length AS offset",
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into one row per sequence: ``sequence_id``, ``length``, ``ids``, ``pieces``.

    ``pieces`` lists each ``offset``, ``length``, ``doc_id`` and ``piece`` in order, for building attention masks.
    """
    members = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), members.alias("members"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("members", lambda member: member.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan the packing of ``counts[length]`` pieces per length. Time and size depend on ``capacity``, not the counts.

    Uses best-fit decreasing: the longest piece goes into the smallest gap that fits it, or starts a new sequence. If
    the inventory has an exact complement for the remaining space, it completes the sequence. Otherwise the sequence
    stays open for later pieces. Each step is applied in bulk to as many sequences as the inventory allows.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    inventory = _PieceInventory(counts, capacity)
    full_patterns = []
    open_patterns = []
    by_gap = attrgetter("gap")
    for length in sorted(counts, reverse=True):
        while inventory.counts[length]:
            best_fit_index = bisect_left(open_patterns, length, key=by_gap)
            is_new = best_fit_index == len(open_patterns)
            base = (
                PackingPattern(capacity, (), int(inventory.counts[length]))
                if is_new
                else open_patterns.pop(best_fit_index)
            )
            used_counts = inventory.take_filling(length, base.gap)
            repeats = min(
                base.n_sequences - 1,
                *(
                    int(inventory.counts[used_length]) // n
                    for used_length, n in used_counts.items()
                ),
            )
            for used_length, n in used_counts.items():
                inventory.change(used_length, -n * repeats)
            added_lengths = tuple(used_counts.elements())
            extended = PackingPattern(
                base.gap - sum(added_lengths), base.lengths + added_lengths, repeats + 1
            )
            insort(
                open_patterns if extended.gap else full_patterns, extended, key=by_gap
            )
            if not is_new and base.n_sequences > extended.n_sequences:
                insort(
                    open_patterns,
                    base._replace(n_sequences=base.n_sequences - extended.n_sequences),
                    key=by_gap,
                )
    return full_patterns + open_patterns


class _PieceInventory:
    """Counts of unassigned pieces, with a subset-sum table for combinations of up to three pieces.

    ``_ways[k, s]`` is the number of ways to choose ``k`` pieces whose lengths sum to ``s``, from at most three pieces
    of each length. Storing counts lets the table be updated when a length runs out, so it never has stale entries.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add ``delta`` pieces of the given length, or remove pieces if ``delta`` is negative."""
        old_count = int(self.counts[length])
        self.counts[length] = old_count + delta
        capped_delta = min(old_count + delta, MAX_COMPLEMENT_PIECES) - min(
            old_count, MAX_COMPLEMENT_PIECES
        )
        for _ in range(capped_delta):
            for size in range(MAX_COMPLEMENT_PIECES, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(-capped_delta):
            for size in range(1, MAX_COMPLEMENT_PIECES + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def take_filling(self, length: int, gap: int) -> Counter:
        """Consume pieces of ``length`` for one gap until an exact complement fills the rest or no more fit."""
        used_counts = Counter()
        while length <= gap and self.counts[length]:
            self.change(length, -1)
            used_counts[length] += 1
            gap -= length
            if (
                self._ways[:, gap].any()
                and (complement := self._take_complement(gap)) is not None
            ):
                used_counts.update(complement)
                break
        return used_counts

    def _take_complement(
        self, gap: int, max_pieces: int = MAX_COMPLEMENT_PIECES, lead: float = _MIN_LEAD
    ) -> list[int] | None:
        """Consume up to ``max_pieces`` pieces that fill ``gap`` exactly, preferring the longest first piece."""
        if not gap:
            return []
        fitting_lengths = np.flatnonzero(self.counts[: gap + 1])[::-1]
        candidates = fitting_lengths[
            (fitting_lengths >= lead * fitting_lengths[0])
            & self._ways[:max_pieces, gap - fitting_lengths].any(axis=0)
        ]
        for length in candidates.tolist():
            self.change(length, -1)
            if self._ways[:max_pieces, gap - length].any():
                return [
                    length,
                    *self._take_complement(gap - length, max_pieces - 1, lead=0),
                ]
            self.change(length, 1)
        return None


def _slots(patterns: Iterable[PackingPattern]) -> Iterable[dict]:
    """Yield one row per pattern and length with the range of piece ranks assigned to it and their start position."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            n_slots = per_sequence * pattern.n_sequences
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "n_slots": n_slots,
                "per_sequence": per_sequence,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            next_rank[length] += n_slots
            offset += per_sequence * length
        sequence_id += pattern.n_sequences
