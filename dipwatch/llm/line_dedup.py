"""Deduplication of repeated runs of lines, using a distributed suffix array over line ids.

A line that occurs only once cannot be part of a repeat, so it terminates a suffix just like the end of a document.

Every join has an explicit strategy hint. Tables of small integers compress so well that Spark, estimating from file
size, would otherwise broadcast tables that are twenty times larger in memory.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.llm.tables import Workspace, broadcast_if_small, deduplicate_by_id

# A lookup table of line ids or new ranks with this many rows takes about 8 MB.
MAX_BROADCAST_NAMES = 1 << 16

_END_RANK = -1
_PARTITION_SHIFT = 33


class _Suffix(NamedTuple):
    """The first occurrence of a distinct suffix.

    ``lcp`` is the length, in lines, of the longest common prefix with the previous suffix in rank order. ``repeated``
    is the longest prefix shared with any suffix earlier in the corpus, and stays 0 until a match is found.
    """

    rank: int
    line_id: int
    doc_id: int
    line: int
    lcp: int
    repeated: int


_SUFFIXES_SCHEMA = ", ".join(f"{name} long" for name in _Suffix._fields)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence.

    Texts are split on line feeds, and lines are compared exactly, by SHA-256. A run is a duplicate if the same lines
    also start in a document with a smaller id, or earlier in the same document. It is removed if it has at least
    ``min_lines`` lines and at least ``min_chars`` characters in non-blank lines. By default every duplicate line is
    therefore removed, however short or rare, except that blank lines, which only separate paragraphs, are removed only
    as part of a run with text. Runs are evaluated on the input, and the first occurrence of a line is always kept.

    Returns one row per document: ``doc_id``, the cleaned ``text``, ``n_lines``, ``n_removed``, ``runs`` (the maximal
    removed runs, as zero-based line ranges from ``start`` to ``end``, exclusive) and the full input row as
    ``original``. A null text has no lines and stays null, an empty text is one line, and long texts and lines are not
    truncated. Ids are handled as in ``deduplicate_by_id``, and empty input gives empty output.
    """
    unique_docs = deduplicate_by_id(docs).select(
        "doc_id", "text", F.struct("*").alias("original")
    )
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        lines = _find_repeated_lines(workspace, unique_docs)
        repeats = _find_longest_repeats(
            workspace, _rank_suffixes(workspace, lines), lines
        )
        runs = workspace.keep(_find_long_runs(repeats, lines, min_lines, min_chars))
    return _remove_line_runs(
        unique_docs.join(
            broadcast_if_small(runs, 32 * F.size("runs")), "doc_id", "left"
        )
    )


def _broadcast_if_few_rows(names: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it has few rows. Otherwise use a sort-merge join, where AQE handles skew."""
    return names.hint("broadcast" if names.count() <= MAX_BROADCAST_NAMES else "merge")


def _find_repeated_lines(workspace: Workspace, docs: DataFrame) -> DataFrame:
    """Return each occurrence of a repeated line, with its segment's ``length`` and remaining line count (``room``).

    A segment is a maximal sequence of consecutive repeated lines. ``room`` includes the current line.
    """
    lines = workspace.save(
        docs.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")
        ).select(
            "doc_id",
            "line",
            F.when(F.col("content").rlike(r"\S"), F.length("content"))
            .otherwise(0)
            .alias("chars"),
            F.substring(F.unhex(F.sha2("content", 256)), 1, 16).alias("digest"),
        )
    )
    repeated_digests = lines.groupBy("digest").count().where("count > 1")
    line_ids = workspace.save(
        repeated_digests.select(
            "digest", F.monotonically_increasing_id().alias("line_id")
        )
    )
    cumulative_window = (
        Window.partitionBy("doc_id")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segmented = lines.join(_broadcast_if_few_rows(line_ids), "digest").withColumns(
        {
            "stretch": F.col("line") - F.row_number().over(cumulative_window),
            "chars_so_far": F.sum("chars").over(cumulative_window),
        }
    )
    segment_window = Window.partitionBy("doc_id", "stretch")
    segment_cols = {
        "room": F.max("line").over(segment_window) - F.col("line") + 1,
        "length": F.count("*").over(segment_window),
    }
    occurrences = workspace.save(segmented.withColumns(segment_cols).drop("stretch"))
    workspace.discard(lines, line_ids)
    return occurrences


def _rank_suffixes(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling, combining the ranks of two halves until they span the longest segment.

    A segment leaves the loop once the span covers it, so a few long duplicates do not cause all rows to be reshuffled.
    Sorting by the array of successive ``ranks`` gives suffix order.
    """
    position_cols = ["doc_id", "line", "room", "length"]
    max_length = lines.agg(F.max("length")).first()[0] or 1
    unranked = lines.select(*position_cols, F.array("line_id").alias("ranks"))
    finished = [unranked.where("length = 1")]
    pending = _with_half_ranks(unranked.where("length > 1"), 1)
    for span in (2 << power for power in range((max_length - 1).bit_length())):
        rank_pairs = pending.select("rank", "next").distinct().orderBy("rank", "next")
        rank_lookup = workspace.save(
            rank_pairs.withColumn("new_rank", F.monotonically_increasing_id())
        )
        ranks = F.array_append("ranks", F.col("new_rank")).alias("ranks")
        ranked = workspace.save(
            _with_half_ranks(
                pending.join(
                    _broadcast_if_few_rows(rank_lookup), ["rank", "next"]
                ).select(*position_cols, ranks),
                span,
            )
        )
        workspace.discard(rank_lookup)
        finished.append(ranked.where(F.col("length") <= span).select(unranked.columns))
        pending = ranked.where(F.col("length") > span)
    return reduce(DataFrame.union, finished)


def _with_half_ranks(suffixes: DataFrame, span: int) -> DataFrame:
    """Add the ranks of each suffix's first ``span`` lines (``rank``) and of the following ``span`` lines (``next``)."""
    rank = F.element_at("ranks", -1)
    next_rank = F.lead(rank, span).over(Window.partitionBy("doc_id").orderBy("line"))
    return suffixes.withColumns(
        {
            "rank": rank,
            "next": F.when(F.col("room") > span, next_rank).otherwise(_END_RANK),
        }
    )


def _pair_adjacent_suffixes(distinct_suffixes: DataFrame) -> DataFrame:
    """Pair each suffix with its predecessor in rank order, which starts in ``other_doc`` at line offset ``shift``.

    The first level at which their ranks differ bounds their common prefix length within a factor of two: ``at_least``
    and ``at_most``. If their ranks never differ, one is a prefix of the other.
    """
    # Ranks are consecutive within the partition that assigned them, so this has one row per partition.
    partition_bounds = distinct_suffixes.groupBy(
        F.shiftright("rank", _PARTITION_SHIFT)
    ).agg(F.min("rank").alias("rank"), F.max("rank").alias("last"))
    boundary_links = partition_bounds.select(
        "rank", F.lag("last").over(Window.orderBy("rank")).alias("previous")
    )
    linked = distinct_suffixes.join(
        F.broadcast(boundary_links), "rank", "left"
    ).withColumn("previous", F.coalesce("previous", F.col("rank") - 1))
    predecessors = distinct_suffixes.selectExpr(
        "rank AS previous", "struct(ranks, doc_id, line, room) AS other"
    )
    first_diff_level = F.array_position(
        F.zip_with("other.ranks", "ranks", lambda a, b: a != b), True
    ).cast("int")
    paired = linked.join(predecessors.hint("merge"), "previous", "left").withColumns(
        {
            "parting": F.coalesce(first_diff_level, F.lit(1)),
            "shorter": F.least("room", "other.room"),
        }
    )
    return paired.selectExpr(
        "rank",
        "ranks[0] AS line_id",
        "doc_id",
        "line",
        "other.doc_id AS other_doc",
        "other.line - line AS shift",
        "if(parting = 0, shorter, shiftright(shiftleft(1, parting - 1), 1)) AS at_least",
        "if(parting = 0, shorter, least(shorter, shiftleft(1, parting - 1) - 1)) AS at_most",
    )


def _with_lcp(adjacent_pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``lcp``, the length in lines of the longest common prefix of each suffix and its predecessor.

    Overlapping pairs between the same two documents at the same shift end at the same line, so only the last of them
    is compared line by line. As with the irreducible LCP values of Kärkkäinen, Manzini and Puglisi (2009), these
    comparisons total O(n log n) lines, however long the duplicates are.
    """
    descending_window = Window.partitionBy("doc_id", "other_doc", "shift").orderBy(
        F.desc("line")
    )
    overlaps = F.lag("line").over(descending_window) <= F.col("line") + F.col(
        "at_least"
    )
    pairs = adjacent_pairs.withColumn("is_last", ~F.coalesce(overlaps, F.lit(False)))
    lines_to_compare = pairs.where("is_last AND at_least < at_most").selectExpr(
        "rank",
        "doc_id",
        "other_doc",
        "shift",
        "explode(sequence(line + at_least, line + at_most - 1)) AS line",
    )
    line_ids = lines.select("doc_id", "line", "line_id").hint("merge")
    mismatches = (
        lines_to_compare.withColumn("other_line", F.col("line") + F.col("shift"))
        .join(line_ids, ["doc_id", "line"])
        .join(
            line_ids.toDF("other_doc", "other_line", "other_id"),
            ["other_doc", "other_line"],
        )
        .where("line_id != other_id")
        .groupBy("rank")
        .agg(F.min("line").alias("mismatch"))
    )
    compared_end = F.when(
        F.col("is_last"), F.coalesce("mismatch", F.col("line") + F.col("at_most"))
    )
    match_end = F.last(compared_end, ignorenulls=True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return pairs.join(mismatches.hint("merge"), "rank", "left").withColumn(
        "lcp", match_end - F.col("line")
    )


def _find_longest_repeats(
    workspace: Workspace, suffixes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each line that starts a duplicate run, with the length of the longest such run as ``repeated``."""
    first_occurrences = (
        suffixes.groupBy("ranks")
        .agg(F.min(F.struct("doc_id", "line", "room")).alias("first"))
        .orderBy("ranks")
    )
    distinct_suffixes = workspace.save(
        first_occurrences.select(
            "ranks", "first.*", F.monotonically_increasing_id().alias("rank")
        )
    )
    suffix_array = workspace.save(
        _with_lcp(workspace.save(_pair_adjacent_suffixes(distinct_suffixes)), lines)
        .withColumn("repeated", F.lit(0))
        .select(*(F.col(name).cast("long") for name in _Suffix._fields))
    )
    range_partitioned = suffix_array.repartitionByRange("rank").sortWithinPartitions(
        "rank"
    )
    within_batches = workspace.save(
        range_partitioned.mapInArrow(_close_within_batches, _SUFFIXES_SCHEMA)
    )
    across_batches = (
        within_batches.where("repeated = 0")
        .groupBy("line_id")
        .applyInArrow(_close_across_batches, _SUFFIXES_SCHEMA)
    )
    full_duplicates = lines.join(
        distinct_suffixes.hint("merge"), ["doc_id", "line"], "left_anti"
    )
    partial_duplicates = within_batches.unionByName(across_batches).where(
        "repeated > 0"
    )
    return partial_duplicates.select("doc_id", "line", "repeated").union(
        full_duplicates.select("doc_id", "line", "room")
    )


def _close_lcp_intervals(
    rows: pa.Table | pa.RecordBatch, at_end: bool
) -> pa.RecordBatch:
    """Close the LCP intervals of consecutive suffixes bottom-up.

    When two children of an interval merge, the suffix later in the corpus gets the interval's depth as its repeat
    length, and the earlier one represents both from then on. Intervals that extend beyond ``rows`` stay open. They
    leave at most two suffixes per depth, no matter how many start with the same line.
    """
    closed: list[_Suffix] = []
    stack: list[_Suffix] = []

    def close_intervals(next_lcp: int) -> None:
        while len(stack) > 1 and stack[-1].lcp >= max(stack[-2].lcp, next_lcp):
            right, left = stack.pop(), stack.pop()
            earlier, later = sorted(
                (left, right), key=lambda suffix: (suffix.doc_id, suffix.line)
            )
            stack.append(earlier._replace(lcp=left.lcp))
            if right.lcp:
                closed.append(later._replace(repeated=right.lcp))

    for suffix in map(
        _Suffix, *(rows[name].to_numpy().tolist() for name in _Suffix._fields)
    ):
        close_intervals(suffix.lcp)
        stack.append(suffix)
    if at_end:
        close_intervals(0)
    return pa.record_batch(dict(zip(_Suffix._fields, zip(*closed, *stack))))


def _close_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        _close_lcp_intervals(batch, at_end=False) for batch in batches if len(batch)
    )


def _close_across_batches(open_suffixes: pa.Table) -> pa.Table:
    return pa.table(_close_lcp_intervals(open_suffixes.sort_by("rank"), at_end=True))


def _find_long_runs(
    repeats: DataFrame, suffixes: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return each document's maximal runs that meet both thresholds, with starts and ends both in ascending order."""
    end = (F.col("line") + F.col("repeated")).cast("int")
    maximal_runs = repeats.groupBy("doc_id", end.alias("end")).agg(
        F.min("line").cast("int").alias("start")
    )
    start_offsets = suffixes.selectExpr(
        "doc_id", "line AS start", "chars_so_far - chars AS chars_before"
    )
    end_offsets = suffixes.selectExpr("doc_id", "line + 1 AS `end`", "chars_so_far")
    return (
        maximal_runs.join(end_offsets.hint("merge"), ["doc_id", "end"])
        .join(start_offsets.hint("merge"), ["doc_id", "start"])
        .where(F.col("end") - F.col("start") >= min_lines)
        .where(F.col("chars_so_far") - F.col("chars_before") >= min_chars)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )


def _remove_line_runs(docs_with_runs: DataFrame) -> DataFrame:
    split_docs = docs_with_runs.withColumns(
        {"lines": F.split("text", "\n"), "runs": F.coalesce("runs", F.array())}
    )
    kept_slices = F.zip_with(
        F.array_prepend("runs.end", 0),
        F.array_append("runs.start", F.array_size("lines")),
        lambda start, end: F.slice(
            "lines", start + 1, F.greatest(end - start, F.lit(0))
        ),
    )
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("long")
        for name in ("lines", "kept")
    )
    return split_docs.withColumn("kept", F.flatten(kept_slices)).select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - n_kept).alias("n_removed"),
        "runs",
        "original",
    )
