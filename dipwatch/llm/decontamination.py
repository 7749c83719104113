"""Detect benchmark items in documents with greedy string tiling (Wise 1993), even if their parts are reordered."""

import heapq
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    ragged_arange,
    find_true_runs,
)
from dipwatch.llm.tables import (
    Workspace,
    broadcast_if_small,
    aggregate_for_skew_join,
    select_id_and_text,
)
from dipwatch.llm.text import (
    ngram_hashes,
    alphanumeric_word_hashes,
    slice_text_batches,
    tokens_per_word,
)

_MAX_FILTER_BITS = 27
_ITEMS_PER_ROW = 256
_TILE_TYPE = pa.struct(
    [("item_start", pa.int64()), ("doc_start", pa.int64()), ("length", pa.int64())]
)
_TILINGS_SCHEMA = """
    doc_id long, doc_words long, item long, item_words long, per_word long,
    tiles array<struct<item_start: long, doc_start: long, length: long>>"""
_SEEDS_SCHEMA = (
    "item long, words long, per_word long, width long, start long, seed long"
)
_MAX_COMPARISONS = 1 << 20


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A *tile* is a match of at least ``min_tile`` words, and tiles never overlap. An item is leaked if tiles cover
    ``coverage_percent`` of it, or if a single tile has at least ``long_tile`` words.

    An item shorter than ``min_tile`` must match in full, as a single tile. Items with fewer than ``min_embedded``
    words can appear in any text by chance, so they must also make up ``coverage_percent`` of the document.

    Scripts without spaces are matched character by character. For items in those scripts, these lengths are scaled by
    the number of characters per word: 2 for Chinese and Japanese, and 4 for Thai and neighbouring scripts.
    """

    min_tile: int = 5
    coverage_percent: int = 50
    long_tile: int = 13
    min_embedded: int = 3

    def __post_init__(self):
        if (
            not 0 < self.min_tile <= self.long_tile
            or not 0 < self.coverage_percent <= 100
        ):
            raise ValueError(
                "Settings must be positive, long_tile at least min_tile, and the coverage at most 100."
            )

    def words_to_cover(self, item_words: Column) -> Column:
        return F.ceil(item_words * self.coverage_percent / 100)

    def longest_document(self, item_words: Column, per_word: Column) -> Column:
        """Return the maximum number of words a document can have and still count as leaking the item."""
        is_short_item = item_words < self.min_embedded * per_word
        return F.when(
            is_short_item, F.floor(item_words * 100 / self.coverage_percent)
        ).otherwise(np.iinfo(np.int64).max)


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, settings: TilingConfig = TilingConfig()
) -> DataFrame:
    """Find all (document, item) pairs where the document leaks an item of ``benchmark`` (``item_id``, ``text``).

    Words are lowercased alphanumeric runs, so matching ignores differences in whitespace and punctuation.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``covered_words``, ``coverage`` and ``tiles`` (longest first).
    Positions are in words, or in characters for scripts without spaces. Null texts and texts without words never
    match, and very long texts are searched in full. Items are deduplicated by text, keeping the smallest id; item ids
    may be duplicated or null. Document ids are handled as in ``deduplicate_by_id``, other columns are ignored, and the
    result is empty if either input is empty.
    """
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession, "leaks") as workspace:
        unique_items = (
            benchmark.where("text IS NOT NULL")
            .groupBy("text")
            .agg(F.min("item_id").alias("item_id"))
        )
        items = workspace.save(
            unique_items.withColumn("item", F.monotonically_increasing_id())
        )
        seeds = workspace.save(
            items.mapInArrow(
                partial(_extract_item_seeds, min_tile=settings.min_tile), _SEEDS_SCHEMA
            )
        )
        max_doc_lengths = seeds.groupBy("width").agg(
            F.max(settings.longest_document(F.col("words"), F.col("per_word")))
        )
        extract_seeds = partial(
            _extract_document_seeds,
            longest_by_width=dict(max_doc_lengths.collect()),
            bitmap=_build_seed_bitmap(seeds),
        )
        hits = workspace.save(
            texts.mapInArrow(extract_seeds, "doc_id long, seed long").distinct()
        )
        pairs = (
            hits.join(
                workspace.save(_prune_common_seeds(seeds, hits, settings)), "seed"
            )
            .select("doc_id", "item")
            .distinct()
        )
        candidates = workspace.save(
            pairs.join(items, "item")
            .groupBy("doc_id", F.expr(f"item DIV {_ITEMS_PER_ROW}").alias("lane"))
            .agg(
                F.collect_list(F.struct("item", "text")).alias("items"),
                F.sum(F.octet_length("text") + 40).alias("item_bytes"),
            )
        )
        tilings = texts.join(
            broadcast_if_small(candidates, F.col("item_bytes")), "doc_id"
        ).mapInArrow(
            partial(_compute_tilings, min_tile=settings.min_tile), _TILINGS_SCHEMA
        )
        covered_words = F.aggregate(
            "tiles.length", F.lit(0).cast("long"), lambda acc, length: acc + length
        )
        meets_coverage = covered_words >= settings.words_to_cover(F.col("item_words"))
        has_long_tile = F.array_max("tiles.length") >= settings.long_tile * F.col(
            "per_word"
        )
        within_length_limit = F.col("doc_words") <= settings.longest_document(
            F.col("item_words"), F.col("per_word")
        )
        leaks = tilings.where((meets_coverage | has_long_tile) & within_length_limit)
        return workspace.keep(
            leaks.join(items.select("item", "item_id"), "item").select(
                "doc_id",
                "item_id",
                "item_words",
                covered_words.alias("covered_words"),
                (covered_words / F.col("item_words")).alias("coverage"),
                "tiles",
            )
        )


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: TilingConfig = TilingConfig()
) -> DataFrame:
    """Aggregate the output of ``find_leaked_items`` to one row per document.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and ``n_tiles`` of the item
    with the highest coverage, breaking ties by smallest id. Clean documents have a null ``item_id`` and zero metrics.
    """
    ranked_item = F.struct(
        (-F.col("coverage")).alias("order"),
        "item_id",
        "coverage",
        F.size("tiles").alias("n_tiles"),
    )
    leaks_by_doc = find_leaked_items(docs, benchmark, settings).groupBy("doc_id")
    leak_stats = leaks_by_doc.agg(
        F.count("*").alias("n_items"), F.min(ranked_item).alias("best")
    )
    return (
        select_id_and_text(docs)
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.n_tiles", F.lit(0)).cast("long").alias("n_tiles"),
        )
    )


def _extract_item_seeds(
    batches: Iterable[pa.RecordBatch], min_tile: int
) -> Iterator[pa.RecordBatch]:
    """Yield each item's seeds: the hashes of its word n-grams, where n is the item's minimum tile length."""
    for batch in slice_text_batches(batches):
        words = alphanumeric_word_hashes(batch["text"])
        per_word = tokens_per_word(batch["text"], words)
        widths = np.minimum(min_tile * per_word, words.lengths)
        for width in np.unique(widths[widths > 0]).tolist():
            seeds = ngram_hashes(words, width)
            seed_indices = np.flatnonzero(widths[seeds.owners] == width)
            row_indices = seeds.owner_of(seed_indices)
            yield pa.record_batch(
                {
                    "item": batch["item"].take(row_indices),
                    "words": words.lengths[row_indices],
                    "per_word": per_word[row_indices],
                    "width": widths[row_indices],
                    "start": seed_indices - seeds.offsets[row_indices],
                    "seed": seeds.values[seed_indices].view(np.int64),
                }
            )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap of at most 16 MiB with a bit set for each benchmark seed. It only prefilters the join input."""
    n_cells = 1 << (min(seeds.count().bit_length() + 10, _MAX_FILTER_BITS) - 6)
    cell = F.shiftright("seed", 6).bitwiseAND(n_cells - 1).alias("cell")
    nonzero_cells = (
        seeds.groupBy(cell)
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _extract_document_seeds(
    batches: Iterable[pa.RecordBatch],
    longest_by_width: Mapping[int, int],
    bitmap: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = alphanumeric_word_hashes(batch["text"])
        for width, max_doc_words in longest_by_width.items():
            ngrams = ngram_hashes(
                words.where(np.repeat(words.lengths <= max_doc_words, words.lengths)),
                width,
            )
            seeds = ngrams.values.view(np.int64)
            hit_indices = np.flatnonzero(
                (bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63)) & 1
            )
            if len(hit_indices):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(ngrams.owner_of(hit_indices)),
                        "seed": seeds[hit_indices],
                    }
                )


def _prune_common_seeds(
    seeds: DataFrame, hits: DataFrame, settings: TilingConfig
) -> DataFrame:
    """Drop each item's most frequent seeds, provided they cover too few words to constitute a leak on their own.

    Every leak still matches a remaining seed, but boilerplate phrases no longer cause a many-to-many join explosion.
    """
    matched_seeds = seeds.join(
        aggregate_for_skew_join(hits, ["seed"], F.count("*").alias("docs")), "seed"
    )
    word_index = F.explode(F.sequence("start", F.col("start") + F.col("width") - 1))
    required_words = F.least(
        settings.words_to_cover(F.col("words")), settings.long_tile * F.col("per_word")
    ).alias("needed")
    word_frequencies = (
        matched_seeds.withColumn("word", word_index)
        .groupBy("item", required_words, "word")
        .agg(F.max("docs").alias("most_docs"))
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("most_docs")))
    thresholds = (
        word_frequencies.withColumn("place", rank)
        .where("place = needed")
        .select("item", "most_docs")
    )
    return (
        matched_seeds.join(thresholds, "item")
        .where("docs <= most_docs")
        .select("item", "seed")
        .distinct()
    )


def _compute_tilings(
    batches: Iterable[pa.RecordBatch], min_tile: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        doc_words = alphanumeric_word_hashes(batch["text"])
        items = batch["items"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["items"].value_lengths().to_numpy()
        )
        docs, item_words = list(doc_words.rows()), alphanumeric_word_hashes(
            items.field("text")
        )
        per_word = tokens_per_word(items.field("text"), item_words)
        widths = np.minimum(min_tile * per_word, item_words.lengths).tolist()
        tiles = [
            greedy_string_tiling(words, docs[row], width)
            for row, words, width in zip(row_indices, item_words.rows(), widths)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "doc_words": doc_words.lengths[row_indices],
                "item": items.field("item"),
                "item_words": item_words.lengths,
                "per_word": per_word,
                "tiles": pa.array(tiles, pa.list_(_TILE_TYPE)),
            }
        )


class _TokenSequence:
    """A sequence of word hashes with Karp-Rabin rolling hashes and a mask marking the words covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._inverse_powers = np.cumprod(
            np.full(len(words), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )
        self._sums = np.cumsum(
            np.append(
                np.uint64(0), words * np.cumprod(np.full(len(words), GOLDEN_GAMMA))
            )
        )

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all windows of ``length`` unmarked words."""
        marked_cumsum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts])
            * self._inverse_powers[starts],
        )

    def fenced(self, sentinel: int, width: int) -> np.ndarray:
        """Return the words with marked ones replaced by ``sentinel``, right-padded with ``width`` more sentinels."""
        return np.append(
            np.where(self.marked, np.uint64(sentinel), self.words),
            np.full(width, sentinel, np.uint64),
        )


def greedy_string_tiling(
    item_words: np.ndarray, doc_words: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Mark the longest match of unmarked words again and again; ties go to the earlier place in item, then document.

    Returns each tile's start in the item, its start in the document and its length. The search length halves from
    scan to scan, so long matches are marked before their many short parts are looked at.
    """
    item = _TokenSequence(item_words)
    doc = _TokenSequence(doc_words)
    tiles = []
    remaining = min(len(item_words), len(doc_words))
    for power in reversed(range((remaining // min_tile).bit_length())):
        search_length = min_tile << power
        queue = sorted(_find_maximal_matches(item, doc, search_length))
        while queue and remaining >= search_length:
            negative_length, item_start, doc_start = heapq.heappop(queue)
            length = -negative_length
            unmarked = ~(
                item.marked[item_start : item_start + length]
                | doc.marked[doc_start : doc_start + length]
            )
            if unmarked.all():
                item.marked[item_start : item_start + length] = doc.marked[
                    doc_start : doc_start + length
                ] = True
                tiles.append((item_start, doc_start, length))
                remaining -= length
            elif unmarked.sum() >= search_length:
                for start, end in np.transpose(
                    find_true_runs(Ragged(unmarked, np.array([0, length])))
                ).tolist():
                    if end - start >= search_length:
                        heapq.heappush(
                            queue, (start - end, item_start + start, doc_start + start)
                        )
    return tiles


def _find_maximal_matches(
    item: _TokenSequence, doc: _TokenSequence, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item_start, doc_start)`` for each maximal match of at least ``search_length`` unmarked words.

    Every match is shorter than ``2 * search_length``, or the previous scan would have marked it. Comparing that many
    words directly also rules out hash collisions.
    """
    item_starts, item_hashes = item.free_windows(search_length)
    if not len(item_starts):
        return
    doc_starts, doc_hashes = doc.free_windows(search_length)
    is_shared = np.isin(doc_hashes, item_hashes)
    if not is_shared.any():
        return
    offsets = np.arange(2 * search_length)
    doc_starts = doc_starts[is_shared]
    padded_item = item.fenced(0, len(offsets))
    padded_doc = doc.fenced(1, len(offsets))
    item_indices, doc_indices = _find_match_starts(
        item_hashes,
        padded_item[item_starts - 1],
        doc_hashes[is_shared],
        padded_doc[doc_starts - 1],
    )
    for chunk in np.array_split(
        np.arange(len(item_indices)),
        len(item_indices) * len(offsets) // _MAX_COMPARISONS + 1,
    ):
        item_pos = item_starts[item_indices[chunk]]
        doc_pos = doc_starts[doc_indices[chunk]]
        lengths = (
            padded_item[item_pos[:, None] + offsets]
            != padded_doc[doc_pos[:, None] + offsets]
        ).argmax(axis=1)
        yield from map(
            tuple,
            np.column_stack([-lengths, item_pos, doc_pos])[
                lengths >= search_length
            ].tolist(),
        )


def _find_match_starts(
    hashes: np.ndarray,
    prev_words: np.ndarray,
    other_hashes: np.ndarray,
    other_prev_words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of windows with equal hashes but different preceding words.

    Pairs with the same preceding word only continue an earlier match. They are contiguous once windows are sorted by
    (hash, preceding word), so they are skipped without being enumerated.
    """
    window_keys = (
        np.unique(np.concatenate([hashes, other_hashes]), return_inverse=True)[1] << 32
    )
    keys = (
        window_keys
        | np.unique(
            np.concatenate([prev_words, other_prev_words]), return_inverse=True
        )[1]
    )
    window_keys, keys, other_keys = (
        window_keys[: len(hashes)],
        keys[: len(hashes)],
        keys[len(hashes) :],
    )
    order = np.argsort(other_keys)
    starts = np.searchsorted(other_keys[order], np.concatenate([window_keys, keys + 1]))
    ends = np.searchsorted(
        other_keys[order], np.concatenate([keys, window_keys + (1 << 32)])
    )
    matches = ragged_arange(starts, ends - starts)
    return matches.owners % len(hashes), order[matches.values]
