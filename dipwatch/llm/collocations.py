"""Collocations: frequent phrases whose words co-occur far more often than the counts of their parts would predict.

Nearly all n-grams in a corpus are rare, so counting them as strings would shuffle many times the input size. The
first pass instead shuffles fingerprints of about two bytes to hash partitions (shards), where Misra-Gries summaries
select the frequent candidates. Each text block then receives its candidate fingerprints, and the second pass counts
the matching phrases as strings. Fingerprint collisions only inflate counts, so there are no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.llm import misra_gries
from dipwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    run_start_mask,
    group_slices,
    decode_varints,
    mix64,
    lengths_to_offsets,
    assign_shards,
    encode_varints,
    find_true_runs,
)
from dipwatch.llm.language_id import UNDETERMINED
from dipwatch.llm.tables import Workspace, broadcast_if_small, deduplicate_by_id, total
from dipwatch.llm.text import (
    to_binary_column,
    is_space,
    span_hashes,
    to_string_column,
    text_bytes,
    slice_text_batches,
)

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\x0a\x0b\x0c\x0d"

BLOCK_BYTES = 6 << 20
# A summary needs counters in proportion to total weight / min_count, so the text budget of a shard is this many bytes
# per unit of min_count.
SHARD_BYTES_PER_COUNT = 2 << 20
# Any capacity above total weight / min_count retains every frequent item. This factor also prunes most other items.
_CAPACITY_FACTOR = 3
_MAX_FILTER_BITS = 26

_FINGERPRINTS_SCHEMA = "shard int, block long, mass long, prints binary"


def count_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Count exactly, per ``lang``, all phrases of 1 to ``max_words`` words that occur at least ``min_count`` times.

    Texts are ASCII-lowercased, split into segments at ``PHRASE_DELIMITERS`` and tokenized on spaces and tabs.
    Occurrences may overlap. Returns ``lang``, ``phrase``, ``n_words`` and ``count``; the row for the empty phrase
    (zero words) holds the total word count of its language.

    A null language is treated as ``und``. Null and empty texts contribute nothing, and a very long text is processed
    in full by a single task. Identical texts with different ids are counted separately. Ids are handled as in
    ``deduplicate_by_id``, other columns are ignored, and empty input produces an empty result.
    """
    with Workspace(docs.sparkSession, "phrase-counts") as workspace:
        return workspace.keep(_count_phrases(docs, min_count, max_words, workspace))


def collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
) -> DataFrame:
    """Score the phrases of two or more words found by ``count_phrases``, with the same edge-case handling.

    Splitting a phrase with count ``a`` in two gives parts with counts ``l`` and ``r``. Given ``n`` total words, its
    ``score`` is the minimum of ``floor(1000 * a * n / (l * r))`` over all splits, computed exactly; ties go to the
    first split. A phrase is dropped if a longer frequent phrase containing it reaches ``absorbed_percent`` of its
    count.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    with Workspace(docs.sparkSession, "collocations") as workspace:
        return workspace.keep(
            score_phrases(
                workspace.save(_count_phrases(docs, min_count, max_words, workspace)),
                absorbed_percent,
            )
        )


def score_phrases(counts: DataFrame, absorbed_percent: int = 100) -> DataFrame:
    """Compute ``collocations`` from the output of ``count_phrases``, which includes all subphrases of each phrase."""
    words = F.split("phrase", " ")
    split_index = F.col("cut")
    halves = (
        F.slice(words, 1, split_index),
        F.slice(words, split_index + 1, F.col("n_words")),
    )
    subphrases = (
        counts.where("n_words >= 2")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
        .select(
            "*",
            F.posexplode(F.array(*(F.array_join(half, " ") for half in halves))).alias(
                "side", "part"
            ),
        )
    )
    word_totals = counts.where("n_words = 0").selectExpr("lang", "count AS n")
    splits = (
        subphrases.join(
            counts.selectExpr("lang", "phrase AS part", "count AS part_count"),
            ["lang", "part"],
        )
        .groupBy("lang", "phrase", F.col("count").alias("a"), "cut")
        .agg(
            F.min_by("part_count", "side").alias("l"),
            F.max_by("part_count", "side").alias("r"),
        )
        .join(broadcast_if_small(word_totals, F.octet_length("lang")), "lang")
    )
    decimal_casts = {name: f"CAST({name} AS decimal(19))" for name in "anlr"}
    scored = splits.withColumn(
        "score", F.expr("(1000 * {a} * {n}) DIV ({l} * {r})".format(**decimal_casts))
    )
    min_scores = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("cut")
    )
    # A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    extension_counts = (
        subphrases.where("IF(side = 0, cut = n_words - 1, cut = 1) AND n_words > 2")
        .groupBy("lang", F.col("part").alias("phrase"))
        .agg(F.max("count").alias("most"))
    )
    is_not_subsumed = F.col("most").isNull() | (
        100 * F.col("most") < absorbed_percent * F.col("a")
    )
    filtered = min_scores.join(extension_counts, ["lang", "phrase"], "left").where(
        is_not_subsumed
    )
    return filtered.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def strongest(scored: DataFrame, per_language: int) -> DataFrame:
    """Return the top collocations per language with their ``rank``, breaking ties by count, then by phrase bytes."""
    sort_keys = (F.desc("score"), F.desc("a"), "phrase")
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_get_shuffle_partitions(scored)))
    # Take the top rows per salt bucket first, so no single task has to sort all phrases of a large language.
    for partition_keys in (("lang", salt), ("lang",)):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        )
        scored = scored.withColumn("rank", rank.cast("long")).where(
            F.col("rank") <= per_language
        )
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class _CountingConfig:
    """Settings shared by both passes. A *key* packs the shard id above 32 low bits that hold the fingerprint."""

    min_count: int
    max_words: int
    n_shards: int
    print_bits: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (
            assign_shards(hashes, self.n_shards) << 32
            | hashes.view(np.int64) & (1 << self.print_bits) - 1
        )


def _count_phrases(
    docs: DataFrame, min_count: int, max_words: int, workspace: Workspace
) -> DataFrame:
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1.")
    unique_docs = deduplicate_by_id(
        docs.select(
            "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
        )
    )
    n_bytes = total(unique_docs, F.octet_length("text"))
    n_blocks = n_bytes // BLOCK_BYTES + 1
    n_shards = max(
        min(_get_shuffle_partitions(docs), 4 * n_blocks),
        n_bytes // (SHARD_BYTES_PER_COUNT * min_count),
    )
    config = _CountingConfig(
        min_count,
        max_words,
        n_shards,
        print_bits=min((n_bytes // n_shards).bit_length() + 1, 32),
    )
    lang = F.coalesce("lang", F.lit(UNDETERMINED))
    blocks = unique_docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"),
        F.hex(lang).alias("label"),
        F.xxhash64(lang).alias("seed"),
        "text",
    ).groupBy("block")

    fingerprints = workspace.save(
        blocks.applyInArrow(
            lambda rows: _fingerprint_block(rows, config), _FINGERPRINTS_SCHEMA
        )
    )
    shard_weights = fingerprints.groupBy("shard").agg(F.sum("mass").alias("mass"))
    shard_candidates = workspace.save(
        _prepend_shard_headers(shard_weights, fingerprints).mapInArrow(
            partial(_summarize_shards, min_count=min_count), "shard int, prints binary"
        )
    )
    block_candidates = workspace.save(
        _prepend_shard_headers(shard_candidates, fingerprints).mapInArrow(
            _match_block_candidates, "block long, shard int, prints binary"
        )
    )
    workspace.discard(fingerprints, shard_candidates)
    partial_counts = blocks.cogroup(block_candidates.groupBy("block")).applyInArrow(
        lambda rows, asked: _count_block_phrases(rows, asked, config),
        "shard int, lines string, counts binary",
    )
    totals = (
        partial_counts.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_sum_shard_counts, min_count=min_count), "line string, count long"
        )
    )
    return totals.withColumn("parts", F.split("line", " ")).selectExpr(
        "string(unhex(parts[0])) AS lang",
        f"array_join(slice(parts, 2, {max_words}), ' ') AS phrase",
        "size(parts) - 1 AS n_words",
        "count",
    )


class _TokenizedTexts:
    """The words of a batch of texts in order, with the length of the longest n-gram starting at each word."""

    def __init__(self, batch: pa.RecordBatch):
        self._texts = text_bytes(pc.ascii_lower(batch["text"]))
        is_delimiter = np.isin(np.arange(256), list(PHRASE_DELIMITERS)).take(
            self._texts.values
        )
        self._inside = ~(is_delimiter | is_space(self._texts.values))
        self._starts, self._ends = find_true_runs(
            Ragged(self._inside, self._texts.offsets)
        )
        row_offsets = np.searchsorted(self._starts, self._texts.offsets)
        self.rows = Ragged(self._starts, row_offsets).owners
        self._seeds = batch["seed"].to_numpy().view(np.uint64)[self.rows]
        segment_bounds = np.union1d(
            row_offsets, np.searchsorted(self._starts, np.flatnonzero(is_delimiter))
        )
        self._room = np.repeat(segment_bounds[1:], np.diff(segment_bounds)) - np.arange(
            len(self._starts)
        )

    def grams(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram start indices and language-seeded hashes for each n from 1 to ``max_words``."""
        word_hashes = span_hashes(self._texts.values, self._starts, self._ends)
        hashes = self._seeds
        for offset in range(max_words):
            hashes = mix64(
                hashes[: len(word_hashes[offset:])] * GOLDEN_GAMMA
                + word_hashes[offset:]
            )
            starts = np.flatnonzero(self._room > offset)
            yield starts, hashes[starts]

    def spellings(self) -> pa.Array:
        return to_string_column(
            Ragged(
                self._texts.values[self._inside],
                lengths_to_offsets(self._ends - self._starts),
            )
        )


def _fingerprint_block(rows: pa.Table, census: _CountingConfig) -> pa.Table:
    """Return a block's sorted fingerprints, one row per shard.

    Repeats beyond ``min_count`` cannot affect the result and are dropped.
    """
    ngrams = (
        ngram
        for batch in slice_text_batches(rows.to_batches())
        for ngram in _TokenizedTexts(batch).grams(census.max_words)
    )
    keys = np.concatenate([census.keys(hashes) for _, hashes in ngrams])
    keys.sort()
    shards = np.arange(census.n_shards + 1)
    bounds = np.searchsorted(keys, shards << 32)
    output_batches = []
    for shard_slice in group_slices(bounds[:-1] >> 16)[1]:
        slice_keys = keys[bounds[shard_slice.start] : bounds[shard_slice.stop]]
        keep_mask = np.ones(len(slice_keys), bool)
        keep_mask[census.min_count :] = (
            slice_keys[census.min_count :] != slice_keys[: -census.min_count]
        )
        slice_keys = slice_keys[keep_mask]
        starts = np.flatnonzero(run_start_mask(slice_keys >> 32))
        fingerprints = Ragged(
            slice_keys.astype(np.uint32), np.append(starts, len(slice_keys))
        )
        output_batches.append(
            pa.record_batch(
                {
                    "shard": (slice_keys[starts] >> 32).astype(np.int32),
                    "block": pa.repeat(rows["block"][0], len(starts)),
                    "mass": fingerprints.lengths,
                    "prints": to_binary_column(encode_varints(fingerprints)),
                }
            )
        )
    return pa.Table.from_batches(output_batches)


def _prepend_shard_headers(headers: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Partition and sort by shard so that each shard's single header row directly precedes its fingerprint rows."""
    combined = fingerprints.unionByName(headers, allowMissingColumns=True)
    return combined.repartition("shard").sortWithinPartitions(
        "shard", F.asc_nulls_first("block")
    )


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split batches sorted by shard into one lazy iterator per shard, so a shard need not fit in memory."""
    runs = (
        (shard, batch[row_slice])
        for batch in batches
        for shard, row_slice in zip(
            *group_slices(batch["shard"].to_numpy()), strict=True
        )
    )
    return (map(itemgetter(1), group) for _, group in groupby(runs, itemgetter(0)))


def _iter_shards_with_headers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Yield each shard's header row and fingerprint batches from the output of ``_prepend_shard_headers``."""
    for shard_batches in _group_by_shard(batches):
        first_batch = next(shard_batches)
        yield first_batch[:1], slice_text_batches(
            chain([first_batch[1:]], shard_batches), "prints"
        )


def _decode_fingerprints(rows: pa.RecordBatch | pa.Table) -> Ragged:
    return decode_varints(text_bytes(rows["prints"]))


def _summarize_shards(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    for header, shard_batches in _iter_shards_with_headers(batches):
        capacity = _CAPACITY_FACTOR * header["mass"][0].as_py() // min_count + 1
        candidates = misra_gries.summarize(
            (_decode_fingerprints(batch).values for batch in shard_batches), capacity
        ).survivors(min_count)
        encoded = encode_varints(Ragged(candidates, np.array([0, len(candidates)])))
        yield pa.record_batch(
            {"shard": header["shard"], "prints": to_binary_column(encoded)}
        )


class _KeySet:
    """A set of sorted integers with random low bits. A prefilter on those bits lets most lookups skip binary search."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._mask = (1 << min(len(keys).bit_length() + 4, _MAX_FILTER_BITS)) - 1
        self._is_taken = np.zeros(self._mask + 1, bool)
        self._is_taken[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        keys_int64 = keys.astype(np.int64, copy=False)
        return (
            keys_int64 + (keys_int64 >> 32) * int(GOLDEN_GAMMA >> np.uint64(40))
        ) & self._mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``keys`` that are in the set."""
        candidates = np.flatnonzero(self._is_taken.take(self._slots(keys)))
        return candidates[
            self._keys.take(np.searchsorted(self._keys, keys[candidates]), mode="clip")
            == keys[candidates]
        ]


def _match_block_candidates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for header, shard_batches in _iter_shards_with_headers(batches):
        candidates = _KeySet(_decode_fingerprints(header).values)
        for batch in shard_batches:
            fingerprints = _decode_fingerprints(batch)
            indices = candidates.find(fingerprints.values)
            indices = indices[
                run_start_mask(fingerprints.values[indices])
                | run_start_mask(fingerprints.owner_of(indices))
            ]
            matches = Ragged(
                fingerprints.values[indices],
                np.searchsorted(indices, fingerprints.offsets),
            )
            result = batch.select(["block", "shard"]).append_column(
                "prints", to_binary_column(encode_varints(matches))
            )
            yield result.filter(matches.lengths > 0)


def _count_block_phrases(
    rows: pa.Table, asked: pa.Table, census: _CountingConfig
) -> pa.Table:
    """Count a block's words and the phrases matching the candidate fingerprints in ``asked``, one row per shard.

    Each phrase is serialized as a *line*: its hex-encoded language followed by its words, separated by spaces.
    """
    fingerprints = _decode_fingerprints(asked)
    candidates = _KeySet(
        np.sort(
            asked["shard"].to_numpy().astype(np.int64)[fingerprints.owners] << 32
            | fingerprints.values
        )
    )
    batch_counts = []
    for batch in slice_text_batches(rows.to_batches()):
        tokenized = _TokenizedTexts(batch)
        labels = batch["label"]
        words, n_words = tokenized.spellings(), np.bincount(
            tokenized.rows, minlength=len(batch)
        )
        count_tables = [
            pa.table(
                {"line": labels, "count": n_words, "shard": np.zeros_like(n_words)}
            )
        ]
        for ngram_size, (starts, hashes) in enumerate(
            tokenized.grams(census.max_words), start=1
        ):
            keys = census.keys(hashes)
            matches = candidates.find(keys)
            word_columns = (
                words.take(starts[matches] + offset) for offset in range(ngram_size)
            )
            lines = pc.binary_join_element_wise(
                labels.take(tokenized.rows[starts[matches]]), *word_columns, " "
            )
            count_tables.append(
                pa.table(
                    {
                        "line": lines,
                        "count": np.ones_like(matches),
                        "shard": keys[matches] >> 32,
                    }
                )
            )
        batch_counts.append(_sum_counts(count_tables))
    table = _sum_counts(batch_counts).sort_by("shard")
    lines, totals, shards = (
        table[name].combine_chunks() for name in ("line", "count", "shard")
    )
    bounds = np.append(np.flatnonzero(run_start_mask(shards.to_numpy())), len(table))
    return pa.table(
        {
            "shard": shards.take(bounds[:-1]).cast(pa.int32()),
            "lines": pc.binary_join(pa.ListArray.from_arrays(bounds, lines), "\n"),
            "counts": to_binary_column(
                Ragged(totals.to_numpy().astype(np.uint32).view(np.uint8), 4 * bounds)
            ),
        }
    )


def _sum_shard_counts(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum each shard's partial counts. Memory scales with the number of candidates, not the number of blocks."""
    for shard_batches in _group_by_shard(batches):
        buffered = []
        for batch in slice_text_batches(shard_batches, "lines"):
            counts = text_bytes(batch["counts"]).values.view(np.uint32).astype(np.int64)
            buffered.append(
                pa.table(
                    {
                        "line": pc.split_pattern(batch["lines"], "\n").flatten(),
                        "count": counts,
                    }
                )
            )
            if sum(map(len, buffered)) > 4 * len(buffered[0]):
                buffered = [_sum_counts(buffered)]
        yield from _sum_counts(buffered).filter(
            pc.field("count") >= min_count
        ).to_batches()


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    """Sum ``count``, grouping by all other columns."""
    columns = tables[0].column_names
    groups = pa.concat_tables(tables).group_by(
        [name for name in columns if name != "count"], use_threads=False
    )
    return (
        groups.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .select(columns)
    )
