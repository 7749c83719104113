"""A Katz backoff language model (Katz 1987), stored in hash-partitioned tables.

Documents are packed into *blocks* of tokens. Each n-gram is keyed by a 64-bit hash, which also selects its *shard* in
the table for its length, so frequent words and contexts cause no skew. A block sends each of its distinct n-grams
once, and the shards reply in the same order. With many blocks and shards, relays merge these rows in transit (see
``routes``), so that no shard receives a row from every block. Neither the model nor the vocabulary is broadcast.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.llm import arrays
from dipwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    pack,
    pack_deltas,
    unpack,
    unpack_steps,
)
from dipwatch.llm.routes import MAX_FAN_OUT, RoutedRows, Route, unpack_cells
from dipwatch.llm.tables import Workspace, select_id_and_text, write_table
from dipwatch.llm.text import whitespace_word_hashes, slice_text_batches
from dipwatch.runtime import create_local_df, scratch_dir

BLOCK_TOKENS = 1_500_000

# Sentinel hashes for the end-of-text token and for the context of a text's first token.
_END, _START = np.uint64(1), np.uint64(2)

_BLOCKS_SCHEMA = "block long, n_docs long, n_tokens long, doc_ids binary, lengths binary, vocabulary binary, tokens binary"
_BLOCK_COUNTS_SCHEMA = "shard long, block long, keys binary, counts binary"
_TOTAL_COUNTS_SCHEMA = "shard long, block long, keys binary, counts binary, owned binary, spectrum array<long>"
_MASSES_SCHEMA = "shard long, block long, keys binary, freed binary, lower binary"
_MODEL_TABLE_SCHEMA = "shard long, keys binary, counts binary, backoffs binary"
_LOOKUP_RESULTS_SCHEMA = "shard long, block long, counts binary, backoffs binary"
_SUMMARY_SCHEMA = "n_shards long, n_docs long, n_tokens long, n_types long, unknown double, discounts array<array<double>>"


class ModelSummary(NamedTuple):
    """Model-wide statistics needed by every task.

    ``unknown`` is the probability of an out-of-vocabulary word, and ``discounts[n - 1][c]`` is the discount ratio for
    an n-gram with count ``c``. The last entry of each row is an absolute discount, subtracted from all higher counts.
    """

    n_shards: int
    n_docs: int
    n_tokens: int
    n_types: int
    unknown: float
    discounts: list[list[float]]

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        *ratios, absolute_discount = self.discounts[n - 1]
        return np.where(
            counts < len(ratios),
            counts * np.take(ratios, counts, mode="clip"),
            counts - absolute_discount,
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model's directory: a summary, plus a table of counts and backoff weights for each n-gram length."""

    path: str
    summary: ModelSummary

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        return cls(
            path, ModelSummary(**spark.read.parquet(f"{path}/summary").first().asDict())
        )

    @property
    def order(self) -> int:
        return len(self.summary.discounts)

    def table(self, spark: SparkSession, n: int) -> DataFrame:
        return spark.read.schema(_MODEL_TABLE_SCHEMA).parquet(f"{self.path}/grams-{n}")


def fit_katz(
    docs: DataFrame,
    path: str | None = None,
    order: int = 2,
    reliable_above: int = 5,
    block_tokens: int = BLOCK_TOKENS,
    max_fan: int = MAX_FAN_OUT,
) -> KatzModel:
    """Count all n-grams of up to ``order`` tokens and write the model to the new directory ``path`` or scratch space.

    Tokens are whitespace-separated words, with A to Z lowercased, plus one end token per text. No n-gram is pruned.
    Counts up to ``reliable_above`` get Good-Turing discounts, and each context's backoff weight normalizes its
    probabilities to exactly 1. The mass discounted from the V known words is split among V + 1 unknown ones, so that
    gibberish does not score better than rare words. ``block_tokens`` sets the size of blocks and shards, and
    ``max_fan`` limits how many rows each one receives. Both bound task memory and do not change the model.

    A null text contributes only its end token, and long texts are not truncated. Ids are handled as in
    ``deduplicate_by_id``, and other columns are ignored. Empty input gives a model with a single unknown word of
    probability 1.
    """
    if min(order, reliable_above, block_tokens) < 1:
        raise ValueError("order, reliable_above and block_tokens must be at least 1.")
    spark = docs.sparkSession
    path = path or scratch_dir(spark, "katz-model")
    ngram_lengths = range(1, order + 1)
    with Workspace(spark, "katz-fit") as workspace:
        blocks = workspace.save(_tokenize_into_blocks(docs, block_tokens))
        sizes = blocks.agg(F.count("*"), F.sum("n_docs"), F.sum("n_tokens")).first()
        n_blocks, n_docs, n_tokens = (size or 0 for size in sizes)
        n_shards = n_tokens // block_tokens + spark.sparkContext.defaultParallelism
        route = Route.between(n_blocks, n_shards, max_fan)
        shard_counts, replies = {}, {}
        for n in reversed(ngram_lengths):
            shard_counts[n], replies[n] = _aggregate_counts(
                workspace,
                route,
                _count_block_ngrams(blocks, n, route),
                reliable_above + 2,
            )
        summary = _build_model_summary(
            n_shards,
            n_docs,
            n_tokens,
            [
                _count_of_counts(shard_counts[n], reliable_above + 2)
                for n in ngram_lengths
            ],
        )
        for n in ngram_lengths:
            counts = shard_counts[n].select("shard", "keys", "counts")
            if n == order:
                table = counts.withColumn("backoffs", F.lit(None).cast("binary"))
            else:
                required_replies = {
                    length: replies[length] for length in ngram_lengths[: n + 1]
                }
                compute_masses = partial(
                    _context_masses, n=n + 1, summary=summary, route=route
                )
                block_masses = _apply_per_block(
                    blocks, required_replies, compute_masses, _MASSES_SCHEMA
                )
                masses = workspace.save(
                    RoutedRows(
                        workspace,
                        route,
                        block_masses,
                        freed=np.float64,
                        lower=np.float64,
                    ).arrived
                )
                table = (
                    counts.groupBy("shard")
                    .cogroup(masses.groupBy("shard"))
                    .applyInArrow(_add_backoff_weights, _MODEL_TABLE_SCHEMA)
                )
            write_table(table, f"{path}/grams-{n}")
    create_local_df(spark, [summary._asdict()], _SUMMARY_SCHEMA).write.parquet(
        f"{path}/summary"
    )
    return KatzModel(path, summary)


def score_katz(
    docs: DataFrame,
    model: KatzModel,
    block_tokens: int = BLOCK_TOKENS,
    max_fan: int = MAX_FAN_OUT,
) -> DataFrame:
    """Score each full text, backing off from unseen n-grams to the next shorter length.

    Returns one row per document: ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in
    training), ``score`` (the text's log10 probability), ``perplexity``, and ``base_score``, a baseline log10
    probability under add-one unigrams. Edge cases are handled as in ``fit_katz``, and empty input gives empty output.
    """
    spark = docs.sparkSession
    with Workspace(spark, "katz-scores") as workspace:
        blocks = workspace.save(_tokenize_into_blocks(docs, block_tokens))
        route = Route.between(blocks.count(), model.summary.n_shards, max_fan)
        replies = {}
        for n in range(model.order, 0, -1):
            lookup_requests = RoutedRows(
                workspace, route, _count_block_ngrams(blocks, n, route).drop("counts")
            )
            cogrouped = (
                model.table(spark, n)
                .groupBy("shard")
                .cogroup(lookup_requests.arrived.groupBy("shard"))
            )
            lookup_results = workspace.save(
                cogrouped.applyInArrow(_lookup_in_shard, _LOOKUP_RESULTS_SCHEMA)
            )
            replies[n] = lookup_requests.send_back(
                lookup_results, counts=np.int64, backoffs=np.float64
            )
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scores = workspace.keep(
            _apply_per_block(
                blocks, replies, partial(_score_block, summary=model.summary), schema
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Compute one row of ``ModelSummary.discounts`` from the number of n-grams seen 0, 1, ... k + 1 and more times.

    Where Katz's formula gives no ratio between 0 and 1, as on small or heavily duplicated corpora, 0.5 is subtracted
    from the count instead. Reliable counts are discounted by 0.001, so that no context gives a word zero probability.
    """
    reliable_above = len(count_of_counts) - 3
    ratios = [0.0]
    for count in range(1, reliable_above + 1):
        ratio = 0.0
        denominator = (
            count_of_counts[1]
            - (reliable_above + 1) * count_of_counts[reliable_above + 1]
        )
        if count_of_counts[count] and denominator > 0:
            turing_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            ratio = 1 - (1 - turing_ratio) * count_of_counts[1] / denominator
        ratios.append(ratio if 0 < ratio < 1 else 1 - 0.5 / count)
    return [*ratios, 0.001]


def _count_of_counts(shard_counts: DataFrame, top: int) -> list[int]:
    """Return the number of n-grams with each count. The last entry covers all counts of ``top`` or more."""
    sums = shard_counts.agg(
        *(F.sum(F.col("spectrum")[count]) for count in range(top + 1))
    ).first()
    return [value or 0 for value in sums]


def _build_model_summary(
    n_shards: int, n_docs: int, n_tokens: int, count_histograms: list[list[int]]
) -> ModelSummary:
    discounts = [good_turing_discounts(histogram) for histogram in count_histograms]
    *ratios, absolute_discount = discounts[0]
    unigram_histogram = count_histograms[0]
    n_types = sum(count_histograms[0])
    leftover_count = sum(
        unigram_histogram[count] * count * (1 - ratio)
        for count, ratio in enumerate(ratios)
    )
    leftover_count += absolute_discount * sum(unigram_histogram[len(ratios) :])
    unknown_prob = leftover_count / n_tokens / (n_types + 1) if n_tokens else 1.0
    return ModelSummary(n_shards, n_docs, n_tokens, n_types, unknown_prob, discounts)


def _tokenize_into_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_tokens = [], 0
        for batch in slice_text_batches(batches):
            words = whitespace_word_hashes(batch["text"])
            tokens = np.insert(words.values, words.offsets[1:], _END)
            buffer.append(
                (batch["doc_id"].to_numpy().copy(), words.lengths + 1, tokens)
            )
            n_buffered_tokens += len(tokens)
            if n_buffered_tokens >= block_tokens:
                yield _encode_block(*map(np.concatenate, zip(*buffer)))
                buffer, n_buffered_tokens = [], 0
        if buffer:
            yield _encode_block(*map(np.concatenate, zip(*buffer)))

    return select_id_and_text(docs).mapInArrow(build_blocks, _BLOCKS_SCHEMA)


def _encode_block(
    doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    vocabulary, token_ids = np.unique(tokens, return_inverse=True)
    return pa.record_batch(
        {
            "block": doc_ids[:1],
            "n_docs": [len(doc_ids)],
            "n_tokens": [len(tokens)],
            "doc_ids": [pack_deltas(doc_ids)],
            "lengths": [pack(lengths)],
            "vocabulary": [pack_deltas(vocabulary)],
            "tokens": [pack(token_ids.astype(np.int32))],
        }
    )


def _decode_block_tokens(block: pa.Table | pa.RecordBatch) -> Ragged:
    hashes = unpack_steps(block["vocabulary"][0], np.uint64)[
        unpack(block["tokens"][0], np.int32)
    ]
    return Ragged(
        hashes, arrays.lengths_to_offsets(unpack(block["lengths"][0], np.int64))
    )


def _lag_values(values: np.ndarray, tokens: Ragged, start_value) -> np.ndarray:
    """Return the previous token's value for each token, or ``start_value`` for the first token of a text."""
    shifted = np.roll(values, 1)
    shifted[tokens.offsets[:-1]] = start_value
    return shifted


def _ngram_keys(tokens: Ragged, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token."""
    if n == 1:
        return tokens.values
    return arrays.mix64(
        _lag_values(_ngram_keys(tokens, n - 1), tokens, _START) * GOLDEN_GAMMA
        + tokens.values
    )


def _distinct_ngrams(tokens: Ragged, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct keys and inverse indices: one per token, then one for the start context."""
    return np.unique(np.append(_ngram_keys(tokens, n), _START), return_inverse=True)


def _count_block_ngrams(blocks: DataFrame, n: int, route: Route) -> DataFrame:
    """Count each block's distinct n-grams and partition them by shard. The start context has count 0."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            keys, counts = np.unique(
                np.append(_ngram_keys(_decode_block_tokens(block), n), _START),
                return_counts=True,
            )
            counts[keys == _START] = 0
            yield route.rows(block["block"][0], keys, counts=counts)

    return blocks.mapInArrow(count_ngrams, _BLOCK_COUNTS_SCHEMA)


def _aggregate_counts(
    workspace: Workspace, route: Route, mentions: DataFrame, top: int
) -> tuple[DataFrame, DataFrame]:
    """Sum the per-block counts. Return each shard's count table and the replies with each block's n-gram totals."""
    routed = RoutedRows(workspace, route, mentions, counts=np.int64)
    totals = workspace.save(
        routed.arrived.groupBy("shard").applyInArrow(
            lambda rows: _aggregate_shard_counts(rows, top), _TOTAL_COUNTS_SCHEMA
        )
    )
    replies = totals.where("block IS NOT NULL").drop("keys", "spectrum")
    return totals.where("block IS NULL"), routed.send_back(
        replies, counts=np.int64, owned=np.bool_
    )


def _aggregate_shard_counts(mentions: pa.Table, top: int) -> pa.Table:
    """Sum a shard's counts. The first row is the shard's count table, and the others hold the totals for each block.

    Exactly one of the blocks containing an n-gram *owns* it and later counts it toward its context's backoff weight.
    """
    mentions = mentions.sort_by("block")
    block_keys = unpack_cells(mentions["keys"], np.uint64, unpack_steps)
    keys, key_indices = np.unique(block_keys.values, return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    first_occurrence = np.full(len(keys), len(key_indices))
    np.add.at(counts, key_indices, unpack_cells(mentions["counts"], np.int64).values)
    np.minimum.at(first_occurrence, key_indices, np.arange(len(key_indices)))
    owned = np.zeros(len(key_indices), bool)
    owned[first_occurrence[counts > 0]] = True
    count_of_counts = np.bincount(
        np.minimum(counts[counts > 0], top), minlength=top + 1
    )
    nulls = [None] * len(mentions)
    return pa.table(
        {
            "shard": pa.repeat(mentions["shard"][0], len(mentions) + 1),
            "block": [None, *mentions["block"].to_pylist()],
            "keys": [pack_deltas(keys), *nulls],
            "counts": [
                pack(counts),
                *map(pack, Ragged(counts[key_indices], block_keys.offsets).rows()),
            ],
            "owned": [None, *map(pack, Ragged(owned, block_keys.offsets).rows())],
            "spectrum": [count_of_counts.tolist(), *nulls],
        }
    )


def _apply_per_block(
    blocks: DataFrame, replies: dict[int, DataFrame], func, schema: str
) -> DataFrame:
    """Call ``func`` with each block and its replies, keyed by n-gram length and sorted by shard."""

    def apply_to_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("n", "ascending"), ("shard", "ascending")])
        return func(
            block,
            {
                n: rows[group_slice]
                for n, group_slice in zip(*arrays.group_slices(rows["n"].to_numpy()))
            },
        )

    all_replies = reduce(
        DataFrame.unionByName,
        (rows.withColumn("n", F.lit(n)) for n, rows in replies.items()),
    )
    return (
        blocks.groupBy("block")
        .cogroup(all_replies.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _context_counts(
    lower_order_counts: np.ndarray | None, tokens: Ragged, summary: ModelSummary
) -> np.ndarray:
    """Return each token's context count, which is the count of the (n-1)-gram ending at the previous token."""
    if lower_order_counts is None:
        return np.full(len(tokens.values), summary.n_tokens)
    return _lag_values(lower_order_counts, tokens, summary.n_docs)


def _context_masses(
    block: pa.Table,
    replies: dict[int, pa.Table],
    n: int,
    summary: ModelSummary,
    route: Route,
) -> pa.Table:
    """Sum, per context, the mass discounted from a block's owned n-grams and their words' lower-order probability."""
    tokens = _decode_block_tokens(block)

    def get_token_counts(length: int) -> np.ndarray:
        return unpack_cells(replies[length]["counts"], np.int64).values[
            _distinct_ngrams(tokens, length)[1][:-1]
        ]

    owned = unpack_cells(replies[n]["owned"], np.bool_).values
    positions = np.empty(len(owned), np.int64)
    positions[_distinct_ngrams(tokens, n)[1]] = np.arange(len(tokens.values) + 1)
    positions = positions[owned]
    counts = unpack_cells(replies[n]["counts"], np.int64).values[owned]
    lower_order_counts = get_token_counts(n - 1)
    leftover_mass = (counts - summary.discounted(n, counts)) / _context_counts(
        lower_order_counts, tokens, summary
    )[positions]
    lower_order_context_counts = _context_counts(
        get_token_counts(n - 2) if n > 2 else None, tokens, summary
    )[positions]
    lower_order_mass = (
        summary.discounted(n - 1, lower_order_counts[positions])
        / lower_order_context_counts
    )

    keys, key_indices = np.unique(
        _lag_values(_ngram_keys(tokens, n - 1), tokens, _START)[positions],
        return_inverse=True,
    )
    return pa.table(
        route.rows(
            block["block"][0],
            keys,
            freed=np.bincount(key_indices, leftover_mass),
            lower=np.bincount(key_indices, lower_order_mass),
        )
    )


def _add_backoff_weights(shard: pa.Table, masses: pa.Table) -> pa.Table:
    """Add weights that distribute each context's leftover mass over its unseen words by lower-order probability."""
    keys = unpack_steps(shard["keys"][0], np.uint64)
    key_indices = np.searchsorted(
        keys, unpack_cells(masses["keys"], np.uint64, unpack_steps).values
    )
    leftover_mass = np.bincount(
        key_indices, unpack_cells(masses["freed"], np.float64).values, len(keys)
    )
    lower_order_mass = np.bincount(
        key_indices, unpack_cells(masses["lower"], np.float64).values, len(keys)
    )
    unseen_mass = np.maximum(1 - lower_order_mass, np.finfo(np.float64).eps)
    return shard.append_column(
        "backoffs",
        [[pack(np.where(leftover_mass > 0, leftover_mass / unseen_mass, 1.0))]],
    )


def _lookup_in_shard(shard: pa.Table, questions: pa.Table) -> pa.Table:
    """Look up the keys requested by each block. An unseen n-gram has count 0 and backoff weight 1."""
    keys = unpack_cells(shard["keys"], np.uint64, unpack_steps).values
    requested_keys = unpack_cells(questions["keys"], np.uint64, unpack_steps)
    key_indices = np.searchsorted(keys, requested_keys.values)
    key_indices[np.append(keys, _START)[key_indices] != requested_keys.values] = len(
        keys
    )

    def lookup_column(column: str, default: np.generic) -> pa.Array:
        if shard[column].null_count:
            return pa.nulls(len(questions), pa.binary())
        values = np.append(unpack_cells(shard[column], type(default)).values, default)
        return pa.array(
            [
                pack(row)
                for row in Ragged(values[key_indices], requested_keys.offsets).rows()
            ],
            pa.binary(),
        )

    return pa.table(
        {
            "shard": questions["shard"],
            "block": questions["block"],
            "counts": lookup_column("counts", np.int64(0)),
            "backoffs": lookup_column("backoffs", np.float64(1)),
        }
    )


def _score_block(
    block: pa.Table, answers: dict[int, pa.Table], summary: ModelSummary
) -> pa.Table:
    tokens = _decode_block_tokens(block)
    key_indices = {n: _distinct_ngrams(tokens, n)[1].astype(np.int32) for n in answers}
    counts = {
        n: unpack_cells(answers[n]["counts"], np.int64).values[key_indices[n][:-1]]
        for n in answers
    }

    def compute_probs(n: int) -> np.ndarray:
        if n == 1:
            backoff_probs = summary.unknown
        else:
            weights = unpack_cells(answers[n - 1]["backoffs"], np.float64).values[
                key_indices[n - 1]
            ]
            backoff_probs = _lag_values(
                weights[:-1], tokens, weights[-1]
            ) * compute_probs(n - 1)
        context_counts = np.maximum(
            _context_counts(counts.get(n - 1), tokens, summary), 1
        )
        return np.where(
            counts[n] > 0,
            summary.discounted(n, counts[n]) / context_counts,
            backoff_probs,
        )

    doc_starts = tokens.offsets[:-1]
    add_one_probs = (counts[1] + 1) / (summary.n_tokens + summary.n_types + 1)
    return pa.table(
        {
            "doc_id": unpack_steps(block["doc_ids"][0], np.int64),
            "n_tokens": tokens.lengths,
            "n_known": np.add.reduceat(counts[1] > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(add_one_probs), doc_starts),
            "score": np.add.reduceat(np.log10(compute_probs(len(answers))), doc_starts),
        }
    )
