"""Tests for token ids against the reference tokenizer, and for packing against size bounds and best-fit decreasing."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dipwatch.errors import MissingInputError
from dipwatch.llm import packing, queries, tokens
from dipwatch.llm.packing import assemble_sequences, pack_pieces, plan_sequences
from dipwatch.llm.tokens import (
    CachedWordEncoder,
    encoder,
    tokenize_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, assign_random_ids
from tests.support import read_table, records, sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *"aAzZéÉßİΣς's.,!?-1½가中 \t\n\x0b\x0c\r\x00\x1c\x85\xa0́ 　🎮",
    *("'re", "don't", "<|endoftext|>", "<|ENDOFTEXT|>", "...", "word", "가"),
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(path):
    return encoder(Path(path).read_text(encoding="utf-8"))


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(gaps, length)
        insort(
            gaps,
            (gaps.pop(best_fit_index) if best_fit_index < len(gaps) else capacity)
            - length,
        )
    return len(gaps)


def n_sequences(counts, capacity):
    """Assert that the plan places every piece exactly once within capacity, and return its sequence count."""
    patterns = plan_sequences(counts, capacity)
    placed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.n_sequences > 0
            and 0 <= pattern.gap == capacity - sum(pattern.lengths) < capacity
        )
        for length in pattern.lengths:
            placed_counts[length] += pattern.n_sequences
    assert placed_counts == counts
    return sum(pattern.n_sequences for pattern in patterns)


def check_sequence_lengths(rows, capacity):
    """Assert that pieces are contiguous from offset 0 and within capacity, and return each sequence's token count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return list(end_offsets.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, plain_ids, texts):
    assert isinstance(encode, CachedWordEncoder)
    assert [row.tolist() for row in encode(pa.array(texts)).rows()] == [
        plain_ids(text) for text in texts
    ]


def test_encoding_is_correct_after_word_cache_reset(encode, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 2)
    for text in ("one two three", "two four one", "five"):
        assert encode(pa.array([text])).values.tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    byte_bpe_path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\nand lines. "
    actual = encoder(Path(byte_bpe_path).read_text(encoding="utf-8"))(pa.array([text]))
    assert (
        actual.values.tolist()
        == Tokenizer.from_file(byte_bpe_path).encode(text, add_special_tokens=False).ids
    )


def test_missing_tokenizer_error_includes_filename(tmp_path):
    with pytest.raises(MissingInputError, match="word_bpe_49k.json"):
        resolve_tokenizer_path(queries.TOKENIZER, str(tmp_path))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=14), st.data())
def test_subset_sum_index_matches_remaining_pieces(lengths, data):
    inventory = packing._PieceInventory(Counter(lengths), 20)
    for _ in range(data.draw(st.integers(0, len(lengths)))):
        inventory.change(lengths.pop(), -1)
    for size in (1, 2, 3):
        sums = {sum(subset) for subset in combinations(lengths, size)}
        assert set(np.flatnonzero(inventory._ways[size]).tolist()) == {
            total for total in sums if total <= 20
        }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 30), st.integers(1, 9) | st.just(10**12), max_size=12
    )
)
def test_plan_places_every_piece_and_leaves_no_mergeable_sequences(counts):
    n_sequences(Counter(counts), 30)
    assert (
        sum(
            pattern.n_sequences
            for pattern in plan_sequences(counts, 30)
            if pattern.gap >= 15
        )
        <= 1
    )


@pytest.mark.parametrize(
    "lengths",
    [[40, 38, 36, 33, 29, 24], [12, 12, 11, 11, 11, 10, 10, 9]],
    ids=["pair", "triple"],
)
def test_exact_complements_save_a_sequence_over_best_fit_decreasing(lengths):
    capacity = sum(lengths) // 2
    assert (
        n_sequences(Counter(lengths), capacity),
        best_fit_decreasing(lengths, capacity),
    ) == (2, 3)


def test_lengths_that_divide_capacity_still_fill_existing_gaps():
    assert n_sequences(Counter({3000: 10**9, 1024: 10**9}), 4096) == 10**9


@pytest.mark.parametrize("typical", [40, 600, 1500])
def test_plan_is_no_worse_than_best_fit_decreasing_on_realistic_lengths(typical):
    rng = random.Random(typical)
    lengths = [
        int(typical * rng.lognormvariate(0, 1)) % 4096 + 1 for _ in range(20_000)
    ] + [typical + 1] * 10_000
    assert n_sequences(Counter(lengths), 4096) <= best_fit_decreasing(lengths, 4096)


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(0)
    counts = Counter(
        {length: rng.randrange(1, 10**12 // length) for length in range(1, 1025)}
    )
    assert len(plan_sequences(counts, 1024)) < 3 * 1024
    assert (
        n_sequences(counts, 1024)
        < 1.0001 * sum(length * n for length, n in counts.items()) / 1024
    )


def test_documents_round_trip_through_packed_sequences(spark, path, plain_ids):
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            "a " * 15,
            "a " * 16,
            "a " * 31,
            "long text. " * 3000,
            *["the same words"] * 60,
        ]
    )
    packed_df = pack_pieces(
        tokenize_pieces(make_docs_df(spark, texts), path, 16, end_id=1), 16
    )
    check_sequence_lengths(records(packed_df), 16)
    pieces = defaultdict(dict)
    for sequence in records(assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) == sequence["length"]
        for piece in sequence["pieces"]:
            pieces[piece["doc_id"]][piece["piece"]] = ids[
                piece["offset"] : piece["offset"] + piece["length"]
            ]
    for doc_id, text in texts.items():
        ids = [*plain_ids(text), 1]
        assert pieces[doc_id] == {
            offset // 16: ids[offset : offset + 16] for offset in range(0, len(ids), 16)
        }


def test_packing_is_order_independent_with_skew_duplicates_and_conflicting_columns(
    spark,
):
    pieces = (
        spark.range(9000)
        .selectExpr(
            "IF(id < 8990, id, NULL) AS doc_id",
            "0 AS piece",
            "IF(id % 3 = 0 OR id >= 8990, 7, id % 64 + 1) AS length",
        )
        .select(
            "*",
            *(
                F.lit("x").alias(name)
                for name in ("offset", "lane", "row", "slot", "count", "a.b")
            ),
        )
    )
    packed_df = pack_pieces(pieces, 64)
    assert packed_df.columns == [
        *pieces.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    assert sorted_tuples(packed_df.drop("sequence_id", "offset")) == sorted_tuples(
        pieces.drop("offset")
    )
    check_sequence_lengths(records(packed_df), 64)
    assert sorted_tuples(pack_pieces(pieces.repartition(5), 64)) == sorted_tuples(
        packed_df
    )


@pytest.mark.parametrize("length", ["NULL", "0", "65"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(
            spark.range(2).selectExpr(
                "id AS doc_id", "0 AS piece", f"int({length}) AS length"
            ),
            64,
        )


def test_packs_realistic_documents(spark, tiny_dir, plain_ids):
    expected = []
    for doc in read_table(tiny_dir, "documents"):
        ids = np.array([*plain_ids(doc["text"]), 1], "<u4")
        pieces = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc["doc_id"], offset // 4096, offset, len(piece), zlib.crc32(piece))
            for offset, piece in pieces.items()
        ]
    rows = records(queries.packed_pieces(spark, tiny_dir))
    assert sorted_tuples(
        rows, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    sizes = check_sequence_lengths(rows, 4096)
    assert len(sizes) <= -(-sum(sizes) // 4096) + 1
    assert sorted_tuples(
        queries.training_sequences(spark, tiny_dir), "length"
    ) == sorted((size,) for size in sizes)
