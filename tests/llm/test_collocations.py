"""Test phrase counts and scores against Python and SQL references, and check the Misra-Gries error bounds."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dipwatch.llm import collocations as module
from dipwatch.llm import misra_gries
from dipwatch.llm.arrays import (
    Ragged,
    decode_varints,
    lengths_to_offsets,
    encode_varints,
)
from dipwatch.llm.collocations import (
    collocations,
    count_phrases,
    score_phrases,
    strongest,
)
from dipwatch.llm.queries import top_collocations
from dipwatch.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, run_spec_sql, sorted_tuples


def make_corpus_df(spark, rows):
    records = [
        {"doc_id": doc_id, "lang": lang, "text": text} for doc_id, lang, text in rows
    ]
    return create_local_df(
        spark, records, "doc_id long, lang string, text string"
    ).repartition(3)


def reference_counts(rows, min_count, max_words=5):
    counts = Counter()
    for _, lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts["und" if lang is None else lang, ()] += len(words)
            for n in range(1, max_words + 1):
                ngrams = (tuple(words[i : i + n]) for i in range(len(words) - n + 1))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_scores(counts, absorbed_percent):
    absorbed = {
        (lang, phrase[start:end])
        for (lang, phrase), count in counts.items()
        for start in range(len(phrase))
        for end in range(start + 1, len(phrase) + 1)
        if end - start < len(phrase)
        and 100 * count >= absorbed_percent * counts[lang, phrase[start:end]]
    }
    for (lang, words), count in counts.items():
        if len(words) >= 2 and (lang, words) not in absorbed:
            n_tokens = counts[lang, ()]
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * n_tokens // (pair[0] * pair[1]),
            )
            yield lang, " ".join(
                words
            ), count, left, right, n_tokens, 1000 * count * n_tokens // (left * right)


@pytest.fixture(scope="module")
def rows():
    """Synthetic documents with a small vocabulary and every type of separator."""
    rng = random.Random(3)
    words = [
        "a",
        "B",
        "b",
        "new",
        "York",
        "É",
        "é",
        "가나",
        "x" * 20,
        "x" * 21,
        "no gap",
        "new york city",
    ]
    separators = [" "] * 30 + ["  ", "\t", " \t ", *".,;:!?\n\x0b\x0c\r", ". "]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(80))
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 100_000,
        *["one fixed phrase of six words"] * 40,
    ]
    return [
        (doc_id, rng.choice(["en", "en", "de", "und", None, ""]), text)
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("min_count", "max_words", "block_bytes"),
    [(4, 5, 6 << 20), (4, 5, 9000), (1, 3, 40_000)],
)
def test_frequent_phrase_counts_are_exact(
    spark, monkeypatch, rows, min_count, max_words, block_bytes
):
    monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(module, "SHARD_BYTES_PER_COUNT", block_bytes // 3)
    expected = reference_counts(rows, min_count, max_words)
    actual = count_phrases(make_corpus_df(spark, rows), min_count, max_words)
    assert sorted_tuples(actual) == sorted(
        (lang, " ".join(words), len(words), n) for (lang, words), n in expected.items()
    )


def test_keeps_phrase_at_min_count_when_rare_in_every_block(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 8000)
    noise = [" ".join(f"w{doc_id}x{i}" for i in range(300)) for doc_id in range(60)]
    phrases = ["just enough"] * 30 + ["one short"] * 29 + [""]
    texts = [
        (doc_id, "en", f"{noise[doc_id]}. {phrase}")
        for doc_id, phrase in enumerate(phrases)
    ]
    assert sorted_tuples(
        collocations(make_corpus_df(spark, texts), min_count=30), "phrase", "a"
    ) == [("just enough", 30)]


@pytest.mark.parametrize("percent", [100, 60])
def test_scores_and_ranks_match_reference(spark, rows, percent):
    expected = sorted(
        reference_scores(reference_counts(rows, 5), percent),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    )
    scored = collocations(
        make_corpus_df(spark, rows), min_count=5, absorbed_percent=percent
    )
    assert sorted_tuples(scored) == sorted(expected)
    expected_top = [
        (lang, rank, *row[1:])
        for lang in {row[0] for row in expected}
        for rank, row in enumerate(
            [row for row in expected if row[0] == lang][:25], start=1
        )
    ]
    assert sorted_tuples(strongest(scored, 25)) == sorted(expected_top)


def test_scoring_avoids_int64_overflow_and_breaks_ties_by_first_split(spark):
    n_tokens, base = 9 * 10**14 + 1, 3 * 10**12
    counts = {
        "": n_tokens,
        "a": base + 1,
        "b": base + 7,
        "c": base + 2,
        "a b": base - 2,
        "b c": base - 1,
        "a b c": base - 5,
    }
    records = [
        {"lang": "en", "phrase": phrase, "n_words": len(phrase.split()), "count": count}
        for phrase, count in counts.items()
    ]
    scored = score_phrases(
        create_local_df(
            spark, records, "lang string, phrase string, n_words int, count long"
        )
    )
    expected = sorted(
        reference_scores(
            {("en", tuple(phrase.split())): count for phrase, count in counts.items()},
            100,
        )
    )
    assert sorted_tuples(scored) == expected
    assert expected[1][1:5] == ("a b c", base - 5, base + 1, base - 1)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "en", "a b"),
        (1, "en", "a b"),
        (2, "en", "A  b"),
        (None, "en", "a b"),
        (3, None, None),
        (4, "en", ""),
    ]
    docs = make_corpus_df(spark, rows).select(
        "*", *(F.lit(1).alias(name) for name in ("block", "seed", "count", "a", "a.b"))
    )
    assert sorted_tuples(collocations(docs, min_count=2)) == [
        ("en", "a b", 2, 2, 2, 4, 2000)
    ]
    assert strongest(collocations(docs.limit(0)), 10).collect() == []
    assert count_phrases(docs.where("doc_id > 2"), min_count=1).collect() == []


def test_top_collocations_matches_spec_sql(spark, sample_dir):
    expected = run_spec_sql(sample_dir, "top_collocations")
    assert len(expected) > 10
    assert_same_rows(top_collocations(spark, sample_dir), expected)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), max_size=8),
    st.integers(1, 8),
    st.integers(0, 8),
)
def test_merged_summaries_satisfy_error_bounds(batches, capacity, split):
    arrays = [np.array(batch, np.uint32) for batch in batches]
    partial_summaries = (
        misra_gries.summarize(group, capacity)
        for group in (arrays[:split], arrays[split:])
    )
    summary = misra_gries.merge(*partial_summaries, capacity)
    true_counts = Counter(item for batch in batches for item in batch)
    estimates = dict(zip(summary.items.tolist(), summary.counts.tolist()))
    assert len(estimates) <= capacity and summary.error <= true_counts.total() / (
        capacity + 1
    )
    assert all(
        0 <= count - estimates.get(item, 0) <= summary.error
        for item, count in true_counts.items()
    )
    threshold = true_counts.total() // capacity + 1
    assert set(summary.survivors(threshold).tolist()) >= {
        item for item, count in true_counts.items() if count >= threshold
    }


def test_undersized_summary_raises_error():
    with pytest.raises(ValueError, match="may have lost"):
        misra_gries.summarize(
            [np.arange(9, dtype=np.uint32)] * 3, capacity=2
        ).survivors(3)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), max_size=6).map(
            sorted
        ),
        max_size=5,
    )
)
def test_varints_round_trip(numbers):
    rows = Ragged(
        np.array(sum(numbers, []), np.uint32),
        lengths_to_offsets([len(row) for row in numbers]),
    )
    assert [
        row.tolist() for row in decode_varints(encode_varints(rows)).rows()
    ] == numbers
