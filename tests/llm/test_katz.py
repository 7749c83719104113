"""Test the sharded Katz backoff model against a recursive, in-memory reference implementation."""

import math
import random
from collections import Counter
from functools import cache

import pytest

from dipwatch.llm.katz import KatzModel, fit_katz, good_turing_discounts, score_katz
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_random_ids,
)


def grams(text: str | None, n: int) -> list[tuple]:
    tokens = ["start"] * (n - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def reference_katz(texts, order):
    """Return n-gram counts and a probability function that computes backoff weights over the full vocabulary."""
    counts = Counter(
        ngram for text in texts for n in range(1, order + 1) for ngram in grams(text, n)
    )
    vocabulary = [ngram[0] for ngram in counts if len(ngram) == 1] + ["unknown"]
    count_of_counts = Counter(
        (len(ngram), min(count, 7)) for ngram, count in counts.items()
    )
    discounts = {
        n: good_turing_discounts([count_of_counts[n, count] for count in range(8)])
        for n in range(1, order + 1)
    }

    @cache
    def get_distribution(context: tuple) -> dict:
        seen = {
            word: counts[*context, word]
            for word in vocabulary
            if counts[*context, word]
        }
        *ratios, absolute_discount = discounts[len(context) + 1]
        seen_probs = {
            word: (c * ratios[c] if c <= 5 else c - absolute_discount)
            / sum(seen.values())
            for word, c in seen.items()
        }
        lower_order_probs = (
            get_distribution(context[1:]) if context else {"unknown": 1.0}
        )
        unseen_probs = {
            word: probability
            for word, probability in lower_order_probs.items()
            if word not in seen
        }
        backoff_weight = (1 - sum(seen_probs.values())) / sum(unseen_probs.values())
        return seen_probs | {
            word: backoff_weight * probability
            for word, probability in unseen_probs.items()
        }

    def get_probability(ngram: tuple) -> float:
        next_word_probs = get_distribution(ngram[:-1])
        return (
            next_word_probs[ngram[-1]]
            if counts[ngram[-1:]]
            else next_word_probs["unknown"] / len(vocabulary)
        )

    return counts, get_probability


def make_zipf_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"W{rank}" + "o" * (rank % 19) for rank in range(1, 600)]
    weights = [1 / rank for rank in range(1, 600)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 30)))
        for _ in range(n)
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference(spark, order):
    train_texts = assign_random_ids(
        [*make_zipf_texts(1, 80), *EDGE_CASE_TEXTS[:6], *["again and again"] * 9]
    )
    texts = assign_random_ids(
        [*train_texts.values(), *make_zipf_texts(2, 20), *EDGE_CASE_TEXTS]
    )
    counts, get_probability = reference_katz(train_texts.values(), order)
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    model = fit_katz(make_docs_df(spark, train_texts), order=order, block_tokens=300)
    result = collect_by_id(score_katz(make_docs_df(spark, texts, 4), model))

    assert (model.summary.n_tokens, model.summary.n_types) == (
        sum(unigram_counts),
        len(unigram_counts),
    )
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        token_counts = [counts[ngram] for ngram in grams(texts[doc_id], 1)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        laplace_score = sum(
            math.log10((count + 1) / (sum(unigram_counts) + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(laplace_score)
        assert row["score"] == pytest.approx(
            sum(
                math.log10(get_probability(ngram))
                for ngram in grams(texts[doc_id], order)
            )
        )


def test_scores_match_reference_with_limited_fan_out(spark):
    train_texts = assign_random_ids(
        [*make_zipf_texts(4, 90), *EDGE_CASE_TEXTS[:6], *["the same old song"] * 45]
    )
    texts = assign_random_ids(
        [*train_texts.values(), *make_zipf_texts(5, 20), *EDGE_CASE_TEXTS]
    )
    _, get_probability = reference_katz(train_texts.values(), 2)

    model = fit_katz(make_docs_df(spark, train_texts, 8), block_tokens=300, max_fan=4)
    result = collect_by_id(score_katz(make_docs_df(spark, texts, 7), model, max_fan=3))

    expected = {
        doc_id: sum(math.log10(get_probability(ngram)) for ngram in grams(text, 2))
        for doc_id, text in texts.items()
    }
    assert {doc_id: row["score"] for doc_id, row in result.items()} == pytest.approx(
        expected
    )


def test_good_turing_discounts_match_worked_example():
    # The Katz correction for counts above 2 is 3 * 10 / 100 singletons = 0.3, so the denominator is 0.7.
    _, d1, d2, _ = good_turing_discounts([0, 100, 30, 10, 55])
    assert (d1, d2) == pytest.approx(((0.6 - 0.3) / 0.7, (0.5 - 0.3) / 0.7))
    assert 100 * (1 - d1) + 2 * 30 * (1 - d2) == pytest.approx(100)


def test_invalid_discount_ratio_falls_back_to_subtracting_one_half():
    assert good_turing_discounts([0, 3, 30, 10, 55]) == [0.0, 0.5, 0.75, 0.001]


def test_loaded_model_gives_lower_perplexity_to_training_word_order(spark, out):
    fit_katz(
        make_docs_df(
            spark,
            assign_random_ids(["the cat sat on the mat"] * 3 + make_zipf_texts(3, 20)),
        ),
        out,
    )
    texts = {1: "the cat sat on the mat", 2: "mat the on sat cat the"}
    result = collect_by_id(
        score_katz(make_docs_df(spark, texts), KatzModel.load(spark, out))
    )
    assert result[1]["base_score"] == pytest.approx(result[2]["base_score"])
    assert 10 * result[1]["perplexity"] < result[2]["perplexity"]


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    row = collect_by_id(
        score_katz(make_docs_df(spark, {1: "a b"}), fit_katz(make_docs_df(spark, {})))
    )[1]
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0.0,
        0.0,
    )
