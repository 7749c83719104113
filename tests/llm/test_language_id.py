"""Tests for language identification on held-out documents and edge-case texts."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dipwatch.llm import language_id, stages
from dipwatch.llm.language_id import (
    FAMILIES,
    LanguageModel,
    _split_into_snippets,
    fit_language_model,
    predict_languages,
)
from dipwatch.llm.queries import document_languages, read_table
from tests.llm.corpora import collect_by_id, make_docs_df


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs, docs_per_language=100)


def test_held_out_accuracy(spark, sample_dir, docs):
    held_out = (
        document_languages(spark, sample_dir)
        .where("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(held_out) > 250
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.99
    assert all(0 <= row.score <= 1 for row in held_out)
    assert min(row.score for row in held_out if row.n_chars > 300) > 0.6


def test_related_languages_share_a_family(model):
    assert model.families == [["de", "en"], ["es", "fr"]]
    assert len(model.weights) == 3


def test_fit_is_independent_of_partitioning(docs, model):
    assert np.array_equal(
        fit_language_model(docs.repartition(5), docs_per_language=100).weights,
        model.weights,
    )


def test_pairwise_voting_in_three_language_family(docs):
    multiclass_model = fit_language_model(
        docs.where("doc_id % 2 = 0"), families={"three": ("de", "es", "fr")}
    )
    assert multiclass_model.families == [["de", "es", "fr"], ["en"]]
    held_out_df = docs.where("doc_id % 2 = 1")
    rows = (
        predict_languages(held_out_df, multiclass_model)
        .join(held_out_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99


def test_classifies_each_document_independently_on_full_text(spark, docs, model):
    french, german = (
        docs.where(f"lang = '{lang}' AND n_chars > 1000").first().text
        for lang in ("fr", "de")
    )
    texts = {
        1: french + german * 300,
        2: "a",
        3: None,
        4: "",
        5: "12 + 7 — ½ €",
        6: "a",
        7: "한국어 문장입니다 " * 50,
    }
    result = collect_by_id(predict_languages(make_docs_df(spark, texts, 1), model))
    assert result[1]["lang_pred"] == "de"
    assert result[2] | {"doc_id": 6} == result[6]
    assert [
        (result[doc_id]["lang_pred"], result[doc_id]["score"]) for doc_id in (3, 4, 5)
    ] == [("und", 0.0)] * 3
    assert result[7]["lang_pred"] != "und"
    assert result[7]["score"] < 0.6


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_fewer_than_two_languages_need_no_classifier(spark, lang, expected):
    docs = make_docs_df(spark, {1: "some words"}).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    assert predict_languages(docs, fit_language_model(docs)).first()[1:] == expected


def make_long_text_pair(spark, separator):
    """Build two synthetic documents with different language labels whose texts differ only in the last words."""
    texts = {
        1: separator.join(["mama"] * 3000 + ["kuku"] * 20),
        2: separator.join(["mama"] * 3000 + ["zizi"] * 20),
    }
    return make_docs_df(spark, texts).withColumn(
        "lang", F.expr("IF(doc_id = 1, 'ja', 'zh')")
    )


@pytest.mark.parametrize("gap", [" ", ""])
def test_rare_language_is_trained_on_full_texts(spark, gap):
    model = fit_language_model(make_long_text_pair(spark, gap))
    result = collect_by_id(
        predict_languages(
            make_docs_df(spark, {1: gap.join(["kuku"] * 9), 2: gap.join(["zizi"] * 9)}),
            model,
        )
    )
    assert [result[doc_id]["lang_pred"] for doc_id in (1, 2)] == ["ja", "zh"]
    assert all(row["score"] > 0.8 for row in result.values())


def test_uniformly_downsamples_only_languages_over_budget(spark):
    texts = {
        doc_id: " ".join(f"w{i}" for i in range(n_words))
        for doc_id, n_words in ((1, 9000), (2, 60_000))
    }
    snippets = _split_into_snippets(
        make_docs_df(spark, texts).withColumn("lang", F.col("doc_id")), 20_000
    ).collect()
    unsampled, downsampled = (
        [int(w[1:]) for row in snippets if row.lang == lang for w in row.text.split()]
        for lang in texts
    )
    assert sorted(unsampled) == list(range(9000))
    assert np.bincount(np.array(downsampled) // 30_000).tolist() == pytest.approx(
        [10_000, 10_000], rel=0.15
    )


def test_distinguishes_100_languages(spark):
    rng = random.Random(1)
    known_langs = [lang for members in FAMILIES.values() for lang in members]
    langs = known_langs + [f"x{i}" for i in range(100 - len(known_langs))]
    # Generate a separate set of syllables for each language.
    syllables = [
        ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(8)]
        for _ in langs
    ]
    texts = {
        n: " ".join("".join(rng.choices(syllables[n % 100], k=2)) for _ in range(51))
        for n in range(200)
    }
    docs = make_docs_df(spark, texts).withColumn(
        "lang", F.get(F.lit(langs), (F.col("doc_id") % 100).cast("int"))
    )
    model = fit_language_model(docs.where("doc_id < 100"))
    assert model.steps[0].shape[1] == len(model.families) == 64
    result = collect_by_id(predict_languages(docs.where("doc_id >= 100"), model))
    assert [result[doc_id]["lang_pred"] for doc_id in range(100, 200)] == langs


def reference_prediction(model, text):
    data = f" {' '.join(re.findall('[a-zé]+', text.lower()))} ".encode()
    ngrams = [data[i : i + n] for n in (1, 2, 3, 4) for i in range(len(data) - n + 1)]
    features = [
        int.from_bytes(ngram, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 47
        for ngram in ngrams
        if ngram != b" "
    ]
    scale = max(math.sqrt(4 * len(data)), len(data) / 4)
    family_scores, *pairwise_margins = (
        [sum(float(w[f]) for f in features if f) / scale for w in step.T]
        for step in model.steps
    )
    family = family_scores.index(max(family_scores))
    margins = {lang: [] for lang in model.families[family]}
    for (first, second), margin in zip(
        combinations(margins, 2), pairwise_margins[family]
    ):
        margins[first].append(margin)
        margins[second].append(-margin)
    lang = max(
        margins,
        key=lambda candidate: (
            sum(margin > 0 for margin in margins[candidate]),
            sum(margins[candidate]),
        ),
    )
    winning_margins = (
        (max(family_scores) - sorted(family_scores)[-2]) / 2,
        min(margins[lang], default=math.inf),
    )
    return lang, math.prod(
        (1 + math.tanh(2 * winning_margin)) / 2 for winning_margin in winning_margins
    )


@pytest.mark.parametrize("spread", [1, 0], ids=["random", "all tied"])
def test_features_margins_and_votes_match_reference(spread):
    rng = np.random.default_rng(2)
    families = [["a", "b", "c", "d"], ["e"], ["f", "g"]]
    steps = [
        spread * rng.standard_normal((1 << 17, n_classifiers), np.float32)
        for n_classifiers in (3, 6, 0, 1)
    ]
    texts = [
        "x" + "".join(rng.choice(list("abcDé 1."), size)) for size in range(0, 300, 3)
    ]
    model = LanguageModel(families, steps)
    langs, scores = language_id._classify_vectors(
        model, language_id._vectorize_texts(pa.array(texts))
    )
    expected = [reference_prediction(model, text) for text in texts]
    assert list(langs) == [lang for lang, _ in expected]
    assert list(scores) == pytest.approx([score for _, score in expected], abs=1e-5)


def test_unlabelled_documents_are_filtered_only_with_a_saved_model(
    spark, docs, model, tmp_path, caplog
):
    unlabelled_df = docs.withColumn("lang", F.lit(None).cast("string"))
    data_dir = str(tmp_path)
    assert (
        stages.keep_identified_languages(spark, unlabelled_df, data_dir).count()
        == docs.where(language_id.has_letter()).count()
    )
    assert "languages are not checked" in caplog.text
    zero_weight_model = LanguageModel(
        model.families, [0 * step for step in model.steps]
    )
    language_id.model_to_table(spark, zero_weight_model).write.parquet(
        f"{data_dir}/language_model.parquet"
    )
    assert stages.keep_identified_languages(spark, unlabelled_df, data_dir).isEmpty()
    reloaded = language_id.load_model(language_id.model_to_table(spark, model))
    assert reloaded.families == model.families and np.array_equal(
        reloaded.weights, model.weights
    )
