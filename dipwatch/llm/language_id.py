"""Two-step language identification: predict the family, then run one-vs-one linear SVMs among its languages.

The family is predicted by one-vs-rest classifiers. The model therefore grows linearly with the number of families,
and each text is scored only by the family classifiers and by the classifiers within its predicted family.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.llm.arrays import GOLDEN_GAMMA, Ragged, run_start_mask
from dipwatch.llm.tables import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
)
from dipwatch.llm.text import (
    collapse_gaps,
    sliding_uint64,
    keep_first_bytes,
    is_letter,
    text_bytes,
    slice_text_batches,
)
from dipwatch.runtime import create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language forms its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 17
_NGRAM_SIZES = (1, 2, 3, 4)
_SNIPPET_WORDS = (1, 2, 3, 5, 8, 32)
# A word and its trailing space. Words are capped at 20 characters so that scripts without spaces are split too.
_WORD_PATTERN = r"[^\x20\x09-\x0D]{1,20}[\x20\x09-\x0D]?"
_EPOCHS = 6
# Each class of a binary classifier trains on at most this many languages' worth of words. More languages share it.
_LANGUAGES_PER_SIDE = 4

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """The languages of each family and the classifier weights of the ``steps``: across families, then within each.

    A step has one 512 KiB weight column per classifier, in the order of ``_classifier_label_splits``, so the size of
    a model depends only on its languages.
    """

    families: Sequence[Sequence[str]]
    steps: Sequence[np.ndarray]

    @property
    def weights(self) -> np.ndarray:
        """The weight matrix, with one row per classifier."""
        return np.hstack(self.steps).T


def model_to_table(spark: SparkSession, model: LanguageModel) -> DataFrame:
    """Serialize a model to a DataFrame with one row per step."""
    rows = [
        {"step": step, "languages": languages, "weights": weights.tobytes()}
        for step, (languages, weights) in enumerate(
            zip([[], *model.families], model.steps, strict=True)
        )
    ]
    return create_local_df(
        spark, rows, "step int, languages array<string>, weights binary"
    )


def load_model(table: DataFrame) -> LanguageModel:
    """Deserialize a model from the output of ``model_to_table``."""
    rows = sorted(table.collect(), key=lambda row: row.step)
    steps = [
        np.frombuffer(row.weights, np.float32).reshape(1 << _FEATURE_BITS, -1)
        for row in rows
    ]
    return LanguageModel([row.languages for row in rows[1:]], steps)


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    docs_per_language: int = 2000,
    cost: float = 0.5,
    words_per_language: int = 200_000,
) -> LanguageModel:
    """Fit the classifiers on ``text`` and ``lang``, one per task.

    At most ``docs_per_language`` documents per language are sampled by a hash of their ids. Each is split in full
    into snippets of 1 to 32 words, because short texts are the hardest to classify. A language with up to
    ``words_per_language`` words trains on all its snippets. A larger one is uniformly downsampled to about that many
    words, since a classifier's examples must fit in one task. For the same reason, the languages in one class of a
    classifier share a budget of four times that many words. ``cost`` is the SVM regularization parameter C.

    Any number of languages is supported. Rows without a language or a letter are skipped; if none remain, the model
    predicts ``und`` for every text. Ids are handled as in ``deduplicate_by_id``, and other columns are ignored.
    """
    spark = docs.sparkSession
    labelled = deduplicate_by_id(docs.select("doc_id", "text", "lang")).where(
        F.col("lang").isNotNull() & has_letter()
    )
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    langs_by_family = defaultdict(list)
    for lang in sorted(doc_counts):
        langs_by_family[family_by_lang.get(lang, (lang,))].append(lang)
    label_splits = _classifier_label_splits(list(langs_by_family.values()))
    steps = [
        np.zeros((1 << _FEATURE_BITS, len(step_splits)), np.float32)
        for step_splits in label_splits
    ]
    label_rows = [
        {
            "step": step,
            "machine": classifier,
            "lang": lang,
            "sign": sign,
            "part": _LANGUAGES_PER_SIDE / len(members),
        }
        for step, step_splits in enumerate(label_splits)
        for classifier, label_split in enumerate(step_splits)
        for sign, members in zip((1, -1), label_split)
        for lang in members
    ]
    if label_rows:
        labels = create_local_df(
            spark,
            label_rows,
            "step int, machine int, lang string, sign int, part double",
        )
        snippets = _split_into_snippets(
            _sample_per_language(labelled, doc_counts, docs_per_language),
            words_per_language,
        )
        examples = snippets.join(
            broadcast_if_small(labels, F.octet_length("lang")), "lang"
        ).where("draw <= part")
        fitted = examples.groupBy("step", "machine").applyInArrow(
            lambda rows: _fit_linear_svm(rows, cost),
            "step int, machine int, weights binary",
        )
        for step, classifier, weight_bytes in fitted.collect():
            steps[step][:, classifier] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(list(langs_by_family.values()), steps)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its ``text`` alone, without truncation.

    Returns one row per document: ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1, which increases with the
    smallest margin at each of the two steps; a zero margin at a step halves it. Ties between families go to the one
    with the smallest code. Tied votes within a family are broken by the larger sum of margins, then by the smaller
    code. A null text, or one without a letter, is ``und`` with score 0. Ids are handled as in ``deduplicate_by_id``,
    other columns are ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.families, model.steps)
    )

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            langs, scores = _classify_vectors(
                LanguageModel(*broadcast_model.value), _vectorize_texts(batch["text"])
            )
            contains_letter = batch["readable"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(
                        np.where(contains_letter, langs, UNDETERMINED), pa.string()
                    ),
                    "score": np.where(contains_letter, scores, 0.0),
                }
            )

    texts = select_id_and_text(docs).withColumn("readable", has_letter())
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def has_letter() -> Column:
    """Return whether ``text`` contains at least one Unicode letter."""
    return F.col("text").rlike(r"\p{L}")


def _classifier_label_splits(
    families: Sequence[Sequence[str]],
) -> list[list[tuple[Sequence[str], Sequence[str]]]]:
    """Return each classifier's positive and negative languages by step: one-vs-rest by family, then one-vs-one in each.

    Two families need only one classifier, since the second would mirror the first.
    """
    one_vs_rest = [
        (family, [lang for other in families if other is not family for lang in other])
        for family in families
    ]
    one_vs_one = (
        list(combinations([[lang] for lang in members], 2)) for members in families
    )
    return [one_vs_rest if len(one_vs_rest) > 2 else one_vs_rest[:-1], *one_vs_one]


def _sample_per_language(
    labelled: DataFrame, doc_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents per language, prefiltering to about twice that so that few rows are ranked."""
    fraction_rows = [
        {"lang": lang, "share": (2 * limit + 20) / n_docs}
        for lang, n_docs in doc_counts.items()
    ]
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    fractions = F.broadcast(
        create_local_df(
            labelled.sparkSession, fraction_rows, "lang string, share double"
        )
    )
    prefiltered = labelled.join(fractions, "lang").where(sample_key < F.col("share"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(sample_key, "doc_id")
    )
    return prefiltered.withColumn("place", row_number).where(F.col("place") <= limit)


def _split_into_snippets(docs: DataFrame, words_per_language: int) -> DataFrame:
    """Split texts into snippets, cycling through the snippet lengths, and sample them uniformly within each language.

    Filtering on ``draw <= fraction`` keeps about that fraction of ``words_per_language``.
    """

    def slice_snippet_cycle(start: Column) -> Column:
        spans = zip(accumulate(_SNIPPET_WORDS, initial=0), _SNIPPET_WORDS)
        return F.array(
            *(
                F.array_join(F.slice("words", start + offset, n_words), "")
                for offset, n_words in spans
            )
        )

    fraction = words_per_language / F.sum(
        F.regexp_count("text", F.lit(_WORD_PATTERN))
    ).over(Window.partitionBy("lang"))
    tokenized = docs.withColumn("share", fraction).withColumn(
        "words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    )
    cycle_starts = F.sequence(F.lit(1), F.size("words"), F.lit(sum(_SNIPPET_WORDS)))
    snippets = F.posexplode(
        F.flatten(F.transform(cycle_starts, slice_snippet_cycle))
    ).alias("number", "text")
    sample_key = (F.xxhash64("doc_id", "number") / 2.0**64 + 0.5) / F.col("share")
    candidates = tokenized.select("lang", "doc_id", "share", snippets).select(
        "lang", "text", sample_key.alias("draw")
    )
    return candidates.where((F.col("draw") <= 1) & has_letter())


def _normalize_text(column: pa.Array) -> Ragged:
    """Lowercase each text, pad it with a space at both ends, and collapse each run of non-letters to one space."""
    texts = text_bytes(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(column).cast(pa.string()), "", " "
        )
    )
    return collapse_gaps(texts, ~is_letter(texts.values))


def _hash_ngram_features(texts: Ragged) -> Iterator[np.ndarray]:
    """Yield the hashed byte n-gram at each position, for each size. Feature 0 means no n-gram and has no weight."""
    byte_windows = sliding_uint64(texts.values)
    for n in _NGRAM_SIZES:
        features = keep_first_bytes(byte_windows, n)
        features *= GOLDEN_GAMMA
        features >>= np.uint64(64 - _FEATURE_BITS)
        for from_end in range(1, n):
            features[np.maximum(texts.offsets[1:] - from_end, 0)] = 0
        if n == 1:
            features *= texts.values != ord(" ")
        yield features.view(np.int64)


def _length_norms(texts: Ragged) -> np.ndarray:
    """Return the divisor for each text's counts, chosen so that margins grow up to about ten words and then plateau."""
    n_grams = len(_NGRAM_SIZES) * texts.lengths
    return np.maximum(np.sqrt(n_grams), n_grams / 16)


def _vectorize_texts(column: pa.Array) -> list[_SparseVector]:
    """Convert each text to a sparse vector of feature indices and length-normalized counts."""
    texts = _normalize_text(column)
    key_dtype = np.min_scalar_type(len(column) << _FEATURE_BITS)
    row_prefixes = np.arange(len(column) + 1, dtype=key_dtype) << _FEATURE_BITS
    prefix_per_byte = np.repeat(row_prefixes[:-1], texts.lengths)
    keys = np.concatenate(
        [
            prefix_per_byte | features.astype(key_dtype)
            for features in _hash_ngram_features(texts)
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    offsets = np.searchsorted(keys, row_prefixes)
    features = (keys & (1 << _FEATURE_BITS) - 1).astype(np.int32)
    values = (counts / np.repeat(_length_norms(texts), np.diff(offsets))).astype(
        np.float32
    ) * (features > 0)
    return list(zip(Ragged(features, offsets).rows(), Ragged(values, offsets).rows()))


def _compute_margins(
    weights: np.ndarray, vectors: Sequence[_SparseVector]
) -> np.ndarray:
    """Return one step's margins, with a row per text and a column per classifier."""
    return np.array(
        [
            np.einsum("f,fm", values, weights.take(features, axis=0))
            for features, values in vectors
        ],
        float,
    )


def _fit_linear_svm(rows: pa.Table, cost: float) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rows = rows.sort_by([("lang", "ascending"), ("text", "ascending")])
    vectors = [
        vector
        for batch in slice_text_batches(rows.to_batches())
        for vector in _vectorize_texts(batch["text"])
    ]
    labels = rows["sign"].to_pylist()
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(rows)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(rows)).tolist():
            (features, values), label, dual = vectors[i], labels[i], duals[i]
            gradient = label * float(weights[features] @ values) - 1 + ridge * dual
            if dual > 0 or gradient < 0:
                duals[i] = max(dual - gradient / (float(values @ values) + ridge), 0.0)
                weights[features] += (duals[i] - dual) * label * values
    return pa.table(
        {
            "step": rows["step"][:1],
            "machine": rows["machine"][:1],
            "weights": [weights.tobytes()],
        }
    )


def _predict_family(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted family and half the gap between its top two margins."""
    if not margins.shape[1]:
        return np.zeros(len(margins), int), np.full(len(margins), np.inf)
    if margins.shape[1] == 1:
        margins = np.hstack([margins, -margins])
    second, best = np.sort(margins, axis=1)[:, -2:].T
    return margins.argmax(axis=1), (best - second) / 2


def _one_vs_one_vote(
    n_classes: int, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's winning class and its smallest margin, given one margin per pair of classes."""
    pairwise_margins = np.zeros((len(margins), n_classes, n_classes))
    first, second = np.triu_indices(n_classes, 1)
    pairwise_margins[:, first, second], pairwise_margins[:, second, first] = (
        margins,
        -margins,
    )
    votes = (pairwise_margins > 0).sum(axis=2)
    winners = np.where(
        votes == votes.max(axis=1, keepdims=True), pairwise_margins.sum(axis=2), -np.inf
    ).argmax(axis=1)
    winner_margins = np.where(
        np.arange(n_classes) == winners[:, None],
        np.inf,
        pairwise_margins[np.arange(len(margins)), winners],
    )
    return winners, winner_margins.min(axis=1)


def _margin_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(2 * margins)) / 2


def _classify_vectors(
    model: LanguageModel, vectors: Sequence[_SparseVector]
) -> tuple[np.ndarray, np.ndarray]:
    langs = np.full(len(vectors), UNDETERMINED, object)
    if not model.families:
        return langs, np.zeros(len(vectors))
    families, family_margins = _predict_family(
        _compute_margins(model.steps[0], vectors)
    )
    scores = _margin_to_confidence(family_margins)
    for family in np.unique(families):
        members, row_indices = model.families[family], np.flatnonzero(
            families == family
        )
        winners, min_margins = _one_vs_one_vote(
            len(members),
            _compute_margins(
                model.steps[family + 1], [vectors[row] for row in row_indices]
            ),
        )
        langs[row_indices] = np.array(members, object)[winners]
        scores[row_indices] *= _margin_to_confidence(min_margins)
    return langs, scores
