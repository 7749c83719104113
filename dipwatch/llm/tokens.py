"""Tokenize documents with a public tokenizer and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from dipwatch.errors import MissingInputError
from dipwatch.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    ragged_arange,
    find_true_runs,
)
from dipwatch.llm.tables import select_id_and_text
from dipwatch.llm.text import (
    to_binary_column,
    is_space,
    to_string_column,
    text_bytes,
    slice_text_batches,
)

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Word cache size limit. Each entry takes about 150 bytes.
MAX_REMEMBERED_WORDS = 1_300_000
_WORDS_PER_CALL = 100
# Encoding this word by word gives different ids if the tokenizer uses context across whitespace or a word's period.
_PROBE_TEXT = (
    "It's  A test,of\twords.\n\nNo. 12,5 café... (e.g., ΟΔΟΣ ́x) 한국어.\r\n end "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder or not Path(folder, name).is_file():
        raise MissingInputError(
            f"The tokenizer {name} is not in {folder or 'any folder: set TOKENIZER_DIR'}"
        )
    return str(Path(folder, name))


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the result into pieces of at most ``max_length`` tokens.

    ``tokenizer_path`` is a JSON file for the ``tokenizers`` library. It only needs to exist on the driver.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, ``start`` (the token offset in the document),
    ``length``, and ``ids`` as little-endian uint32 values. Every piece of a document except the last is full length.
    A null or empty text yields only ``end_id``. Document ids are handled as in ``deduplicate_by_id``, other columns
    are ignored, and empty input produces empty output.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1.")
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    tokenize = partial(
        _tokenize_batches, shared=shared, max_length=max_length, end_id=end_id
    )
    return select_id_and_text(docs).mapInArrow(tokenize, PIECES_SCHEMA)


def _get_worker_encoder(shared: Broadcast) -> Callable[[pa.Array], Ragged]:
    """Return the encoder, cached in the worker's copy of the broadcast so that its word cache persists across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = encoder(shared.value["definition"])
    return shared.value["encoder"]


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ids = _get_worker_encoder(shared)(batch["text"])
        piece_indices = ragged_arange(
            np.zeros(len(batch), np.int64), ids.lengths // max_length + 1
        )
        row_indices = piece_indices.owners
        starts = piece_indices.values * max_length
        lengths = np.minimum(ids.lengths[row_indices] + 1 - starts, max_length)
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.values.astype(np.int32),
                "start": starts,
                "length": lengths,
                "ids": to_binary_column(
                    Ragged(
                        ids_with_eos.view(np.uint8),
                        lengths_to_offsets(lengths) * ID_TYPE.itemsize,
                    )
                ),
            }
        )


def encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    """Build a function that maps texts to token ids, using much faster per-word encoding if it gives the same ids."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_text_encoder = partial(_encode_full_texts, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    added_tokens = pa.array(
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
        pa.string(),
    )
    added_tokens_intact = (
        _split_words(added_tokens)[0].equals(added_tokens)
        and not pc.any(pc.ascii_is_alpha(added_tokens)).as_py()
    )
    if getattr(tokenizer.model, "end_of_word_suffix", None) and added_tokens_intact:
        word_encoder = CachedWordEncoder(tokenizer)
        if np.array_equal(word_encoder(probe).values, full_text_encoder(probe).values):
            return word_encoder
    return full_text_encoder


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [
        np.array(encoding.ids, ID_TYPE)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    ids = _encode_each(
        tokenizer,
        [text.decode(errors="replace") for text in _as_list(texts.cast(pa.binary()))],
    )
    return Ragged(np.concatenate(ids), lengths_to_offsets([len(row) for row in ids]))


def _as_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and between an ASCII letter and a period or comma. Return the words and per-text offsets."""
    data, offsets = text_bytes(column)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    split_points = (
        before_punct[(data[before_punct] | np.uint8(0x20)) - np.uint8(ord("a")) <= 25]
        + 1
    )
    word_mask = ~is_space(data)
    starts, ends = find_true_runs(Ragged(word_mask, np.union1d(offsets, split_points)))
    return to_string_column(
        Ragged(data[word_mask], lengths_to_offsets(ends - starts))
    ), np.searchsorted(starts, offsets)


class CachedWordEncoder:
    """Encodes each distinct word once and caches its token ids. Requires a tokenizer with an end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # Normalization and pre-tokenization leave lowercase ASCII words unchanged but take half of the encoding time.
        self._model_alone = Tokenizer(tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        suffix = tokenizer.model.end_of_word_suffix
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._ends_word = np.array(
            [bool(token) and token.endswith(suffix) for token in tokens]
        )
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> Ragged:
        words, word_offsets = _split_words(texts)
        dict_encoded = pc.dictionary_encode(words.cast(pa.binary()))
        if len(self._known) > MAX_REMEMBERED_WORDS:
            self._known.clear()
        cached_ids = self._look_up(dict_encoded.dictionary)
        cache_misses = dict_encoded.dictionary.filter(cached_ids.is_null())
        self._learn(_as_list(cache_misses))
        ids = text_bytes(
            pc.replace_with_mask(
                cached_ids, cached_ids.is_null(), self._look_up(cache_misses)
            ).take(dict_encoded.indices)
        )
        return Ragged(
            ids.values.view(ID_TYPE), ids.offsets[word_offsets] // ID_TYPE.itemsize
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        return pa.array(list(map(self._known.get, _as_list(words))), pa.large_binary())

    def _learn(self, words: list[bytes]) -> None:
        self._learn_together(
            self._model_alone,
            [word for word in words if word.isalpha() and word.islower()],
        )
        texts = {
            word: word.decode(errors="replace")
            for word in words
            if word not in self._known
        }
        self._learn_together(
            self._tokenizer, [word for word, text in texts.items() if text.isalpha()]
        )
        remaining_words = [word for word in texts if word not in self._known]
        remaining_ids = _encode_each(
            self._tokenizer, [texts[word] for word in remaining_words]
        )
        self._known.update(
            zip(remaining_words, (ids.tobytes() for ids in remaining_ids))
        )

    def _learn_together(self, tokenizer: Tokenizer, words: list[bytes]) -> None:
        """Cache alphabetic words in batches, splitting ids at end-of-word tokens. A call costs as much as two words."""
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            (ids,) = _encode_each(tokenizer, [b" ".join(batch).decode()])
            ends = (
                np.flatnonzero(self._ends_word.take(ids, mode="clip")) + 1
            ) * ID_TYPE.itemsize
            if len(ends) == len(batch) and ends[-1] == ids.nbytes:
                data = ids.tobytes()
                self._known.update(
                    zip(
                        batch,
                        [
                            data[start:end]
                            for start, end in pairwise([0, *ends.tolist()])
                        ],
                    )
                )
