"""Vectorized operations on UTF-8 text batches, including 64-bit word and n-gram hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dipwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    group_slices,
    mix64,
    ragged_arange,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 18

_SPACE_BYTE = np.uint8(0x20)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Unicode ranges of unspaced scripts as (first, last, approximate characters per word). 0 marks full-width punctuation.
_UNSPACED_SCRIPT_BLOCKS = np.array(
    [
        (0x0E00, 0x109F, 4),  # Thai, Lao, Tibetan, Myanmar
        (0x1780, 0x17FF, 4),  # Khmer
        (0x3040, 0x30FF, 2),  # Hiragana, Katakana
        (0x3400, 0x9FFF, 2),  # Han
        (0xF900, 0xFAFF, 2),  # Han compatibility forms
        (0xFF00, 0xFF0F, 0),
        (0xFF1A, 0xFF20, 0),
        (0xFF3B, 0xFF40, 0),
        (0xFF5B, 0xFF65, 0),
        (0xFF66, 0xFF9F, 2),  # Half-width Katakana
        (0x20000, 0x3FFFF, 2),  # Han extensions
    ]
)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` to keep per-byte arrays small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        for row_slice in group_slices(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)[
            1
        ]:
            yield batch[row_slice]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return the bytes of each text as a ragged array, treating nulls as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(texts: Ragged) -> pa.Array:
    """Convert ragged bytes to an Arrow binary array. This is the inverse of ``text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(texts.offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(texts.values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts.offsets) - 1, buffers
    ).cast(pa.binary())


def to_string_column(texts: Ragged) -> pa.Array:
    """Like ``to_binary_column``, but return strings. The bytes must be UTF-8 split at character boundaries."""
    return to_binary_column(texts).view(pa.string())


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space and the control characters from tab to carriage return."""
    return (data == _SPACE_BYTE) | (data - np.uint8(0x09) <= 4)


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) <= 9


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of letter bytes. All non-ASCII characters count except the common punctuation blocks."""
    letter_mask = ((data | _SPACE_BYTE) - np.uint8(ord("a")) <= 25) | (data >= 0x80)
    lead_indices = np.flatnonzero(data[:-1] >= 0xC2)
    prefixes = data[lead_indices].astype(np.int32) << 8 | data[lead_indices + 1]
    # UTF-8 prefixes of Latin-1 symbols (U+0080 to U+00BF), general (U+2000 to U+207F) and CJK punctuation (to U+303F).
    two_byte = lead_indices[prefixes >> 8 == 0xC2]
    three_byte = lead_indices[np.isin(prefixes, (0xE280, 0xE281, 0xE380))]
    symbol_indices = np.concatenate(
        [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
    )
    letter_mask[symbol_indices[symbol_indices < len(data)]] = False
    return letter_mask


def collapse_gaps(texts: Ragged, gap_mask: np.ndarray) -> Ragged:
    """Replace each run of bytes selected by ``gap_mask`` with a single space."""
    keep_mask = ~gap_mask
    keep_mask[1:] |= ~gap_mask[:-1]
    keep_mask[texts.offsets[:-1][texts.lengths > 0]] = True
    return Ragged(np.where(gap_mask, _SPACE_BYTE, texts.values), texts.offsets).where(
        keep_mask
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded, strides=(1,))


def keep_first_bytes(values: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Mask values from ``sliding_uint64`` to their first ``n`` bytes."""
    return values & _LOW_BYTE_MASKS[np.minimum(n, 8)]


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes. The hash is fast, but only its high bits are well mixed."""
    n_windows = max(len(data) - width + 1, 0)
    blocks = keep_first_bytes(sliding_uint64(data), width)
    hashes = np.full(n_windows, GOLDEN_GAMMA)
    for shift in (*range(0, width - 8, 8), max(width - 8, 0)):
        hashes ^= hashes >> np.uint64(32)
        hashes += blocks[shift : shift + n_windows]
        hashes *= GOLDEN_GAMMA
    return hashes


def whitespace_word_hashes(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Hash the whitespace-delimited words of each text after ASCII lowercasing."""
    texts = text_bytes(pc.ascii_lower(column))
    return _word_hashes(texts, ~is_space(texts.values))


def alphanumeric_word_hashes(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Hash the alphanumeric runs of each text, ignoring case and punctuation.

    In scripts written without spaces, each character is a separate token.
    """
    data, offsets = text_bytes(pc.utf8_lower(column))
    word_mask = is_letter(data) | is_digit(data)
    char_starts, char_sizes, chars_per_word = _find_unspaced_characters(data)
    word_mask[
        ragged_arange(
            char_starts[chars_per_word == 0], char_sizes[chars_per_word == 0]
        ).values
    ] = False
    starts, ends = find_true_runs(
        Ragged(
            word_mask,
            np.sort(np.concatenate([offsets, char_starts, char_starts + char_sizes])),
        )
    )
    return Ragged(span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def tokens_per_word(column: pa.Array, words: Ragged) -> np.ndarray:
    """Estimate each text's ``alphanumeric_word_hashes`` tokens per word, rounded: 1 if spaced, 2 in Chinese, 4 in Thai."""
    texts = text_bytes(column)
    char_starts, _, chars_per_word = _find_unspaced_characters(texts.values)
    extra_tokens = np.bincount(
        texts.owner_of(char_starts), 1 - 1 / np.maximum(chars_per_word, 1), len(column)
    )
    n_tokens = np.maximum(words.lengths, 1)
    return np.rint(n_tokens / (n_tokens - extra_tokens)).astype(np.int64)


def _find_unspaced_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte length and characters per word for each character in ``_UNSPACED_SCRIPT_BLOCKS``."""
    starts = np.flatnonzero(data >= 0xE0)
    sizes = 3 + (data[starts] >= 0xF0)
    code_points = data[starts].astype(np.int64) & 0x0F
    for i in (1, 2, 3):
        code_points = np.where(
            i < sizes,
            code_points << 6 | data.take(starts + i, mode="clip") & 0x3F,
            code_points,
        )
    low, high, chars_per_word = _UNSPACED_SCRIPT_BLOCKS[
        np.searchsorted(_UNSPACED_SCRIPT_BLOCKS[:, 0], code_points, "right") - 1
    ].T
    in_block = (
        (low <= code_points) & (code_points <= high) & (starts + sizes <= len(data))
    )
    return starts[in_block], sizes[in_block], chars_per_word[in_block]


def _word_hashes(texts: Ragged, word_mask: np.ndarray) -> Ragged:
    starts, ends = find_true_runs(Ragged(word_mask, texts.offsets))
    return Ragged(
        span_hashes(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span ``[start, end)``. Spans must be non-empty."""
    lengths = ends - starts
    blocks = sliding_uint64(data)
    hashes = (
        mix64(keep_first_bytes(blocks[starts], lengths))
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        lanes = ragged_arange(
            np.ones(len(long_spans), np.int64), (lengths[long_spans] - 1) // 8
        )
        span_ids = long_spans[lanes.owners]
        positions = starts[span_ids] + 8 * lanes.values
        tail_hashes = mix64(
            mix64(keep_first_bytes(blocks[positions], ends[span_ids] - positions))
            + lanes.values.view(np.uint64)
        )
        hashes[long_spans] += np.add.reduceat(tail_hashes, lanes.offsets[:-1])
    return hashes


def ngram_hashes(words: Ragged, n: int) -> Ragged:
    """Hash the word n-grams of each text, in order. Texts with fewer than ``n`` words have none."""
    n_windows = max(len(words.values) - n + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(n):
        hashes *= GOLDEN_GAMMA
        hashes += words.values[shift : shift + n_windows]
    starts = ragged_arange(words.offsets[:-1], np.maximum(words.lengths - n + 1, 0))
    return Ragged(mix64(hashes[starts.values]), starts.offsets)
