"""Test suffix sorting against Python's sort, and substring deduplication against a brute-force reference."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dipwatch.llm.substring_dedup import remove_repeated_substrings
from dipwatch.llm.suffix_sort import compute_lcp_array, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    assign_random_ids,
    words,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 97, 255]), st.booleans()), max_size=80),
    st.integers(1, 20),
)
def test_suffix_and_lcp_arrays_match_reference(flagged_bytes, depth):
    text = bytes(byte for byte, _ in flagged_bytes)
    mask = np.array(
        [
            selected and pos + depth <= len(text)
            for pos, (_, selected) in enumerate(flagged_bytes)
        ],
        bool,
    )
    data = np.frombuffer(text, np.uint8)

    suffix_array = build_suffix_array(data, mask, depth)

    prefixes = [text[pos : pos + depth] for pos in suffix_array]
    assert sorted(suffix_array) == list(np.flatnonzero(mask))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert list(compute_lcp_array(data, suffix_array, depth)) == expected_lcp


def reference_removed_bytes(
    texts: dict[int, str | None], width: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[pos : pos + width] for pos in range(len(data) - width + 1)]
        removed[doc_id] = {
            pos + i
            for pos, window in enumerate(windows)
            if window in seen
            for i in range(width)
        }
        seen.update(windows)
    return removed


@pytest.mark.parametrize(
    ("min_bytes", "shard_segments"), [(50, 50_000), (50, 23), (7, 400)]
)
def test_substring_removal_matches_brute_force(spark, min_bytes, shard_segments):
    rng = random.Random(3)
    base = words(rng, 200)
    passage = " ".join(words(rng, 14))
    with_passage = [
        f"{' '.join(words(rng, 9))} {passage} {' '.join(words(rng, 9))}"
        for _ in range(60)
    ]
    near_duplicates = [
        " ".join(apply_random_edits(rng, base, n_edits))
        for n_edits in (0, 0, 1, 5, 20, 60)
    ]
    binary = ["".join(rng.choices("ab", [20, 1], k=300)) for _ in range(8)]
    fragments = [passage[:30], passage[30:], passage[:49], passage[:50]]
    periodic = [
        "é" * 24 + "è",
        "é" * 40,
        "ab" * 900,
        "ba" * 40,
        "only here, but twice: " * 9,
    ]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *with_passage,
            *near_duplicates,
            *binary,
            *fragments,
            *periodic,
        ]
    )

    result = collect_by_id(
        remove_repeated_substrings(
            make_docs_df(spark, texts), min_bytes, shard_segments
        )
    )

    assert result.keys() == texts.keys()
    for doc_id, removed in reference_removed_bytes(texts, min_bytes).items():
        row, data = result[doc_id], (texts[doc_id] or "").encode()
        assert row["n_bytes"] == len(data)
        assert row["kept_bytes"] == bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        assert [span["start"] for span in row["spans"]] == sorted(
            pos for pos in removed if pos - 1 not in removed
        )
        assert [span["end"] for span in row["spans"]] == sorted(
            pos + 1 for pos in removed if pos + 1 not in removed
        )
