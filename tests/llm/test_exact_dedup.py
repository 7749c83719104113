"""Test exact deduplication against a reference that groups by the full normalized text."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from dipwatch.llm.exact_dedup import find_chunk_starts, exact_duplicates
from dipwatch.llm.text import text_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_random_ids,
    words,
)


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_bytes": 16, "fingerprint_bits": 2}],
    ids=["default", "collisions"],
)
def test_groups_duplicates_by_normalized_text(spark, options):
    rng = random.Random(1)
    first = " ".join(words(rng, 900))
    second = " ".join(words(rng, 900))
    long_text = " ".join(words(rng, 20_000))
    whitespace_variants = [
        first.replace(" ", separator) for separator in (" ", "\n", " \t\x0b\x0c\r", " ")
    ]
    other_texts = [
        f" {first}",
        f"{first}\n",
        f"{first} {second}",
        f"{second} {first}",
        long_text,
        long_text,
        long_text + "!",
        "z" * 40_000,
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *whitespace_variants, *other_texts, *[second] * 30]
    )
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in texts.items()
    }

    result = collect_by_id(exact_duplicates(make_docs_df(spark, texts), **options))

    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        group = [
            other_id for other_id in texts if normalized[other_id] == normalized[doc_id]
        ]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (
            min(group),
            len(group),
            doc_id == min(group),
        )
        assert (
            row["text_sha256"]
            == hashlib.sha256(normalized[doc_id].encode()).hexdigest()
        )


def test_insertion_only_affects_nearby_chunk_boundaries():
    text = " ".join(words(random.Random(2), 5000))
    before, after = (
        find_chunk_starts(text_bytes(pa.array([value])), 256).values
        for value in (text, "new " + text)
    )
    assert len(before) > 50
    assert set(before[2:]) <= set(after - 4)
