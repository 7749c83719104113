"""Tests for the queries on realistic tables, against reference SQL where possible and pure Python otherwise."""

import hashlib
import zlib
from collections import Counter

import pytest

from dipwatch.llm import queries
from tests.llm.corpora import collect_by_id
from tests.llm.test_substring_dedup import reference_removed_bytes
from tests.support import assert_same_rows, read_table, run_spec_sql


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.near_duplicate_groups]
)
def test_duplicate_groups_match_reference_sql(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), run_spec_sql(sample_dir, query.__name__))


def test_substring_deduplication_matches_reference(spark, sample_dir, texts):
    result = collect_by_id(queries.repeated_substrings(spark, sample_dir))
    for doc_id, removed_offsets in reference_removed_bytes(texts, 50).items():
        row = result[doc_id]
        kept_bytes = bytes(
            byte
            for i, byte in enumerate(texts[doc_id].encode())
            if i not in removed_offsets
        )
        assert (row["n_removed"], row["n_spans"]) == (
            len(removed_offsets),
            sum(i - 1 not in removed_offsets for i in removed_offsets),
        )
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()


def test_language_model_outperforms_unigram_baseline_on_held_out_text(
    spark, sample_dir, texts
):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    n_train_tokens = sum(
        len(text.encode().split()) + 1
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
    )
    rows = queries.language_model_scores(spark, sample_dir).where("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in rows} == {
        (doc_id, n_train_tokens) for doc_id in held_out_ids
    }
    assert sum(row.base_score for row in rows) < sum(row.score for row in rows) < 0


def test_flags_benchmark_contamination_with_few_false_positives(
    spark, sample_dir, texts
):
    items = [row["text"] for row in read_table(sample_dir, "benchmark")]
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = collect_by_id(
        queries.benchmark_leaks(spark, sample_dir).where("contaminated")
    ).keys()
    assert exact_match_ids <= flagged_ids
    assert 0 < len(flagged_ids) <= 1.1 * len(exact_match_ids)


def test_mix_is_within_one_percent_of_every_target(spark, sample_dir):
    word_counts = Counter()
    for row in queries.source_mix(spark, sample_dir).collect():
        assert row.taken <= 2 * row.size
        word_counts[row.source, row.target] += row.taken
    assert list(word_counts.values()) == pytest.approx(
        [target for _, target in word_counts], rel=0.01
    )
