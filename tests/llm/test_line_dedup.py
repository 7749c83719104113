"""Tests for line deduplication against a brute-force comparison of each run of lines with all earlier runs."""

import random
from os.path import commonprefix

import pytest

from dipwatch.llm import line_dedup
from dipwatch.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_random_ids,
)


def reference_deleted_runs(
    texts: dict[int, str | None], min_lines: int, min_chars: int
) -> dict[int, list[tuple[int, int]]]:
    seen_suffixes, runs = [[]], {}
    for doc_id in sorted(texts):
        lines, start_by_end = (
            [] if texts[doc_id] is None else texts[doc_id].split("\n")
        ), {}
        for start in range(len(lines)):
            length = max(
                len(commonprefix([lines[start:], suffix])) for suffix in seen_suffixes
            )
            if (
                length >= min_lines
                and sum(map(len, lines[start : start + length])) >= min_chars
            ):
                start_by_end.setdefault(start + length, start)
            seen_suffixes.append(lines[start:])
        runs[doc_id] = [(start, end) for end, start in start_by_end.items()]
    return runs


@pytest.fixture
def tiny_batches(spark):
    """Force suffix array intervals to span Arrow batches and partitions."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 20), (3, 0)])
def test_deleted_runs_match_brute_force_search(
    spark, tiny_batches, min_lines, min_chars
):
    rng = random.Random(6)
    lines = ["", "ok", "a short line", "é" * 19, "a line that is long enough by itself"]
    random_docs = [
        [
            rng.choice(lines) if rng.random() < 0.93 else f"only {rng.random()}"
            for _ in range(rng.randrange(1, 25))
        ]
        for _ in range(35)
    ]
    long_doc = [f"line {number}" for number in range(40)]
    duplicate_docs = [
        long_doc,
        long_doc,
        long_doc[:37] + ["ok"],
        long_doc[5:],
        ["again, once more"] * 21,
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *map("\n".join, random_docs + duplicate_docs)]
    )

    result = collect_by_id(
        remove_repeated_lines(make_docs_df(spark, texts), min_lines, min_chars)
    )

    assert result.keys() == texts.keys()
    for doc_id, runs in reference_deleted_runs(texts, min_lines, min_chars).items():
        row, text = result[doc_id], texts[doc_id]
        removed_indices = {line for start, end in runs for line in range(start, end)}
        expected_text = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_indices
        )
        assert [(run["start"], run["end"]) for run in row["runs"]] == runs
        assert (row["text"], row["n_removed"]) == (expected_text, len(removed_indices))
        assert row["n_lines"] == (0 if text is None else text.count("\n") + 1)


def test_long_duplicates_diverging_at_each_line_match_reference_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_NAMES", 0)
    rng = random.Random(8)
    original, previous, fibonacci = rng.choices("abc", k=32), "a", "ab"
    while len(fibonacci) < 32:
        previous, fibonacci = fibonacci, fibonacci + previous
    variants = [[*original[:i], "d", *original[i + 1 :]] for i in range(32)]
    texts = assign_random_ids(
        [
            "\n".join(lines)
            for lines in [
                original,
                *variants,
                fibonacci[:32],
                fibonacci[3:30],
                "ab" * 16,
            ]
        ]
    )

    result = collect_by_id(remove_repeated_lines(make_docs_df(spark, texts)))

    actual = {
        doc_id: [(run["start"], run["end"]) for run in row["runs"]]
        for doc_id, row in result.items()
    }
    assert actual == reference_deleted_runs(texts, 1, 1)


def test_run_is_not_a_duplicate_of_its_prefix(spark):
    texts = {1: "first", 2: "first\nsecond", 3: "first\nsecond"}
    result = collect_by_id(
        remove_repeated_lines(make_docs_df(spark, texts), min_chars=1)
    )
    assert [result[doc_id]["text"] for doc_id in texts] == ["first", "second", ""]


def test_removes_short_duplicate_lines_at_any_frequency_and_keeps_blank_lines(spark):
    bodies = {
        doc_id: f"opening {doc_id}\n\nmiddle {doc_id}\n \r\nclosing {doc_id}"
        for doc_id in range(30)
    }
    texts = {doc_id: f"{body}\nShare" for doc_id, body in bodies.items()} | {
        30: "one\nx\ntwo",
        31: "three\nx\nfour",
    }
    result = collect_by_id(remove_repeated_lines(make_docs_df(spark, texts)))
    expected = bodies | {0: texts[0], 30: texts[30], 31: "three\nfour"}
    assert {doc_id: row["text"] for doc_id, row in result.items()} == expected
