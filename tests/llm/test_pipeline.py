"""End-to-end pipeline tests on realistic documents, with a test case injected for each stage."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, tiny_dir, tmp_path):
    table, benchmark = (
        pq.read_table(Path(tiny_dir, f"{name}.parquet"))
        for name in ("documents", "benchmark")
    )
    docs, items = table.to_pylist(), benchmark["text"].to_pylist()
    sampled_words = [
        word for doc in docs if doc["lang"] == "en" for word in doc["text"].split()
    ][::-7]
    unique_texts = [" ".join(sampled_words[i : i + 200]) for i in range(0, 1000, 200)]
    footer = "All of this is made up for the test."
    injected_texts = {
        1000: "12345 67890",
        1001: f"{unique_texts[0]}\n{footer}",
        1002: f"{unique_texts[1]}\n{footer}",
        1003: unique_texts[2],
        1004: f"{unique_texts[2]} and more",
        1005: unique_texts[2],
        1006: f"{unique_texts[3]} {' '.join(items[0].split())}",
    }
    # A small source is upsampled to the copy limit, so every injected document that passes the filters is in the result.
    docs += [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "planted",
            "n_chars": len(text),
        }
        for doc_id, text in injected_texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, table.schema), tmp_path / "documents.parquet"
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))

    assert result.columns == [*table.column_names, "copy_no"]
    rows = result.collect()
    copy_counts = Counter(
        (row.doc_id, row.text) for row in rows if row.source == "planted"
    )
    assert copy_counts == {
        (1001, injected_texts[1001]): 2,
        (1002, unique_texts[1]): 2,
        (1003, unique_texts[2]): 2,
    }
    assert all(row.n_chars == len(row.text) for row in rows)
    assert not any(item in row.text for item in items for row in rows)
    first_copies = [row.text for row in rows if row.copy_no == 1]
    line_counts = Counter(
        line for text in first_copies for line in text.split("\n") if len(line) >= 20
    )
    assert max(line_counts.values()) == 1
    assert len(first_copies) > 0.7 * len(docs)
    n_words = sum(len(text.split()) for text in first_copies)
    assert sum(len(row.text.split()) for row in rows) / n_words == pytest.approx(
        1.6, abs=0.15
    )


def test_empty_input_produces_empty_mix(spark, tiny_dir, tmp_path):
    docs, benchmark = (
        pq.read_table(Path(tiny_dir, f"{name}.parquet"))
        for name in ("documents", "benchmark")
    )
    pq.write_table(docs.slice(0, 0), tmp_path / "documents.parquet")
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == ([*docs.column_names, "copy_no"], 0)
