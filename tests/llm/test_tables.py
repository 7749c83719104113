"""Tests for the ID deduplication shared by all corpus operators."""

from dipwatch.llm.tables import deduplicate_by_id
from dipwatch.runtime import create_local_df
from tests.llm.corpora import collect_by_id


def test_deduplication_materializes_only_duplicated_ids(spark):
    rows = [
        {"text": f"text {doc_id}", "doc_id": doc_id, "a.b": doc_id}
        for doc_id in range(50)
    ]
    extra = [
        {"text": "the greatest", "doc_id": 7, "a.b": -1},
        rows[7],
        {"text": "no id", "doc_id": None, "a.b": 0},
    ]

    deduped_df = deduplicate_by_id(
        create_local_df(spark, rows + extra, "text string, doc_id long, `a.b` int")
    )

    assert deduped_df.columns == ["text", "doc_id", "a.b"]
    assert collect_by_id(deduped_df) == {
        row["doc_id"]: row for row in [*rows, extra[0]]
    }
    assert spark.read.parquet(*deduped_df.inputFiles()).count() == 1
