"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

from dipwatch.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "a",
    "A",
    "é",
    "\x00\x00",
    "1 2 3",
    "가 나　다",
    "x" * 70,
    "x" * 71,
    None,
]


def make_docs_df(
    spark: SparkSession, texts: dict[int, str | None], n_partitions: int = 3
) -> DataFrame:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assign_random_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign random, non-contiguous IDs to the texts, including negative IDs and IDs that exceed 32 bits."""
    ids = random.Random(seed).sample(range(-len(texts), 3 * len(texts)), len(texts))
    return {
        doc_id * (1 << 33 if doc_id % 5 == 0 else 1): text
        for doc_id, text in zip(ids, texts)
    }


def words(rng: random.Random, n: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"e{rng.randrange(10**9)}"
    return edited
