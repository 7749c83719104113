"""Tests for how all operators and stages handle empty tables, duplicate ids, nulls and extra columns."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dipwatch.llm import stages, tables
from dipwatch.llm.decontamination import summarize_contamination
from dipwatch.llm.exact_dedup import exact_duplicates
from dipwatch.llm.katz import fit_katz, score_katz
from dipwatch.llm.language_id import fit_language_model, predict_languages
from dipwatch.llm.line_dedup import remove_repeated_lines
from dipwatch.llm.manifest import build_manifest
from dipwatch.llm.near_dedup import near_duplicates
from dipwatch.llm.packing import pack_pieces
from dipwatch.llm.queries import LISTED_URL_RULES, TOKENIZER, standard_mix
from dipwatch.llm.substring_dedup import remove_repeated_substrings
from dipwatch.llm.tokens import tokenize_pieces, resolve_tokenizer_path
from dipwatch.llm.url_filter import classify_urls, mine_url_rules
from dipwatch.llm.warc import write_warc
from dipwatch.runtime import create_local_df, scratch_dir

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "line",
    "rank",
    "key",
    "size",
    "row",
    "id",
    "n",
    "count",
    "score",
    "kept",
    "copies",
    "runs",
    "original",
    "component",
    "chunk",
    "host",
    "verdict",
    "file",
    "length",
    "offset",
    "tree",
    "digest",
    "a.b",
    "back`tick",
)
ROWS = [
    (1, "the same row twice", "en", "web"),
    (1, "the same row twice", "en", "web"),
    (2, "an earlier version", "en", "web"),
    (2, "ein anderer Text", "de", None),
    (None, "a row without an id", "en", "web"),
    (3, None, None, None),
    (4, "", "en", "web"),
    (5, " ".join(f"the same {n}" for n in range(40_000)), None, "books"),
]


def as_pages(docs):
    return docs.withColumns(
        {"page_id": F.col("doc_id"), "url": F.col("source"), "html": F.col("text")}
    )


def judge(docs):
    listed_rules_df = create_local_df(
        docs.sparkSession, LISTED_URL_RULES, "host string, path string, verdict string"
    )
    pages = as_pages(docs).withColumn("blocked", F.col("lang") == "de")
    return classify_urls(pages, listed_rules_df, mine_url_rules(pages))


def first_pieces(docs):
    return pack_pieces(
        tokenize_pieces(docs, resolve_tokenizer_path(TOKENIZER), 4096, end_id=1), 4096
    ).where("piece = 0")


OPERATORS = {
    "near": near_duplicates,
    "substrings": remove_repeated_substrings,
    "languages": lambda docs: predict_languages(docs, fit_language_model(docs)),
    "archive": lambda docs: write_warc(
        as_pages(docs), scratch_dir(docs.sparkSession, "warc"), datetime(2024, 1, 1)
    ),
    "urls": judge,
    "leaks": lambda docs: summarize_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id").where("lang = 'en'")
    ),
    "mix": standard_mix,
    "lines": remove_repeated_lines,
    "exact": exact_duplicates,
    "katz": lambda docs: score_katz(docs, fit_katz(docs)),
    "packing": first_pieces,
    "manifest": build_manifest,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in ROWS]
    base_df = create_local_df(
        spark,
        rows,
        "source string, doc_id long, text string, lang string, n_chars long",
    )
    return base_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_id(docs, name):
    result = OPERATORS[name](docs).toArrow()
    ids = result["doc_id" if "doc_id" in result.column_names else "page_id"]
    assert sorted(ids.to_pylist()) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (stages.keep_identified_languages, {1, 2, 5}),
        (stages.drop_repeated_lines, {1, 2, 3, 4, 5}),
        (stages.drop_near_duplicates, {1, 2, 3, 4, 5}),
        (stages.drop_contaminated, {1, 2, 3, 4, 5}),
        (stages.mix_to_weights, {1, 2, 5}),
    ],
)
def test_stage_preserves_schema_and_values(spark, tiny_dir, docs, stage, kept):
    result = stage(spark, docs, tiny_dir).drop("copy_no")
    expected = {
        row
        for row in docs.collect()
        if row.doc_id in kept and row.text != "an earlier version"
    }
    assert result.dtypes == docs.dtypes
    assert set(result.collect()) == expected
    assert stage(spark, docs.limit(0), tiny_dir).collect() == []


def test_mix_overwrites_existing_copy_no_column(spark, tiny_dir, docs):
    mixed_df = stages.mix_to_weights(
        spark, docs.withColumn("copy_no", F.lit("given")), tiny_dir
    )
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    assert {row.copy_no for row in mixed_df.collect()} == {1, 2}


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 1000)
    ids = spark.range(40)
    assert tables.broadcast_if_small(ids) is not ids
    assert tables.broadcast_if_small(ids, F.col("id")) is ids


def test_workspace_deletes_temporary_tables_but_not_retained_ones(spark):
    with tables.Workspace(spark, "test") as workspace:
        temp_df = workspace.save(spark.range(3))
        retained_df = workspace.keep(temp_df)
    assert retained_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        temp_df.collect()
