"""Queries that run each corpus operator on an input directory's tables, with one summary row per document or page."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.llm.collocations import collocations, strongest
from dipwatch.llm.decontamination import summarize_contamination
from dipwatch.llm.exact_dedup import exact_duplicates
from dipwatch.llm.fixity import audit_replicas
from dipwatch.llm.katz import fit_katz, score_katz
from dipwatch.llm.language_id import (
    fit_language_model,
    model_to_table,
    predict_languages,
)
from dipwatch.llm.line_dedup import remove_repeated_lines
from dipwatch.llm.manifest import build_manifest, verify_rows
from dipwatch.llm.mixing import mix_sources
from dipwatch.llm.near_dedup import near_duplicates
from dipwatch.llm.packing import assemble_sequences, pack_pieces
from dipwatch.llm.substring_dedup import remove_repeated_substrings
from dipwatch.llm.tables import write_table
from dipwatch.llm.tokens import tokenize_pieces, resolve_tokenizer_path
from dipwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_url_rules,
    url_path,
)
from dipwatch.llm.warc import write_warc
from dipwatch.runtime import create_local_df

LISTED_URL_RULES = [
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
]

# Tokenizer file name, end-of-document token id, and number of tokens per training sequence.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<table_name>.parquet`` from the input directory."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in ``fold``, based on the CRC32 of the id so other tools can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is retained."""
    return near_duplicates(read_table(spark, input_dir, "documents"))


def repeated_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document repeats 50-byte substrings of earlier ones, with a digest of the remainder."""
    return remove_repeated_substrings(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "spans",
    )


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and which document is retained."""
    return exact_duplicates(read_table(spark, input_dir, "documents")).drop("n_chunks")


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz backoff model trained on six sevenths of the corpus."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = fit_katz(docs.where(~is_held_out))
    return score_katz(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = in_fold(1, 3)
    predictions = predict_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language ID model as a table. Save it next to unlabelled documents so the pipeline can check them."""
    return model_to_table(
        spark, fit_language_model(read_table(spark, input_dir, "documents"))
    )


def archived_pages(
    spark: SparkSession, input_dir: str, archive_dir: str, captured_at: datetime
) -> DataFrame:
    """Write the pages as WARC files to ``<archive_dir>/warc``, next to the reference index used by later audits."""
    index = write_warc(
        read_table(spark, input_dir, "pages"), f"{archive_dir}/warc", captured_at
    )
    return write_table(index, f"{archive_dir}/index.parquet")


def archive_audit(
    spark: SparkSession, input_dir: str, replicas: Mapping[str, str]
) -> DataFrame:
    """Audit an archive written by ``archived_pages``, listing the replicas in which each page's record is corrupt.

    ``replicas`` maps names to directories with copies of the WARC files. The originals are audited as ``primary``.
    """
    index = read_table(spark, input_dir, "index")
    audit = audit_replicas(index, {"primary": f"{input_dir}/warc", **dict(replicas)})
    return audit.join(index, ["file", "offset", "length"], "left").select(
        "page_id",
        "file",
        "offset",
        "length",
        F.lower(F.hex("digest")).alias("record_sha256"),
        "intact",
        "damaged_in",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from ``labels``.

    The last number in a page's URL path is its ``doc_id``. Pages of low-quality or toxic documents should be blocked.
    """
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    labels = read_table(spark, input_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS blocked"
    )
    url_doc_id = F.regexp_extract(url_path(F.col("url")), r"/(\d+)\D*$", 1).try_cast(
        "long"
    )
    mined_rules = mine_url_rules(
        pages.withColumn("doc_id", url_doc_id).join(labels, "doc_id")
    )
    return classify_urls(
        pages,
        create_local_df(
            spark, LISTED_URL_RULES, "host string, path string, verdict string"
        ),
        mined_rules,
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, and which item it overlaps most."""
    return summarize_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1 and 2 to 1.5 times the corpus size, with at most two copies of a text."""
    return mix_sources(docs, weights=(3, 1, 2), total_ratio=1.5, max_copies=2)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return standard_mix(read_table(spark, input_dir, "documents"))


def repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document with previously seen lines removed, along with the deleted runs."""
    return remove_repeated_lines(read_table(spark, input_dir, "documents")).drop(
        "original"
    )


def top_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words, among those occurring at least 100 times."""
    return strongest(
        collocations(read_table(spark, input_dir, "documents")), per_language=2000
    )


def _load_tokenized_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None
) -> DataFrame:
    docs = read_table(spark, input_dir, "documents")
    return tokenize_pieces(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_LENGTH, END_ID
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = (
        _load_tokenized_pieces(spark, input_dir, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH)


def training_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack the token ids into sequences of at most 4,096 tokens."""
    return assemble_sequences(
        pack_pieces(
            _load_tokenized_pieces(spark, input_dir, tokenizer_dir), SEQUENCE_LENGTH
        )
    )


def dataset_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the Merkle root of the documents and each document's inclusion proof."""
    return build_manifest(read_table(spark, input_dir, "documents"))


def verified_documents(
    spark: SparkSession, input_dir: str, manifest_dir: str
) -> DataFrame:
    """Verify each document against a saved ``dataset_manifest``."""
    return verify_rows(
        read_table(spark, input_dir, "documents"), spark.read.parquet(manifest_dir)
    ).drop("proof")
