"""Pipeline stages that wrap the corpus operators as document-to-document transformations.

Every stage takes a Spark session, the documents and the input directory. It preserves the input columns regardless
of their names, deduplicates ids as in ``deduplicate_by_id``, and returns an empty result for empty input. Very long
texts are processed in full, like any others.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.evaluation import with_pushdown_barrier
from dipwatch.llm.decontamination import find_leaked_items
from dipwatch.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    load_model,
    predict_languages,
)
from dipwatch.llm.line_dedup import remove_repeated_lines
from dipwatch.llm.near_dedup import near_duplicates
from dipwatch.llm.queries import read_table, standard_mix
from dipwatch.llm.tables import (
    broadcast_if_small,
    deduplicate_by_id,
    quoted,
    write_table,
)
from dipwatch.runtime import scratch_dir
from dipwatch.sources import files

log = logging.getLogger(__name__)

# Between 0.25 (a 50/50 prediction for both family and language) and 0.5 (a certain family but a 50/50 language).
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts without letters.

    Uses the ``language_model`` table in ``input_dir`` if it exists, and otherwise trains on the labelled documents.
    Unlabelled documents are classified like any other, and ``lang`` is not modified. With neither a model nor labels
    there is no basis for rejecting texts that contain letters, so they are all kept and a warning is logged.
    """
    docs = deduplicate_by_id(docs)
    model_path = f"{input_dir}/language_model.parquet"
    model = (
        load_model(spark.read.parquet(model_path))
        if files.exists(spark, model_path)
        else fit_language_model(docs)
    )
    if not model.families:
        log.warning(
            "No document has a language and %s has no language_model, so languages are not checked.",
            input_dir,
        )
        return docs.where(has_letter())
    is_unidentified = (F.col("lang_pred") == UNDETERMINED) | (
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return _exclude_docs(docs, predict_languages(docs, model).where(is_unidentified))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate lines, and drop documents that this reduces to whitespace.

    ``n_chars`` is recomputed for modified texts. Documents with no removed lines, including null and empty ones, pass
    through unchanged.
    """
    is_modified = F.col("n_removed") > 0
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("original.n_chars"))
        )
    flagged = remove_repeated_lines(docs).withColumn(
        "stays", with_pushdown_barrier(~is_modified | F.col("text").rlike(r"\S"))
    )
    return flagged.where("stays").select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words are always kept."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(docs, near_duplicates(docs).where("NOT kept"))


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item of the ``benchmark`` table. Null and empty texts never match."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(
        docs, find_leaked_items(docs, read_table(spark, input_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Build the training mix, with one row per copy of a document, numbered from 1 in ``copy_no``.

    An existing ``copy_no`` column is overwritten. Documents without words are dropped.
    """
    docs = deduplicate_by_id(docs)
    copy_counts = broadcast_if_small(
        standard_mix(docs).where("copies > 0").select("doc_id", "copies")
    )
    sampled = docs.select("doc_id", F.struct("*").alias("row")).join(
        copy_counts, "doc_id"
    )
    exploded = sampled.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded.select(
        F.col("row").withField("copy_no", F.col("copy_no")).alias("row")
    ).select("row.*")


def _exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = write_table(
        rejected.select("doc_id"), scratch_dir(docs.sparkSession, "rejected")
    )
    return docs.join(broadcast_if_small(rejected_ids), "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )
