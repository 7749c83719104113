"""Five-stage pipeline that turns raw documents into a training mix. Part of ``dipwatch.llm``."""

from pyspark.sql import DataFrame, SparkSession

from dipwatch.llm import stages
from dipwatch.llm.queries import read_table
from dipwatch.llm.tables import Workspace

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("source_mix", stages.mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet.

    The first stage drops null and empty texts. Missing and duplicate ids are handled by ``deduplicate_by_id``.
    Extra columns are passed through, and an empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        previous_outputs = []
        for _, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
            workspace.discard(*previous_outputs)
            previous_outputs = [docs]
        return workspace.keep(last_stage(spark, docs, sf_dir))
