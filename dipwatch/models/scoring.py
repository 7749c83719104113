"""Score feature rows and build risk reports."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.models.bundles import DANGER, SAFE, Bundle
from dipwatch.operators.features import with_risk_features
from dipwatch.operators.series import BY_ENTITY
from dipwatch.runtime import materialize


def build_model_features(master: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the model features to a master table, recomputing the crisis index if the bundle has its own calibration."""
    return with_risk_features(
        bundle.crisis_fit.apply(master) if bundle.crisis_fit else master
    )


def get_latest_features(
    master: DataFrame, entities: DataFrame, bundle: Bundle
) -> DataFrame:
    """Return the latest feature row for each entity, prepared for scoring with ``bundle``."""
    return apply_bundle_overrides(
        BY_ENTITY.latest_rows(build_model_features(master, bundle)), entities, bundle
    )


def apply_bundle_overrides(
    latest_df: DataFrame, entities: DataFrame, bundle: Bundle
) -> DataFrame:
    """Apply manual hotfix count overrides if ``bundle`` uses that feature."""
    return (
        override_hotfixes(latest_df, entities)
        if "hotfix_count" in bundle.features
        else latest_df
    )


def override_hotfixes(latest_df: DataFrame, entities: DataFrame) -> DataFrame:
    """Replace the computed hotfix count with the entity's ``hotfix_answer`` where it is not null."""
    joined = latest_df.join(
        entities.select("entity_id", "hotfix_answer"), "entity_id", "left"
    )
    return joined.withColumn(
        "hotfix_count", F.coalesce("hotfix_answer", "hotfix_count")
    ).drop("hotfix_answer")


def build_vector_assembler(
    features: Sequence[str], output_col: str = "inputs"
) -> VectorAssembler:
    """Return an assembler that combines ``features`` into a vector in the given order, converting nulls to NaN."""
    return VectorAssembler(
        inputCols=list(features), outputCol=output_col, handleInvalid="keep"
    )


def build_risk_report(scored: DataFrame, bundle: Bundle) -> DataFrame:
    """Return each prediction with its probability and the model's threshold and evaluation metrics."""
    return scored.select(
        "entity_id",
        "company",
        "date",
        "hotfix_count",
        "drop_probability",
        F.expr("round(drop_probability * 100, 1) AS probability_pct"),
        F.round(F.lit(bundle.threshold * 100), 1).alias("threshold_pct"),
        "risk_status",
        F.round(F.lit(bundle.metrics.precision_rate * 100), 1).alias("precision_pct"),
        F.round(F.lit(bundle.metrics.recall_rate * 100), 1).alias("recall_pct"),
        F.round(F.lit(bundle.metrics.pr_auc), 4).alias("pr_auc"),
    )


def score_with_bundles(
    df: DataFrame, bundles: Sequence[Bundle], *keep_cols: str
) -> DataFrame:
    """Return one row per input row and bundle, with ``keep_cols`` and the prediction. ``df`` is evaluated only once."""
    prediction_type = (
        "struct<bundle_name: string, drop_probability: double, risk_status: string>"
    )
    predictions = []
    for index, bundle in enumerate(bundles):
        probability_col = f"probability_{index}"
        df = bundle.with_probability(df, probability_col)
        predictions.append(
            F.struct(
                F.lit(bundle.name), probability_col, bundle.status(probability_col)
            ).cast(prediction_type)
        )
    prediction_array = F.array(*predictions).cast(f"array<{prediction_type}>")
    return df.select(*keep_cols, F.inline(prediction_array)).select(
        "bundle_name", *keep_cols, "drop_probability", "risk_status"
    )


def with_danger_streak(scored: DataFrame) -> DataFrame:
    """Add ``danger_streak``, the entity's number of consecutive ``danger`` rows up to and including the current row."""
    last_safe_row = F.max(F.expr(f"IF(risk_status = '{DANGER}', 0, row_no)")).over(
        BY_ENTITY.so_far
    )
    numbered = scored.withColumn("row_no", F.row_number().over(BY_ENTITY.ordered))
    return numbered.withColumn("danger_streak", F.col("row_no") - last_safe_row).drop(
        "row_no"
    )


def build_watchlist(risk_report: DataFrame) -> DataFrame:
    """Aggregate the risk report by company and rank companies by their riskiest game. Ties share a rank."""
    company_summary = risk_report.groupBy("company").agg(
        F.expr("count(*) AS n_games"),
        F.expr(f"count_if(risk_status = '{DANGER}') AS n_danger"),
        F.expr(
            f"IF(bool_or(risk_status = '{DANGER}'), '{DANGER}', '{SAFE}') AS risk_status"
        ),
        F.expr("max(probability_pct) AS probability_pct"),
        F.expr(
            "min(struct(-coalesce(probability_pct, -1), entity_id)).entity_id AS riskiest_entity_id"
        ),
    )
    companies = materialize(company_summary, "companies")
    # Rank the distinct percentages (at most 1,001 with one decimal) instead of companies to keep the global window small.
    higher_risk_window = Window.orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        companies.groupBy(F.expr("probability_pct AS level"))
        .count()
        .select(
            "level",
            (F.coalesce(F.sum("count").over(higher_risk_window), F.lit(0)) + 1).alias(
                "risk_rank"
            ),
        )
    )
    return companies.join(F.broadcast(ranks), F.expr("probability_pct <=> level")).drop(
        "level"
    )
