"""Score daily signal rows incrementally and emit an alert whenever a game's risk status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.models.bundles import SAFE, Bundle
from dipwatch.operators import features
from dipwatch.operators.crisis import CrisisIndexModel
from dipwatch.operators.series import BY_GAME, VOLATILITY_WINDOW_ROWS
from dipwatch.plans.daily import CRISIS_FIT
from dipwatch.plans.datasets import BaseDatasets
from dipwatch.runtime import cached, run_concurrently
from dipwatch.sources.schemas import LANDING_SCHEMAS
from dipwatch.sources.store import TableSpec
from dipwatch.streaming.runner import StreamJob

ALERTS = TableSpec(
    "alerts",
    "game_id bigint, obs_date date, company string, drop_probability double, risk_status string",
)
OUT_OF_ORDER = TableSpec("out_of_order", LANDING_SCHEMAS["signal_history"])

# The state needed to score a game's next row: its last seven rows, regardless of series length.
SERIES_STATE = TableSpec(
    "tails",
    """game_id bigint, obs_date date, close_price double, negative_pct double, ema_5_return double, ema_3_neg double,
       risk_status string, is_last boolean""",
    key=("game_id",),
)


def stream_risk_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
    fit: CrisisIndexModel | None = None,
) -> DataFrame:
    """Record an alert for each day a game's risk status changes under the current model. Games start as safe.

    The crisis index model is ``fit`` if given, then the bundle's own, and otherwise is fitted on the rows available
    on the first run. It is persisted and reused across restarts. All pending files are staged first and scored in
    date order, so the result does not depend on file order or ``files_per_batch``. A late row, dated on or before
    its game's last scored date, cannot change alerts already emitted and is routed to the ``out_of_order`` table.
    """
    job = StreamJob(spark, "risk_status", input_dir, output_dir, files_per_batch)
    inputs = BaseDatasets(job.landing)
    state_table = job.table(SERIES_STATE)
    fit_table = job.table(CRISIS_FIT)
    bundle = inputs.bundle(model_dir)
    if not fit_table.exists():
        fit_table.replace(
            (fit or bundle.crisis_fit or inputs.crisis_fit).to_frame(spark)
        )
    crisis_model = CrisisIndexModel.from_frame(fit_table.read())

    def process_batch(batch_df: DataFrame, label: str) -> None:
        state_df = state_table.matching(batch_df)
        watermarks_df = state_df.where("is_last").selectExpr(
            "game_id", "obs_date AS scored_until"
        )
        incoming_df = batch_df.join(watermarks_df, "game_id", "left")
        new_df = incoming_df.where("scored_until IS NULL OR obs_date > scored_until")
        with cached(
            score_incremental(state_df, new_df, crisis_model, bundle)
        ) as scored_df:
            run_concurrently(
                lambda: job.table(ALERTS).append(scored_df.where("is_alert"), label),
                lambda: job.table(OUT_OF_ORDER).append(
                    incoming_df.where("obs_date <= scored_until"), label
                ),
            )
            state_table.upsert(scored_df.where("is_tail"), label)

    job.drain(
        job.gathered(features.filter_valid_history(job.source("signal_history"))),
        process_batch,
    )
    return job.table(ALERTS).read()


def score_incremental(
    state_df: DataFrame, new_df: DataFrame, fit: CrisisIndexModel, bundle: Bundle
) -> DataFrame:
    """Score ``new_df`` as a continuation of each game's series in ``state_df``, and return the rows of both.

    ``is_alert`` flags new rows where the risk status changes, and ``is_tail`` flags the rows to retain as state.
    """
    history_df = state_df.selectExpr(
        "game_id",
        "obs_date",
        "close_price",
        "negative_pct",
        "risk_status AS known_status",
        f"IF(is_last, struct({', '.join(features.MOVING_AVERAGES)}), NULL) AS reached",
    )
    is_new = F.isnull("known_status")
    series_df = features.with_returns(
        new_df.unionByName(history_df, allowMissingColumns=True)
    )
    # Use each EMA's last value as its input on every state row, so that it resumes from exactly that value.
    last_emas = F.first("reached", ignorenulls=True).over(BY_GAME.whole)
    ema_inputs = {
        name: F.when(is_new, F.col(column)).otherwise(last_emas[name])
        for name, (column, _) in features.MOVING_AVERAGES.items()
    }
    ema_df = BY_GAME.with_moving_averages(
        series_df.withColumns(
            {**ema_inputs, "neg_ratio_pct_chg": BY_GAME.relative_change("negative_pct")}
        ),
        {name: (name, span) for name, (_, span) in features.MOVING_AVERAGES.items()},
    )
    flag_cols = {
        "is_alert": is_new
        & (
            F.col("risk_status")
            != F.lag("risk_status", default=SAFE).over(BY_GAME.ordered)
        ),
        "is_last": BY_GAME.is_last(),
        "is_tail": F.lead("obs_date", VOLATILITY_WINDOW_ROWS)
        .over(BY_GAME.ordered)
        .isNull(),
    }
    return (
        bundle.score(features.with_row_features(ema_df, fit))
        .withColumn("risk_status", F.coalesce("known_status", "risk_status"))
        .withColumns(flag_cols)
        .select(*state_df.columns, "company", "drop_probability", "is_alert", "is_tail")
    )
