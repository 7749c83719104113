"""Daily pipeline: process prices, reviews and search trends, then build the master table and the risk report.

Each stage upserts a CSV table by entity: a rerun replaces the rows of the entities it produces and preserves the
rest. It also writes a report of the entities that it excluded.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dipwatch.models import scoring
from dipwatch.models.bundles import Bundle
from dipwatch.operators import coverage, events, features, master, patches, trends
from dipwatch.operators.crisis import FIT_SCHEMA, CrisisIndexModel
from dipwatch.operators.entities import find_excluded_entities
from dipwatch.plans.datasets import (
    Recent,
    load_recent_datasets,
    load_single_stage_datasets,
)
from dipwatch.runtime import run_concurrently, materialize, scratch_dir
from dipwatch.settings import DEFAULT_RUN_DATE
from dipwatch.sizing import tune_for_input_size
from dipwatch.sources import files
from dipwatch.sources.csv_files import CsvFormat
from dipwatch.sources.store import StoredTable, TableSpec

log = logging.getLogger(__name__)

RUN_INPUT_TABLES = (
    "entities",
    "price_bars",
    "review_pages",
    "patches",
    "trend_en",
    "trend_ko",
    "term_taxonomy",
    "signal_history",
)
# Size of a run's data relative to its inputs. It grows mostly because the trend summary has one row per term.
RUN_EXPANSION_FACTOR = 2
# The same ratio for the trend summary alone.
SUMMARY_EXPANSION_FACTOR = 4


def _build_per_entity_csv_spec(
    name: str, schema: str, order_by: tuple[str, ...] = ("date",)
) -> TableSpec:
    """Build an output table spec. Each entity has at most a month of rows, so colocating them does not risk skew."""
    return TableSpec(
        name,
        schema,
        key=("entity_id",),
        csv=CsvFormat(keep_together="entity_id", order_by=order_by),
    )


FINANCE = _build_per_entity_csv_spec(
    "finance",
    """entity_id bigint, date date, close_price double, volume bigint, company string, window_start date,
       daily_return double, volatility_7d double""",
)
REVIEW_SUMMARY = _build_per_entity_csv_spec(
    "review_summary",
    """entity_id bigint, date date, total_votes bigint, positive_votes bigint, negative_votes bigint,
       negative_ratio double, positive_ratio double""",
)
TREND_SUMMARY = _build_per_entity_csv_spec(
    "trend_summary",
    """entity_id bigint, date date, game string, event string, event_date date, days_from_event int, lang string,
       category string, keyword string, raw_keyword string, value int""",
    order_by=trends.SUMMARY_SORT_COLUMNS,
)
MASTER = _build_per_entity_csv_spec(
    "master",
    """entity_id bigint, date date, company string, close_price double, volume bigint, window_start date,
       daily_return double, volatility_7d double, negative_pct double, trend_value double, hotfix_count bigint,
       crisis_index double, crisis_index_scaled double, market_cap double""",
)
RISK_REPORT = _build_per_entity_csv_spec(
    "risk_report",
    """entity_id bigint, company string, date date, hotfix_count bigint, drop_probability double,
       probability_pct double, threshold_pct double, risk_status string, precision_pct double, recall_pct double,
       pr_auc double""",
)
CRISIS_FIT = TableSpec("crisis_fit", FIT_SCHEMA)

WITHOUT_FINANCE, WITHOUT_REVIEWS, WITHOUT_TREND, WITHOUT_MASTER = (
    TableSpec(f"reports/without_{output}", "entity_id bigint, reason string")
    for output in ("finance", "reviews", "trend", "master")
)
UNDATED_PATCHES = TableSpec(
    "reports/undated_patches", "entity_id bigint, build_id string, patch_date string"
)


class PipelineStages:
    """Pipeline stages that share one output directory. Each stage writes its table and returns it as read back."""

    def __init__(self, datasets: Recent, output_dir: str | None):
        self.run = datasets
        self.folder = output_dir or scratch_dir(datasets.spark, "daily")

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the output table for ``spec``."""
        return spec.at(self.run.spark, self.folder)

    def finance(self) -> DataFrame:
        """Write the finance table."""
        reason_expr = "IF(company IS NULL, 'blank_company', IF(ticker IS NULL, 'blank_ticker', 'no_bars'))"
        return self._publish(FINANCE, self.run.finance, WITHOUT_FINANCE, reason_expr)

    def reviews(self) -> DataFrame:
        """Write the review summary."""
        reason_expr = "IF(NOT has_app_id, 'bad_app_id', IF(zone IS NULL, 'bad_zone', 'no_counted_review'))"
        return self._publish(
            REVIEW_SUMMARY, self.run.sentiment, WITHOUT_REVIEWS, reason_expr
        )

    def trend(self) -> DataFrame:
        """Write the trend summary."""
        reason_expr = (
            "IF(en_brand IS NULL OR ko_brand IS NULL, 'blank_brand', 'no_batch')"
        )
        return self._publish(
            TREND_SUMMARY, self.run.trend_summary, WITHOUT_TREND, reason_expr
        )

    def calibrate(self) -> DataFrame:
        """Write the fitted crisis index parameters."""
        return (
            self.table(CRISIS_FIT)
            .replace(self.run.crisis_fit.to_frame(self.run.spark))
            .read()
        )

    def merge(
        self,
        finance: DataFrame,
        sentiment_df: DataFrame,
        trend: DataFrame,
        fit: DataFrame,
    ) -> DataFrame:
        """Build and write the master table from the outputs of the four upstream stages."""
        datasets = self.run
        joined_df = master.join_signals(
            finance, sentiment_df, self._peaks(trend), datasets.hotfixes
        )
        master_df = master.build_recent_master(
            joined_df, datasets.entities, CrisisIndexModel.from_frame(fit)
        )
        written_df, *_ = run_concurrently(
            lambda: self.write(MASTER, master_df),
            lambda: self.table(WITHOUT_MASTER).replace(self._excluded()),
            lambda: self.table(UNDATED_PATCHES).replace(
                patches.find_invalid_dates(datasets.table("patches"))
            ),
        )
        return written_df

    def predict(self, master_rows: DataFrame, bundle: Bundle) -> DataFrame:
        """Score the entities in ``master_rows`` and write the risk report."""
        latest_df = scoring.get_latest_features(
            features.mark_ema_inputs_non_nullable(master_rows),
            self.run.entities,
            bundle,
        )
        return self.write(
            RISK_REPORT, scoring.build_risk_report(bundle.score(latest_df), bundle)
        )

    def write(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Upsert ``df`` into an output table by entity."""
        return self.table(spec).upsert(df).read()

    def _peaks(self, trend: DataFrame) -> DataFrame:
        return trends.compute_summary_peaks(trend)

    def _excluded(self) -> DataFrame:
        return coverage.get_first_missing_reason(
            no_finance=self.table(WITHOUT_FINANCE).require(),
            no_reviews=self.table(WITHOUT_REVIEWS).require(),
            no_trend=self.table(WITHOUT_TREND).require(),
            bad_market_cap=self.run.entities.where("market_cap IS NULL"),
        )

    def _publish(
        self,
        output_spec: TableSpec,
        df: DataFrame,
        report_spec: TableSpec,
        reason_expr: str,
    ) -> DataFrame:
        written_df = self.write(output_spec, df)
        self.table(report_spec).replace(
            find_excluded_entities(self.run.entities, written_df, reason_expr)
        )
        return written_df


class DailyPipeline(PipelineStages):
    """Runs all stages in dependency order for all entities.

    A completed stage writes a marker file named with a hash of its input and output versions. The stage is skipped
    only while both are unchanged, and rerunning it also invalidates the downstream stages.
    """

    def write(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite an output table. Outputs read by several steps are materialized so the CSV is parsed only once."""
        written_df = self.table(spec).replace(df).read()
        return written_df if spec is RISK_REPORT else self._kept(spec, written_df)

    def finish(
        self, bundle: Bundle
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
        """Run incomplete or stale stages and return the finance, review, trend, master and risk report DataFrames."""

        def run_source_stage(
            stage: Callable[[], DataFrame],
            output_specs: Sequence[TableSpec],
            *input_tables: str,
        ) -> DataFrame:
            return self._if_due(stage, output_specs, self.run.version(*input_tables))

        trend_tables = ("trend_en", "trend_ko", "term_taxonomy")
        finance_df, sentiment_df, trend_df, fit_df = run_concurrently(
            lambda: run_source_stage(
                self.finance, (FINANCE, WITHOUT_FINANCE), "entities", "price_bars"
            ),
            lambda: run_source_stage(
                self.reviews,
                (REVIEW_SUMMARY, WITHOUT_REVIEWS),
                "entities",
                "patches",
                "review_pages",
            ),
            lambda: run_source_stage(
                self.trend, (TREND_SUMMARY, WITHOUT_TREND), "entities", *trend_tables
            ),
            lambda: run_source_stage(self.calibrate, (CRISIS_FIT,), "signal_history"),
        )
        # The last two stages also read entities and patches, but changes to those already rebuild the review summary.
        master_df = self._if_due(
            partial(self.merge, finance_df, sentiment_df, trend_df, fit_df),
            (MASTER, WITHOUT_MASTER, UNDATED_PATCHES),
            self._versions((FINANCE, REVIEW_SUMMARY, TREND_SUMMARY, CRISIS_FIT)),
        )
        scoring_input_versions = f"{self._versions((MASTER,))} {bundle!r}"
        report_df = self._if_due(
            partial(self.predict, master_df, bundle),
            (RISK_REPORT,),
            scoring_input_versions,
        )
        return finance_df, sentiment_df, trend_df, master_df, report_df

    def with_outcome(self, per_entity_df: DataFrame) -> DataFrame:
        """Add each entity's ``outcome`` for a completed run: ``scored``, or its first exclusion reason."""
        joined_df = per_entity_df.join(
            self.table(WITHOUT_MASTER).require(), "entity_id", "left"
        )
        return joined_df.selectExpr(
            *per_entity_df.columns, "coalesce(reason, 'scored') AS outcome"
        )

    def _if_due(
        self,
        stage: Callable[[], DataFrame],
        output_specs: Sequence[TableSpec],
        input_versions: str,
    ) -> DataFrame:
        def get_marker_path() -> str:
            digest = hashlib.sha256(
                f"{input_versions} {self._versions(output_specs)}".encode()
            ).hexdigest()
            return f"{self.folder}/_finished/{output_specs[0].name}.{digest}"

        if files.exists(self.run.spark, get_marker_path()):
            log.info("%s is up to date in %s", output_specs[0].name, self.folder)
            return self._kept(output_specs[0], self.table(output_specs[0]).read())
        result_df = stage()
        files.create_marker(self.run.spark, get_marker_path())
        return result_df

    def _kept(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        return materialize(df, spec.name)

    def _versions(self, specs: Sequence[TableSpec]) -> str:
        return " ".join(str(self.table(spec).version()) for spec in specs)


class DailyPeaksPipeline(DailyPipeline):
    """Writes the same outputs as ``DailyPipeline``, but passes on and returns daily peaks instead of the trend summary.

    The summary has one row per day and term, while downstream stages need only one per day. It is therefore
    aggregated as its CSV is read, and never materialized in full.
    """

    def _kept(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        return super()._kept(
            spec, trends.compute_summary_peaks(df) if spec is TREND_SUMMARY else df
        )

    def _peaks(self, trend: DataFrame) -> DataFrame:
        return trend


def finance_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build each entity's last 30 days of weekday prices, returns and volatility."""
    return PipelineStages(
        load_single_stage_datasets(spark, input_dir, run_date), output_dir
    ).finance()


def event_target_dates(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the recent local dates around each game's launch and patches."""
    return load_single_stage_datasets(spark, input_dir, run_date).targets


def target_day_count(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count each game's recent launch and patch days, so review fetching can skip games that have none."""
    datasets = load_recent_datasets(spark, input_dir, run_date)
    return events.count_target_dates(datasets.entities, datasets.targets)


def review_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Aggregate crawled review pages into daily vote ratios for recent launch and patch days."""
    return PipelineStages(
        load_recent_datasets(spark, input_dir, run_date), output_dir
    ).reviews()


@tune_for_input_size(
    "entities", "trend_en", "trend_ko", growth=SUMMARY_EXPANSION_FACTOR, is_written=True
)
def trend_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Combine each game's latest English and Korean search batches into a long-format table, tagged by term."""
    return PipelineStages(
        load_recent_datasets(spark, input_dir, run_date), output_dir
    ).trend()


def crisis_index_fit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the crisis index on historical data and store its parameters for ``CrisisIndexModel.from_frame``."""
    return PipelineStages(
        load_recent_datasets(spark, input_dir), output_dir
    ).calibrate()


@tune_for_input_size(*RUN_INPUT_TABLES, growth=RUN_EXPANSION_FACTOR, is_written=True)
def master_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the finance, review and trend tables, then join them with hotfix counts to build the master table."""
    stages = PipelineStages(
        load_recent_datasets(spark, input_dir, run_date), output_dir
    )
    return stages.merge(
        *run_concurrently(
            stages.finance, stages.reviews, stages.trend, stages.calibrate
        )
    )


def risk_features(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Add the seven derived model features to the run's master table."""
    return load_recent_datasets(spark, input_dir, run_date).features


def risk_prediction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the run's master table and report each entity's risk of a 2% price drop within three days."""
    stages = PipelineStages(
        load_recent_datasets(spark, input_dir, run_date), output_dir
    )
    bundle, master_df = run_concurrently(
        lambda: stages.run.bundle(model_dir), lambda: stages.run.master
    )
    return stages.predict(stages.write(MASTER, master_df), bundle)


def predict_from_master(
    spark: SparkSession, input_dir: str, output_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each entity's latest master rows in ``output_dir``, regardless of age. Fails if there are no master rows."""
    stages = PipelineStages(load_recent_datasets(spark, input_dir), output_dir)
    return stages.predict(stages.table(MASTER).require(), stages.run.bundle(model_dir))


def risk_report(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Report each entity's risk directly from the landing tables, without writing any output."""
    bundle, latest_df = load_recent_datasets(spark, input_dir, run_date).to_score(
        model_dir
    )
    return scoring.build_risk_report(bundle.score(latest_df), bundle)


def company_watchlist(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank publishers by their highest-risk game."""
    return scoring.build_watchlist(risk_report(spark, input_dir, run_date, model_dir))


@tune_for_input_size(*RUN_INPUT_TABLES, growth=RUN_EXPANSION_FACTOR)
def daily_risk_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline and return each entity's row counts, outcome and risk status.

    Each run date has its own directory, so stale output from an earlier date never masks missing output. Restarting
    an interrupted run resumes the incomplete stages and reruns those whose inputs have changed.
    """
    datasets = load_recent_datasets(spark, input_dir, run_date)
    datasets.landing.check(
        *RUN_INPUT_TABLES, *(() if model_dir else ("model_bundles",))
    )
    bundle = datasets.bundle(model_dir)
    pipeline = DailyPipeline(
        datasets, f"{output_dir or scratch_dir(spark, 'runs')}/{run_date}"
    )
    finance_df, sentiment_df, trend_df, master_df, report_df = pipeline.finish(bundle)
    counts_df = coverage.count_rows_per_entity(
        datasets.entities,
        finance_rows=finance_df,
        review_rows=sentiment_df,
        trend_rows=trend_df,
        master_rows=master_df,
    )
    return pipeline.with_outcome(counts_df).join(
        report_df.select("entity_id", "risk_status"), "entity_id", "left"
    )
