"""Jobs that incrementally update persistent tables as new loads arrive.

Each job is restartable and idempotent, so reprocessing a load is safe. A merge writes only the keys present in its
load.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.operators import prices, trends, versions
from dipwatch.operators.reviews import ENTITY_DATE_KEY
from dipwatch.plans.daily import FINANCE
from dipwatch.plans.datasets import BaseDatasets
from dipwatch.runtime import run_concurrently, materialize, scratch_dir
from dipwatch.settings import DEFAULT_RUN_DATE, RunWindow
from dipwatch.sources import patch_pages, review_pages
from dipwatch.sources.landing import Landing
from dipwatch.sources.schemas import LANDING_SCHEMAS
from dipwatch.sources.store import StoredTable, TableSpec

BARS = TableSpec(
    "bars",
    """ticker string, bar_date date, close_price double, volume bigint,
       first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz""",
    key=("ticker", "bar_date"),
    month_of="bar_date",
)
TREND_DAYS = TableSpec(
    "trend_days",
    """entity_id bigint, trend_date date,
       en_crash int, en_bug int, en_optimization int, en_patch int, en_partial boolean, en_fetched_at timestamp_ntz,
       ko_optimization int, ko_bug int, ko_patch int, ko_update int, ko_partial boolean, ko_fetched_at timestamp_ntz""",
    key=("entity_id", "trend_date"),
    month_of="trend_date",
)
REVIEW_ARCHIVE = TableSpec(
    "review_archive",
    """review_id bigint, entity_id bigint, author_id bigint, lang string, timestamp_created bigint, playtime bigint,
       voted_up boolean, seen_at timestamp_ntz, action string, page_id bigint, item_no int""",
    key=("review_id",),
)
PATCH_LOG = TableSpec(
    "patch_log",
    """entity_id bigint, build_id string, patch_date string, patch_day string, patch_time string, patch_title string,
       patch_link string, action string, fetched_at timestamp_ntz, page_id bigint, row_no int""",
    key=("entity_id", "build_id"),
)
BUILD_QUARANTINE = TableSpec(
    "quarantine/builds_without_id",
    f"{LANDING_SCHEMAS['patches']}, page_id bigint, row_no int",
)
FINANCE_HISTORY = TableSpec(
    "finance_history",
    f"{FINANCE.schema}, run_date date",
    key=("entity_id", "date"),
    month_of="date",
)

DEFAULT_BAR_CUTOFFS = (date(2024, 3, 4), date(2024, 4, 1))
DEFAULT_TREND_CUTOFFS = (date(2024, 4, 1),)
DEFAULT_RUN_DATES = (date(2024, 3, 26), date(2024, 3, 29), DEFAULT_RUN_DATE)

_FIRST_LOAD = "first-load"


def merge_bars(
    target_table: StoredTable, bars_df: DataFrame, label: str | None = None
) -> DataFrame:
    """Merge a load of price bars into the target table. An older download never overwrites a newer one."""
    return target_table.merge(
        prices.to_bar_versions(bars_df), prices.standing_bars, label
    )


def price_bars_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_BAR_CUTOFFS,
) -> DataFrame:
    """Upsert one price bar per ticker and date, splitting the downloads into incremental loads at ``cutoffs``."""
    target_table = BARS.at(spark, output_dir or scratch_dir(spark, "upkeep"))
    for load in Landing(spark, input_dir).loads(*cutoffs):
        merge_bars(target_table, load.table("price_bars"))
    return target_table.read()


def trend_store_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_TREND_CUTOFFS,
) -> DataFrame:
    """Upsert one row of search interest per game and date, using the latest batch for each language."""
    target_table = TREND_DAYS.at(spark, output_dir or scratch_dir(spark, "upkeep"))
    for load in Landing(spark, input_dir).loads(*cutoffs):
        target_table.merge(BaseDatasets(load).trend_feeds, trends.standing_days)
    return trends.fill_missing_values(target_table.read()).select(
        *TREND_DAYS.key,
        *trends.VALUE_COLUMNS,
        trends.is_any_feed_partial().alias("is_partial"),
        "en_fetched_at",
        "ko_fetched_at",
    )


def review_archive_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge crawled reviews into the review archive, keeping the latest version of each.

    The first run seeds the archive from the landed reviews. Later runs ingest only crawled pages.
    """
    landing = Landing(spark, input_dir)
    target_table = REVIEW_ARCHIVE.at(spark, output_dir or scratch_dir(spark, "upkeep"))

    def read_crawled_reviews() -> DataFrame:
        extracted_df = review_pages.extract_reviews(
            review_pages.parse_pages(landing.table("review_pages")), "fetched_at"
        )
        return materialize(
            versions.deduplicate_crawled_reviews(extracted_df), "crawled-reviews"
        )

    initial_load_df = versions.deduplicate_archived_reviews(landing.table("reviews"))
    crawled_df, _ = run_concurrently(
        read_crawled_reviews, lambda: target_table.replace(initial_load_df, _FIRST_LOAD)
    )
    target_table.upsert(
        versions.REVIEW_DEDUP_RULE.updates(
            target_table.matching(crawled_df), crawled_df
        )
    )
    return target_table.read().drop("page_id", "item_no")


def patch_log_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge builds from saved patch pages into the patch log, and quarantine rows without a build id.

    The first run seeds the table from the landed patch log. Later runs ingest only saved pages.
    """
    landing = Landing(spark, input_dir)
    base_dir = output_dir or scratch_dir(spark, "upkeep")
    target_table = PATCH_LOG.at(spark, base_dir)
    landed_df = versions.to_build_versions(landing.table("patches"))

    def read_crawled_builds() -> DataFrame:
        builds_df = patch_pages.filter_build_rows(
            patch_pages.extract_builds(landing.table("patch_pages"))
        )
        return materialize(builds_df.select(*landed_df.columns), "builds")

    initial_load_df = versions.deduplicate_builds(landed_df).withColumn(
        "action", F.lit("kept")
    )
    crawled_df, _ = run_concurrently(
        read_crawled_builds, lambda: target_table.replace(initial_load_df, _FIRST_LOAD)
    )
    incoming_df = versions.deduplicate_builds(crawled_df)
    run_concurrently(
        lambda: target_table.upsert(
            versions.BUILD_DEDUP_RULE.updates(
                target_table.matching(incoming_df), incoming_df
            )
        ),
        lambda: BUILD_QUARANTINE.at(spark, base_dir).replace(
            versions.find_builds_without_id(landed_df.union(crawled_df))
        ),
    )
    return target_table.read().drop("fetched_at", "page_id", "row_no")


def finance_daily_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = DEFAULT_RUN_DATES,
) -> DataFrame:
    """Upsert each run's 30-day window into the finance history, using only the bars downloaded by its run date.

    Completed run dates are skipped, and a run never overwrites rows from a later run date.
    """
    landing = Landing(spark, input_dir)
    entities_df = BaseDatasets(landing).entities
    target_table = FINANCE_HISTORY.at(spark, output_dir or scratch_dir(spark, "upkeep"))
    for run_date in run_dates:
        window = RunWindow(run_date)
        finance_df = prices.build_recent_finance(
            entities_df,
            landing.arrived(before=window.next_day).table("price_bars"),
            window,
        )
        if target_table.exists():
            finance_df = finance_df.join(
                target_table.read(window.months).where(F.col("run_date") > run_date),
                ENTITY_DATE_KEY,
                "left_anti",
            )
        target_table.upsert(
            finance_df.withColumn("run_date", F.lit(run_date)), label=f"run-{run_date}"
        )
    return target_table.read()
