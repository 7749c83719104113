"""Jobs that validate landing data and convert it to typed tables and exchange files."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dipwatch.operators import coverage, entities, patches, prices, trends
from dipwatch.operators.crawls import traverse_crawls
from dipwatch.plans.daily import MASTER
from dipwatch.plans.datasets import load_archive_datasets, load_recent_datasets
from dipwatch.runtime import run_concurrently, materialize, scratch_dir
from dipwatch.settings import DEFAULT_RUN_DATE
from dipwatch.sizing import tune_for_input_size
from dipwatch.sources import patch_pages, review_pages
from dipwatch.sources.csv_files import CsvFormat, normalize_nulls
from dipwatch.sources.exchange_files import MASTER_HEADERS, PATCH_HEADERS
from dipwatch.sources.landing import Landing
from dipwatch.sources.schemas import LANDING_SCHEMAS
from dipwatch.sources.store import TableSpec

PATCH_FILES = TableSpec(
    "patch_files",
    LANDING_SCHEMAS["patches"],
    key=("entity_id",),
    csv=CsvFormat(
        PATCH_HEADERS,
        keep_together="entity_id",
        folder_per="entity_id",
        order_by=["row_no"],
    ),
)
# Unlike a single saved page, a game's full log is unbounded, so multiple tasks may write to its folder.
PATCH_LOG_FILES = replace(
    PATCH_FILES, csv=CsvFormat(PATCH_HEADERS, folder_per="entity_id")
)
MASTER_FILES = TableSpec(
    "master_files",
    MASTER.schema,
    key=("entity_id",),
    csv=CsvFormat(
        MASTER_HEADERS,
        keep_together="entity_id",
        folder_per="entity_id",
        order_by=["date"],
    ),
)
PAGES_WITHOUT_BUILDS = TableSpec(
    "reports/pages_without_builds", "page_id bigint, entity_id bigint"
)
PAGE_REVIEWS = TableSpec(
    "page_reviews",
    """page_id bigint, item_no int, entity_id bigint, lang string, review_id bigint, author_id bigint,
       timestamp_created bigint, playtime bigint, voted_up boolean""",
)
PAGE_QUARANTINE = TableSpec(
    "quarantine/review_pages",
    "page_id bigint, entity_id bigint, item_no int, reason string",
)


def entity_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the manually entered run parameters, and report each entity's failed validation checks."""
    return entities.validate_entities(load_archive_datasets(spark, input_dir).entities)


def dataset_slugs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each entity's file names, and flag collisions between entities."""
    return entities.find_slug_collisions(
        load_archive_datasets(spark, input_dir).entities
    )


def keyword_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the search phrases and regions that a collector should request for each game."""
    return trends.build_keyword_plan(load_archive_datasets(spark, input_dir).entities)


def source_coverage(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report source availability and freshness for each entity before a run."""
    run = load_recent_datasets(spark, input_dir, run_date)
    bars, pages, patch_log = map(run.table, ("price_bars", "review_pages", "patches"))
    return coverage.summarize_source_coverage(
        run.entities, bars, pages, run.trend_feeds, patch_log, run.window
    )


def price_bar_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count gaps, duplicates, revisions and invalid values per ticker."""
    return prices.audit_bars(Landing(spark, input_dir).table("price_bars"))


def review_cursor_walk(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Check that each review crawl paginates from its first page to the start of the run window."""
    run = load_recent_datasets(spark, input_dir, run_date)
    return traverse_crawls(
        review_pages.parse_pages(run.table("review_pages")),
        run.entities,
        run.window.start,
    )


def review_pages_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten JSON review pages into a typed table, and quarantine malformed records."""
    folder = output_dir or scratch_dir(spark, "review-pages")
    parsed_df = materialize(
        review_pages.parse_pages(Landing(spark, input_dir).table("review_pages")),
        "parsed-pages",
    )
    reviews_table, _ = run_concurrently(
        lambda: PAGE_REVIEWS.at(spark, folder).replace(
            review_pages.extract_reviews(parsed_df)
        ),
        lambda: PAGE_QUARANTINE.at(spark, folder).replace(
            review_pages.extract_rejects(parsed_df)
        ),
    )
    return reviews_table.read()


def patch_log_parse(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the patch log's dates and times, and derive each patch's local date. ``strict`` fails on invalid dates."""
    datasets = load_archive_datasets(spark, input_dir)
    return patches.with_local_date(
        datasets.table("patches"), datasets.entities, strict
    ).select(
        "entity_id", "build_id", "utc_date", "utc_seconds", "local_date", "day_shift"
    )


@tune_for_input_size("patch_pages", is_written=True)
def patch_log_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract builds from saved web pages, and write each game's patch file from its latest page."""
    folder = output_dir or scratch_dir(spark, "patch-export")
    extracted_df = materialize(
        patch_pages.extract_builds(Landing(spark, input_dir).table("patch_pages")),
        "builds",
    )
    builds_df = patch_pages.filter_build_rows(extracted_df)
    run_concurrently(
        lambda: PATCH_FILES.at(spark, folder).upsert(
            patch_pages.get_latest_page_builds(builds_df)
        ),
        lambda: PAGES_WITHOUT_BUILDS.at(spark, folder).replace(
            patch_pages.pages_without_table(extracted_df)
        ),
    )
    return builds_df.drop("fetched_at")


def patch_csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the patch log as per-game exchange files, and read them back."""
    patch_table = PATCH_LOG_FILES.at(
        spark, output_dir or scratch_dir(spark, "patch-files")
    )
    return normalize_nulls(
        patch_table.replace(Landing(spark, input_dir).table("patches")).read()
    )


def master_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the master rows as one exchange file per entity, and read them back."""
    master_table = MASTER_FILES.at(
        spark, output_dir or scratch_dir(spark, "master-files")
    )
    return master_table.upsert(
        materialize(load_recent_datasets(spark, input_dir, run_date).master, "master")
    ).read()
