"""Streaming jobs that incrementally update the review tables as pages, reviews and patches arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.dates import (
    SECONDS_PER_HOUR,
    epoch_to_timestamp,
    seconds_since_epoch,
)
from dipwatch.operators import events, reviews, versions
from dipwatch.operators.skew import build_data_skipping_filter
from dipwatch.plans.daily import REVIEW_SUMMARY
from dipwatch.plans.datasets import BaseDatasets
from dipwatch.plans.intake import PAGE_QUARANTINE, PAGE_REVIEWS
from dipwatch.runtime import cached, run_concurrently
from dipwatch.sizing import tune_for_input_size
from dipwatch.sources import review_pages
from dipwatch.sources.schemas import LANDING_SCHEMAS
from dipwatch.sources.store import TableSpec
from dipwatch.streaming.runner import StreamJob

LATE_AFTER_SECONDS = 72 * SECONDS_PER_HOUR

# A surge is a sliding window with at least SURGE_MIN_VOTES votes, of which at least half are negative.
SURGE_WINDOW = "24 hours"
SURGE_SLIDE = "6 hours"
SURGE_MIN_VOTES = 10

_DAY_KEY = ("entity_id", "date")

PAGE_LEDGER = TableSpec(
    "ledger",
    "page_id bigint, entity_id bigint, status string, n_reviews int, n_dropped int",
)
DAILY_VOTES = TableSpec(
    "daily_votes", REVIEW_SUMMARY.schema, key=_DAY_KEY, month_of="date"
)
LATE_REVIEWS = TableSpec("late_reviews", LANDING_SCHEMAS["reviews"])
REVIEW_DAYS = TableSpec(
    "review_days",
    "entity_id bigint, date date, total_votes bigint, negative_votes bigint, is_target boolean",
    key=_DAY_KEY,
    month_of="date",
)
CURRENT_REVIEWS = TableSpec(
    "standing_reviews",
    f"{LANDING_SCHEMAS['reviews']}, was_up boolean, was_down boolean",
    key=("review_id",),
)
LIVE_SCORES = TableSpec(
    "live_scores",
    "entity_id bigint, n_reviews bigint, n_negative bigint, n_changed bigint",
    key=("entity_id",),
    keep="n_reviews > 0",
)
SURGES = TableSpec(
    "surges",
    "entity_id bigint, window_start bigint, total_votes bigint, negative_votes bigint, negative_ratio double",
    key=("entity_id", "window_start"),
    keep="2 * negative_votes >= total_votes",
)


def stream_review_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flatten incoming review pages and return the ledger of each page's status and review counts."""
    job = StreamJob(spark, "review_pages", input_dir, output_dir, files_per_batch)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(review_pages.parse_pages(batch_df)) as parsed:
            run_concurrently(
                lambda: job.table(PAGE_REVIEWS).append(
                    review_pages.extract_reviews(parsed), batch_label
                ),
                lambda: job.table(PAGE_QUARANTINE).append(
                    review_pages.extract_rejects(parsed), batch_label
                ),
                lambda: job.table(PAGE_LEDGER).append(
                    review_pages.build_page_ledger(parsed), batch_label
                ),
            )

    job.drain(job.source("review_pages"), process_batch)
    return job.table(PAGE_LEDGER).read()


@tune_for_input_size("entities", "reviews")
def stream_daily_review_votes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each game's daily vote shares, routing reviews that arrive over 72 hours late to a separate table.

    Lateness is computed from each row's creation and landing timestamps rather than a watermark, so it does not
    depend on the other rows in the micro-batch, and late rows can be retained.
    """
    job = StreamJob(spark, "daily_review_votes", input_dir, output_dir, files_per_batch)
    entities = BaseDatasets(job.landing).entities
    daily_table = job.table(DAILY_VOTES)
    is_late = (
        seconds_since_epoch(F.col("landed_at")) - F.col("timestamp_created")
        > LATE_AFTER_SECONDS
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        votes = reviews.with_vote_shares(
            reviews.count_daily_votes(batch_df.where(~is_late), entities)
        )
        run_concurrently(
            lambda: daily_table.merge(
                votes,
                lambda df: reviews.with_vote_shares(reviews.sum_votes(df)),
                batch_label,
            ),
            lambda: job.table(LATE_REVIEWS).append(
                batch_df.where(is_late), batch_label
            ),
        )

    job.drain(reviews.filter_eligible_reviews(job.source("reviews")), process_batch)
    return daily_table.read()


@tune_for_input_size("entities", "reviews", "patches")
def stream_event_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the vote shares for launch and patch days from the review and patch streams.

    A stream-stream join would keep every review in state indefinitely. Instead, both streams update one stored row
    per game and day: reviews add votes, and patches flag the day as a target. Returns the target days that have votes.
    """
    job = StreamJob(spark, "event_sentiment", input_dir, output_dir, files_per_batch)
    entities = BaseDatasets(job.landing).entities
    daily_table = job.table(REVIEW_DAYS)
    launch_dates = events.get_launch_window_dates(entities).withColumn(
        "is_target", F.lit(True)
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*_DAY_KEY).agg(
            F.expr("sum(total_votes) AS total_votes"),
            F.expr("sum(negative_votes) AS negative_votes"),
            F.expr("count_if(is_target) > 0 AS is_target"),
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        votes = reviews.count_daily_votes(batch_df.where("is_review"), entities).join(
            launch_dates, list(_DAY_KEY), "left"
        )
        patch_dates = events.get_patch_window_dates(
            batch_df.where("NOT is_review"), entities
        ).withColumn("is_target", F.lit(True))
        daily_table.merge(
            votes.unionByName(patch_dates, allowMissingColumns=True),
            aggregate_by_day,
            batch_label,
        )

    review_stream = reviews.filter_eligible_reviews(job.source("reviews")).selectExpr(
        "entity_id",
        "lang",
        "timestamp_created",
        "playtime",
        "voted_up",
        "true AS is_review",
    )
    patch_stream = job.source("patches").selectExpr(
        "entity_id", "patch_date", "patch_time", "false AS is_review"
    )
    job.drain(
        review_stream.unionByName(patch_stream, allowMissingColumns=True), process_batch
    )
    return reviews.with_vote_shares(
        daily_table.read().where("is_target AND total_votes > 0")
    )


def stream_review_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert reviews and update each game's live score, counting only the latest vote of each review.

    Scores are updated with per-batch deltas and are never fully recomputed. The current reviews are stored sorted
    by review ID, so data skipping limits reads to the parts of files near the incoming IDs.
    """
    job = StreamJob(spark, "review_upsert", input_dir, output_dir, files_per_batch)
    reviews_table = job.table(CURRENT_REVIEWS)
    scores_table = job.table(LIVE_SCORES)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        existing = reviews_table.matching(batch_df)
        if reviews_table.exists():
            existing = existing.where(build_data_skipping_filter(batch_df, "review_id"))
        with cached(
            versions.deduplicate_review_versions(
                versions.to_review_versions(batch_df).unionByName(existing)
            )
        ) as merged:
            scores_table.merge(
                versions.compute_score_deltas(existing, merged),
                versions.add_scores,
                batch_label,
            )
            reviews_table.upsert(merged.sortWithinPartitions("review_id"), batch_label)

    job.drain(job.source("reviews"), process_batch)
    return scores_table.read().selectExpr(
        "entity_id",
        "n_reviews",
        "n_negative",
        "n_negative / n_reviews AS negative_ratio",
        "n_changed",
    )


def stream_negative_surge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of the 24-hour windows in which at least half of a game's reviews were negative.

    There is no watermark because reviews count however late they arrive. Late positive reviews can retract an alert.
    """
    job = StreamJob(spark, "negative_surge", input_dir, output_dir, files_per_batch)
    # Vote counts only increase, so a window below the minimum has no earlier alert to retract.
    windows = (
        reviews.filter_eligible_reviews(job.source("reviews"))
        .withColumn("created", epoch_to_timestamp(F.col("timestamp_created")))
        .groupBy("entity_id", F.window("created", SURGE_WINDOW, SURGE_SLIDE))
        .agg(*reviews.build_vote_aggregates())
        .where(f"total_votes >= {SURGE_MIN_VOTES}")
        .selectExpr(
            "*",
            "unix_seconds(window.start) AS window_start",
            "negative_votes / total_votes AS negative_ratio",
        )
    )
    return job.mirror(windows, SURGES)
