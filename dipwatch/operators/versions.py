"""Deduplicate reviews and builds that have multiple versions.

Deduplication uses aggregations, so any number of duplicates of a key are reduced map-side, before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.text import trim_to_null
from dipwatch.operators.reviews import is_tracked_language, has_min_playtime

REVIEW_VALUE_COLUMNS = (
    "entity_id",
    "author_id",
    "lang",
    "timestamp_created",
    "playtime",
    "voted_up",
)
BUILD_VALUE_COLUMNS = (
    "patch_date",
    "patch_day",
    "patch_time",
    "patch_title",
    "patch_link",
)


@dataclass(frozen=True)
class DeduplicationRule:
    """Keeps the highest-ranked version per ``key``, ordered by the SQL expressions in ``rank``; nulls rank lowest."""

    key: Sequence[str]
    rank: Sequence[str]

    def winners(self, versions_df: DataFrame) -> DataFrame:
        """Return the highest-ranked version for each key."""
        value_columns = ", ".join(
            column for column in versions_df.columns if column not in self.key
        )
        top_version = F.expr(
            f"max_by(struct({value_columns}), {self._order}) AS winner"
        )
        return (
            versions_df.groupBy(*self.key)
            .agg(top_version)
            .select(*self.key, "winner.*")
        )

    def updates(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the deduplicated incoming rows that are new or outrank the stored version, with an upsert ``action``.

        Keys added by an incremental load always remain ``inserted``; keys from the initial load become ``updated``.
        """
        stored_ranks_df = stored_df.selectExpr(
            *self.key, f"{self._order} AS held_rank", "action AS held_action"
        )
        return (
            incoming_df.join(stored_ranks_df, list(self.key), "left")
            .where(f"held_rank IS NULL OR {self._order} > held_rank")
            .selectExpr(
                *incoming_df.columns,
                "IF(held_action != 'inserted', 'updated', 'inserted') AS action",
            )
        )

    @property
    def _order(self) -> str:
        return f"struct({', '.join(self.rank)})"


# Archived reviews have a null page_id, so a crawled version takes precedence when timestamps tie.
REVIEW_DEDUP_RULE = DeduplicationRule(
    key=["review_id"], rank=["seen_at", "page_id", "item_no"]
)
# Patch log builds have a null fetched_at, so any crawled version takes precedence. Within a page, keep the first row.
BUILD_DEDUP_RULE = DeduplicationRule(
    key=["entity_id", "build_id"],
    rank=["fetched_at", "page_id", "-row_no", *BUILD_VALUE_COLUMNS],
)


def deduplicate_archived_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return the latest ingested version of each archived review, as the initial load of the merged archive."""
    versions_df = reviews_df.selectExpr(
        "review_id",
        *REVIEW_VALUE_COLUMNS,
        "landed_at AS seen_at",
        "bigint(NULL) AS page_id",
        "int(NULL) AS item_no",
    )
    return REVIEW_DEDUP_RULE.winners(versions_df).withColumn("action", F.lit("kept"))


def deduplicate_crawled_reviews(crawled_df: DataFrame) -> DataFrame:
    """Return the latest crawled version of each review, dropping rows with a null review ID."""
    versions_df = crawled_df.selectExpr(
        "review_id",
        *REVIEW_VALUE_COLUMNS,
        "fetched_at AS seen_at",
        "page_id",
        "item_no",
    )
    return REVIEW_DEDUP_RULE.winners(versions_df.where("review_id IS NOT NULL"))


def to_build_versions(patches_df: DataFrame) -> DataFrame:
    """Convert patch log rows to the build version schema."""
    return patches_df.selectExpr(
        *BUILD_DEDUP_RULE.key,
        *BUILD_VALUE_COLUMNS,
        "CAST(NULL AS timestamp_ntz) AS fetched_at",
        "bigint(NULL) AS page_id",
        "int(NULL) AS row_no",
    )


def deduplicate_builds(versions_df: DataFrame) -> DataFrame:
    """Keep one version per entity and trimmed build ID, dropping blank IDs."""
    return BUILD_DEDUP_RULE.winners(
        versions_df.withColumn("build_id", trim_to_null("build_id")).where(
            "build_id IS NOT NULL"
        )
    )


def find_builds_without_id(versions_df: DataFrame) -> DataFrame:
    """Return the versions that cannot be merged because their build ID is null or blank."""
    return versions_df.where(trim_to_null("build_id").isNull())


def to_review_versions(reviews_df: DataFrame) -> DataFrame:
    """Convert raw reviews to the deduplicated schema by adding the vote history flags ``was_up`` and ``was_down``."""
    return reviews_df.selectExpr(
        "*", "voted_up <=> true AS was_up", "voted_up <=> false AS was_down"
    )


def deduplicate_review_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest ingested version of each review, regardless of row order or duplicates."""
    latest_df = versions_df.groupBy("review_id").agg(
        F.expr(
            f"max_by(struct({', '.join(REVIEW_VALUE_COLUMNS)}, landed_at), landed_at) AS latest"
        ),
        F.expr("bool_or(was_up) AS was_up"),
        F.expr("bool_or(was_down) AS was_down"),
    )
    return latest_df.select("review_id", "latest.*", "was_up", "was_down")


def compute_score_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compute each entity's review score change when deduplicated reviews ``before_df`` are replaced by ``after_df``."""
    signed_df = after_df.withColumn("sign", F.lit(1)).unionByName(
        before_df.withColumn("sign", F.lit(-1))
    )
    eligible_df = signed_df.where(is_tracked_language() & has_min_playtime()).where(
        "voted_up IS NOT NULL"
    )
    return add_scores(
        eligible_df.selectExpr(
            "entity_id",
            "sign AS n_reviews",
            "IF(voted_up, 0, sign) AS n_negative",
            "IF(was_up AND was_down, sign, 0) AS n_changed",
        )
    )


def add_scores(scores: DataFrame) -> DataFrame:
    """Sum review scores per entity."""
    count_columns = ("n_reviews", "n_negative", "n_changed")
    return scores.groupBy("entity_id").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )
