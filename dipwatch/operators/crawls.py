"""Traverse each crawl's pagination cursors to check that it covers the required history without gaps.

Each page has at most one successor, so a traversal either terminates or enters a cycle. Most crawls are short and are
traversed within a single row each. Long crawls use pointer jumping, which distributes a single crawl across the
cluster and needs a number of passes that is only logarithmic in its length.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.dates import local_date
from dipwatch.operators.entities import get_entity_timezones
from dipwatch.runtime import materialize

INITIAL_CURSOR = "*"
MAX_SHORT_CRAWL_PAGES = 256

_CRAWL_KEY = ["entity_id", "crawl_id"]


def traverse_crawls(
    parsed_pages: DataFrame,
    entities: DataFrame,
    since: date,
    max_short_pages: int = MAX_SHORT_CRAWL_PAGES,
) -> DataFrame:
    """Return each crawl's outcome, page and review counts, and last page, for entities with a time zone.

    The ``outcome`` is ``covered`` at a page whose last review predates the local date ``since``, ``exhausted`` at a
    page without reviews, ``loop`` at a previously visited cursor, and ``broken`` at a cursor with no readable page.
    """
    cursor_pages = materialize(
        _get_first_page_per_cursor(parsed_pages, entities, since), "cursor-answers"
    )
    crawls = cursor_pages.groupBy(*_CRAWL_KEY).agg(
        F.count("page_id").alias("n_answers")
    )
    pages = cursor_pages.where("page_id IS NOT NULL")
    long_crawls = crawls.where(F.col("n_answers") > max_short_pages)
    if long_crawls.isEmpty():
        traversals = _traverse_with_aggregate(pages)
    else:
        long_crawls = materialize(long_crawls, "long-crawls")
        traversals = _traverse_with_aggregate(
            pages.join(long_crawls, _CRAWL_KEY, "left_anti")
        ).unionByName(
            _traverse_with_pointer_jumping(
                pages.join(long_crawls, _CRAWL_KEY, "left_semi")
            )
        )
    return crawls.join(traversals, _CRAWL_KEY, "left").selectExpr(
        *_CRAWL_KEY,
        "coalesce(ending, IF(leads_on, 'loop', 'broken')) AS outcome",
        "coalesce(n_pages, 0L) AS n_pages",
        "coalesce(n_reviews, 0L) AS n_reviews",
        "last_page_id",
    )


def _get_first_page_per_cursor(
    parsed_pages: DataFrame, entities: DataFrame, since: date
) -> DataFrame:
    """Return the earliest readable page, if any, per request cursor. Pages with an ``ending`` have no successor."""
    page_expr = """IF(status IN ('ok', 'empty'), struct(
        fetched_at, page_id, next_cursor, IF(status = 'ok', size(items), 0) AS n_items,
        try_element_at(items, -1).timestamp_created AS oldest), NULL) AS page"""
    oldest_timestamp = F.col("oldest")
    is_covered = F.coalesce(
        local_date(oldest_timestamp, F.col("zone")) < since, oldest_timestamp < 0
    )
    return (
        parsed_pages.selectExpr(*_CRAWL_KEY, "request_cursor", page_expr)
        .groupBy(*_CRAWL_KEY, "request_cursor")
        .agg(F.min("page").alias("page"))
        .select(*_CRAWL_KEY, "request_cursor", "page.*")
        .join(get_entity_timezones(entities), "entity_id")
        .withColumn(
            "ending",
            F.when(F.expr("n_items = 0"), "exhausted").when(is_covered, "covered"),
        )
        .selectExpr(
            *_CRAWL_KEY,
            "request_cursor",
            "page_id",
            "n_items",
            "ending",
            "IF(ending IS NULL, next_cursor, NULL) AS onward",
        )
    )


def _traverse_with_aggregate(pages: DataFrame) -> DataFrame:
    pages_by_cursor = "map_from_entries(collect_list(struct(request_cursor, struct(page_id, n_items, ending, onward))))"
    successor = "try_element_at(by_cursor, try_element_at(path, -1).onward)"
    initial_path = (
        f"array_compact(array(try_element_at(by_cursor, '{INITIAL_CURSOR}')))"
    )
    next_path = f"IF(NOT array_contains(path.page_id, {successor}.page_id), concat(path, array({successor})), path)"
    return (
        pages.groupBy(*_CRAWL_KEY)
        .agg(F.expr(pages_by_cursor).alias("by_cursor"))
        .withColumn(
            "path",
            F.expr(
                f"aggregate(map_keys(by_cursor), {initial_path}, (path, unused) -> {next_path})"
            ),
        )
        .selectExpr(
            *_CRAWL_KEY,
            "bigint(size(path)) AS n_pages",
            "aggregate(path, 0L, (total, page) -> total + page.n_items) AS n_reviews",
            "try_element_at(path, -1).page_id AS last_page_id",
            "try_element_at(path, -1).ending AS ending",
            f"{successor} IS NOT NULL AS leads_on",
        )
    )


def _traverse_with_pointer_jumping(pages: DataFrame) -> DataFrame:
    """Traverse crawls by doubling the pointer stride on each pass.

    Before each pass, ``jump`` is the page ``stride`` steps ahead, and ``depth`` is set for all pages fewer than
    ``stride`` steps from the start.
    """
    successors = pages.selectExpr(
        *_CRAWL_KEY, "request_cursor AS onward", "page_id AS jump"
    )
    linked_pages = pages.join(successors, [*_CRAWL_KEY, "onward"], "left").selectExpr(
        *_CRAWL_KEY,
        "page_id",
        "n_items",
        "ending",
        "jump IS NOT NULL AS leads_on",
        "jump",
        f"IF(request_cursor = '{INITIAL_CURSOR}', 0L, NULL) AS depth",
    )
    state = materialize(linked_pages, "cursor-walk")
    stride = 1
    while not state.where(F.col("depth") == stride - 1).isEmpty():
        state = materialize(_advance_pointers(state, stride), "cursor-walk")
        stride = stride * 2
    return (
        state.where("depth IS NOT NULL")
        .groupBy(*_CRAWL_KEY)
        .agg(
            F.expr("count(*) AS n_pages"),
            F.expr("sum(n_items) AS n_reviews"),
            F.expr("max_by(page_id, depth) AS last_page_id"),
            F.expr("max_by(ending, depth) AS ending"),
            F.expr("max_by(leads_on, depth) AS leads_on"),
        )
    )


def _advance_pointers(state: DataFrame, stride: int) -> DataFrame:
    """Run one pointer jumping pass. Pages with a null ``jump`` bypass the self-join to avoid skew on null keys."""
    target_depths = (
        state.where("depth IS NOT NULL")
        .groupBy(F.expr("jump AS page_id"))
        .agg(F.expr(f"min(depth) + {stride} AS arrival"))
    )
    advanced = (
        state.withColumnRenamed("jump", "via")
        .join(state.selectExpr("page_id AS via", "jump"), "via")
        .drop("via")
    )
    return (
        advanced.unionByName(state.where("jump IS NULL"))
        .join(target_depths, "page_id", "left")
        .withColumn("depth", F.coalesce("depth", "arrival"))
        .drop("arrival")
    )
