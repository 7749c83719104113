"""Parse saved HTML pages that list a game's builds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.functions import html
from dipwatch.functions.text import trimmed
from dipwatch.functions.urls import resolve_url

# Build table layout: the tbody id, the number of cells per build, and the cell index of each field.
BUILD_TABLE_ID = "js-builds"
CELLS_PER_BUILD = 7
DATE_CELL = 0
DAY_CELL = 1
TIME_CELL = 2
TITLE_CELL = 3
BUILD_ID_CELL = 6
TITLE_SEPARATOR = "·"


def extract_builds(pages_df: DataFrame) -> DataFrame:
    """Return one row per build on each page, with a 1-based ``row_no`` and the page's ``game``.

    A page without builds yields one row with a null ``row_no``, and ``has_table`` indicates whether the table itself
    was found, so a single pass over the pages feeds both the patch log and the report. Nested tables are not
    supported.
    """
    heading = html.extract_first_element("html", "h1", itemprop="name")
    page_title = F.substring_index(
        html.visible_text(html.extract_first_element("html", "title")),
        TITLE_SEPARATOR,
        1,
    )
    game = F.when(F.col("heading").isNull(), F.trim(page_title)).otherwise(
        html.visible_text(F.col("heading"))
    )
    table_rows = F.transform(
        html.extract_tag_contents("builds", "tr"),
        lambda row: html.extract_tag_contents(row, "td"),
    )
    builds_df = (
        pages_df.withColumn("html", html.strip_non_rendered("html"))
        .withColumns(
            {
                "heading": heading,
                "builds": html.extract_first_element(
                    "html", "tbody", id=BUILD_TABLE_ID
                ),
            }
        )
        .withColumns({"game": game, "has_table": F.col("builds").isNotNull()})
        .select(
            "*",
            F.posexplode_outer(
                F.filter(table_rows, lambda cells: F.size(cells) >= CELLS_PER_BUILD)
            ),
        )
        .withColumnsRenamed({"col": "cells"})
        .withColumn(
            "anchor", html.extract_first_element(F.get("cells", TITLE_CELL), "a")
        )
    )
    html_by_field = {
        "patch_date": F.get("cells", DATE_CELL),
        "patch_day": F.get("cells", DAY_CELL),
        "patch_time": F.get("cells", TIME_CELL),
        "patch_title": F.coalesce("anchor", F.get("cells", TITLE_CELL)),
        "build_id": F.get("cells", BUILD_ID_CELL),
    }
    return (
        builds_df.withColumn(
            "texts", F.transform(F.array(*html_by_field.values()), html.visible_text)
        )
        .withColumn("href", html.extract_attribute(F.col("anchor"), "href"))
        .withColumn("href", trimmed(html.decode_references(F.col("href"))))
        .select(
            "page_id",
            F.expr("pos + 1").alias("row_no"),
            "entity_id",
            "game",
            *(
                F.get("texts", index).alias(name)
                for index, name in enumerate(html_by_field)
            ),
            F.coalesce(resolve_url(F.col("url"), F.col("href")), F.lit("")).alias(
                "patch_link"
            ),
            "fetched_at",
            "has_table",
        )
    )


def filter_build_rows(extracted_df: DataFrame) -> DataFrame:
    """Return the build rows, dropping the placeholder rows for pages without builds."""
    return extracted_df.where("row_no IS NOT NULL").drop("has_table")


def pages_without_table(extracted_df: DataFrame) -> DataFrame:
    """Return the pages with no build table, such as sign-in pages and pages saved without content."""
    return extracted_df.where("NOT has_table").select("page_id", "entity_id")


def get_latest_page_builds(builds_df: DataFrame) -> DataFrame:
    """Return the builds from each entity's latest page that has any, breaking ties by highest ``page_id``."""
    pages_df = builds_df.where("row_no = 1")
    latest_df = pages_df.groupBy("entity_id").agg(
        F.expr("max(struct(fetched_at, page_id)).page_id AS page_id")
    )
    return builds_df.join(latest_df.select("page_id"), "page_id", "left_semi")
