"""Parse JSON responses from the review API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_TYPE = (
    "struct<review_id: bigint, author: struct<author_id: bigint, playtime_at_review: bigint>,"
    " timestamp_created: bigint, voted_up: boolean>"
)

# Spark ignores anything after the first JSON value, so each body is wrapped in {"page": [...], "seal": <body hash>}.
# A body cannot contain its own hash, so a matching hash and a single page mean the body is exactly one complete value.
_ENVELOPE_FIELDS = "seal bigint, damaged string"
_FULL_PAGE_SCHEMA = f"page array<struct<cursor: string, reviews: array<{REVIEW_TYPE}>>>, {_ENVELOPE_FIELDS}"
_CURSOR_ONLY_SCHEMA = f"page array<struct<cursor: string>>, {_ENVELOPE_FIELDS}"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

REVIEW_COLUMNS = (
    "page_id",
    "item_no",
    "entity_id",
    "lang",
    "review_id",
    "author_id",
    "timestamp_created",
    "playtime",
    "voted_up",
)


def _reject_reason_sql(review: str) -> str:
    """Return a SQL expression for the reject reason of the array element ``review``, which is null if it is valid."""
    return f"""CASE WHEN {review}.timestamp_created IS NULL THEN 'no_timestamp'
                    WHEN {review}.author.playtime_at_review IS NULL THEN 'no_playtime'
                    WHEN {review}.voted_up IS NULL THEN 'no_vote' END"""


def _is_valid_envelope_sql(envelope: str) -> str:
    """Return a SQL predicate that checks that a parsed envelope contains exactly one well-formed object."""
    return f"""{envelope}.damaged IS NULL AND {envelope}.seal = seal
               AND size({envelope}.page) = 1 AND get({envelope}.page, 0) IS NOT NULL"""


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page's ``body``, replacing it with ``status``, ``next_cursor`` and an ``items`` array.

    The status is ``http_error``, ``malformed``, ``empty`` or ``ok``. A body that matches the schema is parsed once.
    The rest fall back to element-by-element parsing, so a type mismatch in one review does not affect the others.

    Materialize the result before filtering on the new columns, or predicate pushdown will repeat the parse.
    """
    passthrough_cols = [column for column in pages_df.columns if column != "body"]
    envelope_json = F.expr(
        """IF(http_status = 200, concat('{"page":[', body, '],"seal":', seal, '}'), NULL)"""
    )
    needs_fallback = F.isnotnull("typed.damaged")
    # Blank out string values first, so a string element that contains JSON is not mistaken for an object.
    blanked_body = F.regexp_replace(
        F.when(needs_fallback, F.col("body")), _KEY_OR_STRING_PATTERN, "$1$2$3"
    )
    fallback_cols = {
        "untyped": F.from_json(
            F.when(needs_fallback, envelope_json),
            _CURSOR_ONLY_SCHEMA,
            _STRICT_JSON_OPTIONS,
        ),
        "elements": F.from_json(blanked_body, "reviews array<string>")["reviews"],
    }
    reviews_sql = f"transform(elements, text -> IF(startswith(text, '{{'), from_json(text, '{REVIEW_TYPE}'), NULL))"
    page_sql = f"""
        CASE WHEN {_is_valid_envelope_sql("typed")} THEN typed.page[0]
             WHEN {_is_valid_envelope_sql("untyped")} THEN named_struct('cursor', untyped.page[0].cursor, 'reviews', {reviews_sql})
        END"""
    status_sql = """
        CASE WHEN NOT http_status <=> 200 THEN 'http_error' WHEN page IS NULL THEN 'malformed'
             WHEN size(page.reviews) > 0 THEN 'ok' ELSE 'empty' END"""
    return (
        pages_df.withColumn("seal", F.xxhash64("body"))
        .withColumn(
            "typed", F.from_json(envelope_json, _FULL_PAGE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumns(fallback_cols)
        .selectExpr(*passthrough_cols, f"{page_sql} AS page")
        .selectExpr(
            *passthrough_cols,
            f"{status_sql} AS status",
            "page.cursor AS next_cursor",
            "page.reviews AS items",
        )
    )


def extract_reviews(parsed_df: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per valid review. ``item_no`` is its position on the page, counting rejected elements."""
    return (
        _explode_items(parsed_df)
        .where(f"{_reject_reason_sql('item')} IS NULL")
        .selectExpr(
            "*",
            "item.*",
            "item.author.author_id",
            "item.author.playtime_at_review AS playtime",
        )
        .select(*REVIEW_COLUMNS, *page_columns)
    )


def extract_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return one row with a ``reason`` per unreadable page (null ``item_no``) and per rejected element."""
    reason_sql = f"CASE status WHEN 'ok' THEN {_reject_reason_sql('item')} WHEN 'empty' THEN NULL ELSE status END"
    return (
        _explode_items(parsed_df)
        .selectExpr("page_id", "entity_id", "item_no", f"{reason_sql} AS reason")
        .dropna(subset="reason")
    )


def build_page_ledger(parsed_df: DataFrame) -> DataFrame:
    """Return one row per page with its status and its counts of valid and rejected reviews."""
    return parsed_df.selectExpr(
        "page_id",
        "entity_id",
        "status",
        f"IF(status = 'ok', size(filter(items, item -> {_reject_reason_sql('item')} IS NULL)), 0) AS n_reviews",
        f"IF(status = 'ok', size(filter(items, item -> {_reject_reason_sql('item')} IS NOT NULL)), 0) AS n_dropped",
    )


def _explode_items(parsed_df: DataFrame) -> DataFrame:
    # With an inner explode, Spark would infer a filter for empty arrays and re-parse every body to evaluate it.
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("items").alias("place", "item")
    )
    return exploded_df.withColumn("item_no", F.expr("place + 1"))
