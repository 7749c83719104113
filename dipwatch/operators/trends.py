"""Search trend operators: build the search phrases to request and compute daily search interest.

A batch is the response for one game in one language: about a month of daily values, normalized to 0-100 within
that batch. Batches overlap and are not rescaled here; see ``stitching`` for that.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.dates import start_of_day
from dipwatch.functions.text import last_word
from dipwatch.settings import RunWindow


class TrendFeed(NamedTuple):
    """Request configuration for one language: its region and a mapping from search term to source column."""

    lang: str
    geo: str
    columns: dict[str, str]

    def peak(self) -> Column:
        """Return the row-wise maximum of this feed's value columns, treating nulls as 0."""
        return F.expr(
            f"greatest({', '.join(f'coalesce({column}, 0)' for column in self.columns.values())})"
        )


# Search terms requested in combination with a game's brand. An empty region means worldwide.
ENGLISH_FEED = TrendFeed(
    "en",
    "",
    {
        "crash": "en_crash",
        "bug": "en_bug",
        "optimization": "en_optimization",
        "patch": "en_patch",
    },
)
KOREAN_FEED = TrendFeed(
    "ko",
    "KR",
    {
        "최적화": "ko_optimization",
        "버그": "ko_bug",
        "패치": "ko_patch",
        "업데이트": "ko_update",
    },
)
FEEDS = (ENGLISH_FEED, KOREAN_FEED)
REQUESTED_TERMS = [
    (feed, term, column) for feed in FEEDS for term, column in feed.columns.items()
]
VALUE_COLUMNS = [column for _, _, column in REQUESTED_TERMS]
PARTIAL_FLAG_COLUMNS = [f"{feed.lang}_partial" for feed in FEEDS]
SUMMARY_SORT_COLUMNS = ("game", "event", "category", "keyword", "date", "raw_keyword")

# Negative term categories, the default tag for terms missing from the taxonomy, and the event label for a run.
NEGATIVE_CATEGORIES = ("bug", "sentiment_neg")
UNKNOWN_TAG = "?"
RECENT_EVENT_TEMPLATE = "Recent {days} Days"


def filter_entities_with_brands(entities_df: DataFrame) -> DataFrame:
    """Return the ID and brands of entities that have both an English and a Korean brand."""
    return entities_df.select("entity_id", "en_brand", "ko_brand").dropna()


def build_keyword_plan(entities_df: DataFrame) -> DataFrame:
    """Return the eight search phrases to request for each game, with their language and region."""
    stack_args = ", ".join(
        f"{term_no}, '{feed.lang}', '{feed.geo}', '{term}', concat({feed.lang}_brand, ' {term}')"
        for term_no, (feed, term, _) in enumerate(REQUESTED_TERMS, start=1)
    )
    return filter_entities_with_brands(entities_df).selectExpr(
        "entity_id",
        f"stack({len(REQUESTED_TERMS)}, {stack_args}) AS (term_no, lang, geo, term, raw_keyword)",
    )


def union_feeds(english_df: DataFrame, korean_df: DataFrame) -> DataFrame:
    """Union both feeds into one wide schema, leaving the other language's columns null in each row."""
    english_df, korean_df = (
        df.withColumnsRenamed(
            {
                "fetched_at": f"{feed.lang}_fetched_at",
                "is_partial": f"{feed.lang}_partial",
            }
        )
        for feed, df in zip(FEEDS, (english_df, korean_df), strict=True)
    )
    return english_df.unionByName(korean_df, allowMissingColumns=True)


def standing_days(wide: DataFrame) -> DataFrame:
    """Deduplicate to one wide row per entity and day, using the latest fetch for each language.

    Row order and duplicates do not affect the result. One aggregation replaces two deduplications and a full outer join.
    """
    latest_exprs = [
        F.expr(f"max_by({column}, {feed.lang}_fetched_at) AS {column}")
        for feed in FEEDS
        for column in (
            *feed.columns.values(),
            f"{feed.lang}_partial",
            f"{feed.lang}_fetched_at",
        )
    ]
    return wide.groupBy("entity_id", "trend_date").agg(*latest_exprs)


def is_any_feed_partial() -> Column:
    """Check whether either language's latest row was fetched before its day had ended."""
    return F.expr("coalesce(en_partial OR ko_partial, false)")


def is_fetched_by_run_date(window: RunWindow) -> Column:
    """Check whether a row from either feed was fetched by the end of the run date."""
    return F.coalesce("en_fetched_at", "ko_fetched_at") < start_of_day(window.next_day)


def is_in_report_window(window: RunWindow) -> Column:
    """Check whether a row's trend date falls within the run's reporting window."""
    return F.col("trend_date").between(window.start, window.run_date)


def get_latest_batches(wide: DataFrame, window: RunWindow) -> DataFrame:
    """Return each entity's latest English and Korean batches within the reporting window, aligned by date.

    If the latest batch has no dates in the window, older batches must not be used as a fallback. It is therefore
    identified from the IDs and fetch times of rows for all dates, while values are read only for the window.
    """
    fetched_df = wide.where(is_fetched_by_run_date(window))
    latest_fetch_df = fetched_df.groupBy("entity_id").agg(
        *(F.expr(f"max({lang}_fetched_at) AS {lang}_newest") for lang, *_ in FEEDS)
    )
    return (
        standing_days(fetched_df.where(is_in_report_window(window)))
        .join(latest_fetch_df, "entity_id")
        .withColumns(
            {
                f"{lang}_is_newest": F.expr(f"{lang}_fetched_at = {lang}_newest")
                for lang, *_ in FEEDS
            }
        )
        .where("en_is_newest OR ko_is_newest")
        .selectExpr(
            "entity_id",
            "trend_date AS date",
            *(
                f"IF({feed.lang}_is_newest, {column}, NULL) AS {column}"
                for feed, _, column in REQUESTED_TERMS
            ),
        )
    )


def fill_missing_values(wide: DataFrame) -> DataFrame:
    """Cast the eight value columns to integers and place them last, in order; nulls and missing columns become 0."""
    other_columns = [column for column in wide.columns if column not in VALUE_COLUMNS]
    value_exprs = (
        f"coalesce(int({name if name in wide.columns else 'NULL'}), 0) AS {name}"
        for name in VALUE_COLUMNS
    )
    return wide.selectExpr(*other_columns, *value_exprs)


def unpivot_phrases(
    wide: DataFrame, entities_df: DataFrame, window: RunWindow
) -> DataFrame:
    """Unpivot to one row per entity, day and requested phrase, adding the game name and run metadata."""
    stack_args = ", ".join(
        f"'{term}', concat({feed.lang}_brand, ' {term}'), {column}"
        for feed, term, column in REQUESTED_TERMS
    )
    event_columns = {
        "event": F.lit(RECENT_EVENT_TEMPLATE.format(days=window.lookback_days)),
        "event_date": F.lit(window.run_date),
    }
    return (
        wide.join(filter_entities_with_brands(entities_df), "entity_id")
        .withColumns(event_columns)
        .selectExpr(
            "entity_id",
            "date",
            "ko_brand AS game",
            "event",
            "event_date",
            "datediff(date, event_date) AS days_from_event",
            f"stack({len(REQUESTED_TERMS)}, {stack_args}) AS (term, raw_keyword, value)",
        )
    )


def tag_terms(df: DataFrame, taxonomy_df: DataFrame) -> DataFrame:
    """Look up ``lang``, ``category`` and ``keyword`` by ``term``. An unmatched term is used as its own keyword."""
    tagged_df = df.join(taxonomy_df, "term", "left").fillna(
        UNKNOWN_TAG, ["lang", "category"]
    )
    return tagged_df.withColumn("keyword", F.coalesce("keyword", "term"))


def build_trend_summary(
    wide: DataFrame, entities_df: DataFrame, taxonomy_df: DataFrame, window: RunWindow
) -> DataFrame:
    """Build a run's trend summary: the latest batches in long format, with taxonomy tags."""
    phrases_df = unpivot_phrases(
        fill_missing_values(get_latest_batches(wide, window)), entities_df, window
    )
    return tag_terms(phrases_df, taxonomy_df).select(
        "entity_id",
        "date",
        "game",
        "event",
        "event_date",
        "days_from_event",
        "lang",
        "category",
        "keyword",
        "raw_keyword",
        "value",
    )


def tag_phrases(phrases_df: DataFrame, taxonomy_df: DataFrame) -> DataFrame:
    """Return the latest value per entity, free-text phrase and day, tagged by the phrase's last word."""
    latest_df = phrases_df.groupBy("entity_id", "raw_keyword", "trend_date").agg(
        F.expr("coalesce(max_by(interest, fetched_at), 0) AS value")
    )
    return tag_terms(
        latest_df.withColumn("term", last_word("raw_keyword")), taxonomy_df
    ).select(
        "entity_id",
        "raw_keyword",
        "trend_date",
        "term",
        "lang",
        "category",
        "keyword",
        "value",
    )


def filter_negative_categories(
    tagged_df: DataFrame, categories: Collection[str] = NEGATIVE_CATEGORIES
) -> DataFrame:
    """Keep rows in the given categories, by default bugs and negative sentiment."""
    return tagged_df.where(F.col("category").isin(*categories))


def compute_summary_peaks(summary: DataFrame, key: str = "entity_id") -> DataFrame:
    """Compute ``trend_value``, the maximum over negative terms per key and day; null if the day has no such term."""
    negative_value = F.when(
        F.col("category").isin(*NEGATIVE_CATEGORIES), F.col("value")
    )
    return summary.groupBy(key, "date").agg(F.max(negative_value).alias("trend_value"))


def get_requested_negative_terms(taxonomy_df: DataFrame) -> set[str]:
    """Return the requested terms that belong to a negative category."""
    requested_df = filter_negative_categories(taxonomy_df).where(
        F.col("term").isin([term for _, term, _ in REQUESTED_TERMS])
    )
    return {row.term for row in requested_df.select("term").take(len(REQUESTED_TERMS))}


def compute_daily_peaks(
    wide: DataFrame, phrases_df: DataFrame, taxonomy_df: DataFrame
) -> DataFrame:
    """Return the peak negative search interest and its term per entity and day, across all batches and phrases.

    The sort key orders by value descending and then by term, so its minimum is the peak. To avoid an unpivot, the
    categories of the eight requested terms are looked up first and each wide row is reduced to its own peak.
    """
    negative_terms = get_requested_negative_terms(taxonomy_df)
    sort_key_exprs = [
        (
            f"IF({feed.lang}_fetched_at IS NULL, NULL, {_build_peak_sort_key(column, repr(term))})"
            if term in negative_terms
            else "NULL"
        )
        for feed, term, column in REQUESTED_TERMS
    ]
    batch_readings_df = standing_days(wide).selectExpr(
        "entity_id", "trend_date", f"least({', '.join(sort_key_exprs)}) AS reading"
    )
    phrase_readings_df = filter_negative_categories(
        tag_phrases(phrases_df, taxonomy_df)
    ).selectExpr(
        "entity_id", "trend_date", f"{_build_peak_sort_key('value', 'term')} AS reading"
    )
    return (
        phrase_readings_df.union(batch_readings_df)
        .groupBy("entity_id", F.expr("trend_date AS date"))
        .agg(
            F.expr("int(-min(reading.negated)) AS trend_value"),
            F.expr("min(reading).term AS peak_term"),
        )
        .where("trend_value IS NOT NULL")
    )


def _build_peak_sort_key(value_expr: str, term_expr: str) -> str:
    return f"named_struct('negated', -bigint(coalesce({value_expr}, 0)), 'term', {term_expr})"
