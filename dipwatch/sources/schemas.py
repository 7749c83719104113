"""Schemas of the landing tables. All ``timestamp_ntz`` values are in UTC."""

LEARNERS_TYPE = (
    "array<struct<weight: double,"
    " trees: array<struct<slots: array<int>, cuts: array<double>, leaves: array<double>>>>>"
)

LANDING_SCHEMAS = {
    "entities": """
        entity_id bigint, company string, ticker string, app_id string, en_brand string, ko_brand string,
        tz string, launch_date string, market_cap double, hotfix_answers array<string>""",
    "price_bars": "ticker string, bar_date date, close_price double, volume bigint, fetched_at timestamp_ntz",
    "reviews": """
        review_id bigint, entity_id bigint, author_id bigint, lang string, timestamp_created bigint,
        playtime bigint, voted_up boolean, landed_at timestamp_ntz""",
    "review_pages": """
        page_id bigint, crawl_id bigint, entity_id bigint, lang string, request_cursor string, http_status int,
        body string, fetched_at timestamp_ntz""",
    "patches": """
        entity_id bigint, patch_date string, patch_day string, patch_time string, patch_title string,
        build_id string, patch_link string""",
    "patch_pages": "page_id bigint, entity_id bigint, url string, html string, fetched_at timestamp_ntz",
    "trend_en": """
        entity_id bigint, trend_date date, en_crash int, en_bug int, en_optimization int, en_patch int,
        is_partial boolean, fetched_at timestamp_ntz""",
    "trend_ko": """
        entity_id bigint, trend_date date, ko_optimization int, ko_bug int, ko_patch int, ko_update int,
        is_partial boolean, fetched_at timestamp_ntz""",
    "trend_phrases": "entity_id bigint, raw_keyword string, trend_date date, interest int, fetched_at timestamp_ntz",
    "term_taxonomy": "term string, lang string, category string, keyword string",
    "signal_history": """
        game_id bigint, company string, obs_date date, close_price double, volume bigint, negative_pct double,
        trend_value double, hotfix_count bigint, market_cap double""",
    "model_bundles": f"""
        bundle_name string, features array<string>, threshold double,
        metrics struct<precision_rate: double, recall_rate: double, pr_auc: double>,
        meta_bias double, learners {LEARNERS_TYPE}""",
}

# The ingestion timestamp column of each incrementally loaded table.
ARRIVAL_COLUMN = {
    "price_bars": "fetched_at",
    "reviews": "landed_at",
    "review_pages": "fetched_at",
    "patch_pages": "fetched_at",
    "trend_en": "fetched_at",
    "trend_ko": "fetched_at",
    "trend_phrases": "fetched_at",
}

# Tables that are treated as empty when missing.
OPTIONAL_TABLES = frozenset({"patches"})
