"""Tests for column expressions, checked against hand-computed values and the Python standard library."""

import html as python_html
import sys
from datetime import date, datetime, timedelta
from urllib.parse import urldefrag, urljoin
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql import functions as F

from dipwatch.functions import dates, html, text
from dipwatch.functions.urls import resolve_url
from dipwatch.operators.entities import clean_entities, get_entity_timezones
from dipwatch.operators.patches import is_hotfix
from tests.support import make_df, make_landing_df, records


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column expression and maps each input value to its result."""

    def apply_expression(expression, values, data_type="string"):
        df = make_df(
            spark, f"value {data_type}", [(value,) for value in values]
        ).repartition(1)
        return {
            row["value"]: row["result"]
            for row in records(df.withColumn("result", expression(F.col("value"))))
        }

    return apply_expression


def test_parse_date_accepts_all_supported_formats(evaluate):
    date_strings = [
        "2024-01-09",
        "9 January 2024",
        "09 jan 2024",
        "JANUARY 9, 2024",
        "1/9/2024",
        "\u300001/09/2024\t\n",
    ]
    assert evaluate(dates.parse_date, date_strings) == dict.fromkeys(
        date_strings, date(2024, 1, 9)
    )


def test_parse_date_accepts_all_month_names(evaluate):
    days = [date(2024, month, 29) for month in range(1, 13)]
    expected = {
        day.strftime(fmt): day
        for day in days
        for fmt in ("%d %B %Y", "%d %b %Y", "%B %d, %Y")
    }
    assert evaluate(dates.parse_date, expected) == expected


def test_parse_date_returns_null_for_invalid_input(evaluate):
    invalid_dates = [
        None,
        "",
        "2024-1-9",
        "2023-02-29",
        "31 April 2024",
        "13/1/2024",
        "9 Sept 2024",
        "Jan 9, 2024",
        "January 9 2024",
        "1/9/24",
        "2024-01-09 10:00",
        "2024",
        "0000-01-01",
        "２０２４-01-09",
        "9  January 2024",
        "0 May 2024",
        "epoch",
    ]
    assert evaluate(dates.parse_date, invalid_dates) == dict.fromkeys(invalid_dates)


def test_parse_time_requires_two_digit_fields(evaluate):
    expected = {"00:00": 0, " 16:30 ": 59400, "23:59:59": 86399}
    expected |= dict.fromkeys(
        [None, "", "24:00", "9:30", "12:60", "12:30:60", "12:30:5", "12:30:05.1"]
    )
    assert evaluate(dates.parse_time, expected) == expected


@pytest.mark.parametrize(
    "zone",
    ["Asia/Seoul", "America/Los_Angeles", "Asia/Kathmandu", "Australia/Lord_Howe"],
)
def test_local_date_matches_zoneinfo_across_dst_transitions(evaluate, zone):
    timestamps = [
        boundary + offset
        for boundary in range(1_709_900_100, 1_712_600_000, 900)
        for offset in (-1, 0)
    ]
    expected = {
        ts: datetime.fromtimestamp(ts, ZoneInfo(zone)).date() for ts in timestamps
    }
    assert (
        evaluate(lambda ts: dates.local_date(ts, F.lit(zone)), timestamps, "bigint")
        == expected
    )


def test_local_date_returns_null_for_out_of_range_timestamps(evaluate):
    timestamps = [None, 2**63 - 1, -(2**63), 1_712_000_000_000]
    assert evaluate(
        lambda ts: dates.local_date(ts, F.lit("UTC")), timestamps, "bigint"
    ) == dict.fromkeys(timestamps)


def test_time_bucketing_preserves_local_date_in_all_timezones(spark):
    entities = [
        {"entity_id": entity_id, "tz": zone}
        for entity_id, zone in enumerate(available_timezones())
    ]
    timezones_df = get_entity_timezones(
        clean_entities(make_landing_df(spark, "entities", entities))
    ).repartition(8)
    timestamps_df = timezones_df.withColumn(
        "second", F.expr("explode(sequence(0L, 1900000000L, 100003L))")
    )
    ts, zone = F.col("second"), F.col("zone")
    assert timezones_df.count() > 590
    exact_date = dates.local_date(ts, zone)
    bucketed_date = dates.local_date(dates.floor_to_time_bucket(ts), zone)
    assert timestamps_df.where(exact_date != bucketed_date).isEmpty()


def test_weekday_arithmetic(evaluate):
    friday = date(1969, 12, 26)
    days = [friday + timedelta(days=n) for n in range(5)]
    weekday_numbers = evaluate(dates.weekday_number, days, "date")
    assert [weekday_numbers[day] - weekday_numbers[friday] for day in days] == [
        0,
        1,
        1,
        1,
        2,
    ]
    previous_weekdays = evaluate(dates.previous_weekday, days, "date")
    assert [(previous_weekdays[day] - friday).days for day in days] == [-1, 0, 0, 0, 3]


def test_whitespace_matches_unicode_definition(evaluate):
    whitespace = {
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    }
    non_whitespace = set(
        map(chr, (0x00, 0x1C, 0x1F, 0x180E, 0x200B, 0x2060, 0xFEFF, 0x1F6E0))
    )
    expected = {
        f"{c}a b{c}": "a b" if c in whitespace else f"{c}a b{c}"
        for c in whitespace | non_whitespace
    }
    assert (
        evaluate(text.trimmed, expected)
        == evaluate(text.single_spaced, expected)
        == expected
    )


def test_last_word(evaluate):
    expected = {
        "Star Forge lag": "lag",
        "별\u3000버그 ": "버그",
        "a\tb\n": "b",
        "one": "one",
        " ": "",
        "": "",
    }
    assert evaluate(text.last_word, expected) == expected


def test_slugs(evaluate):
    assert evaluate(text.compact_slug, ["A b\u3000c"]) == {"A b\u3000c": "Ab\u3000c"}
    expected = {
        'A / B: "C"?': "A_B:_C",
        "a\\b|c*<d>": "abcd",
        "a \u3000b": "a_b",
        "?": "",
    }
    assert evaluate(text.file_slug, expected) == expected


def test_parse_integer(evaluate):
    expected = {
        " 3 ": 3,
        "+1": 1,
        "04": 4,
        "-2": -2,
        **dict.fromkeys(["1.5", "1e3", "３", "", None, "9" * 30, "1 2"]),
    }
    assert evaluate(text.parse_integer, expected) == expected


def test_hotfix_titles(evaluate):
    expected = dict.fromkeys(
        [None, "", "No Title", "HOTFIX 1.2", "pre-hotfixes", "N/A", "null"], True
    )
    expected |= dict.fromkeys(
        ["Hot fix", "No title yet", " No title", "No title\n", "none", 'Update "2"'],
        False,
    )
    assert evaluate(is_hotfix, expected) == expected


def test_character_references_are_decoded_once(evaluate):
    texts = [
        "plain",
        "&amp;lt;",
        "&lt;b&gt;&quot;&apos;",
        "&#8211;&#x27;&#X1F6E0;",
        "R&D; a & b",
        "&#0000065;&#x00000041;",
        "&eacute;&nbsp;",
        "&#0;&#xD800;&#99999999999;&#x110000;",
        "&",
        "&&amp;&",
        "&#;",
        "&#150;&#65 x;",
    ]
    assert evaluate(html.decode_references, texts) == {
        value: python_html.unescape(value) for value in texts
    }


@pytest.mark.parametrize(
    "page", ["http://a/b/c/d;p?q", "https://a.example", "https://a.example/x/#f"]
)
def test_resolve_url_follows_rfc_3986(evaluate, page):
    links = [
        "g:h",
        "g",
        "./g",
        "g/",
        "/g",
        "//g",
        "?y",
        "g?y",
        "#s",
        "g#s",
        "g?y#s",
        "g;x",
        "",
        ".",
        "./",
        "..",
        "../",
        "../g",
        "../..",
        "../../g",
        "../../../g",
        "/./g",
        "/../g",
        "g.",
        ".g",
        "g..",
        "..g",
        "./../g",
        "./g/.",
        "g/./h",
        "g/../h",
        "g?y/./x",
        "g#s/../x",
        "/",
        "/g?y/../x",
        "https://b.example/p?a=1&b=2",
    ]
    # RFC 3986 strips the fragment from the base URL before resolving; urljoin leaves that to the caller.
    expected = {link: urljoin(urldefrag(page).url, link) for link in links}
    assert evaluate(lambda link: resolve_url(F.lit(page), link), links) == expected
