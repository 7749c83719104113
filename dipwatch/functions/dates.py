"""Date parsing and conversion of timestamps to local dates, independent of the session time zone."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipwatch.functions.text import SPACE

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
EPOCH = date(1970, 1, 1)

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Epoch-second bounds for years 1 to 9999. Values outside this range have no valid date.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

# Since 2012-01-01, local days in every time zone have started on a 15-minute UTC boundary.
_QUARTER_HOUR_OFFSETS_SINCE = 1_325_376_000
_REFERENCE_MONDAY = date(1970, 1, 5)


def _full_match_pattern(pattern: str) -> str:
    return rf"(?i)\A{SPACE}*{pattern}{SPACE}*\z"


_YEAR = r"((?!0000)\d{4})"
_FULL_MONTH = "|".join(MONTHS)
_SHORT_MONTH = "|".join(name[:3] for name in MONTHS)
_ISO_DATE = _full_match_pattern(rf"{_YEAR}-(\d\d)-(\d\d)")
_SLASHED_DATE = _full_match_pattern(rf"(\d\d?)/(\d\d?)/{_YEAR}")
_MONTH_NAME_DATE = _full_match_pattern(
    rf"(?:(\d\d?) (?:{_FULL_MONTH}|{_SHORT_MONTH})|(?:{_FULL_MONTH}) (\d\d?),) {_YEAR}"
)
_YEAR_FIRST_DATE = _full_match_pattern(
    rf"{_YEAR}(?:([-/.]) ?(\d\d?)\2 ?(\d\d?)\.?|(\d\d)(\d\d))"
)
_PLAIN_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_CLOCK_TIME = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?: ?[AP]M)?"
_TRAILING_TIME = (
    rf"(?i)(?<=[\d.])[ T]{_CLOCK_TIME} ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?)?{SPACE}*\z"
)
_TIME = _full_match_pattern(r"((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)")


def parse_date(text: Column) -> Column:
    """The day in a text like 2024-01-09, 9 January 2024, 9 Jan 2024, January 9, 2024 or 1/9/2024, else null.

    The form may change from row to row. Each is rewritten as year-month-day and cast once, because trying
    Spark's date patterns in turn costs an exception for every pattern that does not fit.
    """
    month_name = F.translate(
        F.regexp_extract(text, "[A-Za-z]{3}", 0), ascii_uppercase, ascii_lowercase
    )
    month = F.find_in_set(
        month_name, F.lit(",".join(name[:3] for name in MONTHS))
    ).cast("string")
    return (
        F.when(text.rlike(_ISO_DATE), F.regexp_replace(text, _ISO_DATE, "$1-$2-$3"))
        .when(
            text.rlike(_SLASHED_DATE), F.regexp_replace(text, _SLASHED_DATE, "$3-$1-$2")
        )
        .when(
            text.rlike(_MONTH_NAME_DATE),
            F.replace(
                F.regexp_replace(text, _MONTH_NAME_DATE, "$3-M-$1$2"), F.lit("M"), month
            ),
        )
        .try_cast("date")
    )


def parse_foreign_date(text: Column) -> Column:
    """Parse a date from a spreadsheet or DataFrame export; null if invalid.

    Accepts the ``parse_date`` formats plus year-first formats such as 2024/01/09, 2024.1.9 or 20240109. A trailing
    time and time zone are ignored, so the date is returned as written.
    """
    date_text = F.regexp_replace(text, _TRAILING_TIME, "")
    return (
        F.when(text.rlike(_PLAIN_DATE), text.try_cast("date"))
        .when(
            date_text.rlike(_YEAR_FIRST_DATE),
            F.regexp_replace(date_text, _YEAR_FIRST_DATE, "$1-$3$5-$4$6").try_cast(
                "date"
            ),
        )
        .otherwise(parse_date(date_text))
    )


def parse_time(text: Column) -> Column:
    """Parse a time such as 16:30 or 16:30:05 into seconds since midnight; null if invalid."""
    time_text = F.concat(F.regexp_extract(text, _TIME, 1), F.lit(":00"))
    hours, minutes, seconds = (
        F.substring(time_text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(time_text != ":00", hours * SECONDS_PER_HOUR + minutes * 60 + seconds)


def epoch_seconds(day: Column | str, seconds_of_day: Column) -> Column:
    """Convert a UTC date and time of day to epoch seconds."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + seconds_of_day


def seconds_since_epoch(utc_time: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to exact epoch seconds, including the fractional part."""
    return (utc_time - start_of_day(EPOCH)).cast("decimal(20, 6)")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null if out of range."""
    return F.when(
        seconds.between(FIRST_SECOND, LAST_SECOND),
        F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY)),
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null if out of range."""
    return F.timestamp_seconds(
        F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    )


def local_date(seconds: Column, time_zone: Column) -> Column:
    """Convert epoch seconds to a date in ``time_zone``, which must be null or a valid time zone name."""
    return F.date_from_unix_date(
        F.floor(
            F.unix_seconds(F.from_utc_timestamp(epoch_to_timestamp(seconds), time_zone))
            / SECONDS_PER_DAY
        )
    )


def floor_to_time_bucket(seconds: Column) -> Column:
    """Floor epoch seconds since 2012 to a 15-minute bucket, which preserves the local date in every time zone.

    Pre-aggregating by bucket reduces a high-volume game to 96 rows per day before its time zone is known.
    """
    return F.when(
        seconds >= _QUARTER_HOUR_OFFSETS_SINCE,
        seconds - seconds % (SECONDS_PER_HOUR // 4),
    ).otherwise(seconds)


def is_weekday(day: Column | str) -> Column:
    """Return whether ``day`` falls on Monday to Friday. Holidays are not excluded."""
    return F.weekday(day) < 5


def previous_weekday(day: Column | str) -> Column:
    """Return the latest weekday (Monday to Friday) strictly before ``day``."""
    weekday = F.weekday(day)
    return F.date_sub(day, F.when(weekday == 0, 3).when(weekday == 6, 2).otherwise(1))


def weekday_number(day: Column | str) -> Column:
    """Return a sequential index that increases by one per weekday. Weekends get the next Monday's index."""
    weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(5))
