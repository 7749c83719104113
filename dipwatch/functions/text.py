"""String cleaning and validation for manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character with Unicode's White_Space property.
SPACE = r"\p{IsWhite_Space}"

# Null markers that spreadsheet and DataFrame tools write to CSV files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters that are not allowed in the names of downloaded files.
UNSAFE_FILENAME_CHARS = '\\/*?"<>|'


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, rf"(?s)[^{SPACE}](.*[^{SPACE}])?", 0)


def trim_to_null(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def single_spaced(text: Column | str) -> Column:
    """Trim ``text`` and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def is_missing(text: Column) -> Column:
    """Return whether ``text`` is null or exactly matches one of ``MISSING_MARKERS``."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def is_digits(text: Column) -> Column:
    """Return whether ``text`` consists of one or more ASCII digits; false for null."""
    return text.isNotNull() & text.rlike(r"\A[0-9]+\z")


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a bigint; null if invalid."""
    digits = trimmed(text)
    return F.when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("bigint"))


def last_word(text: Column | str) -> Column:
    """Return the last word of ``text``, or an empty string if it has none."""
    return F.substring_index(single_spaced(text), " ", -1)


def compact_slug(name: Column | str) -> Column:
    """Build a dataset name by removing the spaces from ``name``."""
    return F.translate(name, " ", "")


def file_slug(name: Column | str) -> Column:
    """Build a file name by removing unsafe characters and replacing each run of whitespace with an underscore."""
    return F.regexp_replace(
        F.translate(name, UNSAFE_FILENAME_CHARS, ""), f"{SPACE}+", "_"
    )
