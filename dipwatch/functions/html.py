"""Regex-based parsing of flat HTML.

Parsing is insensitive to tag case, attribute order and quote style. Quoted attributes may contain tags, and table
elements may omit their end tags. Nested elements with the same tag name are not supported. Repeated groups use
possessive quantifiers, so the JVM matches them without backtracking or recursion regardless of page length.
"""

from html import unescape
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipwatch.functions.text import single_spaced

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"(?:[\s/]*+[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+)"
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_VALUE})*+>"
_ANY_TAG = rf"<[/!?]?[A-Za-z]{_REST_OF_TAG}"
_NON_RENDERED_MARKUP = r"(?is)<!--.*?-->|<(script|style)(?=[\s>]).*?</\1\s*>"
_CHARACTER_REFERENCE = r"&(#[0-9]++|#[xX][0-9A-Fa-f]++|[A-Za-z][A-Za-z0-9]*+(?=;));?"
_NAMED_CODE_POINTS = {
    **name2codepoint,
    "apos": 39,
    "AMP": 38,
    "LT": 60,
    "GT": 62,
    "QUOT": 34,
}

# Browsers decode numeric references 128 to 159 as Windows-1252 rather than as control characters.
_WINDOWS_1252_CHARACTERS = "".join(
    unescape(f"&#{number};") for number in range(128, 160)
)

# An element is closed by the next start or end tag with the same name or with one of the names listed here.
_IMPLICIT_CLOSING_TAGS = {"tbody": ("tfoot", "table"), "td": ("th",)}


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex that matches from the end of a tag name up to the value of its first ``attribute``."""
    name_pattern = rf"[\s/]*+{attribute}\s*+=\s*+"
    return rf"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _markup_until_pattern(stop_pattern: str) -> str:
    """Build a regex that matches up to ``stop_pattern``, consuming tags whole to avoid false matches inside them."""
    return rf"(?:[^<]++|(?!{stop_pattern})(?:{_ANY_TAG}|<))*+"


def _element_pattern(tag: str, attributes: dict[str, str]) -> str:
    """Build a regex for the next ``tag`` element with these attributes. Group 1 is the element, group 2 its content."""
    attribute_lookaheads = "".join(
        rf"""(?={_attribute_prefix_pattern(name)}(?-i:"{value}"|'{value}'|{value}[\s>]))"""
        for name, value in attributes.items()
    )
    closing_tags = "|".join((tag, *_IMPLICIT_CLOSING_TAGS.get(tag, ())))
    start = rf"<{tag}(?=[\s/>]){attribute_lookaheads}{_REST_OF_TAG}"
    end = rf"</?(?:{closing_tags})[\s/>]"
    return (
        rf"(?i)\G{_markup_until_pattern(start)}({start}({_markup_until_pattern(end)}))"
    )


def strip_non_rendered(html: Column | str) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return F.regexp_replace(html, _NON_RENDERED_MARKUP, "")


def extract_first_element(html: Column | str, tag: str, **attributes: str) -> Column:
    """Return the start tag and content of the first ``tag`` element with the given attribute values; null if none."""
    return F.get(
        F.regexp_extract_all(html, F.lit(r"\A" + _element_pattern(tag, attributes)), 1),
        0,
    )


def extract_tag_contents(html: Column | str, tag: str) -> Column:
    """Return an array with the content of every ``tag`` element, in document order."""
    return F.regexp_extract_all(html, F.lit(_element_pattern(tag, {})), 2)


def extract_attribute(element: Column, name: str) -> Column:
    """Return the undecoded value of an attribute in the start tag of ``element``; null if absent."""
    pattern = rf"""(?is)\A<[^\s/>]++{_attribute_prefix_pattern(name)}(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)).*"""
    return F.when(element.rlike(pattern), F.regexp_replace(element, pattern, "$1$2$3"))


def strip_tags(html: Column | str) -> Column:
    """Remove all tags, leaving character references undecoded."""
    return F.regexp_replace(html, _ANY_TAG, "")


def decode_references(text: Column) -> Column:
    """Decode numeric and named character references in a single pass. Unknown names are left unchanged."""
    pieces = F.split(text, f"(?={_CHARACTER_REFERENCE})")
    return F.when(
        text.contains("&"),
        F.array_join(F.transform(pieces, _decode_leading_reference), ""),
    ).otherwise(text)


def visible_text(html: Column) -> Column:
    """Strip tags, decode character references and collapse whitespace. Null becomes an empty string."""
    return F.coalesce(single_spaced(decode_references(strip_tags(html))), F.lit(""))


def _decode_leading_reference(piece: Column) -> Column:
    reference = F.regexp_extract(piece, rf"\A{_CHARACTER_REFERENCE}", 1)
    entity_map = F.expr(
        "map({})".format(
            ", ".join(
                f"'{key}', '{value}'" for key, value in _NAMED_CODE_POINTS.items()
            )
        )
    )
    code_point = (
        F.when(
            reference.rlike(r"\A#[xX]0*\w{1,6}\z"),
            F.conv(F.substr(reference, F.lit(3)), 16, 10),
        )
        .when(reference.rlike(r"\A#0*\d{1,7}\z"), F.substr(reference, F.lit(2)))
        .when(reference.startswith("#"), "0")
        .otherwise(F.try_element_at(entity_map, reference))
    )
    remainder = F.regexp_replace(piece, rf"\A{_CHARACTER_REFERENCE}", "")
    return F.coalesce(
        F.concat(_code_point_to_char(code_point.cast("int")), remainder), piece
    )


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to its character, or to U+FFFD if it is invalid."""
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    return (
        F.when(
            code_point.between(128, 159),
            F.substr(F.lit(_WINDOWS_1252_CHARACTERS), code_point - 127, F.lit(1)),
        )
        .when(is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"))
        .when(~is_valid, "\N{REPLACEMENT CHARACTER}")
    )
