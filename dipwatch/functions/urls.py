"""Resolution of relative links against a base URL, following RFC 3986 section 5."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_ORIGIN_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?"
_URL_PARTS_PATTERN = rf"(?s){_ORIGIN_PATTERN}([^?#]*)(\?[^#]*)?(#.*)?\z"

# Fast path for the common case: a root-relative link without dot segments needs no parsing.
_PLAIN_PATH_PATTERN = r"\A/(?!/)[^.]*\z"


class _UrlParts(NamedTuple):
    """URL components, each including its delimiter. Absent components are empty strings."""

    scheme: Column
    host: Column
    path: Column
    query: Column
    fragment: Column


def _split_url(url: Column) -> _UrlParts:
    return _UrlParts(
        *(F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in range(1, 6))
    )


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` and return the absolute URL.

    Links that specify their own host are not normalized.
    """
    base = _split_url(base_url)
    link = _split_url(href)
    base_dir = F.when(base.path == "", "/").otherwise(
        F.regexp_extract(base.path, r"(?s)\A.*/", 0)
    )
    path = F.when(link.path.startswith("/"), link.path).otherwise(
        F.concat(base_dir, link.path)
    )
    same_page_target = F.concat(
        base.path, F.when(link.query == "", base.query).otherwise(link.query)
    )
    target = F.when(link.path == "", same_page_target).otherwise(
        F.concat(_remove_dot_segments(path), link.query)
    )
    return (
        F.when(
            href.rlike(_PLAIN_PATH_PATTERN),
            F.concat(F.regexp_extract(base_url, _ORIGIN_PATTERN, 0), href),
        )
        .when(link.scheme != "", href)
        .when(link.host != "", F.concat(base.scheme, href))
        .otherwise(F.concat(base.scheme, base.host, target, link.fragment))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so it needs a trailing slash.
    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "(?=/)")
    return F.aggregate(segments, F.lit(""), apply_segment)
