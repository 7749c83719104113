"""Pure Python reference implementations for results that cannot be expressed in SQL."""

from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, TreeBuilder

from tests.support import read_table

PATCH_TEXT_COLUMNS = (
    "patch_date",
    "patch_day",
    "patch_time",
    "patch_title",
    "patch_link",
)


class _HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.builder = TreeBuilder()
        self.feed(f"<page>{html}</page>")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attrs):
        if tag != "meta":
            self.builder.start(tag, dict(attrs))

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def _normalized_text(element):
    return " ".join("".join(element.itertext()).split())


def _find_first(parent, path, default):
    return next(parent.iterfind(path), default)


def parse_page_builds(input_dir):
    """Yield the builds from all saved patch pages, using the standard library's HTML parser."""
    empty = Element("nothing")
    for page in read_table(input_dir, "patch_pages"):
        root = _HtmlTreeParser(page["html"] or "").root
        heading = root.find(".//h1[@itemprop='name']")
        title = _normalized_text(_find_first(root, ".//title", empty))
        rows = [
            row.findall("td")
            for row in _find_first(root, ".//tbody[@id='js-builds']", empty).iter("tr")
        ]
        for row_no, cells in enumerate(
            (cells for cells in rows if len(cells) >= 7), start=1
        ):
            anchor = _find_first(cells[3], ".//a", cells[3])
            yield {
                "page_id": page["page_id"],
                "row_no": row_no,
                "entity_id": page["entity_id"],
                "game": (
                    title.split("·")[0].strip()
                    if heading is None
                    else _normalized_text(heading)
                ),
                "patch_date": _normalized_text(cells[0]),
                "patch_day": _normalized_text(cells[1]),
                "patch_time": _normalized_text(cells[2]),
                "patch_title": _normalized_text(anchor),
                "build_id": _normalized_text(cells[6]),
                "patch_link": (
                    urljoin(page["url"], anchor.get("href"))
                    if "href" in anchor.attrib
                    else ""
                ),
            }


def merged_patch_log(input_dir):
    """Yield the patch log after upserting the builds from all pages. The last write for each key wins."""
    fetched_at = {
        page["page_id"]: page["fetched_at"]
        for page in read_table(input_dir, "patch_pages")
    }
    log_rows = sorted(
        read_table(input_dir, "patches"),
        key=lambda row: [(row[c] is not None, row[c]) for c in PATCH_TEXT_COLUMNS],
    )
    page_rows = sorted(
        parse_page_builds(input_dir),
        key=lambda row: (fetched_at[row["page_id"]], row["page_id"], -row["row_no"]),
    )
    existing, incoming = (
        {(r["entity_id"], (r["build_id"] or "").strip()): r for r in rows}
        for rows in (log_rows, page_rows)
    )
    for key, row in (existing | incoming).items():
        if key[1]:
            action = (
                "kept"
                if key not in incoming
                else "updated" if key in existing else "inserted"
            )
            yield {
                "entity_id": key[0],
                "build_id": key[1],
                **{c: row[c] for c in PATCH_TEXT_COLUMNS},
                "action": action,
            }


def average_precision(rows):
    """Return the mean precision using each positive row's score, rounded to basis points, as the threshold."""
    scores = [
        (int(row["drop_probability"] * 10_000 + 0.5), row["label"]) for row in rows
    ]
    labels_by_threshold = (
        [label for score, label in scores if score >= threshold]
        for threshold, is_positive in scores
        if is_positive
    )
    precisions = [sum(labels) / len(labels) for labels in labels_by_threshold]
    return sum(precisions) / len(precisions)
