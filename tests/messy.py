"""Generate landing tables with many edge cases. All names, pages and malformed text are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

from dipwatch.operators.features import MODEL_FEATURES

N_ENTITIES = 40
FIRST_DAY = date(2024, 2, 10)
LAST_DAY = date(2024, 4, 7)

COMPANIES = ("Acme", " Acme\u3000", "acme", "NA", 'Q "x",\nLtd.', "별빛")
BRANDS = ("Star Forge", "StarForge", "A/B: ? C", "a\u3000 b", "<|>")
LINKS = (
    "/n/1/",
    "../n/2",
    "3?a=1&amp;b=2",
    "//cdn.example/4",
    "http://x.example/5",
    "#top",
    "?p=2",
    "",
)
ZONES = (
    "Asia/Seoul",
    "America/Los_Angeles",
    "America/New_York",
    "Asia/Kathmandu",
    "Pacific/Kiritimati",
    "Europe/London",
    "Australia/Lord_Howe",
    "America/St_Johns",
    "UTC",
    "EST",
    None,
    "",
    "\tAsia/Tokyo\u3000",
)
BAD_ZONES = ("asia/seoul", "+09:00", "PST", "GMT+9", "Mars/Olympus")
BAD_DATES = (
    None,
    "",
    "soon",
    "31 February 2024",
    "2024-3-9",
    "13/1/2024",
    "9 Sept 2023",
    "Mar 9, 2024",
    "3/9/24",
)
BAD_TIMES = (None, "", "24:00", "9:30", "12:60", "12:30:61", "noon", "12:30 PM")
TITLES = (
    None,
    "",
    "No title",
    "NO TITLE",
    " No title",
    "N/A",
    "None",
    "none",
    " NA",
    "HotFix 1.2",
    "pre-hotfixes",
    "Hot fix",
    'Update "2", part 1',
    "C:\\saves\\",
    "two\nlines",
    "two\r\nlines",
    "긴급 패치 🛠",
    "#1",
    "x" * 5000,
)
BAD_BODIES = (
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"success": 2}',
    '{"reviews": null}',
    '{"reviews": "none"}',
    "<html>Later</html>",
    '{"reviews": {"voted_up": true}}',
    "{'reviews': []}",
    '{"reviews": []} trailing',
    "{}{}",
)
TAXONOMY = (
    ("crash", "en", "bug", "crash"),
    ("bug", "en", "bug", "bug"),
    ("patch", "en", "sentiment_pos", "patch"),
    ("최적화", "ko", "bug", "optimization"),
    ("버그", "ko", "sentiment_neg", "bug"),
    ("패치", "ko", "bug", "patch"),
    ("boring", "en", "sentiment_neg", "boring"),
    ("superb", "en", "sentiment_pos", "superb"),
)


def make_tables(seed):
    """Return all landing tables by name, each as a list of tuples in column order."""
    return _TableGenerator(seed).tables()


class _TableGenerator(random.Random):
    def tables(self):
        return {
            "entities": [
                self.entity(entity_id) for entity_id in range(1, N_ENTITIES + 1)
            ],
            "price_bars": self.with_copies(self.bars()),
            "reviews": self.with_copies(self.reviews()),
            "review_pages": [
                (page_id, *page)
                for page_id, page in enumerate(self.with_copies(self.review_pages()))
            ],
            "patches": self.with_copies(self.patch() for _ in range(500)),
            "patch_pages": [self.patch_page(page_id) for page_id in range(60)],
            "trend_en": self.with_copies(self.batches()),
            "trend_ko": self.with_copies(self.batches()),
            "trend_phrases": self.with_copies(self.phrases()),
            "term_taxonomy": list(TAXONOMY),
            "signal_history": list(self.history()),
            "model_bundles": [
                self.bundle(
                    "current",
                    self.sample(MODEL_FEATURES, 13),
                    {"precision_rate": 0.61234, "pr_auc": 0.57321},
                ),
                self.bundle("narrow", ["ema_3_neg", "daily_return", "ema_3_neg"], None),
                self.bundle(
                    "draft",
                    ["Log_Volume", "trend_value", "forum_posts"],
                    {"recall_rate": 0.5},
                ),
            ],
        }

    def mostly(self, default, *edge_cases, share=0.12):
        return self.choice(edge_cases) if self.random() < share else default

    def with_copies(self, rows):
        rows = list(rows)
        rows += self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def entity_id(self):
        """Return a skewed entity ID: 1 a third of the time, and occasionally an ID missing from the entities table."""
        return 1 if self.random() < 1 / 3 else self.randint(2, N_ENTITIES + 2)

    def day(self):
        return FIRST_DAY + timedelta(days=self.randint(0, (LAST_DAY - FIRST_DAY).days))

    def arrival(self, day):
        return datetime(day.year, day.month, day.day) + timedelta(
            days=self.choice((0, 1, 1, 1, 9, 40))
        )

    def second(self):
        """Return a Unix timestamp on or one second before a quarter hour, to exercise local date boundaries."""
        day = self.day()
        start = int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp())
        return start + 900 * self.randrange(96) - self.randint(0, 1)

    def date_text(self):
        day = self.day()
        text = self.choice(
            (
                day.isoformat(),
                f"{day.day} {day:%B %Y}",
                f"{day:%d %b %Y}",
                f"{day:%B} {day.day}, {day.year}",
                f"{day.month}/{day.day}/{day.year}",
                f"{day:%m/%d/%Y}",
            )
        )
        return self.mostly(
            self.mostly(text, text.upper(), text.lower(), f"\u3000{text}\t", share=0.3),
            *BAD_DATES,
        )

    def entity(self, entity_id):
        share = 0 if entity_id == 1 else 0.1
        return (
            entity_id,
            self.mostly(self.choice(COMPANIES), None, " ", share=share),
            self.mostly(
                f" T{entity_id % 12}" if entity_id % 3 else "T0",
                None,
                "",
                "t1",
                "GONE",
                share=share,
            ),
            self.mostly(f"{entity_id}0 ", None, "12a", "１２", "", "-4", share=share),
            self.mostly(self.choice(BRANDS), None, "\t", share=share),
            self.mostly(self.choice(("별 대장간", " 붉은 달 ")), None, "", share=share),
            self.mostly(self.choice(ZONES), *BAD_ZONES, share=share),
            self.date_text(),
            self.mostly(
                self.choice((0.0, 3.5, 150.0)),
                None,
                -1.0,
                math.nan,
                math.inf,
                share=share,
            ),
            self.mostly(
                self.sample(
                    ("two", "-1", " 3 ", "+1", "04", "-0", "1.5", "", None, "３"), 3
                ),
                None,
                [],
            ),
        )

    def bars(self):
        yield "WEEKEND", date(2024, 3, 9), 5.0, 1, datetime(2024, 3, 10)
        yield from (
            ("T11", date(2024, 3, day), 5.0, 1, datetime(2024, 4, 1)) for day in (3, 16)
        )
        for ticker_index in range(11):
            start, close = FIRST_DAY + timedelta(days=self.choice((0, 1, 2, 30))), 100.0
            for day in (
                start + timedelta(days=n)
                for n in range((LAST_DAY - start).days - self.choice((0, 1, 15)))
            ):
                close = round(
                    close * self.choice((0.98, 1.0, self.uniform(0.94, 1.06))), 2
                )
                if self.random() < (0.8 if day.weekday() < 5 else 0.15):
                    for fetched_at in sorted({self.arrival(day), self.arrival(day)}):
                        volume = self.mostly(self.randint(1, 10**6), None, 0, -1, 2**40)
                        price = self.mostly(close, None, 0.0, math.nan, math.inf, -1.0)
                        yield f"T{ticker_index}", day, price, volume, fetched_at

    def reviews(self):
        for review_id in range(4000):
            entity_id = self.entity_id()
            created_at = self.second()
            for delay in self.sample(
                (-60, 0, 3600, 72 * 3600, 72 * 3600 + 0.5, 20 * 86400),
                self.choice((1, 1, 2, 3)),
            ):
                yield (
                    review_id,
                    self.mostly(entity_id, 2, share=0.02),
                    self.mostly(self.randrange(900), None),
                    self.mostly(
                        self.choice(("english", "korean")),
                        "English",
                        "german",
                        "",
                        None,
                    ),
                    self.mostly(
                        created_at,
                        None,
                        0,
                        -1,
                        created_at * 1000,
                        2**63 - 1,
                        share=0.03,
                    ),
                    self.mostly(self.randint(60, 900), None, 0, 59, 60, -5, share=0.25),
                    self.mostly(self.random() < 0.5, None, share=0.05),
                    datetime(1970, 1, 1) + timedelta(seconds=created_at + delay),
                )

    def page_item(self):
        author = {
            "author_id": self.mostly(7, None, "x"),
            "playtime_at_review": self.mostly(60, 59, "90", 90.5, None),
        }
        item = {
            "review_id": self.mostly(self.randint(3700, 4200), None, "12"),
            "author": self.mostly(author, None, {}, "nobody", [1], share=0.05),
            "review": 'He said "voted_up": false }] 재밌다',
            "timestamp_created": self.mostly(
                max(self.second(), self.second(), self.second()), None, "1", 1.5, 0
            ),
            "voted_up": self.mostly(self.random() < 0.5, None, "true", 1, share=0.05),
        }
        sampled_fields = self.sample(sorted(item), self.mostly(5, 4))
        return self.mostly(
            {field: item[field] for field in sampled_fields},
            None,
            5,
            "text",
            [],
            share=0.03,
        )

    def review_pages(self):
        for crawl_id in range(160):
            entity_id = self.entity_id()
            lang = self.mostly(self.choice(("english", "korean")), "german", "English")
            cursors = ["*", *(f"c{n}" for n in range(self.choice((1, 3, 6, 20))))]
            for page_index, cursor in enumerate(cursors[:-1]):
                for _ in range(self.mostly(1, 0, 2, 3)):
                    next_cursor = self.mostly(
                        cursors[page_index + 1], None, self.choice(cursors), cursor
                    )
                    items = [self.page_item() for _ in range(self.randint(0, 9))]
                    body = json.dumps({"reviews": items, "cursor": next_cursor})
                    body = self.mostly(
                        body,
                        *BAD_BODIES,
                        body[:-1],
                        body[: len(body) // 2],
                        f" {body}\n",
                    )
                    status = self.mostly(200, 429, None, share=0.05)
                    yield crawl_id, entity_id, lang, cursor, status, body, datetime(
                        2024, 3, self.randint(24, 26)
                    )

    def patch(self):
        time = self.choice(
            (
                "00:00",
                "02:30",
                "14:59:59",
                "15:00",
                " 23:59 ",
                f"{self.randrange(24):02d}:15",
            )
        )
        build_id = self.mostly(str(self.randrange(40)), None, "", " ", " 7 ", "07")
        link = self.choice((None, "", "https://builds.example/n/1"))
        entity_id = self.entity_id()
        day = self.date_text()
        time = self.mostly(time, *BAD_TIMES)
        return entity_id, day, "Mon", time, self.choice(TITLES), build_id, link

    def patch_row(self):
        href = self.choice(LINKS)
        title = self.choice(
            (
                f'<a data-href="#" href="{href}">Fix &amp;amp; <b>more</b></a> <a href="/other">2</a>',
                f"<A title='a > b' HREF='{href}'>&#xD55C;&#44544; &#128736; &lt;b&gt;</A>",
                '<abbr>v1</abbr> <a name="x">No link</a>',
                "<i>No title</i>",
                " R&D \n\t 1 < 2&nbsp;&unknown; <!-- <td>old</td> -->",
                "",
            )
        )
        build_id = self.mostly(self.randrange(60), " ")
        cells = [
            "<a href='/day'>9 March 2024</a>",
            "Sat",
            "16:30",
            title,
            "",
            "",
            build_id,
            "x",
        ]
        td = self.choice(("td", "TD"))
        return (
            "<tr class=b>"
            + "".join(
                f"<{td}>{cell}</{td}>" for cell in cells[: self.mostly(7, 1, 6, 8)]
            )
            + "</tr>\n"
        )

    def patch_page(self, page_id):
        heading = self.choice(
            (
                "<h1>Site</h1><H1 class=a itemprop='name'> Star <b>Forge</b> </H1>",
                "<h1>Site</h1>",
            )
        )
        title = self.choice(
            (
                "<title>Red &amp; Moon &#183; Builds · Ledger</title>",
                "<title>Plain</title>",
                "",
            )
        )
        marker = self.choice(
            ('id="js-builds"', "class='rows' ID='js-builds'", "id=js-builds")
        )
        tables = [
            f"<table><tbody {attributes}>{''.join(self.patch_row() for _ in range(self.randint(0, 6)))}</tbody></table>"
            for attributes in (
                'data-id="js-builds" id="js-builds-old"',
                marker,
                marker,
            )[: self.mostly(3, 1)]
        ]
        html = self.mostly(
            f"<html><head>{title}</head><body>{heading}{''.join(tables)}</body></html>",
            None,
            "",
        )
        url = self.choice(
            (
                "https://builds.example/app/1/builds/",
                "https://builds.example/app/list?p=1",
            )
        )
        return (
            page_id,
            self.entity_id(),
            url,
            html,
            datetime(2024, 4, self.randint(1, 2)),
        )

    def batches(self):
        fetch_times = [
            datetime(2024, 3, 9),
            *(datetime(2024, 3, 25, 0, minute) for minute in (0, 10, 20)),
        ]
        fetch_times += [
            datetime(2024, 4, 1),
            datetime(2024, 4, 3, 23, 59, 59),
            datetime(2024, 4, 4),
        ]
        for entity_id in range(1, N_ENTITIES + 3):
            for fetched_at in self.sample(
                fetch_times, self.randint(0, len(fetch_times))
            ):
                end, max_value = self.mostly(
                    fetched_at.date(), date(2024, 3, 1)
                ), self.mostly(100, 0, 1, share=0.25)
                for age in self.sample(range(31), 25):
                    values = [
                        self.mostly(self.randint(0, max_value), None, 0)
                        for _ in range(4)
                    ]
                    yield entity_id, end - timedelta(days=age), *values, self.mostly(
                        age == 0, None, True
                    ), fetched_at

    def phrases(self):
        texts = (
            "Star boring",
            "Star  boring ",
            "별\u3000버그",
            "Star\tsuperb",
            "Star Boring",
            "Starbug",
            " ",
            "",
        )
        keys = {(self.entity_id(), self.choice(texts), self.day()) for _ in range(1500)}
        for key in sorted(keys):
            for fetched_at in sorted({self.arrival(key[-1]), self.arrival(key[-1])}):
                yield *key, self.mostly(self.randint(0, 100), None, 100), fetched_at

    def history(self):
        companies = (
            "Acme",
            "acme",
            "Acme ",
            "Zenith",
            "Émile",
            "별빛",
            "🎮",
            "\uff21",
            "",
            "NA",
            "Orbit",
        )
        for game_id in range(30):
            day = date(2021, 12, 1) + timedelta(days=self.randrange(300))
            close = 50.0
            company = self.choice(companies)
            for _ in range(700 if game_id == 0 else self.choice((1, 3, 4, 8, 60, 120))):
                day += timedelta(days=self.choice((1, 1, 1, 3)))
                close *= self.choice((0.98, 1.0, 1.02, self.uniform(0.96, 1.04)))
                measures = (
                    close,
                    self.randrange(10**6),
                    self.uniform(0, 100),
                    float(self.randint(0, 100)),
                    1,
                    20.0,
                )
                edge_cases = {
                    float: (None, 0.0, -1.0, math.nan, math.inf),
                    int: (None, 0, -1, 3),
                }
                yield game_id, company, day, *(
                    self.mostly(x, *edge_cases[type(x)], share=0.03) for x in measures
                )

    def bundle(self, name, features, metrics):
        def make_tree():
            depth = self.randint(1, 4)
            return {
                "slots": [self.randrange(len(features)) for _ in range(depth)],
                "cuts": [
                    self.choice((0.137, 1.137, 12.137, 45.137)) for _ in range(depth)
                ],
                "leaves": [self.uniform(-1, 1) for _ in range(2**depth)],
            }

        learners = [
            {"weight": weight, "trees": [make_tree() for _ in range(6)]}
            for weight in (2.0, 1.5)
        ]
        return name, features, 0.4871, metrics, -1.75, learners
