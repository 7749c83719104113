"""Tests for URL filtering with allow/block lists and mined association rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from dipwatch.llm import url_filter
from dipwatch.llm.queries import LISTED_URL_RULES, url_verdicts
from dipwatch.llm.tables import Workspace
from dipwatch.llm.url_filter import RuleMiningConfig, classify_urls, mine_url_rules
from dipwatch.runtime import create_local_df
from tests.llm.corpora import collect_by_id


def make_pages_df(spark, urls, labels=()):
    rows = [
        {"page_id": i, "url": url, "blocked": labels[i] if labels else None}
        for i, url in enumerate(urls)
    ]
    return create_local_df(spark, rows, "page_id long, url string, blocked boolean")


def judged(spark, urls, mined_rules_df):
    listed_rules_df = create_local_df(
        spark, LISTED_URL_RULES, "host string, path string, verdict string"
    )
    result = collect_by_id(
        classify_urls(make_pages_df(spark, urls), listed_rules_df, mined_rules_df),
        "page_id",
    )
    return [result[i] for i in range(len(urls))]


@pytest.fixture(scope="module")
def examples():
    """Return URLs and noisy labels that block "casino", and "free" with "download" but neither of the two alone."""
    rng = random.Random(9)
    hosts = ["casino", "free", "news", "shop", "wiki"]
    paths = ["download", "help", "story"]
    urls = [
        f"http://{rng.choice(hosts)}.{rng.choice('abc')}.test/{rng.choice(paths)}/{i}"
        for i in range(900)
    ]
    return urls, [
        bool(re.search("casino|free.*download", url)) != (rng.random() < 0.03)
        for url in urls
    ]


@pytest.fixture(scope="module")
def mined(spark, examples):
    return mine_url_rules(make_pages_df(spark, *examples))


def test_mined_rules_match_brute_force_itemset_counts(examples, mined):
    totals, support = Counter(), Counter()
    for url, blocked in zip(*examples):
        _, _, host, path, _ = url.split("/")
        tokens = sorted(
            [*(f"host:{label}" for label in host.split(".")), f"path:{path}"]
        )
        for itemset in (
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ):
            totals[itemset] += 1
            support[itemset, "block" if blocked else "allow"] += 1
    strong_rules = {
        rule: n / totals[rule[0]]
        for rule, n in support.items()
        if n >= 10 and n / totals[rule[0]] >= 0.8
    }
    expected = {
        (tokens, verdict): (support[tokens, verdict], confidence)
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }
    assert {
        (tuple(row.tokens), row.verdict): (row.support, row.confidence)
        for row in mined.collect()
    } == expected


def test_mined_rules_apply_when_no_listed_rule_matches(spark, mined):
    verdicts = {
        "https://big-CASINO.test/new": "block",
        "https://free.test/download.zip": "block",
        "https://free.test/other": "allow",
        "https://other.test/download": "allow",
        "https://other.test/casino": "allow",
        "https://casino.org/": "allow",
    }
    rows = judged(spark, list(verdicts), mined)
    assert [row["verdict"] for row in rows] == list(verdicts.values())
    assert [row["mined_rule"] for row in rows] == [
        "host:casino",
        "host:free path:download",
        None,
        None,
        None,
        None,
    ]


def test_parses_urls_and_applies_longest_matching_listed_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "HTTP://A.Example.ORG/es/x?y=/en/1#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://com/de/#a": ("com", "/de/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "a?b://x.com/fr/\n://y.org/": ("x.com", "/fr/\n://y.org/", "com/fr/", "allow"),
        f"x://{'a.' * 50_000}com/de/": (
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
    }
    rows = judged(spark, list(cases), mine_url_rules(make_pages_df(spark, list(cases))))
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values())


def test_mining_scales_to_frequent_url_with_many_tokens(spark):
    long_url = "http://spam.test/" + "/".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    rules_df = mine_url_rules(
        make_pages_df(spark, [long_url] * 20 + [None] * 5, [True] * 25)
    )
    assert judged(spark, [long_url], rules_df)[0]["verdict"] == "block"


def test_finds_jointly_predictive_tokens_in_long_urls(spark):
    tracking = "&".join(f"k{letter}" for letter in "abcdefghijklmn")
    pairs = [(host, path) for host in ("a", "b") for path in ("a", "b")]
    # Each pair reaches minimum support only when its long and short URLs are counted together.
    cases = [
        (f"http://{h}.test/{p}?{query}", h == p)
        for h, p in pairs
        for query in [tracking] * 6 + [""] * 6
    ]
    rules_df = mine_url_rules(make_pages_df(spark, *zip(*cases)))
    assert {
        (*row.tokens, row.verdict, row.support, row.confidence)
        for row in rules_df.collect()
    } == {
        (f"host:{host}", f"path:{path}", "block" if host == path else "allow", 12, 1.0)
        for host, path in pairs
    }


def test_mined_rules_are_independent_of_direct_counting_threshold(spark, examples):
    urls, labels = examples
    pages_df = make_pages_df(
        spark, [url + "?from=feed" * (i % 2) for i, url in enumerate(urls)], labels
    )
    hybrid, baseline = (
        sorted(mine_url_rules(pages_df, RuleMiningConfig(tokens_per_url=n)).collect())
        for n in (4, 12)
    )
    assert hybrid == baseline != []


@pytest.mark.parametrize(("n_blocked", "n_candidates"), [(10, 200), (9, 200 + 19_900)])
def test_duplicate_long_urls_do_not_generate_candidate_triples(
    spark, n_blocked, n_candidates
):
    tokens_expr = "array_sort(transform(sequence(1, 200), n -> 'path:' || n)) AS tokens"
    baskets_df = spark.range(10).selectExpr(
        tokens_expr, f"id < {n_blocked} AS blocked", "true AS wide"
    )
    with Workspace(spark, "test") as workspace:
        assert (
            url_filter._count_wide_itemsets(workspace, baskets_df, 10, 3).count()
            == n_candidates
        )


def test_rule_ties_prefer_longer_host_then_block_verdict(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/xy", "block"),
        ("b.test", "/", "allow"),
        ("b.test", "/", "block"),
    ]
    tied = [
        ([token], verdict, 10, 0.9, token)
        for token, verdict in (("path:good", "allow"), ("path:bad", "block"))
    ]
    result_df = classify_urls(
        make_pages_df(
            spark, ["http://a.test/xy", "http://b.test/", "http://c.test/good/bad"]
        ),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        spark.createDataFrame(tied, f"{url_filter._RULES_SCHEMA}, index_token string"),
    )
    assert [row.verdict for row in result_df.orderBy("page_id").collect()] == [
        "allow",
        "block",
        "block",
    ]


def test_url_verdicts_use_rules_mined_from_document_labels(spark, tmp_path):
    hosts = ["fine", "poor", "toxic"]
    urls = [f"http://{hosts[i % 3]}.test/7/{1000 + i}.html" for i in range(60)]
    labels = [
        {"doc_id": 1000 + i, "quality": int(i % 3 != 1), "toxic": int(i % 3 == 2)}
        for i in range(45)
    ]
    make_pages_df(spark, urls).write.parquet(f"{tmp_path}/pages.parquet")
    create_local_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    verdicts = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.verdict for row in verdicts] == ["allow", "block", "block"] * 20
