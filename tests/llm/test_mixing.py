"""Tests for source mixing: per-source targets, exponentially tilted sampling rates and rounding."""

import math
import random
from collections import defaultdict

import pytest

from dipwatch.llm.mixing import mix_sources
from dipwatch.runtime import create_local_df
from tests.llm.corpora import collect_by_id


def make_corpus_df(spark, sizes_by_source):
    docs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        {
            "doc_id": doc_id,
            "source": source,
            "text": None if size is None else "w\n" * size,
        }
        for doc_id, (source, size) in enumerate(docs)
    ]
    return create_local_df(spark, rows, "doc_id long, text string, source string")


def collect_by_source(rows_by_id):
    rows_by_source = defaultdict(list)
    for row in rows_by_id.values():
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_targets_match_worked_example(spark):
    # With sources in code point order, the weights are 3, 1, 2, 3, 1 for a budget of 1,500 words. "B" is capped at 200 and
    # "한" at 0. That leaves 325 words per unit of weight, so "é" is capped at 600. The other two split 700.
    sizes = {
        "B": [10] * 10,
        "a": [10] * 40,
        "é": [10] * 30,
        "한": [0, None],
        None: [10] * 20,
    }
    rows_by_source = collect_by_source(
        collect_by_id(mix_sources(make_corpus_df(spark, sizes), (3, 1, 2), 1.5, 2))
    )
    targets = {"B": 200, "a": 350, "é": 600, "한": 0, None: 350}
    assert {
        source: rows[0]["target"] for source, rows in rows_by_source.items()
    } == pytest.approx(targets)
    assert {
        source: sum(row["taken"] for row in rows)
        for source, rows in rows_by_source.items()
    } == targets
    assert [(row["size"], row["copies"]) for row in rows_by_source["한"]] == [
        (0, 0),
        (0, 0),
    ]


def test_sampling_rates_are_tilted_and_rounded_to_approximate_targets(spark):
    rng = random.Random(8)
    sizes = {
        source: [int(rng.lognormvariate(4, 1.2)) + 1 for _ in range(n_docs)]
        for source, n_docs in {
            "hot": 400,
            "small": 60,
            None: 90,
            "unwanted": 30,
        }.items()
    }
    docs = make_corpus_df(spark, sizes)
    weights = {"hot": 1, "small": 1, None: 1.5, "absent": 5}

    result = collect_by_id(mix_sources(docs, weights, 0.8, 3))

    rows_by_source = collect_by_source(result)
    assert all(row["copies"] == 0 for row in rows_by_source.pop("unwanted"))
    assert sum(rows[0]["target"] for rows in rows_by_source.values()) == pytest.approx(
        0.8 * sum(map(sum, sizes.values()))
    )
    for rows in rows_by_source.values():
        target = rows[0]["target"]
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, abs=0.02
        )
        assert sum(row["taken"] for row in rows) == pytest.approx(target, rel=0.005)
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
            for row in rows
        )
        tilts = [
            math.log(row["rate"] / (3 - row["rate"])) / row["size"]
            for row in rows
            if 1e-3 < row["rate"] < 2.999
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))
    assert collect_by_id(mix_sources(docs.repartition(7), weights, 0.8, 3)) == result


def solve_by_bisection(increasing_fn, target, low, high):
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if increasing_fn(middle) < target else (low, middle)
    return low


def reference_rates(sizes, target):
    """Use bisection to find the maximum-entropy rates that sample ``target`` words, with at most two copies per document."""

    def compute_rates(tilt):
        return [1 + math.tanh(tilt * size / 2) for size in sizes]

    return compute_rates(
        solve_by_bisection(
            lambda tilt: sum(
                rate * size for rate, size in zip(compute_rates(tilt), sizes)
            ),
            target,
            -50,
            50,
        )
    )


def test_targets_and_rates_match_reference(spark):
    rng, weights = random.Random(3), (3, 1, 2, 3, 1)
    sizes = {
        source: rng.choices(range(1, 60), k=n)
        for source, n in zip([*"abcd", None], (10, 150, 60, 90, 40))
    }

    def compute_targets(scale):
        return [
            min(scale * weight, 2 * sum(doc_sizes))
            for weight, doc_sizes in zip(weights, sizes.values())
        ]

    scale = solve_by_bisection(
        lambda scale: sum(compute_targets(scale)),
        1.5 * sum(map(sum, sizes.values())),
        0,
        1e6,
    )
    rows_by_source = collect_by_source(
        dict(
            sorted(
                collect_by_id(
                    mix_sources(make_corpus_df(spark, sizes), (3, 1, 2), 1.5, 2)
                ).items()
            )
        )
    )
    for source, target in zip(sizes, compute_targets(scale)):
        assert rows_by_source[source][0]["target"] == pytest.approx(target)
        assert [row["rate"] for row in rows_by_source[source]] == pytest.approx(
            reference_rates(sizes[source], target), abs=1e-4
        )
        assert abs(sum(row["taken"] for row in rows_by_source[source]) - target) <= 30
