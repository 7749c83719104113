"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity."""

import random
from itertools import combinations

import pytest

from dipwatch.llm import near_dedup
from dipwatch.llm.components import connected_components
from dipwatch.llm.near_dedup import MinHashConfig, near_duplicates
from dipwatch.llm.tables import Workspace
from dipwatch.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    assign_random_ids,
    words,
)


def reference_shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("block_docs", [128, 6])
def test_groups_match_all_pairs_jaccard_similarity(spark, block_docs):
    rng = random.Random(4)
    base = words(rng, 120)
    shared_prefix = words(rng, 60)
    threshold_base = words(rng, 45)
    variants = [apply_random_edits(rng, base, rng.randrange(1, 6)) for _ in range(60)]
    prefixed_docs = [
        shared_prefix + words(rng, rng.randrange(6, 40)) for _ in range(80)
    ]
    edit_chain = [words(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    threshold_docs = [
        threshold_base[:34],
        threshold_base[:44],
        [*threshold_base[:32], *words(rng, 12)],
    ]
    short_texts = [
        "one two",
        "ONE\ttwo",
        "two one",
        "É b",
        "é b",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *short_texts,
            *map(
                " ".join,
                variants
                + prefixed_docs
                + edit_chain
                + threshold_docs
                + [variants[0]] * 20,
            ),
        ]
    )
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]

    result = collect_by_id(
        near_duplicates(
            make_docs_df(spark, texts), MinHashConfig(block_docs=block_docs)
        )
    )

    assert result == {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in reference_connected_components(texts, edges).items()
    }


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    rng = random.Random(6)
    row_counts = []
    original_fn = near_dedup._seats_across_components
    template = words(rng, 104)
    pages = [template + words(rng, 20) for _ in range(1500)]
    texts = dict(enumerate(map(" ".join, [*pages, pages[-1][:112] + words(rng, 12)])))

    def record_row_count(pools, settings):
        row_counts.append(original_fn(pools, settings).count())
        return original_fn(pools, settings)

    monkeypatch.setattr(near_dedup, "_seats_across_components", record_row_count)
    dropped_df = (
        near_duplicates(make_docs_df(spark, texts))
        .where("NOT kept")
        .select("doc_id", "component_id")
    )
    assert dropped_df.collect() == [(1500, 1499)]
    assert row_counts[0] < 1.1 * len(texts)


def test_connected_components_of_paths_stars_and_loops(spark):
    rng = random.Random(5)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    with Workspace(spark, "components") as workspace:
        edges_df = create_local_df(
            spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
        )
        parents = dict(connected_components(workspace, edges_df).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert parents == {node: root for node, root in expected.items() if node != root}
