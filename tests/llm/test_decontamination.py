"""Test greedy string tiling against a reference implementation, and leak detection against all-pairs tiling."""

import random
import re
from itertools import product
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dipwatch.llm.arrays import mix64
from dipwatch.llm.decontamination import (
    TilingConfig,
    _find_match_starts,
    summarize_contamination,
    greedy_string_tiling,
    find_leaked_items,
)
from dipwatch.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    assign_random_ids,
    words,
)


def reference_tiles(item: list, doc: list, min_tile: int) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(map(str, item)), list(map(str, doc)), []
    while True:
        starts = (
            pair
            for pair in product(range(len(item)), range(len(doc)))
            if item[pair[0]] == doc[pair[1]]
        )
        matches = [
            (item_pos, doc_pos, len(commonprefix([item[item_pos:], doc[doc_pos:]])))
            for item_pos, doc_pos in starts
        ]
        item_pos, doc_pos, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_tile:
            return tiles
        item[item_pos : item_pos + length], doc[doc_pos : doc_pos + length] = [
            "<item>"
        ] * length, ["<doc>"] * length
        tiles.append((item_pos, doc_pos, length))


def make_benchmark_df(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return create_local_df(spark, rows, "item_id long, text string")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_reference(item, doc, min_tile):
    hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
    assert greedy_string_tiling(*hashes, min_tile) == reference_tiles(
        item, doc, min_tile
    )


def test_leaked_items_match_all_pairs_tiling(spark):
    rng = random.Random(7)
    boilerplate = words(rng, 7)
    items = {
        item_id: boilerplate + words(rng, rng.randrange(4, 30)) for item_id in range(12)
    }
    docs = [boilerplate + words(rng, 10) for _ in range(20)]
    for item in [*items.values()] * 4:
        edited, chunk_size = apply_random_edits(
            rng, item, rng.randrange(5)
        ), rng.randrange(4, 15)
        chunks = [
            edited[i : i + chunk_size] + words(rng, rng.randrange(3))
            for i in range(0, len(edited), chunk_size)
        ]
        docs.append(
            [word for chunk in rng.sample(chunks, len(chunks)) for word in chunk]
        )
    texts = assign_random_ids([*EDGE_CASE_TEXTS, *map(" ".join, docs)])
    expected = {}
    for (doc_id, text), (item_id, item) in product(texts.items(), items.items()):
        tiles = reference_tiles(item, re.findall(r"\w+", text or ""), 5)
        if tiles and (
            2 * sum(tile[2] for tile in tiles) >= len(item) or tiles[0][2] >= 13
        ):
            expected[doc_id, item_id] = tiles

    benchmark = make_benchmark_df(
        spark, [(item_id, " ".join(item)) for item_id, item in items.items()]
    )
    actual = find_leaked_items(make_docs_df(spark, texts), benchmark).collect()

    assert {(row.doc_id, row.item_id): row.tiles for row in actual} == expected
    assert 20 < len({doc_id for doc_id, _ in expected}) < len(docs)


def test_detects_leaks_despite_case_punctuation_and_edge_case_items(spark):
    question = "Which river flows through the old town, and where does it end?"
    items = [
        (3, question),
        (2, question),
        (2, None),
        (4, ""),
        (5, "old town"),
        (None, "one two three four five"),
    ]
    texts = {
        1: "AND WHERE DOES IT END — “which river” flows\nthrough the «old» town",
        2: "The old town has a river.",
        3: "filler " * 100_000 + "One, two, three, four, five!",
        4: None,
    }
    result = collect_by_id(
        summarize_contamination(
            make_docs_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    assert [tuple(result[doc_id].values()) for doc_id in texts] == [
        (1, True, 1, 2, 1.0, 2),
        (2, False, 0, None, 0.0, 0),
        (3, True, 1, None, 1.0, 1),
        (4, False, 0, None, 0.0, 0),
    ]
    assert find_leaked_items(
        make_docs_df(spark, texts), make_benchmark_df(spark, [])
    ).isEmpty()


def test_detects_short_items_and_items_without_spaces(spark):
    # The questions and sentences below are synthetic test data.
    chinese = ("哪一条河流穿过这座古老的城市", "它最后流入哪一片大海")
    thai = ("แม่น้ำสายใดไหลผ่านเมืองเก่าแห่งนี้", "และสุดท้ายไหลลงสู่ทะเลแห่งใด")
    items = [
        (1, "，".join(chinese) + "？"),
        (2, "".join(thai)),
        (3, "Who wrote the Iliad?"),
        (4, "old town"),
    ]
    texts = {
        items[0][1]: 1,
        f"请问{chinese[1]}。还有,{chinese[0]}呢": 1,
        f"คำถาม{items[1][1]}ครับ": 2,
        f"{thai[1]}หรือ{thai[0]}": 2,
        "The quiz began: who wrote the Iliad, and when?": 3,
        "Old town!": 4,
        "这座城市很古老，哪一片大海最后有一条河流": None,
        "เมืองเก่ามีแม่น้ำสายเล็กไหลผ่านและทะเลแห่งนี้ไหลลงสู่สุดท้าย": None,
        "Who wrote the play?": None,
        "We walked through the old town.": None,
    }
    docs = make_docs_df(spark, dict(enumerate(texts)))
    benchmark = make_benchmark_df(spark, items)
    result = collect_by_id(summarize_contamination(docs, benchmark))
    actual = [
        (result[doc_id]["item_id"], result[doc_id]["coverage"])
        for doc_id in range(len(texts))
    ]
    assert actual == [
        (item_id, float(item_id is not None)) for item_id in texts.values()
    ]
    assert (
        find_leaked_items(docs, benchmark, TilingConfig(min_embedded=1))
        .where("item_id = 4")
        .count()
        == 2
    )


def test_breaks_coverage_ties_by_smallest_item_id(spark):
    items = [(9, "one two three four five"), (8, "six seven eight nine ten")]
    row = summarize_contamination(
        make_docs_df(spark, {1: f"{items[0][1]} {items[1][1]}"}),
        make_benchmark_df(spark, items),
    ).first()
    assert (row.n_items, row.item_id) == (2, 8)


def test_match_start_count_is_linear_for_repeated_token():
    item = np.full(200, 7, np.uint64)
    doc = np.full(200_000, 7, np.uint64)
    item_starts, _ = _find_match_starts(
        item, np.append(np.uint64(0), item[1:]), doc, np.append(np.uint64(1), doc[1:])
    )
    assert len(item_starts) == len(item) + len(doc) - 1
    assert greedy_string_tiling(item, doc, 5) == [(0, 0, 200)]
