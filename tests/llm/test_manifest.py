"""Tests for the Merkle manifest against a pure-Python reference tree."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dipwatch.llm import manifest as module
from dipwatch.llm import queries, tables
from dipwatch.llm.manifest import (
    MerkleLayout,
    build_manifest,
    proof_digest,
    verify_rows,
)
from dipwatch.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id
from tests.support import read_table, session_settings, sorted_tuples

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the root hash and each input node's inclusion proof (its siblings at each level)."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for proof, position in zip(proofs, positions):
            siblings, child_index = sibling_groups[position // arity], position % arity
            proof.append(
                {
                    "before": "".join(siblings[:child_index]),
                    "after": "".join(siblings[child_index + 1 :]),
                }
            )
        nodes, positions = [sha256(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row["lang"] is not None,
            (row["lang"] or "").encode(),
            row["doc_id"],
        ),
    ):
        groups[row["lang"]].append(row)
    trees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in members], arity)
        for members in groups.values()
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return {
        row["doc_id"]: dict(
            doc_id=row["doc_id"],
            leaf=reference_leaf_hash(row),
            subroot=subroot,
            root=root,
            proof=proof + subroot_proof,
        )
        for members, (subroot, proofs), subroot_proof in zip(
            groups.values(), trees, subroot_proofs
        )
        for row, proof in zip(members, proofs)
    }


def make_synthetic_rows(counts_by_lang):
    rng = random.Random(5)
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    texts = [*EDGE_CASE_TEXTS, "-", "1:a", "long " * 50_000]
    return [
        dict(
            doc_id=doc_id << 30,
            source=rng.choice(["web", "", None]),
            lang=lang,
            n_chars=rng.choice([0, -1, None]),
            text=texts[i % len(texts)],
        )
        for i, (doc_id, lang) in enumerate(
            zip(rng.sample(range(-999, 999), len(langs)), langs)
        )
    ]


@pytest.mark.parametrize(
    ("arity", "tile_nodes", "broadcast_bytes"),
    [(2, 1024, 1 << 20), (2, 4, 0), (3, 9, 1 << 20)],
)
def test_roots_and_proofs_match_reference(
    spark, monkeypatch, arity, tile_nodes, broadcast_bytes
):
    monkeypatch.setattr(module, "TILE_NODES", tile_nodes)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = make_synthetic_rows(
        {"en": 37, None: 17, "": 1, "de": 16, "Z": 2, "é": 5, "Ａ": 9, "🎮": 3}
    )
    docs = create_local_df(spark, rows, SCHEMA).repartition(3)
    layout = MerkleLayout(arity=arity)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = build_manifest(docs, layout)
    assert collect_by_id(manifest) == reference_manifest(rows, arity)
    assert set(sorted_tuples(verify_rows(docs, manifest, layout), "verified")) == {
        (True,)
    }


def test_single_row_leaf_equals_root(spark):
    (row,) = rows = make_synthetic_rows({None: 1})
    docs = create_local_df(spark, rows, SCHEMA)
    result = (
        verify_rows(docs, build_manifest(docs))
        .withColumn("digest", proof_digest())
        .first()
    )
    assert {result.leaf, result.subroot, result.root, result.folded_root} == {
        reference_leaf_hash(row)
    }
    assert (result.proof, result.digest, result.verified) == ([], sha256(), True)


def test_only_rows_in_manifest_pass_verification(spark):
    row = dict(doc_id=1, source="a", lang="en", n_chars=2, text=None)
    other_rows = [row | {"doc_id": doc_id} for doc_id in (2, 3)]
    # Simulate tampered rows. Some would pass if values were concatenated without length prefixes.
    changes = [
        {"text": ""},
        {"text": "-"},
        {"source": "ae", "lang": "n"},
        {"n_chars": 3},
    ]
    changes += [{"doc_id": 4}, {"doc_id": None}]
    manifest = build_manifest(create_local_df(spark, [row, *other_rows], SCHEMA))
    input_df = create_local_df(
        spark, [row, row, *other_rows, *(row | change for change in changes)], SCHEMA
    )
    result = verify_rows(
        input_df.select(
            "*", *(F.lit("x").alias(name) for name in ("root", "proof", "leaf"))
        ),
        manifest,
    )
    expected = [
        (None, False),
        *[(1, False)] * 4,
        (1, True),
        (1, True),
        (2, True),
        (3, True),
        (4, False),
    ]
    assert sorted_tuples(result, "doc_id", "verified") == expected
    assert verify_rows(input_df.limit(0), manifest).collect() == []


def test_saved_manifest_verifies_realistic_documents(spark, tiny_dir, out):
    queries.dataset_manifest(spark, tiny_dir).write.parquet(out)
    expected = reference_manifest(read_table(tiny_dir, "documents"))
    assert collect_by_id(spark.read.parquet(out)) == expected
    result = queries.verified_documents(spark, tiny_dir, out)
    assert sorted_tuples(result, "doc_id", "verified") == [
        (doc_id, True) for doc_id in sorted(expected)
    ]
