"""Audit the integrity of archive replicas with Merkle trees."""

import hashlib
import io
import struct
from collections.abc import Mapping
from functools import reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.tables import Workspace, broadcast_if_small
from dipwatch.llm.warc import range_digest
from dipwatch.sources.task_files import FolderSpec, get_folder_spec

_INDEX_REPLICA = ""
_NODES_SCHEMA = "file string, replica string, depth long, node long, leaf boolean, start long, end long, digest binary"


class _MerkleNode(NamedTuple):
    start: int
    end: int
    digest: bytes


def audit_replicas(
    index: DataFrame, replicas: Mapping[str, str], fan_out: int = 16
) -> DataFrame:
    """Find the corrupted records in each of the named replica folders.

    ``index`` lists every record of its files, as returned by ``write_warc`` or ``read_warc`` when the archive was
    intact. Each file of each replica is read once and hashed into a Merkle tree at the indexed offsets, so corrupted
    framing in one record does not affect the others. The tree built from the index is the source of truth. Roots are
    compared first, and then only the children of mismatched nodes.

    Returns one row per record: ``file``, ``offset``, ``length``, ``intact`` and ``damaged_in`` (sorted replica
    names). Trailing bytes after a file's last record produce an extra row of length 0. Records lost to a missing or
    truncated file are reported as damaged. Index rows are deduplicated, rows with nulls and other columns are ignored,
    and an empty index produces an empty result.
    """
    if fan_out < 2 or _INDEX_REPLICA in replicas:
        raise ValueError("fan_out must be at least 2, and every replica needs a name.")
    spark = index.sparkSession
    folders = {
        name: get_folder_spec(spark, folder) for name, folder in replicas.items()
    }
    with Workspace(spark, "fixity") as workspace:
        records = workspace.save(
            index.select("file", "offset", "length", "digest").dropna().distinct()
        )
        replica_groups = records.withColumn(
            "replica", F.explode(F.lit([_INDEX_REPLICA, *folders]))
        ).groupBy("file", "replica")
        trees = workspace.save(
            replica_groups.applyInArrow(
                lambda rows: _build_merkle_trees(rows, folders, fan_out), _NODES_SCHEMA
            ),
            "depth",
        )
        damaged = _find_mismatched_leaves(workspace, trees, fan_out).select(
            "file",
            F.col("start").alias("offset"),
            (F.col("end") - F.col("start")).alias("length"),
            "damaged_in",
        )
        return workspace.keep(
            records.join(damaged, ["file", "offset", "length"], "full").select(
                "file",
                "offset",
                "length",
                F.col("damaged_in").isNull().alias("intact"),
                F.coalesce("damaged_in", F.array()).alias("damaged_in"),
            )
        )


def _make_node(node_type: bytes, start: int, end: int, content: bytes) -> _MerkleNode:
    """Create a node whose hash includes its type and byte range, for domain separation between nodes."""
    return _MerkleNode(
        start,
        end,
        hashlib.sha256(struct.pack(">cqq", node_type, start, end) + content).digest(),
    )


def _build_leaves(records: pa.Table, folder: FolderSpec | None) -> list[_MerkleNode]:
    """Build one leaf per record plus one for trailing bytes, from a replica or, if ``folder`` is None, the index."""
    starts = records["offset"].to_pylist()
    ends = [
        start + length for start, length in zip(starts, records["length"].to_pylist())
    ]
    if folder is None:
        digests = [*records["digest"].to_pylist(), hashlib.sha256().digest()]
    else:
        with folder.connect().open_if_present(records["file"][0].as_py()) as stream:
            size = stream.seek(0, io.SEEK_END)
            spans = [*zip(starts, ends), (ends[-1], size)]
            digests = [
                range_digest(stream, min(start, size), min(end, size))
                for start, end in spans
            ]
    return [
        _make_node(b"L", *leaf)
        for leaf in zip([*starts, ends[-1]], [*ends, ends[-1]], digests)
    ]


def _build_merkle_trees(
    records: pa.Table, folders: Mapping[str, FolderSpec], fan_out: int
) -> pa.Table:
    levels = [
        _build_leaves(
            records.sort_by("offset"), folders.get(records["replica"][0].as_py())
        )
    ]
    while len(levels[0]) > 1:
        groups = (levels[0][i : i + fan_out] for i in range(0, len(levels[0]), fan_out))
        parents = [
            _make_node(
                b"N",
                group[0].start,
                group[-1].end,
                b"".join(child.digest for child in group),
            )
            for group in groups
        ]
        levels.insert(0, parents)
    nodes = [
        (depth, node_index, depth == len(levels) - 1, *node)
        for depth, level in enumerate(levels)
        for node_index, node in enumerate(level)
    ]
    key_columns = {
        name: pa.repeat(records[name][0], len(nodes)) for name in ("file", "replica")
    }
    return pa.table(
        key_columns
        | dict(zip(("depth", "node", "leaf", *_MerkleNode._fields), zip(*nodes)))
    )


def _find_mismatched_leaves(
    workspace: Workspace, trees: DataFrame, fan_out: int
) -> DataFrame:
    """Traverse all trees level by level, following only branches where a replica differs from the index."""
    mismatched_leaves, parents = [], None
    for depth in count():
        level = trees.where(F.col("depth") == depth).withColumn(
            "parent", F.expr(f"node DIV {fan_out}")
        )
        if parents is not None:
            level = level.join(
                broadcast_if_small(parents, F.octet_length("file")),
                ["file", "parent"],
                "left_semi",
            )
        # The index's tree has an empty replica name, so it sorts first.
        versions = F.sort_array(F.collect_list(F.struct("replica", "digest")))
        nodes = level.groupBy("file", "node", "leaf", "start", "end").agg(
            versions.alias("versions")
        )
        mismatched_versions = F.filter(
            "versions",
            lambda version: version["digest"] != F.col("versions")[0]["digest"],
        )
        mismatched_nodes = workspace.save(
            nodes.withColumn("damaged_in", mismatched_versions["replica"]).where(
                "size(damaged_in) > 0"
            )
        )
        mismatched_leaves.append(mismatched_nodes.where("leaf"))
        parents = mismatched_nodes.where("NOT leaf").select(
            "file", F.col("node").alias("parent")
        )
        if parents.isEmpty():
            return reduce(DataFrame.unionByName, mismatched_leaves)
