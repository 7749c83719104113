"""Build a Merkle manifest for a dataset: a root hash that commits to every row, and an inclusion proof per row.

Each group of rows (for example, a language) forms a subtree, and the subtree roots form the top-level tree. Trees are
built with window functions. A node's digest is stored on the first row it covers, so its siblings are at fixed row
offsets and the parent hash is computed on the first child's row. Each window partition is a *tile* of about a thousand
nodes whose levels are all computed in one sort. The tile roots then form the next, much smaller, table of nodes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.llm.tables import Workspace, broadcast_if_small, deduplicate_by_id, quoted

TILE_NODES = 1024

_PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the ``columns`` hashed into each leaf, the ``group`` column and the branching factor."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 2

    def __post_init__(self):
        if self.arity < 2 or not self.columns:
            raise ValueError("A layout needs a column, and an arity of at least 2.")

    def leaf(self) -> Column:
        """Return the row's SHA-256, encoding each value as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
        string_cols = (F.col(quoted(name)).cast("string") for name in self.columns)
        fields = (
            F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
            for col in string_cols
        )
        return _sha256(*fields)


def build_manifest(docs: DataFrame, layout: MerkleLayout = MerkleLayout()) -> DataFrame:
    """Return one row per document with ``doc_id``, ``leaf``, its group's ``subroot``, ``root`` and ``proof``.

    Leaves are sorted by id within each group, and subroots by group value, nulls first. At each level, every run of
    ``arity`` nodes (including a shorter final run) is replaced by the SHA-256 of their concatenated hex digests, until
    one node remains. A single-leaf group therefore has that leaf as its subroot. A proof has one step per level,
    holding the concatenated sibling digests ``before`` and ``after`` the node.

    Null, the empty string and ``-`` all hash differently, and long texts are never truncated. Identical texts with
    different ids produce different leaves. Ids are deduplicated with ``deduplicate_by_id``, so the ordering has no
    ties. Columns outside the layout are ignored, and empty input produces empty output.
    """
    required_columns = dict.fromkeys(("doc_id", layout.group, *layout.columns))
    deduped = deduplicate_by_id(
        docs.select(*map(quoted, required_columns)), content=quoted(layout.columns[-1])
    )
    # Wrap the group in a struct to make the join key null-safe.
    tree_key = F.struct(F.col(quoted(layout.group)).alias("value"))
    with Workspace(docs.sparkSession, "manifest") as work:
        leaves = work.save(
            deduped.select(
                tree_key.alias("tree"),
                F.col("doc_id").alias("key"),
                layout.leaf().alias("digest"),
            )
        )
        leaf_proofs, subroots = _build_merkle_trees(
            _assign_node_positions(leaves, work), layout.arity, work
        )
        nodes = work.save(
            subroots.select(
                F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest"
            )
        )
        subroot_proofs, _ = _build_merkle_trees(
            _assign_node_positions(nodes, work), layout.arity, work
        )
        proof_lookup = work.save(
            subroot_proofs.selectExpr(
                "key AS tree", "top AS root", "proof AS proof_above"
            )
        )
        return work.keep(
            leaf_proofs.join(
                _broadcast_lookup(proof_lookup, "proof_above"), "tree"
            ).selectExpr(
                "key AS doc_id",
                "digest AS leaf",
                "top AS subroot",
                "root",
                "concat(proof, proof_above) AS proof",
            )
        )


def verify_rows(
    docs: DataFrame, manifest: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Verify each row independently by recomputing its leaf hash and applying the manifest's proof for its id.

    Returns the manifest columns for every row of ``docs``, plus the recomputed ``folded_root`` and ``verified``, which
    is true if it matches the root. Rows with duplicate ids are verified separately. A row whose id is null or missing
    from the manifest gets nulls and fails verification. Columns outside the layout are ignored, and empty input
    produces empty output.
    """
    joined = docs.select("doc_id", layout.leaf().alias("found_leaf")).join(
        manifest, "doc_id", "left"
    )
    computed_root = F.aggregate(
        "proof",
        "found_leaf",
        lambda acc, step: _sha256(step["before"], acc, step["after"]),
    )
    result = joined.select(*manifest.columns, computed_root.alias("folded_root"))
    return result.withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def proof_digest() -> Column:
    """Return the SHA-256 of all sibling digests in a row's ``proof``, ordered by level and then left to right."""
    return _sha256(
        F.array_join(
            F.transform("proof", lambda step: F.concat(step["before"], step["after"])),
            "",
        )
    )


def _sha256(*cols: Column) -> Column:
    return F.sha2(F.concat(*cols), 256)


def _broadcast_lookup(lookup_df: DataFrame, *value_columns: str) -> DataFrame:
    return broadcast_if_small(
        lookup_df, F.octet_length(F.to_json(F.struct("tree", *value_columns)))
    )


def _assign_node_positions(nodes: DataFrame, work: Workspace) -> tuple[DataFrame, int]:
    """Return the nodes with their ``position`` by ``key`` in each ``tree`` and its ``width``, plus the maximum width.

    Range partitioning splits large trees across partitions. The range boundaries are sampled, so the partitioned data
    is materialized before use.
    """
    partitioned = work.save(
        nodes.repartitionByRange("tree", "key").withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    tree_window = Window.partitionBy("tree")
    offsets = work.save(
        partitioned.groupBy("tree", "range_no")
        .count()
        .select(
            "tree",
            "range_no",
            (
                F.sum("count").over(tree_window.orderBy("range_no")) - F.col("count")
            ).alias("start"),
            F.sum("count").over(tree_window).alias("width"),
        )
    )
    local_index = (
        F.row_number().over(Window.partitionBy("tree", "range_no").orderBy("key")) - 1
    )
    indexed = partitioned.withColumn("place", local_index).join(
        offsets, ["tree", "range_no"]
    )
    max_width = offsets.agg(F.max("width")).first()[0] or 0
    return (
        indexed.selectExpr(
            "tree", "key", "digest", "start + place AS position", "width"
        ),
        max_width,
    )


def _build_merkle_trees(
    indexed_nodes: tuple[DataFrame, int], arity: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their ``proof`` and root hash (``top``), and each ``tree`` with its root as ``digest``."""
    nodes, max_width = indexed_nodes
    height = 1
    while arity**height < max_width and arity ** (height + 1) <= TILE_NODES:
        height += 1
    span = arity**height
    tiles = work.save(
        _build_subtree_proofs(
            nodes.withColumn("tile", F.expr(f"position DIV {span}")), arity, height
        )
    )
    tile_roots = tiles.where(f"position % {span} = 0").selectExpr(
        "tree",
        "tile AS key",
        "top AS digest",
        "tile AS position",
        f"(width + {span - 1}) DIV {span} AS width",
    )
    if max_width <= span:
        return tiles, tile_roots
    upper_proofs, roots = _build_merkle_trees(
        (tile_roots, -(-max_width // span)), arity, work
    )
    proof_lookup = work.save(
        upper_proofs.selectExpr("tree", "key AS tile", "top", "proof AS proof_above")
    )
    joined = tiles.drop("top").join(
        _broadcast_lookup(proof_lookup, "proof_above"), ["tree", "tile"]
    )
    return (
        joined.selectExpr(
            "tree", "key", "digest", "top", "concat(proof, proof_above) AS proof"
        ),
        roots,
    )


def _build_subtree_proofs(nodes: DataFrame, arity: int, height: int) -> DataFrame:
    """Add each node's ``proof`` within its tile, and the tile's root hash as ``top``."""
    tile_window = Window.partitionBy("tree", "tile").orderBy("position")
    position = F.col("position")
    width = F.col("width")
    top = F.col("top")
    df = nodes.withColumn("top", F.col("digest"))
    step_columns = [f"step_{level}" for level in range(height)]
    for level, step in enumerate(step_columns):
        span = arity**level
        child_index = F.expr(f"position DIV {span} % {arity}")
        n_children = F.least(
            F.lit(arity),
            F.expr(f"(width + {span - 1}) DIV {span} - position DIV {span}")
            + child_index,
        )
        before = [
            F.when(child_index >= i, F.lag(top, i * span).over(tile_window))
            for i in range(arity - 1, 0, -1)
        ]
        after = [
            F.when(
                child_index + i < n_children, F.lead(top, i * span).over(tile_window)
            )
            for i in range(1, arity)
        ]
        siblings = F.struct(
            F.concat_ws("", *before).alias("before"),
            F.concat_ws("", *after).alias("after"),
        )
        df = df.withColumn(
            step, F.when((width > span) & (position % span == 0), siblings)
        )
        parent_hash = _sha256(F.col(f"{step}.before"), top, F.col(f"{step}.after"))
        df = df.withColumn(
            "top", F.when(width <= span, top).when(child_index == 0, parent_hash)
        )
    # Forward-fill the proof steps from the first row of each ancestor node.
    running_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    proof = F.array_compact(
        F.array(
            *(
                F.last(step, ignorenulls=True).over(running_window)
                for step in step_columns
            )
        )
    )
    return df.select(
        *nodes.columns,
        F.first(top).over(running_window).alias("top"),
        proof.cast(_PROOF_TYPE).alias("proof"),
    )
