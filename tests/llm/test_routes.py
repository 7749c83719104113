"""Tests for multi-level routing between blocks and shards: aggregated counts, replies and fan-in limits."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dipwatch.llm.arrays import mix64, pack, assign_shards, unpack_steps
from dipwatch.llm.routes import RoutedRows, Route, unpack_cells
from dipwatch.llm.tables import Workspace


@pytest.mark.parametrize(
    ("n_blocks", "n_shards", "fan", "depth"),
    [
        (0, 1, 1, 0),
        (85, 91, 91, 0),
        (4096, 8, 4096, 0),
        (1, 4097, 65, 1),
        (13_000_000, 13_000_000, 3606, 1),
    ],
)
def test_route_minimizes_depth_then_fan_out(n_blocks, n_shards, fan, depth):
    assert Route.between(n_blocks, n_shards) == (n_blocks, n_shards, fan, depth)


def test_rejects_max_fan_of_one():
    with pytest.raises(ValueError, match="max_fan"):
        Route.between(5, 5, max_fan=1)


def test_hot_key_has_bounded_fan_in_and_replies_reach_every_block(spark):
    route = Route.between(64, 64, max_fan=4)
    rng = np.random.default_rng(1)
    keys_by_block = [
        np.unique(mix64(np.append(rng.integers(1, 900, 200), 7).astype(np.uint64)))
        for _ in range(64)
    ]
    rows = pa.Table.from_batches(
        route.rows(pa.scalar(block), keys, counts=np.ones(len(keys), np.int64))
        for block, keys in enumerate(keys_by_block)
    )

    with Workspace(spark, "routes") as workspace:
        routed_rows = RoutedRows(
            workspace, route, spark.createDataFrame(rows), counts=np.int64
        )
        shard_rows = routed_rows.arrived.toArrow()
        keys = unpack_cells(shard_rows["keys"], np.uint64, unpack_steps)
        replies = pa.table(
            {
                "shard": shard_rows["shard"],
                "block": shard_rows["block"],
                "echo": [pack(row) for row in keys.rows()],
                "flag": [pack(np.ones(len(row), bool)) for row in keys.rows()],
            }
        )
        block_replies = routed_rows.send_back(
            spark.createDataFrame(replies), echo=np.uint64, flag=np.bool_
        ).toArrow()

    assert len(rows) == 64 * 4
    assert max(Counter(shard_rows["shard"].to_pylist()).values()) <= 4
    assert (
        assign_shards(keys.values, 64) == shard_rows["shard"].to_numpy()[keys.owners]
    ).all()
    assert Counter(
        np.repeat(keys.values, unpack_cells(shard_rows["counts"], np.int64).values)
    ) == Counter(np.concatenate(keys_by_block))
    block_replies = block_replies.sort_by(
        [("block", "ascending"), ("shard", "ascending")]
    )
    echoed_keys = unpack_cells(block_replies["echo"], np.uint64).values
    assert (echoed_keys == np.concatenate(keys_by_block)).all()
    assert Counter(
        echoed_keys[unpack_cells(block_replies["flag"], np.bool_).values]
    ) == Counter(keys.values)
