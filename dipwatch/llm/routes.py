"""Multi-level shuffle that routes packed keys from text blocks to hash shards, and routes the replies back.

If every block sent a row to every shard, the row count would grow quadratically with the corpus, and the shard of a
hot key would receive a row from every block. With many blocks and shards, rows therefore pass through *relays*. A
relay collects the rows that about ``fan`` senders address to one shard range, sums the values by key, and
repartitions them into ``fan`` narrower ranges. It holds about as many keys as one block.

Each row has a destination ``shard`` (or shard range), a source ``block`` (or relay), sorted ``keys``, and additional
packed columns with one value per key.
"""

import itertools
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.llm import arrays
from dipwatch.llm.arrays import Ragged, pack, pack_deltas, unpack, unpack_steps
from dipwatch.llm.tables import Workspace

# At this fan-out, a block with a million keys still packs hundreds per row, and one relay level supports
# 16 million blocks.
MAX_FAN_OUT = 4096

ValueTypes = Mapping[str, type]


class Route(NamedTuple):
    """Routing plan from ``n_senders`` blocks or relays to ``n_shards`` shards, through ``depth`` relay levels."""

    n_senders: int
    n_shards: int
    fan: int
    depth: int

    @classmethod
    def between(
        cls, n_blocks: int, n_shards: int, max_fan: int = MAX_FAN_OUT
    ) -> "Route":
        """Return the route with the fewest levels in which no sender emits more than ``max_fan`` rows."""
        if max_fan < 2:
            raise ValueError("max_fan must be at least 2.")
        n_endpoints = max(n_blocks, n_shards)
        depth = next(
            depth
            for depth in itertools.count()
            if max_fan ** (depth + 1) >= n_endpoints
        )
        fan_out = next(
            fan_out
            for fan_out in itertools.count(1)
            if fan_out ** (depth + 1) >= n_endpoints
        )
        return cls(n_blocks, n_shards, fan_out, depth)

    def onward(self) -> "Route":
        """Return the remaining route, starting from the next relay level."""
        return self._replace(
            n_senders=max(1, -(-self.n_senders // self.fan)), depth=self.depth - 1
        )

    def rows(
        self, sender: pa.Scalar, keys: np.ndarray, **values: np.ndarray
    ) -> pa.RecordBatch:
        """Partition a sender's sorted, distinct keys and their values into one packed row per next hop."""
        next_hops, slices = arrays.group_slices(
            arrays.assign_shards(keys, self.n_shards) // self.fan**self.depth
        )
        return pa.record_batch(
            {
                "shard": next_hops,
                "block": pa.repeat(sender, len(next_hops)),
                "keys": pa.array(
                    [pack_deltas(keys[part]) for part in slices], pa.binary()
                ),
                **{
                    name: pa.array([pack(column[part]) for part in slices], pa.binary())
                    for name, column in values.items()
                },
            }
        )


class RoutedRows:
    """Routes ``Route.rows`` output to its shards. The rows in ``arrived`` preserve the per-key totals sent."""

    def __init__(
        self, workspace: Workspace, route: Route, rows: DataFrame, **types: type
    ):
        self._work = workspace
        self._fan = route.fan
        self._relayed: list[DataFrame] = []
        while route.depth:
            route = route.onward()
            relay_rows = workspace.save(
                rows.withColumn(
                    "relay", F.pmod(F.xxhash64("block"), F.lit(route.n_senders))
                )
            )
            self._relayed.append(relay_rows.select("shard", "relay", "block", "keys"))
            rows = _merge_at_relays(relay_rows, route, types)
        self.arrived = rows

    def send_back(self, replies: DataFrame, **types: type) -> DataFrame:
        """Convert replies to the ``arrived`` rows into replies to the rows that the blocks originally sent.

        A reply has the ``shard`` and ``block`` of its request and, for each column in ``types``, either one value per
        key or null. Every block that sent a key receives its value, except that a true flag goes to only one block.
        """
        for requests in reversed(self._relayed):
            grouped_replies = replies.withColumn(
                "range", F.expr(f"shard div {self._fan}")
            ).groupBy("range", "block")
            cogrouped = requests.groupBy("shard", "relay").cogroup(grouped_replies)
            sender_replies = cogrouped.applyInArrow(
                lambda left, right: _fan_out_replies(left, right, types), replies.schema
            )
            replies = self._work.save(sender_replies)
        return replies


def unpack_cells(
    cells: Iterable[pa.BinaryScalar], dtype: type, decode=unpack
) -> Ragged:
    """Decode packed binary cells into a ragged array with one row per cell."""
    parts = [decode(cell, dtype) for cell in cells]
    return Ragged(
        np.concatenate([np.empty(0, dtype), *parts]),
        arrays.lengths_to_offsets([len(part) for part in parts]),
    )


def _merge_at_relays(
    relay_rows: DataFrame, next_route: Route, types: ValueTypes
) -> DataFrame:
    def sum_by_key(group: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            unpack_cells(group["keys"], np.uint64, unpack_steps).values,
            return_inverse=True,
        )
        sums = {name: np.zeros(len(keys), dtype) for name, dtype in types.items()}
        for name, dtype in types.items():
            np.add.at(sums[name], inverse, unpack_cells(group[name], dtype).values)
        return pa.table(next_route.rows(group["relay"][0], keys, **sums))

    return relay_rows.groupBy("shard", "relay").applyInArrow(
        sum_by_key, relay_rows.drop("relay").schema
    )


def _fan_out_replies(asked: pa.Table, replies: pa.Table, types: ValueTypes) -> pa.Table:
    asked, replies = asked.sort_by("block"), replies.sort_by("shard")
    keys = unpack_cells(asked["keys"], np.uint64, unpack_steps)
    _, first_indices, inverse = np.unique(
        keys.values, return_index=True, return_inverse=True
    )

    def build_reply_column(name: str) -> pa.Array:
        if replies[name].null_count:
            return pa.nulls(len(asked), pa.binary())
        values = unpack_cells(replies[name], types[name]).values[inverse]
        if values.dtype == np.bool_:
            values &= first_indices[inverse] == np.arange(len(inverse))
        return pa.array(
            [pack(row) for row in Ragged(values, keys.offsets).rows()], pa.binary()
        )

    return pa.table(
        {
            "shard": asked["shard"],
            "block": asked["block"],
            **{name: build_reply_column(name) for name in types},
        }
    )
