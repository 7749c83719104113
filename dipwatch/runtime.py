"""Utilities for Spark session setup, shared scratch storage and running independent actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dipwatch.errors import DipwatchError

MAX_CONCURRENT_ACTIONS = 12

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One job generates more classes than the default cache size of 100, and each load or micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streaming aggregations accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression takes longer than building the plans themselves.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. None of these settings affects results."""
    return (
        SparkSession.builder.appName("dipwatch")
        .config(map={**SESSION_DEFAULTS, **(overrides or {})})
        .getOrCreate()
    )


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return (
        f"{_get_checkpoint_root(spark).rstrip('/')}/dipwatch/{name}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise DipwatchError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dipwatch-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps column pruning and
    accurate size estimates.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def compute_fingerprint(rows: DataFrame) -> str:
    """Return a checksum of the values in ``rows`` that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})).cast(
        "decimal(28)"
    )
    return "{}:{}".format(*rows.agg(F.count("*"), F.sum(row_hash)).first())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to finish before raising the first failure.
    """
    inherit_thread_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_thread_properties(action)) for action in actions]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the plan, so reading it launches no tasks."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
