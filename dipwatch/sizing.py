"""Partition and broadcast tuning that keeps the data volume per task constant as the input grows.

Spark sizes partitions and broadcasts by compressed bytes. Daily series compress to a few bytes per row, and a task
buffers its rows once per sort and aggregation in its stage, so the defaults produce oversized tasks and broadcasts.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from dipwatch.runtime import materialize
from dipwatch.sources.landing import Landing

# Inputs up to this size fit in memory under any settings and run faster with the session's existing configuration.
SMALL_INPUT_BYTES = 32 << 20
# Input bytes per initial shuffle partition. AQE coalesces partitions that turn out small.
INPUT_BYTES_PER_PARTITION = 4 << 20
# Maximum bytes per task for file splits and coalesced shuffle partitions, respectively.
SPLIT_BYTES, MERGED_BYTES = 4 << 20, 2 << 20
# Auto-broadcast threshold in shuffle bytes. The in-memory hash table is many times larger.
BROADCAST_BYTES = 2 << 20

_PARTITION_COUNTS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_BY_ESTIMATE = "spark.sql.autoBroadcastJoinThreshold"
_BY_MEASURE = "spark.sql.adaptive.autoBroadcastJoinThreshold"

Job = Callable[..., DataFrame]


@contextmanager
def tasks_sized_for(
    spark: SparkSession, n_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Temporarily scale partition counts to ``n_bytes`` and auto-broadcast based on runtime statistics only.

    The session configuration is restored on exit, so pass any result with pending shuffles to the yielded function,
    which materializes it while the tuned settings still apply. Small inputs skip both tuning and materialization.
    """
    if n_bytes <= SMALL_INPUT_BYTES:
        yield lambda df: df
        return
    tuned_conf = _get_size_based_conf(spark, n_bytes)
    original_conf = {key: spark.conf.get(key, None) for key in tuned_conf}
    try:
        for key, value in tuned_conf.items():
            spark.conf.set(key, str(value))
        yield lambda df: materialize(df, "result")
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tune_for_input_size(
    *tables: str, growth: int = 1, is_written: bool = False
) -> Callable[[Job], Job]:
    """Decorate a job to run with Spark settings tuned to the size of the given landing tables.

    ``growth`` multiplies the input size for jobs that expand their input. Set ``is_written`` if the job returns a
    plain read of its own output, which does not need to be materialized.
    """

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, input_dir: str, *args, **kwargs) -> DataFrame:
            with tasks_sized_for(
                spark, growth * Landing(spark, input_dir).size(*tables)
            ) as materialize_result:
                result_df = job(spark, input_dir, *args, **kwargs)
                return result_df if is_written else materialize_result(result_df)

        return wrapper

    return decorator


def _get_size_based_conf(spark: SparkSession, n_bytes: int) -> dict[str, int]:
    """Return Spark settings for an input of ``n_bytes``, keeping session values that are more conservative."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes

    def cap_bytes(limit: int, session_value: str) -> int:
        return (
            -1
            if session_value.startswith("-")
            else min(limit, parse_bytes(session_value))
        )

    session_partition_counts = (
        int(spark.conf.get(key) or 0) for key in _PARTITION_COUNTS
    )
    n_partitions = max(
        math.ceil(n_bytes / INPUT_BYTES_PER_PARTITION), *session_partition_counts
    )
    size_limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": MERGED_BYTES,
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 16,
    }
    return {
        **dict.fromkeys(_PARTITION_COUNTS, n_partitions),
        **{
            key: cap_bytes(limit, spark.conf.get(key))
            for key, limit in size_limits.items()
        },
        _BY_MEASURE: cap_bytes(
            BROADCAST_BYTES,
            spark.conf.get(_BY_MEASURE, None) or spark.conf.get(_BY_ESTIMATE),
        ),
        _BY_ESTIMATE: -1,
    }
