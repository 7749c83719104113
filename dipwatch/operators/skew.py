"""Joins and row numbering that stay parallel under heavy key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.runtime import materialize

NUM_SALT_BUCKETS = 1024


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join, equivalent to ``df.join(lookup, join_keys, how)``, for a skewed ``df``.

    Spark's skew join optimization does not split a join whose other side comes directly from an aggregation or window.
    Rows are assigned to salt buckets by hashing ``spread_by``, and lookup rows are replicated only to the buckets
    their key uses, so rare keys need no extra copies. ``df`` is scanned twice and should be cheap to read.
    """
    salted_df = df.withColumn(
        "_lane", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = lookup.join(
        salted_df.select(*join_keys, "_lane").distinct(), list(join_keys)
    )
    # Force a shuffle: if salted_df is broadcast, all salt buckets of a key would otherwise stay in a single task.
    return salted_df.join(
        salted_lookup.repartition(*join_keys, "_lane"), [*join_keys, "_lane"], how
    ).drop("_lane")


def assign_sorted_ranges(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition rows by ``order_by`` into roughly equal partitions and add the partition ID as ``range_no``.

    Range boundaries are sampled, so the result is materialized to keep them stable across task retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id()),
        "ranges",
    )


def with_global_row_number(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add a 1-based row number ordered by the unique column ``order_by``, avoiding a single-partition sort.

    Rows are numbered within each range partition, then offset by the row count of all preceding partitions.
    """
    partitioned_df = assign_sorted_ranges(df, order_by)
    preceding_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The offsets have one row per shuffle partition, regardless of input size.
    offsets = (
        partitioned_df.groupBy("range_no")
        .count()
        .select("range_no", F.sum("count").over(preceding_window).alias("_offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("range_no").orderBy(order_by)
    ) + F.coalesce("_offset", F.lit(0))
    return (
        partitioned_df.join(F.broadcast(offsets), "range_no")
        .withColumn(output_col, row_number)
        .drop("range_no", "_offset")
    )


def build_data_skipping_filter(df: DataFrame, column: str) -> Column:
    """Build a data-skipping predicate of at most 65 ranges that covers every value of an integer column.

    Ranges double in width with distance from the maximum, since IDs that arrive together are mostly the newest.
    """
    max_value = df.agg(F.max(column)).first()[0] or 0
    log2_bucket = F.floor(F.log2(float(max_value) - F.col(column) + 1))
    ranges = df.groupBy(log2_bucket).agg(F.min(column), F.max(column)).collect()
    return reduce(
        or_, (F.col(column).between(low, high) for _, low, high in ranges), F.lit(False)
    )
