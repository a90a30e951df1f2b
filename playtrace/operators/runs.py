"""Time-bucketed shuffles that preserve data locality in time series.

A heartbeat consists mostly of IDs, which repeat across consecutive heartbeats of a player or team.
Shuffling by IDs and exact timestamp sends those rows to different tasks, so they compress poorly.
These helpers partition by *run* instead: the rows that share the same IDs and time bucket. A long
session is still distributed across the cluster, because each of its time buckets is a separate run.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.times import time_bucket
from playtrace.operators.keys import (
    bloom_filter_join,
    unique_column_name,
    with_keys,
    without_keys,
)
from playtrace.schemas import TIME
from playtrace.session import get_shuffle_partitions

TIME_BUCKET_SECONDS = 900
SMALL_KEY_SET_LIMIT = 100_000
TASK_ROWS = 500_000

_MIN_ROWS_PER_TASK = 50_000


def time_bucket_columns(rows: DataFrame, key: Sequence[str]) -> list[Column]:
    """Return a time bucket expression for each timestamp column in the key."""
    return [
        time_bucket(F.col(name), TIME_BUCKET_SECONDS)
        for name in key
        if rows.schema[name].dataType == TIME
    ]


def time_bucket_key(rows: DataFrame, key: Sequence[str]) -> list[Column | str]:
    """Return the shuffle key that identifies a run: the key with time buckets in place of timestamps."""
    return [
        *time_bucket_columns(rows, key),
        *(name for name in key if rows.schema[name].dataType != TIME),
    ]


def in_runs(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition so that grouping by the key and its ``time_bucket_columns`` needs no further shuffle."""
    # Runs are far smaller in shuffle files than in memory. An explicit partition count prevents AQE coalescing.
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *time_bucket_key(rows, key)
    )


def aggregate_in_time_buckets(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key using a time-bucketed shuffle, or a plain ``groupBy`` if the key has no timestamp."""
    bucket_cols = time_bucket_columns(rows, key)
    aggregated = (
        (in_runs(rows, key) if bucket_cols else rows)
        .groupBy(*bucket_cols, *key)
        .agg(*aggregates)
    )
    return aggregated.select(aggregated.columns[len(bucket_cols) :])


def estimate_task_count(rows: DataFrame) -> int:
    """Count the rows and choose a task count that fits each task in memory. Small inputs get fewer tasks."""
    row_count = rows.count()
    target_parallelism = min(
        get_shuffle_partitions(rows.sparkSession), row_count // _MIN_ROWS_PER_TASK
    )
    return max(ceil(row_count / TASK_ROWS), target_parallelism, 1)


def aggregate_for_storage(
    rows: DataFrame,
    key: Sequence[str],
    run: Sequence[Column | str],
    partition_cols: Sequence[Column],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by key, partitioning the result so that it can be written without another shuffle.

    ``run`` and the target table's ``partition_cols`` must be functionally dependent on the key. Tasks
    are sized by row count, and each covers as few table partitions as possible. This scans the input
    up to three times, so it should be cheap to read.
    """
    shuffle_key = [*partition_cols, F.xxhash64(*run)]
    repartition = rows.repartitionByRange if partition_cols else rows.repartition
    aggregated = (
        repartition(estimate_task_count(rows), *shuffle_key)
        .groupBy(*shuffle_key, *key)
        .agg(*aggregates)
    )
    return aggregated.select(aggregated.columns[len(shuffle_key) :])


def with_ticks(
    rows: DataFrame,
    keys: DataFrame,
    *,
    nulls_match: bool = True,
    few: int = SMALL_KEY_SET_LIMIT,
) -> DataFrame:
    """Semi-join like ``with_keys``, optimized for join keys that may include a timestamp.

    Timestamped keys are counted first and broadcast if there are at most ``few``. Larger key sets
    use a time-bucketed shuffle, since a regular join would lose locality on both sides. A Bloom filter
    prunes runs with no matching key before the shuffle, so shuffle size scales with the key set.
    """
    return _filter_by_ticks(rows, keys, True, nulls_match, few)


def without_ticks(
    rows: DataFrame,
    keys: DataFrame,
    *,
    nulls_match: bool = True,
    few: int = SMALL_KEY_SET_LIMIT,
) -> DataFrame:
    """Return the rows with no matching key. This is the anti-join counterpart of ``with_ticks``."""
    return _filter_by_ticks(rows, keys, False, nulls_match, few)


def _filter_by_ticks(
    rows: DataFrame, keys: DataFrame, keep_matches: bool, nulls_match: bool, few: int
) -> DataFrame:
    key_cols = keys.columns
    join_fn = with_keys if keep_matches else without_keys
    if not time_bucket_columns(keys, key_cols):
        return join_fn(rows, keys, nulls_match=nulls_match)
    if keys.limit(few + 1).count() <= few:
        return join_fn(rows, F.broadcast(keys), nulls_match=nulls_match)
    for name in [] if nulls_match else key_cols:
        keys = keys.filter(F.isnotnull(name))
    cast_keys = keys.select(
        *(
            F.col(name).try_cast(rows.schema[name].dataType).alias(name)
            for name in key_cols
        )
    )
    bucket_key = F.struct(*time_bucket_key(rows, key_cols))
    is_key_col = unique_column_name(rows, "is_key")
    match_col = unique_column_name(rows, "matches")
    combined = bloom_filter_join(rows, bucket_key, cast_keys, bucket_key).withColumn(
        is_key_col, F.lit(False)
    )
    combined = combined.unionByName(
        keys.withColumn(is_key_col, F.lit(True)), allowMissingColumns=True
    )
    key_window = Window.partitionBy(*time_bucket_columns(combined, key_cols), *key_cols)
    flagged = in_runs(combined, key_cols).withColumn(
        match_col, F.bool_or(is_key_col).over(key_window)
    )
    filtered = flagged.filter(
        ~F.col(is_key_col) & (F.col(match_col) == keep_matches)
    ).select(rows.columns)
    return (
        filtered
        if keep_matches
        else filtered.union(
            bloom_filter_join(rows, bucket_key, cast_keys, bucket_key, "left_anti")
        )
    )
