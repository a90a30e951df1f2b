"""Helpers for preparing per-player training data for MLlib."""

from math import ceil

from pyspark.sql import DataFrame

from playtrace.session import checkpoint

_ROWS_PER_TASK = 200_000


def repartition_deterministically(
    df: DataFrame, row_count: int, *key_cols: str
) -> DataFrame:
    """Repartition, sort and checkpoint ``df`` so that its layout depends only on the keys and row count.

    MLlib samples and aggregates per partition, so this makes training reproducible regardless of
    input partitioning or cluster size.
    """
    n_partitions = max(ceil(row_count / _ROWS_PER_TASK), 2)
    return checkpoint(
        df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )
