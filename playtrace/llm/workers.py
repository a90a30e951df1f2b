"""Helpers for running this package's code and models on the executors' Python workers."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrace.session import get_shuffle_partitions
from playtrace.workers import prepare_workers


def share[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size and ship the code it depends on to the executors."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def flat_map_sorted_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each group's sorted rows, passed as an iterator of named tuples, and flatten the results.

    Unlike ``applyInArrow``, this never buffers a whole group: Spark sorts it, spilling to disk if
    needed, and results are flushed whenever the next input batch is read.
    """
    prepare_workers(df.sparkSession)
    column_names, arrow_schema = df.columns, to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type, batches_read = namedtuple("Record", column_names), 0

        def iter_records() -> Iterator[tuple]:
            nonlocal batches_read
            for batch in batches:
                batches_read += 1
                yield from map(
                    record_type, *(column.to_pylist() for column in batch.columns)
                )

        results = (
            result
            for _, group in groupby(iter_records(), attrgetter(*key_cols))
            for result in func(group)
        )
        for _, output_rows in groupby(results, lambda _: batches_read):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *key_cols)
    return partitioned.sortWithinPartitions(*key_cols, *sort_cols).mapInArrow(
        process_partition, schema
    )
