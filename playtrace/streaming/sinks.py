"""Start streaming queries with exactly-once ``foreachBatch`` writes.

After a failure, Spark replays the last micro-batch with the same rows and batch ID. Writes are keyed
by that ID to make them idempotent: a replay either completes the write or skips it if already committed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtrace.sources.files import Location
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming.arrivals import validate_batch_files

# Keep state, such as every purchase ID seen, off-heap in RocksDB unless the session is configured otherwise.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = Lock()


def get_checkpoint_location(warehouse: Warehouse, stream_name: str) -> Location:
    """Return the stream's checkpoint directory, under the same warehouse root as its output tables."""
    return warehouse.root / f"streams/{stream_name}"


def format_batch_name(stream_name: str, batch_id: int) -> str:
    return f"{stream_name}-{batch_id:08}"


def parse_batch_number(batch_name: str) -> int:
    return int(batch_name.rpartition("-")[2])


def start_foreach_batch(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its batch name.

    The query runs every ``trigger_interval``, such as ``"1 minute"``. Without an interval, it processes
    all available data and stops. If an input log file is unreadable or missing a column, the query
    fails before writing any of that micro-batch.
    """
    checkpoint = get_checkpoint_location(warehouse, stream_name)

    def validate_and_write(batch_df: DataFrame, batch_id: int) -> None:
        validate_batch_files(checkpoint, batch_id)
        write_batch(batch_df, format_batch_name(stream_name, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_settings(stream_df.sparkSession):
        return writer.foreachBatch(validate_and_write).start()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings.

    A query copies the session config at startup, so the caller's session can be restored afterwards.
    """
    with _stream_start_lock:
        unset_keys = _STATE_STORE_SETTINGS.keys() - spark.conf.getAll.keys()
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
