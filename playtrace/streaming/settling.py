"""Buffer heartbeats and emit them exactly once, when no more on-time rows can arrive for their tick.

A standard Spark watermark tracks the maximum event time, so one heartbeat with clock skew would
finalize every tick and make all subsequent rows late. The feed therefore has a second watermark on
``received_at``, which is set by our own servers. Spark uses the minimum of the two, so a tick is
finalized (settled) only once arrival time has passed its allowed delay.

Watermarks advance only between micro-batches, so an entire backlog must be buffered until the next
one. Rows are buffered in a table with a single bulk write, whereas a state store would put, log and
remove each tick individually. The state store only tracks arrival time.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrace.functions.times import as_instant
from playtrace.schemas import HEARTBEAT_FEED, TEXT, TIME, columns
from playtrace.session import create_empty_df, run_concurrently
from playtrace.sources.tables import MutableTable, TableSpec
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming.sinks import (
    format_batch_name,
    parse_batch_number,
    start_foreach_batch,
    get_checkpoint_location,
)

# Quarantine reason for an on-time row read after its tick was finalized because its file arrived out of order.
BEHIND_WATERMARK = "overtaken"

_WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"
_CLASSIFIED_FEED_SCHEMA = columns(HEARTBEAT_FEED, reason=TEXT)


@dataclass(frozen=True)
class WatermarkedStream:
    """A watermarked stream identified by ``name`` that quarantines rejected rows in the ``set_aside`` table."""

    warehouse: Warehouse
    name: str
    set_aside: str

    def start(
        self,
        feed: DataFrame,
        rejection_reason: Column,
        watermark_delay_seconds: int,
        required_columns: Collection[str],
        write_batch: Callable[[DataFrame, str], None],
        every: str | None,
    ) -> StreamingQuery:
        """Start the stream, passing the ``required_columns`` of valid rows to ``write_batch`` once finalized.

        A tick is finalized once a row arrives more than ``watermark_delay_seconds`` after it, and all its
        rows are passed in one call. Rows with a non-null ``rejection_reason`` are quarantined with that
        value as their ``reason``.
        """
        if feed.sparkSession.conf.get(_WATERMARK_POLICY).lower() != "min":
            raise ValueError(
                f"{_WATERMARK_POLICY} must be min, or a row from the future would move the watermark"
            )
        reason = F.col("reason")
        event_time = F.col("event_datetime")
        # Rejected rows still advance the watermark, using their arrival time.
        classified_df = (
            feed.select(*HEARTBEAT_FEED.names, rejection_reason.alias("reason"))
            .withColumn("tick", as_instant(F.nvl2(reason, "received_at", event_time)))
            .withWatermark("tick", "0 seconds")
        )
        # The watermark is inclusive and has millisecond precision, so add 1 ms to the delay.
        arrivals = feed.select(
            "received_at", as_instant(F.col("received_at")).alias("clock")
        ).withWatermark("clock", f"{watermark_delay_seconds * 1000 + 1} milliseconds")
        # With state to evict, Spark runs a micro-batch whenever the watermark advances, even without new data.
        latest_arrivals = arrivals.groupBy(F.window("clock", "1 day")).agg(
            F.max("received_at").alias("last_arrival")
        )
        combined_df = classified_df.drop("tick").unionByName(
            latest_arrivals.drop("window"), allowMissingColumns=True
        )
        unused_columns = set(HEARTBEAT_FEED.names) - {
            *required_columns,
            "event_datetime",
        }

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            batch_id = parse_batch_number(batch_name)
            pending_df = self.waiting(batch_id - 1)
            is_finalized = self.is_settled(event_time, batch_id)
            incoming_df = (
                batch_df.filter(F.isnull("last_arrival"))
                .withColumn(
                    "reason",
                    F.coalesce(
                        reason,
                        F.when(
                            self.is_settled(event_time, batch_id - 1), BEHIND_WATERMARK
                        ),
                    ),
                )
                .withColumns(
                    {
                        name: F.when(reason.isNotNull(), F.col(name))
                        for name in unused_columns
                    }
                )
            )
            # Evaluating the batch updates the state store, so evaluate it exactly once.
            self._held(batch_id).replace(
                incoming_df.select(*_CLASSIFIED_FEED_SCHEMA.names).union(
                    pending_df.filter(~is_finalized)
                ),
                batch_name,
            )
            buffered_df = self._held(batch_id).read()
            finalized_df = pending_df.union(buffered_df.filter(reason.isNull())).filter(
                is_finalized
            )
            run_concurrently(
                self.warehouse.spark,
                partial(
                    self.warehouse[self.set_aside].append,
                    buffered_df.filter(reason.isNotNull()),
                    batch_name,
                ),
                partial(
                    write_batch, finalized_df.select(*required_columns), batch_name
                ),
            )

        return start_foreach_batch(
            self.warehouse, self.name, combined_df, process_batch, every, "append"
        )

    def is_settled(self, event_time: Column, batch_id: int) -> Column:
        """Return whether ``event_time`` is at or before the given micro-batch's watermark."""
        return as_instant(event_time) <= F.timestamp_millis(
            F.lit(self._watermark(batch_id))
        )

    def waiting(self, batch_id: int) -> DataFrame:
        """Return the valid rows that are not yet finalized after the given micro-batch."""
        if batch_id < 0:
            return create_empty_df(self.warehouse.spark, _CLASSIFIED_FEED_SCHEMA)
        return (
            self._held(batch_id)
            .read()
            .filter(
                F.isnull("reason") & ~self.is_settled(F.col("event_datetime"), batch_id)
            )
        )

    def _held(self, batch_id: int) -> MutableTable:
        """Return the buffer table for a micro-batch's incoming and pending rows.

        Two tables alternate so that a replay can still read the previous batch's buffer.
        """
        return self.warehouse.table(
            TableSpec(
                "live",
                f"{self.name}_held_{batch_id % 2}",
                _CLASSIFIED_FEED_SCHEMA,
                arrives_in_order=True,
            )
        )

    def _watermark(self, batch_id: int) -> int:
        if batch_id < 0:
            return 0
        offsets = (
            get_checkpoint_location(self.warehouse, self.name) / f"offsets/{batch_id}"
        ).read_text()
        return json.loads(offsets.splitlines()[1])["batchWatermarkMs"]


class StreamSnapshot:
    """A stream's pending rows and logs as of its last committed micro-batch, even if it is running or has failed."""

    def __init__(self, stream: WatermarkedStream):
        self._stream = stream
        self._progress = get_checkpoint_location(stream.warehouse, stream.name)
        self.number = max(
            map(int, (self._progress / "commits").names("[0-9]*")), default=-1
        )
        self.waiting = stream.waiting(self.number)

    def log(self, table_name: str) -> DataFrame:
        return self._stream.warehouse[table_name].read_before(
            format_batch_name(self._stream.name, self.number + 1)
        )

    def last_arrival(self) -> Column:
        """Return the latest ``received_at`` across all rows, including quarantined ones."""
        if self.number < 0:
            return F.lit(None).cast(TIME)
        state_df = self._stream.warehouse.spark.read.load(
            self._progress.path, "statestore", batchId=self.number
        )
        return (
            state_df.select("value.*")
            .toDF("received_at")
            .agg(F.max("received_at"))
            .scalar()
        )
