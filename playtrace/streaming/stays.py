"""Sessionize player heartbeats into stays, writing each stay once when it closes.

A *stay* is a sequence of a player's heartbeats in a session, each within a maximum gap of the last.
Rows are buffered until their tick is finalized, so duplicate timestamps are counted together before
being merged into a stay. An open stay therefore takes one row in ``open_stays``, regardless of its
duration or the player's heartbeat rate.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrace import schemas
from playtrace.functions.times import seconds
from playtrace.operators.heartbeats import HEARTBEAT_INTERVAL_SECONDS
from playtrace.operators.runs import in_runs, time_bucket_columns
from playtrace.session import materialize, materialized, run_concurrently
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming.positions import ALLOWED_DELAY_SECONDS, is_on_time
from playtrace.streaming.settling import WatermarkedStream, StreamSnapshot
from playtrace.streaming.sinks import parse_batch_number

GAP_SECONDS = 180

_SESSION_PLAYER_KEY = ("session_id", "player_id")
_PLAYER_TICK_KEY = (*_SESSION_PLAYER_KEY, "event_datetime")
_STAY_AGGREGATIONS = {
    "first_tick": F.min,
    "last_tick": F.max,
    "heartbeat_count": F.sum,
    "event_length_seconds": F.sum,
}


def stream_player_stays(
    warehouse: Warehouse,
    feed: DataFrame,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    gap_seconds: int = GAP_SECONDS,
    every: str | None = None,
    disorder_seconds: int = 0,
) -> StreamingQuery:
    """Append each stay to ``closed_stays`` once any row arrives more than the delay plus the gap after its end.

    ``heartbeat_count`` includes duplicates, while ``event_length_seconds`` counts one heartbeat
    interval per distinct event time. Rows are quarantined in ``stayless_heartbeats`` if they have a
    ``missing_key``, are ``too_late`` or ``future_dated`` by more than the delay, or are ``overtaken``
    (behind the watermark) because files were more than ``disorder_seconds`` out of arrival order.
    """
    stream = _create_stay_stream(warehouse)

    def write_batch(finalized_df: DataFrame, batch_name: str) -> None:
        """Write closed and open stays, retaining the previous batch's open stays so this batch can be replayed."""
        batch_id = parse_batch_number(batch_name)
        previous_stays = _read_open_stays(warehouse, batch_id - 1)
        is_closed = stream.is_settled(
            F.col("last_tick") + seconds(gap_seconds), batch_id
        )
        with materialized(
            _extend_stays(previous_stays, finalized_df, gap_seconds)
        ) as stays:
            open_stays = stays.filter(~is_closed).withColumn(
                "micro_batch", F.lit(batch_id).cast("long")
            )
            run_concurrently(
                warehouse.spark,
                partial(
                    warehouse["closed_stays"].append,
                    stays.filter(is_closed),
                    batch_name,
                ),
                partial(
                    warehouse["open_stays"].replace,
                    previous_stays.unionByName(open_stays),
                    batch_name,
                ),
            )

    rejection_reason = (
        F.when(
            F.isnull("session_id") | F.isnull("player_id") | F.isnull("event_datetime"),
            "missing_key",
        )
        .when(~is_on_time(delay_seconds), "too_late")
        .when(
            F.col("event_datetime") > F.col("received_at") + seconds(delay_seconds),
            "future_dated",
        )
    )
    return stream.start(
        feed,
        rejection_reason,
        delay_seconds + disorder_seconds,
        _PLAYER_TICK_KEY,
        write_batch,
        every,
    )


def current_stays(
    warehouse: Warehouse,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Return the stays in ``closed_stays`` and those still pending in the stream.

    Pass the same delay and gap as the stream. A stay is ``closed`` once no on-time row can extend it.
    """
    snapshot = StreamSnapshot(_create_stay_stream(warehouse))
    extended_stays = _extend_stays(
        _read_open_stays(warehouse, snapshot.number), snapshot.waiting, gap_seconds
    )
    is_closed = snapshot.last_arrival() > F.col("last_tick") + seconds(
        delay_seconds + gap_seconds
    )
    pending_stays = materialize(extended_stays.withColumn("closed", is_closed))
    return (
        snapshot.log("closed_stays")
        .withColumn("closed", F.lit(True))
        .unionByName(pending_stays)
    )


def _create_stay_stream(warehouse: Warehouse) -> WatermarkedStream:
    return WatermarkedStream(warehouse, "stays", "stayless_heartbeats")


def _read_open_stays(warehouse: Warehouse, batch_id: int) -> DataFrame:
    return warehouse["open_stays"].read().filter(F.col("micro_batch") == batch_id)


def _extend_stays(
    stays: DataFrame, heartbeats: DataFrame, gap_seconds: int
) -> DataFrame:
    """Combine existing stays with later heartbeats, merging within each time bucket and then across buckets."""
    ticks = (
        in_runs(heartbeats.select(*_PLAYER_TICK_KEY), _PLAYER_TICK_KEY)
        .withColumnRenamed("event_datetime", "first_tick")
        .withColumns(
            {
                "last_tick": F.col("first_tick"),
                "heartbeat_count": F.lit(1),
                "event_length_seconds": F.lit(HEARTBEAT_INTERVAL_SECONDS),
            }
        )
    )
    partial_stays = _merge_stay_intervals(
        ticks, gap_seconds, *time_bucket_columns(ticks, ["first_tick"])
    )
    return _merge_stay_intervals(
        stays.select(*schemas.PLAYER_STAYS.names).unionByName(partial_stays),
        gap_seconds,
    )


def _merge_stay_intervals(
    intervals: DataFrame, gap_seconds: int, *partition_columns: Column
) -> DataFrame:
    """Merge a player's intervals that are at most ``gap_seconds`` apart. Only duplicates of one timestamp may overlap."""
    window_spec = Window.partitionBy(*partition_columns, *_SESSION_PLAYER_KEY).orderBy(
        "first_tick"
    )
    start = F.col("first_tick")
    previous_end = F.lag("last_tick").over(window_spec)
    duration = F.when(start == previous_end, 0).otherwise(F.col("event_length_seconds"))
    return (
        intervals.withColumns(
            {
                "after_gap": start > previous_end + seconds(gap_seconds),
                "event_length_seconds": duration,
            }
        )
        .withColumn("number", F.count_if("after_gap").over(window_spec))
        .groupBy(*partition_columns, *_SESSION_PLAYER_KEY, "number")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _STAY_AGGREGATIONS.items()
            )
        )
        .select(*schemas.PLAYER_STAYS.names)
    )
