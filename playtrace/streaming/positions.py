"""Compute centroids and encounters from the live heartbeat feed.

``stream_centroids`` publishes new ticks immediately and updates them within the allowed delay. The
other two streams buffer each tick until the watermark finalizes it, then write it once.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtrace import schemas
from playtrace.functions.geometry import POSITION
from playtrace.functions.times import seconds, time_literal
from playtrace.operators.encounters import (
    CLOSE_DISTANCE,
    COOLDOWN_SECONDS,
    TEAM_PAIR_KEY,
    merge_spans,
    aggregate_close_spans,
    close_team_pairs,
)
from playtrace.operators.heartbeats import (
    TEAM_TICK_KEY,
    centroid_sums,
    with_centroid_means,
)
from playtrace.operators.keys import aggregate_by_key, with_keys, without_keys
from playtrace.operators.runs import aggregate_in_time_buckets
from playtrace.session import materialize, materialized, run_concurrently
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming.settling import (
    BEHIND_WATERMARK,
    WatermarkedStream,
    StreamSnapshot,
)
from playtrace.streaming.sinks import parse_batch_number, start_foreach_batch

ALLOWED_DELAY_SECONDS = 600

_CENTROID_SUM_COLUMNS = (*TEAM_TICK_KEY, *schemas.CENTROID_SUMS.names)


def is_on_time(delay_seconds: int) -> Column:
    """Return whether a heartbeat has an event time and was received within the allowed delay.

    Lateness depends only on the row's event and arrival times, not on micro-batch boundaries.
    """
    deadline = F.col("event_datetime") + seconds(delay_seconds)
    return F.coalesce(F.col("received_at") <= deadline, F.lit(False))


def stream_centroids(
    warehouse: Warehouse,
    feed: DataFrame,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's sums of on-time rows to ``live_centroids``; route other rows to ``late_heartbeats``."""
    on_time = is_on_time(delay_seconds)

    def write_batch(batch_df: DataFrame, change: str) -> None:
        warehouse["late_heartbeats"].append(batch_df.filter(~on_time), change)
        warehouse["live_centroids"].add(centroid_sums(batch_df.filter(on_time)), change)

    return start_foreach_batch(warehouse, "positions", feed, write_batch, every)


def stream_settled_centroids(
    warehouse: Warehouse,
    feed: DataFrame,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    every: str | None = None,
    disorder_seconds: int = 0,
) -> StreamingQuery:
    """Append each tick's centroids to ``settled_centroids`` exactly once, after the allowed delay.

    Every row contributes to a finalized centroid, contributes to ``open_centroids``, or is quarantined
    in ``unsettled_heartbeats`` as ``missing_time``, ``too_late`` or ``overtaken`` (behind the watermark).
    No row falls behind the watermark if files are at most ``disorder_seconds`` out of ``received_at`` order.
    """
    write_batch = warehouse["settled_centroids"].for_ordered_rows().append
    return _start_position_stream(
        warehouse, feed, delay_seconds, disorder_seconds, write_batch, every
    )


def stream_encounters(
    warehouse: Warehouse,
    feed: DataFrame,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    threshold: float = CLOSE_DISTANCE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    every: str | None = None,
    disorder_seconds: int = 0,
) -> StreamingQuery:
    """Extend ``stream_settled_centroids`` to also append each strict encounter window to ``closed_encounters``.

    All teams in a tick are finalized in the same micro-batch, so pairing them reads no stored centroids.
    Windows that a later tick may extend are kept in ``open_encounters``; ``current_encounters`` also
    includes pending ticks. The two streams share a checkpoint, so run only one of them.
    """

    def write_batch(finalized_df: DataFrame, change: str) -> None:
        with materialized(finalized_df) as centroids:
            update_windows = partial(
                _update_encounter_windows,
                warehouse,
                centroids,
                change,
                threshold,
                cooldown_seconds,
            )
            run_concurrently(
                warehouse.spark,
                partial(warehouse["settled_centroids"].append, centroids, change),
                update_windows,
            )

    return _start_position_stream(
        warehouse, feed, delay_seconds, disorder_seconds, write_batch, every
    )


def open_centroids(warehouse: Warehouse) -> DataFrame:
    """Return provisional centroids for ticks that are not yet finalized, whether recent or future-dated."""
    return materialize(
        _aggregate_centroids(StreamSnapshot(_create_position_stream(warehouse)).waiting)
    )


def current_encounters(
    warehouse: Warehouse,
    threshold: float = CLOSE_DISTANCE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Return the strict encounter windows for all on-time heartbeats read by ``stream_encounters``.

    Pass the same threshold and cooldown as the stream. The result contains the closed windows and the
    open windows extended by pending ticks. Sessions with rows that arrived behind the watermark are
    recomputed from their centroid sums, so the result is independent of file order.
    """
    stream = _create_position_stream(warehouse)
    snapshot = StreamSnapshot(stream)
    behind_watermark_df = snapshot.log(stream.set_aside).filter(
        F.col("reason") == BEHIND_WATERMARK
    )
    affected_sessions = materialize(
        aggregate_by_key(behind_watermark_df, ["session_id"])
    )
    finalized_sums = with_keys(
        snapshot.log("settled_centroids"), affected_sessions
    ).select(*_CENTROID_SUM_COLUMNS)
    partial_sums = (
        centroid_sums(snapshot.waiting)
        .unionByName(finalized_sums)
        .unionByName(centroid_sums(behind_watermark_df))
    )
    sums = aggregate_in_time_buckets(
        partial_sums,
        TEAM_TICK_KEY,
        *(F.sum(name).alias(name) for name in schemas.CENTROID_SUMS.names)
    )
    open_windows = without_keys(
        _read_open_windows(warehouse, snapshot.number), affected_sessions
    )
    with materialized(with_centroid_means(sums)) as centroids:
        updated_windows = materialize(
            _merge_windows(open_windows, centroids, threshold, cooldown_seconds)
        )
    return without_keys(
        snapshot.log("closed_encounters"), affected_sessions
    ).unionByName(updated_windows)


def _create_position_stream(warehouse: Warehouse) -> WatermarkedStream:
    return WatermarkedStream(warehouse, "settled_positions", "unsettled_heartbeats")


def _start_position_stream(
    warehouse: Warehouse,
    feed: DataFrame,
    delay_seconds: int,
    disorder_seconds: int,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None,
) -> StreamingQuery:
    def write_centroids(finalized_df: DataFrame, change: str) -> None:
        write_batch(
            _aggregate_centroids(
                finalized_df, [warehouse["settled_centroids"].period()]
            ),
            change,
        )

    rejection_reason = F.when(F.isnull("event_datetime"), "missing_time").when(
        ~is_on_time(delay_seconds), "too_late"
    )
    required_columns = (*TEAM_TICK_KEY, *POSITION)
    return _create_position_stream(warehouse).start(
        feed,
        rejection_reason,
        delay_seconds + disorder_seconds,
        required_columns,
        write_centroids,
        every,
    )


def _aggregate_centroids(
    heartbeats: DataFrame, partition_columns: Sequence[Column] | None = None
) -> DataFrame:
    return with_centroid_means(
        centroid_sums(heartbeats, stored_by=partition_columns)
    ).select(*schemas.SUMMED_CENTROIDS.names)


def _read_open_windows(warehouse: Warehouse, batch_id: int) -> DataFrame:
    return warehouse["open_encounters"].read().filter(F.col("micro_batch") == batch_id)


def _merge_windows(
    windows: DataFrame, centroids: DataFrame, threshold: float, cooldown_seconds: int
) -> DataFrame:
    """Combine existing encounter windows with those derived from later centroids, merging any that overlap."""
    last_tick = F.col("encounter_end") - seconds(cooldown_seconds)
    existing_spans = windows.select(
        *TEAM_PAIR_KEY,
        F.col("encounter_start").alias("first_tick"),
        last_tick.alias("last_tick")
    )
    new_spans = aggregate_close_spans(
        close_team_pairs(centroids, threshold), cooldown_seconds
    ).drop("slice")
    return merge_spans(existing_spans.unionByName(new_spans), cooldown_seconds)


def _update_encounter_windows(
    warehouse: Warehouse,
    centroids: DataFrame,
    change: str,
    threshold: float,
    cooldown_seconds: int,
) -> None:
    """Write closed and open windows, retaining the previous batch's open windows so this batch can be replayed."""
    batch_id = parse_batch_number(change)
    previous_windows = _read_open_windows(warehouse, batch_id - 1)
    max_event_time = centroids.agg(F.max("event_datetime")).first()[0] or datetime.min
    is_closed = F.col("encounter_end") <= time_literal(max_event_time)
    with materialized(
        _merge_windows(previous_windows, centroids, threshold, cooldown_seconds)
    ) as windows:
        open_windows = windows.filter(~is_closed).withColumn(
            "micro_batch", F.lit(batch_id).cast("long")
        )
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse["closed_encounters"].append, windows.filter(is_closed), change
            ),
            partial(
                warehouse["open_encounters"].replace,
                previous_windows.unionByName(open_windows),
                change,
            ),
        )
