"""Player movement metrics: distance and speed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.geometry import POSITION, alias_axes, distance
from playtrace.functions.numbers import ratio
from playtrace.functions.times import interval_to_seconds, seconds, time_bucket

MAX_STEP_SECONDS = 180

_PATH_KEY = ("session_id", "player_id")
_STEPS_PER_SLICE = 40


def path_steps(
    heartbeats: DataFrame, max_gap_seconds: int = MAX_STEP_SECONDS
) -> DataFrame:
    """Return the ``distance`` and ``seconds`` since the previous point along each player's session path.

    Rows with a null session, player, timestamp or coordinate are dropped. Positions with the same
    timestamp are deduplicated to the smallest by x, then y, then z. Both metrics are null for a path's
    first point and after a gap longer than ``max_gap_seconds``.

    The window is partitioned by time bucket, so a guest account in an arena does not overload one task.
    Points near the end of a bucket are replicated into the next, whose first step may start from them.
    """
    event_time = F.col("event_datetime")
    bucket_seconds = max(max_gap_seconds, 1) * _STEPS_PER_SLICE
    points = (
        heartbeats.dropna(subset=[*_PATH_KEY, "event_datetime", *POSITION])
        .groupBy(event_time, *_PATH_KEY)
        .agg(F.min(F.struct(*alias_axes(POSITION, "double"))).alias("point"))
    )
    event_bucket = time_bucket(event_time, bucket_seconds)
    path_window = Window.partitionBy("slice", *_PATH_KEY).orderBy(event_time)
    gap_seconds = interval_to_seconds(event_time - F.col("time_before"))
    return (
        points.withColumn(
            "slice",
            F.explode(
                F.sequence(
                    event_bucket,
                    time_bucket(event_time + seconds(max_gap_seconds), bucket_seconds),
                )
            ),
        )
        .withColumns(
            {
                "time_before": F.lag(event_time).over(path_window),
                "point_before": F.lag("point").over(path_window),
            }
        )
        .filter(F.col("slice") == event_bucket)
        .select(
            *_PATH_KEY,
            event_time,
            F.when(
                gap_seconds <= max_gap_seconds,
                distance(F.col("point_before"), F.col("point")),
            ).alias("distance"),
            F.when(gap_seconds <= max_gap_seconds, gap_seconds).alias("seconds"),
        )
    )


def player_movement_profiles(
    heartbeats: DataFrame, max_gap_seconds: int = MAX_STEP_SECONDS
) -> DataFrame:
    """Compute each player's session and step counts, total distance and duration, and mean and top speed.

    Positions are not cleaned, so a position jump or bad timestamp shows up as an implausible ``top_speed``.
    Players with no steps have totals of 0 and null speeds.
    """
    session_totals = (
        path_steps(heartbeats, max_gap_seconds)
        .groupBy(*_PATH_KEY)
        .agg(
            F.count("distance").alias("steps"),
            F.sum("distance").alias("distance"),
            F.sum("seconds").alias("seconds"),
            F.max(F.col("distance") / F.col("seconds")).alias("speed"),
        )
    )
    player_totals = session_totals.groupBy("player_id").agg(
        F.count("*").alias("session_count"),
        F.sum("steps").alias("step_count"),
        F.zeroifnull(F.sum("distance")).alias("total_distance"),
        F.zeroifnull(F.sum("seconds")).cast("double").alias("total_seconds"),
        F.max("speed").alias("top_speed"),
    )
    mean_speed = ratio("total_distance", "total_seconds").alias("mean_speed")
    return player_totals.select(*player_totals.columns[:-1], mean_speed, "top_speed")
