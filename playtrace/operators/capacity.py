"""Capacity planning metrics for the servers and the pipeline: concurrency, feed volume and arrival delay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.numbers import ratio
from playtrace.functions.times import day_of, month_of, seconds, time_bucket_start
from playtrace.operators.heartbeats import HEARTBEAT_INTERVAL_SECONDS
from playtrace.session import checkpoint

TARGET_PLAYERS = 1_000_000
DELAY_LIMITS = {
    "within_minute": 60,
    "within_ten_minutes": 600,
    "within_hour": 3_600,
    "within_day": 86_400,
}


def feed_volume_monthly(
    heartbeats: DataFrame, target_players: int = TARGET_PLAYERS
) -> DataFrame:
    """Count heartbeats, sessions and players per month, and project heartbeat volume for ``target_players``."""
    grouped = heartbeats.groupBy(
        month_of("event_datetime").alias("year_month"), "session_id", "player_id"
    )
    monthly = (
        grouped.count()
        .groupBy("year_month")
        .agg(
            F.sum("count").alias("heartbeats"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("player_id").alias("players"),
        )
    )
    return monthly.withColumn(
        "projected_heartbeats", F.ceil(ratio("heartbeats", "players") * target_players)
    )


def feed_lateness_daily(feed: DataFrame) -> DataFrame:
    """Count heartbeats per arrival date, in total and within each delay limit.

    Each delay column shows how many rows the streams would keep with that allowed lateness.
    """
    on_time_counts = [
        F.count_if(
            F.col("received_at") <= F.col("event_datetime") + seconds(limit)
        ).alias(name)
        for name, limit in DELAY_LIMITS.items()
    ]
    by_day = feed.groupBy(day_of("received_at").alias("received_date"))
    return by_day.agg(F.count("*").alias("heartbeats"), *on_time_counts)


def peak_concurrency_daily(
    heartbeats: DataFrame, interval_seconds: int = HEARTBEAT_INTERVAL_SECONDS
) -> DataFrame:
    """Compute each day's distinct online players, peak concurrency and earliest peak time.

    A heartbeat marks its player as online for one interval (end exclusive). Time is split into
    buckets of that width, so concurrency in a bucket depends only on its own heartbeats and those
    of the previous bucket. A sweep line runs over each bucket independently, which avoids sorting
    all rows of a player or a day together.
    """
    if 86_400 % interval_seconds:
        raise ValueError("the interval must divide a day")
    event_time = F.col("event_datetime")
    interval = seconds(interval_seconds)
    spills_over = F.col("spills_over")
    bucket_start = time_bucket_start(event_time, interval_seconds)
    presence = checkpoint(
        heartbeats.select(
            "player_id",
            event_time,
            F.explode(F.lit([False, True])).alias("spills_over"),
        )
        .dropna()
        .filter(~spills_over | (event_time > bucket_start))
        .groupBy(
            "player_id",
            F.when(spills_over, bucket_start + interval)
            .otherwise(bucket_start)
            .alias("slice"),
        )
        .agg(
            F.max(F.when(spills_over, event_time + interval)).alias("leaves"),
            F.min(F.when(~spills_over, event_time)).alias("joins"),
        )
        .withColumn("calendar_date", day_of("slice"))
    )

    def delta(time_col: str, change: int, condition: Column) -> Column:
        return F.struct(
            F.when(condition, F.col(time_col)).alias("instant"),
            F.lit(change).alias("players"),
        )

    has_gap = F.coalesce(F.col("leaves") < F.col("joins"), F.lit(True))
    deltas = (
        delta("slice", 1, F.isnotnull("leaves")),
        delta("leaves", -1, has_gap),
        delta("joins", 1, has_gap),
    )
    peaks = (
        presence.select("calendar_date", "slice", F.inline(F.array(*deltas)))
        .dropna()
        .groupBy("calendar_date", "slice", "instant")
        .agg(F.sum("players").alias("players"))
        .withColumn(
            "online",
            F.sum("players").over(Window.partitionBy("slice").orderBy("instant")),
        )
        .groupBy("calendar_date")
        .agg(
            F.max("online").alias("peak_players"),
            F.min(F.struct(-F.col("online"), "instant"))["instant"].alias("peak_time"),
        )
    )
    online_counts = presence.groupBy("calendar_date").agg(
        F.count_distinct("player_id").alias("online_players")
    )
    return online_counts.join(peaks, "calendar_date")
