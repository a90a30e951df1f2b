"""Session durations and movement paths for plotting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.geometry import AXES, CENTROID, POSITION, alias_axes
from playtrace.functions.times import seconds_between
from playtrace.operators.heartbeats import TEAM_TICK_KEY, team_centroids

PLOTTED_SESSIONS = 3


def session_durations(heartbeats: DataFrame) -> DataFrame:
    """Return each session's first and last heartbeat timestamps and its duration in seconds."""
    start = F.min("event_datetime")
    end = F.max("event_datetime")
    return heartbeats.groupBy("session_id").agg(
        start.alias("session_start"),
        end.alias("session_end"),
        seconds_between(start, end).alias("duration_seconds"),
    )


def _filter_top_sessions(
    heartbeats: DataFrame, ranked_sessions: DataFrame, num_sessions: int
) -> DataFrame:
    """Filter heartbeats to the top sessions without a shuffle. The limit bounds the broadcast size."""
    top_sessions = ranked_sessions.limit(num_sessions).select("session_id")
    return heartbeats.join(F.broadcast(top_sessions), "session_id", "left_semi")


def longest_session_paths(
    heartbeats: DataFrame, num_sessions: int = PLOTTED_SESSIONS
) -> DataFrame:
    """Return all player positions in the longest sessions, sorted for plotting. Ties go to smaller session ids."""
    ranked_sessions = (
        session_durations(heartbeats)
        .dropna()
        .orderBy(F.desc("duration_seconds"), "session_id")
    )
    sort_columns = ["session_id", "player_id", "event_datetime"]
    # The last sort key acts as a salt, letting a heavily duplicated heartbeat span several partitions.
    return (
        _filter_top_sessions(heartbeats, ranked_sessions, num_sessions)
        .select(*sort_columns, *POSITION)
        .orderBy(*map(F.asc_nulls_last, sort_columns), F.spark_partition_id())
    )


def team_paths(
    heartbeats: DataFrame, num_sessions: int = PLOTTED_SESSIONS
) -> DataFrame:
    """Return team centroids for a deterministic sample (the smallest session ids), sorted for plotting."""
    ranked_sessions = (
        heartbeats.select("session_id").dropna().distinct().orderBy("session_id")
    )
    sample = _filter_top_sessions(heartbeats, ranked_sessions, num_sessions)
    return team_centroids(sample).orderBy(*map(F.asc_nulls_last, TEAM_TICK_KEY))


def path_endpoints(heartbeats: DataFrame) -> DataFrame:
    """Return the start and end points of each player and team path per session.

    Positions with a null coordinate are excluded. Timestamp ties are broken by x, y and z.
    """
    valid_heartbeats = heartbeats.dropna(
        subset=["session_id", "event_datetime", *POSITION]
    )
    return _endpoints(valid_heartbeats, "player", POSITION).unionByName(
        _endpoints(team_centroids(valid_heartbeats), "team", CENTROID)
    )


def _endpoints(
    points: DataFrame, path_kind: str, position_columns: tuple[str, ...]
) -> DataFrame:
    path_id = F.col(f"{path_kind}_id")
    point = F.struct(
        F.col("event_datetime").alias("time"), *alias_axes(position_columns)
    )
    endpoints = (
        points.filter(path_id.isNotNull())
        .groupBy(path_id.alias("path_id"), "session_id")
        .agg(F.min(point).alias("start"), F.max(point).alias("end"))
    )
    fields = [
        F.col(endpoint)[field].alias(f"{endpoint}_{field}")
        for endpoint in ("start", "end")
        for field in ("time", *AXES)
    ]
    return endpoints.select(
        "session_id", F.lit(path_kind).alias("path_kind"), "path_id", *fields
    )
