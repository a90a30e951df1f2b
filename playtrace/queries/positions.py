"""Position, path and encounter queries over the live heartbeat feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtrace.functions.times import day_of
from playtrace.operators import (
    analysis,
    battles,
    capacity,
    encounters,
    heartbeats,
    hotspots,
    marts,
    movement,
    paths,
    teammates,
)
from playtrace.operators.encounters import CLOSE_DISTANCE, COOLDOWN_SECONDS
from playtrace.session import materialize
from playtrace.sources.logs import Logs


def clamp_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Clamp each heartbeat's position to the grid bounds."""
    return heartbeats.clamp_positions(
        Logs(spark, folder).heartbeats().drop("received_at")
    )


def team_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's mean position per tick."""
    return heartbeats.team_centroids(Logs(spark, folder).heartbeats())


def _materialized_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize team centroids so repeated reads during pairing do not reshuffle the feed."""
    return materialize(
        heartbeats.team_centroids(Logs(spark, folder).heartbeats(), stored_by=[])
    )


def team_pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between each pair of teams at every shared tick."""
    return encounters.team_pair_distances(_materialized_centroids(spark, folder))


def team_pair_proximity(
    spark: SparkSession, folder: str, threshold: float = CLOSE_DISTANCE
) -> DataFrame:
    """Return team pair distances with proximity flags for the current and previous tick."""
    return encounters.proximity_flags(team_pair_distances(spark, folder), threshold)


def encounter_windows(
    spark: SparkSession,
    folder: str,
    threshold: float = CLOSE_DISTANCE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Compute encounter windows using the mart definition."""
    return encounters.encounter_windows(
        _materialized_centroids(spark, folder), threshold, cooldown_seconds
    )


def strict_encounter_windows(
    spark: SparkSession,
    folder: str,
    threshold: float = CLOSE_DISTANCE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Compute the windows in which two teams were within the distance threshold."""
    centroids_df = _materialized_centroids(spark, folder)
    return encounters.strict_encounter_windows(
        centroids_df, threshold, cooldown_seconds
    )


def encounter_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate encounter count and duration in seconds by session, team pair and day."""
    return marts.encounter_summary_daily(encounter_windows(spark, folder))


def session_encounters_between(
    spark: SparkSession,
    folder: str,
    start: date = date(2025, 6, 1),
    end: date = date(2025, 7, 1),
) -> DataFrame:
    """Count encounters per session and day in a date range, building windows from full session history."""
    # Filtering on the end date early is safe: a window start depends only on preceding ticks.
    centroids_df = materialize(
        team_centroids(spark, folder).filter(day_of("event_datetime") < end)
    )
    summary_df = marts.encounter_summary_daily(
        encounters.encounter_windows(centroids_df)
    )
    return analysis.session_encounters_between(summary_df, start, end)


def encounter_definition_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily encounter totals under the mart and strict definitions."""
    return encounters.encounter_definition_gap(_materialized_centroids(spark, folder))


def player_encounter_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return close-encounter tick counts, kills and deaths per player and session."""
    logs = Logs(spark, folder)
    return encounters.player_encounter_exposure(logs.heartbeats(), logs.facts())


def multi_team_battles(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of three or more teams in each tick's proximity graph."""
    return battles.multi_team_battles(_materialized_centroids(spark, folder))


def teammate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of players who repeatedly share a team."""
    return teammates.teammate_groups(Logs(spark, folder).heartbeats())


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start time, end time and duration of each session."""
    return paths.session_durations(Logs(spark, folder).heartbeats())


def longest_session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return player paths for the three longest sessions."""
    return paths.longest_session_paths(Logs(spark, folder).heartbeats())


def team_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return team paths for three sample sessions."""
    return paths.team_paths(Logs(spark, folder).heartbeats())


def path_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and end points of each player and team path."""
    return paths.path_endpoints(Logs(spark, folder).heartbeats())


def feed_volume_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly feed volume and extrapolate it to one million players."""
    return capacity.feed_volume_monthly(Logs(spark, folder).heartbeats())


def feed_lateness_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's heartbeats that arrived within a minute, ten minutes, an hour and a day."""
    return capacity.feed_lateness_daily(Logs(spark, folder).heartbeats())


def peak_concurrency_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's peak concurrent player count and the time it was reached."""
    return capacity.peak_concurrency_daily(Logs(spark, folder).all_heartbeats())


def map_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Count heartbeats, players and heartbeats near an opponent per grid cell across all position logs."""
    return hotspots.map_hotspots(Logs(spark, folder).every_position())


def player_movement_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute distance and speed metrics per player across all position logs."""
    return movement.player_movement_profiles(Logs(spark, folder).every_position())
