"""Player engagement queries: active players, activity frequency and retention."""

from pyspark.sql import DataFrame, SparkSession

from playtrace.operators import engagement, players
from playtrace.sources.logs import Logs


def read_player_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sign-on, session and purchase logs and union them into one event DataFrame."""
    logs = Logs(spark, folder)
    return players.player_events(logs.signons(), logs.facts(), logs.transactions())


def daily_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the players who signed on each day, bucketed by player ID."""
    return players.daily_rosters(Logs(spark, folder).signons())


def approx_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct signed-on players per day, week and month, by home country."""
    logs = Logs(spark, folder)
    return engagement.approx_active_players(logs.signons(), logs.players())


def approx_playtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate session duration quantiles per country and month."""
    return engagement.approx_playtime_quantiles(Logs(spark, folder).facts())


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention for cohorts defined by week of first sign-on."""
    return engagement.retention_cohorts(Logs(spark, folder).signons())


def player_growth_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returned and churned players per week."""
    return engagement.player_growth_weekly(Logs(spark, folder).signons())


def rolling_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling 1-, 7- and 30-day distinct player counts and stickiness (DAU/MAU)."""
    return engagement.rolling_active_players(Logs(spark, folder).signons())


def signon_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's signed-on players who played, purchased, and purchased after playing."""
    return engagement.signon_funnel_daily(read_player_events(spark, folder))


def player_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of lifecycle metrics per registered player."""
    events = read_player_events(spark, folder)
    return engagement.player_lifecycle(events, Logs(spark, folder).players())


def country_engagement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return player counts, playtime and revenue per home country and month."""
    events = read_player_events(spark, folder)
    return engagement.country_engagement_monthly(events, Logs(spark, folder).players())
