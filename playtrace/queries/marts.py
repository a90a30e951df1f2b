"""Player and country marts, and the standard reporting queries built on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtrace.operators import analysis, heartbeats, marts
from playtrace.session import materialize
from playtrace.sources.logs import Logs

REPORT_DAY = date(2025, 7, 7)
REPORT_MONTH = date(2025, 6, 1)


def session_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one fact row per player and uploaded session, with duration, score and home country."""
    logs = Logs(spark, folder)
    return heartbeats.session_facts(logs.documents(), logs.facts(), logs.players())


def player_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return playtime, session count and kill/death stats per player and day."""
    return marts.player_activity_daily(Logs(spark, folder).facts())


def player_stats_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime kill/death stats and first and last played timestamps per country and player."""
    return marts.player_stats_lifetime(Logs(spark, folder).facts())


def player_consecutive_days_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest streak of consecutive days played per player, month and country."""
    return marts.player_consecutive_days_monthly(Logs(spark, folder).facts())


def country_monthly_playtime(spark: SparkSession, folder: str) -> DataFrame:
    """Return total playtime per home country and month."""
    logs = Logs(spark, folder)
    return marts.country_monthly_playtime(logs.facts(), logs.players())


def country_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue per home country and week."""
    logs = Logs(spark, folder)
    return marts.country_weekly_revenue(logs.transactions(), logs.players())


def player_day_playtime(
    spark: SparkSession,
    folder: str,
    day: date = REPORT_DAY,
    player_id: str | None = None,
) -> DataFrame:
    """Return one player's playtime on the given day."""
    return analysis.player_day_playtime(
        player_activity_daily(spark, folder), day, player_id
    )


def average_playtime(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's average playtime per player and per session."""
    return analysis.average_playtime(player_activity_daily(spark, folder))


def active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct active players per day, week and month."""
    return analysis.active_players(player_activity_daily(spark, folder))


def peak_player_weeks(spark: SparkSession, folder: str, top_n: int = 1) -> DataFrame:
    """Return the ``top_n`` weeks by distinct player count."""
    return analysis.peak_player_weeks(player_activity_daily(spark, folder), top_n)


def top_country_playtime(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH, top_n: int = 1
) -> DataFrame:
    """Return the ``top_n`` countries by playtime in the given month."""
    return analysis.top_country_playtime(
        country_monthly_playtime(spark, folder), month, top_n
    )


def latest_kill_death_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's kill/death ratio on the most recent day they played."""
    return analysis.latest_kill_death_ratio(player_activity_daily(spark, folder))


def best_streak_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month of each player's longest streak."""
    return analysis.best_streak_month(player_consecutive_days_monthly(spark, folder))


def top_revenue_weeks(spark: SparkSession, folder: str, top_n: int = 1) -> DataFrame:
    """Return the ``top_n`` (country, week) pairs by revenue."""
    return analysis.top_revenue_weeks(country_weekly_revenue(spark, folder), top_n)


def top_country_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the country with the highest revenue in each week."""
    return analysis.top_country_per_week(country_weekly_revenue(spark, folder))


def analysis_report(
    spark: SparkSession,
    folder: str,
    day: date = REPORT_DAY,
    month: date = REPORT_MONTH,
    player_id: str | None = None,
) -> DataFrame:
    """Answer the six standard business questions with a single scan of the session facts."""
    logs = Logs(spark, folder)
    daily_facts = materialize(marts.play_days(logs.facts()))
    return analysis.analysis_report(
        marts.player_activity_daily(daily_facts),
        marts.player_consecutive_days_monthly(daily_facts),
        marts.country_monthly_playtime(daily_facts, logs.players()),
        country_weekly_revenue(spark, folder),
        day,
        month,
        player_id,
    )
