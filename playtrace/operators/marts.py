"""Build the seven data marts.

Nulls in a grouping column form their own group, and duplicate rows and negative values are summed
as is: the marts account for every source row, and the data quality rules report invalid ones.

The four marts built from session facts also accept the output of ``play_days``, so a job that needs
several of them reads and parses the facts only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.numbers import from_cents, ratio, rounded_ratio, to_cents
from playtrace.functions.times import day_of, month_of, week_of
from playtrace.operators.encounters import TEAM_PAIR_KEY, window_seconds

# Aggregate function used to roll up each metric column of ``play_days``.
_METRIC_AGGREGATORS = {
    "total_play_time_seconds": F.sum,
    "sessions_count": F.sum,
    "total_kills": F.sum,
    "total_deaths": F.sum,
    "first_played": F.min,
    "last_played": F.max,
}


def _metric_aggregates(*names: str) -> list[Column]:
    return [_METRIC_AGGREGATORS[name](name).alias(name) for name in names]


def _as_play_days(facts: DataFrame) -> DataFrame:
    """Project session facts to the ``play_days`` schema. Input already in that schema is returned unchanged."""
    if "sessions_count" in facts.columns:
        return facts
    return facts.select(
        "player_id",
        day_of("event_datetime").alias("calendar_date"),
        "country",
        F.col("event_length_seconds").alias("total_play_time_seconds"),
        F.lit(1).alias("sessions_count"),
        F.col("kills").alias("total_kills"),
        F.col("deaths").alias("total_deaths"),
        F.col("event_datetime").alias("first_played"),
        F.col("event_datetime").alias("last_played"),
    )


def play_days(facts: DataFrame) -> DataFrame:
    """Aggregate session facts by player, day and country, the finest grain that any mart needs."""
    return (
        _as_play_days(facts)
        .groupBy("player_id", "calendar_date", "country")
        .agg(*_metric_aggregates(*_METRIC_AGGREGATORS))
    )


def player_activity_daily(facts: DataFrame) -> DataFrame:
    """Aggregate play time, sessions, kills and deaths per player and day. Sessions count on their end date."""
    agg_exprs = _metric_aggregates(
        "total_play_time_seconds", "sessions_count", "total_kills", "total_deaths"
    )
    totals = _as_play_days(facts).groupBy("player_id", "calendar_date").agg(*agg_exprs)
    return with_daily_ratio(totals)


def with_daily_ratio(totals: DataFrame) -> DataFrame:
    """Add the daily mart's kill/death ratio, rounded to two decimal places."""
    return totals.withColumn(
        "kill_death_ratio", rounded_ratio("total_kills", "total_deaths")
    )


def player_stats_lifetime(facts: DataFrame) -> DataFrame:
    """Aggregate lifetime kills, deaths and first and last play times per player and session country."""
    agg_exprs = _metric_aggregates(
        "total_kills", "total_deaths", "first_played", "last_played"
    )
    totals = _as_play_days(facts).groupBy("country", "player_id").agg(*agg_exprs)
    return totals.select(
        "country",
        "player_id",
        "total_kills",
        "total_deaths",
        ratio("total_kills", "total_deaths").alias("kill_death_ratio"),
        "first_played",
        "last_played",
    )


def player_consecutive_days_monthly(facts: DataFrame) -> DataFrame:
    """Return each player's longest streak of consecutive play days, per month and country.

    Streaks reset at month boundaries but not when the country changes; each country counts only its
    own days in the streak. US, FR, US on consecutive days gives US 2 and FR 1.
    """
    active_days = (
        _as_play_days(facts)
        .select("player_id", F.col("calendar_date").alias("day"), "country")
        .distinct()
        .withColumn("year_month", month_of("day"))
    )
    month_window = Window.partitionBy("player_id", "year_month").orderBy("day")
    # Gaps and islands: the date minus its dense rank is constant within a streak, so it serves as the streak id.
    streaks = active_days.withColumn(
        "run", F.unix_date("day") - F.dense_rank().over(month_window)
    )
    group_key = ["player_id", "year_month", "country"]
    return (
        streaks.groupBy(*group_key, "run")
        .count()
        .groupBy(*group_key)
        .agg(F.max("count").alias("max_consecutive_days_played"))
    )


def _total_by_home_country(
    amounts: DataFrame, period_column: str, players: DataFrame
) -> DataFrame:
    """Sum amounts by home country and period, pre-aggregating per player to avoid guest account join skew."""
    player_totals = amounts.groupBy("player_id", period_column).agg(
        F.sum("amount").alias("amount")
    )
    return (
        player_totals.join(players, "player_id")
        .groupBy("country", period_column)
        .agg(F.sum("amount").alias("amount"))
    )


def country_monthly_playtime(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Sum play time per month and home country. Unregistered players are excluded."""
    playtime = _as_play_days(facts).select(
        "player_id",
        month_of("calendar_date").alias("year_month"),
        F.col("total_play_time_seconds").alias("amount"),
    )
    totals = _total_by_home_country(playtime, "year_month", players)
    return totals.withColumnRenamed("amount", "total_play_time_seconds")


def country_weekly_revenue(transactions: DataFrame, players: DataFrame) -> DataFrame:
    """Sum revenue per week and home country, ignoring currency. Unregistered buyers are excluded."""
    payments = transactions.select(
        "player_id",
        week_of("event_datetime").alias("year_week"),
        to_cents("purchase_price").alias("amount"),
    )
    totals = _total_by_home_country(payments, "year_week", players)
    return totals.select(
        "country", "year_week", from_cents(F.col("amount")).alias("total_revenue")
    )


def encounter_summary_daily(encounters: DataFrame) -> DataFrame:
    """Aggregate encounter counts and durations per team pair and start date. Overlaps are counted twice."""
    return encounters.groupBy(
        *TEAM_PAIR_KEY, day_of("encounter_start").alias("calendar_day")
    ).agg(
        F.count("*").alias("daily_encounter_count"),
        F.sum(window_seconds()).alias("total_encounter_seconds"),
    )


def session_close_encounters_daily(summary: DataFrame) -> DataFrame:
    """Roll up ``encounter_summary_daily`` from team pairs to one row per session and day."""
    return summary.groupBy("session_id", "calendar_day").agg(
        F.sum("daily_encounter_count").alias("close_encounter_count"),
        F.sum("total_encounter_seconds").alias("total_encounter_seconds"),
    )
