"""Standard business queries over the marts.

Rows are excluded when the player, country or date that a query asks for is null. Null values sort
last, and ties are broken by smallest subject and then earliest period, so results are deterministic.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.numbers import ratio
from playtrace.functions.times import GRAINS, enclosing_periods
from playtrace.session import union_all


def _filter_player_rows(
    mart: DataFrame, period_col: str, player_id: str | None = None
) -> DataFrame:
    player_col = F.col("player_id")
    player_filter = (
        player_col.isNotNull() if player_id is None else player_col == player_id
    )
    return mart.filter(player_filter & F.col(period_col).isNotNull())


def _first_row_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Spark prunes each task to one row per group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def player_day_playtime(
    activity: DataFrame, day: date, player_id: str | None = None
) -> DataFrame:
    """Return a player's play time on ``day``, defaulting to the smallest player ID active that day."""
    return (
        _filter_player_rows(activity, "calendar_date", player_id)
        .filter(F.col("calendar_date") == day)
        .select("player_id", "calendar_date", "total_play_time_seconds")
        .orderBy("player_id")
        .limit(1)
    )


def average_playtime(activity: DataFrame) -> DataFrame:
    """Compute the daily mean play time per active player and per session."""
    total_col = "total_play_time_seconds"
    daily_totals = (
        _filter_player_rows(activity, "calendar_date")
        .groupBy("calendar_date")
        .agg(
            F.count("*").alias("active_players"),
            F.sum("sessions_count").alias("sessions_count"),
            F.sum(total_col).alias(total_col),
        )
    )
    return daily_totals.withColumns(
        {
            "avg_seconds_per_player": ratio(total_col, "active_players"),
            "avg_seconds_per_session": ratio(total_col, "sessions_count"),
        }
    )


def active_players(activity: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Return the exact distinct player count per day, week and month."""
    return (
        _filter_player_rows(activity, "calendar_date")
        .select("player_id", enclosing_periods("calendar_date", grains))
        .groupBy("grain", "period_start")
        .agg(F.count_distinct("player_id").alias("active_players"))
    )


def peak_player_weeks(activity: DataFrame, top: int = 1) -> DataFrame:
    """Return the weeks with the most distinct players."""
    return (
        active_players(activity, ("week",))
        .select(F.col("period_start").alias("year_week"), "active_players")
        .orderBy(F.desc("active_players"), "year_week")
        .limit(top)
    )


def top_country_playtime(playtime: DataFrame, month: date, top: int = 1) -> DataFrame:
    """Return the countries with the most play time in ``month``."""
    return (
        playtime.filter(
            F.col("country").isNotNull() & (F.col("year_month") == month.replace(day=1))
        )
        .orderBy(F.desc("total_play_time_seconds"), "country")
        .limit(top)
    )


def latest_kill_death_ratio(
    activity: DataFrame, player_id: str | None = None
) -> DataFrame:
    """Return the kill/death ratio, even if null, on the latest play day of each player or of ``player_id``."""
    return (
        _filter_player_rows(activity, "calendar_date", player_id)
        .groupBy("player_id")
        .agg(
            F.max("calendar_date").alias("calendar_date"),
            F.max_by("kill_death_ratio", "calendar_date").alias("kill_death_ratio"),
        )
    )


def best_streak_month(streaks: DataFrame, player_id: str | None = None) -> DataFrame:
    """Return the month and country of the longest streak for each player, or only for ``player_id``."""
    order_by = [
        F.desc("max_consecutive_days_played"),
        "year_month",
        F.asc_nulls_last("country"),
    ]
    return _first_row_per_group(
        _filter_player_rows(streaks, "year_month", player_id), "player_id", order_by
    )


def top_revenue_weeks(revenue: DataFrame, top: int = 1) -> DataFrame:
    """Return the country-weeks with the highest revenue overall."""
    return (
        revenue.dropna(subset=["country", "year_week"])
        .orderBy(F.desc("total_revenue"), "country", "year_week")
        .limit(top)
    )


def top_country_per_week(revenue: DataFrame) -> DataFrame:
    """Return the country with the highest revenue in each week."""
    valid_revenue = revenue.select("year_week", "country", "total_revenue").dropna()
    return _first_row_per_group(
        valid_revenue, "year_week", [F.desc("total_revenue"), "country"]
    )


def session_encounters_between(summary: DataFrame, start: date, end: date) -> DataFrame:
    """Sum encounters per session and day from ``start`` (inclusive) to ``end`` (exclusive), ordered by day."""
    day = F.col("calendar_day")
    return (
        summary.filter((day >= start) & (day < end))
        .groupBy("session_id", day)
        .agg(F.sum("daily_encounter_count").alias("total_close_encounters"))
        .orderBy(day, "session_id")
    )


def analysis_report(
    activity: DataFrame,
    streaks: DataFrame,
    playtime: DataFrame,
    revenue: DataFrame,
    day: date,
    month: date,
    player_id: str | None = None,
) -> DataFrame:
    """Build a report with one ``subject``, ``period`` and ``value`` row per ``question`` that has a result.

    Player-level queries use ``player_id``, defaulting to the smallest ID active on ``day``, and are
    omitted if there is none. Mart rows with a null player, country or date are ignored.
    """
    results = {
        "peak_week": peak_player_weeks(activity).select(
            F.lit(None).cast("string"), "*"
        ),
        "top_country_playtime": top_country_playtime(playtime, month),
        "top_revenue_week": top_revenue_weeks(revenue),
    }
    if player_id is None:
        default_player = player_day_playtime(activity, day).first()
        player_id = default_player.player_id if default_player else None
    if player_id is not None:
        results |= {
            "day_playtime": player_day_playtime(activity, day, player_id),
            "latest_ratio": latest_kill_death_ratio(activity, player_id),
            "best_streak": best_streak_month(streaks.dropna(), player_id).drop(
                "country"
            ),
        }
    return union_all(
        result.toDF("subject", "period", "value").select(
            F.lit(question).alias("question"),
            "subject",
            "period",
            F.col("value").cast("double"),
        )
        for question, result in results.items()
    )
