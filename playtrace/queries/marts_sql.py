"""DuckDB reference SQL for the queries in ``playtrace.queries.marts``."""

from playtrace.queries.common_sql import (
    FACTS,
    LIFETIME_STATS,
    MONTHLY_PLAYTIME,
    STREAKS,
    UPLOADED_HEARTBEATS,
    WEEKLY_REVENUE,
    activity,
    week_start,
    union_all,
    parse_utc,
)

_DATED_FACTS = (
    f"(FROM {FACTS} WHERE player_id IS NOT NULL AND event_datetime IS NOT NULL)"
)

SESSION_FACTS = f"""
WITH stays AS (
    SELECT session_id, player_id, max({parse_utc("coalesce(end_text, old_end_text)")}) AS end_time,
           30 * count(DISTINCT event_datetime) AS event_length_seconds
    FROM {UPLOADED_HEARTBEATS}
    WHERE session_id IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL),
scores AS (
    SELECT session_id, player_id,
           CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths
    FROM fact_session GROUP BY ALL)
SELECT session_id, player_id, max(end_time) OVER (PARTITION BY session_id) AS event_datetime,
       coalesce(country, 'Unknown') AS country, event_length_seconds, kills, deaths
FROM stays LEFT JOIN scores USING (session_id, player_id) LEFT JOIN dim_players USING (player_id)
"""

PLAYER_ACTIVITY_DAILY = f"SELECT * FROM {activity(FACTS)}"
PLAYER_STATS_LIFETIME = f"SELECT * FROM {LIFETIME_STATS}"
PLAYER_CONSECUTIVE_DAYS_MONTHLY = f"SELECT * FROM {STREAKS}"
COUNTRY_MONTHLY_PLAYTIME = f"SELECT * FROM {MONTHLY_PLAYTIME}"
COUNTRY_WEEKLY_REVENUE = f"SELECT * FROM {WEEKLY_REVENUE}"

PLAYER_DAY_PLAYTIME = f"""
SELECT player_id, calendar_date, total_play_time_seconds FROM {activity(_DATED_FACTS)}
WHERE calendar_date = DATE '2025-07-07' QUALIFY player_id = min(player_id) OVER ()
"""

AVERAGE_PLAYTIME = f"""
SELECT CAST(event_datetime AS DATE) AS calendar_date,
       count(DISTINCT player_id) AS active_players, count(*) AS sessions_count,
       CAST(sum(event_length_seconds) AS BIGINT) AS total_play_time_seconds,
       sum(event_length_seconds) / count(DISTINCT player_id) AS avg_seconds_per_player,
       sum(event_length_seconds) / count(*) AS avg_seconds_per_session
FROM {_DATED_FACTS} GROUP BY ALL
"""

ACTIVE_PLAYERS = union_all(f"""SELECT '{grain}' AS grain,
               CAST(date_trunc('{grain}', event_datetime) AS DATE) AS period_start,
               count(DISTINCT player_id) AS active_players
        FROM {_DATED_FACTS} GROUP BY ALL""" for grain in ("day", "week", "month"))

PEAK_PLAYER_WEEKS = f"""
SELECT year_week, count(*) AS active_players
FROM (SELECT DISTINCT player_id, {week_start("event_datetime")} AS year_week FROM {_DATED_FACTS})
GROUP BY ALL ORDER BY active_players DESC, year_week LIMIT 1
"""

TOP_COUNTRY_PLAYTIME = f"""
SELECT * FROM {MONTHLY_PLAYTIME} WHERE country IS NOT NULL AND year_month = DATE '2025-06-01'
ORDER BY total_play_time_seconds DESC NULLS LAST, country LIMIT 1
"""

LATEST_KILL_DEATH_RATIO = f"""
SELECT player_id, calendar_date, kill_death_ratio FROM {activity(_DATED_FACTS)}
QUALIFY calendar_date = max(calendar_date) OVER (PARTITION BY player_id)
"""

BEST_STREAK_MONTH = f"""
SELECT DISTINCT ON (player_id) * FROM {STREAKS}
WHERE player_id IS NOT NULL AND year_month IS NOT NULL
ORDER BY max_consecutive_days_played DESC, year_month, country NULLS LAST
"""

TOP_REVENUE_WEEKS = f"""
SELECT * FROM {WEEKLY_REVENUE} WHERE country IS NOT NULL AND year_week IS NOT NULL
ORDER BY total_revenue DESC NULLS LAST, country, year_week LIMIT 1
"""

TOP_COUNTRY_PER_WEEK = f"""
SELECT DISTINCT ON (year_week) year_week, country, total_revenue FROM {WEEKLY_REVENUE}
WHERE COLUMNS(*) IS NOT NULL ORDER BY total_revenue DESC, country
"""

ANALYSIS_REPORT = f"""
WITH featured AS ({PLAYER_DAY_PLAYTIME})
SELECT 'day_playtime' AS question, player_id AS subject, calendar_date AS period,
       CAST(total_play_time_seconds AS DOUBLE) AS value FROM featured
UNION ALL SELECT 'peak_week', NULL, * FROM ({PEAK_PLAYER_WEEKS})
UNION ALL SELECT 'top_country_playtime', * FROM ({TOP_COUNTRY_PLAYTIME})
UNION ALL SELECT 'top_revenue_week', * FROM ({TOP_REVENUE_WEEKS})
UNION ALL SELECT 'latest_ratio', * FROM ({LATEST_KILL_DEATH_RATIO})
          SEMI JOIN featured USING (player_id)
UNION ALL (SELECT 'best_streak', * EXCLUDE (country) FROM {STREAKS}
           SEMI JOIN featured USING (player_id)
           WHERE country IS NOT NULL AND year_month IS NOT NULL
           ORDER BY max_consecutive_days_played DESC, year_month LIMIT 1)
"""
