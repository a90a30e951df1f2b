"""DuckDB reference SQL for the exact (non-approximate) queries in ``playtrace.queries.engagement``."""

from playtrace.queries.common_sql import (
    FACTS,
    PRICE,
    PURCHASES,
    SIGNON_DAYS,
    week_start,
    money,
    month,
)

_PLAYER_WEEKS = f"(SELECT DISTINCT player_id, {week_start('signon_date')} AS week FROM {SIGNON_DAYS})"

DAILY_ROSTERS = f"""
SELECT signon_date, right(player_id, 1) AS bucket, count(*) AS player_count,
       string_agg(player_id, ',' ORDER BY player_id) AS player_ids
FROM {SIGNON_DAYS} GROUP BY ALL
"""

RETENTION_COHORTS = f"""
WITH weeks AS {_PLAYER_WEEKS},
cohorts AS (
    SELECT player_id, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY player_id)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, cohort_size,
       count(*) AS retained_players, count(*) / cohort_size AS retention_rate
FROM weeks JOIN cohorts USING (player_id) GROUP BY cohort_week, weeks_since, cohort_size
"""

PLAYER_GROWTH_WEEKLY = f"""
WITH weeks AS {_PLAYER_WEEKS},
calendar AS (
    SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS year_week
    FROM weeks),
states AS (
    SELECT year_week, list_contains(active, year_week) AS is_here,
           list_contains(active, year_week - 7) AS was_here, list_min(active) = year_week AS is_new
    FROM calendar LEFT JOIN (SELECT list(week) AS active FROM weeks GROUP BY player_id)
      ON list_min(active) <= year_week)
SELECT year_week, count(*) FILTER (WHERE is_here) AS active_players,
       count(*) FILTER (WHERE is_new) AS new_players,
       count(*) FILTER (WHERE is_here AND was_here) AS retained_players,
       count(*) FILTER (WHERE is_here AND NOT was_here AND NOT is_new) AS returned_players,
       count(*) FILTER (WHERE was_here AND NOT is_here) AS churned_players
FROM states GROUP BY ALL
"""

ROLLING_ACTIVE_PLAYERS = f"""
WITH signons AS {SIGNON_DAYS}
SELECT calendar_date,
       count(DISTINCT player_id) FILTER (WHERE signon_date = calendar_date) AS players_1d,
       count(DISTINCT player_id) FILTER (WHERE signon_date > calendar_date - 7) AS players_7d,
       count(DISTINCT player_id) AS players_30d, players_1d / players_30d AS stickiness
FROM (SELECT DISTINCT signon_date AS calendar_date FROM signons)
JOIN signons ON signon_date BETWEEN calendar_date - 29 AND calendar_date
GROUP BY calendar_date
"""

SIGNON_FUNNEL_DAILY = f"""
WITH played AS (
    SELECT player_id, CAST(event_datetime AS DATE) AS signon_date, min(event_datetime) AS first_end
    FROM {FACTS} GROUP BY ALL),
bought AS (
    SELECT player_id, CAST(event_datetime AS DATE) AS signon_date, max(event_datetime) AS last_buy
    FROM {PURCHASES} GROUP BY ALL)
SELECT signon_date AS calendar_date, count(*) AS signed_on, count(first_end) AS played,
       count(last_buy) AS bought, count(*) FILTER (WHERE last_buy > first_end) AS bought_after_play
FROM {SIGNON_DAYS}
LEFT JOIN played USING (player_id, signon_date) LEFT JOIN bought USING (player_id, signon_date)
GROUP BY ALL
"""

PLAYER_LIFECYCLE = f"""
WITH signed AS (
    SELECT player_id, min(signon_date) AS first_signon, max(signon_date) AS last_signon,
           count(*) AS days
    FROM {SIGNON_DAYS} GROUP BY ALL),
played AS (
    SELECT player_id, count(*) AS sessions, sum(kills) AS kills, sum(deaths) AS deaths
    FROM fact_session GROUP BY ALL),
play_days AS (
    SELECT DISTINCT player_id, CAST(event_datetime AS DATE) AS day FROM {FACTS} WHERE day IS NOT NULL),
breaks AS (SELECT player_id, day + 1 AS day FROM play_days EXCEPT FROM play_days),
streaks AS (
    SELECT play_days.player_id, max(breaks.day - play_days.day) AS streak
    FROM play_days ASOF JOIN breaks
      ON play_days.player_id = breaks.player_id AND play_days.day < breaks.day
    GROUP BY ALL),
paid AS (
    SELECT player_id, count(*) AS purchases, sum({PRICE}) AS revenue
    FROM event_transaction GROUP BY ALL)
SELECT player_id, country, first_signon, last_signon, coalesce(days, 0) AS signon_days,
       coalesce(sessions, 0) AS sessions_count,
       CAST(coalesce(kills, 0) AS BIGINT) AS total_kills,
       CAST(coalesce(deaths, 0) AS BIGINT) AS total_deaths,
       total_kills / nullif(total_deaths, 0) AS kill_death_ratio,
       coalesce(streak, 0) AS longest_streak, coalesce(purchases, 0) AS purchase_count,
       {money("coalesce(revenue, 0)")} AS total_revenue
FROM dim_players
LEFT JOIN signed USING (player_id) LEFT JOIN played USING (player_id)
LEFT JOIN streaks USING (player_id) LEFT JOIN paid USING (player_id)
"""

COUNTRY_ENGAGEMENT_MONTHLY = f"""
SELECT coalesce(country, 'Unknown') AS country, {month("moment")} AS year_month,
       count(DISTINCT player_id) AS active_players,
       count(DISTINCT playing) AS playing_players, count(DISTINCT paying) AS paying_players,
       CAST(coalesce(sum(event_length_seconds), 0) AS BIGINT) AS total_play_time_seconds,
       {money("coalesce(sum(price), 0)")} AS total_revenue,
       total_revenue / active_players AS revenue_per_active_player
FROM (SELECT player_id, CAST(signon_date AS TIMESTAMP) AS moment FROM {SIGNON_DAYS}
      UNION ALL BY NAME
      SELECT player_id, event_datetime AS moment, player_id AS playing, event_length_seconds
      FROM {FACTS}
      UNION ALL BY NAME
      SELECT player_id, event_datetime AS moment, player_id AS paying, {PRICE} AS price
      FROM {PURCHASES})
LEFT JOIN dim_players USING (player_id)
WHERE player_id IS NOT NULL AND moment IS NOT NULL
GROUP BY 1, 2
"""
