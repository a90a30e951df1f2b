"""DuckDB SQL batch equivalents of the queries in ``playtrace.queries.streams``."""

from playtrace.queries.common_sql import (
    FACTS,
    HEARTBEAT_COLUMNS,
    INBOX,
    PRICE,
    PURCHASES,
    UPLOADED_HEARTBEATS,
    activity,
    week_start,
    money,
    strict_windows,
)

_IS_ON_TIME = "received_at <= event_datetime + INTERVAL 600 SECOND"
_ON_TIME_HEARTBEATS = f"(FROM player_heartbeats WHERE {_IS_ON_TIME})"
_BOTH_FEEDS = "(FROM player_heartbeats UNION ALL BY NAME FROM festival_heartbeats)"
_MAX_RECEIVED_AT = f"(SELECT max(received_at) FROM {_BOTH_FEEDS})"

STREAM_HEARTBEATS = (
    f"SELECT document_id, {HEARTBEAT_COLUMNS} FROM {UPLOADED_HEARTBEATS}"
)

STREAM_CENTROIDS = f"""
SELECT session_id, team_id, event_datetime,
       CAST(avg(COLUMNS('position_(.)')) AS FLOAT) AS 'centroid_\\1', count(*) AS heartbeat_count
FROM {_ON_TIME_HEARTBEATS} GROUP BY ALL
"""

STREAM_ENCOUNTERS = (
    f"SELECT * EXCLUDE (any_close) FROM {strict_windows(_ON_TIME_HEARTBEATS)}"
)

STREAM_SETTLED_CENTROIDS = f"""
SELECT session_id, team_id, event_datetime,
       CAST(avg(COLUMNS('position_(.)')) AS FLOAT) AS 'centroid_\\1', count(*) AS heartbeat_count,
       event_datetime + INTERVAL 600001 MILLISECOND <= date_trunc('millisecond', {_MAX_RECEIVED_AT}) AS settled
FROM {_BOTH_FEEDS} WHERE {_IS_ON_TIME} GROUP BY session_id, team_id, event_datetime
"""

STREAM_FESTIVAL_ENCOUNTERS = f"""
SELECT * EXCLUDE (any_close) FROM {strict_windows(f"(FROM festival_heartbeats WHERE {_IS_ON_TIME})")}
"""

STREAM_PLAYER_STAYS = f"""
WITH ticks AS (
    SELECT session_id, player_id, event_datetime AS tick, count(*) AS copies FROM {_BOTH_FEEDS}
    WHERE session_id IS NOT NULL AND player_id IS NOT NULL
      AND {_IS_ON_TIME} AND event_datetime <= received_at + INTERVAL 600 SECOND
    GROUP BY ALL),
marked AS (
    SELECT *, tick <= lag(tick) OVER (PARTITION BY session_id, player_id ORDER BY tick) + INTERVAL 180 SECOND AS goes_on
    FROM ticks)
SELECT session_id, player_id, first_tick, max(tick) AS last_tick, CAST(sum(copies) AS BIGINT) AS heartbeat_count,
       30 * count(*) AS event_length_seconds, {_MAX_RECEIVED_AT} > max(tick) + INTERVAL 780 SECOND AS closed
FROM (SELECT *, max(tick) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY session_id, player_id ORDER BY tick)
             AS first_tick
      FROM marked)
GROUP BY session_id, player_id, first_tick
"""

STREAM_PLAYER_ACTIVITY = f"SELECT * FROM {activity(FACTS)}"

STREAM_WEEKLY_REVENUE = f"""
WITH first_deliveries AS (
    SELECT DISTINCT ON (transaction_id) * FROM (FROM {PURCHASES} UNION ALL BY NAME FROM {INBOX})
    WHERE transaction_id IS NOT NULL
    ORDER BY batch_date NULLS FIRST,
             purchase_price NULLS LAST, event_datetime NULLS LAST, player_id NULLS LAST)
SELECT country, {week_start("event_datetime")} AS year_week, count(*) AS purchase_count,
       {money(f"coalesce(sum({PRICE}), 0)")} AS total_revenue
FROM first_deliveries JOIN dim_players USING (player_id)
WHERE event_datetime IS NOT NULL GROUP BY ALL
"""
