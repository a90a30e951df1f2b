"""DuckDB SQL equivalents of the queries in ``playtrace.queries.positions``."""

from playtrace.queries.common_sql import (
    ALL_HEARTBEATS,
    HEARTBEAT_COLUMNS,
    TEAM_PAIR_KEY,
    WINDOW_SECONDS,
    centroids,
    encounters_per_day,
    mart_windows,
    month,
    pair_ticks,
    strict_windows,
)

_FEED = "player_heartbeats"


def _clamped(column: str) -> str:
    clamped_expr = f"least(greatest(CAST({column} AS DOUBLE), -100), 100)"
    rounded_expr = f"CAST(round_even({clamped_expr} * 1000, 0) / 1000 AS FLOAT)"
    return f"if({column} IS NULL, NULL, {rounded_expr}) AS {column}"


CLAMP_POSITIONS = f"""
SELECT session_id, player_id, team_id, event_datetime,
       {_clamped("position_x")}, {_clamped("position_y")}, {_clamped("position_z")},
       coalesce(greatest(abs(feed.position_x), abs(feed.position_y), abs(feed.position_z)) > 100,
                false) AS was_clipped
FROM player_heartbeats feed
"""

TEAM_CENTROIDS = f"SELECT * FROM {centroids(_FEED)}"

TEAM_PAIR_DISTANCES = f"SELECT * EXCLUDE (is_close) FROM {pair_ticks(_FEED)}"

TEAM_PAIR_PROXIMITY = f"""
WITH ticks AS MATERIALIZED {pair_ticks(_FEED)}
SELECT now.*, earlier.is_close AS prev_is_close, earlier.event_datetime AS prev_event_datetime
FROM ticks now ASOF LEFT JOIN ticks earlier
  ON now.session_id = earlier.session_id
 AND now.team_1_id = earlier.team_1_id AND now.team_2_id = earlier.team_2_id
 AND now.event_datetime > earlier.event_datetime
"""

ENCOUNTER_WINDOWS = f"SELECT * EXCLUDE (any_close) FROM {mart_windows(_FEED)}"

STRICT_ENCOUNTER_WINDOWS = f"SELECT * EXCLUDE (any_close) FROM {strict_windows(_FEED)}"

ENCOUNTER_SUMMARY_DAILY = "SELECT * FROM " + encounters_per_day(
    mart_windows(_FEED), TEAM_PAIR_KEY, "daily_encounter_count"
)

SESSION_ENCOUNTERS_BETWEEN = f"""
SELECT * EXCLUDE (total_encounter_seconds)
FROM {encounters_per_day(mart_windows(_FEED), "session_id", "total_close_encounters")}
WHERE strftime(calendar_day, '%Y-%m') = '2025-06'
ORDER BY calendar_day, session_id
"""

ENCOUNTER_DEFINITION_GAP = f"""
SELECT CAST(encounter_start AS DATE) AS calendar_day,
       count(*) FILTER (WHERE kind = 'mart') AS mart_windows,
       count(*) FILTER (WHERE kind = 'strict') AS strict_windows,
       CAST(sum(if(kind = 'mart', {WINDOW_SECONDS}, 0)) AS BIGINT) AS mart_seconds,
       CAST(sum(if(kind = 'strict', {WINDOW_SECONDS}, 0)) AS BIGINT) AS strict_seconds,
       count(*) FILTER (WHERE NOT any_close) AS never_close_windows
FROM (SELECT 'mart' AS kind, * FROM {mart_windows(_FEED)}
      UNION ALL SELECT 'strict', * FROM {strict_windows(_FEED)})
GROUP BY ALL
"""

PLAYER_ENCOUNTER_EXPOSURE = f"""
WITH team_windows AS (
    SELECT session_id, unnest([team_1_id, team_2_id]) AS team_id, encounter_start, encounter_end
    FROM {strict_windows(_FEED)}),
exposure AS (
    SELECT beat.session_id, player_id, count(DISTINCT event_datetime) AS ticks,
           count(DISTINCT event_datetime) FILTER (WHERE w.team_id IS NOT NULL) AS exposed_ticks
    FROM player_heartbeats beat
    LEFT JOIN team_windows w
      ON w.session_id = beat.session_id AND w.team_id = beat.team_id
     AND event_datetime >= encounter_start AND event_datetime < encounter_end
    WHERE beat.session_id IS NOT NULL AND player_id IS NOT NULL AND event_datetime IS NOT NULL
    GROUP BY ALL),
scores AS (
    SELECT session_id, player_id,
           CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths
    FROM fact_session GROUP BY ALL)
SELECT * FROM exposure LEFT JOIN scores USING (session_id, player_id)
"""

MULTI_TEAM_BATTLES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT session_id, event_datetime,
           unnest([team_1_id, team_2_id]) AS team, unnest([team_2_id, team_1_id]) AS neighbour
    FROM {pair_ticks(_FEED)} WHERE is_close),
reach AS (
    SELECT session_id, event_datetime, team AS origin, team FROM links
    UNION
    SELECT session_id, event_datetime, origin, neighbour
    FROM reach JOIN links USING (session_id, event_datetime, team)),
leads AS (SELECT session_id, event_datetime, team, min(origin) AS lead_team_id FROM reach GROUP BY ALL)
SELECT session_id, event_datetime, lead_team_id,
       count(DISTINCT team) AS team_count, count(*) // 2 AS close_pair_count
FROM links JOIN leads USING (session_id, event_datetime, team)
GROUP BY ALL HAVING team_count >= 3
"""

TEAMMATE_GROUPS = """
WITH RECURSIVE members AS (SELECT DISTINCT session_id, team_id, player_id FROM player_heartbeats),
regulars AS MATERIALIZED (
    SELECT own.player_id, other.player_id AS mate
    FROM members own JOIN members other USING (session_id, team_id)
    WHERE own.player_id <> other.player_id
    GROUP BY ALL HAVING count(DISTINCT session_id) >= 2),
reach AS (
    SELECT player_id AS origin, player_id FROM regulars GROUP BY ALL HAVING player_id < min(mate)
    UNION
    SELECT origin, mate FROM reach JOIN regulars USING (player_id)),
grouped AS (SELECT player_id, min(origin) AS group_id FROM reach GROUP BY ALL)
SELECT player_id, regular_count, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM grouped
JOIN (SELECT player_id, count(*) AS regular_count FROM regulars GROUP BY ALL) USING (player_id)
"""

SESSION_DURATIONS = """
SELECT *, date_diff('second', session_start, session_end) AS duration_seconds
FROM (SELECT session_id, min(event_datetime) AS session_start, max(event_datetime) AS session_end
      FROM player_heartbeats GROUP BY ALL)
"""

LONGEST_SESSION_PATHS = f"""
SELECT * EXCLUDE (team_id, received_at) FROM player_heartbeats
SEMI JOIN (FROM ({SESSION_DURATIONS}) WHERE COLUMNS(*) IS NOT NULL
           QUALIFY row_number() OVER (ORDER BY duration_seconds DESC, session_id) <= 3)
USING (session_id)
ORDER BY session_id, player_id NULLS LAST, event_datetime NULLS LAST
"""

TEAM_PATHS = f"""
SELECT * FROM {centroids(_FEED)} WHERE session_id IS NOT NULL
QUALIFY dense_rank() OVER (ORDER BY session_id) <= 3
ORDER BY session_id, team_id NULLS LAST, event_datetime NULLS LAST
"""

PATH_ENDPOINTS = f"""
WITH complete AS (
    FROM player_heartbeats WHERE COLUMNS(* EXCLUDE (player_id, team_id)) IS NOT NULL),
points(session_id, path_kind, path_id, tick, x, y, z) AS (
    SELECT session_id, 'player', player_id, event_datetime, position_x, position_y, position_z
    FROM complete
    UNION ALL
    SELECT session_id, 'team', team_id, event_datetime, centroid_x, centroid_y, centroid_z
    FROM {centroids("complete")}),
paths AS (
    SELECT session_id, path_kind, path_id, list_sort(list(struct_pack(tick, x, y, z))) AS path
    FROM points WHERE path_id IS NOT NULL GROUP BY ALL)
SELECT session_id, path_kind, path_id,
       path[1].tick AS start_time, path[1].x AS start_x, path[1].y AS start_y, path[1].z AS start_z,
       path[-1].tick AS end_time, path[-1].x AS end_x, path[-1].y AS end_y, path[-1].z AS end_z
FROM paths
"""

FEED_VOLUME_MONTHLY = f"""
SELECT {month("event_datetime")} AS year_month, count(*) AS heartbeats,
       count(DISTINCT session_id) AS sessions, count(DISTINCT player_id) AS players,
       CAST(ceil(heartbeats / nullif(players, 0) * 1000000) AS BIGINT) AS projected_heartbeats
FROM player_heartbeats GROUP BY year_month
"""

FEED_LATENESS_DAILY = """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS heartbeats,
       count(*) FILTER (WHERE delay <= 60e6) AS within_minute,
       count(*) FILTER (WHERE delay <= 600e6) AS within_ten_minutes,
       count(*) FILTER (WHERE delay <= 3600e6) AS within_hour,
       count(*) FILTER (WHERE delay <= 86400e6) AS within_day
FROM (SELECT received_at, epoch_us(received_at) - epoch_us(event_datetime) AS delay FROM player_heartbeats)
GROUP BY ALL
"""

# A daily peak can only start at a heartbeat or at midnight, so concurrency is evaluated at those timestamps.
PEAK_CONCURRENCY_DAILY = f"""
WITH stays AS MATERIALIZED (
    SELECT DISTINCT player_id, event_datetime AS since, since + INTERVAL 30 SECOND AS until
    FROM {ALL_HEARTBEATS} WHERE player_id NOT NULL AND since NOT NULL),
instants AS (SELECT since AS instant FROM stays UNION SELECT CAST(date_trunc('day', until) AS TIMESTAMP) FROM stays),
online AS (
    SELECT DISTINCT CAST(instant AS DATE) AS calendar_date, instant, player_id
    FROM instants JOIN stays ON since <= instant AND instant < until)
SELECT calendar_date, count(DISTINCT player_id) AS online_players, max(players) AS peak_players,
       first(instant ORDER BY players DESC, instant) AS peak_time
FROM (SELECT *, count(*) OVER (PARTITION BY instant) AS players FROM online)
GROUP BY ALL
"""

_ALL_POINTS = f"""(
    SELECT session_id, player_id, team_id, event_datetime, CAST(COLUMNS('position_(.)') AS DOUBLE) AS '\\1'
    FROM (FROM {ALL_HEARTBEATS} UNION ALL SELECT {HEARTBEAT_COLUMNS} FROM festival_heartbeats))"""


def _length(delta_expr: str) -> str:
    return f"sqrt({' + '.join(f'({delta_expr}) * ({delta_expr})'.format(axis=axis) for axis in 'xyz')})"


MAP_HOTSPOTS = f"""
WITH points AS MATERIALIZED (SELECT DISTINCT * FROM {_ALL_POINTS} WHERE COLUMNS(*) IS NOT NULL)
SELECT CAST(least(greatest(floor(COLUMNS('^([xyz])$') / 10), -10), 9) * 10 AS INTEGER) AS 'cell_\\1',
       count(*) AS heartbeat_count, count(DISTINCT player_id) AS player_count,
       count(*) FILTER (is_contested) AS contested_count
FROM (SELECT *, EXISTS (
          FROM points other
          WHERE other.session_id = own.session_id AND other.event_datetime = own.event_datetime
            AND other.player_id != own.player_id AND other.team_id != own.team_id
            AND {_length("own.{axis} - other.{axis}")} <= 50) AS is_contested
      FROM points own)
GROUP BY ALL
"""

PLAYER_MOVEMENT_PROFILES = f"""
WITH points AS (
    SELECT DISTINCT ON (session_id, player_id, event_datetime) * FROM {_ALL_POINTS}
    WHERE COLUMNS(* EXCLUDE (team_id)) IS NOT NULL ORDER BY x, y, z),
steps AS (
    SELECT *, (epoch_us(event_datetime) - epoch_us(lag(event_datetime) OVER path)) / 1e6 AS seconds,
           {_length("{axis} - lag({axis}) OVER path")} AS distance
    FROM points WINDOW path AS (PARTITION BY session_id, player_id ORDER BY event_datetime))
SELECT player_id, count(DISTINCT session_id) AS session_count, count(*) FILTER (seconds <= 180) AS step_count,
       coalesce(sum(distance) FILTER (seconds <= 180), 0) AS total_distance,
       coalesce(sum(seconds) FILTER (seconds <= 180), 0) AS total_seconds,
       total_distance / nullif(total_seconds, 0) AS mean_speed,
       max(distance / seconds) FILTER (seconds <= 180) AS top_speed
FROM steps GROUP BY player_id
"""
