"""Building blocks of the DuckDB statements that the tests hold the queries against.

The statements take the most direct way, such as self-joins and whole-session windows, and share
no logic with the operators. A block is an expression or a parenthesised subquery.
"""


def parse_utc(text: str) -> str:
    """Time text as a UTC time, or null."""
    shape = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    return f"""CASE WHEN regexp_full_match({text}, '{shape}') AND {text} NOT LIKE '0000%'
        THEN make_timestamp(epoch_us(try_cast(
            {text} || if(regexp_matches({text}, '(Z|[+-]..:..)$'), '', 'Z') AS TIMESTAMPTZ))) END"""


def money(total: str) -> str:
    """A decimal amount as a double."""
    return f"CAST({total} AS DOUBLE)"


def week_start(time: str) -> str:
    return f"CAST(date_trunc('week', {time}) AS DATE)"


def month(time: str) -> str:
    return f"CAST(date_trunc('month', {time}) AS DATE)"


def daily_ratio(kills: str, deaths: str) -> str:
    """A quotient to two decimals, halves away from zero, in integer arithmetic."""
    hundredths = f"(200 * abs({kills}) + abs({deaths})) // nullif(2 * abs({deaths}), 0)"
    return f"CAST(sign({kills}) * sign({deaths}) * ({hundredths}) AS DOUBLE) / 100"


PRICE = "CAST(purchase_price AS DECIMAL(18, 2))"
SECOND_DELIVERY_TIME = "TIMESTAMP '2025-07-07 18:00:00'"

FACTS = f"(SELECT * REPLACE ({parse_utc('event_datetime')} AS event_datetime) FROM fact_session)"
PURCHASES = f"(SELECT * REPLACE ({parse_utc('event_datetime')} AS event_datetime) FROM event_transaction)"
INBOX = f"(SELECT * REPLACE ({parse_utc('event_datetime')} AS event_datetime) FROM transaction_inbox)"
SIGNONS = r"""(
    SELECT player_id,
           CASE WHEN regexp_full_match(signon_date, '\d{4}-\d\d-\d\d') AND signon_date >= '0001'
                THEN try_cast(signon_date AS DATE) END AS signon_date
    FROM event_signons)"""
SIGNON_DAYS = f"(SELECT DISTINCT * FROM {SIGNONS} WHERE COLUMNS(*) IS NOT NULL)"

DOCUMENTS = """(
    SELECT * FROM (
        SELECT session_id AS document_id, created_at, try_cast(raw_response AS JSON) AS body
        FROM event_session)
    WHERE json_type(body) = 'OBJECT')"""

UPLOADED_HEARTBEATS = f"""(
    SELECT document_id, created_at, end_text, old_end_text,
           beat ->> 'sessionId' AS session_id,
           beat ->> 'playerId' AS player_id,
           beat ->> 'teamId' AS team_id,
           {parse_utc("(beat ->> 'timestamp')")} AS event_datetime,
           try_cast(beat ->> 'positionX' AS FLOAT) AS position_x,
           try_cast(beat ->> 'positionY' AS FLOAT) AS position_y,
           try_cast(beat ->> 'positionZ' AS FLOAT) AS position_z
    FROM (SELECT * EXCLUDE (beats), unnest(beats) AS beat
          FROM (SELECT document_id, created_at,
                       body ->> 'endTime' AS end_text, body ->> 'end_time' AS old_end_text,
                       json_extract(body, '$.heartbeats[*]') AS beats
                FROM {DOCUMENTS})))"""

HEARTBEAT_COLUMNS = (
    "session_id, player_id, team_id, event_datetime, position_x, position_y, position_z"
)
ALL_HEARTBEATS = f"""(
    SELECT {HEARTBEAT_COLUMNS} FROM player_heartbeats
    UNION ALL SELECT {HEARTBEAT_COLUMNS} FROM {UPLOADED_HEARTBEATS})"""
TEAM_PAIR_KEY = "session_id, team_1_id, team_2_id"
WINDOW_SECONDS = "date_diff('second', encounter_start, encounter_end)"


def centroids(heartbeats: str) -> str:
    return f"""(
        SELECT session_id, team_id, event_datetime,
               CAST(avg(position_x) AS FLOAT) AS centroid_x,
               CAST(avg(position_y) AS FLOAT) AS centroid_y,
               CAST(avg(position_z) AS FLOAT) AS centroid_z
        FROM {heartbeats} GROUP BY ALL)"""


def pair_ticks(heartbeats: str) -> str:
    gaps = [
        f"CAST(one.centroid_{axis} - other.centroid_{axis} AS DOUBLE)" for axis in "xyz"
    ]
    return f"""(
        WITH teams AS MATERIALIZED {centroids(heartbeats)}
        SELECT session_id, one.team_id AS team_1_id, other.team_id AS team_2_id, event_datetime,
               sqrt({" + ".join(f"{gap} * {gap}" for gap in gaps)}) AS distance,
               coalesce(distance <= 50, false) AS is_close
        FROM teams one JOIN teams other USING (session_id, event_datetime)
        WHERE one.team_id < other.team_id)"""


def _windows(ticks: str, continues: str) -> str:
    """Each tick is labelled with the latest tick that did not continue a window."""
    return f"""(
        SELECT {TEAM_PAIR_KEY}, encounter_start,
               max(event_datetime) + INTERVAL 180 SECOND AS encounter_end,
               bool_or(is_close) AS any_close
        FROM (SELECT *, max(event_datetime) FILTER (WHERE continues IS NOT TRUE)
                            OVER (PARTITION BY {TEAM_PAIR_KEY} ORDER BY event_datetime) AS encounter_start
              FROM (SELECT *, {continues} AS continues FROM {ticks}
                    WINDOW timeline AS (PARTITION BY {TEAM_PAIR_KEY} ORDER BY event_datetime)))
        GROUP BY ALL)"""


_WITHIN_MAX_GAP = (
    "event_datetime <= lag(event_datetime) OVER timeline + INTERVAL 180 SECOND"
)


def mart_windows(heartbeats: str) -> str:
    continues = f"lag(is_close) OVER timeline OR (NOT is_close AND {_WITHIN_MAX_GAP})"
    return _windows(pair_ticks(heartbeats), continues)


def strict_windows(heartbeats: str) -> str:
    return _windows(f"(FROM {pair_ticks(heartbeats)} WHERE is_close)", _WITHIN_MAX_GAP)


def encounters_per_day(windows: str, key: str, count_name: str) -> str:
    return f"""(
        SELECT {key}, CAST(encounter_start AS DATE) AS calendar_day, count(*) AS {count_name},
               CAST(sum({WINDOW_SECONDS}) AS BIGINT) AS total_encounter_seconds
        FROM {windows} GROUP BY ALL)"""


def activity(facts: str) -> str:
    return f"""(
        SELECT *, {daily_ratio("total_kills", "total_deaths")} AS kill_death_ratio
        FROM (SELECT player_id, CAST(event_datetime AS DATE) AS calendar_date,
                     CAST(sum(event_length_seconds) AS BIGINT) AS total_play_time_seconds,
                     count(*) AS sessions_count,
                     CAST(sum(kills) AS BIGINT) AS total_kills,
                     CAST(sum(deaths) AS BIGINT) AS total_deaths
              FROM {facts} GROUP BY ALL))"""


LIFETIME_STATS = f"""(
    SELECT country, player_id,
           CAST(sum(kills) AS BIGINT) AS total_kills, CAST(sum(deaths) AS BIGINT) AS total_deaths,
           sum(kills) / nullif(sum(deaths), 0) AS kill_death_ratio,
           min(event_datetime) AS first_played, max(event_datetime) AS last_played
    FROM {FACTS} GROUP BY ALL)"""

STREAKS = f"""(
    WITH played AS (SELECT DISTINCT player_id, CAST(event_datetime AS DATE) AS day, country
                    FROM {FACTS}),
    run_starts AS (
        SELECT DISTINCT player_id, day FROM played today
        WHERE dayofmonth(day) = 1 OR NOT EXISTS (
            FROM played before
            WHERE before.player_id IS NOT DISTINCT FROM today.player_id
              AND before.day = today.day - 1))
    SELECT player_id, {month("run_start")} AS year_month, country,
           max(days) AS max_consecutive_days_played
    FROM (SELECT player_id, country, run_start, count(*) AS days
          FROM (SELECT *, (SELECT max(s.day) FROM run_starts s
                           WHERE s.player_id IS NOT DISTINCT FROM played.player_id
                             AND s.day <= played.day) AS run_start
                FROM played)
          GROUP BY ALL)
    GROUP BY ALL)"""

MONTHLY_PLAYTIME = f"""(
    SELECT home.country, {month("event_datetime")} AS year_month,
           CAST(sum(event_length_seconds) AS BIGINT) AS total_play_time_seconds
    FROM {FACTS} JOIN dim_players home USING (player_id) GROUP BY ALL)"""

WEEKLY_REVENUE = f"""(
    SELECT country, {week_start("event_datetime")} AS year_week,
           {money(f"sum({PRICE})")} AS total_revenue
    FROM {PURCHASES} JOIN dim_players USING (player_id) GROUP BY ALL)"""

# The ten derived tables of a full build, as common table expressions under their own names.
BUILT_TABLES = f"""
    event_heartbeat AS (SELECT {HEARTBEAT_COLUMNS}, created_at FROM {UPLOADED_HEARTBEATS}),
    stage_centroids AS (SELECT *, now() AS created_at FROM {centroids("event_heartbeat")}),
    stage_encounters AS {mart_windows("event_heartbeat")},
    encounter_summary_daily AS
        {encounters_per_day("stage_encounters", TEAM_PAIR_KEY, "daily_encounter_count")},
    session_close_encounters_daily AS
        {encounters_per_day("stage_encounters", "session_id", "close_encounter_count")},
    player_activity_daily AS {activity(FACTS)},
    player_stats_lifetime AS {LIFETIME_STATS},
    player_consecutive_days_monthly AS {STREAKS},
    country_monthly_playtime AS {MONTHLY_PLAYTIME},
    country_weekly_revenue AS {WEEKLY_REVENUE}"""


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(statements)
