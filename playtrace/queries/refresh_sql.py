"""DuckDB SQL equivalents of the queries in ``playtrace.queries.refresh``, computed from full builds."""

from playtrace.queries.common_sql import (
    FACTS,
    HEARTBEAT_COLUMNS,
    TEAM_PAIR_KEY,
    SECOND_DELIVERY_TIME,
    UPLOADED_HEARTBEATS,
    activity,
    centroids,
    mart_windows,
    union_all,
    parse_utc,
)
from playtrace.queries.warehouse_sql import BUILD_WAREHOUSE

_FIRST_DELIVERY_FEED = (
    f"(FROM player_heartbeats WHERE received_at < {SECOND_DELIVERY_TIME})"
)
_FIRST_DELIVERY_FACTS = f"(FROM {FACTS} WHERE loaded_at < {SECOND_DELIVERY_TIME})"
_RUN_TIMES = (
    "TIMESTAMP '2025-06-01'",
    SECOND_DELIVERY_TIME,
    "TIMESTAMP 'infinity'",
    "TIMESTAMP 'infinity'",
)


def _build_run_counts_sql(run_number: int, run_time: str) -> str:
    heartbeats = f"(FROM uploaded WHERE created_at < {run_time})"
    tables = [
        ("event_heartbeat", heartbeats, "session_id"),
        ("stage_centroids", centroids(heartbeats), "session_id"),
        ("stage_encounters", mart_windows(heartbeats), "session_id"),
        (
            "player_activity_daily",
            activity(f"(FROM facts WHERE loaded_at < {run_time})"),
            "player_id",
        ),
    ]
    return union_all(
        f"""SELECT {run_number} AS run_number, '{name}' AS table_name, count(*) AS row_count,
                   count(DISTINCT {id_column}) AS distinct_ids FROM {relation}"""
        for name, relation, id_column in tables
    )


def _build_run_totals_sql(run_number: int, predicate: str) -> str:
    """Build the control totals query for one run.

    ``predicate`` selects the rows received so far, with a ``{stamp}`` placeholder for each source's timestamp.
    """
    time_exprs = {
        "event_session": "created_at",
        "fact_session": "loaded_at",
        "event_transaction": parse_utc("event_datetime"),
    }
    filter_ctes = (
        f"{table}_so_far AS (FROM {table} WHERE {predicate.format(stamp=expr)})"
        for table, expr in time_exprs.items()
    )
    alias_ctes = (f"{table} AS (FROM {table}_so_far)" for table in time_exprs)
    return f"""(
        WITH {", ".join(filter_ctes)}
        SELECT {run_number} AS run_number, * EXCLUDE (layer) FROM (WITH {", ".join(alias_ctes)} FROM ({BUILD_WAREHOUSE})))"""


_NOT_DELAYED = "CAST({stamp} AS DATE) IS DISTINCT FROM DATE '2025-06-14'"

SCHEDULED_WAREHOUSE_RUN = union_all(
    _build_run_totals_sql(run_number, predicate)
    for run_number, predicate in enumerate(
        [
            f"{_NOT_DELAYED} AND {{stamp}} < {SECOND_DELIVERY_TIME}",
            _NOT_DELAYED,
            "true",
        ],
        1,
    )
)

INCREMENTAL_WAREHOUSE_RUN = f"""
WITH uploaded AS MATERIALIZED {UPLOADED_HEARTBEATS}, facts AS {FACTS}
{union_all(_build_run_counts_sql(run_number, run_time) for run_number, run_time in enumerate(_RUN_TIMES, start=1))}
"""

REFRESH_HEARTBEATS = f"""
SELECT session_id, player_id,
       count(*) FILTER (WHERE created_at < {SECOND_DELIVERY_TIME}) AS rows_first_run,
       count(*) AS rows_final, min(event_datetime) AS first_tick, max(event_datetime) AS last_tick
FROM {UPLOADED_HEARTBEATS} GROUP BY ALL
"""

REFRESH_CENTROIDS = f"""
SELECT *, EXISTS (
    FROM {_FIRST_DELIVERY_FEED} early
    WHERE early.session_id IS NOT DISTINCT FROM stored.session_id
      AND early.team_id IS NOT DISTINCT FROM stored.team_id
      AND early.event_datetime IS NOT DISTINCT FROM stored.event_datetime) AS in_first_run
FROM {centroids("player_heartbeats")} stored
"""

REFRESH_ENCOUNTERS = f"""
SELECT {TEAM_PAIR_KEY}, encounter_start, early.encounter_end AS previous_end, complete.encounter_end
FROM {mart_windows(_FIRST_DELIVERY_FEED)} early
FULL JOIN {mart_windows("player_heartbeats")} complete USING ({TEAM_PAIR_KEY}, encounter_start)
"""

REFRESH_PLAYER_ACTIVITY = f"""
SELECT complete.*, coalesce(early.sessions_count, 0) AS previous_sessions_count
FROM {activity(FACTS)} complete
LEFT JOIN {activity(_FIRST_DELIVERY_FACTS)} early
  ON early.player_id IS NOT DISTINCT FROM complete.player_id
 AND early.calendar_date IS NOT DISTINCT FROM complete.calendar_date
"""

REFRESH_HEARTBEATS_HIGH_WATER = f"""
WITH uploaded AS MATERIALIZED {UPLOADED_HEARTBEATS},
early AS (FROM uploaded WHERE created_at < {SECOND_DELIVERY_TIME}),
mark AS (SELECT max(event_datetime) FROM early),
taken AS (FROM uploaded WHERE (FROM mark) IS NULL OR {parse_utc("end_text")} > (FROM mark))
SELECT {HEARTBEAT_COLUMNS} FROM taken
UNION ALL
SELECT {HEARTBEAT_COLUMNS} FROM early ANTI JOIN taken USING (session_id, event_datetime)
WHERE (FROM mark) IS NOT NULL
"""

REFRESH_CENTROIDS_HIGH_WATER = f"""
WITH mark AS (SELECT max(event_datetime) FROM {_FIRST_DELIVERY_FEED}),
taken AS (
    FROM player_heartbeats
    WHERE received_at < {SECOND_DELIVERY_TIME} OR (FROM mark) IS NULL OR event_datetime > (FROM mark))
SELECT * FROM {centroids("taken")}
"""

REFRESH_PLAYER_ACTIVITY_HIGH_WATER = f"""
WITH mark AS (SELECT CAST(max(event_datetime) AS DATE) FROM {_FIRST_DELIVERY_FACTS}),
taken AS (
    FROM {FACTS}
    WHERE loaded_at < {SECOND_DELIVERY_TIME} OR (FROM mark) IS NULL
       OR CAST(event_datetime AS DATE) > (FROM mark))
SELECT * FROM {activity("taken")}
"""
