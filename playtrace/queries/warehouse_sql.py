"""DuckDB SQL equivalents of the queries in ``playtrace.queries.warehouse``."""

from playtrace.queries.common_sql import (
    BUILT_TABLES,
    HEARTBEAT_COLUMNS,
    SECOND_DELIVERY_TIME,
    SIGNONS,
    UPLOADED_HEARTBEATS,
    encounters_per_day,
    mart_windows,
    union_all,
)
from playtrace.queries.warehouse import COUNTRY_SCORECARD

_CONTROL_TOTALS = {
    "event_heartbeat": ("stage", "count(DISTINCT session_id)"),
    "stage_centroids": ("stage", "count(DISTINCT session_id)"),
    "stage_encounters": ("stage", "count(DISTINCT session_id)"),
    "encounter_summary_daily": ("mart", "sum(total_encounter_seconds)"),
    "session_close_encounters_daily": ("mart", "sum(total_encounter_seconds)"),
    "player_activity_daily": ("mart", "sum(total_play_time_seconds)"),
    "player_stats_lifetime": ("mart", "sum(total_kills)"),
    "player_consecutive_days_monthly": ("mart", "sum(max_consecutive_days_played)"),
    "country_monthly_playtime": ("mart", "sum(total_play_time_seconds)"),
    "country_weekly_revenue": (
        "mart",
        "sum(CAST(total_revenue AS DECIMAL(18, 2))) * 100",
    ),
}

FLATTEN_HEARTBEATS = f"SELECT {HEARTBEAT_COLUMNS} FROM {UPLOADED_HEARTBEATS}"

SESSION_CLOSE_ENCOUNTERS_DAILY = "SELECT * FROM " + encounters_per_day(
    mart_windows(UPLOADED_HEARTBEATS), "session_id", "close_encounter_count"
)

BUILD_WAREHOUSE = f"WITH {BUILT_TABLES}\n" + union_all(
    f"""SELECT '{name}' AS table_name, '{layer}' AS layer, count(*) AS row_count,
               CAST(coalesce({total_expr}, 0) AS BIGINT) AS control_total FROM {name}"""
    for name, (layer, total_expr) in _CONTROL_TOTALS.items()
)

REBUILD_WAREHOUSE_LAYER = f"""
WITH early_documents AS (FROM event_session WHERE created_at < {SECOND_DELIVERY_TIME}),
early_facts AS (FROM fact_session WHERE loaded_at < {SECOND_DELIVERY_TIME}),
early AS (
    WITH event_session AS (FROM early_documents), fact_session AS (FROM early_facts)
    FROM ({BUILD_WAREHOUSE})),
complete AS ({BUILD_WAREHOUSE})
SELECT table_name, early.row_count AS rows_at_first,
       if(early.layer = 'stage' OR table_name LIKE '%encounter%',
          early.row_count, complete.row_count) AS rows_after_mart,
       complete.row_count AS rows_after_stage
FROM early JOIN complete USING (table_name)
"""

ADHOC_WAREHOUSE_SQL = f"""
WITH {BUILT_TABLES}, loaded_signons AS {SIGNONS}
SELECT * FROM (WITH event_signons AS (FROM loaded_signons) FROM ({COUNTRY_SCORECARD}))
"""
