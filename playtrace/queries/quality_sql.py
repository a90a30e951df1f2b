"""DuckDB SQL equivalents of the queries in ``playtrace.queries.quality``."""

from playtrace.queries.common_sql import (
    ALL_HEARTBEATS,
    BUILT_TABLES,
    FACTS,
    HEARTBEAT_COLUMNS,
    INBOX,
    MONTHLY_PLAYTIME,
    PRICE,
    PURCHASES,
    SIGNONS,
    STREAKS,
    WEEKLY_REVENUE,
    WINDOW_SECONDS,
    activity,
    week_start,
    money,
    union_all,
    parse_utc,
)
from playtrace.queries.positions_sql import ENCOUNTER_WINDOWS
from playtrace.queries.purchases_sql import SPEND_TIERS

# A row-level check: (column, rule name, SQL predicate that matches violating rows).
ViolationCheck = tuple[str, str, str]


def _not_null_checks(columns: str) -> list[ViolationCheck]:
    return [
        (name, "not_null", f"{name} IS NULL")
        for name in columns.replace(",", "").split()
    ]


def _min_value_checks(min_value: int, columns: str) -> list[ViolationCheck]:
    return [(name, "in_range", f"{name} < {min_value}") for name in columns.split()]


def _measure_checks(min_value: int, columns: str) -> list[ViolationCheck]:
    return _not_null_checks(columns) + _min_value_checks(min_value, columns)


def _accepted_values_check(column: str, values: str) -> ViolationCheck:
    return column, "accepted_values", f"{column} NOT IN ({values})"


def _sku_pattern_check(column: str) -> ViolationCheck:
    return column, "pattern", f"NOT regexp_full_match({column}, 'SKU-[0-9]{{4,}}')"


def _position_checks(id_columns: str, prefix: str) -> list[ViolationCheck]:
    axes = [f"{prefix}_{axis}" for axis in "xyz"]
    return [
        *_not_null_checks(f"{id_columns} event_datetime created_at {' '.join(axes)}"),
        ("event_datetime", "in_range", "year(event_datetime) < 2025"),
        *((axis, "in_range", f"abs({axis}) > 100") for axis in axes),
    ]


_TRANSACTION_TYPE_CHECK = _accepted_values_check(
    "transaction_type", "'BattlePass', 'Emote', 'Skin'"
)
_INVALID_RECURRING_FLAG = _accepted_values_check("is_recurring", "true, false")
_INVALID_BILLING_CYCLE = (
    "billing_cycle",
    "billing",
    """CASE is_recurring WHEN true THEN coalesce(billing_cycle, '') NOT IN ('M', 'Y')
                         WHEN false THEN billing_cycle <> '' END""",
)
_ACCEPTED_VALUE_RULES = [
    _accepted_values_check("currency", "'USD'"),
    _accepted_values_check("billing_cycle", "'M', 'Y', ''"),
    _INVALID_RECURRING_FLAG,
    _TRANSACTION_TYPE_CHECK,
]
_FACT_NOT_NULL_RULES = _not_null_checks(
    "player_id session_id event_datetime country event_length_seconds kills deaths"
)
_FACT_NON_NEGATIVE_RULES = _min_value_checks(0, "event_length_seconds kills deaths")
_STREAK_EXCEEDS_MONTH = (
    "year_month + to_days(max_consecutive_days_played) > year_month + INTERVAL 1 MONTH"
)

_ROW_RULES = {
    "event_session": _not_null_checks("session_id raw_response created_at"),
    "event_transaction": [
        *_not_null_checks("transaction_id player_id event_datetime purchase_item"),
        *_not_null_checks("currency is_recurring transaction_type"),
        *_measure_checks(0, "purchase_price"),
        *_ACCEPTED_VALUE_RULES,
    ],
    "fact_session": _FACT_NOT_NULL_RULES + _FACT_NON_NEGATIVE_RULES,
    "dim_players": _not_null_checks("player_id"),
    "dim_products": [
        *_not_null_checks(
            "product_id product_sku product_name purchase_price created_at last_modified_at"
        ),
        ("purchase_price", "in_range", "purchase_price <= 0"),
        _accepted_values_check("tier", "'Premium', 'Standard'"),
        _accepted_values_check("billing_cycle", "'M', 'Y'"),
        _sku_pattern_check("product_sku"),
        _TRANSACTION_TYPE_CHECK,
        _INVALID_RECURRING_FLAG,
        _INVALID_BILLING_CYCLE,
    ],
    "event_heartbeat": _position_checks("session_id player_id team_id", "position"),
    "stage_centroids": _position_checks("session_id team_id", "centroid"),
    "stage_encounters": [
        *_not_null_checks(
            "session_id team_1_id team_2_id encounter_start encounter_end"
        ),
        ("encounter_end", "positive_duration", f"{WINDOW_SECONDS} < 1"),
    ],
    "encounter_summary_daily": [
        *_not_null_checks("session_id team_1_id team_2_id calendar_day"),
        *_measure_checks(1, "daily_encounter_count total_encounter_seconds"),
    ],
    "session_close_encounters_daily": [
        *_not_null_checks("session_id calendar_day"),
        *_measure_checks(0, "close_encounter_count total_encounter_seconds"),
    ],
    "player_activity_daily": [
        *_not_null_checks("player_id calendar_date"),
        *_measure_checks(
            0, "total_play_time_seconds sessions_count total_kills total_deaths"
        ),
        *_min_value_checks(0, "kill_death_ratio"),
    ],
    "player_stats_lifetime": [
        *_not_null_checks("country player_id first_played last_played"),
        *_measure_checks(0, "total_kills total_deaths"),
        *_min_value_checks(0, "kill_death_ratio"),
    ],
    "player_consecutive_days_monthly": [
        *_not_null_checks("player_id year_month country"),
        *_measure_checks(1, "max_consecutive_days_played"),
        ("max_consecutive_days_played", "within_month", _STREAK_EXCEEDS_MONTH),
    ],
    "country_monthly_playtime": _not_null_checks("country year_month")
    + _measure_checks(0, "total_play_time_seconds"),
    "country_weekly_revenue": _not_null_checks("country year_week")
    + _measure_checks(0, "total_revenue"),
}


def _build_unique_rule(table: str, column: str) -> tuple[str, str, str]:
    return (
        column,
        "unique",
        f"(SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1)",
    )


# Table-level rules: (column, rule name, subquery that returns one row per failure).
_TABLE_RULES = {
    "event_session": [_build_unique_rule("event_session", "session_id")],
    "event_transaction": [_build_unique_rule("event_transaction", "transaction_id")],
    "dim_players": [_build_unique_rule("dim_players", "player_id")],
    "dim_products": [
        _build_unique_rule("dim_products", "product_id"),
        _build_unique_rule("dim_products", "product_sku"),
        (
            "product_id",
            "row_count",
            "(SELECT 1 FROM dim_products HAVING abs(count(*) - 40) > 10)",
        ),
    ],
    "player_stats_lifetime": [_build_unique_rule("player_stats_lifetime", "player_id")],
    "player_consecutive_days_monthly": [
        (
            "player_id",
            "unique_combination",
            """(SELECT 1 FROM player_consecutive_days_monthly
                GROUP BY player_id, year_month, country HAVING count(*) > 1)""",
        )
    ],
}


def _build_report_sql(*tables: str) -> str:
    count_queries = [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
                   count(*) AS failures FROM {failing_rows_sql}"""
        for table in tables
        for column, rule, failing_rows_sql in [
            *(
                (column, rule, f"{table} WHERE {predicate}")
                for column, rule, predicate in _ROW_RULES[table]
            ),
            *_TABLE_RULES.get(table, []),
        ]
    ]
    return f"SELECT *, failures = 0 AS passed FROM ({union_all(count_queries)})"


def _build_violations_sql(
    table: str, key_columns: str, checks: list[ViolationCheck]
) -> str:
    return union_all(
        f"SELECT {key_columns}, '{column}' AS column_name, '{rule}' AS rule FROM {table} WHERE {predicate}"
        for column, rule, predicate in checks
    )


_SOURCES = ("event_session", "event_transaction", "fact_session", "dim_players")
_STAGING = ("event_heartbeat", "stage_centroids", "stage_encounters")
_MARTS = tuple(
    name for name in _ROW_RULES if name not in (*_SOURCES, "dim_products", *_STAGING)
)
QUALITY_REPORT = f"""
WITH {BUILT_TABLES}
SELECT table_name, count(*) AS rule_count, count(*) FILTER (WHERE NOT passed) AS failed_rules,
       CAST(sum(failures) AS BIGINT) AS failures, bool_and(passed) AS passed
FROM ({_build_report_sql(*_ROW_RULES)}) GROUP BY ALL
"""
QUALITY_REPORT_SOURCES = _build_report_sql(*_SOURCES)
QUALITY_REPORT_STAGING = f"WITH {BUILT_TABLES} {_build_report_sql(*_STAGING)}"
QUALITY_REPORT_MARTS = f"WITH {BUILT_TABLES} {_build_report_sql(*_MARTS)}"
CHECK_PRODUCT_CATALOG = (
    f"SELECT * EXCLUDE (table_name) FROM ({_build_report_sql('dim_products')})"
)

CHECK_TRANSACTION_ROWS = _build_violations_sql(
    "event_transaction",
    "transaction_id",
    [
        *_ROW_RULES["event_transaction"],
        (
            "event_datetime",
            "pattern",
            f"event_datetime IS NOT NULL AND {parse_utc('event_datetime')} IS NULL",
        ),
        _sku_pattern_check("purchase_item"),
        _INVALID_BILLING_CYCLE,
    ],
)
CHECK_ACCEPTED_VALUES = _build_violations_sql(
    "event_transaction", "transaction_id", _ACCEPTED_VALUE_RULES
)
CHECK_NOT_NULL = _build_violations_sql(
    "fact_session", "session_id, player_id", _FACT_NOT_NULL_RULES
)
CHECK_EXPRESSION = _build_violations_sql(
    "fact_session", "session_id, player_id", _FACT_NON_NEGATIVE_RULES
)

CHECK_PATTERN = f"""
SELECT transaction_id, purchase_item FROM event_transaction WHERE {_sku_pattern_check("purchase_item")[2]}
"""

CHECK_BILLING_CYCLE = f"""
SELECT transaction_id, is_recurring, billing_cycle FROM event_transaction WHERE {_INVALID_BILLING_CYCLE[2]}
"""

CHECK_UNIQUE = """
SELECT transaction_id, count(transaction_id) AS row_count
FROM (FROM event_transaction UNION ALL BY NAME FROM transaction_inbox)
GROUP BY ALL HAVING row_count > 1
"""

_LOG_TIMESTAMP_COLUMNS = [
    ("event_transaction", PURCHASES, "event_datetime"),
    ("fact_session", FACTS, "event_datetime"),
    ("event_session", "event_session", "created_at"),
    ("event_signons", SIGNONS, "signon_date"),
    ("player_heartbeats", "player_heartbeats", "event_datetime"),
]

CHECK_ROW_COUNT = union_all(
    f"""SELECT '{name}' AS table_name, 'row_count' AS rule,
               CAST(count(*) = 0 AS BIGINT) AS failures, count(*) > 0 AS passed FROM {name}"""
    for name, _, _ in _LOG_TIMESTAMP_COLUMNS
)

CHECK_ENCOUNTER_DURATIONS = (
    f"SELECT * FROM ({ENCOUNTER_WINDOWS}) WHERE {WINDOW_SECONDS} < 1"
)
CHECK_PLAYTIME = f"SELECT * FROM {MONTHLY_PLAYTIME} WHERE total_play_time_seconds < 0"
CHECK_STREAK_BOUNDS = f"SELECT * FROM {STREAKS} WHERE {_STREAK_EXCEEDS_MONTH}"

CHECK_HEARTBEAT_ROWS = f"""
SELECT {HEARTBEAT_COLUMNS},
       {" OR ".join(predicate for _, _, predicate in _not_null_checks(HEARTBEAT_COLUMNS))} AS has_null,
       coalesce(year(event_datetime) < 2025, false) AS too_early,
       coalesce(greatest(abs(position_x), abs(position_y), abs(position_z)) > 100, false) AS off_grid
FROM player_heartbeats WHERE has_null OR too_early OR off_grid
"""

CHECK_UNIQUE_COMBINATION = """
SELECT session_id, player_id, event_datetime, count(*) AS row_count,
       count(DISTINCT (team_id, position_x, position_y, position_z)) AS version_count
FROM player_heartbeats GROUP BY ALL HAVING row_count > 1
"""

_SPAWN_AXIS_DELTAS = [
    f"(CAST(one.position_{axis} AS DOUBLE) - other.position_{axis})" for axis in "xyz"
]

CHECK_SPAWN_SEPARATION = f"""
WITH spawns AS (
    FROM player_heartbeats
    QUALIFY event_datetime = min(event_datetime) OVER (PARTITION BY session_id))
SELECT session_id, one.player_id AS player_1_id, other.player_id AS player_2_id,
       min(sqrt({" + ".join(f"{delta} * {delta}" for delta in _SPAWN_AXIS_DELTAS)})) AS distance
FROM spawns one JOIN spawns other USING (session_id)
WHERE one.player_id < other.player_id GROUP BY ALL HAVING distance < 1
"""

CHECK_MOVEMENT = """
WITH points AS (
    FROM (SELECT DISTINCT session_id, player_id, event_datetime, position_x, position_y, position_z
          FROM player_heartbeats)
    WHERE COLUMNS(*) IS NOT NULL),
paths AS (
    SELECT session_id, player_id,
           list([position_x, position_y, position_z]
                ORDER BY event_datetime, position_x, position_y, position_z) AS path,
           count(DISTINCT (position_x, position_y, position_z)) = 1 AS never_moves
    FROM points GROUP BY ALL)
SELECT session_id, player_id, len(path) AS point_count, never_moves,
       count(*) OVER (PARTITION BY session_id, path) - 1 AS twin_count
FROM paths QUALIFY never_moves OR twin_count > 0
"""

_LATEST_TIMESTAMPS = union_all(
    f"SELECT '{name}' AS table_name, CAST(max({time_column}) AS TIMESTAMP) AS newest_time FROM {relation}"
    for name, relation, time_column in _LOG_TIMESTAMP_COLUMNS
)

CHECK_FRESHNESS = f"""
SELECT *, date_diff('second', newest_time, TIMESTAMP '2025-08-02 06:00:00') AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 172800 THEN 'error'
            WHEN age_seconds > 90000 THEN 'warn' ELSE 'pass' END AS status
FROM ({_LATEST_TIMESTAMPS})
"""

_EXPECTED_TYPES = {
    "player_heartbeats": {
        "VARCHAR": ["session_id", "player_id", "team_id"],
        "TIMESTAMP": ["event_datetime", "created_at"],
        "FLOAT": ["position_x", "position_y", "position_z"],
    },
    "fact_session": {
        "VARCHAR": ["player_id", "session_id", "country"],
        "TIMESTAMP": ["event_datetime"],
        "INTEGER": ["event_length_seconds", "kills", "deaths"],
    },
    "dim_players": {"VARCHAR": ["player_id", "country"]},
}
_EXPECTED_COLUMNS = union_all(
    f"SELECT '{table}' AS table_name, unnest({columns}) AS column_name, '{data_type}' AS promised"
    for table, columns_by_type in _EXPECTED_TYPES.items()
    for data_type, columns in columns_by_type.items()
)
_ACTUAL_COLUMNS = union_all(
    f"SELECT '{table}' AS table_name, column_name, column_type FROM (DESCRIBE {table})"
    for table in _EXPECTED_TYPES
)

CHECK_CONTRACT = f"""
SELECT table_name, column_name,
       CASE WHEN column_type IS NULL THEN 'missing' WHEN promised IS NULL THEN 'extra'
            WHEN starts_with(column_type, promised) THEN 'ok' ELSE 'retyped' END AS status
FROM ({_EXPECTED_COLUMNS}) FULL JOIN ({_ACTUAL_COLUMNS}) USING (table_name, column_name)
"""

CHECK_REFERENCES = (
    f"SELECT * FROM {WEEKLY_REVENUE} ANTI JOIN dim_countries ON country = country_code"
)

CHECK_REVENUE = f"""
WITH sums AS (
    SELECT country, {week_start("event_datetime")} AS year_week,
           sum(coalesce({PRICE}, 0))
               FILTER (WHERE batch_date IS NULL AND home.player_id IS NOT NULL) AS in_mart,
           sum(coalesce({PRICE}, 0)) AS in_logs
    FROM (FROM {PURCHASES} UNION ALL BY NAME FROM {INBOX}) paid
    LEFT JOIN dim_players home ON home.player_id = paid.player_id
    GROUP BY ALL)
SELECT country, year_week, {money("in_mart")} AS mart_revenue, {money("in_logs")} AS raw_revenue,
       if(in_mart IS NULL, 'one_sided', 'differs') AS problem
FROM sums WHERE in_mart IS NULL OR abs(in_mart - in_logs) > 0.01
"""

CHECK_ACTIVITY_HAS_HEARTBEATS = f"""
SELECT player_id, calendar_date, sessions_count FROM {activity(FACTS)} played
WHERE NOT EXISTS (
    FROM {ALL_HEARTBEATS} beat
    WHERE beat.player_id = played.player_id AND CAST(event_datetime AS DATE) = calendar_date)
"""

CHECK_HEARTBEAT_CADENCE = f"""
WITH expected AS (
    SELECT session_id, player_id,
           CAST(sum(if(event_length_seconds > 0, event_length_seconds // 30, 0)) AS BIGINT)
               AS expected_beats
    FROM fact_session WHERE session_id IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL),
actual AS (SELECT session_id, player_id, count(*) AS beats FROM {ALL_HEARTBEATS} GROUP BY ALL)
SELECT session_id, player_id, expected_beats, coalesce(beats, 0) AS actual_beats
FROM expected LEFT JOIN actual USING (session_id, player_id) WHERE expected_beats <> actual_beats
"""

CHECK_CATEGORY_SHARES = f"""
WITH tiers AS ({SPEND_TIERS}),
bands(tier, low, high) AS (
    VALUES ('no_purchase', 0.6, 0.7), ('minnow', 0.2, 0.3), ('whale', 0.03, 0.07))
SELECT tier, count(player_id) AS player_days,
       count(player_id) / nullif(sum(count(player_id)) OVER (), 0) AS share,
       coalesce(share > low AND share < high, false) AS in_band
FROM bands LEFT JOIN tiers USING (tier) GROUP BY tier, low, high
"""

CHECK_MATCH_RULES = f"""
WITH beats AS MATERIALIZED {ALL_HEARTBEATS},
teams AS (SELECT session_id, team_id, count(DISTINCT player_id) AS size FROM beats WHERE team_id NOT NULL GROUP BY ALL),
players AS (
    SELECT session_id, player_id, count(DISTINCT team_id) AS teams FROM beats WHERE player_id NOT NULL GROUP BY ALL),
broken AS (
    SELECT session_id, 'score_balance' AS rule, sum(coalesce(kills, 0)) - sum(coalesce(deaths, 0)) AS observed
    FROM fact_session GROUP BY ALL HAVING observed <> 0
    UNION ALL SELECT session_id, 'team_count', count(*) AS observed FROM teams GROUP BY ALL HAVING observed > 5
    UNION ALL SELECT session_id, 'team_size', max(size) AS observed FROM teams GROUP BY ALL HAVING observed > 2
    UNION ALL SELECT session_id, 'team_imbalance', max(size) - min(size) AS observed
              FROM teams WHERE size > 0 GROUP BY ALL HAVING observed > 0
    UNION ALL SELECT session_id, 'team_switchers', count(*) FROM players WHERE teams > 1 GROUP BY ALL
    UNION ALL SELECT session_id, 'duration', date_diff('second', min(event_datetime), max(event_datetime)) AS observed
              FROM beats GROUP BY ALL HAVING observed > 1800)
SELECT session_id, rule, CAST(observed AS BIGINT) AS observed FROM broken WHERE session_id NOT NULL
"""
