"""Data quality rule suites for each source, staging table and mart."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from playtrace import schemas
from playtrace.functions.geometry import CENTROID, GRID_MAX, GRID_MIN, POSITION
from playtrace.functions.times import parse_time, time_literal
from playtrace.operators.encounters import window_seconds
from playtrace.operators.purchases import CURRENCY, CYCLE_MONTHS
from playtrace.quality.rules import (
    RowRule,
    Rule,
    SizeRule,
    accepted_values,
    billing,
    in_range,
    not_null,
    pattern,
    rule_results,
    unique,
    unique_combination,
)
from playtrace.session import union_all

# Product catalog constraints: allowed types and tiers, SKU format and row count range.
PRODUCT_TYPES = ("BattlePass", "Emote", "Skin")
PRODUCT_TIERS = ("Premium", "Standard")
SKU_PATTERN = r"SKU-\d{4,}"
CATALOG_SIZE = (30, 50)

# Earliest valid telemetry timestamp; anything earlier indicates a clock reset.
LAUNCH_TIME = datetime(2025, 1, 1)

_STREAK = "max_consecutive_days_played"


def filled(schema: StructType, *nullable_columns: str) -> list[RowRule]:
    """Return not-null rules for every schema column except ``nullable_columns``."""
    return not_null(*(name for name in schema.names if name not in nullable_columns))


def positive_duration() -> RowRule:
    """Return a rule requiring each encounter to last at least one second."""
    return RowRule("encounter_end", "positive_duration", window_seconds() > 0)


def streak_within_month() -> RowRule:
    """Return a rule requiring that a streak not exceed the number of days in its month."""
    return RowRule(
        _STREAK,
        "within_month",
        F.col(_STREAK) <= F.dayofmonth(F.last_day("year_month")),
    )


def transaction_accepted_value_rules() -> list[RowRule]:
    """Return accepted-value rules for the categorical transaction columns."""
    return [
        accepted_values("currency", [CURRENCY]),
        accepted_values("is_recurring", [True, False]),
        accepted_values("billing_cycle", [*CYCLE_MONTHS, ""]),
        accepted_values("transaction_type", PRODUCT_TYPES),
    ]


def _transaction_row_rules() -> list[RowRule]:
    not_null_rules = filled(schemas.TRANSACTION_LOG, "billing_cycle")
    return [
        *not_null_rules,
        in_range("purchase_price", 0),
        *transaction_accepted_value_rules(),
    ]


def raw_transaction_rules() -> list[RowRule]:
    """Return all row-level rules for raw transactions, where ``event_datetime`` is still a string."""
    raw_timestamp = F.col("event_datetime")
    return [
        *_transaction_row_rules(),
        pattern("purchase_item", SKU_PATTERN),
        RowRule(
            "event_datetime",
            "pattern",
            raw_timestamp.isNull() | parse_time(raw_timestamp).isNotNull(),
        ),
        billing(),
    ]


def fact_range_rules() -> list[RowRule]:
    """Return rules requiring non-negative session duration, kills and deaths."""
    return [in_range(name, 0) for name in ("event_length_seconds", "kills", "deaths")]


def _product_rules() -> list[Rule]:
    return [
        *filled(
            schemas.PRODUCTS,
            "tier",
            "transaction_type",
            "is_recurring",
            "billing_cycle",
        ),
        unique("product_id"),
        unique("product_sku"),
        RowRule("purchase_price", "in_range", F.col("purchase_price") > 0),
        accepted_values("tier", PRODUCT_TIERS),
        accepted_values("transaction_type", PRODUCT_TYPES),
        accepted_values("is_recurring", [True, False]),
        accepted_values("billing_cycle", CYCLE_MONTHS),
        pattern("product_sku", SKU_PATTERN),
        billing(),
        SizeRule("product_id", *CATALOG_SIZE),
    ]


def _position_rules(schema: StructType, axes: tuple[str, ...]) -> list[Rule]:
    return [
        *not_null(*schema.names, "created_at"),
        in_range("event_datetime", time_literal(LAUNCH_TIME)),
        *(in_range(axis, GRID_MIN, GRID_MAX) for axis in axes),
    ]


def _mart_rules(schema: StructType, *positive: str) -> list[Rule]:
    numeric_columns = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    range_rules = [
        in_range(name, 1 if name in positive else 0) for name in numeric_columns
    ]
    return [*filled(schema, "kill_death_ratio"), *range_rules]


def _streak_rules() -> list[Rule]:
    return [
        *_mart_rules(schemas.PLAYER_STREAKS, _STREAK),
        unique_combination("player_id", "year_month", "country"),
        streak_within_month(),
    ]


# Suites are built lazily because column expressions require an active SparkSession.
SUITES: dict[str, Callable[[], list[Rule]]] = {
    "event_session": lambda: [*filled(schemas.DOCUMENTS), unique("session_id")],
    "event_transaction": lambda: [*_transaction_row_rules(), unique("transaction_id")],
    "fact_session": lambda: [
        *filled(schemas.FACT_LOG, "loaded_at"),
        *fact_range_rules(),
    ],
    "dim_players": lambda: [*not_null("player_id"), unique("player_id")],
    "dim_products": _product_rules,
    "event_heartbeat": partial(_position_rules, schemas.HEARTBEATS, POSITION),
    "stage_centroids": partial(_position_rules, schemas.CENTROIDS, CENTROID),
    "stage_encounters": lambda: [*filled(schemas.ENCOUNTERS), positive_duration()],
    "encounter_summary_daily": partial(
        _mart_rules,
        schemas.ENCOUNTER_SUMMARY,
        "daily_encounter_count",
        "total_encounter_seconds",
    ),
    "session_close_encounters_daily": partial(_mart_rules, schemas.SESSION_ENCOUNTERS),
    "player_activity_daily": partial(_mart_rules, schemas.PLAYER_ACTIVITY),
    "player_stats_lifetime": lambda: [
        *_mart_rules(schemas.PLAYER_STATS),
        unique("player_id"),
    ],
    "player_consecutive_days_monthly": _streak_rules,
    "country_monthly_playtime": partial(_mart_rules, schemas.COUNTRY_PLAYTIME),
    "country_weekly_revenue": partial(_mart_rules, schemas.COUNTRY_REVENUE),
}


def suite_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate each table's suite and return all rule results. A failed rule does not stop the others."""
    return union_all(
        rule_results(df, SUITES[table_name]()).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, df in tables.items()
    )
