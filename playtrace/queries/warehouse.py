"""Run each full build in a scratch warehouse and return its output."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.functions.numbers import to_cents
from playtrace.operators import heartbeats, marts
from playtrace.operators.encounters import encounter_windows
from playtrace.plans import build
from playtrace.plans.ingest import load_sources
from playtrace.session import checkpoint, materialize, union_all
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse

# Arrival cutoff for replays: earlier rows form the first delivery, and the rest form the second.
SECOND_DELIVERY = datetime(2025, 7, 7, 18)

_BUILT_TABLES = (*build.STAGE_TABLES, *build.MARTS)

COUNTRY_SCORECARD = """
WITH per_player AS (
    SELECT player_id, count(DISTINCT signon_date) AS signon_days,
           0 AS heartbeats, 0 AS sessions, 0 AS premium_purchases
    FROM event_signons GROUP BY player_id
    UNION ALL
    SELECT player_id, 0, count(*), 0, 0 FROM event_heartbeat GROUP BY player_id
    UNION ALL
    SELECT player_id, 0, 0, sum(sessions_count), 0 FROM player_activity_daily GROUP BY player_id
    UNION ALL
    SELECT player_id, 0, 0, 0, count(*) FROM event_transaction
    WHERE purchase_item IN (SELECT product_sku FROM dim_products WHERE tier = 'Premium')
    GROUP BY player_id
)
SELECT country,
       count(DISTINCT player_id) AS players,
       CAST(sum(signon_days) AS BIGINT) AS signon_days,
       CAST(sum(heartbeats) AS BIGINT) AS uploaded_heartbeats,
       CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(premium_purchases) AS BIGINT) AS premium_purchases
FROM per_player JOIN dim_players USING (player_id)
GROUP BY country
"""


def _build_control_total_expr(table: str) -> Column:
    if table in build.STAGE_TABLES:
        return F.count_distinct("session_id")
    measures = {
        "encounter_summary_daily": "total_encounter_seconds",
        "session_close_encounters_daily": "total_encounter_seconds",
        "player_activity_daily": "total_play_time_seconds",
        "country_monthly_playtime": "total_play_time_seconds",
        "player_stats_lifetime": "total_kills",
        "player_consecutive_days_monthly": "max_consecutive_days_played",
        "country_weekly_revenue": to_cents("total_revenue"),
    }
    return F.zeroifnull(F.sum(measures[table]))


def flatten_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the session documents into the heartbeat table and return its rows."""
    warehouse = Warehouse.scratch(spark)
    build.build_heartbeats(warehouse, Logs(spark, folder).documents())
    return warehouse.read("event_heartbeat").select(*schemas.HEARTBEATS.names)


def session_close_encounters_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the mart of encounters per session and day directly from the session documents."""
    warehouse = Warehouse.scratch(spark)
    with build.unpacked(Logs(spark, folder).documents()) as (
        heartbeats_df,
        malformed_df,
    ):
        warehouse["malformed_documents"].replace(malformed_df)
        centroids_df = materialize(heartbeats.team_centroids(heartbeats_df))
    summary_df = marts.encounter_summary_daily(encounter_windows(centroids_df))
    build.rebuild_mart(
        warehouse, "session_close_encounters_daily", encounter_summary_daily=summary_df
    )
    return warehouse.read("session_close_encounters_daily")


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ten derived tables and return their row counts and control totals for reconciliation."""
    warehouse = Warehouse.scratch(spark)
    build.build_warehouse(warehouse, sources=Logs(spark, folder))
    return compute_control_totals(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the layer, row count and control total for each of the ten derived tables.

    The control total is the distinct session count for staging tables and the sum of the main measure for marts.
    """
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(warehouse[name].spec.layer).alias("layer"),
            F.count("*").alias("row_count"),
            _build_control_total_expr(name).alias("control_total"),
        )
        for name in _BUILT_TABLES
    )


def rebuild_warehouse_layer(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Build from the first delivery, then rebuild the mart and staging layers from the full logs.

    Return each table's row count after each step.
    """
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    steps = {
        "rows_at_first": ("all", Logs(spark, folder, arrived_before=cutoff)),
        "rows_after_mart": ("mart", logs),
        "rows_after_stage": ("stage", logs),
    }
    count_dfs = []
    for step, (layer, sources) in steps.items():
        build.build_warehouse(warehouse, layer, sources)
        count_dfs.append(
            checkpoint(warehouse.row_counts(_BUILT_TABLES)).withColumn(
                "step", F.lit(step)
            )
        )
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .pivot("step", list(steps))
        .sum("row_count")
    )


def adhoc_warehouse_sql(
    spark: SparkSession, folder: str, sql: str = COUNTRY_SCORECARD
) -> DataFrame:
    """Load and build the warehouse, then run ``sql`` against it. The default query spans all layers.

    The warehouse is partitioned by day, so filtering on a mart's date column enables partition pruning.
    """
    warehouse = Warehouse.scratch(spark, "day")
    load_sources(warehouse, Logs(spark, folder))
    build.build_warehouse(warehouse)
    return warehouse.sql(sql)
