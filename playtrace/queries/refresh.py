"""Replay the incremental jobs by splitting the logs on arrival time and loading the deliveries in order."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.functions.numbers import to_cents
from playtrace.functions.times import day_of, time_literal
from playtrace.operators.encounters import TEAM_PAIR_KEY
from playtrace.operators.heartbeats import TEAM_TICK_KEY
from playtrace.operators.runs import aggregate_in_time_buckets
from playtrace.operators.shares import COUNTRY_MARTS
from playtrace.plans import high_water, refresh
from playtrace.plans.ingest import load_sources, append_delivery
from playtrace.plans.scheduled import run_scheduled
from playtrace.queries.warehouse import SECOND_DELIVERY, compute_control_totals
from playtrace.session import checkpoint, materialize, union_all
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse

# Exclusive arrival cutoff for each incremental run. The last two cover all data, so the fourth run has no new rows.
RUN_TIMES = (datetime(2025, 6, 1), SECOND_DELIVERY, datetime.max, datetime.max)
# The scheduled replay simulates late-arriving data by delivering this date's rows last.
DELAYED_DATE = date(2025, 6, 14)

_ARRIVAL_TIME_COLUMNS = {
    "event_session": "created_at",
    "fact_session": "loaded_at",
    "event_transaction": "event_datetime",
}
_DISTINCT_ID_COLUMNS = {
    "event_heartbeat": "session_id",
    "stage_centroids": "session_id",
    "stage_encounters": "session_id",
    "player_activity_daily": "player_id",
}


def _full_outer_join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row per join key from either side, with the columns of both. Null keys match each other."""
    unioned_df = left.unionByName(right, allowMissingColumns=True)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned_df.columns if name not in join_keys
    ]
    return aggregate_in_time_buckets(unioned_df, join_keys, *agg_exprs)


def incremental_warehouse_run(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return row and distinct ID counts for the four incremental tables after each run."""
    warehouse = Warehouse.scratch(spark)
    count_dfs = []
    for run_number, (start, end) in enumerate(
        pairwise([datetime.min, *run_times]), start=1
    ):
        if start < end:
            logs = Logs(spark, folder, arrived_before=end)
            batch_dfs = {
                name: logs.arrived_since(name, start)
                for name in ("event_session", "fact_session")
            }
            append_delivery(warehouse, f"run-{run_number}", batch_dfs)
        refresh.run_incremental(warehouse)
        run_counts_df = union_all(
            warehouse.read(name).agg(
                F.lit(run_number).alias("run_number"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(id_column).alias("distinct_ids"),
            )
            for name, id_column in _DISTINCT_ID_COLUMNS.items()
        )
        count_dfs.append(checkpoint(run_counts_df))
    return union_all(count_dfs)


def scheduled_warehouse_run(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = SECOND_DELIVERY,
    delayed_date: date = DELAYED_DATE,
) -> DataFrame:
    """Return control totals for the ten derived tables after each of three scheduled runs.

    The last run receives the late-arriving rows for ``delayed_date``.
    """
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    load_sources(warehouse, logs, "players")
    source_dfs = {name: logs.read(name) for name in _ARRIVAL_TIME_COLUMNS}

    def assign_run(column: str) -> Column:
        return (
            F.when(day_of(column) == delayed_date, 3)
            .when(F.col(column) < time_literal(cutoff), 1)
            .otherwise(2)
        )

    def run_batch(run_number: int) -> DataFrame:
        batch_dfs = {
            name: source_dfs[name].filter(assign_run(column) == run_number)
            for name, column in _ARRIVAL_TIME_COLUMNS.items()
        }
        append_delivery(warehouse, f"run-{run_number}", batch_dfs)
        run_scheduled(warehouse)
        return checkpoint(compute_control_totals(warehouse).drop("layer")).select(
            F.lit(run_number).alias("run_number"), "*"
        )

    return union_all(map(run_batch, (1, 2, 3)))


def country_totals_after(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    """Return the rows of both country marts, with totals in seconds or cents.

    ``changed_players`` counts the contributing players that ``changes_df`` assigned to the row's country.
    """
    assigned_df = changes_df.filter("change != 'removed'").select(
        "player_id", F.col("new_country").alias("country")
    )

    def get_mart_totals(name: str) -> DataFrame:
        mart_df = warehouse.read(name).toDF("country", "period_start", "total")
        if name == "country_weekly_revenue":
            mart_df = mart_df.withColumn("total", to_cents("total"))
        shares_df = warehouse[COUNTRY_MARTS[name].shares].lookup(
            assigned_df.select("player_id")
        )
        join_keys = ["country", "period_start"]
        counts_df = (
            shares_df.join(assigned_df, "player_id")
            .groupBy(*join_keys)
            .agg(F.count("*").alias("changed_players"))
        )
        return _full_outer_join_null_safe(mart_df, counts_df, join_keys).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(map(get_mart_totals, COUNTRY_MARTS)).fillna({"changed_players": 0})


def refresh_heartbeats(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Count heartbeats per session and player after the first delivery and after applying the second twice."""
    warehouse = Warehouse.scratch(spark)
    key_columns = ["session_id", "player_id"]
    refresh.refresh_heartbeats(warehouse, Logs(spark, folder, cutoff).documents())
    first_run_df = checkpoint(
        warehouse.read("event_heartbeat")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("rows_first_run"))
    )
    for _ in range(2):
        refresh.refresh_heartbeats(
            warehouse, Logs(spark, folder).arrived_since("event_session", cutoff)
        )
    final_df = (
        warehouse.read("event_heartbeat")
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("rows_final"),
            F.min("event_datetime").alias("first_tick"),
            F.max("event_datetime").alias("last_tick"),
        )
    )
    return _full_outer_join_null_safe(first_run_df, final_df, key_columns).fillna(0)


def refresh_centroids(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Return the stored centroids after two deliveries, flagging those that existed after the first."""
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    first_batch_df = Logs(spark, folder, cutoff).heartbeats()
    refresh.refresh_centroids(warehouse, first_batch_df, first_batch_df)
    first_run_df = materialize(
        warehouse.read("stage_centroids").select(
            *TEAM_TICK_KEY, F.lit(True).alias("in_first_run")
        )
    )
    second_batch_df = logs.arrived_since("player_heartbeats", cutoff)
    refresh.refresh_centroids(
        warehouse,
        logs.read_around("player_heartbeats", second_batch_df),
        second_batch_df,
    )
    final_df = warehouse.read("stage_centroids").drop("created_at")
    return _full_outer_join_null_safe(final_df, first_run_df, TEAM_TICK_KEY).fillna(
        False
    )


def refresh_encounters(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Return each encounter window's stored end time after the first and second deliveries."""
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)

    def apply_batch(heartbeats_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        refresh.refresh_centroids(warehouse, heartbeats_df, batch_df)
        refresh.refresh_encounters(warehouse, batch_df)
        return warehouse.read("stage_encounters")

    first_batch_df = Logs(spark, folder, cutoff).heartbeats()
    first_run_df = materialize(
        apply_batch(first_batch_df, first_batch_df).withColumnRenamed(
            "encounter_end", "previous_end"
        )
    )
    second_batch_df = logs.arrived_since("player_heartbeats", cutoff)
    final_df = apply_batch(
        logs.read_around("player_heartbeats", second_batch_df), second_batch_df
    )
    return _full_outer_join_null_safe(
        first_run_df, final_df, [*TEAM_PAIR_KEY, "encounter_start"]
    )


def refresh_player_activity(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Return the daily activity mart after two deliveries, with each row's session count after the first."""
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    mart = warehouse["player_activity_daily"]
    join_keys = ["player_id", "calendar_date"]
    first_batch_df = Logs(spark, folder, cutoff).facts()
    refresh.refresh_player_activity(warehouse, first_batch_df, first_batch_df)
    first_run_df = checkpoint(
        mart.read().select(
            *join_keys, F.col("sessions_count").alias("previous_sessions_count")
        )
    )
    refresh.refresh_player_activity(
        warehouse, logs.facts(), logs.arrived_since("fact_session", cutoff)
    )
    return _full_outer_join_null_safe(mart.read(), first_run_df, join_keys).fillna(
        {"previous_sessions_count": 0}
    )


def refresh_heartbeats_high_water(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Return the stored heartbeats after loading two deliveries with a high-water mark refresh."""
    warehouse = Warehouse.scratch(spark)
    for arrived_before in (cutoff, None):
        high_water.refresh_heartbeats(
            warehouse, Logs(spark, folder, arrived_before).documents()
        )
    return warehouse.read("event_heartbeat_high_water").drop("created_at")


def refresh_centroids_high_water(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Return the stored centroids after loading two deliveries with a high-water mark refresh."""
    warehouse = Warehouse.scratch(spark)
    for arrived_before in (cutoff, None):
        high_water.refresh_centroids(
            warehouse, Logs(spark, folder, arrived_before).heartbeats()
        )
    return warehouse.read("stage_centroids").drop("created_at")


def refresh_player_activity_high_water(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Return the daily activity mart after loading two deliveries with a high-water mark refresh."""
    warehouse = Warehouse.scratch(spark)
    for arrived_before in (cutoff, None):
        high_water.refresh_player_activity(
            warehouse, Logs(spark, folder, arrived_before).facts()
        )
    return warehouse.read("player_activity_daily")
