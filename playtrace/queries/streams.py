"""Run each streaming job to completion in a scratch warehouse and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.session import union_all
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming import documents, marts, positions, stays


def stream_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heartbeats from all streamed session documents, each with its ``document_id``."""
    warehouse = Warehouse.scratch(spark)
    document_stream = Logs(spark, folder).stream("event_session")
    documents.stream_heartbeats(warehouse, document_stream).awaitTermination()
    return warehouse.read("live_heartbeats").select(
        "document_id", *schemas.HEARTBEATS.names
    )


def stream_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centroids of all on-time heartbeats, including the most recent ones."""
    warehouse = Warehouse.scratch(spark)
    heartbeat_stream = Logs(spark, folder).stream("player_heartbeats")
    positions.stream_centroids(warehouse, heartbeat_stream).awaitTermination()
    return warehouse.read("live_centroids")


def stream_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strict encounter windows for all on-time heartbeats, including the most recent ones."""
    warehouse = Warehouse.scratch(spark)
    heartbeat_stream = Logs(spark, folder).stream("player_heartbeats")
    positions.stream_encounters(warehouse, heartbeat_stream).awaitTermination()
    return positions.current_encounters(warehouse)


def stream_settled_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the finalized and open centroids from both live feeds.

    Finalized centroids are written once and flagged as ``settled``.
    """
    warehouse = Warehouse.scratch(spark)
    positions.stream_settled_centroids(
        warehouse, Logs(spark, folder).live_stream()
    ).awaitTermination()
    centroids_by_status = {
        True: warehouse.read("settled_centroids"),
        False: positions.open_centroids(warehouse),
    }
    return union_all(
        df.select(
            *schemas.CENTROIDS.names,
            "heartbeat_count",
            F.lit(is_settled).alias("settled")
        )
        for is_settled, df in centroids_by_status.items()
    )


def stream_festival_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``stream_encounters`` on the festival feed, which has large sessions and clocks skewed years ahead."""
    warehouse = Warehouse.scratch(spark)
    positions.stream_encounters(
        warehouse, Logs(spark, folder).stream("festival_heartbeats")
    ).awaitTermination()
    return positions.current_encounters(warehouse)


def stream_player_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stays (a player's continuous presence in a session) from both live feeds, including open ones."""
    warehouse = Warehouse.scratch(spark)
    stays.stream_player_stays(
        warehouse, Logs(spark, folder).live_stream()
    ).awaitTermination()
    return stays.current_stays(warehouse)


def stream_player_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily activity mart built from all streamed session-end events."""
    warehouse = Warehouse.scratch(spark)
    fact_stream = Logs(spark, folder).stream("fact_session")
    marts.stream_player_activity(warehouse, fact_stream).awaitTermination()
    return warehouse.read("live_player_activity")


def stream_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly revenue per country, deduplicating across the stored purchases and the transaction inbox."""
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    marts.stream_weekly_revenue(
        warehouse, logs.purchase_stream(), logs.players
    ).awaitTermination()
    return warehouse.read("live_weekly_revenue")
