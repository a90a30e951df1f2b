"""Incremental refresh by high-water mark, for parity with pipelines that use this strategy.

Each step processes only data later than the maximum stored event time. This is cheap, but permanently
drops late-arriving and overlapping data; prefer ``playtrace.plans.refresh``. A table with no
high-water mark yet is built in full.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.documents import raw_envelope
from playtrace.functions.times import day_of, load_time, parse_time, time_literal
from playtrace.operators.heartbeats import TEAM_TICK_KEY, flatten_heartbeats
from playtrace.operators.marts import player_activity_daily
from playtrace.plans.build import centroid_rows, replace_centroids
from playtrace.sources.warehouse import Warehouse


def refresh_heartbeats(
    warehouse: Warehouse, documents: DataFrame, now: datetime | None = None
) -> None:
    """Upsert heartbeats from documents whose ``endTime`` is after the high-water mark.

    New rows replace all stored rows with the same session and timestamp, regardless of player. Because
    rows are replaced, the target is ``event_heartbeat_high_water`` rather than the append-only table.
    """
    table = warehouse["event_heartbeat_high_water"]
    high_water_mark = table.newest()
    if high_water_mark is None:
        table.replace(
            flatten_heartbeats(documents).withColumn("created_at", load_time(now))
        )
        return
    # Check the envelope inside an array so that each document is parsed only once.
    is_new_document = F.exists(
        F.array(raw_envelope(F.col("raw_response"))),
        lambda envelope: parse_time(envelope["endTime"])
        > time_literal(high_water_mark),
    )
    new_heartbeats = flatten_heartbeats(documents.filter(is_new_document))
    merge_key = ["session_id", "event_datetime"]
    table.upsert(
        new_heartbeats.withColumn("created_at", load_time(now)),
        merge_key,
        nulls_match=False,
    )


def refresh_centroids(
    warehouse: Warehouse, heartbeats: DataFrame, now: datetime | None = None
) -> None:
    """Upsert centroids for ticks after the high-water mark, which is global across sessions."""
    table = warehouse["stage_centroids"]
    high_water_mark = table.newest()
    if high_water_mark is None:
        replace_centroids(warehouse, heartbeats, now)
        return
    new_heartbeats = heartbeats.filter(
        F.col("event_datetime") > time_literal(high_water_mark)
    )
    table.upsert(centroid_rows(new_heartbeats, now), TEAM_TICK_KEY)


def refresh_player_activity(warehouse: Warehouse, facts: DataFrame) -> None:
    """Upsert daily activity for dates after the high-water mark, which is global across players."""
    table = warehouse["player_activity_daily"]
    high_water_mark = table.newest()
    if high_water_mark is None:
        table.replace(player_activity_daily(facts))
        return
    new_facts = facts.filter(day_of("event_datetime") > high_water_mark)
    table.upsert(player_activity_daily(new_facts), ["player_id", "calendar_date"])
