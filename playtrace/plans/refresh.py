"""Incremental refresh that always produces the same result as a full build.

Each step finds the keys affected by new rows and recomputes only those keys from all their rows,
old and new. Steps are therefore idempotent and tolerate late, overlapping and duplicate data.

New rows are identified by batch, never by timestamp. Every write is tagged with its source's
position, which serves as the target table's checkpoint. A table without a usable checkpoint,
because it does not exist or its source was overwritten, is rebuilt in full.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.times import day_of
from playtrace.operators.encounters import TEAM_PAIR_KEY, TICK_KEY, encounter_windows
from playtrace.operators.keys import with_keys, without_keys
from playtrace.operators.marts import player_activity_daily
from playtrace.operators.runs import with_ticks
from playtrace.plans import build
from playtrace.session import intermediate_tables, run_concurrently
from playtrace.sources.warehouse import Warehouse

_TEAM_KEY = ("session_id", "team_id")
_PLAYER_DAY_KEY = ("player_id", "calendar_date")


def refresh_heartbeats(
    warehouse: Warehouse, documents: DataFrame, now: datetime | None = None
) -> None:
    """Append the heartbeats of documents not yet loaded into ``event_heartbeat``."""
    heartbeats = warehouse["event_heartbeat"]
    if heartbeats.exists():
        # Predicate pushdown skips Parquet files that contain only older documents.
        min_document_date = documents.agg(F.min(day_of("created_at"))).first()[0]
        recent_heartbeats = heartbeats.read().filter(
            F.col("document_date") >= min_document_date
        )
        documents = without_keys(
            documents,
            recent_heartbeats.select(F.col("document_id").alias("session_id")),
            nulls_match=False,
        )
    _append_heartbeats(warehouse, documents, None, now)


def _append_heartbeats(
    warehouse: Warehouse, documents: DataFrame, change: str | None, now: datetime | None
) -> None:
    quarantine_table = warehouse["malformed_documents"]
    with build.unpacked(documents, now) as (heartbeats, malformed):
        quarantine_table.append(
            without_keys(
                malformed,
                quarantine_table.read().select("session_id"),
                nulls_match=False,
            )
        )
        warehouse["event_heartbeat"].append(heartbeats, change)


def refresh_centroids(
    warehouse: Warehouse,
    heartbeats: DataFrame,
    new_heartbeats: DataFrame,
    now: datetime | None = None,
    change: str | None = None,
) -> None:
    """Recompute the centroids affected by ``new_heartbeats``. ``heartbeats`` must include the new rows."""
    table = warehouse["stage_centroids"]
    key_columns = [*TICK_KEY, "team_id"]
    if not table.exists():
        build.replace_centroids(warehouse, heartbeats, now, change)
        return
    affected_heartbeats = with_ticks(heartbeats, new_heartbeats.select(*key_columns))
    table.upsert(
        build.centroid_rows(affected_heartbeats, now), key_columns, change=change
    )


def refresh_encounters(
    warehouse: Warehouse, new_heartbeats: DataFrame, change: str | None = None
) -> None:
    """Recompute the encounter windows that new heartbeats may affect. Refresh centroids first.

    A team's timeline can change only if it is present at a tick with a new heartbeat. All windows
    between such teams are replaced, which also deletes obsolete windows. Other teams in a long-running
    session are unaffected. A session can resume at any time, so the ``team_periods`` index is used
    to find the partitions containing those teams' ticks, and all other partitions are pruned.
    """
    centroids, encounters, index = (
        warehouse[name]
        for name in ("stage_centroids", "stage_encounters", "team_periods")
    )
    if not encounters.exists() or not index.exists():
        build.build_encounters(warehouse, change)
        return

    ticks = new_heartbeats.select(*TICK_KEY).dropna()
    new_periods = centroids.periods_of(ticks)
    affected_centroids = with_ticks(
        centroids.read(new_periods), ticks, nulls_match=False
    )
    with intermediate_tables() as materialize:
        index_entries = materialize(build.team_periods(warehouse, affected_centroids))
        teams = index_entries.select(*_TEAM_KEY)
        existing_entries = materialize(index.lookup(teams, nulls_match=False))
        new_entries = without_keys(
            index_entries.select("*", index.period()),
            existing_entries.select(*_TEAM_KEY, index.period()),
        )
        index.append(materialize(new_entries.drop("period")))

        # A window starts at one of its teams' ticks, so it is stored in the same partition as that tick.
        periods = {*new_periods, *index.periods_of(existing_entries)}
        centroid_history = materialize(
            with_keys(centroids.read(periods), teams, nulls_match=False)
        )
        windows = encounter_windows(centroid_history)
        encounters.upsert(
            windows,
            TEAM_PAIR_KEY,
            nulls_match=False,
            change=change,
            among=encounters.read(periods),
        )


def refresh_player_activity(
    warehouse: Warehouse,
    facts: DataFrame,
    new_facts: DataFrame,
    change: str | None = None,
) -> None:
    """Recompute the player-days affected by ``new_facts``. ``facts`` must include the new rows."""
    table = warehouse["player_activity_daily"]
    if table.exists():
        day = day_of("event_datetime").alias("calendar_date")
        facts = with_keys(facts.select("*", day), new_facts.select("player_id", day))
    table.upsert(player_activity_daily(facts), _PLAYER_DAY_KEY, change=change)


def refresh_or_rebuild(
    warehouse: Warehouse,
    name: str,
    *sources: str,
    rebuild: Callable[[], None],
    fold: Callable[[int, str], None]
) -> None:
    """Refresh a table from its first source, incrementally with ``fold`` if possible, otherwise with ``rebuild``.

    ``fold`` receives the number of source changes already applied and the change id for its write.
    Any change to the other sources triggers a rebuild. Does nothing if the first source has never
    been written to.
    """
    position = warehouse.position(*sources)
    if (
        warehouse[name].changes()[-1:] == [position]
        or not warehouse[sources[0]].was_begun()
    ):
        return
    offset = warehouse[name].changes_followed(position)
    if offset:
        fold(offset, position)
    else:
        rebuild()


def refresh_staging(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Refresh heartbeats, centroids and encounters from the ingested session documents."""
    documents = warehouse["event_session"]
    heartbeats = warehouse["event_heartbeat"]

    def update_heartbeats(offset: int, change: str) -> None:
        _append_heartbeats(warehouse, documents.read_after(offset), change, now)

    def update_centroids(offset: int, change: str) -> None:
        new_heartbeats = heartbeats.read_after(offset)
        refresh_centroids(
            warehouse,
            warehouse.read_around("event_heartbeat", new_heartbeats),
            new_heartbeats,
            now,
            change,
        )

    def update_encounters(offset: int, change: str) -> None:
        refresh_encounters(warehouse, heartbeats.read_after(offset), change)

    for name, source, rebuild, update in [
        (
            "event_heartbeat",
            "event_session",
            partial(build.build_heartbeats, now=now),
            update_heartbeats,
        ),
        (
            "stage_centroids",
            "event_heartbeat",
            partial(build.build_centroids, now=now),
            update_centroids,
        ),
        (
            "stage_encounters",
            "event_heartbeat",
            build.build_encounters,
            update_encounters,
        ),
    ]:
        refresh_or_rebuild(
            warehouse, name, source, rebuild=partial(rebuild, warehouse), fold=update
        )


def refresh_daily_activity(warehouse: Warehouse) -> None:
    """Refresh ``player_activity_daily`` from ``fact_session``."""

    def update_activity(offset: int, change: str) -> None:
        new_facts = warehouse["fact_session"].read_after(offset)
        refresh_player_activity(
            warehouse,
            warehouse.read_around("fact_session", new_facts),
            new_facts,
            change,
        )

    name = "player_activity_daily"
    refresh_or_rebuild(
        warehouse,
        name,
        "fact_session",
        rebuild=partial(build.rebuild_mart, warehouse, name),
        fold=update_activity,
    )


def run_incremental(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Apply the raw tables' new batches to the three staging tables and ``player_activity_daily``."""
    run_concurrently(
        warehouse.spark,
        partial(refresh_staging, warehouse, now),
        partial(refresh_daily_activity, warehouse),
    )
