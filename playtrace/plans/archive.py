"""Ingestion of the live heartbeat feed and archival of old months from the table that analysts query."""

from datetime import date

from playtrace.plans.intake import IntakeResult, ingest_files
from playtrace.session import create_empty_df
from playtrace.sources.logs import Logs
from playtrace.sources.tables import NULL_PERIOD
from playtrace.sources.warehouse import Warehouse


def ingest_heartbeat_feed(warehouse: Warehouse, logs: Logs) -> IntakeResult:
    """Append new, valid files from the live feed to ``player_heartbeats``, regardless of event time.

    Previously ingested files are skipped, so archived rows are not reloaded.
    """
    return ingest_files(warehouse, "player_heartbeats", logs.path("player_heartbeats"))


def archive_heartbeats(warehouse: Warehouse, first_retained_month: date) -> None:
    """Move all months before ``first_retained_month`` from ``player_heartbeats`` to ``archived_heartbeats``.

    Rows with a null timestamp are retained. Only the affected partitions are read or written. They are
    copied and then truncated under the same batch ID, so a retry can detect an incomplete move.
    """
    live_table = warehouse["player_heartbeats"]
    archive_table = warehouse["archived_heartbeats"]
    for batch_id in archive_table.changes()[-1:]:
        if not live_table.has_applied(batch_id):
            archived_rows = archive_table.read_batch(batch_id)
            partitions = live_table.periods_of(archived_rows)
            live_table.rewrite(
                partitions,
                live_table.read(partitions).exceptAll(archived_rows),
                batch_id,
            )

    cutoff = live_table.period_of(first_retained_month.replace(day=1))
    partitions = [
        partition
        for partition in live_table.periods()
        if NULL_PERIOD < partition < cutoff
    ]
    rows_to_archive = live_table.read(partitions)
    if rows_to_archive.isEmpty():
        return
    batch_id = archive_table.next_batch()
    archive_table.append(rows_to_archive, batch_id)
    live_table.rewrite(
        partitions, create_empty_df(warehouse.spark, live_table.spec.schema), batch_id
    )
