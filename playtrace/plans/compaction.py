"""Compaction of the batch directories that accumulate in the raw logs, without downstream rebuilds.

A derived table checkpoints its source's position with each write, and treats a rewritten source as
a new one. Compaction does not change any rows, so the checkpoint of each up-to-date table is advanced
to the new position. A table left with a stale checkpoint, because it was behind or the job was
interrupted, is fully rebuilt on the next run. That takes longer but loses no data.
"""

from collections.abc import Callable
from functools import partial

from playtrace.sources.tables import StoredTable
from playtrace.sources.warehouse import TABLES, Warehouse

# In dependency order: each source precedes the tables derived from it.
COMPACTED_LOGS = (
    "event_session",
    "event_heartbeat",
    "event_signons",
    "event_transaction",
    "fact_session",
)

_DERIVED = tuple(
    name for name, spec in TABLES.items() if spec.layer in ("stage", "index", "mart")
)


def compact_logs(warehouse: Warehouse) -> None:
    """Compact each log's batches and ledger. Call this after a scheduled run, with no concurrent writers."""
    for name in COMPACTED_LOGS:
        _write_preserving_checkpoints(
            warehouse, warehouse[name], warehouse[name].compact
        )


def _write_preserving_checkpoints(
    warehouse: Warehouse, source: StoredTable, write_fn: Callable[[], object]
) -> None:
    """Run a write that leaves the source's rows unchanged, then propagate its new position downstream."""
    old_position = source.position()
    write_fn()
    if (new_position := source.position()) == old_position:
        return
    for table in map(warehouse.__getitem__, _DERIVED):
        source_positions = "".join(table.changes()[-1:]).split("+")
        if old_position in source_positions:
            change = "+".join(
                new_position if position == old_position else position
                for position in source_positions
            )
            # Tables with two sources have one row per country and period, and are always fully overwritten.
            write_table, rows = (
                (table.replace, table.read())
                if len(source_positions) > 1
                else (table.append, table.read([]))
            )
            _write_preserving_checkpoints(
                warehouse, table, partial(write_table, rows, change)
            )
