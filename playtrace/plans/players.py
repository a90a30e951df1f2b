"""Load full snapshots of the player table and record their differences in a change log.

The change log is written before the table, and each batch is identified by the table's positions
before and after it. A load interrupted between the two writes is recovered from the logged changes.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.operators.players import player_changes, apply_player_changes
from playtrace.session import intermediate_tables
from playtrace.sources.tables import MutableTable
from playtrace.sources.warehouse import Warehouse

_TRANSITION_SEPARATOR = "~"


def store_snapshot(
    warehouse: Warehouse, snapshot: DataFrame, ledger_entries: DataFrame | None = None
) -> DataFrame:
    """Overwrite ``dim_players`` with a snapshot and return the rows appended to ``player_changes``.

    A snapshot with a schema mismatch or a null or duplicate id is rejected before anything is
    written. A snapshot identical to the current table is a no-op, unless ``ledger_entries`` for new
    source files are given, in which case they are committed with it.
    """
    players = warehouse["dim_players"]
    change_log = warehouse["player_changes"]
    players.require_fit(snapshot)
    with intermediate_tables() as materialize:
        # The change log and the table must be written from the same rows, even if the source changes.
        snapshot = materialize(snapshot)
        recover_pending_snapshot(warehouse)
        snapshot_version = F.lit(players.version() + 1).cast("long").alias("snapshot")
        transition_id = _next_transition_id(players)
        changes = materialize(
            player_changes(players.read(), snapshot).select(snapshot_version, "*")
        )
        if players.exists() and ledger_entries is None and changes.isEmpty():
            return change_log.read([])
        change_log.append(changes, transition_id)
        players.replace(snapshot, files=ledger_entries)
    return change_log.read_batch(transition_id)


def recover_pending_snapshot(warehouse: Warehouse) -> None:
    """Apply any snapshot changes that were logged but not committed to ``dim_players``."""
    players = warehouse["dim_players"]
    change_log = warehouse["player_changes"]
    if change_log.has_applied(transition_id := _next_transition_id(players)):
        players.replace(
            apply_player_changes(players.read(), change_log.read_batch(transition_id))
        )


def changes_since(warehouse: Warehouse, position: str) -> DataFrame | None:
    """Return the changes to ``dim_players`` between ``position`` and its current position.

    Returns ``None`` if the change log has a gap because a write to the table bypassed it.
    """
    change_log = warehouse["player_changes"]
    transitions = [
        transition_id.split(_TRANSITION_SEPARATOR)
        for transition_id in change_log.changes()
    ]
    offset = next(
        (
            index
            for index, transition in enumerate(transitions)
            if transition[0] == position
        ),
        len(transitions),
    )
    chain = [[position], *transitions[offset:], [warehouse["dim_players"].position()]]
    return (
        change_log.read_after(offset)
        if all(previous[-1] == current[0] for previous, current in pairwise(chain))
        else None
    )


def _next_transition_id(players: MutableTable) -> str:
    return players.position() + _TRANSITION_SEPARATOR + players.position_if_replaced()
