"""Incremental refresh of the two country marts for new log rows and added, removed or relocated players.

Each mart is backed by two tables. The *shares* table holds partial aggregates per player and period,
including unregistered players. It depends only on the log and is bucketed by player. The *totals*
table sums the shares by home country, with counts that determine when to delete a row or set its
amount to null. When a player changes, their shares are retracted from the old country and added to
the new one, so historical facts and transactions are never rescanned.

Every write records the log and player table positions it reflects as its change ID. This makes the
refresh idempotent, so it is safe to rerun after a failure at any step.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.operators.players import country_change_deltas
from playtrace.operators.shares import (
    COUNTRY_MARTS,
    SHARE_KEY,
    sum_shares,
    apply_weight,
)
from playtrace.plans.build import build_shares
from playtrace.plans.players import (
    changes_since,
    recover_pending_snapshot,
    store_snapshot,
)
from playtrace.plans.refresh import refresh_or_rebuild
from playtrace.session import intermediate_tables, materialized, run_concurrently
from playtrace.sources.warehouse import Warehouse


def apply_player_snapshot(warehouse: Warehouse, snapshot: DataFrame) -> DataFrame:
    """Replace ``dim_players`` with a snapshot, refresh both marts, and return added, removed or relocated players."""
    player_changes = store_snapshot(warehouse, snapshot)
    refresh_country_marts(warehouse)
    return player_changes


def refresh_country_marts(warehouse: Warehouse) -> None:
    """Refresh both country marts to match a full rebuild from the stored logs and players."""
    recover_pending_snapshot(warehouse)
    run_concurrently(
        warehouse.spark,
        *(partial(_refresh_country_mart, warehouse, name) for name in COUNTRY_MARTS),
    )


def _refresh_country_mart(warehouse: Warehouse, name: str) -> None:
    mart = COUNTRY_MARTS[name]
    position = warehouse.position(mart.log, "dim_players")
    if warehouse[name].changes() == [position] or not warehouse[mart.log].was_begun():
        return
    rebuild_shares = partial(build_shares, warehouse, name)
    merge_shares = partial(_add_to_shares, warehouse, name)
    refresh_or_rebuild(
        warehouse, mart.shares, mart.log, rebuild=rebuild_shares, fold=merge_shares
    )
    if warehouse[mart.totals].changes() != [position]:
        _update_totals(warehouse, name, position)
    warehouse[name].replace(mart.publish(warehouse.read(mart.totals)), position)


def _add_to_shares(warehouse: Warehouse, name: str, done: int, change: str) -> None:
    mart = COUNTRY_MARTS[name]
    shares = warehouse[mart.shares]
    with materialized(
        mart.shares_of(warehouse[mart.log].read_after(done))
    ) as new_shares:
        combined_shares = new_shares.unionByName(
            shares.lookup(new_shares.select(*SHARE_KEY))
        )
        shares.upsert(
            sum_shares(combined_shares, "player_id"), SHARE_KEY, change=change
        )


def _update_totals(warehouse: Warehouse, name: str, position: str) -> None:
    mart = COUNTRY_MARTS[name]
    players = warehouse.read("dim_players")
    log, shares, totals = (
        warehouse[table] for table in (mart.log, mart.shares, mart.totals)
    )
    players_checkpoint = "".join(totals.changes()).partition("+")[0]
    player_changes = changes_since(warehouse, players_checkpoint)
    log_offset = totals.changes_followed(f"{players_checkpoint}+{log.position()}")
    if player_changes is None or log_offset is None:
        totals.replace(
            sum_shares(shares.read().join(players, "player_id"), "country"), position
        )
        return
    with intermediate_tables() as persist:
        new_shares = persist(mart.shares_of(log.read_after(log_offset)))
        country_deltas = persist(country_change_deltas(player_changes))
        # Subtract the new shares: they are already in the shares table but were never counted under the old country.
        previous_shares = shares.lookup(country_deltas.select("player_id")).unionByName(
            apply_weight(new_shares, F.lit(-1))
        )
        reassigned_shares = apply_weight(
            previous_shares.join(country_deltas, "player_id"), F.col("weight")
        ).drop("weight")
        adjustments = reassigned_shares.unionByName(
            new_shares.join(players, "player_id")
        ).drop("player_id")
        totals.replace(
            sum_shares(totals.read().unionByName(adjustments), "country"), position
        )
