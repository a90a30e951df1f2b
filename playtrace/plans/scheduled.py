"""Entry point for scheduled runs: ingest new files and refresh all ten derived tables."""

from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from playtrace.functions.times import month_of
from playtrace.operators import marts
from playtrace.operators.keys import with_keys
from playtrace.plans.build import ENCOUNTER_MARTS, MARTS, rebuild_mart
from playtrace.plans.countries import refresh_country_marts
from playtrace.plans.ingest import ingest_new_files
from playtrace.plans.refresh import (
    refresh_or_rebuild,
    refresh_daily_activity,
    refresh_staging,
)
from playtrace.quality.reconciliation import check_freshness
from playtrace.session import materialized, run_concurrently
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse


class RunReport(NamedTuple):
    """The latest transaction's timestamp, age and freshness status.

    ``status`` is ``pass``, ``warn`` after 25 hours or ``error`` after two days. ``refused`` counts
    the currently rejected source files; the tables' ledgers record the reasons.
    """

    newest_time: datetime | None
    age_seconds: int | None
    status: str
    refused: int


def run_scheduled(
    warehouse: Warehouse, logs: Logs | None = None, now: datetime | None = None
) -> RunReport:
    """Ingest new files from ``logs``, if given, and refresh every table to match a full build.

    A run with no new data writes nothing, and an interrupted run is safe to retry.
    Reports transaction freshness as of ``now``, which defaults to the current time. Stale
    transactions and rejected files do not block the refresh.
    """
    now = now or datetime.now(UTC)
    rejected_count = 0 if logs is None else ingest_new_files(warehouse, logs)

    def refresh_mart(name: str) -> None:
        rebuild = partial(rebuild_mart, warehouse, name)
        update = partial(_INCREMENTAL_UPDATERS[name], warehouse, name)
        refresh_or_rebuild(
            warehouse, name, *MARTS[name][1:], rebuild=rebuild, fold=update
        )

    def refresh_encounter_pipeline() -> None:
        refresh_staging(warehouse, now)
        for name in ENCOUNTER_MARTS:
            refresh_mart(name)

    other_tasks = [
        partial(refresh_mart, name)
        for name in _INCREMENTAL_UPDATERS
        if name not in ENCOUNTER_MARTS
    ]
    other_tasks += [
        partial(refresh_daily_activity, warehouse),
        partial(refresh_country_marts, warehouse),
    ]
    run_concurrently(warehouse.spark, refresh_encounter_pipeline, *other_tasks)
    freshness = check_freshness(
        warehouse["event_transaction"].read_newest(), "event_datetime", now
    ).first()
    return RunReport(*freshness, rejected_count)


def _recompute_changed_days(
    warehouse: Warehouse, name: str, done: int, change: str
) -> None:
    """Re-aggregate the days with inserted, updated or deleted source rows."""
    operator, source_name = MARTS[name]
    mart = warehouse[name]
    source = warehouse[source_name]
    changed_periods = source.periods_changed_after(done)
    daily_aggregates = operator(
        source.read(source.periods_around(changed_periods, "day"))
    )
    mart.rewrite(mart.first_periods(changed_periods, "day"), daily_aggregates, change)


def _recompute_player_months(
    warehouse: Warehouse, name: str, done: int, change: str
) -> None:
    """Recompute each affected player-month in full, since a late-arriving day can merge two streaks."""
    facts = warehouse["fact_session"]
    month = month_of("event_datetime").alias("year_month")
    new_facts = facts.read_after(done)
    month_facts = facts.read(facts.periods_around(facts.periods_of(new_facts), "month"))
    affected_facts = with_keys(
        month_facts.select("*", month), new_facts.select("player_id", month)
    )
    warehouse[name].upsert(
        marts.player_consecutive_days_monthly(affected_facts),
        ["player_id", "year_month"],
        change=change,
    )


def _update_lifetime_stats(
    warehouse: Warehouse, name: str, done: int, change: str
) -> None:
    """Update lifetime stats, reading and rewriting only the buckets of players with new activity."""
    mart = warehouse[name]
    key_columns = ["country", "player_id"]
    with materialized(
        marts.play_days(warehouse["fact_session"].read_after(done))
    ) as new_days:
        combined = new_days.unionByName(
            mart.lookup(new_days.select(*key_columns)), allowMissingColumns=True
        )
        mart.upsert(marts.player_stats_lifetime(combined), key_columns, change=change)


_INCREMENTAL_UPDATERS = {
    "encounter_summary_daily": _recompute_changed_days,
    "session_close_encounters_daily": _recompute_changed_days,
    "player_consecutive_days_monthly": _recompute_player_months,
    "player_stats_lifetime": _update_lifetime_stats,
}
