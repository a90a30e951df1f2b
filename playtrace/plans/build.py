"""Full build of the three staging tables and the seven marts.

::

    event_session -> event_heartbeat -> stage_centroids -> stage_encounters
                  -> encounter_summary_daily -> session_close_encounters_daily
    fact_session  -> player_activity_daily, player_stats_lifetime, player_consecutive_days_monthly
    fact_session + dim_players      -> country_monthly_playtime
    event_transaction + dim_players -> country_weekly_revenue

Each table is replaced atomically, so an interrupted build is safe to rerun. Each write records the
positions of its stored inputs as its change ID, and incremental runs resume from that checkpoint.
Every source is read once for these tables. A build from stored sources also writes the per-player
partial aggregates (shares) of the two country marts, which incremental runs need.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.functions.times import day_of, load_time
from playtrace.operators import marts
from playtrace.operators.encounters import encounter_windows
from playtrace.operators.heartbeats import (
    TEAM_TICK_KEY,
    team_centroids,
    parse_documents,
)
from playtrace.operators.shares import COUNTRY_MARTS
from playtrace.session import materialized, run_concurrently
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse

STAGE_TABLES = ("event_heartbeat", "stage_centroids", "stage_encounters")
ENCOUNTER_MARTS = ("encounter_summary_daily", "session_close_encounters_daily")

# Mart name -> (operator, *source table names).
MARTS = {
    "encounter_summary_daily": (marts.encounter_summary_daily, "stage_encounters"),
    "session_close_encounters_daily": (
        marts.session_close_encounters_daily,
        "encounter_summary_daily",
    ),
    "player_activity_daily": (marts.player_activity_daily, "fact_session"),
    "player_stats_lifetime": (marts.player_stats_lifetime, "fact_session"),
    "player_consecutive_days_monthly": (
        marts.player_consecutive_days_monthly,
        "fact_session",
    ),
    "country_monthly_playtime": (
        marts.country_monthly_playtime,
        "fact_session",
        "dim_players",
    ),
    "country_weekly_revenue": (
        marts.country_weekly_revenue,
        "event_transaction",
        "dim_players",
    ),
}
FACT_MARTS = tuple(
    name for name, definition in MARTS.items() if "fact_session" in definition
)
LAYERS = ("all", "stage", "mart")


@contextmanager
def unpacked(
    documents: DataFrame, now: datetime | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the documents once and yield the ``event_heartbeat`` and ``malformed_documents`` rows."""
    lineage_cols = F.col("session_id").alias("document_id"), F.col("created_at").alias(
        "uploaded_at"
    )
    with materialized(parse_documents(documents, *lineage_cols)) as parsed:
        audit_cols = day_of("uploaded_at").alias("document_date"), load_time(now).alias(
            "created_at"
        )
        heartbeats = parsed.filter("NOT is_malformed").select(
            *schemas.HEARTBEATS.names, "document_id", *audit_cols
        )
        malformed = parsed.filter("is_malformed").select(
            "document_id", "malformed_text", "uploaded_at"
        )
        yield heartbeats, malformed.toDF(*schemas.DOCUMENTS.names)


def centroid_rows(
    heartbeats: DataFrame,
    now: datetime | None = None,
    partition_cols: Sequence[Column] | None = None,
) -> DataFrame:
    """Compute the ``stage_centroids`` rows for the given heartbeats."""
    return team_centroids(heartbeats, partition_cols).withColumn(
        "created_at", load_time(now)
    )


def replace_centroids(
    warehouse: Warehouse,
    heartbeats: DataFrame,
    now: datetime | None = None,
    change: str | None = None,
) -> None:
    """Overwrite ``stage_centroids`` from the heartbeats, using one shuffle to both aggregate and partition."""
    table = warehouse["stage_centroids"].for_ordered_rows()
    table.replace(centroid_rows(heartbeats, now, [table.period()]), change)


def build_heartbeats(
    warehouse: Warehouse,
    documents: DataFrame | None = None,
    now: datetime | None = None,
) -> None:
    """Rebuild ``event_heartbeat`` from the stored or given documents, quarantining malformed ones."""
    change = None
    if documents is None:
        documents = warehouse.read("event_session")
        change = warehouse.position("event_session")
    with unpacked(documents, now) as (heartbeats, malformed):
        warehouse["malformed_documents"].replace(malformed)
        warehouse["event_heartbeat"].replace(heartbeats, change)


def build_centroids(warehouse: Warehouse, now: datetime | None = None) -> None:
    replace_centroids(
        warehouse,
        warehouse.read("event_heartbeat"),
        now,
        warehouse.position("event_heartbeat"),
    )


def team_periods(warehouse: Warehouse, centroids: DataFrame) -> DataFrame:
    """Compute the team-to-partition index: each team's earliest tick in each ``stage_centroids`` partition."""
    partition_col = warehouse["stage_centroids"].period()
    grouped = centroids.dropna(subset=TEAM_TICK_KEY).groupBy(
        "session_id", "team_id", partition_col
    )
    return grouped.agg(F.min("event_datetime").alias("event_datetime")).drop("period")


def build_encounters(warehouse: Warehouse, change: str | None = None) -> None:
    """Rebuild ``team_periods`` and ``stage_encounters``. Requires up-to-date centroids.

    The checkpoint tracks ``event_heartbeat``, since heartbeats determine what a refresh must recompute.
    """
    centroids = warehouse.read("stage_centroids")
    warehouse["team_periods"].replace(team_periods(warehouse, centroids))
    warehouse["stage_encounters"].replace(
        encounter_windows(centroids), change or warehouse.position("event_heartbeat")
    )


def build_shares(warehouse: Warehouse, name: str) -> None:
    """Rebuild a country mart's per-player shares from its entire stored log."""
    mart = COUNTRY_MARTS[name]
    warehouse[mart.shares].replace(
        mart.shares_of(warehouse.read(mart.log)), warehouse.position(mart.log)
    )


def build_staging(
    warehouse: Warehouse,
    documents: DataFrame | None = None,
    now: datetime | None = None,
) -> None:
    """Build heartbeats, centroids and encounters in order, each step reading the previous step's table."""
    build_heartbeats(warehouse, documents, now)
    build_centroids(warehouse, now)
    build_encounters(warehouse)


def rebuild_mart(warehouse: Warehouse, name: str, **given: DataFrame) -> None:
    """Replace one mart atomically. Readers never see partial results, even if the write fails.

    DataFrames in ``given`` override the source tables of the same name.
    """
    if name not in MARTS:
        raise ValueError(f"unknown mart {name!r}; choose from {', '.join(MARTS)}")
    _replace_mart(warehouse, name, given, follows_warehouse=not given)


def _replace_mart(
    warehouse: Warehouse,
    name: str,
    given: dict[str, DataFrame],
    *,
    follows_warehouse: bool,
) -> None:
    operator, *sources = MARTS[name]
    mart_rows = operator(
        *(
            given[source] if source in given else warehouse.read(source)
            for source in sources
        )
    )
    warehouse[name].replace(
        mart_rows, warehouse.position(*sources) if follows_warehouse else None
    )


def build_warehouse(
    warehouse: Warehouse,
    layer: str = "all",
    sources: Logs | None = None,
    now: datetime | None = None,
) -> None:
    """Rebuild the selected layer (``stage``, ``mart`` or ``all``) and its downstream tables.

    Inputs come from the warehouse's raw and dimension tables unless ``sources`` is given, and are
    never modified. Independent tables are built concurrently.
    """
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; choose from {', '.join(LAYERS)}")
    read_source = (sources or warehouse).read
    replace_mart = partial(_replace_mart, warehouse, follows_warehouse=sources is None)

    def build_encounter_tables() -> None:
        if layer != "mart":
            build_staging(warehouse, sources and sources.documents(), now)
        for name in ENCOUNTER_MARTS:
            rebuild_mart(warehouse, name)

    def build_fact_marts() -> None:
        with materialized(marts.play_days(read_source("fact_session"))) as daily_facts:
            inputs = {
                "fact_session": daily_facts,
                "dim_players": read_source("dim_players"),
            }
            run_concurrently(
                warehouse.spark,
                *(partial(replace_mart, name, inputs) for name in FACT_MARTS),
            )

    def build_revenue_mart() -> None:
        replace_mart(
            "country_weekly_revenue",
            {name: read_source(name) for name in ("event_transaction", "dim_players")},
        )

    share_jobs = (
        []
        if sources
        else [partial(build_shares, warehouse, name) for name in COUNTRY_MARTS]
    )
    mart_jobs = (
        [] if layer == "stage" else [build_fact_marts, build_revenue_mart, *share_jobs]
    )
    run_concurrently(warehouse.spark, build_encounter_tables, *mart_jobs)
