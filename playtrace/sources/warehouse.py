"""Warehouse catalog and table access. Each table is stored under ``<root>/<layer>/<table>``."""

import json
import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.functions.numbers import from_cents
from playtrace.operators.heartbeats import TEAM_TICK_KEY, with_centroid_means
from playtrace.operators.marts import with_daily_ratio
from playtrace.operators.shares import COUNTRY_MARTS
from playtrace.schemas import DATE, DOUBLE, FLAG, LONG, TEXT, TIME, columns
from playtrace.session import create_scratch_folder, union_all
from playtrace.sources.files import Location
from playtrace.sources.tables import PERIOD_DIGITS, BatchLog, MutableTable, TableSpec
from playtrace.sources.totals import RunningTotals, TotalsSpec

_LOG = logging.getLogger(__name__)

NUM_BUCKETS = 32

_append_only_spec = partial(TableSpec, append_only=True)

_TIMESTAMPED_HEARTBEATS = columns(schemas.HEARTBEATS, created_at=TIME)
_HEARTBEATS_WITH_LINEAGE = columns(
    _TIMESTAMPED_HEARTBEATS, document_id=TEXT, document_date=DATE
)
_PLAYER_KEY = ("player_id",)
_CONTRIBUTION_SUM_FIELDS = {
    "period_start": DATE,
    "row_count": LONG,
    "amount_count": LONG,
    "amount": LONG,
}
_QUARANTINED_HEARTBEATS = columns(schemas.HEARTBEAT_FEED, reason=TEXT)

_SOURCE_TABLES = (
    TableSpec("dim", "dim_players", schemas.PLAYERS, primary_key="player_id"),
    _append_only_spec("dim", "player_changes", schemas.PLAYER_CHANGES),
    TableSpec("dim", "dim_products", schemas.PRODUCTS),
    _append_only_spec(
        "raw",
        "event_session",
        schemas.DOCUMENTS,
        "created_at",
        "session_id",
        arrives_in_order=True,
    ),
    _append_only_spec("raw", "event_signons", schemas.SIGNONS, "signon_date"),
    _append_only_spec(
        "raw",
        "event_transaction",
        schemas.TRANSACTIONS,
        "event_datetime",
        "transaction_id",
    ),
    _append_only_spec("raw", "fact_session", schemas.FACTS, "event_datetime"),
    TableSpec("raw", "player_heartbeats", schemas.HEARTBEAT_FEED, "event_datetime"),
    _append_only_spec(
        "archive", "archived_heartbeats", schemas.HEARTBEAT_FEED, "event_datetime"
    ),
    TableSpec(
        "raw",
        "corrected_transactions",
        columns(schemas.TRANSACTION_INBOX, purchase_date=DATE),
        "purchase_date",
        bucket_key=("transaction_id",),
    ),
)

_STAGE_TABLES = (
    _append_only_spec(
        "stage", "event_heartbeat", _HEARTBEATS_WITH_LINEAGE, "event_datetime"
    ),
    TableSpec(
        "stage", "event_heartbeat_high_water", _TIMESTAMPED_HEARTBEATS, "event_datetime"
    ),
    TableSpec(
        "stage",
        "stage_centroids",
        columns(schemas.CENTROIDS, created_at=TIME),
        "event_datetime",
    ),
    TableSpec("stage", "stage_encounters", schemas.ENCOUNTERS, "encounter_start"),
)

# Index tables that make refresh cost scale with the batch size rather than the full history.
_INDEX_TABLES = (
    TableSpec(
        "index",
        "team_periods",
        columns(session_id=TEXT, team_id=TEXT, event_datetime=TIME),
        "event_datetime",
        bucket_key=("session_id", "team_id"),
    ),
    *(
        TableSpec(
            "index",
            mart.shares,
            columns(player_id=TEXT, **_CONTRIBUTION_SUM_FIELDS),
            "period_start",
            bucket_key=_PLAYER_KEY,
        )
        for mart in COUNTRY_MARTS.values()
    ),
    *(
        TableSpec(
            "index", mart.totals, columns(country=TEXT, **_CONTRIBUTION_SUM_FIELDS)
        )
        for mart in COUNTRY_MARTS.values()
    ),
)

_MARTS = (
    TableSpec(
        "mart", "encounter_summary_daily", schemas.ENCOUNTER_SUMMARY, "calendar_day"
    ),
    TableSpec(
        "mart",
        "session_close_encounters_daily",
        schemas.SESSION_ENCOUNTERS,
        "calendar_day",
    ),
    TableSpec(
        "mart", "player_activity_daily", schemas.PLAYER_ACTIVITY, "calendar_date"
    ),
    TableSpec(
        "mart", "player_stats_lifetime", schemas.PLAYER_STATS, bucket_key=_PLAYER_KEY
    ),
    TableSpec(
        "mart", "player_consecutive_days_monthly", schemas.PLAYER_STREAKS, "year_month"
    ),
    TableSpec("mart", "country_monthly_playtime", schemas.COUNTRY_PLAYTIME),
    TableSpec("mart", "country_weekly_revenue", schemas.COUNTRY_REVENUE),
)

_LIVE_TABLES = (
    _append_only_spec(
        "live", "live_heartbeats", _HEARTBEATS_WITH_LINEAGE, "event_datetime"
    ),
    TotalsSpec(
        "live",
        "live_centroids",
        columns(schemas.CENTROIDS, heartbeat_count=LONG),
        "event_datetime",
        key=TEAM_TICK_KEY,
        sums=schemas.CENTROID_SUMS,
        derive=with_centroid_means,
    ),
    _append_only_spec(
        "live", "settled_centroids", schemas.SUMMED_CENTROIDS, "event_datetime"
    ),
    _append_only_spec(
        "live", "closed_encounters", schemas.ENCOUNTERS, "encounter_start"
    ),
    TableSpec("live", "open_encounters", columns(schemas.ENCOUNTERS, micro_batch=LONG)),
    _append_only_spec("live", "closed_stays", schemas.PLAYER_STAYS, "last_tick"),
    TableSpec("live", "open_stays", columns(schemas.PLAYER_STAYS, micro_batch=LONG)),
    TotalsSpec(
        "live",
        "live_player_activity",
        schemas.PLAYER_ACTIVITY,
        "calendar_date",
        key=("player_id", "calendar_date"),
        sums=columns(
            sessions_count=LONG,
            total_play_time_seconds=LONG,
            total_kills=LONG,
            total_deaths=LONG,
        ),
        derive=with_daily_ratio,
    ),
    TotalsSpec(
        "live",
        "live_weekly_revenue",
        columns(
            country=TEXT, year_week=DATE, purchase_count=LONG, total_revenue=DOUBLE
        ),
        "year_week",
        key=("country", "year_week"),
        sums=columns(purchase_count=LONG, revenue_cents=LONG),
        derive=lambda totals: totals.withColumn(
            "total_revenue", from_cents(F.col("revenue_cents"))
        ),
    ),
    _append_only_spec(
        "live",
        "purchase_ledger",
        columns(
            transaction_id=TEXT,
            batch_date=DATE,
            purchase_price=DOUBLE,
            event_datetime=TIME,
            player_id=TEXT,
            country=TEXT,
            is_registered=FLAG,
            weight=LONG,
        ),
    ),
)

_AUDIT_TABLES = (
    _append_only_spec(
        "audit",
        "rejected_documents",
        columns(schemas.DOCUMENTS, digest=TEXT, file_path=TEXT, reason=TEXT),
    ),
    _append_only_spec("audit", "malformed_documents", schemas.DOCUMENTS),
    _append_only_spec("audit", "late_heartbeats", schemas.HEARTBEAT_FEED),
    _append_only_spec("audit", "unsettled_heartbeats", _QUARANTINED_HEARTBEATS),
    _append_only_spec("audit", "stayless_heartbeats", _QUARANTINED_HEARTBEATS),
    TableSpec(
        "audit",
        "rule_results",
        columns(
            table_name=TEXT, column_name=TEXT, rule=TEXT, failures=LONG, passed=FLAG
        ),
    ),
)

TABLES = {
    spec.name: spec
    for spec in (
        *_SOURCE_TABLES,
        *_STAGE_TABLES,
        *_INDEX_TABLES,
        *_MARTS,
        *_LIVE_TABLES,
        *_AUDIT_TABLES,
    )
}


class InterruptedWriteError(RuntimeError):
    """Raised when a table's initial write did not complete, making it unsafe to use downstream."""


class Warehouse:
    """Provides access to the tables under a root directory.

    ``period`` is the time partition granularity: ``month``, ``day`` (the default) or ``hour``.
    Tables updated by key split each partition into ``buckets``; a bucket is the smallest unit
    an update rewrites. Both settings are fixed when the root is initialized.
    A new root must be empty to avoid overwriting unrelated files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str | None = None,
        buckets: int | None = None,
    ):
        if period is not None and period not in PERIOD_DIGITS:
            raise ValueError(
                f"unknown period {period!r}; choose from {', '.join(PERIOD_DIGITS)}"
            )
        if buckets is not None and buckets < 1:
            raise ValueError("a warehouse needs at least one bucket")
        self.spark = spark
        self.root = Location(spark, root)
        layout_file = self.root / "_layout"
        if not layout_file.exists():
            if self.root.names():
                raise FileExistsError(f"{root} is neither a warehouse nor empty")
            layout_file.write_text(
                json.dumps([period or "day", buckets or NUM_BUCKETS])
            )
        self.period, self.buckets = json.loads(layout_file.read_text())
        if period not in (None, self.period) or buckets not in (None, self.buckets):
            raise ValueError(
                f"{root} is partitioned by {self.period} and into {self.buckets} buckets"
            )

    @classmethod
    def scratch(
        cls, spark: SparkSession, period: str = "month", buckets: int = 4
    ) -> "Warehouse":
        """Create an empty warehouse in the shared folder. The defaults suit runs that load months of logs at once."""
        return cls(
            spark, create_scratch_folder(spark, "warehouse").path, period, buckets
        )

    def __getitem__(self, name: str) -> MutableTable | BatchLog | RunningTotals:
        return self.table(TABLES[name])

    def table(self, spec: TableSpec) -> MutableTable | BatchLog | RunningTotals:
        """Return the table for a spec, which need not be registered in ``TABLES``."""
        table_dir = self.root / f"{spec.layer}/{spec.name}"
        if isinstance(spec, TotalsSpec):
            return RunningTotals(spec, table_dir, self.period)
        return (BatchLog if spec.append_only else MutableTable)(
            spec, table_dir, self.period, self.buckets
        )

    def read(self, name: str) -> DataFrame:
        """Read a table. Return no rows if it was never written, and raise if its initial write is incomplete."""
        table = self[name]
        if not table.exists():
            if table.was_begun():
                raise InterruptedWriteError(
                    f"the first write of {table.folder.path} did not finish; run it again"
                )
            _LOG.warning("%s was never written and is read as empty", table.folder.path)
        return table.read()

    def position(self, *names: str) -> str:
        """Return a version identifier for the given tables, ending with the first table's commit count."""
        return "+".join(self[name].position() for name in reversed(names))

    def compact_live_tables(self) -> None:
        """Compact the batch directories appended by the streams. Run only while the streams are stopped."""
        for table in map(self.table, (*_LIVE_TABLES, *_AUDIT_TABLES)):
            if not isinstance(table, MutableTable) and table.exists():
                table.compact()

    def read_around(self, name: str, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` fall into."""
        table = self[name]
        return table.read(table.periods_of(df))

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return the ``row_count`` of each named table."""
        return union_all(
            self.read(name).agg(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name in names
        )

    def delivered_files(self) -> DataFrame:
        """Union the file ingestion ledgers of all source tables, tagging each entry with its ``table_name``."""
        return union_all(
            self.table(spec).files().select(F.lit(spec.name).alias("table_name"), "*")
            for spec in _SOURCE_TABLES
        )

    def register_views(self) -> list[str]:
        """Register temp views for ``delivered_files`` and every existing table, and return the table names."""
        self.delivered_files().createOrReplaceTempView("delivered_files")
        existing_tables = [
            table for table in map(self.__getitem__, TABLES) if table.exists()
        ]
        for table in existing_tables:
            table.view().createOrReplaceTempView(table.spec.name)
        return [table.spec.name for table in existing_tables]

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run an ad hoc SQL query against the current tables. Use ``:name`` for named parameters."""
        self.register_views()
        return self.spark.sql(query, args=parameters)
