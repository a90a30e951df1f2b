"""Tables stored as plain partitioned Parquet directories and written with Spark's built-in writers.

Parquet has no transactions, so two conventions hide partial writes from readers and let a
restarted job see what has been committed:

* A table has two directories, ``copy-0`` and ``copy-1``, and the name of a ``_version`` file identifies
  the active one. A full replacement overwrites the inactive copy and is published by renaming that file.
* Each committed write, called a *change*, leaves a numbered commit marker with its name in ``_applied``.
  Its data and the ledger entries for its input files become visible only once that marker exists.

Concurrent writes to the same table are not supported.
"""

import json
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from copy import copy as shallow_copy
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrace import schemas
from playtrace.functions.times import time_literal
from playtrace.operators.keys import (
    KeyAudit,
    audit_key,
    lookup_by_keys,
    with_keys,
    without_keys,
)
from playtrace.operators.runs import without_ticks
from playtrace.session import create_empty_df, materialized
from playtrace.sources.files import Location, ScratchFolder

# Partition values are prefixes of YYYYMMDDHH. Rows with a null time go to partition 0.
PERIOD_DIGITS = {"month": 6, "day": 8, "hour": 10}
NULL_PERIOD = 0

FULL_LOAD = "full"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table.

    Set ``arrives_in_order`` if input rows are already grouped by partition, to write without a shuffle.
    Set ``bucket_key`` to hash-bucket each time partition of a mutable table by those columns, so that
    looking up or upserting a single key touches only one bucket.
    """

    layer: str
    name: str
    schema: StructType
    partition_time: str | None = None
    primary_key: str | None = None
    append_only: bool = False
    arrives_in_order: bool = False
    bucket_key: tuple[str, ...] = ()


class KeyViolationError(ValueError):
    """Raised when a write would violate a table's primary key constraint."""

    def __init__(self, spec: TableSpec, audit: KeyAudit):
        super().__init__(
            f"{spec.name}.{spec.primary_key} must be filled and unique: {audit}"
        )
        self.audit = audit


def _overwrite(
    rows: DataFrame, folder: Location, partitions: Sequence[str], mode: str = "static"
) -> None:
    """Overwrite the whole directory or, in ``dynamic`` mode, only the partitions present in ``rows``."""
    rows.write.option("partitionOverwriteMode", mode).parquet(
        folder.path, "overwrite", list(partitions)
    )


def _build_partition_glob(partition_column: str, values: Iterable[int] | None) -> str:
    """Build a glob matching the given partition values, or all partitions if ``values`` is None."""
    return (
        f"{partition_column}=*"
        if values is None
        else f"{partition_column}={{{','.join(map(str, values))}}}"
    )


class StoredTable(ABC):
    """Base class for tables with a declared schema, time partitions, a commit log and a file ledger."""

    _FOLDER_LEVELS: tuple[str, ...]

    def __init__(
        self, spec: TableSpec, folder: Location, period: str, buckets: int = 1
    ):
        self.spec = spec
        self.folder = folder
        self.spark = folder.spark
        self._digits = PERIOD_DIGITS[period]
        self._buckets = buckets

    @property
    def location(self) -> Location:
        """The directory of the active copy."""
        return self._copy(self.version())

    def for_ordered_rows(self) -> Self:
        """Return a handle to this table that skips the write shuffle, for rows already grouped by partition."""
        table = shallow_copy(self)
        table.spec = replace(self.spec, arrives_in_order=True)
        return table

    def version(self) -> int:
        """Return the number of times the table has been replaced."""
        return max(
            (int(name.partition("-")[2]) for name in self.folder.names("_version-*")),
            default=0,
        )

    def changes(self) -> list[str]:
        """Return the names of the last replacement and all later commits, oldest first."""
        return [
            marker.partition("-")[2] for marker in (self.location / "_applied").names()
        ]

    def position(self) -> str:
        """Return an identifier for the current table state: ``<name>.<version>.<commit count>``."""
        return f"{self.spec.name}.{self.version()}.{len(self.changes())}"

    def position_if_replaced(self) -> str:
        return f"{self.spec.name}.{self.version() + 1}.1"

    def changes_followed(self, source_position: str) -> int | None:
        """Return how many commits this table has consumed from the source at ``source_position``.

        Return ``None`` if the last commit was not named after that source, or the source has since been replaced.
        """
        source, _, count = "".join(self.changes()[-1:]).rpartition(".")
        return int(count) if source == source_position.rpartition(".")[0] else None

    def has_applied(self, change: str) -> bool:
        return change in self.changes()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.changes())

    def was_begun(self) -> bool:
        """Return whether any write has started, even if it was never committed."""
        return bool(self.folder.names("copy-*"))

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default). A missing table yields an empty DataFrame."""
        return self._scan(periods).select(*self._declared_columns())

    def files(self) -> DataFrame:
        """Read the ledger of input files submitted with or since the last replacement."""
        active_copy = self.location
        committed = set((active_copy / "_files").names()).intersection(
            (active_copy / "_applied").names()
        )
        if not committed:
            return create_empty_df(self.spark, schemas.FILE_LEDGER)
        paths = (f"{active_copy.path}/_files/{name}" for name in committed)
        return self.spark.read.schema(schemas.FILE_LEDGER).parquet(*paths)

    def view(self) -> DataFrame:
        """Return all rows, for callers that filter by predicate instead of passing partition values.

        If each date has its own partition, filtering on the date column prunes partitions. Other
        time-partitioned tables expose ``partition_date``, the first day of the row's partition, for pruning.
        """
        if self.spec.partition_time is None or self._has_partition_per_date():
            return self.read()
        return self._scan(None).select(
            *self._declared_columns(), self._first_day().alias("partition_date")
        )

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read the rows whose partition time is at or after ``start_time``."""
        rows = self.read(
            [
                period
                for period in self.periods()
                if period >= self.period_of(start_time)
            ]
        )
        return rows.filter(F.col(self.spec.partition_time) >= time_literal(start_time))

    def read_newest(self) -> DataFrame:
        """Read the latest non-empty partition."""
        partitions = (self.read([period]) for period in reversed(self.periods()))
        return next((rows for rows in partitions if not rows.isEmpty()), self.read([]))

    def newest(self) -> date | datetime | None:
        """Return the maximum value of the partition time column."""
        return self.read_newest().agg(F.max(self.spec.partition_time)).first()[0]

    @abstractmethod
    def periods(self) -> list[int]:
        """List the table's time partitions."""

    def period_of(self, timestamp: date | datetime) -> int:
        """Return the partition value for a date or timestamp."""
        return int(f"{timestamp.year:04}{timestamp:%m%d%H}"[: self._digits])

    def period(self, column: str | None = None) -> Column:
        """Build the partition value expression from ``column``, which defaults to the partition time column."""
        if self.spec.partition_time is None:
            return F.lit(NULL_PERIOD).alias("period")
        timestamp = F.col(column or self.spec.partition_time).cast("timestamp_ntz")
        day = (
            F.year(timestamp).cast("long") * 10_000
            + F.month(timestamp) * 100
            + F.dayofmonth(timestamp)
        )
        period = F.floor(
            (day * 100 + F.hour(timestamp))
            / 10 ** (PERIOD_DIGITS["hour"] - self._digits)
        )
        return F.coalesce(period, F.lit(NULL_PERIOD)).alias("period")

    def periods_of(self, rows: DataFrame, column: str | None = None) -> list[int]:
        """Collect the distinct partition values of ``rows``. The result size is bounded by their date range."""
        return sorted(
            row.period for row in rows.select(self.period(column)).distinct().collect()
        )

    def first_periods(self, periods: Iterable[int], granularity: str) -> set[int]:
        """Truncate partition values to ``day`` or ``month`` granularity by zeroing the trailing digits."""
        divisor = 10 ** max(self._digits - PERIOD_DIGITS[granularity], 0)
        return {period - period % divisor for period in periods}

    def periods_around(self, periods: Iterable[int], granularity: str) -> list[int]:
        """List the stored partitions in the same ``day`` or ``month`` as any of ``periods``."""
        truncated_periods = self.first_periods(periods, granularity)
        return [
            period
            for period in self.periods()
            if self.first_periods([period], granularity) <= truncated_periods
        ]

    def require_fit(self, rows: DataFrame) -> None:
        """Raise unless ``rows``, taken as the full table contents, satisfy the schema and primary key."""
        self._require_schema(rows)
        self._require_key(rows)

    def taken_keys(self, rows: DataFrame) -> DataFrame:
        """Return the primary keys in ``rows`` that already exist in the table."""
        key = self.spec.primary_key
        return lookup_by_keys(
            self.read().select(key), rows.select(key), nulls_match=False
        )

    def replace(
        self,
        rows: DataFrame,
        change: str | None = None,
        *,
        files: DataFrame | None = None,
    ) -> None:
        """Create or fully overwrite the table. ``rows`` may be derived from its current contents.

        Readers see the old version until the new one is committed, and in-flight reads can finish
        as long as no second replacement starts. A failed attempt requires no cleanup.
        The file ledger is reset to the entries in ``files``.
        """
        self.require_fit(rows)
        self._switch_copies(
            partial(self._write_all, self._laid_out(rows)), [change or FULL_LOAD], files
        )

    def append(
        self,
        rows: DataFrame,
        change: str | None = None,
        *,
        taken: DataFrame | None = None,
        files: DataFrame | None = None,
    ) -> KeyAudit | None:
        """Atomically append a batch and add ``files`` to the ledger. No-op if ``change`` is already committed.

        If the table has a primary key, the batch is audited first. The audit is returned, or attached to
        a ``KeyViolationError`` on failure. Pass the existing keys as ``taken`` to avoid a table scan.
        """
        self._require_schema(rows)
        self._require_stored_schema()
        if change in self.changes():
            return None
        audit = None
        if self.spec.primary_key is not None:
            audit = self._require_key(
                rows, self.taken_keys(rows) if taken is None else taken
            )
        # The prefix ensures that an uncommitted ledger write's name is only reused by a batch that overwrites it.
        self._add(
            rows,
            change or ("" if files is None else "files-") + self.next_batch(),
            files,
        )
        return audit

    def next_batch(self) -> str:
        """Return the next batch name, which is stable until that batch is committed."""
        return f"{len(self.changes()):08}"

    @abstractmethod
    def _add(self, rows: DataFrame, change: str, files: DataFrame | None) -> None:
        """Write and commit a validated batch."""

    def _switch_copies(
        self,
        write_copy: Callable[[Location], None],
        changes: list[str],
        files: DataFrame | None,
    ) -> None:
        old_version = self.version()
        inactive_copy = self._copy(old_version + 1)
        write_copy(inactive_copy)
        for index, change in enumerate(changes):
            self._finish(inactive_copy, change, None if index else files)
        if old_version:
            (self.folder / f"_version-{old_version}").move_to(
                self.folder / f"_version-{old_version + 1}"
            )
        else:
            (self.folder / "_version-1").write_text("")

    @abstractmethod
    def _write_all(self, rows: DataFrame, copy: Location) -> None:
        """Overwrite an entire table copy with ``rows``."""

    @abstractmethod
    def _scan(self, periods: Collection[int] | None) -> DataFrame:
        """Scan committed rows in the given partitions, or in all partitions if ``periods`` is None."""

    def _copy(self, version: int) -> Location:
        return self.folder / f"copy-{version % 2}"

    def _finish(
        self, copy: Location, change: str, files: DataFrame | None, metadata: str = ""
    ) -> None:
        schema_file = copy / "_schema.json"
        marker_dir = copy / "_applied"
        marker_name = f"{len(marker_dir.names()):08}-{change}"
        if files is not None:
            _overwrite(files.hint("rebalance"), copy / f"_files/{marker_name}", [])
        if not schema_file.exists():
            schema_file.write_text(self.spec.schema.json())
        (marker_dir.created() / marker_name).write_text(metadata)

    def _bucket(self) -> Column:
        key = self.spec.bucket_key
        return (
            F.pmod(F.xxhash64(*key), F.lit(self._buckets)) if key else F.lit(0)
        ).alias("bucket")

    def _first_day(self) -> Column:
        hour = F.nullif(F.col("period"), F.lit(NULL_PERIOD)) * 10 ** (
            PERIOD_DIGITS["hour"] - self._digits
        )
        year, month, day = (
            F.floor(hour / divisor) for divisor in (1_000_000, 10_000, 100)
        )
        return F.make_date(
            year,
            F.pmod(month, F.lit(100)),
            F.greatest(F.pmod(day, F.lit(100)), F.lit(1)),
        )

    def _has_partition_per_date(self) -> bool:
        time_column = self.spec.partition_time
        return (
            bool(time_column)
            and self.spec.schema[time_column].dataType == schemas.DATE
            and self._digits >= PERIOD_DIGITS["day"]
        )

    def _declared_columns(self) -> list[Column | str]:
        derived_column = (
            self.spec.partition_time if self._has_partition_per_date() else None
        )
        return [
            self._first_day().alias(name) if name == derived_column else name
            for name in self.spec.schema.names
        ]

    def _require_schema(self, rows: DataFrame) -> None:
        schemas.validate_schema(self.spec.name, rows.schema, self.spec.schema)

    def _require_stored_schema(self) -> None:
        """Raise if the stored schema does not match the declared schema."""
        schema_file = self.location / "_schema.json"
        if schema_file.exists():
            stored_schema = StructType.fromJson(json.loads(schema_file.read_text()))
            schemas.validate_schema(
                f"stored {self.spec.name}", stored_schema, self.spec.schema
            )

    def _require_key(
        self, rows: DataFrame, existing_df: DataFrame | None = None
    ) -> KeyAudit | None:
        if self.spec.primary_key is None:
            return None
        audit = audit_key(rows, self.spec.primary_key, existing_df)
        if not audit.passed:
            raise KeyViolationError(self.spec, audit)
        return audit

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Add partition columns and rebalance to avoid small files. Large partitions are split across tasks."""
        rows = rows.select(*self.spec.schema.names, self.period(), self._bucket())
        if self.spec.arrives_in_order:
            return rows
        partition_sources = {
            "period": self.spec.partition_time,
            "bucket": self.spec.bucket_key,
        }
        return rows.hint(
            "rebalance", *(name for name, source in partition_sources.items() if source)
        )

    def _read_folders(self, folder: Location, patterns: Sequence[str]) -> DataFrame:
        """Read directories matching the globs, including partition columns. Other directories are not listed."""
        schema = schemas.columns(
            self.spec.schema, **dict.fromkeys(self._FOLDER_LEVELS, schemas.LONG)
        )
        # Expand globs here: Spark accepts them, but logs a stack trace.
        paths = [path for pattern in patterns for path in folder.paths(pattern)]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", folder.path)
            .parquet(*paths)
        )


class BatchLog(StoredTable):
    """An append-only table with one numbered directory per commit.

    A batch is visible only once committed, and the next batch overwrites any uncommitted directory.
    Appends never rewrite existing rows.
    """

    _FOLDER_LEVELS = ("batch", "period")

    def periods(self) -> list[int]:
        return sorted(
            {
                int(name.partition("=")[2])
                for name in self.location.names("batch=*/period=*")
            }
        )

    def read_batch(self, change: str) -> DataFrame:
        return self._scan_batches([self.changes().index(change)], None).select(
            *self._declared_columns()
        )

    def read_after(
        self, commit_count: int, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows appended after the first ``commit_count`` commits."""
        return self._scan_batches(
            range(commit_count, len(self.changes())), periods
        ).select(*self._declared_columns())

    def read_before(self, change: str) -> DataFrame:
        """Read the rows appended before ``change``, or all rows if it has not been committed yet."""
        batch_id = [*self.changes(), change].index(change)
        return (
            self._scan(None)
            .filter(F.col("batch") < batch_id)
            .select(*self._declared_columns())
        )

    def lookup(self, keys_df: DataFrame, *, nulls_match: bool = True) -> DataFrame:
        """Return the rows matching ``keys_df``. Other columns are read only from partitions with a match."""
        periods = self.periods_of(
            lookup_by_keys(self.read(), keys_df, nulls_match=nulls_match)
        )
        return lookup_by_keys(self.read(periods), keys_df, nulls_match=nulls_match)

    def compact(self) -> None:
        """Compact the batches and the ledger. Each stream's latest batch stays separate, as it may be replayed."""
        changes = self.changes()
        retained_ids = sorted(
            {
                change.rpartition("-")[0]: batch_id
                for batch_id, change in enumerate(changes)
            }.values()
        )

        def write_compacted(copy: Location) -> None:
            self._write_all(
                self._laid_out(
                    self._scan(None).filter(~F.col("batch").isin(retained_ids))
                ),
                copy,
            )
            for new_id, old_id in enumerate(retained_ids, start=1):
                self._write_batch(self._scan_batches([old_id], None), copy, new_id)

        if len(changes) > len(retained_ids) + 1:
            ledger_df = self.files() if (self.location / "_files").exists() else None
            self._switch_copies(
                write_compacted,
                [FULL_LOAD, *(changes[batch_id] for batch_id in retained_ids)],
                ledger_df,
            )

    def _add(self, rows: DataFrame, change: str, files: DataFrame | None) -> None:
        self._write_batch(rows, self.location, len(self.changes()))
        self._finish(self.location, change, files)

    def _write_batch(self, rows: DataFrame, copy: Location, batch_id: int) -> None:
        _overwrite(
            self._laid_out(rows).drop("bucket"), copy / f"batch={batch_id}", ["period"]
        )

    def _write_all(self, rows: DataFrame, copy: Location) -> None:
        _overwrite(
            rows.drop("bucket").withColumn("batch", F.lit(0)), copy, self._FOLDER_LEVELS
        )

    def _scan(self, periods: Collection[int] | None) -> DataFrame:
        return self._scan_batches(None, periods).filter(
            F.col("batch") < len(self.changes())
        )

    def _scan_batches(
        self, batch_ids: Iterable[int] | None, periods: Collection[int] | None
    ) -> DataFrame:
        pattern = _build_partition_glob("batch", batch_ids)
        if periods is not None:
            pattern += f"/{_build_partition_glob('period', periods)}"
        return self._read_folders(self.location, [pattern])


class _BucketPartition(NamedTuple):
    """One bucket of a time partition: the smallest unit that an update rewrites."""

    period: int
    bucket: int


class MutableTable(StoredTable):
    """A table that supports updates, rewriting only the affected bucket partitions.

    Like the table itself, each bucket partition is double-buffered in two directories, called *sides*.
    An update writes each affected partition once, to its inactive side, and the commit marker records
    the new active sides. Updates are atomic, and a failed update requires no cleanup.
    """

    _FOLDER_LEVELS = ("side", "bucket", "period")

    def periods(self) -> list[int]:
        return sorted({part.period for part in self._sides()})

    def periods_changed_after(self, commit_count: int) -> set[int]:
        """Return the partitions rewritten after the first ``commit_count`` commits."""
        marker_dir = self.location / "_applied"
        updates = (
            json.loads((marker_dir / name).read_text())
            for name in marker_dir.names()[commit_count:]
        )
        return {period for update in updates for period in update["periods"]}

    def lookup(self, keys_df: DataFrame, *, nulls_match: bool = True) -> DataFrame:
        """Return the rows matching ``keys_df``, using the keys to prune partitions and buckets."""
        return lookup_by_keys(
            self._read_where_keys_can_be(keys_df), keys_df, nulls_match=nulls_match
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        nulls_match: bool = True,
        change: str | None = None,
        among: DataFrame | None = None,
    ) -> None:
        """Delete existing rows that match ``rows`` on ``key``, then insert all of ``rows``.

        Passing a ``change`` name makes the upsert idempotent. Unless the key determines the partition
        and bucket, finding the existing rows requires a scan. To avoid it, pass ``among``: candidate
        rows, with their key and time columns, that are known to include every match.
        """
        self._require_schema(rows)
        if change is not None and self.has_applied(change):
            return
        if not self.exists():
            self.replace(rows, change)
            return
        self._require_stored_schema()
        partitioning_columns = [
            name
            for name in self.spec.schema.names
            if name in (self.spec.partition_time, *self.spec.bucket_key)
        ]
        with materialized(rows) as batch_df:
            keys_df, affected_df = batch_df.select(*key), batch_df.select(
                *partitioning_columns
            )
            if self.spec.primary_key is not None:
                self._require_key(
                    batch_df,
                    without_keys(self.read(), keys_df, nulls_match=nulls_match),
                )
            if not set(partitioning_columns) <= set(key):
                candidates_df = (
                    self._read_where_keys_can_be(keys_df) if among is None else among
                )
                affected_df = affected_df.union(
                    with_keys(candidates_df, keys_df, nulls_match=nulls_match).select(
                        *partitioning_columns
                    )
                )
            parts = self._parts_of(affected_df)
            unchanged_df = without_ticks(
                self._read_parts(parts.__contains__), keys_df, nulls_match=nulls_match
            )
            self._update(parts, unchanged_df.unionByName(batch_df), change)

    def rewrite(
        self, periods: Collection[int], rows: DataFrame, change: str | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``. Every row must belong to one of those partitions."""
        self._require_schema(rows)
        if not self.exists():
            self.replace(rows, change)
            return
        self._require_stored_schema()
        buckets = range(self._buckets if self.spec.bucket_key else 1)
        self._update(
            {
                _BucketPartition(period, bucket)
                for period in periods
                for bucket in buckets
            },
            rows,
            change,
        )

    def _add(self, rows: DataFrame, change: str, files: DataFrame | None) -> None:
        if not self.exists():
            self.replace(rows, change, files=files)
            return
        parts = self._parts_of(rows)
        self._update(
            parts, self._read_parts(parts.__contains__).unionByName(rows), change, files
        )

    def _update(
        self,
        parts: set[_BucketPartition],
        rows: DataFrame,
        change: str | None,
        files: DataFrame | None = None,
    ) -> None:
        active_copy, sides = self.location, self._sides()
        # New partitions go to side 1, so side 0 holds only the initial load until the first update commits.
        target_sides = {part: 1 - sides.get(part, 0) for part in parts}

        def list_target_files() -> set[str]:
            return {
                path
                for pattern in _build_bucket_globs(target_sides)
                for path in active_copy.paths(f"{pattern}/part-*")
            }

        stale_files = list_target_files()
        if target_sides:
            output_df = self._laid_out(rows).withColumn(
                "side", self._side(target_sides)
            )
            _overwrite(output_df, active_copy, self._FOLDER_LEVELS, "dynamic")
        # Dynamic overwrite skips partitions that are now empty, leaving their stale files in place.
        written_parts = {
            _parse_partition_path(path) for path in list_target_files() - stale_files
        }
        sides = {
            part: side
            for part, side in (sides | target_sides).items()
            if part in written_parts or part not in parts
        }
        metadata = {
            "periods": sorted({part.period for part in parts}),
            "sides": sorted(sides.items()),
        }
        self._finish(
            active_copy, change or self.next_batch(), files, json.dumps(metadata)
        )

    def _side(self, sides: Mapping[_BucketPartition, int]) -> Column:
        part_ids_by_side = defaultdict(list)
        for part, side in sides.items():
            part_ids_by_side[side].append(
                f"{part.period * self._buckets + part.bucket}L"
            )
        part_id_expr = f"period * {self._buckets} + bucket"
        cases = (
            f"WHEN {part_id_expr} IN ({','.join(part_ids)}) THEN {side}"
            for side, part_ids in part_ids_by_side.items()
        )
        return F.expr(
            f"CASE {' '.join(cases)} ELSE raise_error('a row lies outside the partitions to rewrite') END"
        )

    def _sides(self) -> dict[_BucketPartition, int]:
        """Return the active side of each non-empty bucket partition."""
        active_copy = self.location
        markers = (active_copy / "_applied").names()
        if not markers:
            return {}
        if len(markers) == 1:
            return {
                _parse_partition_path(path): 0
                for path in active_copy.paths("side=0/bucket=*/period=*")
            }
        metadata = json.loads((active_copy / f"_applied/{markers[-1]}").read_text())
        return {_BucketPartition(*part): side for part, side in metadata["sides"]}

    def _parts_of(self, rows: DataFrame) -> set[_BucketPartition]:
        return {
            _BucketPartition(*row)
            for row in rows.select(self.period(), self._bucket()).distinct().collect()
        }

    def _read_where_keys_can_be(self, keys_df: DataFrame) -> DataFrame:
        partition_exprs = {}
        if self.spec.partition_time in keys_df.columns:
            partition_exprs["period"] = self.period()
        if self.spec.bucket_key and set(self.spec.bucket_key) <= set(keys_df.columns):
            partition_exprs["bucket"] = self._bucket()
        partition_values = (
            set(keys_df.select(*partition_exprs.values()).distinct().collect())
            if partition_exprs
            else {()}
        )
        return self._read_parts(
            lambda part: tuple(getattr(part, name) for name in partition_exprs)
            in partition_values
        )

    def _read_parts(
        self, partition_filter: Callable[[_BucketPartition], bool]
    ) -> DataFrame:
        return self._scan_parts(partition_filter).select(*self._declared_columns())

    def _scan_parts(
        self, partition_filter: Callable[[_BucketPartition], bool]
    ) -> DataFrame:
        sides = {
            part: side for part, side in self._sides().items() if partition_filter(part)
        }
        return self._read_folders(self.location, _build_bucket_globs(sides))

    def _scan(self, periods: Collection[int] | None) -> DataFrame:
        requested_periods = None if periods is None else set(periods)
        return self._scan_parts(
            lambda part: requested_periods is None or part.period in requested_periods
        )

    def _write_all(self, rows: DataFrame, copy: Location) -> None:
        _overwrite(rows.withColumn("side", F.lit(0)), copy, self._FOLDER_LEVELS)


def _parse_partition_path(path: str) -> _BucketPartition:
    bucket, period = re.findall(r"/bucket=(\d+)/period=(-?\d+)", path)[-1]
    return _BucketPartition(int(period), int(bucket))


def _build_bucket_globs(sides: Mapping[_BucketPartition, int]) -> list[str]:
    grouped_periods = defaultdict(list)
    for part, side in sorted(sides.items()):
        grouped_periods[side, part.bucket].append(part.period)
    return [
        f"side={side}/bucket={bucket}/{_build_partition_glob('period', periods)}"
        for (side, bucket), periods in grouped_periods.items()
    ]
