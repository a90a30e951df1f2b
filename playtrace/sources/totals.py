"""Running totals tables that streams update incrementally, at a cost proportional to the batch size."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrace.operators.runs import aggregate_in_time_buckets
from playtrace.sources.files import Location
from playtrace.sources.tables import BatchLog, MutableTable, TableSpec

BATCHES_PER_MERGE = 60


@dataclass(frozen=True, kw_only=True)
class TotalsSpec(TableSpec):
    """Definition of a table that stores only ``sums`` per ``key``. ``derive`` computes the other columns on read.

    The first sum is a row count. Keys whose count returns to zero are dropped.
    """

    key: tuple[str, ...]
    sums: StructType
    derive: Callable[[DataFrame], DataFrame] = lambda totals_df: totals_df


class RunningTotals:
    """A merge-on-read table: batches of increments are appended as is and added to the merged totals on read.

    Every ``BATCHES_PER_MERGE`` batches, compaction rewrites each affected partition once and resets
    the batch log. Unlike a state store, this needs no watermark to bound its size, so late and
    out-of-order rows are always counted.
    """

    def __init__(self, spec: TotalsSpec, folder: Location, period: str):
        self.spec = spec
        self.folder = folder
        storage_schema = StructType(
            [*(spec.schema[name] for name in spec.key), *spec.sums]
        )
        storage_spec = TableSpec(
            spec.layer, spec.name, storage_schema, spec.partition_time
        )
        self._merged = MutableTable(storage_spec, folder / "merged", period)
        self._recent = BatchLog(storage_spec, folder / "recent", period)

    def exists(self) -> bool:
        return self._recent.exists()

    def was_begun(self) -> bool:
        return self._recent.was_begun()

    def has_applied(self, change: str) -> bool:
        """Return whether ``change`` is committed. Reliable for the latest commit, the only one a stream replays."""
        return self._recent.has_applied(change)

    def add(self, increments_df: DataFrame, change: str) -> None:
        """Append a batch of increments, unless ``change`` is already committed."""
        self._recent.append(increments_df, change)
        if len(self._recent.changes()) > BATCHES_PER_MERGE:
            self.compact()

    def compact(self) -> None:
        """Merge the recent batches. The commit is named after their log position to prevent double counting."""
        if self._batches_merged() < len(self._recent.changes()):
            periods = self._recent.periods()
            self._merged.rewrite(
                periods, self._summed(periods), self._recent.position()
            )
        self._recent.replace(self._recent.read([]), self._recent.changes()[-1])

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read totals for the given partitions (all by default). Only those with recent batches are shuffled."""
        merged_periods = set(self._merged.periods())
        recent_periods = set(self._recent.periods())
        requested_periods = (
            merged_periods | recent_periods if periods is None else set(periods)
        )
        totals_df = self._merged.read(requested_periods - recent_periods).unionByName(
            self._summed(requested_periods & recent_periods)
        )
        return self.spec.derive(totals_df).select(*self.spec.schema.names)

    def view(self) -> DataFrame:
        return self.read()

    def _batches_merged(self) -> int:
        return self._merged.changes_followed(self._recent.position()) or 0

    def _summed(self, periods: Collection[int]) -> DataFrame:
        combined_df = self._merged.read(periods).unionByName(
            self._recent.read_after(self._batches_merged(), periods)
        )
        totals_df = aggregate_in_time_buckets(
            combined_df,
            self.spec.key,
            *(F.sum(name).alias(name) for name in self.spec.sums.names)
        )
        return totals_df.filter(F.col(self.spec.sums.names[0]) != 0)
