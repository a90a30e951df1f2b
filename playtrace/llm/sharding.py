"""Best-fit-decreasing bin packing of indivisible document groups into shards.

Groups of equal size are interchangeable, so packing runs on a histogram of sizes rather than on
individual groups. Sizes are rounded up to ``SIZE_BITS`` significant bits, which wastes under 0.2%
and keeps the histogram below 29,000 rows regardless of corpus size. Spark then numbers the groups
of each size and looks up the shard assigned to each number.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.llm import balanced_tree
from playtrace.llm.columns import or_empty
from playtrace.llm.rows import add_group_row_number, select_rows_by_key, row_key
from playtrace.operators.keys import aggregate_by_key, unique_column_name
from playtrace.session import intermediate_tables, materialize

RECORD_OVERHEAD_BYTES = 16
SIZE_BITS = 10

# Bin the range join so a group is compared only with placements that overlap its block of group numbers.
_LOOKUP_BITS = 16

# (size, group count) pairs, sorted by descending size.
type Histogram = Sequence[tuple[int, int]]


class Placement(NamedTuple):
    """An assignment of the ``group_size`` groups numbered ``first`` to ``last`` (inclusive) to ``shard``."""

    group_size: int
    first: int
    last: int
    shard: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Assign each group, largest first, to the shard with the least free space that still fits it.

    That shard remains the best fit until it runs out of space, so equal-sized groups are assigned in batches.
    A group larger than the capacity gets its own shard.
    """
    placements = []
    free_space_tree = None
    num_shards = 0
    for size, count in histogram:
        num_assigned = 0
        while num_assigned < count:
            if best_fit := balanced_tree.ceiling(free_space_tree, (size, 0)):
                (free_space, shard), free_space_tree = best_fit, balanced_tree.remove(
                    free_space_tree, best_fit
                )
            else:
                free_space = max(capacity, size)
                shard = num_shards
                num_shards = num_shards + 1
            batch_size = min(count - num_assigned, free_space // size)
            placements.append(
                Placement(size, num_assigned, num_assigned + batch_size - 1, shard)
            )
            free_space_tree = balanced_tree.insert(
                free_space_tree, (free_space - batch_size * size, shard)
            )
            num_assigned += batch_size
    return placements


def find_min_capacity(histogram: Histogram, num_shards: int) -> int:
    """Find a near-minimal capacity that packs the groups into ``num_shards`` shards, so their sizes are balanced."""

    def is_feasible(capacity: int) -> bool:
        return all(
            placement.shard < num_shards
            for placement in best_fit_decreasing(histogram, capacity)
        )

    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = num_shards
    for size, count in histogram:
        if size * remaining_shards > remaining_size and count < remaining_shards:
            remaining_size = remaining_size - size * count
            remaining_shards = remaining_shards - count
    lower_bound = max(remaining_size - 1, 0) // remaining_shards
    step = precision = max(lower_bound >> (SIZE_BITS + 4), 1)
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, step * 2
    while step > precision:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + step


def shard_by_capacity(
    documents: DataFrame, capacity: int, group: Column | None = None
) -> DataFrame:
    """Build a manifest that bin-packs the documents into shards of at most ``capacity`` bytes.

    Each document gets ``doc_id``, ``size`` (UTF-8 bytes plus record overhead), ``text_crc32``,
    ``shard``, ``slot`` (zero-based index within the shard) and ``row_key``. Documents with the same
    ``group`` value, by default the same text, share a shard; null text is treated as empty, and null
    is a valid group value. Only a shard with a single oversized group exceeds the capacity.
    Equal-sized groups are assigned in hash order, and best-fit ties go to the lowest-numbered shard.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return _build_manifest(documents, group, lambda histogram: capacity)


def shard_evenly(
    documents: DataFrame, shards: int, group: Column | None = None
) -> DataFrame:
    """Build a manifest like ``shard_by_capacity``, choosing a capacity that balances shards 0 to ``shards - 1``.

    Oversized groups get their own shards and the other groups share the rest. If there are too few
    groups, the trailing shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    return _build_manifest(
        documents, group, lambda histogram: find_min_capacity(histogram, shards)
    )


def write_shards(documents: DataFrame, manifest: DataFrame, folder: str) -> None:
    """Write the documents with their ``slot`` to ``<folder>/shard=<n>``. The folder must not already exist.

    A large shard is written by several tasks; reading its files in name order yields the slots in order.
    """
    key_col = unique_column_name(documents, "row_key")
    assignments = manifest.select(F.col("row_key").alias(key_col), "shard", "slot")
    deduplicated = select_rows_by_key(
        documents.drop("shard", "slot"), aggregate_by_key(manifest, ["row_key"])
    )
    sharded = deduplicated.join(assignments, row_key() == F.col(key_col)).drop(key_col)
    sharded.orderBy("shard", "slot").write.parquet(folder, partitionBy="shard")


def _build_manifest(
    documents: DataFrame, group: Column | None, get_capacity: Callable[[Histogram], int]
) -> DataFrame:
    text = or_empty("text")
    group_key = text if group is None else F.to_json(F.array(group))
    metadata = documents.select(
        row_key().alias("row_key"),
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(group_key, 256)).alias("group"),
    )
    with intermediate_tables() as materialize_temp:
        records = materialize_temp(metadata)
        groups = materialize_temp(
            aggregate_by_key(
                records, ["group"], group_size=_round_up_size(F.sum("size"))
            )
        )
        histogram = sorted(
            map(tuple, groups.groupBy("group_size").count().collect()), reverse=True
        )
        assignments = _assign_groups_to_shards(
            groups, best_fit_decreasing(histogram, get_capacity(histogram))
        )
        sharded = materialize(records.join(assignments, "group").drop("group"))
    manifest = add_group_row_number(sharded, "shard", ["row_key"], "slot")
    return manifest.select(
        "row_key.doc_id", "size", "text_crc32", "shard", "slot", "row_key"
    )


def _round_up_size(size: Column) -> Column:
    unit = F.pow(
        F.lit(2), F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    ).cast("long")
    return size + F.pmod(-size, unit)


def _assign_groups_to_shards(
    groups: DataFrame, placements: list[Placement]
) -> DataFrame:
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = groups.sparkSession.createDataFrame(
        pa.Table.from_pylist([placement._asdict() for placement in placements], schema)
    )
    blocks = F.sequence(
        F.shiftright("first", _LOOKUP_BITS), F.shiftright("last", _LOOKUP_BITS)
    )
    return (
        add_group_row_number(groups, "group_size", ["group"], "number")
        .withColumn("block", F.shiftright("number", _LOOKUP_BITS))
        .join(plan.withColumn("block", F.explode(blocks)), ["group_size", "block"])
        .filter(F.col("number").between(F.col("first"), F.col("last")))
        .select("group", F.col("shard").cast("int"))
    )
