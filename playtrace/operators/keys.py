"""Aggregate, filter and audit rows by key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets in one word.
_FILTER_WORDS, _FILTER_BITS = 1 << 20, 3


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def aggregate_by_key(
    rows: DataFrame, key: Sequence[Column | str], **aggregates: Column
) -> DataFrame:
    """Return one row per key with the named aggregates, suitable for joining back to skewed data.

    After a plain ``groupBy``, a join reuses the aggregation's partitioning, which prevents adaptive query
    execution (AQE) from splitting skewed partitions. Grouping on a struct hides that partitioning from the join.
    """
    keyed = rows.withColumn("key", F.struct(*key))
    if not aggregates:
        return keyed.select("key").distinct().select("key.*")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return keyed.groupBy("key").agg(*agg_exprs).select("key.*", *aggregates)


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str, nulls_match: bool
) -> DataFrame:
    column_pairs = [(F.col(name), F.col(f"wanted_{name}")) for name in keys.columns]
    join_conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in column_pairs
    ]
    return rows.join(
        aggregate_by_key(
            keys, [F.col(name).alias(f"wanted_{name}") for name in keys.columns]
        ),
        join_conditions,
        how,
    )


def with_keys(
    rows: DataFrame, keys: DataFrame, *, nulls_match: bool = True
) -> DataFrame:
    """Return the rows with a match in ``keys``, using a semi join on all of its columns."""
    return _filter_by_keys(rows, keys, "left_semi", nulls_match)


def without_keys(
    rows: DataFrame, keys: DataFrame, *, nulls_match: bool = True
) -> DataFrame:
    """Return the rows with no match in ``keys``, using an anti join on all of its columns."""
    return _filter_by_keys(rows, keys, "left_anti", nulls_match)


def bloom_filter_join(
    rows: DataFrame,
    row_key: Column,
    keys: DataFrame,
    key: Column,
    how: str = "left_semi",
) -> DataFrame:
    """Semi or anti join against a Bloom filter of the keys, whose fixed size bounds the broadcast.

    ``row_key`` on ``rows`` and ``key`` on ``keys`` must have the same type. The semi join has no false
    negatives. False positives increase from about ten million keys onwards, which only affects performance.
    """

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        one = F.lit(1).cast("long")
        bits = (
            F.call_function("shiftleft", one, F.hash(hashed, F.lit(seed)))
            for seed in range(_FILTER_BITS)
        )
        return F.pmod(hashed, F.lit(_FILTER_WORDS)), reduce(Column.bitwiseOR, bits)

    (row_word, row_mask), (key_word, key_mask) = get_word_and_mask(
        row_key
    ), get_word_and_mask(key)
    word_column = unique_column_name(rows, "word")
    mask_column = unique_column_name(rows, "filled")
    bloom_filter = keys.groupBy(key_word.alias(word_column)).agg(
        F.bit_or(key_mask).alias(mask_column)
    )
    might_contain = (row_word == F.col(word_column)) & (
        F.col(mask_column).bitwiseAND(row_mask) == row_mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def lookup_by_keys(
    history: DataFrame, keys: DataFrame, *, nulls_match: bool = True
) -> DataFrame:
    """Apply ``with_keys`` to a table that is much larger than ``keys``. Reads ``keys`` twice.

    If the keys are too large to broadcast, a plain join shuffles the entire history. Prefiltering it
    with a Bloom filter during the scan makes the shuffle scale with the number of keys instead.
    """
    cast_keys = [
        F.col(name).try_cast(history.schema[name].dataType) for name in keys.columns
    ]
    return with_keys(
        bloom_filter_join(history, F.struct(*keys.columns), keys, F.struct(*cast_keys)),
        keys,
        nulls_match=nulls_match,
    )


@dataclass(frozen=True)
class KeyAudit:
    """Row count and primary key violation counts for an incoming batch."""

    batch_rows: int
    null_keys: int
    repeated_keys: int
    stored_keys: int

    @property
    def passed(self) -> bool:
        return not (self.null_keys or self.repeated_keys or self.stored_keys)


def audit_key(
    batch: DataFrame, key: str, existing: DataFrame | None = None
) -> KeyAudit:
    """Count a batch's null-key rows, duplicate keys and keys already present in ``existing``."""
    all_keys = batch.select(key, F.lit(True).alias("in_batch"))
    if existing is not None:
        all_keys = all_keys.unionByName(
            existing.select(key, F.lit(False).alias("in_batch"))
        )
    key_stats = all_keys.groupBy(key).agg(
        F.count_if("in_batch").alias("copies"),
        F.bool_or(~F.col("in_batch")).alias("is_stored"),
    )
    has_key = F.col(key).isNotNull()
    totals = key_stats.agg(
        F.zeroifnull(F.sum("copies")).alias("batch_rows"),
        F.zeroifnull(F.sum(F.when(~has_key, F.col("copies")))).alias("null_keys"),
        F.count_if(has_key & (F.col("copies") > 1)).alias("repeated_keys"),
        F.count_if(F.col("is_stored") & (F.col("copies") > 0)).alias("stored_keys"),
    )
    return KeyAudit(**totals.first().asDict())
