"""Identify, filter and number corpus rows without collecting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.operators.keys import bloom_filter_join, unique_column_name
from playtrace.session import materialize, get_shuffle_partitions


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a column for each struct field, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def row_key() -> Column:
    """Return a compact document key that can be shuffled instead of the text.

    The key is never null and distinguishes texts that share an id. Duplicate texts with different ids
    get different keys, which avoids skew. Keys sort by ``doc_id``, nulls last.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id,
        F.xxhash64("text").alias("text_hash"),
    )


def select_rows_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per ``row_key`` in ``keys``, joined with the other columns of ``keys``.

    ``keys`` must be unique on ``row_key``. A Bloom filter prunes other documents before the shuffle.
    """
    key_col = unique_column_name(documents, "row_key")
    row_number_col = unique_column_name(documents, "copy")
    # Matching key types avoid a cast in the join, so the window can reuse the join's partitioning.
    document_key = row_key().cast(keys.schema["row_key"].dataType)
    tiebreak_cols = [
        "`{}`".format(name.replace("`", "``"))
        for name in documents.columns
        if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.struct(*tiebreak_cols).cast("string")
    )
    return (
        _prefilter_by_row_key(documents, keys, "left_semi")
        .withColumn(key_col, document_key)
        .join(keys.withColumnRenamed("row_key", key_col), key_col)
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def keep_rows(documents: DataFrame, keys: DataFrame, all_keys: DataFrame) -> DataFrame:
    """Return one document per ``row_key`` in ``keys``, optimized for retaining most documents.

    ``keys`` must be unique on ``row_key``, and ``all_keys`` holds the ``row_key`` of every document.
    Bloom filters pass through documents that are definitely retained and discard those that are
    definitely not, so only the few ambiguous ones are shuffled. ``documents`` is scanned twice.
    """
    keys = keys.select("row_key")
    keys_to_drop = materialize(all_keys.select("row_key").exceptAll(keys))
    return _prefilter_by_row_key(documents, keys_to_drop, "left_anti").union(
        select_rows_by_key(
            _prefilter_by_row_key(documents, keys_to_drop, "left_semi"), keys
        )
    )


def drop_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys``. Only Bloom filter matches are shuffled."""
    key_col = unique_column_name(documents, "row_key")
    candidates = _prefilter_by_row_key(documents, keys, "left_semi")
    false_positives = candidates.join(
        keys.select(F.col("row_key").alias(key_col)),
        row_key() == F.col(key_col),
        "left_anti",
    )
    return _prefilter_by_row_key(documents, keys, "left_anti").union(false_positives)


def _prefilter_by_row_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return bloom_filter_join(documents, row_key(), keys, F.col("row_key"), how)


def add_group_row_number(
    df: DataFrame, key_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each non-null ``key_col`` group.

    Rows are ordered by a hash of ``id_cols``, so the numbering is deterministic across partitionings
    and retries. Each group is split into hash-range buckets, which are numbered independently and
    offset by the total size of the preceding buckets. ``df`` is scanned twice.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "before")
    row_hash = F.xxhash64(*id_cols)
    df = df.withColumn(
        bucket_col, F.shiftright(row_hash, 62 - num_partitions.bit_length())
    )
    running_count = F.sum("count").over(Window.partitionBy(key_col).orderBy(bucket_col))
    offsets = (
        df.groupBy(key_col, bucket_col)
        .count()
        .select(key_col, bucket_col, (running_count - F.col("count")).alias(offset_col))
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(key_col, bucket_col).orderBy(row_hash, *id_cols)
    )
    numbered = df.withColumn(output_col, bucket_row_number).join(
        offsets, [key_col, bucket_col]
    )
    return numbered.withColumn(
        output_col, F.col(offset_col) + F.col(output_col) - 1
    ).drop(bucket_col, offset_col)
