"""Token counts, computed once per distinct text and tokenizer and cached for reuse."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from playtrace.llm.columns import or_empty
from playtrace.llm.rows import keep_rows, row_key
from playtrace.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from playtrace.llm.workers import share
from playtrace.operators.keys import aggregate_by_key
from playtrace.session import create_empty_df, materialize, materialized
from playtrace.sources.files import Location

CACHE_SCHEMA = (
    StructType()
    .add("digest", BinaryType())
    .add("n_tokens", LongType())
    .add("tokenizer", StringType())
)


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    normalize: Callable[[Column], Column] = or_empty,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document's normalised text.

    ``cache_path`` is a Parquet directory of counts keyed by the SHA-256 of the normalised text and
    partitioned by tokenizer version. Only distinct cache misses are encoded, and their counts are
    appended eagerly. Each cached row is valid on its own, so partial writes and duplicate rows are
    harmless.

    The default ``normalize`` only replaces null with an empty string (zero tokens), as anything more
    would change the counts for some tokenizers. Texts are deduplicated by digest, and cache misses are
    encoded in their input partition; see ``keep_rows`` for the cases that still need a shuffle.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", or_empty(normalize(F.col("text"))).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    n_bytes = F.octet_length("text").cast("long")
    digests = materialize(
        texts.select(row_key().alias("row_key"), digest, n_bytes.alias("n_bytes"))
    )
    unique_digests = digests.groupBy("digest").agg(F.min("row_key").alias("row_key"))
    with materialized(
        unique_digests.join(
            read_cached_counts(spark, cache_path, tokenizer), "digest", "left_anti"
        )
    ) as misses:
        new_counts = keep_rows(texts, misses, digests).select(
            digest,
            _make_token_count_udf(spark, tokenizer)("text").alias("n_tokens"),
            F.lit(tokenizer.version).alias("tokenizer"),
        )
        new_counts.write.parquet(cache_path, mode="append", partitionBy="tokenizer")
    with_counts = digests.join(
        read_cached_counts(spark, cache_path, tokenizer), "digest", "left"
    )
    return with_counts.select("row_key.doc_id", "n_bytes", "n_tokens")


def read_cached_counts(
    spark: SparkSession, cache_path: str, tokenizer: Tokenizer
) -> DataFrame:
    """Read the cached ``n_tokens`` for this tokenizer, deduplicated by ``digest``."""
    if Location(spark, cache_path).exists():
        cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    else:
        cached = create_empty_df(spark, CACHE_SCHEMA)
    return aggregate_by_key(
        cached.filter(F.col("tokenizer") == tokenizer.version),
        ["digest"],
        n_tokens=F.max("n_tokens"),
    )


def _make_token_count_udf(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[str], Column]:
    broadcast_tokenizer = share(spark, tokenizer)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        byte_lengths = pa.chunked_array(
            [pc.binary_length(ids) for ids in broadcast_tokenizer.value.encode(texts)],
            pa.int64(),
        )
        return pc.divide(byte_lengths, TOKEN_ID_DTYPE.itemsize).combine_chunks()

    return token_count
