"""Predefined corpus queries. Each takes a SparkSession and a directory containing ``<table>.parquet``."""

from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.llm import (
    chat,
    decontamination,
    language,
    neighbours,
    packing,
    personal_data,
    quality,
    repair,
    sharding,
    similarity,
    urls,
)
from playtrace.llm.prefix_trie import build_prefix_trie
from playtrace.llm.token_counts import count_tokens
from playtrace.llm.tokenizer import Tokenizer
from playtrace.llm.workers import flat_map_sorted_groups
from playtrace.schemas import LONG, TEXT, columns
from playtrace.session import materialize, create_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 40
NEIGHBOURS, QUERY_STRIDE = 20, 20
URL_RULES = (
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)
CHUNK_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.train_language_model(documents.filter("NOT held_out"))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using language profiles fitted on the whole corpus."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return quality.evaluate_quality(documents, quality.fit_profiles(documents)).drop(
        "text", "lang"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of up to 1,024 tokens and return their positions and token ID checksums."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), Tokenizer.named(PACKING_TOKENIZER)
    )
    checksums = materialize(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
    return packing.bucket_chunks(checksums).select(
        *CHUNK_COLUMNS, "bucket", "bucket_index"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts in the same shard.

    The assignment cannot be reused for a different shard count, so ``grown_shard`` is null.
    """
    manifest = sharding.shard_evenly(read_table(spark, data_dir, "documents"), SHARDS)
    annotated_manifest = manifest.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return annotated_manifest.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a digest of the high-confidence kinds."""
    kinds = [
        recognizer.kind for recognizer in personal_data.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return personal_data.add_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return similarity.jaccard_join(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, starting from an empty cache."""
    cache_path = create_scratch_folder(spark, "token-counts").path
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Tokenizer.named(COUNTING_TOKENIZER),
        cache_path,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format transcripts and return counts and digests of the turns and loss text parsed back from the output."""
    formatted = F.col("formatted")
    parsed = chat.format_transcripts(turns).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_loss_text(formatted, F.col("loss_spans")).alias("loss_text"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to models trained on the rule-labelled URLs."""
    classified = urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def prefix_digests(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the comma-separated conversation IDs that end there."""
    trie = build_prefix_trie(turns, conversations)
    node_key = ["conv_id", "depth"]

    def hash_member_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        digest, separator = sha256(), ""
        for row in rows:
            digest.update((separator + ",".join(map(str, row.members))).encode())
            separator = ","
        yield row.conv_id, row.depth, digest.hexdigest()

    digests = flat_map_sorted_groups(
        trie.ends,
        node_key,
        ["members"],
        hash_member_ids,
        columns(conv_id=LONG, depth=LONG, ends_sha256=TEXT),
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )


def repair_digests(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Repair transcripts and report each one's errors, edits and a digest of the repaired result."""
    return repair.audit_repairs(turns, conversations)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each embedding whose ID is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )
