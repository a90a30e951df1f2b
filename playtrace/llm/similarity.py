"""Self-join a corpus on the Jaccard similarity of word shingles.

Documents with identical shingle sets are first deduplicated by digest. The distinct sets are indexed in
an LSH forest, whose prefixes are shortened until the target recall is reached. Sets connected through
shared nodes form a candidate group, and every pair that shares a node is then verified exactly. There
are no false positives, and a similar pair is missed only if it shares no node in any tree.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from playtrace.llm.forest import LshForest, RecallProbes, find_shared_nodes
from playtrace.llm.rows import keep_rows, select_rows_by_key, row_key
from playtrace.llm.verification import verify_candidate_links
from playtrace.llm.workers import share
from playtrace.operators.components import connected_components
from playtrace.operators.keys import aggregate_by_key
from playtrace.session import (
    intermediate_tables,
    materialize,
    materialized,
    create_scratch_folder,
    scratch_scope,
)

# Limit the number and character length of the texts used to measure recall, to bound the broadcast size.
PROBES, PROBE_LENGTH = 256, 8000
BLOCK_SIZE = 512


class _DuplicateClusters(NamedTuple):
    """Near-duplicate cluster assignments and recall probe metrics.

    ``documents`` has each document's ``row_key`` and ``digest``. ``digests`` has each digest's minimum
    ``row_key``, the minimum key in its cluster (``leader``) and ``n_links``.
    """

    documents: DataFrame
    digests: DataFrame
    probe_links: int
    probe_recall: float | None


def jaccard_join(
    documents: DataFrame, forest: LshForest = LshForest(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``n_links`` counts the other rows that meet the similarity threshold, including duplicate texts and rows.
    A cluster is a connected component of these links, and ``class_id`` is its smallest ``doc_id``. Null
    texts and texts without words are duplicates of each other. A task compares about ``block_size`` by
    ``block_size`` sets at a time. Every row also has ``probe_links``, the number of links found by brute
    force from sampled texts to non-identical ones, and ``probe_recall``, the fraction of those links that
    the forest found (null if there are none).
    """
    with _cluster_documents(documents, forest, block_size) as clusters, materialized(
        clusters.digests
    ) as digests:
        clustered = clusters.documents.join(digests.drop("row_key"), "digest").select(
            "row_key.doc_id",
            F.col("leader.doc_id").alias("class_id"),
            "n_links",
            F.lit(clusters.probe_links).cast("long").alias("probe_links"),
            F.lit(clusters.probe_recall).cast("double").alias("probe_recall"),
        )
        return materialize(clustered)


def drop_near_duplicates(
    documents: DataFrame, forest: LshForest = LshForest(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` from each ``jaccard_join`` cluster, unchanged."""
    with _cluster_documents(documents, forest, block_size) as clusters:
        leaders = materialize(
            clusters.digests.filter("row_key = leader").select("row_key")
        )
        return keep_rows(documents, leaders, clusters.documents)


@contextmanager
def _cluster_documents(
    documents: DataFrame, forest: LshForest, block_size: int
) -> Iterator[_DuplicateClusters]:
    documents = documents.select("doc_id", "text")

    @F.arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [forest.shingles(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    links_folder = create_scratch_folder(documents.sparkSession, "links")
    with intermediate_tables() as materialize_temp:
        signatures = materialize_temp(_compute_signatures(documents, forest))
        digests = materialize_temp(
            aggregate_by_key(
                signatures, ["digest"], row_key=F.min("row_key"), copies=F.count("*")
            )
        )
        depth_counts = dict(
            signatures.select(F.explode("matched_depths").alias("depth"))
            .groupBy("depth")
            .count()
            .collect()
        )
        depth = forest.search_depth(depth_counts)
        with scratch_scope(documents.sparkSession):
            members = _get_node_members(signatures, depth)
            candidates = materialize(
                digests.join(
                    _find_candidate_groups(members),
                    F.xxhash64("digest") == F.col("vertex"),
                )
            )
            texts = select_rows_by_key(documents, candidates.drop("vertex"))
            shingle_sets = materialize(
                texts.withColumn("shingles", shingles_udf("text")).drop(
                    "doc_id", "text"
                )
            )
            verified = materialize(
                verify_candidate_links(
                    shingle_sets, members, forest.threshold, block_size
                ),
                links_folder,
            )

        leaders = aggregate_by_key(
            verified.join(digests, "digest"), ["cluster"], leader=F.min("row_key")
        )
        clusters = digests.join(
            verified.join(leaders, "cluster"), "digest", "left"
        ).select(
            "digest",
            "row_key",
            F.coalesce("leader", "row_key").alias("leader"),
            (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
        )
        probe_links = sum(depth_counts.values())
        recalled_links = sum(
            count
            for matched_depth, count in depth_counts.items()
            if matched_depth >= depth
        )
        yield _DuplicateClusters(
            signatures.select("row_key", "digest"),
            clusters,
            probe_links,
            recalled_links / probe_links if probe_links else None,
        )
    links_folder.remove()


def _compute_signatures(documents: DataFrame, forest: LshForest) -> DataFrame:
    sample_hash = F.xxhash64("doc_id", "text")
    # Downsample first so that each task does not send a full top-N result of its own.
    downsampled = documents.filter(
        sample_hash % max(documents.count() // PROBES, 1) == 0
    )
    probe_texts = (
        downsampled.filter(F.length("text") <= PROBE_LENGTH)
        .orderBy(sample_hash)
        .limit(PROBES)
        .select("text")
        .distinct()
    )
    probes = share(
        documents.sparkSession,
        RecallProbes(forest, [row.text for row in probe_texts.collect()]),
    )

    def compute_signature(text: str | None) -> tuple:
        shingles = forest.shingles(text)
        labels = forest.labels(shingles)
        return (
            xxh3_128_digest(shingles.tobytes()),
            labels,
            probes.value.matched_depths(shingles, labels),
        )

    @F.arrow_udf("digest binary, labels array<long>, matched_depths array<int>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        fields = {
            "digest": pa.binary(),
            "labels": pa.list_(pa.int64()),
            "matched_depths": pa.list_(pa.int32()),
        }
        return pa.array(
            [compute_signature(text.as_py()) for text in texts], pa.struct(fields)
        )

    return documents.select(
        row_key().alias("row_key"), signature_udf("text").alias("signed")
    ).select("row_key", "signed.*")


def _get_node_members(signatures: DataFrame, depth: int) -> DataFrame:
    """Return a row for each ``vertex`` (digest hash) in each shared ``node`` at the given depth."""
    vertex_labels = signatures.select(
        F.xxhash64("digest").alias("vertex"), "labels"
    ).distinct()
    return materialize(
        find_shared_nodes(vertex_labels, depth).select(
            F.xxhash64("tree", "prefix").alias("node"), "vertex"
        )
    )


def _find_candidate_groups(members: DataFrame) -> DataFrame:
    """Return the connected component (``group``) of each ``vertex`` that shares a node with another vertex."""
    star_edges = members.join(
        aggregate_by_key(members, ["node"], low=F.min("vertex")), "node"
    )
    edges = materialize(
        star_edges.filter("low < vertex")
        .select("low", F.col("vertex").alias("high"))
        .distinct()
    )
    return connected_components(edges).withColumnsRenamed(
        {"node": "vertex", "component": "group"}
    )
