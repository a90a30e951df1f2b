"""Build a trie of conversation prefixes and count the tokens that prefix caching would save.

Texts are hashed before any shuffle. Conversations, as sequences of digests, are sorted and split
into shards, and each shard's trie is encoded as balanced parentheses. A node's members are
contiguous in sort order, so only the nodes on a shard's first and last paths (its *spines*) can
span shards, and only those are merged afterwards. This handles skew: a prefix or whole
conversation shared by a third of the corpus is spread over as many shards as needed.

Long conversations are split into segments to bound row size and spine depth. A segment's path
starts with an *anchor*, the digest of all preceding turns, so the segments below a node form a
separate subtree. These subtrees are aggregated first and their totals propagated to their ancestors.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.llm.columns import WORD_PATTERN
from playtrace.llm.parentheses import BalancedParentheses
from playtrace.llm.turns import TURNS_PER_BLOCK, assign_blocks, add_turn_positions
from playtrace.session import intermediate_tables, materialize, get_shuffle_partitions
from playtrace.workers import prepare_workers

_DIGEST_BYTES = 16
_SEGMENT_KEY = ["conv_id", "base"]
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SUBTREE_TOTAL_COLUMNS = ("children_below", "leaves_below", "saved_below")
_SHARD_NODES_SCHEMA = """
    shard long, node long, parent long, prefix binary, level long, depth long, conv_id long, parent_conv_id long,
    words long, is_leaf boolean, n_convs long, n_children long, n_leaves long, saved_tokens long, members array<long>
"""

type _Store = Callable[[DataFrame], DataFrame]


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by prefix length in turns (``depth``) and the lowest ``conv_id`` with that prefix.

    ``nodes`` also has these columns:

    - ``parent_conv_id``: the parent node's ``conv_id``; null for the root, which is the empty prefix.
    - ``n_convs``: the number of conversations that start with the prefix (the node's members).
    - ``n_children``, ``n_leaves``: the number of children, and of leaves in the subtree including the node.
    - ``saved_tokens``: the subtree sum of ``n_convs - 1`` times the word count of each node's last turn.

    ``ends`` lists the ``members`` that end at each node, in ascending order. Nodes with none are
    omitted, and very long lists are split across rows with non-overlapping ID ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build the prefix trie of transcripts. ``conversations`` may add ``conv_id`` values that have no turns.

    Turns are compared by role and full text, with nulls treated as empty. A null ``turn`` sorts
    first, ties on ``turn`` are broken by digest, and duplicate rows count as separate turns.
    Rows with a null ``conv_id`` and any extra columns are ignored. With no conversations, the
    trie has no root. ``segment_turns`` does not affect the result.
    """
    role, text = F.col("role"), F.col("text")
    digests = assign_blocks(turns, segment_turns).select(
        "conv_id",
        "block",
        "turn",
        _digest(F.length(role), role, text).alias("digest"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).alias("words"),
    )
    with intermediate_tables() as store:
        segments = store(_build_segments(store(digests), conversations, segment_turns))
        anchors = store(_compute_anchors(segments, segment_turns))
        paths = segments.join(anchors, _SEGMENT_KEY, "left").select(
            *_SEGMENT_KEY,
            F.concat(
                F.coalesce("anchor", F.lit(bytes(_DIGEST_BYTES))), "digests"
            ).alias("path"),
            F.array_prepend("words", 0).alias("words"),
        )
        subtree_totals = store(
            _compute_subtree_totals(paths, anchors, segment_turns, store)
        )
        shard_nodes = materialize(
            _build_shard_nodes(
                paths.join(subtree_totals, _SEGMENT_KEY, "left").fillna(0)
            )
        )
    nodes, ends = _merge_spines(shard_nodes, materialize)
    # Deduplicate boundary nodes: the last node of a full segment is also the next segment's anchor.
    return PrefixTrie(
        nodes.filter("level > 0 OR depth = 0").drop("level"),
        ends.filter(F.col("level") < segment_turns).drop("level"),
    )


def _digest(*parts: Column) -> Column:
    return F.unhex(
        F.left(F.sha2(F.concat_ws(":", *parts), 256), F.lit(2 * _DIGEST_BYTES))
    )


def _build_segments(
    digests: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Group turn ``digests`` and ``words`` into segments starting at ``base``. A final segment is never full."""
    rows_to_count = digests.select("conv_id", "digest")
    if conversations is not None:
        conv_ids = conversations.select(F.col("conv_id").cast("long")).dropna()
        rows_to_count = rows_to_count.unionByName(conv_ids, allowMissingColumns=True)
    end_markers = rows_to_count.groupBy("conv_id").agg(F.count("digest").alias("place"))
    position = F.col("place")
    turn = F.when(F.isnotnull("digest"), F.struct("place", "digest", "words"))
    concatenated_digests = F.unhex(
        F.array_join(F.transform("turns.digest", lambda digest: F.hex(digest)), "")
    )
    return (
        add_turn_positions(digests, ["digest"])
        .unionByName(end_markers, allowMissingColumns=True)
        .groupBy("conv_id", (position - position % segment_turns).alias("base"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(*_SEGMENT_KEY, concatenated_digests.alias("digests"), "turns.words")
    )


def _compute_anchors(segments: DataFrame, segment_turns: int) -> DataFrame:
    """Compute the ``anchor`` of each segment after the first from 128-bit hashes of all preceding segments."""
    cumulative_window = Window.partitionBy("conv_id").orderBy("base")
    hashed = segments.filter(F.size("words") == segment_turns).select(
        *_SEGMENT_KEY,
        *(
            F.xxhash64(F.lit(half), "base", "digests").alias(half)
            for half in ("low", "high")
        ),
    )
    anchor = _digest(
        F.bit_xor("low").over(cumulative_window),
        F.bit_xor("high").over(cumulative_window),
    )
    return hashed.withColumn("anchor", anchor).select(
        "conv_id", (F.col("base") + segment_turns).alias("base"), "anchor"
    )


def _compute_subtree_totals(
    paths: DataFrame, anchors: DataFrame, segment_turns: int, store: _Store
) -> DataFrame:
    """Compute the totals of the subtrees below each full segment.

    A subtree is attributed only to its lowest ``conv_id``, so summing over an ancestor's members
    counts it once. Its leaves replace its anchor, which would otherwise count as one leaf.
    """
    zero_totals = dict.fromkeys(_SUBTREE_TOTAL_COLUMNS, F.lit(0).cast("long"))
    if anchors.isEmpty():
        return anchors.select(*_SEGMENT_KEY).withColumns(zero_totals)
    nodes, _ = _merge_spines(
        store(_build_shard_nodes(paths.filter("base > 0").withColumns(zero_totals))),
        store,
    )
    subtree_roots = nodes.filter("level = 0").withColumnRenamed("depth", "base")
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("base"))
    totals = anchors.join(subtree_roots, _SEGMENT_KEY, "left").select(
        *_SEGMENT_KEY,
        F.col("n_children").alias("children_below"),
        F.sum(F.col("n_leaves") - 1).over(suffix_window).alias("leaves_below"),
        F.sum("saved_tokens").over(suffix_window).alias("saved_below"),
    )
    return totals.withColumn("base", F.col("base") - segment_turns)


def _build_shard_nodes(paths: DataFrame) -> DataFrame:
    """Build each shard's nodes with shard-local totals. A shard is one Arrow batch of sorted paths."""
    prepare_workers(paths.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, batch in enumerate(
            batches, start=TaskContext.get().partitionId() << 32
        ):
            yield _encode_shard(shard_id, batch)

    partitioned_paths = paths.repartitionByRange(
        get_shuffle_partitions(paths.sparkSession), "path", "conv_id"
    )
    return partitioned_paths.sortWithinPartitions("path", "conv_id").mapInArrow(
        encode_batches, _SHARD_NODES_SCHEMA
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return prefix sums with a leading zero, so any range sum is a single subtraction."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _common_prefix_lengths(
    paths: list[bytes], lengths: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the number of leading digests each path shares with the previous path."""
    digests = np.frombuffer(b"".join(paths), np.uint64).reshape(len(levels), -1)
    prev_lengths = np.repeat(np.concatenate([[0], lengths[:-1]]), lengths)
    is_match = (levels < prev_lengths) & (
        digests == digests[np.arange(len(levels)) - prev_lengths]
    ).all(axis=1)
    return np.minimum.reduceat(
        np.where(is_match, np.repeat(lengths, lengths), levels),
        _prefix_sums(lengths)[:-1],
    )


def _encode_shard(shard_id: int, segments: pa.RecordBatch) -> pa.RecordBatch:
    paths = segments["path"].to_pylist()
    conv_ids = segments["conv_id"].to_numpy()
    lengths = segments["words"].value_lengths().to_numpy().astype(np.int64)
    levels = np.arange(lengths.sum()) - np.repeat(_prefix_sums(lengths)[:-1], lengths)
    shared_lengths = _common_prefix_lengths(paths, lengths, levels)
    # Each sorted path's unshared suffix adds the next nodes in preorder. Node 0 is a virtual root above all anchors.
    is_new = levels >= np.repeat(shared_lengths, lengths)
    levels = levels[is_new]
    word_counts = segments["words"].flatten().to_numpy()[is_new].astype(np.int64)
    tree = BalancedParentheses(np.concatenate([[0], levels + 1]))

    nodes = np.arange(1, len(levels) + 1)
    opens = tree.opens[1:]
    all_closes = tree.find_close(tree.opens)
    closes = all_closes[1:]
    node_by_close = np.zeros(len(tree.bits), np.int64)
    node_by_close[closes] = nodes
    parents = node_by_close[tree.find_enclosing_close(opens)]
    subtree_end = tree.rank_open(closes)

    # A node's members are ``paths[start:stop]``; of those, ``paths[start:terminal_stop]`` end at the node.
    path_offsets = _prefix_sums(np.bincount(np.cumsum(lengths - shared_lengths)))
    start = path_offsets[nodes]
    terminal_stop = path_offsets[nodes + 1]
    stop = path_offsets[subtree_end]
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([start, stop]).ravel()
    )[::2]
    cumulative_saved = _prefix_sums(
        np.concatenate([[0], (stop - start - 1) * word_counts])
    )
    children_below, leaves_below, saved_below = (
        _prefix_sums(segments[name].to_numpy()) for name in _SUBTREE_TOTAL_COLUMNS
    )

    prefixes = np.full(len(nodes), None)
    for index in np.flatnonzero((start == 0) | (stop == len(paths))):
        prefixes[index] = sha256(
            paths[start[index]][: (levels[index] + 1) * _DIGEST_BYTES]
        ).digest()
    child_counts = np.bincount(parents, minlength=len(nodes) + 1)[1:]
    return pa.record_batch(
        {
            "shard": np.full(len(nodes), shard_id),
            "node": nodes,
            "parent": parents,
            "prefix": pa.array(prefixes, pa.binary()),
            "level": levels,
            "depth": segments["base"].to_numpy()[start] + levels,
            "conv_id": min_conv_ids,
            "parent_conv_id": pa.array(min_conv_ids[parents - 1], mask=parents == 0),
            "words": word_counts,
            "is_leaf": closes == opens + 1,
            "n_convs": stop - start,
            "n_children": child_counts
            + children_below[terminal_stop]
            - children_below[start],
            "n_leaves": tree.rank_leaf(closes)
            - tree.rank_leaf(opens)
            + leaves_below[stop]
            - leaves_below[start],
            "saved_tokens": cumulative_saved[subtree_end]
            - cumulative_saved[nodes]
            + saved_below[stop]
            - saved_below[start],
            "members": pa.ListArray.from_arrays(
                path_offsets[1:].astype(np.int32), conv_ids
            ),
        }
    )


def _merge_spines(shard_nodes: DataFrame, store: _Store) -> tuple[DataFrame, DataFrame]:
    """Merge spines across shards and return all nodes and ends, each with its ``level`` below the anchor.

    A node is *reopened* if an earlier shard also contains it; such nodes form a prefix of the
    shard's first path. Before partial totals are summed, each reopened node is corrected for the
    shard boundary: its first member also saves tokens, its reopened child was already counted, and
    a leaf in the previous shard is either a duplicate or no longer a leaf.
    """
    prefix_window = Window.partitionBy("prefix").orderBy("shard")
    full_prefix_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_window = Window.partitionBy("shard").orderBy(F.desc("node"))
    is_reopened = F.isnotnull("was_leaf")
    boundary_words = F.sum(F.when(is_reopened, F.col("words")).otherwise(0)).over(
        suffix_window
    )
    has_reopened_child = F.count_if(is_reopened).over(suffix_window) > 1
    spines = store(
        shard_nodes.filter(F.isnotnull("prefix"))
        .drop("members")
        .withColumns(
            {
                "was_leaf": F.lag("is_leaf").over(prefix_window),
                "conv_id": F.min("conv_id").over(full_prefix_window),
            }
        )
        .withColumns(
            {
                "saved_tokens": F.col("saved_tokens") + boundary_words,
                "n_children": F.col("n_children") - has_reopened_child.cast("long"),
                "n_leaves": F.col("n_leaves")
                - F.count_if("was_leaf").over(suffix_window),
            }
        )
    )
    merged = spines.withColumns(
        {name: F.sum(name).over(full_prefix_window) for name in _TOTAL_COLUMNS}
    ).filter(~is_reopened)
    non_spine_nodes = shard_nodes.filter(F.isnull("prefix")).drop("members")
    min_conv_ids = spines.select("shard", "node", F.col("conv_id").alias("smallest"))

    nodes = (
        non_spine_nodes.unionByName(merged.drop("was_leaf"))
        .join(
            min_conv_ids.withColumnRenamed("node", "parent"),
            ["shard", "parent"],
            "left",
        )
        .withColumn("parent_conv_id", F.coalesce("smallest", "parent_conv_id"))
        .select("conv_id", "depth", "parent_conv_id", *_TOTAL_COLUMNS, "level")
    )
    ends = (
        shard_nodes.filter(F.size("members") > 0)
        .join(min_conv_ids, ["shard", "node"], "left")
        .select(
            F.coalesce("smallest", "conv_id").alias("conv_id"),
            "depth",
            "members",
            "level",
        )
    )
    return nodes, ends
