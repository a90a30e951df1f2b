"""Exact Jaccard verification of links within candidate groups, without materialising a row per pair.

Four lossless optimisations keep large groups tractable:

1. Shingles unique to one set cannot be in an intersection, so they are dropped and count only towards
   set size. Sets with too few left to link, such as a page that only quotes a popular passage, are pruned.
2. Sets with the same size and remaining shingles have the same links. They are deduplicated into one
   weighted *shape*, so any number of pages generated from one template are compared once.
3. By the triangle inequality, shapes within half the maximum Jaccard distance of a central shape form
   a clique. Links within this *core* of a large group are counted without pairwise comparison.
4. The remaining shapes are hashed into blocks and compared in tiles (pairs of blocks). A shape is
   replicated only to tiles where it shares a forest node with another shape, so the cost of a long
   chain of overlapping texts is proportional to its links. Each tile emits only each shape's link
   count and enough edges to preserve the connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.operators.components import connected_components
from playtrace.operators.keys import aggregate_by_key
from playtrace.session import (
    inline_if_small,
    materialize,
    materialized,
    get_shuffle_partitions,
)

_SHINGLES_PER_BLOCK = 1 << 20
_MAX_MATRIX_CELLS = 1 << 22


def verify_candidate_links(
    sets: DataFrame, members: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return ``digest``, ``cluster`` and ``partners`` for each set linked to at least one other.

    ``sets`` has a unique ``digest``, its candidate ``group``, its ``shingles`` and the number of
    ``copies`` it represents. ``members`` pairs each shared ``node`` with a ``vertex``, the hash of a
    digest. ``partners`` is the total copy count of a set's neighbours, and ``cluster`` identifies its
    connected component.
    """

    def compare(tile: pa.Table) -> pa.Table:
        return compare_tile(tile, threshold)

    with (
        materialized(_drop_unshared_shingles(sets, threshold)) as shaped,
        materialized(_summarise_shapes(shaped, threshold, block_size)) as shapes,
    ):
        tiles = _tiles(shaped, shapes, members, block_size).groupBy(
            "group", "row", "column"
        )
        tile_links = tiles.applyInArrow(
            compare, "shape binary, root binary, reach long"
        )
        core_shapes = shapes.filter("in_core")
        core_links = core_shapes.join(
            aggregate_by_key(
                core_shapes, ["group"], root=F.min("shape"), reach=F.sum("weight")
            ),
            "group",
        )
        with materialized(
            tile_links.union(core_links.select(*tile_links.columns))
        ) as links:
            return materialize(_count_links_per_set(shaped, links, threshold))


def _count_links_per_set(
    shaped: DataFrame, links: DataFrame, threshold: float
) -> DataFrame:
    edges = links.filter("root < shape").select(
        F.col("root").alias("low"), F.col("shape").alias("high")
    )
    clusters = connected_components(edges).withColumnRenamed("node", "shape")
    # A self-linked shape counts each of its sets as its own partner, so subtract those copies.
    has_self_link = F.col("kept") / (2 * F.col("size") - F.col("kept")) >= threshold
    partners = F.col("reach") - F.when(has_self_link, F.col("copies")).otherwise(0)
    cluster = F.min(F.coalesce("component", "shape"))
    totals = aggregate_by_key(
        links.join(clusters, "shape", "left"),
        ["shape"],
        reach=F.sum("reach"),
        cluster=cluster,
    )
    return (
        shaped.join(totals, "shape")
        .select("digest", "cluster", partners.alias("partners"))
        .filter("partners > 0")
    )


def _drop_unshared_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """Drop shingles unique to one set, prune sets that cannot meet ``threshold``, and add ``shape``.

    Sets are keyed by a hash. Collisions are harmless: they only subtract shingles a set does not contain.
    """
    sets = sets.withColumn("owner", F.xxhash64("digest"))
    unshared = (
        sets.select("owner", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("owner").alias("owner"))
        .filter("holders = 1")
        .groupBy("owner")
        .agg(F.collect_list("shingle").alias("private"))
    )
    shared = F.coalesce(F.array_except("shingles", "private"), "shingles")
    shape = F.unhex(F.md5(F.to_json(F.struct("group", "size", "shared"))))
    return (
        sets.join(unshared, "owner", "left")
        .select(
            "digest",
            "group",
            "copies",
            F.size("shingles").cast("long").alias("size"),
            shared.alias("shared"),
        )
        .withColumn("kept", F.size("shared"))
        .filter(F.col("kept") / F.col("size") >= threshold)
        .withColumn("shape", shape)
    )


def _count_blocks(condition: Column, block_size: int) -> Column:
    """Count the blocks needed for a group's shapes matching ``condition``, by shape or shingle count, whichever needs more."""
    n_shingles = F.sum(F.when(condition, F.col("kept")))
    return F.ceil(
        F.greatest(F.count_if(condition) / block_size, n_shingles / _SHINGLES_PER_BLOCK)
    )


def _summarise_shapes(
    shaped: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return one row per shape with its ``weight``, a representative ``digest`` and an ``in_core`` flag."""
    shapes = aggregate_by_key(
        shaped,
        ["group", "shape", "kept", "size"],
        weight=F.sum("copies"),
        digest=F.min("digest"),
    )
    centre_digest = F.max(F.struct("weight", F.col("kept") / F.col("size"), "digest"))[
        "digest"
    ]
    groups = aggregate_by_key(
        shapes,
        ["group"],
        blocks=_count_blocks(F.lit(True), block_size),
        central=centre_digest,
    )
    large_group_sets = shaped.join(
        inline_if_small(groups.filter("blocks > 1")), "group"
    )
    centres = large_group_sets.filter("digest = central").select(
        "group", F.col("shared").alias("centre")
    )
    overlap = F.size(F.array_intersect("shared", "centre"))
    is_near_centre = (
        overlap / (F.col("size") + F.size("centre") - overlap) > (1 + threshold) / 2
    )
    core_flags = aggregate_by_key(
        large_group_sets.join(centres, "group"),
        ["shape"],
        in_core=F.bool_and(is_near_centre),
    )
    return shapes.join(core_flags, "shape", "left").fillna({"in_core": False})


def _tiles(
    shaped: DataFrame, shapes: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Assign each shape to the diagonal tile of its ``block`` and to each tile shared with a candidate's block.

    Core blocks are numbered after the outer (non-core) blocks and are paired only with those.
    """
    in_core = F.col("in_core")
    n_outer = F.col("outer_blocks")
    n_core = F.col("core_blocks")
    shape_hash = F.xxhash64("shape")
    block_counts = {
        "outer_blocks": _count_blocks(~in_core, block_size),
        "core_blocks": _count_blocks(in_core, block_size),
    }
    block = F.when(in_core, n_outer + F.pmod(shape_hash, n_core)).otherwise(
        F.pmod(shape_hash, n_outer)
    )
    with_block_counts = shapes.join(
        aggregate_by_key(shapes, ["group"], **block_counts).filter(n_outer > 0), "group"
    )
    shape_blocks = materialize(with_block_counts.withColumn("block", block))

    # Sets of one shape are equally similar to any other set, so one representative's nodes are enough.
    shape_nodes = shape_blocks.filter(n_outer + n_core > 1).join(
        members, F.xxhash64("digest") == F.col("vertex")
    )
    node_blocks = aggregate_by_key(shape_nodes, ["node", F.col("block").alias("other")])
    block_pairs = shape_nodes.join(node_blocks, "node").filter(
        (F.col("block") != F.col("other")) & (F.least("block", "other") < n_outer)
    )
    assignments = (
        block_pairs.select("shape", "other")
        .distinct()
        .union(shape_blocks.filter(~in_core).select("shape", "block"))
    )
    return (
        shape_blocks.join(assignments, "shape")
        .join(shaped.select("digest", "shared"), "digest")
        .withColumns(
            {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
        )
        .select("group", "row", "column", "block", "shape", "weight", "size", "shared")
        # An explicit partition count stops AQE from coalescing the tiles into a few tasks.
        .repartition(
            get_shuffle_partitions(shaped.sparkSession), "group", "row", "column"
        )
    )


def compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked ``shape`` with its ``reach`` (total linked weight) and ``root`` (smallest connected shape in the tile)."""
    tile = tile.sort_by("shape")
    block, row, column, size, weight = (
        tile[name].to_numpy() for name in ("block", "row", "column", "size", "weight")
    )
    overlaps = _pairwise_intersection_sizes(tile["shared"].combine_chunks())
    adjacency = overlaps / (size[:, None] + size - overlaps) >= threshold
    adjacency &= block[:, None] + block == row + column
    roots = np.arange(len(block))
    while (
        (min_neighbour_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
        < roots
    ).any():
        roots = np.minimum(roots, min_neighbour_roots)
        roots = roots[roots]
    linked_weight = adjacency @ weight
    return pa.table(
        {
            "shape": tile["shape"],
            "root": tile["shape"].take(roots),
            "reach": linked_weight,
        }
    ).filter(linked_weight > 0)


def _pairwise_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying the incidence matrix by its transpose in column chunks."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_indices = sets.value_parent_indices().to_numpy()[order]
    columns = np.cumsum(np.concatenate([[False], shingles[1:] != shingles[:-1]]))
    width = min(_MAX_MATRIX_CELLS // len(sets), columns[-1] + 1)
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, columns[-1] + 1, width):
        chunk = slice(*columns.searchsorted([start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
