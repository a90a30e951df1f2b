"""Find the best root-to-leaf paths in reply trees by pointer jumping with self-joins.

The number of passes is logarithmic in the tree depth. Each pass is materialized to the shared folder
and holds only ids and sums for the messages that have not reached their root yet, so one deep tree
does not cause the shallow ones to be reshuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.session import materialize, union_all


def find_best_paths(links: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``max_branches`` paths, or on all paths if ``None``.

    ``links`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``. The result has ``conv_id``,
    ``branch`` (1 is the best), ``path_score``, ``message_id`` and ``position`` (0 is the root).

    A path's score is the mean of its message scores, treating null as 0. Ties go to the longer path,
    then to the smaller leaf id. A message whose parent is null, missing or itself is a root. Duplicate
    messages are merged using the smallest parent id and highest score. Null ids are treated as regular
    ids. Messages in a reply cycle have no root and are excluded from all paths.
    """
    passes = _run_pointer_jumping(_init_paths(links))
    parents = passes[0].select(F.col("above").alias("node")).distinct()
    paths = (
        _union_rooted_paths(passes)
        .join(parents, "node", "left_anti")
        .withColumn("path_score", F.expr("score / length"))
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        F.desc("path_score"), F.desc("length"), "node"
    )
    leaves = paths.select(
        F.row_number().over(rank_window).alias("branch"),
        "path_score",
        "node",
        (F.col("length") - 1).alias("position"),
    )
    if max_branches is not None:
        leaves = leaves.filter(F.col("branch") <= max_branches)
    path_nodes = _with_ancestors(materialize(leaves), passes)
    return path_nodes.select(
        "node.conv_id", "branch", "path_score", "node.message_id", "position"
    )


def link_turns(turns: DataFrame) -> DataFrame:
    """Build ``links`` for linear transcripts, where each ``turn`` replies to the previous one (nulls last)."""
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("message_id"))
    )
    messages = turns.select("conv_id", F.col("turn").alias("message_id")).distinct()
    return messages.withColumns({"parent_id": previous_id, "score": F.lit(0.0)})


def node_key(message_id: Column) -> Column:
    """Return a null-safe join key for a message."""
    return F.struct("conv_id", message_id.alias("message_id"))


def _init_paths(links: DataFrame) -> DataFrame:
    """Create a path of length 1 for each ``node``. ``above`` is its parent, or null for a root."""
    parent_id = F.col("parent_id").cast(links.schema["message_id"].dataType)
    messages = links.groupBy("conv_id", "message_id").agg(
        F.min(F.nullif(parent_id, F.col("message_id"))).alias("parent_id"),
        F.zeroifnull(F.max(F.nanvl(F.col("score").cast("double"), F.lit(0.0)))).alias(
            "score"
        ),
    )
    nodes = messages.select(
        node_key(F.col("message_id")).alias("node"),
        F.when(F.isnotnull("parent_id"), node_key(F.col("parent_id"))).alias("parent"),
        "score",
    )
    existing_nodes = nodes.select(F.col("node").alias("above"))
    with_parents = nodes.join(existing_nodes, F.col("parent") == F.col("above"), "left")
    return with_parents.select(
        "node", "above", F.lit(1).cast("long").alias("length"), "score"
    )


def _run_pointer_jumping(initial_paths: DataFrame) -> list[DataFrame]:
    """Run pointer jumping and return the DataFrame of each pass.

    In pass ``k``, a row aggregates up to ``2 ** k`` messages from its node upwards and points to the next ancestor.
    A node can be a jump target only if it was one in the previous pass. A node that has reached its root
    therefore stays in the join, as an ``anchor``, only while each pass still targets it.
    """
    passes = [materialize(initial_paths)]
    unresolved_count = None
    targets = passes[0]
    while True:
        unresolved = passes[-1].filter("above IS NOT NULL")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            return passes
        ancestor_paths = targets.select(F.struct("*").alias("upper"))
        extended_paths = materialize(
            unresolved.join(
                ancestor_paths, F.col("above") == F.col("upper.node")
            ).select(
                "node",
                "upper.above",
                (F.col("length") + F.col("upper.length")).alias("length"),
                (F.col("score") + F.col("upper.score")).alias("score"),
                F.when(F.isnull("upper.above"), F.col("upper")).alias("anchor"),
            )
        )
        passes.append(extended_paths.drop("anchor"))
        targets = passes[-1].unionByName(
            extended_paths.select("anchor").dropna().distinct().select("anchor.*")
        )


def _with_ancestors(leaves: DataFrame, passes: list[DataFrame]) -> DataFrame:
    """Add a row for each ancestor of a leaf using binary lifting, from the longest jump to the shortest.

    Every distance is a unique sum of distinct powers of two, so each ancestor is visited once. A leaf is
    included starting from the longest jump that does not exceed its depth.
    """
    position = F.col("position")
    path_nodes = leaves.limit(0)
    for level in reversed(range(len(passes) - 1)):
        jumps = passes[level].filter("above IS NOT NULL").select("node", "above")
        current = F.struct("node", "position")
        ancestor = F.struct(
            F.col("above").alias("node"), (position - 2**level).alias("position")
        )
        visited = F.when(F.isnull("above"), F.array(current)).otherwise(
            F.array(current, ancestor)
        )
        path_nodes = path_nodes.unionByName(
            leaves.filter(F.shiftright(position, level) == 1)
        )
        path_nodes = path_nodes.join(jumps, "node", "left").select(
            "branch", "path_score", F.inline(visited)
        )
    return path_nodes.unionByName(leaves.filter(position == 0))


def _union_rooted_paths(passes: list[DataFrame]) -> DataFrame:
    return union_all(passes).filter("above IS NULL")
