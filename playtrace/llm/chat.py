"""Format conversations as training text with a loss mask, using built-in Spark expressions.

Each turn is rendered as ``### role: text</turn>`` followed by a newline. To prevent a message from
injecting a turn, roles and texts are escaped: backslashes are doubled, and a backslash is inserted
after the first character of each delimiter. Removing each escaping backslash reverses both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.llm.columns import let, offsets, or_empty, with_substrings
from playtrace.llm.reply_trees import find_best_paths, link_turns, node_key
from playtrace.operators.keys import aggregate_by_key, with_keys, without_keys
from playtrace.session import materialize

TURN_START, ROLE_END, TURN_END = "###", ": ", "</turn>"
LOSS_ROLES = ("assistant",)
LARGE_TREE_ROWS = 1024

_OPENING = f"{TURN_START} "
_CLOSING = f"{TURN_END}\n"


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    loss_roles: Sequence[str] = LOSS_ROLES,
) -> DataFrame:
    """Format each of a tree's best paths as a conversation; see ``find_best_paths`` and ``format_paths``.

    ``messages`` must have ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.
    """
    return format_paths(find_best_paths(messages, max_branches), messages, loss_roles)


def format_transcripts(
    turns: DataFrame, loss_roles: Sequence[str] = LOSS_ROLES
) -> DataFrame:
    """Format all rows of each ``conv_id`` as a single-branch conversation, ordered by ``turn``."""
    messages = turns.select(
        "conv_id", F.col("turn").alias("message_id"), "role", "text"
    )
    return format_paths(find_best_paths(link_turns(turns)), messages, loss_roles)


def format_paths(
    paths: DataFrame,
    messages: DataFrame,
    loss_roles: Sequence[str] = LOSS_ROLES,
    tree_rows: int = LARGE_TREE_ROWS,
) -> DataFrame:
    """Return ``conv_id``, ``branch``, ``path_score``, ``formatted`` text and ``loss_spans`` for each path.

    The spans (``start`` and exclusive ``end``, in code points) cover message texts from ``loss_roles``.
    Null roles and texts are rendered as empty strings. Rows with duplicate message ids are all
    included, ordered by role and then text. Each path must fit in a single string.

    Trees with at most ``tree_rows`` rows are matched to their paths in one task, so their texts are
    shuffled once. Larger trees are partitioned by message and then aggregated per path.
    """
    contents = messages.select(
        "conv_id",
        "message_id",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    positions = paths.select(
        "conv_id",
        "message_id",
        F.struct("branch", "path_score", "position").alias("place"),
    )
    large_trees = _find_large_trees(contents, tree_rows)
    by_tree = _attach_messages_by_window(
        without_keys(contents, large_trees), without_keys(positions, large_trees)
    )
    by_message = _attach_messages_by_join(
        with_keys(contents, large_trees), with_keys(positions, large_trees)
    )
    path_turns = _collect_path_turns(by_tree).unionByName(
        _collect_path_turns(by_message)
    )

    def render_turn(turn: Column) -> Column:
        role = _escape(turn["role"], TURN_START, TURN_END, ROLE_END)
        return F.struct(
            F.concat(F.lit(_OPENING), role, F.lit(ROLE_END)).alias("head"),
            _escape(turn["text"], TURN_START, TURN_END).alias("body"),
            turn["role"].isin(*loss_roles).alias("has_loss"),
        )

    def get_loss_span(turn: Column, start: Column) -> Column:
        start += F.length(turn["head"])
        return F.when(
            turn["has_loss"],
            F.struct(
                start.alias("start"), (start + F.length(turn["body"])).alias("end")
            ),
        )

    def render_conversation(turns: Column) -> Column:
        parts = F.transform(
            turns, lambda turn: F.concat(turn["head"], turn["body"], F.lit(_CLOSING))
        )
        spans = F.zip_with(turns, offsets(F.transform(parts, F.length)), get_loss_span)
        return F.struct(
            F.array_join(parts, "").alias("formatted"),
            F.filter(spans, F.isnotnull).alias("loss_spans"),
        )

    rendered = path_turns.withColumn(
        "rendered", let(F.transform("turns", render_turn), render_conversation)
    )
    return rendered.select("conv_id", "branch", "path_score", "rendered.*")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(parts: Column) -> Column:
        role = F.substr(parts[0], F.lit(len(_OPENING) + 1))
        return F.struct(
            _unescape(role).alias("role"), _unescape(parts[1]).alias("text")
        )

    turns = F.array_remove(F.split(formatted, _quote_regex(_CLOSING)), "")
    return F.transform(
        turns, lambda turn: let(F.split(turn, _quote_regex(ROLE_END), 2), parse_turn)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text in all loss spans, without a separator, and unescape it."""
    parts = with_substrings(
        formatted,
        lambda substring: F.transform(
            loss_spans, lambda span: substring(span["start"], span["end"])
        ),
    )
    return _unescape(F.array_join(parts, ""))


def _find_large_trees(messages: DataFrame, tree_rows: int) -> DataFrame:
    """Return the ``conv_id`` of each tree with more than ``tree_rows`` rows.

    If there are none, ``limit(0)`` marks the plan as empty so the optimizer can eliminate joins with it.
    """
    conv_ids = materialize(
        messages.groupBy("conv_id")
        .count()
        .filter(F.col("count") > tree_rows)
        .select("conv_id")
    )
    return conv_ids.limit(0) if conv_ids.isEmpty() else conv_ids


def _attach_messages_by_window(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Match messages to path positions with a window, since a join would shuffle again on both join keys."""
    message_positions = F.collect_list("place").over(
        Window.partitionBy("conv_id", "message_id")
    )
    combined = messages.unionByName(positions, allowMissingColumns=True).repartition(
        "conv_id"
    )
    path_messages = combined.withColumn("places", message_positions).filter(
        "place IS NULL"
    )
    return path_messages.select("conv_id", F.inline("places"), "role", "text")


def _attach_messages_by_join(messages: DataFrame, positions: DataFrame) -> DataFrame:
    join_key = node_key(F.col("message_id")).alias("node")
    path_messages = messages.select(join_key, "role", "text").join(
        positions.select(join_key, "place"), "node"
    )
    return path_messages.select("node.conv_id", "place.*", "role", "text")


def _collect_path_turns(path_messages: DataFrame) -> DataFrame:
    turns = F.sort_array(F.collect_list(F.struct("position", "role", "text")))
    return path_messages.groupBy("conv_id", "branch", "path_score").agg(
        turns.alias("turns")
    )


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"


def _escape(text: Column, *delimiters: str) -> Column:
    first_char_patterns = (
        f"{_quote_regex(delimiter[0])}(?={_quote_regex(delimiter[1:])})"
        for delimiter in delimiters
    )
    return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")
