"""Minimum-cost repair of transcripts into an optional system turn followed by complete user-assistant pairs.

A four-state automaton defines the valid role sequences, and ``viterbi`` finds the minimum-cost path
through it while streaming the rows. A conversation that spans several blocks of turn numbers is split
across tasks: each block is decoded from every entry state, the same decoder then selects one of those
transitions per block, and each block is repaired independently between its selected states.
"""

from collections import namedtuple
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cache, partial
from hashlib import sha256
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playtrace.llm.columns import WHITESPACE
from playtrace.llm.turns import BLOCK_KEY, TURNS_PER_BLOCK, assign_blocks
from playtrace.llm.viterbi import ViterbiDecoder, Move, Moves, decode
from playtrace.llm.workers import flat_map_sorted_groups
from playtrace.operators.keys import aggregate_by_key
from playtrace.schemas import FLAG, INT, LONG, TEXT, columns
from playtrace.session import materialize, materialized, get_shuffle_partitions

FAULTS = ("blank", "duplicate", "truncated")
SENTENCE_ENDS = (".", "!", "?")

# Roles are identified by their first letter. The automaton accepts ``(s?(ua)+)?``.
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _END = range(5)
_TRANSITIONS = {
    _START: {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    _AFTER_SYSTEM: {"u": _AFTER_USER},
    _AFTER_USER: {"a": _AFTER_ASSISTANT},
    _AFTER_ASSISTANT: {"u": _AFTER_USER},
}
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_ROW_ORDER = ("turn", "role", "text", "copy")
_TRANSITION_SCHEMA = columns(entry=INT, exit=INT, cost=LONG, edits=LONG, turns=LONG)
_BLOCK_TRANSITIONS_SCHEMA = columns(
    conv_id=LONG, block=LONG, last_role=TEXT, crossings=ArrayType(_TRANSITION_SCHEMA)
)
_ROUTES_SCHEMA = columns(
    conv_id=LONG,
    block=LONG,
    entry=INT,
    exit=INT,
    edits_before=LONG,
    turns_before=LONG,
    role_before=TEXT,
)
_LOG_SCHEMA = columns(
    conv_id=LONG,
    step=LONG,
    edit=TEXT,
    cost=LONG,
    new_turn=LONG,
    new_role=TEXT,
    turn=LONG,
    role=TEXT,
    text=TEXT,
    fault=TEXT,
    illegal=FLAG,
)
_LogEntry = namedtuple("_LogEntry", _LOG_SCHEMA.names)
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_SCHEMA = columns(
    conv_id=LONG,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    audit=TEXT,
    repaired_sha256=TEXT,
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a row is free; ``truncated`` is a penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insertion may not be free"
            )

    @property
    def slack(self) -> int:
        """The decoder's pruning margin.

        Two insertions complete a pair from any state, after which only a system turn cannot be kept.
        """
        return 2 * self.insert + self.delete


class _Edit(NamedTuple):
    name: str
    cost: int
    role: str | None = None


class _Route(NamedTuple):
    """A block's boundary states, offsets and preceding role. The defaults describe a single-block conversation."""

    entry: int = _START
    exit: int | None = None
    edits_before: int = 0
    turns_before: int = 0
    role_before: str | None = None


def build_repair_log(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Return the edits that repair each transcript: one per input row and one per inserted turn.

    - ``step`` is the edit's zero-based index in its conversation, and ``edit`` is ``keep``, ``rerole``,
      ``delete`` or ``insert``, with its ``cost``. Ties between equal-cost repairs are broken alphabetically.
    - ``new_turn`` (zero-based) and ``new_role`` describe the repaired turn; both are null for a deleted row.
    - ``turn`` and ``role`` are the original values. For an inserted turn both are null and ``text`` is empty.
    - ``fault`` is the first that applies: ``blank`` if the text has no words, ``duplicate`` if an earlier row
      has the same role and text, ``truncated`` if the text lacks terminal punctuation. Blank and duplicate
      rows are always deleted. A row is ``illegal`` if its role may not follow the previous row's role.

    Rows are ordered by turn (nulls first), then role and text; texts are compared in full. A null role or
    text is treated as empty, a repeated row counts as a duplicate, and rows with a null ``conv_id`` are ignored.
    Neither other columns nor ``turns_per_block`` affect the result.
    """
    rows = assign_blocks(turns, turns_per_block)
    with materialized(_find_multi_block_conversations(rows)) as multi_block_ids:
        return _build_log(
            rows, rows.join(multi_block_ids, "conv_id", "left_semi"), costs
        )


def get_repaired_turns(log: DataFrame) -> DataFrame:
    """Extract the repaired transcripts from ``build_repair_log`` output, with turns numbered from 0."""
    retained = log.filter(F.isnotnull("new_turn"))
    return retained.select(
        "conv_id",
        F.col("new_turn").alias("turn"),
        F.col("new_role").alias("role"),
        "text",
    )


def build_repair_report(
    log: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Summarise a repair log with one row per conversation, or per distinct ``conv_id`` in ``conversations`` if given.

    The report counts missing turn numbers (``gaps``), each fault type and ``illegal`` rows, and sums the
    ``cost``. ``audit`` holds the first letter of each edit, and ``repaired_sha256`` is the digest of the
    repaired turns as ``role:text`` lines. A conversation with no rows gets zero counts, an empty ``audit``
    and the digest of an empty string.
    """
    return _add_unedited_conversations(
        flat_map_sorted_groups(log, ["conv_id"], ["step"], _summarise, _REPORT_SCHEMA),
        conversations,
    )


def audit_repairs(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Compute the ``build_repair_report`` result directly from transcripts, for callers that do not need the log.

    A single-block conversation is repaired and summarised in the same task, so its texts are shuffled only once.
    """

    def repair_and_summarise(block: Iterator[tuple]) -> Iterator[tuple]:
        return _summarise(map(_LogEntry._make, _repair_block(costs, block, _Route())))

    rows = assign_blocks(turns, turns_per_block)
    multi_block_ids = materialize(_find_multi_block_conversations(rows))
    single_block_rows, multi_block_rows = (
        rows.join(multi_block_ids, "conv_id", how) for how in ("left_anti", "left_semi")
    )
    report = flat_map_sorted_groups(
        _flag_faults(single_block_rows),
        BLOCK_KEY,
        _ROW_ORDER,
        repair_and_summarise,
        _REPORT_SCHEMA,
    )
    if not multi_block_ids.isEmpty():
        report = report.union(
            build_repair_report(_build_log(multi_block_rows, multi_block_rows, costs))
        )
    return _add_unedited_conversations(report, conversations)


def _find_multi_block_conversations(rows: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation that spans multiple blocks."""
    return (
        aggregate_by_key(rows, ["conv_id"], is_long=F.min("block") < F.max("block"))
        .filter("is_long")
        .select("conv_id")
    )


def _build_log(
    rows: DataFrame, multi_block_rows: DataFrame, costs: EditCosts
) -> DataFrame:
    """Build the repair log for ``rows``, first computing block routes for the ``multi_block_rows`` subset."""
    duplicates = materialize(_find_cross_block_duplicates(multi_block_rows))
    transitions = flat_map_sorted_groups(
        _flag_faults(multi_block_rows, duplicates),
        BLOCK_KEY,
        _ROW_ORDER,
        partial(_compute_block_transitions, costs),
        _BLOCK_TRANSITIONS_SCHEMA,
    )
    routes = materialize(
        flat_map_sorted_groups(
            transitions,
            ["conv_id"],
            ["block"],
            partial(_find_best_route, costs),
            _ROUTES_SCHEMA,
        )
    )
    with_routes = _flag_faults(rows, duplicates).join(routes, list(BLOCK_KEY), "left")
    with_defaults = with_routes.fillna(
        {"entry": _START, "edits_before": 0, "turns_before": 0}
    )
    return flat_map_sorted_groups(
        with_defaults, BLOCK_KEY, _ROW_ORDER, partial(_repair_block, costs), _LOG_SCHEMA
    )


def _add_unedited_conversations(
    report: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    if conversations is None:
        return report
    defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    return (
        conversations.select("conv_id")
        .dropna()
        .distinct()
        .join(report, "conv_id", "left")
        .fillna(defaults)
    )


def _content() -> Column:
    return F.unhex(
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    ).alias("content")


def _find_cross_block_duplicates(rows: DataFrame) -> DataFrame:
    content_hashes = rows.select(*BLOCK_KEY, _content()).distinct()
    first_block = F.min("block").over(Window.partitionBy("conv_id", "content"))
    return content_hashes.withColumn("is_repeat", F.col("block") > first_block).filter(
        "is_repeat"
    )


def _flag_faults(
    rows: DataFrame, cross_block_duplicates: DataFrame | None = None
) -> DataFrame:
    """Add a ``fault`` column and repartition by block. ``copy`` numbers a block's rows with the same role and text."""
    is_duplicate = F.col("copy") > 1
    if cross_block_duplicates is not None:
        rows = rows.select("*", _content()).join(
            cross_block_duplicates, [*BLOCK_KEY, "content"], "left"
        )
        is_duplicate |= F.col("is_repeat")
    last_character = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_character == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_character.isin(*SENTENCE_ENDS), "truncated")
    )
    return (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *BLOCK_KEY)
        .withColumn(
            "copy",
            F.row_number().over(
                Window.partitionBy(*BLOCK_KEY, "role", "text").orderBy("turn")
            ),
        )
        .select(*BLOCK_KEY, *_ROW_ORDER, fault.alias("fault"))
    )


def _expected_role(state: int) -> str:
    return "assistant" if state == _AFTER_USER else "user"


def _insertions(
    state: int, costs: EditCosts
) -> Iterator[tuple[tuple[_Edit, ...], int]]:
    """Yield zero, one and two insertions with the resulting state. Three would reach the same state as one."""
    edits = ()
    for _ in range(3):
        yield edits, state
        role = _expected_role(state)
        edits = (*edits, _Edit("insert", costs.insert, role))
        state = _TRANSITIONS[state][role[0]]


def _select_best_moves(
    candidates: Iterable[tuple[tuple[_Edit, ...], int]],
) -> list[Move]:
    """Return the minimum-cost move to each target state, sorted alphabetically by edits."""
    best = {}
    for cost, edits, target in sorted(
        (sum(edit.cost for edit in edits), edits, target)
        for edits, target in candidates
    ):
        best.setdefault(target, Move(edits, cost, target))
    return sorted(best.values())


@cache
def _row_moves(initial: str, fault: str | None, costs: EditCosts) -> Moves:
    penalty = costs.truncated if fault == "truncated" else 0

    def generate_candidates(start: int) -> Iterator[tuple[tuple[_Edit, ...], int]]:
        for insertions, state in _insertions(start, costs):
            yield (*insertions, _Edit("delete", costs.delete)), state
            if fault not in ("blank", "duplicate"):
                role = _expected_role(state)
                yield (
                    *insertions,
                    _Edit("rerole", costs.rerole + penalty, role),
                ), _TRANSITIONS[state][role[0]]
                if initial in _TRANSITIONS[state]:
                    yield (*insertions, _Edit("keep", penalty)), _TRANSITIONS[state][
                        initial
                    ]

    return {
        state: _select_best_moves(generate_candidates(state)) for state in _TRANSITIONS
    }


@cache
def _closing_moves(costs: EditCosts) -> Moves:
    return {
        start: _select_best_moves(
            (insertions, _END)
            for insertions, state in _insertions(start, costs)
            if state in _ACCEPTING_STATES
        )
        for start in _TRANSITIONS
    }


def _compute_block_transitions(
    costs: EditCosts, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Compute the cost, edit count and turn count of a block's best path for each pair of entry and exit states."""

    def update_counts(
        labels: list[tuple[_Edit, ...]], edits: int, turns: int
    ) -> tuple[int, int]:
        names = [edit.name for label in labels for edit in label]
        return edits + len(names), turns + len(names) - names.count("delete")

    decoders = {state: ViterbiDecoder(state, costs.slack) for state in _TRANSITIONS}
    committed_counts = dict.fromkeys(_TRANSITIONS, (0, 0))
    for row in rows:
        for entry, decoder in decoders.items():
            committed_counts[entry] = update_counts(
                decoder.advance(_row_moves(row.role[:1], row.fault, costs)),
                *committed_counts[entry],
            )
    transitions = [
        (entry, state, cost, *update_counts(labels, *committed_counts[entry]))
        for entry, decoder in decoders.items()
        for labels, cost, state in decoder.survivors()
    ]
    yield row.conv_id, row.block, row.role, transitions


def _find_best_route(costs: EditCosts, blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each block's route in a conversation's minimum-cost repair. The last block's ``exit`` is null."""

    def get_block_moves(block: tuple) -> Moves:
        moves = {state: [] for state in _TRANSITIONS}
        for transition in block.crossings:
            moves[transition["entry"]].append(
                Move(transition, transition["cost"], transition["exit"])
            )
        return moves

    inputs = chain(
        ((block, get_block_moves(block)) for block in blocks),
        [(None, _closing_moves(costs))],
    )
    edit_offset, turn_offset, prev_role = 0, 0, None
    for (block, transition), (next_block, _) in pairwise(
        decode(inputs, _START, costs.slack)
    ):
        exit_state = None if next_block is None else transition["exit"]
        yield block.conv_id, block.block, transition[
            "entry"
        ], exit_state, edit_offset, turn_offset, prev_role
        edit_offset = edit_offset + transition["edits"]
        turn_offset = turn_offset + transition["turns"]
        prev_role = block.last_role


def _repair_block(
    costs: EditCosts, rows: Iterator[tuple], route: _Route | None = None
) -> Iterator[tuple]:
    """Yield the repair log entries for one block. If ``route`` is omitted, its fields are read from the first row."""
    first_row = next(rows)
    route = route or first_row
    final_moves = (
        _closing_moves(costs)
        if route.exit is None
        else {route.exit: [Move((), 0, _END)]}
    )
    inputs = (
        (row, _row_moves(row.role[:1], row.fault, costs))
        for row in chain([first_row], rows)
    )
    step = route.edits_before
    new_turn = route.turns_before
    prev_role = route.role_before
    for row, edits in decode(
        chain(inputs, [(None, final_moves)]), route.entry, costs.slack
    ):
        for edit in edits:
            if edit.name == "insert":
                source_fields = None, None, "", None, False
            else:
                is_illegal = (
                    prev_role is not None
                    and prev_role[:1] + row.role[:1] not in _VALID_ROLE_PAIRS
                )
                source_fields = (row.turn, row.role, row.text, row.fault, is_illegal)
                prev_role = row.role
            is_retained = edit.name != "delete"
            repaired_fields = (
                (new_turn, edit.role or row.role) if is_retained else (None, None)
            )
            yield first_row.conv_id, step, edit.name, edit.cost, *repaired_fields, *source_fields
            step, new_turn = step + 1, new_turn + is_retained


def _summarise(edits: Iterator[tuple]) -> Iterator[tuple]:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    audit = bytearray()
    digest = sha256()
    last_turn = None
    for edit in edits:
        audit += edit.edit[0].upper().encode()
        counts["cost"] += edit.cost
        counts["illegal"] += edit.illegal
        if edit.fault is not None:
            counts[edit.fault] += 1
        if edit.turn is not None:
            counts["gaps"] += (
                0 if last_turn is None else max(edit.turn - last_turn - 1, 0)
            )
            last_turn = edit.turn
        if edit.new_turn is not None:
            separator = "\n" if edit.new_turn else ""
            digest.update(f"{separator}{edit.new_role}:{edit.text}".encode())
    yield edit.conv_id, *counts.values(), audit.decode(), digest.hexdigest()
