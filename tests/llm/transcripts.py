"""Builders for small synthetic transcripts, and pure-Python reference implementations."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from playtrace.schemas import LONG, TEXT, columns
from tests.rows import create_df

TURNS = columns(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def create_transcripts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, TURNS, rows)


def group_by_conversation(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Return the sorted (turn, role, text) tuples for each conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in turns_by_conv.items()
    }


def reference_trie(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in filter(None, members):
        children[node[:-1]].append(node)

    def summarize_node(node: tuple) -> tuple:
        subtree = [other for other in members if other[: len(node)] == node]
        terminal_ids = [
            conv_id
            for conv_id in members[node]
            if len(conversations[conv_id]) == len(node)
        ]
        return (
            members[node][0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(children[node]),
            sum(not children[other] for other in subtree),
            sum(
                (len(members[other]) - 1) * len(WORD_PATTERN.findall(other[-1][1]))
                for other in subtree
                if other
            ),
            sha256(",".join(map(str, terminal_ids)).encode()).hexdigest(),
        )

    return [summarize_node(node) for node in members]


def reference_turn_errors(turns: Sequence[tuple]) -> list[str | None]:
    def classify_error(index: int, role: str, text: str) -> str | None:
        if not WORD_PATTERN.search(text):
            return "blank"
        if (role, text) in [turn[1:] for turn in turns[:index]]:
            return "duplicate"
        return None if WORD_PATTERN.findall(text)[-1][-1] in ".!?" else "truncated"

    return [
        classify_error(index, role, text) for index, (_, role, text) in enumerate(turns)
    ]


def reference_repair(
    turns: Sequence[tuple], rerole=1, delete=2, insert=5, truncated=5
) -> tuple[int, str, tuple]:
    """Return the minimum cost, audit string and repaired turns, using a memoized search over all edits."""
    errors = reference_turn_errors(turns)

    @cache
    def repair_suffix(
        index: int, prev_role: str, inserted: int
    ) -> tuple[int, str, tuple]:
        edits = [
            (insert, "I", index, (role, ""))
            for role in ("user", "assistant")
            if inserted < 4
        ]
        if index < len(turns):
            (_, role, text), penalty = turns[index], truncated * (
                errors[index] == "truncated"
            )
            edits.append((delete, "D", index + 1, None))
            if errors[index] not in ("blank", "duplicate"):
                edits.append((penalty, "K", index + 1, (role, text)))
                edits += [
                    (rerole + penalty, "R", index + 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        candidates = [
            (
                (0, "", ())
                if index == len(turns) and prev_role in "^a"
                else (10**9, "", ())
            )
        ]
        for cost, op, next_index, turn in edits:
            if turn is None or prev_role + turn[0][:1] in (
                "^s",
                "^u",
                "su",
                "ua",
                "au",
            ):
                suffix = repair_suffix(
                    next_index,
                    turn[0][0] if turn else prev_role,
                    inserted + 1 if op == "I" else 0,
                )
                candidates.append(
                    (
                        cost + suffix[0],
                        op + suffix[1],
                        (turn, *suffix[2]) if turn else suffix[2],
                    )
                )
        return min(candidates)

    return repair_suffix(0, "^", 0)


def reference_report(conv_id: int, turns: Sequence[tuple], **costs: int) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, audit, repaired = reference_repair(turns, **costs)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(reference_turn_errors(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
