"""Tests for reply tree traversal and chat formatting. All chat turns are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtrace.llm import chat, queries
from playtrace.llm.reply_trees import find_best_paths
from playtrace.schemas import DOUBLE, LONG, TEXT, columns
from playtrace.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_records, with_clashing_columns
from tests.rows import to_multiset, create_df, get_physical_plan

MESSAGES = columns(
    conv_id=LONG, message_id=LONG, parent_id=LONG, score=DOUBLE, role=TEXT, text=TEXT
)
TURNS = columns(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)


def reference_paths(conv_id, tree, max_branches):
    def get_path_to(node):
        return [*get_path_to(tree[node][0]), node] if node in tree else []

    paths = map(get_path_to, tree.keys() - {parent for parent, _ in tree.values()})
    scored = [
        (sum(tree[node][1] or 0 for node in path) / len(path), path) for path in paths
    ]
    ranked = sorted(
        scored, key=lambda entry: (-entry[0], -len(entry[1]), entry[1][-1])
    )[:max_branches]
    for rank, (score, path) in enumerate(ranked, 1):
        yield from (
            (conv_id, rank, score, node, position) for position, node in enumerate(path)
        )


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_leaf_to_root_traversal(spark, branches):
    random = Random(1)
    parents_by_conv = {
        1: [node - 1 for node in range(33)],
        2: [None] + [0] * 300,
        3: [random.randint(node - 4, node - 1) for node in range(60)],
        4: [None],
        None: [99, 0, None, 2, 2],
    }
    trees = {
        conv_id: {
            node: (parent, random.choice([0, 1, 2, None]))
            for node, parent in enumerate(parents)
        }
        for conv_id, parents in parents_by_conv.items()
    }
    rows = [
        (conv_id, node, *fields)
        for conv_id, tree in trees.items()
        for node, fields in tree.items()
    ]
    cycle_rows = [(4, 10, 11, 9), (4, 11, 12, 9), (4, 12, 10, 9), (4, 13, 12, 9)]
    actual = find_best_paths(
        with_clashing_columns(create_df(spark, MESSAGES, rows * 2 + cycle_rows)),
        branches,
    )
    assert to_multiset(actual) == to_multiset(
        row
        for conv_id, tree in trees.items()
        for row in reference_paths(conv_id, tree, branches)
    )


def test_formats_best_branch_with_loss_mask(spark):
    tree = [
        (1, 1, 1, 0, "user", "Hi 𝔘"),
        (1, 2, 1, 1, "assistant", "No"),
        (1, 3, 1, 5, "assistant", "### Yes</turn>"),
    ]
    (actual,) = collect_records(
        chat.format_reply_trees(create_df(spark, MESSAGES, tree))
    )
    assert actual == {
        "conv_id": 1,
        "branch": 1,
        "path_score": 2.5,
        "formatted": "### user: Hi 𝔘</turn>\n### assistant: #\\## Yes<\\/turn></turn>\n",
        "loss_spans": [{"start": 37, "end": 53}],
    }


def test_formatted_text_is_independent_of_tree_size_threshold(spark):
    random = Random(3)
    rows = [
        (
            conv_id,
            node,
            random.randint(-1, node - 1),
            random.randint(0, 3),
            "assistant",
            f"{conv_id} {node}",
        )
        for conv_id, size in {1: 40, 2: 6, 3: 1, None: 25}.items()
        for node in range(size)
    ]
    messages = create_df(
        spark,
        MESSAGES,
        [
            *rows,
            *rows[::7],
            (2, None, 5, 9, None, None),
            (None, None, 3, 9, "user", ""),
        ],
    )
    paths = materialize(find_best_paths(messages, None))
    all_large, mixed, all_small = (
        chat.format_paths(paths, messages, tree_rows=threshold)
        for threshold in (0, 10, 100)
    )
    results = [
        to_multiset(formatted.drop("loss_spans"))
        for formatted in (all_large, mixed, all_small)
    ]
    assert results[0] == results[1] == results[2]
    assert all_small.count() == paths.filter("position = 0").count()


def test_small_tree_texts_are_shuffled_once(spark):
    messages = create_df(
        spark,
        MESSAGES,
        [(1, 1, None, 0, "user", "Hi"), (1, 2, 1, 0, "assistant", "Hello")],
    )
    formatted = chat.format_paths(materialize(find_best_paths(messages)), messages)
    assert get_physical_plan(formatted).count("hashpartitioning(") == 1


def test_roles_and_texts_round_trip_without_delimiter_injection(spark):
    random = Random(2)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "</turn",
        ": ",
        ":",
        " ",
        "\n",
        "\r",
        "$1",
        "assistant",
        "𝔘",
    ]

    def generate_string():
        return "".join(random.choices(fragments, k=random.randint(0, 7)))

    expected = {
        conv_id: [
            {"role": generate_string(), "text": generate_string()} for _ in range(4)
        ]
        for conv_id in range(400)
    }
    turns = create_df(
        spark,
        TURNS,
        [
            (conv_id, i, *turn.values())
            for conv_id in expected
            for i, turn in enumerate(expected[conv_id])
        ],
    )
    actual = collect_records(
        chat.format_transcripts(turns).withColumn(
            "turns", chat.parse_turns(F.col("formatted"))
        )
    )
    assert {row["conv_id"]: row["turns"] for row in actual} == expected
    assert all(
        row["formatted"].count("###") == row["formatted"].count("</turn>") == 4
        for row in actual
    )


def test_digests_match_reference_in_turn_order(spark, sample_logs):
    rows = list(
        to_multiset(pq.read_table(sample_logs / "sf0.01/conversations.parquet"))
    )
    rows += [
        (-1, i * 7, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "\\#" * 200_000])
    ]
    rows += [(None, None, "user", "last"), (None, 2, None, "b"), (None, 2, None, "a")]
    rows += [(None, 1, "assistant", "x")] * 2
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))

    def compute_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    actual = queries.chat_digests(with_clashing_columns(create_df(spark, TURNS, rows)))
    assert not re.search("Python|Arrow", get_physical_plan(actual))
    expected = [
        (conv_id, *compute_digests(sorted(turns)))
        for conv_id, turns in conversations.items()
    ]
    assert to_multiset(actual.drop("formatted_chars")) == to_multiset(expected)
    assert queries.chat_digests(create_df(spark, TURNS, [])).isEmpty()
