"""Tests for the prefix trie. All conversation turns are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrace.llm.parentheses import BalancedParentheses
from playtrace.llm.prefix_trie import build_prefix_trie
from playtrace.llm.queries import prefix_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.transcripts import (
    group_by_conversation,
    reference_trie,
    create_transcripts_df,
)
from tests.rows import to_multiset


@pytest.fixture(scope="module")
def tiny_shards(spark):
    """Return a session limited to three paths per shard, so most nodes lie on a shard boundary path."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


def expected_nodes(rows, empty_conv_ids=()):
    paths = {
        conv_id: [turn[1:] for turn in turns]
        for conv_id, turns in group_by_conversation(rows).items()
    }
    return to_multiset(reference_trie(dict.fromkeys(empty_conv_ids, []) | paths))


@given(st.lists(st.integers(0, 3), max_size=120), st.sampled_from([1, 2, 5, 32]))
def test_balanced_parentheses_match_stack_based_reference(ascents, block_size):
    depths = [0]
    for ascent in ascents:
        depths.append(max(depths[-1] + 1 - ascent // 2 * ascent, 1))
    tree = BalancedParentheses(np.array(depths), block_size)
    stack = []
    closes = {}
    parents = {}
    for pos, is_open in enumerate(tree.bits):
        if is_open:
            parents[pos] = stack[-1] if stack else None
            stack.append(pos)
        else:
            closes[stack.pop()] = pos
    parens = "".join("(" if bit else ")" for bit in tree.bits)
    positions = np.arange(len(parens))
    assert tree.find_close(tree.opens).tolist() == [closes[pos] for pos in tree.opens]
    assert tree.find_enclosing_close(tree.opens[1:]).tolist() == [
        closes[parents[pos]] for pos in tree.opens[1:]
    ]
    assert tree.rank_open(positions).tolist() == [
        parens[: pos + 1].count("(") for pos in positions
    ]
    assert tree.rank_leaf(positions).tolist() == [
        parens[: pos + 1].count("()") for pos in positions
    ]


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello there")
    reply = ("assistant", "how can I help")
    paths = {
        3: [hello, reply],
        5: [hello, reply, ("user", "a")],
        4: [hello, reply, ("user", "b")],
        9: [("user", "c")],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in paths.items()
        for i, turn in enumerate(turns)
    ]
    trie = build_prefix_trie(create_transcripts_df(spark, rows))
    assert to_multiset(trie.nodes) == to_multiset(
        [(3, 0, None, 4, 2, 3, 12), (3, 1, 3, 3, 1, 2, 12), (3, 2, 3, 3, 2, 2, 8)]
        + [(4, 3, 3, 1, 0, 1, 0), (5, 3, 3, 1, 0, 1, 0), (9, 1, 3, 1, 0, 1, 0)]
    )
    assert sorted(trie.ends.collect()) == [
        (3, 2, [3]),
        (4, 3, [4]),
        (5, 3, [5]),
        (9, 1, [9]),
    ]


@pytest.mark.parametrize("segment_turns", [1024, 2])
def test_merged_shards_and_segments_match_reference_trie(tiny_shards, segment_turns):
    rng = Random(11)
    messages = [("user", "one two"), ("user", "three"), ("assistant", "one two")]
    rows = [
        (conv_id, 3 * i - 4, *rng.choices(messages, [6, 2, 1])[0])
        for conv_id in rng.sample(range(-500, 500), 150)
        for i in range(rng.choice([1, 2, 2, 3, 4, 6, 9]))
    ]
    empty_conv_ids = [1000, 2000]
    conv_ids_df = tiny_shards.createDataFrame(
        [(conv_id,) for conv_id in [*empty_conv_ids, 1000, None, rows[0][0]]],
        "conv_id long",
    )
    if segment_turns == 1024:
        assert to_multiset(
            prefix_digests(create_transcripts_df(tiny_shards, rows), conv_ids_df)
        ) == expected_nodes(rows, empty_conv_ids)
    else:
        trie = build_prefix_trie(
            create_transcripts_df(tiny_shards, rows), conv_ids_df, segment_turns
        )
        assert to_multiset(trie.nodes) == to_multiset(
            node[:-1] for node in expected_nodes(rows, empty_conv_ids)
        )
        lengths = {
            conv_id: len(turns)
            for conv_id, turns in group_by_conversation(rows).items()
        } | dict.fromkeys(empty_conv_ids, 0)
        terminal_nodes_df = trie.ends.join(trie.nodes, ["conv_id", "depth"])
        assert to_multiset(
            terminal_nodes_df.select(F.explode("members"), "depth")
        ) == to_multiset(lengths.items())


def test_edge_case_rows_match_reference_trie(spark):
    long_text = "word " * 200_000
    rows = [
        (conv_id, 0, "user", text) for conv_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (20, 5, "user", "late"),
        (20, None, None, "first"),
        (21, 0, "", "first"),
        (None, 0, "user", "nobody's"),
    ]
    rows += [(22, 1, "user", "twice")] * 2 + [(23, 0, "a:b", "c"), (24, 0, "a", "b:c")]
    rows += [
        (25, 0, "user", long_text),
        (26, 0, "user", long_text),
        (27, 0, "user", long_text + "more"),
    ]
    assert to_multiset(
        prefix_digests(with_clashing_columns(create_transcripts_df(spark, rows)))
    ) == expected_nodes(rows)


def test_empty_input_produces_no_root_node(spark):
    assert prefix_digests(create_transcripts_df(spark, [])).isEmpty()


def test_handles_skew_from_long_and_heavily_duplicated_conversations(spark):
    id_col = F.col("id")
    long_duplicates_df = spark.range(10_000).select(
        -1 - id_col % 2, F.shiftright(id_col, 1), F.lit("user"), F.lit("a b")
    )
    short_duplicates_df = spark.range(30_000).select(
        id_col, F.lit(0), F.lit("user"), F.lit("c")
    )
    trie = build_prefix_trie(
        long_duplicates_df.union(short_duplicates_df).toDF(
            "conv_id", "turn", "role", "text"
        )
    )
    assert trie.nodes.filter("depth = 0").first() == (
        -2,
        0,
        None,
        30_002,
        2,
        2,
        2 * 5000 + 29_999,
    )
    assert trie.nodes.filter("depth = 4000").first() == (
        -2,
        4000,
        -2,
        2,
        1,
        1,
        2 * 1001,
    )
    assert trie.ends.agg(F.max(F.size("members"))).first()[0] < 10_000
