"""Tests for conversation repair. All turns are synthetic, and most are intentionally malformed."""

from dataclasses import asdict
from itertools import count, islice, product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrace.llm import repair
from playtrace.llm.queries import repair_digests
from playtrace.llm.repair import (
    EditCosts,
    audit_repairs,
    build_repair_log,
    build_repair_report,
    get_repaired_turns,
)
from playtrace.llm.viterbi import Move, decode
from playtrace.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.transcripts import (
    group_by_conversation,
    reference_repair,
    reference_report,
    create_transcripts_df,
)
from tests.rows import to_multiset, get_physical_plan

STATES = range(3)


def generate_malformed_turns(seed, n_conversations):
    rng, rows = Random(seed), []
    for conv_id in range(n_conversations):
        for turn in rng.sample([None, *range(-3, 20), 4, 4], rng.randint(1, 16)):
            role = rng.choices(
                ["user", "assistant", "system", "tool", "unknown", None],
                [8, 8, 2, 1, 1, 1],
            )[0]
            template = rng.choices(["{}.", "{}? \n", "{}", " "], [6, 1, 2, 1])[0]
            rows.append((conv_id, turn, role, template.format(rng.randrange(12))))
    return rows


@given(st.lists(st.lists(st.integers(0, 2), min_size=9, max_size=9), max_size=6))
def test_decode_returns_lexicographically_first_min_cost_path(cost_matrices):
    def compute_path_cost(path):
        return sum(
            matrix[3 * state + target]
            for matrix, state, target in zip(cost_matrices, (0, *path), path)
        )

    steps = [
        {
            state: [
                Move(target, matrix[3 * state + target], target) for target in STATES
            ]
            for state in STATES
        }
        for matrix in cost_matrices
    ]
    final_step = {state: [Move(None, 0, 0)] for state in STATES}
    *decoded, _ = (label for _, label in decode(enumerate([*steps, final_step]), 0))
    assert tuple(decoded) == min(
        product(STATES, repeat=len(cost_matrices)),
        key=lambda path: (compute_path_cost(path), path),
    )


def test_decode_breaks_ties_at_divergence_point_of_long_paths():
    diverge_step = {0: [Move("a", 0, 2), Move("b", 0, 1)]}
    parallel_step = {1: [Move("a", 0, 1)], 2: [Move("b", 0, 2)]}
    merge_step = {1: [Move("a", 0, 0)], 2: [Move("b", 0, 0)]}
    decoded = decode(
        enumerate([diverge_step, *[parallel_step] * 50_000, merge_step]), 0
    )
    assert "".join(label for _, label in decoded) == "a" + "b" * 50_001


def test_decode_streams_edits_from_unbounded_input():
    rng = Random(5)
    costs = EditCosts()
    read_counter = count(1)
    rows = (
        (next(read_counter), repair._row_moves(rng.choice("uuaas"), None, costs))
        for _ in count()
    )
    *_, (last_emitted_row, _) = islice(decode(rows, 0, costs.slack), 20_000)
    assert last_emitted_row == 20_000 and next(read_counter) < 20_200


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 2, "user", "Hi."),
        (1, 5, "user", "Hello!"),
    ]
    rows += [(2, 0, "system", "Be kind."), (2, 1, "user", "Well?")]
    log_df = build_repair_log(
        create_transcripts_df(spark, rows), EditCosts(rerole=9, delete=9)
    )
    report_df = build_repair_report(log_df).drop("repaired_sha256")
    assert to_multiset(report_df) == to_multiset(
        [(1, 2, 0, 1, 0, 2, 18, "KKDR"), (2, 0, 0, 0, 0, 0, 5, "KKI")]
    )
    assert to_multiset(get_repaired_turns(log_df)) == to_multiset(
        [
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hi."),
            (1, 2, "assistant", "Hello!"),
        ]
        + [
            (2, 0, "system", "Be kind."),
            (2, 1, "user", "Well?"),
            (2, 2, "assistant", ""),
        ]
    )


@pytest.mark.parametrize(
    ("costs", "block_turns"),
    [
        (EditCosts(), 1024),
        (EditCosts(), 3),
        (EditCosts(rerole=2, delete=3, insert=1, truncated=1), 5),
    ],
)
def test_repairs_match_exhaustive_search_across_block_sizes(spark, costs, block_turns):
    rows = generate_malformed_turns(block_turns, 400)
    log_df = build_repair_log(create_transcripts_df(spark, rows), costs, block_turns)
    conversations = group_by_conversation(rows).items()
    assert to_multiset(build_repair_report(log_df)) == to_multiset(
        reference_report(*conversation, **asdict(costs))
        for conversation in conversations
    )
    assert to_multiset(get_repaired_turns(log_df)) == to_multiset(
        (conv_id, i, *turn)
        for conv_id, turns in conversations
        for i, turn in enumerate(reference_repair(turns, **asdict(costs))[2])
    )


def test_audit_matches_exhaustive_search_for_single_and_multi_block_conversations(
    spark,
):
    rows = generate_malformed_turns(8, 300)
    costs = EditCosts(rerole=2, delete=3, insert=1, truncated=1)
    conversations = group_by_conversation(rows)
    # A null turn index gets its own block, so this ensures a mix of single- and multi-block conversations.
    assert (
        50
        < len({conv_id for conv_id, turn, _, _ in rows if turn is None})
        < len(conversations) - 50
    )
    expected = (
        reference_report(*conversation, **asdict(costs))
        for conversation in conversations.items()
    )
    assert to_multiset(
        audit_repairs(create_transcripts_df(spark, rows), costs=costs)
    ) == to_multiset(expected)


def test_audit_shuffles_short_conversations_once(spark):
    turns_df = materialize(
        create_transcripts_df(
            spark, [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")]
        )
    )
    assert (
        get_physical_plan(audit_repairs(turns_df)).count("Exchange hashpartitioning")
        == 1
    )


def test_handles_edge_case_rows_and_empty_conversations(spark):
    long_text = "word " * 200_000
    rows = [
        (conv_id, i, role, text)
        for conv_id, text in enumerate(EDGE_CASE_TEXTS)
        for i, role in enumerate("ua")
    ]
    rows += [
        (20, 0, "user", f"{long_text}a."),
        (20, 1, "user", f"{long_text}b."),
        (20, 2, "user", f"{long_text}a."),
    ]
    rows += [(21, None, "user", "Same.")] * 3 + [(None, 0, "user", "Nobody's.")]
    rows += [(22, 0, "user", "Far?"), (22, 10**15, "assistant", "Very.")]
    all_conversations_df = create_transcripts_df(
        spark, [*rows, (30, 0, "user", "Lost.")]
    )
    expected = [
        reference_report(*conversation)
        for conversation in (group_by_conversation(rows) | {30: []}).items()
    ]
    assert to_multiset(
        repair_digests(
            with_clashing_columns(create_transcripts_df(spark, rows)),
            all_conversations_df,
        )
    ) == to_multiset(expected)
    assert repair_digests(create_transcripts_df(spark, [])).isEmpty()


def test_long_conversation_is_repaired_across_partitions_with_one_shuffle(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns_df = spark.range(30_001).select(
        F.lit(7), "id", role, F.format_string("%d.", "id")
    )
    log_df = build_repair_log(
        materialize(turns_df.toDF("conv_id", "turn", "role", "text"))
    )
    assert get_physical_plan(log_df).count("Exchange hashpartitioning") == 1
    partition_stats = (
        log_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.sum("cost").alias("cost"))
        .collect()
    )
    assert (
        max(stats.rows for stats in partition_stats) < 10_000
        and sum(stats.cost for stats in partition_stats) == 2
    )


def test_rejects_costs_with_no_well_defined_optimal_repair():
    for costs in ({"insert": 0}, {"delete": -1}):
        with pytest.raises(ValueError, match="cost"):
            EditCosts(**costs)
