from random import Random

import numpy as np

import corpus_pipeline
from playtrace.session import materialize, get_shared_folder
from tests.llm.corpus import (
    SYLLABLES,
    corpus,
    generate_text,
    collect_records,
    with_clashing_columns,
)
from tests.llm.test_decontamination import BENCHMARK
from tests.llm.test_tokens import BYTES, library
from tests.rows import to_multiset, create_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_rows = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    clean_rows += [
        (None, generate_text(rng, 99), None),
        (60, generate_text(rng, 40_000), "aa"),
    ]
    benchmark_text = generate_text(rng, 25)
    body_text = generate_text(rng, 80)
    # The email address is synthetic.
    pii_rows = [(61, f"{body_text} jo@example.com", "aa")]
    dropped_by_stage = {
        "language_id": [(70, None, "aa"), (71, "", None), (72, "1234 ?!", "bb")],
        "near_duplicates": [
            clean_rows[0],
            (73, clean_rows[1][1], "bb"),
            (74, f"{clean_rows[2][1]} more", "cc"),
        ],
        "decontamination": [
            (
                75,
                f"{generate_text(rng, 500)} {benchmark_text} {generate_text(rng, 500)}",
                "aa",
            )
        ],
        "pii": [],
    }
    create_df(spark, BENCHMARK, [(1, benchmark_text), (2, None)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = [
        *clean_rows,
        *pii_rows,
        *(row for group in dropped_by_stage.values() for row in group),
    ]
    docs_df = with_clashing_columns(corpus(spark, rows))
    expected_dtypes = docs_df.dtypes
    expected_ids = to_multiset(row[:1] for row in rows)

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        expected_ids -= to_multiset(row[:1] for row in dropped_by_stage[name])
        assert (docs_df.dtypes, to_multiset(docs_df.select("doc_id"))) == (
            expected_dtypes,
            expected_ids,
        ), name

    texts = {row[0]: row[1] for row in clean_rows} | {61: f"{body_text} [EMAIL]"}
    assert to_multiset(docs_df.select("doc_id", "text", "n_chars")) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in texts.items()
    )
    chunks = sorted(
        collect_records(packing_stage(spark, docs_df, str(tmp_path))),
        key=lambda chunk: chunk["start"],
    )
    for doc_id, text in texts.items():
        token_ids = np.frombuffer(
            b"".join(
                chunk["token_ids"] for chunk in chunks if chunk["doc_id"] == doc_id
            ),
            "<u4",
        )
        assert token_ids.tolist() == [*library(BYTES)(text), 0]


def test_downstream_stages_handle_nulls_and_duplicates(spark, tmp_path):
    create_df(spark, BENCHMARK, [(1, "one two three four five")]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    edge_case_rows = [(1, None), (None, ""), (2, "a"), (2, "a")]
    docs_df = corpus(spark, edge_case_rows + [(3, "One, two, three, four, five!")] * 2)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("decontamination", "pii"):
        docs_df = materialize(stages[name](spark, docs_df, str(tmp_path)))
        assert to_multiset(docs_df.select("doc_id", "text")) == to_multiset(
            edge_case_rows
        )
    sequences_df = stages["packing"](spark, docs_df, str(tmp_path))
    assert to_multiset(sequences_df.select("doc_id", "length")) == to_multiset(
        [(1, 1), (None, 1), (2, 2), (2, 2)]
    )
    assert len(to_multiset(sequences_df.select("sequence_id"))) == 4


def test_run_on_empty_tables_returns_no_sequences_and_removes_intermediate_outputs(
    spark, tmp_path
):
    for name, df in {
        "documents": corpus(spark, []),
        "benchmark": create_df(spark, BENCHMARK, []),
    }.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    existing_names = get_shared_folder(spark).names()
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    new_prefixes = {
        name.partition("-")[0]
        for name in get_shared_folder(spark).names()
        if name not in existing_names
    }
    assert new_prefixes - {"code"} == {"packing"}
    assert sequences_df.isEmpty() and {"doc_id", "sequence_id", "token_ids"} <= set(
        sequences_df.columns
    )
