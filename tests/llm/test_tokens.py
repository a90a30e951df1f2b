import os
from functools import cache
from pathlib import Path
from random import Random
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrace.llm import packing, queries, tokenizer
from playtrace.llm.token_counts import count_tokens
from playtrace.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    collect_records,
    with_clashing_columns,
)
from tests.rows import to_multiset, get_physical_plan

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    ".",
    ",",
    "...",
    "'s",
    "é",
    "中",
    "▁",
    "\xa0",
    "\u3000",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<s>"]

get_cached_tokenizer = cache(Tokenizer.named)


@cache
def library(name):
    """Return a reference encoder that passes the full text to the underlying tokenizer library."""
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        sp_model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: sp_model.encode(text or "")
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        np.frombuffer(token_ids, "<u4").tolist()
        for chunk in chunks
        for token_ids in chunk.to_pylist()
    ]


@pytest.mark.parametrize("name", [BYTES, PIECES, WORDS])
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_reference(name, texts):
    assert encode_texts(get_cached_tokenizer(name), texts) == list(
        map(library(name), texts)
    )


@pytest.mark.parametrize("name", [BYTES, PIECES])
def test_encoding_is_unchanged_by_small_chunks_and_full_cache(monkeypatch, name):
    monkeypatch.setattr(tokenizer, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 5000)
    texts = [
        text
        for seed in range(30)
        for text in (generate_text(Random(seed), seed * 9, "cc"), None)
    ]
    assert encode_texts(Tokenizer.named(name), texts) == list(map(library(name), texts))


def test_deleted_tokenizer_frees_word_cache_before_releasing_pool_memory(monkeypatch):
    encoder = Tokenizer.named(BYTES)
    texts = pa.array([generate_text(Random(1), 5000)])
    allocated_at_release = []
    assert sum(map(len, encoder.encode(texts))) == 1
    allocated_before = pa.total_allocated_bytes()
    mock_pool = SimpleNamespace(
        release_unused=lambda: allocated_at_release.append(pa.total_allocated_bytes())
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    del encoder
    assert allocated_at_release and allocated_at_release[-1] < allocated_before


def test_chunk_lengths_match_known_values():
    assert packing.chunk_lengths(2 * 1024 + 11, 1024) == [1024, 1024, 8, 2, 1]
    assert (packing.chunk_lengths(1024, 1024), packing.chunk_lengths(1, 1024)) == (
        [1024],
        [1],
    )


def test_packed_sequences_reconstruct_every_document(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(Random(1), 30_000),
                " a" * 1023,
                " a" * 1024,
            ]
        ),
        (None, "no id"),
    ]
    chunks = collect_records(
        packing.pack_documents(
            with_clashing_columns(corpus(spark, rows * 2)), Tokenizer.named(BYTES)
        )
    )
    for doc_id, text in rows:
        token_ids = [*library(BYTES)(text), 0]
        doc_chunks = sorted(
            (chunk for chunk in chunks if chunk["doc_id"] == doc_id),
            key=lambda chunk: chunk["start"],
        )
        assert (
            b"".join(chunk["token_ids"] for chunk in doc_chunks[::2])
            == np.array(token_ids, "<u4").tobytes()
        )
        assert len(doc_chunks) == 2 * (
            len(token_ids) // 1024 + (len(token_ids) % 1024).bit_count()
        )
        for chunk in doc_chunks:
            assert (
                np.frombuffer(chunk["token_ids"], "<u4").tolist()
                == token_ids[chunk["start"] :][: chunk["length"]]
            )
            assert (chunk["length"], chunk["doc_tokens"], chunk["offset"]) == (
                2 ** chunk["bucket"],
                len(token_ids),
                0,
            )
    assert len({chunk["sequence_id"] for chunk in chunks}) == len(chunks)
    for bucket in range(11):
        indexes = sorted(
            chunk["bucket_index"] for chunk in chunks if chunk["bucket"] == bucket
        )
        assert indexes == list(range(len(indexes)))


def test_chunking_avoids_shuffle_handles_empty_input_and_requires_power_of_two(spark):
    assert "Exchange" not in get_physical_plan(
        packing.chunk_documents(corpus(spark, [(1, "a")]), Tokenizer.named(BYTES))
    )
    assert packing.pack_documents(corpus(spark, []), Tokenizer.named(BYTES)).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        packing.chunk_documents(corpus(spark, []), Tokenizer.named(BYTES), 1000)


def test_only_distinct_cache_misses_are_encoded_and_stored(spark, tmp_path):
    cache_dir = str(tmp_path / "cache")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (0, generate_text(Random(2), 30_000)),
    ]

    def check_counts_and_get_cache_size(rows, name):
        counts_df = count_tokens(
            with_clashing_columns(corpus(spark, rows)), Tokenizer.named(name), cache_dir
        )
        assert to_multiset(counts_df) == to_multiset(
            (doc_id, len((text or "").encode()), len(library(name)(text)))
            for doc_id, text in rows
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(cache_dir).rglob("*.parquet")
        )

    assert check_counts_and_get_cache_size([], PIECES) == 0
    assert (
        check_counts_and_get_cache_size(
            rows * 2 + [(doc_id, "x") for doc_id in range(500)], PIECES
        )
        == 8
    )
    assert check_counts_and_get_cache_size([*rows, (9, "new")], PIECES) == 9
    assert check_counts_and_get_cache_size(rows[:5], BYTES) == 13


def test_cached_count_is_reused_despite_duplicate_cache_entries(spark, tmp_path):
    cache_dir = str(tmp_path / "first")
    modified_cache_dir = str(tmp_path / "forged")
    encoder = Tokenizer.named(PIECES)
    count_tokens(corpus(spark, [(1, "some text")]), encoder, cache_dir)
    modified_df = spark.read.parquet(cache_dir).withColumn(
        "n_tokens", F.lit(99).cast("long")
    )
    modified_df.union(modified_df).write.parquet(
        modified_cache_dir, partitionBy="tokenizer"
    )
    assert to_multiset(
        count_tokens(
            corpus(spark, [(2, "Some TEXT")]), encoder, modified_cache_dir, F.lower
        )
    ) == to_multiset([(2, 9, 99)])


def test_token_queries_match_reference_tokenizers(spark, sample_logs):
    data_dir = sample_logs / "sf0.01"
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    }
    counts = {doc_id: len(library(PIECES)(text)) for doc_id, text in texts.items()}
    assert to_multiset(queries.token_counts(spark, str(data_dir))) == to_multiset(
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id, text in texts.items()
    )
    token_ids = {
        doc_id: np.array([*library(BYTES)(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = collect_records(queries.sequence_packing(spark, str(data_dir)))
    assert sum(chunk["length"] for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        assert chunk["ids_crc32"] == crc32(
            token_ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
