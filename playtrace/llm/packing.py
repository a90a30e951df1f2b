"""Build training sequences with power-of-two lengths that never cross document boundaries.

Implements the method of Pouransari et al., "Dataset Decomposition: Faster LLM Training with
Variable Sequence Length Curriculum" (2024). Each batch is sampled from one bucket of equal-length
sequences, so there is no padding and no cross-document attention.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.llm.rows import add_group_row_number
from playtrace.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from playtrace.llm.workers import share
from playtrace.session import materialize

_BUCKETS = 32


def chunk_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Return chunk lengths, longest first: as many full chunks as fit, then one per set bit of the remainder."""
    num_full, remainder = divmod(num_tokens, max_length)
    return [max_length] * num_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def chunk_documents(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into chunks, without a shuffle.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and
    ``token_ids`` (little-endian uint32). A null or empty text yields one chunk containing only ``eos_id``.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    broadcast_tokenizer = share(documents.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids in broadcast_tokenizer.value.encode(batch["text"]):
                yield _build_chunk_batch(
                    doc_ids[: len(token_ids)], token_ids, max_length, eos_id
                )
                doc_ids = doc_ids[len(token_ids) :]

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, doc_tokens long, token_ids binary"
    )
    return documents.select("doc_id", "text").mapInArrow(tokenize_and_chunk, schema)


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.Array, max_length: int, eos_id: int
) -> pa.RecordBatch:
    """Build a batch of chunks. Token ids share one contiguous buffer, so splitting only needs new offsets."""
    eos_bytes, separator = pa.array(
        [np.array(eos_id, TOKEN_ID_DTYPE).tobytes(), b""], token_ids.type
    )
    token_ids = pc.binary_join_element_wise(token_ids, eos_bytes, separator)
    token_counts = pc.binary_length(token_ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
    lengths_by_doc = [
        chunk_lengths(count, max_length) for count in token_counts.tolist()
    ]
    doc_indices = np.repeat(
        np.arange(len(lengths_by_doc)), [len(lengths) for lengths in lengths_by_doc]
    )
    offsets = np.cumsum(
        [0, *(length for lengths in lengths_by_doc for length in lengths)]
    )
    buffers = [
        None,
        pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize),
        token_ids.buffers()[2],
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1]
            - (np.cumsum(token_counts) - token_counts)[doc_indices],
            "length": np.diff(offsets),
            "doc_tokens": token_counts[doc_indices],
            "token_ids": pa.Array.from_buffers(
                token_ids.type, len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


def bucket_chunks(chunks: DataFrame) -> DataFrame:
    """Assign each chunk, as its own sequence, to the ``bucket`` given by log2 of its length.

    ``bucket_index`` numbers a bucket's sequences from 0 in a deterministic pseudo-random order, so
    consecutive indices form a well-shuffled batch. ``sequence_id`` is unique across buckets, even
    for duplicate documents. ``offset``, the chunk's position in its sequence, is always 0.
    """
    bucketed_df = chunks.withColumn("bucket", F.bit_count(F.col("length") - 1))
    numbered_df = add_group_row_number(
        bucketed_df, "bucket", ["doc_id", "start", "doc_tokens"], "bucket_index"
    )
    return numbered_df.withColumns(
        {
            "sequence_id": F.col("bucket_index") * _BUCKETS + F.col("bucket"),
            "offset": F.lit(0).cast("long"),
        }
    )


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Run ``chunk_documents``, then ``bucket_chunks``.

    The chunks are materialized in between, because computing bucket sizes reads them a second time.
    Callers should write the result partitioned by ``bucket`` for use by a data loader.
    """
    return bucket_chunks(
        materialize(chunk_documents(documents, tokenizer, max_length, eos_id))
    )
