"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Empty input produces empty output. Texts are
never truncated, and extra columns do not affect the results, regardless of their names. Each stage
documents how it handles nulls, ties and duplicates.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.llm import decontamination, language, packing, personal_data, similarity
from playtrace.llm.queries import PACKING_TOKENIZER, CHUNK_COLUMNS, read_table
from playtrace.llm.tokenizer import Tokenizer
from playtrace.session import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    start_session,
)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a top language probability below 0.5.

    The model is trained on documents with a ``lang`` label; unlabeled documents are scored too.
    Duplicate rows are either all kept or all dropped.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and exact or near-duplicate texts, keeping the smallest id per group.

    Null ids sort last. Null texts and texts without words are treated as duplicates of each other.
    """
    return similarity.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows, including duplicates, that contain a benchmark item of at least five words.

    Null and empty texts never match and are kept.
    """
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and gets a null ``n_chars``.
    """
    return personal_data.mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of ``token_ids`` with power-of-two lengths.

    A null or empty text yields one sequence with only the end token. Duplicate rows are packed separately.
    """
    sequences = packing.pack_documents(docs, Tokenizer.named(PACKING_TOKENIZER))
    with_checksum = sequences.withColumn("ids_crc32", F.crc32("token_ids"))
    return with_checksum.select(*CHUNK_COLUMNS, "bucket", "bucket_index", "token_ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared folder, so losing an executor
    recomputes at most part of one stage. A stage's intermediate tables are deleted once its output
    is written, and that output is deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Cleans a corpus and writes its training sequences, one folder per length."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    run(start_session("corpus pipeline"), args.tables).write.parquet(
        args.output, partitionBy="bucket"
    )


if __name__ == "__main__":
    main()
