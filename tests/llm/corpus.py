"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.schemas import LONG, TEXT, columns
from tests.rows import create_df

DOCUMENTS = columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
SYLLABLES = {
    "aa": "ka lo mi ne tu sa ri",
    "bb": "sch ung ei ber lo tü ach",
    "cc": "é eau oi que ri ç ment",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "123 !?",
    "x",
    "\ufeff𝔘 é\x00\u2028中",
    "<|endoftext|> <s>  two  spaces \n\n",
]
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    Record row_key copy part before count word filled group size score kept spans digest hash item items shard slot
    bucket start length node above position branch turns host verdict label lot blocked dotted.name
""".split()


def generate_text(random: Random, num_words: int, lang: str = "aa") -> str:
    """Generate random sentences in which about a third of the words are one-syllable stop words."""
    syllables = SYLLABLES[lang].split()
    words = [
        "".join(random.choices(syllables, k=random.choice([1, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if i % 12 == 11 else word for i, word in enumerate(words)
    )


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return create_df(spark, DOCUMENTS, rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()
