"""Check the four operators that must run without Arrow or Python workers."""

import re
from random import Random

import pytest
from pyspark import SparkContext
from pyspark.sql import SparkSession
from pyspark.sql.udf import UserDefinedFunction

from playtrace.llm import chat, decontamination, personal_data, quality
from tests.llm.corpus import corpus, generate_text
from tests.rows import get_physical_plan

OPERATORS = {
    "quality": lambda documents: quality.evaluate_quality(
        documents, quality.fit_profiles(documents)
    ),
    "personal_data": personal_data.mask_personal_data,
    "decontamination": lambda documents: decontamination.remove_contaminated(
        documents, documents.selectExpr("doc_id AS item_id", "left(text, 99) AS text")
    ),
    "chat": lambda documents: chat.format_transcripts(
        documents.selectExpr("1 AS conv_id", "doc_id AS turn", "'user' AS role", "text")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_uses_only_built_in_functions(spark, monkeypatch, name):
    documents = corpus(
        spark,
        [(doc_id, generate_text(Random(doc_id), 600), "aa") for doc_id in range(2)],
    )
    forbidden_methods = {
        type(documents): ["toArrow", "toPandas", "mapInArrow", "mapInPandas"],
        SparkSession: ["createDataFrame"],
        SparkContext: ["runJob", "parallelize"],
        UserDefinedFunction: ["__call__"],
    }
    for cls, methods in forbidden_methods.items():
        for method in methods:
            monkeypatch.setattr(
                cls,
                method,
                lambda *_, method=method, **__: pytest.fail(f"{method} was called"),
            )
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(OPERATORS[name](documents))
    )
