import os

import pytest
from pyspark.sql import DataFrame

from staycourse.llm.tokenizer import default_tokenizer_path
from tests.llm.support import CLASHING_NAMES, EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return default_tokenizer_path()


@pytest.fixture(scope="session")
def byte_bpe(word_bpe) -> str:
    return os.path.join(os.path.dirname(word_bpe), "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """`ODD_TEXTS`, one of them twice, a row without an id, and columns named like those that operators make."""
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS.items(),
            (4, EDGE_CASE_TEXTS[4]),
            (None, "a row without an id"),
        ],
    )
    return docs.selectExpr(
        "*", *(f"'kept as it is' AS {name}" for name in CLASHING_NAMES)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
