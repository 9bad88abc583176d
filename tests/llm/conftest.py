import os

import pytest
from pyspark.sql import DataFrame

#: Texts made up for the tests: no text, no words, long ones, equal ones, odd characters and signs.
ODD_TEXTS = [
    None, "", "  \n ", "one", "one", "One two three four five six seven eight nine ten eleven.", "é\u0301 ΑΣ İx \x1c\x85 日本 😀",
    "x" * 3000, "word " * 4000, "a\tb\x0bc\rd", "<|endoftext|>don't 12.5%",
]


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Odd documents, with repeated rows, a row without a key and columns that bear names of results."""
    rows = [(at, text, "en" if at % 2 else None, "s1" if at % 3 else None, -1, "x") for at, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "without a key", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_tokens bigint, kept string")


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
