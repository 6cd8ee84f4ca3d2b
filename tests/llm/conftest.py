import os

import pytest

ODD_TEXTS = [
    None, "", "   \n\t ", "one", "one two three", "İstanbul ΣΑΣ naïve 日本語 🎉", "a" * 5000, "word " * 3000,
    "Released under the MIT License. mit\nlicense", "Licensed under CC BY-NC 4.0.", "cc by cc by", "<|endoftext|> it's 12",
    "\n\nfirst\n\n\nsecond part of it\n", "one two three",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for the tests, with columns whose names clash with results."""
    rows = [(3 * i + 1, text, "en", "made up", i, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string").cache()


@pytest.fixture(scope="session")
def sample(sf001):
    return lambda spark, table: spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
