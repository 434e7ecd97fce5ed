from __future__ import annotations

import os

import pytest

from emporium.llm.tokens import tokenizer_path

# Odd texts, made up for the tests: null, empty, blank, very long, repeated, mixed scripts.
ODD_TEXTS = [
    None, "", " \n\t", "One", "one two three four", "word " * 4000, "x" * 50_000, "same text here for all", "same text here for all",
    "Größe und Maß — où est l'été? 漢字 🙂", "<|endoftext|> A.B,C it's 12,5%", "H̱a İb ΑΣ ας",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd texts, a repeated row, and extra columns named like results."""
    rows = [(i, text, "en", "a", 1, "old") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, source string, copies int, score string")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return tokenizer_path()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
