"""Small tables of documents with odd rows, all made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _key string, size int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(("river", "Stone", "été", "lamp,", "seven", "walks.", "übung", "night", "a", "42")) + str(rng.randrange(9)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    return [
        None, "", " ", "one", "\n\ttabs and  blanks \r\n", "it's <|endoftext|> here<|startoftext|>", "ΣΑΣ İstanbul é",
        "x" * 3000, prose(1, 4000), prose(2, 300), prose(2, 300), prose(2, 299) + " changed", "!!! ??? ...", "日本語 текст 🙂",
    ]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """Repeated and null keys, repeated rows, and extra columns with names that the code uses itself."""
    rows = [(i, t, "en", ("a", "b", None)[i % 3], 0, "clash", 1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "no key", None, "b", None, None, None), (3, "same key", "en", "a", 1, "x", 2)], DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
