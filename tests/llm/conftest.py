"""Made-up documents with the odd rows that every corpus operator must accept."""

from __future__ import annotations

import random

import pytest

from tests.conftest import spark

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, bucket long, root string"


def prose(seed: int, words: int) -> str:
    """Invented words; different seeds share hardly any five words in a row."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """A builder of document tables; further columns carry names that operators use inside."""

    def build(texts: dict):
        rows = [(i, t, None, "src1", None if t is None else len(t), "x", 1, "y") for i, t in texts.items()]
        return spark.createDataFrame(rows, COLUMNS)

    return build


@pytest.fixture(scope="session")
def odd_texts() -> dict:
    return {
        1: None,
        2: "",
        3: " \n\t ",
        4: "!!! ???",
        5: "word",
        6: prose(1, 40),
        7: prose(1, 40),
        8: prose(2, 60_000),
        9: "x" * 600_000,
        10: "naïve Ünïcode ½ ² ٣٤ 漢字  \u001c end's 're",
    }
