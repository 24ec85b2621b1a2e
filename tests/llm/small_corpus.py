"""Small made-up documents with odd rows, for all tests of the text operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, component string, score string, n_chars int"


def sentence(seed: int, n: int) -> str:
    words = "the of river stone green walk light house table under over seven quiet market little road and in to is".split()
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base, shared = sentence(1, 120), sentence(2, 60)
    edited = base.split()
    edited[50] = "changed"
    out = {i: sentence(100 + i, 80) for i in range(10, 30)}
    out |= {0: base, 1: base, 2: " ".join(edited), 3: None, 4: "", 5: " \n\t ", 6: "two words", 7: "two  Words"}
    out |= {8: f"{sentence(3, 40)} {shared} {sentence(4, 40)}", 9: f"{sentence(5, 70)} {shared} {sentence(6, 30)}", 30: sentence(7, 30_000)}
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", None, 0) for i, t in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
