from __future__ import annotations

import random

import pytest

WORDS = [f"w{k}" for k in range(300)]


def made_up_text(seed: int, n: int) -> str:
    """Random words, made up for the tests."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows and extra columns."""
    base, shared = made_up_text(1, 120), made_up_text(2, 60)
    texts = {
        1: base,
        2: base,
        3: base.replace(" ", "  ", 1) + " end",
        4: made_up_text(4, 40) + "\n" + shared + " é",
        5: shared + " " + made_up_text(5, 40),
        6: None,
        7: "",
        8: "x",
        9: "ab " * 300,
        10: made_up_text(10, 6000),
        11: "été " * 20 + made_up_text(11, 90),
        12: shared[: len(shared) // 2] + made_up_text(12, 30),
    }
    rows = [(k, t, f"s{k % 3}" if k % 4 else None, k) for k, t in texts.items()]
    rows += [rows[3], (None, base, "s1", 0), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, number int").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, number int")
