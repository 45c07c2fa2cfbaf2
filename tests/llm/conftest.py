from __future__ import annotations

import random

import pytest

#: Made up for the tests: a null and an empty text, ties, repeated rows, and control-like strings.
WORDS = "the of and to roast bean cup Été straße water 12 x1 <s> a".split()


@pytest.fixture(scope="session")
def texts():
    """Document ids and made-up texts, among them copies, near copies and odd ones."""
    rnd = random.Random(5)
    base = [" ".join(rnd.choice(WORDS) for _ in range(120)) for _ in range(5)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "a" * 500), (4, "ab" * 300), (5, "one"), (6, "漢字 😀 no\tspaces")]
    for i in range(7, 90):
        a, b = rnd.choice(base), rnd.choice(base)
        rows.append((i, a[rnd.randrange(300) :][: rnd.randrange(400)] + b[: rnd.randrange(300)]))
    return rows + [(90 + i, base[0]) for i in range(8)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents in several partitions, with columns named like those that operators add."""
    rows = [(i, t, "en", "s", len(t or ""), 1, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score long, kept string").repartition(3)
