"""Documents with everything that real tables hold: missing, empty, repeated and very long texts."""

import random

import pytest

WORDS = "the of and river stone walks under bright seven morning paper window garden cloud early".split()


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed"]) + str(rng.randint(0, 99))
                    for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    base = prose(1, 300)
    return [(1, base, "a"), (2, base, "a"), (3, base.replace("river", "lake", 1), "b"), (4, None, "a"),
            (5, "", None), (6, " \n\t ", "b"), (None, prose(2, 80), "b"), (7, prose(3, 60), None),
            (7, prose(3, 60), None), (7, prose(4, 70), "c"), (8, prose(5, 20_000), "c"), (9, "one word", "c")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with a further column that has a name operators use themselves."""
    rows = [(*r, "kept as it is") for r in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, signals string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
