"""Small made-up corpora for the tests of the text operators."""

from __future__ import annotations

import random

import pytest


def words(seed: int, n: int) -> list[str]:
    """Random words, so that unrelated texts share no passages."""
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghiklmnoprstuvw") for _ in range(r.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Texts with exact and near copies, shared passages, nulls, short, empty and long texts."""
    shared = words(99, 45)
    base = words(1, 200)
    docs: list[tuple[int, str | None]] = [(7 * i, " ".join(words(i + 200, 150))) for i in range(25)]
    docs += [(1000 + i, " ".join(base[:i] + ["edit"] + base[i + 1 :])) for i in range(0, 200, 9)]
    docs += [(2000 + i, " ".join(base)) for i in range(5)]
    docs += [(3000 + i, " ".join([*words(i + 300, 30), *shared[: 15 + 5 * i], *words(i + 400, 30)])) for i in range(7)]
    docs += [(4000, None), (4001, ""), (4002, " \n\t "), (4003, "one two three"), (4004, "one  two\nthree"), (4005, "one two four"),
             (4006, " ".join(words(5, 20000))), (4007, "la " * 300), (4008, "la " * 200), (-5, "a negative id is an id like any other")]
    return docs
