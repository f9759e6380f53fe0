"""Small tables that the tests of this folder build themselves."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def prose():
    """Makes texts of invented words, the same for the same seed."""

    def make(seed: int, words: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("aeioulmnrst", k=draw.randint(2, 7))) for _ in range(words))

    return make
