"""Invented texts for the tests."""

from __future__ import annotations

import random


def words(n: int, seed: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "no", "su", "ke", "lo", "mi"]) for _ in range(rng.randint(1, 4))) for _ in range(n))
