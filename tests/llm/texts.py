"""Made-up sentences."""

from __future__ import annotations

import random


def sentence(rng: random.Random, words: int, syllables: str = "ba de ki lo mu na pe ri so tu") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))
