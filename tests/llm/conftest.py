"""Made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from texts import sentence

SCHEMA = "doc_id long, text string, lang string, source string, score double, node long, label string"


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, symbol-only, one-word and very long texts, repeated rows,
    and columns whose names operators use themselves."""
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "### 123 !!", "word", "Ünï çödé 漢字", "x" * 300_000, sentence(rng, 60_000)]
    texts += [sentence(rng, 80)] * 3 + [sentence(rng, 120) for _ in range(8)]
    return [(k, t, None if t is None else "aa", None, 1.0, 5, "z") for k, t in enumerate(texts)] + [(9, texts[9], "aa", None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
