"""Groups of equal texts against a plain dictionary."""

from __future__ import annotations

import hashlib
import random

import pytest

from starloom.llm.exact_duplicates import exact_duplicates, repeated_slots, with_possible_repeats, without_exact_duplicates
from texts import sentence


def lowered(text):
    return (text or "").encode().lower()  # of bytes, only A-Z


def want(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    return sorted((doc_id, max(groups[lowered(text)]), len(groups[lowered(text)]), doc_id == max(groups[lowered(text)]),
                   hashlib.sha256(lowered(text)).hexdigest()) for doc_id, text in rows)


@pytest.mark.parametrize("block_rows", [1 << 24, 100])
def test_groups_match_a_dictionary(spark, odd_rows, block_rows):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randint(1, 4), "ba DE Éa éa") for _ in range(600)] + ["Hot text"] * 300
    rows = [(100 + k, text) for k, text in enumerate(texts)] + [(r[0], r[1]) for r in odd_rows]
    rng.shuffle(rows)
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block_rows).collect()
    assert sorted(map(tuple, got)) == want(rows)


def test_texts_without_a_copy_pass_the_filter(spark):
    keys = spark.range(20_000).selectExpr("id as doc_id", "cast(id % 19000 as string) as text_sha256", "xxhash64(id % 19000) as key")
    checked = with_possible_repeats(keys, repeated_slots(keys, 20_000))
    repeated = checked.where("repeated").count()
    assert checked.where("repeated and doc_id % 19000 < 1000").count() == 2000
    assert repeated < 2000 + 0.02 * 18_000


def test_one_whole_row_stays(spark, odd_docs, odd_rows, no_docs):
    kept = without_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    last = {lowered(r[1]): r[0] for r in sorted(odd_rows, key=lambda r: r[0])}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(last.values())
    assert exact_duplicates(no_docs).count() == without_exact_duplicates(no_docs).count() == 0
    unnamed = spark.createDataFrame([(None, "a"), (None, "A"), (None, "b"), (1, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text.lower()) for r in without_exact_duplicates(unnamed).collect()) == [(0, "a"), (1, "b")]
