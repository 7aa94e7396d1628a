"""Groups of near-duplicates against all pairs of small texts."""

from __future__ import annotations

import random
import re

from texts import sentence

from starloom.llm.components import connected_components
from starloom.llm.near_duplicates import near_duplicates, without_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def groups(texts):
    sets, parent = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: root(k) for k in texts}, {k: len(s) for k, s in sets.items()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    bases, texts = [sentence(rng, n) for n in (3, 7, 40, 150, 200)], {}
    for k in range(150):  # copies with none to six words changed: similarities on both sides of the limit
        words = rng.choice(bases).split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        texts[k] = " ".join(words).upper() if k % 9 == 0 else " ".join(words)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    want, sizes = groups(texts)
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(odd_docs, odd_rows, no_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == len(odd_rows)
    want, sizes = groups({r[0]: r[1] for r in odd_rows})
    assert all((r.component_id, r.n_shingles) == (want[r.doc_id], sizes[r.doc_id]) for r in got)
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates(no_docs).count() == 0


def test_one_text_stays_of_a_pair_just_over_80_percent_alike(spark):
    rng = random.Random(8)
    words = sentence(rng, 104).split()
    changed = [*words[:30], "x", *words[31:70], "x", *words[71:]]
    a, b = shingles(" ".join(words)), shingles(" ".join(changed))
    assert 0.81 < len(a & b) / len(a | b) < 0.82
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, sentence(rng, 104))], "doc_id long, text string")
    assert sorted(r.doc_id for r in without_near_duplicates(docs).collect()) == [1, 3]
    assert near_duplicates(docs).where("kept").count() == 3


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 20)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(2, 21)} | {k: 100 for k in range(101, 130)}
