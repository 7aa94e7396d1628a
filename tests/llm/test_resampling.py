"""Importance scores and ranks against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from starloom.llm.resampling import resampled, with_ranks
from texts import sentence


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def want(rows, target, longest, percent):
    bucket = lambda f: zlib.crc32(f.encode()) % 500
    s = Counter(bucket(f) for _, text in rows for f in features(text, longest)[1])
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    out, drawable = {}, []
    for doc_id, text in rows:
        words, own = features(text, longest)
        weight = sum(gain[bucket(f)] for f in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [doc_id, len(own), weight, score, None]
        if len(words) >= 20:
            drawable.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawable)[:percent * len(drawable) // 100], 1):
        out[doc_id][4] = rank
    return sorted(out.values())


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 100)])
def test_draw_matches_plain_python(spark, odd_rows, longest, percent):
    rng = random.Random(3)
    rows = [(r[0], r[1]) for r in odd_rows[:-1]] + [(100 + k, sentence(rng, rng.randint(0, 60), "ba de Ki é-")) for k in range(500)]
    target = [sentence(rng, 40, "de é") for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(7)
    benchmark = spark.createDataFrame([(t, 0) for t in target], "text string, weight int")
    got = resampled(docs, benchmark, percent, longest=longest, buckets=500, seed=7).collect()
    assert sorted(map(list, got)) == want(rows, target, longest, percent)


def test_ranks_of_tied_scores_and_repeated_ids(spark):
    rows = [(k % 900, 5 if k % 3 else k) for k in range(3000)] + [(None, 5)] * 100
    table = spark.createDataFrame(rows, "doc_id long, score long").repartition(5)
    got = sorted((r["rank"], -r.score, r.doc_id is None, r.doc_id or 0) for r in with_ranks(table, 2500).collect() if r["rank"])
    best = sorted((-s, d is None, d or 0) for d, s in rows)[:2500]
    assert got == [(k, *row) for k, row in enumerate(best, 1)]


def test_nothing_to_draw_from(spark, odd_docs, no_docs):
    assert resampled(no_docs, odd_docs).count() == 0
    assert resampled(odd_docs, no_docs).count() == odd_docs.count()
