"""Held-out accuracy of the trained models on made-up languages, and gradients."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from starloom.llm import language, toxicity
from starloom.llm.mixing import fit_domains, mixing_rates, used_once
from texts import sentence

SOUNDS = {"aa": "ba de ki lo mu na", "bb": "str ong ick thu wen sh", "cc": "éa ôu ïe çi àn ù"}


def spoken(rng, n):
    return [(name, sentence(rng, rng.randint(5, 60), SOUNDS[name])) for name in SOUNDS for _ in range(n)]


def test_language_of_held_out_texts():
    rng = random.Random(2)
    learned, asked = spoken(rng, 40), spoken(rng, 30)
    model = language.train(pa.array([t for _, t in learned]), [n for n, _ in learned])
    names, scores = language.predict(model, pa.array([t for _, t in asked]))
    assert np.mean([a == b for a, (b, _) in zip(names, asked)]) > 0.97
    assert ((scores >= 0) & (scores <= 1)).all()
    assert language.predict(model, pa.array([None, "", "12 !"], pa.string()))[0] == ["und"] * 3


def test_toxicity_of_held_out_texts():
    rng = random.Random(4)

    def texts(n):
        for k in range(n):
            words = sentence(rng, rng.randint(1, 200)).split()
            if k % 2:
                words.insert(rng.randrange(len(words) + 1), rng.choice(["grobnak", "vilzug"]))  # made-up insults
            yield " ".join(words), k % 2

    learned, asked = list(texts(400)), list(texts(100))
    weights = toxicity.train(pa.array([t for t, _ in learned]), np.array([y for _, y in learned]))
    scores = toxicity.score(weights, pa.array([t for t, _ in asked]))
    assert np.mean((scores >= 0.5) == np.array([y for _, y in asked])) > 0.95
    assert toxicity.score(weights, pa.array([None, "", "?!"], pa.string())).tolist() == [0, 0, 0]


def test_gradients_match_small_differences():
    rng = random.Random(5)
    batch = toxicity.Windows(pa.array([sentence(rng, n) for n in (3, 40, 70)]))
    weights = toxicity.train(pa.array(["ba de", "ki"]), np.array([0, 1]))
    windows, label = np.array([0, 1, 2]), np.array([1, 0, 1])
    vectors = lambda: toxicity._projected(weights, batch.vectors(weights, np.arange(len(batch.length))))

    def loss():
        logits = toxicity._logits(weights, vectors(), batch.words(windows)).astype(float)
        return np.mean(np.log1p(np.exp(logits)) - label * logits)

    gradients = toxicity._gradients(weights, batch, windows, label)
    for name in ("uf", "ub", "cf", "xb", "gf", "af", "ob", "bias"):
        at = np.unravel_index(np.abs(gradients[name]).argmax(), gradients[name].shape)
        keep = weights[name][at]
        weights[name][at] = keep + 1e-2
        up = loss()
        weights[name][at] = keep - 1e-2
        assert np.isclose((up - loss()) / 2e-2, gradients[name][at], rtol=0.05, atol=1e-5), name
        weights[name][at] = keep


def test_odd_rows_get_scores(spark, odd_docs, odd_rows, no_docs):
    model = language.fit_languages(odd_docs)
    assert language.identify_language(odd_docs, model).count() == len(odd_rows)
    assert language.fit_languages(no_docs) is None
    assert {r.lang_pred for r in language.identify_language(odd_docs, None).collect()} == {"und"}
    labels = spark.createDataFrame([(k, k % 2) for k in range(4, 19)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    weights = toxicity.fit_toxicity(odd_docs, labels)
    assert toxicity.score_toxicity(odd_docs, weights).where("score between 0 and 1").count() == len(odd_rows)
    assert toxicity.fit_toxicity(no_docs, labels) is None
    assert toxicity.score_toxicity(no_docs, None).count() == 0


def test_rates_meet_targets(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(6)
    rows = [(k, name, text) for k, (name, text) in enumerate(spoken(rng, 60))]
    docs = spark.createDataFrame([(k, text) for k, _, text in rows], "doc_id long, text string")
    labelled = spark.createDataFrame([(k, name) for k, name, _ in rows if k % 3], "doc_id long, domain string")
    rates = mixing_rates(docs, labelled, {"aa": 0.6, "bb": 0.3, "cc": 0.1}).collect()
    tokens = {n: sum(r.tokens * r.rate * r.domains[n] for r in rates) for n in SOUNDS}
    total = sum(r.tokens for r in rates)
    assert all(abs(tokens[n] / total - share) < 0.01 for n, share in (("aa", 0.6), ("bb", 0.3), ("cc", 0.1)))
    assert min(r.rate for r in rates) >= 0
    known = spark.createDataFrame([(k, "xy"[k % 2]) for k in range(3, 19)], "doc_id long, domain string")
    odd = mixing_rates(odd_docs, known, {"x": 0.5, "y": 0.5})
    assert odd.count() == len(odd_rows)
    assert used_once(odd_docs, odd).columns == odd_docs.columns
    assert fit_domains(no_docs, known) is None
    assert mixing_rates(no_docs, known, {"x": 1.0}).count() == 0
