"""Neighbours, benchmark leaks and licenses against plain searches."""

from __future__ import annotations

import random

import numpy as np

from starloom.llm import decontamination
from starloom.llm.decontamination import find_leaks, item_indexes, short_items, without_leaks
from starloom.llm.licenses import find_licenses
from starloom.llm.nearest import _least_score, nearest_neighbours
from texts import sentence


def test_neighbours_match_all_products(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((600, 24))
    x[50:60] = x[50]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(700, None), (701, [0.0] * 24), (702, [float("nan")] + [1.0] * 23), (703, [None] + [1.0] * 23), (704, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect()
    right = 0
    for q in range(0, 600, 20):
        products = (x[q] * x).sum(axis=1)
        want = [int(v) for v in np.lexsort((np.arange(600), -products)) if v != q][:10]
        right += len(set(want) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 300 and right >= 295
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_few_vectors_reach_the_bound_of_rough_estimates():
    """One bad guess among the likeliest vectors must not let half of all others pass."""
    rng = np.random.default_rng(2)
    x = rng.standard_normal((8000, 64)) / 8
    products = x[:50] @ x.T
    bound = _least_score(products + rng.normal(0, 0.1, products.shape), x[:50], x, 20)
    reach = (products >= bound[:, None]).sum(axis=1)
    assert reach.min() >= 20 and reach.max() < 100


def test_leaks_are_found_and_clean_text_stays(spark, odd_docs, no_docs):
    rng = random.Random(7)
    items = {k: f"{sentence(rng, rng.randint(12, 60))}\nreply {k}x" for k in range(90)}
    docs, want = [], set()
    for k in range(200):
        text = sentence(rng, rng.randint(1, 400))
        if k % 5 == 0:
            item = rng.randrange(90)
            text, want = f"{text} {items[item].upper()} {sentence(rng, 30)}", want | {(k, item)}
        elif k % 5 == 1:  # the question without its answer is no leak
            text += " " + items[rng.randrange(90)].split("\n")[0]
        docs.append((k, text))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (None, None), (91, "")], "item_id long, text string")
    got = find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    assert without_leaks(docs, benchmark).count() == 160
    assert find_leaks(odd_docs, benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 == find_leaks(no_docs, benchmark).count()


def test_an_item_is_judged_by_itself(spark):
    rng = random.Random(8)
    question, answer = sentence(rng, 20), "mobari kesola nudepi"
    scattered = f"{question} {sentence(rng, 300, 'fa ge')} mobari {sentence(rng, 50, 'fa ge')} kesola nudepi"
    docs = spark.createDataFrame([(1, scattered), (2, f"yes {question} {answer}"), (3, "yes it is")], "doc_id long, text string")
    items = [(1, f"{question}\n{answer}"), (2, "yes"), (3, "is it\nyes")]
    longer = [*items, (4, sentence(rng, 600, "xu yo"))]
    for rows in (items, longer):
        benchmark = spark.createDataFrame(rows, "item_id long, text string")
        assert [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()] == [(2, 1)]
        assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [1, 3]
        assert sorted(r.item_id for r in short_items(benchmark).collect()) == [2, 3]


def test_block_max_search_equals_scoring_every_item(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_CHARS", 20_000)
    rng = random.Random(9)
    benchmark = spark.createDataFrame([(k, sentence(rng, rng.randint(8, 90), "ba de ki")) for k in range(400)], "item_id long, text string")
    indexes = [index for group in item_indexes(benchmark) for index in group]
    assert len(indexes) > 4 and sum(len(index.item_ids) for index in indexes) == 400
    for index in indexes:
        for _ in range(60):
            terms = sorted(rng.sample(range(len(index.terms)), rng.randint(1, min(40, len(index.terms)))))
            scores = np.zeros(len(index.item_ids))
            for t in terms:
                scores[index.items[index.first[t]:index.first[t + 1]]] += index.weights[index.first[t]:index.first[t + 1]]
            clear = np.abs(scores - index.thresholds) > 1e-9
            got = dict(index.search(terms))
            assert {i for i in got if clear[i]} == set(np.flatnonzero((scores > index.thresholds) & clear))
            assert all(np.isclose(score, scores[i]) for i, score in got.items())


def test_licenses(spark, odd_docs, odd_rows, no_docs):
    texts = ["The MIT license, the mit License", "under the license apache, version 2.0 LICENSED!", "general public license",
             "text\nThis work was licensed under the GNU General Public Licence, version 3.\ntext", None, "licensed under the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert [(p.label, p["at"]) for p in got[0].places] == [("mit", 1), ("mit", 4)]
    assert got[1].places == [] and [n.label for n in got[1].notices] == ["apache"]
    assert [(p.label, p["at"]) for p in got[2].places] == [("gpl", 0)]
    assert got[3].places == [] and [n.label for n in got[3].notices] == ["gpl"]
    assert (got[4].n_words, got[4].notices, got[5].notices) == (0, [], [])
    assert find_licenses(odd_docs).count() == len(odd_rows)
    assert find_licenses(no_docs).count() == 0


def test_licenses_wrapped_over_lines(spark):
    before = "Copyright holders and all others may read the following words with care before they go on."
    texts = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
             f"{before} Redistribution and use in source\n * and binary forms, with or\n *\n * without modification, are permitted",
             "\n".join("Licensed under the Apache License, Version 2.0".split()),
             "Redistribution and use in source\n" + "other words " * 10 + "\nand binary forms, with or without modification",
             "It was released last year to all who asked for it.\nUse it under the terms of the license."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [n.label for n in r.notices] for r in find_licenses(docs).collect()}
    assert got == {0: ["bsd"], 1: ["bsd"], 2: ["apache"], 3: [], 4: []}


def test_notices_of_common_license_texts(spark):
    texts = {"mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
             "isc": "Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted",
             "apache": "// SPDX-License-Identifier: Apache-2.0", "mpl": "/* SPDX-License-Identifier: MPL-2.0 */",
             "gpl": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as",
             "": "Permission to enter is granted to any person with a copy of the letter, free of charge."}
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.doc_id: ",".join(n.label for n in r.notices) for r in find_licenses(docs).collect()}
    assert [got[k] for k in range(len(texts))] == list(texts)
