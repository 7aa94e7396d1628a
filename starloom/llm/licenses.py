"""Find license notices with DataFrame functions only.

Named licenses are found as phrases. Reworded notices are found by an exact
set-similarity join of blocks with templates. Blocks are single lines, and the end of
each line with the words after it, for notices wrapped over several lines. The words of
both are put in one global order, rarest first; a block can only hold enough of a
template if the first words of both share one, if it has enough words, and if enough
words follow the shared one. Blocks that pass are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import once, staged

CONTAINMENT = 0.8
BLOCK = "\n"
NEAR = "array<struct<word:string,at:int>>"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Labels, and sentences that put a text under that license.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "SPDX-License-Identifier: Apache"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD"],
    "cc-by": ["Licensed under Creative Commons Attribution CC BY 4.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "SPDX-License-Identifier: GPL"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "SPDX-License-Identifier: ISC"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License",
            "SPDX-License-Identifier: MPL"],
}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), lambda w: w != "")


def _phrase_places(words: Column) -> Column:
    """Label and first word of each named license."""
    def place(word: Column, i: Column) -> Column:
        before = F.get(words, i - 1)
        return (F.when(word != "license", None)
                .when(before == "mit", F.struct(F.lit("mit").alias("label"), (i - 1).alias("at")))
                .when(before == "apache", F.struct(F.lit("apache").alias("label"), (i - 1).alias("at")))
                .when((before == "public") & (F.get(words, i - 2) == "general"),
                      F.struct(F.lit("gpl").alias("label"), (i - 2).alias("at"))))

    return F.filter(F.transform(words, place), lambda p: p.isNotNull())


def template_words(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """Label, distinct words and number of words of each template."""
    rows = spark.createDataFrame([(label, t) for label, texts in sorted(templates.items()) for t in texts], "label string, text string")
    words = _words(F.col("text"))
    return rows.select("label", F.array_distinct(words).alias("template"), F.size(words).alias("length"))


def _wrapped(lines: Column, length: int) -> Column:
    """For each line, the template words among its last ``length`` words and in the
    lines after it, until those have ``length`` words, with their places: 0 is the
    line's last word. ``lines`` all have words."""
    def add(state: Column, x: Column) -> Column:
        head = F.transform(x["head"], lambda w: F.struct(w["word"].alias("word"), (w["at"] + state["n"] + 1).alias("at")))
        more = F.struct((state["n"] + x["n"]).alias("n"), F.concat(state["near"], head).alias("near"))
        return F.when(state["n"] < length, more).otherwise(state)

    def block(x: Column, i: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), x["tail"].alias("near"))
        return F.aggregate(F.slice(lines, i + 2, length), start, add, lambda s: s["near"])

    return F.transform(lines, block)


def _most_in_a_row(near: Column, template: Column, length: Column) -> Column:
    """The most template words that ``length`` words in a row around a line's end hold."""
    def held(k: Column) -> Column:
        row = F.filter(near, lambda w: (w["at"] > -k) & (w["at"] <= length - k))
        return F.size(F.array_intersect(F.transform(row, lambda w: w["word"]), template))

    return F.array_max(F.transform(F.sequence(F.lit(1), length), held))


def similar_blocks(blocks: DataFrame, templates: DataFrame, order: dict[str, int], share: float) -> DataFrame:
    """Join blocks (row, block, words, near) with the templates they hold ``share`` of:
    row, block, label and the share held. ``order`` ranks the template words. Blocks
    with places (near) must hold the words about as close together as the template."""
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ranked = lambda words: F.array_sort(F.transform(words, lambda w: F.struct(rank[w].alias("rank"), w.alias("word"))))
    need = F.ceil(F.size("template") * share - 1e-9).cast("int")
    right = templates.withColumn("need", need).select(
        "label", "template", "length", "need", F.size("template").alias("t_size"), F.posexplode(F.slice(
            ranked(F.col("template")), 1, F.size("template") - F.col("need") + 1)).alias("t_at", "t"))
    least = templates.agg(F.min(need)).first()[0]
    left = blocks.where(F.size("words") >= least).select(
        "row", "block", "words", "near", F.posexplode(F.slice(ranked(F.col("words")), 1, F.size("words") - least + 1)).alias("at", "w"))
    enough = 1 + F.least(F.size("words") - 1 - F.col("at"), F.col("t_size") - 1 - F.col("t_at")) >= F.col("need")
    held = F.size(F.array_intersect("words", "template"))
    close = F.when(F.col("near").isNull(), held).otherwise(_most_in_a_row(F.col("near"), F.col("template"), F.col("length")))
    return (left.join(F.broadcast(right), (F.col("w.word") == F.col("t.word")) & (F.size("words") >= F.col("need")) & enough)
            .where(held >= F.col("need")).select("row", "block", "label", "need", "t_size", close.alias("held"))
            .where("held >= need").select("row", "block", "label", (F.col("held") / F.col("t_size")).alias("share")).distinct())


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, share: float = CONTAINMENT) -> DataFrame:
    """Return for every row doc_id, n_words, places (label and first word of each
    named license), and notices (label and share of each template found in a line or
    wrapped over several).

    A null text counts as empty; columns besides doc_id and text are ignored.
    """
    spark = docs.sparkSession
    known = template_words(spark, templates or TEMPLATES)
    rows = known.collect()
    vocabulary = sorted({w for r in rows for w in r["template"]})
    least = min(math.ceil(len(r["template"]) * share - 1e-9) for r in rows)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    listed = F.array(*[F.lit(w) for w in vocabulary])
    length = max(r["length"] for r in rows)

    def line(text: Column) -> Column:
        return once(_words(text), lambda w: once(F.array_intersect(w, listed), lambda own: F.struct(
            F.size(w).alias("n"), own.alias("words"), places(F.slice(w, 1, length), own, F.lit(0)).alias("head"),
            places(F.slice(w, F.greatest(F.size(w) - length + 1, F.lit(1)), length), own,
                   1 - F.least(F.size(w), F.lit(length))).alias("tail"))))

    def places(words: Column, own: Column, first: Column) -> Column:
        placed = F.transform(words, lambda w, i: F.struct(w.alias("word"), (i + first).alias("at")))
        return F.filter(placed, lambda w: F.array_contains(own, w["word"]))

    found = F.when(F.translate(text, UPPER, LOWER).contains("license"), once(_words(text), _phrase_places))
    read = docs.select("doc_id", F.transform(F.split(text, BLOCK), line).alias("lines"), found.alias("places"))
    many = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["n"])
    # of each text, only its template words and the blocks with enough of them are kept
    wrapped = once(F.filter("lines", lambda x: x["n"] > 0), lambda x: _wrapped(x, length))
    single = F.transform("lines", lambda x: F.struct(x["words"].alias("words"), F.lit(None).cast(NEAR).alias("near")))
    wrapped = F.transform(wrapped, lambda x: F.struct(F.array_distinct(x["word"]).alias("words"), x.alias("near")))
    some = F.filter(F.transform(F.concat(single, wrapped), lambda x, i: F.struct(
        i.alias("block"), x["words"].alias("words"), x["near"].alias("near"))), lambda x: F.size(x["words"]) >= least)
    read = staged(read.select(F.monotonically_increasing_id().alias("row"), "doc_id", many.alias("n_words"), "places",
                              F.array_distinct(F.flatten("lines.words")).alias("used"), some.alias("blocks")), "lines")
    counts = {r["word"]: r["count"] for r in read.select(F.explode("used").alias("word")).groupBy("word").count().collect()}
    order = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    blocks = read.select("row", F.explode("blocks").alias("b")).select("row", "b.*")
    notices = similar_blocks(blocks, known, order, share).groupBy("row", "label").agg(F.max("share").alias("share"))
    notices = notices.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", "share"))).alias("notices"))
    return read.join(notices, "row", "left").select(
        "doc_id", "n_words", F.coalesce("places", F.array().cast("array<struct<label:string,at:int>>")).alias("places"),
        F.coalesce("notices", F.array().cast("array<struct<label:string,share:double>>")).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in every document. The score is the largest share of a
    template that a notice holds, and 1 for a named license."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    at, base = F.col("places.at"), F.array_distinct(F.col("places.label"))
    labels = F.array_sort(F.array_distinct(F.concat(F.col("places.label"), F.col("notices.label"))))
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
                        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
                        score.alias("score"))
