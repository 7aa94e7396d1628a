"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads text in pieces, cut at white space and after 32 bytes, and gives
every byte a probability for each language; a document's probabilities are the
average over all its bytes. A piece that occurs often in a batch is read once and
counted as often as it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .recurrent import Adam, direction_gradients, init_layer, run_direction, scattered
from .words import bounded_slices, words_of

HIDDEN = 16
PIECE_BYTES = 32
SAMPLE_PER_LANGUAGE = 400   # documents, about
SAMPLE_CHARS = 20_000        # longer documents are learned from only where a language has no others
EPOCHS = 3
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def pieces_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pieces of all texts as rows of padded bytes with their lengths, and
    for each piece in text order its row and its text."""
    words = words_of(column)
    lengths = words.ends - words.starts
    parts = -(-lengths // PIECE_BYTES)
    text = np.repeat(np.repeat(np.arange(len(column)), np.diff(words.first)), parts)
    part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(words.starts, parts) + part * PIECE_BYTES
    size = np.minimum(np.repeat(words.ends, parts) - starts, PIECE_BYTES)
    whole = np.repeat(parts == 1, parts)
    keys = np.repeat(words.hashes, parts)
    keys[~whole] = np.arange(np.count_nonzero(~whole), dtype=np.uint64)  # parts of long words are read one by one
    _, at, row = np.unique(keys, return_index=True, return_inverse=True)
    steps = np.arange(PIECE_BYTES)
    data = np.append(words.data, np.uint8(0))
    where = np.minimum(starts[at][:, None] + steps, len(data) - 1)
    symbols = np.where(steps < size[at][:, None], _LOWER[data[where]], 0)
    return symbols, size[at], row, text


def _groups(lengths: np.ndarray, rows: int):
    """Row numbers of equal length, at most ``rows`` at a time."""
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for same in np.split(order, cuts):
        for k in range(0, len(same), rows):
            yield same[k:k + rows]


def _positions(weights: dict, symbols: np.ndarray, traces: dict | None = None) -> tuple[np.ndarray, dict]:
    """Probabilities (step, row, language) of each byte."""
    rows, length = symbols.shape
    logits, states = weights["bias"], {}
    for d in "fb":
        table, steps = weights[f"x{d}"], range(length) if d == "f" else range(length)[::-1]

        def inputs(t, out, table=table):
            for gate in range(3):
                np.take(table[gate], symbols[:, t], axis=0, out=out[gate], mode="clip")

        trace = None if traces is None else traces.setdefault(d, [])
        states[d] = run_direction(inputs, steps, rows, weights[f"u{d}"], weights[f"c{d}"], trace)
        logits = logits + states[d] @ weights[f"w{d}"]
    logits = np.exp(logits - logits.max(axis=2, keepdims=True))
    return logits / logits.sum(axis=2, keepdims=True), states


def train(texts: pa.Array, languages: list[str], seed: int = 5) -> dict:
    """Fit the network by backpropagation through time. Every byte of a piece
    learns how often the piece occurs in each language; languages weigh the same."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    weights = init_layer(rng, HIDDEN) | {"bias": np.zeros(len(names), np.float32)}
    for d in "fb":
        weights[f"x{d}"] = (rng.standard_normal((3, 256, HIDDEN)) * 0.3).astype(np.float32)
        weights[f"w{d}"] = (rng.standard_normal((HIDDEN, len(names))) * 0.3).astype(np.float32)
    symbols, lengths, row, text = pieces_of(texts)
    label = np.searchsorted(names, languages)
    counts = np.bincount(row * len(names) + label[text], minlength=len(symbols) * len(names)).reshape(-1, len(names))
    share = counts / np.maximum((counts * lengths[:, None]).sum(axis=0), 1)
    mass = share.sum(axis=1)
    target = (share / mass[:, None]).astype(np.float32)
    weight = np.sqrt(mass / mass.mean()).astype(np.float32)
    adam = Adam(weights, 0.01)
    for epoch in range(EPOCHS):
        adam.rate = 0.01 / (1 + epoch)
        shuffled = rng.permutation(len(symbols))
        batches = [shuffled[b] for b in _groups(lengths[shuffled], 256)]
        for k in rng.permutation(len(batches)):
            b = batches[k]
            own, traces = symbols[b, :lengths[b[0]]], {}
            found, states = _positions(weights, own, traces)
            error = (found - target[b]) * (weight[b][:, None] / (weight[b].sum() * own.shape[1]))
            gradients = {"bias": error.sum(axis=(0, 1))}
            for d in "fb":
                steps = range(own.shape[1]) if d == "f" else range(own.shape[1])[::-1]
                gradients[f"w{d}"] = np.tensordot(states[d], error, axes=([0, 1], [0, 1]))
                d_inputs, gradients[f"u{d}"], gradients[f"c{d}"] = direction_gradients(
                    error @ weights[f"w{d}"].T, steps, traces[d], weights[f"u{d}"])
                gradients[f"x{d}"] = np.stack([scattered(own.T, g, 256) for g in d_inputs])
            adam.step(gradients)
    return {"names": names, "weights": weights}


def _has_letter(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def predict(model: dict | None, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability."""
    if model is None or not len(column):
        return [UNKNOWN] * len(column), np.zeros(len(column))
    symbols, lengths, row, text = pieces_of(column)
    sums = np.zeros((len(symbols), len(model["names"])))
    for b in _groups(lengths, 2048):
        sums[b] = _positions(model["weights"], symbols[b, :lengths[b[0]]])[0].sum(axis=0)
    pooled = np.stack([np.bincount(text, weights=s[row], minlength=len(column)) for s in sums.T], axis=1)
    total = np.bincount(text, weights=lengths[row], minlength=len(column))
    pooled /= np.maximum(total, 1)[:, None]
    known = _has_letter(column)
    best = pooled.argmax(axis=1)
    names = [model["names"][k] if ok else UNKNOWN for k, ok in zip(best, known)]
    return names, np.where(known, pooled.max(axis=1), 0.0).clip(0, 1)


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside to measure accuracy."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def fit_languages(docs: DataFrame) -> dict | None:
    """Train on a sample of labelled documents, about SAMPLE_PER_LANGUAGE of each
    language; None without any label. A language with long documents only is learned
    from the shortest of them."""
    labelled = docs.where("lang is not null and text is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    short = F.length("text") <= SAMPLE_CHARS
    counts = labelled.groupBy("lang").agg(F.count_if(short).alias("count"), F.min(F.struct(F.length("text"), "doc_id")).alias("least"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_003)) * F.col("count")
    chosen = (short & (chance < SAMPLE_PER_LANGUAGE * 1_000_003)) | (F.col("doc_id") == F.col("least.doc_id"))
    sample = (labelled.join(F.broadcast(counts), "lang").where(chosen)  # one row for each language
              .select("doc_id", "text", "lang").toArrow().sort_by("doc_id").combine_chunks())
    if not sample.num_rows:
        return None
    return train(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def identify_language(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add lang_pred and language_score to every row, whatever its other columns.

    A null text and a text without a letter give ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few kilobytes of weights
    schema = docs.select("doc_id", "text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).drop("text").schema

    def scores(batches):
        for batch in bounded_slices(batches, "text"):
            names, values = predict(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(values)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, schema)


def in_known_language(docs: DataFrame, model: dict | None) -> DataFrame:
    """Drop rows without text in any language: null, empty, or without a letter. Texts are
    judged where they are read, so nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few kilobytes of weights

    def keep(batches):
        for batch in bounded_slices(batches, "text"):
            yield batch.filter(pa.array([name != UNKNOWN for name in predict(shared.value, batch.column("text"))[0]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_language(docs, fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
