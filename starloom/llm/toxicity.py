"""Toxicity scores from a bidirectional gated recurrent network with attention.

Each word enters as the sum of its own vector and the mean vector of its character
trigrams. The network reads overlapping windows of words, so that every word of a
text is scored with context on both sides, and pools each window by attention. A
document is as toxic as its worst window. Training picks that window anew several
times, since labels speak of whole documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .recurrent import Adam, direction_gradients, init_layer, run_direction, scattered
from .words import Words, bounded_slices, mixed, ranges, words_of

HIDDEN, WIDTH = 12, 8
WINDOW, STRIDE = 32, 16
WORD_ROWS, TRIGRAM_ROWS = 1 << 16, 1 << 13
SAMPLE_PER_LABEL = 3000  # documents, about
SAMPLE_CHARS = 20_000    # longer documents are not learned from
ROUNDS, UPDATES = 4, 80  # choices of windows, and steps of training after each

#: All ASCII but digits and letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


class Windows:
    """The texts of a column as windows over their distinct words. The last word
    stands for the places after the end of a short text."""

    def __init__(self, column: pa.Array):
        words = words_of(column, SEPARATORS)
        keys, at, row = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.word_row = np.append((keys % np.uint64(WORD_ROWS)).astype(np.int64), WORD_ROWS)
        self.length = np.append(words.ends[at] - words.starts[at], 1)
        self.first = np.cumsum(self.length) - self.length
        self.trigram = np.append(_trigrams(words, at), TRIGRAM_ROWS)
        self.row = np.append(row, len(keys))
        counts = np.diff(words.first)
        windows = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
        self.texts = len(column)
        self.text = np.repeat(np.arange(self.texts), windows)
        shift = np.minimum(ranges(np.zeros_like(windows), windows) * STRIDE,
                           np.maximum(np.repeat(counts, windows) - WINDOW, 0))
        self.start = np.repeat(words.first[:-1], windows) + shift
        self.end = np.repeat(words.first[1:], windows)
        self.word_text = np.repeat(np.arange(self.texts), counts)

    def words(self, windows: np.ndarray) -> np.ndarray:
        """The distinct words (window, step) of some windows."""
        at = self.start[windows][:, None] + np.arange(WINDOW)
        return self.row[np.where(at < self.end[windows][:, None], at, -1)]

    def vectors(self, weights: dict, words: np.ndarray) -> np.ndarray:
        length = self.length[words]
        characters = weights["trigram"][self.trigram[ranges(self.first[words], length)]]
        return weights["word"][self.word_row[words]] + (
            np.add.reduceat(characters, np.cumsum(length) - length, axis=0) / length[:, None]).astype(np.float32)


def _trigrams(words: Words, at: np.ndarray) -> np.ndarray:
    """Table rows of the character trigrams of the words ``at``, their ends marked."""
    lengths = words.ends[at] - words.starts[at]
    step, where = ranges(np.zeros_like(lengths), lengths), ranges(words.starts[at], lengths)
    data = np.concatenate([[0], words.data, [0]]).astype(np.uint8)
    before = np.where(step > 0, _LOWER[data[where]], np.uint64(1))
    after = np.where(step < np.repeat(lengths, lengths) - 1, _LOWER[data[where + 2]], np.uint64(2))
    keys = mixed((before << np.uint64(16)) | (_LOWER[data[where + 1]] << np.uint64(8)) | after)
    return (keys % np.uint64(TRIGRAM_ROWS)).astype(np.int64)


def _projected(weights: dict, vectors: np.ndarray) -> dict:
    """What each word brings to the gates of both directions."""
    return {d: np.matmul(vectors, weights[f"x{d}"]) + weights[f"g{d}"][:, None] for d in "fb"}


def _logits(weights: dict, tables: dict, words: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """The logit of each window (window, step) of rows of ``tables``."""
    energy, value, states = 0, 0, {}
    for d in "fb":
        def inputs(t, out, table=tables[d]):
            for gate in range(3):
                np.take(table[gate], words[:, t], axis=0, out=out[gate], mode="clip")

        steps = range(WINDOW) if d == "f" else range(WINDOW)[::-1]
        own = None if trace is None else trace.setdefault(d, [])
        states[d] = run_direction(inputs, steps, len(words), weights[f"u{d}"], weights[f"c{d}"], own)
        both = states[d] @ np.stack([weights[f"a{d}"], weights[f"o{d}"]], axis=1)
        energy, value = energy + both[..., 0], value + both[..., 1]
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * value).sum(axis=0)
    if trace is not None:
        trace |= {"states": states, "attention": attention, "value": value, "pooled": pooled}
    return pooled + weights["bias"][0]


def _worst(weights: dict, batch: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The highest logit of each text and its window; -inf and -1 without words."""
    best, at = np.full(batch.texts, -np.inf, np.float32), np.full(batch.texts, -1)
    if len(batch.text):
        tables = _projected(weights, batch.vectors(weights, np.arange(len(batch.length))))
        numbers = np.arange(len(batch.text))
        logits = np.concatenate([_logits(weights, tables, batch.words(numbers[k:k + 2048]))
                                 for k in range(0, len(numbers), 2048)])
        at = _highest(batch, logits)
        best[at >= 0] = logits[at[at >= 0]]
    return best, at


def _highest(batch: Windows, values: np.ndarray) -> np.ndarray:
    """The window with the highest value of each text, -1 for texts without words."""
    order, at = np.lexsort((values, batch.text)), np.full(batch.texts, -1)
    last = order[np.flatnonzero(np.diff(np.append(batch.text[order], -1)))]
    at[batch.text[last]] = last
    return at


def _most(batch: Windows, odds: np.ndarray) -> np.ndarray:
    """The window of each text that holds its word with the highest odds."""
    numbers = np.arange(len(batch.text))
    peaks = [odds[batch.words(numbers[k:k + 4096])].max(axis=1) for k in range(0, len(numbers), 4096)]
    return _highest(batch, np.concatenate([*peaks, np.zeros(0)]))


def _word_odds(batch: Windows, toxic: np.ndarray) -> np.ndarray:
    """How much likelier each distinct word is in a toxic text, as a logarithm that
    rare words hardly move."""
    pairs = np.unique(batch.row[:-1] * batch.texts + batch.word_text)
    word, label = pairs // batch.texts, toxic[pairs % batch.texts]
    yes, no = (np.bincount(word[label == k], minlength=len(batch.length)) for k in (1, 0))
    odds = np.log((yes + 1) / (toxic.sum() + 2)) - np.log((no + 1) / ((1 - toxic).sum() + 2))
    return (odds * (yes + no) / (yes + no + 3)).astype(np.float32)


def _gradients(weights: dict, batch: Windows, windows: np.ndarray, label: np.ndarray) -> dict:
    words, row = np.unique(batch.words(windows), return_inverse=True)
    row, trace = row.reshape(len(windows), WINDOW), {}
    vectors = batch.vectors(weights, words)
    logits = _logits(weights, _projected(weights, vectors), row, trace)
    error = ((1 / (1 + np.exp(-logits)) - label) / len(windows)).astype(np.float32)
    d_value = trace["attention"] * error
    d_energy = d_value * (trace["value"] - trace["pooled"])
    gradients, d_vectors = {"bias": error.sum(keepdims=True)}, 0
    for d in "fb":
        states, steps = trace["states"][d], range(WINDOW) if d == "f" else range(WINDOW)[::-1]
        gradients[f"a{d}"] = np.tensordot(d_energy, states, axes=([0, 1], [0, 1]))
        gradients[f"o{d}"] = np.tensordot(d_value, states, axes=([0, 1], [0, 1]))
        d_states = d_energy[..., None] * weights[f"a{d}"] + d_value[..., None] * weights[f"o{d}"]
        d_inputs, gradients[f"u{d}"], gradients[f"c{d}"] = direction_gradients(
            d_states, steps, trace[d], weights[f"u{d}"])
        sums = np.stack([scattered(row.T, g, len(words)) for g in d_inputs])
        gradients[f"x{d}"] = np.matmul(vectors.T, sums)
        gradients[f"g{d}"] = sums.sum(axis=1)
        d_vectors = d_vectors + np.matmul(sums, weights[f"x{d}"].transpose(0, 2, 1)).sum(axis=0)
    length = batch.length[words]
    gradients["word"] = scattered(batch.word_row[words], d_vectors, WORD_ROWS + 1)
    gradients["trigram"] = scattered(batch.trigram[ranges(batch.first[words], length)],
                                     np.repeat(d_vectors / length[:, None], length, axis=0), TRIGRAM_ROWS + 1)
    return gradients


def train(texts: pa.Array, toxic: np.ndarray, share: float | None = None, seed: int = 3) -> dict:
    """Fit the network. ``share`` is the share of toxic texts where the model will
    be used; by default that of ``toxic`` (0 or 1 for each text)."""
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, dtype=np.int64)
    weights = init_layer(rng, HIDDEN) | {"bias": np.zeros(1, np.float32)}
    for d in "fb":
        weights[f"x{d}"] = (rng.standard_normal((3, WIDTH, HIDDEN)) * 0.3).astype(np.float32)
        weights[f"g{d}"] = np.zeros((3, HIDDEN), np.float32)
        weights[f"a{d}"], weights[f"o{d}"] = (rng.standard_normal((2, HIDDEN)) * 0.3).astype(np.float32)
    weights["word"] = (rng.standard_normal((WORD_ROWS + 1, WIDTH)) * 0.02).astype(np.float32)
    weights["trigram"] = (rng.standard_normal((TRIGRAM_ROWS + 1, WIDTH)) * 0.02).astype(np.float32)
    batch = Windows(texts)
    odds = _word_odds(batch, toxic)
    weights["word"][batch.word_row, 0] += odds  # a start from plain word counts
    adam = Adam(weights, 0.01)
    for k in range(ROUNDS):
        worst = _worst(weights, batch)[1] if k else _most(batch, odds)
        read = np.flatnonzero(worst >= 0)
        for _ in range(UPDATES if len(read) else 0):
            own = rng.choice(read, 128)
            adam.step(_gradients(weights, batch, worst[own], toxic[own]))
    if share is not None and 0 < share < 1 and 0 < toxic.mean() < 1:
        weights["bias"] += np.float32(np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean())))
    return weights


def score(weights: dict | None, column: pa.Array) -> np.ndarray:
    """The toxicity of each text from 0 to 1; 0 without words or without a model."""
    if weights is None:
        return np.zeros(len(column))
    return 1 / (1 + np.exp(-_worst(weights, Windows(column))[0].astype(np.float64)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside to measure accuracy."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> dict | None:
    """Train on about SAMPLE_PER_LABEL toxic documents and as many others; None
    unless there are both."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    chance = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_003)) / 1_000_003
    wanted = F.when(F.col("toxic") == 1, SAMPLE_PER_LABEL / counts[1]).otherwise(SAMPLE_PER_LABEL / counts[0])
    sample = (docs.where(F.length("text") <= SAMPLE_CHARS)
              .join(F.broadcast(labels.where(chance < wanted)), "doc_id").select("doc_id", "text", "toxic")
              .toArrow().sort_by("doc_id").combine_chunks())
    toxic = sample["toxic"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return None
    return train(sample["text"].combine_chunks(), toxic, counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, weights: dict | None) -> DataFrame:
    """Return doc_id and score of every row, whatever its other columns."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # a few megabytes of weights
    docs = docs.select("doc_id", "text")

    def scores(batches):
        for batch in bounded_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(shared.value, batch.column("text")))],
                                             ["doc_id", "score"])

    return docs.mapInArrow(scores, docs.select("doc_id", F.lit(0.0).alias("score")).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    weights = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
