"""Mix documents to target shares of tokens when their domains are only guessed.

A classifier trained on a labelled table gives each document a probability for each
domain. Rates, how often to use each document, then start at 1 and follow projected
gradient steps on the squared gap between expected and wanted tokens of all domains,
never below 0. A step needs only the sums of the last one; each task works out its
documents' rates from the short list of steps so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import staged, without_ids
from .words import Words, bounded_slices, text_bytes, words_of

WORD_ROWS, TRIGRAM_ROWS = 1 << 18, 1 << 15
SAMPLE_PER_DOMAIN = 1000  # documents, about
SAMPLE_CHARS = 20_000     # longer documents are not learned from
STEPS = 60
TOLERANCE = 1e-4          # of all tokens

#: Clean text makes nine tenths of the mix; unlabelled domains would be 0.
TARGETS = {"clean": 0.90, "low_quality": 0.07, "toxic": 0.03}
DOMAIN = "case when toxic = 1 then 'toxic' when quality = 0 then 'low_quality' when quality = 1 then 'clean' end"


def _rows(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of all words and byte trigrams of the texts, and where each text's
    trigrams begin."""
    words = words_of(column)
    _, offsets = text_bytes(column)
    data = words.data[offsets[0]:offsets[-1]].astype(np.uint32) if len(column) else np.zeros(0, np.uint32)
    keys = np.zeros(len(data), np.uint32)
    keys[:-2] = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    keys *= np.uint32(2654435761)
    return words, (words.hashes % np.uint64(WORD_ROWS)).astype(np.int64), keys >> np.uint32(17), offsets - offsets[0]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


class DomainModel:
    """Domain probabilities from the odds of words and byte trigrams."""

    def __init__(self, texts: pa.Array, domains: list[str]):
        self.names = sorted(set(domains))
        label = np.searchsorted(self.names, domains)
        learn = np.arange(len(label)) % 2 == 0  # odds come from one half, their use from the other
        words, word, trigram, first = _rows(texts)
        self.word = self._odds(word, words.first, label, learn, WORD_ROWS)
        self.trigram = self._odds(trigram, first, label, learn, TRIGRAM_ROWS)
        self.mean, self.spread = 0.0, 1.0
        x = self._features(texts)
        self.mean, self.spread = x[~learn].mean(axis=0), x[~learn].std(axis=0) + 1e-9
        x, y = self._scaled(x[~learn]), np.eye(len(self.names))[label[~learn]]
        self.weights = np.zeros((x.shape[1], len(self.names)))
        for _ in range(1500):
            self.weights -= 0.5 * (x.T @ (self._softmax(x @ self.weights) - y) / len(x) + 1e-4 * self.weights)
        self.prior = np.log(np.bincount(label[~learn], minlength=len(self.names)) + 1.0)

    def _odds(self, row: np.ndarray, first: np.ndarray, label: np.ndarray, learn: np.ndarray, rows: int) -> np.ndarray:
        """For each domain and table row, how much likelier a text of the domain holds it."""
        text = np.repeat(np.arange(len(label)), np.diff(first))
        pairs = np.unique(row[learn[text]].astype(np.int64) * len(label) + text[learn[text]])
        counts = np.stack([np.bincount(pairs[label[pairs % len(label)] == k] // len(label), minlength=rows)
                           for k in range(len(self.names))])
        texts = np.bincount(label[learn], minlength=len(self.names))[:, None]
        seen = counts.sum(axis=0)
        odds = np.log((counts + 1) / (texts + 2)) - np.log((seen - counts + 1) / (texts.sum() - texts + 2))
        return (odds * seen / (seen + 3)).astype(np.float32)

    def _features(self, texts: pa.Array) -> np.ndarray:
        words, word, trigram, first = _rows(texts)
        many, long = np.maximum(np.diff(words.first), 1), np.maximum(np.diff(first), 1)
        columns = []
        for of_word, of_trigram in zip(self.word, self.trigram):
            values = of_word[word]
            peak = np.zeros(len(texts))
            full = np.flatnonzero(np.diff(words.first))
            if len(full):
                peak[full] = np.maximum.reduceat(values, words.first[full])
            columns += [_sums(values, words.first) / many, peak, _sums(of_trigram[trigram], first) / long]
        return np.stack(columns, axis=1)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((x - self.mean) / self.spread, -5, 5), np.ones((len(x), 1))])

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def tokens_and_probabilities(self, texts: pa.Array, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and domain probabilities of each text, where domains have ``shares``."""
        logits = self._scaled(self._features(texts)) @ self.weights - self.prior + np.log(shares)
        return np.diff(words_of(texts).first), self._softmax(logits)


def fit_domains(docs: DataFrame, labelled: DataFrame) -> tuple[DomainModel, np.ndarray] | None:
    """Train on about SAMPLE_PER_DOMAIN documents of each domain in ``labelled``
    (doc_id, domain); also return the share of each domain. None without labels."""
    labelled = labelled.where("doc_id is not null and domain is not null").select("doc_id", "domain")
    counts = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    wanted = F.lit(0.0)
    for name, count in counts.items():
        wanted = F.when(F.col("domain") == name, SAMPLE_PER_DOMAIN / count).otherwise(wanted)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("domain")), F.lit(1_000_003)) / 1_000_003
    sample = (docs.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(labelled.where(chance < wanted)), "doc_id")
              .select("doc_id", "text", "domain").toArrow().sort_by("doc_id").combine_chunks())
    if sample.num_rows < 4:
        return None
    model = DomainModel(sample["text"].combine_chunks(), sample["domain"].to_pylist())
    shares = np.array([counts[name] for name in model.names], dtype=float)
    return model, shares / shares.sum()


def _rates(probabilities: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    rates = np.ones(len(probabilities))
    for step in steps:
        rates = np.maximum(rates - probabilities @ step, 0)
    return rates


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(guessed: DataFrame, wanted: np.ndarray) -> list[np.ndarray]:
    """Projected gradient steps that bring the expected tokens of each domain as near
    to ``wanted`` as rates of 0 or more allow. ``guessed`` has tokens and domains."""
    width, total = len(wanted), float(wanted.sum())
    steps, last = [], None
    for _ in range(STEPS):
        def partial(batches, steps=tuple(steps)):
            sums = np.zeros(width + 1)
            for batch in batches:
                tokens, p = batch.column("tokens").to_numpy(), _matrix(batch.column("domains"), width)
                rates = _rates(p, steps)
                moved = rates - _rates(p, steps[:-1]) if steps else 0
                sums += np.append((tokens * rates) @ p, (tokens * np.square(moved)).sum())
            yield pa.RecordBatch.from_pydict({"k": np.arange(width + 1), "part": sums})

        parts = guessed.select("tokens", "domains").mapInArrow(partial, "k long, part double")
        sums = np.array([r["s"] for r in parts.groupBy("k").agg(F.sum("part").alias("s")).orderBy("k").collect()])
        if not len(sums):
            break
        gap = (sums[:width] - wanted) / total
        if np.abs(gap).max() < TOLERANCE or (last is not None and np.abs(gap - last).max() < TOLERANCE / 100):
            break
        change = 0.0 if last is None else np.square(gap - last).sum()
        size = sums[width] / total / change if change else 1.0  # as long as the last step's curvature allows
        steps.append(size * gap)
        last = gap
    return steps


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], tokens: float | None = None,
                 keep: str | None = None) -> DataFrame:
    """Return doc_id, tokens (words), domains (probabilities by name) and rate of every row.

    ``targets`` are shares of the mix; ``tokens`` its size, by default that of ``docs``.
    With ``keep``, the size is such that the documents of that domain are used once.
    Texts without words have no tokens and a rate like others of their probabilities.
    Without labels, every rate is 1.
    """
    docs = docs.select("doc_id", "text")
    fitted = fit_domains(docs, labelled)
    if fitted is None:
        words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+"))
        return docs.select("doc_id", words.cast("long").alias("tokens"),
                           F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))
    model, shares = fitted
    names, width = model.names, len(model.names)
    shared = docs.sparkSession.sparkContext.broadcast((model, shares))  # tables of fixed size

    def guess(batches):
        for batch in bounded_slices(batches, "text"):
            counts, p = shared.value[0].tokens_and_probabilities(batch.column("text"), shared.value[1])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1) * width, pa.int32()), pa.array(p.ravel()))],
                ["doc_id", "tokens", "domains"])

    schema = docs.select("doc_id", F.lit(0).cast("long").alias("tokens"), F.array(F.lit(0.0)).alias("domains")).schema
    guessed = staged(docs.mapInArrow(guess, schema), "domains")
    now = guessed.agg(F.sum("tokens").alias("all"), *[F.sum(F.col("tokens") * F.col("domains")[k]).alias(f"d{k}")
                                                      for k in range(width)]).first()
    goal = np.array([targets.get(name, 0.0) for name in names])
    if keep in names and goal[names.index(keep)]:
        tokens = (now[f"d{names.index(keep)}"] or 0) / goal[names.index(keep)] * goal.sum()
    tokens = now["all"] if tokens is None else tokens
    steps = fit_rates(guessed, goal / max(goal.sum(), 1e-9) * tokens) if tokens else []

    def rate(batches):
        for batch in batches:
            yield batch.append_column("rate", pa.array(_rates(_matrix(batch.column("domains"), width), steps)))

    rated = guessed.mapInArrow(rate, guessed.withColumn("rate", F.lit(0.0)).schema)
    named = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.col("domains"))
    return rated.select("doc_id", "tokens", named.alias("domains"), "rate")


def used_once(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Keep each document with its rate as the chance, all with a rate of 1 or more.
    The draw depends on the id alone. Rows without an id stay. No document is used twice,
    so a domain with less text than its share stays below it."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_003)) / 1_000_003
    return without_ids(docs, rates.where(chance >= F.col("rate")))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Read quality and toxicity labels as domains."""
    return labels.select("doc_id", F.expr(DOMAIN).alias("domain"))


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that clean text makes nine tenths of the tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixing_rates(docs, labelled_domains(spark.read.parquet(f"{data_dir}/labels.parquet")), TARGETS, keep="clean")
