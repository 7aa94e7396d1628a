"""Choose the documents most like a target text collection, with chance in the choice.

Words are counted in hashed buckets, once over all documents and once over the target.
A document's weight is the mean gain of its words: how much commoner their buckets are
in the target. Gumbel noise makes taking the highest scores a draw without replacement
in proportion to the weights. Ranks come from sorting by regular sampling: each task's
sorted run gives every n-th row, these give the limits between segments, each segment is
sorted on its own, and the sizes of the segments before give its first rank. Segments
beyond the last drawn rank are not exchanged.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import staged
from .words import bounded_slices, mixed, ranges, words_of

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
SAMPLES_PER_SEGMENT = 50
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

COUNTED = "doc_id long, n_words long, n_features long, weight long"


def _features(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of 1 to ``longest`` words, and the words of each text."""
    words = words_of(column, SEPARATORS)
    counts, data = np.diff(words.first), memoryview(words.data)
    bucket, text = [], []
    for size in range(1, longest + 1):
        runs = np.maximum(counts - size + 1, 0)
        at = ranges(words.first[:-1], runs)
        keys = words.hashes[at]
        for k in range(1, size):
            keys = mixed(keys) + words.hashes[at + k]
        _, where, row = np.unique(keys, return_index=True, return_inverse=True)
        spelled = (b" ".join(bytes(data[a:b]) for a, b in zip(words.starts[p:p + size], words.ends[p:p + size])).lower()
                   for p in at[where].tolist())
        bucket.append(np.fromiter((zlib.crc32(word) % buckets for word in spelled), np.int64, len(where))[row])
        text.append(np.repeat(np.arange(len(counts)), runs))
    return np.concatenate(bucket), np.concatenate(text), counts


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        sums = np.zeros(buckets, np.int64)
        for batch in bounded_slices(batches, "text"):
            sums += np.bincount(_features(batch.column("text"), longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"bucket": held, "features": sums[held]})

    parts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, features long")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("features").alias("features")).collect():  # one row for each bucket
        total[row["bucket"]] = row["features"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from the id; rows without an id share one draw."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(draw)))


def importance_scores(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Return doc_id, n_words, n_features, weight and score of every row of ``docs``.

    Texts without words, null ones among them, have a weight of 0. Both tables need a
    column ``text``; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches):
        for batch in bounded_slices(batches, "text"):
            bucket, text, words = _features(batch.column("text"), longest, buckets)
            n = np.bincount(text, minlength=len(words))
            total = np.bincount(text, weights=gains[bucket], minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(weigh, COUNTED).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))


def _keys(doc_id: pa.Array, score: pa.Array, place: pa.Array) -> np.ndarray:
    """Columns to sort by: place in the run, id (nulls last), falling score."""
    return np.stack([place.to_numpy(), doc_id.fill_null(np.iinfo(np.int64).max).to_numpy(), -score.to_numpy()])


def _segmented(runs: DataFrame, limits: np.ndarray) -> DataFrame:
    """Add the number of limits at or before each row."""

    def place(batches):
        for batch in batches:
            own = _keys(*(batch.column(c) for c in ("doc_id", "score", "place")))
            order = np.lexsort(np.concatenate([limits, own], axis=1))
            segment = np.empty(len(order), np.int32)
            segment[order] = np.cumsum(order < limits.shape[1])
            yield batch.append_column("segment", pa.array(segment[limits.shape[1]:]))

    return runs.mapInArrow(place, runs.withColumn("segment", F.lit(0)).schema)


def with_ranks(scored: DataFrame, draws: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the ``draws`` rows with the highest scores, ties to the
    smaller id, null for all others. ``scored`` has doc_id and score, both long."""
    segments = max(int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    best_first = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    runs = staged(scored.sortWithinPartitions(*best_first).withColumn("place", F.monotonically_increasing_id()), "runs")
    step = max(runs.count() // (segments * SAMPLES_PER_SEGMENT), 1)
    in_run = F.col("place").bitwiseAND((1 << 33) - 1)
    # SAMPLES_PER_SEGMENT rows for each segment, and one more for each run at most
    sample = runs.where(in_run % step == 0).select("doc_id", "score", "place").toArrow().combine_chunks()
    keys = _keys(*(c.combine_chunks() for c in sample.columns)) if sample.num_rows else np.zeros((3, 0), np.int64)
    keys = keys[:, np.lexsort(keys)]
    limits = keys[:, np.arange(1, segments) * keys.shape[1] // segments] if keys.shape[1] else keys
    placed = staged(_segmented(runs, limits), "segments")
    sizes = placed.groupBy("segment").count()
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)  # one row for each segment
    firsts = sizes.select("segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")).where(F.col("before") < draws)
    reached = firsts.agg(F.max("segment")).first()[0]
    reached = -1 if reached is None else reached
    rank = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*best_first, "place"))
    drawn = placed.where(F.col("segment") <= reached).join(F.broadcast(firsts), "segment").withColumn("rank", rank)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    rest = placed.where(F.col("segment") > reached).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*scored.columns, "rank").unionByName(rest.select(*scored.columns, "rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Return every row's doc_id, n_features, weight, score and rank. ``percent`` of the
    documents with at least ``least_words`` words are drawn; the others have no rank."""
    scored = staged(importance_scores(docs, target, longest, buckets, seed), "scores")
    long_enough = F.col("n_words") >= least_words
    draws = percent * scored.where(long_enough).count() // 100
    short = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return with_ranks(scored.where(long_enough), draws).unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts."""
    return resampled(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
