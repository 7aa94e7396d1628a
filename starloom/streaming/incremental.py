"""Scoring observations that arrive as files over time.

Both jobs read a folder of observation files with Structured Streaming
(declared schema, ``availableNow`` trigger, a checkpoint in the shared
checkpoint folder) and do their work in ``foreachBatch``, writing by batch
id so that a batch replayed after a stop replaces its earlier output instead
of duplicating it.

* :func:`run_incremental_scoring` scores each batch's objects on that batch's
  rows only and stages the scores; :func:`merged_scores` averages an object's
  staged rows (an object split across batches is averaged, not rescored).
* :func:`run_whole_series_scoring` stores every batch's rows in a history
  table bucketed by a hash of the id, rescores every object the batch touched
  on all its stored rows, and stages those scores; :func:`latest_scores`
  keeps each object's newest score, which after the last batch equals scoring
  the whole table at once.

The unknown-class score depends on the mean over all objects, so it is added
when the results are read, never per batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CLASS_CODES, class_columns
from ..operators.scoring import merge_predictions, probability_columns, unknown_class_score
from ..sources.schemas import OBSERVATIONS
from ..sources.sinks import StagingTable
from ..sources.tables import nan_to_null, valid_measurement

Scorer = Callable[[DataFrame], DataFrame]
HISTORY_BUCKETS = 64


def observation_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of valid observations (NaN read as NULL) from Parquet files.

    ``files_per_batch`` caps the files a batch takes; ``None`` takes every
    file available when the batch starts.
    """
    reader = spark.readStream.schema(OBSERVATIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source)
    return nan_to_null(raw.filter(valid_measurement()))


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def run_incremental_scoring(spark: SparkSession, source: str, scorer: Scorer, staging: str, checkpoint: str,
                            files_per_batch: int | None = 1) -> None:
    """Score each arriving batch on its own rows and stage the scores by batch id."""
    stage = StagingTable(spark, staging)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        scores = probability_columns(scorer(batch))
        stage.append(scores, batch_id)

    _run(observation_stream(spark, source, files_per_batch), per_batch, checkpoint)


def merged_scores(spark: SparkSession, staging: str) -> DataFrame:
    """One row per object: mean of its staged batch scores, plus class_99."""
    merged = merge_predictions(StagingTable(spark, staging).read())
    return unknown_class_score(merged).drop("q")


class HistoryTable:
    """Stored observations, bucketed by a hash of the id so that rescoring the
    touched objects reads only their buckets; versioned by batch id."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = HISTORY_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col("object_id")), F.lit(self.buckets)).cast("int")

    def append(self, rows: DataFrame, batch_id: int, attempt: int) -> None:
        (rows.withColumn("_bucket", self.bucket()).withColumn("batch", F.lit(int(batch_id)))
             .withColumn("_attempt", F.lit(int(attempt)).cast("long"))
             .write.mode("append").partitionBy("_bucket").parquet(self.path))

    def rows_of(self, ids: DataFrame, up_to_batch: int) -> DataFrame:
        """All stored rows (newest attempt of each batch up to this one) of the ids.

        The touched buckets (at most ``buckets`` numbers) are listed first so
        the read prunes every other bucket folder.
        """
        keyed = ids.withColumn("_bucket", self.bucket())
        touched = [r[0] for r in keyed.select("_bucket").distinct().collect()]
        stored = self.spark.read.parquet(self.path).filter(F.col("_bucket").isin(touched)) \
            .filter(F.col("batch") <= up_to_batch)
        newest = stored.groupBy("batch").agg(F.max("_attempt").alias("_attempt"))
        stored = stored.join(newest, ["batch", "_attempt"], "left_semi")
        return stored.join(keyed, ["_bucket", "object_id"], "left_semi").drop("_bucket", "batch", "_attempt")


def run_whole_series_scoring(spark: SparkSession, source: str, scorer: Scorer, history: str, staging: str,
                             checkpoint: str, files_per_batch: int | None = 1,
                             buckets: int = HISTORY_BUCKETS) -> None:
    """Store each batch, rescore the objects it touched on their whole stored
    history, and stage those scores by batch id.

    Choose ``buckets`` so that one bucket of the whole history is a few GB, and keep
    it for the life of the history table.
    """
    store = HistoryTable(spark, history, buckets)
    stage = StagingTable(spark, staging)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, batch_id, time.time_ns())
        touched = batch.select("object_id").distinct()
        # the scorer reads the rows several times; the history is read once
        full = store.rows_of(touched, batch_id).persist(StorageLevel.DISK_ONLY)
        try:
            stage.append(probability_columns(scorer(full)), batch_id)
        finally:
            full.unpersist()

    _run(observation_stream(spark, source, files_per_batch), per_batch, checkpoint)


def latest_scores(spark: SparkSession, staging: str) -> DataFrame:
    """Each object's score from the latest batch that rescored it, plus class_99."""
    staged = StagingTable(spark, staging).read()
    names = class_columns(CLASS_CODES)
    newest = staged.groupBy("object_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in names]), F.col("batch")).alias("_s"))
    latest = newest.select("object_id", *[F.col(f"_s.{c}").alias(c) for c in names])
    return unknown_class_score(latest).drop("q")

