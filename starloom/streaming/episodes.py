"""Follow observation files as they arrive and keep each object's episodes of activity.

Structured Streaming drops detections that it has seen before, in its own state store.
Each batch then merges its new detections with the stored episodes of the objects it
touches and appends their new version.  A batch that runs again after a stop reads
only versions of earlier batches and replaces its own, so nothing counts twice.

The state store holds every distinct detection, spread by all its columns.  For large
histories, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.episodes import EPISODES, QUIET_DAYS, detection_parts, joined_episodes, with_band_count
from .incremental import HISTORY_BUCKETS, observation_stream

STORED = f"{EPISODES}, _bucket int, batch long, _attempt long"


class EpisodeTable:
    """Versions of objects' episodes, in folders by a hash of the id; only appended to."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = HISTORY_BUCKETS):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("object_id"), F.lit(self.buckets)).cast("int")

    def append(self, episodes: DataFrame, batch_id: int) -> None:
        """Add a batch's new versions, one file for each bucket however many tasks made them."""
        (episodes.withColumn("_bucket", self._bucket()).withColumn("batch", F.lit(batch_id).cast("long"))
         .withColumn("_attempt", F.lit(time.time_ns())).repartition(self.buckets, "_bucket")
         .write.mode("append").partitionBy("_bucket").parquet(self.path))

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(self.path).where("object_id is not null")

    def read(self) -> DataFrame:
        """The newest version of each object."""
        newest = F.max(F.struct("batch", "_attempt")).over(Window.partitionBy("object_id"))
        versions = self._stored().withColumn("_newest", newest)
        return versions.where("struct(batch, _attempt) = _newest").drop("_bucket", "batch", "_attempt", "_newest")

    def read_with(self, new: DataFrame, batch_id: int) -> DataFrame:
        """A batch's new parts of episodes, and the newest version from earlier batches of the
        objects they touch. Both are dealt out by object once, instead of joined."""
        touched = [r[0] for r in new.select(self._bucket()).distinct().collect()]  # at most ``buckets`` numbers
        earlier = self._stored().where((F.col("batch") < batch_id) & F.col("_bucket").isin(touched)).drop("_bucket")
        parts = earlier.unionByName(new, allowMissingColumns=True)  # new parts have no version yet
        # a given number of partitions is not merged into fewer, which would need more memory each
        parts = parts.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), "object_id")
        # the order is that of joined_episodes, so that one sort does for both
        by_object = Window.partitionBy("object_id").orderBy("start_mjd", "end_mjd").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        parts = parts.withColumns({"_newest": F.max(F.struct("batch", "_attempt")).over(by_object),
                                   "_touched": F.bool_or(F.col("batch").isNull()).over(by_object)})
        kept = parts.where("_touched and (batch is null or struct(batch, _attempt) = _newest)")
        return kept.drop("batch", "_attempt", "_newest", "_touched")


def follow_episodes(spark: SparkSession, source: str, table: EpisodeTable, checkpoint: str, quiet: float = QUIET_DAYS,
                    files_per_batch: int | None = None) -> None:
    """Work off all files that have arrived since the last call.

    ``checkpoint`` remembers which files and detections were seen; keep it with the table.
    """
    spark.createDataFrame([], EPISODES).write.mode("append").parquet(table.path)  # the folder exists from now on

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = detection_parts(batch, quiet).persist(StorageLevel.DISK_ONLY)  # the batch's state is updated once
        try:
            table.append(joined_episodes(table.read_with(new, batch_id), quiet), batch_id)
        finally:
            new.unpersist()

    detections = observation_stream(spark, source, files_per_batch).where("detected = 1").dropDuplicates()
    query = (detections.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def followed_episodes(table: EpisodeTable) -> DataFrame:
    """All episodes so far: object_id, start_mjd, end_mjd, detections, bands, flux_peak."""
    return with_band_count(table.read())
