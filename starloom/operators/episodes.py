"""Episodes of activity: runs of detections without a long quiet gap.

An episode is an interval with a few totals, and two parts of one merge into their
union, so episodes are built from partial aggregates and can take in late detections
at any time, even one that joins two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, SeriesColumns

QUIET_DAYS = 30.0

EPISODES = "object_id long, start_mjd double, end_mjd double, detections long, band_bits int, flux_peak double"


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("start_mjd").alias("start_mjd"), F.max("end_mjd").alias("end_mjd"), F.sum("detections").alias("detections"),
        F.bit_or("band_bits").alias("band_bits"), F.max("flux_peak").alias("flux_peak"))


def joined_episodes(parts: DataFrame, quiet: float = QUIET_DAYS) -> DataFrame:
    """Merge parts of episodes (EPISODES) that lie less than ``quiet`` days apart."""
    earlier = Window.partitionBy("object_id").orderBy("start_mjd", "end_mjd")
    seen = F.max("end_mjd").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_mjd") - seen >= quiet, F.lit(True)).cast("int")
    numbered = parts.withColumn("_opens", opens).withColumn("_episode", F.sum("_opens").over(
        earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return _totals(numbered, "object_id", "_episode").drop("_episode")


def detection_parts(detections: DataFrame, quiet: float = QUIET_DAYS, cols: SeriesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Parts of episodes from distinct detections: all within one span of ``quiet`` days
    belong together.  However many detections an object has, few parts are left."""
    single = detections.select(
        F.col(cols.id).alias("object_id"), F.col(cols.time).alias("start_mjd"), F.col(cols.time).alias("end_mjd"),
        F.lit(1).cast("long").alias("detections"), F.expr(f"shiftleft(1, {cols.band})").alias("band_bits"),
        F.col(cols.value).alias("flux_peak"), F.floor(F.col(cols.time) / quiet).alias("_span"))
    return _totals(single, "object_id", "_span").drop("_span")


def with_band_count(episodes: DataFrame) -> DataFrame:
    return episodes.select("object_id", "start_mjd", "end_mjd", "detections",
                           F.bit_count("band_bits").cast("long").alias("bands"), "flux_peak")
