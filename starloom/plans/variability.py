"""What kind of variable an object is: its period, and its brightest moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.periods import most_likely_periods
from ..operators.skew import HotKeys, attach_per_key
from .common import VALID_TEST_OBS, hot_objects, meta_sql, metadata, valid_obs

ZERO_POINT = 27.5  # magnitude of a source with a flux of 1


def period_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unlabelled object's most likely period between 0.25 and 100 days, and how
    much of its variation that explains: high for periodic variable stars, low for bursts."""
    obs = valid_obs(spark, data_dir)
    return most_likely_periods(obs, hot_objects(obs))


def brightest_detections(obs: DataFrame, hot: HotKeys) -> DataFrame:
    """Per object with a detection of positive flux: time, band and flux of the brightest one,
    and the days since the band was last, and until it is next, fainter than half of it.

    Ties go to the earliest time, then to the lowest band.  Both steps are partial
    aggregates, so an object's rows are never gathered in one task.
    """
    rows = obs.where("flux is not null").select("object_id", "mjd", "passband", "flux", "detected")
    first = F.min(F.struct((-F.col("flux")).alias("flux"), "mjd", "passband"))
    peaks = rows.where("detected = 1 and flux > 0").groupBy("object_id").agg(first.alias("p")).select(
        "object_id", F.col("p.mjd").alias("peak_mjd"), F.col("p.passband").alias("peak_band"), (-F.col("p.flux")).alias("peak_flux"))
    faint = (F.col("passband") == F.col("peak_band")) & (F.col("flux") < F.col("peak_flux") / 2)
    before = F.max(F.when(faint & (F.col("mjd") < F.col("peak_mjd")), F.col("mjd")))
    after = F.min(F.when(faint & (F.col("mjd") > F.col("peak_mjd")), F.col("mjd")))
    peak = ["peak_mjd", "peak_band", "peak_flux"]
    return attach_per_key(rows.drop("detected"), peaks, "object_id", hot).groupBy("object_id").agg(
        *[F.first(c).alias(c) for c in peak], before.alias("_before"), after.alias("_after")).select(
        "object_id", *peak, (F.col("peak_mjd") - F.col("_before")).alias("rise_days"), (F.col("_after") - F.col("peak_mjd")).alias("fade_days"))


def transient_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of the detected unlabelled objects by their brightest detection, with how
    fast they rose and faded and how luminous they were at their distance."""
    obs = valid_obs(spark, data_dir)
    distance = metadata(spark, data_dir).select("object_id", "distmod")
    magnitude = ZERO_POINT - 2.5 * F.log10("peak_flux") - F.col("distmod")
    return brightest_detections(obs, hot_objects(obs)).join(distance, "object_id", "left") \
        .withColumn("abs_mag", magnitude).drop("distmod")


TRANSIENT_CATALOG_SQL = f"""
WITH o AS (SELECT * FROM ({VALID_TEST_OBS}) WHERE flux IS NOT NULL),
p AS (SELECT object_id, mjd AS peak_mjd, passband AS peak_band, flux AS peak_flux FROM o WHERE detected = 1 AND flux > 0
      QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY flux DESC, mjd, passband) = 1)
SELECT p.*,
       peak_mjd - (SELECT max(mjd) FROM o WHERE o.object_id = p.object_id AND passband = peak_band AND flux < peak_flux / 2
                   AND mjd < peak_mjd) AS rise_days,
       (SELECT min(mjd) FROM o WHERE o.object_id = p.object_id AND passband = peak_band AND flux < peak_flux / 2
        AND mjd > peak_mjd) - peak_mjd AS fade_days,
       {ZERO_POINT} - 2.5 * log10(peak_flux) - m.distmod AS abs_mag
FROM p LEFT JOIN ({meta_sql("test_metadata")}) m USING (object_id)
"""
