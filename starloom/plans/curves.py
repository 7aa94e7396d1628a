"""Light curves cleaned of repeats and spikes, and how colours change along them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.nearby import cleaned, colours
from .common import VALID_TEST_OBS, valid_obs


def clean_light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled objects' measurements, each once, with lone flux spikes marked, so
    that one bad exposure does not decide an object's features."""
    return cleaned(valid_obs(spark, data_dir))


CLEAN_LIGHT_CURVES_SQL = f"""
WITH o AS (SELECT *, row_number() OVER () AS r FROM (SELECT DISTINCT * FROM ({VALID_TEST_OBS}))),
n AS (SELECT a.r, count(*) AS rows, max(abs(b.flux)) AS other
      FROM o a JOIN o b ON a.object_id = b.object_id AND a.r <> b.r AND b.flux IS NOT NULL AND abs(a.mjd - b.mjd) <= 15
      GROUP BY a.r)
SELECT o.* EXCLUDE (r), coalesce(rows >= 3 AND abs(flux) > 20 * other, false) AS spike FROM o LEFT JOIN n USING (r)
"""


def colour_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colours of the unlabelled objects over time, from detections close together in
    neighbouring bands: bursts of different kinds cool, and so redden, differently."""
    return colours(valid_obs(spark, data_dir))


COLOUR_CURVES_SQL = f"""
WITH o AS (SELECT object_id, passband AS band, mjd, max(flux) AS flux FROM ({VALID_TEST_OBS})
           WHERE detected = 1 AND flux > 0 GROUP BY ALL)
SELECT a.object_id, a.band, a.mjd, b.mjd - a.mjd AS gap_days, -2.5 * log10(a.flux / b.flux) AS colour
FROM o a JOIN o b ON a.object_id = b.object_id AND b.band = a.band + 1 AND abs(b.mjd - a.mjd) <= 5
QUALIFY row_number() OVER (PARTITION BY a.object_id, a.band, a.mjd ORDER BY abs(b.mjd - a.mjd), b.mjd) = 1
"""
