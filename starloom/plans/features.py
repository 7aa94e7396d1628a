"""Runnable per-object feature tables over a folder of light-curve tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants beside them state the same result in DuckDB SQL over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators.aggregates import (
    BASIC, BASIC_SAMPLING, ENGINEERED, ENGINEERED_SAMPLING, aggregate_by_spec, engineered_aggregates,
    join_metadata as attach_metadata, spec_columns, with_signal_to_noise,
)
from ..sources.schemas import META_COLUMNS
from ..sources.tables import read_table, valid_measurement
from .common import (
    META_COLS_SQL, VALID_TEST_OBS, VALID_TRAIN_OBS, hot_objects, meta_sql, metadata, six_stats_sql,
    snr_obs_sql, unbiased_skew_sql, valid_obs,
)

# ---------------------------------------------------------------- row level


def signal_to_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid measurement with its squared signal-to-noise ratio and the
    flux weighted by it."""
    return with_signal_to_noise(valid_obs(spark, data_dir))


SIGNAL_TO_NOISE_SQL = snr_obs_sql(VALID_TEST_OBS)


def filter_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid measurements flagged as detections, as stored."""
    rows = read_table(spark, data_dir, "test_observations")
    return rows.filter(valid_measurement() & (F.col("detected") == 1))


FILTER_DETECTED_SQL = """
SELECT * FROM test_observations
WHERE detected = 1 AND mjd IS NOT NULL AND NOT isnan(mjd) AND passband BETWEEN 0 AND 5
"""

# ---------------------------------------------------------------- per object

# Aggregates the weighted mean and the amplitude ratios are built from.
_RATIO_INPUTS = {"flux": ("min", "max", "mean"), "flux_ratio_sq": ("sum",), "flux_by_flux_ratio_sq": ("sum",)}


def agg_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: minimum and maximum of flux, flux error, time and band."""
    spec = {"flux": ("min", "max"), "flux_err": ("min", "max"), "mjd": ("min", "max"),
            "passband": ("min", "max")}
    return aggregate_by_spec(valid_obs(spark, data_dir), spec)


AGG_EXTREMA_SQL = f"""
SELECT object_id, min(flux) AS flux_min, max(flux) AS flux_max, min(flux_err) AS flux_err_min,
       max(flux_err) AS flux_err_max, min(mjd) AS mjd_min, max(mjd) AS mjd_max,
       min(passband) AS passband_min, max(passband) AS passband_max
FROM ({VALID_TEST_OBS}) GROUP BY object_id
"""


def agg_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: mean flux, mean flux error and detection rate."""
    return aggregate_by_spec(valid_obs(spark, data_dir),
                             {"flux": ("mean",), "flux_err": ("mean",), "detected": ("mean",)})


AGG_MEAN_SQL = f"""
SELECT object_id, avg(flux) AS flux_mean, avg(flux_err) AS flux_err_mean, avg(detected) AS detected_mean
FROM ({VALID_TEST_OBS}) GROUP BY object_id
"""


def agg_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: exact median of flux and flux error, hot objects included."""
    obs = valid_obs(spark, data_dir)
    return aggregate_by_spec(obs, {"flux": ("median",), "flux_err": ("median",)}, hot=hot_objects(obs))


AGG_MEDIAN_SQL = f"""
SELECT object_id, quantile_cont(flux, 0.5) AS flux_median, quantile_cont(flux_err, 0.5) AS flux_err_median
FROM ({VALID_TEST_OBS}) GROUP BY object_id
"""


def agg_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: sample standard deviation of flux and flux error."""
    return aggregate_by_spec(valid_obs(spark, data_dir), {"flux": ("std",), "flux_err": ("std",)})


AGG_STD_SQL = f"""
SELECT object_id, stddev_samp(flux) AS flux_std, stddev_samp(flux_err) AS flux_err_std
FROM ({VALID_TEST_OBS}) GROUP BY object_id
"""


def agg_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: bias-corrected sample skewness of flux and flux error."""
    return aggregate_by_spec(valid_obs(spark, data_dir), {"flux": ("skew",), "flux_err": ("skew",)})


AGG_SKEW_SQL = f"""
SELECT object_id, {unbiased_skew_sql('flux')} AS flux_skew, {unbiased_skew_sql('flux_err')} AS flux_err_skew
FROM ({VALID_TEST_OBS}) GROUP BY object_id
"""


def agg_size_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: number of valid rows and sums of the two signal-to-noise columns."""
    obs = with_signal_to_noise(valid_obs(spark, data_dir))
    return aggregate_by_spec(obs, {"mjd": ("size",), "flux_ratio_sq": ("sum",),
                                   "flux_by_flux_ratio_sq": ("sum",)})


AGG_SIZE_SUM_SQL = f"""
SELECT object_id, count(*) AS mjd_size,
       coalesce(sum(flux_ratio_sq), 0) AS flux_ratio_sq_sum,
       coalesce(sum(flux_by_flux_ratio_sq), 0) AS flux_by_flux_ratio_sq_sum
FROM ({snr_obs_sql(VALID_TEST_OBS)}) GROUP BY object_id
"""


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: flux averaged with squared signal-to-noise weights."""
    full = engineered_aggregates(valid_obs(spark, data_dir), spec=_RATIO_INPUTS)
    return full.select("object_id", "flux_w_mean")


WEIGHTED_MEAN_SQL = f"""
SELECT object_id,
       CASE WHEN coalesce(sum(flux_ratio_sq), 0) = 0 THEN NULL
            ELSE sum(flux_by_flux_ratio_sq) / sum(flux_ratio_sq) END AS flux_w_mean
FROM ({snr_obs_sql(VALID_TEST_OBS)}) GROUP BY object_id
"""


def amplitude_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: flux range, and the range over the mean and over the
    signal-weighted mean."""
    full = engineered_aggregates(valid_obs(spark, data_dir), spec=_RATIO_INPUTS)
    return full.select("object_id", "flux_diff1", "flux_diff2", "flux_diff3")


_RATIO_SELECT = """
    flux_max - flux_min AS flux_diff1,
    CASE WHEN flux_mean = 0 THEN NULL ELSE (flux_max - flux_min) / flux_mean END AS flux_diff2,
    CASE WHEN w_mean = 0 THEN NULL ELSE (flux_max - flux_min) / w_mean END AS flux_diff3
"""

AMPLITUDE_RATIOS_SQL = f"""
WITH a AS (
  SELECT object_id, min(flux) AS flux_min, max(flux) AS flux_max, avg(flux) AS flux_mean,
         CASE WHEN coalesce(sum(flux_ratio_sq), 0) = 0 THEN NULL
              ELSE sum(flux_by_flux_ratio_sq) / sum(flux_ratio_sq) END AS w_mean
  FROM ({snr_obs_sql(VALID_TEST_OBS)}) GROUP BY object_id)
SELECT object_id, {_RATIO_SELECT} FROM a
"""


def aggregate_by_spec_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic preset on the training observations, left-joined to training metadata."""
    obs = valid_obs(spark, data_dir, "train")
    feats = aggregate_by_spec(obs, BASIC, hot=hot_objects(obs))
    return attach_metadata(feats, metadata(spark, data_dir, "train"))


def _basic_sql(valid: str) -> str:
    return f"{six_stats_sql('flux')}, {six_stats_sql('flux_err')}, avg(detected) AS detected_mean"


AGGREGATE_BY_SPEC_SQL = f"""
WITH f AS (SELECT object_id, {_basic_sql(VALID_TRAIN_OBS)} FROM ({VALID_TRAIN_OBS}) GROUP BY object_id)
SELECT f.*, {META_COLS_SQL}, m.target
FROM f LEFT JOIN ({meta_sql('train_metadata')}) m USING (object_id)
"""


def flux_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training object: the engineered flux statistics, the signal-weighted
    mean and the amplitude ratios, beside its metadata.  This is the table the
    engineered tree models train on when no series features are requested."""
    obs = valid_obs(spark, data_dir, "train")
    feats = engineered_aggregates(obs, ENGINEERED, hot=hot_objects(obs))
    return attach_metadata(feats, metadata(spark, data_dir, "train"))


def _engineered_sql(valid: str, sampling: bool) -> str:
    samp = ""
    if sampling:
        samp = (", min(mjd) AS mjd_min, max(mjd) AS mjd_max, count(*) AS mjd_size, "
                "min(passband) AS passband_min, max(passband) AS passband_max, "
                "avg(passband) AS passband_mean, quantile_cont(passband, 0.5) AS passband_median, "
                "stddev_samp(passband) AS passband_std")
    return f"""
    SELECT object_id, {six_stats_sql('flux')}, {six_stats_sql('flux_err')}, avg(detected) AS detected_mean,
           coalesce(sum(flux_ratio_sq), 0) AS flux_ratio_sq_sum,
           {unbiased_skew_sql('flux_ratio_sq')} AS flux_ratio_sq_skew,
           coalesce(sum(flux_by_flux_ratio_sq), 0) AS flux_by_flux_ratio_sq_sum,
           {unbiased_skew_sql('flux_by_flux_ratio_sq')} AS flux_by_flux_ratio_sq_skew {samp},
           CASE WHEN coalesce(sum(flux_ratio_sq), 0) = 0 THEN NULL
                ELSE sum(flux_by_flux_ratio_sq) / sum(flux_ratio_sq) END AS w_mean
    FROM ({snr_obs_sql(valid)}) GROUP BY object_id
    """


def engineered_sql(valid: str, sampling: bool = False) -> str:
    """DuckDB: the engineered aggregates plus the four flux ratios per object."""
    return f"""
    SELECT * EXCLUDE (w_mean), w_mean AS flux_w_mean, {_RATIO_SELECT}
    FROM ({_engineered_sql(valid, sampling)})
    """


FLUX_FEATURE_TABLE_SQL = f"""
SELECT f.*, {META_COLS_SQL}, m.target
FROM ({engineered_sql(VALID_TRAIN_OBS)}) f LEFT JOIN ({meta_sql('train_metadata')}) m USING (object_id)
"""


def basic_sampling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perceptrons' basic preset: flux statistics plus time and band sampling."""
    obs = valid_obs(spark, data_dir)
    return aggregate_by_spec(obs, BASIC_SAMPLING, hot=hot_objects(obs))


def basic_sampling_sql(valid: str) -> str:
    return f"""
    SELECT object_id, {six_stats_sql('flux')}, {six_stats_sql('flux_err')}, avg(detected) AS detected_mean,
           min(mjd) AS mjd_min, max(mjd) AS mjd_max, count(*) AS mjd_size,
           min(passband) AS passband_min, max(passband) AS passband_max, avg(passband) AS passband_mean,
           quantile_cont(passband, 0.5) AS passband_median, stddev_samp(passband) AS passband_std
    FROM ({valid}) GROUP BY object_id
    """


BASIC_SAMPLING_FEATURES_SQL = basic_sampling_sql(VALID_TEST_OBS)


def engineered_sampling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered statistics, time and band sampling and the four flux ratios."""
    obs = valid_obs(spark, data_dir)
    feats = engineered_aggregates(obs, ENGINEERED_SAMPLING, hot=hot_objects(obs))
    return feats


ENGINEERED_SAMPLING_FEATURES_SQL = engineered_sql(VALID_TEST_OBS, sampling=True)


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean of each basic-and-sampling feature: the imputation constants."""
    obs = valid_obs(spark, data_dir, "train")
    feats = aggregate_by_spec(obs, BASIC_SAMPLING, hot=hot_objects(obs))
    return agg.column_means(feats, spec_columns(BASIC_SAMPLING))


COLUMN_MEANS_SQL = f"""
SELECT {', '.join(f'avg({c})::DOUBLE AS {c}' for c in spec_columns(BASIC_SAMPLING))}
FROM ({basic_sampling_sql(VALID_TRAIN_OBS)})
"""

# ---------------------------------------------------------------- joins and keys


def join_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-object mean flux with the object's metadata; objects without metadata stay."""
    feats = aggregate_by_spec(valid_obs(spark, data_dir), {"flux": ("mean",)})
    return attach_metadata(feats, metadata(spark, data_dir, "test").select("object_id", *META_COLUMNS))


JOIN_METADATA_SQL = f"""
SELECT f.object_id, f.flux_mean, {META_COLS_SQL}
FROM (SELECT object_id, avg(flux) AS flux_mean FROM ({VALID_TEST_OBS}) GROUP BY object_id) f
LEFT JOIN ({meta_sql('test_metadata')}) m USING (object_id)
"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-object mean flux of labelled objects with their class."""
    feats = aggregate_by_spec(valid_obs(spark, data_dir, "train"), {"flux": ("mean",)})
    labels = metadata(spark, data_dir, "train").select("object_id", "target")
    return feats.join(labels, "object_id", "inner")


ATTACH_LABELS_SQL = f"""
SELECT f.object_id, f.flux_mean, m.target
FROM (SELECT object_id, avg(flux) AS flux_mean FROM ({VALID_TRAIN_OBS}) GROUP BY object_id) f
JOIN train_metadata m USING (object_id)
"""

