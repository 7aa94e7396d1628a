"""Shared pieces of the runnable plans: loading the tables of a folder once and
the DuckDB SQL fragments that state what a valid measurement is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_COLUMNS
from ..operators.skew import HotKeys, detect_hot_keys
from ..sources.tables import read_metadata, read_observations, read_target_classes, valid_observations


def valid_obs(spark: SparkSession, data_dir: str, which: str = "test", fmt: str = "parquet") -> DataFrame:
    return valid_observations(spark, data_dir, f"{which}_observations", fmt)


def raw_obs(spark: SparkSession, data_dir: str, which: str = "test", fmt: str = "parquet") -> DataFrame:
    return read_observations(spark, data_dir, f"{which}_observations", fmt)


def metadata(spark: SparkSession, data_dir: str, which: str = "test", fmt: str = "parquet") -> DataFrame:
    return read_metadata(spark, data_dir, f"{which}_metadata", fmt)


def target_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_target_classes(spark, data_dir)


def hot_objects(obs: DataFrame) -> HotKeys:
    return detect_hot_keys(obs, DEFAULT_COLUMNS.id)


def valid_obs_sql(table: str) -> str:
    """DuckDB: the valid rows of an observation table with NaN read as NULL."""
    return f"""
    SELECT object_id,
           CASE WHEN isnan(mjd) THEN NULL ELSE mjd END AS mjd,
           passband,
           CASE WHEN isnan(flux) THEN NULL ELSE flux END AS flux,
           CASE WHEN isnan(flux_err) THEN NULL ELSE flux_err END AS flux_err,
           detected
    FROM {table}
    WHERE mjd IS NOT NULL AND NOT isnan(mjd) AND passband IS NOT NULL AND passband BETWEEN 0 AND 5
    """


VALID_TEST_OBS = valid_obs_sql("test_observations")
VALID_TRAIN_OBS = valid_obs_sql("train_observations")


def snr_obs_sql(valid: str) -> str:
    """DuckDB: valid rows plus the two signal-to-noise columns."""
    return f"""
    SELECT *,
           CASE WHEN flux_err = 0 THEN NULL ELSE (flux / flux_err) * (flux / flux_err) END AS flux_ratio_sq,
           CASE WHEN flux_err = 0 THEN NULL ELSE flux * (flux / flux_err) * (flux / flux_err) END
               AS flux_by_flux_ratio_sq
    FROM ({valid})
    """


def unbiased_skew_sql(x: str) -> str:
    """DuckDB: bias-corrected skewness with the NULL and constant rules."""
    return (f"CASE WHEN count({x}) < 3 THEN NULL WHEN min({x}) = max({x}) THEN 0.0 "
            f"ELSE skewness({x}) END")


def unbiased_kurt_sql(x: str) -> str:
    """DuckDB: bias-corrected excess kurtosis with the NULL and constant rules."""
    return (f"CASE WHEN count({x}) < 4 THEN NULL WHEN min({x}) = max({x}) THEN 0.0 "
            f"ELSE kurtosis({x}) END")


def six_stats_sql(x: str) -> str:
    return (f"min({x}) AS {x}_min, max({x}) AS {x}_max, avg({x}) AS {x}_mean, "
            f"quantile_cont({x}, 0.5) AS {x}_median, stddev_samp({x}) AS {x}_std, "
            f"{unbiased_skew_sql(x)} AS {x}_skew")


META_COLS_SQL = ("m.ra, m.decl, m.gal_l, m.gal_b, m.ddf, m.hostgal_specz, m.hostgal_photoz, "
                 "m.hostgal_photoz_err, m.distmod, m.mwebv")


def meta_sql(table: str) -> str:
    """DuckDB: a metadata table with NaN read as NULL."""
    cols = ["ra", "decl", "gal_l", "gal_b", "hostgal_specz", "hostgal_photoz", "hostgal_photoz_err",
            "distmod", "mwebv"]
    conv = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in cols)
    extra = ", target" if table == "train_metadata" else ""
    return f"SELECT object_id, {conv}, ddf{extra} FROM {table}"
