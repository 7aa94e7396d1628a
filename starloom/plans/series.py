"""Runnable ordered-series and binning tables over a folder of light-curve tables.

Each function takes ``(spark, data_dir)``.  Skewed objects are detected once
per plan and routed through the range-partitioned path.  The ``*_SQL``
constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import BANDS
from ..operators import resample, series
from ..operators.aggregates import ENGINEERED, RATIO_COLUMNS, engineered_aggregates, spec_columns, with_flux_ratios
from ..operators.series import DEFAULT_SERIES_SPEC
from ..sources.tables import read_table
from .common import META_COLS_SQL, VALID_TEST_OBS, VALID_TRAIN_OBS, hot_objects, meta_sql, snr_obs_sql, \
    unbiased_kurt_sql, unbiased_skew_sql, valid_obs
from .features import engineered_sql

# ---------------------------------------------------------------- ordering


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid measurement with its 1-based position within its object's band
    in time order (ties by flux, then error, NULLs last)."""
    obs = valid_obs(spark, data_dir)
    hot = hot_objects(obs)
    rows = obs.select("object_id", "passband", "mjd", "flux", "flux_err", "detected")
    out = series.ordered_neighbors(rows, ["object_id", "passband"], series.band_order(), hot)
    return out.select("object_id", "passband", "mjd", "flux", "flux_err", "detected",
                      (F.col("_pos") + 1).cast("int").alias("position"))


ORDER_SERIES_SQL = f"""
SELECT object_id, passband, mjd, flux, flux_err, detected,
       CAST(row_number() OVER (PARTITION BY object_id, passband
                               ORDER BY mjd, flux NULLS LAST, flux_err NULLS LAST) AS INTEGER) AS position
FROM ({VALID_TEST_OBS})
"""


def select_series(spark: SparkSession, data_dir: str, object_id: int = 199999991) -> DataFrame:
    """All measurements of one object, valid or not, as stored."""
    obs = read_table(spark, data_dir, "test_observations")
    return obs.filter(F.col("object_id") == F.lit(object_id)).select("mjd", "passband", "flux", "flux_err", "detected")


SELECT_SERIES_SQL = """
SELECT mjd, passband, flux, flux_err, detected FROM test_observations WHERE object_id = 199999991
"""

# ---------------------------------------------------------------- series features


def _series(spark: SparkSession, data_dir: str, spec: dict) -> DataFrame:
    obs = valid_obs(spark, data_dir)
    return series.series_features(obs, spec, hot_objects(obs))


def longest_run_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: longest run strictly above the mean, of flux and of weighted flux."""
    return _series(spark, data_dir, {"flux": [series.RUN_ABOVE], "flux_by_flux_ratio_sq": [series.RUN_ABOVE]})


def longest_run_below_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: longest run strictly below the mean, of flux and of weighted flux."""
    return _series(spark, data_dir, {"flux": [series.RUN_BELOW], "flux_by_flux_ratio_sq": [series.RUN_BELOW]})


def mean_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: mean successive change of time-ordered flux, and its length."""
    return _series(spark, data_dir, {"flux": ["mean_change", "length"]})


def mean_abs_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: mean absolute successive change of time-ordered flux."""
    return _series(spark, data_dir, {"flux": ["mean_abs_change"]})


def band_fourier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (object, band): magnitudes of Fourier coefficients 0 and 1 by sample position."""
    obs = valid_obs(spark, data_dir)
    spec = {"fft_coefficient": [{"coeff": 0, "attr": "abs"}, {"coeff": 1, "attr": "abs"}]}
    return series.per_band_features(obs, spec, hot_objects(obs))


def band_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (object, band): bias-corrected skewness and excess kurtosis of flux.

    Moments are partial aggregates, so a hot object is combined from many
    tasks and needs no hot-object detection."""
    obs = valid_obs(spark, data_dir)
    return series.per_band_features(obs, {"skewness": None, "kurtosis": None})


def pivot_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: Fourier and moment features of every band 0..5 as columns."""
    return _series(spark, data_dir, {"flux_passband": DEFAULT_SERIES_SPEC["flux_passband"]})


def detection_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: span and mean (absolute) change of detection times."""
    return series.detection_timing(valid_obs(spark, data_dir))


def series_features_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 ordered-series columns of the project's specification."""
    return _series(spark, data_dir, DEFAULT_SERIES_SPEC)


def engineered_features(obs: DataFrame, spec: dict | None = DEFAULT_SERIES_SPEC, hot=None,
                        agg_spec: dict = ENGINEERED) -> DataFrame:
    """Engineered aggregates, the four flux ratios and, when a series
    specification is given, its columns; one row per object.

    With a series specification the aggregates ride on the same single pass
    as the ordered features (one exchange of the rows by id); without one
    they are a partial-then-final aggregation.
    """
    hot = hot if hot is not None else hot_objects(obs)
    if not spec:
        return engineered_aggregates(obs, agg_spec, hot=hot)
    feats = with_flux_ratios(series.series_features(obs, spec, hot, agg_spec=agg_spec))
    return feats.select("object_id", *spec_columns(agg_spec), *RATIO_COLUMNS, *series.series_columns(spec))


def combine_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate block and the four series blocks aligned on the object id."""
    return engineered_features(valid_obs(spark, data_dir))


# ---- the same results in DuckDB SQL


def _runs_sql(valid: str, value: str, side: int, name: str) -> str:
    order = "mjd, passband, flux NULLS LAST, flux_err NULLS LAST"
    return f"""
    WITH s AS (SELECT object_id, mjd, passband, flux, flux_err, {value} AS x FROM ({snr_obs_sql(valid)})
               WHERE {value} IS NOT NULL),
    m AS (SELECT *, CASE WHEN min(x) OVER o = max(x) OVER o THEN 0 ELSE sign(x - avg(x) OVER o) END AS side,
                 row_number() OVER (PARTITION BY object_id ORDER BY {order}) AS p1 FROM s
          WINDOW o AS (PARTITION BY object_id)),
    r AS (SELECT object_id, side, p1 - row_number() OVER (PARTITION BY object_id, side ORDER BY p1) AS isl
          FROM m),
    runs AS (SELECT object_id, count(*) AS len FROM r WHERE side = {side} GROUP BY object_id, isl)
    SELECT o.object_id, coalesce(max(runs.len), 0)::BIGINT AS {name}
    FROM (SELECT DISTINCT object_id FROM ({valid})) o LEFT JOIN runs USING (object_id) GROUP BY o.object_id
    """


def runs_sql(valid: str, side: int) -> str:
    word = "above" if side == 1 else "below"
    a = _runs_sql(valid, "flux", side, f"flux_longest_strike_{word}_mean")
    b = _runs_sql(valid, "flux_by_flux_ratio_sq", side, f"flux_by_flux_ratio_sq_longest_strike_{word}_mean")
    return f"SELECT * FROM ({a}) JOIN ({b}) USING (object_id)"


LONGEST_RUN_ABOVE_MEAN_SQL = runs_sql(VALID_TEST_OBS, 1)
LONGEST_RUN_BELOW_MEAN_SQL = runs_sql(VALID_TEST_OBS, -1)


def changes_sql(valid: str) -> str:
    return f"""
    WITH s AS (
      SELECT object_id, flux AS x,
             row_number() OVER w AS rn, count(*) OVER (PARTITION BY object_id) AS n,
             flux - lag(flux) OVER w AS d
      FROM ({valid}) WHERE flux IS NOT NULL
      WINDOW w AS (PARTITION BY object_id ORDER BY mjd, passband, flux NULLS LAST, flux_err NULLS LAST))
    SELECT o.object_id,
           CASE WHEN count(s.x) >= 2 THEN (max(x) FILTER (WHERE rn = n) - max(x) FILTER (WHERE rn = 1))
                / (count(s.x) - 1) END AS flux_mean_change,
           CASE WHEN count(s.x) >= 2 THEN sum(abs(d)) / (count(s.x) - 1) END AS flux_mean_abs_change,
           count(s.x)::BIGINT AS flux_length
    FROM (SELECT DISTINCT object_id FROM ({valid})) o LEFT JOIN s USING (object_id) GROUP BY o.object_id
    """


MEAN_CHANGE_SQL = f"SELECT object_id, flux_mean_change, flux_length FROM ({changes_sql(VALID_TEST_OBS)})"
MEAN_ABS_CHANGE_SQL = f"SELECT object_id, flux_mean_abs_change FROM ({changes_sql(VALID_TEST_OBS)})"


def per_band_sql(valid: str) -> str:
    return f"""
    WITH s AS (
      SELECT object_id, passband, flux,
             row_number() OVER (PARTITION BY object_id, passband
                                ORDER BY mjd, flux NULLS LAST, flux_err NULLS LAST) - 1 AS j,
             count(*) OVER (PARTITION BY object_id, passband) AS n
      FROM ({valid}) WHERE flux IS NOT NULL)
    SELECT b.object_id, b.passband,
           abs(sum(s.flux)) AS fft0_abs,
           CASE WHEN count(s.flux) >= 2 THEN sqrt(pow(sum(s.flux * cos(2 * pi() * j / n)), 2)
                                              + pow(sum(s.flux * sin(2 * pi() * j / n)), 2)) END AS fft1_abs,
           {unbiased_skew_sql('s.flux')} AS skew,
           {unbiased_kurt_sql('s.flux')} AS kurt
    FROM (SELECT DISTINCT object_id, passband FROM ({valid})) b LEFT JOIN s USING (object_id, passband)
    GROUP BY b.object_id, b.passband
    """


BAND_FOURIER_SQL = f"SELECT object_id, passband, fft0_abs, fft1_abs FROM ({per_band_sql(VALID_TEST_OBS)})"
BAND_MOMENTS_SQL = f"SELECT object_id, passband, skew, kurt FROM ({per_band_sql(VALID_TEST_OBS)})"


def pivot_sql(valid: str) -> str:
    cols = ", ".join(f"max({f}) FILTER (WHERE passband = {b}) AS band{b}_{f}"
                     for b in BANDS for f in ("fft0_abs", "fft1_abs", "skew", "kurt"))
    return f"SELECT object_id, {cols} FROM ({per_band_sql(valid)}) GROUP BY object_id"


PIVOT_BANDS_SQL = pivot_sql(VALID_TEST_OBS)


def detection_sql(valid: str) -> str:
    return f"""
    SELECT object_id,
           max(mjd) FILTER (WHERE detected = 1) - min(mjd) FILTER (WHERE detected = 1) AS mjd_diff_det,
           CASE WHEN count(*) FILTER (WHERE detected = 1) >= 2 THEN
             (max(mjd) FILTER (WHERE detected = 1) - min(mjd) FILTER (WHERE detected = 1))
             / (count(*) FILTER (WHERE detected = 1) - 1) END AS mjd_mean_change,
           CASE WHEN count(*) FILTER (WHERE detected = 1) >= 2 THEN
             (max(mjd) FILTER (WHERE detected = 1) - min(mjd) FILTER (WHERE detected = 1))
             / (count(*) FILTER (WHERE detected = 1) - 1) END AS mjd_mean_abs_change
    FROM ({valid}) GROUP BY object_id
    """


DETECTION_TIMING_SQL = detection_sql(VALID_TEST_OBS)


def series_sql(valid: str) -> str:
    """DuckDB: the 34 series columns per object."""
    return f"""
    SELECT a.object_id, a.flux_longest_strike_above_mean, b.flux_longest_strike_below_mean,
           c.flux_mean_change, c.flux_mean_abs_change, c.flux_length,
           a.flux_by_flux_ratio_sq_longest_strike_above_mean, b.flux_by_flux_ratio_sq_longest_strike_below_mean,
           d.mjd_diff_det, d.mjd_mean_change, d.mjd_mean_abs_change, p.* EXCLUDE (object_id)
    FROM ({runs_sql(valid, 1)}) a JOIN ({runs_sql(valid, -1)}) b USING (object_id)
    JOIN ({changes_sql(valid)}) c USING (object_id) JOIN ({detection_sql(valid)}) d USING (object_id)
    JOIN ({pivot_sql(valid)}) p USING (object_id)
    """


SERIES_FEATURES_BY_SPEC_SQL = series_sql(VALID_TEST_OBS)


def engineered_features_sql(valid: str) -> str:
    """DuckDB: engineered aggregates, flux ratios and the 34 series columns."""
    return f"""
    SELECT e.*, s.* EXCLUDE (object_id)
    FROM ({engineered_sql(valid)}) e JOIN ({series_sql(valid)}) s USING (object_id)
    """


COMBINE_FEATURE_BLOCKS_SQL = engineered_features_sql(VALID_TEST_OBS)


def engineered_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training object: engineered aggregates, flux ratios and the 34
    series columns beside its metadata, the table the engineered forest and
    boosted models train on."""
    from ..operators.aggregates import join_metadata
    from .common import metadata
    return join_metadata(engineered_features(valid_obs(spark, data_dir, "train")), metadata(spark, data_dir, "train"))


ENGINEERED_FEATURE_TABLE_SQL = f"""
SELECT f.*, {META_COLS_SQL}, m.target
FROM ({engineered_features_sql(VALID_TRAIN_OBS)}) f LEFT JOIN ({meta_sql('train_metadata')}) m USING (object_id)
"""

# ---------------------------------------------------------------- binning


def _steps(obs: DataFrame, hot) -> DataFrame:
    """Per-object step, t0 and width: one pass for normal objects, the
    range-partitioned path for hot ones."""
    if hot.empty:
        return resample.single_pass_steps(obs)
    normal, hot_rows = hot.split(obs)
    parts = [resample.adaptive_step(hot_rows, hot.for_hot_rows())]
    if normal is not None:
        parts.insert(0, resample.single_pass_steps(normal))
    return reduce(DataFrame.unionByName, parts)


def band_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (object, band): non-zero time count and median gap between successive times."""
    obs = valid_obs(spark, data_dir)
    return resample.band_cadence(obs, hot_objects(obs))


def adaptive_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: adaptive time-bin width and the number of bins its span needs."""
    obs = valid_obs(spark, data_dir)
    return _steps(obs, hot_objects(obs)).select("object_id", "step", "width")


def _cells(obs: DataFrame, hot, normalize: bool) -> DataFrame:
    """Occupied cells: one pass for normal objects, the range-partitioned
    path for hot ones."""
    def slow(rows, h):
        cells = resample.bin_series(rows, h)
        return resample.normalize_bands(cells) if normalize else cells

    if hot.empty:
        return resample.single_pass_cells(obs, normalize=normalize)
    normal, hot_rows = hot.split(obs)
    parts = [slow(hot_rows, hot.for_hot_rows())]
    if normal is not None:
        parts.insert(0, resample.single_pass_cells(normal, normalize=normalize))
    return reduce(DataFrame.unionByName, parts)


def bin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupied (object, band, bin): mean flux, error and detection rate."""
    obs = valid_obs(spark, data_dir)
    return _cells(obs, hot_objects(obs), normalize=False)


def normalized_cells(obs: DataFrame, hot=None) -> DataFrame:
    hot = hot if hot is not None else hot_objects(obs)
    return _cells(obs, hot, normalize=True)


def normalize_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned flux and error z-scored within each object's band."""
    return normalized_cells(valid_obs(spark, data_dir))


def training_width(spark: SparkSession, data_dir: str) -> int:
    """The largest bin count of any training object (one scalar to the driver)."""
    obs = valid_obs(spark, data_dir, "train")
    return int(resample.max_series_width(_steps(obs, hot_objects(obs))).first()["max_width"])


def max_series_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the largest bin count over training objects."""
    obs = valid_obs(spark, data_dir, "train")
    return resample.max_series_width(_steps(obs, hot_objects(obs)))


def dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every band and bin up to the training width for each unlabelled object."""
    width = training_width(spark, data_dir)
    return resample.dense_grid(normalized_cells(valid_obs(spark, data_dir)), width)


def tensor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One band x bin x measure tensor per training object, with its label."""
    width = training_width(spark, data_dir)
    obs = valid_obs(spark, data_dir, "train")
    tensors = resample.tensor_table(normalized_cells(obs), width)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/train_metadata.parquet").select("object_id", "target")
    return tensors.join(labels, "object_id", "left").select("object_id", "tensor", "target")


def cadence_sql(valid: str) -> str:
    return f"""
    WITH g AS (SELECT object_id, passband, mjd,
                      mjd - lag(mjd) OVER (PARTITION BY object_id, passband ORDER BY mjd) AS gap
               FROM ({valid}))
    SELECT object_id, passband, count(*) FILTER (WHERE mjd <> 0) AS n_nonzero_times,
           quantile_cont(gap, 0.5) AS median_gap
    FROM g GROUP BY object_id, passband
    """


BAND_CADENCE_SQL = cadence_sql(VALID_TEST_OBS)


def step_sql(valid: str) -> str:
    return f"""
    WITH c AS ({cadence_sql(valid)}),
    s AS (SELECT object_id, quantile_cont(median_gap, 0.5) AS m,
                 count(*) > count(median_gap) AS undefined FROM c GROUP BY object_id),
    t AS (SELECT object_id, min(mjd) AS t0, max(mjd) AS t1 FROM ({valid}) GROUP BY object_id)
    SELECT object_id, step, t0, CAST(floor((t1 - t0) / step) AS INTEGER) + 1 AS width
    FROM (SELECT s.object_id, CASE WHEN undefined OR m IS NULL OR m = 0 THEN 5.0 ELSE m END AS step, t0, t1
          FROM s JOIN t USING (object_id))
    """


ADAPTIVE_STEP_SQL = f"SELECT object_id, step, width FROM ({step_sql(VALID_TEST_OBS)})"


def bins_sql(valid: str) -> str:
    return f"""
    SELECT v.object_id, v.passband, CAST(floor((v.mjd - s.t0) / s.step) AS INTEGER) AS bin,
           avg(flux) AS flux_mean, avg(flux_err) AS flux_err_mean, avg(detected) AS detected_mean
    FROM ({valid}) v JOIN ({step_sql(valid)}) s USING (object_id)
    GROUP BY ALL
    """


BIN_SERIES_SQL = bins_sql(VALID_TEST_OBS)


def normalized_sql(valid: str) -> str:
    def z(c: str) -> str:
        return (f"CASE WHEN {c} IS NULL THEN NULL "
                f"WHEN min({c}) OVER w = max({c}) OVER w THEN 0.0 "
                f"ELSE ({c} - avg({c}) OVER w) / stddev_pop({c}) OVER w END")
    return f"""
    SELECT object_id, passband, bin, {z('flux_mean')} AS flux_z, {z('flux_err_mean')} AS flux_err_z, detected_mean
    FROM ({bins_sql(valid)}) WINDOW w AS (PARTITION BY object_id, passband)
    """


NORMALIZE_BANDS_SQL = normalized_sql(VALID_TEST_OBS)

MAX_SERIES_WIDTH_SQL = f"SELECT max(width)::INTEGER AS max_width FROM ({step_sql(VALID_TRAIN_OBS)})"

DENSE_GRID_SQL = f"""
WITH w AS ({MAX_SERIES_WIDTH_SQL}),
n AS ({normalized_sql(VALID_TEST_OBS)}),
o AS (SELECT object_id, max(bin) >= (SELECT max_width FROM w) AS truncated FROM n GROUP BY object_id),
g AS (SELECT o.object_id, b.passband, CAST(t.bin AS INTEGER) AS bin, o.truncated
      FROM o, (SELECT unnest(range(6)) AS passband) b,
           (SELECT unnest(range((SELECT max_width FROM w))) AS bin) t)
SELECT g.object_id, CAST(g.passband AS INTEGER) AS passband, g.bin,
       coalesce(n.flux_z, 0.0) AS flux_z, coalesce(n.flux_err_z, 0.0) AS flux_err_z,
       coalesce(n.detected_mean, 0.0) AS detected, g.truncated
FROM g LEFT JOIN n ON n.object_id = g.object_id AND n.passband = g.passband AND n.bin = g.bin
"""


# Per-piece state of the trend example: count, means of time and flux, and
# the centred second moments and co-moment.
TREND_STATE_SCHEMA = "n long, mean_t double, mean_x double, m2_t double, m2_x double, c_tx double"
STATE = ["n", "mean_t", "mean_x", "m2_t", "m2_x", "c_tx"]
TREND_SCHEMA = "object_id long, passband int, n long, flux_slope double, residual_std double"


def _moments(group) -> tuple:
    """The state of one piece of a group, from its non-NULL flux values."""
    t, x = group["mjd"].to_numpy(dtype=float), group["flux"].to_numpy(dtype=float)
    known = ~np.isnan(x)
    t, x = t[known], x[known]
    n = len(x)
    mt, mx = (float(t.mean()), float(x.mean())) if n else (0.0, 0.0)
    dt, dx = t - mt, x - mx
    return n, mt, mx, float((dt ** 2).sum()), float((dx ** 2).sum()), float((dt * dx).sum())


def _trend(object_id: int, passband: int, states: Iterable[tuple]) -> pd.DataFrame:
    """Combine piece moments (pairwise update of means and co-moments) into the least-squares
    slope of flux over time and the deviation of flux around that line."""
    n, mt, mx, m2t, m2x, ctx = 0, 0.0, 0.0, 0.0, 0.0, 0.0
    for rows, mean_t, mean_x, own_t, own_x, own_tx in states:
        if rows == 0:
            continue
        total = n + rows
        dt, dx = mean_t - mt, mean_x - mx
        w = n * rows / total
        m2t += own_t + dt * dt * w
        m2x += own_x + dx * dx * w
        ctx += own_tx + dt * dx * w
        mt += dt * rows / total
        mx += dx * rows / total
        n = total
    slope = ctx / m2t if n >= 2 and m2t > 0 else math.nan
    scatter = math.sqrt(max(m2x - ctx * ctx / m2t, 0.0) / (n - 2)) if n >= 3 and m2t > 0 else math.nan
    return pd.DataFrame({"object_id": [object_id], "passband": [passband], "n": [n],
                         "flux_slope": [slope], "residual_std": [scatter]})


def trend_partial(group):
    """Example user function, partial form: moments of one time-ordered piece
    of a group's non-NULL flux values (pandas in, one state row out)."""
    return pd.DataFrame([_moments(group)], columns=STATE)


def trend_merge(states):
    """Example user function, merge form: the trend of a group from the moments of its pieces."""
    return _trend(states["object_id"].iloc[0], states["passband"].iloc[0],
                  states[STATE].itertuples(index=False, name=None))


def trend_and_scatter(group):
    """Example user function: per (object, band), the least-squares slope of
    flux over time and the deviation of flux around that line.  ``group`` is
    one group's rows in time order (pandas); the whole group is one piece."""
    return _trend(group["object_id"].iloc[0], group["passband"].iloc[0], [_moments(group)])


def custom_series_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function applied to each object's band series in time order.

    Hot objects are reduced piecewise with the function's mergeable form, so
    no task holds a whole hot series."""
    obs = valid_obs(spark, data_dir)
    return series.custom_series_function(obs, trend_and_scatter, TREND_SCHEMA, by_band=True, hot=hot_objects(obs),
                                         partial=trend_partial, merge=trend_merge, state_schema=TREND_STATE_SCHEMA)
