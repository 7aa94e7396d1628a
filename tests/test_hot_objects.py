"""With a low skew threshold the largest objects take the range-partitioned
path; results must not change."""

from __future__ import annotations

import pytest

from frames import assert_frames_match, duck, duck_frame, scale_dir, to_pandas
from starloom.config import HOT_GROUP_ROWS_CONF
from starloom.plans import features, quality, series

CASES = [
    (features, "agg_median", "AGG_MEDIAN_SQL", ["object_id"]),
    (features, "engineered_sampling_features", "ENGINEERED_SAMPLING_FEATURES_SQL", ["object_id"]),
    (series, "order_series", "ORDER_SERIES_SQL", ["object_id", "passband", "position"]),
    (series, "combine_feature_blocks", "COMBINE_FEATURE_BLOCKS_SQL", ["object_id"]),
    (series, "band_cadence", "BAND_CADENCE_SQL", ["object_id", "passband"]),
    (series, "adaptive_step", "ADAPTIVE_STEP_SQL", ["object_id"]),
    (series, "band_fourier", "BAND_FOURIER_SQL", ["object_id", "passband"]),
    (series, "band_moments", "BAND_MOMENTS_SQL", ["object_id", "passband"]),
    (quality, "feature_drift", "FEATURE_DRIFT_SQL", ["feature"]),
    (quality, "class_profiles", "CLASS_PROFILES_SQL", ["target", "feature"]),
    (quality, "class_separation", "CLASS_SEPARATION_SQL", ["feature"]),
    (series, "bin_series", "BIN_SERIES_SQL", ["object_id", "passband", "bin"]),
    (series, "normalize_bands", "NORMALIZE_BANDS_SQL", ["object_id", "passband", "bin"]),
]


@pytest.fixture()
def low_threshold(spark):
    spark.conf.set(HOT_GROUP_ROWS_CONF, "500")
    yield
    spark.conf.unset(HOT_GROUP_ROWS_CONF)


@pytest.mark.parametrize("module,name,sql,keys", CASES, ids=[c[1] for c in CASES])
def test_hot_path_matches_sql(spark, low_threshold, module, name, sql, keys):
    folder = scale_dir("sf0.01")
    got = to_pandas(getattr(module, name)(spark, folder))
    want = duck_frame(duck(folder), getattr(module, sql))
    if name == "order_series":
        got, want = got.drop(columns=["detected"]), want.drop(columns=["detected"])
    assert_frames_match(got, want, keys, rel=1e-7, abs_=1e-7)
