"""Every deterministic plan against the DuckDB SQL written beside it, on the
sf0.01 tables and on the small tables with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from frames import assert_frames_match, duck, duck_frame, scale_dir, to_pandas
from starloom.plans import features, ingest, prepare, series

CASES = [
    (features, "signal_to_noise", "SIGNAL_TO_NOISE_SQL", None),
    (features, "amplitude_ratios", "AMPLITUDE_RATIOS_SQL", ["object_id"]),
    (features, "filter_detected", "FILTER_DETECTED_SQL", None),
    (features, "aggregate_by_spec_basic", "AGGREGATE_BY_SPEC_SQL", ["object_id"]),
    (features, "agg_extrema", "AGG_EXTREMA_SQL", ["object_id"]),
    (features, "agg_mean", "AGG_MEAN_SQL", ["object_id"]),
    (features, "agg_median", "AGG_MEDIAN_SQL", ["object_id"]),
    (features, "agg_std", "AGG_STD_SQL", ["object_id"]),
    (features, "agg_skew", "AGG_SKEW_SQL", ["object_id"]),
    (features, "agg_size_sum", "AGG_SIZE_SUM_SQL", ["object_id"]),
    (features, "weighted_mean", "WEIGHTED_MEAN_SQL", ["object_id"]),
    (features, "flux_feature_table", "FLUX_FEATURE_TABLE_SQL", ["object_id"]),
    (features, "basic_sampling_features", "BASIC_SAMPLING_FEATURES_SQL", ["object_id"]),
    (features, "engineered_sampling_features", "ENGINEERED_SAMPLING_FEATURES_SQL", ["object_id"]),
    (features, "column_means", "COLUMN_MEANS_SQL", None),
    (features, "join_metadata", "JOIN_METADATA_SQL", ["object_id"]),
    (features, "attach_labels", "ATTACH_LABELS_SQL", ["object_id"]),
    (series, "order_series", "ORDER_SERIES_SQL", ["object_id", "passband", "position"]),
    (series, "select_series", "SELECT_SERIES_SQL", None),
    (series, "longest_run_above_mean", "LONGEST_RUN_ABOVE_MEAN_SQL", ["object_id"]),
    (series, "longest_run_below_mean", "LONGEST_RUN_BELOW_MEAN_SQL", ["object_id"]),
    (series, "mean_change", "MEAN_CHANGE_SQL", ["object_id"]),
    (series, "mean_abs_change", "MEAN_ABS_CHANGE_SQL", ["object_id"]),
    (series, "band_fourier", "BAND_FOURIER_SQL", ["object_id", "passband"]),
    (series, "band_moments", "BAND_MOMENTS_SQL", ["object_id", "passband"]),
    (series, "pivot_bands", "PIVOT_BANDS_SQL", ["object_id"]),
    (series, "detection_timing", "DETECTION_TIMING_SQL", ["object_id"]),
    (series, "series_features_by_spec", "SERIES_FEATURES_BY_SPEC_SQL", ["object_id"]),
    (series, "combine_feature_blocks", "COMBINE_FEATURE_BLOCKS_SQL", ["object_id"]),
    (series, "engineered_feature_table", "ENGINEERED_FEATURE_TABLE_SQL", ["object_id"]),
    (series, "band_cadence", "BAND_CADENCE_SQL", ["object_id", "passband"]),
    (series, "adaptive_step", "ADAPTIVE_STEP_SQL", ["object_id"]),
    (series, "bin_series", "BIN_SERIES_SQL", ["object_id", "passband", "bin"]),
    (series, "normalize_bands", "NORMALIZE_BANDS_SQL", ["object_id", "passband", "bin"]),
    (series, "max_series_width", "MAX_SERIES_WIDTH_SQL", None),
    (series, "dense_grid", "DENSE_GRID_SQL", ["object_id", "passband", "bin"]),
    (prepare, "distinct_keys", "DISTINCT_KEYS_SQL", ["object_id"]),
    (prepare, "class_counts", "CLASS_COUNTS_SQL", ["target"]),
    (prepare, "observations_for_fold", "OBSERVATIONS_FOR_FOLD_SQL", None),
    (prepare, "union_batches", "UNION_BATCHES_SQL", None),
    (prepare, "select_features", "SELECT_FEATURES_SQL", ["object_id"]),
    (prepare, "impute_zero", "IMPUTE_ZERO_SQL", ["object_id"]),
    (prepare, "impute_mean", "IMPUTE_MEAN_SQL", ["object_id"]),
    (prepare, "standardize", "STANDARDIZE_SQL", ["object_id"]),
    (prepare, "encode_labels", "ENCODE_LABELS_SQL", ["object_id"]),
    (prepare, "class_weights", "CLASS_WEIGHTS_SQL", ["object_id"]),
    (ingest, "ingest_observations", "INGEST_OBSERVATIONS_SQL", None),
    (ingest, "ingest_metadata", "INGEST_METADATA_SQL", ["object_id"]),
]

# Columns whose values among exactly tied rows may legitimately differ.
IGNORED = {"order_series": ["detected"]}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("module,name,sql,keys", CASES, ids=[c[1] for c in CASES])
def test_plan_matches_sql(spark, folder, con, module, name, sql, keys):
    got = to_pandas(getattr(module, name)(spark, folder))
    want = duck_frame(con, getattr(module, sql))
    drop = IGNORED.get(name, [])
    assert_frames_match(got.drop(columns=drop), want.drop(columns=drop), keys, rel=1e-7, abs_=1e-7)
