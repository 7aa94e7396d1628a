"""Shape of the physical plans: what must hold for the jobs to scale.

* No plan of a feature, preparation or report query pairs rows without a key
  (cartesian product, nested-loop join) or runs row-at-a-time Python.
* Each per-object feature block shuffles the measurements once: every window
  and aggregate after the first exchange reuses its hash partitioning.
* The validity filter reaches the Parquet scan, and scans read only the
  columns a query needs.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from frames import scale_dir
from starloom.plans import features, jobs, prepare, quality, series

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

DECLARATIVE = [
    (features, n) for n in (
        "signal_to_noise", "amplitude_ratios", "filter_detected", "aggregate_by_spec_basic", "agg_extrema",
        "agg_mean", "agg_median", "agg_std", "agg_skew", "agg_size_sum", "weighted_mean", "flux_feature_table",
        "basic_sampling_features", "engineered_sampling_features", "column_means", "join_metadata",
        "attach_labels")
] + [
    (series, n) for n in (
        "order_series", "select_series", "longest_run_above_mean", "longest_run_below_mean", "mean_change",
        "mean_abs_change", "band_fourier", "band_moments", "pivot_bands", "detection_timing",
        "series_features_by_spec", "combine_feature_blocks", "band_cadence", "adaptive_step", "bin_series",
        "normalize_bands", "max_series_width", "dense_grid", "tensor_table")
] + [
    (prepare, n) for n in (
        "distinct_keys", "class_counts", "observations_for_fold", "union_batches", "select_features",
        "impute_zero", "impute_mean", "standardize", "encode_labels", "class_weights", "stratified_folds",
        "approximate_folds", "training_batches")
] + [(quality, n) for n in ("quarantine_report", "hot_objects", "feature_drift", "class_profiles", "class_separation")]

# Per-object blocks whose measurements are shuffled exactly once.
ONE_EXCHANGE = [
    (features, "agg_mean"), (features, "agg_median"), (features, "agg_skew"),
    (features, "engineered_sampling_features"), (series, "order_series"), (series, "series_features_by_spec"),
    (series, "combine_feature_blocks"), (series, "band_cadence"), (series, "bin_series"),
    (series, "normalize_bands"), (series, "dense_grid"), (series, "band_fourier"), (series, "band_moments"),
    (series, "adaptive_step"),
]

VALIDITY = ("IsNotNull(mjd)", "IsNotNull(passband)", "GreaterThanOrEqual(passband,0)",
            "LessThanOrEqual(passband,5)")


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tree(plan: str) -> str:
    return plan.split("\n\n")[0]


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


@pytest.mark.parametrize("module,name", DECLARATIVE, ids=[n for _, n in DECLARATIVE])
def test_no_pairing_without_keys_or_row_udfs(spark, folder, module, name):
    plan = formatted_plan(getattr(module, name)(spark, folder))
    assert not [op for op in FORBIDDEN if op in plan], name


@pytest.mark.parametrize("module,name", ONE_EXCHANGE, ids=[n for _, n in ONE_EXCHANGE])
def test_feature_block_shuffles_once(spark, folder, module, name):
    plan = formatted_plan(getattr(module, name)(spark, folder))
    assert len(re.findall(r"\bExchange\b", tree(plan))) == 1, tree(plan)
    assert tree(plan).count("Scan parquet") == 1


@pytest.mark.parametrize("module,name", ONE_EXCHANGE, ids=[n for _, n in ONE_EXCHANGE])
def test_validity_filter_reaches_scan(spark, folder, module, name):
    plan = formatted_plan(getattr(module, name)(spark, folder))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\n]*)\]", plan))
    assert all(f in pushed for f in VALIDITY), pushed


@pytest.mark.parametrize("name", ["series_features_by_spec", "combine_feature_blocks"])
def test_series_windows_share_one_sort(spark, folder, name):
    plan = tree(formatted_plan(getattr(series, name)(spark, folder)))
    assert len(re.findall(r"\bSort\b", plan)) == 1, plan


def test_select_features_builds_the_table_once(spark, folder):
    plan = tree(formatted_plan(prepare.select_features(spark, folder)))
    assert plan.count("Scan parquet") == 2


def test_single_object_lookup_is_pushed(spark, folder):
    plan = formatted_plan(series.select_series(spark, folder))
    assert "EqualTo(object_id,199999991)" in plan


def test_scans_read_only_needed_columns(spark, folder):
    schemas = set(re.findall(r"ReadSchema: (struct<[^\n]*>)",
                             formatted_plan(quality.quarantine_report(spark, folder))))
    assert "struct<mjd:double,passband:int>" in schemas
    assert not any("flux" in s for s in schemas)
    assert set(re.findall(r"ReadSchema: (struct<[^\n]*>)",
                          formatted_plan(prepare.class_counts(spark, folder)))) == {"struct<target:int>"}


def test_quarantine_report_scans_observations_once(spark, folder):
    plan = formatted_plan(quality.quarantine_report(spark, folder))
    assert re.findall(r"ReadSchema: (struct<[^\n]*>)", plan).count("struct<mjd:double,passband:int>") == 2
    assert "Window" not in tree(plan)


def test_class_profiles_reads_each_table_once(spark, folder):
    # Classes and the overall row come from one rollup over the per-object
    # table; the observations are shuffled once (by object) before it.
    body = tree(formatted_plan(quality.class_profiles(spark, folder)))
    assert body.count("Scan parquet") == 2
    assert body.count("Expand") == 1
    assert body.count("Window") == 1


def test_calibration_report_stays_in_the_jvm(spark, folder):
    # The probabilities are unpivoted by a generator and combined by one
    # partial-then-final aggregate by class and bin, without Python.
    plan = formatted_plan(jobs.calibration_report(spark, folder))
    body = tree(plan)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", body)
    assert body.count("Generate") == 1 and body.count("HashAggregate") == 2
