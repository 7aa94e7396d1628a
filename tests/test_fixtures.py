"""Known answers on small hand-made series: ordinary, constant, tied and
single-row objects, and a small metric example.  The rows are invented for
these tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starloom.operators import aggregates, metrics, scoring, series
from starloom.operators.skew import detect_hot_keys

# Made-up observations: object 1 is ordinary (one flux equals its mean),
# object 2 is constant, never detected and has tied times, object 3 has a
# single zero measurement.
ROWS = [
    (1, 59000.0, 0, 1.0, 1.0, 0), (1, 59001.0, 1, 2.0, 1.0, 0), (1, 59002.0, 0, 8.0, 2.0, 1),
    (1, 59003.0, 1, 10.0, 2.0, 1), (1, 59004.0, 0, 4.0, 2.0, 0), (1, 59007.0, 1, 6.0, 1.0, 1),
    (1, 59010.0, 0, -2.0, 1.0, 0), (1, 59011.0, 1, 3.0, 3.0, 0),
    (2, 59000.0, 2, 5.0, 1.0, 0), (2, 59000.0, 2, 5.0, 1.0, 0), (2, 59000.0, 2, 5.0, 1.0, 0),
    (2, 59012.0, 2, 5.0, 1.0, 0),
    (3, 59005.0, 5, 0.0, 1.0, 1),
]
SCHEMA = "object_id long, mjd double, passband int, flux double, flux_err double, detected int"


@pytest.fixture(scope="module")
def obs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def by_id(df, key="object_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_engineered_aggregates(obs):
    got = by_id(aggregates.engineered_aggregates(obs, aggregates.ENGINEERED))
    want = {
        1: dict(flux_min=-2, flux_max=10, flux_mean=4, flux_median=3.5, flux_std=3.891382, flux_skew=0.116367,
                detected_mean=0.375, flux_ratio_sq_sum=91, flux_by_flux_ratio_sq_sum=614, flux_w_mean=6.747253,
                flux_diff1=12, flux_diff2=3, flux_diff3=1.778502),
        2: dict(flux_min=5, flux_max=5, flux_mean=5, flux_median=5, flux_std=0, flux_skew=0, detected_mean=0,
                flux_ratio_sq_sum=100, flux_by_flux_ratio_sq_sum=500, flux_w_mean=5, flux_diff1=0, flux_diff2=0,
                flux_diff3=0),
        3: dict(flux_min=0, flux_max=0, flux_mean=0, flux_median=0, flux_std=None, flux_skew=None,
                detected_mean=1, flux_ratio_sq_sum=0, flux_by_flux_ratio_sq_sum=0, flux_w_mean=None,
                flux_diff1=0, flux_diff2=None, flux_diff3=None),
    }
    for oid, cols in want.items():
        for c, v in cols.items():
            assert close(got[oid][c], None if v is None else float(v)), (oid, c, got[oid][c], v)


def test_series_features(obs):
    got = by_id(series.series_features(obs))
    want = {
        1: dict(flux_longest_strike_above_mean=2, flux_longest_strike_below_mean=2, flux_mean_change=0.285714,
                flux_mean_abs_change=4.285714, mjd_diff_det=5, mjd_mean_change=2.5,
                band0_fft0_abs=11, band0_fft1_abs=10.440307, band0_skew=0.291801, band0_kurt=-0.683806,
                band1_fft0_abs=21, band1_fft1_abs=8.062258, band1_skew=0.888584, band1_kurt=-0.581894),
        2: dict(flux_longest_strike_above_mean=0, flux_longest_strike_below_mean=0, flux_mean_change=0,
                flux_mean_abs_change=0, mjd_diff_det=None, mjd_mean_change=None,
                band2_fft0_abs=20, band2_fft1_abs=0, band2_skew=0, band2_kurt=0),
        3: dict(flux_longest_strike_above_mean=0, flux_longest_strike_below_mean=0, flux_mean_change=None,
                flux_mean_abs_change=None, mjd_diff_det=0, mjd_mean_change=None,
                band5_fft0_abs=0, band5_fft1_abs=None, band5_skew=None, band5_kurt=None),
    }
    for oid, cols in want.items():
        for c, v in cols.items():
            assert close(got[oid][c], None if v is None else float(v)), (oid, c, got[oid][c], v)


def test_unknown_spec_name_fails_before_reading(obs):
    with pytest.raises(ValueError):
        series.series_features(obs, {"flux": ["no_such_feature"]})
    with pytest.raises(ValueError):
        aggregates.aggregate_by_spec(obs, {"flux": ["no_such_aggregate"]})


# Made-up predictions for classes 6, 15 and 16 with weights 1, 2 and 1; the
# last row exercises clipping.
PRED = [(6, [0.7, 0.2, 0.1]), (6, [0.5, 0.25, 0.25]), (15, [0.1, 0.8, 0.1]), (16, [0.25, 0.25, 0.5]),
        (16, [1.0, 0.0, 0.0])]


def test_metric_and_unknown_class(spark):
    df = spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(PRED)],
                               "object_id long, target int, probability array<double>")
    codes, weights = (6, 15, 16), {6: 1.0, 15: 2.0, 16: 1.0}
    loss = metrics.weighted_log_loss(df, codes=codes, weights=weights).first()["loss"]
    assert loss == pytest.approx(4.646790, abs=1e-6)
    scored = scoring.unknown_class_score(df, prob=F.col("probability"), codes=codes).orderBy("object_id").collect()
    assert [r.q for r in scored] == pytest.approx([0.216, 0.28125, 0.162, 0.28125, 0.0])
    assert [r.class_99 for r in scored] == pytest.approx([0.160766, 0.209330, 0.120574, 0.209330, 0.0], abs=1e-6)
    bad = spark.createDataFrame([(0, 99, [0.5, 0.5, 0.0])], "object_id long, target int, probability array<double>")
    with pytest.raises(Exception):
        metrics.weighted_log_loss(bad, codes=codes, weights=weights).collect()


@pytest.mark.parametrize("hot", [False, True])
def test_equal_values_are_never_above_or_below_their_mean(spark, hot):
    # 0.1 three times and 2.3 ten times: their rounded means differ from them
    rows = [(1, 59000.0 + k, 0, 0.1, 1.0, 0) for k in range(3)] + [(2, 59000.0 + k, 0, 2.3, 1.0, 0) for k in range(10)]
    obs = spark.createDataFrame(rows, SCHEMA)
    keys = detect_hot_keys(obs, "object_id", 2) if hot else None
    spec = {"flux": [series.RUN_ABOVE, series.RUN_BELOW]}
    got = series.series_features(obs, spec, keys) if hot else series.series_features(obs, spec)
    assert all(r[f"flux_{name}"] == 0 for r in got.collect() for name in (series.RUN_ABOVE, series.RUN_BELOW))
