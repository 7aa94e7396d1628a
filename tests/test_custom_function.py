"""The user-function hook: the example trend function against NumPy least
squares on small groups, and the piecewise path for hot objects against the
whole-group path.  The small rows are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from frames import scale_dir
from starloom.operators import series as ops
from starloom.operators.skew import detect_hot_keys
from starloom.plans import series
from starloom.sources.tables import valid_observations

SCHEMA = "object_id long, mjd double, passband int, flux double, flux_err double, detected int"
# Object 1 band 0: ordinary with a NULL flux and a repeated row; band 1: one
# value; object 2 band 3: all at one time; object 3 band 5: only NULL flux.
ROWS = [
    (1, 59000.0, 0, 1.0, 1.0, 0), (1, 59002.0, 0, 2.5, 1.0, 0), (1, 59003.0, 0, None, 1.0, 0),
    (1, 59005.0, 0, 4.0, 1.0, 1), (1, 59005.0, 0, 4.0, 1.0, 1), (1, 59009.0, 0, 9.5, 2.0, 1),
    (1, 59001.0, 1, 3.0, 1.0, 0),
    (2, 59010.0, 3, 1.0, 1.0, 0), (2, 59010.0, 3, 2.0, 1.0, 0), (2, 59010.0, 3, 3.0, 1.0, 0),
    (3, 59020.0, 5, None, 1.0, 0),
]


def brute(t, x):
    n = len(x)
    if n < 2 or np.ptp(t) == 0:
        return n, None, None
    slope, icept = np.polyfit(t, x, 1)
    resid = x - (slope * t + icept)
    return n, slope, (math.sqrt((resid ** 2).sum() / (n - 2)) if n >= 3 else None)


def close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or math.isnan(a)) and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_trend_matches_least_squares(spark):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.object_id, r.passband): r for r in ops.custom_series_function(
        obs, series.trend_and_scatter, series.TREND_SCHEMA).collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 3), (3, 5)}
    for (oid, band), r in got.items():
        pts = [(t, x) for o, t, b, x, _, _ in ROWS if o == oid and b == band and x is not None]
        n, slope, scatter = brute(np.array([p[0] for p in pts]), np.array([p[1] for p in pts]))
        assert r.n == n and close(r.flux_slope, slope) and close(r.residual_std, scatter), (oid, band, r)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_groups_are_whole_and_in_order_whatever_the_batches(spark, capsys, batch_rows):
    """Objects of 0 to 12 rows with made-up values: each call gets one group, sorted, from one or many batches."""
    rows = [(oid, float(-k), 0, float(k), 1.0, 0) for oid in range(60) for k in range(oid % 13)]
    obs = spark.createDataFrame(rows, SCHEMA)

    def seen(group):
        return group.groupby(["object_id", "passband"]).agg(n=("flux", "size"), first=("flux", "first"), last=("flux", "last")).reset_index()

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        applied = ops.custom_series_function(obs, seen, "object_id long, passband int, n long, first double, last double")
        applied.explain()
        assert "FlatMapGroups" not in capsys.readouterr().out  # which would send every group by itself
        got = sorted(tuple(r) for r in applied.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == [(oid, 0, oid % 13, float(oid % 13 - 1), 0.0) for oid in range(60) if oid % 13]


def test_hot_objects_reduce_piecewise_to_the_same_result(spark):
    obs = valid_observations(spark, scale_dir("sf0.01"), "test_observations")
    hot = detect_hot_keys(obs, "object_id", threshold=500)
    assert not hot.empty

    def run(h, piece_rows):
        df = ops.custom_series_function(obs, series.trend_and_scatter, series.TREND_SCHEMA, hot=h,
                                        partial=series.trend_partial, merge=series.trend_merge,
                                        state_schema=series.TREND_STATE_SCHEMA, piece_rows=piece_rows)
        return {(r.object_id, r.passband): r for r in df.collect()}

    whole = run(ops.NO_HOT_KEYS, 1)
    pieces = run(hot, 37)
    assert set(whole) == set(pieces)
    for k, r in whole.items():
        p = pieces[k]
        assert r.n == p.n and close(p.flux_slope, r.flux_slope) and close(p.residual_std, r.residual_std), k


def test_hot_object_without_mergeable_form_is_an_error(spark):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    hot = detect_hot_keys(obs, "object_id", threshold=3)
    with pytest.raises(ValueError, match="partial, merge"):
        ops.custom_series_function(obs, series.trend_and_scatter, series.TREND_SCHEMA, hot=hot)
