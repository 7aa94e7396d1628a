"""Periods against least-squares fits, and the catalogue of brightest detections."""

from __future__ import annotations

import numpy as np
import pytest

from frames import assert_frames_match, duck, duck_frame, scale_dir, to_pandas
from starloom.operators.periods import FrequencyGrid, most_likely_periods
from starloom.operators.skew import HotKeys
from starloom.plans import common, variability

SCHEMA = "object_id long, mjd double, passband int, flux double"
GRID = FrequencyGrid(1 / 200, 2, 800)


def plain(rows):
    rows = [r for r in rows if r[3] is not None]
    t, band, flux = (np.array([r[k] for r in rows]) for k in (1, 2, 3))
    y = flux - np.array([flux[band == b].mean() if np.ptp(flux[band == b]) else flux[band == b][0] for b in band])
    if len(set(t)) < 10 or not y.any():
        return len(rows), None, None
    power = []
    for f in GRID.frequencies:
        x = np.stack([np.cos(2 * np.pi * f * t), np.sin(2 * np.pi * f * t)], axis=1)
        fit = x @ np.linalg.lstsq(x, y, rcond=1e-7)[0]
        power.append(1 - np.square(y - fit).sum() / np.square(y).sum())
    k = int(np.argmax(np.array(power) >= max(power) * (1 - 1e-9)))
    return len(rows), 1 / GRID.frequencies[k], power[k]


def made_up_rows():
    rng = np.random.default_rng(1)
    rows = []
    for o in range(12):
        t = np.round(59580 + np.sort(rng.random(40 + o)) * 300, 4)
        if o == 5:
            t = np.floor(t)  # whole days: frequencies that differ by 1 fit alike
        for k, x in enumerate(t):
            flux = 10 * np.sin(2 * np.pi * x / (3 + o)) + rng.standard_normal() + 100 * (k % 3)
            rows.append((o, float(x), k % 3, None if k % 11 == 0 else float(flux)))
    rows += [(20, 59600.0 + k, 1, 0.1) for k in range(30)] + [(21, 59600.0, 1, float(k)) for k in range(30)]
    return rows + [(22, 59600.0, 1, None), (23, 59601.0, 1, 2.0)] + rows[:5]


@pytest.mark.parametrize("hot", [(), (0, 5, 20, 21)])
def test_periods_match_least_squares(spark, hot):
    rows = made_up_rows()
    found = most_likely_periods(spark.createDataFrame(rows, SCHEMA), HotKeys("object_id", hot), GRID).collect()
    assert sorted(r.object_id for r in found) == [*range(12), 20, 21, 23]
    for r in found:
        count, period, power = plain([x for x in rows if x[0] == r.object_id])
        assert r.observations == count
        assert (r.period is None) == (period is None), r
        if period is not None:
            assert np.isclose(r.period, period) and np.isclose(r.power, power, atol=1e-7)


def test_periods_do_not_depend_on_the_epoch(spark):
    rows = [r for r in made_up_rows() if r[0] < 5]
    moved = [(o, t - 59000, b, None if f is None else f + 7 * (b == 1)) for o, t, b, f in rows]
    a, b = ({r.object_id: (round(r.period, 9), round(r.power, 6)) for r in
             most_likely_periods(spark.createDataFrame(x, SCHEMA), HotKeys("object_id"), GRID).collect()} for x in (rows, moved))
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("threshold", [None, "50"])
def test_catalogue_matches_sql(spark, folder, threshold, monkeypatch):
    if threshold:
        monkeypatch.setattr(variability, "hot_objects", lambda obs: common.detect_hot_keys(obs, "object_id", int(threshold)))
    got = to_pandas(variability.transient_catalog(spark, scale_dir(folder)))
    want = duck_frame(duck(scale_dir(folder)), variability.TRANSIENT_CATALOG_SQL)
    assert_frames_match(got, want, ["object_id"])
