"""Cleaned light curves and colours against SQL and hand-made rows."""

from __future__ import annotations

import pytest

from frames import assert_frames_match, duck, duck_frame, scale_dir, to_pandas
from starloom.operators.nearby import cleaned, colours
from starloom.plans import curves

SCHEMA = "object_id long, mjd double, passband int, flux double, flux_err double, detected int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["clean_light_curves", "colour_curves"])
def test_curves_match_sql(spark, folder, name):
    got = to_pandas(getattr(curves, name)(spark, scale_dir(folder)))
    want = duck_frame(duck(scale_dir(folder)), getattr(curves, f"{name.upper()}_SQL"))
    assert len(got)
    assert_frames_match(got, want)


def test_spikes(spark):
    def curve(o, *points):
        return [(o, 59600.0 + t, 1, f, 1.0, 1) for t, f in points]

    rows = curve(1, (0, 1.0), (5, -30.0), (15, 1.2), (20, 1.4), (20, 25.0))  # 25 supports 30
    rows += curve(2, (0, 1.0), (5, 30.0), (20, 1.2)) + curve(3, (0, 1.0), (1, 30.0), (1.5, 1.0), (2, 30.0), (3, 1.0))
    rows += curve(4, (0, 1.0), (15, 21.0), (30, 1.0), (30, None), (29, 0.5)) + curve(5, (0, 0.0), (1, 0.0), (2, 0.0), (3, 0.0))
    once = cleaned(spark.createDataFrame(rows + rows[:7], SCHEMA))
    assert once.count() == len(rows)
    found = {(r.object_id, r.flux) for r in once.where("spike").collect()}
    assert found == {(4, 21.0)}
    assert sorted(map(str, cleaned(once.drop("spike")).collect())) == sorted(map(str, once.collect()))


def test_colours(spark):
    rows = [(1, 59600.0, 0, 100.0), (1, 59600.0, 0, 50.0), (1, 59597.0, 1, 10.0), (1, 59603.0, 1, 1.0),  # a tie goes to the earlier one
            (1, 59608.0, 2, 10.0), (1, 59590.0, 3, 1.0), (2, 59600.0, 4, 10.0), (2, 59605.5, 5, 1.0)]
    rows = spark.createDataFrame([(o, t, b, f, 1.0, 1) for o, t, b, f in rows], SCHEMA)
    got = sorted((r.object_id, r.band, r.mjd, r.gap_days, round(r.colour, 9)) for r in colours(rows).collect())
    assert got == [(1, 0, 59600.0, -3.0, -2.5), (1, 1, 59603.0, 5.0, 2.5)]
