"""Nearest objects on the sky against SQL and known angles."""

from __future__ import annotations

import pytest

from frames import assert_frames_match, duck, duck_frame, scale_dir, to_pandas
from starloom.operators.sky import nearest_on_sky
from starloom.plans import quality


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crossmatch_matches_sql(spark, folder):
    got = to_pandas(quality.sky_crossmatch(spark, scale_dir(folder)))
    want = duck_frame(duck(scale_dir(folder)), quality.SKY_CROSSMATCH_SQL)
    assert_frames_match(got, want, ["object_id"])


def test_known_angles_and_ties(spark):
    schema = "object_id long, ra double, decl double"
    objects = spark.createDataFrame([(1, 359.9, 0.0), (2, 10.0, 90.0), (3, 360.0, -45.0), (4, None, 1.0)], schema)
    # nine others lie equally far from the pole
    others = [(k, 40.0 * k, 80.0) for k in range(18, 9, -1)] + [(30, 0.1, 0.0), (31, 0.0, -45.0), (32, 5.0, None)]
    got = {r.object_id: (r.neighbour_id, round(r.separation, 9)) for r in
           nearest_on_sky(objects, spark.createDataFrame(others, schema)).collect()}
    assert got == {1: (30, 0.2), 2: (10, 10.0), 3: (31, 0.0)}
    assert nearest_on_sky(objects, objects.limit(0)).count() == 0
