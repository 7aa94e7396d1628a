"""Groups too large for one task: medians and joins equal the plain ones, also with
many equal values and where every group counts as large."""

from __future__ import annotations

from statistics import median

import pytest

from starloom.operators.skew import HotKeys, attach_per_key, exact_medians

ROWS = ([(1, 0, float(k % 3)) for k in range(600)] + [(1, 1, 2.0)] * 7 + [(2, 0, None)] * 3
        + [(2, 1, v) for v in (1.0, 1.0, 4.0, 9.0)] + [(3, 0, -5.0)])


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "object_id long, passband int, value double")


@pytest.mark.parametrize("hot", [HotKeys("object_id", (1,)), HotKeys("object_id", everything=True)],
                         ids=["one", "everything"])
def test_medians_of_tied_values(rows, hot):
    got = {(r.object_id, r.passband): r.value_median
           for r in exact_medians(rows, ["object_id", "passband"], ["value"], hot).collect()}
    groups = {}
    for i, b, v in ROWS:
        groups.setdefault((i, b), []).extend([] if v is None else [v])
    assert got == {k: median(v) if v else None for k, v in groups.items()}


def test_salted_join_keeps_every_row(spark, rows):
    per_key = spark.createDataFrame([(1, "a"), (2, "b")], "object_id long, name string")
    everything = HotKeys("object_id", everything=True)
    for how in ("inner", "left"):
        got = attach_per_key(rows, per_key, "object_id", everything, how)
        want = rows.join(per_key, "object_id", how)
        assert got.columns == want.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
