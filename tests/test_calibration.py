"""Calibration table: against a pandas brute force on hand-made rows, and
counting laws on the forest's out-of-fold probabilities."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from frames import assert_frames_match, scale_dir
from starloom.operators.metrics import calibration_table
from starloom.plans import jobs

CODES = [6, 15, 42]
SCHEMA = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])
# Made-up predictions.  Odd rows: probabilities exactly on bin edges (0.0,
# 0.1, 1.0), a missing class probability, a row without a label and a label
# outside the classes (counted as a miss for every class).
ROWS = [
    (1, 6, [1.0, 0.0, 0.0]),
    (2, 6, [0.7, 0.2, 0.1]),
    (3, 15, [0.1, 0.85, 0.05]),
    (4, 15, [0.35, 0.35, 0.3]),
    (5, 42, [0.05, 0.05, 0.9]),
    (6, 42, [0.2, None, 0.6]),
    (7, None, [0.3, 0.3, 0.4]),
    (8, 99, [0.5, 0.25, 0.25]),
    (9, 6, [0.72, 0.18, 0.1]),
]


def brute_force(rows, codes, bins=10) -> pd.DataFrame:
    out = []
    for _, target, probs in rows:
        if target is None:
            continue
        for code, p in zip(codes, probs):
            if p is None:
                continue
            out.append((code, min(int(math.floor(p * bins)), bins - 1), p, float(target == code)))
    df = pd.DataFrame(out, columns=["class_code", "bin", "p", "hit"])
    g = df.groupby(["class_code", "bin"]).agg(objects=("p", "size"), mean_predicted=("p", "mean"),
                                              observed_rate=("hit", "mean")).reset_index()
    g["lower"] = g["bin"] / bins
    g["upper"] = (g["bin"] + 1) / bins
    g["gap"] = g["observed_rate"] - g["mean_predicted"]
    return g[["class_code", "bin", "lower", "upper", "objects", "mean_predicted", "observed_rate", "gap"]]


@pytest.mark.parametrize("bins", [10, 4])
def test_calibration_table_brute_force(spark, bins):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = calibration_table(df, codes=CODES, bins=bins).toPandas()
    want = brute_force(ROWS, CODES, bins)
    assert_frames_match(got, want, ["class_code", "bin"], rel=1e-12, abs_=1e-12)
    # Ordered by class, then bin.
    assert list(zip(got.class_code, got.bin)) == sorted(zip(got.class_code, got.bin))


def test_calibration_table_edges(spark):
    got = calibration_table(spark.createDataFrame(ROWS, SCHEMA), codes=CODES).toPandas()
    by = got.set_index(["class_code", "bin"])
    # Probability 1.0 falls in the last bin, 0.1 in the second.
    assert by.loc[(6, 9), "objects"] == 1 and by.loc[(6, 9), "observed_rate"] == 1.0
    assert (6, 1) in by.index
    # Eight labelled rows (the unlabelled one is left out); the missing
    # probability is left out only for its class.
    assert got[got.class_code == 6].objects.sum() == 8
    assert got[got.class_code == 15].objects.sum() == 7


def test_calibration_report_laws(spark):
    folder = scale_dir("sf0.01")
    oof = jobs.out_of_fold_predictions(spark, folder).toPandas()
    rows = [(int(r.object_id), int(r.target), [float(x) for x in r.probability]) for r in oof.itertuples()]
    got = calibration_table(spark.createDataFrame(rows, SCHEMA)).toPandas()
    n = len(oof)
    # Every labelled object appears once per class.
    assert (got.groupby("class_code").objects.sum() == n).all()
    # Hits per class are the objects of that class.
    hits = (got.objects * got.observed_rate).groupby(got.class_code).sum().round().astype(int)
    counts = oof.target.value_counts()
    for code, h in hits.items():
        assert h == counts.get(code, 0)
    # Probabilities of an object sum to one, so the predicted mass is n.
    assert np.isclose((got.objects * got.mean_predicted).sum(), n)
    # Each bin's mean lies within the bin.
    assert ((got.mean_predicted >= got.lower - 1e-12) & (got.mean_predicted <= got.upper + 1e-12)).all()
    # The registered report is the same table.
    report = jobs.calibration_report(spark, folder).toPandas()
    assert list(report.columns) == list(got.columns)
    assert (report.groupby("class_code").objects.sum() == n).all()
