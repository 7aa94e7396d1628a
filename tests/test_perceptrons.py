"""Perceptron ensembles and the passes that training makes over its features, on made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from starloom.operators import training as tr
from starloom.plans import jobs


def counted(spark, column):
    """The column, and a counter of how often a row of it is computed."""
    seen = spark.sparkContext.accumulator(0)

    def look(value: float) -> float:
        seen.add(1)
        return value

    return F.udf(look, "double")(column), seen


def test_an_ensemble_is_the_mean_of_its_perceptrons(spark):
    rng = np.random.default_rng(5)
    rows = spark.createDataFrame([(i, float(i % 3), rng.normal(size=4).tolist()) for i in range(60)],
                                 "object_id long, label double, x array<double>").withColumn(tr.FEATURES, array_to_vector("x"))
    models = [tr.perceptron(4, (5, 3), 10, seed=s, n_classes=3).fit(rows) for s in (1, 2)]
    scored = tr.ensemble_probabilities(rows, models, ["object_id"])
    assert "ArrowEvalPython" in scored._jdf.queryExecution().toString()  # whole batches, not row by row
    got = {r.object_id: r.probability for r in scored.collect()}
    own = [{r[0]: r[1] for r in m.transform(rows).select("object_id", vector_to_array("probability")).collect()} for m in models]
    assert len(got) == 60
    for i, p in got.items():
        assert np.allclose(p, np.mean([o[i] for o in own], axis=0), rtol=1e-9, atol=1e-12)


def test_perceptron_features_are_computed_once(spark):
    value, seen = counted(spark, F.col("id").cast("double"))
    table = spark.range(40).select(F.col("id").alias("object_id"), value.alias("x"), (F.col("id") % 7).alias("y"),
                                   F.when(F.col("id") % 2 == 0, 6).otherwise(15).alias("target"))
    run = jobs.perceptron_training(table, 2, hidden=(3,), max_iter=2)
    assert run.oof.count() == 40 and seen.value == 40
