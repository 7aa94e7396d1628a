"""Reports on models and similar objects against plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from frames import scale_dir
from starloom.operators.metrics import weighted_log_loss
from starloom.operators.similar import _nearest, nearest_examples
from starloom.plans import jobs, prepare
from starloom.sources.schemas import OBSERVATIONS
from starloom.sources.tables import read_table

SF = scale_dir("sf0.01")


@pytest.mark.parametrize("block", [100_000, 40])
def test_nearest_examples_match_all_distances(spark, block):
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 5, (70, 3)) / 4, rng.integers(0, 5, (150, 3)) / 4  # with ties
    rows = spark.createDataFrame([(k, *v) for k, v in enumerate(x.tolist())], "object_id long, a double, b double, c double")
    examples = spark.createDataFrame([(1000 - k, *v) for k, v in enumerate(y.tolist())], rows.schema)
    got = sorted(map(tuple, nearest_examples(rows, examples, ["a", "b", "c"], 10, block=block).collect()))
    want = []
    for k in range(len(x)):
        near = sorted((float(np.sqrt(np.square(x[k] - v).sum())), 1000 - j) for j, v in enumerate(y))[:10]
        want += [(k, rank, neighbour, distance) for rank, (distance, neighbour) in enumerate(near, 1)]
    assert got == want
    assert nearest_examples(rows, examples.limit(3), ["a"], 10).count() == 210
    assert nearest_examples(rows, examples.limit(0), ["a"]).count() == 0


def test_nearest_of_many_examples_with_ties_and_infinite_features():
    rng = np.random.default_rng(4)
    y = rng.integers(-4, 5, (4000, 3)).astype(float)
    x = np.vstack([rng.integers(-4, 5, (20, 3)), [[np.inf, 1, 1]]])
    with np.errstate(invalid="ignore"):
        row, example, distance = _nearest(x, np.arange(4000), y, 10)
    for k in range(20):
        exact = np.sqrt(np.square(x[k] - y).sum(axis=1))
        order = np.lexsort((np.arange(4000), exact))[:10]
        own = np.lexsort((example[row == k], distance[row == k]))[:10]
        assert (example[row == k][own] == order).all() and (distance[row == k][own] == exact[order]).all()
        assert (row == k).sum() < 400  # few are measured exactly
    assert example[row == 20].tolist() == np.flatnonzero(y[:, 0] < 0).tolist() and np.isinf(distance[row == 20]).all()


def test_labelled_features_are_aggregated_once(spark, tmp_path):
    rows = [(o, 59580.0 + k, k % 6, None if o == 3 else float(o * k), 1.0 + k, k % 2) for o in range(1, 9) for k in range(o)]
    rows += rows[:5] + [(9, None, 1, 1.0, 1.0, 1), (9, 59580.0, 1, float("nan"), None, 0)]  # repeated, invalid and empty rows
    for which in ("train", "test"):
        spark.createDataFrame(rows, OBSERVATIONS).write.parquet(f"{tmp_path}/{which}_observations.parquet")
    found = prepare.standardized_features(spark, str(tmp_path))
    assert " Relation [" not in found[0]._jdf.queryExecution().optimizedPlan().toString()
    raw = prepare.sampling_features(spark, str(tmp_path), "train").toPandas().set_index("object_id").sort_index().astype(float)
    filled = raw.fillna(raw.mean())
    want = (filled - filled.mean()) / filled.std(ddof=0).replace(0, 1)
    for got in found:
        got = got.toPandas().set_index("object_id").sort_index()
        assert len(got) == 9 and np.allclose(got[want.columns], want)


def test_saved_model_scores_csv_files_by_column_name(spark, tmp_path):
    train = jobs.basic_training(spark, SF)
    folder = jobs.save_random_forest(spark, train)
    for name in ("test_observations", "test_metadata"):
        table = read_table(spark, SF, name)
        table.select(*reversed(table.columns)).repartition(3).write.option("header", True).csv(f"{tmp_path}/{name}.csv")
        stored = read_table(spark, str(tmp_path), name, "csv")
        assert stored.schema.simpleString() == table.schema.simpleString() and stored.exceptAll(table).count() == 0
    got = jobs.score_saved_model(spark, folder, str(tmp_path)).toPandas().set_index("object_id").sort_index()
    want = jobs.score_saved_model(spark, folder, SF, "parquet").toPandas().set_index("object_id").sort_index()
    assert got.index.is_unique and np.allclose(got.to_numpy(), want.to_numpy())
    assert np.allclose(got.drop(columns="class_99").sum(axis=1), 1)
