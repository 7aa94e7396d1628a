"""Forest tuning, selection and scoring on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import scale_dir
from starloom.operators import training
from starloom.plans import jobs

GRID = {(s.n_trees, s.max_features, s.max_depth) for s in training.FOREST_GRID_SMALL}


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


def constant_score(oof):
    """A made-up metric that ignores the predictions, so that the choice is known."""
    return oof.groupBy("fold").agg(F.lit(1.0).alias("score")).unionByName(
        oof.agg(F.lit(1.0).alias("score")).select(F.lit(None).cast("int").alias("fold"), "score"))


def test_custom_metric_scores_the_whole_grid(spark, folder):
    results = jobs.custom_metric(spark, folder)
    rows = results.collect()
    assert {(r.n_trees, r.max_features, r.max_depth) for r in rows} == GRID
    assert len(rows) == 4 * len(GRID) and {r.fold for r in rows} == {"1", "2", "3", "avg"}
    assert all(0 <= r.score <= 1 for r in rows)


def test_the_metric_decides_the_choice(spark, folder):
    train = jobs.basic_training(spark, folder)
    grid = [training.ForestSetting(2, "sqrt", 1), training.ForestSetting(1, "sqrt", 2)]
    flat = training.best_setting(training.grid_search(train.data, grid, [1, 2, 3], metric=constant_score)).first()
    assert (flat.n_trees, flat.score) == (1, 1.0)  # a tie goes to fewer trees


def test_predictions_cover_each_object_once(spark, folder):
    got = jobs.predict_probabilities(spark, folder).toPandas()
    assert got.object_id.is_unique and len(got)
    known = got.filter(like="class_").drop(columns="class_99")
    assert ((known.sum(axis=1) - 1).abs() < 1e-9).all()
    q = (1 - known).prod(axis=1)
    prior = (got.class_99 * q.mean() / q).dropna()
    assert prior.std() < 1e-9


def test_saved_forest_scores_csv_like_parquet(spark, folder, tmp_path):
    tiny = [training.ForestSetting(3, "sqrt", 3)]
    jobs.forest_job(spark, folder, jobs.basic_table, "tiny", tiny, k=2, out_dir=f"{tmp_path}/run")
    for name in ("test_observations", "test_metadata"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.option("header", True).csv(f"{tmp_path}/{name}.csv")
    scored = [jobs.saved_forest_probabilities(spark, f"{tmp_path}/run/model", str(d), fmt=fmt).collect()
              for d, fmt in ((folder, "parquet"), (tmp_path, "csv"))]
    parquet, csv = ({r.object_id: r.probability for r in rows} for rows in scored)
    assert parquet.keys() == csv.keys() and len(parquet)
    assert all(p == pytest.approx(csv[k]) for k, p in parquet.items())


def test_the_job_scores_every_setting_in_every_fold(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "write_table", lambda results, path, fmt: kept.append(results))
    kept, grid = [], [training.ForestSetting(n, rule, depth) for n in (2, 5) for rule in ("sqrt", "log2") for depth in (2, 3)]
    got = jobs.forest_job(spark, folder, jobs.basic_table, "tuned", grid, out_dir=str(tmp_path)).toPandas()
    folds = {str(r.fold) for r in jobs.zero_filled_training(jobs.basic_table(spark, folder, "train"), 30).data.select("fold").distinct().collect()}
    results = kept[0].toPandas()
    assert set(results.fold) == folds | {"avg"} and len(results) == len(grid) * (len(folds) + 1)
    best = results[results.fold == "avg"].score.min()
    assert list(tmp_path.glob(f"subm_tuned{round(best, 5)}*")) and got.object_id.is_unique
