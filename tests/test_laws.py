"""Laws of the non-SQL operators: folds, batches, fitted constants, staging,
prediction files, models and streaming."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from frames import scale_dir
from starloom.config import class_columns
from starloom.operators import prepare
from starloom.operators import training as tr
from starloom.plans import common, jobs
from starloom.plans import prepare as prep_plans
from starloom.sources.sinks import StagingTable, read_predictions, write_predictions
from starloom.sources.tables import read_table
from starloom.streaming import incremental

SF = "sf0.01"


def test_stratified_folds_are_balanced_and_seeded(spark):
    folder = scale_dir("sf0.1")
    a = prep_plans.stratified_folds(spark, folder).toPandas()
    sizes = a.groupby(["target", "fold"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert a.object_id.is_unique and set(a.fold) <= set(range(1, 6))
    # Same seed, different row order and partitioning: same folds.
    labels = read_table(spark, folder, "train_metadata").select("object_id", "target")
    b = prepare.stratified_folds(labels.repartition(7).orderBy(F.desc("object_id")), 5, 1).toPandas()
    merged = a.merge(b, on="object_id")
    assert (merged.fold_x == merged.fold_y).all()
    c = prepare.stratified_folds(labels, 5, 2).toPandas().merge(a, on="object_id")
    assert (c.fold_x != c.fold_y).any()


def test_approximate_folds_within_bounds(spark):
    a = prep_plans.approximate_folds(spark, scale_dir("sf0.1")).toPandas()
    n, k = len(a), 5
    counts = a.groupby("fold").size()
    assert ((counts - n / k).abs() <= 4 * (n / k) ** 0.5 + 1).all()


def test_training_batches_laws(spark):
    a = prep_plans.training_batches(spark, scale_dir("sf0.1")).toPandas()
    n = read_table(spark, scale_dir("sf0.1"), "train_metadata").count()
    assert (a.groupby(["epoch", "batch"]).size() == 32).all()
    assert (a.groupby("epoch").object_id.nunique() == (n // 32) * 32).all()
    b = prep_plans.training_batches(spark, scale_dir("sf0.1")).toPandas()
    key = ["epoch", "object_id"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    e0 = a[a.epoch == 0].set_index("object_id").batch
    e1 = a[a.epoch == 1].set_index("object_id").batch
    common_ids = e0.index.intersection(e1.index)
    assert (e0[common_ids] != e1[common_ids]).any()


def test_fitted_constants_round_trip(spark, tmp_path):
    train = prep_plans.sampling_features(spark, scale_dir(SF), "train")
    cols = prep_plans.SAMPLING_COLUMNS
    imputer = prepare.MeanImputer(inputCols=cols).fit(train)
    path = str(tmp_path / "imputer")
    imputer.write().save(path)
    again = prepare.MeanImputerModel.load(path)
    assert again.getOrDefault(again.means) == imputer.getOrDefault(imputer.means)
    scaled = prepare.PopulationScaler(inputCols=cols).fit(imputer.transform(train)).transform(imputer.transform(train))
    row = scaled.agg(*[F.avg(c).alias(c) for c in cols]).first()
    assert all(abs(row[c]) < 1e-9 for c in cols)


def test_staging_is_idempotent_by_batch(spark, tmp_path):
    stage = StagingTable(spark, str(tmp_path / "stage"))
    rows = spark.range(10).select(F.col("id").alias("object_id"), (F.col("id") * 0.5).alias("x"))
    stage.append(rows.filter("object_id < 5"), 0)
    stage.append(rows.filter("object_id >= 5"), 1)
    stage.append(rows.filter("object_id >= 5"), 1)
    back = stage.read().toPandas()
    assert sorted(back.object_id) == list(range(10))
    assert {r[0] for r in stage.read().select("batch").distinct().collect()} == {0, 1}


def test_prediction_file_round_trip_and_overwrite(spark, tmp_path):
    names = class_columns()
    df = spark.range(5).select(F.col("id").alias("object_id"),
                               *[(F.lit(1.0) / F.lit(len(names))).alias(c) for c in names],
                               F.lit(0.14).alias("class_99"))
    out = str(tmp_path)
    write_predictions(df, out, "model", 1.234567891)
    path = write_predictions(df, out, "model", 1.234567891)
    assert os.path.basename(path) == "subm_model1.23457.csv"
    schema = ", ".join(["object_id long", *[f"{c} double" for c in names], "class_99 double"])
    back = read_predictions(spark, path, schema).orderBy("object_id").collect()
    assert [r.object_id for r in back] == list(range(5))


def test_out_of_fold_forest_laws(spark):
    oof = jobs.out_of_fold_predictions(spark, scale_dir(SF)).toPandas()
    labelled = common.metadata(spark, scale_dir(SF), "train").count()
    assert oof.object_id.is_unique and len(oof) <= labelled
    assert all(abs(sum(p) - 1) < 1e-9 and min(p) >= 0 for p in oof.probability)
    assert len(oof.probability.iloc[0]) == 14


def test_saved_forest_scores_the_same(spark, tmp_path):
    train = jobs.basic_training(spark, scale_dir(SF))
    model = jobs._forest_pipeline(train.features, jobs.FIXED_FOREST).fit(train.data.drop("features"))
    path = str(tmp_path / "forest")
    model.write().save(path)
    rows = train.data.drop("features")
    a = model.transform(rows).select("object_id", "probability").orderBy("object_id").collect()
    b = PipelineModel.load(path).transform(rows).select("object_id", "probability").orderBy("object_id").collect()
    assert [r.probability.toArray().tolist() for r in a] == [r.probability.toArray().tolist() for r in b]


def test_forest_beats_chance_on_held_out_objects(spark):
    """Held-out accuracy of the out-of-fold forest on 400 labelled objects is
    well above the majority-class rate."""
    oof = jobs.out_of_fold_predictions(spark, scale_dir("sf0.1")).toPandas()
    codes = (6, 15, 16, 42, 52, 53, 62, 64, 65, 67, 88, 90, 92, 95)
    predicted = oof.probability.map(lambda p: codes[max(range(len(p)), key=p.__getitem__)])
    accuracy = (predicted == oof.target).mean()
    majority = oof.target.value_counts(normalize=True).max()
    assert accuracy > majority + 0.05, (accuracy, majority)


def test_whole_series_stream_equals_batch_scoring(spark):
    folder = scale_dir(SF)
    scorer = jobs.perceptron_scorer(spark, folder)
    work = tempfile.mkdtemp(prefix="starloom-stream-")
    landing = f"{work}/landing"
    obs = read_table(spark, folder, "test_observations")
    # Files arrive split by a hash of the row, so every object spans files.
    parts = obs.withColumn("_f", F.pmod(F.xxhash64("object_id", "mjd", "flux"), F.lit(3)))
    for f in range(3):
        parts.filter(F.col("_f") == f).drop("_f").coalesce(1).write.parquet(f"{landing}/f{f}")
        incremental.run_whole_series_scoring(spark, f"{landing}/*/*.parquet", scorer, f"{work}/history",
                                             f"{work}/staging", f"{work}/checkpoint")
    streamed = incremental.latest_scores(spark, f"{work}/staging").toPandas().set_index("object_id").sort_index()
    from starloom.operators.scoring import probability_columns, unknown_class_score
    batch = unknown_class_score(probability_columns(scorer(common.valid_obs(spark, folder)))).drop("q") \
        .toPandas().set_index("object_id").sort_index()
    assert list(streamed.index) == list(batch.index)
    assert (streamed - batch[streamed.columns]).abs().max().max() < 1e-9


def test_incremental_stream_resumes_without_repeats(spark):
    folder = scale_dir(SF)
    scorer = jobs.perceptron_scorer(spark, folder)
    work = tempfile.mkdtemp(prefix="starloom-stream-")
    obs = read_table(spark, folder, "test_observations")
    parts = obs.withColumn("_f", F.pmod(F.col("object_id"), F.lit(2)))
    for f in range(2):
        parts.filter(F.col("_f") == f).drop("_f").coalesce(1).write.parquet(f"{work}/landing/f{f}")
        incremental.run_incremental_scoring(spark, f"{work}/landing/*/*.parquet", scorer, f"{work}/staging",
                                            f"{work}/checkpoint")
    stage = StagingTable(spark, f"{work}/staging")
    assert {r[0] for r in stage.read().select("batch").distinct().collect()} == {0, 1}
    merged = incremental.merged_scores(spark, f"{work}/staging").toPandas()
    valid_ids = common.valid_obs(spark, folder).select("object_id").distinct().count()
    assert merged.object_id.is_unique and len(merged) == valid_ids
    sums = merged[class_columns()].sum(axis=1)
    assert ((sums - 1).abs() < 1e-9).all()


@pytest.mark.parametrize("name", ["write_loss_curves"])
def test_loss_curves_are_consecutive(spark, name):
    curves = getattr(jobs, name)(spark, scale_dir(SF)).toPandas()
    for _, g in curves.groupby("fold"):
        assert list(g.sort_values("iteration").iteration) == list(range(1, len(g) + 1))
        assert (g.loss > 0).all()


def test_ensemble_by_union_equals_chained_ensemble(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors
    # Made-up points in three classes.
    rows = [(i, float(i % 3), Vectors.dense([float(i % 3) + 0.1 * (i % 7), float(i % 5)])) for i in range(60)]
    df = spark.createDataFrame(rows, ["object_id", "label", "features"])
    models = [LogisticRegression(maxIter=20, regParam=r).fit(df) for r in (0.01, 0.1, 1.0)]
    chained = {r.object_id: r.probability for r in tr.ensemble_probabilities(df, models, ["object_id"]).collect()}
    unioned = {r.object_id: r.probability for r in
               tr.ensemble_by_union(df, models, "object_id", n_classes=3).collect()}
    assert set(chained) == set(unioned) == set(range(60))
    for k in chained:
        assert all(abs(a - b) < 1e-12 for a, b in zip(chained[k], unioned[k]))
