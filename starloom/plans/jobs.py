"""Train-then-score jobs and the training reports they produce.

Each job reads the observation and metadata tables of a folder, builds the
per-object feature table for its model family, trains with stratified folds,
scores every unlabelled object on all its rows, adds the unknown-class score
and writes one CSV row per object, id first.  Fitted models are saved with
their feature list (as the first stage of a saved pipeline), so scoring
always uses the training column order.

Feature tables used by many fits are checkpointed to the shared checkpoint
folder: that cuts the lineage of the feature shuffles and lets a lost
executor's part be reread instead of recomputed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import CLASS_CODES, CLASS_WEIGHTS, class_columns
from ..operators import prepare as prep
from ..operators import training as tr
from ..operators.aggregates import BASIC, BASIC_SAMPLING, ENGINEERED, ENGINEERED_SAMPLING, aggregate_by_spec, \
    join_metadata
from ..operators.boosting import BoostedFolds, BoostSetting, boosted_probabilities, train_boosted
from ..operators.forest_tuning import tune_forest
from ..operators.metrics import calibration_table, class_weight_map, fold_scores, weighted_log_loss
from ..operators.scoring import probability_columns, unknown_class_score
from ..operators.series import DEFAULT_SERIES_SPEC
from ..session import checkpoint_dir
from ..sources.sinks import new_run_dir, read_predictions, write_predictions, write_table
from .common import hot_objects, metadata, raw_obs, target_classes, valid_obs
from .series import engineered_features

PARALLELISM = 4
SEED = 1
ROWS_PER_TASK = 50_000  # objects that one task trains on


@dataclass
class TrainingTable:
    """A labelled per-object feature table ready for MLlib, and its columns."""

    data: DataFrame
    features: list[str]
    extra: dict = field(default_factory=dict)


# ---------------------------------------------------------------- feature tables


def basic_table(spark: SparkSession, data_dir: str, which: str, fmt: str = "parquet") -> DataFrame:
    obs = valid_obs(spark, data_dir, which, fmt)
    return join_metadata(aggregate_by_spec(obs, BASIC, hot=hot_objects(obs)), metadata(spark, data_dir, which, fmt))


def engineered_table(spark: SparkSession, data_dir: str, which: str, fmt: str = "parquet",
                     sampling: bool = False) -> DataFrame:
    """Engineered aggregates, flux ratios and the 34 series columns, with metadata."""
    obs = valid_obs(spark, data_dir, which, fmt)
    hot = hot_objects(obs)
    spec = ENGINEERED_SAMPLING if sampling else ENGINEERED
    feats = engineered_features(obs, DEFAULT_SERIES_SPEC, hot, agg_spec=spec)
    return join_metadata(feats, metadata(spark, data_dir, which, fmt))


def sampling_table(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    obs = valid_obs(spark, data_dir, which)
    return join_metadata(aggregate_by_spec(obs, BASIC_SAMPLING, hot=hot_objects(obs)),
                         metadata(spark, data_dir, which))


def scoring_rows(spark: SparkSession, data_dir: str, table: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Every distinct unlabelled object, with its features where it has valid rows."""
    ids = raw_obs(spark, data_dir, fmt=fmt).select("object_id").distinct()
    return ids.join(table, "object_id", "left")


def labelled(table: DataFrame, k: int, seed: int = SEED, weighted: bool = True) -> DataFrame:
    """Attach label index, class weight and stratified fold to labelled rows."""
    lab = table.filter(F.col("target").isNotNull())
    lab = tr.with_label(prep.encode_labels(lab))
    if weighted:
        weights = prep.class_weights(lab.select("object_id", "target")).select("object_id", F.col("weight"))
        lab = lab.join(weights, "object_id")
    folds = prep.stratified_folds(lab.select("object_id", "target"), k, seed).select("object_id", "fold")
    return lab.join(folds, "object_id")


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def zero_filled_training(table: DataFrame, k: int, excluded: Sequence[str] = prep.ID_AND_LABEL) -> TrainingTable:
    features = prep.feature_columns(table, excluded)
    filled = prep.impute_zero(table, features)
    data = tr.assemble(labelled(filled, k), features).select("object_id", "target", "fold", tr.LABEL, tr.WEIGHT,
                                                             tr.FEATURES, *features)
    data = _materialize(data)
    # a tree's statistics take the same room and time in every task, however few rows it has
    return TrainingTable(data.coalesce(1 + data.count() // ROWS_PER_TASK), features)


# ---------------------------------------------------------------- prediction output


def finish_predictions(spark: SparkSession, probs: DataFrame, model_name: str, score: float,
                       out_dir: str, codes: Sequence[int] = CLASS_CODES) -> DataFrame:
    """Class columns, unknown-class score over the whole table, CSV written
    with a header; the written file is read back as the result."""
    wide = _materialize(probability_columns(probs, codes=codes))
    final = unknown_class_score(wide, codes=codes).drop("q")
    path = write_predictions(final, out_dir, model_name, score)
    schema = T.StructType([T.StructField("object_id", T.LongType())] +
                          [T.StructField(c, T.DoubleType()) for c in class_columns(tuple(codes))] +
                          [T.StructField("class_99", T.DoubleType())])
    return read_predictions(spark, path, schema)


def pooled_score(oof: DataFrame, weights: Mapping[int, float] = CLASS_WEIGHTS) -> float:
    """Weighted log loss of all out-of-fold predictions (one number)."""
    return float(weighted_log_loss(oof, weights=weights).first()["loss"])


# ---------------------------------------------------------------- forests


def _forest_pipeline(features: Sequence[str], setting: tr.ForestSetting, seed: int = SEED) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=tr.FEATURES, handleInvalid="keep"),
                            tr.forest(setting, seed)])


def forest_job(spark: SparkSession, data_dir: str, table_fn: Callable, model_name: str,
               grid: Sequence[tr.ForestSetting] = tr.FOREST_GRID_FULL, k: int = tr.FOREST_FOLDS_FULL,
               out_dir: str | None = None, metric: Callable[[DataFrame], DataFrame] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Tune a class-weighted forest by pooled out-of-fold loss (or the caller's
    ``metric``), refit on all labelled objects, save it with its feature list, and score."""
    out = out_dir or new_run_dir(spark, model_name)
    train = zero_filled_training(table_fn(spark, data_dir, "train", fmt), k)
    if metric:
        results = _materialize(tr.grid_search(train.data, grid, range(1, k + 1), SEED, PARALLELISM, metric=metric))
    else:  # all settings are scored within one forest for each feature rule and fold
        results = tune_forest(train.data, grid, range(1, k + 1), f"{out}/folds", SEED,
                              weights=class_weight_map(target_classes(spark, data_dir)))
    write_table(results, f"{out}/cv_results.csv", fmt="csv")
    best = tr.best_setting(results).first()
    setting = tr.ForestSetting(int(best["n_trees"]), best["max_features"], int(best["max_depth"]))
    model = _forest_pipeline(train.features, setting).fit(train.data.drop(tr.FEATURES))
    save_model(spark, model, out, table_fn)
    probs = saved_forest_probabilities(spark, f"{out}/model", data_dir, table_fn, fmt)
    return finish_predictions(spark, probs, model_name, float(best["score"]), out)


def saved_forest_probabilities(spark: SparkSession, model_path: str, data_dir: str, table_fn: Callable = basic_table,
                               fmt: str = "parquet") -> DataFrame:
    """Class probabilities of every unlabelled object of a folder from a saved forest.

    ``table_fn`` builds the features that the forest was trained on; ``fmt`` is
    ``parquet`` or ``csv``.  The saved model names its features, so nothing is trained.
    """
    model = PipelineModel.load(model_path)
    rows = scoring_rows(spark, data_dir, table_fn(spark, data_dir, "test", fmt), fmt)
    return model.transform(prep.impute_zero(rows, model.stages[0].getInputCols())) \
        .select("object_id", vector_to_array(F.col("probability")).alias("probability"))


#: Feature tables by the name that a saved model carries.
FEATURE_TABLES = {"basic": basic_table, "engineered": engineered_table}


def save_model(spark: SparkSession, model: PipelineModel, folder: str, table_fn: Callable) -> None:
    """Save a fitted pipeline below ``folder`` with the name of its feature table, so that
    the folder is all that scoring needs. Other feature functions are saved without a name."""
    model.write().save(f"{folder}/model")
    for name, known in FEATURE_TABLES.items():
        if table_fn is known:
            spark.createDataFrame([(name,)], "feature_table string").write.json(f"{folder}/features")


def score_saved_model(spark: SparkSession, folder: str, data_dir: str, fmt: str = "csv") -> DataFrame:
    """Class probabilities and unknown-class score of every unlabelled object with a valid
    row, from the model and feature table saved in ``folder``. Nothing is fitted.

    ``data_dir`` holds test_observations and test_metadata, as CSV with headers by default.
    """
    table_fn = FEATURE_TABLES[spark.read.schema("feature_table string").json(f"{folder}/features").first()[0]]
    model = PipelineModel.load(f"{folder}/model")
    rows = prep.impute_zero(table_fn(spark, data_dir, "test", fmt), model.stages[0].getInputCols())
    probs = model.transform(rows).select("object_id", vector_to_array(F.col("probability")).alias("probability"))
    return unknown_class_score(_materialize(probability_columns(probs))).drop("q")


def forest_basic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned forest on basic flux statistics; predictions for every unlabelled object."""
    return forest_job(spark, data_dir, basic_table, "forest_basic")


def forest_engineered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned forest on engineered and series features; predictions per unlabelled object."""
    return forest_job(spark, data_dir, engineered_table, "forest_engineered")


FIXED_FOREST = tr.ForestSetting(100, "sqrt", 10)


def basic_training(spark: SparkSession, data_dir: str, k: int = 3) -> TrainingTable:
    return zero_filled_training(basic_table(spark, data_dir, "train"), k)


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled object predicted once by a forest fitted on the other folds."""
    train = basic_training(spark, data_dir)
    oof, _ = tr.out_of_fold(train.data, lambda: tr.forest(FIXED_FOREST, SEED), range(1, 4),
                            parallelism=PARALLELISM)
    return oof.select("object_id", F.col("fold").cast("int"), "target", "probability")


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and tenth of out-of-fold probability, the mean predicted
    probability against the observed share of that class, to check that the
    forest's probabilities are calibrated before the unknown-class score and
    the submission are built on them."""
    return calibration_table(out_of_fold_predictions(spark, data_dir))


def save_random_forest(spark: SparkSession, train: TrainingTable) -> str:
    """Fit a forest on all labelled objects and save it with its feature list; return its folder."""
    out = new_run_dir(spark, "random-forest")
    save_model(spark, _forest_pipeline(train.features, FIXED_FOREST).fit(train.data.drop(tr.FEATURES)), out, basic_table)
    return out


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest fitted on all labelled objects, saved with its feature list and
    reloaded; its class probabilities for the labelled objects."""
    train = basic_training(spark, data_dir)
    model = PipelineModel.load(f"{save_random_forest(spark, train)}/model")
    probs = model.transform(train.data.drop(tr.FEATURES)) \
        .select("object_id", vector_to_array(F.col("probability")).alias("probability"))
    return probability_columns(probs)


def predict_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled objects with a valid row scored by the fitted forest, with
    the unknown-class score."""
    train = basic_training(spark, data_dir)
    model = _forest_pipeline(train.features, FIXED_FOREST).fit(train.data.drop(tr.FEATURES))
    test = prep.impute_zero(basic_table(spark, data_dir, "test"), train.features)
    probs = model.transform(test).select("object_id", vector_to_array(F.col("probability")).alias("probability"))
    wide = _materialize(probability_columns(probs))
    return unknown_class_score(wide).drop("q")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and pooled out-of-fold loss of every setting of the small forest grid."""
    train = basic_training(spark, data_dir)
    return tr.grid_search(train.data, tr.FOREST_GRID_SMALL, range(1, 4), SEED, PARALLELISM)


def write_cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid-search table written as CSV with a header and read back."""
    path = f"{new_run_dir(spark, 'cv-results')}/cv_results.csv"
    write_table(grid_search(spark, data_dir), path, fmt="csv")
    schema = "n_trees int, max_features string, max_depth int, fold string, score double"
    return spark.read.schema(schema).option("header", True).csv(path)


def best_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid setting with the lowest pooled score."""
    return tr.best_setting(_materialize(grid_search(spark, data_dir)))


def custom_metric(spark: SparkSession, data_dir: str,
                  metric: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The grid search of :func:`grid_search` scored by a caller's metric, by default
    the classification error rate, instead of the weighted log loss."""
    train = basic_training(spark, data_dir)
    return tr.grid_search(train.data, tr.FOREST_GRID_SMALL, range(1, 4), SEED, PARALLELISM, metric=metric or error_rate)


def error_rate(oof: DataFrame) -> DataFrame:
    """Share of rows whose most probable class is not the label, per fold and pooled."""
    wrong = (F.array_position(oof["probability"], F.array_max(oof["probability"])) - 1
             != F.col(tr.LABEL).cast("int")).cast("double")
    per_fold = oof.groupBy("fold").agg(F.avg(wrong).alias("score"))
    pooled = oof.agg(F.avg(wrong).alias("score")).select(F.lit(None).cast("int").alias("fold"), "score")
    return per_fold.select(F.col("fold").cast("int"), "score").unionByName(pooled)


# ---------------------------------------------------------------- perceptrons


@dataclass
class PerceptronRun:
    oof: DataFrame
    models: list
    curves: list
    preprocess: PipelineModel
    features: list[str]


FIRST_ITERATIONS = 3


def perceptron_training(table: DataFrame, k: int, hidden: Sequence[int] = tr.MLP_HIDDEN_FULL,
                        max_iter: int = tr.MLP_MAX_ITER) -> PerceptronRun:
    """Mean-impute and scale with training constants, then one unweighted
    perceptron per stratified fold.

    Long training fits the training folds perfectly and the held-out ones badly, so
    the number of iterations doubles only while the held-out loss falls.
    """
    features = prep.feature_columns(table, prep.PERCEPTRON_EXCLUDED)
    # means, deviations and training each pass over the features, which are computed once
    lab = _materialize(labelled(table, k, weighted=False))
    preprocess = Pipeline(stages=[prep.MeanImputer(inputCols=features), prep.PopulationScaler(inputCols=features),
                                  VectorAssembler(inputCols=features, outputCol=tr.FEATURES)]).fit(lab)
    data = _materialize(preprocess.transform(lab).select("object_id", "target", "fold", tr.LABEL, tr.FEATURES))
    folds = list(range(1, k + 1))
    best, best_loss, iterations = None, math.inf, FIRST_ITERATIONS
    while True:
        count = min(iterations, max_iter)
        oof, models = tr.out_of_fold(
            data, lambda: tr.perceptron(len(features), hidden, count, seed=SEED), folds, parallelism=PARALLELISM)
        oof = _materialize(oof)
        loss = pooled_score(oof)
        if best is not None and not loss < best_loss:
            break
        best, best_loss, iterations = (oof, models), loss, 2 * iterations
        if count == max_iter:
            break
    oof, models = best
    return PerceptronRun(oof, models, tr.loss_curves(models, folds), preprocess, features)


def mlp_job(spark: SparkSession, data_dir: str, table_fn: Callable, model_name: str,
            k: int = tr.MLP_FOLDS_FULL) -> DataFrame:
    """Impute and scale with training constants, train one perceptron per
    stratified fold (20 by default), save constants, models, loss curves and
    the pooled out-of-fold score, and score every unlabelled object with the
    fold ensemble."""
    out = new_run_dir(spark, model_name)
    run = perceptron_training(table_fn(spark, data_dir, "train"), k)
    run.preprocess.write().save(f"{out}/preprocess")
    for i, m in enumerate(run.models, start=1):
        m.write().save(f"{out}/fold_{i}")
    _curves_frame(spark, run.curves).write.parquet(f"{out}/loss_curves")
    oof = _materialize(run.oof)
    score = pooled_score(oof)
    write_table(fold_scores(oof), f"{out}/oof_scores.csv", fmt="csv")
    test = scoring_rows(spark, data_dir, table_fn(spark, data_dir, "test"))
    scored = run.preprocess.transform(test)
    probs = tr.ensemble_probabilities(scored, run.models, ["object_id"])
    return finish_predictions(spark, probs, model_name, score, out)


def perceptron_basic_table(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    return sampling_table(spark, data_dir, which)


def perceptron_engineered_table(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    return engineered_table(spark, data_dir, which, sampling=True)


def mlp_basic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron fold ensemble on imputed, scaled basic and sampling statistics."""
    return mlp_job(spark, data_dir, perceptron_basic_table, "perceptron_basic")


def mlp_engineered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron fold ensemble on imputed, scaled engineered features."""
    return mlp_job(spark, data_dir, perceptron_engineered_table, "perceptron_engineered")


def _curves_frame(spark: SparkSession, curves: list) -> DataFrame:
    schema = "fold int, iteration int, loss double"
    return spark.createDataFrame(curves, schema)


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold probabilities of one perceptron per fold; models and loss
    curves are kept."""
    out = new_run_dir(spark, "train-mlp")
    run = perceptron_training(perceptron_basic_table(spark, data_dir, "train"), 3)
    for i, m in enumerate(run.models, start=1):
        m.write().save(f"{out}/fold_{i}")
    _curves_frame(spark, run.curves).write.parquet(f"{out}/loss_curves")
    return run.oof.select("object_id", F.col("fold").cast("int"), "target", "probability")


def write_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per fold and iteration, written and read back."""
    out = new_run_dir(spark, "loss-curves")
    run = perceptron_training(perceptron_basic_table(spark, data_dir, "train"), 3)
    _curves_frame(spark, run.curves).write.parquet(f"{out}/loss_curves")
    return spark.read.parquet(f"{out}/loss_curves")


# ---------------------------------------------------------------- boosting

BOOSTED_FOLDS = 10


@dataclass
class BoostedRun:
    oof: DataFrame
    model: BoostedFolds
    weights: dict[int, float]


def boosted_training(spark: SparkSession, data_dir: str, k: int, out: str,
                     setting: BoostSetting = BoostSetting()) -> BoostedRun:
    """One boosted model per stratified fold on engineered features. The models and the
    losses of every round are written below ``out``."""
    train = zero_filled_training(engineered_table(spark, data_dir, "train"), k)
    weights = class_weight_map(target_classes(spark, data_dir))
    model = train_boosted(train.data, train.features, range(1, k + 1), setting, SEED, weights)
    model.save(spark, f"{out}/fold_models")
    spark.createDataFrame(model.losses, "fold int, round int, train_loss double, valid_loss double, best boolean") \
        .write.parquet(f"{out}/fold_losses")
    oof = boosted_probabilities(train.data, model, ["object_id", "fold", "target"], held_out=True)
    return BoostedRun(_materialize(oof), model, weights)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled object's class probabilities from the boosted model that never saw it."""
    run = boosted_training(spark, data_dir, 3, new_run_dir(spark, "train-boosted"))
    return run.oof.select("object_id", F.col("fold").cast("int"), "target", "probability")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss of each fold's boosted model after every round, with the
    round that it keeps."""
    out = new_run_dir(spark, "early-stopping")
    boosted_training(spark, data_dir, 3, out)
    return spark.read.parquet(f"{out}/fold_losses")


def boosted_engineered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted fold ensemble over 10 stratified folds on engineered features;
    predictions per unlabelled object."""
    out = new_run_dir(spark, "boosted-engineered")
    run = boosted_training(spark, data_dir, BOOSTED_FOLDS, out)
    write_table(fold_scores(run.oof, weights=run.weights), f"{out}/oof_scores.csv", fmt="csv")
    test = scoring_rows(spark, data_dir, engineered_table(spark, data_dir, "test"))
    probs = boosted_probabilities(prep.impute_zero(test, run.model.features), run.model)
    return finish_predictions(spark, probs, "boosted_engineered", pooled_score(run.oof, run.weights), out)


# ---------------------------------------------------------------- scoring arriving data


def perceptron_scorer(spark: SparkSession, data_dir: str, k: int = 3):
    """Train the perceptron fold ensemble on the labelled tables and return a
    function that scores any set of observation rows: per-object features of
    those rows, unlabelled metadata, training imputation and scaling, and the
    equal-weight mean of the fold models."""
    run = perceptron_training(perceptron_basic_table(spark, data_dir, "train"), k)
    meta = metadata(spark, data_dir, "test")

    def score(rows: DataFrame) -> DataFrame:
        feats = aggregate_by_spec(rows, BASIC_SAMPLING, hot=hot_objects(rows))
        table = join_metadata(feats, meta)
        return tr.ensemble_probabilities(run.preprocess.transform(table), run.models, ["object_id"])

    return score
