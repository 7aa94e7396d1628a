"""Model training on per-object feature tables with MLlib.

* :func:`out_of_fold` fits one model per fold on the other folds and predicts
  the held-out fold, so each object is predicted exactly once.
* :func:`grid_search` scores each forest setting by per-fold and pooled
  out-of-fold weighted log loss (the pooled score is computed from pooled
  predictions, not by averaging fold scores).
* :func:`perceptron` and :func:`loss_curves` give fold perceptrons and their
  objective history per iteration.

Fits are independent Spark jobs, so they are submitted from a small pool of
driver threads and overlap on the cluster, as ``CrossValidator`` does.
Labels carry nominal metadata with the full class count, so every model
emits one probability per class even when a fold lacks some classes.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import (MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CLASS_CODES, CLASS_WEIGHTS
from .metrics import fold_scores

LABEL = "label"
FEATURES = "features"
WEIGHT = "weight"


def with_label(df: DataFrame, index_col: str = "label_index", n_classes: int = len(CLASS_CODES)) -> DataFrame:
    """Add a double label column whose metadata declares all classes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": LABEL}}
    return df.withColumn(LABEL, F.col(index_col).cast("double").alias(LABEL, metadata=meta))


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pack the feature columns, in the saved order, into an MLlib vector."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="keep").transform(df)


def run_parallel(fn: Callable, items: Sequence, parallelism: int) -> list:
    """Run independent fits from driver threads; results keep item order."""
    if parallelism <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def _probabilities(model, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    return model.transform(rows).select(*keep, vector_to_array(F.col("probability")).alias("probability"))


def out_of_fold(data: DataFrame, make_estimator: Callable[[], object], folds: Sequence[int],
                key: str = "object_id", fold_col: str = "fold", target: str = "target",
                parallelism: int = 4) -> tuple[DataFrame, list]:
    """(object_id, fold, target, probability) for every row, each predicted by
    the model fitted without its fold; also the fold models in fold order."""
    def fit(k: int):
        return make_estimator().fit(data.filter(F.col(fold_col) != k))

    models = run_parallel(fit, list(folds), parallelism)
    parts = [_probabilities(m, data.filter(F.col(fold_col) == k), [key, fold_col, target])
             for k, m in zip(folds, models)]
    return reduce(DataFrame.unionByName, parts), models


@dataclass(frozen=True)
class ForestSetting:
    n_trees: int
    max_features: str
    max_depth: int


# The full tuning grid: 80..300 trees in steps of 10, sqrt or log2
# features per split, depth 8..12 (230 settings), over 30 folds.
FOREST_GRID_FULL = tuple(ForestSetting(n, f, d) for n in range(80, 301, 10) for f in ("sqrt", "log2")
                         for d in range(8, 13))
FOREST_FOLDS_FULL = 30
# A small grid with the same shape: 80 or 90 trees, sqrt or log2, depth 8 or 9.
FOREST_GRID_SMALL = tuple(ForestSetting(n, f, d) for n in (80, 90) for f in ("sqrt", "log2") for d in (8, 9))


def forest(setting: ForestSetting, seed: int = 1) -> RandomForestClassifier:
    """Class-weighted entropy forest."""
    return RandomForestClassifier(
        featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, numTrees=setting.n_trees,
        maxDepth=setting.max_depth, featureSubsetStrategy=setting.max_features, impurity="entropy",
        seed=seed)


def grid_search(data: DataFrame, grid: Sequence[ForestSetting], folds: Sequence[int], seed: int = 1,
                parallelism: int = 4, codes: Sequence[int] = CLASS_CODES,
                weights=CLASS_WEIGHTS, metric: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per setting and fold ('1'..'k') plus a pooled 'avg' row.

    ``metric`` maps out-of-fold rows (fold, target, label, probability) to
    (fold, score), lower is better, with a NULL fold for the pooled row; by default
    the score is the weighted log loss.

    Every (setting, fold) fit is independent, so all of them go through one
    thread pool.  Scores are computed by Spark from the out-of-fold rows.
    """
    pairs = list(itertools.product(range(len(grid)), list(folds)))

    def fit(pair):
        i, k = pair
        return forest(grid[i], seed).fit(data.filter(F.col("fold") != k))

    models = run_parallel(fit, pairs, parallelism)
    per_setting: dict[int, list[DataFrame]] = {}
    for (i, k), m in zip(pairs, models):
        per_setting.setdefault(i, []).append(
            _probabilities(m, data.filter(F.col("fold") == k), ["object_id", "fold", "target", LABEL]))
    tables = []
    for i, parts in per_setting.items():
        s = grid[i]
        oof = reduce(DataFrame.unionByName, parts)
        scores = metric(oof) if metric else fold_scores(oof, codes=codes, weights=weights)
        tables.append(scores.select(
            F.lit(s.n_trees).cast("int").alias("n_trees"), F.lit(s.max_features).alias("max_features"),
            F.lit(s.max_depth).cast("int").alias("max_depth"),
            F.coalesce(F.col("fold").cast("string"), F.lit("avg")).alias("fold"), F.col("score")))
    return reduce(DataFrame.unionByName, tables)


def best_setting(results: DataFrame) -> DataFrame:
    """The setting with the lowest pooled score; ties go to fewer trees, then
    lower depth, then max_features in text order.  A top-1 report."""
    return (results.filter(F.col("fold") == "avg")
            .orderBy("score", "n_trees", "max_depth", "max_features").limit(1)
            .select("n_trees", "max_features", "max_depth", "score"))


# Full perceptron settings: hidden layers 256, 128, 64, 32 with
# at most 600 iterations and tolerance 1e-8, over 20 folds.
MLP_HIDDEN_FULL = (256, 128, 64, 32)
MLP_FOLDS_FULL = 20
MLP_MAX_ITER = 600
MLP_TOL = 1e-8


def perceptron(n_features: int, hidden: Sequence[int], max_iter: int = MLP_MAX_ITER, tol: float = MLP_TOL,
               seed: int = 1, n_classes: int = len(CLASS_CODES)) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        featuresCol=FEATURES, labelCol=LABEL, layers=[n_features, *hidden, n_classes], maxIter=max_iter,
        tol=tol, seed=seed, solver="l-bfgs")


def _summary(model):
    s = model.summary
    return s() if callable(s) else s


def loss_curves(models: Sequence, folds: Sequence[int]) -> list[tuple[int, int, float]]:
    """(fold, iteration, loss after it) from each model's objective history, which
    begins with the loss before training."""
    rows = []
    for k, m in zip(folds, models):
        for i, loss in enumerate(_summary(m).objectiveHistory[1:], start=1):
            rows.append((int(k), i, float(loss)))
    return rows


def ensemble_by_union(rows: DataFrame, models: Sequence, key: str, scorer: Callable | None = None,
                      n_classes: int = len(CLASS_CODES)) -> DataFrame:
    """Equal-weight mean of several models' probability arrays, each model
    scoring the rows in its own projection.

    The per-model rows are unioned and averaged per key in one hash
    aggregate with partial aggregation, so a large ensemble never builds one
    projection too large to compile.  ``rows`` should be materialized by the
    caller: every model reads it.
    """
    def one(i, m):
        if scorer is not None:
            scored = scorer(m, rows, "_p")
        else:
            scored = m.setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred") \
                .transform(rows).withColumn("_p", vector_to_array(F.col("_prob")))
        return scored.select(key, *[F.col("_p")[c].alias(f"_c{c}") for c in range(n_classes)])

    stacked = reduce(DataFrame.unionByName, [one(i, m) for i, m in enumerate(models)])
    means = stacked.groupBy(key).agg(*[F.avg(f"_c{c}").alias(f"_c{c}") for c in range(n_classes)])
    return means.select(key, F.array(*[F.col(f"_c{c}") for c in range(n_classes)]).alias("probability"))


def perceptron_layers(model: MultilayerPerceptronClassificationModel) -> list[tuple[np.ndarray, np.ndarray]]:
    """The (inputs x outputs) weights and the offsets of each layer."""
    sizes, flat, at, layers = model.getLayers(), model.weights.toArray(), 0, []
    for n_in, n_out in zip(sizes, sizes[1:]):
        end = at + n_in * n_out
        layers.append((flat[at:end].reshape(n_in, n_out), flat[end:end + n_out]))
        at = end + n_out
    return layers


def _layer_probabilities(x: np.ndarray, layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Class probabilities of many rows: sigmoid layers, then a softmax."""
    for weights, offsets in layers[:-1]:
        x = 0.5 * (1.0 + np.tanh(0.5 * (x @ weights + offsets)))  # the sigmoid, without overflow
    raw = x @ layers[-1][0] + layers[-1][1]
    shares = np.exp(raw - raw.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def _perceptron_mean(rows: DataFrame, models: Sequence, keep: Sequence[str]) -> DataFrame:
    """Mean probabilities of perceptrons, each applied to a batch of rows as matrix products."""
    shared = rows.sparkSession.sparkContext.broadcast([perceptron_layers(m) for m in models])

    @F.pandas_udf("array<double>")
    def mean(features: pd.Series) -> pd.Series:
        if features.empty:
            return features
        x = np.stack(features.to_numpy())
        return pd.Series(list(sum(_layer_probabilities(x, layers) for layers in shared.value) / len(shared.value)))

    return rows.select(*keep, mean(vector_to_array(F.col(FEATURES))).alias("probability"))


def ensemble_probabilities(rows: DataFrame, models: Sequence, keep: Sequence[str],
                           scorer: Callable | None = None) -> DataFrame:
    """Equal-weight mean of several models' probability arrays, without a shuffle.

    Perceptrons score batches of rows; other models' transforms are chained on the same rows.
    """
    if scorer is None and all(isinstance(m, MultilayerPerceptronClassificationModel) for m in models):
        return _perceptron_mean(rows, models, keep)
    out = rows
    cols = []
    for i, m in enumerate(models):
        if scorer is not None:
            out = scorer(m, out, f"_ens{i}")
        else:
            out = m.setProbabilityCol(f"_prob{i}").setRawPredictionCol(f"_raw{i}").setPredictionCol(f"_pred{i}") \
                .transform(out)
            out = out.withColumn(f"_ens{i}", vector_to_array(F.col(f"_prob{i}"))) \
                .drop(f"_prob{i}", f"_raw{i}", f"_pred{i}")
        cols.append(f"_ens{i}")
    summed = F.col(cols[0])
    for c in cols[1:]:
        summed = F.zip_with(summed, F.col(c), lambda a, b: a + b)
    return out.select(*keep, F.transform(summed, lambda x: x / F.lit(float(len(cols)))).alias("probability"))
