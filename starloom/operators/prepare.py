"""Preparing per-object feature tables for learning.

Imputation and scaling are ``pyspark.ml`` estimators whose fitted constants
(one number per column) are saved with the model, so scoring reuses exactly
the training constants.  Folds, class weights, label encoding and training
batches are plain DataFrame expressions; the only orderings they need run
through :func:`sequence_positions`, never through a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CLASS_CODES
from .skew import POS, SIZE, sequence_positions

# Columns never used as features: the key, the label, and metadata the
# perceptron presets leave out.
ID_AND_LABEL = ("object_id", "target")
PERCEPTRON_EXCLUDED = ("object_id", "target", "distmod", "hostgal_specz", "decl", "gal_l", "gal_b", "ddf")


def feature_columns(df: DataFrame, excluded: Sequence[str] = ID_AND_LABEL) -> list[str]:
    """Numeric columns of ``df`` that are features, in table order."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [n for n, t in df.dtypes if n not in excluded and t in numeric]


def pack_features(df: DataFrame, features: Sequence[str], out: str = "features",
                  keep: Sequence[str] = ("object_id",)) -> DataFrame:
    """Pack the feature columns, in the saved order, into one array<double>;
    NULL elements stay NULL."""
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in features]).alias(out))


def impute_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL and NaN become 0 in the given columns; infinities are kept."""
    out = []
    chosen = set(columns)
    for name, dtype in df.dtypes:
        if name not in chosen:
            out.append(F.col(name))
        elif dtype in ("double", "float"):
            out.append(F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0)).cast(dtype).alias(name))
        else:
            out.append(F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name))
    return df.select(*out)


class _ColumnsParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", typeConverter=TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class MeanImputerModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL (and NaN) in each column by its saved training mean."""

    means = Param(Params._dummy(), "means", "training mean of each column", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, means: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = dict(zip(self.getInputCols(), self.getOrDefault(self.means)))
        return dataset.withColumns({
            c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(v))
            for c, v in fills.items()})


class MeanImputer(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the mean of each column over the training rows; a column with no
    value at all gets 0.  One aggregate row reaches the driver."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        cols = self.getInputCols()
        row = dataset.agg(*[F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))).alias(c)
                            for c in cols]).first()
        means = [float(row[c]) if row[c] is not None else 0.0 for c in cols]
        return MeanImputerModel(inputCols=cols, means=means)


class PopulationScalerModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / deviation with saved constants; a zero deviation divides by 1."""

    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "training population deviations",
                   typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, means: list[float] | None = None,
                 scales: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        mus, sds = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        return dataset.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                                    for c, m, s in zip(cols, mus, sds)})


class PopulationScaler(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Centres and scales with the population deviation (MLlib's
    ``StandardScaler`` uses the sample deviation and does not centre)."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m_{c}"] or 0.0) for c in cols]
        scales = [float(row[f"s_{c}"]) if row[f"s_{c}"] not in (None, 0.0) else 1.0 for c in cols]
        return PopulationScalerModel(inputCols=cols, means=means, scales=scales)


def class_index(target: Column, codes: Sequence[int] = CLASS_CODES) -> Column:
    """0-based position of the code in the ascending class list; an unknown
    code fails the query instead of being encoded."""
    pos = F.array_position(F.array(*[F.lit(c) for c in codes]), target)
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("unknown class label: "), target.cast("string"))).cast("int"))


def encode_labels(df: DataFrame, target: str = "target", codes: Sequence[int] = CLASS_CODES) -> DataFrame:
    """Label index and one-hot vector (as array<double>) in ascending code order."""
    idx = class_index(F.col(target), codes)
    onehot = F.transform(F.sequence(F.lit(0), F.lit(len(codes) - 1)),
                         lambda i: F.when(i == F.col("label_index"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return df.withColumn("label_index", idx).withColumn("onehot", onehot)


def class_weights(labels: DataFrame, target: str = "target", integer_division: bool = False) -> DataFrame:
    """Weight N / n_class for every labelled row.

    Class counts form a table with one row per class, joined back by
    broadcast: its size is bounded by the number of classes.
    """
    counts = labels.groupBy(target).agg(F.count(F.lit(1)).alias("_n_class"))
    total = labels.select(F.count(F.lit(1))).scalar()
    ratio = total.cast("double") / F.col("_n_class")
    weight = F.floor(ratio).cast("double") if integer_division else ratio
    table = counts.select(target, weight.alias("weight"))
    return labels.join(F.broadcast(table), target)


def stratified_folds(labels: DataFrame, k: int, seed: int, key: str = "object_id", target: str = "target",
                     fold_col: str = "fold") -> DataFrame:
    """Seeded, shuffled stratified folds 1..k.

    Within each class the objects are ranked by a seeded hash of the id (a
    shuffle that does not depend on row order or partitioning) and dealt
    round-robin, starting after the objects of the smaller class codes, so
    every class's fold sizes differ by at most one and the overall fold sizes
    stay balanced.  Ranking runs on the range-partitioned layout, so a large
    class is not numbered in one task.
    """
    shuffled = labels.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = sequence_positions(shuffled, [target], [F.col("_h").asc(), F.col(key).asc()])
    # Offsets per class: the number of objects in smaller class codes.  The
    # table has one row per class, so its window and broadcast stay tiny.
    sizes = labels.groupBy(target).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy(target).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(target, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    out = ranked.join(F.broadcast(offsets), target)
    fold = (F.pmod(F.col(POS) + F.col("_offset"), F.lit(k)) + 1).cast("int")
    return out.withColumn(fold_col, fold).drop("_h", POS, SIZE, "_offset")


def approximate_folds(labels: DataFrame, k: int, seed: int, key: str = "object_id",
                      fold_col: str = "fold") -> DataFrame:
    """Folds 1..k from a seeded hash of the id alone: no ordering, no shuffle;
    class proportions hold up to sampling noise."""
    return labels.withColumn(fold_col, (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(k)) + 1).cast("int"))


def fold_split(folded: DataFrame, k: int, key: str = "object_id", fold_col: str = "fold") -> DataFrame:
    """For each fold number 1..k, every object once: 'validation' in its own
    fold, 'train' otherwise.  Generated per row with ``explode``."""
    ks = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("k")
    rows = folded.select(key, fold_col, ks)
    role = F.when(F.col(fold_col) == F.col("k"), F.lit("validation")).otherwise(F.lit("train"))
    return rows.select(F.col("k").cast("int").alias("k"), key, role.alias("role"))


def training_batches(objects: DataFrame, epochs: Sequence[int], batch_size: int, seed: int,
                     key: str = "object_id") -> DataFrame:
    """Per epoch, a seeded shuffle of the objects cut into full batches.

    The order is a hash of (seed, epoch, id), numbered per epoch on the
    range-partitioned layout; the incomplete last batch is dropped.
    """
    ep = F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch")
    rows = objects.select(key, ep).withColumn("_h", F.xxhash64(F.lit(seed), F.col("epoch"), F.col(key)))
    ranked = sequence_positions(rows, ["epoch"], [F.col("_h").asc(), F.col(key).asc()])
    kept = ranked.filter(F.col(POS) < F.floor(F.col(SIZE) / batch_size) * batch_size)
    return kept.select(F.col("epoch").cast("int").alias("epoch"), key,
                       F.floor(F.col(POS) / batch_size).cast("int").alias("batch"))
