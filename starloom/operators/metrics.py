"""Class-weighted multiclass log loss, overall, per fold and pooled.

loss = -sum_c w_c * L_c / sum_c w_c, where L_c is the mean over objects of
true class c of ln(clip(p_true)), and only classes present count.  Rows are
not renormalised.  The per-class means are one aggregation; the weighted sum
runs over one row per class.

:func:`calibration_table` checks the probabilities themselves: per class and
probability bin, the mean predicted probability against the observed share
of objects of that class.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CLASS_CODES, CLASS_WEIGHTS, LOG_LOSS_EPS


def _weight_of(target: Column, weights: Mapping[int, float]) -> Column:
    pairs = []
    for code, w in sorted(weights.items()):
        pairs += [F.lit(int(code)), F.lit(float(w))]
    return F.element_at(F.create_map(*pairs), target)


def true_class_log(prob: Column, target: Column, codes: Sequence[int] = CLASS_CODES,
                   eps: float = LOG_LOSS_EPS) -> Column:
    """ln of the clipped probability of the true class.  Unknown labels and
    missing probabilities fail the query rather than being scored."""
    pos = F.array_position(F.array(*[F.lit(c) for c in codes]), target)
    p = F.when(pos > 0, F.element_at(prob, pos.cast("int"))).otherwise(
        F.raise_error(F.concat(F.lit("unknown class label: "), target.cast("string"))).cast("double"))
    p = F.when(p.isNull(), F.raise_error(F.lit("missing class probability")).cast("double")).otherwise(p)
    return F.log(F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))


def weighted_log_loss(df: DataFrame, prob_col: str = "probability", target_col: str = "target",
                      codes: Sequence[int] = CLASS_CODES, weights: Mapping[int, float] = CLASS_WEIGHTS,
                      group_cols: Sequence[str] = (), out: str = "loss") -> DataFrame:
    """One row (per group) with the weighted log loss."""
    logp = true_class_log(F.col(prob_col), F.col(target_col), codes)
    per_class = df.groupBy(*group_cols, target_col).agg(F.avg(logp).alias("_L"))
    w = _weight_of(F.col(target_col), weights)
    return per_class.groupBy(*group_cols).agg(
        (-F.sum(w * F.col("_L")) / F.sum(w)).alias(out))


def fold_scores(df: DataFrame, fold_col: str = "fold", prob_col: str = "probability", target_col: str = "target",
                codes: Sequence[int] = CLASS_CODES, weights: Mapping[int, float] = CLASS_WEIGHTS,
                out: str = "score") -> DataFrame:
    """Loss of each fold's rows, plus one pooled row (fold NULL) over all rows.

    Grouping sets (fold, class) and (class) give both levels from one scan;
    the pooled loss is computed from pooled class means, not by averaging the
    fold losses.
    """
    logp = true_class_log(F.col(prob_col), F.col(target_col), codes)
    per_class = (
        df.groupingSets([[fold_col, target_col], [target_col]], fold_col, target_col)
        .agg(F.avg(logp).alias("_L"), F.grouping_id().alias("_gid"))
    )
    w = _weight_of(F.col(target_col), weights)
    return per_class.groupBy("_gid", fold_col).agg((-F.sum(w * F.col("_L")) / F.sum(w)).alias(out)) \
        .select(fold_col, out)


def class_weight_map(classes: DataFrame, code_col: str = "class_code", weight_col: str = "weight") -> dict[int, float]:
    """The class table as a dict.  It holds one row per class, so collecting it
    is bounded by the number of classes."""
    return {int(r[code_col]): float(r[weight_col]) for r in classes.select(code_col, weight_col).collect()}


def calibration_table(df: DataFrame, prob_col: str = "probability", target_col: str = "target",
                      codes: Sequence[int] = CLASS_CODES, bins: int = 10) -> DataFrame:
    """Per class and probability bin: ``class_code, bin, lower, upper,
    objects, mean_predicted, observed_rate, gap``, ordered by class and bin.

    Every labelled row contributes its probability of each class to that
    class's bin ``floor(p * bins)`` (the last bin includes 1.0), so the bins
    are the tenths 0-0.1, ..., 0.9-1.0 by default.  ``observed_rate`` is the
    share of the bin's rows whose label is the class; ``gap`` is
    ``observed_rate - mean_predicted``, positive where the model is
    underconfident.  Rows without a label or with a missing probability are
    left out; empty bins have no row.

    Each row becomes one entry per class and a partial aggregation keyed by
    (class, bin) combines them, so only classes x bins counters per task are
    shuffled whatever the number of objects.
    """
    code_arr = F.array(*[F.lit(int(c)) for c in codes])
    entries = F.transform(F.col(prob_col), lambda p, i: F.struct(
        F.element_at(code_arr, i + 1).alias("class_code"), p.cast("double").alias("p")))
    long = (df.where(F.col(target_col).isNotNull())
            .select(F.col(target_col).alias("_target"), F.inline(entries))
            .where(F.col("p").isNotNull()))
    b = F.least(F.floor(F.col("p") * bins).cast("int"), F.lit(bins - 1))
    hit = (F.col("_target") == F.col("class_code")).cast("double")
    return (long.groupBy("class_code", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("objects"), F.avg("p").alias("mean_predicted"),
                 F.avg(hit).alias("observed_rate"))
            .select("class_code", "bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"), "objects", "mean_predicted",
                    "observed_rate", (F.col("observed_rate") - F.col("mean_predicted")).alias("gap"))
            .orderBy("class_code", "bin"))
