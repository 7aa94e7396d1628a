"""Turning class probabilities into the prediction table.

* :func:`probability_columns` expands an array into ``class_<code>`` columns;
* :func:`ensemble_average` averages several models' arrays row by row (no
  shuffle);
* :func:`merge_predictions` averages the several rows an object may have
  after chunked scoring (a partial-then-final aggregation);
* :func:`unknown_class_score` adds ``class_99`` = prior * q / mean(q) with
  q = prod(1 - p_c), the mean taken over the whole table (a scalar subquery)
  or within each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CLASS_CODES, UNKNOWN_CLASS_CODE, UNKNOWN_CLASS_PRIOR, class_columns


def probability_columns(df: DataFrame, prob_col: str = "probability", key: str = "object_id",
                        codes: Sequence[int] = CLASS_CODES, keep: Sequence[str] = ()) -> DataFrame:
    """Id first, then one column per class in ascending code order."""
    cols = [F.col(prob_col)[i].alias(name) for i, name in enumerate(class_columns(tuple(codes)))]
    return df.select(key, *keep, *cols)


def probability_array(codes: Sequence[int] = CLASS_CODES) -> Column:
    """The ``class_<code>`` columns gathered back into an array."""
    return F.array(*[F.col(c) for c in class_columns(tuple(codes))])


def ensemble_average(df: DataFrame, prob_cols: Sequence[str], out: str = "probability") -> DataFrame:
    """Equal-weight element-wise mean of several probability arrays in one row."""
    m = len(prob_cols)
    first = F.col(prob_cols[0])
    summed = first
    for c in prob_cols[1:]:
        summed = F.zip_with(summed, F.col(c), lambda a, b: a + b)
    return df.withColumn(out, F.transform(summed, lambda x: x / F.lit(float(m))))


def merge_predictions(df: DataFrame, key: str = "object_id", codes: Sequence[int] = CLASS_CODES) -> DataFrame:
    """One row per object: the unweighted mean of its prediction rows."""
    names = class_columns(tuple(codes))
    return df.groupBy(key).agg(*[F.avg(c).alias(c) for c in names])


def product_of_complements(prob: Column) -> Column:
    """q = prod(1 - p_c) over the array."""
    return F.aggregate(prob, F.lit(1.0), lambda acc, p: acc * (F.lit(1.0) - p))


def unknown_class_score(df: DataFrame, prob: Column | None = None, batch_col: str | None = None,
                        prior: float = UNKNOWN_CLASS_PRIOR, codes: Sequence[int] = CLASS_CODES,
                        q_col: str = "q", out: str | None = None) -> DataFrame:
    """Add ``q`` and ``class_99`` = prior * q / mean(q).

    The mean runs over all rows (a scalar subquery planned once), or over the
    rows of the same batch when ``batch_col`` is given.  A zero mean gives
    NULL.  Probabilities are not renormalised.
    """
    out = out or f"class_{UNKNOWN_CLASS_CODE}"
    prob = prob if prob is not None else probability_array(codes)
    scored = df.withColumn(q_col, product_of_complements(prob))
    if batch_col is None:
        mean_q = scored.select(F.avg(q_col)).scalar()
        return scored.withColumn(out, F.try_divide(F.lit(prior) * F.col(q_col), mean_q))
    means = scored.groupBy(batch_col).agg(F.avg(q_col).alias("_mean_q"))
    joined = scored.join(means, batch_col)
    return joined.withColumn(out, F.try_divide(F.lit(prior) * F.col(q_col), F.col("_mean_q"))).drop("_mean_q")
