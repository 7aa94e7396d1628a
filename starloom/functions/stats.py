"""Column expressions for statistics that pandas and tsfresh define differently
from Spark's built-ins.  All are plain JVM expressions, so they stay inside
whole-stage code generation and combine partially before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL divisor (ANSI mode would
    otherwise fail the query)."""
    return F.try_divide(num, den)


def non_null_count(x: str | Column) -> Column:
    return F.count(_col(x))


def skew_unbiased(x: str | Column) -> Column:
    """Bias-corrected sample skewness G1: sqrt(n(n-1))/(n-2) * m3/m2^1.5.

    NULL for fewer than three values and 0 for a constant series.  Spark's
    ``skewness`` is the population form g1, so it is rescaled here.
    """
    c = _col(x)
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(c) == F.max(c), F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def kurt_unbiased(x: str | Column) -> Column:
    """Bias-corrected excess kurtosis G2: (n-1)/((n-2)(n-3)) * ((n+1)*g2 + 6).

    NULL for fewer than four values and 0 for a constant series.
    """
    c = _col(x)
    n = F.count(c).cast("double")
    g2 = F.kurtosis(c)
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(F.min(c) == F.max(c), F.lit(0.0))
        .otherwise((n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6))
    )


def sum_or_zero(x: str | Column) -> Column:
    """Sum that is 0, not NULL, when no value is present (pandas semantics)."""
    c = _col(x)
    return F.coalesce(F.sum(c), F.lit(0.0))


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``greatest`` alone would turn it into lo)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
