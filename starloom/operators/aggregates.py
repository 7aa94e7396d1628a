"""Per-object aggregates driven by a ``{column: [aggregate, ...]}`` specification.

All aggregates of a specification run in one ``groupBy(id).agg(...)``; the
output columns are named ``<column>_<aggregate>`` in specification order.
Aggregates skip NULL, as pandas skips NaN, except ``size`` which counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, SeriesColumns
from ..functions.flux import amplitude_ratio_columns, flux_by_flux_ratio_sq, flux_ratio_sq, weighted_mean
from ..functions.stats import kurt_unbiased, skew_unbiased, sum_or_zero
from .skew import NO_HOT_KEYS, HotKeys, exact_medians

AggSpec = Mapping[str, Sequence[str]]

# Aggregate name -> builder of the Spark expression for one column.
AGGREGATES: dict[str, Callable[[str], Column]] = {
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "mean": lambda c: F.avg(c),
    "median": lambda c: F.median(c),
    "std": lambda c: F.stddev_samp(c),
    "var": lambda c: F.var_samp(c),
    "skew": skew_unbiased,
    "kurt": kurt_unbiased,
    "sum": sum_or_zero,
    "size": lambda c: F.count(F.lit(1)),
    "count": lambda c: F.count(c),
}

SIX = ("min", "max", "mean", "median", "std", "skew")

# The aggregate presets of the four feature families.
BASIC: dict[str, tuple[str, ...]] = {
    "flux": SIX,
    "flux_err": SIX,
    "detected": ("mean",),
}
SAMPLING: dict[str, tuple[str, ...]] = {
    "mjd": ("min", "max", "size"),
    "passband": ("min", "max", "mean", "median", "std"),
}
SIGNAL: dict[str, tuple[str, ...]] = {
    "flux_ratio_sq": ("sum", "skew"),
    "flux_by_flux_ratio_sq": ("sum", "skew"),
}
BASIC_SAMPLING = {**BASIC, **SAMPLING}
ENGINEERED = {**BASIC, **SIGNAL}
ENGINEERED_SAMPLING = {**BASIC, **SIGNAL, **SAMPLING}

PRESETS: dict[str, AggSpec] = {
    "basic": BASIC,
    "basic_sampling": BASIC_SAMPLING,
    "engineered": ENGINEERED,
    "engineered_sampling": ENGINEERED_SAMPLING,
}

RATIO_COLUMNS = ("flux_w_mean", "flux_diff1", "flux_diff2", "flux_diff3")


def validate_spec(spec: AggSpec) -> None:
    """Fail before any data is read if the specification names an unknown aggregate."""
    for column, aggs in spec.items():
        for agg in aggs:
            if agg not in AGGREGATES:
                raise ValueError(f"unknown aggregate {agg!r} for column {column!r}; "
                                 f"known: {sorted(AGGREGATES)}")


def spec_columns(spec: AggSpec) -> list[str]:
    return [f"{c}_{a}" for c, aggs in spec.items() for a in aggs]


def with_signal_to_noise(obs: DataFrame, cols: SeriesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Add ``flux_ratio_sq`` = (flux/flux_err)^2 and ``flux_by_flux_ratio_sq`` = flux times it."""
    return obs.withColumns({
        "flux_ratio_sq": flux_ratio_sq(cols),
        "flux_by_flux_ratio_sq": flux_by_flux_ratio_sq(cols),
    })


def aggregate_by_spec(obs: DataFrame, spec: AggSpec, cols: SeriesColumns = DEFAULT_COLUMNS,
                      hot: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """One row per id with the aggregates of ``spec``.

    Medians are exact.  When ``hot`` names skewed ids, their medians are
    computed on a range-partitioned layout and joined back, while every
    other aggregate still runs as one partial-then-final aggregation.
    """
    validate_spec(spec)
    key = cols.id
    names = spec_columns(spec)
    median_cols = [c for c, aggs in spec.items() if "median" in aggs]
    if hot.empty or not median_cols:
        exprs = [AGGREGATES[a](c).alias(f"{c}_{a}") for c, aggs in spec.items() for a in aggs]
        return obs.groupBy(key).agg(*exprs).select(key, *names)
    exprs = [AGGREGATES[a](c).alias(f"{c}_{a}") for c, aggs in spec.items() for a in aggs if a != "median"]
    main = obs.groupBy(key).agg(*(exprs or [F.count(F.lit(1)).alias("_rows")]))
    medians = exact_medians(obs.select(key, *median_cols), [key], median_cols, hot)
    return main.join(medians, key, "left").select(key, *names)


def with_flux_ratios(agg: DataFrame) -> DataFrame:
    """Add ``flux_w_mean`` and the three amplitude ratios to an aggregate table
    that has the flux extrema, mean and the two signal-to-noise sums."""
    w_mean = weighted_mean(F.col("flux_by_flux_ratio_sq_sum"), F.col("flux_ratio_sq_sum"))
    ratios = amplitude_ratio_columns(F.col("flux_max"), F.col("flux_min"), F.col("flux_mean"), w_mean)
    return agg.withColumns({"flux_w_mean": w_mean, **ratios})


def engineered_aggregates(obs: DataFrame, spec: AggSpec = ENGINEERED, cols: SeriesColumns = DEFAULT_COLUMNS,
                          hot: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Signal-to-noise columns, the aggregates of ``spec`` and the four flux ratios."""
    agg = aggregate_by_spec(with_signal_to_noise(obs, cols), spec, cols, hot)
    return with_flux_ratios(agg)


def join_metadata(features: DataFrame, metadata: DataFrame, key: str = "object_id") -> DataFrame:
    """Left join: every feature row stays, metadata without features is dropped.

    Both sides hold one row per object, so the planner (with AQE) picks the
    strategy; the metadata grows with the object count and is not forced
    into a broadcast.
    """
    return features.join(metadata, key, "left")


def column_means(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the mean of each column over all rows (NULL if all are NULL)."""
    return features.agg(*[F.avg(c).cast("double").alias(c) for c in columns])
