"""Signal-to-noise expressions on measurements and on per-object aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, SeriesColumns
from .stats import safe_div


def flux_ratio_sq(cols: SeriesColumns = DEFAULT_COLUMNS) -> Column:
    """(flux / flux_err)^2; NULL when either is NULL or the error is 0."""
    return F.pow(safe_div(F.col(cols.value), F.col(cols.error)), F.lit(2.0))


def flux_by_flux_ratio_sq(cols: SeriesColumns = DEFAULT_COLUMNS) -> Column:
    """flux * (flux / flux_err)^2; NULL when the ratio is."""
    return F.col(cols.value) * flux_ratio_sq(cols)


def weighted_mean(value_sum: Column, weight_sum: Column) -> Column:
    """sum(flux * r) / sum(r); NULL when the weight sum is 0 or missing."""
    return safe_div(value_sum, weight_sum)


def amplitude_ratio_columns(flux_max: Column, flux_min: Column, flux_mean: Column,
                            flux_w_mean: Column) -> dict[str, Column]:
    """The three amplitude features: range, range over mean, range over
    signal-weighted mean."""
    diff = flux_max - flux_min
    return {
        "flux_diff1": diff,
        "flux_diff2": safe_div(diff, flux_mean),
        "flux_diff3": safe_div(diff, flux_w_mean),
    }
