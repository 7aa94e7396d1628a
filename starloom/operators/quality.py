"""Data-quality operators: why rows are quarantined, how load is spread over
keys, and how a feature table's columns compare between two tables.

Each report is a handful of rows computed with partial aggregation, so the
large inputs are scanned once and never shuffled row by row:

* :func:`reason_counts` counts rows per table and quarantine reason in a
  single global aggregate and turns the counters into one row per pair;
* :func:`key_load` counts rows per key and keeps the keys above a row
  threshold or above a share of all rows, so its output is bounded by
  ``1 / min_share`` plus the keys the skew threshold routes;
* :func:`column_profile` gives mean, deviation and missing share of many
  columns in one global aggregate, one row per column;
* :func:`group_profile` gives the same figures per group of a key beside
  the overall ones, from one rollup aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..config import BANDS, DEFAULT_COLUMNS, SeriesColumns

UNKNOWN_LABEL = "unknown label"
REPEATED_ID = "repeated id"
# Metadata reasons in the order they are tested: a row failing both is
# reported under the first.
METADATA_REASONS: tuple[str, ...] = (UNKNOWN_LABEL, REPEATED_ID)


def observation_reasons(bands: tuple[int, ...] = BANDS) -> tuple[str, ...]:
    """Quarantine reasons of a measurement, in the order they are tested."""
    return ("no time", "NaN time", "no band", f"band outside {min(bands)}..{max(bands)}")


def observation_reason(cols: SeriesColumns = DEFAULT_COLUMNS, bands: tuple[int, ...] = BANDS) -> Column:
    """The first reason a measurement is quarantined for, NULL for a valid row.

    The complement of :func:`starloom.sources.tables.valid_measurement`: a row
    has a reason exactly when it is not valid.
    """
    no_time, nan_time, no_band, bad_band = observation_reasons(bands)
    time, band = F.col(cols.time), F.col(cols.band)
    return (
        F.when(time.isNull(), F.lit(no_time))
        .when(F.isnan(time), F.lit(nan_time))
        .when(band.isNull(), F.lit(no_band))
        .when(~band.between(min(bands), max(bands)), F.lit(bad_band))
    )


def flag_metadata(meta: DataFrame, class_codes: DataFrame, key: str = "object_id", label: str = "target",
                  labelled: str = "labelled", reason_col: str = "_reason") -> DataFrame:
    """Add the quarantine reason of each metadata row (NULL when it is kept).

    ``meta`` holds the rows of every metadata table, ``labelled`` telling the
    labelled ones.  A labelled row whose label is not a known class code is an
    unknown label; every row of an id that occurs more than once is a repeated
    id.  The repeat count is one hash aggregate over the ids; the class table
    is broadcast, which is safe because it holds one row per class.
    """
    known = class_codes.select(F.col(class_codes.columns[0]).alias(label)).distinct() \
        .withColumn("_known", F.lit(True))
    repeated = meta.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1) \
        .select(key, F.lit(True).alias("_repeated"))
    flagged = meta.join(F.broadcast(known), label, "left").join(repeated, key, "left")
    reason = (
        F.when(F.col(labelled) & F.col("_known").isNull(), F.lit(UNKNOWN_LABEL))
        .when(F.col("_repeated").isNotNull(), F.lit(REPEATED_ID))
    )
    return flagged.withColumn(reason_col, reason).drop("_known", "_repeated")


def reason_counts(df: DataFrame, reason: Column, reasons: Sequence[str], tables: Sequence[str],
                  table_col: Column | None = None) -> DataFrame:
    """One row per table and reason: ``table_name, reason, rows, table_rows, share``.

    ``df`` holds the rows of one table, or of several told apart by
    ``table_col``.  Every (table, reason) pair appears, with 0 when no row has
    it, so counts of successive loads line up.  All pairs are counted in one
    global aggregate with partial aggregation: the input is read once and
    only one row per input partition is exchanged.
    """
    def of(table: str) -> Column:
        return F.lit(True) if table_col is None else table_col == F.lit(table)

    counters, entries = [], []
    for ti, t in enumerate(tables):
        counters.append(F.count_if(of(t)).alias(f"_t{ti}"))
        for ri, r in enumerate(reasons):
            counters.append(F.count_if(of(t) & (reason == F.lit(r))).alias(f"_t{ti}_r{ri}"))
            entries.append(F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("reason"),
                                    F.col(f"_t{ti}_r{ri}").alias("rows"), F.col(f"_t{ti}").alias("table_rows")))
    one = df.agg(*counters)
    return one.select(F.inline(F.array(*entries))).withColumn(
        "share", F.try_divide(F.col("rows").cast("double"), F.col("table_rows")))


def key_load(df: DataFrame, key: str, threshold: int, min_share: float) -> DataFrame:
    """Keys holding more than ``threshold`` rows or more than ``min_share`` of
    all rows: ``key, rows, share, routed``.

    ``routed`` tells whether the key is above the skew threshold and so takes
    the range-partitioned path.  Counting is a partial aggregate on the key
    column only; the total is a scalar subquery over the same counts.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    share = F.try_divide(F.col("rows").cast("double"), total)
    return (
        counts.withColumn("share", share)
        .filter((F.col("rows") > F.lit(threshold)) | (F.col("share") > F.lit(min_share)))
        .withColumn("routed", F.col("rows") > F.lit(threshold))
    )


def _profile_aggs(columns: Sequence[str]) -> list[Column]:
    """Row count, then mean, population deviation and present count of each
    column; NaN counts as missing."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        x = F.nanvl(x, F.lit(None).cast(T.DoubleType()))
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}"), F.count(x).alias(f"_c{i}")]
    return aggs


def _unpivot_profile(wide: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Turn the counters of :func:`_profile_aggs` into one row per column."""
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), F.col(f"_m{i}").alias("mean"),
                 F.col(f"_s{i}").alias("std"), F.col(f"_c{i}").alias("present"))
        for i, c in enumerate(columns)
    ])
    return wide.select(*keep, F.inline(entries), "_rows").select(
        *keep, "position", "feature", "mean", "std",
        F.try_divide((F.col("_rows") - F.col("present")).cast("double"), F.col("_rows")).alias("missing"),
        F.col("_rows").alias("rows"), "present",
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``position, feature, mean, std, missing, rows,
    present`` (``present`` counts the non-missing values).

    ``std`` is the population deviation (the one a standard scaler divides
    by); ``missing`` is the share of rows whose value is NULL or NaN.  All
    columns are profiled in one global aggregate with partial aggregation.
    """
    return _unpivot_profile(df.agg(*_profile_aggs(columns)), columns)


def group_profile(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per group and column: the group's ``mean, std, missing,
    rows, present`` beside the same figures over all rows (``all_mean, all_std``)
    and ``gap``, the group mean's distance from the overall mean in overall
    deviations (NULL for a zero or missing deviation).

    Groups and the grand total come from one rollup aggregate with partial
    aggregation, so each input row is read once and only the per-task
    counters are shuffled.  The output has (groups + 1) x columns rows; the
    total is attached with a window over those rows, keyed by the column.
    Rows with a NULL key are left out.
    """
    wide = (df.where(F.col(key).isNotNull()).rollup(key)
            .agg(*_profile_aggs(columns), F.grouping(key).alias("_total")))
    long = _unpivot_profile(wide, columns, keep=[key, "_total"])
    per_column = Window.partitionBy("position")
    total = (F.col("_total") == 1)
    all_mean = F.max(F.when(total, F.col("mean"))).over(per_column)
    all_std = F.max(F.when(total, F.col("std"))).over(per_column)
    return (long.select("*", all_mean.alias("all_mean"), all_std.alias("all_std"))
            .where(~total)
            .withColumn("gap", F.when(F.col("all_std") > 0, (F.col("mean") - F.col("all_mean")) / F.col("all_std")))
            .drop("_total"))


def profile_drift(train_profile: DataFrame, test_profile: DataFrame) -> DataFrame:
    """The column profiles of the training and the scoring table side by side,
    with the standardized mean shift ``(test mean - train mean) / train std``
    (NULL for a zero or missing deviation)."""
    ref = train_profile.select("position", "feature", F.col("mean").alias("train_mean"),
                               F.col("std").alias("train_std"), F.col("missing").alias("train_missing"))
    cur = test_profile.select("feature", F.col("mean").alias("test_mean"), F.col("std").alias("test_std"),
                              F.col("missing").alias("test_missing"))
    shift = F.when(F.col("train_std") > 0, (F.col("test_mean") - F.col("train_mean")) / F.col("train_std"))
    return ref.join(cur, "feature", "full").withColumn("mean_shift", shift)
