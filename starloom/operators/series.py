"""Ordered-series features of each object's light curve.

Features are named in a specification, as a feature-extraction library would
take them, and each name compiles to Spark expressions:

* per series (``flux`` and ``flux_by_flux_ratio_sq``, bands interleaved, in
  time order): longest run above / below the mean, mean change, mean absolute
  change and length;
* per band (time order within the band): magnitudes of discrete Fourier
  coefficients by sample position, bias-corrected skewness and kurtosis,
  spread into ``band<b>_<feature>`` columns;
* over detections: time span and mean (absolute) change of detection times.

Order-dependent work uses :func:`ordered_neighbors`, so a hot object is
numbered on a range-partitioned layout rather than in one task.  Everything
else is a partial-then-final aggregation.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import BANDS, DEFAULT_COLUMNS, SeriesColumns
from ..functions.stats import kurt_unbiased, skew_unbiased
from .aggregates import with_signal_to_noise
from .skew import NO_HOT_KEYS, POS, SIZE, HotKeys, exact_mean, ordered_neighbors, sequence_positions, with_group_mean

RUN_ABOVE = "longest_strike_above_mean"
RUN_BELOW = "longest_strike_below_mean"
SERIES_FEATURES = (RUN_ABOVE, RUN_BELOW, "mean_change", "mean_abs_change", "length")
BAND_FEATURES = ("fft_coefficient", "skewness", "kurtosis")
DETECTION_FEATURES = ("diff", "mean_change", "mean_abs_change")

# The specification of the 34 series columns: five features of flux, two of
# the signal-weighted flux, two Fourier terms plus skewness and kurtosis per
# band, and three over detection times.
DEFAULT_SERIES_SPEC: dict = {
    "flux": ["longest_strike_above_mean", "longest_strike_below_mean", "mean_change", "mean_abs_change",
             "length"],
    "flux_by_flux_ratio_sq": ["longest_strike_above_mean", "longest_strike_below_mean"],
    "flux_passband": {"fft_coefficient": [{"coeff": 0, "attr": "abs"}, {"coeff": 1, "attr": "abs"}],
                      "skewness": None, "kurtosis": None},
    "mjd_detected": ["diff", "mean_change", "mean_abs_change"],
}


def object_order(cols: SeriesColumns = DEFAULT_COLUMNS) -> list[Column]:
    """Time order of an object's rows with bands interleaved; ties broken by
    band, value and error, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in (cols.time, cols.band, cols.value, cols.error)]


def band_order(cols: SeriesColumns = DEFAULT_COLUMNS) -> list[Column]:
    """Time order within one band; ties broken by value and error, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in (cols.time, cols.value, cols.error)]


def validate_series_spec(spec: Mapping) -> None:
    """Fail before any data is read on an unknown block or feature name."""
    for block, feats in spec.items():
        if block == "flux_passband":
            for name, params in feats.items():
                if name not in BAND_FEATURES:
                    raise ValueError(f"unknown per-band feature {name!r}")
                if name == "fft_coefficient":
                    for p in params:
                        if p.get("attr", "abs") != "abs" or int(p["coeff"]) < 0:
                            raise ValueError(f"unsupported Fourier parameters {p!r}")
        elif block == "mjd_detected":
            for name in feats:
                if name not in DETECTION_FEATURES:
                    raise ValueError(f"unknown detection feature {name!r}")
        else:
            for name in feats:
                if name not in SERIES_FEATURES:
                    raise ValueError(f"unknown series feature {name!r} for {block!r}")


def series_columns(spec: Mapping, bands: tuple[int, ...] = BANDS) -> list[str]:
    """Output columns of a specification, in output order."""
    out: list[str] = []
    for block, feats in spec.items():
        if block in ("flux_passband", "mjd_detected"):
            continue
        out += [f"{block}_{f}" for f in feats]
    if "mjd_detected" in spec:
        out += [f"mjd_{f if f != 'diff' else 'diff_det'}" for f in spec["mjd_detected"]]
    if "flux_passband" in spec:
        for b in bands:
            out += [f"band{b}_{n}" for n in _band_feature_names(spec["flux_passband"])]
    return out


def _band_feature_names(band_spec: Mapping) -> list[str]:
    names = []
    for name, params in band_spec.items():
        if name == "fft_coefficient":
            names += [f"fft{int(p['coeff'])}_abs" for p in params]
        elif name == "skewness":
            names.append("skew")
        elif name == "kurtosis":
            names.append("kurt")
    return names


def _objects(obs: DataFrame, key: str) -> DataFrame:
    return obs.select(key).distinct()


def series_block(obs: DataFrame, value: str, features: list[str], hot: HotKeys = NO_HOT_KEYS,
                 cols: SeriesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Features of one series (bands interleaved, time order) per object.

    Only the object's non-NULL values form the series.  Runs use the gaps-and-
    islands rule: along a run of equal side (above or below the mean) the
    position minus the position within that side is constant.  Both
    numberings partition by the id, so they share one exchange.
    """
    key = cols.id
    keep = list(dict.fromkeys([key, cols.time, cols.band, cols.value, cols.error, value]))
    rows = obs.filter(F.col(value).isNotNull()).select(*keep)
    order = object_order(cols)
    need_runs = RUN_ABOVE in features or RUN_BELOW in features
    need_abs = "mean_abs_change" in features
    blocks = []
    n = F.count(F.lit(1))
    denom = (n - 1).cast("double")

    if need_runs or need_abs:
        src = with_group_mean(rows, key, value, hot) if need_runs else rows
        positioned = ordered_neighbors(src, [key], order, hot, prev_cols=(value,) if need_abs else ())
        first_v = F.max(F.when(F.col(POS) == 0, F.col(value)))
        last_v = F.max(F.when(F.col(POS) == F.col(SIZE) - 1, F.col(value)))
        abs_sum = F.sum(F.abs(F.col(value) - F.col(f"_prev_{value}"))) if need_abs else None
        change_src = positioned
        if need_runs:
            sided = (positioned.withColumn("_side", F.signum(F.col(value) - F.col("_mean")).cast("int"))
                     .withColumnRenamed(POS, "_pos_all").drop(SIZE))
            # Numbering within a side follows the first numbering, which is
            # unique, so tied duplicate rows cannot split a run.
            second = ordered_neighbors(sided.select(key, "_side", "_pos_all"), [key, "_side"],
                                       [F.col("_pos_all").asc()], hot)
            runs = (
                second.filter(F.col("_side") != 0)
                .groupBy(key, "_side", (F.col("_pos_all") - F.col(POS)).alias("_island"))
                .agg(F.count(F.lit(1)).alias("_len"))
                .groupBy(key)
                .agg(F.max(F.when(F.col("_side") == 1, F.col("_len"))).alias(f"{value}_{RUN_ABOVE}"),
                     F.max(F.when(F.col("_side") == -1, F.col("_len"))).alias(f"{value}_{RUN_BELOW}"))
            )
            blocks.append(runs)
    else:
        ordkey = F.struct(*[F.col(c) for c in (cols.time, cols.band, cols.value)])
        first_v = F.min_by(F.col(value), ordkey)
        last_v = F.max_by(F.col(value), ordkey)
        abs_sum = None
        change_src = rows

    exprs = []
    for f in features:
        if f == "mean_change":
            exprs.append(F.when(n >= 2, (last_v - first_v) / denom).alias(f"{value}_mean_change"))
        elif f == "mean_abs_change":
            exprs.append(F.when(n >= 2, abs_sum / denom).alias(f"{value}_mean_abs_change"))
        elif f == "length":
            exprs.append(n.alias(f"{value}_length"))
    if exprs:
        blocks.append(change_src.groupBy(key).agg(*exprs))

    base = _objects(obs, key)
    joined = reduce(lambda a, b: a.join(b, key, "left"), blocks, base)
    out = []
    for f in features:
        name = f"{value}_{f}"
        if f in (RUN_ABOVE, RUN_BELOW, "length"):
            out.append(F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))
        else:
            out.append(F.col(name))
    return joined.select(key, *out)


def _band_aggregates(band_spec: Mapping, value: str, pos: str, size: str) -> list[Column]:
    """Per-band aggregate expressions over rows whose non-NULL values carry
    their 0-based position ``pos`` among the band's ``size`` values."""
    exprs = []
    n = F.count(value)
    for k in [int(p["coeff"]) for p in band_spec.get("fft_coefficient", []) or []]:
        theta = F.lit(2.0 * math.pi * k) * F.col(pos) / F.col(size)
        re = F.sum(F.col(value) * F.cos(theta))
        im = F.sum(F.col(value) * F.sin(theta))
        exprs.append(F.when(n > 0, F.when(F.lit(k) <= F.floor(n / 2), F.hypot(re, im))).alias(f"fft{k}_abs"))
    if "skewness" in band_spec:
        exprs.append(skew_unbiased(value).alias("skew"))
    if "kurtosis" in band_spec:
        exprs.append(kurt_unbiased(value).alias("kurt"))
    return exprs


def per_band_features(obs: DataFrame, band_spec: Mapping, hot: HotKeys = NO_HOT_KEYS,
                      cols: SeriesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per (object, band) with a valid row: Fourier magnitudes by
    sample position and bias-corrected moments of the band's non-NULL values.

    |X_k| = |sum_j x_j exp(-2 pi i k j / n)|; NULL when k > n div 2 or the band
    has no value.  Normal objects take one pass: a running count of the
    non-NULL values over the band order numbers them, and the aggregate on
    (object, band) reuses the window's partitioning, so every valid row is
    scanned and shuffled once and bands without values need no join.  Hot
    objects are numbered on the range-partitioned layout.
    """
    key, band, value = cols.id, cols.band, cols.value
    names = _band_feature_names(band_spec)
    fourier = bool(band_spec.get("fft_coefficient"))
    normal, hot_rows = hot.split(obs)
    parts = []
    if normal is not None:
        rows = normal.select(key, band, cols.time, value, cols.error)
        if fourier:
            run = Window.partitionBy(key, band).orderBy(*band_order(cols)) \
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            rows = rows.withColumns({
                "_bpos": F.when(F.col(value).isNotNull(), F.count(value).over(run) - 1),
                "_bn": F.count(value).over(Window.partitionBy(key, band)),
            })
        parts.append(rows.groupBy(key, band).agg(*_band_aggregates(band_spec, value, "_bpos", "_bn"))
                     .select(key, band, *names))
    if hot_rows is not None:
        rows = hot_rows.filter(F.col(value).isNotNull()).select(key, band, cols.time, value, cols.error)
        if fourier:
            rows = ordered_neighbors(rows, [key, band], band_order(cols), hot.for_hot_rows())
        feats = rows.groupBy(key, band).agg(*_band_aggregates(band_spec, value, POS, SIZE))
        base = hot_rows.select(key, band).distinct()
        parts.append(base.join(feats, [key, band], "left").select(key, band, *names))
    return reduce(DataFrame.unionByName, parts)


def pivot_bands(per_band: DataFrame, names: list[str], bands: tuple[int, ...] = BANDS,
                cols: SeriesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Spread per-band features to ``band<b>_<feature>`` columns, one row per
    object, for every band of the list whether or not it occurs."""
    key, band = cols.id, cols.band
    exprs = [F.max(F.when(F.col(band) == b, F.col(n))).alias(f"band{b}_{n}") for b in bands for n in names]
    return per_band.groupBy(key).agg(*exprs)


def detection_timing(obs: DataFrame, features: list[str] = list(DETECTION_FEATURES),
                     cols: SeriesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Span and mean (absolute) change of detection times per object.

    In ascending time order both changes equal span / (n - 1).  One
    conditional aggregation over all valid rows, so objects never detected
    get NULLs without a join.
    """
    det = F.col(cols.flag) == 1
    t = F.when(det, F.col(cols.time))
    n = F.count(t)
    span = F.max(t) - F.min(t)
    step = F.when(n >= 2, span / (n - 1).cast("double"))
    exprs = []
    for f in features:
        if f == "diff":
            exprs.append(span.alias("mjd_diff_det"))
        elif f == "mean_change":
            exprs.append(step.alias("mjd_mean_change"))
        elif f == "mean_abs_change":
            exprs.append(step.alias("mjd_mean_abs_change"))
    return obs.groupBy(cols.id).agg(*exprs)


def series_features(obs: DataFrame, spec: Mapping = DEFAULT_SERIES_SPEC, hot: HotKeys = NO_HOT_KEYS,
                    cols: SeriesColumns = DEFAULT_COLUMNS, bands: tuple[int, ...] = BANDS,
                    agg_spec: Mapping | None = None) -> DataFrame:
    """All blocks of a series specification, one row per object with a valid row.

    Normal objects go through :func:`single_pass_features` (one exchange, one
    aggregation); hot objects through :func:`series_features_by_blocks` on the
    range-partitioned layout.  ``agg_spec`` adds per-object aggregates of
    :mod:`aggregates` to the same pass.
    """
    validate_series_spec(spec)
    names = series_columns(spec, bands)
    if agg_spec:
        from .aggregates import spec_columns, validate_spec
        validate_spec(agg_spec)
        names = spec_columns(agg_spec) + names
    if hot.empty:
        return single_pass_features(obs, spec, cols, bands, agg_spec)
    obs = with_signal_to_noise(obs, cols)
    normal, hot_rows = hot.split(obs)
    parts = []
    if normal is not None:
        parts.append(single_pass_features(normal, spec, cols, bands, agg_spec))
    only_hot = hot.for_hot_rows()
    hot_part = series_features_by_blocks(hot_rows, spec, only_hot, cols, bands)
    if agg_spec:
        from .aggregates import aggregate_by_spec
        hot_part = aggregate_by_spec(hot_rows, agg_spec, cols, only_hot).join(hot_part, cols.id)
    parts.append(hot_part.select(cols.id, *names))
    return reduce(DataFrame.unionByName, parts)


def single_pass_features(obs: DataFrame, spec: Mapping = DEFAULT_SERIES_SPEC, cols: SeriesColumns = DEFAULT_COLUMNS,
                         bands: tuple[int, ...] = BANDS, agg_spec: Mapping | None = None) -> DataFrame:
    """Every feature of the specification in one pass over rows hashed by id.

    The rows are shuffled once by id.  Window functions over the band order
    give each value its position within its band; window functions over the
    object order give positions, previous values and the start position of
    the current run among the non-NULL values of each series (a run's length
    at its last row is its full length).  One ``groupBy(id)`` then computes
    everything, per-band features as conditional aggregates, so no block is
    joined back and no second exchange happens.
    """
    key, band, value, time = cols.id, cols.band, cols.value, cols.time
    need_fbr = "flux_by_flux_ratio_sq" in spec or (agg_spec and any(c.startswith("flux_by") or
                                                                   c == "flux_ratio_sq" for c in agg_spec))
    data = with_signal_to_noise(obs, cols) if need_fbr else obs
    keep = [key, time, band, value, cols.error, cols.flag]
    extra = [c for c in ("flux_ratio_sq", "flux_by_flux_ratio_sq") if need_fbr]
    rows = data.select(*keep, *extra).repartition(key)

    wo = Window.partitionBy(key).orderBy(*object_order(cols))
    upto = wo.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = wo.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)

    band_spec = spec.get("flux_passband")
    if band_spec:
        # Among the rows of one band the object order (time, band, value,
        # error) is the band order (time, value, error), so a running count
        # of each band's values over the object order numbers them: every
        # window shares one sort of the rows.
        in_band = [F.when(F.col(band) == F.lit(b), F.col(value)) for b in bands]
        slot = F.array_position(F.array(*[F.lit(b) for b in bands]), F.col(band)) - 1
        rows = rows.withColumns({
            "_bpos": F.when(F.col(value).isNotNull(),
                            F.get(F.array(*[F.count(x).over(upto) for x in in_band]), slot) - 1),
            "_bn": F.get(F.array(*[F.count(x).over(whole) for x in in_band]), slot),
        })
    series_blocks = [b for b in spec if b not in ("flux_passband", "mjd_detected")]
    for i, v in enumerate(series_blocks):
        x = F.col(v)
        rows = rows.withColumns({
            f"_pos{i}": F.when(x.isNotNull(), F.count(v).over(upto) - 1),
            f"_n{i}": F.count(v).over(whole),
            f"_prev{i}": F.when(x.isNotNull(), F.last(v, ignorenulls=True).over(before)),
            f"_side{i}": F.signum(x - exact_mean(v, whole)).cast("int"),
        })
        if RUN_ABOVE in spec[v] or RUN_BELOW in spec[v]:
            prev_side = F.last(f"_side{i}", ignorenulls=True).over(before)
            rows = rows.withColumn(f"_start{i}", x.isNotNull() & (prev_side.isNull() | (prev_side != F.col(f"_side{i}"))))
            rows = rows.withColumn(f"_runlen{i}", F.when(
                x.isNotNull(), F.col(f"_pos{i}") - F.max(F.when(F.col(f"_start{i}"), F.col(f"_pos{i}"))).over(upto) + 1))

    exprs: list[Column] = []
    if agg_spec:
        from .aggregates import AGGREGATES
        exprs += [AGGREGATES[a](c).alias(f"{c}_{a}") for c, aggs in agg_spec.items() for a in aggs]
    for i, v in enumerate(series_blocks):
        x = F.col(v)
        n = F.count(v)
        first_v = F.max(F.when(F.col(f"_pos{i}") == 0, x))
        last_v = F.max(F.when(F.col(f"_pos{i}") == F.col(f"_n{i}") - 1, x))
        for f in spec[v]:
            name = f"{v}_{f}"
            if f == RUN_ABOVE:
                exprs.append(F.coalesce(F.max(F.when(F.col(f"_side{i}") == 1, F.col(f"_runlen{i}"))), F.lit(0))
                             .cast("long").alias(name))
            elif f == RUN_BELOW:
                exprs.append(F.coalesce(F.max(F.when(F.col(f"_side{i}") == -1, F.col(f"_runlen{i}"))), F.lit(0))
                             .cast("long").alias(name))
            elif f == "mean_change":
                exprs.append(F.when(n >= 2, (last_v - first_v) / (n - 1).cast("double")).alias(name))
            elif f == "mean_abs_change":
                exprs.append(F.when(n >= 2, F.sum(F.abs(x - F.col(f"_prev{i}"))) / (n - 1).cast("double"))
                             .alias(name))
            elif f == "length":
                exprs.append(n.cast("long").alias(name))
    if "mjd_detected" in spec:
        det = F.when(F.col(cols.flag) == 1, F.col(time))
        nd = F.count(det)
        span = F.max(det) - F.min(det)
        step = F.when(nd >= 2, span / (nd - 1).cast("double"))
        for f in spec["mjd_detected"]:
            exprs.append({"diff": span.alias("mjd_diff_det"), "mean_change": step.alias("mjd_mean_change"),
                          "mean_abs_change": step.alias("mjd_mean_abs_change")}[f])
    if band_spec:
        for b in bands:
            fb = F.when(F.col(band) == b, F.col(value))
            nb = F.count(fb)
            for name in _band_feature_names(band_spec):
                out = f"band{b}_{name}"
                if name.startswith("fft"):
                    k = int(name[3:-4])
                    theta = F.lit(2.0 * math.pi * k) * F.col("_bpos") / F.col("_bn")
                    re = F.sum(fb * F.cos(theta))
                    im = F.sum(fb * F.sin(theta))
                    exprs.append(F.when(nb > 0, F.when(F.lit(k) <= F.floor(nb / 2), F.hypot(re, im))).alias(out))
                elif name == "skew":
                    exprs.append(skew_unbiased(fb).alias(out))
                elif name == "kurt":
                    exprs.append(kurt_unbiased(fb).alias(out))
    names = series_columns(spec, bands)
    if agg_spec:
        from .aggregates import spec_columns
        names = spec_columns(agg_spec) + names
    return rows.groupBy(key).agg(*exprs).select(key, *names)


def series_features_by_blocks(obs: DataFrame, spec: Mapping = DEFAULT_SERIES_SPEC, hot: HotKeys = NO_HOT_KEYS,
                    cols: SeriesColumns = DEFAULT_COLUMNS, bands: tuple[int, ...] = BANDS) -> DataFrame:
    """All blocks of a series specification, one row per object with a valid row,
    built block by block on :func:`ordered_neighbors`.  This is the path for
    hot objects: every ordering runs on the range-partitioned layout."""
    validate_series_spec(spec)
    key = cols.id
    data = with_signal_to_noise(obs, cols) if "flux_by_flux_ratio_sq" in spec else obs
    blocks = []
    for block, feats in spec.items():
        if block == "flux_passband":
            per_band = per_band_features(data, feats, hot, cols)
            blocks.append(pivot_bands(per_band, _band_feature_names(feats), bands, cols))
        elif block == "mjd_detected":
            blocks.append(detection_timing(data, list(feats), cols))
        else:
            blocks.append(series_block(data, block, list(feats), hot, cols))
    base = _objects(obs, key)
    joined = reduce(lambda a, b: a.join(b, key, "left"), blocks, base)
    return joined.select(key, *series_columns(spec, bands))


# Rows per time-contiguous piece when a hot group is reduced piecewise.
PIECE_ROWS = 100_000


def _apply_to_groups(rows: DataFrame, keys: list[str], order: list[Column], fn: Callable, result_schema: str) -> DataFrame:
    """Call ``fn`` for every group of ``rows``, in ``order``.

    Spark sorts the groups and marks their first rows, and a task cuts its batches there.
    Many small groups then travel together; a group that goes on in the next batch waits for it.
    """
    columns = rows.columns

    def results(groups):
        alike = {}  # frames of the same types are joined, so that no value changes its type
        for group in groups:
            found = fn(group.reset_index(drop=True))
            if len(found):
                alike.setdefault((*found.columns, *found.dtypes), []).append(found)
        for frames in alike.values():
            yield pd.concat(frames, ignore_index=True)

    def run(batches):
        waiting = []
        for batch in batches:
            starts = np.flatnonzero(batch["_first"].to_numpy(dtype=bool))
            batch = batch[columns]
            if not len(starts):
                waiting.append(batch)
                continue
            waiting.append(batch.iloc[:starts[0]])
            done = [pd.concat(waiting)] if sum(map(len, waiting)) else []
            yield from results([*done, *(batch.iloc[a:b] for a, b in itertools.pairwise(starts))])
            waiting = [batch.iloc[starts[-1]:]]
        if waiting:
            yield from results([pd.concat(waiting)])

    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    return rows.withColumn("_first", first).mapInPandas(run, result_schema)


def custom_series_function(obs: DataFrame, fn: Callable, result_schema: str, by_band: bool = True,
                           cols: SeriesColumns = DEFAULT_COLUMNS, hot: HotKeys = NO_HOT_KEYS,
                           partial: Callable | None = None, merge: Callable | None = None,
                           state_schema: str | None = None, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Apply a user function to each object's (and band's) time-ordered rows.

    ``fn`` gets a pandas DataFrame of one group, sorted by time, and returns a
    pandas DataFrame matching ``result_schema``.  This is the extension point
    for features Spark has no expression for; built-in features never use it.

    A hot object's group is too large for one task, so for hot objects the
    function must also come in mergeable form: ``partial`` gets one
    time-contiguous piece of at most ``piece_rows`` rows of a group (laid out
    by range partitioning) and returns state rows matching ``state_schema``;
    ``merge`` gets a group's states ordered by piece (with the key columns
    and ``_piece``) and returns the group's result.  Without them a hot
    object is an error rather than a task that cannot hold its group.
    """
    keys = [cols.id, cols.band] if by_band else [cols.id]
    sort_cols = [cols.time, cols.band, cols.value, cols.error]

    def in_order(pdf):
        return pdf.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)

    normal, hot_rows = hot.split(obs)
    parts = []
    if normal is not None:
        parts.append(_apply_to_groups(normal, keys, object_order(cols), fn, result_schema))
    if hot_rows is not None:
        if partial is None or merge is None or state_schema is None:
            raise ValueError(f"objects {list(hot.values)[:5]} exceed the skew threshold; a whole-series function "
                             "needs partial, merge and state_schema to reduce them piecewise")
        key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in obs.schema.fields if f.name in keys)
        states_schema = f"{key_fields}, _piece long, {state_schema}"

        def run_piece(pdf):
            state = partial(in_order(pdf.drop(columns=["_piece"])))
            for k in keys:
                state[k] = pdf[k].iloc[0]
            state["_piece"] = int(pdf["_piece"].iloc[0])
            return state

        def run_merge(states):
            return merge(states.sort_values("_piece", kind="mergesort").reset_index(drop=True))

        positioned = sequence_positions(hot_rows, keys, object_order(cols))
        pieces = positioned.withColumn("_piece", F.floor(F.col(POS) / F.lit(piece_rows)).cast("long")) \
            .drop(POS, SIZE)
        states = pieces.groupBy(*keys, "_piece").applyInPandas(run_piece, schema=states_schema)
        parts.append(states.groupBy(*keys).applyInPandas(run_merge, schema=result_schema))
    return reduce(DataFrame.unionByName, parts)
