"""Handling of skewed groups.

An object can hold a large share of all measurements (a deep-field variable
star observed for years).  Plain per-object windows and exact medians put a
whole group into one task, so for such "hot" groups this module offers a
range-partitioned layout instead:

* :func:`detect_hot_keys` counts rows per key with a partial aggregate and
  returns the few keys above a threshold.  The number of hot keys is bounded
  by rows / threshold, and it is checked before it is used as a filter.
* :func:`sequence_positions` numbers rows 0..n-1 within each group in a given
  order without a single-task window: rows are range-partitioned on
  (key, order), numbered within each partition, and shifted by the counts of
  the earlier partitions of the same key.
* :func:`ordered_neighbors` gives position, group size and the previous row's
  values, using an ordinary window for normal groups and the range layout for
  hot ones.
* :func:`exact_medians` computes exact medians the same two ways.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..session import checkpoint_dir, hot_group_rows

# Above this many hot keys the split is not worth it: every group then goes
# through the range-partitioned path, which is correct for any key layout.
MAX_HOT_KEYS = 10_000
# Tasks that share the rows of one key in a salted join.
SALTS = 32

POS = "_pos"
SIZE = "_n"


@dataclass(frozen=True)
class HotKeys:
    """Keys of one column whose groups are too large for a single task."""

    key: str
    values: tuple = field(default_factory=tuple)
    everything: bool = False
    # Set when the rows handed over are already restricted to the hot keys.
    only_hot: bool = False

    @property
    def empty(self) -> bool:
        return not self.values and not self.everything

    def for_hot_rows(self) -> HotKeys:
        """The same keys, for a table that holds only rows of hot keys."""
        return HotKeys(self.key, self.values, self.everything, only_hot=True)

    def is_hot(self) -> Column:
        if self.everything:
            return F.lit(True)
        if not self.values:
            return F.lit(False)
        return F.col(self.key).isin(list(self.values))

    def split(self, df: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        """(rows of normal groups, rows of hot groups); None for an empty side."""
        if self.everything or self.only_hot:
            return None, df
        if not self.values:
            return df, None
        hot = self.is_hot()
        return df.filter(~hot), df.filter(hot)


NO_HOT_KEYS = HotKeys("object_id")


def detect_hot_keys(df: DataFrame, key: str, threshold: int | None = None) -> HotKeys:
    """Keys with more than ``threshold`` rows.

    Runs one partial aggregate over the key column only, so the scan reads a
    single column.  At most ``MAX_HOT_KEYS + 1`` keys reach the driver.
    """
    limit = threshold if threshold is not None else hot_group_rows(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > limit)
    found = [r[0] for r in counts.select(key).limit(MAX_HOT_KEYS + 1).collect()]
    if len(found) > MAX_HOT_KEYS:
        return HotKeys(key, everything=True)
    return HotKeys(key, tuple(sorted(found)))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def sequence_positions(df: DataFrame, keys: list[str], order: list[Column],
                       pos_col: str = POS, size_col: str = SIZE) -> DataFrame:
    """Number rows 0..n-1 within each key group in ``order`` and attach n.

    Range partitioning on (keys, order) spreads a large group over many
    partitions.  Inside a partition ``monotonically_increasing_id`` follows the
    sort, and the chunk of a key in a partition is contiguous, so a row's
    position is its offset inside the chunk plus the sizes of the key's chunks
    in earlier partitions.  Only one row per (key, partition) is aggregated
    and windowed, so no task sees a whole hot group.  Rows that tie on every
    ordering column get consecutive positions in either order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    # The row ids and the sampled range bounds are only stable within one
    # evaluation, so the laid-out rows are written once to the shared
    # checkpoint folder and every later branch reads that copy.  This cuts the
    # lineage and also survives the loss of an executor.
    laid = (
        df.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_chunk", F.shiftright(F.col("_rid"), 33))
        .checkpoint(eager=True)
    )
    chunks = laid.groupBy(*keys, "_chunk").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *keys, "_chunk", "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias(size_col),
    )
    return (
        laid.join(chunks, [*keys, "_chunk"])
        .withColumn(pos_col, F.col("_offset") + F.col("_rid") - F.col("_first"))
        .drop("_rid", "_chunk", "_first", "_offset")
    )


def ordered_neighbors(df: DataFrame, keys: list[str], order: list[Column], hot: HotKeys,
                      prev_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_pos`` (0-based), ``_n`` and ``_prev_<c>`` within each key group.

    Normal groups use one window over a hash partitioning on the keys; hot
    groups use :func:`sequence_positions` and an equi-join on (keys, pos),
    whose hash spreads a hot group evenly.  A later window on (id, ...) reuses
    the hash partitioning on the id, so chains of windows share one exchange.
    """
    normal, hot_rows = hot.split(df)
    out = []
    if normal is not None:
        w = Window.partitionBy(*keys).orderBy(*order)
        cols = [
            (F.row_number().over(w) - 1).alias(POS),
            F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias(SIZE),
        ]
        cols += [F.lag(c).over(w).alias(f"_prev_{c}") for c in prev_cols]
        out.append(normal.select("*", *cols))
    if hot_rows is not None:
        positioned = sequence_positions(hot_rows, keys, order)
        if prev_cols:
            prev = positioned.select(
                *keys, (F.col(POS) + 1).alias(POS), *[F.col(c).alias(f"_prev_{c}") for c in prev_cols])
            positioned = positioned.join(prev, [*keys, POS], "left")
        out.append(positioned)
    return _union_all(out)


def _running_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key and distinct value: its ``_rows``, the rows before it ``_pos`` and the
    group's size ``_n``, from counts within ranges of values and totals per range."""
    checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
            .repartitionByRange(parts, *keys, value).withColumn("_chunk", F.spark_partition_id())
            .checkpoint(eager=True))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = laid.groupBy(*keys, "_chunk").agg(F.sum("_rows").alias("_total")).select(
        *keys, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_total").over(Window.partitionBy(*keys)).alias(SIZE))
    smaller = Window.partitionBy(*keys, "_chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (laid.join(chunks, [*keys, "_chunk"])
            .withColumn(POS, F.col("_offset") + F.coalesce(F.sum("_rows").over(smaller), F.lit(0)))
            .drop("_chunk", "_offset"))


def exact_medians(df: DataFrame, keys: list[str], value_cols: list[str], hot: HotKeys,
                  suffix: str = "_median") -> DataFrame:
    """Exact median (midpoint for an even count) of each value column per key.

    Normal groups use the built-in ``median``.  For hot groups the rows are
    counted per distinct value, and the one or two values in the middle are picked
    by running counts, so no task holds a whole group or all repeats of one value.
    NULL values are skipped; a group with none gives NULL.
    """
    normal, hot_rows = hot.split(df)
    out = []
    if normal is not None:
        out.append(normal.groupBy(*keys).agg(*[F.median(v).alias(f"{v}{suffix}") for v in value_cols]))
    if hot_rows is not None:
        base = hot_rows.select(*keys).distinct()
        for v in value_cols:
            counts = _running_counts(hot_rows.filter(F.col(v).isNotNull()), keys, v)
            last = F.col(POS) + F.col("_rows") - 1
            lo = F.floor((F.col(SIZE) - 1) / 2)
            hi = F.ceil((F.col(SIZE) - 1) / 2)
            mid = (
                counts.filter(lo.between(F.col(POS), last) | hi.between(F.col(POS), last))
                .groupBy(*keys).agg(F.avg(v).alias(f"{v}{suffix}"))
            )
            base = base.join(mid, keys, "left")
        out.append(base)
    return _union_all(out)


def salted_join(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join one row per key onto large groups, each dealt to ``SALTS`` tasks by the content of its rows."""
    salted = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, [*keys, "_salt"], how).drop("_salt")


def attach_per_key(rows: DataFrame, per_key: DataFrame, key: str, hot: HotKeys, how: str = "inner") -> DataFrame:
    """Join a one-row-per-key table onto many rows per key.

    Rows of normal keys use an ordinary equi-join (the planner picks the
    strategy).  Rows of hot keys are joined to a broadcast of the per-key rows
    of the hot keys only, whose size is bounded by the number of hot keys, so
    the large group is never hashed into one task.
    """
    normal, hot_rows = hot.split(rows)
    out = []
    if normal is not None:
        out.append(normal.join(per_key, key, how))
    if hot_rows is not None:
        if hot.everything:  # too many keys to broadcast
            out.append(salted_join(hot_rows, per_key, [key], how))
        else:
            out.append(hot_rows.join(F.broadcast(per_key.filter(hot.is_hot())), key, how))
    return _union_all(out)


def exact_mean(value: str, window: WindowSpec | None = None) -> Column:
    """The mean of ``value``, or the value itself where all are equal: a rounded
    mean would lie above or below them."""
    low, high, mean = (f(value) if window is None else f(value).over(window) for f in (F.min, F.max, F.avg))
    return F.when(low == high, low).otherwise(mean)


def with_group_mean(df: DataFrame, key: str, value: str, hot: HotKeys, out: str = "_mean") -> DataFrame:
    """Attach the mean of ``value`` over each key group to every row."""
    normal, hot_rows = hot.split(df)
    parts = []
    if normal is not None:
        parts.append(normal.withColumn(out, exact_mean(value, Window.partitionBy(key))))
    if hot_rows is not None:
        means = hot_rows.groupBy(key).agg(exact_mean(value).alias(out))
        parts.append(attach_per_key(hot_rows, means, key, hot))
    return _union_all(parts)
