"""Data-quality reports over a folder of light-curve tables.

* :func:`quarantine_report` counts, per input table and reason, the rows the
  ingest jobs put in quarantine, so data quality can be tracked per load.
* :func:`hot_objects` lists the objects that hold a large share of the
  measurements, with the ones the skew threshold routes to the
  range-partitioned path, so that path and the threshold can be sized.
* :func:`feature_drift` sets the engineered feature columns of labelled and
  unlabelled objects side by side, to check that scoring data looks like the
  training data before a model is applied to it.
* :func:`class_profiles` profiles the same columns per training class
  beside the overall figures, to see which features separate the classes
  and to spot suspicious labels; :func:`class_separation` condenses them
  into one variance ratio per column.
* :func:`sky_crossmatch` finds the labelled object nearest to each unlabelled
  one, to catch sources that are listed in both sets.

Each function takes ``(spark, data_dir)``; the ``*_SQL`` constants state the
same results in DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import HOT_GROUP_ROWS
from ..operators.aggregates import ENGINEERED_SAMPLING, RATIO_COLUMNS, engineered_aggregates, spec_columns
from ..operators.quality import (
    METADATA_REASONS, column_profile, flag_metadata, group_profile, key_load, observation_reason,
    observation_reasons, profile_drift, reason_counts,
)
from ..operators.sky import nearest_on_sky
from ..session import hot_group_rows
from ..sources.schemas import META_COLUMNS
from ..sources.tables import nan_to_null, read_table
from .common import VALID_TEST_OBS, VALID_TRAIN_OBS, meta_sql, metadata, valid_obs
from .common import hot_objects as detect_hot_objects
from .features import engineered_sql

OBSERVATION_TABLES = ("train_observations", "test_observations")
METADATA_TABLES = ("train_metadata", "test_metadata")

# Objects above this share of a table's valid rows are listed by
# hot_objects even when the skew threshold does not route them.
HOT_SHARE = 0.01


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def all_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both metadata tables with ``table_name`` and a ``labelled``
    flag; unlabelled rows get a NULL target.  NaN reads as NULL."""
    cols = ["object_id", *META_COLUMNS, "target", "labelled"]
    train = nan_to_null(read_table(spark, data_dir, "train_metadata")).withColumn("labelled", F.lit(True))
    test = nan_to_null(read_table(spark, data_dir, "test_metadata")) \
        .withColumn("target", F.lit(None).cast("int")).withColumn("labelled", F.lit(False))
    return (train.select(*cols, F.lit("train_metadata").alias("table_name"))
            .unionByName(test.select(*cols, F.lit("test_metadata").alias("table_name"))))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table and reason: quarantined rows, the table's rows and
    their share.  Every (table, reason) pair appears, with 0 when clean.

    Measurements are quarantined for a missing or NaN time, a missing band or
    a band outside 0..5; metadata rows for an unknown label or an id that
    occurs more than once across both metadata tables.  A row is counted under
    the first reason it fails, so a table's counts add up to its quarantine.
    """
    obs = _union([read_table(spark, data_dir, t).select("mjd", "passband", F.lit(t).alias("table_name"))
                  for t in OBSERVATION_TABLES])
    obs_counts = reason_counts(obs, observation_reason(), observation_reasons(), OBSERVATION_TABLES,
                               F.col("table_name"))
    classes = read_table(spark, data_dir, "target_classes").select("class_code")
    flagged = flag_metadata(all_metadata(spark, data_dir), classes)
    meta_counts = reason_counts(flagged, F.col("_reason"), METADATA_REASONS, METADATA_TABLES, F.col("table_name"))
    return obs_counts.unionByName(meta_counts)


def _obs_reason_sql(table: str) -> str:
    no_time, nan_time, no_band, bad_band = observation_reasons()
    return f"""
    SELECT CASE WHEN mjd IS NULL THEN '{no_time}' WHEN isnan(mjd) THEN '{nan_time}'
                WHEN passband IS NULL THEN '{no_band}'
                WHEN passband NOT BETWEEN 0 AND 5 THEN '{bad_band}' END AS reason
    FROM {table}"""


_META_REASON_SQL = f"""
WITH both_ AS (
  SELECT 'train_metadata' AS table_name, object_id, target, true AS labelled FROM train_metadata
  UNION ALL
  SELECT 'test_metadata', object_id, NULL, false FROM test_metadata),
rep AS (SELECT object_id FROM both_ GROUP BY object_id HAVING count(*) > 1)
SELECT table_name,
       CASE WHEN labelled AND (target IS NULL OR target NOT IN (SELECT class_code FROM target_classes)) THEN '{METADATA_REASONS[0]}'
            WHEN object_id IN (SELECT object_id FROM rep) THEN '{METADATA_REASONS[1]}' END AS reason
FROM both_"""


def _count_sql(source: str, table: str, reasons: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{r}' AS reason, count(*) FILTER (WHERE reason = '{r}') AS rows, "
        f"count(*) AS table_rows, CASE WHEN count(*) = 0 THEN NULL "
        f"ELSE (count(*) FILTER (WHERE reason = '{r}'))::DOUBLE / count(*) END AS share FROM ({source})"
        for r in reasons)


QUARANTINE_REPORT_SQL = "\nUNION ALL\n".join(
    [_count_sql(_obs_reason_sql(t), t, observation_reasons()) for t in OBSERVATION_TABLES]
    + [_count_sql(f"SELECT reason FROM ({_META_REASON_SQL}) WHERE table_name = '{t}'", t, METADATA_REASONS)
       for t in METADATA_TABLES])


def hot_objects(spark: SparkSession, data_dir: str, threshold: int | None = None,
                min_share: float = HOT_SHARE) -> DataFrame:
    """Per observation table: the objects holding more valid rows than the
    skew threshold or more than ``min_share`` of the table's valid rows, with
    their row count, share and whether the skew threshold routes them to the
    range-partitioned path.

    The threshold is the session's ``starloom.skew.maxGroupRows`` unless
    given.  At most ``1 / min_share`` objects pass the share test, plus the
    routed ones.
    """
    limit = threshold if threshold is not None else hot_group_rows(spark)
    parts = []
    for table in OBSERVATION_TABLES:
        ids = valid_obs(spark, data_dir, table.split("_")[0]).select("object_id")
        parts.append(key_load(ids, "object_id", limit, min_share)
                     .select(F.lit(table).alias("table_name"), "object_id", "rows", "share", "routed"))
    return _union(parts)


def _hot_sql(table: str, threshold: int = HOT_GROUP_ROWS, min_share: float = HOT_SHARE) -> str:
    return f"""
    SELECT '{table}' AS table_name, object_id, rows, rows::DOUBLE / (SELECT sum(rows) FROM c_{table}) AS share,
           rows > {threshold} AS routed
    FROM c_{table}
    WHERE rows > {threshold} OR rows::DOUBLE / (SELECT sum(rows) FROM c_{table}) > {min_share}"""


HOT_OBJECTS_SQL = f"""
WITH c_train_observations AS (SELECT object_id, count(*) AS rows FROM ({VALID_TRAIN_OBS}) GROUP BY object_id),
     c_test_observations AS (SELECT object_id, count(*) AS rows FROM ({VALID_TEST_OBS}) GROUP BY object_id)
{_hot_sql('train_observations')}
UNION ALL
{_hot_sql('test_observations')}
"""


def _object_features(spark: SparkSession, data_dir: str, which: str, label: bool = False) -> DataFrame:
    """Engineered and sampling features of the objects with valid
    observations, with their metadata (NULL where an object has none) and,
    with ``label``, the training target."""
    obs = valid_obs(spark, data_dir, which)
    feats = engineered_aggregates(obs, ENGINEERED_SAMPLING, hot=detect_hot_objects(obs))
    extra = ["target"] if label else []
    meta = metadata(spark, data_dir, which).select("object_id", *META_COLUMNS, *extra)
    return feats.join(meta, "object_id", "left").select("object_id", *DRIFT_COLUMNS, *extra)


# The profiled columns: every engineered and sampling feature, the flux
# ratios, then the metadata.
DRIFT_COLUMNS = [*spec_columns(ENGINEERED_SAMPLING), *RATIO_COLUMNS, *META_COLUMNS]


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature column, in table order: mean, population deviation and
    missing share over labelled objects and over unlabelled objects, and the
    unlabelled mean's shift in units of the labelled deviation.

    Both sides are the engineered per-object feature table (statistics, time
    and band sampling, flux ratios) beside the object's metadata, over the
    objects that have valid observations.  Each side is one aggregation pass
    per block; the profiles are a few dozen rows.
    """
    train = _object_features(spark, data_dir, "train")
    test = _object_features(spark, data_dir, "test")
    drift = profile_drift(column_profile(train, DRIFT_COLUMNS), column_profile(test, DRIFT_COLUMNS))
    return drift.orderBy("position").select(
        "feature", "train_mean", "train_std", "train_missing", "test_mean", "test_std", "test_missing",
        "mean_shift")


def _profile_sql(source: str, columns: list[str], side: str) -> str:
    parts = []
    for i, c in enumerate(columns):
        x = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT {i} AS position, '{c}' AS feature, avg({x}) AS {side}_mean, stddev_pop({x}) AS {side}_std, "
            f"(count(*) - count({x}))::DOUBLE / count(*) AS {side}_missing FROM ({source})")
    return "\nUNION ALL\n".join(parts)


def _features_sql(valid: str, meta_table: str) -> str:
    meta_cols = ", ".join(f"m.{c}" for c in META_COLUMNS)
    return f"SELECT f.*, {meta_cols} FROM ({engineered_sql(valid, sampling=True)}) f " \
           f"LEFT JOIN ({meta_sql(meta_table)}) m USING (object_id)"


def feature_drift_sql(columns: list[str]) -> str:
    """DuckDB: the drift table for the given feature columns."""
    tr = _profile_sql(_features_sql(VALID_TRAIN_OBS, "train_metadata"), columns, "train")
    te = _profile_sql(_features_sql(VALID_TEST_OBS, "test_metadata"), columns, "test")
    return f"""
    SELECT feature, train_mean, train_std, train_missing, test_mean, test_std, test_missing,
           CASE WHEN train_std > 0 THEN (test_mean - train_mean) / train_std END AS mean_shift
    FROM ({tr}) a JOIN ({te}) b USING (position, feature)
    ORDER BY position
    """


FEATURE_DRIFT_SQL = feature_drift_sql(DRIFT_COLUMNS)


def class_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training class and feature column, in class and table order: the
    class's objects, mean, population deviation and missing share, the
    overall mean and deviation over all labelled objects, and ``gap``, the
    class mean's distance from the overall mean in overall deviations.

    The objects are the labelled ones with valid observations, and the
    columns those of :func:`feature_drift`.  Classes and the overall figures
    come from one rollup aggregate over the per-object table; the result has
    (classes + 1) x columns rows before the overall row is folded in.
    """
    feats = _object_features(spark, data_dir, "train", label=True)
    prof = group_profile(feats, "target", DRIFT_COLUMNS)
    return prof.orderBy("target", "position").select(
        "target", "feature", F.col("rows").alias("objects"), "mean", "std", "missing", "all_mean", "all_std",
        "gap")


def class_profiles_sql(columns: list[str]) -> str:
    """DuckDB: the per-class profile table for the given feature columns."""
    meta_cols = ", ".join(f"m.{c}" for c in META_COLUMNS)
    src = f"""SELECT f.*, {meta_cols}, m.target FROM ({engineered_sql(VALID_TRAIN_OBS, sampling=True)}) f
              JOIN ({meta_sql('train_metadata')}) m USING (object_id) WHERE m.target IS NOT NULL"""
    per_class, overall = [], []
    for i, c in enumerate(columns):
        x = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        per_class.append(
            f"SELECT target, {i} AS position, '{c}' AS feature, count(*) AS objects, avg({x}) AS mean, "
            f"stddev_pop({x}) AS std, (count(*) - count({x}))::DOUBLE / count(*) AS missing "
            f"FROM src GROUP BY target")
        overall.append(f"SELECT {i} AS position, avg({x}) AS all_mean, stddev_pop({x}) AS all_std FROM src")
    return f"""
    WITH src AS ({src}),
    c AS ({chr(10).join(["UNION ALL " + q if k else q for k, q in enumerate(per_class)])}),
    a AS ({chr(10).join(["UNION ALL " + q if k else q for k, q in enumerate(overall)])})
    SELECT target, feature, objects, mean, std, missing, all_mean, all_std,
           CASE WHEN all_std > 0 THEN (mean - all_mean) / all_std END AS gap
    FROM c JOIN a USING (position)
    ORDER BY target, position
    """


CLASS_PROFILES_SQL = class_profiles_sql(DRIFT_COLUMNS)


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature column, strongest first: how much of its variance over the
    labelled objects lies between the training classes.

    ``classes`` and ``objects`` count the classes and objects with a value;
    ``between_ss`` is sum_c n_c (mean_c - mean)^2 and ``within_ss`` is
    sum_c n_c var_c over the classes' present values; ``eta_squared`` is
    between / (between + within), and ``f_ratio`` the one-way variance ratio
    (between / (classes - 1)) / (within / (objects - classes)).  A column
    that is constant within every class has no ratio (NULL); so has one with
    fewer than two classes.  Both come from the per-class profiles of
    :func:`class_profiles`, a few hundred rows.
    """
    feats = _object_features(spark, data_dir, "train", label=True)
    prof = group_profile(feats, "target", DRIFT_COLUMNS).where(F.col("present") > 0)
    n = F.col("present").cast("double")
    sums = prof.groupBy("position", "feature").agg(
        F.count(F.lit(1)).alias("classes"), F.sum("present").alias("objects"),
        F.sum(n * (F.col("mean") - F.col("all_mean")) ** 2).alias("between_ss"),
        F.sum(n * F.col("std") ** 2).alias("within_ss"))
    k, total = F.col("classes"), F.col("objects")
    between, within = F.col("between_ss"), F.col("within_ss")
    f_ratio = F.when((k > 1) & (total > k) & (within > 0),
                     (between / (k - 1)) / (within / (total - k)))
    eta = F.when(between + within > 0, between / (between + within))
    return sums.select("feature", "classes", "objects", "between_ss", "within_ss", eta.alias("eta_squared"),
                       f_ratio.alias("f_ratio"), "position") \
        .orderBy(F.col("f_ratio").desc_nulls_last(), "position").drop("position")


def class_separation_sql(columns: list[str]) -> str:
    """DuckDB: the variance ratio of each feature column across classes."""
    meta_cols = ", ".join(f"m.{c}" for c in META_COLUMNS)
    src = f"""SELECT f.*, {meta_cols}, m.target FROM ({engineered_sql(VALID_TRAIN_OBS, sampling=True)}) f
              JOIN ({meta_sql('train_metadata')}) m USING (object_id) WHERE m.target IS NOT NULL"""
    parts = []
    for i, c in enumerate(columns):
        x = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(f"SELECT {i} AS position, '{c}' AS feature, target, {x} AS x FROM src")
    return f"""
    WITH src AS ({src}),
    v AS ({chr(10).join(["UNION ALL " + q if k else q for k, q in enumerate(parts)])}),
    g AS (SELECT position, feature, avg(x) AS gm FROM v WHERE x IS NOT NULL GROUP BY position, feature),
    c AS (SELECT position, feature, target, count(x) AS n, avg(x) AS cm, var_pop(x) AS cv
          FROM v WHERE x IS NOT NULL GROUP BY position, feature, target),
    s AS (SELECT position, feature, count(*) AS classes, sum(n) AS objects,
                 sum(n * (cm - gm) * (cm - gm)) AS between_ss, sum(n * cv) AS within_ss
          FROM c JOIN g USING (position, feature) GROUP BY position, feature)
    SELECT feature, classes, objects, between_ss, within_ss,
           CASE WHEN between_ss + within_ss > 0 THEN between_ss / (between_ss + within_ss) END AS eta_squared,
           CASE WHEN classes > 1 AND objects > classes AND within_ss > 0
                THEN (between_ss / (classes - 1)) / (within_ss / (objects - classes)) END AS f_ratio
    FROM s ORDER BY f_ratio DESC NULLS LAST, position
    """


CLASS_SEPARATION_SQL = class_separation_sql(DRIFT_COLUMNS)


def sky_crossmatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled object nearest to each unlabelled one on the sky, with its class: a
    separation near 0 means that one source is listed in both sets."""
    objects, labelled = metadata(spark, data_dir), metadata(spark, data_dir, "train")
    classes = labelled.select(F.col("object_id").alias("neighbour_id"), F.col("target").alias("neighbour_class"))
    found = nearest_on_sky(objects, labelled).join(classes, "neighbour_id", "left")
    return objects.select("object_id").join(found, "object_id", "left").select(
        "object_id", "neighbour_id", "neighbour_class", "separation")


SKY_CROSSMATCH_SQL = f"""
WITH a AS ({meta_sql("test_metadata")}), b AS ({meta_sql("train_metadata")}),
p AS (SELECT a.object_id, b.object_id AS neighbour_id, b.target AS neighbour_class,
             2 * degrees(asin(least(1, sqrt(pow(sin(radians(a.decl - b.decl) / 2), 2) + cos(radians(a.decl)) * cos(radians(b.decl))
                                            * pow(sin(radians(a.ra - b.ra) / 2), 2))))) AS angle
      FROM a, b WHERE a.ra + a.decl + b.ra + b.decl IS NOT NULL),
n AS (SELECT *, min(angle) OVER (PARTITION BY object_id) AS separation FROM p),
f AS (SELECT * FROM n WHERE angle <= separation + 1e-9
      QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY neighbour_id) = 1)
SELECT a.object_id, neighbour_id, neighbour_class, separation FROM a LEFT JOIN f USING (object_id)
"""
