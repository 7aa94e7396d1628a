"""Runnable preparation tables: keys, labels, weights, folds, imputation,
scaling and batches, over a folder of light-curve tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare as prep
from ..operators.aggregates import BASIC, BASIC_SAMPLING, aggregate_by_spec, join_metadata, spec_columns
from ..session import checkpoint_dir
from ..sources.tables import read_table
from .common import VALID_TEST_OBS, VALID_TRAIN_OBS, hot_objects, metadata, raw_obs, valid_obs
from .features import AGGREGATE_BY_SPEC_SQL, basic_sampling_sql


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object id that occurs in the unlabelled observations, once."""
    return raw_obs(spark, data_dir).select("object_id").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT object_id FROM test_observations"


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled objects per class."""
    return metadata(spark, data_dir, "train").groupBy("target").agg(F.count(F.lit(1)).alias("n_objects"))


CLASS_COUNTS_SQL = "SELECT target, count(*) AS n_objects FROM train_metadata GROUP BY target"


def observations_for_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """All observation rows, valid or not, of the deep-field training objects."""
    ids = metadata(spark, data_dir, "train").filter(F.col("ddf") == 1).select("object_id")
    return read_table(spark, data_dir, "train_observations").join(ids, "object_id", "left_semi")


OBSERVATIONS_FOR_FOLD_SQL = """
SELECT object_id, mjd, passband, flux, flux_err, detected
FROM train_observations WHERE object_id IN (SELECT object_id FROM train_metadata WHERE ddf = 1)
"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and unlabelled observations in one table by column name, with
    their source; every row kept as stored."""
    train = read_table(spark, data_dir, "train_observations").withColumn("source", F.lit("train"))
    test = read_table(spark, data_dir, "test_observations").withColumn("source", F.lit("test"))
    return train.unionByName(test)


UNION_BATCHES_SQL = """
SELECT *, 'train' AS source FROM train_observations
UNION ALL
SELECT *, 'test' AS source FROM test_observations
"""


def basic_features(spark: SparkSession, data_dir: str, which: str = "train") -> DataFrame:
    """The basic preset per object, left-joined to the metadata of the same set."""
    obs = valid_obs(spark, data_dir, which)
    feats = aggregate_by_spec(obs, BASIC, hot=hot_objects(obs))
    return join_metadata(feats, metadata(spark, data_dir, which))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label split off, excluded columns dropped, features packed in the saved order."""
    table = basic_features(spark, data_dir)
    features = prep.feature_columns(table, prep.PERCEPTRON_EXCLUDED)
    packed = prep.pack_features(table, features, keep=("object_id", "target"))
    return packed.select("object_id", "features", F.col("target").alias("label"))


_SELECTED = ["flux_min", "flux_max", "flux_mean", "flux_median", "flux_std", "flux_skew", "flux_err_min",
             "flux_err_max", "flux_err_mean", "flux_err_median", "flux_err_std", "flux_err_skew", "detected_mean",
             "ra", "hostgal_photoz", "hostgal_photoz_err", "mwebv"]
SELECT_FEATURES_SQL = f"""
SELECT object_id, [{', '.join(f'CAST({c} AS DOUBLE)' for c in _SELECTED)}] AS features, target AS label
FROM ({AGGREGATE_BY_SPEC_SQL})
"""


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic training table with every missing feature or metadata value set to 0."""
    table = basic_features(spark, data_dir)
    return prep.impute_zero(table, [c for c in table.columns if c not in ("object_id", "target")])


def _zero_sql() -> str:
    cols = ["flux_min", "flux_max", "flux_mean", "flux_median", "flux_std", "flux_skew", "flux_err_min",
            "flux_err_max", "flux_err_mean", "flux_err_median", "flux_err_std", "flux_err_skew", "detected_mean",
            "ra", "decl", "gal_l", "gal_b", "ddf", "hostgal_specz", "hostgal_photoz", "hostgal_photoz_err",
            "distmod", "mwebv"]
    body = ", ".join(f"coalesce({c}, 0) AS {c}" if c == "ddf" else f"coalesce({c}, 0.0) AS {c}" for c in cols)
    return f"SELECT object_id, {body}, target FROM ({AGGREGATE_BY_SPEC_SQL})"


IMPUTE_ZERO_SQL = _zero_sql()

SAMPLING_COLUMNS = spec_columns(BASIC_SAMPLING)


def sampling_features(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    obs = valid_obs(spark, data_dir, which)
    return aggregate_by_spec(obs, BASIC_SAMPLING, hot=hot_objects(obs))


def _as_double(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("object_id", *[F.col(c).cast("double").alias(c) for c in cols])


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled features with each missing value set to the training mean."""
    train = _as_double(sampling_features(spark, data_dir, "train"), SAMPLING_COLUMNS)
    test = _as_double(sampling_features(spark, data_dir, "test"), SAMPLING_COLUMNS)
    model = prep.MeanImputer(inputCols=SAMPLING_COLUMNS).fit(train)
    return model.transform(test)


def _means_sql() -> str:
    means = ", ".join(f"coalesce(avg({c}), 0.0) AS {c}" for c in SAMPLING_COLUMNS)
    return f"SELECT {means} FROM ({basic_sampling_sql(VALID_TRAIN_OBS)})"


IMPUTE_MEAN_SQL = f"""
WITH m AS ({_means_sql()})
SELECT t.object_id, {', '.join(f'coalesce(CAST(t.{c} AS DOUBLE), m.{c}) AS {c}' for c in SAMPLING_COLUMNS)}
FROM ({basic_sampling_sql(VALID_TEST_OBS)}) t, m
"""


def standardized_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled and unlabelled features, both imputed with training means, then centred
    and scaled with the training mean and population deviation."""
    checkpoint_dir(spark)
    # both fits and the caller read the labelled features: one row per object, aggregated once
    train = _as_double(sampling_features(spark, data_dir, "train"), SAMPLING_COLUMNS).checkpoint()
    test = _as_double(sampling_features(spark, data_dir, "test"), SAMPLING_COLUMNS)
    imputer = prep.MeanImputer(inputCols=SAMPLING_COLUMNS).fit(train)
    scaler = prep.PopulationScaler(inputCols=SAMPLING_COLUMNS).fit(imputer.transform(train))
    return scaler.transform(imputer.transform(train)), scaler.transform(imputer.transform(test))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled features on the scale of the labelled ones."""
    return standardized_features(spark, data_dir)[1]


STANDARDIZE_SQL = f"""
WITH m AS ({_means_sql()}),
ti AS (SELECT {', '.join(f'coalesce(CAST(t.{c} AS DOUBLE), m.{c}) AS {c}' for c in SAMPLING_COLUMNS)}
       FROM ({basic_sampling_sql(VALID_TRAIN_OBS)}) t, m),
s AS (SELECT {', '.join(f'avg({c}) AS mu_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 '
                        f'ELSE stddev_pop({c}) END AS sd_{c}' for c in SAMPLING_COLUMNS)} FROM ti)
SELECT t.object_id, {', '.join(f'(coalesce(CAST(t.{c} AS DOUBLE), m.{c}) - s.mu_{c}) / s.sd_{c} AS {c}'
                               for c in SAMPLING_COLUMNS)}
FROM ({basic_sampling_sql(VALID_TEST_OBS)}) t, m, s
"""


def class_code_list(spark: SparkSession, data_dir: str) -> tuple[int, ...]:
    """Ascending class codes of the class table (one row per class)."""
    from .common import target_classes
    return tuple(sorted(int(r[0]) for r in target_classes(spark, data_dir).select("class_code").collect()))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label index and one-hot vector per labelled object, codes ascending."""
    codes = class_code_list(spark, data_dir)
    labels = metadata(spark, data_dir, "train").select("object_id", "target")
    return prep.encode_labels(labels, codes=codes).select("object_id", "label_index", "onehot")


ENCODE_LABELS_SQL = """
WITH c AS (SELECT class_code, CAST(row_number() OVER (ORDER BY class_code) - 1 AS INTEGER) AS idx,
                  count(*) OVER () AS k FROM target_classes)
SELECT m.object_id, c.idx AS label_index,
       list_transform(range(c.k), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END) AS onehot
FROM train_metadata m JOIN c ON m.target = c.class_code
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight N / n_class per labelled object (true division)."""
    labels = metadata(spark, data_dir, "train").select("object_id", "target")
    return prep.class_weights(labels).select("object_id", "target", "weight")


CLASS_WEIGHTS_SQL = """
SELECT object_id, target, (count(*) OVER ())::DOUBLE / count(*) OVER (PARTITION BY target) AS weight
FROM train_metadata
"""


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Seeded, shuffled, class-balanced folds 1..k of the labelled objects."""
    labels = metadata(spark, data_dir, "train").select("object_id", "target")
    return prep.stratified_folds(labels, k, seed).select("object_id", "target", "fold")


def approximate_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Folds 1..k from a seeded hash of the id."""
    labels = metadata(spark, data_dir, "train").select("object_id", "target")
    return prep.approximate_folds(labels, k, seed).select("object_id", "target", "fold")


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled full batches of 32 training objects for epochs 0..2, seed 0."""
    objects = metadata(spark, data_dir, "train").select("object_id")
    return prep.training_batches(objects, epochs=(0, 1, 2), batch_size=32, seed=0)
