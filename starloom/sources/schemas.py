"""Declared schemas of the input tables.  Inputs are always read with these,
never inferred, so a changed file fails loudly instead of shifting types."""

from __future__ import annotations

from pyspark.sql import types as T

OBSERVATIONS = T.StructType([
    T.StructField("object_id", T.LongType(), True),
    T.StructField("mjd", T.DoubleType(), True),
    T.StructField("passband", T.IntegerType(), True),
    T.StructField("flux", T.DoubleType(), True),
    T.StructField("flux_err", T.DoubleType(), True),
    T.StructField("detected", T.IntegerType(), True),
])

_META_FIELDS = [
    T.StructField("object_id", T.LongType(), True),
    T.StructField("ra", T.DoubleType(), True),
    T.StructField("decl", T.DoubleType(), True),
    T.StructField("gal_l", T.DoubleType(), True),
    T.StructField("gal_b", T.DoubleType(), True),
    T.StructField("ddf", T.IntegerType(), True),
    T.StructField("hostgal_specz", T.DoubleType(), True),
    T.StructField("hostgal_photoz", T.DoubleType(), True),
    T.StructField("hostgal_photoz_err", T.DoubleType(), True),
    T.StructField("distmod", T.DoubleType(), True),
    T.StructField("mwebv", T.DoubleType(), True),
]

TEST_METADATA = T.StructType(list(_META_FIELDS))
TRAIN_METADATA = T.StructType([*_META_FIELDS, T.StructField("target", T.IntegerType(), True)])

META_COLUMNS = [f.name for f in _META_FIELDS[1:]]

TARGET_CLASSES = T.StructType([
    T.StructField("class_code", T.IntegerType(), True),
    T.StructField("weight", T.DoubleType(), True),
])

SCHEMAS = {
    "train_observations": OBSERVATIONS,
    "test_observations": OBSERVATIONS,
    "train_metadata": TRAIN_METADATA,
    "test_metadata": TEST_METADATA,
    "target_classes": TARGET_CLASSES,
}
