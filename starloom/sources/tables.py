"""Readers for the light-curve tables.

Tables are read with declared schemas from Parquet (the default) or from CSV
files with a header.  ``NaN`` is turned into NULL on read so every later
operator sees one kind of missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import BANDS, DEFAULT_COLUMNS, SeriesColumns
from .schemas import SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known tables with its declared schema.

    CSV columns are found by the names in the header, in any order; all files of a
    table must have the same header.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        text = spark.read.option("header", True).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)
        return text.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def valid_measurement(cols: SeriesColumns = DEFAULT_COLUMNS, bands: tuple[int, ...] = BANDS) -> Column:
    """True for a row with a time and a known band (NaN time counts as missing)."""
    time = F.col(cols.time)
    band = F.col(cols.band)
    return (
        time.isNotNull() & ~F.isnan(time) & band.isNotNull()
        & band.between(min(bands), max(bands))
    )


def read_observations(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Observations with NaN read as NULL, all rows kept (valid or not)."""
    return nan_to_null(read_table(spark, data_dir, name, fmt))


def valid_observations(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
                       cols: SeriesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Observations that carry a time and a known band, NaN read as NULL.

    The validity test runs before the NaN conversion so it is a plain
    comparison Catalyst pushes into the Parquet scan.
    """
    raw = read_table(spark, data_dir, name, fmt)
    return nan_to_null(raw.filter(valid_measurement(cols)))


def read_metadata(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, name, fmt))


def read_target_classes(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "target_classes", fmt)
