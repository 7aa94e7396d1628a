"""Ingest jobs: read with declared schemas, validate, quarantine, write.

Invalid rows are not dropped silently: they are written, with their original
values, to a quarantine table beside the validated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import flag_metadata, observation_reason
from ..sources.schemas import META_COLUMNS
from ..sources.sinks import new_run_dir
from ..sources.tables import nan_to_null, read_table, valid_measurement
from .common import VALID_TEST_OBS, meta_sql


def ingest_observations(spark: SparkSession, data_dir: str, table: str = "test_observations",
                        out_dir: str | None = None) -> DataFrame:
    """Validated observations (NaN read as NULL), with the rows lacking a time
    or a known band written to a quarantine table."""
    out = (out_dir or new_run_dir(spark, f"ingest-{table}")).rstrip("/")
    raw = read_table(spark, data_dir, table)
    ok = valid_measurement()
    raw.filter(~ok).withColumn("reason", observation_reason()) \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    nan_to_null(raw.filter(ok)).write.mode("errorifexists").parquet(f"{out}/observations")
    return spark.read.parquet(f"{out}/observations")


INGEST_OBSERVATIONS_SQL = VALID_TEST_OBS


def ingest_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled and unlabelled metadata as one object table with a label flag.

    A labelled row with a code outside the class table, and every row of an
    id that occurs more than once across both tables, go to the quarantine
    with the reason.
    """
    out = (out_dir or new_run_dir(spark, "ingest-metadata")).rstrip("/")
    train = nan_to_null(read_table(spark, data_dir, "train_metadata")).withColumn("labelled", F.lit(True))
    test = nan_to_null(read_table(spark, data_dir, "test_metadata")) \
        .withColumn("target", F.lit(None).cast("int")).withColumn("labelled", F.lit(False))
    cols = ["object_id", *META_COLUMNS, "target", "labelled"]
    both = train.select(*cols).unionByName(test.select(*cols))
    classes = read_table(spark, data_dir, "target_classes").select("class_code")
    flagged = flag_metadata(both, classes, reason_col="reason")
    bad = F.col("reason").isNotNull()
    flagged.filter(bad).select(*cols, "reason").write.mode("errorifexists").parquet(f"{out}/quarantine")
    flagged.filter(~bad).select(*cols).write.mode("errorifexists").parquet(f"{out}/metadata")
    return spark.read.parquet(f"{out}/metadata")


_META_SQL_COLS = "object_id, ra, decl, gal_l, gal_b, ddf, hostgal_specz, hostgal_photoz, hostgal_photoz_err, " \
                 "distmod, mwebv"
INGEST_METADATA_SQL = f"""
WITH both_ AS (
  SELECT {_META_SQL_COLS}, target, true AS labelled FROM ({meta_sql('train_metadata')})
  UNION ALL
  SELECT {_META_SQL_COLS}, CAST(NULL AS INTEGER) AS target, false AS labelled FROM ({meta_sql('test_metadata')})),
rep AS (SELECT object_id FROM both_ GROUP BY object_id HAVING count(*) > 1)
SELECT * FROM both_
WHERE object_id NOT IN (SELECT object_id FROM rep)
  AND (NOT labelled OR target IN (SELECT class_code FROM target_classes))
"""
