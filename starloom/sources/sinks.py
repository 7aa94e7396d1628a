"""Writers for predictions, staged batches and training reports.

Every writer produces a folder of part files, written by the executors in
parallel; a single file is produced only when asked for.  Staging is append
only: a batch written again gets a newer attempt number, and reading the
stage keeps only the newest attempt of each batch, so a rerun after a stop
neither duplicates nor loses rows and nothing has to be deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's outputs."""
    return work_dir(spark, f"runs/{purpose}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}")


def submission_name(model: str, score: float) -> str:
    """File name carrying the model name and the pooled score to 5 decimals."""
    return f"subm_{model}{round(float(score), 5)}"


def write_predictions(df: DataFrame, out_dir: str, model: str, score: float, key: str = "object_id",
                      single_file: bool = False, mode: str = "overwrite") -> str:
    """Write the prediction table as CSV with a header, sorted by id.

    ``mode='overwrite'`` replaces an earlier output of the same name instead of
    appending to it.  The sort is a range partitioning, so the part files are
    in id order without a single task; ``single_file`` coalesces to one file.
    """
    path = f"{out_dir.rstrip('/')}/{submission_name(model, score)}.csv"
    ordered = df.orderBy(key)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode(mode).option("header", True).csv(path)
    return path


def read_predictions(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


class StagingTable:
    """Append-only table of scored batches, idempotent by batch id."""

    def __init__(self, spark: SparkSession, path: str, batch_col: str = "batch"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.batch_col = batch_col

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch's rows under a new attempt number."""
        attempt = time.time_ns()
        (df.withColumn(self.batch_col, F.lit(int(batch_id)).cast("int"))
           .withColumn("_attempt", F.lit(attempt).cast("long"))
           .write.mode("append").partitionBy(self.batch_col).parquet(self.path))

    def read(self) -> DataFrame:
        """All batches, each from its newest attempt only."""
        staged = self.spark.read.parquet(self.path)
        newest = staged.groupBy(self.batch_col).agg(F.max("_attempt").alias("_attempt"))
        out = staged.join(newest, [self.batch_col, "_attempt"], "left_semi").drop("_attempt")
        cols = [c for c in out.columns if c != self.batch_col]
        return out.select(*cols, F.col(self.batch_col).cast("int").alias(self.batch_col))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> str:
    """Write a report table (grid results, loss curves) to a fresh path."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", header).csv(path)
    else:
        writer.parquet(path)
    return path
