"""Tables that jobs write to the shared checkpoint folder, running totals over a
table sorted across partitions, and values worked out once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Work out ``value`` once for all its uses."""
    return F.transform(F.array(value), use)[0]


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder."""
    return work_dir(spark, f"llm-{name}-{uuid.uuid4().hex}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """The table, written once and read back: later steps neither repeat the work
    nor depend on the executors that did it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among ``dropped``. These ids are written
    first: Spark then knows how few they are and need not shuffle all texts."""
    ids = staged(dropped.select("doc_id").where("doc_id is not null").distinct(), "dropped")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def with_running_total(df: DataFrame, order: list[Column], amount: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over all rows sorted before this one.

    Rows are dealt to partitions by ranges of ``order`` and summed within each;
    only one sum per partition passes through a single task.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    dealt = staged(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    sums = dealt.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(F.broadcast(sums), "_part")
            .withColumn(total, F.col("_before") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("_part", "_before"))
