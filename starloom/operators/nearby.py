"""What a measurement's neighbours in time say about it.

Only measurements a few days apart are compared, so an object's time is cut into cells:
an object with very many measurements is then spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cell(time: Column, days: float) -> Column:
    return F.floor(time / days)


def lone_spikes(obs: DataFrame, days: float = 15, ratio: float = 20, least: int = 3) -> DataFrame:
    """(object_id, mjd, size) of measurements whose |flux| (size) is more than ``ratio``
    times that of all others of the object at most ``days`` away, if there are ``least``.

    ``obs`` holds each measurement once. A spike towers over its own cell and the ones
    beside it, which leaves few candidates; only these are compared with measurements.
    """
    width = days / 2.5  # rows of adjoining cells are less than ``days`` apart, rows in reach at most 3 cells
    rows = obs.where("flux is not null").select("object_id", "mjd", F.abs("flux").alias("size"), _cell(F.col("mjd"), width).alias("cell"))
    cells = rows.groupBy("object_id", "cell").agg(F.max(F.struct("size", "mjd")).alias("top"))
    by_cell = Window.partitionBy("object_id").orderBy("cell")
    beside = F.greatest(F.max("top.size").over(by_cell.rangeBetween(-1, -1)), F.max("top.size").over(by_cell.rangeBetween(1, 1)))
    tops = cells.withColumn("beside", F.coalesce(beside, F.lit(0.0))).where(F.col("top.size") > ratio * F.col("beside"))
    tops = tops.select("object_id", F.col("top.mjd").alias("at"), F.col("top.size").alias("top"),
                       F.explode(F.sequence(F.col("cell") - 3, F.col("cell") + 3)).alias("cell"))
    near = rows.join(tops, ["object_id", "cell"]).where(F.abs(F.col("mjd") - F.col("at")) <= days)
    own = (F.col("mjd") == F.col("at")) & (F.col("size") == F.col("top"))
    return near.groupBy("object_id", "at", "top").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(own).alias("own"), F.max(F.when(~own, F.col("size"))).alias("other")).where(
        (F.col("rows") > least) & (F.col("own") == 1) & (F.col("top") > ratio * F.col("other"))).select(
        "object_id", F.col("at").alias("mjd"), F.col("top").alias("size"))


def cleaned(obs: DataFrame) -> DataFrame:
    """Each measurement once, with ``spike``: true for a flux that nothing nearby supports."""
    obs = obs.distinct()
    spikes = lone_spikes(obs).withColumn("spike", F.lit(True))
    return obs.withColumn("size", F.abs("flux")).join(spikes, ["object_id", "mjd", "size"], "left").select(
        *obs.columns, F.coalesce("spike", F.lit(False)).alias("spike"))


def colours(obs: DataFrame, days: float = 5, last_band: int = 5) -> DataFrame:
    """(object_id, band, mjd, gap_days, colour): each detection beside the nearest one in
    the next band, if at most ``days`` away; ties go to the earlier one.

    The colour is the difference in magnitude. Of detections in one band at one time,
    the brightest counts. Partners are copied to all cells in their reach.
    """
    width = 4 * days
    seen = obs.where("detected = 1 and flux > 0").groupBy("object_id", F.col("passband").alias("band"), "mjd").agg(F.max("flux").alias("flux"))
    time, none = F.col("mjd"), F.lit(None)
    reached = F.sequence(_cell(time - days, width), _cell(time + days, width))
    # a row is looked at as itself in its own band, and as a partner in the band before
    roles = F.concat(F.array(F.struct("band", _cell(time, width).alias("cell"), F.lit(True).alias("own"))),
                     F.transform(reached, lambda c: F.struct((F.col("band") - 1).alias("band"), c.alias("cell"), F.lit(False).alias("own"))))
    rows = seen.select("object_id", "mjd", "flux", F.explode(roles).alias("r")).select("object_id", "mjd", "flux", "r.*")
    rows = rows.where(F.col("band").between(0, last_band - 1))
    partner = F.when(~F.col("own"), F.struct("mjd", "flux")).otherwise(none)
    group = Window.partitionBy("object_id", "band", "cell")
    rows = rows.withColumn("before", F.last(partner, True).over(group.orderBy("mjd"))).withColumn(
        "after", F.last(partner, True).over(group.orderBy(F.desc("mjd")))).where("own")
    earlier = F.col("after").isNull() | (time - F.col("before.mjd") <= F.col("after.mjd") - time)
    rows = rows.withColumn("partner", F.when(F.col("before").isNotNull() & earlier, F.col("before")).otherwise(F.col("after")))
    return rows.withColumn("gap_days", F.col("partner.mjd") - time).where(F.abs("gap_days") <= days).select(
        "object_id", "band", "mjd", "gap_days", (-2.5 * F.log10(F.col("flux") / F.col("partner.flux"))).alias("colour"))
