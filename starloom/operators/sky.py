"""Nearest objects on the sky."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .similar import nearest_examples

AXES = ("x", "y", "z")
SAME = 1e-9  # degrees; angles this close are equal


def directions(objects: DataFrame) -> DataFrame:
    """object_id and the point on the unit sphere of each object with a position."""
    # 0 and 360 degrees are one meridian
    ra, decl = F.radians(F.pmod("ra", F.lit(360.0))), F.radians("decl")
    return objects.where("ra is not null and decl is not null").select(
        "object_id", (F.cos(decl) * F.cos(ra)).alias("x"), (F.cos(decl) * F.sin(ra)).alias("y"), F.sin(decl).alias("z"))


def nearest_on_sky(objects: DataFrame, others: DataFrame, k: int = 4) -> DataFrame:
    """(object_id, neighbour_id, separation) of the one of ``others`` at the smallest
    angle from each object, in degrees; of equally near ones, the lowest id.

    Both tables have object_id, ra and decl in degrees; objects without a position drop
    out. The ``k`` nearest settle nearly all objects; those with more equally near
    neighbours are searched again with a larger ``k``.
    """
    checkpoint_dir(objects.sparkSession)
    objects, others, settled = directions(objects), directions(others), None
    angle = 2 * F.degrees(F.asin(F.least(F.col("distance") / 2, F.lit(1.0))))
    as_near = F.filter("near", lambda n: n["angle"] <= F.col("separation") + SAME)
    while True:
        near = nearest_examples(objects, others, AXES, k).withColumn("angle", angle).groupBy("object_id").agg(
            F.min("angle").alias("separation"), F.collect_list(F.struct("neighbour_id", "angle")).alias("near"))
        found = near.select("object_id", F.array_min(as_near["neighbour_id"]).alias("neighbour_id"), "separation",
                            (F.size(as_near) == k).alias("more")).checkpoint()
        done = found.where("not more").drop("more")
        settled = done if settled is None else settled.unionByName(done)
        if found.where("more").isEmpty():
            return settled
        objects, k = objects.join(found.where("more"), "object_id", "left_semi"), 16 * k
