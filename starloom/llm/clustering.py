"""Group vectors around centroids without comparing every vector with every centroid.

Each vector remembers a lower bound on its distance to all centroids but its own. When
centroids move, the bound must fall by as much as any of them can have come nearer. For
the vectors of one cluster, which lie in a ball, this is less than the centroid's whole
way: seen from the middle of that way, only what points along it comes nearer. A vector
nearer to its own centroid than its bound keeps its cluster; only the others are
compared with all centroids. Vectors are whole numbers, so that results are exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import staged

WIDTH = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
EXACT_IN_DOUBLES = 1 << 22  # products of smaller numbers add up without rounding
LARGEST = 1 << 27           # squared distances of larger numbers overflow

STATE = "vec_id long, x array<long>, cluster int, distance long, lower double"


def whole_vectors(vectors: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """vec_id and x, the components times ``scale``, rounded down. Left out are rows
    without an id, of another width, or with a component that is null, not finite or
    beyond LARGEST."""
    value = F.transform("embedding", lambda v: v.cast("double") * scale)
    fine = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("x"))
            .where(F.col("vec_id").isNotNull() & (F.size("x") == width) & fine)
            .withColumn("x", F.transform("x", lambda v: F.floor(v))))


def approaches(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    A point sees a centroid that moves by D come nearer by D * cos(a) at most, where a is
    the angle between the way and the point, seen from the middle of the way. The ball of
    a cluster spans a range of angles; its smallest one counts.
    """
    move, middle = new - old, (new + old) / 2
    way = np.sqrt(np.square(move).sum(axis=1))
    seen = old[:, None, :] - middle[None, :, :]  # cluster, moved centroid
    far = np.sqrt(np.square(seen).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((seen * move).sum(axis=2) / (far * way), -1, 1))
        angle = angle - np.arcsin(radius[:, None] / far)
    angle = np.where(radius[:, None] < far, np.maximum(angle, 0), 0)
    nearer = np.where(way > 0, way * np.maximum(np.cos(np.nan_to_num(angle)), 0), 0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1) * (1 + 1e-9) + 1e-6


def _assigner(centroids: np.ndarray, nearer: np.ndarray):
    """Move each vector to its nearest centroid, ties to the first."""

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            cluster = batch.column("cluster").to_numpy().copy()
            distance = np.square(x - centroids[cluster]).sum(axis=1)
            lower = batch.column("lower").to_numpy() - nearer[cluster]
            unsure = np.flatnonzero(np.sqrt(distance) >= lower)
            if len(unsure):
                small = max(np.abs(x).max(), np.abs(centroids).max()) < EXACT_IN_DOUBLES
                y, c = (v.astype(np.float64 if small else np.int64) for v in (x[unsure], centroids))
                every = np.square(y).sum(axis=1)[:, None] - 2 * (y @ c.T) + np.square(c).sum(axis=1)
                cluster[unsure] = nearest = every.argmin(axis=1)
                row = np.arange(len(unsure))
                distance[unsure] = every[row, nearest]
                every = every.astype(np.float64)
                every[row, nearest] = np.inf
                lower[unsure] = np.sqrt(every.min(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("x"), pa.array(cluster), pa.array(distance),
                                              pa.array(lower)], ["vec_id", "x", "cluster", "distance", "lower"])

    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector (vec_id, x of whole numbers) to a cluster; also return the centroids.

    The first centroids are the vectors with the smallest hashed ids. Each round assigns
    all vectors and moves every centroid to the mean of its vectors, rounded down; one
    without vectors stays. After the rounds, vectors are assigned once more. The table has
    vec_id, x, cluster and distance (squared). With fewer vectors than clusters, each is a
    centroid; rows with equal ids count one by one.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(hashed, "x").limit(clusters).select("x").collect()
    if not first:
        return vectors.select("vec_id", "x", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, 0), np.int64)
    centroids = np.array([row["x"] for row in first], dtype=np.int64)
    state, nearer = vectors.select("vec_id", "x", F.lit(0).alias("cluster"), F.lit(0.0).alias("lower")), np.zeros(len(first))
    for left in range(rounds, -1, -1):
        state = staged(state.mapInArrow(_assigner(centroids, nearer), STATE), "clusters")
        if left:
            sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("far"),
                                                *[F.sum(F.col("x")[d]).alias(f"x{d}") for d in range(centroids.shape[1])])
            moved, radius = centroids.copy(), np.zeros(len(centroids))
            for row in sums.collect():  # one row for each cluster
                moved[row["cluster"]] = [total // row["n"] for total in row[3:]]
                radius[row["cluster"]] = row["far"] ** 0.5
            nearer = approaches(centroids.astype(float), moved.astype(float), radius)
            centroids = moved
    return state.drop("lower"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, its squared distance to the centroid, the
    sums of these over the cluster and over all, and a digest of the centroid."""
    state, centroids = cluster_vectors(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    sums = {row["cluster"]: row["inertia"] for row in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, sums.get(k, 0), sum(sums.values()), digest) for k, digest in digests]
    each = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
