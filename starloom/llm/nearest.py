"""Nearest neighbours by inner product from randomly rotated one-bit codes.

A vector is turned by a random rotation and keeps one bit for each coordinate, its
length, and how well its bits point along it. From these a query's inner product
with every vector is estimated, with a bound on the error. Some of the likeliest vectors are
compared exactly, then all others whose upper bound reaches the k-th best of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import staged

NEIGHBOURS = 20
QUERY_FLOATS = 1 << 20   # numbers in one broadcast block of queries
CODES_AT_ONCE = 8192
PAIRS_AT_ONCE = 1 << 21    # of queries and codes
CERTAINTY = 3.0          # standard errors between an estimate and its bounds
LIKELY = 8               # times k vectors are compared exactly before the others are judged
SEED = 17

CODED = "vec_id long, embedding array<double>, code binary, length double, along double"
FOUND = "query_id long, vec_id long, score double"


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Vectors with an id, of the most frequent width, neither zero nor holding a null
    or non-finite number, as doubles; and that width."""
    value = F.col("embedding").cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"))
               .where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)))
    common = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 0
    return vectors.where(F.size("embedding") == width), width


def coded(vectors: DataFrame, width: int) -> DataFrame:
    """The index: every vector with its code, length and correction."""
    def code(batches):
        turn = rotation(width)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("embedding"), width)
                length = np.sqrt(np.square(x).sum(axis=1))
                turned = x @ turn / length[:, None]
                bits = np.packbits(turned > 0, axis=1)
                along = np.abs(turned).sum(axis=1) / np.sqrt(width)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id"), batch.column("embedding"), pa.array([b.tobytes() for b in bits], pa.binary()),
                    pa.array(length), pa.array(along)], ["vec_id", "embedding", "code", "length", "along"])

    return vectors.mapInArrow(code, CODED)


def _least_score(estimate: np.ndarray, queries: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """A bound from below on each query's k-th best score: the k-th best exact one of the likeliest vectors."""
    tried = LIKELY * k
    if x.shape[0] <= tried:
        return np.full(len(queries), -np.inf)
    likely = np.argpartition(-estimate, tried - 1, axis=1)[:, :tried]
    exact = np.einsum("qd,qkd->qk", queries, x[likely])
    exact[np.take_along_axis(estimate, likely, axis=1) == -np.inf] = -np.inf
    return np.partition(exact, tried - k, axis=1)[:, tried - k]


def _best(ids: np.ndarray, queries: np.ndarray, k: int, vec_id: np.ndarray, x: np.ndarray, signs: np.ndarray,
          length: np.ndarray, along: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best of some coded vectors: query, vector and exact score."""
    width = queries.shape[1]
    size = np.sqrt(np.square(queries).sum(axis=1))
    turned = (queries @ rotation(width)).astype(np.float32)
    estimate = (turned @ signs.T) * (length / along / np.sqrt(width)).astype(np.float32)
    error = CERTAINTY * length * np.sqrt((1 / along ** 2 - 1).clip(0) / max(width - 1, 1))
    error = size[:, None].astype(np.float32) * error.astype(np.float32) + 1e-5 * size[:, None] * length
    estimate[ids[:, None] == vec_id] = -np.inf
    floor = _least_score(estimate, queries, x, k) - 1e-9 * size * length.max()
    near = (estimate + error >= floor[:, None]) & (estimate > -np.inf)
    found = []
    for i, query in enumerate(queries):
        v = np.flatnonzero(near[i])
        v = v[x[v] @ query >= floor[i]]
        score = (query * x[v]).sum(axis=1)  # equal vectors get equal scores
        order = np.lexsort((vec_id[v], -score))[:k]
        found.append((np.full(len(order), ids[i]), vec_id[v[order]], score[order]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _search_block(index: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The k best vectors for each query in every part of the index."""
    shared = index.sparkSession.sparkContext.broadcast((ids, queries))  # at most QUERY_FLOATS numbers, about

    def search(batches):
        ids, queries = shared.value
        step = PAIRS_AT_ONCE // CODES_AT_ONCE
        for whole in batches:
            for at in range(0, whole.num_rows, CODES_AT_ONCE):
                batch = whole.slice(at, CODES_AT_ONCE)
                bits = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                signs = np.unpackbits(bits, axis=1, count=queries.shape[1]).astype(np.float32) * 2 - 1
                vec_id, length, along = (batch.column(c).to_numpy() for c in ("vec_id", "length", "along"))
                x = _matrix(batch.column("embedding"), queries.shape[1])
                for q in range(0, len(ids), step):
                    found = _best(ids[q:q + step], queries[q:q + step], k, vec_id, x, signs, length, along)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    return index.mapInArrow(search, FOUND)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score, the inner product, of the k
    vectors nearest to each query, ties by the smaller id. Both tables have vec_id and
    embedding; a vector is never its own neighbour.

    Vectors that are null, zero, of another width than most, or hold a null or
    non-finite number take no part. Queries pass in blocks; each block scans the whole
    index, and only its best vectors of each part are gathered.
    """
    vectors, width = usable_vectors(vectors)
    queries = queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct().join(vectors, "vec_id")
    count = queries.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index, blocks, found = staged(coded(vectors, width), "codes"), -(-count * width // QUERY_FLOATS), None
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow().combine_chunks()
        if block.num_rows:
            ids, x = block["vec_id"].to_numpy(), _matrix(block["embedding"].combine_chunks(), width)
            part = staged(_search_block(index, ids, x, k), "neighbours")
            found = part if found is None else found.unionByName(part)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
