"""Exact nearest examples of many rows among a smaller labelled table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

BLOCK_EXAMPLES = 100_000  # examples in one broadcast
PAIRS_AT_ONCE = 1 << 21    # distances that a task holds


def _nearest(x: np.ndarray, ids: np.ndarray, y: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, example and distance of at least the k nearest examples of each row. Matrix
    products find them roughly; only those in question are measured exactly.

    None of the k nearest is farther away than the k-th of a part of the examples, and
    finding that one takes less time than finding the k-th of all.
    """
    own, other = np.square(x).sum(axis=1)[:, None], np.square(y).sum(axis=1)
    rough = x @ (-2 * y.T)
    rough += own
    rough += other
    limit = np.full((len(x), 1), np.inf)
    if len(y) > k:
        limit = _kth(rough[:, :max(len(y) // 3, 100 * k)], k)
        if np.isnan(limit).any():  # infinite features
            limit = _kth(rough, k)
    row, example = np.divmod(np.flatnonzero(rough <= limit + 1e-9 * (own + other.max())), len(y))
    return row, ids[example], np.sqrt(np.square(x[row] - y[example]).sum(axis=1))


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    return np.partition(values, k - 1, axis=1)[:, k - 1:k]


def _search(shared, k: int, width: int):
    """Improve each row's running list of the k nearest with one block of examples."""

    def search(batches):
        ids, y = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, max(PAIRS_AT_ONCE // len(ids), 1)):
                batch = whole.slice(at, max(PAIRS_AT_ONCE // len(ids), 1))
                x = batch.column("x").flatten().to_numpy().reshape(-1, width)
                row, example, distance = _nearest(x, ids, y, k)
                before = batch.column("near").flatten()
                sizes = batch.column("near").value_lengths().to_numpy()
                row = np.concatenate([np.repeat(np.arange(len(x)), sizes), row])
                example = np.concatenate([before.field("id").to_numpy(), example])
                distance = np.concatenate([before.field("distance").to_numpy(), distance])
                order = np.lexsort((example, distance, row))
                row, example, distance = row[order], example[order], distance[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                ends = np.concatenate([[0], np.cumsum(np.bincount(row[best], minlength=len(x)))]).astype(np.int32)
                near = pa.StructArray.from_arrays([pa.array(example[best]), pa.array(distance[best])], ["id", "distance"])
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("x"), pa.ListArray.from_arrays(pa.array(ends), near)],
                                                 ["key", "x", "near"])

    return search


def nearest_examples(rows: DataFrame, examples: DataFrame, features: Sequence[str], k: int = 10, key: str = "object_id",
                     block: int = BLOCK_EXAMPLES) -> DataFrame:
    """(key, rank, neighbour_id, distance) of the k examples nearest to each row by
    Euclidean distance over ``features``, ties to the lower id.

    Each row passes all examples, one broadcast block after the other, with its best so
    far; rows are never shuffled or paired with all examples. Features must not be null;
    example ids must be unique.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    vector = F.array(*[F.col(c).cast("double") for c in features])
    examples = examples.select(F.col(key).cast("long").alias("key"), vector.alias("x")).checkpoint()
    none = F.array().cast("array<struct<id: bigint, distance: double>>")
    found = rows.select(F.col(key).cast("long").alias("key"), vector.alias("x"), none.alias("near"))
    blocks = -(-examples.count() // block)
    for b in range(blocks):
        own = examples.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == b).toArrow().combine_chunks()
        if own.num_rows:
            y = own["x"].combine_chunks().flatten().to_numpy().reshape(own.num_rows, -1)
            found = found.mapInArrow(_search(spark.sparkContext.broadcast((own["key"].to_numpy(), y)), k, len(features)), found.schema)
    return found.select(F.col("key").alias(key), F.posexplode("near").alias("rank", "n")).select(
        key, (F.col("rank") + 1).alias("rank"), F.col("n.id").alias("neighbour_id"), F.col("n.distance").alias("distance"))
