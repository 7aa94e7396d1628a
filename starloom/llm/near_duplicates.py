"""Near-duplicate documents by one-permutation MinHash.

Each document's distinct word shingles fall into bins; the smallest value of each
bin is its signature. An empty bin takes the value of the first filled bin in a
random order of its own (optimal densification), so short texts keep unbiased
signatures. Groups of bins are hashed to buckets. In each bucket, all documents are
compared with one centre, never all with all, and every link is confirmed on the full
shingle sets. Most buckets are then connected. Documents of the others are searched by
their rarest shingles: similar sets share one near the front of both, so no link is
lost to the choice of centres and copies with different edits rarely meet.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import connected_components
from .staging import staged
from .words import bounded_slices, mixed, shingles_of, words_of

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BANDS = 32
ROWS = 6  # at 85 % similarity, a pair shares no bucket once in four million times

# one document is kept of texts that are this much alike
REPEATED_PERCENT = 80
REPEATED_ROWS = 5  # at 80 % similarity, a pair shares no bucket three times in a million

SKETCH = "doc_id long, n_shingles long, set_key binary, buckets array<long>"


def _sketcher(size: int, bands: int, rows: int):
    bins = bands * rows
    order = np.argsort(np.random.default_rng(11).random((bins, bins)), axis=1).astype(np.uint16)
    weights = mixed(np.arange(1, bins + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches):
        for batch in bounded_slices(batches, "text"):
            values, first = shingles_of(words_of(batch.column("text")), size)
            signatures = np.zeros((batch.num_rows, bins), dtype=np.uint64)
            counts, keys = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
            for i in range(batch.num_rows):
                own = np.unique(values[first[i]:first[i + 1]])
                if not len(own):
                    continue
                counts[i], keys[i] = len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                where = (own % np.uint64(bins)).astype(np.int64)
                row = signatures[i]
                row[where[::-1]] = own[::-1]  # the smallest value of each bin is written last
                filled = np.zeros(bins, dtype=bool)
                filled[where] = True
                empty, full = np.flatnonzero(~filled), np.flatnonzero(filled)
                if len(empty):
                    row[empty] = row[full[np.argmin(order[np.ix_(empty, full)], axis=1)]]
            sums = (signatures * weights).reshape(-1, bands, rows).sum(axis=2)
            buckets = mixed(sums).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts), pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets[counts > 0].ravel()))],
                ["doc_id", "n_shingles", "set_key", "buckets"])

    return sketch


def _shingle_sets(size: int):
    def sets(batches):
        for batch in bounded_slices(batches, "text"):
            values, first = shingles_of(words_of(batch.column("text")), size)
            own = [np.unique(values[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own)))],
                ["node", "shingles"])

    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", shared.alias("shared"), (F.size("_a") + F.size("_b") - shared).alias("either"))
            .where(100 * F.col("shared") >= percent * F.col("either")).select("a", "b"))


def _sharing_rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``nodes`` (node, label) with different labels that can reach the similarity.

    With the shingles of each set ordered from rare to common, all that two sets share
    lies at or behind the first shared one. That place must leave room for enough.
    """
    held = (sets.join(nodes, "node")
            .select("node", "label", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle")))
    spread = held.groupBy("shingle").agg(F.count("*").alias("spread"), F.min("label").alias("lo"), F.max("label").alias("hi"))
    rare_first = Window.partitionBy("node").orderBy("spread", "shingle")
    room = F.col("n") - F.row_number().over(rare_first) + 1
    front = (held.join(spread, "shingle").withColumn("room", room)
             .where((100 * F.col("room") >= percent * F.col("n")) & (F.col("lo") < F.col("hi")))
             .select("shingle", "node", "label", "n", "room"))
    front = staged(front, "rare")
    a, b = front.alias("a"), front.alias("b")
    enough = (100 + percent) * F.least("a.room", "b.room") >= percent * (F.col("a.n") + F.col("b.n"))
    met = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node"))
    return (a.join(b, met & (F.col("a.label") != F.col("b.label")) & enough)
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def _labelled(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component found so far; a node without links is its own."""
    return nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT, size: int = SHINGLE_WORDS,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent; ``component_id`` is the smallest id
    that links lead to. Null, empty and white-space texts have no shingles and no
    links. Shorter texts count as one shingle. Rows with equal ids are linked as one
    document. A row without an id joins its exact copies only.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = staged(docs.mapInArrow(_sketcher(size, bands, rows), SKETCH), "sketches")
    # written first: the join then reads plain shuffles, and Spark splits a group of very many copies
    copies = staged(sketches.where("set_key is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "copies")
    node = F.when(F.col("set_key").isNotNull(), F.coalesce("first", "doc_id"))
    members = staged(sketches.join(copies, "set_key", "left").withColumn("node", node)
                     .select("doc_id", "n_shingles", "node", F.when(F.col("doc_id") == F.col("node"), F.col("buckets"))
                             .alias("buckets")), "members")
    open_ = members.where("buckets is not null").select("node", F.col("n_shingles").alias("n"),
                                                         F.explode("buckets").alias("bucket"))
    crowded = open_.groupBy("bucket").agg(F.count("*").alias("crowd"), F.min("node").alias("lo"), F.max("node").alias("hi"))
    crowded = open_.join(crowded.where("lo < hi").select("bucket", "crowd"), "bucket")
    # the original of many copies shares more buckets than they do with each other, and links them all
    company = crowded.groupBy("node").agg((-F.sum("crowd")).alias("rank"))
    open_ = staged(crowded.drop("crowd").join(company, "node"), "buckets")
    # written first, so that Spark knows how few ids these are and need not shuffle all texts to find theirs
    wanted = staged(open_.select(F.col("node").alias("doc_id")).distinct(), "wanted")
    sets = staged(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_sets(size), "node long, shingles array<long>")
                  .dropDuplicates(["node"]), "sets")

    centres = open_.groupBy("bucket").agg(F.min(F.struct("rank", "node", "n")).alias("c"))
    near = 100 * F.least("n", "c.n") >= percent * F.greatest("n", "c.n")
    pairs = (open_.join(centres, "bucket").where((F.col("node") != F.col("c.node")) & near)
             .select(F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b")).distinct())
    links = staged(_confirmed(pairs, sets, percent), "links")
    labels = connected_components(links)

    rest = _labelled(open_.join(centres.select("bucket", F.col("c.node").alias("node")), ["bucket", "node"], "left_anti"), labels)
    unsettled = rest.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi")
    rest = staged(rest.join(unsettled.select("bucket"), "bucket", "left_semi").select("node", "label").distinct(), "rest")
    found = staged(_confirmed(_sharing_rare_shingles(rest, sets, percent), sets, percent), "links")
    if not found.isEmpty():
        labels = connected_components(links.unionByName(found))

    component = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("doc_id"))
    return (_labelled(members, labels).select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest id of each group of texts that are at least
    REPEATED_PERCENT alike, with all its columns; of rows that repeat an id, one stays.
    Rows without an id stay."""
    groups = near_duplicates(docs, REPEATED_PERCENT, rows=REPEATED_ROWS)
    kept = groups.where("kept and doc_id is not null").groupBy("doc_id").count()
    once = docs.join(kept.where("count = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("count > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null")).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
