"""Exact copies of documents by two passes over a Bloom filter.

The first pass marks the filter slots of every text's digest and notes which slots are
marked twice. The second asks each digest whether all its slots are: if not, no other
text is equal, and the row passes straight through. Only the others are shuffled and
grouped. The digests are worked off in blocks, so that one block's filter stays small.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import new_folder, staged

BLOCK_ROWS = 1 << 24     # rows in one filter, about; it takes 24 MB
SLOTS_PER_ROW = 12
PROBES = 4               # slots of one digest: about one single text in 150 is shuffled for nothing
PIECE_SLOTS = 1 << 16    # slots that are merged together
HELD_SLOTS = 1 << 21     # marked by a task before it hands them on

CHECKED = "doc_id long, text_sha256 string, repeated boolean"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased; a null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def _slots(keys: pa.Array, slots: int) -> np.ndarray:
    """The slots of each key, one row for each probe."""
    keys = keys.to_numpy().view(np.uint64)
    low, high = keys & np.uint64(0xFFFFFFFF), keys >> np.uint64(32) | np.uint64(1)
    return np.stack([(low + np.uint64(k) * high) % np.uint64(slots) for k in range(PROBES)]).astype(np.int64)


def _marks(slots: int):
    """Marked slots by piece of the filter; one marked more than twice is listed twice."""

    def pieces(held):
        marked, times = np.unique(np.concatenate(held), return_counts=True)
        marked = np.repeat(marked, np.minimum(times, 2))
        piece = marked // PIECE_SLOTS
        cuts = np.flatnonzero(np.diff(piece, prepend=-1))
        offsets = (marked % PIECE_SLOTS).astype(np.uint16)
        return pa.RecordBatch.from_pydict({"piece": piece[cuts], "marks": pa.array(
            [offsets[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(marked)))], pa.binary())})

    def mark(batches):
        held, count = [], 0
        for batch in batches:
            held.append(_slots(batch.column("key"), slots).ravel())
            count += len(held[-1])
            if count >= HELD_SLOTS:
                yield pieces(held)
                held, count = [], 0
        if count:
            yield pieces(held)

    return mark


def _marked_twice(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    marks = np.frombuffer(b"".join(rows["marks"]), np.uint16)
    twice = np.bincount(marks, minlength=PIECE_SLOTS) > 1
    return pd.DataFrame({"piece": [key[0]], "twice": [np.packbits(twice).tobytes()]})


def repeated_slots(keys: DataFrame, rows: int) -> np.ndarray:
    """The first pass: a bit for each slot, set if at least two of the ``keys`` mark it.
    ``rows``, about their number, sets the size of the filter."""
    pieces = -(-max(rows, 1) * SLOTS_PER_ROW // PIECE_SLOTS)
    marks = keys.select("key").mapInArrow(_marks(pieces * PIECE_SLOTS), "piece long, marks binary")
    filled = np.zeros((pieces, PIECE_SLOTS // 8), np.uint8)
    for row in marks.groupBy("piece").applyInPandas(_marked_twice, "piece long, twice binary").toLocalIterator():
        filled[row["piece"]] = np.frombuffer(row["twice"], np.uint8)
    return filled.ravel()


def with_possible_repeats(keys: DataFrame, filled: np.ndarray) -> DataFrame:
    """The second pass: mark rows whose digest may occur again."""
    shared = keys.sparkSession.sparkContext.broadcast(filled)  # bounded by BLOCK_ROWS

    def check(batches):
        bits = shared.value
        for batch in batches:
            at = _slots(batch.column("key"), len(bits) * 8)
            repeated = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_sha256"), pa.array(repeated)],
                                             ["doc_id", "text_sha256", "repeated"])

    return keys.mapInArrow(check, CHECKED)


def exact_duplicates(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs``.

    Texts are equal when they differ at most in the case of A-Z; null equals the empty
    text. ``keep_id`` is the largest id of a group. Rows that repeat an id and its text
    count as often as they occur and are all marked kept. A row without an id is kept
    only where its whole group has none. Other columns are ignored.
    """
    spark = docs.sparkSession
    blocks = 1 + docs.count() // block_rows
    keys = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("text_sha256"))
    keys = keys.withColumn("key", F.xxhash64("text_sha256"))
    # sorted by block, so that the scan for one block skips the others
    keys = staged(keys.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))).sortWithinPartitions("block"), "digests")
    path = new_folder(spark, "checked")
    for block in range(blocks):
        own = keys.where(F.col("block") == block)
        with_possible_repeats(own, repeated_slots(own, own.count())).write.mode("append").parquet(path)
    checked = spark.read.schema(CHECKED).parquet(path)
    again = checked.where("repeated")
    # written first: the join then reads plain shuffles, and Spark splits a group of very many copies
    groups = staged(again.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    single = checked.where("not repeated").select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"),
                                                  F.lit(1).cast("long").alias("group_size"))
    return (again.drop("repeated").join(groups, "text_sha256").unionByName(single)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts, one with the largest id, with all its
    columns. Texts that occur once are not shuffled."""
    copies = staged(exact_duplicates(docs).where("group_size > 1").groupBy("text_sha256", "doc_id").agg(
        F.first("kept").alias("kept")), "copies")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_digest(F.col("text")).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    once = rows.join(copies, same, "left_anti")
    first = rows.join(copies.where("kept"), same, "left_semi").dropDuplicates(["digest"])
    return once.unionByName(first).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
