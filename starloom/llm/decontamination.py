"""Find passages of benchmark items in training text.

The items are indexed by word with BM25 weights, postings cut into blocks that know
their highest weight. Every passage of every document is a query: a passage whose
rare words cannot lift any item to its threshold is passed over, the others walk
the postings with block-max WAND. Retrieved items count as leaked when the passage also
repeats their question word by word and names their answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import staged
from .words import Words, bounded_slices, ranges, shingles_of, words_of

K1, B = 1.2, 0.75
LIKENESS = 0.5          # a passage must reach this share of the item's score against itself
OVERLAP = 0.8           # of the question's word runs, and of the answer's words
SHINGLE_WORDS = 5
LEAST_WORDS = 8         # shorter items turn up by chance and condemn no document
PASSAGE_WORDS = 128     # doubled until a passage holds an item twice; passages overlap by half
POSTING_BLOCK = 32
POSTINGS_AT_ONCE = 1 << 19
SHARD_CHARS = 4_000_000  # of item texts searched in one scan of the documents

MATCHES = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _words(column: pa.Array) -> Words:
    """Words in any case, accented letters included."""
    return words_of(pc.utf8_lower(column))


class ItemIndex:
    """Inverted index of benchmark items with passages of ``step`` * 2 words. The last line
    of an item is its answer, the lines before are its question; a single line is all
    question. ``having`` tells how many of all ``n_items`` items hold a word."""

    def __init__(self, item_ids: list[int], texts: list[str], having: dict[int, int], n_items: int, mean_words: float, step: int):
        self.item_ids, self.step = np.array(item_ids, dtype=np.int64), step
        cut = [t.rstrip().rpartition("\n") for t in texts]
        question = _words(pa.array([a if a.strip() else b for a, _, b in cut], pa.string()))
        answer = _words(pa.array([b if a.strip() else "" for a, _, b in cut], pa.string()))
        runs, first = shingles_of(question, SHINGLE_WORDS)
        self.questions = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:])]
        self.question_words = np.minimum(np.diff(question.first), SHINGLE_WORDS)
        self.answers = [np.unique(answer.hashes[a:b]) for a, b in zip(answer.first[:-1], answer.first[1:])]
        words = _words(pa.array(texts, pa.string()))
        lengths = np.diff(words.first)
        item = np.repeat(np.arange(len(texts)), lengths)
        self.terms, term = np.unique(words.hashes, return_inverse=True)
        pairs, counts = np.unique(term * len(texts) + item, return_counts=True)
        term, self.items = pairs // len(texts), pairs % len(texts)
        known = np.array([having[t] for t in self.terms.view(np.int64).tolist()])
        rarity = np.log(1 + (n_items - known + 0.5) / (known + 0.5))
        scale = K1 * (1 - B + B * lengths[self.items] / mean_words)
        self.weights = rarity[term] * counts * (K1 + 1) / (counts + scale)
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        own = np.bincount(self.items, weights=self.weights, minlength=len(texts))
        self.thresholds = LIKENESS * own
        self.least = self.thresholds.min()
        self.highest = np.maximum.reduceat(self.weights, self.first[:-1])
        self.rare = self._rare_words()
        self.lists = [self._blocks(a, b) for a, b in zip(self.first[:-1], self.first[1:])]

    def _rare_words(self) -> np.ndarray:
        """Mark the words without which no passage reaches a threshold: the most
        frequent others together bring no item more than half of its own."""
        rare, left = np.ones(len(self.terms), dtype=bool), self.thresholds / 2
        for t in np.argsort(-np.diff(self.first), kind="stable"):
            a, b = self.first[t], self.first[t + 1]
            if (self.weights[a:b] <= left[self.items[a:b]]).all():
                left[self.items[a:b]] -= self.weights[a:b]
                rare[t] = False
        return rare

    def _blocks(self, a: int, b: int) -> tuple[list, list, list, list]:
        cuts = np.arange(a, b, POSTING_BLOCK)
        last = self.items[np.minimum(cuts + POSTING_BLOCK, b) - 1]
        return (self.items[a:b].tolist(), self.weights[a:b].tolist(), last.tolist(),
                np.maximum.reduceat(self.weights[a:b], cuts - a).tolist())

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """Items whose score against the distinct ``terms`` reaches their threshold."""
        found, least = [], self.least
        lists = [[self.lists[t][0][0], 0, self.lists[t], self.highest[t]] for t in terms]  # item, place, postings, bound
        while lists:
            lists.sort(key=lambda x: x[0])
            bound = 0.0
            for k, entry in enumerate(lists):
                bound += entry[3]
                if bound >= least:
                    break
            else:
                return found
            pivot = lists[k][0]
            while k + 1 < len(lists) and lists[k + 1][0] == pivot:
                k += 1
            sharp, until = 0.0, None
            for entry in lists[:k + 1]:  # what the blocks around the pivot allow
                _, weights, last, peaks = entry[2]
                block = entry[1] // POSTING_BLOCK
                while block < len(last) and last[block] < pivot:
                    block += 1
                if block < len(last):
                    sharp += peaks[block]
                    until = last[block] if until is None else min(until, last[block])
            if sharp < least:
                target = (until if until is not None else pivot) + 1
                if k + 1 < len(lists):
                    target = min(target, lists[k + 1][0])
                moved = lists[:k + 1]
            elif lists[0][0] == pivot:
                score = sum(entry[2][1][entry[1]] for entry in lists[:k + 1])
                if score >= self.thresholds[pivot]:
                    found.append((pivot, score))
                moved, target = lists[:k + 1], pivot + 1
            else:
                moved, target = [x for x in lists[:k] if x[0] < pivot], pivot
            for entry in moved:
                items, at = entry[2][0], entry[1]
                while at < len(items) and items[at] < target:
                    at += 1
                entry[1], entry[0] = at, items[at] if at < len(items) else None
            lists = [x for x in lists if x[0] is not None]
        return found

    def overlaps(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of the question's word runs and of the answer's words in a passage."""
        passage = Words(words, np.array([0, len(words)]), words, words, words)
        size = int(self.question_words[item])
        runs = _runs(passage, size)
        question = np.isin(self.questions[item], runs).mean() if size else 1.0
        answer = self.answers[item]
        return float(question), float(np.isin(answer, words).mean()) if len(answer) else 1.0

    def _promising(self, slot: np.ndarray, rare: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Passages whose rare words bring some item half of its threshold. They are worked
        off in groups of about POSTINGS_AT_ONCE postings."""
        listed = np.where(rare, np.diff(self.first)[slot], 0)
        before = np.concatenate([[0], np.cumsum(listed)])
        done = np.cumsum(before[end] - before[start])
        found, p = [np.zeros(0, np.int64)], 0
        while p < len(start):
            q = max(int(np.searchsorted(done, (done[p - 1] if p else 0) + POSTINGS_AT_ONCE, side="right")), p + 1)
            at, passage = ranges(start[p:q], end[p:q] - start[p:q]), np.repeat(np.arange(q - p), end[p:q] - start[p:q])
            each = listed[at]
            posting = ranges(self.first[slot[at]], each)
            pairs, row = np.unique(np.repeat(passage, each) * len(self.item_ids) + self.items[posting], return_inverse=True)
            sums = np.bincount(row, weights=self.weights[posting], minlength=len(pairs))
            enough = sums >= self.thresholds[pairs % len(self.item_ids)] / 2 - 1e-9
            found.append(p + np.unique(pairs[enough] // len(self.item_ids)))
            p = q
        return np.concatenate(found)

    def matches(self, words: Words) -> list[tuple[int, int, float, float, float]]:
        """Text number, item number, score and overlaps of the best passage of each
        text for each item."""
        slot = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[slot] == words.hashes
        counts = np.diff(words.first)
        passages = np.where(counts > 0, np.maximum(-(-counts // self.step) - 1, 1), 0)
        text = np.repeat(np.arange(len(counts)), passages)
        start = words.first[text] + ranges(np.zeros_like(passages), passages) * self.step
        end = np.minimum(start + 2 * self.step, words.first[text + 1])
        best = {}
        for k in self._promising(slot, known & self.rare[slot], start, end):
            a, b = start[k], end[k]
            for item, score in self.search(np.unique(slot[a:b][known[a:b]]).tolist()):
                question, answer = self.overlaps(item, words.hashes[a:b])
                if question >= OVERLAP and answer >= OVERLAP:
                    best[text[k], item] = max(best.get((text[k], item), (0, 0, 0)), (score, question, answer))
        return [(t, i, *values) for (t, i), values in best.items()]


def _runs(words: Words, size: int) -> np.ndarray:
    """Runs of ``size`` words, hashed as the whole of a text of that many words or as
    a run of SHINGLE_WORDS."""
    count = len(words.hashes) - size + 1
    if size == 0 or count <= 0:
        return np.zeros(0, np.uint64)
    if size == SHINGLE_WORDS:
        return shingles_of(words, size)[0]
    each = np.lib.stride_tricks.sliding_window_view(words.hashes, size).ravel()
    first = np.arange(count + 1) * size
    return shingles_of(Words(each, first, first, first, each), SHINGLE_WORDS)[0]


def _counted(items: DataFrame) -> DataFrame:
    """The items with their number of words and distinct words."""

    def count(batches):
        for batch in bounded_slices(batches, "text"):
            words = _words(batch.column("text"))
            own = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), batch.column("text"), pa.array(np.diff(words.first)),
                                              pa.array(own, pa.list_(pa.int64()))], ["item_id", "text", "n_words", "words"])

    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    return items.mapInArrow(count, "item_id long, text string, n_words long, words array<long>")


def short_items(benchmark: DataFrame) -> DataFrame:
    """Items (item_id, text, n_words) with fewer than LEAST_WORDS words: no document is searched for them."""
    return _counted(benchmark).where(F.col("n_words") < LEAST_WORDS).drop("words")


def item_indexes(benchmark: DataFrame):
    """Yield lists of indexes that together hold about SHARD_CHARS of text. Items of like
    length share an index, so that others don't change the passages searched for them."""
    items = staged(_counted(benchmark).where(F.col("n_words") >= LEAST_WORDS), "items")
    size = items.agg(F.count("*").alias("items"), F.avg("n_words").alias("words"), F.sum(F.length("text")).alias("chars")).first()
    shards = -(-(size["chars"] or 0) // SHARD_CHARS)
    having = staged(items.select(F.explode("words").alias("word")).groupBy("word").count(), "item-words")
    for k in range(shards):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == k)
        known = having.join(own.select(F.explode("words").alias("word")), "word", "left_semi")
        counts = {r["word"]: r["count"] for r in known.collect()}
        groups = {}
        for row in own.select("item_id", "text", "n_words").orderBy("item_id", "text").collect():
            step = PASSAGE_WORDS // 2
            while step < row["n_words"]:
                step *= 2
            groups.setdefault(step, []).append((row["item_id"], row["text"]))
        yield [ItemIndex(*zip(*rows), counts, size["items"], size["words"], step) for step, rows in sorted(groups.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row for each document and benchmark item found in it: doc_id,
    item_id, the BM25 score of the best passage, and both overlaps.

    Null and empty texts match nothing, nor do items of fewer than LEAST_WORDS words.
    Each scan of the documents searches about SHARD_CHARS of items.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], MATCHES)
    for indexes in item_indexes(benchmark):
        found = found.unionByName(_search(docs, indexes))
    return found


def _search(docs: DataFrame, indexes: list[ItemIndex]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(indexes)  # bounded by SHARD_CHARS

    def search(batches):
        for batch in bounded_slices(batches, "text"):
            words, ids = _words(batch.column("text")), batch.column("doc_id")
            for index in shared.value:
                rows = index.matches(words)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.take(pa.array([r[0] for r in rows], pa.int64())),
                    "item_id": pa.array([index.item_ids[r[1]] for r in rows], pa.int64()),
                    **{name: pa.array([float(r[k]) for r in rows], pa.float64())
                       for k, name in ((2, "score"), (3, "question_overlap"), (4, "answer_overlap"))}})

    return docs.mapInArrow(search, MATCHES)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop every row whose text repeats a benchmark item, where it is read: nothing is shuffled."""
    for indexes in item_indexes(benchmark):
        docs = _clean(docs, indexes)
    return docs


def _clean(docs: DataFrame, indexes: list[ItemIndex]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(indexes)  # bounded by SHARD_CHARS

    def clean(batches):
        for batch in bounded_slices(batches, "text"):
            keep, words = np.ones(batch.num_rows, dtype=bool), _words(batch.column("text"))
            for index in shared.value:
                keep[[r[0] for r in index.matches(words)]] = False
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
