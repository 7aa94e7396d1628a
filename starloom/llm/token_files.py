"""Token ids in Arrow IPC files of equal-length sequences.

A file holds record batches of two fixed-size-list columns, ``tokens`` and ``mask``
(false where the last sequence is filled up). A reader maps the file and takes any
sequence without copying or decoding. Beside each file lies an index of its
documents. Documents follow each other in ascending id order, across sequence ends
and from file to file.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import new_folder, staged
from .words import bounded_slices, ranges, words_of

SEQUENCE = 2048
BATCH_SEQUENCES = 512
END_ID = 2
KEPT_WORDS = 1_500_000

FILES = "part int, path string, docs long, tokens long"


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space. Each
    distinct word is encoded once and kept for later batches, up to KEPT_WORDS."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._keys, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._first, self._length = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids = [x.ids for x in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        first = np.cumsum(length) - length + len(self._ids)
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(length.sum()))])
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._first, self._length = np.insert(self._first, at, first), np.insert(self._length, at, length)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        words = words_of(column, any_case=False)
        keys, at, row = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > KEPT_WORDS:
            self._forget()
        new = ~np.isin(keys, self._keys, assume_unique=True)
        if new.any():
            at, text = at[new], memoryview(words.data)
            self._learn(keys[new], [str(text[a:b], "utf-8") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
        slot = np.searchsorted(self._keys, keys)[row]
        each = self._length[slot]
        before = np.concatenate([[0], np.cumsum(each)])
        return self._ids[ranges(self._first[slot], each)], np.diff(before[words.first])


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one for each Python process."""
    return WordEncoder(path)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _schema(kind: pa.DataType, length: int) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


def _sequences(ids: np.ndarray, filled: int, schema: pa.Schema) -> pa.RecordBatch:
    mask = np.arange(len(ids)) < filled
    return pa.RecordBatch.from_arrays([
        pa.FixedSizeListArray.from_arrays(pa.array(values), type=field.type)
        for values, field in zip((ids, mask), schema)], schema=schema)


def _file_writer(folder: str, tokenizer_path: str, length: int, end_id: int):
    """Write the documents of a task to one file; its name is new in every attempt,
    and only files that a finished task reports are read."""

    def write(batches):
        encode = word_encoder(tokenizer_path)
        kind = np.uint16 if max(encode.vocabulary, end_id + 1) <= 1 << 16 else np.uint32
        schema = _schema(pa.from_numpy_dtype(kind), length)
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        name = f"{path}/{uuid.uuid4().hex}"
        index_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        docs = written = 0
        rest, room = np.zeros(0, kind), length * BATCH_SEQUENCES
        with (system.open_output_stream(f"{name}.arrow") as out, pa.ipc.new_file(out, schema) as file,
              system.open_output_stream(f"{name}.docs") as out2, pa.ipc.new_file(out2, index_schema) as index):
            for batch in bounded_slices(batches, "text"):
                ids, counts = encode(batch.column("text"))
                ends = np.cumsum(counts)
                ids = np.insert(ids.astype(kind), ends, kind(end_id))
                counts = counts + 1
                starts = written + np.cumsum(counts) - counts
                index.write_batch(pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(starts), pa.array(counts)], schema=index_schema))
                docs, written = docs + len(counts), written + len(ids)
                rest = np.concatenate([rest, ids])
                while len(rest) >= room:
                    file.write_batch(_sequences(rest[:room], room, schema))
                    rest = rest[room:]
            if len(rest):
                file.write_batch(_sequences(np.pad(rest, (0, -len(rest) % length)), len(rest), schema))
        if docs:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [name],
                                              "docs": [docs], "tokens": [written]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, length: int = SEQUENCE,
                      end_id: int = END_ID) -> DataFrame:
    """Encode every document, ended by ``end_id``, and return the files: part, path,
    docs, tokens, and start, the tokens in all files before.

    A null text gives the end id alone. Rows with equal ids follow each other, and
    rows without an id come first. Without rows there are no files.
    """
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id")
    written = dealt.sortWithinPartitions("doc_id", "text").mapInArrow(
        _file_writer(folder, tokenizer_path, length, end_id), FILES)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return staged(written, "token-files").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class TokenFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        system, name = _open(path)
        local = isinstance(system, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(f"{name}.arrow") if local else system.open_input_file(f"{name}.arrow"))
        self.documents = pa.ipc.open_file(system.open_input_file(f"{name}.docs")).read_all()
        self.length = self._file.schema.field("tokens").type.list_size
        self.batches = self._file.num_record_batches

    def batch(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and mask of a batch as (sequence, place); local files are not copied."""
        batch = self._file.get_batch(k)
        tokens, mask = (batch.column(c).flatten() for c in ("tokens", "mask"))
        return (tokens.to_numpy().reshape(-1, self.length), mask.to_numpy(zero_copy_only=False).reshape(-1, self.length))

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        tokens, mask = self.batch(k // BATCH_SEQUENCES)
        return tokens[k % BATCH_SEQUENCES], mask[k % BATCH_SEQUENCES]

    def texts(self):
        """The ids of each document in order."""
        held, at, k = np.zeros(0, np.uint16), 0, 0
        for count in self.documents["n_tokens"].to_pylist():
            more = [held[at:]]
            have = len(more[0])
            while have < count:
                tokens, mask = self.batch(k)
                more.append(tokens.ravel()[mask.ravel()])
                have, k = have + len(more[-1]), k + 1
            if len(more) > 1:
                held, at = np.concatenate(more), 0
            yield held[at:at + count]
            at += count


def read_token_documents(files: DataFrame) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens, the checksum of each document's ids,
    and the path of its file, without the endings ``.arrow`` and ``.docs``."""

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in file.texts()]
                table = file.documents.combine_chunks()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": table["doc_id"].combine_chunks(), "start": pa.array(table["start"].to_numpy() + start),
                    "n_tokens": table["n_tokens"].combine_chunks(), "ids_crc32": pa.array(sums, pa.int64()),
                    "path": pa.array([path] * len(sums), pa.string())})

    tasks = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return files.select("path", "start").repartition(tasks, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, path string")


def token_documents(docs: DataFrame, tokenizer_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents to token files and read them back. ``folder`` must be one that
    all executors share; by default it is a new one below ``spark.checkpoint.dir``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_documents(write_token_files(docs, folder or new_folder(docs.sparkSession, "tokens"), path))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files, read back from them."""
    return token_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
