"""Hashes of the words of whole text columns, with numpy over bounded blocks.

A word is a run of bytes that are not separators; separators are ASCII, so words
of UTF-8 text never split a character.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one per word, in text order
    first: np.ndarray   # for text i, its words are first[i] to first[i + 1]
    starts: np.ndarray  # byte offsets into data
    ends: np.ndarray
    data: np.ndarray    # the bytes of all texts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(max(length, 4096), _STEP, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def _byte_values(separators: bytes, any_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if any_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def words_of(column: pa.Array, separators: bytes = WHITE_SPACE, any_case: bool = True) -> Words:
    """Hash every word of every text; with ``any_case``, A-Z count as a-z."""
    if len(column) == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(1, np.int64), none, none, np.zeros(0, np.uint8))
    data, offsets = text_bytes(column)
    values = _byte_values(separators, any_case)
    in_word = values != 0
    hashes, starts, ends = [], [], []
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = min(at + BLOCK_BYTES, stop)
        while end < stop and in_word[data[end]]:  # never cut a word
            gap = np.flatnonzero(~in_word[data[end:end + 4096]])
            end = min(end + (int(gap[0]) if len(gap) else 4096), stop)
        block = data[at:end]
        word = in_word[block]
        opens = word.copy()
        opens[1:] &= ~word[:-1]
        cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        opens[cuts] = word[cuts]
        closes = np.ones(len(block), dtype=bool)
        closes[:-1] = ~word[1:] | opens[1:]
        closes &= word
        begin = np.flatnonzero(opens)
        if len(begin):
            run = np.arange(begin[0], len(block)) - np.repeat(begin, np.diff(np.append(begin, len(block))))
            sums = values[block[begin[0]:]]
            sums *= _power_table(len(block) + 1)[run]
            hashes.append(mixed(np.add.reduceat(sums, begin - begin[0])))
            starts.append(begin + at)
            ends.append(np.flatnonzero(closes) + at + 1)
        at = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(column) + 1, np.int64), none, none, data)
    begin = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(begin, offsets), begin, np.concatenate(ends), data)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in text order, and where each text's
    runs begin. A text with fewer words gives one run of all its words."""
    weights = mixed(np.arange(1, size + 2, dtype=np.uint64)) | np.uint64(1)
    lengths = np.diff(words.first)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    if not len(words.hashes):
        return words.hashes, first
    at = ranges(words.first[:-1], counts)
    sums = np.zeros(len(at), dtype=np.uint64)
    room = np.repeat(lengths, counts)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        sums += np.where(room > k, padded[at + k], np.uint64(0)) * weights[k]
    return mixed(sums + np.minimum(room, size).astype(np.uint64) * weights[size]), first


def bounded_slices(batches, text: str, limit: int = 1 << 20):
    """Cut Arrow batches so that the texts of one piece hold about ``limit`` bytes;
    a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1, at + 1)
            yield batch.slice(at, to - at)
            at = to
