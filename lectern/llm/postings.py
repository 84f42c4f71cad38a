"""Where each word occurs: an index of documents in blocks of a few megabytes of text.

A word has one row per block it occurs in, however often it occurs, so neither a frequent
word nor a long document makes a large group of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.words import BLANK, Words, hash_words, slices

BLOCK_BYTES = 1 << 24
SCHEMA = "block long, word string, learned long, places array<int>, times array<int>, sizes array<int>, keys array<long>"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def spelled(words: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as strings, A-Z in lower case."""
    lengths = words.ends[which] - words.starts[which]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(bounds[-1]) + np.repeat(words.starts[which] - bounds[:-1], lengths)
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(bounds), pa.py_buffer(LOWER[words.data[at]])).cast(pa.string())


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _block(part: pa.RecordBatch, block: int, gaps: np.ndarray) -> Iterator[pa.RecordBatch]:
    words = hash_words(part.column("text"), lower=True, gaps=gaps)
    sizes = np.diff(words.offsets)
    learn = part.column("learn").to_numpy(zero_copy_only=False)
    order = np.argsort(words.hashes, kind="stable")
    code, place = words.hashes[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    new = np.ones(len(order) + 1, dtype=bool)
    new[1:-1] = code[1:] != code[:-1]
    edges = new.copy()
    edges[1:-1] |= place[1:] != place[:-1]
    pairs = np.flatnonzero(edges)
    first = np.flatnonzero(new)
    bounds = np.searchsorted(pairs, first)
    times, place = np.diff(pairs), place[pairs[:-1]]
    totals = np.concatenate([[0], np.cumsum(times * learn[place])])
    n = len(first) - 1
    columns = [pa.array(np.full(n, block)), spelled(words, order[first[:-1]]),
               pa.array(np.diff(totals[bounds])), lists(place, bounds), lists(times, bounds), lists(sizes[place], bounds),
               pa.nulls(n, pa.list_(pa.int64()))]
    none = lists(sizes[:0], np.zeros(2, int))
    whole = [pa.array([block]), pa.array([""]), pa.array([int(sizes[learn].sum())]), none, none, lists(sizes, np.array([0, len(sizes)])),
             pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("key"))]
    names = ["block", "word", "learned", "places", "times", "sizes", "keys"]
    yield pa.RecordBatch.from_arrays(whole, names)
    for at in range(0, n, 20_000):
        yield pa.RecordBatch.from_arrays([c.slice(at, 20_000) for c in columns], names)


def word_postings(docs: DataFrame, key: Column, learn: Column, gaps: np.ndarray = BLANK) -> DataFrame:
    """One row per block and word: the ``places`` of the documents in the block that hold the
    word, how many ``times`` each does, the ``sizes`` of those documents in words, and the
    word's occurrences in documents where ``learn`` holds.

    The row with the empty word stands for the block: ``keys`` and ``sizes`` of all its
    documents, in place order. Null texts have no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(batch.column("text"), BLOCK_BYTES):
                yield from _block(batch.slice(a, b - a), block, gaps)
                block += 1

    rows = docs.select(key.cast("long").alias("key"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInArrow(run, SCHEMA)
