"""Passages that repeat across a corpus, found by recompression.

Every text is rewritten in rounds: first runs of one word become a symbol, then, three times,
neighbouring symbols that a hash puts on the left and on the right side become one. Names
come from the content alone, so they agree over the whole corpus, and equal passages get the
same symbols inside, wherever they stand. For each symbol the rewriting keeps track of the
words that decided on it. Each window then picks, among the symbols decided within it, the
one with the smallest hash; equal windows pick the same one.

So only windows whose picked symbol occurs more than once can be repeated. Spark brings the
places of each picked symbol together. Where a whole stretch of windows around it equals an
earlier one, all of them are repeated. Only where stretches differ are the windows of the first
of each kind hashed one by one, and the first of equal windows is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.documents import row_key
from lectern.llm.words import BASE, INVERSE, hash_words, mix, powers, run_hashes, slices
from lectern.operators.common import stored

ROUNDS = 3


@dataclass
class Symbols:
    """Names of the symbols of several texts in order, and the words [low, high) that decided on each."""

    names: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def neighbours(self) -> np.ndarray:
        """Whether each symbol and the next one belong to one text."""
        return self.text[1:] == self.text[:-1]


def _runs(hashes: np.ndarray, text: np.ndarray) -> Symbols:
    same = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    ends = np.append(first[1:], len(hashes))
    # The words on both sides tell where a run ends; past a text's ends there are none.
    return Symbols(mix(hashes[first] + (ends - first).astype(np.uint64), 60), text[first], first - 1, ends + 1)


def _pairs(symbols: Symbols, number: int) -> Symbols:
    names, low, high = symbols.names, symbols.low.copy(), symbols.high.copy()
    right = (mix(names, 61 + number) & np.uint64(1)).astype(bool)
    joined = np.append(~right[:-1] & right[1:] & symbols.neighbours(), False)
    second = np.concatenate([[False], joined[:-1]])
    alone_left, alone_right = ~right & ~joined, right & ~second
    # A symbol that found no partner depends on the neighbour that was none.
    high[:-1] = np.where(alone_left[:-1], symbols.high[1:], high[:-1])
    low[1:] = np.where(alone_right[1:], symbols.low[:-1], low[1:])
    after = np.append(names[1:], np.uint64(0))
    names = np.where(joined, mix(names * np.uint64(3) + after, 70 + number), names)
    high[:-1] = np.where(joined[:-1], symbols.high[1:], high[:-1])
    keep = ~second
    return Symbols(names[keep], symbols.text[keep], low[keep], high[keep])


def picked_symbols(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of windows that pick one symbol: the symbol's key, a hash of all words
    of the stretch, its first window and their count.

    Windows are named by the position of their first word among all ``hashes``.
    """
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= offsets[1:][text]) if len(hashes) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), starts, starts
    symbols = _runs(hashes, text)
    for number in range(ROUNDS):
        symbols = _pairs(symbols, number)
    # Symbols decided within a window stand next to each other: low and high never fall.
    first = np.searchsorted(symbols.low, starts)
    end = np.searchsorted(symbols.high, starts + size, side="right")
    bits = np.uint64(max(1, len(symbols.names)).bit_length())
    least = [(mix(symbols.names, 80) >> bits << bits) | np.arange(len(symbols.names), dtype=np.uint64)]
    while 2 ** len(least) <= size:  # least of 2, 4, 8, ... symbols from each one on
        step = 2 ** (len(least) - 1)
        last = least[-1]
        least.append(np.minimum(last, np.concatenate([last[step:], last[-1:].repeat(min(step, len(last)))])[:len(last)]))
    some = end > first
    level = np.zeros(len(starts), np.int64)
    level[some] = np.log2(end[some] - first[some]).astype(np.int64)
    table = np.stack(least)
    pick = np.minimum(table[level[some], first[some]], table[level[some], end[some] - (1 << level[some])])
    pick = (pick & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    keys = np.zeros(len(starts), np.uint64)
    low, high = symbols.low[pick], symbols.high[pick]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(BASE, len(hashes)))])
    shift = powers(INVERSE, len(hashes) + 1)
    keys[some] = mix((sums[high] - sums[low]) * shift[low], 81)
    keys[~some] = run_hashes(hashes, size, 82)[starts[~some]]  # within one long run: the window itself
    chosen = np.full(len(starts), -1)
    chosen[some] = pick
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (chosen[1:] < 0) | (np.diff(starts) != 1)])
    at = np.flatnonzero(new)
    first, counts = starts[at], np.diff(np.append(at, len(starts)))
    stretches = mix((sums[first + counts + size - 1] - sums[first]) * shift[first] + counts.astype(np.uint64), 83)
    return keys[at], stretches, first, counts


def later_places(names: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Which rows stand behind another row of the same name, ordered by the columns of ``place``.

    Rows of one name that also agree in their place stand at the same place, neither behind the other.
    """
    later, order = np.zeros(len(names), dtype=bool), np.argsort(names)
    same = np.flatnonzero(names[order[1:]] == names[order[:-1]])
    rows = order[np.union1d(same, same + 1)]
    if len(rows):
        rows = rows[np.lexsort([column[rows] for column in (*place[::-1], names)])]
        first = np.flatnonzero(np.concatenate([[True], names[rows[1:]] != names[rows[:-1]]]))
        heads = rows[np.repeat(first, np.diff(np.append(first, len(rows))))]
        later[rows] = np.logical_or.reduce([column[rows] != column[heads] for column in place])
    return later


def _picked(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, ids = batch.column("text"), batch.column("row_key").to_numpy(), batch.column("doc_id")
            known, numbers = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for a, b in slices(texts):
                words = hash_words(texts[a:b])
                keys, stretches, starts, counts = picked_symbols(words.hashes, words.offsets, size)
                text = np.searchsorted(words.offsets, starts, side="right") - 1
                row, windows = a + text, (starts - words.offsets[text] << 32) | counts
                yield pa.record_batch({"symbol": pa.array(keys.view(np.int64)), "stretch": pa.array(stretches.view(np.int64)),
                                       "doc_id": ids.take(pa.array(row)), "row_key": pa.array(rows[row]), "windows": pa.array(windows),
                                       "later": pa.array(later_places(stretches, known[row], numbers[row], rows[row], windows))})
    return run


def _spread(packed: pa.Scalar) -> np.ndarray:
    """All positions of stretches packed as (first << 32) | count."""
    stretches = packed.values.to_numpy()
    first, counts = stretches >> 32, stretches & 0xFFFFFFFF
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, ids = batch.column("text"), batch.column("row_key").to_numpy(), batch.column("doc_id")
            known, numbers = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for a, b in slices(texts):
                words = hash_words(texts[a:b])
                hashes = run_hashes(words.hashes, size)
                starts = [_spread(batch.column("shared")[i]) for i in range(a, b)]
                counts = [len(s) for s in starts]
                at, row = np.concatenate(starts), np.repeat(np.arange(a, b), counts)
                found = hashes[at + np.repeat(words.offsets[:-1], counts)]
                yield pa.record_batch({"window": pa.array(found.view(np.int64)), "doc_id": ids.take(pa.array(row)), "row_key": pa.array(rows[row]),
                                       "start": pa.array(at), "later": pa.array(later_places(found, known[row], numbers[row], rows[row], at))})
    return run


def _kept(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, repeated = batch.column("text"), batch.column("repeated")
            for a, b in slices(texts):
                rows = []
                for i in range(a, b):
                    words = (texts[i].as_py() or "").encode().split()
                    total = len(words)
                    if repeated[i].is_valid:
                        cover = np.zeros(total + 1, np.int64)
                        stretches = repeated[i].values.to_numpy()
                        starts = stretches >> 32
                        np.add.at(cover, starts, 1)
                        np.add.at(cover, starts + (stretches & 0xFFFFFFFF) - 1 + size, -1)
                        words = [words[k] for k in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                    rows.append((total, total - len(words), b" ".join(words).decode()))
                total, removed, text = zip(*rows)
                yield pa.record_batch({"doc_id": batch.column("doc_id")[a:b], "n_words": pa.array(total, pa.int64()),
                                       "n_removed": pa.array(removed, pa.int64()), "text": pa.array(text, pa.string())})
    return run


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for each row of ``docs``: the text without repeats.

    A word goes if some window of ``size`` words that covers it also starts earlier in the
    corpus, by doc_id, then by position; all windows are judged on the input. Words are kept
    as written and joined by one blank. Rows that repeat a doc_id with another text are taken
    in a fixed order; rows that repeat both count as one and get the same result. Null and
    empty texts have no words. Windows are compared by 64-bit hashes.
    """
    rows = docs.select("doc_id", "text", row_key())
    # A place behind an equal one of its own task needs no further judging. Such places are dealt out
    # by row, so a passage that many documents share brings few places to the task of its symbol.
    spread = F.when(F.col("later"), F.col("row_key")).alias("spread")
    picked = (rows.mapInArrow(_picked(size), "symbol long, stretch long, doc_id long, row_key long, windows long, later boolean")
              .select("*", spread).repartition("symbol", "spread"))
    place, here = F.struct("doc_id", "row_key", "windows"), Window.partitionBy("symbol", "spread")
    first = F.min(place).over(Window.partitionBy("symbol", "spread", "stretch"))
    judged = (picked.withColumn("again", F.col("later") | ~place.eqNullSafe(first))
              .withColumn("mixed", F.min("stretch").over(here) != F.max("stretch").over(here)).where("again OR mixed"))
    # Stretches that repeat as a whole are told by their sign.
    marks = stored(judged.groupBy("row_key").agg(F.collect_set(F.when(F.col("again"), F.bitwise_not("windows"))
                                                               .otherwise(F.col("windows"))).alias("marks")), "repeat-marks")

    rows = rows.repartition("row_key")
    open_marks = marks.select("row_key", F.filter("marks", lambda m: m >= 0).alias("shared")).where("size(shared) > 0")
    windows = (rows.join(open_marks, "row_key").select("doc_id", "text", "row_key", "shared")
               .mapInArrow(_windows(size), "window long, doc_id long, row_key long, start long, later boolean").select("*", spread))
    place = F.struct("doc_id", "row_key", "start")
    single = (windows.withColumn("first", F.min(place).over(Window.partitionBy("window", "spread")))
              .where(F.col("later") | ~place.eqNullSafe(F.col("first")))
              .groupBy("row_key").agg(F.collect_set(F.shiftleft("start", 32) + 1).alias("single")))
    whole = marks.select("row_key", F.transform(F.filter("marks", lambda m: m < 0), F.bitwise_not).alias("whole"))
    none = F.array().cast("array<long>")
    repeated = F.concat(F.coalesce("whole", none), F.coalesce("single", none))
    return (rows.join(whole, "row_key", "left").join(single, "row_key", "left")
            .select("doc_id", "text", F.when(F.size(repeated) > 0, repeated).alias("repeated"))
            .mapInArrow(_kept(size), "doc_id long, n_words long, n_removed long, text string"))
