"""Benchmark passages inside documents: SimHash over windows as long as the item.

A window of a document can only match an item if it holds one of the item's shingles, so
fingerprints are taken around such shingles, of every window with as many words as the item.
The 64 bits of a fingerprint are cut into 8 blocks; two fingerprints that differ in at most
20 bits have a block with at most 2 differing bits, and items are filed under all those
values of every block, so no fingerprint within that radius is missed. What is found is then
compared exactly, as weighted sets of five-word shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.words import hash_words, shingles, slices

WORDS, BLOCKS, RADIUS = 5, 8, 20
NEAR_BYTES = np.array([v for v in range(256) if v.bit_count() <= RADIUS // BLOCKS], dtype=np.uint8)


def _bit_sums(values: np.ndarray) -> np.ndarray:
    """Running sums, over the shingles, of +1 or -1 for each of their 64 bits."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0)])


def _fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One row of 8 bytes for each window of ``size`` shingles."""
    return np.packbits(sums[starts + size] - sums[starts] > 0, axis=1)


class ItemIndex:
    """Items by their number of shingles, each filed under the near values of its blocks."""

    def __init__(self, item_ids: list[int], texts: pa.Array) -> None:
        values, offsets = shingles(hash_words(texts, lower=True), WORDS)
        self.ids, self.bags, prints = item_ids, [], []
        by_size = defaultdict(list)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = values[a:b]
            self.bags.append(Counter(own.tolist()))
            prints.append(_fingerprints(_bit_sums(own), np.array([0]), len(own))[0])
            if len(own):
                by_size[len(own)].append(i)
        self.known = np.unique(values)
        self.sizes = {}
        for size, items in by_size.items():
            own = np.array([prints[i] for i in items])
            filed = np.zeros((BLOCKS, 256, len(items)), dtype=bool)
            for block in range(BLOCKS):
                filed[block, own[:, block, None] ^ NEAR_BYTES, np.arange(len(items))[:, None]] = True
            self.sizes[size] = (np.array(items), own, filed)

    def matches(self, values: np.ndarray, hits: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """The most similar window of one document for each item it holds: (similarity, start).

        ``values`` are the document's shingles and ``hits`` marks those of any item.
        """
        best: dict[int, tuple[float, int]] = {}
        sums, seen = _bit_sums(values), np.concatenate([[0], np.cumsum(hits)])
        for size, (items, prints, filed) in self.sizes.items():
            size_here = min(size, len(values))
            starts = np.flatnonzero(seen[size_here:] > seen[:len(seen) - size_here])
            for at in range(0, len(starts), 4096):
                part = starts[at:at + 4096]
                own = _fingerprints(sums, part, size_here)
                near = reduce(np.logical_or, (filed[b, own[:, b]] for b in range(BLOCKS)))
                window, item = np.nonzero(near)
                apart = np.bitwise_count(own[window] ^ prints[item]).sum(axis=1)
                for w, i in zip(window[apart <= RADIUS], items[item[apart <= RADIUS]]):
                    start = int(part[w])
                    bag = Counter(values[start:start + size_here].tolist())
                    common = (bag & self.bags[i]).total()
                    likeness = common / (bag.total() + self.bags[i].total() - common)
                    if likeness >= least and likeness > best.get(i, (0, 0))[0]:
                        best[int(i)] = (likeness, start)
        return best


def _search(item_ids: list[int], item_texts: list[str], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(item_ids, pa.array(item_texts, pa.string()))
        short = np.zeros(1 << 20, dtype=bool)
        short[(index.known & np.uint64(len(short) - 1)).astype(np.int64)] = True
        for batch in batches:
            ids, texts = batch.columns
            rows = []
            for a, b in slices(texts):
                values, offsets = shingles(hash_words(texts[a:b], lower=True), WORDS)
                hits = short[(values & np.uint64(len(short) - 1)).view(np.int64)]
                maybe = np.flatnonzero(hits)
                hits[maybe] = np.isin(values[maybe], index.known)
                for d in np.unique(np.searchsorted(offsets, np.flatnonzero(hits), side="right") - 1):
                    own = slice(offsets[d], offsets[d + 1])
                    for i, (likeness, start) in index.matches(values[own], hits[own], least).items():
                        rows.append((ids[a + int(d)].as_py(), index.ids[i], likeness, start))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                                  names=["doc_id", "item_id", "similarity", "start_word"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.75, block_items: int = 5000) -> DataFrame:
    """(doc_id, item_id, similarity, start_word) for each item of ``benchmark`` that a document holds.

    ``similarity`` is the weighted Jaccard likeness (a shingle counts as often as it occurs)
    of the item and the best window of as many words; A-Z are lower-cased. Items are searched
    for in blocks of about ``block_items``, each in one pass over all documents, which bounds
    what every task holds. Null, empty and blank texts on either side match nothing; an item
    of fewer than five words only matches a whole text of those words. Repeated rows are each
    reported, repeated items once.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // block_items))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        found.append(docs.select("doc_id", "text").mapInArrow(
            _search([r.item_id for r in own], [r.text for r in own], least),
            "doc_id long, item_id long, similarity double, start_word long"))
    return reduce(DataFrame.unionByName, found)
