"""Word and shingle hashes of whole text columns, computed on Arrow buffers with numpy.

A word is a maximal run of bytes other than the ASCII blanks (space, tab to carriage
return). Texts are never copied into Python strings: one pass over the UTF-8 bytes gives a
64-bit hash per word, and sliding sums of those give a hash per run of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
SLICE_BYTES = 1 << 22
BASE = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    h = values + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
CODES = mix(np.arange(256, dtype=np.uint64), 1)
CODES[BLANK] = 0
LOWER_CODES = CODES.copy()
LOWER_CODES[ord("A"):ord("Z") + 1] = CODES[ord("a"):ord("z") + 1]


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(BASE, CHUNK_BYTES + 4096)
_INVERSES = powers(INVERSE, CHUNK_BYTES + 4096)


@dataclass
class Words:
    """The words of several texts in order: text ``i`` has those from ``offsets[i]`` to
    ``offsets[i + 1]``; ``starts`` and ``ends`` are byte positions in ``data``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the byte offsets of a string array (nulls count as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, bounds if len(bounds) else np.zeros(1, np.int64)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes of text each (one row at least)."""
    _, bounds = text_buffers(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end
        row = end


def hash_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = BLANK) -> Words:
    """Hash every word of ``texts``; ``lower`` makes A-Z equal to a-z, ``gaps`` says which bytes part words."""
    raw, bounds = text_buffers(texts)
    codes, base = (LOWER_CODES if lower else CODES), int(bounds[0])
    data = raw[base:int(bounds[-1])]
    bounds = bounds - base
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        to = min(at + CHUNK_BYTES, len(data))
        while to < len(data) and not gaps[data[to - 1]]:
            ahead = gaps[data[to:to + 4096]]
            to += int(ahead.argmax()) + 1 if ahead.any() else len(ahead)
        part = data[at:to]
        blank = gaps[part]
        first, last = np.empty_like(blank), np.empty_like(blank)
        first[0] = last[-1] = True
        first[1:], last[:-1] = blank[:-1], blank[1:]
        inner = bounds[np.searchsorted(bounds, at, side="right"):np.searchsorted(bounds, to)] - at
        first[inner], last[inner - 1] = True, True
        s = np.flatnonzero(first & ~blank)
        e = np.flatnonzero(last & ~blank)
        fits = len(part) <= len(_POWERS)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * (_POWERS[:len(part)] if fits else powers(BASE, len(part))),
                  out=sums[1:])
        shift = _INVERSES[s] if fits else powers(INVERSE, len(part))[s]
        hashes.append(mix((sums[e + 1] - sums[s]) * shift))
        starts.append(s + at)
        ends.append(e + 1 + at)
        at = to
    whole = [np.concatenate(x) if x else np.zeros(0, t)
             for x, t in ((hashes, np.uint64), (starts, np.int64), (ends, np.int64))]
    return Words(whole[0], np.searchsorted(whole[1], bounds), whole[1], whole[2], data)


def run_hashes(hashes: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """A hash for each run of ``length`` consecutive hashes (runs across texts included)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    weights = mix(np.arange(length, dtype=np.uint64), salt + 2) | np.uint64(1)
    total = hashes[:n] * weights[0]
    for j in range(1, length):
        total += hashes[j:n + j] * weights[j]
    return mix(total, salt)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words of each text, and the offsets by text.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(words.offsets)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(offsets[-1], dtype=np.uint64)
    runs = run_hashes(words.hashes, length)
    full = counts >= length
    text = np.repeat(np.flatnonzero(full), sizes[full])
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes[full]) - sizes[full], sizes[full])
    out[offsets[text] + place] = runs[words.offsets[text] + place]
    for i in np.flatnonzero((counts > 0) & ~full):
        own = words.hashes[words.offsets[i]:words.offsets[i + 1]]
        out[offsets[i]] = run_hashes(own, len(own), len(own))[0]
    return out, offsets
