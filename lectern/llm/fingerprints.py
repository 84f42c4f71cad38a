"""Fingerprints of texts that stay alike under edits.

A text is cut into passages at words chosen by their hash. Along every passage runs a random
walk that all texts share: at each step it notes the character it stands on and, by a coin
that depends on step and character, stays or moves on. Two walks that part at an edit soon
meet again, so edit distance becomes Hamming distance between the notes. Where a walk stops
before the end of its passage, the next one starts. Samples of the notes give each walk a few
keys; a fingerprint keeps the smallest hashed key for each of 64 components, so the share of
equal components tells how much of two texts is alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lectern.llm.words import hash_words, mix, slices

STEPS, BANDS, SAMPLES, COMPONENTS = 96, 4, 12, 64
PASSAGE_WORDS = 8
FEW, WINDOW = 32, 1 << 16  # passages that are walked one by one, and the bytes looked at together then
COINS = (mix(np.arange(STEPS * 256, dtype=np.uint64), 21) & np.uint64(1)).astype(np.int64).reshape(STEPS, 256)
# Which steps each band samples: those with the smallest hashes.
SAMPLED = np.zeros((STEPS, BANDS), dtype=bool)
for _band in range(BANDS):
    SAMPLED[np.argsort(mix(np.arange(STEPS, dtype=np.uint64), 30 + _band))[:SAMPLES], _band] = True


def _walk(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk once from every start; one key per walk and band, and where each walk stopped."""
    at, keys = starts.copy(), np.zeros((BANDS, len(starts)), dtype=np.uint64)
    last = ends - 1
    for step in range(STEPS):
        note = data[np.minimum(at, last)]
        note = np.where(at > last, 0, note)  # past the end the walk notes nothing
        for band in np.flatnonzero(SAMPLED[step]):
            keys[band] = keys[band] * np.uint64(0x100000001B3) + note + np.uint64(1)
        at += COINS[step][note]
    return np.stack([mix(k, 40 + b) for b, k in enumerate(keys)]), at


def _starts(data: np.ndarray, start: int, end: int) -> list[int]:
    """Where the walks along one long passage start, found from where a walk from any byte stops."""
    found = []
    while start < end:
        begin, stop = start, min(start + WINDOW, end)
        at = np.arange(begin, stop)
        for step in range(STEPS):
            at += COINS[step][data[np.minimum(at, end - 1)]]
        stops = at.tolist()
        while start < stop:
            found.append(start)
            start = stops[start - begin]
    return found


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk along all passages to their ends, each walk from where the last one stopped.

    Returns one key per walk and band, and the passage of each walk.
    """
    passages, keys, owners = np.arange(len(starts)), [], []
    while len(passages) > FEW:
        found, stops = _walk(data, starts, ends)
        keys.append(found)
        owners.append(passages)
        left = stops < ends
        passages, starts, ends = passages[left], stops[left], ends[left]
    if len(passages):  # a few long ones would take as many rounds as they have walks
        begun = [_starts(data, start, end) for start, end in zip(starts.tolist(), ends.tolist())]
        walks = [len(found) for found in begun]
        keys.append(_walk(data, np.concatenate(begun), np.repeat(ends, walks))[0])
        owners.append(np.repeat(passages, walks))
    return np.concatenate(keys, axis=1), np.concatenate(owners)


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text, 256 hexadecimal digits (zeros for texts without words)."""
    out = []
    for a, b in slices(texts):
        words = hash_words(texts[a:b])
        cut = mix(words.hashes, 20) % np.uint64(PASSAGE_WORDS) == 0
        counts = np.diff(words.offsets)
        cut[words.offsets[:-1][counts > 0]] = True
        first = np.flatnonzero(cut)
        found = np.zeros((b - a, COMPONENTS), dtype=">u2")
        if len(first):
            keys, passages = _keys(words.data, words.starts[first], words.ends[np.append(first[1:], len(cut)) - 1])
            order = np.argsort(passages, kind="stable")
            keys = keys[:, order]
            of_text = np.searchsorted(passages[order], np.searchsorted(first, words.offsets[:-1][counts > 0]))
            for c in range(COMPONENTS):
                least = np.minimum.reduceat(mix(keys[c % BANDS], 50 + c), of_text)
                found[counts > 0, c] = mix(least, 7) & np.uint64(0xFFFF)
        out += [row.tobytes().hex() for row in found]
    return out


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """The share of equal components of each pair of fingerprints."""
    x, y = (np.frombuffer(bytes.fromhex("".join(side)), dtype=">u2").reshape(-1, COMPONENTS) for side in (left, right))
    return (x == y).mean(axis=1)


def fingerprint_texts(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with each text column of ``columns`` replaced by its fingerprint, and the
    likeness of the first to each other one as ``near_<column>``.

    Null, empty and blank texts have the fingerprint of zeros. Equal texts have equal
    fingerprints. Columns not named in ``columns`` stay as they are.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = {c: fingerprints(batch.column(c)) for c in columns}
            arrays = [pa.array(found[c], pa.string()) if c in found else batch.column(c) for c in names]
            near = {f"near_{c}": pa.array(likeness(found[columns[0]], found[c])) for c in columns[1:]}
            yield pa.record_batch(arrays + list(near.values()), names=names + list(near))

    kept = [f"`{name}` {'string' if name in columns else kind}" for name, kind in docs.dtypes]
    return docs.mapInArrow(run, ", ".join(kept + [f"`near_{c}` double" for c in columns[1:]]))
