"""Training sequences of neighbouring documents, packed along a space-filling curve.

Each document's set of token ids is hashed and projected to four dimensions; the Hilbert
index of that point is its place on a curve that keeps near points near. Spark range-sorts
the documents by it, and each partition lays them end to end and cuts the line every
``length`` tokens. Only the last, incomplete sequence of a partition is left over; it is cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lectern.llm.tokens import word_encoder
from lectern.llm.words import mix, slices
from lectern.operators.common import stored

DIMENSIONS, BITS = 4, 8


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The position on a Hilbert curve of each row of ``cells`` (whole numbers below 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations, from coarse to fine
        low = q - 1
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn = np.where((x[n - 1] & q) != 0, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def _curve_places(tokens: list[np.ndarray]) -> np.ndarray:
    points = np.zeros((len(tokens), DIMENSIONS))
    for i, ids in enumerate(tokens):
        hashed = mix(np.unique(ids).astype(np.uint64), 9)
        for d in range(DIMENSIONS):  # each token id moves the point by -1 to 1 along each axis
            steps = ((hashed >> np.uint64(16 * d)) & np.uint64(0xFFFF)).astype(np.float64)
            points[i, d] = (steps / 32767.5 - 1).sum() * np.sqrt(3 / max(1, len(hashed)))
    cells = ((np.tanh(0.8 * points) + 1) / 2 * (1 << BITS)).astype(np.int64)
    return hilbert_index(np.clip(cells, 0, (1 << BITS) - 1))


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for batch in batches:
            ids, texts = batch.columns
            for a, b in slices(texts, 1 << 22):  # the more texts at once, the more often their words recur
                packed = [x + end for x in encoder.encode([t or "" for t in texts[a:b].to_pylist()])]
                place = _curve_places([np.frombuffer(x, dtype=encoder.dtype) for x in packed])
                yield pa.record_batch({"doc_id": ids[a:b], "place": pa.array(place), "width": pa.array([encoder.dtype.itemsize] * (b - a), pa.int32()),
                                       "tokens": pa.array(packed, pa.binary())})
    return run


def _powers(n: int) -> list[int]:
    return [1 << bit for bit in range(n.bit_length() - 1, -1, -1) if n >> bit & 1]


def _pack(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        sequence, filled = first, 0
        waiting: list[tuple] = []  # the pieces of the open sequence: doc_id, start, ids, doc_tokens

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            names = ("doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset")
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names=names)

        def laid(pieces: list[tuple], name: int) -> list[tuple]:
            at, out = 0, []
            for doc, start, ids, total in pieces:
                out.append((doc, start, ids.tobytes(), total, name, at))
                at += len(ids)
            return out

        for batch in batches:
            done = []
            for doc, width, raw in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "width", "tokens"))):
                ids = np.frombuffer(raw, dtype=f"<u{width}").astype("<u4")
                at = 0
                while at < len(ids):
                    piece = ids[at:at + length - filled]
                    waiting.append((doc, at, piece, len(ids)))
                    at, filled = at + len(piece), filled + len(piece)
                    if filled == length:
                        done += laid(waiting, sequence)
                        waiting, filled, sequence = [], 0, sequence + 1
                if len(done) > 4000:
                    yield rows(done)
                    done = []
            if done:
                yield rows(done)
        for size in _powers(filled):
            part, room = [], size
            while room:
                doc, start, ids, total = waiting.pop(0)
                part.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    waiting.insert(0, (doc, start + room, ids[room:], total))
                room -= len(part[-1][2])
            yield rows(laid(part, sequence))
            sequence += 1
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``length`` tokens.

    Each document is encoded with the tokenizer file and ends in ``end_id`` (null and empty
    texts are that id alone). Per piece: doc_id, ``start`` (the document's tokens before it),
    ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. Repeated rows are packed each; other columns are ignored.
    """
    coded = stored(docs.select("doc_id", "text").mapInArrow(
        _encode(tokenizer, end_id), "doc_id long, place long, width int, tokens binary"), "packing-tokens")
    line = coded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "tokens")
    return line.select("doc_id", "width", "tokens").mapInArrow(
        _pack(length), "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long")
