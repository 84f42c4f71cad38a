"""Token files with direct access: ids split into bytes on several levels.

The lowest byte of every id stands on the first level. A bitmap marks the ids that go on, and
their next byte stands on the next level, at the number of marks before them; a directory
holds that number for every 512th id. So any token can be read by itself, without decoding
what lies around it.

A file holds one segment: the documents of a range of ids, in order. Spark writes the
segments through its own writer and reads them back as binary files, so they can lie in any
store that Spark reaches.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.tokens import word_encoder
from lectern.llm.words import slices
from lectern.operators.common import stored

MAGIC = b"TOKDAC1\n"
EVERY = 512
HEADER = struct.Struct("<8s5q")  # magic, partition, segment, documents, tokens, levels


class Codes:
    """Ids on byte levels: (bytes, continuation bits, marks before every 512th id) each."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.levels = levels

    @classmethod
    def encode(cls, ids: np.ndarray) -> Codes:
        levels = []
        while True:
            rest = ids >> 8
            more = rest > 0
            marks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(ids), EVERY), dtype=np.int64))[:-1]]) if len(ids) else np.zeros(0)
            levels.append((ids.astype(np.uint8), np.packbits(more), marks.astype("<i8")))
            if not more.any():
                return cls(levels)
            ids = rest[more]

    def token(self, at: int) -> int:
        """The id at one position."""
        value = 0
        for level, (chunk, bits, marks) in enumerate(self.levels):
            value |= int(chunk[at]) << (8 * level)
            if not bits[at >> 3] >> (7 - (at & 7)) & 1:
                return value
            start = at // EVERY * EVERY
            at = int(marks[at // EVERY] + np.unpackbits(bits[start >> 3:(at >> 3) + 1])[:at - start].sum())
        return value

    def decode(self) -> np.ndarray:
        """All ids, as unsigned 32-bit integers."""
        above = np.zeros(0, dtype="<u4")
        for chunk, bits, _ in reversed(self.levels):
            ids = chunk.astype("<u4")
            ids[np.unpackbits(bits, count=len(ids)).astype(bool)] |= above << np.uint32(8)
            above = ids
        return above


def pack_segment(partition: int, segment: int, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    codes = Codes.encode(ids)
    parts = [HEADER.pack(MAGIC, partition, segment, len(doc_ids), len(ids), len(codes.levels)),
             doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes()]
    for chunk, bits, marks in codes.levels:
        parts += [struct.pack("<q", len(chunk)), chunk.tobytes(), bits.tobytes(), marks.tobytes()]
    return b"".join(parts)


def open_segment(data: bytes) -> tuple[int, int, np.ndarray, np.ndarray, Codes]:
    """(partition, segment, doc_ids, lengths, codes) of a file's bytes."""
    magic, partition, segment, documents, _, levels = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = HEADER.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    doc_ids, lengths = take("<i8", documents), take("<i8", documents)
    found = []
    for _ in range(levels):
        n = int(take("<i8", 1)[0])
        found.append((take("u1", n), take("u1", -(-n // 8)), take("<i8", -(-n // EVERY))))
    return partition, segment, doc_ids, lengths, Codes(found)


NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id in the files


def _segments(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, segment = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for batch in batches:
            ids, texts = batch.columns
            for a, b in slices(texts, 1 << 24):
                packed = []
                for c, d in slices(texts[a:b], 1 << 22):  # few texts at a time stand in memory as Python strings
                    packed += [x + end for x in encoder.encode([t or "" for t in texts[a + c:a + d].to_pylist()])]
                lengths = np.array([len(x) for x in packed]) // encoder.dtype.itemsize
                data = pack_segment(partition, segment, ids[a:b].fill_null(NO_ID).to_numpy(), lengths,
                                    np.frombuffer(b"".join(packed), encoder.dtype))
                segment += 1
                yield pa.record_batch({"data": pa.array([data], pa.binary())})
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text), end it with ``end_id``, and write the files.

    Documents stand in ascending order of doc_id (null first; rows that repeat an id by
    text). Null and empty texts are the end id alone. ``path`` must not exist yet.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # A text file without compression is the row's bytes and a line break, which readers ignore.
    (ordered.mapInArrow(_segments(tokenizer, end_id), "data binary").select(F.col("data").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").text(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("content"):
            partition, segment, doc_ids, lengths, codes = open_segment(data.as_buffer())
            ids, ends = codes.decode(), np.cumsum(lengths)
            for at in range(0, len(doc_ids), 1000):
                own = slice(at, at + 1000)
                tokens = [ids[e - n:e].tobytes() for e, n in zip(ends[own], lengths[own])]
                yield pa.record_batch({
                    "doc_id": pa.array(doc_ids[own], mask=doc_ids[own] == NO_ID), "part": pa.array([partition] * len(tokens), pa.int64()),
                    "segment": pa.array([segment] * len(tokens), pa.int64()), "before": pa.array(ends[own] - lengths[own]),
                    "tokens": pa.array(tokens, pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, part, segment, before, tokens): the documents of the files under ``path``.

    ``tokens`` are little-endian unsigned 32-bit ids; ``before`` counts those of the
    documents before it in its segment. Segments follow each other by (part, segment).
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(_documents, "doc_id long, part long, segment long, before long, tokens binary")


def document_places(read: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents as ``read_token_files`` returns them."""
    rows = stored(read.select("doc_id", "part", "segment", "before", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                              F.crc32("tokens").alias("ids_crc32")), "token-places")
    earlier = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = (rows.groupBy("part", "segment").agg(F.sum("n_tokens").alias("n"))
             .select("part", "segment", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    return (rows.join(files, ["part", "segment"])
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
