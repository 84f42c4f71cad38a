"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

Texts are compared as sets of five-word shingles (A-Z lower-cased). A signature has 32
components of 16 bits, cut into 8 chunks of 4. If two signatures differ in
at most 15 components, some chunk has at most one difference; so each signature is filed under
every chunk with each one of its components left out, and no such pair can be missed. Pairs
at the similarity threshold differ in 8 components on average, and those beyond 15 usually
still meet. Every link is confirmed on the full sets.

Large groups of copies stay cheap: equal sets are joined first, then each set is compared
with the one hub of its files that it meets most often. Files whose sets those links leave in
different components are then compared set by set, block by block, inside the tasks. Only
links that join two components leave a task, never the pairs that were compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.documents import row_key
from lectern.llm.graph import components
from lectern.llm.words import hash_words, mix, shingles, slices
from lectern.operators.common import stored

WORDS = 5
CHUNKS, PARTS = 8, 4
BLOCK_SETS, BLOCK_SHINGLES = 2000, 1 << 21  # the most that one side of a comparison holds, on average


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found, offsets = shingles(hash_words(texts, lower=True), WORDS)
    return [np.unique(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def _names(sets: list[np.ndarray]) -> list[bytes | None]:
    """A 128-bit name of each set, None for empty ones."""
    return [np.array([mix(s, 3).sum(), mix(s, 4).sum()], dtype=np.uint64).tobytes() if len(s) else None
            for s in sets]


def _signatures(sets: list[np.ndarray]) -> list[bytes | None]:
    """The low 16 bits of the least hashes of each set, None for empty ones."""
    full = [s for s in sets if len(s)]
    if not full:
        return [None] * len(sets)
    values = np.concatenate(full)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in full])[:-1]])
    salts = mix(np.arange(CHUNKS * PARTS, dtype=np.uint64), 5) | np.uint64(1)
    least = np.stack([np.minimum.reduceat(values * salt, starts) for salt in salts], axis=1)
    rows = iter(mix(least, 6).astype("<u2"))
    return [next(rows).tobytes() if len(s) else None for s in sets]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, keys = batch.columns
        for a, b in slices(texts):
            sets = _sets(texts[a:b])
            yield pa.record_batch({"doc_id": ids[a:b], "row_key": keys[a:b], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                                   "node": pa.array(_names(sets), pa.binary()),
                                   "signature": pa.array(_signatures(sets), pa.binary())})


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file, node): each signature under each chunk with each one component left out."""
    for batch in batches:
        nodes, signatures = batch.columns
        n = len(nodes)
        if not n:
            continue
        parts = (np.frombuffer(b"".join(signatures.to_pylist()), dtype="<u2")
                 .reshape(n, CHUNKS, PARTS).astype(np.uint64))
        places = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(PARTS)
        for left_out in range(PARTS):
            key = np.zeros((n, CHUNKS), dtype=np.uint64)
            for part in range(PARTS):
                if part != left_out:
                    key = (key << np.uint64(16)) | parts[:, :, part]
            key = (key << np.uint64(8)) | (places + np.uint64(left_out))
            yield pa.record_batch({"file": pa.array(key.ravel().view(np.int64)),
                                   "node": nodes.take(pa.array(np.repeat(np.arange(n), CHUNKS)))})


def _joining_links(percent: int):
    """Links between rows with different labels within each group of rows, which are sorted by group.

    A group is one file, or two of its blocks; then only pairs across the blocks count. A
    link that joins nothing new within its group is left out.
    """
    def links(rows: pa.Table) -> pa.RecordBatch:
        group, side, label = (rows[name].to_numpy() for name in ("group", "side", "label"))
        nodes, texts = rows["node"].combine_chunks(), rows["text"].combine_chunks()
        left, right = [], []
        bounds = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        for start, end in zip(bounds[:-1], bounds[1:]):
            names = label[start:end].copy()
            if (names == names[0]).all():
                continue
            own = texts[start:end]
            sets = [found for a, b in slices(own) for found in _sets(own[a:b])]
            sizes = np.array([len(found) for found in sets])
            places = np.concatenate([[0], np.cumsum(sizes)])
            number = np.unique(np.concatenate(sets), return_inverse=True)[1]
            held = np.zeros(len(number), dtype=np.int32)
            second = int(np.searchsorted(side[start:end], side[end - 1]))  # 0 if there is one block
            for i in range(second or len(sets) - 1):
                first = second or i + 1
                if (names[first:] == names[i]).all():
                    continue
                mine = number[places[i]:places[i + 1]]
                held[mine] = 1
                common = np.add.reduceat(held[number[places[first]:]], places[first:-1] - places[first])
                held[mine] = 0
                for j in np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[first:] - common)) + first:
                    if names[j] != names[i]:
                        left.append(start + i)
                        right.append(start + j)
                        names[names == names[j]] = names[i]
        return pa.record_batch({"a": nodes.take(pa.array(left, pa.int64())), "b": nodes.take(pa.array(right, pa.int64()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = None  # of the last group, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if open_rows is not None:
                rows = pa.concat_tables([open_rows, rows])
            if rows.num_rows:
                group = rows["group"].to_numpy()
                last = int(np.flatnonzero(group == group[-1])[0])
                if last:
                    yield links(rows.slice(0, last))
                open_rows = rows.slice(last)
        if open_rows is not None:
            yield links(open_rows)
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text_a"), 1 << 21):
                part = batch.slice(i, j - i)
                left, right = _sets(part.column("text_a")), _sets(part.column("text_b"))
                same = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
                good = [100 * s >= percent * (len(x) + len(y) - s) for s, x, y in zip(same, left, right)]
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, row_key) for each row of ``docs`` (doc_id, text, ...).

    Documents are linked when their shingle sets have at least ``percent`` hundredths of
    their union in common; ``component_id`` is the smallest doc_id reachable over links and
    ``kept`` marks that document. Fewer than five words make one shingle; null, empty and
    blank texts have none and are linked with nothing. Rows that repeat a doc_id are judged
    by their own text each; ``row_key`` tells them apart (see ``row_key``). Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    profiles = stored(docs.select("doc_id", "text", row_key()).mapInArrow(
        _profiles, "doc_id long, row_key long, n_shingles long, node binary, signature binary"), "near-dup-profiles")
    nodes = stored(profiles.where("node IS NOT NULL").groupBy("node")
                   .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"),
                        F.max("n_shingles").alias("size"), F.max("signature").alias("signature")),
                   "near-dup-nodes")
    filed = nodes.select("node", "signature").mapInArrow(_files, "file long, node binary")
    same_file = Window.partitionBy("file")
    met = stored(filed.withColumn("n", F.count(F.lit(1)).over(same_file)).where("n > 1"), "near-dup-files")
    some = nodes.join(met.select("node").distinct(), "node")
    texts = stored(docs.select("text", row_key()).join(some.select("node", "row_key"), "row_key")
                   .groupBy("node").agg(F.min("text").alias("text")), "near-dup-texts")

    # The node that meets most others is the least edited one of its group, and so the best hub.
    reach = met.groupBy("node").agg(F.sum("n").alias("reach"))
    to_hub = (met.join(reach, "node").withColumn("hub", F.max(F.struct("reach", "node")).over(same_file)["node"])
              .where("node != hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("node").agg(F.max(F.struct("n", "hub")).alias("best"))
              .select(F.col("best.hub").alias("a"), F.col("node").alias("b")))
    both = (to_hub.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    links = stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(percent), "a binary, b binary"), "near-dup-links")
    label = components(links)

    sized = nodes.select("node", "size").join(label, "node", "left").withColumn("label", F.xxhash64(F.coalesce("label", "node")))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)).over(same_file) / BLOCK_SETS, F.sum("size").over(same_file) / BLOCK_SHINGLES))
    # Near sets share many files; those with the same members are compared once.
    apart = (met.select("file", "node").join(sized, "node")
             .select("node", "label", blocks.cast("int").alias("blocks"), F.bit_xor(F.xxhash64("node")).over(same_file).alias("members"),
                     F.min("label").over(same_file).alias("low"), F.max("label").over(same_file).alias("high"))
             .where("low != high").groupBy("members", "node").agg(F.max("label").alias("label"), F.max("blocks").alias("blocks"))
             .join(texts, "node")
             .withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("group", F.xxhash64("members", F.least("side", "other"), F.greatest("side", "other"))))
    more = stored(apart.select("group", "side", "label", "node", "text").repartition("group").sortWithinPartitions("group", "side")
                  .mapInArrow(_joining_links(percent), "a binary, b binary"), "near-dup-links")
    if not more.isEmpty():
        label = components(links.unionByName(more))

    named = (nodes.select("node", "first_id").join(label, "node", "left")
             .withColumn("label", F.coalesce("label", "node")))
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "label").select("node", "component_id")
    out = (profiles.select("doc_id", "row_key", "n_shingles", "node").join(classes, "node", "left")
           .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row_key")


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Rows that repeat both doc_id and text count as copies, and one of them stays. Documents
    without words all stay. Other columns are kept as they are, whatever their names.
    """
    judged = stored(near_duplicates(docs, percent), "near-dup-judged")
    lost = judged.where("NOT kept").select("row_key").distinct()
    repeated = judged.where("kept").groupBy("row_key").count().where("count > 1").select("row_key")
    left = docs.select(F.struct("*").alias("doc"), row_key()).join(lost, "row_key", "left_anti")
    once = left.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return left.join(repeated, "row_key", "left_anti").unionByName(once).select("doc.*")
