"""Language identification with string kernels.

Two texts are as alike as the share of short byte sequences (one to three bytes, lower-cased
text) that occur in both: a blended-spectrum presence kernel. Landmark texts of every
language span the Nyström features, on which one ridge regression per language is fitted
against the rest. As the kernel is linear in the sequences, landmarks and regressions fold
into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.words import text_buffers

SLOTS = 1 << 14  # sequences are told apart by a hash into so many slots
LONGEST = 3
ROWS = 256


def presence(texts: pa.Array) -> np.ndarray:
    """Which slots each text fills, one row of SLOTS flags per text."""
    data, bounds = text_buffers(pc.utf8_lower(pc.fill_null(texts, "")))
    found = np.zeros((len(texts), SLOTS), dtype=bool)
    for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        for at in range(a, b, 1 << 18):
            own = data[at:min(at + (1 << 18) + LONGEST - 1, b)].astype(np.uint32)
            codes = own + np.uint32(1)
            for length in range(1, LONGEST + 1):
                if length > 1:
                    codes = codes[:-1] * np.uint32(257) + own[length - 1:] + np.uint32(1)
                found[row, (codes * np.uint32(0x9E3779B1)) >> np.uint32(18)] = True
    return found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # SLOTS x languages

    def score(self, found: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
        return found.astype(np.float32) @ self.weights / size


def fit_kernel(found: np.ndarray, languages: list[str], landmarks: int = 48, ridge: float = 1e-2) -> LanguageModel:
    """Nyström features on ``landmarks`` texts of each language, then ridge regressions."""
    names = sorted(set(languages))
    truth = np.array(languages)
    rows = found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
    chosen = np.concatenate([np.flatnonzero(truth == name)[:landmarks] for name in names])
    marks = rows[chosen]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    solid = values > 1e-6 * values.max()
    root = vectors[:, solid] / np.sqrt(values[solid])
    features = rows @ marks.T @ root
    share = np.array([1 / (truth == name).sum() for name in truth])[:, None]  # each language weighs the same
    aims = np.where(truth[:, None] == np.array(names), 1.0, -1.0)
    fitted = np.linalg.solve(features.T @ (share * features) + ridge * np.eye(features.shape[1]), features.T @ (share * aims))
    return LanguageModel(names, (marks.T @ root @ fitted).astype(np.float32))


def _presence_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            bits = np.packbits(presence(part.column("text")), axis=1)
            yield pa.record_batch({"lang": part.column("lang"), "bits": pa.array([b.tobytes() for b in bits], pa.binary())})


def learn_languages(docs: DataFrame, per_language: int = 300, seed: int = 11) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang) with a known lang and a letter in the text.

    At most ``per_language`` documents of each language are used, drawn by a hash of their
    id; only their presence bits (2 KB each) come to the driver. None without such rows.
    """
    usable = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    drawn = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(drawn.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
    rows = sample.select("lang", "text").mapInArrow(_presence_bits, "lang string, bits binary").orderBy("lang", "bits").collect()
    if not rows:
        return None
    found = np.unpackbits(np.frombuffer(b"".join(bytes(r.bits) for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return fit_kernel(found.astype(np.float32), [r.lang for r in rows])


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                scores = model.score(presence(part.column("text")))
                best = scores.argmax(axis=1)
                sure = np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1).astype(np.float64)
                letters = part.column("letters").to_numpy(zero_copy_only=False)
                yield pa.record_batch({"doc_id": part.column("doc_id"),
                                       "lang_pred": pa.array(np.where(letters, np.array(model.languages, object)[best], "und"), pa.string()),
                                       "score": pa.array(np.where(letters, sure, 0.0))})
    return run


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score from 0 to 1) for each row of ``docs``, from the whole text alone.

    Null texts, texts without a letter and any text without a model are ``und`` with score 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")
