"""The corpus operations over the tables of a data folder, one result table each.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.centroids import cluster_vectors
from lectern.llm.chat import format_conversations, read_turns, unescape
from lectern.llm.documents import row_key
from lectern.llm.language import identify_languages, learn_languages
from lectern.llm.leaks import find_leaks
from lectern.llm.near_dups import near_duplicates
from lectern.llm.packing import pack_documents
from lectern.llm.quality import RuleModel, fit_rules, score_quality
from lectern.llm.repeats import remove_repeats
from lectern.llm.scoring import score_texts
from lectern.llm.search import search
from lectern.llm.secrets import BASE_KINDS, find_secrets
from lectern.llm.token_files import document_places, read_token_files, write_token_files
from lectern.session import fresh_dir
from lectern.sources.tables import read_table

GOOD_ENOUGH = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(parts: int, fold: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it is the one to keep."""
    return near_duplicates(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items, where, and how closely."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document: counts by kind, all spans, and a digest of the base spans."""
    docs = read_table(spark, root, "documents")
    listed = docs.select("doc_id", row_key()).join(find_secrets(docs).select("row_key", "spans"), "row_key", "left")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(some: Column) -> Column:
        places = F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.coalesce(F.array_join(places, ","), F.lit(""))

    def count(wanted: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.array_size(F.filter("spans", wanted)), F.lit(0)).cast("long")

    def number(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    return listed.select("doc_id", *map(number, BASE_KINDS),
                         F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                         count(lambda s: s["live"]).alias("n_live"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> RuleModel:
    """Rules learned from the labelled documents outside the held-out fold."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return fit_rules(docs, labels.where(~in_fold(5, 0)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score and verdict per document."""
    docs = read_table(spark, root, "documents")
    scored = score_quality(docs, quality_model(spark, docs, root))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.where(~in_fold(4, 2)))
    found = identify_languages(docs, model)
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def token_file_places(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and say, from the files, where each one lies."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return document_places(read_token_files(spark, path))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                data = row["formatted"].encode()
                turns = read_turns(data)
                learned = "".join(unescape(data[a:a + n]).decode() for a, n in zip(row["loss_starts"], row["loss_lengths"]))
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": sha256(whole.encode()).hexdigest(),
                             "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(),
                             "formatted_chars": len(row["formatted"])})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return format_conversations(turns).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the rest."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is, learned from the documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold(10, 0)
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding and how tight the clusters are."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
