"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_folder) and returns the documents it keeps, with their
columns; the last returns the packed pieces. ``run`` writes every stage's result under the
shared checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.leaks import find_leaks
from lectern.llm.near_dups import drop_near_duplicates
from lectern.llm.packing import pack_documents
from lectern.llm.queries import GOOD_ENOUGH, quality_model, tokenizer_file
from lectern.llm.secrets import redact_secrets
from lectern.operators.common import stored
from lectern.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score reaches the threshold (null and empty texts are scored like any other)."""
    return docs.where(quality_model(spark, docs, root).score(F.col("text")) >= GOOD_ENOUGH)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item; rows that share an id, or have none, go together."""
    leaks = find_leaks(docs, read_table(spark, root, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias("leaked_id")).distinct(), "leaks")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials that look live taken out of the texts."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark leaks", keep_unleaked),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
