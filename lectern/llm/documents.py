"""What the operations on documents share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """A 64-bit hash of doc_id and text, which tells rows that repeat an id apart."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row_key")
