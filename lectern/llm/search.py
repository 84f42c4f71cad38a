"""Ranked lexical search for many items at once, through the owners of their terms in turn.

Terms are dealt to owners by how rare they are. Items travel in bundles: at each owner, a
bundle meets the places of its terms in one block of documents and adds their whole-number
weights to the scores it carries. As rare terms come first, each item soon knows a score that
its ten best documents reach at least; a document that can't get there with what later owners
could still add is not carried on. Nothing that could reach the result is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.postings import word_postings
from lectern.operators.common import stored

# ASCII characters other than digits and letters part terms.
GAPS = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])
TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
OWNERS = (256, 32, 8, 1)  # an owner has the terms found in up to one document in so many
MOST = 1_000_000  # what one unit of a term's weight can add to a score at most
BUNDLE = 128  # items that travel together
SCORES = pa.schema([("block", pa.int64()), ("bundle", pa.int64()), ("item", pa.int64()), ("places", pa.list_(pa.int32())),
                    ("scores", pa.list_(pa.int64())), ("best", pa.list_(pa.int64()))])
CARRIED = "block long, bundle long, item long, places array<int>, scores array<long>, best array<long>"


def item_terms(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(item_id, item) with a number for each item, and (item, bundle, word, repeats) with its terms."""
    rows = items.select("item_id", "text").distinct()
    numbered = stored(rows.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "search-items")
    words = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(TERM))
    counted = (rows.select(F.col("item_id").alias("own_id"), F.explode(words).alias("word"))
               .groupBy("own_id", "word").agg(F.count("*").alias("repeats")))
    terms = counted.join(numbered, F.col("own_id").eqNullSafe(F.col("item_id")))
    return numbered, stored(terms.select("item", F.floor(F.col("item") / BUNDLE).alias("bundle"), "word", "repeats"), "search-terms")


def weigh(terms: DataFrame, postings: DataFrame, documents: int) -> DataFrame:
    """(item, bundle, word, gain, owner): what a term adds to an item's scores, and who owns it."""
    found = postings.groupBy("word").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") * share > documents).cast("int") for share in OWNERS[:-1])
    weighed = terms.join(found, "word").select("item", "bundle", "word", (weight * F.col("repeats")).alias("gain"), owner.alias("owner"))
    return stored(weighed.where("gain > 0"), "search-weights")


def _add(documents: int, words: int, k: int):
    """Add one owner's terms to the scores that a bundle of items carries for one block."""
    def run(carried: pa.Table, owned: pa.Table) -> pa.Table:
        old, new = carried.to_pydict(), owned.select(["block", "bundle", "gains"]).to_pydict()
        at, times, sizes = (_arrays(owned, name) for name in ("places", "times", "sizes"))
        held, scores = _arrays(carried, "places"), _arrays(carried, "scores")
        slack = dict(zip(old["item"], old["slack"])) | {g["item"]: g["slack"] for gains in new["gains"] for g in gains}
        row = {item: i for i, item in enumerate(slack)}
        table = np.zeros((len(row), 1 + max(int(p.max()) for p in held + at)), dtype=np.int64)
        for item, places, score in zip(old["item"], held, scores):
            table[row[item], places] = score
        for gains, places, tf, n in zip(new["gains"], at, times, sizes):
            part = 1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // words))
            for g in gains:
                table[row[g["item"]], places] += g["gain"] * part
        out = []
        for item, own in zip(row, table):
            kept = np.flatnonzero((own > 0) & (own + slack[item] >= 0))
            if len(kept):
                out.append({"block": (old["block"] + new["block"])[0], "bundle": (old["bundle"] + new["bundle"])[0], "item": item,
                            "places": kept, "scores": own[kept], "best": np.sort(own[kept])[-k:]})
        return pa.Table.from_pylist(out, SCORES)
    return run


def _arrays(table: pa.Table, name: str) -> list[np.ndarray]:
    return [row.values.to_numpy().astype(np.int64) for row in table.column(name)]


def _reached(carried: DataFrame, k: int) -> DataFrame:
    """(item, floor): the score that an item's ``k`` best documents have reached so far."""
    order = Window.partitionBy("item").orderBy(F.desc("score"))
    best = carried.select("item", F.explode("best").alias("score")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)
    return best.groupBy("item").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k).drop("n")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item with a score above 0.

    Equal scores go by ascending doc_id, rows without one last. Every row of ``docs`` is a document
    of its own; repeated rows of ``items`` count once, and different texts under one item_id make
    one item. Null and empty texts hold no terms.
    """
    numbered, terms = item_terms(items)
    spark = docs.sparkSession
    wanted = terms.select("word").union(spark.range(1).select(F.lit("").alias("word"))).distinct()
    found = stored(word_postings(docs, F.col("doc_id"), F.lit(True), GAPS).join(wanted, "word", "left_semi"), "search-postings")
    blocks, postings = found.where("word = ''"), found.where("word <> ''")
    total = blocks.agg(F.sum("learned").alias("words"), F.sum(F.size(F.filter("sizes", lambda n: n > 0))).alias("documents")).first()
    weighed = weigh(terms, postings, total.documents or 0)
    carried = spark.createDataFrame([], CARRIED)
    for owner in range(len(OWNERS)):
        later = F.sum(F.when(F.col("owner") > owner, F.col("gain")).otherwise(0)) * MOST
        rest = weighed.groupBy("item").agg(later.alias("rest")).join(_reached(carried, k), "item", "left")
        slack = rest.select("item", (F.col("rest") - F.coalesce("floor", F.lit(0))).alias("slack"))
        gains = (weighed.where(F.col("owner") == owner).join(slack, "item").groupBy("word", "bundle")
                 .agg(F.collect_list(F.struct("item", "gain", "slack")).alias("gains")))
        owned = postings.join(gains, "word").select("block", "bundle", "gains", "places", "times", "sizes")
        moving = carried.join(slack, "item").select("block", "bundle", "item", "slack", "places", "scores")
        both = moving.groupBy("block", "bundle").cogroup(owned.groupBy("block", "bundle"))
        carried = stored(both.applyInArrow(_add(total.documents, total.words, k), CARRIED), "search-scores")
    scored = (carried.join(blocks.select("block", "keys"), "block")
              .select("item", "keys", F.explode(F.arrays_zip("places", "scores")).alias("hit"))
              .select("item", F.col("keys")[F.col("hit.places")].alias("doc_id"), F.col("hit.scores").alias("score")))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(numbered, "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
