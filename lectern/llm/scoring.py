"""How likely whole documents are, by word shares alone and by a recurrent model over them.

Every word of the corpus is counted. The most frequent ones have outputs of their own in the
recurrent model; all others share outputs by their ending, times their counted share among
the words with that ending, so the model gives any word a probability and needs no cut of the
vocabulary. Word counts stay in Spark tables: each document's sum over its words comes from a
join by word in which a block of documents has one row a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.documents import row_key
from lectern.llm.postings import LOWER, word_postings
from lectern.llm.recurrent import ENDINGS, LISTED, Network, Trainer, new_network, score_documents
from lectern.llm.words import hash_words, slices
from lectern.operators.common import stored

READ_BYTES = 1 << 24
ROUNDS = 3
LONGEST = 64  # bytes of a listed word at most
SMOOTH = 0.1


@dataclass
class Vocabulary:
    """Numbers of the words: 0 is a document's end, listed words follow by frequency, then endings."""

    codes: np.ndarray  # of the listed words, ascending
    numbers: np.ndarray
    endings: np.ndarray  # the class of each pair of last bytes
    counts: np.ndarray  # training tokens by number
    spread: np.ndarray  # log10 of what the counts of an ending's words are divided by

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all tokens, and the offsets by text (null texts are only their end)."""
        words = hash_words(texts, lower=True)
        last = LOWER[words.data[words.ends - 1]].astype(np.int32)
        second = np.where(words.ends - words.starts > 1, LOWER[words.data[np.maximum(words.ends - 2, 0)]], 0)
        found = LISTED + self.endings[second * np.int32(256) + last].astype(np.int32)
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, words.hashes), len(self.codes) - 1)
            found = np.where(self.codes[at] == words.hashes, self.numbers[at], found)
        n = len(words.offsets) - 1
        tokens = np.zeros(len(found) + n, dtype=np.int32)
        tokens[np.arange(len(found)) + np.repeat(np.arange(n), np.diff(words.offsets))] = found
        return tokens, words.offsets + np.arange(n + 1)


def make_vocabulary(lexicon: DataFrame, ends: int) -> tuple[Vocabulary, DataFrame]:
    """List the most frequent words of ``lexicon`` (word, n) and sum up the others by ending;
    also returns the listed words as a (small) table."""
    listed = lexicon.where(F.octet_length("word") <= LONGEST).orderBy(F.desc("n"), "word").limit(LISTED - 1).collect()
    table = F.broadcast(lexicon.sparkSession.createDataFrame([(row.word,) for row in listed], "word string"))
    ending = F.hex(F.substring(F.encode("word", "UTF-8"), -2, 2))
    others = (lexicon.join(table, "word", "left_anti").groupBy(ending.alias("ending"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("words")).orderBy(F.desc("n"), "ending").collect())
    codes = hash_words(pa.array([row.word for row in listed], pa.string()), lower=True).hashes
    order = np.argsort(codes)
    endings, sums = np.full(1 << 16, ENDINGS - 1, dtype=np.uint8), np.zeros((2, ENDINGS))
    for i, row in enumerate(others):
        own = min(i, ENDINGS - 1)
        endings[int(row.ending, 16)] = own
        sums[:, own] += row.n, row.words
    counts = np.zeros(LISTED + ENDINGS)
    counts[0], counts[1:len(listed) + 1], counts[LISTED:] = ends, [row.n for row in listed], sums[0]
    return Vocabulary(codes[order], (order + 1).astype(np.int32), endings, counts, np.log10(sums[0] + SMOOTH * (sums[1] + 1))), table


def _train(net: np.ndarray, vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Network.unpack(net))
        for batch in batches:
            for a, b in slices(batch.column("text"), READ_BYTES):
                trainer.learn(*vocabulary.read(batch.column("text").slice(a, b - a)))
        if trainer.tokens:
            values = trainer.net.pack().astype(np.float64)
            yield pa.record_batch({"place": pa.array(np.arange(len(values), dtype=np.int32)), "value": pa.array(values * trainer.tokens),
                                   "tokens": pa.array(np.full(len(values), trainer.tokens, dtype=np.int64))})
    return run


def training_rounds(docs: DataFrame) -> list[DataFrame]:
    """The texts of all ``docs``, each in one round of training."""
    number = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(ROUNDS))
    return [docs.where(number == i).select("text") for i in range(ROUNDS)]


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights of a network that has read every one of ``docs``: in each round, every task trains a
    copy on its own documents and Spark averages the copies, each by the tokens that it read."""
    net = new_network(vocabulary.counts).pack().astype(np.float64)
    for texts in training_rounds(docs):
        copies = texts.mapInArrow(_train(net, vocabulary), "place int, value double, tokens long")
        for row in copies.groupBy("place").agg((F.sum("value") / F.sum("tokens")).alias("value")).collect():
            net[row.place] = row.value
    return net


def _score(net: np.ndarray, vocabulary: Vocabulary):
    """Per document: the model's log10 probability but for the shares of unlisted words, and what
    its listed tokens add to the plain score."""
    listed = vocabulary.counts.copy()
    listed[LISTED:] = 0
    tables = np.stack([np.log10(listed + SMOOTH), listed > 0, np.zeros(len(listed))], axis=1)
    tables[LISTED:, 0], tables[LISTED:, 2] = 0, vocabulary.spread

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network.unpack(net)
        for batch in batches:
            for a, b in slices(batch.column("text"), READ_BYTES):
                part = batch.slice(a, b - a)
                tokens, offsets = vocabulary.read(part.column("text"))
                logs, known, spread = (np.diff(np.concatenate([[0], np.cumsum(table[tokens])])[offsets]) for table in tables.T)
                modelled = score_documents(network, tokens, offsets) / np.log(10) - spread
                yield pa.record_batch({"doc_id": part.column("doc_id"), "row_key": part.column("row_key"), "n_tokens": pa.array(np.diff(offsets)),
                                       "listed": pa.array(known.astype(np.int64)), "listed_logs": pa.array(logs), "modelled": pa.array(modelled)})
    return run


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Tokens are the words between ASCII blanks, A-Z in lower case, and one end per document; null
    texts have only their end. ``base_score`` and ``score`` are log10 probabilities of the whole
    text: by the smoothed share of each token in the rows where ``learn`` holds, and by the
    recurrent model. Without such rows no token is known and both rest on the smoothing alone.
    Rows that repeat a doc_id are scored by their own text each.
    """
    columns = ["block", "word", "learned", "places", "times", "keys"]
    postings = stored(word_postings(docs, row_key(), learn).select(*columns), "scored-words")
    blocks, words = postings.where("word = ''"), postings.where("word <> ''")
    lexicon = stored(words.where("learned > 0").groupBy("word").agg(F.sum("learned").alias("n")), "lexicon")
    total = lexicon.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    ends = docs.where(learn).count()
    vocabulary, listed = make_vocabulary(lexicon, ends)
    net = train(docs.where(learn), vocabulary)

    log = F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)
    hits = (words.join(listed, "word", "left_anti").select("block", "word", "places", "times").join(lexicon, "word", "left")
            .select("block", log.alias("log"), "n", "times", F.posexplode("places").alias("hit", "place"))
            .select("block", "place", "log", "n", F.col("times")[F.col("hit")].alias("times")).groupBy("block", "place")
            .agg(F.sum(F.col("log") * F.col("times")).alias("logs"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("known")))
    rows = blocks.select("block", F.posexplode("keys").alias("place", "row_key"))
    sums = rows.join(hits, ["block", "place"]).groupBy("row_key").agg(F.first("logs").alias("logs"), F.first("known").alias("known"))

    modelled = docs.select("doc_id", row_key(), "text").mapInArrow(
        _score(net, vocabulary), "doc_id long, row_key long, n_tokens long, listed long, listed_logs double, modelled double")
    logs = F.coalesce("logs", F.lit(0.0))
    mass = float(np.log10(total.tokens + ends + SMOOTH * (total.words + (ends > 0) + 1)))
    return modelled.join(sums, "row_key", "left").select(
        "doc_id", "n_tokens", (F.col("listed") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total.tokens + ends).cast("long").alias("train_tokens"),
        (F.col("listed_logs") + logs - F.col("n_tokens") * mass).alias("base_score"), (F.col("modelled") + logs).alias("score"))
