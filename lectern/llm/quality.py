"""Text quality scores from a sparse ensemble of readable rules.

Small decision trees over plain text statistics are grown on labelled documents; every path
in them becomes a rule (a conjunction of thresholds). A lasso-penalised logistic fit keeps
the few rules that matter, and those are compiled into one Spark column expression, so that
scoring a corpus runs inside the scan without Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.common import stored

STATISTICS = ("log_words", "word_length", "marks", "capitals", "distinct", "repeats", "lines")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def statistics(text: Column) -> Column:
    """A struct of STATISTICS over a whole text (null counts as empty).

    Shares lie between 0 and 1: marks and capitals among the characters, distinct words and
    words that repeat the one before among the words.
    """
    def measured(doc: Column) -> Column:
        t, words = doc["text"], doc["words"]
        chars, many = F.greatest(F.length(t), F.lit(1)), F.size(words)
        return F.struct(
            F.log(many.cast("double")).alias("log_words"),
            (chars / many).alias("word_length"),
            (F.length(F.regexp_replace(t, r"[\p{L}\p{N}\s]+", "")) / chars).alias("marks"),
            (F.length(F.regexp_replace(t, r"[^\p{Lu}]+", "")) / chars).alias("capitals"),
            (F.size(F.array_distinct(words)) / many).alias("distinct"),
            (F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))) / many).alias("repeats"),
            ((F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit("")))) / many).alias("lines"))

    t = F.coalesce(text, F.lit(""))
    return once(F.struct(t.alias("text"), F.split(t, " ").alias("words")), measured)


@dataclass(frozen=True)
class Rule:
    """Thresholds that hold together: (statistic, whether above, threshold)."""

    terms: tuple[tuple[str, bool, float], ...]

    def column(self, stats: Column) -> Column:
        return reduce(Column.__and__, [stats[s] > v if above else stats[s] <= v for s, above, v in self.terms])


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """The probability of label 1 as an expression over a text column."""
        def total(stats: Column) -> Column:
            return reduce(Column.__add__, [F.when(rule.column(stats), F.lit(w)).otherwise(F.lit(0.0))
                                           for rule, w in self.weights.items()], F.lit(self.intercept))
        return 1 / (1 + F.exp(-once(statistics(text), total)))


def tree_rules(description: str) -> list[Rule]:
    """All paths, from the root to each inner node's branches, of trees as Spark prints them."""
    rules, path = {}, []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            rules[Rule(tuple(term for _, term in path))] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(rules)


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 12, depth: int = 3,
              penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Learn from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``.

    At most ``max_rows`` labelled documents are used, drawn by a hash of their id, which also
    bounds what is broadcast. Null ids or labels are left out; an id with two labels counts
    as 0. Both labels weigh the same in total. With fewer than two labels in the sample the
    model is a constant.
    """
    sample = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id")
              .agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = stored(rows.select(F.col("label").cast("double"), statistics(F.col("text")).alias("stats")), "quality-sample")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0.0: -5.0, 1.0: 5.0}.get(next(iter(counts), None), 0.0), {})
    half = sum(counts.values()) / 2
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, half / counts[1.0]).otherwise(half / counts[0.0]))
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", featuresCol="features", numTrees=trees,
                                    maxDepth=depth, seed=seed, minInstancesPerNode=2)
    grown = forest.fit(rows.select("label", "weight", array_to_vector(F.array(*[F.col("stats")[s] for s in STATISTICS])).alias("features")))
    rules = tree_rules(grown.toDebugString)
    if not rules:
        return RuleModel(0.0, {})
    held = F.array(*[rule.column(F.col("stats")).cast("double") for rule in rules])
    lasso = LogisticRegression(labelCol="label", weightCol="weight", featuresCol="features", elasticNetParam=1.0,
                               regParam=penalty, standardization=False, maxIter=60)
    fitted = lasso.fit(rows.select("label", "weight", array_to_vector(held).alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
    return RuleModel(float(fitted.intercept), weights)


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1) computed from the text alone."""
    return docs.withColumn("score", model.score(F.col("text")))
