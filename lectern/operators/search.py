"""Searching what is said in the subtitles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.words import words
from lectern.operators.common import stored


def spoken_words(text: Column) -> Column:
    """The words of ``text``; a sigma at a word's end equals any other."""
    return F.transform(words(text), lambda w: F.translate(w, "ς", "σ"))


def _times(array: str, word: str) -> Column:
    return F.size(F.filter(array, lambda w: w == word))


def search_subtitles(lines: DataFrame, phrase: str) -> DataFrame:
    """(chapter_id, score, matched, file_name, line_no): every chapter in which a word of
    ``phrase`` is said, scored by how often and how rare the words are for the chapter's length,
    with the line that holds most of them (the first by file name and number).

    The text is read once: each line yields its number of words and of each searched word,
    which add up by chapter inside the tasks. A phrase without words finds nothing.
    """
    spark = lines.sparkSession
    terms = spark.range(1).select(F.array_distinct(spoken_words(F.lit(phrase)))).first()[0]
    if not terms:
        return spark.createDataFrame([], "chapter_id long, score double, matched int, file_name string, line_no int")
    said = lines.where("chapter_id IS NOT NULL").select("chapter_id", "file_name", "line_no", spoken_words(F.col("line")).alias("said"))
    names = [f"n{i}" for i in range(len(terms))]
    counted = said.select("chapter_id", "file_name", "line_no", F.size("said").alias("words"),
                          *(_times("said", term).alias(name) for name, term in zip(names, terms)))
    held = sum(F.when(F.col(n) > 0, 1).otherwise(0) for n in names)
    chapters = stored(counted.groupBy("chapter_id").agg(
        F.sum("words").alias("words"), *(F.sum(n).alias(n) for n in names),
        F.min(F.struct((-held).alias("missed"), "file_name", "line_no")).alias("line")).where("words > 0"), "chapter-words")
    total = chapters.agg(F.count("*").alias("chapters"), F.avg("words").alias("mean"), *(F.count_if(F.col(n) > 0).alias(n) for n in names)).first()

    def part(name: str) -> Column:
        rare = F.log(F.lit(1 + (total.chapters - total[name] + 0.5) / (total[name] + 0.5)))
        return rare * 2.2 * F.col(name) / (F.col(name) + 1.2 * (0.25 + 0.75 * F.col("words") / total.mean))

    found = chapters.where(held > 0)
    return found.select("chapter_id", sum(part(n) for n in names).alias("score"), held.cast("int").alias("matched"), "line.file_name", "line.line_no")
