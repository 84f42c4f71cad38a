"""Word statistics over subtitle text and the boring-word (stop-word) list.

Boring words are the words found in every course's subtitles: they say nothing about what
one course teaches. The list is small next to the text, so membership tests are semi and
anti joins that Spark broadcasts when the list's measured size allows (and plans as
shuffled joins otherwise). A NULL word is never in the list, so the anti join keeps it,
which ``NOT IN`` would not.

Counting relies on partial aggregation: frequent words are combined inside each task
before the shuffle, so the skew of natural language does not reach the reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.words import bigrams, explode_words
from lectern.operators.common import stored, top_k_per_group


def _course_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("course_id").isNotNull())


def word_occurrences(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """One row per word occurrence of every line, with the ``keep`` columns."""
    return explode_words(lines, "line", "word", keep)


def stopword_set(stopwords: DataFrame, col: str = "word") -> DataFrame:
    """The distinct words of a stop-word table, as a one-column ``word`` table."""
    return stopwords.select(F.col(col).alias("word")).distinct()


def keep_stopwords(words: DataFrame, stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Rows of ``words`` whose ``col`` equals a stop word exactly (case and blanks count)."""
    stop = stopword_set(stopwords).withColumnRenamed("word", col)
    return words.join(stop, col, "left_semi")


def drop_stopwords(words: DataFrame, stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Rows of ``words`` whose ``col`` equals no stop word; NULL words are kept."""
    stop = stopword_set(stopwords).withColumnRenamed("word", col)
    return words.join(stop, col, "left_anti")


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each word over all lines."""
    return (explode_words(lines, "line", "word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def course_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each word per course (lines without a course are left out)."""
    return (explode_words(_course_lines(lines), "line", "word", ["course_id"])
            .groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("n")))


def _course_count(lines: DataFrame):
    """Number of distinct courses among the lines, as a scalar subquery column."""
    return _course_lines(lines).select(F.count_distinct("course_id")).scalar()


def word_course_frequency(lines: DataFrame) -> DataFrame:
    """Per word: number of courses using it and its share of all courses."""
    n_courses = _course_count(lines)
    per_word = (explode_words(_course_lines(lines), "line", "word", ["course_id"])
                .distinct().groupBy("word").agg(F.count(F.lit(1)).alias("courses")))
    return per_word.select("word", "courses", (F.col("courses") / n_courses).alias("share"))


def derive_stopwords(lines: DataFrame) -> DataFrame:
    """Words that occur in at least one line of every course.

    Courses are counted before tokenising, so a course without words empties the list and
    with a single course every word qualifies.
    """
    n_courses = _course_count(lines)
    per_word = (explode_words(_course_lines(lines), "line", "word", ["course_id"])
                .distinct().groupBy("word").agg(F.count(F.lit(1)).alias("_courses")))
    return per_word.where(F.col("_courses") == n_courses).select("word")


def boring_share_per_course(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per course: word occurrences, boring occurrences and their share."""
    per_word = course_word_counts(lines)
    flagged = per_word.join(stopword_set(stopwords).withColumn("_boring", F.lit(True)),
                            "word", "left")
    return (flagged.groupBy("course_id").agg(
        F.sum("n").alias("words"),
        F.coalesce(F.sum(F.when(F.col("_boring"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("boring"))
        .withColumn("share", F.col("boring") / F.col("words")))


def course_keyword_ranking(lines: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-boring words of each course (ties by word)."""
    counts = drop_stopwords(course_word_counts(lines), stopwords)
    top = top_k_per_group(counts, "course_id", [F.col("n").desc(), F.col("word").asc()], k)
    return top.select("course_id", "rank", "word", "n")


def keyword_tfidf(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` words per course by tf x ln(N / df) over courses. The texts are read once."""
    counts = stored(course_word_counts(lines), "course-words")
    totals = counts.groupBy("course_id").agg(F.sum("n").alias("_total"))
    n_courses = totals.select(F.count(F.lit(1))).scalar()
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    scored = (counts.join(totals, "course_id").join(df, "word")
              .withColumn("score", (F.col("n") / F.col("_total"))
                          * F.ln(n_courses / F.col("_df"))))
    top = top_k_per_group(scored, "course_id", [F.col("score").desc(), F.col("word").asc()], k)
    return top.select("course_id", "rank", "word", "score")


def course_bigram_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each pair of consecutive words within a line, per course."""
    pairs = _course_lines(lines).select("course_id", F.explode(bigrams("line")).alias("p"))
    return (pairs.groupBy("course_id", F.col("p.first").alias("first"),
                          F.col("p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("n")))


def course_keyword_index(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Inverted index: each non-boring word with the sorted courses using it."""
    pairs = (explode_words(_course_lines(lines), "line", "word", ["course_id"])
             .distinct())
    kept = drop_stopwords(pairs, stopwords)
    return kept.groupBy("word").agg(
        F.array_sort(F.collect_list("course_id")).alias("courses"),
        F.count(F.lit(1)).alias("n_courses"))
