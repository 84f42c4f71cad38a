"""Audience jobs over a data folder: approximate summaries, co-viewing, course graph and
learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import approx as ap
from lectern.operators import graph as gr
from lectern.operators import models as ml
from lectern.operators import words as wd
from lectern.operators.pairs import co_occurrence
from lectern.sources import tables as tb

PAIRS_CTE = """pairs AS (
  SELECT DISTINCT chapter_id, course_id FROM chapters
  WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL
)"""


def approx_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_distinct_viewers(tb.views(spark, root), tb.chapters(spark, root))


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_latency_quantiles(tb.views(spark, root))


def approx_top_chapters(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_top_chapters(tb.views(spark, root))


def approx_similar_courses_by_viewers(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_similar_courses_by_viewers(tb.views(spark, root), tb.chapters(spark, root))


def course_pair_coviewers(spark: SparkSession, root: str) -> DataFrame:
    return gr.course_pair_coviewers(tb.views(spark, root), tb.chapters(spark, root))


COURSE_PAIR_COVIEWERS_SQL = f"""
WITH {PAIRS_CTE},
uc AS (SELECT DISTINCT v.user_id, p.course_id FROM chapter_views v
       JOIN pairs p ON v.chapter_id = p.chapter_id WHERE v.user_id <> 100003)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS common
FROM uc a JOIN uc b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def course_transitions(spark: SparkSession, root: str) -> DataFrame:
    return gr.course_transitions(tb.views(spark, root), tb.chapters(spark, root))


COURSE_TRANSITIONS_SQL = f"""
WITH {PAIRS_CTE},
s AS (SELECT v.user_id, p.course_id, min(v.viewed_at) AS f FROM chapter_views v
      JOIN pairs p ON v.chapter_id = p.chapter_id WHERE v.viewed_at IS NOT NULL GROUP BY 1, 2),
t AS (SELECT course_id AS from_course,
             lead(course_id) OVER (PARTITION BY user_id ORDER BY f, course_id) AS to_course FROM s)
SELECT from_course, to_course, count(*) AS users FROM t WHERE to_course IS NOT NULL GROUP BY 1, 2
"""


def course_rank(spark: SparkSession, root: str) -> DataFrame:
    return gr.course_rank(tb.views(spark, root), tb.chapters(spark, root))


def frequent_course_sets(spark: SparkSession, root: str) -> DataFrame:
    return gr.frequent_course_sets(tb.views(spark, root), tb.chapters(spark, root))


def course_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return ml.course_recommendations(tb.sittings(spark, root), tb.courses(spark, root))


def next_course_prediction(spark: SparkSession, root: str) -> DataFrame:
    return ml.next_course_prediction(tb.views(spark, root), tb.chapters(spark, root))


def user_clusters(spark: SparkSession, root: str) -> DataFrame:
    return ml.user_clusters(tb.views(spark, root), tb.chapters(spark, root))


def similar_courses_by_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Course pairs sharing top-ten keywords, with the overlap and its Jaccard similarity."""
    from pyspark.sql import functions as F

    keywords = wd.course_keyword_ranking(tb.subtitle_lines(spark, root),
                                         tb.boring_words(spark, root))
    sizes = keywords.groupBy("course_id").agg(F.count(F.lit(1)).alias("_size"))
    shared = co_occurrence(keywords, "word", "course_id")
    sa, sb = sizes.alias("sa"), sizes.alias("sb")
    return (shared.join(sa, F.col("sa.course_id") == F.col("item_a"))
            .join(sb, F.col("sb.course_id") == F.col("item_b"))
            .select(F.col("item_a").alias("course_a"), F.col("item_b").alias("course_b"),
                    F.col("together").cast("int").alias("shared"),
                    (F.col("together") / (F.col("sa._size") + F.col("sb._size")
                                          - F.col("together"))).alias("jaccard")))


SIMILAR_COURSES_BY_KEYWORDS_SQL = r"""
WITH tok AS (
  SELECT course_id, unnest(regexp_extract_all(lower(line), '\p{L}+')) AS word
  FROM subtitle_lines WHERE course_id IS NOT NULL),
c AS (SELECT course_id, word, count(*) AS n FROM tok
      WHERE word NOT IN (SELECT word FROM boring_words) GROUP BY 1, 2),
k AS (SELECT course_id, word FROM (
        SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY n DESC, word) AS r FROM c)
      WHERE r <= 10),
s AS (SELECT course_id, count(*) AS size FROM k GROUP BY 1),
x AS (SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared
      FROM k a JOIN k b ON a.word = b.word AND a.course_id < b.course_id GROUP BY 1, 2)
SELECT x.course_a, x.course_b, CAST(x.shared AS INTEGER) AS shared,
       x.shared / (sa.size + sb.size - x.shared) AS jaccard
FROM x JOIN s sa ON sa.course_id = x.course_a JOIN s sb ON sb.course_id = x.course_b
"""
