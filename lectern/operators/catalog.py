"""Checks and clean-up of the course catalog (chapters and courses).

The catalog is exported by hand and is dirty: repeated rows, chapters listed under two
courses, chapters with no course or an unknown one, and courses re-exported under a second
title. These jobs find each problem and build a clean chapter-to-course table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.titles import clean_title, collapse_blanks, folded_title
from lectern.operators.common import course_pairs, course_titles


def orphan_chapters(chapters: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct chapter rows whose course is NULL (``null_course``) or not in the catalog
    (``unknown_course``)."""
    known = courses.select("course_id").distinct()
    rows = chapters.select("chapter_id", "course_id").distinct()
    orphans = rows.join(known, "course_id", "left_anti")
    return orphans.select(
        "chapter_id", "course_id",
        F.when(F.col("course_id").isNull(), "null_course").otherwise("unknown_course")
        .alias("problem"))


def chapter_course_conflicts(chapters: DataFrame) -> DataFrame:
    """Chapter ids assigned to two or more distinct courses, with the sorted course list."""
    pairs = course_pairs(chapters)
    per_chapter = pairs.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list("course_id")).alias("courses"))
    return per_chapter.where(F.col("_n") >= 2).select("chapter_id", "courses")


def title_conflicts(courses: DataFrame) -> DataFrame:
    """Course ids listed with two or more distinct titles (a NULL title counts as one)."""
    distinct = courses.select("course_id", "title").distinct()
    per_course = distinct.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list("title")).alias("titles"),
        F.max(F.col("title").isNull()).alias("has_null"))
    return per_course.where(F.col("_n") >= 2).select("course_id", "titles", "has_null")


def title_normalize(courses: DataFrame) -> DataFrame:
    """One row per distinct (course_id, title) with its clean form."""
    distinct = courses.where(F.col("title").isNotNull()).select("course_id", "title").distinct()
    return distinct.withColumn("clean", clean_title(F.col("title")))


def title_search(courses: DataFrame, term: str = "for") -> DataFrame:
    """Courses whose clean, case-folded title contains the case-folded ``term``."""
    import unicodedata

    needle = unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", term).split())
                                   .casefold())
    clean = (courses.where(F.col("title").isNotNull()).select("course_id", "title").distinct()
             .select("course_id", clean_title(F.col("title")).alias("title"),
                     folded_title(F.col("title")).alias("_folded")))
    return (clean.where(F.col("_folded").contains(needle))
            .select("course_id", "title").distinct())


def catalog_clean_build(chapters: DataFrame, courses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the catalog into clean chapter rows and rejected chapter ids.

    A chapter is clean when it has exactly one distinct non-null course and that course is
    in ``courses``; its title is the course's smallest title with white space trimmed and
    collapsed. Rejects carry ``no_course``, ``unknown_course`` or ``several_courses``.
    Returns ``(clean, rejects)``.
    """
    per_chapter = chapters.groupBy("chapter_id").agg(
        F.count_distinct("course_id").alias("_n"),
        F.min("course_id").alias("course_id"))
    titles = course_titles(courses).withColumn("_known", F.lit(True))
    joined = per_chapter.join(titles, "course_id", "left")
    reason = (F.when(F.col("_n") == 0, "no_course")
              .when(F.col("_n") > 1, "several_courses")
              .when(F.col("_known").isNull(), "unknown_course"))
    tagged = joined.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select(
        "chapter_id", "course_id", collapse_blanks(F.col("title")).alias("title"))
    rejects = tagged.where(F.col("reason").isNotNull()).select("chapter_id", "reason")
    return clean, rejects


def write_clean_catalog(chapters: DataFrame, courses: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean catalog to ``out_dir/clean`` and rejects to ``out_dir/rejects``;
    return the clean table as read back."""
    clean, rejects = catalog_clean_build(chapters, courses)
    clean.write.parquet(f"{out_dir}/clean")
    rejects.write.parquet(f"{out_dir}/rejects")
    spark = chapters.sparkSession
    return spark.read.parquet(f"{out_dir}/clean")


def courses_without_views(courses: DataFrame, chapters: DataFrame, views: DataFrame) -> DataFrame:
    """Catalog courses that no view reached through any of their chapters."""
    pairs = course_pairs(chapters)
    viewed_chapters = views.where(F.col("chapter_id").isNotNull()).select("chapter_id").distinct()
    reached = viewed_chapters.join(pairs, "chapter_id").select("course_id").distinct()
    n_chapters = pairs.groupBy("course_id").agg(F.count(F.lit(1)).alias("chapters"))
    return (course_titles(courses)
            .join(reached, "course_id", "left_anti")
            .join(n_chapters, "course_id", "left")
            .select("course_id", "title", F.coalesce("chapters", F.lit(0)).alias("chapters")))


def unviewed_chapters(chapters: DataFrame, views: DataFrame) -> DataFrame:
    """Catalog chapter ids that no view touched, with their smallest listed course."""
    catalog = chapters.groupBy("chapter_id").agg(F.min("course_id").alias("course_id"))
    viewed = views.where(F.col("chapter_id").isNotNull()).select("chapter_id").distinct()
    return catalog.join(viewed, "chapter_id", "left_anti").select("chapter_id", "course_id")
