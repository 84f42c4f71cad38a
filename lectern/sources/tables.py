"""Reading the site's tables.

Every table is one Parquet dataset named after the table inside a data folder. Reads are
lazy: Catalyst prunes the columns a job does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The site's own tables and the columns each holds.
TABLE_COLUMNS = {
    "courses": ("course_id", "title"),
    "chapters": ("chapter_id", "course_id"),
    "chapter_views": ("user_id", "chapter_id", "viewed_at", "received_at"),
    "course_sittings": ("user_id", "course_id", "started_at", "minutes"),
    "course_topics": ("course_id", "topic"),
    "view_lines": ("file_name", "line_no", "line"),
    "subtitle_lines": ("file_name", "course_id", "chapter_id", "line_no", "line"),
    "boring_words": ("word",),
    "number_samples": ("num_id", "real_value", "whole"),
    "users": ("user_id", "signed_up_at", "country", "plan", "closed_at"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder ``root``."""
    df = spark.read.parquet(table_path(root, name))
    columns = TABLE_COLUMNS.get(name)
    return df.select(*columns) if columns else df


def views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chapter_views")


def sittings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "course_sittings")


def chapters(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chapters")


def courses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "courses")


def subtitle_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subtitle_lines")


def boring_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "boring_words")


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def course_topics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "course_topics")


def number_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "number_samples")


def view_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_lines")
