"""The viewing report: from the raw view shards to a published ranking of the courses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.common import global_rank
from lectern.operators.viewing import course_view_scores
from lectern.sources.loaders import write_views_with_quarantine
from lectern.sources.versions import read_log

SCHEMA = "rank int, course_id long, title string, score long, viewers long"
# Quotes are doubled; blanks at the ends and line breaks within a title stay; \\N stands for no title.
CSV = {"header": "true", "quoteAll": "true", "escape": '"', "nullValue": "\\N", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
       "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def publish_viewing_report(spark: SparkSession, shards: str, chapters: DataFrame, courses: DataFrame, out_dir: str) -> DataFrame:
    """Load the ``views-*.csv`` files of the folder ``shards``, score the courses from them and
    publish the ranking under ``out_dir`` as comma-separated text; returns it as read back.

    Each run writes its views, its ``quarantine`` (file, line number, line and reason of every bad
    line) and its ``report`` to a folder of its own, and enters that folder in ``out_dir/log``
    last. ``read_viewing_report`` follows the log, so a new report replaces the previous one at
    once and a run that fails leaves that one in place.
    """
    run = f"{out_dir}/runs/{uuid.uuid4().hex[:12]}"
    views = write_views_with_quarantine(spark, shards, run)
    scores = course_view_scores(views.select("user_id", "chapter_id"), chapters, courses)
    ranked = global_rank(scores, [F.desc("score"), F.asc("course_id")])
    report = ranked.select(F.col("rank").cast("int").alias("rank"), "course_id", "title", "score", "viewers")
    report.sortWithinPartitions("rank").write.options(**CSV).csv(f"{run}/report")
    log = read_log(spark, out_dir)
    number = (log.agg(F.max("number")).first()[0] or 0) + 1 if log is not None else 1
    spark.range(1).select(F.lit(number).alias("number"), F.lit(run).alias("run")).write.mode("append").parquet(f"{out_dir}/log")
    return read_viewing_report(spark, out_dir)


def read_viewing_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report published last."""
    run = read_log(spark, out_dir).orderBy(F.desc("number"), F.desc("run")).first().run
    return spark.read.schema(SCHEMA).options(**CSV, multiLine="true").csv(f"{run}/report")
