"""Building blocks shared by the analyses.

The chapter catalog is small next to the view log: it grows with the number of chapters,
not with viewing. Joins against it are written without hints; Spark's planner broadcasts it
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-plans at runtime from real shuffle sizes, falling back to a sort-merge join
(with skew splitting) when the catalog is larger than that.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def course_pairs(chapters: DataFrame) -> DataFrame:
    """Distinct (chapter_id, course_id) pairs with both values present.

    A chapter listed under several courses belongs to each of them.
    """
    return (chapters.where(F.col("chapter_id").isNotNull() & F.col("course_id").isNotNull())
            .select("chapter_id", "course_id").distinct())


def course_titles(courses: DataFrame) -> DataFrame:
    """One row per course id with its smallest non-null title in binary order (or NULL)."""
    return courses.groupBy("course_id").agg(F.min("title").alias("title"))


def chapters_per_course(pairs: DataFrame) -> DataFrame:
    """(course_id, chapters_in_course) from the chapter-course pairs."""
    return pairs.groupBy("course_id").agg(F.count(F.lit(1)).alias("chapters_in_course"))


def exclude_users(views: DataFrame, excluded: list[int] | tuple[int, ...] | None) -> DataFrame:
    """Views without the listed (automated) accounts."""
    if not excluded:
        return views
    return views.where(~F.col("user_id").isin(list(excluded)))


def user_chapter_views(views: DataFrame) -> DataFrame:
    """Views pre-aggregated to (user_id, chapter_id): ``n`` rows, first and last view time.

    Aggregating before joining the catalog shrinks the join input to one row per viewed
    chapter and user; partial aggregation runs map-side, so a hot user or chapter costs no
    more shuffle than any other key.
    """
    return (views.where(F.col("chapter_id").isNotNull())
            .groupBy("user_id", "chapter_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("viewed_at").alias("first_view"),
                 F.max("viewed_at").alias("last_view")))


def user_courses(views: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct (user_id, course_id): the courses each user reached through the catalog."""
    seen = views.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id").distinct()
    return seen.join(pairs, "chapter_id").select("user_id", "course_id").distinct()


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The top ``k`` rows of ``df`` by ``order`` with their 1-based rank.

    The limit is planned as a per-partition top-k followed by a merge of at most
    ``k x partitions`` rows, so the whole input is never sorted in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str | list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based rank."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Each row ``count_col`` times (the count column is dropped).

    Copies are generated in two levels of at most ``chunk`` elements, so a row standing for
    millions of copies never builds one huge array.
    """
    c = F.col(count_col)
    outer = F.sequence(F.lit(0), F.floor((c - 1) / chunk).cast("int"))
    step1 = df.where(c > 0).withColumn("_blk", F.explode(outer))
    size = F.least(F.lit(chunk), c - F.col("_blk") * chunk).cast("int")
    step2 = step1.withColumn("_i", F.explode(F.sequence(F.lit(1), size)))
    return step2.drop("_blk", "_i", count_col)


@contextmanager
def kept(df: DataFrame):
    """Keep ``df`` in executor memory (spilling to disk) while several outputs are written
    from it, so its plan runs once instead of once per output. Lost blocks are recomputed
    from the lineage."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and return it read back.

    For intermediate results that later steps read several times: the work runs once, the
    lineage is cut, and the table survives lost executors.
    """
    from lectern.session import fresh_dir

    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with the 1-based position of each row in ``order`` (which must be total).

    The rows are range-partitioned and sorted by Spark; each partition numbers its rows and
    the row counts of the partitions before it (one small row per partition) give its
    offset, so no task ever holds all rows.
    """
    sorted_rows = df.orderBy(*order)
    tagged = stored(sorted_rows.select("*", F.spark_partition_id().alias("_part"),
                                       F.monotonically_increasing_id().alias("_pos")),
                    "global-rank")
    counts = tagged.groupBy("_part").agg(F.min("_pos").alias("_first"),
                                         F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (tagged.join(offsets, "_part")
            .withColumn(rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
                        .cast("bigint"))
            .drop("_part", "_pos", "_first", "_n", "_offset"))
