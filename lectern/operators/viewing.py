"""Analyses of the chapter view log.

The log is the largest table and is skewed: one automated account holds a large share of
all rows, early chapters of popular courses are viewed far more than others, and about
3% of rows are replayed deliveries. Every job here aggregates to a coarse key
(user x chapter, course x day, ...) before joining the chapter catalog, and relies on
partial (map-side) aggregation so that a hot key ships one partial row per task instead
of its raw rows. Distinct counts run on such reduced rows, never with several
``count(DISTINCT ...)`` over raw rows, which would replicate every row once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.time import (utc_date, utc_hour, utc_month, utc_week_start,
                                    utc_weekday)
from lectern.operators.common import (chapters_per_course, course_pairs, course_titles,
                                      exclude_users, kept, ranked, repeat_rows,
                                      user_chapter_views, user_courses)

HOT_ACCOUNTS = (100003,)  # the site's known automated account, left out of audience reports


def _day(ts: str = "viewed_at") -> Column:
    return utc_date(ts)


def chapter_view_counts(views: DataFrame) -> DataFrame:
    """Per chapter: view rows, distinct viewers and distinct (user, chapter, time) events."""
    per_event = (views.where(F.col("chapter_id").isNotNull())
                 .groupBy("chapter_id", "user_id", "viewed_at").agg(F.count(F.lit(1)).alias("n")))
    per_user = per_event.groupBy("chapter_id", "user_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("events"))
    return per_user.groupBy("chapter_id").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("viewers"),
        F.sum("events").alias("deduped_views"))


def course_view_counts(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course reached through the catalog: view rows, distinct viewers and chapters.

    The log is first reduced to one row per (user, chapter); the two distinct counts then
    share one aggregation, which replicates only those reduced rows.
    """
    per_user = user_chapter_views(views).select("user_id", "chapter_id", "n")
    mapped = per_user.join(course_pairs(chapters), "chapter_id")
    return mapped.groupBy("course_id").agg(
        F.sum("n").alias("views"), F.count_distinct("user_id").alias("viewers"),
        F.count_distinct("chapter_id").alias("chapters_viewed"))


def distinct_views(views: DataFrame) -> DataFrame:
    """Distinct (user, chapter) pairs with their row count and first view time."""
    return (views.where(F.col("chapter_id").isNotNull())
            .groupBy("user_id", "chapter_id")
            .agg(F.count(F.lit(1)).alias("views"), F.min("viewed_at").alias("first_view")))


def daily_course_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course and UTC day of viewing: distinct view rows and distinct viewers."""
    rows = (views.where(F.col("viewed_at").isNotNull() & F.col("chapter_id").isNotNull())
            .distinct())
    mapped = rows.join(course_pairs(chapters), "chapter_id")
    return mapped.groupBy("course_id", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))


def user_view_totals(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per user: rows, distinct chapters and courses, first and last view time."""
    per_chapter = (views.groupBy("user_id", "chapter_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("viewed_at").alias("first"),
                        F.max("viewed_at").alias("last")))
    totals = per_chapter.groupBy("user_id").agg(
        F.sum("n").alias("views"), F.count("chapter_id").alias("chapters"),
        F.min("first").alias("first_view"), F.max("last").alias("last_view"))
    reached = (per_chapter.where(F.col("chapter_id").isNotNull())
               .join(course_pairs(chapters), "chapter_id")
               .select("user_id", "course_id").distinct()
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("courses")))
    return (totals.join(reached, "user_id", "left")
            .select("user_id", "views", "chapters", F.coalesce("courses", F.lit(0)).alias("courses"),
                    "first_view", "last_view"))


def repeated_view_rows(views: DataFrame) -> DataFrame:
    """Rows delivered more than once (equal in every column, NULLs equal) with their copies."""
    cols = ["user_id", "chapter_id", "viewed_at", "received_at"]
    return (views.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def orphan_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per chapter id missing from the catalog: view rows and distinct viewers."""
    known = chapters.select("chapter_id").distinct()
    orphans = (views.where(F.col("chapter_id").isNotNull())
               .groupBy("chapter_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
               .join(known, "chapter_id", "left_anti"))
    return orphans.groupBy("chapter_id").agg(F.sum("n").alias("views"),
                                             F.count(F.lit(1)).alias("viewers"))


def hot_user_share(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most view rows and their share of all rows."""
    total = views.select(F.count(F.lit(1))).scalar()
    per_user = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("views"))
    top = ranked(per_user, [F.col("views").desc(), F.col("user_id").asc()], k)
    return top.select("rank", "user_id", "views", (F.col("views") / total).alias("share"))


def view_hour_profile(views: DataFrame, excluded: tuple[int, ...] = HOT_ACCOUNTS) -> DataFrame:
    """View rows and viewers by UTC weekday (1 = Monday) and hour, without ``excluded``."""
    rows = exclude_users(views.where(F.col("viewed_at").isNotNull()), excluded)
    per_user = rows.groupBy(
        utc_weekday("viewed_at").alias("weekday"),
        utc_hour("viewed_at").alias("hour"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("weekday", "hour").agg(F.sum("n").alias("views"),
                                                   F.count(F.lit(1)).alias("viewers"))


def _delay_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("viewed_at")


def late_arrival_report(views: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: rows, late rows, rows without a view time and the worst delay."""
    delay = _delay_micros()
    return views.groupBy(_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > lateness_seconds * 1_000_000).alias("late"),
        F.count_if(F.col("viewed_at").isNull()).alias("unknown"),
        F.floor(F.max(delay) / 1_000_000).cast("bigint").alias("max_delay_seconds"))


def inactive_users(views: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Users whose last view lies more than ``days`` days before ``as_of``.

    ``as_of`` defaults to the latest view time in the log (a scalar subquery, no collect).
    """
    ref = views.select(F.max("viewed_at")).scalar() if as_of is None else F.lit(as_of)
    last = views.where(F.col("viewed_at").isNotNull()).groupBy("user_id") \
        .agg(F.max("viewed_at").alias("last_view"))
    gap = F.unix_micros(ref) - F.unix_micros("last_view")
    return (last.where(gap > days * 86_400_000_000)
            .select("user_id", "last_view",
                    F.floor(gap / 86_400_000_000).cast("int").alias("days_inactive")))


def user_course_first_last(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per user and course: first and last view time and number of active UTC days."""
    per_day = (views.where(F.col("viewed_at").isNotNull() & F.col("chapter_id").isNotNull())
               .groupBy("user_id", "chapter_id", _day().alias("day"))
               .agg(F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last")))
    mapped = per_day.join(course_pairs(chapters), "chapter_id")
    by_day = mapped.groupBy("user_id", "course_id", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    return by_day.groupBy("user_id", "course_id").agg(
        F.min("first").alias("first_view"), F.max("last").alias("last_view"),
        F.count(F.lit(1)).alias("active_days"))


def _sessions_by_bucket(rows: DataFrame, gap: int, bucket_seconds: int) -> DataFrame:
    """Session start of every row, ordering within (user, time bucket) window partitions.

    One pass per bucket finds the starts inside it and their running maximum; a
    one-row-per-bucket summary, ordered by bucket per user, decides whether the bucket's
    first view continues the previous bucket's last session and carries the last start of
    the earlier buckets.
    """
    rows = rows.withColumn(
        "_bucket", F.floor(F.unix_micros("viewed_at") / (bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("viewed_at")
    inside = rows.withColumn("_prev", F.lag("viewed_at").over(in_bucket)).withColumn(
        "_internal", F.col("_prev").isNotNull()
        & ((F.unix_micros("viewed_at") - F.unix_micros("_prev")) > gap))
    inside = inside.withColumn(
        "_run_start", F.max(F.when(F.col("_internal"), F.col("viewed_at"))).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    buckets = inside.groupBy("user_id", "_bucket").agg(
        F.min("viewed_at").alias("_first"), F.max("viewed_at").alias("_last"),
        F.max(F.when(F.col("_internal"), F.col("viewed_at"))).alias("_inner"))
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    prev_last = F.lag("_last").over(by_user)
    buckets = buckets.withColumn(
        "_first_starts",
        prev_last.isNull() | ((F.unix_micros("_first") - F.unix_micros(prev_last)) > gap))
    buckets = buckets.withColumn(
        "_bucket_start", F.greatest(F.col("_inner"),
                                    F.when(F.col("_first_starts"), F.col("_first"))))
    buckets = buckets.withColumn(
        "_carry", F.max("_bucket_start").over(by_user.rowsBetween(Window.unboundedPreceding, -1)))
    joined = inside.join(buckets.select("user_id", "_bucket", "_first", "_first_starts", "_carry"),
                         ["user_id", "_bucket"])
    return joined.withColumn("session_start", F.coalesce(
        F.greatest(F.col("_run_start"), F.when(F.col("_first_starts"), F.col("_first"))),
        F.col("_carry")))


def user_sessions(views: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Split each user's views into sessions separated by gaps longer than ``gap_seconds``.

    Exact repeated rows count once. Views are ordered within buckets of ``bucket_seconds``
    and stitched together from a per-bucket summary, so no single account lands in one
    task. The result does not depend on the bucket size.
    """
    rows = (views.where(F.col("viewed_at").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", "chapter_id", "viewed_at", "received_at").distinct())
    sessioned = _sessions_by_bucket(rows, gap_seconds * 1_000_000, bucket_seconds)
    per_chapter = sessioned.groupBy("user_id", "session_start", "chapter_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("viewed_at").alias("last"))
    return per_chapter.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("views"),
        F.count("chapter_id").alias("chapters"))


def retention_cohorts(views: DataFrame) -> DataFrame:
    """Weekly retention: users of each first-view week active in each later week."""
    weeks = (views.where(F.col("viewed_at").isNotNull())
             .select("user_id", utc_week_start("viewed_at").alias("week"))
             .distinct())
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohort, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    sizes = counts.where(F.col("week_offset") == 0).select(
        "cohort_week", F.col("users").alias("cohort_size"))
    return counts.join(sizes, "cohort_week")


def monthly_course_views_pivot(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct viewers per course by UTC calendar month, one ``m_YYYY_MM`` column per month.

    A course whose views all lack a time has a row of zeros.
    """
    per_month = (views.where(F.col("chapter_id").isNotNull())
                 .select("user_id", "chapter_id",
                         utc_month("viewed_at").alias("month")).distinct())
    mapped = per_month.join(course_pairs(chapters), "chapter_id") \
        .select("course_id", "month", "user_id").distinct()
    wide = mapped.groupBy("course_id").pivot("month").agg(F.count(F.lit(1)))
    months = sorted(c for c in wide.columns if c not in ("course_id", "null"))
    return wide.select("course_id", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(f"m_{m}")
                                      for m in months])


def course_chapter_funnel(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct viewers of every catalog chapter in chapter order, as a share of the course's
    viewers."""
    pairs = course_pairs(chapters)
    positioned = pairs.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("course_id").orderBy("chapter_id")).cast("int"))
    seen = views.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id").distinct()
    per_chapter = seen.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("viewers"))
    per_course = (seen.join(pairs, "chapter_id").select("course_id", "user_id").distinct()
                  .groupBy("course_id").agg(F.count(F.lit(1)).alias("_course_viewers")))
    viewers = F.coalesce(F.col("viewers"), F.lit(0))
    return (positioned.join(per_chapter, "chapter_id", "left")
            .join(per_course, "course_id", "left")
            .select("course_id", "position", "chapter_id", viewers.alias("viewers"),
                    (viewers / F.col("_course_viewers")).alias("share")))


def user_course_progress(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per user and course: distinct chapters seen, chapters in the course and completion."""
    pairs = course_pairs(chapters)
    seen = views.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id").distinct()
    per_pair = seen.join(pairs, "chapter_id").groupBy("user_id", "course_id") \
        .agg(F.count(F.lit(1)).alias("chapters_seen"))
    return (per_pair.join(chapters_per_course(pairs), "course_id")
            .select("user_id", "course_id", "chapters_seen", "chapters_in_course",
                    (F.col("chapters_seen") / F.col("chapters_in_course")).alias("completion")))


# Completion bands of the course score: (completion above this share, points), highest first.
SCORE_BANDS = ((0.9, 10), (0.5, 4), (0.25, 2))


def course_view_scores(views: DataFrame, chapters: DataFrame, courses: DataFrame,
                       bands: tuple[tuple[float, int], ...] = SCORE_BANDS) -> DataFrame:
    """Per course: sum of banded completion points over its viewers, viewers and title."""
    progress = user_course_progress(views, chapters)
    points = F.lit(0)
    for limit, pts in sorted(bands, key=lambda b: b[0]):
        points = F.when(F.col("completion") > limit, F.lit(pts)).otherwise(points)
    scored = progress.groupBy("course_id").agg(
        F.sum(points).cast("bigint").alias("score"), F.count(F.lit(1)).alias("viewers"))
    return scored.join(course_titles(courses), "course_id", "left") \
        .select("course_id", "title", "score", "viewers")


def top_courses_by_viewers(views: DataFrame, chapters: DataFrame, courses: DataFrame,
                           k: int = 20, excluded: tuple[int, ...] = HOT_ACCOUNTS) -> DataFrame:
    """The ``k`` courses with the most distinct viewers (automated accounts left out)."""
    reached = user_courses(exclude_users(views, excluded), course_pairs(chapters))
    per_course = reached.groupBy("course_id").agg(F.count(F.lit(1)).alias("viewers"))
    top = ranked(per_course, [F.col("viewers").desc(), F.col("course_id").asc()], k)
    return top.join(course_titles(courses), "course_id", "left") \
        .select("rank", "course_id", "title", "viewers")


VALIDATION_REASONS = ("null_chapter", "unknown_chapter", "null_viewed_at", "clock_ahead", "replay")


def _tag_view_groups(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Identical rows collapsed with their copy count and first applicable reason."""
    cols = ["user_id", "chapter_id", "viewed_at", "received_at"]
    known = chapters.select("chapter_id").distinct().withColumn("_known", F.lit(True))
    groups = views.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.join(known, "chapter_id", "left").withColumn(
        "reason",
        F.when(F.col("chapter_id").isNull(), "null_chapter")
        .when(F.col("_known").isNull(), "unknown_chapter")
        .when(F.col("viewed_at").isNull(), "null_viewed_at")
        .when(F.col("viewed_at") > F.col("received_at"), "clock_ahead"))


def _split_view_groups(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = ["user_id", "chapter_id", "viewed_at", "received_at"]
    passing = tagged.where(F.col("reason").isNull()).select(*cols)
    broken = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason", "_copies")
    replays = (tagged.where(F.col("reason").isNull() & (F.col("_copies") > 1))
               .select(*cols, F.lit("replay").alias("reason"),
                       (F.col("_copies") - 1).alias("_copies")))
    return passing, repeat_rows(broken.unionByName(replays), "_copies")


def validate_views(views: DataFrame, chapters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into passing rows (once each) and quarantined rows with a reason.

    Reasons in order of precedence: ``null_chapter``, ``unknown_chapter``,
    ``null_viewed_at``, ``clock_ahead`` (viewed after it was received) and ``replay`` (a
    copy of another row; one copy of a clean group passes). Identical rows are first
    collapsed with a count, so replays cost one aggregation instead of a per-row window.
    """
    return _split_view_groups(_tag_view_groups(views, chapters))


def write_validated_views(views: DataFrame, chapters: DataFrame, out_dir: str) -> DataFrame:
    """Write passing rows to ``out_dir/views`` and the quarantine to ``out_dir/quarantine``;
    return the passing rows as read back."""
    tagged = _tag_view_groups(views, chapters)
    with kept(tagged):
        passing, quarantine = _split_view_groups(tagged)
        passing.write.parquet(f"{out_dir}/views")
        quarantine.write.parquet(f"{out_dir}/quarantine")
    return views.sparkSession.read.parquet(f"{out_dir}/views")


def sampled_course_views(views: DataFrame, chapters: DataFrame, fraction: float = 0.1,
                         seed: int = 17) -> DataFrame:
    """A stratified sample: every mapped view row kept with probability ``fraction``, drawn
    independently per course.

    A row's draw is a hash of its values, its number among equal rows, the course and the
    seed. So the same rows give the same sample, however the files are split or ordered.
    """
    cols = ["user_id", "chapter_id", "viewed_at", "received_at"]
    copies = (views.where(F.col("chapter_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))))
    mapped = copies.join(course_pairs(chapters), "chapter_id")
    mixed = F.xxhash64(*cols, "_copy", "course_id", F.lit(seed))
    unit = (F.abs(mixed % 1_000_000_007) / F.lit(1_000_000_007.0))
    return mapped.where(unit < fraction).select("course_id", *cols)


def course_completion_bands(views: DataFrame, chapters: DataFrame,
                            bands: tuple[tuple[float, int], ...] = SCORE_BANDS) -> DataFrame:
    """Per course: how many viewers fall in each completion band of the course score.

    Columns: viewers above 90%, above 50%, above 25% and the rest, with the default bands.
    """
    progress = user_course_progress(views, chapters)
    limits = sorted((b[0] for b in bands), reverse=True)
    band = F.lit(len(limits))
    for i, limit in reversed(list(enumerate(limits))):
        band = F.when(F.col("completion") > limit, F.lit(i)).otherwise(band)
    names = [f"over_{round(limit * 100)}" for limit in limits] + ["rest"]
    counts = progress.groupBy("course_id").agg(
        *[F.count_if(band == i).alias(name) for i, name in enumerate(names)])
    return counts.select("course_id", *names)


def chapter_rewatch_rate(views: DataFrame) -> DataFrame:
    """Per chapter: distinct viewers, viewers who came back on another UTC day, and their share."""
    days = (views.where(F.col("chapter_id").isNotNull() & F.col("viewed_at").isNotNull())
            .select("chapter_id", "user_id", _day().alias("day")).distinct())
    per_user = days.groupBy("chapter_id", "user_id").agg(F.count(F.lit(1)).alias("_days"))
    return per_user.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("_days") >= 2).alias("returning")
    ).withColumn("rewatch_rate", F.col("returning") / F.col("viewers"))
