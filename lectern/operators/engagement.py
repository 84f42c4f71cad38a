"""How the audience comes, stays and goes on: active users, cohorts, next steps, totals by group
and expected demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.time import utc_date, utc_days, utc_week_start
from lectern.operators.common import course_pairs, course_titles, stored, user_chapter_views
from lectern.operators.viewing import user_course_progress

WEEK, MONTH = 7, 28
GROUPS = ("month", "country", "plan", "topic")


def active_users(views: DataFrame) -> DataFrame:
    """(day, day_users, week_users, month_users, regularity): the distinct users active on each UTC
    date, in the 7 and in the 28 dates that end with it, and the share of the latter active that day.

    Every date from the first to the last with a view has a row; views without a time don't count.
    A user enters a span on a day they are active and leaves it when it has passed without another
    such day, so each active day adds one step in and one out, whatever the length of the span. The
    running sums go over one row per date.
    """
    days = views.where("viewed_at IS NOT NULL").select("user_id", utc_days("viewed_at").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))

    def until(span: int):
        return F.least(F.col("day") + span, F.col("next"))  # least skips a missing next day

    moves = days.withColumn("next", following).select(F.explode(F.array(
        F.struct("day", F.lit(1).alias("present"), F.lit(1).alias("week"), F.lit(1).alias("month")),
        F.struct(until(WEEK).alias("day"), F.lit(0).alias("present"), F.lit(-1).alias("week"), F.lit(0).alias("month")),
        F.struct(until(MONTH).alias("day"), F.lit(0).alias("present"), F.lit(0).alias("week"), F.lit(-1).alias("month")))).alias("m")).select("m.*")
    steps = stored(moves.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("present", "week", "month")]), "active-users")
    span = steps.where("present > 0").agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(steps, "day", "left")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month = F.coalesce(F.sum("month").over(so_far), F.lit(0))
    counted = calendar.select("day", F.coalesce("present", F.lit(0)).alias("day_users"),
                              F.coalesce(F.sum("week").over(so_far), F.lit(0)).alias("week_users"), month.alias("month_users"))
    return counted.select(F.date_from_unix_date("day").alias("day"), "day_users", "week_users", "month_users",
                          F.when(F.col("month_users") > 0, F.col("day_users") / F.col("month_users")).alias("regularity"))


def completion_by_cohort(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course and week in which its viewers first watched anything (``cohort_week``, a Monday in
    UTC): viewers, how many of them are in each band of completion, and the share that finished.

    Users of whom no view has a time make a cohort of their own, with a null week.
    """
    first = views.groupBy("user_id").agg(F.min("viewed_at").alias("first")).select("user_id", utc_week_start("first").alias("cohort_week"))
    done = F.col("completion")
    bands = user_course_progress(views, chapters).join(first, "user_id").groupBy("course_id", "cohort_week").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(done > 0.9).alias("over_90"), F.count_if((done > 0.5) & (done <= 0.9)).alias("over_50"),
        F.count_if((done > 0.25) & (done <= 0.5)).alias("over_25"), F.count_if(done <= 0.25).alias("rest"))
    return bands.withColumn("finished_share", F.col("over_90") / F.col("viewers"))


def resume_points(views: DataFrame, chapters: DataFrame, courses: DataFrame) -> DataFrame:
    """(user_id, course_id, title, last_viewed, next_chapter, chapters_left) for each course that a
    user began but hasn't finished.

    The next chapter is the first unseen one after the chapter watched last (the highest of several
    watched at that time), or else the first unseen one of the course. Chapters go by their id.
    """
    pairs = course_pairs(chapters)
    watched = F.when(F.col("last_view").isNotNull(), F.struct("last_view", "chapter_id"))
    seen = user_chapter_views(views).join(pairs, "chapter_id").groupBy("user_id", "course_id").agg(
        F.collect_set("chapter_id").alias("seen"), F.max(watched).alias("last"))
    listed = (pairs.groupBy("course_id").agg(F.sort_array(F.collect_set("chapter_id")).alias("listed"))
              .join(course_titles(courses), "course_id", "left"))
    open_courses = (seen.join(listed, "course_id").where(F.size("seen") < F.size("listed"))
                    .withColumn("unseen", F.array_except("listed", "seen")))
    after = F.filter("unseen", lambda chapter: chapter > F.col("last.chapter_id"))
    return open_courses.select("user_id", "course_id", "title", F.col("last.last_view").alias("last_viewed"),
                               F.coalesce(F.array_min(after), F.array_min("unseen")).alias("next_chapter"),
                               F.size("unseen").cast("bigint").alias("chapters_left"))


def audience_report(sittings: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """Learners, sittings and minutes by every combination of month, country, plan and topic, from
    all four down to the grand total.

    ``broken_by`` lists the columns that a row is broken down by; the others are null in it. A null
    in a listed column stands for what isn't known. ``users`` and ``topics`` hold one row per user
    and course. Repeated sittings count once; only finite minutes above 0 are added up. Sittings
    are summed per user first, so the 16 breakdowns multiply those sums, not the log.
    """
    minutes = F.when((F.col("minutes") > 0) & (F.col("minutes") < float("inf")), F.col("minutes"))
    own = sittings.distinct().groupBy("user_id", "course_id", F.trunc(utc_date("started_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sittings"), F.sum(minutes).alias("minutes"))
    known = (own.join(users.select("user_id", "country", "plan"), "user_id", "left").join(topics.select("course_id", "topic"), "course_id", "left")
             .groupBy("user_id", *GROUPS).agg(F.sum("sittings").alias("sittings"), F.sum("minutes").alias("minutes")))
    broken_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPS])
    return known.cube(*GROUPS).agg(broken_by.alias("broken_by"), F.count_distinct("user_id").alias("learners"), F.sum("sittings").alias("sittings"),
                                   F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes")).select(
        "broken_by", *GROUPS, "learners", "sittings", "minutes")


def demand_forecast(sittings: DataFrame, as_of: dt.date | None = None, weeks: int = 4, half_life: float = 4.0, level_weeks: int = 2) -> DataFrame:
    """(course_id, week_start, sittings): the sittings expected in each of the ``weeks`` weeks from
    the UTC date ``as_of`` on (default: the day after the latest sitting).

    How much people learn in total changes within weeks, what they choose changes slowly. So a
    course gets its share of all past sittings, where a sitting's weight halves every ``half_life``
    weeks, times the mean weekly total of the last ``level_weeks`` weeks. Courses without a sitting
    before ``as_of`` have no row; sittings from that day on change nothing.
    """
    day = utc_date("started_at")
    if as_of is None:
        as_of = sittings.agg(F.date_add(F.max(day), 1)).first()[0]
    end = F.lit(as_of).cast("date")
    age = F.floor((F.datediff(end, day) - 1) / WEEK)
    courses = stored(sittings.where(F.col("course_id").isNotNull() & (day < end)).distinct().groupBy("course_id").agg(
        F.sum(F.pow(F.lit(0.5), age / half_life)).alias("weight"), F.count_if(age < level_weeks).alias("recent")), "course-demand")
    weight, recent = courses.agg(F.sum("weight"), F.sum("recent")).first()
    expected = F.col("weight") * (recent / level_weeks / weight) if weight else F.lit(0.0)
    week = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week")
    return courses.select("course_id", expected.alias("sittings"), week).select(
        "course_id", F.date_add(end, F.col("week") * WEEK).alias("week_start"), "sittings")
