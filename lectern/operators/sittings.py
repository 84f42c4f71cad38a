"""What the course player's log shows: how many people watch at once, and in which order they
take courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.time import utc_date
from lectern.operators.common import stored

MINUTE = 60_000_000
DAY = 1440 * MINUTE
LAST_END = 253_402_300_799_000_000  # the end of the year 9999; longer sittings are taken to end there


def watched(sittings: DataFrame) -> DataFrame:
    """The distinct sittings with a finite, positive length."""
    return sittings.distinct().where((F.col("minutes") > 0) & (F.col("minutes") < float("inf")))


def peak_viewers(sittings: DataFrame) -> DataFrame:
    """(day, peak, peak_from): per UTC day, the greatest number of users watching at the same
    moment and when it was first reached.

    A sitting covers its start but not its end, and a user counts once however many of their
    sittings overlap. Starts and ends become steps up and down; a running sum over them gives the
    number of viewers at every moment. It is taken within each minute, on top of the sum of all
    earlier minutes, so no task follows more than a minute of everybody's steps.
    """
    start = F.unix_micros("started_at")
    end = F.least(start + F.round(F.col("minutes") * MINUTE), F.lit(LAST_END)).cast("long")
    spans = watched(sittings).select("user_id", start.alias("start"), end.alias("end")).where("end > start")
    earlier = Window.partitionBy("user_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # A span adds only what lies behind the end of all earlier ones of its user.
    own = spans.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("end > start")
    steps = own.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                         F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("s")).select("s.at", "s.step")
    day = F.floor(F.col("at") / DAY)
    midnights = (steps.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")
                 .select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("step")).select((F.col("day") * DAY).alias("at"), "step"))
    summed = stored(steps.union(midnights).groupBy("at").agg(F.sum("step").alias("step"))
                    .withColumn("minute", F.floor(F.col("at") / MINUTE)), "viewer-steps")
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = summed.groupBy("minute").agg(F.sum("step").alias("step")).select("minute", F.coalesce(F.sum("step").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("minute").orderBy("at")
    level = summed.join(minutes, "minute").select("at", (F.col("carried") + F.sum("step").over(within)).alias("viewers"))
    peaks = level.groupBy(day.alias("day")).agg(F.max(F.struct("viewers", (-F.col("at")).alias("earliest"))).alias("top"))
    found = peaks.where("top.viewers > 0").select(F.col("top.viewers").alias("peak"), F.timestamp_micros(-F.col("top.earliest")).alias("peak_from"))
    return found.select(utc_date("peak_from").alias("day"), "peak", "peak_from")


def frequent_paths(sittings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """(path, length, users, continued): the orders of two or more courses that at least
    ``min_share`` of all users follow, whatever else they take in between; ``continued`` is the
    share of those who follow the path up to its last course.

    Paths grow by a course at a time. A longer path is looked for only if the path without its
    first and that without its last course were found, and only among users who follow the latter.
    So an account that took every course costs one row per path in question, not one per
    selection of its courses.
    """
    starts = sittings.where("course_id IS NOT NULL").groupBy("user_id", "course_id").agg(F.min("started_at").alias("first"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("first", "course_id")).alias("place")
    taken = stored(starts.select("user_id", "course_id", place), "course-order")
    need = min_share * taken.select(F.count_distinct("user_id")).first()[0]
    users = F.count("*").alias("users")
    found = stored(taken.groupBy(F.array("course_id").alias("path")).agg(users).where(F.col("users") >= need), "frequent-paths")
    steps = stored(taken.join(found.select(F.col("path")[0].alias("course_id")), "course_id"), "frequent-courses")
    held = steps.select("user_id", F.array("course_id").alias("path"), "place")
    later = steps.select("user_id", F.col("course_id").alias("next"), F.col("place").alias("next_place"))
    result = found.select("path", F.lit(1).alias("length"), "users", F.lit(1.0).alias("continued")).limit(0)
    length = 1
    while not found.isEmpty():
        length += 1
        if length == 2:
            grown = held.join(later, "user_id")
        else:
            tails = found.select(F.slice("path", 1, length - 2).alias("middle"), F.element_at("path", -1).alias("next"))
            wanted = found.select("path", F.slice("path", 2, length - 2).alias("middle")).join(tails, "middle").select("path", "next")
            grown = held.join(wanted, "path").join(later, ["user_id", "next"])
        grown = grown.where("next_place > place").select("user_id", F.col("path").alias("before"), F.array_append("path", F.col("next")).alias("path"),
                                                         F.col("next_place").alias("place"))
        grown = stored(grown, "path-followers")
        longer = grown.groupBy("path", "before").agg(users).where(F.col("users") >= need)
        listed = longer.join(found.select(F.col("path").alias("before"), F.col("users").alias("followed")), "before")
        listed = stored(listed.select("path", F.lit(length).alias("length"), "users", (F.col("users") / F.col("followed")).alias("continued")), "frequent-paths")
        held = grown.join(listed.select("path"), "path", "left_semi").select("user_id", "path", "place")
        result, found = result.union(listed), listed.select("path", "users")
    return result
