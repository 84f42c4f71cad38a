"""Learned views of the audience: recommendations, user segments and next-course guesses.

Every model is trained on aggregated user x course signals -- one row per (user, course),
never per raw view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lectern.operators.common import course_pairs, global_rank, stored, top_k_per_group
from lectern.operators.graph import transitions_from_starts, user_course_starts
from lectern.functions.time import utc_hour, utc_weekday
from lectern.session import fresh_dir

TIMES = [f"h{h}" for h in range(24)] + [f"d{d}" for d in range(7)]


def _shared_scores(reached: DataFrame, both: DataFrame, k: int) -> DataFrame:
    """(user_id, course_id, score) of every unseen course that can be among a user's ``k`` best.

    The score is the number of users that a course shares with each of the user's courses, summed
    over all of them. ``both`` holds (seen, course_id, together) in both directions. Most courses
    share a user or two with nearly all others, so the full table of users by courses is never
    made: a course whose sum over n courses reaches ``least`` shares at least ``least / n`` users
    with one of them. The closest neighbours give a first ``least``, the neighbours from there on
    all courses that may reach it, and only those still in doubt are summed up in full.
    """
    parts = int(reached.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = reached.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    own = stored(reached.withColumnRenamed("course_id", "seen").join(counts, "user_id"), "courses-of-users")
    # Neighbours lie in levels: level 3 shares 8 to 15 users. ``above`` counts those in higher levels.
    higher = Window.partitionBy("seen").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    near = F.sort_array(F.collect_list(F.struct("together", "course_id")), asc=False).alias("near")
    levels = stored(both.groupBy("seen", _level("together").alias("level")).agg(near)
                    .withColumn("above", F.coalesce(F.sum(F.size("near")).over(higher), F.lit(0))), "course-neighbours")

    def summed(met: DataFrame, neighbours: Column) -> DataFrame:
        # A fixed number of partitions: the few bytes of the lists say little about their rows.
        of_user = [c for c in met.columns if c in ("user_id", "n", "lowest")]
        rows = met.select(*of_user, neighbours.alias("near")).repartition(parts, "user_id").select(*of_user, F.inline("near"))
        return (rows.groupBy(*of_user, "course_id").agg(F.sum("together").alias("score"), F.count(F.lit(1)).alias("met"))
                .join(reached, ["user_id", "course_id"], "left_anti"))

    by_score = Window.partitionBy("user_id").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kth = F.coalesce(F.nth_value("score", k).over(by_score), F.lit(0))
    wanted = F.col("n") + k
    closest = summed(own.join(levels, "seen").where(F.col("above") < wanted), F.slice("near", F.lit(1), F.greatest(F.lit(0), wanted - F.col("above")).cast("int")))
    least = closest.select("user_id", kth.alias("least")).distinct()
    lowest = _level(F.greatest(F.lit(1), F.ceil(F.col("least") / F.col("n"))))
    bounded = stored(own.join(least, "user_id").withColumn("lowest", lowest), "bounded-users")
    likely = (summed(bounded.join(levels, "seen").where("level >= lowest"), F.col("near")).withColumn("least", kth)
              .withColumn("open", F.when(F.col("lowest") > 0, F.col("n") - F.col("met")).otherwise(0)))
    likely = stored(likely.where(F.col("score") + F.col("open") * (F.pow(F.lit(2), "lowest") - 1) >= F.col("least"))
                    .select("user_id", "course_id", "score", "open"), "likely-courses")
    full = (likely.where("open > 0").select("user_id", "course_id").join(own.drop("n"), "user_id").join(both, ["seen", "course_id"])
            .groupBy("user_id", "course_id").agg(F.sum("together").alias("score")))
    return likely.where("open = 0").select("user_id", "course_id", "score").unionByName(full)


def _level(together: str | Column) -> Column:
    """The whole part of the binary logarithm of a positive whole number."""
    return F.length(F.bin(together)) - 1


def recommend_by_coviewing(reached: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` courses of ``catalog`` per user that the user has not started, by item-based
    collaborative filtering.

    ``reached`` holds the distinct (user_id, course_id) a user started, ``catalog`` the distinct
    course_id on offer. A course scores the number of users it shares with each of the user's
    courses, summed over all of them. Ties, and courses
    sharing no user, fall back to overall popularity. Every user also gets their
    ``k + started`` most popular courses as candidates -- an equi-join on popularity rank --
    so ``k`` courses come back whenever that many exist, watched by anybody or not.
    """
    from lectern.operators.pairs import co_occurrence

    pairs = stored(co_occurrence(reached, "user_id", "course_id"), "course-pairs")
    both = (pairs.select(F.col("item_a").alias("seen"), F.col("item_b").alias("course_id"), "together")
            .unionByName(pairs.select(F.col("item_b").alias("seen"), F.col("item_a").alias("course_id"), "together")))
    scored = _shared_scores(reached, both, k)
    users = reached.groupBy("course_id").agg(F.count(F.lit(1)).alias("_users"))
    popularity = (catalog.join(users, "course_id", "left")
                  .select("course_id", F.coalesce("_users", F.lit(0)).alias("popularity")))
    by_rank = global_rank(popularity, [F.col("popularity").desc(), F.col("course_id").asc()],
                          "pop_rank")
    needs = reached.groupBy("user_id").agg(F.count(F.lit(1)).alias("_seen"))
    fill = (needs.select("user_id", F.explode(F.sequence(F.lit(1), F.col("_seen") + k))
                         .alias("pop_rank"))
            .join(by_rank.select("pop_rank", "course_id"), "pop_rank")
            .select("user_id", "course_id", F.lit(0).cast("bigint").alias("score")))
    candidates = (scored.unionByName(fill).groupBy("user_id", "course_id")
                  .agg(F.max("score").alias("score"))
                  .join(reached, ["user_id", "course_id"], "left_anti")
                  .join(popularity, "course_id"))
    top = top_k_per_group(candidates, "user_id",
                          [F.col("score").desc(), F.col("popularity").desc(),
                           F.col("course_id").asc()], k)
    return top.select("user_id", "rank", "course_id")


def course_recommendations(sittings: DataFrame, courses: DataFrame, k: int = 10) -> DataFrame:
    """Ten courses per user that the user has not started, learned from who watches what.

    Sittings without a course, or with one outside the catalog, are ignored; repeats change
    nothing.
    """
    catalog = courses.where("course_id IS NOT NULL").select("course_id").distinct()
    reached = stored(sittings.where("user_id IS NOT NULL").select("user_id", "course_id").distinct()
                     .join(catalog, "course_id", "left_semi").select("user_id", "course_id"), "user-courses")
    return recommend_by_coviewing(reached, catalog, k)


def next_course_prediction(views: DataFrame, chapters: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` likeliest next courses per user after the last course they started.

    A first-order model: candidates are the courses other users started right after the
    user's last course, weighted by how many users made that step; courses the user
    already viewed are skipped. Successors are ranked once per course, and a user with n
    courses meets only the first ``k + n`` of them. Output: (user_id, last_course, rank, course_id, users).
    """
    starts = stored(user_course_starts(views, chapters), "course-starts")
    last = starts.groupBy("user_id").agg(
        F.max_by("course_id", F.struct("first_view", "course_id")).alias("last_course"),
        F.count(F.lit(1)).alias("_seen"))
    likeliest = Window.partitionBy("from_course").orderBy(F.col("users").desc(), "to_course")
    steps = transitions_from_starts(starts).withColumn("_place", F.row_number().over(likeliest))
    candidates = last.join(steps, (last["last_course"] == steps["from_course"])
                           & (steps["_place"] <= last["_seen"] + k)) \
        .select("user_id", "last_course", F.col("to_course").alias("course_id"), "users")
    fresh = candidates.join(starts.select("user_id", "course_id"), ["user_id", "course_id"],
                            "left_anti")
    top = top_k_per_group(fresh, "user_id", [F.col("users").desc(), F.col("course_id").asc()], k)
    return top.select("user_id", "last_course", "rank", "course_id", "users")


def user_features(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per user: shares of views by UTC hour and weekday, the log of view and course counts, and
    ``course_shares``, the share of views in each course they viewed, by course_id."""
    rows = views.where(F.col("viewed_at").isNotNull())
    course_views = (rows.where(F.col("chapter_id").isNotNull())
                    .groupBy("user_id", "chapter_id").agg(F.count(F.lit(1)).alias("n"))
                    .join(course_pairs(chapters), "chapter_id")
                    .groupBy("user_id", "course_id").agg(F.sum("n").alias("n")))
    keyed = (rows.select("user_id", F.concat(F.lit("h"), utc_hour("viewed_at").cast("string")).alias("key"))
             .unionByName(rows.select("user_id", F.concat(F.lit("d"), (utc_weekday("viewed_at") - 1)
                                                          .cast("string")).alias("key")))
             .groupBy("user_id", "key").agg(F.count(F.lit(1)).alias("n")))
    totals = Window.partitionBy("user_id", F.substring("key", 1, 1))
    shares = keyed.withColumn("share", F.col("n") / F.sum("n").over(totals))
    wide = shares.groupBy("user_id").pivot("key", TIMES).agg(F.first("share"))
    size = views.groupBy("user_id").agg(F.log1p(F.count(F.lit(1))).alias("log_views"))
    mix = (course_views.groupBy("user_id")
           .agg(F.log1p(F.count(F.lit(1))).alias("log_courses"), F.sum("n").alias("_all"),
                F.map_from_entries(F.collect_list(F.struct("course_id", "n"))).alias("_n"))
           .select("user_id", "log_courses",
                   F.transform_values("_n", lambda _, n: n / F.col("_all")).alias("course_shares")))
    return wide.join(size, "user_id").join(mix, "user_id", "left").na.fill(0.0)


def _with_course_vectors(features: DataFrame) -> DataFrame:
    """``features`` with ``_courses``, a sparse vector of each user's course shares.

    Courses are numbered in Spark, and the vectors are written in the form that Spark ML stores sparse
    vectors in and read back as such, so no list of courses or users passes through Python. They are
    scaled so that all courses together vary as much as the hours and weekdays do.
    """
    from pyspark.ml.linalg import VectorUDT

    users = features.count()
    shares = features.select("user_id", F.explode("course_shares").alias("course_id", "share"))
    place = (F.row_number().over(Window.orderBy("course_id")) - 1).alias("place")  # over one row per course
    courses = stored(shares.groupBy("course_id").agg(F.sum("share").alias("total"), F.sum(F.col("share") * F.col("share")).alias("squares"))
                     .select("*", place), "course-places")
    spread = F.sum(F.col("squares") / users - F.pow(F.col("total") / users, 2))
    size, variance = courses.agg(F.count(F.lit(1)), spread).first()
    weight = (len(TIMES) / variance) ** 0.5 if size and variance > 1e-12 else 1.0
    mixes = (shares.join(courses.select("course_id", "place"), "course_id").groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct("place", (F.col("share") * weight).alias("value")))).alias("_mix")))
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(max(1, size)).cast("int").alias("size"),
                      F.coalesce("_mix.place", F.array().cast("array<int>")).alias("indices"),
                      F.coalesce("_mix.value", F.array().cast("array<double>")).alias("values"))
    profiles = features.drop("course_shares").join(mixes, "user_id", "left").withColumn("_courses", vector).drop("_mix")
    path = fresh_dir(features.sparkSession, "user-profiles")
    profiles.write.parquet(path)
    schema = StructType([StructField(f.name, VectorUDT() if f.name == "_courses" else f.dataType) for f in profiles.schema])
    return features.sparkSession.read.schema(schema).parquet(path)


def user_clusters(views: DataFrame, chapters: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """Segment users with k-means on their time-of-day, weekday and course-mix profile.

    Every viewed course is a dimension of its own. Together the courses vary as much as the hours
    and weekdays do, so neither side drowns the other, however many courses there are.
    Output: (user_id, cluster) with clusters numbered 0..k-1.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Fitting the scaler and k-means and assigning segments each read the profiles; they
    # are computed once and stored in the shared checkpoint folder.
    profiles = _with_course_vectors(stored(user_features(views, chapters), "user-features"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[*TIMES, "log_views", "log_courses"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_x", "_courses"], outputCol="_profile"),
        KMeans(featuresCol="_profile", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("user_id", F.col("cluster").cast("int"))
