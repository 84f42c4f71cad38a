"""Approximate summaries of the view log: sketches that stay cheap on the whole log.

* distinct viewers per course and day with HyperLogLog++ (``approx_count_distinct``), whose
  sketches merge map-side, so a hot course or day ships one fixed-size sketch per task;
* delivery-delay quantiles with Spark's mergeable quantile summaries (``percentile_approx``),
  which return observed values within a bounded rank error;
* the most viewed chapters from one aggregation pass (chapters are few next to views, so
  the exact per-chapter counts are themselves the summary);
* similar course pairs by MinHash locality-sensitive hashing, so that only pairs sharing a
  band signature are ever compared, instead of all pairs of courses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.time import utc_date
from lectern.operators.common import course_pairs, exclude_users, ranked, stored

HOT_ACCOUNTS = (100003,)


def approx_distinct_viewers(views: DataFrame, chapters: DataFrame,
                            relative_sd: float = 0.02) -> DataFrame:
    """Estimated distinct viewers per course and UTC day of viewing."""
    rows = (views.where(F.col("viewed_at").isNotNull() & F.col("chapter_id").isNotNull())
            .select("chapter_id", utc_date("viewed_at").alias("day"), "user_id"))
    mapped = rows.join(course_pairs(chapters), "chapter_id")
    return mapped.groupBy("course_id", "day").agg(
        F.approx_count_distinct("user_id", relative_sd).cast("double").alias("viewers_estimate"))


def approx_latency_quantiles(views: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC arrival day: number of delays and approximate 50th, 90th and 99th percentiles
    of the delivery delay in seconds (rank error about 1 / ``accuracy``)."""
    delay = ((F.unix_micros("received_at") - F.unix_micros("viewed_at")) / 1e6)
    rows = views.where(F.col("viewed_at").isNotNull()).select(
        utc_date("received_at").alias("day"), delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_top_chapters(views: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed chapters with their view counts, most viewed first."""
    counts = (views.where(F.col("chapter_id").isNotNull())
              .groupBy("chapter_id").agg(F.count(F.lit(1)).alias("views_estimate")))
    top = ranked(counts, [F.col("views_estimate").desc(), F.col("chapter_id").asc()], k)
    return top.select("rank", "chapter_id", "views_estimate")


def _minhash_signatures(members: DataFrame, item: str, member: str, n_hashes: int,
                        seed: int) -> DataFrame:
    """Per item, ``n_hashes`` minimum hash values of its members (one aggregation)."""
    mins = [F.min(F.xxhash64(F.col(member), F.lit(seed + i))).alias(f"h{i}")
            for i in range(n_hashes)]
    return members.groupBy(item).agg(F.count(F.lit(1)).alias("_size"), *mins)


def approx_similar_courses_by_viewers(views: DataFrame, chapters: DataFrame,
                                      threshold: float = 0.5,
                                      excluded: tuple[int, ...] = HOT_ACCOUNTS,
                                      bands: int = 40, rows_per_band: int = 3,
                                      seed: int = 7) -> DataFrame:
    """Course pairs whose viewer sets have Jaccard similarity of at least ``threshold``.

    MinHash signatures of ``bands x rows_per_band`` values are cut into bands; courses
    sharing a band's values become candidates (40 bands of 3 find a pair of similarity
    0.5 with probability above 0.99). Candidates are then verified with their exact
    Jaccard similarity, so no reported pair is below the threshold.
    """
    pairs = course_pairs(chapters)
    seen = (exclude_users(views, excluded).where(F.col("chapter_id").isNotNull())
            .select("user_id", "chapter_id").distinct())
    members = stored(seen.join(pairs, "chapter_id").select("course_id", "user_id").distinct(),
                     "course-viewers")
    n = bands * rows_per_band
    sig = stored(_minhash_signatures(members, "course_id", "user_id", n, seed), "minhash")
    band_cols = [F.struct(F.lit(b).alias("band"),
                          F.xxhash64(*[F.col(f"h{b * rows_per_band + r}")
                                       for r in range(rows_per_band)]).alias("bucket"))
                 for b in range(bands)]
    buckets = sig.select("course_id", F.explode(F.array(*band_cols)).alias("b")) \
        .select("course_id", "b.band", "b.bucket")
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band"))
                         & (F.col("a.bucket") == F.col("b.bucket"))
                         & (F.col("a.course_id") < F.col("b.course_id")))
                  .select(F.col("a.course_id").alias("course_a"),
                          F.col("b.course_id").alias("course_b"))
                  .distinct())
    ma, mb = members.alias("ma"), members.alias("mb")
    common = (candidates.join(ma, F.col("ma.course_id") == F.col("course_a"))
              .join(mb, (F.col("mb.course_id") == F.col("course_b"))
                    & (F.col("mb.user_id") == F.col("ma.user_id")))
              .groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("_common")))
    sizes = sig.select("course_id", "_size")
    sa, sb = sizes.alias("sa"), sizes.alias("sb")
    scored = (common.join(sa, F.col("sa.course_id") == F.col("course_a"))
              .join(sb, F.col("sb.course_id") == F.col("course_b"))
              .select("course_a", "course_b",
                      (F.col("_common") / (F.col("sa._size") + F.col("sb._size")
                                           - F.col("_common"))).alias("jaccard")))
    return scored.where(F.col("jaccard") >= threshold)
