"""Course-to-course structure: co-viewing, transitions, PageRank and frequent course sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.common import course_pairs, exclude_users, stored, user_courses
from lectern.operators.pairs import co_occurrence

HOT_ACCOUNTS = (100003,)


def course_pair_coviewers(views: DataFrame, chapters: DataFrame, min_common: int = 5,
                          excluded: tuple[int, ...] = HOT_ACCOUNTS) -> DataFrame:
    """Course pairs (a < b) with at least ``min_common`` distinct viewers in common."""
    reached = user_courses(exclude_users(views, excluded), course_pairs(chapters))
    pairs = co_occurrence(reached, "user_id", "course_id")
    return (pairs.where(F.col("together") >= min_common)
            .select(F.col("item_a").alias("course_a"), F.col("item_b").alias("course_b"),
                    F.col("together").alias("common")))


def user_course_starts(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(user_id, course_id, first_view): when each user first viewed each course."""
    per_chapter = (views.where(F.col("viewed_at").isNotNull() & F.col("chapter_id").isNotNull())
                   .groupBy("user_id", "chapter_id").agg(F.min("viewed_at").alias("first")))
    return (per_chapter.join(course_pairs(chapters), "chapter_id")
            .groupBy("user_id", "course_id").agg(F.min("first").alias("first_view")))


def course_transitions(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Users per (from_course, to_course): consecutive courses in first-view order.

    The ordering window is per user over that user's courses, which the catalog bounds.
    """
    return transitions_from_starts(user_course_starts(views, chapters))


def transitions_from_starts(starts: DataFrame) -> DataFrame:
    """Users per (from_course, to_course) from (user_id, course_id, first_view) rows."""
    w = Window.partitionBy("user_id").orderBy("first_view", "course_id")
    steps = starts.select(F.col("course_id").alias("from_course"),
                          F.lead("course_id").over(w).alias("to_course"))
    return (steps.where(F.col("to_course").isNotNull())
            .groupBy("from_course", "to_course").agg(F.count(F.lit(1)).alias("users")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 1000, steps_per_store: int = 6) -> DataFrame:
    """PageRank of a weighted directed graph given as ``(src, dst, weight)`` edges.

    Nodes are the endpoints of the edges. Each node passes ``damping`` of its rank along
    its out-edges in proportion to their weight; nodes without out-edges spread theirs
    evenly over all nodes; every node also receives ``(1 - damping) / N``.

    The dangling share travels through a sink: every dangling node links to the sink with
    weight one, the sink links to every node with weight ``1 / N``, and the sink keeps
    (undamped) what it receives. The fixed point is the PageRank vector, and each step is a
    single join and aggregation that reads the previous vector once. ``steps_per_store``
    steps are planned together and then written to the shared checkpoint folder and read
    back, which keeps plans short and survives lost executors; the iteration stops when the
    last step of a block changed the vector by less than ``tol`` (L1).
    """
    from lectern.session import fresh_dir

    spark = edges.sparkSession
    work = fresh_dir(spark, "pagerank")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # The edges are usually derived from the whole view log; they are computed once.
    edges = stored(edges.select("src", "dst", "weight"), "edges")
    weighted = edges.join(edges.groupBy("src").agg(F.sum("weight").alias("_out")), "src") \
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    nodes = stored(weighted.select(F.col("src").alias("node"), F.lit(1).alias("_out"))
                   .unionByName(weighted.select(F.col("dst").alias("node"), F.lit(0).alias("_out")))
                   .groupBy("node").agg((F.max("_out") == 0).alias("dangling")), "nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, rank double")
    real, sink = F.lit(False), F.lit(True)
    links = stored(
        weighted.select("src", real.alias("src_sink"), "dst", real.alias("dst_sink"), "p")
        .unionByName(nodes.where("dangling").select(
            F.col("node").alias("src"), real.alias("src_sink"), F.lit(0).cast("bigint").alias("dst"),
            sink.alias("dst_sink"), F.lit(1.0).alias("p")))
        .unionByName(nodes.select(
            F.lit(0).cast("bigint").alias("src"), sink.alias("src_sink"), F.col("node").alias("dst"),
            real.alias("dst_sink"), F.lit(1.0 / n).alias("p"))), "links")
    base = (1.0 - damping) / n
    ranks = (nodes.select("node", real.alias("sink"), F.lit(1.0 / n).alias("rank"))
             .unionByName(nodes.agg(F.count_if("dangling").alias("_d")).select(
                 F.lit(0).cast("bigint").alias("node"), sink.alias("sink"),
                 (F.col("_d") / n).alias("rank"))))
    done = 0
    while done < max_iter:
        nxt, prev = ranks, ranks
        for _ in range(min(steps_per_store, max_iter - done)):
            prev = nxt
            passed = (links.join(nxt, (F.col("src") == F.col("node"))
                                 & (F.col("src_sink") == F.col("sink")))
                      .groupBy("dst", "dst_sink").agg(F.sum(F.col("p") * F.col("rank")).alias("_in")))
            nxt = passed.select(
                F.col("dst").alias("node"), F.col("dst_sink").alias("sink"),
                F.when(F.col("dst_sink"), F.col("_in"))
                .otherwise(F.lit(base) + damping * F.col("_in")).alias("rank"))
            done += 1
        # The last step is stored beside the step before it, so the change of that step is
        # read from the stored table.
        both = stored(nxt.join(prev.withColumnRenamed("rank", "_before"), ["node", "sink"], "left"),
                      f"r{done}")
        change = both.select(F.sum(F.abs(F.col("rank") - F.coalesce("_before", F.lit(0.0))))) \
            .first()[0]
        ranks = both.select("node", "sink", "rank")
        if change is None or change < tol:
            break
    result = ranks.where(~F.col("sink"))
    total = result.select(F.sum("rank")).scalar()
    return result.select("node", (F.col("rank") / total).alias("rank"))


def course_rank(views: DataFrame, chapters: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of courses over the user-weighted course transition graph."""
    edges = course_transitions(views, chapters).select(
        F.col("from_course").alias("src"), F.col("to_course").alias("dst"),
        F.col("users").cast("double").alias("weight"))
    ranks = pagerank(edges, damping)
    return ranks.select(F.col("node").alias("course_id"), "rank")


def frequent_course_sets(views: DataFrame, chapters: DataFrame, min_support: float = 0.01,
                         max_size: int = 3) -> DataFrame:
    """Sets of 1 to ``max_size`` courses found together in at least ``min_support`` of the
    users' course baskets, with their support counts.

    Level-wise: a user's frequent sets of one size are extended by that user's later frequent
    courses and counted. Unlike a full frequent-itemset miner, work stops at ``max_size``.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    reached = stored(user_courses(views, course_pairs(chapters)), "course-baskets")
    need = min_support * reached.select(F.count_distinct("user_id")).first()[0]
    support = F.count(F.lit(1)).alias("support")
    found = stored(reached.groupBy(F.array("course_id").alias("items")).agg(support)
                   .where(F.col("support") >= need), "frequent-sets")
    baskets = stored(reached.join(found.select(F.col("items")[0].alias("course_id")), "course_id"),
                     "frequent-baskets")
    held = baskets.select("user_id", F.array("course_id").alias("items"))
    result = found
    for size in range(2, max_size + 1):
        longer = (held.join(baskets, "user_id").where(F.col("course_id") > F.element_at("items", -1))
                  .select("user_id", F.array_append("items", F.col("course_id")).alias("items")))
        found = stored(longer.groupBy("items").agg(support).where(F.col("support") >= need),
                       "frequent-sets")
        result = result.unionByName(found)
        if size < max_size:
            held = stored(longer.join(found.select("items"), "items"), "frequent-members")
    return result.select("items", F.size("items").alias("size"), "support")
