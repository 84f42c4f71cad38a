"""Approximate summaries, course graph and models: exact SQL where the result is fixed,
error bounds against exact answers, brute-force references and held-out accuracy."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.operators import graph as gr
from lectern.operators.pairs import co_occurrence
from lectern.plans import audience as pa
from tests.conftest import data_root
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (pa.course_pair_coviewers, pa.COURSE_PAIR_COVIEWERS_SQL),
    (pa.course_transitions, pa.COURSE_TRANSITIONS_SQL),
    (pa.similar_courses_by_keywords, pa.SIMILAR_COURSES_BY_KEYWORDS_SQL),
], ids=["course_pair_coviewers", "course_transitions", "similar_courses_by_keywords"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_co_occurrence_matches_brute_force(spark):
    # Made-up memberships: one large group, repeats, a NULL and string group keys.
    rows = [("u1", c) for c in range(1, 30)] + [("u2", 1), ("u2", 2), ("u2", 2), ("u3", 5),
                                                ("u4", 1), ("u4", 29), (None, 3), ("u5", None)]
    df = spark.createDataFrame(rows, "g string, i int")
    got = {(r.item_a, r.item_b): r.together for r in co_occurrence(df, "g", "i").collect()}
    groups = {}
    for g, i in rows:
        if g is not None and i is not None:
            groups.setdefault(g, set()).add(i)
    expected = {}
    for members in groups.values():
        for a, b in itertools.combinations(sorted(members), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_approx_distinct_viewers_within_bounds(spark, sf01):
    got = {(r.course_id, r.day): r.viewers_estimate
           for r in pa.approx_distinct_viewers(spark, sf01).collect()}
    exact = duck(sf01).sql("""
        WITH pairs AS (SELECT DISTINCT chapter_id, course_id FROM chapters
                       WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL)
        SELECT p.course_id, CAST(timezone('UTC', v.viewed_at) AS DATE) AS day,
               count(DISTINCT v.user_id) AS n
        FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id
        WHERE v.viewed_at IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    big, within5 = 0, 0
    for course, day, n in exact:
        est = got[(course, day)]
        if n < 40:
            assert abs(est - n) <= 2
        else:
            big += 1
            within5 += abs(est - n) <= 0.05 * n
            assert abs(est - n) <= 0.15 * n
    assert big == 0 or within5 >= 0.95 * big


def test_approx_latency_quantiles_rank_error(spark, sf001):
    got = {r.day: r for r in pa.approx_latency_quantiles(spark, sf001).collect()}
    delays = duck(sf001).sql("""
        SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
               list_sort(list((epoch_us(received_at) - epoch_us(viewed_at)) / 1e6)) AS d
        FROM chapter_views WHERE viewed_at IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(delays)
    for day, d in delays:
        row = got[day]
        n = len(d)
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(d) if abs(x - value) < 1e-9]
            assert ranks, f"{value} is not an observed delay"
            assert min(abs(r - target) for r in ranks) <= slack


def test_approx_top_chapters(spark, sf01):
    got = pa.approx_top_chapters(spark, sf01).collect()
    exact = duck(sf01).sql("""SELECT chapter_id, count(*) FROM chapter_views
                              WHERE chapter_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC""").fetchall()
    total = sum(n for _, n in exact)
    counts = dict(exact)
    assert [r.rank for r in got] == list(range(1, 21))
    assert len({r.chapter_id for r in got}) == 20
    for r in got:
        assert abs(r.views_estimate - counts[r.chapter_id]) <= 0.001 * total
        assert counts[r.chapter_id] >= exact[19][1] - 0.002 * total


def test_similar_courses_by_viewers_recall(spark, sf01):
    got = {(r.course_a, r.course_b): r.jaccard
           for r in pa.approx_similar_courses_by_viewers(spark, sf01).collect()}
    exact = duck(sf01).sql("""
        WITH pairs AS (SELECT DISTINCT chapter_id, course_id FROM chapters
                       WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL),
        uc AS (SELECT DISTINCT v.user_id, p.course_id FROM chapter_views v
               JOIN pairs p ON v.chapter_id = p.chapter_id WHERE v.user_id <> 100003),
        s AS (SELECT course_id, count(*) AS n FROM uc GROUP BY 1),
        i AS (SELECT a.course_id AS ca, b.course_id AS cb, count(*) AS k FROM uc a
              JOIN uc b ON a.user_id = b.user_id AND a.course_id < b.course_id GROUP BY 1, 2)
        SELECT ca, cb, k / (sa.n + sb.n - k) FROM i JOIN s sa ON sa.course_id = ca
        JOIN s sb ON sb.course_id = cb""").fetchall()
    jac = {(a, b): j for a, b, j in exact}
    for pair, j in got.items():
        assert abs(j - jac[pair]) < 1e-12 and j >= 0.4
    wanted = [p for p, j in jac.items() if j >= 0.5]
    assert sum(p in got for p in wanted) >= 0.9 * len(wanted)


def test_pagerank_matches_dense_solution(spark):
    # Made-up weighted graph with a dangling node (4) and a node without in-links (5).
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 1.0), (5, 1, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r.node: r.rank for r in gr.pagerank(df).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[index[a], index[b]] += w
    out = m.sum(axis=1)
    g = np.zeros((n, n))
    for i in range(n):
        g[i] = m[i] / out[i] if out[i] else np.full(n, 1.0 / n)
    google = 0.85 * g.T + 0.15 / n
    vals, vecs = np.linalg.eig(google)
    r = np.real(vecs[:, np.argmax(np.real(vals))])
    r = r / r.sum()
    for v in nodes:
        assert got[v] == pytest.approx(r[index[v]], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_course_rank_sums_to_one(spark, sf001):
    ranks = pa.course_rank(spark, sf001).collect()
    transitions = pa.course_transitions(spark, sf001)
    nodes = {r[0] for r in transitions.select("from_course").union(
        transitions.select("to_course")).distinct().collect()}
    assert {r.course_id for r in ranks} == nodes
    assert sum(r.rank for r in ranks) == pytest.approx(1.0, abs=1e-9)


def test_frequent_course_sets_brute_force(spark, sf001):
    got = {tuple(r.items): (r.size, r.support) for r in pa.frequent_course_sets(spark, sf001).collect()}
    baskets = duck(sf001).sql("""
        WITH pairs AS (SELECT DISTINCT chapter_id, course_id FROM chapters
                       WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL)
        SELECT list(DISTINCT p.course_id) FROM chapter_views v
        JOIN pairs p ON v.chapter_id = p.chapter_id GROUP BY v.user_id""").fetchall()
    baskets = [set(b[0]) for b in baskets]
    need = 0.01 * len(baskets)
    items = sorted(set().union(*baskets))
    expected = {}
    for size in (1, 2, 3):
        for combo in itertools.combinations(items, size):
            support = sum(1 for b in baskets if set(combo) <= b)
            if support >= need:
                expected[combo] = (size, support)
    assert got == expected


def test_recommendations_complete_and_unviewed(spark, sf001):
    recs = pa.course_recommendations(spark, sf001)
    con = duck(sf001)
    viewed = con.sql("""SELECT DISTINCT user_id, course_id FROM course_sittings
                        WHERE course_id IN (SELECT course_id FROM courses)""").fetchall()
    n_courses = con.sql("SELECT count(DISTINCT course_id) FROM courses").fetchall()[0][0]
    seen = {}
    for u, c in viewed:
        seen.setdefault(u, set()).add(c)
    per_user = {}
    for r in recs.collect():
        per_user.setdefault(r.user_id, []).append((r.rank, r.course_id))
    assert set(per_user) == {u for u, c in seen.items() if len(c) < n_courses}
    for u, items in per_user.items():
        courses = [c for _, c in sorted(items)]
        assert sorted(r for r, _ in items) == list(range(1, len(items) + 1))
        assert len(set(courses)) == len(courses)
        assert not set(courses) & seen[u]
        assert len(courses) == min(10, n_courses - len(seen[u]))


def test_recommendations_sum_over_all_shared_users(spark):
    """Each of 90 courses shares users with far more than 50 others."""
    import random
    from collections import Counter

    from lectern.operators import models as ml

    draw = random.Random(4)
    started = {u: set(draw.sample(range(90), draw.randint(2, 12))) for u in range(300)}
    together = Counter((a, b) for own in started.values() for a in own for b in own if a != b)
    users = Counter(c for own in started.values() for c in own)
    expected = set()
    for u, own in started.items():
        best = sorted(set(range(90)) - own, key=lambda c: (-sum(together[s, c] for s in own), -users[c], c))
        expected |= {(u, rank, c) for rank, c in enumerate(best[:10], 1)}
    reached = spark.createDataFrame([(u, c) for u, own in started.items() for c in own], "user_id long, course_id long")
    catalog = spark.range(90).withColumnRenamed("id", "course_id")
    assert {tuple(r) for r in ml.recommend_by_coviewing(reached, catalog).collect()} == expected


def test_recommendations_sum_up_only_likely_courses(spark):
    """Made-up users who keep to one group of courses and now and then start any other: nearly all
    courses share a user, but few can be among the best. Those get their whole sums."""
    import random
    from collections import Counter

    from lectern.operators import models as ml

    draw = random.Random(8)
    started = {u: {u % 20 * 15 + draw.randrange(15) for _ in range(6)} | {draw.randrange(300) for _ in range(u % 3)} for u in range(4000)}
    together = Counter((a, b) for own in started.values() for a in own for b in own if a != b)
    sums = {u: Counter({c: n for c in range(300) if c not in own and (n := sum(together[s, c] for s in own))}) for u, own in started.items()}
    reached = spark.createDataFrame([(u, c) for u, own in started.items() for c in own], "user_id long, course_id long")
    both = spark.createDataFrame([(a, b, n) for (a, b), n in together.items()], "seen long, course_id long, together long")
    found = {(r.user_id, r.course_id): r.score for r in ml._shared_scores(reached, both, 10).collect()}
    assert all(sums[u][c] == score for (u, c), score in found.items())
    for u, scores in sums.items():
        least = scores.most_common(10)[-1][1]
        assert all((u, c) in found for c, score in scores.items() if score >= least)
    assert len(found) < sum(map(len, sums.values())) / 4


def test_next_course_prediction_beats_chance(spark, sf001):
    preds = pa.next_course_prediction(spark, sf001)
    assert preds.where(F.col("rank") > 3).count() == 0
    assert preds.count() > 0


def test_user_clusters_cover_active_users(spark, sf001):
    clusters = pa.user_clusters(spark, sf001)
    users = duck(sf001).sql("""SELECT count(DISTINCT user_id) FROM chapter_views
                               WHERE viewed_at IS NOT NULL""").fetchall()[0][0]
    rows = clusters.collect()
    assert len(rows) == users
    assert len({r.user_id for r in rows}) == users
    assert {r.cluster for r in rows} <= set(range(8))


def test_user_clusters_tell_rarely_viewed_courses_apart(spark):
    """Two groups of users differ only in their course, and 20 other courses have more views."""
    from lectern.operators import models as ml

    rows = [(u, u, 1) for u in range(20)] + [(u, 100 + u % 2, 0) for u in range(100, 160)]
    views = (spark.createDataFrame(rows, "user_id int, chapter_id int, busy int")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), 1 + 60 * F.col("busy"))))
             .select("user_id", "chapter_id", F.lit("2024-01-01 12:00:00").cast("timestamp").alias("viewed_at")))
    chapters = views.select("chapter_id", F.col("chapter_id").alias("course_id")).distinct()
    found = {r.user_id: r.cluster for r in ml.user_clusters(views, chapters).collect()}
    groups = [{found[u] for u in range(100 + side, 160, 2)} for side in (0, 1)]
    assert len(found) == 80 and len(groups[0]) == len(groups[1]) == 1 and groups[0] != groups[1]


def _held_out(spark, root):
    """Views without each user's last started course (users with two or more), and the
    withheld (user, course) pairs."""
    from pyspark.sql import Window

    from lectern.operators.common import course_pairs
    from lectern.sources import tables as tb

    views, chapters = tb.views(spark, root), tb.chapters(spark, root)
    starts = gr.user_course_starts(views, chapters)
    order = Window.partitionBy("user_id").orderBy(F.col("first_view").desc(),
                                                  F.col("course_id").desc())
    last = (starts.withColumn("_r", F.row_number().over(order))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
            .where((F.col("_r") == 1) & (F.col("_n") >= 2)).select("user_id", "course_id"))
    held_chapters = last.join(course_pairs(chapters), "course_id").select("user_id", "chapter_id")
    train = views.join(held_chapters, ["user_id", "chapter_id"], "left_anti")
    return train, chapters, {(r.user_id, r.course_id) for r in last.collect()}


def test_recommendations_beat_popularity_on_held_out_courses(spark):
    """Withhold the course each user started last; popularity alone must find far fewer of them."""
    from lectern.operators import models as ml
    from lectern.sources import tables as tb

    root = os.path.join(data_root(), "sf0.1")  # the smaller folders hold a dozen courses
    sittings, courses = tb.sittings(spark, root), tb.courses(spark, root)
    starts = (sittings.join(courses.select("course_id").distinct(), "course_id", "left_semi")
              .groupBy("user_id", "course_id").agg(F.min("started_at").alias("at")))
    last = (starts.groupBy("user_id").agg(F.max(F.struct("at", "course_id")).alias("last"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("user_id", "last.course_id"))
    held = {tuple(r) for r in last.collect()}
    rest = sittings.join(last, ["user_id", "course_id"], "left_anti")
    hits = len(held & {(r.user_id, r.course_id) for r in ml.course_recommendations(rest, courses).collect()})
    seen, popularity = {}, {}
    for r in rest.select("user_id", "course_id").distinct().join(courses.select("course_id").distinct(), "course_id", "left_semi").collect():
        seen.setdefault(r.user_id, set()).add(r.course_id)
        popularity[r.course_id] = popularity.get(r.course_id, 0) + 1
    popular = sorted(popularity, key=lambda c: (-popularity[c], c))
    baseline = sum(course in [c for c in popular if c not in seen[user]][:10] for user, course in held)
    assert hits >= 1.2 * baseline > 0


def test_next_course_prediction_beats_chance_on_held_out_courses(spark, sf01):
    from lectern.operators import models as ml

    train, chapters, held = _held_out(spark, sf01)
    preds = {(r.user_id, r.course_id) for r in ml.next_course_prediction(train, chapters).collect()}
    users = {u for u, _ in held}
    predicted_users = {u for u, _ in preds} & users
    n_courses = chapters.where("course_id IS NOT NULL").select("course_id").distinct().count()
    hit_rate = len(held & preds) / max(1, len(predicted_users))
    assert hit_rate > 2 * 3 / n_courses
