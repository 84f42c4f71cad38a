"""Jobs about how the audience comes, stays and goes on, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import engagement as en
from lectern.plans.viewing import PAIRS_CTE
from lectern.sources import tables as tb


def active_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day, and how regularly people come back."""
    return en.active_users(tb.views(spark, root))


ACTIVE_USERS_DAILY_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(timezone('UTC', viewed_at) AS DATE) AS d FROM chapter_views WHERE viewed_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM a),
n AS (SELECT day, count(DISTINCT user_id) FILTER (d = day) AS day_users, count(DISTINCT user_id) FILTER (d > day - 7) AS week_users,
             count(DISTINCT user_id) AS month_users
      FROM days LEFT JOIN a ON d <= day AND d > day - 28 GROUP BY day)
SELECT *, CASE WHEN month_users > 0 THEN day_users / month_users END AS regularity FROM n
"""


def course_completion_funnel_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Whether newer audiences finish courses: bands of completion by the viewers' first week."""
    return en.completion_by_cohort(tb.views(spark, root), tb.chapters(spark, root))


COURSE_COMPLETION_FUNNEL_BY_COHORT_SQL = f"""
WITH {PAIRS_CTE},
f AS (SELECT user_id, CAST(date_trunc('week', timezone('UTC', min(viewed_at))) AS DATE) AS cohort_week FROM chapter_views GROUP BY 1),
n AS (SELECT course_id, count(*) AS cnt FROM pairs GROUP BY 1),
s AS (SELECT v.user_id, p.course_id, count(DISTINCT v.chapter_id) AS seen FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id GROUP BY 1, 2),
c AS (SELECT course_id, cohort_week, seen / cnt AS done FROM s JOIN n USING (course_id) JOIN f USING (user_id))
SELECT course_id, cohort_week, count(*) AS viewers, count(*) FILTER (done > 0.9) AS over_90, count(*) FILTER (done > 0.5 AND done <= 0.9) AS over_50,
       count(*) FILTER (done > 0.25 AND done <= 0.5) AS over_25, count(*) FILTER (done <= 0.25) AS rest,
       count(*) FILTER (done > 0.9) / count(*) AS finished_share
FROM c GROUP BY 1, 2
"""


def resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Where every viewer goes on in each course they began but haven't finished."""
    return en.resume_points(tb.views(spark, root), tb.chapters(spark, root), tb.courses(spark, root))


RESUME_POINTS_SQL = f"""
WITH {PAIRS_CTE},
v AS (SELECT user_id, chapter_id, max(viewed_at) AS t FROM chapter_views WHERE chapter_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT v.user_id, p.course_id, p.chapter_id, v.t FROM v JOIN pairs p ON v.chapter_id = p.chapter_id),
b AS (SELECT user_id, course_id, max(t) AS last_viewed FROM s GROUP BY 1, 2),
l AS (SELECT b.user_id, b.course_id, b.last_viewed, max(s.chapter_id) FILTER (s.t = b.last_viewed) AS reached
      FROM b JOIN s ON s.user_id = b.user_id AND s.course_id = b.course_id GROUP BY 1, 2, 3),
u AS (SELECT l.*, p.chapter_id FROM l JOIN pairs p ON p.course_id = l.course_id
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = l.user_id AND s.course_id = l.course_id AND s.chapter_id = p.chapter_id))
SELECT user_id, u.course_id, (SELECT min(title) FROM courses c WHERE c.course_id = u.course_id) AS title, last_viewed,
       coalesce(min(chapter_id) FILTER (chapter_id > reached), min(chapter_id)) AS next_chapter, count(*) AS chapters_left
FROM u GROUP BY user_id, u.course_id, last_viewed
"""


def audience_report(spark: SparkSession, root: str) -> DataFrame:
    """Learners, sittings and minutes by month, country, plan and topic, with every subtotal."""
    return en.audience_report(tb.sittings(spark, root), tb.users(spark, root), tb.course_topics(spark, root))


AUDIENCE_REPORT_SQL = """
WITH s AS (SELECT DISTINCT user_id, course_id, started_at, minutes FROM course_sittings),
j AS (SELECT s.*, CAST(date_trunc('month', timezone('UTC', started_at)) AS DATE) AS month, country, plan, topic
      FROM s LEFT JOIN users u ON u.user_id = s.user_id LEFT JOIN course_topics t ON t.course_id = s.course_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(plan) = 0 THEN 'plan' END, CASE WHEN grouping(topic) = 0 THEN 'topic' END) AS broken_by,
       month, country, plan, topic, count(DISTINCT user_id) AS learners, count(*) AS sittings,
       coalesce(sum(minutes) FILTER (minutes > 0 AND isfinite(minutes)), 0) AS minutes
FROM j GROUP BY CUBE (month, country, plan, topic)
"""


def course_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How many sittings each course will have in each of the next four weeks."""
    return en.demand_forecast(tb.sittings(spark, root))
