"""Viewing-figure jobs over a data folder, with reference SQL for the exact ones.

Each job takes ``(spark, root)``, reads the tables it needs from the folder ``root`` and
returns its result DataFrame. The ``*_SQL`` constants state the same result in plain SQL
over the tables (registered as views under their names); the test suite runs them on an
independent engine and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import catalog as cat
from lectern.operators import viewing as vw
from lectern.session import fresh_dir
from lectern.sources import tables as tb

# Distinct chapter-course pairs, shared by the SQL below.
PAIRS_CTE = """pairs AS (
  SELECT DISTINCT chapter_id, course_id FROM chapters
  WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL
)"""

# UTC day of a timestamp column.
def _utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def chapter_view_counts(spark: SparkSession, root: str) -> DataFrame:
    return vw.chapter_view_counts(tb.views(spark, root))


CHAPTER_VIEW_COUNTS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers,
       count(DISTINCT (user_id, coalesce(viewed_at::VARCHAR, '<null>'))) AS deduped_views
FROM chapter_views WHERE chapter_id IS NOT NULL GROUP BY chapter_id
"""


def course_view_counts(spark: SparkSession, root: str) -> DataFrame:
    return vw.course_view_counts(tb.views(spark, root), tb.chapters(spark, root))


COURSE_VIEW_COUNTS_SQL = f"""
WITH {PAIRS_CTE}
SELECT p.course_id, count(*) AS views, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT v.chapter_id) AS chapters_viewed
FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id
GROUP BY p.course_id
"""


def distinct_views(spark: SparkSession, root: str) -> DataFrame:
    return vw.distinct_views(tb.views(spark, root))


DISTINCT_VIEWS_SQL = """
SELECT user_id, chapter_id, count(*) AS views, min(viewed_at) AS first_view
FROM chapter_views WHERE chapter_id IS NOT NULL GROUP BY user_id, chapter_id
"""


def daily_course_views(spark: SparkSession, root: str) -> DataFrame:
    return vw.daily_course_views(tb.views(spark, root), tb.chapters(spark, root))


DAILY_COURSE_VIEWS_SQL = f"""
WITH {PAIRS_CTE},
d AS (SELECT DISTINCT * FROM chapter_views WHERE viewed_at IS NOT NULL AND chapter_id IS NOT NULL)
SELECT p.course_id, {_utc_date('d.viewed_at')} AS day, count(*) AS views,
       count(DISTINCT d.user_id) AS viewers
FROM d JOIN pairs p ON d.chapter_id = p.chapter_id
GROUP BY 1, 2
"""


def user_view_totals(spark: SparkSession, root: str) -> DataFrame:
    return vw.user_view_totals(tb.views(spark, root), tb.chapters(spark, root))


USER_VIEW_TOTALS_SQL = f"""
WITH {PAIRS_CTE},
c AS (SELECT v.user_id, count(DISTINCT p.course_id) AS courses
      FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id GROUP BY v.user_id)
SELECT v.user_id, count(*) AS views, count(DISTINCT v.chapter_id) AS chapters,
       coalesce(any_value(c.courses), 0) AS courses,
       min(v.viewed_at) AS first_view, max(v.viewed_at) AS last_view
FROM chapter_views v LEFT JOIN c ON v.user_id = c.user_id
GROUP BY v.user_id
"""


def repeated_view_rows(spark: SparkSession, root: str) -> DataFrame:
    return vw.repeated_view_rows(tb.views(spark, root))


REPEATED_VIEW_ROWS_SQL = """
SELECT user_id, chapter_id, viewed_at, received_at, count(*) AS copies
FROM chapter_views GROUP BY ALL HAVING count(*) > 1
"""


def orphan_views(spark: SparkSession, root: str) -> DataFrame:
    return vw.orphan_views(tb.views(spark, root), tb.chapters(spark, root))


ORPHAN_VIEWS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM chapter_views v
WHERE chapter_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chapters c WHERE c.chapter_id = v.chapter_id)
GROUP BY chapter_id
"""


def hot_user_share(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return vw.hot_user_share(tb.views(spark, root), k)


HOT_USER_SHARE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, user_id) AS INTEGER) AS rank, user_id, views,
       views / (SELECT count(*) FROM chapter_views) AS share
FROM (SELECT user_id, count(*) AS views FROM chapter_views GROUP BY user_id)
ORDER BY views DESC, user_id LIMIT 10
"""


def view_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return vw.view_hour_profile(tb.views(spark, root))


VIEW_HOUR_PROFILE_SQL = """
SELECT CAST(isodow(timezone('UTC', viewed_at)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', viewed_at)) AS INTEGER) AS hour,
       count(*) AS views, count(DISTINCT user_id) AS viewers
FROM chapter_views WHERE viewed_at IS NOT NULL AND user_id <> 100003
GROUP BY 1, 2
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return vw.late_arrival_report(tb.views(spark, root))


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {_utc_date('received_at')} AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(viewed_at) > 3600000000) AS late,
       count(*) FILTER (WHERE viewed_at IS NULL) AS unknown,
       CAST(floor(max(epoch_us(received_at) - epoch_us(viewed_at)) / 1000000) AS BIGINT)
         AS max_delay_seconds
FROM chapter_views GROUP BY 1
"""


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    return vw.inactive_users(tb.views(spark, root))


INACTIVE_USERS_SQL = """
WITH last AS (SELECT user_id, max(viewed_at) AS last_view FROM chapter_views
              WHERE viewed_at IS NOT NULL GROUP BY user_id),
ref AS (SELECT max(viewed_at) AS as_of FROM chapter_views)
SELECT user_id, last_view,
       CAST(floor((epoch_us(as_of) - epoch_us(last_view)) / 86400000000) AS INTEGER) AS days_inactive
FROM last, ref
WHERE epoch_us(as_of) - epoch_us(last_view) > 30 * 86400000000
"""


def user_course_first_last(spark: SparkSession, root: str) -> DataFrame:
    return vw.user_course_first_last(tb.views(spark, root), tb.chapters(spark, root))


USER_COURSE_FIRST_LAST_SQL = f"""
WITH {PAIRS_CTE}
SELECT v.user_id, p.course_id, min(v.viewed_at) AS first_view, max(v.viewed_at) AS last_view,
       count(DISTINCT {_utc_date('v.viewed_at')}) AS active_days
FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id
WHERE v.viewed_at IS NOT NULL
GROUP BY 1, 2
"""


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return vw.user_sessions(tb.views(spark, root))


USER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM chapter_views WHERE viewed_at IS NOT NULL),
g AS (SELECT *, lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(viewed_at) - epoch_us(prev) > 1800000000
                     THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY viewed_at
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(viewed_at) AS session_start, max(viewed_at) AS session_end,
       count(*) AS views, count(DISTINCT chapter_id) AS chapters
FROM s GROUP BY user_id, sid
"""


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return vw.retention_cohorts(tb.views(spark, root))


RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_id,
                  CAST(date_trunc('week', timezone('UTC', viewed_at)) AS DATE) AS week
           FROM chapter_views WHERE viewed_at IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
             count(*) AS users
      FROM w JOIN c USING (user_id) GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, a.users, z.users AS cohort_size
FROM a JOIN a z ON z.cohort_week = a.cohort_week AND z.week_offset = 0
"""


def monthly_course_views_pivot(spark: SparkSession, root: str) -> DataFrame:
    return vw.monthly_course_views_pivot(tb.views(spark, root), tb.chapters(spark, root))


def course_chapter_funnel(spark: SparkSession, root: str) -> DataFrame:
    return vw.course_chapter_funnel(tb.views(spark, root), tb.chapters(spark, root))


COURSE_CHAPTER_FUNNEL_SQL = f"""
WITH {PAIRS_CTE},
pos AS (SELECT course_id, chapter_id,
               CAST(row_number() OVER (PARTITION BY course_id ORDER BY chapter_id) AS INTEGER)
                 AS position FROM pairs),
cv AS (SELECT chapter_id, count(DISTINCT user_id) AS viewers FROM chapter_views
       WHERE chapter_id IS NOT NULL GROUP BY chapter_id),
kv AS (SELECT p.course_id, count(DISTINCT v.user_id) AS n FROM chapter_views v
       JOIN pairs p ON v.chapter_id = p.chapter_id GROUP BY p.course_id)
SELECT pos.course_id, pos.position, pos.chapter_id, coalesce(cv.viewers, 0) AS viewers,
       coalesce(cv.viewers, 0) / kv.n AS share
FROM pos LEFT JOIN cv ON pos.chapter_id = cv.chapter_id
LEFT JOIN kv ON pos.course_id = kv.course_id
"""


def user_course_progress(spark: SparkSession, root: str) -> DataFrame:
    return vw.user_course_progress(tb.views(spark, root), tb.chapters(spark, root))


USER_COURSE_PROGRESS_SQL = f"""
WITH {PAIRS_CTE},
n AS (SELECT course_id, count(*) AS chapters_in_course FROM pairs GROUP BY course_id),
s AS (SELECT v.user_id, p.course_id, count(DISTINCT v.chapter_id) AS chapters_seen
      FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id GROUP BY 1, 2)
SELECT s.user_id, s.course_id, s.chapters_seen, n.chapters_in_course,
       s.chapters_seen / n.chapters_in_course AS completion
FROM s JOIN n USING (course_id)
"""


def course_view_scores(spark: SparkSession, root: str) -> DataFrame:
    return vw.course_view_scores(tb.views(spark, root), tb.chapters(spark, root),
                                 tb.courses(spark, root))


COURSE_VIEW_SCORES_SQL = f"""
WITH {PAIRS_CTE},
n AS (SELECT course_id, count(*) AS cnt FROM pairs GROUP BY course_id),
s AS (SELECT v.user_id, p.course_id, count(DISTINCT v.chapter_id) AS seen
      FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id GROUP BY 1, 2),
pts AS (SELECT s.course_id, CASE WHEN seen / cnt > 0.9 THEN 10 WHEN seen / cnt > 0.5 THEN 4
                                 WHEN seen / cnt > 0.25 THEN 2 ELSE 0 END AS points
        FROM s JOIN n USING (course_id)),
t AS (SELECT course_id, min(title) AS title FROM courses GROUP BY course_id)
SELECT pts.course_id, t.title, CAST(sum(points) AS BIGINT) AS score, count(*) AS viewers
FROM pts LEFT JOIN t USING (course_id) GROUP BY pts.course_id, t.title
"""


def top_courses_by_viewers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return vw.top_courses_by_viewers(tb.views(spark, root), tb.chapters(spark, root),
                                     tb.courses(spark, root), k)


TOP_COURSES_BY_VIEWERS_SQL = f"""
WITH {PAIRS_CTE},
c AS (SELECT p.course_id, count(DISTINCT v.user_id) AS viewers
      FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id
      WHERE v.user_id <> 100003 GROUP BY p.course_id),
t AS (SELECT course_id, min(title) AS title FROM courses GROUP BY course_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY viewers DESC, course_id) AS INTEGER) AS rank,
             course_id, viewers FROM c)
SELECT r.rank, r.course_id, t.title, r.viewers FROM r LEFT JOIN t USING (course_id)
WHERE r.rank <= 20
"""


def view_log_validation(spark: SparkSession, root: str) -> DataFrame:
    return vw.write_validated_views(tb.views(spark, root), tb.chapters(spark, root),
                                    fresh_dir(spark, "validated-views"))


VIEW_LOG_VALIDATION_SQL = """
SELECT DISTINCT user_id, chapter_id, viewed_at, received_at FROM chapter_views v
WHERE chapter_id IS NOT NULL AND viewed_at IS NOT NULL AND viewed_at <= received_at
  AND EXISTS (SELECT 1 FROM chapters c WHERE c.chapter_id = v.chapter_id)
"""


def sampled_course_views(spark: SparkSession, root: str, fraction: float = 0.1,
                         seed: int = 17) -> DataFrame:
    return vw.sampled_course_views(tb.views(spark, root), tb.chapters(spark, root),
                                   fraction, seed)


# ---- catalog ---------------------------------------------------------------------------

def orphan_chapters(spark: SparkSession, root: str) -> DataFrame:
    return cat.orphan_chapters(tb.chapters(spark, root), tb.courses(spark, root))


ORPHAN_CHAPTERS_SQL = """
SELECT DISTINCT chapter_id, course_id,
       CASE WHEN course_id IS NULL THEN 'null_course' ELSE 'unknown_course' END AS problem
FROM chapters ch
WHERE course_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = ch.course_id)
"""


def chapter_course_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return cat.chapter_course_conflicts(tb.chapters(spark, root))


CHAPTER_COURSE_CONFLICTS_SQL = """
SELECT chapter_id, list_sort(list(DISTINCT course_id)) AS courses
FROM chapters WHERE course_id IS NOT NULL
GROUP BY chapter_id HAVING count(DISTINCT course_id) >= 2
"""


def title_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return cat.title_conflicts(tb.courses(spark, root))


TITLE_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT course_id, title FROM courses)
SELECT course_id, list_sort(list(title) FILTER (WHERE title IS NOT NULL)) AS titles,
       bool_or(title IS NULL) AS has_null
FROM d GROUP BY course_id HAVING count(*) >= 2
"""


def title_normalize(spark: SparkSession, root: str) -> DataFrame:
    return cat.title_normalize(tb.courses(spark, root))


def title_search(spark: SparkSession, root: str, term: str = "for") -> DataFrame:
    return cat.title_search(tb.courses(spark, root), term)


def catalog_clean_build(spark: SparkSession, root: str) -> DataFrame:
    return cat.write_clean_catalog(tb.chapters(spark, root), tb.courses(spark, root),
                                   fresh_dir(spark, "clean-catalog"))


CATALOG_CLEAN_BUILD_SQL = """
WITH c AS (SELECT chapter_id, count(DISTINCT course_id) AS n, min(course_id) AS course_id
           FROM chapters GROUP BY chapter_id),
t AS (SELECT course_id, min(title) AS title FROM courses GROUP BY course_id)
SELECT c.chapter_id, c.course_id,
       trim(regexp_replace(t.title, '\\s+', ' ', 'g')) AS title
FROM c JOIN t USING (course_id) WHERE c.n = 1
"""


def courses_without_views(spark: SparkSession, root: str) -> DataFrame:
    return cat.courses_without_views(tb.courses(spark, root), tb.chapters(spark, root),
                                     tb.views(spark, root))


COURSES_WITHOUT_VIEWS_SQL = f"""
WITH {PAIRS_CTE},
reached AS (SELECT DISTINCT p.course_id FROM chapter_views v JOIN pairs p
            ON v.chapter_id = p.chapter_id),
n AS (SELECT course_id, count(*) AS chapters FROM pairs GROUP BY course_id)
SELECT c.course_id, min(c.title) AS title, coalesce(any_value(n.chapters), 0) AS chapters
FROM courses c LEFT JOIN n USING (course_id)
WHERE c.course_id NOT IN (SELECT course_id FROM reached)
GROUP BY c.course_id
"""


def unviewed_chapters(spark: SparkSession, root: str) -> DataFrame:
    return cat.unviewed_chapters(tb.chapters(spark, root), tb.views(spark, root))


UNVIEWED_CHAPTERS_SQL = """
SELECT chapter_id, min(course_id) AS course_id FROM chapters ch
WHERE NOT EXISTS (SELECT 1 FROM chapter_views v WHERE v.chapter_id = ch.chapter_id)
GROUP BY chapter_id
"""


# ---- raw view files --------------------------------------------------------------------

def view_shard_report(spark: SparkSession, root: str) -> DataFrame:
    from lectern.sources.loaders import view_shard_report as report

    return report(tb.view_lines(spark, root))


VIEW_SHARD_REPORT_SQL = r"""
WITH c AS (SELECT file_name, line,
                  string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM view_lines),
g AS (SELECT *, len(f) >= 2 AND regexp_matches(f[1], '^[+-]?[0-9]+$')
                AND regexp_matches(f[2], '^[+-]?[0-9]+$')
                AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
                AS good FROM c)
SELECT file_name, regexp_matches(file_name, '^views-.*\.csv$') AS matched, count(*) AS lines,
       count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE NOT good) AS bad,
       count(*) FILTER (WHERE line = 'user_id,chapter_id') AS headers
FROM g GROUP BY file_name
"""


def parse_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the raw view files, parsed as (user_id, chapter_id) or with the reason why not."""
    from lectern.sources.loaders import view_lines_checked

    return view_lines_checked(tb.view_lines(spark, root))


PARSE_PAIRS_SQL = r"""
WITH c AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM view_lines),
g AS (SELECT *, len(f) >= 2 AS two, regexp_matches(f[1], '^[+-]?[0-9]+$') AS a, regexp_matches(f[2], '^[+-]?[0-9]+$') AS b FROM c),
v AS (SELECT *, CASE WHEN a THEN TRY_CAST(f[1] AS INTEGER) END AS user_id, CASE WHEN b THEN TRY_CAST(f[2] AS INTEGER) END AS chapter_id FROM g)
SELECT file_name, line_no, line, user_id, chapter_id,
       CASE WHEN line = '' THEN 'empty' WHEN line = 'user_id,chapter_id' THEN 'header' WHEN NOT two THEN 'missing_field'
            WHEN NOT (a AND b) THEN 'bad_integer' WHEN user_id IS NULL OR chapter_id IS NULL THEN 'out_of_range' END AS reason
FROM v
"""


# ---- maintained tables -------------------------------------------------------------------

def views_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole log as a table partitioned by view date and read it back."""
    from lectern.operators.tables import write_views_by_date

    return write_views_by_date(tb.views(spark, root), fresh_dir(spark, "views-by-date"))


VIEWS_PARTITIONED_WRITE_SQL = """
SELECT user_id, chapter_id, viewed_at, received_at,
       CAST(timezone('UTC', viewed_at) AS DATE) AS view_date
FROM chapter_views
"""


def views_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge the log into a fresh keyed table batch by batch (one batch per UTC arrival day):
    first the earlier half of the days, then every day -- the second merge skips the batches
    already applied."""
    from pyspark.sql import functions as F

    from lectern.functions.time import utc_date
    from lectern.operators.tables import merge_latest_views

    table = fresh_dir(spark, "latest-views")
    batches = tb.views(spark, root).withColumn("batch", utc_date("received_at"))
    middle = batches.agg(F.expr("date_add(min(batch), cast(datediff(max(batch), min(batch)) / 2 as int))")).first()[0]
    merge_latest_views(batches.where(F.col("batch") <= F.lit(middle)), table)
    return merge_latest_views(batches, table)


VIEWS_UPSERT_LATEST_SQL = """
SELECT user_id, chapter_id, max(viewed_at) AS last_viewed_at, count(*) AS views
FROM chapter_views WHERE chapter_id IS NOT NULL GROUP BY user_id, chapter_id
"""


MONTHLY_COURSE_VIEWS_PIVOT_SQL = f"""
WITH {PAIRS_CTE},
m AS (SELECT DISTINCT p.course_id, v.user_id, strftime(timezone('UTC', v.viewed_at), '%Y_%m') AS month
      FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id)
SELECT course_id,
       count(*) FILTER (WHERE month = '2026_02') AS m_2026_02,
       count(*) FILTER (WHERE month = '2026_03') AS m_2026_03,
       count(*) FILTER (WHERE month = '2026_04') AS m_2026_04,
       count(*) FILTER (WHERE month = '2026_05') AS m_2026_05,
       count(*) FILTER (WHERE month = '2026_06') AS m_2026_06,
       count(*) FILTER (WHERE month = '2026_07') AS m_2026_07
FROM m GROUP BY course_id
"""


def course_completion_bands(spark: SparkSession, root: str) -> DataFrame:
    return vw.course_completion_bands(tb.views(spark, root), tb.chapters(spark, root))


COURSE_COMPLETION_BANDS_SQL = f"""
WITH {PAIRS_CTE},
n AS (SELECT course_id, count(*) AS cnt FROM pairs GROUP BY course_id),
s AS (SELECT v.user_id, p.course_id, count(DISTINCT v.chapter_id) AS seen
      FROM chapter_views v JOIN pairs p ON v.chapter_id = p.chapter_id GROUP BY 1, 2),
c AS (SELECT s.course_id, s.seen / n.cnt AS completion FROM s JOIN n USING (course_id))
SELECT course_id,
       count(*) FILTER (WHERE completion > 0.9) AS over_90,
       count(*) FILTER (WHERE completion <= 0.9 AND completion > 0.5) AS over_50,
       count(*) FILTER (WHERE completion <= 0.5 AND completion > 0.25) AS over_25,
       count(*) FILTER (WHERE completion <= 0.25) AS rest
FROM c GROUP BY course_id
"""


def chapter_rewatch_rate(spark: SparkSession, root: str) -> DataFrame:
    return vw.chapter_rewatch_rate(tb.views(spark, root))


CHAPTER_REWATCH_RATE_SQL = """
WITH d AS (SELECT chapter_id, user_id, count(DISTINCT CAST(timezone('UTC', viewed_at) AS DATE)) AS days
           FROM chapter_views WHERE chapter_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY 1, 2)
SELECT chapter_id, count(*) AS viewers, count(*) FILTER (WHERE days >= 2) AS returning,
       count(*) FILTER (WHERE days >= 2) / count(*) AS rewatch_rate
FROM d GROUP BY chapter_id
"""
