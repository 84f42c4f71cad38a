"""Viewing and catalog jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from lectern.plans import viewing as pv
from tests.sqlcheck import assert_same, duck

CASES = [
    (pv.chapter_view_counts, pv.CHAPTER_VIEW_COUNTS_SQL),
    (pv.course_view_counts, pv.COURSE_VIEW_COUNTS_SQL),
    (pv.distinct_views, pv.DISTINCT_VIEWS_SQL),
    (pv.daily_course_views, pv.DAILY_COURSE_VIEWS_SQL),
    (pv.user_view_totals, pv.USER_VIEW_TOTALS_SQL),
    (pv.repeated_view_rows, pv.REPEATED_VIEW_ROWS_SQL),
    (pv.orphan_views, pv.ORPHAN_VIEWS_SQL),
    (pv.hot_user_share, pv.HOT_USER_SHARE_SQL),
    (pv.view_hour_profile, pv.VIEW_HOUR_PROFILE_SQL),
    (pv.late_arrival_report, pv.LATE_ARRIVAL_REPORT_SQL),
    (pv.inactive_users, pv.INACTIVE_USERS_SQL),
    (pv.user_course_first_last, pv.USER_COURSE_FIRST_LAST_SQL),
    (pv.user_sessions, pv.USER_SESSIONS_SQL),
    (pv.retention_cohorts, pv.RETENTION_COHORTS_SQL),
    (pv.course_chapter_funnel, pv.COURSE_CHAPTER_FUNNEL_SQL),
    (pv.user_course_progress, pv.USER_COURSE_PROGRESS_SQL),
    (pv.course_view_scores, pv.COURSE_VIEW_SCORES_SQL),
    (pv.top_courses_by_viewers, pv.TOP_COURSES_BY_VIEWERS_SQL),
    (pv.view_log_validation, pv.VIEW_LOG_VALIDATION_SQL),
    (pv.orphan_chapters, pv.ORPHAN_CHAPTERS_SQL),
    (pv.chapter_course_conflicts, pv.CHAPTER_COURSE_CONFLICTS_SQL),
    (pv.title_conflicts, pv.TITLE_CONFLICTS_SQL),
    (pv.catalog_clean_build, pv.CATALOG_CLEAN_BUILD_SQL),
    (pv.courses_without_views, pv.COURSES_WITHOUT_VIEWS_SQL),
    (pv.unviewed_chapters, pv.UNVIEWED_CHAPTERS_SQL),
    (pv.parse_pairs, pv.PARSE_PAIRS_SQL),
    (pv.views_partitioned_write, pv.VIEWS_PARTITIONED_WRITE_SQL),
    (pv.views_upsert_latest, pv.VIEWS_UPSERT_LATEST_SQL),
    (pv.course_completion_bands, pv.COURSE_COMPLETION_BANDS_SQL),
    (pv.chapter_rewatch_rate, pv.CHAPTER_REWATCH_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_monthly_pivot_matches_sql(spark, sf01):
    assert_same(pv.monthly_course_views_pivot(spark, sf01), sf01, pv.MONTHLY_COURSE_VIEWS_PIVOT_SQL)


def test_title_jobs_match_python(spark, sf01):
    import unicodedata

    import pyarrow.parquet as pq

    t = pq.read_table(f"{sf01}/courses.parquet")
    rows = {(c, x) for c, x in zip(t.column("course_id").to_pylist(), t.column("title").to_pylist())
            if x is not None}
    clean = {(c, x): " ".join(unicodedata.normalize("NFC", x).split()) for c, x in rows}
    got = {(r.course_id, r.title): r.clean for r in pv.title_normalize(spark, sf01).collect()}
    assert got == clean
    assert all(pv_clean == " ".join(pv_clean.split()) for pv_clean in got.values())
    found = {(r.course_id, r.title) for r in pv.title_search(spark, sf01).collect()}
    expected = {(c, v) for (c, _), v in clean.items() if "for" in v.casefold()}
    assert found == expected


def test_sample_is_a_reproducible_stratified_subset(spark, sf01):
    import math

    first = pv.sampled_course_views(spark, sf01).collect()
    again = pv.sampled_course_views(spark, sf01).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    con_rows = duck(sf01).sql("""
        WITH pairs AS (SELECT DISTINCT chapter_id, course_id FROM chapters
                       WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL)
        SELECT p.course_id, count(*) FROM chapter_views v JOIN pairs p
        ON v.chapter_id = p.chapter_id GROUP BY 1""").fetchall()
    kept = {}
    for r in first:
        kept[r.course_id] = kept.get(r.course_id, 0) + 1
    for course, n in con_rows:
        k = kept.get(course, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    keys = {(r[0], r[1], r[2]) for r in duck(sf01).sql(
        "SELECT user_id, chapter_id, epoch_us(viewed_at) FROM chapter_views").fetchall()}
    from pyspark.sql import functions as F

    sample = pv.sampled_course_views(spark, sf01).select(
        "user_id", "chapter_id", F.unix_micros("viewed_at").alias("t")).collect()
    assert all((r.user_id, r.chapter_id, r.t) in keys for r in sample)
