"""Jobs about active users, cohorts, next steps and demand: reference SQL, made-up odd rows, and
the error of the forecast."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lectern.functions.time import utc_date
from lectern.operators.engagement import active_users, demand_forecast, resume_points
from lectern.operators.subtitles import chapter_transcripts
from lectern.plans import engagement as pe
from lectern.plans import text as pt
from lectern.sources import tables as tb
from tests.conftest import data_root
from tests.sqlcheck import assert_same

CASES = [(pe.active_users_daily, pe.ACTIVE_USERS_DAILY_SQL), (pe.course_completion_funnel_by_cohort, pe.COURSE_COMPLETION_FUNNEL_BY_COHORT_SQL),
         (pe.resume_points, pe.RESUME_POINTS_SQL), (pe.audience_report, pe.AUDIENCE_REPORT_SQL), (pt.chapter_transcripts, pt.CHAPTER_TRANSCRIPTS_SQL)]
VIEWS = "user_id long, chapter_id long, viewed_at timestamp, received_at timestamp"


def at(day: int, month: int = 3) -> dt.datetime:
    return dt.datetime(2026, month, day, 23, 30, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_active_users_leave_a_span_when_it_has_passed(spark):
    rows = [(1, 5, at(1), at(1)), (1, 6, at(1), at(1)), (1, 5, at(4), at(4)), (2, None, at(12), at(12)), (3, 5, None, at(1)), (4, 5, at(10, 4), at(10, 4))]
    found = {r.day: r for r in active_users(spark.createDataFrame(rows, VIEWS)).collect()}
    assert len(found) == 41
    assert [found[dt.date(2026, 3, d)].week_users for d in (1, 4, 10, 11, 12, 18, 19)] == [1, 1, 1, 0, 1, 1, 0]
    assert [found[dt.date(2026, 3, 31)].month_users, found[dt.date(2026, 4, 1)].month_users] == [2, 1]
    gap = found[dt.date(2026, 4, 9)]
    assert (gap.day_users, gap.month_users, gap.regularity) == (0, 0, None)
    assert active_users(spark.createDataFrame(rows[4:5], VIEWS)).count() == 0


def test_resume_after_the_last_chapter_watched_or_at_the_first_gap(spark):
    chapters = spark.createDataFrame([(c, 1) for c in (10, 11, 12, 13)] + [(13, 2), (13, 2), (14, None)], "chapter_id long, course_id long")
    courses = spark.createDataFrame([(1, "b"), (1, "a"), (1, None)], "course_id long, title string")
    rows = [(1, 11, at(2)), (1, 10, at(3)), (2, 13, at(2)), (2, 11, at(1)), (3, 12, None), (4, 10, at(5)), (4, 12, at(5)), (5, 14, at(1)), (6, None, at(1))]
    views = spark.createDataFrame([(*r, at(9)) for r in rows], VIEWS)
    found = {(r.user_id, r.course_id): (r.title, r.next_chapter, r.chapters_left) for r in resume_points(views, chapters, courses).collect()}
    assert found == {(1, 1): ("a", 12, 2), (2, 1): ("a", 10, 2), (3, 1): ("a", 10, 3), (4, 1): ("a", 13, 2)}


def test_transcripts_leave_out_markup_and_repeated_cues(spark):
    """The subtitle lines are made up, with a repeated cue and one that comes too early."""
    said = ["﻿2", "00:00:05,000 --> 00:00:06,000", "<i>Then</i>\t we", "tie [door", "slams] it ♪", "", "1", "00:00:01,000 --> 00:00:02,000", "First,", "",
            "1", "00:00:01,000 --> 00:00:02,000", "First,", "", "3", "00:00:07,000 --> 00:00:08,000", "[music]", ""]
    lines = [("a", 1, 7, n, line) for n, line in enumerate(said, 1)] + [("b", 1, 8, 1, "no cue")]
    found = chapter_transcripts(spark.createDataFrame(lines, "file_name string, course_id long, chapter_id long, line_no int, line string"))
    assert [tuple(r) for r in found.collect()] == [(7, 3, "First, Then we tie it")]


def test_forecast_beats_repeating_the_last_weeks(spark):
    """On sittings held back: at most 0.85 times the error of repeating each course's last four weeks."""
    sittings = tb.sittings(spark, os.path.join(data_root(), "sf0.1"))
    end = sittings.select(F.max(utc_date("started_at"))).first()[0] + dt.timedelta(days=1)
    as_of = end - dt.timedelta(days=28)
    forecast = {(r.course_id, (r.week_start - as_of).days // 7): r.sittings for r in demand_forecast(sittings, as_of).collect()}
    week = F.floor(F.datediff(utc_date("started_at"), F.lit(as_of)) / 7)
    real = {(r.course_id, r.week): r.n for r in sittings.distinct().groupBy("course_id", week.alias("week")).agg(F.count("*").alias("n")).collect()}
    wrong = sum(abs(n - real.get(key, 0)) for key, n in forecast.items())
    repeated = sum(abs(real.get((c, w - 4), 0) - real.get((c, w), 0)) for c, w in forecast)
    assert len(forecast) >= 400 and wrong <= 0.85 * repeated
    before = demand_forecast(sittings.where(utc_date("started_at") < F.lit(as_of)), as_of)
    assert {(r.course_id, (r.week_start - as_of).days // 7): round(r.sittings, 6) for r in before.collect()} == {k: round(n, 6) for k, n in forecast.items()}
    assert demand_forecast(sittings.limit(0)).count() == 0
    assert {r.sittings for r in demand_forecast(sittings, end + dt.timedelta(days=50)).select("sittings").collect()} == {0.0}
