"""Streaming jobs on small made-up event files: results after stops and restarts, and
idempotent replays of a micro-batch."""

from __future__ import annotations

import datetime as dt
import os
from lectern.streaming import views as sv

UTC = dt.timezone.utc


def _t(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


# Made-up view events in arrival order: a replayed delivery, a late row, a row without a
# view time and one without a chapter.
EVENTS = [
    (1, 10, _t(8), _t(8, 1)),
    (1, 10, _t(8), _t(8, 1)),
    (2, 10, _t(8, 30), _t(8, 31)),
    (1, 11, _t(9), _t(9, 1)),
    (3, 12, _t(6), _t(9, 5)),
    (2, None, _t(9, 10), _t(9, 11)),
    (4, 11, None, _t(9, 20)),
    (2, 12, _t(10), _t(10, 2, day=2)),
]


def _drop_batch(spark, folder: str, rows: list, name: str) -> None:
    df = spark.createDataFrame(rows, sv.VIEW_SCHEMA).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, "_staging", name))
    staging = os.path.join(folder, "_staging", name)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.replace(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _run_with_restart(spark, scratch, job):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _drop_batch(spark, src, EVENTS[:4], "a")
    job(src)
    _drop_batch(spark, src, EVENTS[4:], "b")
    return job(src)


def test_ingest_is_exactly_once_across_restarts(spark, scratch_dir):
    table, ck = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    got = _run_with_restart(spark, scratch_dir, lambda src: sv.ingest_views(spark, src, table, ck))
    rows = sorted((tuple(r) for r in got.collect()), key=str)
    expected = sorted(((*e, e[3].date()) for e in EVENTS), key=str)
    assert len(rows) == len(EVENTS)
    assert [r[:2] + (r[4],) for r in rows] == [e[:2] + (e[4],) for e in expected]
    # A third run with no new files adds nothing.
    assert sv.ingest_views(spark, os.path.join(scratch_dir, "src"), table, ck).count() == len(EVENTS)


def test_dedup_drops_only_replays(spark, scratch_dir):
    table, ck = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    got = _run_with_restart(spark, scratch_dir, lambda src: sv.dedup_views(spark, src, table, ck))
    assert got.count() == len(set(EVENTS))


def test_dedup_keeps_events_that_land_long_after_their_day(spark, scratch_dir):
    src, table, ck = (os.path.join(scratch_dir, name) for name in ("src", "t", "ck"))
    os.makedirs(src)
    late = [(5, 10, _t(7), _t(7, 1)), (1, 10, _t(8), _t(8, 1)), (2, None, None, _t(8, 2)), (2, None, None, _t(8, 2))]
    for name, rows in (("a", [EVENTS[0], (9, 12, _t(8, day=20), _t(8, day=20))]), ("b", late), ("c", late)):
        _drop_batch(spark, src, rows, name)
        got = sv.dedup_views(spark, src, table, ck)
    assert sorted((r.user_id, r.chapter_id or 0) for r in got.collect()) == [(1, 10), (2, 0), (5, 10), (9, 12)]


def test_late_split_is_per_row(spark, scratch_dir):
    out, ck = os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "ck")
    on_time, late = None, None

    def job(src):
        nonlocal on_time, late
        on_time, late = sv.split_late_views(spark, src, out, ck)

    _run_with_restart(spark, scratch_dir, job)
    late_users = sorted((r.user_id, r.chapter_id) for r in late.collect())
    assert late_users == [(2, 12), (3, 12), (4, 11)]
    assert on_time.count() + late.count() == len(EVENTS)


def test_running_counts_and_progress(spark, scratch_dir):
    chapters = spark.createDataFrame([(10, 100), (11, 100), (12, 200), (12, 200), (13, None)],
                                     "chapter_id bigint, course_id bigint")
    log, ck = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ck")
    counts = _run_with_restart(spark, scratch_dir,
                                lambda src: sv.course_view_counts(spark, src, chapters, log, ck))
    assert sorted(tuple(r) for r in counts.collect()) == [(100, 5, 3), (200, 2, 2)]
    log2, ck2 = os.path.join(scratch_dir, "log2"), os.path.join(scratch_dir, "ck2")
    src = os.path.join(scratch_dir, "src")
    progress = sv.user_progress(spark, src, chapters, log2, ck2)
    got = sorted((r.user_id, r.course_id, r.chapters_seen, r.chapters_in_course)
                 for r in progress.collect())
    assert got == [(1, 100, 2, 2), (2, 100, 1, 2), (2, 200, 1, 1), (3, 200, 1, 1), (4, 100, 1, 2)]


def test_hourly_counts_accept_late_rows(spark, scratch_dir):
    log, ck = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ck")
    got = _run_with_restart(spark, scratch_dir,
                             lambda src: sv.hourly_chapter_views(spark, src, log, ck))
    rows = {(r.chapter_id, r.window_start.hour, r.window_start.day): (r.views, r.viewers)
            for r in got.collect()}
    assert rows[(10, 8, 1)] == (3, 2)
    assert rows[(12, 6, 1)] == (1, 1)


def test_course_scores_follow_the_stream(spark, scratch_dir, sf001):
    """Equal to the scores of the whole log after a stop, a restart and replayed events."""
    from lectern.operators.viewing import course_view_scores
    from lectern.sources import tables as tb

    chapters, courses = tb.chapters(spark, sf001), tb.courses(spark, sf001)
    views = tb.views(spark, sf001).orderBy("received_at").limit(6000).collect()
    src, log, ck = (os.path.join(scratch_dir, name) for name in ("src", "log", "ck"))
    os.makedirs(src)
    for name, rows in (("a", views[:2500]), ("b", views[2000:4500]), ("c", views[4500:])):
        _drop_batch(spark, src, rows, name)
        found = sv.course_view_scores(spark, src, chapters, courses, log, ck)
    expected = course_view_scores(spark.createDataFrame(views, sv.VIEW_SCHEMA), chapters, courses)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert spark.read.parquet(log).where("score = 0 AND viewers = 0").count() == 0


def test_course_scores_keep_one_state_for_many_viewers(spark, scratch_dir):
    """A batch costs by its views, not by its users; each user's points are still their own."""
    chapters = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "chapter_id long, course_id long")
    courses = spark.createDataFrame([(7, "Seven")], "course_id long, title string")
    seen = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    src, log, ck = (os.path.join(scratch_dir, name) for name in ("src", "log", "ck"))
    os.makedirs(src)
    _drop_batch(spark, src, [(user, 1, seen, seen) for user in range(3000)] + [(5, chapter, seen, seen) for chapter in (2, 2, 3)], "a")
    found = sv.course_view_scores(spark, src, chapters, courses, log, ck)
    assert [tuple(r) for r in found.collect()] == [(7, "Seven", 2999 * 2 + 10, 3000)]
    assert 0 < spark.read.format("statestore").load(ck).count() <= sv.GROUPS
